"""Exact ratios and rounding, and the inverse of the normal distribution.

Reports round half away from zero.  Dividing decimals would first cut the quotient to a few digits and
then round it again, which turns 50 / 101 into 0.4951, so ratios are rounded in whole numbers instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _millionths(c) -> Column:
    """A number in millionths, as a whole number of up to 26 digits."""
    return (_col(c).cast("decimal(26,6)") * F.lit(1_000_000)).cast("decimal(26,0)")


def ratio(num, den, digits: int, dtype: str | None = None) -> Column:
    """num / den rounded half away from zero; NULL when den is 0 or NULL.  Both may have six decimals."""
    n, d = _millionths(num), _millionths(den)
    doubled = F.abs(d) * F.lit(2)
    size = F.call_function("div", F.abs(n) * F.lit(2 * 10**digits) + F.abs(d), F.nullif(doubled, F.lit(0).cast("decimal(26,0)")))
    signed = F.when((n < 0) != (d < 0), -size).otherwise(size)
    out = signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-digits))
    return out.cast(dtype) if dtype else out


def mean(col, digits: int, dtype: str | None = None, where: Column | None = None) -> Column:
    """Mean of a numeric column (optionally only where a condition holds), rounded exactly."""
    c = _col(col)
    if where is not None:
        c = F.when(where, c)
    total = F.sum(c.cast("decimal(38,10)"))
    n = F.count(c)
    return ratio(total, n, digits, dtype)


def pct(num, den, digits: int = 2, dtype: str | None = None) -> Column:
    """100 x num / den, rounded."""
    return ratio(_col(num).cast("decimal(38,10)") * F.lit(100), den, digits, dtype)


# Coefficients of Wichura's rational approximations (algorithm AS 241), highest power first: numerator and
# denominator near the middle, in the tails, and far out in the tails.
_MIDDLE = (
    (2.5090809287301226727e3, 3.3430575583588128105e4, 6.7265770927008700853e4, 4.5921953931549871457e4,
     1.3731693765509461125e4, 1.9715909503065514427e3, 1.3314166789178437745e2, 3.3871328727963666080e0),
    (5.2264952788528545610e3, 2.8729085735721942674e4, 3.9307895800092710610e4, 2.1213794301586595867e4,
     5.3941960214247511077e3, 6.8718700749205790830e2, 4.2313330701600911252e1, 1.0),
)
_TAIL = (
    (7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1, 1.27045825245236838258e0,
     3.64784832476320460504e0, 5.76949722146069140550e0, 4.63033784615654529590e0, 1.42343711074968357734e0),
    (1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2, 1.48103976427480074590e-1,
     6.89767334985100004550e-1, 1.67638483018380384940e0, 2.05319162663775882187e0, 1.0),
)
_FAR = (
    (2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3, 2.65321895265761230930e-2,
     2.96560571828504891230e-1, 1.78482653991729133580e0, 5.46378491116411436990e0, 6.65790464350110377720e0),
    (2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5, 7.86869131145613259100e-4,
     1.48753612908506148525e-2, 1.36929880922735805310e-1, 5.99832206555887937690e-1, 1.0),
)


def _rational(x: Column, coefficients: Sequence[Sequence[float]]) -> Column:
    over, under = (reduce(lambda sum_, c: sum_ * x + F.lit(c), rest, F.lit(first)) for first, *rest in coefficients)
    return over / under


def normal_quantile(p: Column) -> Column:
    """The value that a standard normal variable stays below with probability ``p``; NaN outside (0, 1)."""
    off = p - 0.5
    depth = F.sqrt(-F.log(F.least(p, 1 - p)))
    tail = F.when(depth <= 5, _rational(depth - 1.6, _TAIL)).otherwise(_rational(depth - 5, _FAR))
    found = F.when(F.abs(off) <= 0.425, off * _rational(0.180625 - off * off, _MIDDLE)).otherwise(F.signum(off) * tail)
    return F.when((p > 0) & (p < 1), found).otherwise(F.lit(float("nan")))
