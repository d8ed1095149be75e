"""Ratios round half away from zero, exactly; special functions match the standard library."""

import math
from decimal import ROUND_HALF_UP, Decimal, localcontext
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaklens.functions import numeric
from leaklens.functions.numeric import ratio
from leaklens.operators import uncertainty


@pytest.mark.parametrize("digits", [2, 4])
def test_ratio_matches_exact_arithmetic(spark, digits):
    pairs = [(50, 101), (1, 274), (1, 8), (-1, 8), (5, 0), (None, 3), (3, None), (0, 7), (123456789, 1000), (2, 3)]
    pairs += [(n, d) for n in range(1, 60, 7) for d in range(1, 1200, 13)]
    rows = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n bigint, d bigint")
    got = {r.i: r.q for r in rows.select("i", ratio("n", "d", digits).alias("q")).collect()}
    with localcontext() as exact:
        exact.prec = 60
        for i, (n, d) in enumerate(pairs):
            want = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP) if n is not None and d else None
            assert got[i] == want, (n, d)


def test_normal_quantile_needs_no_python_and_matches(spark):
    probabilities = [1e-300, 1e-12, 1e-4, 0.05, 0.074, 0.075, 0.3, 0.5, 0.7, 0.925, 0.93, 0.999, 1 - 1e-12]
    table = spark.createDataFrame([(p,) for p in [*probabilities, 0.0, 1.0, -1.0]], "p double")
    found = table.select("p", numeric.normal_quantile(F.col("p")).alias("z"))
    for p, z in found.collect():
        assert abs(z - NormalDist().inv_cdf(p)) < 1e-9 if 0 < p < 1 else math.isnan(z)
    assert "Python" not in found._jdf.queryExecution().toString()


def test_log_gamma_matches():
    x = np.array([1e-3, 0.5, 1.0, 2.0, 3.7, 9.99, 10.0, 500.0])
    assert np.allclose(uncertainty.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-13, atol=1e-13)
