"""Text helpers for the reference SQL kept beside each job.

The reference SQL is DuckDB SQL over the raw tables registered as views under their own names.
Rounded ratios are computed from integers, ``(2|a|p + b) // (2b)`` with the sign applied after,
so exact halves round away from zero without passing through floating point.
"""

from __future__ import annotations


def rdiv(a: str, b: str, digits: int) -> str:
    """Exact a / b of integer expressions, rounded half away from zero, as a decimal; NULL if b = 0."""
    p = 10 ** digits
    unit = "1" if digits == 0 else "0." + "0" * (digits - 1) + "1"
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(sign({a}) * ((2 * abs({a}) * {p} + ({b})) "
            f"// (2 * ({b}))) AS DECIMAL(38,0)) * {unit} END)")


def cents(expr: str, scale: int = 2) -> str:
    """A decimal expression of the given scale as an exact integer."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def dmean(expr: str, scale: int, digits: int, where: str | None = None) -> str:
    """Exact mean of a decimal (or integer, scale 0) expression, rounded to ``digits``."""
    x = f"CASE WHEN {where} THEN {expr} END" if where else expr
    return rdiv(f"sum({cents(x, scale)})", f"count({x}) * {10 ** scale}", digits)
