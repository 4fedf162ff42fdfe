"""Numeric column expressions: rounding, guarded ratios and p-values.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.  None of them raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to even.

    Scales, applies ``rint`` (IEEE round-half-even) and scales back, which
    matches NumPy's ``round`` on binary doubles; ``bround`` rounds the exact
    decimal expansion instead and disagrees on values such as 0.125000001.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def safe_div(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_inf(num, den) -> Column:
    """``num / den`` with +inf for a zero denominator, -inf if ``num`` is negative."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return (
        F.when(d.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / F.when(d != 0, d))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )


def erfc(c) -> Column:
    """Complementary error function, from the Commons Math library bundled with Spark."""
    x = _col(c).cast("double")
    return F.when(
        x.isNotNull(),
        F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                        F.lit("erfc"), x).cast("double"),
    )


def regularized_beta(x, a, b) -> Column:
    """Regularised incomplete beta function I_x(a, b) (Commons Math)."""
    xx, aa, bb = (_col(v).cast("double") for v in (x, a, b))
    return F.when(
        xx.isNotNull() & aa.isNotNull() & bb.isNotNull(),
        F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"),
                        F.lit("regularizedBeta"), xx, aa, bb).cast("double"),
    )


def normal_two_sided_p(z) -> Column:
    """Two-sided p of a standard normal statistic: min(1, erfc(|z| / sqrt 2))."""
    zz = _col(z)
    return F.when(zz.isNotNull(), F.least(F.lit(1.0), erfc(F.abs(zz) / F.sqrt(F.lit(2.0)))))


def pearson_r(y, x) -> Column:
    """Pearson r over rows where both sides are non-null; NULL if either is constant.

    Built from ``regr_sxy / sqrt(regr_sxx * regr_syy)`` so a constant column
    gives NULL instead of a divide-by-zero error, and r is clamped to [-1, 1].
    """
    yy, xx = _col(y).cast("double"), _col(x).cast("double")
    sxy = F.regr_sxy(yy, xx)
    den = F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx))
    r = F.try_divide(sxy, F.when(den > 0, den))
    # least/greatest skip NULLs, so clamp only a defined r.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def t_test_p_from_r(r, n) -> Column:
    """Two-sided p of Pearson r under Student's t with n - 2 degrees of freedom.

    Uses p = I_{1 - r^2}((n - 2) / 2, 1 / 2), which equals the t-distribution
    tail of t = r * sqrt((n - 2) / (1 - r^2)).
    """
    rr, nn = _col(r).cast("double"), _col(n).cast("double")
    return F.when(rr.isNotNull() & (nn > 2),
                  F.when(F.abs(rr) >= 1.0, F.lit(0.0))
                  .otherwise(regularized_beta(1.0 - rr * rr, (nn - 2.0) / 2.0, F.lit(0.5))))
