"""Similarity formulas over exact pair moments.

For a pair of items (A, B), ``x`` and ``y`` are the ratings given by the ``n``
users who rated both.  The sums are exact 64-bit integers; each is cast to
double once and the formulas keep this order of operations:

    den     = sqrt(n*sxx - sx*sx) * sqrt(n*syy - sy*sy)
    pearson = 0 when den == 0, else (n*sxy - sx*sy) / den
    cosine  = -1 when n == 1, else sxy / (sqrt(sxx) * sqrt(syy)), NULL when that divisor is 0
    jaccard = n / (n_a + n_b - n), NULL when a count is NULL or the divisor is 0

Pearson is 0 rather than undefined for a single co-rater or a constant side,
and cosine of a single co-rater is -1, meaning "too little data".  Scores are
not clamped, so rounding can give values such as 1.0000000000000002.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def pearson(n="n", sx="sx", sy="sy", sxx="sxx", syy="syy", sxy="sxy") -> Column:
    n_, sx_, sy_, sxx_, syy_, sxy_ = (_d(c) for c in (n, sx, sy, sxx, syy, sxy))
    den = F.sqrt(n_ * sxx_ - sx_ * sx_) * F.sqrt(n_ * syy_ - sy_ * sy_)
    return F.coalesce(F.try_divide(n_ * sxy_ - sx_ * sy_, den), F.lit(0.0))


def cosine(n="n", sxx="sxx", syy="syy", sxy="sxy") -> Column:
    n_col = F.col(n) if isinstance(n, str) else n
    sxx_, syy_, sxy_ = (_d(c) for c in (sxx, syy, sxy))
    return F.when(n_col == 1, F.lit(-1.0)).otherwise(F.try_divide(sxy_, F.sqrt(sxx_) * F.sqrt(syy_)))


def jaccard(n="n", n_a="n_a", n_b="n_b") -> Column:
    n_, a_, b_ = (_d(c) for c in (n, n_a, n_b))
    return F.try_divide(n_, a_ + b_ - n_)
