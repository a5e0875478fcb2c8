"""Aggregate expressions: exact interpolated quantiles and their helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def quantiles(value: str | Column, probs=QUARTILES) -> Column:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``, for small groups.

    An aggregate returning an array, one entry per probability. Partial
    aggregation keeps one count per distinct value, so its memory follows the
    number of distinct values of a group, not its rows. For groups of any size
    use :func:`chargewise.operators.ranking.group_quantiles`.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile(v, F.array(*[F.lit(float(p)) for p in probs]))


def approx_quantiles(value: str | Column, probs=QUARTILES, accuracy: int = 10_000) -> Column:
    """Quantiles from a bounded-memory sketch; rank error at most n / accuracy."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v, [float(p) for p in probs], accuracy)
