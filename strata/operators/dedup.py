"""Keep one record per key.

The latest record per key is found with a grouped ``max`` over a struct whose
first fields are the ordering columns.  Unlike a ``ROW_NUMBER`` window, the
aggregate combines map-side, so a key holding a large share of all rows is
reduced inside every input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACK = "__strata_latest"


def latest_record(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` value: the row with the greatest ``order`` values.

    NULLs in an ordering column lose to any value.  Rows still tied are decided
    by the remaining columns, largest first, so the result is repeatable.  A
    NULL key forms a group like any other value; filter it out first if unwanted.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (df.groupBy(*keys)
            .agg(F.max(packed).alias(_PACK))
            .select(*[F.col(k) if k in keys else F.col(f"{_PACK}.{k}") for k in df.columns]))


def distinct_folded(df: DataFrame, column: str, key: Column) -> DataFrame:
    """Distinct values of ``column`` where values with equal ``key`` count as one;
    the smallest spelling in binary order represents the group.  NULL is one value."""
    return df.groupBy(key.alias("__strata_k")).agg(F.min(column).alias(column)).select(column)
