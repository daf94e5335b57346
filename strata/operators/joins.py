"""Joins of the star schema.

All warehouse joins are left outer equi-joins: unmatched rows survive with
NULLs, NULL keys never match and every matching pair gives a row.  Text keys are
compared in folded form (upper case, trailing spaces removed).

Dimension lookups broadcast the dimension only after its row count has been
checked against a bound; beyond it the join stays a shuffle join, where adaptive
execution splits partitions made large by a hot key on the fact side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows, after projecting the join columns) that is broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``row_limit`` rows.

    The count is a separate job, so pass a frame that is stored or checkpointed.
    """
    return df.limit(row_limit + 1).count() <= row_limit


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when :func:`fits_broadcast` allows it."""
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


def possible_matches(df: DataFrame, column: str, keys: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, and where these are too many to broadcast, a few others.

    ``keys`` has one column and is stored.  Beyond the limit its values are marked in a bitmap of 16 bits for each, so that
    a join that follows shuffles hardly any row without a match.
    """
    key, n = F.col(keys.columns[0]), keys.count()
    if n <= row_limit:
        return df.join(F.broadcast(keys.select(key.alias("__strata_key"))), F.col(column) == F.col("__strata_key"), "left_semi")

    def place(value: Column) -> tuple[Column, Column]:
        """The number of a 64-bit part of the bitmap, and the bit in it."""
        spread = F.xxhash64(value)
        return F.pmod(F.shiftright(spread, 6), F.lit(n // 4 + 1)), spread.bitwiseAND(F.lit(63)).cast("int")

    part, bit = place(key)
    marks = keys.where(key.isNotNull()).groupBy(part.alias("__strata_part")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__strata_bits"))
    part, bit = place(F.col(column))
    return df.join(F.broadcast(marks), (part == F.col("__strata_part")) & (F.getbit("__strata_bits", bit) == 1), "left_semi")


def left_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Left outer join on ``left_key == right_key``; the key columns are not kept."""
    lk, rk = "__strata_lk", "__strata_rk"
    r = right.withColumn(rk, right_key)
    return left.withColumn(lk, left_key).join(r, F.col(lk) == F.col(rk), "left").drop(lk, rk)


def left_join_hot_right(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Left outer join that stays balanced when one key holds a large share of ``right``.

    Adaptive execution can split an oversized partition of either side of an
    inner join, but only the left side of a left outer join.  So the matches are
    an inner join, and the left rows without a match are found against the
    distinct right keys (one row per key, combined map-side) and padded with
    NULLs.  The result equals ``left`` LEFT JOIN ``right``: every matching pair,
    plus each unmatched left row once.
    """
    lk, rk = "__strata_lk", "__strata_rk"
    l = left.withColumn(lk, left_key)
    r = right.withColumn(rk, right_key)
    matched = l.join(r, F.col(lk) == F.col(rk), "inner")
    keys = r.select(F.col(rk).alias("__strata_key")).where(F.col("__strata_key").isNotNull()).distinct()
    unmatched = l.join(keys, F.col(lk) == F.col("__strata_key"), "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in r.schema.fields]
    return matched.unionByName(unmatched.select("*", *padding)).drop(lk, rk)
