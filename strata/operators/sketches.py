"""Approximate aggregates with stated error bounds.

* :func:`approx_distinct` estimates distinct counts per group with theta sketches.
  A sketch has a fixed maximum size and merges map-side, so nothing proportional
  to a group's size is shuffled, and it is exact for small groups.
* :func:`approx_quantiles` uses Spark's Greenwald-Khanna ``percentile_approx``;
  with accuracy ``A`` the rank error is at most ``1/A`` of the group's rows.
* :func:`frequent_values` finds values covering at least a share of all rows.
  The per-value counts combine map-side, so even a value on a third of all rows
  costs one partial count per input task; the counts are exact, which is within
  any stated error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches keep up to 2 ** 16 hashed values: exact below that, about 0.4% standard error above.
SKETCH_SIZE = 16


def approx_distinct(df: DataFrame, groups: Sequence[str], value: str, name: str, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per group: ``lines`` (exact row count) and ``name``, the estimated number of distinct non-NULL ``value``s."""
    return (df.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("lines"), F.theta_sketch_agg(value, sketch_size).alias("__sketch"))
            .select(*groups, "lines", F.theta_sketch_estimate("__sketch").cast("bigint").alias(name)))


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: ``lines`` and one column per named quantile of ``value`` (NULLs left out)."""
    probs = list(quantiles.values())
    data_type = df.schema[value].dataType
    agg = (df.where(F.col(value).isNotNull())
           .groupBy(*groups)
           .agg(F.count(F.lit(1)).alias("lines"),
                F.percentile_approx(value, probs, accuracy).alias("__q")))
    return agg.select(*groups, "lines",
                      *[F.col("__q")[i].cast(data_type).alias(n) for i, n in enumerate(quantiles)])


def frequent_values(df: DataFrame, key: Column, spelling: str, min_share: float) -> DataFrame:
    """Values of ``key`` on at least ``min_share`` of all rows: the smallest
    ``spelling`` of the group, its ``lines`` and ``share``."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.groupBy(key.alias("__k"))
              .agg(F.min(spelling).alias(spelling), F.count(F.lit(1)).alias("lines")))
    share = F.col("lines").cast("double") / total.cast("double")
    return counts.where(share >= min_share).select(spelling, "lines", share.alias("share"))
