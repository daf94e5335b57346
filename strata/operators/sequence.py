"""Order-dependent operators that scale past one partition.

``ROW_NUMBER() OVER (ORDER BY ...)`` without ``PARTITION BY`` makes Spark move
the whole table into a single task.  :func:`dense_sequence` gives the same gap-free
numbering with a range-partitioned sort instead:

1. the rows are range-partitioned and sorted on the requested order, extended by
   every column and a row id so that the order is total and even a single hot
   value (or thousands of identical rows) is spread over many partitions;
2. each row gets its position inside its partition, and the sorted result is
   checkpointed so both passes below see exactly the same partitions;
3. per-partition row counts (one number per partition, bounded by the
   partition count) are turned into running offsets, which each row adds to its
   position: a projection, with no further shuffle or join.

:func:`next_in_order` builds ``LEAD`` on top of it: the following row of a group
is the row numbered one higher, found with an equi-join on a unique key, which
cannot be skewed however large one group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir, reliable_checkpoint, shuffle_partitions

_POS = "__strata_pos"
_RID = "__strata_rid"
_PART = "__strata_part"
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _as_sort(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def dense_sequence(df: DataFrame, order: Sequence[Column | str], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint) numbering the rows 1..N by ``order``.

    ``order`` holds column names (ascending, NULLs first) or sort expressions.
    Rows still tied after ``order`` are ordered by their remaining columns
    ascending with NULLs first, so the numbering is repeatable; only identical
    rows are interchangeable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    columns = df.columns
    full_order = ([_as_sort(c) for c in order]
                  + [F.col(c).asc_nulls_first() for c in columns]
                  + [F.col(_RID)])
    # The input is read twice (range-bound sampling, then the shuffle) and the
    # sorted result twice (checkpoint count, then checkpoint write): keep both
    # in memory/disk for the duration instead of recomputing them.
    tagged = df.withColumn(_RID, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    numbered = reliable_checkpoint(tagged.repartitionByRange(n, *full_order)
                                   .sortWithinPartitions(*full_order)
                                   .withColumn(_POS, F.monotonically_increasing_id())
                                   .drop(_RID))
    tagged.unpersist()
    part = F.shiftright(F.col(_POS), _PART_BITS)
    # Row counts per partition: at most ``n`` numbers, so they are brought to the
    # driver once and turned into running offsets held in a literal array.
    sizes = dict(numbered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for p in range(n):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    local = F.col(_POS) - F.shiftleft(part, _PART_BITS)
    return numbered.select(*columns, (offset + local + 1).cast("bigint").alias(name))


def next_in_order(df: DataFrame, group: Sequence[Column | str], order: Sequence[Column | str],
                  value: Column | str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the same group (``LEAD``), NULL for the last.

    Groups are equal ``group`` values (NULL forming a group of its own); rows are
    ordered by ``order`` and then by their remaining columns, as in
    :func:`dense_sequence`.
    """
    group_cols = [F.col(g) if isinstance(g, str) else g for g in group]
    keyed = df.select("*", *[g.alias(f"__strata_g{i}") for i, g in enumerate(group_cols)],
                      (F.col(value) if isinstance(value, str) else value).alias("__strata_v"))
    gnames = [f"__strata_g{i}" for i in range(len(group_cols))]
    seq = dense_sequence(keyed, [F.col(g).asc_nulls_first() for g in gnames] + list(order), "__strata_seq")
    following = seq.select(*[F.col(g).alias(g + "_n") for g in gnames],
                           (F.col("__strata_seq") - 1).alias("__strata_seq_n"),
                           F.col("__strata_v").alias(name))
    cond = [seq["__strata_seq"] == following["__strata_seq_n"]]
    cond += [seq[g].eqNullSafe(following[g + "_n"]) for g in gnames]
    return (seq.join(following, cond, "left")
            .select(*df.columns, name))



def rank_in_group(df: DataFrame, group: Sequence[str], value: str, name: str,
                  descending: bool = True) -> DataFrame:
    """Add ``name`` = ``RANK()`` of ``value`` within ``group`` (NULL values last;
    ties share a rank and the next rank skips).

    Rows are numbered once in the global order (group, then value); a row's rank
    is the number of the first row with its group and value minus the number of
    the first row of its group, plus one.  Both "first rows" are grouped minimums,
    which combine map-side, so a group holding most rows is never sorted in one
    task.
    """
    v = F.col(value)
    by_value = v.desc_nulls_last() if descending else v.asc_nulls_last()
    seq = dense_sequence(df, [F.col(g).asc_nulls_first() for g in group] + [by_value], "__strata_seq")
    keys = list(group) + [value]
    first_of_value = (seq.groupBy(*keys).agg(F.min("__strata_seq").alias("__strata_first_value"))
                      .select(*[F.col(c).alias(f"__v_{c}") for c in keys], "__strata_first_value"))
    first_of_group = (seq.groupBy(*group).agg(F.min("__strata_seq").alias("__strata_first_group"))
                      .select(*[F.col(c).alias(f"__g_{c}") for c in group], "__strata_first_group"))
    joined = seq.join(first_of_value, [F.col(c).eqNullSafe(F.col(f"__v_{c}")) for c in keys])
    joined = joined.join(first_of_group, [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in group])
    rank = (F.col("__strata_first_value") - F.col("__strata_first_group") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(name))
