"""Compare two replicas of web archives and find damaged records without comparing every record.

Each record's bytes are hashed.  An archive's records form a tree by offset: a
node covers a range of offsets and hashes its children in order, up to one root
for the archive.  Equal roots prove equal archives; where they differ, only the
differing branches are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved

LEAF_BITS = 16  # the lowest ranges cover 2 ** 16 bytes
FANOUT_BITS = 4  # and each range above covers 2 ** 4 of those below


def payload_hash(payload: Column) -> Column:
    """Hash of a record's bytes; a NULL payload differs from an empty one."""
    return F.when(payload.isNull(), "missing").otherwise(F.sha2(payload.cast("binary"), 256))


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``hash`` of each record: its own ``hash`` if it has one, else that of its ``payload``."""
    known = F.col("hash") if "hash" in records.columns else payload_hash(F.col("payload"))
    return records.select("archive", "offset", known.alias("hash"))


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """``archive``, ``node``, ``hash`` for each level, from the records (whose node is the offset) up to the roots (node 0)."""
    tree = [saved(record_hashes(records).groupBy("archive", F.col("offset").alias("node"))
                  .agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash")))]
    for level in range(levels):
        node = F.shiftright("node", LEAF_BITS if level == 0 else FANOUT_BITS)
        if level == levels - 1:
            node = F.lit(0).cast("bigint")
        child = F.struct("node", "hash")
        tree.append(saved(tree[-1].groupBy("archive", node.alias("up")).agg(F.sort_array(F.collect_list(child)).alias("below"))
                          .select("archive", F.col("up").alias("node"), F.sha2(F.array_join(F.transform(
                              "below", lambda c: F.concat_ws(":", c["node"], c["hash"])), ","), 256).alias("hash"))))
    return tree


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``damage``: ``changed``, ``missing`` or ``extra`` in the replica.

    Both tables have ``archive``, ``offset`` and ``payload``, or its ``hash``; rows without archive or offset
    cannot be located and are ignored.  Records repeated at one offset count as one with all their payloads.
    """
    known = "archive is not null and offset is not null"
    original, replica = original.where(known), replica.where(known)
    last = max(r.agg(F.max("offset")).first()[0] or 0 for r in (original, replica))
    levels = 2 + max(0, -(-(int(last).bit_length() - LEAF_BITS) // FANOUT_BITS))
    trees = list(zip(hash_tree(original, levels), hash_tree(replica, levels)))
    suspects = None
    for level in range(levels, -1, -1):
        a, b = trees[level]
        if suspects is not None:
            up = F.lit(0).cast("bigint") if level == levels - 1 else F.shiftright("node", LEAF_BITS if level == 0 else FANOUT_BITS)
            a, b = (t.withColumn("up", up).join(suspects, ["archive", "up"], "left_semi").drop("up") for t in (a, b))
        both = a.withColumnRenamed("hash", "ours").join(b.withColumnRenamed("hash", "theirs"), ["archive", "node"], "full")
        differing = both.where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspects = saved(differing.select("archive", F.col("node").alias("up"), F.when(F.col("theirs").isNull(), "missing").when(
            F.col("ours").isNull(), "extra").otherwise("changed").alias("damage")))
    return suspects.select("archive", F.col("up").alias("offset"), "damage")
