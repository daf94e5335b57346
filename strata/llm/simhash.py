"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of the 64-bit shingle hashes, set if over
half of the hashes have it.  Documents link when their fingerprints differ in at
most ``max_distance`` bits.

To find the links, fingerprints are cut into ``max_distance + 4`` blocks: close
pairs agree on at least four, so only fingerprints that share four blocks with
another one go on.  Those are compared through the fingerprints half-way between
them: two that differ in at most two bits are each one bit or less from a common
one.  Each is linked to the smallest fingerprint found there, so a group of
thousands of near copies gives a link per member instead of one per pair.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.text import saved, without

# Executors get this module's functions by value, so they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEED = 42
_AGREEING = 4  # blocks that close fingerprints share; more make chance meetings rarer
_CHUNK = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit number; zero if it has no words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(tokens))
    pieces = zip(starts[:len(tokens) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], _SEED) for s, e in pieces], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``bits``: every document's fingerprint as a signed 64-bit number."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", of(F.col("text").cast("string")).alias("bits"))


def _literal(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("bigint")


def _block_masks(max_distance: int) -> list[Column]:
    """Masks that keep all but ``max_distance`` of the blocks."""
    n = max_distance + _AGREEING
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_literal(sum(kept)) for kept in combinations(blocks, _AGREEING)]


def _half_way(bits: Column, max_distance: int) -> Column:
    """Keys that fingerprints share exactly if they differ in at most ``max_distance`` (1 or 2) bits."""
    ones = [_literal(1 << i) for i in range(64)]
    if max_distance == 1:
        return F.array(*[F.struct(F.lit(i).alias("bit"), bits.bitwiseOR(one).alias("key")) for i, one in enumerate(ones)])
    return F.array(*[F.struct(F.lit(-1).alias("bit"), key.alias("key")) for key in [bits, *[bits.bitwiseXOR(o) for o in ones]]])


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``bits``, ``least``: enough links between distinct fingerprints to connect all close pairs."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2 for fingerprints to be linked")
    keyed = prints.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(mask).alias("kept"))
        for i, mask in enumerate(_block_masks(max_distance))])).alias("block")).select("bits", "block.*")
    shared = keyed.groupBy("mask", "kept").agg(F.min("bits").alias("a"), F.max("bits").alias("b")).where("a < b")
    close = keyed.join(shared, ["mask", "kept"], "left_semi").select("bits").distinct()
    near = close.select("bits", F.explode(_half_way(F.col("bits"), max_distance)).alias("at")).select("bits", "at.*")
    least = near.groupBy("bit", "key").agg(F.min("bits").alias("least"), F.max("bits").alias("most")).where("least < most")
    return (near.join(least, ["bit", "key"]).select("bits", "least").distinct()
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("least"))).between(1, max_distance)))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``: the smallest
    ``doc_id`` that links of at most ``max_distance`` (0, 1 or 2) bits lead to.

    Texts without words have fingerprint zero and link like any other.  An empty
    table gives an empty result; a NULL ``doc_id`` is never chosen while its group
    has another.
    """
    prints = saved(fingerprints(documents, shingle_words))
    owners = prints.groupBy("bits").agg(F.min("doc_id").alias("owner"))
    if max_distance:
        grouped = components(links(owners.select("bits"), max_distance))
        owners = saved(owners.join(grouped, owners["bits"] == grouped["node"], "left")
                       .select("bits", "owner", F.coalesce("component", "bits").alias("component")))
        first = owners.groupBy("component").agg(F.min("owner").alias("component_id"))
        owners = owners.join(first, "component").select("bits", "component_id")
    else:
        owners = owners.withColumnRenamed("owner", "component_id")
    return prints.join(owners, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents, keeping of each group of near duplicates only the one with the smallest ``doc_id``."""
    return without(documents, near_duplicates(documents, shingle_words, max_distance).where("doc_id != component_id"))
