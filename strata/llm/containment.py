"""Find short texts inside long ones by MinHash, and verify them by exact shingle containment.

A long text's shingle hashes fall into bins, equal ranges of hash values, and its
MinHash sketch is the smallest hash of each bin.  A short text is retrieved when
any of its shingles is in the sketch.  The number of bins follows the long text's
size, a power of two for each size class, so that a shingle is as likely to be
its bin's smallest in a long text as in a short one.  :func:`bin_load` picks
the load that lets no more than ``miss`` of the texts to be found slip through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import words
from strata.operators.joins import bounded_broadcast

#: Share of a short text's shingles that must occur for it to count as contained.
CONTAINED = 0.8
SHINGLE_WORDS = 5


def bin_load(fewest_shingles: int, miss: float = 1e-4) -> float:
    """The most shingles per bin at which a text with ``fewest_shingles``, of which
    :data:`CONTAINED` occur, is missed with a probability of at most ``miss``.

    With ``x`` shingles per bin on average, one of them is its bin's smallest with probability ``(1 - exp(-x)) / x``.
    """
    shared = max(1, math.ceil(CONTAINED * fewest_shingles - 1e-9))
    load = 4.0
    while load > 1e-6 and (1 - (1 - math.exp(-load)) / load) ** shared > miss:
        load *= 0.9
    return load


def sketch(texts: DataFrame, load: float | Column) -> DataFrame:
    """Replace the array ``hashes`` by ``hash``, a row for the smallest hash of each bin."""
    n = F.greatest(F.size("hashes"), F.lit(1))
    # 2 ** bits bins: shifting a hash by the other bits gives its bin.
    shift = (64 - F.least(F.greatest(F.ceil(F.log2(n / load)), F.lit(1)), F.lit(62))).cast("int")
    kept = [c for c in texts.columns if c != "hashes"]
    binned = texts.select(*kept, F.sort_array("hashes").alias("sorted"), shift.alias("shift"))
    return binned.select(*kept, F.explode(F.expr(
        "filter(sorted, (h, i) -> i = 0 or shiftrightunsigned(h, shift) != shiftrightunsigned(sorted[i - 1], shift))"
    )).alias("hash"))


def shingle_texts(word_list: Column) -> Column:
    """The distinct shingles themselves; a text of fewer words is one shingle."""
    n = F.size(word_list)
    starts = F.sequence(F.lit(1), F.greatest(n - SHINGLE_WORDS + 1, F.lit(1)))
    return F.when(n > 0, F.array_distinct(F.transform(
        starts, lambda i: F.array_join(F.slice(word_list, i, F.lit(SHINGLE_WORDS)), " ")))).otherwise(F.array().cast("array<string>"))


def short_texts(texts: DataFrame, name: str) -> DataFrame:
    """``name``, ``shingle``, ``shingles`` (their number): a row for each distinct shingle of each text.

    Texts with the same ``name`` are one text; texts without words are left out.
    """
    parts = texts.select(F.col(name), F.explode(shingle_texts(words(F.lower(F.col("text"))))).alias("shingle")).distinct()
    return parts.join(parts.groupBy(name).agg(F.count("*").alias("shingles")), name)


def contained(pieces: DataFrame, shorts: DataFrame, name: str) -> DataFrame:
    """How much of each short text the candidate pieces hold, where it is at least :data:`CONTAINED`.

    ``pieces`` has key columns and ``words``; the result has the keys, ``name`` and ``containment``.
    """
    keys = [c for c in pieces.columns if c != "words"]
    parts = pieces.select(*keys, F.explode(shingle_texts(F.col("words"))).alias("shingle"))
    found = (parts.join(bounded_broadcast(shorts), "shingle").groupBy(*keys, name)
             .agg(F.count_distinct("shingle").alias("found"), F.max("shingles").alias("shingles")))
    return (found.withColumn("containment", F.col("found") / F.col("shingles"))
            .where(F.col("containment") >= CONTAINED).select(*keys, name, "containment"))
