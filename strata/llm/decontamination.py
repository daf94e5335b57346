"""Find benchmark items inside training documents, however long those are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.containment import SHINGLE_WORDS, bin_load, contained, short_texts, sketch
from strata.llm.text import saved, shingles, without, words
from strata.operators.joins import bounded_broadcast


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment``: documents with at least 0.8 of an item's five-word shingles.

    Words are compared in lower case.  Items of fewer than five words match only
    texts that consist of them; items and documents without words or id match nothing.
    """
    items = saved(short_texts(benchmark.where("item_id is not null"), "item_id"))
    fewest = items.agg(F.min("shingles")).first()[0] or 1
    # The hash that shingles() gives the same words, so that sketches can be looked up.
    known = items.select(shingles(F.split("shingle", " "), SHINGLE_WORDS)[0].alias("hash")).distinct()
    named = documents.where("doc_id is not null").select("doc_id", words(F.lower(F.col("text"))).alias("words"))
    hashed = named.select("doc_id", shingles(F.col("words"), SHINGLE_WORDS).alias("hashes"))
    candidates = saved(sketch(hashed, bin_load(fewest)).join(bounded_broadcast(known), "hash", "left_semi")
                       .select("doc_id").distinct())
    return contained(named.join(bounded_broadcast(candidates), "doc_id", "left_semi"), items, "item_id")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without(documents, leaked_items(documents, benchmark))
