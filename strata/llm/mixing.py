"""Mix sources to target weights: how many words to take from each document.

The mix is dealt in blocks of equally many words.  Every output shard holds the
same number of blocks, and Sainte-Lague apportionment (each next block to the
source with the highest quotient target / (2 * blocks so far + 1)) gives each
source a whole number of blocks in it.  A source's documents are laid end to end
in a seeded order, its blocks are read from there, starting over at the end, and a
document's share is what the blocks cover of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import saved, words
from strata.operators.joins import bounded_broadcast

_BUCKET_BITS = 12  # a source's documents are summed in so many (as a power of two) parts


def cyclic_weights(position: Column, cycle: tuple[int, ...] = (3, 1, 2)) -> Column:
    """The weight of the source at a 1-based ``position`` when ``cycle`` repeats."""
    return F.element_at(F.array(*map(F.lit, cycle)), ((position - 1) % len(cycle) + 1).cast("int"))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``share`` times all words divided by ``weight``, at most
    ``max_repeats`` times ``source_size``; what a source cannot take goes to the others by weight.

    Sources are capped in order of ``source_size / weight``, so one sorted pass finds the final level.
    """
    everything, before = Window.partitionBy(), Window.orderBy("ratio", "key").rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * max_repeats
    ranked = (sources.withColumn("ratio", cap / F.col("weight"))
              .withColumn("wanted", F.sum("source_size").over(everything) * share)
              .withColumn("weights", F.sum("weight").over(everything))
              .withColumn("full", F.col("ratio") * (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0)))
                          <= F.col("wanted") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), cap).otherwise(0.0)).over(everything)
    open_weights = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return ranked.withColumn("target", F.when(F.col("full"), cap).otherwise(F.col("weight") * F.try_divide(left, open_weights))
                             ).drop("ratio", "wanted", "weights", "full")


def apportion(parties: DataFrame, seats: Column) -> DataFrame:
    """Add ``blocks``: ``seats`` shared out by ``target`` with the Sainte-Lague method.

    The rounded shares at a divisor that cannot give too many are part of the
    result; the few blocks left go to the highest quotients that follow.
    """
    everything = Window.partitionBy()
    total, n = F.sum("target").over(everything), F.sum(F.when(F.col("target") > 0, 1).otherwise(0)).over(everything)
    begun = (parties.withColumn("seats", seats).withColumn("total", total).withColumn("n", n)
             .withColumn("first", F.floor(F.coalesce(F.try_divide(
                 F.col("target") * F.greatest(F.col("seats") - F.col("n") / 2, F.lit(0)), F.col("total")), F.lit(0))
                 + F.when((F.col("target") > 0) & (F.col("seats") > F.col("n") / 2), 0.5).otherwise(0.0)))
             .withColumn("rest", F.col("seats") - F.sum("first").over(everything)))
    more = F.when(F.col("target") > 0, F.ceil(F.col("target") * F.col("n") / F.col("total")) + 1).otherwise(0)
    won = (begun.select("key", "target", "rest", "first", F.posexplode(F.array_repeat(F.lit(0), more.cast("int"))))
           .withColumn("place", F.row_number().over(Window.orderBy(
               (F.col("target") / (2 * (F.col("first") + F.col("pos")) + 1)).desc(), F.col("target").desc(), "key")))
           .where("place <= rest").groupBy("key").agg(F.count("*").alias("won")))
    return (begun.join(won, "key", "left").withColumn("blocks", F.col("first") + F.coalesce("won", F.lit(0)))
            .drop("seats", "total", "n", "first", "rest", "won"))


def mix(documents: DataFrame, weights=cyclic_weights, share: float = 1.5, max_repeats: int = 2,
        block_words: int = 32, shards: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` (words wanted from
    the source), ``blocks`` (the source's blocks in each shard), ``taken`` (words to take from the document).

    ``weights`` turns a source's position by name (from 1, NULL last) into its
    weight.  ``share`` is the size of the mix as a part of all words;
    ``max_repeats`` bounds the mix at so many times a document.  The catalogue of
    sources is taken to be small; a source may hold any part of the documents.
    Documents without words take nothing.  The same input gives the same result.
    """
    sizes = saved(documents.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
        F.size(words(F.col("text"))).cast("bigint").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")))
    sizes = sizes.withColumn("bucket", F.shiftrightunsigned("draw", 64 - _BUCKET_BITS))
    parts = saved(sizes.groupBy("key", "source", "bucket").agg(F.sum("size").alias("part")))
    sources = parts.groupBy("key", "source").agg(F.sum("part").alias("source_size"))
    sources = sources.withColumn("weight", weights(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    per_shard = F.round(F.sum("target").over(Window.partitionBy()) / (block_words * shards))
    quotas = apportion(source_targets(sources, share, max_repeats), per_shard).withColumn(
        "mixed", F.least(F.col("blocks") * block_words * shards, F.col("source_size") * max_repeats).cast("bigint"))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("offset", F.coalesce(F.sum("part").over(before), F.lit(0)))
             .join(quotas.drop("source"), "key").drop("part"))
    inside = Window.partitionBy("key", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("end", F.sum("size").over(inside)).join(parts.drop("source"), ["key", "bucket"])
    start = F.col("offset") + F.col("end") - F.col("size")
    rounds, rest = F.expr("mixed div greatest(source_size, 1)"), F.col("mixed") % F.greatest("source_size", F.lit(1))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select("doc_id", "size", "source", "source_size", "target", "blocks", taken.cast("bigint").alias("taken"))


def draw(documents: DataFrame, **settings) -> DataFrame:
    """The documents that :func:`mix` takes words from, with ``size`` and ``taken`` added.

    A reader of the mix repeats or cuts each text to ``taken`` words.  Columns of
    the input with these two names are replaced; documents without an id cannot be drawn.
    """
    shares = saved(mix(documents, **settings).where("taken > 0").select("doc_id", "size", "taken").dropDuplicates(["doc_id"]))
    return documents.drop("size", "taken").join(bounded_broadcast(shares), "doc_id")
