"""Turn a raw corpus into a training mix, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, line_dedup, mixing, ranking, simhash
from strata.llm.queries import table
from strata.llm.text import saved


def keep_good_documents(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    return ranking.drop_rejected(documents, table(spark, source_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents made of nothing else."""
    return line_dedup.drop_repeated_lines(documents)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(documents, shingle_words=3, max_distance=2)


def drop_leaked_benchmarks(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(documents, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the mix draws from, with the words to take from each."""
    return mixing.draw(documents)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, writing what each one keeps before the next reads it.

    Each document comes once and whole.  The texts have the target weights only after
    each is repeated or cut to the number of words in ``taken``.
    """
    documents = table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        documents = saved(stage(spark, documents, source_dir))
    return STAGES[-1][1](spark, documents, source_dir)
