"""The operators applied to whole tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import clustering, decontamination, jaccard_join, licences, line_dedup, manifest, mixing, ranking, secret_scan, simhash, surrogates, weak_supervision


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return ranking.score_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def document_quality_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether the voting rules keep it."""
    return weak_supervision.judge(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words to take from each document for a mix half as large again as the corpus."""
    return mixing.mix(table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "blocks")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, max_distance=2)


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.find_licences(table(spark, source_dir, "documents"), licences.templates(spark))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.leaked_items(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that repeat or nearly repeat an earlier line."""
    return line_dedup.repeated_lines(table(spark, source_dir, "documents"))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document, with counts and a checksum of those that the fixed patterns found."""
    found = secret_scan.find_secrets(table(spark, source_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.KINDS))
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(secret_scan.joined(base), 256).alias("base_sha256"),
                        secret_scan.joined(F.col("spans")).alias("spans"))


def documents_without_personal_data(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced; the secret key is an argument or the setting ``strata.surrogate.key``."""
    key = key or spark.conf.get("strata.surrogate.key", None)
    if not key:
        raise ValueError("set strata.surrogate.key: with a known key anyone can recompute the replacements")
    return surrogates.replace_personal_data(table(spark, source_dir, "documents"), key)


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof of every document in a Merkle manifest, tried with a third of the texts tampered with: A-Z in lower case."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return manifest.verify(table(spark, source_dir, "documents"),
                           F.when(tampered, manifest.in_lower_case(F.col("text"))).otherwise(F.col("text")))


def documents_sharing_shingles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingles of every document and the group that shares nine tenths of them from one document to the next."""
    return jaccard_join.near_duplicates(table(spark, source_dir, "documents"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every whole vector, with its distance to the centroid."""
    return clustering.cluster(table(spark, source_dir, "embeddings"))
