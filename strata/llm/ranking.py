"""Document quality learnt from preference pairs.

A Bradley-Terry model: the chance that one document is preferred to another is the
logistic function of the difference of their scores, and a score is a weighted
sum of text measures.  Weights come from pairs of a good and a bad labelled
document, by logistic loss on the differences of their measures.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved, without
from strata.llm.text_quality import text_measures
from strata.operators.joins import bounded_broadcast
from strata.operators.sequence import dense_sequence

#: The score at which a document counts as good.
CUTOFF = 0.3


def _features() -> list[Column]:
    """Shares and lengths on scales where one weight each is enough."""
    def share(part: str, whole: str = "n_words") -> Column:
        return F.least(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)), F.lit(1.0))

    length = F.coalesce(F.try_divide(F.col("word_chars"), F.col("n_words")), F.lit(0.0))
    return [F.sqrt(share("n_repeat_words")), F.sqrt(share("n_symbols")), F.sqrt(share("n_capitals", "word_chars")),
            F.sqrt(share("n_marks")), F.log1p("n_words"), F.log1p(length), F.sqrt(share("n_dup_lines", "n_lines")),
            share("n_distinct")]


@dataclass
class Ranking:
    """``weights`` of the features, and the raw score ``level`` below which documents are rejected, with its ``scale``."""

    weights: list[float]
    level: float
    scale: float

    def score(self, features: Column) -> Column:
        """From 0 to 1; :data:`CUTOFF` at the rejection level."""
        raw = sum((features[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-((raw - self.level) / self.scale + float(np.log(CUTOFF / (1 - CUTOFF))))))


def _preferences(taught: DataFrame, n_good: int, n_bad: int, partners: int) -> DataFrame:
    """``difference`` of the features of a good and a bad row.  Every row takes part, each of the more frequent kind
    with as many ``partners``, which follow each other in the order of hashed ids."""
    good, bad = (dense_sequence(taught.where(F.col("quality") == kind).select(F.xxhash64("doc_id").alias("place"), "features"), ["place"], "n")
                 for kind in (1, 0))
    many, few, sign = (good, bad, 1) if n_good >= n_bad else (bad, good, -1)
    size = min(n_good, n_bad)
    sought = F.explode(F.sequence(F.lit(0), F.lit(min(partners, size) - 1)))
    many = many.select("features", "n", sought.alias("k")).select("features", ((F.col("n") + F.col("k")) % size + 1).alias("n"))
    few = few.select(F.col("features").alias("others"), "n")
    return many.join(bounded_broadcast(few), "n").select(F.zip_with("features", "others", lambda x, y: sign * (x - y)).alias("difference"))


def _quantile(values: DataFrame, share: float, n: int) -> float:
    """The value of the only column below which that share of all ``n`` rows lies, between the two nearest ones."""
    at = share * (n - 1)
    low = min(int(at), n - 1)
    near = sorted(r[0] for r in dense_sequence(values, values.columns, "n").where(F.col("n").isin(low + 1, low + 2)).collect())
    return near[0] + (near[-1] - near[0]) * (at - low)


def _newton_sums(pairs: DataFrame, w: np.ndarray) -> np.ndarray:
    """Gradient and curvature of the logistic loss, summed over all pairs."""
    def in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(w) * (len(w) + 1))
        for batch in batches:
            x = batch.to_numpy()
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            total += np.concatenate([x.T @ (p - 1), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])
        yield pd.DataFrame({"sums": [total]})

    return np.sum([r[0] for r in pairs.mapInPandas(in_task, "sums array<double>").collect()], axis=0)


def fit_ranking(taught: DataFrame, partners: int = 8, penalty: float = 1e-3) -> Ranking:
    """Fit weights on all rows of ``doc_id``, ``features`` and ``quality`` by Newton's method, each step a sum over all pairs.

    The rejection level is the quantile of the scores at the share of bad rows.
    Without rows of both kinds no pair can teach anything: all weights are zero and
    every document scores above :data:`CUTOFF`.
    """
    width = len(_features())
    counts = dict(taught.groupBy("quality").count().collect())
    n_good, n_bad = counts.get(1, 0), counts.get(0, 0)
    if not n_good or not n_bad:
        return Ranking([0.0] * width, -1.0, 1.0)
    spread = np.array(taught.agg(*[F.stddev_pop(F.col("features")[i]) for i in range(width)]).first()) + 1e-6
    pairs = saved(_preferences(taught, n_good, n_bad, partners).select(*[
        (F.col("difference")[i] / float(spread[i])).alias(f"d{i}") for i in range(width)]))
    n_pairs, w = pairs.count(), np.zeros(width)
    for _ in range(50):
        sums = _newton_sums(pairs, w) / n_pairs
        curve = sums[width:].reshape(width, width) + penalty * np.eye(width)
        step = np.linalg.solve(curve, sums[:width] + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    weights = (w / spread).tolist()
    scores = saved(taught.select(sum((F.col("features")[i] * x for i, x in enumerate(weights)), F.lit(0.0)).alias("raw")))
    n = n_good + n_bad
    return Ranking(weights, _quantile(scores, n_bad / n, n), scores.agg(F.stddev_pop("raw")).first()[0] / 4 + 1e-9)


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by checksum, that no label is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better documents), ``predicted`` (1 if good).

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0; rows with NULLs are ignored).  The model is fitted
    on all labelled documents that are not held out.
    """
    rows = saved(text_measures(documents).select("doc_id", F.array(*_features()).alias("features")))
    taught = labels.where("quality in (0, 1)").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    ranking = fit_ranking(saved(rows.join(taught, "doc_id")))
    score = ranking.score(F.col("features"))
    return (rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= CUTOFF).cast("int")))


def drop_rejected(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the ranking does not reject."""
    return without(documents, score_documents(documents, labels).where("predicted = 0"))
