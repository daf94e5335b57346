"""Text expressions and small helpers shared by the operators of this package."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import ensure_checkpoint_dir

#: The characters that separate words: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
HAS_WORD = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL, empty or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def shingles(word_list: Column, size: int = 5) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order and with repeats.

    A shorter text gives one hash of all its words, and no words give none.
    """
    n = F.size(word_list)
    hashed = F.transform(word_list, lambda w, i: F.xxhash64(w, *[F.get(word_list, i + k) for k in range(1, size)]))
    return F.slice(hashed, F.lit(1), F.greatest(F.least(n, F.lit(1)), n - (size - 1)))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the folder the cluster shares for checkpoints, and read back.

    Lineage ends at the files, so a lost executor costs no recomputation of what
    led to them.  The files stay until the folder's owner clears it, because
    results may still read them.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``; those without an id stay."""
    ids = saved(dropped.select("doc_id").where(F.col("doc_id").isNotNull()).distinct())
    return documents.join(bounded_broadcast(ids), "doc_id", "left_anti").select(*documents.columns)
