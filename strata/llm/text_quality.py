"""Measures of a text that tell prose from junk, in any language.

Shared by the ranking model and the voting rules; all are single-pass
expressions on the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import HAS_WORD, SPACES, bind, shingles, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows (given as hashes, in order) that occur twice or more."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    repeated = bind(pairs, lambda s: F.transform(
        F.filter(s, lambda p, i: same(p, F.get(s, i - 1)) | same(p, F.get(s, i + 1))), lambda p: p["i"]))
    covered = bind(F.sort_array(repeated), lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and, as counts of the whole text: ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in five-word windows that
    occur twice or more), ``n_lines`` (with a word), ``n_capitals``, ``n_marks`` (``!``)
    and ``n_distinct`` words.  A NULL text counts as empty, all zero.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = documents.select("doc_id", text.alias("text"), words(text).alias("words"),
                             F.filter(F.split(text, "\n", -1), lambda x: x.rlike(HAS_WORD)).alias("lines"))
    hashed = split.select("*", F.when(F.size("words") >= WINDOW, shingles(F.col("words"), WINDOW))
                          .otherwise(F.array().cast("array<bigint>")).alias("windows"))

    def count(c: Column | int) -> Column:
        return c.cast("bigint")

    def without_any(characters: str) -> Column:
        return F.length(F.translate("text", characters, ""))

    return hashed.select(
        "doc_id", count(F.size("words")).alias("n_words"), count(without_any(SPACES)).alias("word_chars"),
        count(F.length("text") - without_any(SYMBOLS)).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(_repeated_words(F.col("windows"))).alias("n_repeat_words"), count(F.size("lines")).alias("n_lines"),
        count(F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).alias("n_capitals"),
        count(F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit("")))).alias("n_marks"),
        count(F.size(F.array_distinct("words"))).alias("n_distinct"))
