"""Quality filtering by rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good (1), bad (-1) or abstains (0).  No labels are needed:
expectation-maximisation over how often each combination of votes occurs
estimates how good texts and each kind of junk make every rule vote (Dawid and Skene,
1979), and a text is judged by the probability that it is good given all its
votes, not by whether it passes every rule.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved
from strata.llm.text_quality import text_measures


def _share(part: str, whole: str = "n_words") -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _unless(bad: Column) -> Column:
    """Rules that know one kind of junk: its absence says nothing, as there are others."""
    return F.when(bad, -1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes by rule name.  A rule abstains where its measure says little, as on short texts."""
    length = F.coalesce(F.try_divide(F.col("word_chars"), F.col("n_words")), F.lit(0.0))
    distinct = _share("n_distinct")
    return {
        "repeats": _unless(_share("n_repeat_words") > 0.2),
        "symbols": _unless(_share("n_symbols") > 0.1),
        "capitals": _unless(_share("n_capitals", "word_chars") > 0.3),
        "marks": _unless(_share("n_marks") > 0.1),
        "lines": _unless(_share("n_dup_lines", "n_lines") > 0.3),
        "word_length": F.when((length < 2.5) | (length > 15), -1).when((length > 3.5) & (length < 11), 1).otherwise(0),
        "vocabulary": F.when(F.col("n_words") < 40, 0).when(distinct < 0.2, -1).when(distinct > 0.35, 1).otherwise(0),
    }


def fit_votes(counts: Mapping[tuple[int, ...], int], rounds: int = 100, sure: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """The logarithms of how common good texts and each kind of junk are, and of how often they get each vote.

    The first class are the good texts, and for each rule there is a kind of junk that it may
    know alone, so rules that find different junk don't discredit each other.  The second
    result has a number for each class, rule and vote (bad, abstained, good).

    ``counts`` says how often each combination of votes occurred: at most three to
    the power of the number of rules.  The estimation starts from the guess that a
    text is bad if at least two rules say so.  What tells a rule that knows junk of its own from one
    that errs is how it votes on junk of other kinds: it errs on good texts no more often than there.
    One text of each class is added, so that all logarithms are finite.
    """
    votes, n = np.array(list(counts)), np.array(list(counts.values()), float)[:, None]
    cast = np.stack([votes == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    bad = cast[:, :, 0]
    rejections = bad.sum(axis=1, keepdims=True)
    good = np.where(rejections > 1, 1 - sure, sure)
    kinds = np.where(rejections > 0, bad / np.maximum(rejections, 1), 1 / bad.shape[1])
    belongs = np.hstack([good, (1 - good) * kinds])
    for _ in range(rounds):
        texts = belongs * n
        size = texts.sum(axis=0) + 1
        rates = (np.einsum("pk,prv->krv", texts, cast) + 1 / 3) / size[:, None, None]
        other_junk = texts[:, 1:].sum(axis=1, keepdims=True) - texts[:, 1:]
        errors = np.minimum(rates[0, :, 0], ((other_junk * bad).sum(axis=0) + 1 / 3) / (other_junk.sum(axis=0) + 1))
        rates[0, :, 1:] *= ((1 - errors) / (1 - rates[0, :, 0]))[:, None]
        rates[0, :, 0] = errors
        common, rates = np.log(size / size.sum()), np.log(rates)
        likely = np.exp(common + np.einsum("prv,krv->pk", cast, rates))
        belongs = likely / likely.sum(axis=1, keepdims=True)
    return common, rates


def probability_good(votes: Column, common: np.ndarray, rates: np.ndarray) -> Column:
    """How probable it is that a text with these votes is good, by what :func:`fit_votes` found."""
    likely = [F.exp(sum((F.when(votes[r] == -1, float(bad)).when(votes[r] == 1, float(good)).otherwise(float(abstained))
                         for r, (bad, abstained, good) in enumerate(by_rule)), F.lit(float(share)))) for share, by_rule in zip(common, rates)]
    return likely[0] / sum(likely[1:], likely[0])


def judge(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The measures of each document with ``votes``, ``probability`` that it is good, ``base_failed``
    (under ten words, or over a fifth of the words in repeated windows) and ``kept``.

    A document is kept if it passes the base test and its probability reaches ``threshold``.
    """
    found = rules()
    measures = saved(text_measures(documents).withColumn("votes", F.array(*[c.cast("int") for c in found.values()])))
    counts = {(0,) * len(found): 0} | {tuple(votes): n for votes, n in measures.groupBy("votes").count().collect()}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measures.withColumn("probability", probability_good(F.col("votes"), *fit_votes(counts))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold)))
