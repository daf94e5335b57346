"""Similar shingle sets against all pairs on small rows."""

import random

import pandas as pd
import pytest

from text_tables import documents
from test_duplicates import ODD, WORD, prose, roots
from strata.llm import jaccard_join


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10 ** 6)}"] if rng.random() < 0.8 else []
    return " ".join(words)


@pytest.mark.parametrize("block", [400_000, 3_000])
def test_groups_equal_those_of_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng, texts = random.Random(3), []
    passage = prose(rng, 60)
    for n in (1, 2, 3, 8, 12, 13, 14, 20, 21, 22, 40, 90, 200, 201, 450):
        base = prose(rng, n).split()
        texts += [" ".join(base), " ".join(base).upper()]
        texts += [changed(rng, base, rng.randint(1, max(1, n // 40))) for _ in range(6)]
    group = prose(rng, 150).split()
    texts += [changed(rng, group, rng.randint(0, 6)) for _ in range(90)]
    texts += [prose(rng, 40) + " " + passage for _ in range(20)]
    rows = [(100 + 7 * i % 997, t) for i, t in enumerate(texts)] + [r for r in ODD if r[0]] + [(2000, "one"), (2001, None)]
    sets = {i: shingles(t) for i, t in rows}
    expected = roots(sorted(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents(*rows)).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}
    assert len(set(expected.values())) < len(rows) - 60


def test_rows_without_id_and_repeated_rows(documents):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, None)]
    found = jaccard_join.near_duplicates(documents(*rows)).collect()
    assert sorted(map(str, map(tuple, found))) == ["(7, 2, 7)", "(7, 2, 7)", "(None, 0, None)", "(None, 2, 7)"]
    assert jaccard_join.near_duplicates(documents(*rows).where("false")).count() == 0


def test_sets_of_long_texts_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BATCH_SHINGLES", 500)
    texts = pd.DataFrame({"doc_id": range(40), "text": [" ".join(f"w{i}-{k}" for k in range(102)) for i in range(39)] + [None]})
    found = list(jaccard_join.set_batches([texts, texts[:0]], 3))
    assert [len(part) for part in found] == [5] * 8 and sum((part["doc_id"].tolist() for part in found), []) == list(range(40))


def test_similar_sets_share_a_part():
    rng = random.Random(6)
    for n in [1, 9, 10, 11, 19, 20, 37, 38, 39, 100, 333, 2000]:
        for _ in range(60):
            a = prose(rng, 1) + "".join(f" w{rng.randrange(10 ** 9)}" for _ in range(n))
            b = changed(rng, a.split(), rng.randint(0, 1 + n // 50))
            x, y = (jaccard_join.shingle_set(t) for t in (a, b))
            if len(set(x.tolist()) & set(y.tolist())) >= jaccard_join.least_overlap(len(x), len(y)):
                assert set(jaccard_join.part_keys(x).tolist()) & set(jaccard_join.part_keys(y).tolist())
