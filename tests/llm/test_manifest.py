"""The manifest's hashes and proofs against a plain tree on small rows."""

import zlib
from hashlib import sha256

import pytest

from pyspark.sql import functions as F
from strata.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, tree string, place string, root string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def tree(nodes):
    """Root and, for each node, its siblings by level as (before, after)."""
    paths, at, layer = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(layer) > 1:
        for path, i in zip(paths, at):
            start = i - i % 8
            path.append(("".join(layer[start:i]), "".join(layer[i + 1:start + 8])))
        at = [i // 8 for i in at]
        layer = [digest(layer[i:i + 8]) for i in range(0, len(layer), 8)]
    return layer[0], paths


def expected(rows, claim):
    langs = sorted({r[2] for r in rows}, key=lambda l: (l is not None, (l or "").encode()))
    order = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r))) for lang in langs}
    trees = {lang: tree([leaf(r) for r in order[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, up in zip(langs, above):
        subroot, paths = trees[lang]
        for row, path in zip(order[lang], paths):
            folded = leaf((*row[:4], claim(row)))
            for before, after in path + up:
                folded = digest([before, folded, after])
            out.append((row[0], leaf(row), subroot, root, digest(x for pair in path + up for x in pair), folded, folded == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i * 7 % 701, f"s{i % 3}", "en", i, f"Text {i} É") for i in range(700)]
    rows += [(1000 + i, None, f"l{i}", None, "ONE") for i in range(11)] + [(2000 + i, "", None, 0, None if i % 2 else "") for i in range(9)]
    rows += [(None, None, None, None, None), (5000, "s", "é", 1, "Same"), (5000, "s", "é", 1, "Same"), (5000, "s", "é", 1, "x" * 300_000)]
    documents = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], COLUMNS)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0

    def claim(row):
        changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if changed else row[4]

    found = manifest.verify(documents, F.when(tampered, manifest.in_lower_case(F.col("text"))).otherwise(F.col("text")))
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows, claim), key=key)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 4, "Text", "a", "b", "c")], COLUMNS)
    row = manifest.verify(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, "s", "en", 4, "Text")) and row.verified
    assert row.proof_sha256 == digest([])
    assert manifest.verify(one.where("false")).count() == 0
