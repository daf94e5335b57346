"""Every stage of the corpus pipeline on small made-up tables with odd rows, and on an empty one."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, removed string, size int, taken string, bits string, words string, line_no int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(8), tmp_path_factory.mktemp("corpus")

    def prose(n):
        return " ".join(f"{rng.choice('abcdefgh')}word{rng.randrange(900)}" for _ in range(n))

    item = prose(20)
    texts = {i: "\n".join(prose(30) for _ in range(4)) for i in range(60)}
    texts |= {60 + i: " ".join(rng.choice(["SPAM!!", "buy$$$"]) for _ in range(120)) for i in range(20)}
    repeated = prose(60)
    texts |= {80: prose(40) + "\n" + repeated, 81: prose(40) + "\n" + repeated, 82: f"{prose(50)} {item} {prose(50)}", 83: prose(9000)}
    rows = [(i, t, rng.choice(["web", "code"])) for i, t in texts.items()]
    rows += [(90, None, None), (91, "", "web"), (None, prose(30), "web"), (0, texts[0], "web")]
    spark.createDataFrame([(*r, None, 1, "x", "y", "z", 2) for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(80)] + [(None, 1), (5, None)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_clean_documents(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {}, documents.columns
    for name, stage in corpus_pipeline.STAGES:
        documents = corpus_pipeline.saved(stage(spark, documents, corpus))
        kept[name] = {r.doc_id: r.text for r in documents.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert documents.columns == columns
    ranked, lines, near, clean, mixed = kept.values()
    assert not set(range(60, 80)) & set(ranked) and set(range(60)) <= set(ranked)
    assert "\n" in lines[80] and "\n" not in lines[81].strip() and set(range(60)) <= set(near)
    assert 82 in near and 82 not in clean and set(range(60)) | {80, 81, 83} <= set(clean)
    assert set(mixed) <= set(clean) and mixed


def test_stages_on_an_empty_table(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).count() == 0
