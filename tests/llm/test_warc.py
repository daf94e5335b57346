"""WARC records read back from the archive's bytes at their offsets."""

import re

from pyspark.sql import functions as F

from strata.llm.fixity import damaged_records
from strata.llm.warc import warc_records, with_offsets


def test_records_stand_at_their_offsets(spark):
    pages = [(1, "http://a.example/é", "<p>é</p>"), (2, None, None), (3, "http://b.example", ""), (12, "http://c.example", "x\r\n\r\n" * 50), (None, "u", "h")]
    records = warc_records(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, offset int"), 10)
    rows = with_offsets(records.withColumn("length", F.octet_length("record"))).orderBy("page_id").collect()
    assert [(r.archive, r.page_id) for r in rows] == [(0, 1), (0, 2), (0, 3), (1, 12)]
    for archive in (0, 1):
        data = b"".join(bytes(r.record) for r in rows if r.archive == archive)
        for r in (r for r in rows if r.archive == archive):
            header, rest = data[r.offset:].split(b"\r\n\r\n", 1)
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert header.startswith(b"WARC/1.0\r\n") and rest[:size].decode() == (dict((i, h) for i, _, h in pages)[r.page_id] or "")
            assert rest[size:size + 4] == b"\r\n\r\n"


def test_damage_against_comparing_all_records(spark):
    ours = {(a, o * 977): f"{a} {o}" for a in range(3) for o in range(300)}
    theirs = {k: v + "~" if k[1] % 7 == 3 else v for k, v in ours.items() if k[1] % 11 or k[0]} | {(9, 5): "new"}
    tables = [spark.createDataFrame([(*k, v) for k, v in t.items()] + [(None, 1, "x")], "archive long, offset long, payload string") for t in (ours, theirs)]
    expected = {(*k, "missing" if k not in theirs else "extra" if k not in ours else "changed") for k in ours.keys() | theirs.keys() if ours.get(k) != theirs.get(k)}
    assert {tuple(r) for r in damaged_records(*tables).collect()} == expected
    assert damaged_records(tables[0].where("false"), tables[1].where("false")).count() == 0
