"""Near duplicates, repeated lines, contained texts and graph components against brute force on small rows."""

import math
import random
import re

import pytest
import xxhash

from text_tables import documents
from strata.llm import decontamination, licences, line_dedup, simhash
from strata.llm.components import components
from strata.llm.containment import bin_load
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(90, None), (91, ""), (92, " \n\t"), (93, "one"), (None, "text without an id, of some length")]


def prose(rng, n):
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz é ß 𝒳".split()) + str(rng.randrange(40)) for _ in range(n))


def roots(nodes, close):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and close(a, b) and find(a) != find(b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (2, 1)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_duplicates(documents, distance):
    rng = random.Random(5)
    long = prose(rng, 1500).split()
    rows = [(i, " ".join(long[:700] + [f"W{i}"] + long[701:])) for i in range(12)] + [(50, " ".join(long)), (51, " ".join(long).upper())]
    rows += [(60 + i, prose(rng, 30)) for i in range(5)] + ODD + [(93, "one")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(*rows), 3, distance).collect()}
    prints = {i: fingerprint(t) for i, t in rows if i is not None}
    expected = roots(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {i: got[i] for i in prints} == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}


def test_near_duplicates_of_nothing(documents, spark):
    none = documents((1, "a")).where("false")
    assert simhash.drop_near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_edit_automaton(spark, most):
    rng, rows = random.Random(most), []
    for _ in range(300):
        a = [rng.choice("abé𝒳") for _ in range(rng.randint(0, 12))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "c"])
        rows.append(("".join(a), "".join(b)))
    found = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", line_dedup.within_edits(F.col("a"), F.col("b"), most).alias("close")).collect()
    assert [(r.a, r.b) for r in found if r.close != (edits(r.a, r.b) <= most)] == []


@pytest.mark.parametrize("most", [1, 3])
def test_words_between_common_ends(spark, most):
    rng, rows = random.Random(most), [(["a", "b"], ["a", "b"]), (["a", "a"], ["a", "a", "a"]), (["a"], [])]
    for _ in range(300):
        a = [rng.choice("abc") for _ in range(rng.randint(0, 12))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["d"]])
        rows += [(a, b)] if abs(len(a) - len(b)) <= most else []
    found = spark.createDataFrame(rows, "a array<string>, b array<string>").select(
        "a", "b", line_dedup.within_words(F.col("a"), F.col("b"), most).alias("close")).collect()
    assert [(r.a, r.b) for r in found if r.close != (edits(r.a, r.b) <= most)] == []


def test_words_of_a_line_with_any_spaces(spark):
    lines = ["", "  two  words ", "a\tb \x0b c\r", "no\u00a0break stays", "x" * 23 + " y", "\t" + "x" * 23]
    found = spark.createDataFrame([(l,) for l in lines], "line string").select("line", line_dedup.line_words(F.col("line")).alias("words")).collect()
    assert {r.line: r.words for r in found} == {l: line_words(l) for l in lines}


def test_word_hashes_are_those_of_the_words(spark):
    lines = ["", " two  words", "a\tb \x0b c\r", "x" * 20 + " y", "x" * 21 + " y", "\t" + "x" * 45, "word " * 40]
    hashed = line_dedup.with_word_hashes(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()
    expected = spark.createDataFrame([(i, line_words(l)) for i, l in enumerate(lines)], "id long, words array<string>").select(
        "id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).collect()
    assert {r.id: r.hashes for r in hashed} == {r.id: r.hashes for r in expected}
    # Only lines of few words are needed as text later.
    assert [r.id for r in hashed if r.line is None] == [5, 6]


def line_words(line):
    return [w for run in WORD.findall(line) for w in (*run[:-20], run[-20:])]


def allowed(n, classes):
    return sum(n >= least for least in classes)


def near(a, b):
    x, y = line_words(a), line_words(b)
    few = max(len(x), len(y)) < line_dedup.FEW_WORDS
    return (few and edits(a, b) <= allowed(min(len(a), len(b)), line_dedup.CHARACTER_CLASSES)
            or edits(x, y) <= allowed(min(len(x), len(y)), line_dedup.WORD_CLASSES))


def repeats(rows):
    """What repeated_lines must return, by comparing all lines with each other."""
    lines = [(i, n, l) for i, t in rows if i is not None for n, l in enumerate((t or "").split("\n")) if WORD.search(l)]
    of = roots(sorted({l for *_, l in lines}), near)
    first, expected = {}, set()
    for i, n, line in sorted(lines):
        if of[line] in first:
            expected.add((i, n, *first[of[line]]))
        first.setdefault(of[line], (i, n))
    return expected


def test_repeated_lines(documents):
    rng = random.Random(2)
    base = [prose(rng, 14) for _ in range(6)]
    texts = ["\n".join(base), base[0] + "x\n\nshort line\n" + base[1][1:], base[0] + "xyz\nshort line\n" + prose(rng, 9), base[2], base[2]]
    rows = [(i, t) for i, t in enumerate(texts)] + ODD
    table = documents(*rows)
    expected = repeats(rows)
    assert {tuple(r) for r in line_dedup.repeated_lines(table).collect()} == expected and len(expected) >= 5
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert 3 not in left and 4 not in left and left[1] == "\nshort line" and left[0] == texts[0] and left[90] is None


def test_repeated_lines_without_broadcasts(documents, monkeypatch):
    rng = random.Random(4)
    base = [prose(rng, n) for n in (12, 14, 20, 40)]
    rows = [(i, "\n".join([*base[i % 3:], prose(rng, 15), base[i % 4] + f" {i}"])) for i in range(8)] + ODD
    for step in (line_dedup.bounded_broadcast, line_dedup.possible_matches):
        monkeypatch.setattr(step, "__defaults__", (2,))
    assert {tuple(r) for r in line_dedup.repeated_lines(documents(*rows)).collect()} == repeats(rows)


def test_longer_lines_may_differ_in_more_words(documents):
    rng, rows = random.Random(12), []
    for n in (15, 16, 17, 31, 32, 33, 34, 63, 65, 66, 130, 131, 300):
        line = prose(rng, n).split()
        rows.append(" ".join(line))
        for changes in range(1, allowed(n, line_dedup.WORD_CLASSES) + 2):
            for _ in range(3):
                copy = list(line)
                for _ in range(changes):
                    at = rng.randrange(len(copy))
                    copy[at:at + rng.randint(0, 1)] = rng.choice([["replacement"], ["another"], []])
                rows.append(" ".join(copy))
    rows = list(enumerate(rows + ["Table 3 of the annex", "Table 7 of the annex"]))
    found = {tuple(r) for r in line_dedup.repeated_lines(documents(*rows)).collect()}
    assert found == repeats(rows) and len(found) > 60 and not {r[0] for r in found} & {len(rows) - 2, len(rows) - 1}


def test_near_lines_share_one_of_few_keys(spark):
    rng, rows = random.Random(17), []
    for n in (16, 33, 64, 130, 258, 513, 700):
        line = prose(rng, n).split()
        for _ in range(10):
            copy = list(line)
            for _ in range(allowed(n - 3, line_dedup.WORD_CLASSES)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(copy))]
    keys = {r.id: set(r.found) for r in line_dedup.line_keys(spark.createDataFrame(rows, "id long, line string")).groupBy("id").agg(
        F.collect_list("key").alias("found")).collect()}
    assert all(keys[i] & keys[i + 1] for i in range(0, len(rows), 2))
    assert max(map(len, keys.values())) <= 2 * (2 * len(line_dedup.WORD_CLASSES) + 1)


def test_short_lines_and_lines_without_spaces_repeat(documents):
    signs = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    rows = [(1, "All rights reserved.\n" + signs), (2, "All rights reserved.\n" + signs[:30] + "一" + signs[31:]), (3, "All rights deserved.\n\n \n")]
    assert {tuple(r) for r in line_dedup.repeated_lines(documents(*rows)).collect()} == {(2, 0, 1, 0), (2, 1, 1, 1)}


def test_lines_with_dot_leaders(documents):
    rows = []
    for i in range(40):
        start, end = f"{chr(97 + i % 26) * 3}{i:02}{'qrstuvwxyz'[i % 10]} chapter {i:02}", f"{i * 7919:06} page {i * 37 % 100:02} {i:02}"
        rows += [f"{start}{' .' * 3}{'.' * 40}{end}", f"X{start[1:]}{' .' * 3}{'.' * 40}{end[:-1]}X"]
    rows = list(enumerate(rows))
    found = {tuple(r) for r in line_dedup.repeated_lines(documents(*rows)).collect()}
    assert found == repeats(rows) and {r[0] for r in found} >= set(range(1, 80, 2))


def test_contained_texts(documents, spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (5, 6, 12, 40, 59)] + [None, "two words"]
    cut = items[4].split()
    rows = [(i, prose(rng, 3000 * i) + " " + (t or "").replace("a", "A") + " " + prose(rng, 900)) for i, t in enumerate(items)]
    rows += [(20, " ".join(cut[:52])), (21, " ".join(cut[:40])), (22, "Two  words")] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(3, items[3])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(documents(*rows), benchmark).collect()}
    assert found == {(i, i) for i in range(5)} | {(20, 4), (22, 6)}
    assert 20 not in {r.doc_id for r in decontamination.drop_contaminated(documents(*rows), benchmark).collect()}
    assert decontamination.leaked_items(documents(*rows), benchmark.where("false")).count() == 0


def plain_shingles(text):
    found = re.sub(r"[\W_]+", " ", text.lower()).split()
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_licence_notices(documents, spark):
    rng = random.Random(4)
    texts = [text for _, text in licences.TEMPLATES]
    rows = [(i, prose(rng, 300 * i) + "\n" + text + "\n" + prose(rng, 300)) for i, text in enumerate(texts)]
    # Full texts without their first or last fifteen words, or without half of them.
    for i in range(len(texts) - len(licences.FULL_TEXTS), len(texts)):
        parts = texts[i].split()
        rows += [(1000 + i, " ".join(parts[15:])), (2000 + i, prose(rng, 90) + " " + " ".join(parts[:-15])), (3000 + i, " ".join(parts[len(parts) // 2:]))]
    found = {(r.doc_id, r.template): r.containment for r in licences.find_licences(documents(*rows, *ODD), licences.templates(spark)).collect()}
    known, expected = [plain_shingles(t) for t in texts], {}
    for doc_id, text in rows:
        here = plain_shingles(text)
        expected |= {(doc_id, t): len(s & here) / len(s) for t, s in enumerate(known) if len(s & here) >= 0.8 * len(s)}
    assert found == pytest.approx(expected)
    assert all((i, i) in found for i in range(len(texts))) and all((1000 + i, i) in found for i in range(len(texts) - len(licences.FULL_TEXTS), len(texts)))
    nothing = licences.templates(spark).where("false")
    assert licences.find_licences(documents(*rows[:3]), nothing).count() == licences.find_licences(documents(*ODD).where("false"), licences.templates(spark)).count() == 0


def test_sketches_of_long_templates_stay_thin(documents, spark):
    # Numbers stand for the shingles of one long text.
    hashed = spark.range(1).select(F.lit(1).alias("doc_id"), F.transform(F.sequence(F.lit(1), F.lit(40_000)), lambda i: F.xxhash64(i)).alias("hashes"))
    classes = [licences.SizeClass(0, 1, 7), licences.SizeClass(1, 8, 60), licences.SizeClass(2, 64, 300)]
    kept = {r.size_class: r.n for r in licences.window_sketches(hashed, classes).groupBy("size_class").agg(F.count("*").alias("n")).collect()}
    for c in classes:
        # There are a power of two bins, so they hold between half the load and all of it; every shingle lies in two windows.
        least, most = ((1 - math.exp(-load)) / load for load in (c.load, c.load / 2))
        assert 0.95 * least <= kept[c.size_class] / 80_000 <= 1.05 * most
    assert kept[2] < kept[0] / 2


def test_licence_notices_in_comments(documents, spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and len(text) > 100).split()
    wrapped = "/*\n" + "\n".join(" * " + " ".join(mit[i:i + 10]) for i in range(0, len(mit), 10)) + "\n */"
    gpl = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License\n"
           "# as published by the Free Software Foundation; either version 2\n# of the License, or (at your option) any later version.")
    found = licences.find_licences(documents((1, wrapped), (2, gpl), (3, gpl.replace("GNU", "GNU Lesser").replace("2", "3"))), licences.templates(spark))
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(1, "MIT"), (2, "GPL-2.0-or-later"), (3, "LGPL-3.0-or-later")}


def test_sketches_miss_less_the_more_shingles_are_sought():
    assert bin_load(1) < bin_load(10) < bin_load(40) <= 4


def test_many_lines_with_one_common_piece(documents, spark):
    rng = random.Random(21)
    common = prose(rng, 14)
    texts = [f"{common} {prose(rng, 14)}" for _ in range(1500)]
    texts += [f"{texts[7]} more", f"less {texts[9]}"]
    found = {tuple(r) for r in line_dedup.repeated_lines(documents(*enumerate(texts))).collect()}
    assert found == {(1500, 0, 7, 0), (1501, 0, 9, 0)}
    # The common piece brings no two lines together; only a near duplicate shares a rare one.
    rare = line_dedup.rare_pieces(spark.createDataFrame(list(enumerate(texts)), "id long, line string"))
    assert rare.groupBy("piece").count().agg(F.max("count")).first()[0] == 2


def test_removing_many_lines_of_one_text(documents):
    lines = [f"{i * 7919:x} only" for i in range(40_000)]  # too short to have near duplicates
    left = line_dedup.drop_repeated_lines(documents((1, "\n".join(lines)), (2, "\n".join([*lines, "", "the only new line here"])))).collect()
    assert {r.doc_id: r.text for r in left} == {1: "\n".join(lines), 2: "\nthe only new line here"}
