"""Lines that repeat, or nearly repeat, an earlier line of any document.

The longer a line, the more edits a near duplicate may have.  Long lines are
compared by words, so that a replaced word is one edit however long it is; lines of
few words are compared by characters, and the shortest ones only match when equal.

An edit replaces one word by another at most.  With the words dealt by their hashes into one part more than
twice the edits there may be, near duplicates agree on a whole part, so a line is indexed by its parts: a few
keys, however long it is.  Lines of few words are cut into one segment more than there may be edits, of which a near duplicate
must contain one unchanged.  Each is indexed by its own segments and probes with the pieces that could match a
segment of a line at most as long (Li, Deng, Wang and Feng, Pass-Join, 2011).  Lines that meet are compared by an
edit automaton that keeps, for each number of edits, one bit per diagonal of the
band that the edits allow.

A piece that many lines share brings together lines that otherwise differ.  So those that meet are
first compared with the most frequent line among them only.  What this does not connect is divided again
by its rarest short pieces, of which two near duplicates must share one, and first compared with the line that has the
fewest unusual ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.text import HAS_WORD, SPACES, bind, saved, words
from strata.operators.joins import bounded_broadcast, possible_matches
from strata.session import shuffle_partitions

#: From how many words on one edit is allowed, two, and so on; a word is inserted, deleted or replaced.
WORD_CLASSES = (16, 32, 64, 128, 256, 512)
#: The same in characters, for lines of fewer than :data:`FEW_WORDS` words.
CHARACTER_CLASSES = (25, 50)
FEW_WORDS = WORD_CLASSES[0] + 2
#: A word, or each character of what is too long for one, as in scripts without spaces.
_WORD = r"[^\x20\x09-\x0D]{1,20}(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
LONGEST_WORD = 20
_PROBES = "array<struct<edits:int,shorter:int,segment:int,shift:int,least:int,below:boolean>>"
PIECE = 3  # words, or characters in lines of few words; one edit changes no more pieces than that
_BITMAPS = 4  # of 64 bits
_STEPS = [1 << p for p in range(20, -1, -1)]


def text_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line``: the lines that are not blank."""
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode_outer(F.split(F.col("text").cast("string"), "\n", -1))
                                                         .alias("line_no", "line"))
    return lines.where(F.col("line").rlike(HAS_WORD))


def _runs(line: Column) -> Column:
    """What stands between the spaces of a line."""
    # Most lines have no other space than the plain one, at which splitting takes a third of the time.
    other_space = reduce(or_, (line.contains(space) for space in SPACES if space != " "))
    return F.when(other_space, words(line)).otherwise(F.array_remove(F.split(line, " "), ""))


def _short_words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_WORD), F.lit(0))


def line_words(line: Column) -> Column:
    """The words of a line; of a run of more than 20 characters, all but the last 20 are words of their own."""
    return bind(_runs(line), lambda found: F.when(F.exists(found, lambda w: F.length(w) > LONGEST_WORD), _short_words(line)).otherwise(found))


def with_word_hashes(lines: DataFrame) -> DataFrame:
    """``id``, the ``hashes`` of the line's words in order, and the ``line`` if it has few of them."""
    too_long = F.lit(0).cast("long")
    # Looking for long runs while hashing takes half the time of doing so before.
    found = lines.select("id", "line", F.transform(_runs(F.col("line")), lambda w: F.when(
        F.length(w) > LONGEST_WORD, too_long).otherwise(F.xxhash64(w))).alias("hashes"))
    hashed = found.select("id", "line", F.when(F.array_contains("hashes", too_long), F.transform(
        _short_words(F.col("line")), lambda w: F.xxhash64(w))).otherwise(F.col("hashes")).alias("hashes"))
    return hashed.select("id", F.when(F.size("hashes") < FEW_WORDS, F.col("line")).alias("line"), "hashes")


def _probes(edits: int) -> list[tuple[int, int, int, int]]:
    """(edits, how much shorter the other line is, segment, shift) of all pieces to look for."""
    return [(edits, shorter, i, shift) for shorter in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]


def _segment_keys(line: Column) -> Column:
    """``key``, ``own`` of a line's own segments and of those that it looks for.

    The shorter line of a pair decides how many edits are allowed, so a line that is
    hardly long enough for its class also looks for segments by the rules of the class below.
    """
    def table(edits: int) -> str:
        probes = [(*p, CHARACTER_CLASSES[edits - 1], below) for e, below in ((edits, False), (edits - 1, True)) if e for p in _probes(e)]
        return "cast(array({}) as {})".format(", ".join(
            f"named_struct('edits', {e}, 'shorter', {d}, 'segment', {i}, 'shift', {s}, 'least', {least}, 'below', {below})"
            for e, d, i, s, least, below in probes), _PROBES)

    def key(p: Column, length: Column) -> Column:
        other = length - p["shorter"]
        begin, end = (F.floor(other * (p["segment"] + i) / (p["edits"] + 1)).cast("int") for i in (0, 1))
        return F.when((other < p["least"]) == p["below"], F.struct(
            F.xxhash64(other, p["segment"], F.substr(line, begin + p["shift"] + 1, end - begin)).alias("key"),
            ((p["shorter"] == 0) & (p["shift"] == 0)).alias("own")))

    tables = F.expr(f"array({', '.join(table(e) for e in range(1, len(CHARACTER_CLASSES) + 1))})")
    return bind(F.length(line), lambda n: F.transform(F.get(tables, _allowed(n, CHARACTER_CLASSES) - 1), lambda p: key(p, n)))


def _limits(edits: int) -> str:
    """Where the hashes of a part begin and end, for all parts into which words are dealt for that many edits."""
    parts = 2 * edits + 1
    return f"array({', '.join(f'cast({min((i << 64) // parts - (1 << 63), (1 << 63) - 1)} as bigint)' for i in range(parts + 1))})"


def line_keys(lines: DataFrame) -> DataFrame:
    """``id``, ``key``, ``own``: near duplicates share a key, which at least one of them has as its own."""
    n, edits, part = F.size("hashes"), F.col("edits"), F.col("k.key")
    allowed = _allowed(n, WORD_CLASSES)
    # A shorter line may be of the class below, whose rules then hold for both.
    below = (allowed > 1) & (n - allowed + 1 < F.get(F.array(*map(F.lit, WORD_CLASSES)), allowed - 1))
    rules = F.array_compact(F.array(F.when(allowed > 0, allowed), F.when(below, allowed - 1), F.when(n < FEW_WORDS, 0)))
    limits = F.get(F.expr(f"array({', '.join(_limits(e) for e in range(1, len(WORD_CLASSES) + 1))})"), edits - 1)
    # A plain explode would first filter out empty lists, and make each list once more for that.
    found = with_word_hashes(lines).select("id", "line", "hashes", F.explode_outer(rules).alias("edits"))
    # Sorted together with the words' hashes, the limits lie between the parts.
    dealt = F.when(edits > 0, F.sort_array(F.concat("hashes", limits)))
    parts = F.transform(F.sequence(F.lit(0), 2 * edits), lambda i: F.struct(i.cast("long").alias("key"), F.lit(True).alias("own")))
    keyed = found.select("id", "edits", dealt.alias("dealt"), F.when(edits == 0, _segment_keys(F.col("line"))).otherwise(parts).alias("keys")).select(
        "id", "edits", "dealt", F.explode_outer("keys").alias("k")).where("k is not null")
    begin, end = (F.array_position("dealt", F.get(limits, (part + i).cast("int"))).cast("int") for i in (0, 1))
    return keyed.select("id", F.when(edits == 0, part).otherwise(F.xxhash64("edits", part, F.slice("dealt", begin + 1, end - begin - 1))).alias("key"), "k.own")


def _allowed(length: Column, classes: tuple[int, ...]) -> Column:
    """How many edits a length allows."""
    return sum((F.when(length >= least, 1).otherwise(0) for least in classes), F.lit(0))


def _common_start(a: Column, b: Column) -> Column:
    """How many characters two texts share at their start, by doubling steps."""
    return F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), lambda at, step: F.when(
        (at + step <= F.least(F.length(a), F.length(b))) & (F.substr(a, at + 1, step) == F.substr(b, at + 1, step)),
        at + step).otherwise(at))


def _automaton(a: Column, b: Column, max_edits: int) -> Column:
    """Whether arrays of characters are within ``max_edits``, by a banded bit-parallel automaton.

    Bit ``max_edits + d`` of level ``e`` is set when the characters read of ``a`` turn into ``d`` more of ``b`` with at most ``e`` edits.
    """
    band = (1 << 2 * max_edits + 1) - 1
    levels = range(max_edits + 1)

    def spread(level: list[Column]) -> Column:
        """Levels that also hold all lower ones, each extended by one insertion."""
        out = [level[0]]
        for e in levels[1:]:
            out.append(level[e].bitwiseOR(out[e - 1]).bitwiseOR(F.shiftleft(out[e - 1], 1)).bitwiseAND(F.lit(band)))
        return F.array(*out)

    def step(state: Column, c: Column, i: Column) -> Column:
        same = sum((F.when(F.get(b, i + d) == c, 1 << max_edits + d).otherwise(0) for d in range(-max_edits, max_edits + 1)), F.lit(0))
        return bind(same, lambda m: spread([state[0].bitwiseAND(m)] + [
            state[e].bitwiseAND(m).bitwiseOR(state[e - 1]).bitwiseOR(F.shiftright(state[e - 1], 1)) for e in levels[1:]]))

    start = spread([F.lit(1 << max_edits)] + [F.lit(0)] * max_edits)
    end = F.aggregate(F.transform(a, lambda c, i: F.struct(c.alias("c"), i.alias("i"))), start,
                      lambda state, x: F.when(state[max_edits] == 0, state).otherwise(step(state, x["c"], x["i"])))
    diagonal = F.get(F.array(*[F.lit(1 << k) for k in range(2 * max_edits + 1)]), F.size(b) - F.size(a) + max_edits)
    return F.get(end, F.lit(max_edits)).bitwiseAND(diagonal) != 0


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two texts, whose lengths differ by no more, are at most ``max_edits`` apart.

    What both share at the start and at the end is left out first.
    """
    def middle(text: Column, start: Column, end: Column) -> Column:
        left = F.length(text) - start - end
        return F.when(left > 0, F.split(F.substr(text, start + 1, left), "")).otherwise(F.array().cast("array<string>"))

    def compare(start: Column) -> Column:
        rest_a, rest_b = (F.reverse(F.substr(t, start + 1, F.length(t))) for t in (a, b))
        return bind(_common_start(rest_a, rest_b), lambda end: bind(
            F.struct(middle(a, start, end).alias("a"), middle(b, start, end).alias("b")),
            lambda m: _automaton(m["a"], m["b"], max_edits)))

    return (F.abs(F.length(a) - F.length(b)) <= max_edits) & bind(_common_start(a, b), compare)


def within_words(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two lists of words are at most ``max_edits`` apart; what both share at the start and at the end is left out first."""
    def rest(pair: Column) -> Column:
        """Both lists from their first difference on, reversed."""
        differ = F.array_position(F.zip_with(pair["a"], pair["b"], lambda x, y: x.eqNullSafe(y)), False).cast("int")
        start = F.when(differ == 0, F.size(pair["a"]) + 1).otherwise(differ)
        return bind(start, lambda at: F.struct(*[F.reverse(F.slice(pair[c], at, F.size(pair[c]))).alias(c) for c in "ab"]))

    return bind(rest(F.struct(a.alias("a"), b.alias("b"))), lambda ends: bind(rest(ends), lambda m: _automaton(m["a"], m["b"], max_edits)))


def nearly_equal(a: Column, b: Column) -> Column:
    """Whether two different lines are near duplicates."""
    def by_class(length: Column, classes: tuple[int, ...], close: Callable[[int], Column]) -> Column:
        found = F.when(length < classes[0], False)
        for edits, end in enumerate(classes[1:], 1):
            found = found.when(length < end, close(edits))
        return found.otherwise(close(len(classes)))

    def compare(words: Column) -> Column:
        x, y = words["a"], words["b"]
        few = F.greatest(F.size(x), F.size(y)) < FEW_WORDS
        return (few & by_class(F.least(F.length(a), F.length(b)), CHARACTER_CLASSES, lambda edits: within_edits(a, b, edits))) | by_class(
            F.least(F.size(x), F.size(y)), WORD_CLASSES,
            # An edit takes away at most one word that the other line lacks; counting those spares most comparisons.
            lambda edits: (F.abs(F.size(x) - F.size(y)) <= edits) & (F.size(F.array_except(x, y)) <= edits) & within_words(x, y, edits))

    return bind(F.struct(line_words(a).alias("a"), line_words(b).alias("b")), compare)


def rare_pieces(lines: DataFrame) -> DataFrame:
    """``id``, ``piece``, ``common``: of each line the rarest pieces, enough for near duplicates to have one in common, and
    how common the line's rarest pieces are on average.

    An edit changes only pieces that overlap.  So pieces are taken, rarest first, until one more than there may be edits
    lie apart from each other: a near duplicate cannot lack them all.
    """
    def pieces(n: Column, classes: tuple[int, ...], piece) -> Column:
        found = F.transform(F.sequence(F.lit(1), n - PIECE + 1), lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(len(classes)), piece(i)).alias("piece")))
        return F.when(n >= classes[0], F.struct(_allowed(n, classes).alias("edits"), found.alias("found")))

    def take(so_far: Column, x: Column) -> Column:
        near = F.exists(so_far["apart"], lambda at: F.abs(at - x["at"]) < PIECE)
        return F.when(F.size(so_far["apart"]) > F.col("edits"), so_far).otherwise(F.struct(
            F.when(near, so_far["apart"]).otherwise(F.array_append(so_far["apart"], x["at"])).alias("apart"), (so_far["n"] + 1).alias("n")))

    parts = lines.select("id", "line", line_words(F.col("line")).alias("words"))
    both = F.array(pieces(F.size("words"), WORD_CLASSES, lambda i: F.slice("words", i, F.lit(PIECE))),
                   F.when(F.size("words") < FEW_WORDS, pieces(F.length("line"), CHARACTER_CLASSES, lambda i: F.substr("line", i, F.lit(PIECE)))))
    each = parts.select("id", F.posexplode(both).alias("kind", "of")).select("id", "kind", "of.edits", F.inline("of.found"))
    # Only repeated pieces are counted, so that one on most lines need not gather them in a task.
    repeated = saved(each.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1"))
    counted = each.join(bounded_broadcast(repeated), "piece", "left").fillna(1, "n")
    rarest = counted.groupBy("id", "kind", "edits").agg(F.sort_array(F.collect_list(F.struct("n", "piece", "at"))).alias("sorted"))
    none = F.struct(F.array().cast("array<int>").alias("apart"), F.lit(0).alias("n"))
    enough = F.aggregate(F.slice("sorted", F.lit(1), PIECE * F.col("edits") + 1), none, take)["n"]
    taken = rarest.select("id", F.slice("sorted", F.lit(1), enough).alias("taken"))
    common = F.aggregate("taken", F.lit(0.0), lambda total, x: total + x["n"]) / F.size("taken")
    return taken.select("id", common.alias("common"), F.explode("taken").alias("rare")).where("rare.n > 1").groupBy(
        "id", "rare.piece").agg(F.max("common").alias("common"))


def word_bits(line: Column) -> Column:
    """``few``, ``edits`` and ``bits``: a bitmap of the line's words, in which near duplicates of more than a few words hardly differ."""
    def bitmap(found: Column) -> Column:
        hashes = F.transform(found, lambda w: F.xxhash64(w))

        def part(i: int) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: F.when(F.pmod(F.shiftright(h, 6), F.lit(_BITMAPS)) == i, bits.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int")))).otherwise(bits))

        return F.struct((F.size(found) < FEW_WORDS).alias("few"), _allowed(F.size(found), WORD_CLASSES).alias("edits"), F.struct(*[
            part(i).alias(f"b{i}") for i in range(_BITMAPS)]).alias("bits"))

    return bind(line_words(line), bitmap)


def may_be_near(a: Column, b: Column) -> Column:
    """Whether :func:`word_bits` allow two lines to be near duplicates: an edit takes away one word at most."""
    def lacking(x: Column, y: Column) -> Column:
        return sum((F.bit_count(x["bits"][f"b{i}"].bitwiseAND(F.bitwise_not(y["bits"][f"b{i}"]))) for i in range(_BITMAPS)), F.lit(0))

    edits = F.least(a["edits"], b["edits"])
    return (a["few"] & b["few"]) | ((lacking(a, b) <= edits) & (lacking(b, a) <= edits))


def line_links(lines: DataFrame) -> DataFrame:
    """``a``, ``b``: hashes of lines that are near duplicates, enough of them to connect each class."""
    lines = lines.select(F.xxhash64("line").alias("id"), "line")
    keyed = saved(line_keys(lines))
    shared = saved(keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("own").alias("own"))
                   .where("low < high and own").select("key"))
    met = saved(possible_matches(keyed, "key", shared).join(bounded_broadcast(shared), "key").groupBy("key", "id").agg(F.max("own").alias("own"), F.count("*").alias("times")))
    ids = saved(met.select("id").distinct())
    texts = saved(possible_matches(lines, "id", ids).join(bounded_broadcast(ids), "id", "left_semi").groupBy("id").agg(F.first("line").alias("line")))

    def close(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        # Comparing takes long for few bytes, so the pairs are spread by number, not by size.
        return saved(pairs.join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
                     .repartition(shuffle_partitions(lines.sparkSession), "a")
                     .join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
                     .where(nearly_equal(F.col("line_a"), F.col("line_b"))).select("a", "b"))

    def classes(of: DataFrame, links: DataFrame) -> DataFrame:
        grouped = components(links)
        return of.join(bounded_broadcast(grouped), of["id"] == grouped["node"], "left").select(of["*"], F.coalesce("component", "id").alias("class"))

    def apart(of: DataFrame, key: str) -> DataFrame:
        return of.groupBy(key).agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select(key)

    # Each hub is compared with all others that it meets, so only these may still lack a link among themselves.
    hubs = met.where("own").groupBy("key").agg(F.max_by("id", F.struct("times", "id")).alias("hub"))
    others = saved(met.join(hubs, "key").where("id != hub").select("key", "id", "hub"))
    links = close(others.select(F.col("hub").alias("a"), F.col("id").alias("b")))
    found = saved(classes(others.select("key", "id"), links))
    left = saved(found.join(bounded_broadcast(saved(apart(found, "key"))), "key", "left_semi").select("id").distinct())
    rare = saved(rare_pieces(texts.join(bounded_broadcast(left), "id", "left_semi")))
    hubs = rare.groupBy("piece").agg(F.max_by("id", F.struct("common", "id")).alias("hub"))
    others = saved(rare.join(hubs, "piece").where("id != hub").select("piece", "id", "hub"))
    links = saved(links.union(close(others.select(F.col("hub").alias("a"), F.col("id").alias("b")))))
    found = saved(classes(others.select("piece", "id"), links))
    left = found.join(bounded_broadcast(saved(apart(found, "piece"))), "piece", "left_semi")
    left = saved(left.join(texts.select("id", word_bits(F.col("line")).alias("has")), "id"))
    a, b = left.alias("a"), left.alias("b")
    return links.union(close(a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.class") < F.col("b.class"))
                                    & may_be_near(F.col("a.has"), F.col("b.has")))
                             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``first_doc_id``, ``first_line_no``: each line with an equal or
    nearly equal one earlier (by ``doc_id``, then line), and the first line of its class.

    Classes follow chains of near duplicates.  Blank lines and documents
    without an id are left out.
    """
    lines = text_lines(documents)
    grouped = components(line_links(lines))
    lines = lines.select("doc_id", "line_no", F.xxhash64("line").alias("id"))
    classes = saved(lines.join(bounded_broadcast(grouped), lines["id"] == grouped["node"], "left").select(
        "doc_id", "line_no", F.coalesce("component", "id").alias("class")))
    place = F.struct("doc_id", "line_no")
    first = saved(classes.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (classes.join(bounded_broadcast(first), "class").where(place != F.col("first"))
            .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those with no other line that has a word are dropped."""
    removed, of = F.col("__removed_lines"), F.col("__removed_from")
    repeated = saved(repeated_lines(documents).groupBy(F.col("doc_id").alias("__removed_from")).agg(
        F.collect_set("line_no").alias("__removed_lines")))
    # Sorted together, the mark of a removed line comes right before the line.
    marks = F.transform(removed, lambda i: F.struct(i.alias("at"), F.lit(None).cast("string").alias("line")))
    marked = F.sort_array(F.concat(marks, F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("at"), line.alias("line")))))
    left = F.array_join(bind(marked, lambda m: F.filter(m, lambda x, i: x["line"].isNotNull() & (
        (i == 0) | (F.get(m, i - 1)["at"] != x["at"])))["line"]), "\n")
    cut = documents.join(bounded_broadcast(repeated), F.col("doc_id") == of, "left").withColumn("text", F.when(removed.isNull(), F.col("text")).otherwise(left))
    return cut.where(removed.isNull() | (F.btrim("text", F.lit(SPACES)) != "")).select(*documents.columns)
