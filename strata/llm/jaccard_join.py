"""Documents with nearly the same word shingles, found by exact Jaccard similarity.

Two sets that are :data:`SIMILAR` differ in so few shingles that, with all possible shingles
dealt into one part more than that, they agree on a whole part.  Sets that share a
part are neighbours; a neighbourhood is what such steps connect, and holds every pair sought.

A neighbourhood is searched by T-occurrence.  A similar set must be in at least T of a set's
inverted lists, so it is in one of the shortest ones even if it is in all of the T - 1 longest.  The
short lists are merged with a heap; only what they name is looked up in the long lists by
binary search, until it can no longer reach T (Li, Lu and Lu, Efficient Merging and Filtering Algorithms
for Approximate String Searches, 2008).

Neighbourhoods of any size are searched in blocks.  What a block leaves outside the neighbourhood's largest
class is then searched for in the other blocks; members of one class need no more links.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.text import saved
from strata.operators.joins import bounded_broadcast

# Executors get this module's functions by value, so they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILAR = (9, 10)  # least shared part of the shingles of both
BLOCK_SHINGLES = 400_000
BATCH_SHINGLES = 200_000
_CLASS_GROWTH = 1.25  # from one size class to the next
_SPARE_PARTS = 3
_SETS = "doc_id long, n_shingles long, id binary, keys array<long>, shingles array<long>"


def least_overlap(a: int, b: int) -> int:
    """How many shingles similar sets of these sizes share at least."""
    of, all_ = SIMILAR
    return -(-of * (a + b) // (of + all_))


def shingle_set(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z in lower case; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    size = min(size, len(words))
    if not words:
        return np.empty(0, np.int64)
    hashes = {xxhash.xxh64_intdigest(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)}
    return np.sort(np.fromiter(hashes, np.uint64, len(hashes)).view(np.int64))


def size_class(n: int) -> int:
    return int(np.floor(np.log(n) / np.log(_CLASS_GROWTH) + 1e-9))


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Hashes of a set's parts.  Similar sets have one in common.

    Parts are counted by the larger set's size class, so a set also has the parts of the next class
    if a similar set can be in it.  A few parts more than needed are made, so that sets with no more than so
    many parts of one shingle or none can do without these: such parts bring unrelated sets together.
    """
    n = len(shingles)
    keys = []
    for c in range(size_class(n), size_class(n * SIMILAR[1] // SIMILAR[0]) + 1):
        largest = int(np.ceil(_CLASS_GROWTH ** (c + 1)))
        most_different = 2 * largest * (SIMILAR[1] - SIMILAR[0]) // sum(SIMILAR)
        parts = most_different + 1 + (_SPARE_PARTS if most_different else 0)
        dealt = (shingles.view(np.uint64) >> np.uint64(32)) % np.uint64(parts)
        sums, filled = np.zeros(parts, np.uint64), np.bincount(dealt.astype(np.int64), minlength=parts)
        np.add.at(sums, dealt.astype(np.int64), shingles.view(np.uint64))
        thin = filled < 2
        kept = ~thin if thin.sum() <= parts - most_different - 1 else np.ones(parts, bool)
        keys += [xxhash.xxh64_intdigest(b"%d %d %d" % (c, i, sums[i])) for i in np.flatnonzero(kept)]
    return np.array(keys, np.uint64).view(np.int64)


def set_batches(batches: Iterable[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    """The sets of the texts, passed on as soon as they hold :data:`BATCH_SHINGLES`, so that long texts do not fill the memory."""
    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "n_shingles", "id", "keys", "shingles"]).astype({"doc_id": "Int64"})

    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text, shingle_words)
            rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), part_keys(found), found) if len(found)
                        else (doc_id, 0, None, [], []))
            held += len(found)
            if held >= BATCH_SHINGLES:
                yield frame(rows)
                rows, held = [], 0
        if rows:
            yield frame(rows)


def shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``id`` (the same for equal sets, NULL for none), ``keys``, ``shingles``."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        lambda batches: set_batches(batches, shingle_words), _SETS)


def occurring(query: np.ndarray, lists: dict[int, list[int]], sizes: list[int], known: list[int], own: int) -> list[int]:
    """Members similar to the query set, one for each class of ``known`` other than ``own``.

    ``lists`` has the ascending members of each shingle.
    """
    n = len(query)
    least = least_overlap(n, -(-n * SIMILAR[0] // SIMILAR[1]))
    by_length = sorted((lists[s] for s in query.tolist() if s in lists), key=len)
    short = len(by_length) - least + 1
    if short < 1:
        return []
    found, classes = [], set()
    for member, times in groupby(merge(*by_length[:short])):
        needed = least_overlap(n, sizes[member])
        if known[member] == own or known[member] in classes or min(n, sizes[member]) < needed:
            continue
        seen = sum(1 for _ in times)
        for i, long in enumerate(by_length[short:], short):
            if not seen + len(by_length) - i >= needed > seen:
                break
            at = bisect_left(long, member)
            seen += at < len(long) and long[at] == member
        if seen >= needed:
            found.append(member)
            classes.add(known[member])
    return found


def search(block: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the block's sets as all similar pairs would.

    Sets of one ``class`` are connected already.  Those with ``query`` are searched for, the others only found.
    """
    block = block.sort_values("id", ignore_index=True)
    ids, sets, lists = block["id"].tolist(), [np.asarray(s, np.int64) for s in block["shingles"]], defaultdict(list)
    for i, shingles in enumerate(sets):
        for s in shingles.tolist():
            lists[s].append(i)
    sizes, known, members, links = [len(s) for s in sets], pd.factorize(block["class"])[0].tolist(), defaultdict(list), []
    for i, c in enumerate(known):
        members[c].append(i)

    def look_for(i: int) -> None:
        for j in occurring(sets[i], lists, sizes, known, known[i]):
            links.append((ids[i], ids[j]))
            small, large = sorted((known[i], known[j]), key=lambda c: len(members[c]))
            for m in members[small]:
                known[m] = large
            members[large] += members.pop(small)

    queries = np.flatnonzero(block["query"]).tolist()
    for i in queries[:1]:
        look_for(i)
    # Any pair of different classes has a member outside the largest one, so that one need not be searched for.
    largest = max(members, key=lambda c: len(members[c]))
    for i in [i for i in queries[1:] if known[i] != largest or not block["query"].all()]:
        look_for(i)
    return pd.DataFrame(links, columns=["a", "b"])


def _neighbourhoods(sets: DataFrame) -> DataFrame:
    """``id``, ``hood``, ``block``, ``blocks``, ``n_shingles``, ``shingles``: each different set that has neighbours, once."""
    keyed = sets.where("id is not null").select("id", F.explode("keys").alias("key"))
    short = F.xxhash64("id")
    shared = saved(keyed.groupBy("key").agg(F.min(short).alias("low"), F.max(short).alias("high")).where("low < high").select("key"))
    met = saved(keyed.join(bounded_broadcast(shared), "key").distinct())
    near = components(met.join(met.groupBy("key").agg(F.min("id").alias("hub")), "key").select("id", "hub"))
    hoods = saved(near.union(near.select("component", "component").distinct()).toDF("id", "hood"))
    members = saved(sets.select("id", "shingles").join(bounded_broadcast(hoods), "id").groupBy("id").agg(
        F.first("hood").alias("hood"), F.first("shingles").alias("shingles")))
    blocks = members.groupBy("hood").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    return members.join(bounded_broadcast(saved(blocks)), "hood").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """``a``, ``b``: enough similar pairs of different sets to connect all that are similar."""
    def searched(blocks: DataFrame) -> DataFrame:
        return saved(blocks.groupBy("hood", "block").applyInPandas(search, "a binary, b binary"))

    columns = ["hood", "block", "id", "shingles", "class", "query"]
    members = _neighbourhoods(sets)
    found = searched(members.withColumn("class", F.col("id")).withColumn("query", F.lit(True)).select(columns))
    split = members.where("blocks > 1")
    joined = components(found)
    classes = saved(split.join(bounded_broadcast(joined), split["id"] == joined["node"], "left").select(
        *split.columns, F.coalesce("component", "id").alias("class")))
    largest = classes.groupBy("hood", "class").agg(F.count("*").alias("n")).groupBy("hood").agg(F.max_by("class", F.struct("n", "class")).alias("largest"))
    left = classes.join(bounded_broadcast(saved(largest)), "hood").where(F.col("class") != F.col("largest"))
    elsewhere = left.withColumn("home", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block != home")
    return found.union(searched(elsewhere.withColumn("query", F.lit(True)).select(columns).union(
        classes.withColumn("query", F.lit(False)).select(columns))))


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``: the smallest ``doc_id`` that links between similar documents lead to.

    Texts without words have no shingles and no links.  A NULL ``doc_id`` is never chosen while its group has
    another.  Rows that repeat a ``doc_id`` are documents of their own.  An empty table gives an empty result.
    """
    sets = saved(shingle_sets(documents, shingle_words))
    grouped = components(similar_sets(sets))
    owners = sets.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("owner"), F.count("*").alias("copies"))
    owners = saved(owners.join(bounded_broadcast(grouped), owners["id"] == grouped["node"], "left").select(
        "id", "owner", "copies", F.coalesce("component", "id").alias("class")))
    first = owners.groupBy("class").agg(F.min("owner").alias("component_id"), F.sum("copies").alias("size")).where("size > 1")
    shared = saved(owners.join(first, "class").select(F.col("id").alias("of"), "component_id"))
    return sets.join(bounded_broadcast(shared), F.col("id") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
