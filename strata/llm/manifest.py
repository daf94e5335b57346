"""A Merkle manifest of a document table: one hash proves the whole table, a short proof each document.

Every document is a leaf.  The leaves of a language form a tree by ``doc_id``, in which
eight consecutive nodes become one, and the languages' roots form one more such tree.

A tree is worked on in superblocks of :data:`LEVELS` levels.  On the way up each superblock
is reduced to its top node.  On the way down its nodes meet the hashes that they need from
outside, one row for a superblock, and get their proofs.  So no task sees more than
``8 ** LEVELS`` nodes, however large a language is.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved
from strata.operators.joins import bounded_broadcast
from strata.operators.sequence import dense_sequence

# Executors get this module's functions by value, so they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FANOUT = 8
LEVELS = 4  # of a superblock
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree long, place long, size long, digest string"
_PROOF = "tree long, place long, before array<string>, after array<string>, subroot string, root string"
_TREE_OF_ROOTS = -1


def combined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's fields, each with its length in bytes, so that no two rows hash the same text."""
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v))
                             for v in values]), 256)


def in_lower_case(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _layers(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, in a tree of ``size`` nodes; the last level has one."""
    layers = [digests]
    while size > 1 and len(layers) <= LEVELS:
        layers.append([combined(layers[-1][i:i + FANOUT]) for i in range(0, len(layers[-1]), FANOUT)])
        size = -(-size // FANOUT)
    return layers


def _superblock(nodes: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]]]:
    nodes = nodes.sort_values("place", ignore_index=True)
    return nodes, _layers(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))


def _siblings(layers: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """For each level, the hashes before and after node ``i`` in its run of eight."""
    before, after = [], []
    for layer in layers[:-1]:
        start = i - i % FANOUT
        before.append("".join(layer[start:i]))
        after.append("".join(layer[i + 1:start + FANOUT]))
        i //= FANOUT
    return before, after


def _block() -> Column:
    return F.floor(F.col("place") / FANOUT ** LEVELS).alias("block")


def _top_nodes(nodes: DataFrame) -> DataFrame:
    """Every superblock reduced to one node of the next layer."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        nodes, layers = _superblock(block)
        size = -(-int(nodes["size"].iloc[0]) // FANOUT ** LEVELS)
        return pd.DataFrame([(key[0], key[1], size, layers[-1][0])], columns=["tree", "place", "size", "digest"])

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInPandas(reduce, _NODE)


def _up_to_roots(nodes: DataFrame) -> list[DataFrame]:
    """The layers of nodes up to the one where every tree has a single node."""
    layers = [nodes]
    while layers[-1].where("size > 1").limit(1).count():
        layers.append(saved(_top_nodes(layers[-1])))
    return layers


def _exchange(nodes: DataFrame, outer: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Bring each superblock's nodes together with the proof of its top node, and finish every node with its own."""
    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes, layers = _superblock(block)
        top = above.iloc[0]
        proofs = (_siblings(layers, i) for i in range(len(nodes)))
        return finish(nodes, [([*before, *top["before"]], [*after, *top["after"]]) for before, after in proofs], top)

    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "place")).applyInPandas(join, schema)


def _passed_down(nodes: pd.DataFrame, proofs: list, top: pd.Series) -> pd.DataFrame:
    out = nodes[["tree", "place"]].assign(before=[b for b, _ in proofs], after=[a for _, a in proofs])
    return out.assign(subroot=top["subroot"], root=top["root"])


def _folded(nodes: pd.DataFrame, proofs: list, top: pd.Series) -> pd.DataFrame:
    folded = []
    for digest, (before, after) in zip(nodes["claimed"], proofs):
        for b, a in zip(before, after):
            digest = combined([b, digest, a])
        folded.append(digest)
    hashes = [combined([part for pair in zip(before, after) for part in pair]) for before, after in proofs]
    return pd.DataFrame({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": top["subroot"], "root": top["root"],
                         "proof_sha256": hashes, "folded_root": folded, "verified": [f == top["root"] for f in folded]})


def verify(documents: DataFrame, claimed: Column | None = None) -> DataFrame:
    """A row for each document: its ``leaf``, its language's ``subroot``, the table's ``root``, a hash of
    its proof, and the root that the proof gives for the text ``claimed`` (by default its own), which
    is ``verified`` if that is the true root.

    NULLs have a hash of their own and come first in every order.  Repeated rows are leaves of
    their own, next to each other.  An empty table gives an empty result.  Columns other than
    :data:`FIELDS` do not count.
    """
    leaf = leaf_hash()
    leaves = documents.select("lang", "doc_id", leaf.alias("digest"), (leaf if claimed is None else leaf_hash(text=claimed)).alias("claimed"))
    numbered = dense_sequence(leaves, ["lang", "doc_id", "digest"], "number")
    trees = saved(numbered.groupBy("lang").agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    of = bounded_broadcast(trees.withColumnRenamed("lang", "of"))
    nodes = numbered.join(of, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "claimed", F.col("doc_id").cast("long").alias("doc_id"))

    up = _up_to_roots(nodes)
    roots = dense_sequence(up[-1].select("tree", "digest"), ["tree"], "number").select(
        "tree", (F.col("number") - 1).alias("place"), F.col("digest").alias("subroot"))
    top = _up_to_roots(roots.select(F.lit(_TREE_OF_ROOTS).cast("long").alias("tree"), "place",
                                    F.lit(roots.count()).cast("long").alias("size"), F.col("subroot").alias("digest")))
    none = F.array().cast("array<string>")
    proofs = top[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for layer in reversed(top[:-1]):
        proofs = saved(_exchange(layer, proofs, _passed_down, _PROOF))
    # From here on each language's own tree: the proof of its root is that of a node of the tree of roots.
    proofs = proofs.drop("tree", "subroot").join(roots, "place").withColumn("place", F.lit(0).cast("long"))
    for layer in reversed(up[1:-1]):
        proofs = saved(_exchange(layer, proofs, _passed_down, _PROOF))
    return _exchange(nodes, proofs, _folded, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                             "folded_root string, verified boolean")
