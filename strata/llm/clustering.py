"""Cluster vectors around centroids, looking again only at vectors that may have changed cluster.

Vectors are kept in blocks.  In each block every cluster has a heap of its vectors, ordered by the gap between
a lower bound on the distance to any other centroid and an upper bound on that to their own.
When centroids move, the gaps of a whole cluster shrink by the same amount, which is added up once for the
cluster instead of changing its heap.  Only vectors whose gap has run out are popped, compared with all
centroids exactly and pushed again (Hamerly and Drake, Accelerating Lloyd's Algorithm for k-Means Clustering, 2015).
"""

from __future__ import annotations

import sys
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved

# Executors get this module's functions by value, so they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_VECTORS = 4096
_SLACK = 1e-6  # gaps are rounded, so those this small count as run out
#: ``held`` entries of ``gaps`` and ``members`` are a cluster's heap, one after another.  ``change`` is what the last round
#: added to each cluster: its vectors' sum by component, and their number.
_BLOCK = "ids array<long>, vectors binary, gaps binary, members binary, held array<int>, change array<long>"
_COLUMNS = ["ids", "vectors", "gaps", "members", "held", "change"]

Heaps = list[list[tuple[float, int]]]


def whole_vectors(embeddings: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id``, ``vector``: vectors of that many finite components, each as the integer ``floor(scale * x)``."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return embeddings.where((F.size(x) == components) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The same integers in as few bytes each as hold them all."""
    return next(small for t in (np.int16, np.int32, np.int64) if ((small := numbers.astype(t)) == numbers).all())


def _packed(ids: list, vectors: bytes, heaps: Heaps, change: np.ndarray) -> pd.DataFrame:
    entries = [entry for heap in heaps for entry in heap]
    return pd.DataFrame([(ids, vectors, np.array([gap for gap, _ in entries], float).tobytes(), np.array([i for _, i in entries], np.int32).tobytes(),
                          [len(heap) for heap in heaps], change.ravel().tolist())], columns=_COLUMNS)


def _unpacked(block) -> tuple[np.ndarray, Heaps]:
    components = len(block.change) // (len(block.held) - 1) - 1
    width = len(block.vectors) // len(block.ids) // components
    vectors = np.frombuffer(block.vectors, f"i{width}").reshape(-1, components)
    entries = list(zip(np.frombuffer(block.gaps, float).tolist(), np.frombuffer(block.members, np.int32).tolist()))
    return vectors, [entries[end - held:end] for held, end in zip(block.held, np.cumsum(block.held))]


def settle(vectors: np.ndarray, heaps: Heaps, centroids: np.ndarray, spent: list[float]) -> np.ndarray:
    """Bring the vectors whose gap has run out to their nearest centroid, the first of equally near ones.

    ``spent`` is by how much each heap's gaps have shrunk so far.  The last heap holds vectors without a
    cluster.  Returns what this adds to each cluster.
    """
    change = np.zeros((len(centroids), vectors.shape[1] + 1), np.int64)
    popped = []
    for cluster, (heap, shrunk) in enumerate(zip(heaps, spent)):
        while heap and heap[0][0] - shrunk <= _SLACK:
            popped.append((heappop(heap)[1], cluster))
    if popped:
        looked_at = np.array([i for i, _ in popped])
        found = vectors[looked_at].astype(np.int64)
        distances = np.stack([((found - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        nearest = distances.argmin(axis=1)
        two = np.sqrt(np.sort(distances, axis=1)[:, :2])
        gaps = two[:, 1] - two[:, 0] if len(centroids) > 1 else np.full(len(two), np.inf)
        for (i, before), cluster, gap, vector in zip(popped, nearest.tolist(), gaps.tolist(), found):
            heappush(heaps[cluster], (gap + spent[cluster], i))
            if cluster != before:
                change[cluster] += np.append(vector, 1)
                if before < len(centroids):
                    change[before] -= np.append(vector, 1)
    return change


def _blocks(vectors: DataFrame, clusters: int) -> DataFrame:
    """The vectors in blocks, none in a cluster yet."""
    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.iloc[at:at + BLOCK_VECTORS]
                found = _narrow(np.stack(part["vector"].to_numpy()))
                heaps = [[] for _ in range(clusters)] + [[(-np.inf, i) for i in range(len(part))]]
                ids = [None if pd.isna(i) else int(i) for i in part["vec_id"]]
                yield _packed(ids, found.tobytes(), heaps, np.zeros((clusters, found.shape[1] + 1), np.int64))

    return vectors.mapInPandas(pack, _BLOCK)


def _settled(blocks: DataFrame, centroids: np.ndarray, spent: list[float]) -> DataFrame:
    def step(batches):
        for batch in batches:
            for block in batch.itertuples():
                vectors, heaps = _unpacked(block)
                change = settle(vectors, heaps, centroids, spent)
                yield _packed(block.ids, block.vectors, heaps, change)

    return saved(blocks.mapInPandas(step, _BLOCK))


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared) as the heaps have it."""
    def read(batches):
        for batch in batches:
            for block in batch.itertuples():
                vectors, heaps = _unpacked(block)
                clusters = np.empty(len(vectors), np.int32)
                for cluster, heap in enumerate(heaps):
                    clusters[[i for _, i in heap]] = cluster
                distances = ((vectors.astype(np.int64) - centroids[clusters]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": pd.array(block.ids, "Int64"), "cluster": clusters, "distance": distances})

    return blocks.mapInPandas(read, "vec_id long, cluster int, distance long")


def cluster(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``, ``centroid_sha256`` of every whole vector.

    The first centroids are the vectors with the smallest hashes of their id.  Each round brings every vector to its
    nearest centroid and moves centroids to the floor of their vectors' mean; then vectors are assigned once more.

    Vectors with another number of components, or with missing or infinite ones, are left out.  Those without an id
    take part but are no first centroid.  Repeated rows count each time.  Fewer vectors than clusters make fewer
    clusters, and an empty table gives an empty result.  All is exact while squared distances fit in 64 bits.
    """
    spark = embeddings.sparkSession
    vectors = saved(whole_vectors(embeddings, components, scale))
    name = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(name, "vector").limit(clusters).collect()
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.select("vec_id").where("false").join(spark.createDataFrame([], schema).withColumn("distance", F.lit(0).cast("long"))).select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    centroids = np.array([r.vector for r in first], np.int64)
    k, width = len(centroids), components + 1
    totals, spent, blocks = np.zeros((k, width), object), [0.0] * (k + 1), _blocks(vectors, k)
    for _ in range(rounds):
        blocks = _settled(blocks, centroids, spent)
        # As many sums as centroids have components, whatever the number of vectors.
        for at, change in blocks.select(F.posexplode("change").alias("at", "by")).groupBy("at").agg(F.sum(F.col("by").cast("decimal(38,0)"))).collect():
            totals[at // width][at % width] += int(change)
        moved = np.array([[t // int(row[-1]) for t in row[:-1]] if row[-1] else old for row, old in zip(totals, centroids)], np.int64)
        drift = np.sqrt(((moved - centroids) ** 2).sum(axis=1)).tolist()
        for c in range(k):
            spent[c] += drift[c] + max((d for j, d in enumerate(drift) if j != c), default=0.0)
        centroids = moved
    found = saved(_nearest(_settled(blocks, centroids, spent), centroids))
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    summary = spark.createDataFrame([(c, within, sum(inertia.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                                     for c, within in inertia.items()], schema)
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
