"""Centroid clustering that looks again only at vectors whose cluster may have changed.

Vectors stay in blocks of one Arrow batch each, so no round shuffles them.  In a block every cluster
keeps a heap of its vectors, ordered by how much farther the second nearest centroid is than their
own.  When centroids move, that gap shrinks by at most the two longest moves; the sum of these is kept
for each cluster instead of being taken off every vector.  A round pops the vectors whose gap is used
up, compares them exactly with all centroids and puts them back.  Only their changes of cluster leave
the block, summed, and are added to the clusters' sums.

Components are whole numbers, and distances and means are exact.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import read_table, saved

LARGEST = 1 << 26  # components must be smaller than this, so that sums of squares stay exact
ROUNDING = 1e-6  # gaps are real numbers; one this near to its end counts as used up

# A block: its ids and vectors, each cluster's heap (gaps, rows and sizes), and what left or joined clusters in the last round.
BLOCK = "ids array<long>, vectors binary, gaps binary, rows binary, sizes binary, changes array<struct<cluster: int, vectors: long, sums: array<long>>>"
_SCHEMA = pa.schema([
    ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("gaps", pa.binary()), ("rows", pa.binary()), ("sizes", pa.binary()),
    ("changes", pa.list_(pa.struct([("cluster", pa.int32()), ("vectors", pa.int64()), ("sums", pa.list_(pa.int64()))]))),
])


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of each vector to each centroid, in whole numbers."""
    return (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equal ones, and how much farther the next one is."""
    squared = squared_distances(vectors, centroids)
    best = squared.argmin(1)
    if len(centroids) == 1:
        return best, np.full(len(vectors), np.inf)
    two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2])
    return best, two[:, 1] - two[:, 0]


def reassign(vectors: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray, moved: np.ndarray) -> list[dict]:
    """Put each vector whose gap the centroids' moves have used up into its cluster's heap anew; returns what changed.

    `moved` is each cluster's sum of moves so far.  Gaps are stored with the sum at their time added.
    """
    expired, old = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= moved[cluster] + ROUNDING * (1 + moved[cluster]):
            expired.append(heapq.heappop(heap)[1])
            old.append(cluster)
    if not expired:
        return []
    new, gaps = nearest(vectors[expired], centroids)
    for cluster, gap, row in zip(new.tolist(), (gaps + moved[new]).tolist(), expired, strict=True):
        heapq.heappush(heaps[cluster], (gap, row))
    return _changes(vectors, np.array(expired), np.array(old), new)


def _changes(vectors: np.ndarray, rows: np.ndarray, old: np.ndarray, new: np.ndarray) -> list[dict]:
    """What these rows of a block take from their old clusters (-1: none) and bring to the new ones."""
    changes = []
    for cluster in np.union1d(new, old[old >= 0]).tolist():
        joined, left = rows[(new == cluster) & (old != cluster)], rows[(old == cluster) & (new != cluster)]
        if len(joined) + len(left):
            sums = vectors[joined].sum(0) - vectors[left].sum(0)
            changes.append({"cluster": cluster, "vectors": len(joined) - len(left), "sums": sums.tolist()})
    return changes


def _packed(ids: pa.Array, vectors: np.ndarray, heaps: list[list[tuple[float, int]]], changes: list[dict]) -> pa.RecordBatch:
    entries = [x for heap in heaps for x in heap]
    narrow = vectors.astype(next(t for t in (np.int8, np.int16, np.int32) if not vectors.size or np.abs(vectors).max() <= np.iinfo(t).max))
    return pa.RecordBatch.from_pylist([{
        "ids": ids.to_pylist(), "vectors": narrow.dtype.char.encode() + narrow.tobytes(),
        "gaps": np.array([g for g, _ in entries], np.float64).tobytes(), "rows": np.array([r for _, r in entries], np.int32).tobytes(),
        "sizes": np.array([len(heap) for heap in heaps], np.int32).tobytes(), "changes": changes}], _SCHEMA)


def _unpacked(batch: pa.RecordBatch, row: int, width: int) -> tuple[np.ndarray, list[list[tuple[float, int]]]]:
    raw = batch["vectors"][row].as_py()
    vectors = np.frombuffer(raw[1:], raw[:1].decode()).reshape(-1, width).astype(np.int64)
    entries = iter(zip(np.frombuffer(batch["gaps"][row].as_py(), np.float64).tolist(), np.frombuffer(batch["rows"][row].as_py(), np.int32).tolist(), strict=True))
    return vectors, [[next(entries) for _ in range(n)] for n in np.frombuffer(batch["sizes"][row].as_py(), np.int32).tolist()]


def _first_assignment(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            if np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"vectors to cluster need components below {LARGEST}")
            best, gaps = nearest(vectors, centroids)
            heaps = [[(float(gaps[r]), r) for r in np.flatnonzero(best == c).tolist()] for c in range(len(centroids))]
            for heap in heaps:
                heapq.heapify(heap)
            yield _packed(batch["id"], vectors, heaps, _changes(vectors, np.arange(len(best)), np.full(len(best), -1), best))

    return run


def _next_round(centroids: np.ndarray, moved: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vectors, heaps = _unpacked(batch, row, centroids.shape[1])
                changes = reassign(vectors, heaps, centroids, moved)
                yield _packed(batch["ids"][row].values, vectors, heaps, changes)

    return run


def _members(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vectors, heaps = _unpacked(batch, row, centroids.shape[1])
                cluster = np.zeros(len(vectors), np.int32)
                for c, heap in enumerate(heaps):
                    cluster[[r for _, r in heap]] = c
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def clustered(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """(id, cluster, distance) of every vector, and the final centroids.

    `vectors` has a long id and an array of whole numbers, `vector`, of one length and without nulls;
    repeated ids and rows count as often as they occur.  Each round assigns every vector to the nearest
    centroid, the first of equal ones, and moves each centroid to the mean of its vectors, rounded
    down.  A centroid without vectors stays.  A last assignment follows.  Distances are squared.
    """
    spark = vectors.sparkSession
    centroids = np.array(starts, np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long"), []
    k, width = centroids.shape
    sizes, sums = [0] * k, [[0] * width for _ in range(k)]
    moved = np.zeros(k)
    blocks = saved(vectors.select("id", "vector").mapInArrow(_first_assignment(centroids), BLOCK), "clusters")
    for turn in count(1):
        # One row for each cluster and component: their number doesn't depend on the vectors'.
        changes = blocks.select(F.inline("changes"))
        for cluster, joined in changes.groupBy("cluster").agg(F.sum("vectors")).collect():
            sizes[cluster] += joined
        for cluster, place, change in changes.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col")).collect():
            sums[cluster][place] += change
        if turn > rounds:
            break
        new = np.array([[s // n for s in total] if n else old for total, n, old in zip(sums, sizes, centroids.tolist(), strict=True)], np.int64)
        steps = np.sqrt(((new - centroids) ** 2).sum(1))
        # A vector's own centroid comes no nearer than by its step, nor any other than by the longest of theirs.
        moved += [steps[c] + max(np.delete(steps, c), default=0.0) for c in range(k)]
        centroids = new
        blocks = saved(blocks.mapInArrow(_next_round(centroids, moved), BLOCK), "clusters")
    return blocks.mapInArrow(_members(centroids), "id long, cluster int, distance long"), centroids.tolist()


def embedding_clusters(spark: SparkSession, sf_dir: str, clusters: int = 16, width: int = 64, rounds: int = 3) -> DataFrame:
    """Each embedding's cluster and its distance to the centroid, in steps of 1/64, with the clusters' totals.

    Vectors that are null, of another width, or hold a null or non-finite component take no part.
    Clustering starts from vectors that a hash of their id picks, so reruns agree.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, sf_dir, "embeddings").where((F.size("embedding") == width) & whole)
    vectors = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    starts = [r["vector"] for r in vectors.orderBy(order, "vector").limit(clusters).collect()]
    found, centroids = clustered(vectors, starts, rounds)
    found = saved(found, "cluster_members")
    facts = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(facts, "cluster")
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # over a row for each cluster
    return found.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
