"""Exact search for the vectors with the highest inner products.

Vectors are turned so that their first coordinates hold most of their length.
A task compares one block of queries with one block of candidates, longest
candidates first.  By the Cauchy-Schwarz inequality a product is at most the
first coordinates' product plus the product of what remains of both lengths;
a candidate whose bound is below a query's fifth best score so far is skipped,
and once the lengths alone can't reach it the rest of the block is, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import read_table, saved

BLOCK = 8192  # candidates compared at once with
QUERIES = 1024  # these many queries
STEP = 1024
LEADING = 16
SAMPLE = 20_000  # vectors that the rotation is fitted on; it changes the speed, not the result

PACKED = "block int, ids binary, vectors binary"


def _packed(width: int):
    def run(table: pa.Table) -> pa.Table:
        vectors = np.zeros((len(table), width))
        lists = table["vector"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(-(vectors ** 2).sum(1), kind="stable")
        return pa.table({"block": table["block"][:1], "ids": pa.array([table["vec_id"].to_numpy()[order].tobytes()], pa.binary()), "vectors": pa.array([vectors[order].tobytes()], pa.binary())})

    return run


def top_products(query_ids, queries, ids, vectors, turn: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of each query's k best candidates; candidates come longest first."""
    lead, rest = queries @ turn[:, :LEADING], queries @ turn[:, LEADING:]
    rest, length = np.sqrt((rest ** 2).sum(1)), np.sqrt((queries ** 2).sum(1))
    own_lead, own_rest = vectors @ turn[:, :LEADING], np.sqrt(((vectors @ turn[:, LEADING:]) ** 2).sum(1))
    lengths = np.sqrt((vectors ** 2).sum(1))
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        # A millionth of the lengths' product covers rounding in the turned coordinates.
        live = np.flatnonzero(length * lengths[at] * (1 + 1e-6) + 1e-6 >= least)
        if not len(live):
            break
        bound = lead[live] @ own_lead[part].T + np.outer(rest[live], own_rest[part]) + 1e-6 * (1 + np.outer(length[live], lengths[part]))
        hopeful = bound >= least[live][:, None]
        live, hopeful = live[hopeful.any(1)], hopeful[hopeful.any(1)]
        products = queries[live] @ vectors[part].T  # whole numbers, so exact
        for q, mine, scores in zip(live.tolist(), hopeful, products, strict=True):
            pick = np.flatnonzero(mine & (scores >= least[q]) & (ids[part] != query_ids[q]))
            if not len(pick):
                continue
            s, i = np.concatenate([best[q][0], scores[pick]]), np.concatenate([best[q][1], ids[part][pick]])
            order = np.lexsort((i, -s))[:k]
            best[q] = s[order], i[order]
            if len(order) == k:
                least[q] = s[order[-1]]
    for q, (scores, found) in zip(query_ids.tolist(), best, strict=True):
        yield from ((q, i, int(s)) for s, i in zip(scores.tolist(), found.tolist()))


def _searched(turn: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = [np.frombuffer(batch[c][row].as_buffer(), t) for c, t in (("query_ids", np.int64), ("queries", np.float64), ("ids", np.int64), ("vectors", np.float64))]
                found = list(top_products(data[0], data[1].reshape(-1, len(turn)), data[2], data[3].reshape(-1, len(turn)), turn, k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, wanted, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each wanted vector with all others.

    `vectors` has vec_id and vector, whole numbers as doubles; `wanted` is a condition on vec_id.  Equal
    scores rank by the smaller vec_id.  Shorter vectors count as ending in zeros.
    """
    vectors = saved(vectors, "search")
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = vectors.where(wanted)
    n_blocks, n_queries = 1 + count // BLOCK, 1 + asked.count() // QUERIES
    width = width or 1
    sample = np.zeros((0, width))
    rows = vectors.select("vector").limit(SAMPLE).toPandas()["vector"]
    if len(rows):
        sample = np.array([np.pad(np.asarray(x, float), (0, width - len(x))) for x in rows])
    turn = np.linalg.svd(sample.T @ sample)[0]

    def blocks(df: DataFrame, n: int) -> DataFrame:
        return df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).groupBy("block").applyInArrow(_packed(width), PACKED)

    queries = blocks(asked, n_queries).toDF("query_block", "query_ids", "queries")
    pairs = blocks(vectors, n_blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    found = pairs.repartition(n_blocks * n_queries, "block", "query_block").join(queries, "query_block").select("query_ids", "queries", "ids", "vectors").mapInArrow(
        _searched(turn, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by inner product in steps of 1/256.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, sf_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
