"""Pack documents into sequences of 4096 tokens by cutting-stock column generation.

Whole blocks of 4096 tokens fill sequences of their own.  What is left of each
document is an item, and items are counted in 128 classes of length.  A linear
program over patterns, ways to fill a sequence with classes, finds how often
to use each pattern; new patterns come from a knapsack that is solved against
the program's prices, until none helps.  It works on the 128 counts alone, so
its size doesn't depend on the number of documents.

Patterns are rounded down, and the documents of each class, ranked, are dealt
to the patterns that use it.  Items are counted by the lower bound of their
class, so a sequence may overflow; what overflows, and what rounding left
over, is laid end to end and cut every 4096 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import read_documents, saved, summed_before
from firmlake.llm.tokens import token_ids, vocabulary

LENGTH = 4096
CLASSES = 128
STEP = LENGTH // CLASSES
END = 2
ROWS = 1000  # documents tokenized at once
BUCKETS = 64  # parts of a class that are ranked apart

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_pattern(prices: np.ndarray) -> tuple[np.ndarray, float]:
    """The most valuable filling of CLASSES units, where class k takes k units, class 0 one; and its value."""
    units = np.maximum(np.arange(CLASSES), 1)
    best, choice = np.zeros(CLASSES + 1), np.full(CLASSES + 1, -1)
    for room in range(1, CLASSES + 1):
        values = np.where(units <= room, best[np.maximum(room - units, 0)] + prices, 0)
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], choice[room] = values[k], k
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(CLASSES), CLASSES
    while room > 0:
        if choice[room] < 0 or best[room] == best[room - 1]:
            room -= 1
            continue
        pattern[choice[room]] += 1
        room -= units[choice[room]]
    return pattern, float(best[-1])


def patterns_for(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, rounded down, so that none needs more items than there are."""
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    units = np.maximum(np.arange(CLASSES), 1)
    basis = np.diag((CLASSES // units[used]).astype(float))
    inverse, amounts = np.diag(1 / np.diag(basis)), counts[used] / np.diag(basis)
    best, idle = np.inf, 0
    while idle < CLASSES:  # columns that change nothing may follow each other for a while
        prices = np.zeros(CLASSES)
        prices[used] = inverse.sum(0)
        pattern, value = best_pattern(np.maximum(prices, 0))
        if value <= 1 + 1e-7:
            break
        change = (inverse * pattern[used]).sum(1)
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern[used]
        row, amount = inverse[out] / change[out], amounts[out] / change[out]
        inverse -= change[:, None] * row
        amounts = np.maximum(amounts - change * amount, 0)
        inverse[out], amounts[out] = row, amount
        idle = 0 if amounts.sum() < best * (1 - 1e-6) else idle + 1
        best = min(best, amounts.sum())
    amounts = np.floor(amounts + 1e-9).astype(int)
    out, left = [], counts.copy()
    for column, amount in zip(basis.T, amounts):
        pattern = np.zeros(CLASSES, int)
        pattern[used] = np.rint(column).astype(int)
        amount = min([int(amount), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if amount > 0:
            left = left - amount * pattern
            out.append((pattern, amount))
    return out


def _tokenized(definition: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Some rows at a time, as a whole batch of long texts and all its ids would take much memory.
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, max(b.num_rows, 1), ROWS)):
            ids = [x.astype("<u2" if x.max(initial=0) < 1 << 16 else "<u4") for x in token_ids(batch["text"], definition, end)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array([x.itemsize for x in ids], pa.int32()), pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "doc_tokens", "width", "ids"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each piece its ids, as unsigned little-endian 32-bit integers."""
    for batch in batches:
        rows = []
        for doc_id, tokens, width, ids, pieces in zip(*(batch[c] for c in ("doc_id", "doc_tokens", "width", "ids", "pieces")), strict=True):
            ids = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}")
            for piece in pieces.as_py():
                a, n = piece["start"], piece["length"]
                rows.append((doc_id.as_py(), a, n, ids[a:a + n].astype("<u4").tobytes(), tokens.as_py(), piece["sequence_id"], piece["offset"]))
            if len(rows) > 5000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in PIECES.split(", ")])


def packed(docs: DataFrame, tokenizer: str | None = None, end: int = END) -> DataFrame:
    """Pieces of documents and their places: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    `docs` has doc_id and text.  A document's tokens are its ids and `end`, so a null or empty text has one
    token.  Repeated rows are packed each on their own.  All sequences are full but for slack that no class
    fits and the last one.  `tokenizer` is the path of the tokenizer file.
    """
    spark = docs.sparkSession
    tokens = saved(
        docs.select("doc_id", "text").mapInArrow(_tokenized(vocabulary(tokenizer), end), "doc_id long, doc_tokens long, width int, ids binary")
        .withColumn("doc", F.monotonically_increasing_id()), "packing")
    lengths = tokens.select("doc", "doc_tokens", F.floor(F.col("doc_tokens") / LENGTH).alias("blocks"), (F.col("doc_tokens") % LENGTH).alias("rest"))

    items = lengths.where("rest > 0").select(
        "doc", F.col("doc_tokens") - F.col("rest"), "rest", F.floor(F.col("rest") / STEP).cast("int").alias("class"),
        F.pmod(F.xxhash64("doc"), F.lit(BUCKETS)).cast("int").alias("bucket"),
    ).toDF("doc", "start", "length", "class", "bucket")
    groups = items.groupBy("class", "bucket").agg(F.count("*").alias("n")).collect()  # at most CLASSES * BUCKETS rows
    counts, ranks = np.zeros(CLASSES, int), []
    for row in sorted(groups):
        ranks.append((row["class"], row["bucket"], int(counts[row["class"]])))
        counts[row["class"]] += row["n"]
    sequences, taken, shares = 0, np.zeros(CLASSES, int), []
    for pattern, amount in patterns_for(counts):
        for k in np.flatnonzero(pattern).tolist():
            upto = int(taken[k] + pattern[k] * amount)
            shares.append((k, int(taken[k]), upto, int(pattern[k]), sequences))
            taken[k] = upto
        sequences += amount
    # Both tables are bounded by the number of classes, buckets and patterns.
    ranks = F.broadcast(spark.createDataFrame(ranks, "class int, bucket int, before long"))
    shares = F.broadcast(spark.createDataFrame(shares, "class int, from long, upto long, times long, first long"))
    line = Window.partitionBy("class", "bucket").orderBy("doc")
    ranked = items.withColumn("rank", F.row_number().over(line) - 1).join(ranks, ["class", "bucket"]).withColumn("rank", F.col("rank") + F.col("before"))
    dealt = ranked.join(shares.withColumnRenamed("class", "k"), (F.col("class") == F.col("k")) & (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("upto")), "left")
    dealt = dealt.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("from")) / F.col("times")))
    # In its sequence each item begins where the one before ends; what passes the end is cut off.
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc")
    placed = (
        dealt.where("sequence_id is not null").withColumn("offset", F.sum("length").over(inside) - F.col("length"))
        .withColumn("fits", F.greatest(F.lit(0), F.least("length", LENGTH - F.col("offset"))))
    )
    placed = saved(
        placed.select("doc", "start", "length", "sequence_id", "offset", "fits")
        .unionByName(dealt.where("sequence_id is null").select("doc", "start", "length", "sequence_id", F.lit(0).alias("offset"), F.lit(0).alias("fits"))), "packing")
    # The rest is one long line, cut at every multiple of the length.
    loose = summed_before(placed.where("fits < length").select(
        "doc", (F.col("start") + F.col("fits")).alias("start"), (F.col("length") - F.col("fits")).alias("length")), "length", "doc", "at")
    room = LENGTH - F.col("at") % LENGTH
    loose = loose.select("doc", F.explode(F.array(
        F.struct("start", F.least("length", room).alias("length"), F.col("at")),
        F.struct((F.col("start") + room).alias("start"), (F.col("length") - room).alias("length"), (F.col("at") + room).alias("at")),
    )).alias("piece")).where("piece.length > 0").select(
        "doc", "piece.start", "piece.length", (2 * F.floor(F.col("piece.at") / LENGTH) + 2 * sequences).alias("sequence_id"), (F.col("piece.at") % LENGTH).alias("offset"))
    # Whole blocks take the odd numbers behind the patterns' even ones.
    blocks = summed_before(lengths.where("blocks > 0").select("doc", "blocks"), "blocks", "doc", "before").select(
        "doc", "before", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i")).select(
        "doc", (F.col("i") * LENGTH).alias("start"), F.lit(LENGTH).cast("long").alias("length"),
        (2 * (F.col("before") + F.col("i")) + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = (
        placed.where("fits > 0").select("doc", "start", F.col("fits").alias("length"), (2 * F.col("sequence_id")).alias("sequence_id"), "offset")
        .unionByName(loose).unionByName(blocks)
        .groupBy("doc").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    )
    return tokens.join(pieces, "doc").select("doc_id", "doc_tokens", "width", "ids", "pieces").mapInArrow(_cut, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    return packed(read_documents(spark, sf_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
