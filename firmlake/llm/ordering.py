"""Write token sequences in training order.

Every sequence has a number, and a keyed permutation of all numbers gives its
slot in the training order.  The permutation is a Feistel network on the
smallest even-sized bit field that holds all numbers; a result outside the
range is sent through again until it falls inside (cycle walking).  So the
order is random, needs no table, and any slot can be traced back.

Records have one size, and shards hold a fixed number of them in slot order.
The record of slot s begins at byte s % SHARD * stride of shard s // SHARD, so
a reader can stop and go on at any slot.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import read_documents, saved, shuffles_given_up
from firmlake.llm.hashing import mix
from firmlake.llm.tokens import token_ids, vocabulary
from firmlake.session import run_dir

LENGTH = 512  # ids in a record
SHARD = 8192  # records in a shard
END, PADDING = 49407, 49407
ROUNDS = 6
GROUPS = 3  # groups of shards that are written one after the other, so that only one group's records are in exchange


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each number below `count`: a permutation that `key` picks."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    values = numbers.astype(np.uint64)
    todo = np.arange(len(values))
    while len(todo):
        left, right = values[todo] >> np.uint64(half), values[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        values[todo] = left << np.uint64(half) | right
        todo = todo[values[todo] >= count]
    return values.astype(np.int64)


def _records(definition: str):
    """Cut each text's ids, closed by END, into records of LENGTH, the last one padded; `before` counts the task's earlier records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            counts, firsts, records = [], [], []
            for ids in token_ids(batch["text"], definition, END):
                n = -(-len(ids) // LENGTH)
                record = np.full(n * LENGTH, PADDING, "<u2")
                record[:len(ids)] = ids
                counts.append(len(ids))
                firsts.append(before)
                records.append(record.tobytes())
                before += n
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(firsts, pa.int64()), pa.array(records, pa.binary())], ["doc_id", "n_ids", "before", "records"])

    return run


def _slotted(count: int, key: int, group: int, groups: int):
    """Put each record's slot in place of its number, and keep one group's records: every `groups`-th shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = slots(batch["number"].to_numpy(), count, key)
            rows = pa.RecordBatch.from_arrays([pa.array(found), *batch.columns[1:]], ["slot", *batch.schema.names[1:]])
            yield rows if groups == 1 else rows.filter(pa.array(found // SHARD % groups == group))

    return run


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each document's records, and where they stand among all records: `part` and the records `before` it there.

    A null or empty text has one id, END.  Repeated rows have records of their own.
    """
    definition = vocabulary(tokenizer)
    if max(json.loads(definition)["model"]["vocab"].values()) >= 1 << 16:
        raise ValueError("records hold ids of 16 bits, and the tokenizer has larger ones")
    return saved(docs.select("doc_id", "text").mapInArrow(_records(definition), "doc_id long, n_ids long, before long, records binary")
                 .withColumn("part", F.spark_partition_id()), "ordering", "zstd")


def in_training_order(tokens: DataFrame, key: int = 1, with_records: bool = True, group: int = 0, groups: int = 1) -> DataFrame:
    """(slot, shard, offset, doc_id, start, length, record), in slot order with a partition for each shard.

    `record` holds LENGTH unsigned little-endian 16-bit ids; the first `length` are the document's ids
    from `start` on.  It begins at byte `offset` of its shard.  Of several `groups`, each holds every
    `groups`-th shard, from shard `group` on.
    """
    stride = 2 * LENGTH
    per_part = tokens.groupBy("part").agg(F.sum(F.ceil(F.col("n_ids") / LENGTH)).alias("n"))
    count = per_part.agg(F.sum("n")).first()[0] or 0
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))  # a row for each task
    numbered = tokens.join(F.broadcast(starts), "part").withColumn(
        "i", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n_ids") / LENGTH) - 1)))
    record = [F.substring("records", (F.col("i") * stride + 1).cast("int"), F.lit(stride)).alias("record")] if with_records else []
    cut = numbered.select(
        (F.col("first") + F.col("before") + F.col("i")).alias("number"), "doc_id", (F.col("i") * LENGTH).alias("start"),
        F.least(F.lit(LENGTH), F.col("n_ids") - F.col("i") * LENGTH).alias("length"), *record)
    columns = "slot long, doc_id long, start long, length long" + ", record binary" * with_records
    return (
        cut.mapInArrow(_slotted(count, key, group, groups), columns).withColumn("shard", F.floor(F.col("slot") / SHARD))
        .repartitionById(1 + count // SHARD // groups, F.floor(F.col("shard") / groups).cast("int")).sortWithinPartitions("shard", "slot")
        .select("slot", "shard", (F.col("slot") % SHARD * stride).alias("offset"), "doc_id", "start", "length", *["record"] * with_records)
    )


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records in slot order as one row for each shard."""
    rows = (row for batch in batches for row in zip(batch["shard"].to_pylist(), batch["record"], strict=True))
    for shard, records in groupby(rows, itemgetter(0)):
        yield pa.RecordBatch.from_pydict({"shard": [shard], "data": [b"".join(r.as_py() for _, r in records)]})


def write_shards(ordered: DataFrame, path: str, mode: str = "error") -> None:
    """Write each shard as one binary file in a folder of its own, `shard=<number>`.

    A record begins at its `offset`; a newline follows the last one.  A shard has SHARD records, the last one fewer.
    """
    # Spark's text writer puts down a string's bytes as they are.
    shards = ordered.select("shard", "record").mapInArrow(_joined, "shard long, data binary")
    with shuffles_given_up(ordered.sparkSession):
        shards.select("shard", F.col("data").cast("string")).write.mode(mode).partitionBy("shard").text(path)


def training_order(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token records in a shuffled, resumable order; returns where each record lies."""
    tokens = tokenized(read_documents(spark, sf_dir))
    path = out_dir or run_dir(spark, "shards")
    for group in range(GROUPS):
        write_shards(in_training_order(tokens, group=group, groups=GROUPS), path, "append" if group else "error")
    return in_training_order(tokens, with_records=False)
