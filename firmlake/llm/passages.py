"""Remove repeated passages of words, found by fixed blocks.

Every text is an index of reference blocks: its words 1 to 18, 19 to 36 and so
on.  Any 35 consecutive words contain one whole block of their own text.  All
windows of 18 words, at every word, probe the index.  A hit is extended to the
windows of 35 words around it, and those that match as a whole elsewhere are
removed; overlapping ones join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.frames import read_documents
from firmlake.llm.hashing import slices, words_of
from firmlake.llm.repeats import Search, repeated, with_repeats

LENGTH = 35
BLOCK = 18
SEARCH = Search("words", LENGTH, BLOCK, LENGTH - BLOCK, marks=lambda places: places % BLOCK == 0)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for part in slices(batch["text"]):
            found = words_of(part)
            gone = repeated(batch["near"].slice(part.first, len(part)), batch["copied"].slice(part.first, len(part)), found.bounds, LENGTH)
            removed = np.concatenate([[0], np.cumsum(gone)])[found.bounds]
            # Gather the bytes of each kept word and one space behind it.
            starts, ends = found.starts[~gone], found.ends[~gone]
            sums = np.concatenate([[0], np.cumsum(ends - starts + 1)])
            source = np.arange(sums[-1]) - np.repeat(sums[:-1] - starts, ends - starts + 1)
            kept = np.append(part.data, np.uint8(32))[source]
            kept[sums[1:] - 1] = 32
            kept = kept.tobytes()
            edges = sums[found.bounds - removed].tolist()
            out += [(int(n), int(r), kept[a:max(a, b - 1)]) for n, r, a, b in zip(np.diff(found.bounds), np.diff(removed), edges, edges[1:])]
        n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text's words without passages found anywhere else.

    Every word inside a window of 35 words that also starts at another place, in any document, is
    removed, first occurrence included; windows are judged on the whole input.  Kept words are joined by
    one space.  A null text has no words.  Repeated rows count as documents of their own.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return with_repeats(keyed, SEARCH).select("doc_id", "text", "near", "copied").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept binary")


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    return without_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
