"""Remove repeated byte strings, by hashes at sampled places.

No suffix array is built.  Places are sampled at positions whose remainder modulo 133 is in a perfect
difference cover: for any two positions some shift of less than 133 bytes
takes both onto samples.  So two equal 200-byte strings hold a pair of samples
at the same place, with at least 67 common bytes behind them.  The 66 bytes from each sample on are
hashed, and hashes found in one place only rule out most strings.  Around the
others the hashes of whole 200-byte strings are compared.  All hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.frames import read_documents
from firmlake.llm.hashing import slices
from firmlake.llm.repeats import Search, repeated, with_repeats

LENGTH = 200
PERIOD = 133
# A perfect difference set: each remainder modulo 133 but 0 is one difference of two of its members.
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)

SEARCH = Search("bytes", LENGTH, 66, PERIOD - 1, sends=lambda places: _IN_COVER[places % PERIOD])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for part in slices(batch["text"]):
            gone = repeated(batch["near"].slice(part.first, len(part)), batch["copied"].slice(part.first, len(part)), part.offsets, LENGTH)
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            inner = part.offsets[(part.offsets > 0) & (part.offsets < len(gone))]
            begins[inner] = gone[inner]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[part.offsets] for x in (gone, begins))
            kept = part.data[~gone].tobytes()
            edges = (part.offsets - removed).tolist()
            out += [(int(n), int(r), int(s), kept[a:b]) for n, r, s, a, b in zip(np.diff(part.offsets), np.diff(removed), np.diff(spans), edges, edges[1:])]
        n, removed, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's bytes without strings found anywhere else.

    Every byte inside a 200-byte string that also starts at another place, in any document, is removed,
    first occurrence included; places are judged on the whole input.  A null text is empty.  Repeated
    rows count as documents of their own, so from 200 bytes on they remove each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return with_repeats(keyed, SEARCH).select("doc_id", "text", "near", "copied").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated byte strings, as a digest."""
    return without_repeated_strings(read_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
