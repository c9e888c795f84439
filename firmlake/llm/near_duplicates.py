"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of distinct shingles, runs of five words unless the caller
asks for another length.  Its sketch has 128
buckets; each keeps the smallest hash that fell in it, compressed to its
leading-zero count and ten mantissa bits.  An empty bucket borrows from
another one, chosen in a fixed random order, so short texts have full
sketches too.  Bands of four buckets bring similar documents together.

Documents with equal sets form a class and are compared once.  Within a band,
classes are first compared with one hub only, the member that shares most
bands with others, which joins most groups.  Where a band still holds separate
components, its members are compared in blocks: first their sketches, then the
full sets of those that have a similar sketch in another component.  Only links
that join components leave a block.  So every two classes that share a band are
either compared or already connected, and every link is confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.components import components
from firmlake.llm.frames import carried, read_documents, saved
from firmlake.llm.hashing import mix, prefix_sums, slices, span_hashes, words_of

BUCKETS, BAND = 128, 4
MANTISSA = 10
# Classes of one band, and their shingles, that are compared with as many others at a time.
BLOCK, BLOCK_SHINGLES = 1024, 4_000_000
PART_ROWS = 20_000  # rows of small bands that are compared in one call
# At a similarity of 0.8, an estimate from 128 buckets is off by more than this less often than all bands differ.
MARGIN = 0.21

_random = np.random.default_rng(77)
_BOUNDS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)
_LENDERS = np.argsort(_random.random((BUCKETS, BUCKETS)), axis=1)
_ORDER = _random.permutation(BUCKETS)
_FACTORS = _random.integers(1, 1 << 62, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes: `length` words each, or all words of a shorter text."""
    for part in slices(texts):
        found = words_of(part, lower=True)
        sums = prefix_sums(found.hashes)
        for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
            starts = np.arange(a, max(b - length + 1, min(a + 1, b)))
            yield np.unique(span_hashes(sums, starts, np.minimum(starts + length, b)))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 compressed minima of a set that isn't empty."""
    first = np.searchsorted(shingles, _BOUNDS)
    filled = np.append(first[1:], len(shingles)) > first
    least = (shingles[np.minimum(first, len(shingles) - 1)] << np.uint64(7)) | np.uint64(1 << 6)
    # The bits of a double are an exponent, which counts leading zeros, and a mantissa.
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    out = (bits - np.uint64(1023 << MANTISSA)).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = _LENDERS[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return out


def _sketched(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for shingles in shingle_sets(batch["text"], length):
                sizes.append(len(shingles))
                ids.append(int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None)
                sketches.append(registers(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                ["key", "doc_id", "text_hash", "n_shingles", "node", "sketch"])

    return run


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A key for each band of each sketch."""
    bands = BUCKETS // BAND
    parts = (sketches[:, _ORDER].astype(np.uint64) + np.uint64(1)) * _FACTORS
    return mix(parts.reshape(-1, bands, BAND).sum(2) + np.arange(bands, dtype=np.uint64) * _FACTORS[:bands]).view(np.int64)


def _read_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and band: the band's key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = band_keys(_read_sketches(batch["sketch"]))
        nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], ["band", "node"])


def _packed_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array([x.tobytes() for x in shingle_sets(part["text"], length)], pa.binary())], ["node", "shingles"])

    return run


def _fewest_equal(least: float) -> int:
    """Equal registers that sketches have at least if a similarity of `least` isn't ruled out."""
    chance = 2.0 ** -MANTISSA  # of equal registers from different minima
    return math.ceil(BUCKETS * ((least - MARGIN) * (1 - chance) + chance))


def _likely(least: float):
    """Keep pairs whose sketches don't rule out a similarity of `least`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                equal = (_read_sketches(batch["sketch_a"]) == _read_sketches(batch["sketch_b"])).sum(1)
                yield batch.select(["a", "b"]).filter(pa.array(equal >= _fewest_equal(least)))

    return run


def _similar(table: pa.Table, roots: np.ndarray, fewest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one band with different roots and at least `fewest` equal registers.

    `table` is sorted by band and pair of blocks.  Classes that share several bands are paired in the first of them.
    """
    band, low, high, block = (table[x].to_numpy() for x in ("band", "low", "high", "block"))
    sketches = _read_sketches(table["sketch"])
    keys = band_keys(sketches)
    edges = np.flatnonzero((np.diff(band) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    for a, b in zip([0, *edges], [*edges, len(band)], strict=True):
        rows = np.arange(a, b)
        left, right = rows[block[a:b] == low[a]], rows[block[a:b] == high[a]]
        step = max(1, (1 << 16) // max(1, len(right)))
        for start in range(0, len(left) if len(right) else 0, step):
            mine = left[start:start + step]
            equal = (sketches[mine][:, None] == sketches[right]).sum(2, dtype=np.uint8)
            x, y = np.nonzero((equal >= fewest) & (roots[mine][:, None] != roots[right]))
            x, y = mine[x], right[y]
            good = keys[x, (keys[x] == keys[y]).argmax(1)] == band[a]
            if low[a] == high[a]:
                good &= x < y
            yield x[good], y[good]


_BY_BLOCKS = [("band", "ascending"), ("low", "ascending"), ("high", "ascending")]


def _with_candidates(least: float):
    """Keep the rows that have a similar sketch in another component."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(_BY_BLOCKS)
        wanted = np.zeros(len(table), bool)
        for x, y in _similar(table, table["root"].to_numpy(), _fewest_equal(least)):
            wanted[x] = wanted[y] = True
        return table.filter(pa.array(wanted)).drop_columns("part")

    return run


def _joining(percent: int):
    """Links between components, confirmed on full sets; components joined here need no more links."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(_BY_BLOCKS)
        node, roots = table["node"].to_numpy(), table["root"].to_numpy().copy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        # Shingles as small numbers, so that a set can be marked in an array.
        numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        marked = np.zeros(int(sizes.sum()), np.int32)
        found = []
        for x, y in _similar(table, roots, _fewest_equal(percent / 100)):
            edges = np.flatnonzero(np.diff(x)) + 1
            for others in np.split(y, edges) if len(x) else []:
                one = x[0]
                x = x[len(others):]
                others = others[(roots[others] != roots[one]) & (100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one]))]
                if not len(others):
                    continue
                marked[numbers[one]] = 1
                common = np.add.reduceat(marked[np.concatenate([numbers[i] for i in others])], np.cumsum(sizes[others]) - sizes[others])
                marked[numbers[one]] = 0
                others = others[100 * common >= percent * (sizes[one] + sizes[others] - common)]
                joined, first = np.unique(roots[others], return_index=True)
                found += [(max(node[one], node[i]), min(node[one], node[i])) for i in others[first]]
                if len(joined):
                    roots[np.isin(roots, joined)] = roots[one]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _confirmed(percent: int):
    """Keep pairs whose full sets are similar enough."""
    def linked(a: bytes, b: bytes) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate([a, b]), kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= percent * (len(both) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [linked(a.as_py(), b.as_py()) for a, b in zip(batch["set_a"], batch["set_b"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _between_components(bands: DataFrame, roots: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of classes that share a band and aren't connected yet."""
    rows = bands.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Two classes alone in a band have been compared, as one of them was the hub.
    apart = rows.join(classes.select("node", "size"), "node").groupBy("band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"),
        F.count("*").alias("n"), F.min("root").alias("first"), F.max("root").alias("last")).where("first != last and n > 2")
    rows = rows.join(apart.select("band", "blocks"), "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = saved(
        rows.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root")
        .join(classes.select("node", "size", "sketch"), "node"), "near_duplicates")
    columns = "band long, low long, high long, block long, node long, root long, size long, sketch binary"

    def dealt(rows: DataFrame, parts: int) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("band", "low", "high"), F.lit(parts)))

    names = [x.split()[0] for x in columns.split(", ")]
    rows = saved(
        dealt(rows.select(names), 1 + rows.count() // PART_ROWS).groupBy("part").applyInArrow(_with_candidates(percent / 100), columns), "near_duplicates")
    parts = 1 + (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES
    return saved(dealt(rows.join(sets, "node"), parts).groupBy("part").applyInArrow(_joining(percent), "a long, b long"), "near_duplicates")


def _with_keys(docs: DataFrame) -> DataFrame:
    """(row, key): the rows, each with a number of its own, which stays the same as the table is saved."""
    return saved(carried(docs).withColumn("key", F.monotonically_increasing_id()), "near_duplicates")


def _grouped(rows: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """(key, doc_id, text_hash, n_shingles, component_id, kept, chosen) for every row; one row of each group is chosen."""
    docs = rows.select("key", "row.doc_id", F.xxhash64("row.text").alias("text_hash"), "row.text")
    sketches = saved(
        docs.mapInArrow(_sketched(shingle_words), "key long, doc_id long, text_hash long, n_shingles long, node long, sketch binary"), "near_duplicates")
    whole = sketches.where("node is not null")
    classes = saved(whole.groupBy("node").agg(F.min("key").alias("key"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size")), "near_duplicates")
    bands = classes.select("node", "sketch").mapInArrow(_banded, "band long, node long")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    bands = saved(bands.join(shared, "band"), "near_duplicates")
    # How many others a class meets over all bands: the highest is nearest to the middle of its group.
    meets = bands.groupBy("node").agg(F.sum("n").alias("meets"))
    sets = saved(
        docs.join(classes.join(meets, "node").select("key", "node"), "key")
        .select("node", "text").mapInArrow(_packed_sets(shingle_words), "node long, shingles binary"), "near_duplicates")
    bands = saved(bands.join(meets, "node").select("band", "node", "meets"), "near_duplicates")
    sketch = classes.select("node", "sketch")
    hubs = bands.groupBy("band").agg(F.max(F.struct("meets", "node")).alias("hub")).select("band", F.col("hub.node").alias("hub"))
    pairs = bands.join(hubs, "band").where("node != hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    pairs = saved(
        pairs.join(sketch.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketch.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .mapInArrow(_likely(percent / 100), "a long, b long"), "near_duplicates")
    links = saved(
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .mapInArrow(_confirmed(percent), "a long, b long"), "near_duplicates")
    links = links.unionByName(_between_components(bands, components(links), classes, sets, percent))
    roots = components(links)
    grouped = whole.drop("sketch").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # The smallest doc_id comes first, rows without one last.
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "key")).alias("first"))
    own = ["key", "doc_id", "text_hash", "n_shingles"]
    return (
        grouped.join(first, "root").select(
            *own, F.col("first.doc_id").alias("component_id"),
            (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"),
            (F.col("key") == F.col("first.key")).alias("chosen"))
        .unionByName(sketches.where("node is null").select(
            *own, F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), F.lit(True).alias("chosen")))
    )


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for every row of `docs`.

    Documents are linked if 100 times their common shingles are at least `percent` times all their
    shingles.  component_id is the smallest doc_id that links lead to, null if none of them has one;
    that document is kept.  A null text or one without words has no shingles, is linked with nothing
    and kept.  Rows with equal doc_id and text count as one document.
    """
    rows = _with_keys(docs.select("doc_id", "text"))
    return _grouped(rows, percent, shingle_words).drop("key", "chosen")


def without_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """One row of each group of near duplicates, with all its columns, and every row without words."""
    rows = _with_keys(docs)
    return rows.join(_grouped(rows, percent, shingle_words).where("chosen").select("key"), "key").select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of documents with mostly the same word pairs that each one belongs to, and whether it is the one to keep."""
    return near_duplicates(read_documents(spark, sf_dir), shingle_words=2).select("doc_id", "n_shingles", "component_id", "kept")
