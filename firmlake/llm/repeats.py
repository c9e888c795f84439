"""Exact search for windows of text that occur more than once in a collection.

A window is a fixed number of words or bytes.  The search has two passes.
The first compares short anchors inside the windows, so that only places near
a repeated anchor remain; the second compares the whole windows there.  Both
passes exchange hashes: each task collects the hashes of some texts and packs them into one
binary row per part of the hash space, so a few bytes travel per window
instead of a row.  The more parts there are, the more hashes a task collects first, so
that the number of rows grows in step with the texts.  A hash that a task collects several times is
sent once and its places are settled at once, so a passage found in very many documents doesn't
gather in one task.  The places found travel back the same way: each part of the hash
space sends one row to each bucket of texts.

Copies of a whole text repeat everywhere, so they are only counted, and the search looks for windows
that equal texts share with other places.  Where much is left to compare, the second pass goes through
the hash space in several turns, so that no exchange is larger than the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import saved
from firmlake.llm.hashing import Slice, byte_sums, prefix_sums, slices, span_hashes, windows, words_of

PARTS = 256  # parts of the hash space, while each one's share of the texts stays within PART_BYTES
PART_BYTES = 16_000_000
SMALL_PART_BYTES = 1 << 16  # a small collection has fewer parts, so that each one's share is no smaller
BUCKETS = 16  # buckets of texts at least, so that several tasks share the work
BUCKET_PLACES = 1_000_000  # repeated places that one bucket of texts should hold
ROW_HASHES = 2000  # hashes that a packed row should hold
MOST_COLLECTED = 4_000_000  # hashes that a task collects at most, and those of one more slice
BLOCK = 1 << 15  # places are kept as a block number and a short
EXCHANGE = "part int, keys binary, marks binary, texts binary, counts binary, places binary"
FOUND = "bucket int, texts binary, counts binary, places binary"
NEAR = "text_hash long, near array<struct<block: int, places: array<short>>>, windows long"


@dataclass(frozen=True)
class Search:
    """What to look for.

    units: "words" or "bytes".  window: units in a window.  anchor: units in an anchor.  reach: how far
    into a window its last anchor may begin.  Two equal windows must hold an equal anchor, at the same
    distance from their starts of at most `reach`, that `sends` both texts' places of and `marks` one's.
    """

    units: str
    window: int
    anchor: int
    reach: int
    sends: Callable[[np.ndarray], np.ndarray] | None = None
    marks: Callable[[np.ndarray], np.ndarray] | None = None

    def read(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums over the units of a slice, and where each text's units begin."""
        if self.units == "bytes":
            return byte_sums(part), part.offsets
        found = words_of(part)
        return prefix_sums(found.hashes), found.bounds

    @property
    def slice_bytes(self) -> int:
        return 1 << 19 if self.units == "bytes" else 1 << 20


def _narrow(values: np.ndarray) -> bytes:
    """Rising integers as the bytes of their differences, grouped by significance, which compresses well."""
    return np.diff(values.astype(np.int32), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _widened(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel(), dtype=np.int64)


def _share(hashes: np.ndarray, shares: int) -> np.ndarray:
    """Which of so many equal shares of the hash space each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32)


def _collected(found: Iterator[tuple], most: int) -> Iterator[tuple]:
    """Put the keys, marks, texts, places and text hashes of slices together until `most` keys are reached; equal texts count once."""
    def together() -> tuple:
        before = np.cumsum([0] + [len(hashes) for *_, hashes in held])
        keys, marks, texts, places, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
        texts = texts + np.repeat(before[:-1], [len(own[0]) for own in held])
        first = np.zeros(len(hashes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        if not first.all():
            mine = first[texts]
            keys, marks, texts, places = keys[mine], marks[mine], texts[mine], places[mine]
        return keys, marks, texts, places, hashes

    held, count = [], 0
    for one in found:
        held.append(one)
        count += len(one[0])
        if count >= most:
            lot, held, count = together(), [], 0
            yield lot
    if held:
        yield together()


def _packed(keys, marks, texts, places, hashes, parts: int, width: int) -> Iterator[tuple]:
    """Rows for collected keys: keys with their places by part; keys met more than once without; those places, settled."""
    order = np.argsort(keys, kind="stable")
    twin = keys[order][1:] == keys[order][:-1]
    again, first = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] |= twin
    again[order[:-1]] |= twin
    first[order] = again[order] & ~np.concatenate([[False], twin])

    def rows(chosen: np.ndarray, placed: bool, keyed: bool) -> Iterator[tuple]:
        # Settled places meet no others, so any part may take them: they are dealt to a few, by their texts.
        part = _share(keys[chosen], parts) if keyed else (int(hashes[0]) % parts + _share(hashes.view(np.uint64)[texts[chosen]], 16)) % parts
        chosen = chosen[np.argsort(part, kind="stable")]
        edges = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
        low = keys[chosen].view(np.uint8).reshape(-1, 8)[:, :width] if keyed else None
        for p in np.flatnonzero(np.diff(edges)):
            mine = slice(edges[p], edges[p + 1])
            row = [int(p), low[mine].tobytes() if keyed else b"", np.packbits(marks[chosen[mine]] | again[chosen[mine]]).tobytes(), b"", b"", b""]
            if placed:
                own, counts = np.unique(texts[chosen[mine]], return_counts=True)
                row[3:] = hashes[own].tobytes(), counts.astype(np.int32).tobytes(), _narrow(places[chosen[mine]])
            yield tuple(row)

    yield from rows(np.flatnonzero(~again), True, True)
    if again.any():
        yield from rows(np.flatnonzero(first), False, True)
        yield from rows(np.flatnonzero(again), True, False)


def _sender(search: Search, parts: int, whole: bool, turn: int, turns: int):
    """Hashes of all anchors, or of the whole windows near the places in the column `near`; one turn's share of them."""
    length, width = (search.window, 7) if whole else (search.anchor, 4)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            for part in slices(batch["text"], search.slice_bytes):
                sums, bounds = search.read(part)
                starts, texts = windows(bounds, length)
                places = starts - bounds[texts]
                if whole:
                    wanted = _near(batch["near"].slice(part.first, len(part)), bounds, search.reach)[starts]
                elif search.sends:
                    wanted = search.sends(places)
                else:
                    wanted = np.ones(len(starts), bool)
                own = hashes[part.first:part.first + len(part)]
                once = np.zeros(len(part), bool)  # a text that the slice holds twice is read once
                once[np.unique(own, return_index=True)[1]] = True
                wanted &= once[texts]
                starts, texts, places = starts[wanted], texts[wanted], places[wanted]
                keys = span_hashes(sums, starts, starts + length)
                if turns > 1:
                    mine = keys % np.uint64(turns) == turn
                    keys, starts, texts, places = keys[mine], starts[mine], texts[mine], places[mine]
                if len(starts):
                    yield keys, search.marks(places) if search.marks and not whole else np.ones(len(starts), bool), texts, places, own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collected in _collected(found(batches), min(parts * ROW_HASHES, MOST_COLLECTED)):
            rows = _packed(*collected, parts, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 5, strict=True)],
                ["part", "keys", "marks", "texts", "counts", "places"])

    return run


def placed(near: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in a column of (block, places) lists, and the row of each."""
    rows = np.repeat(np.arange(len(near)), near.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    items = near.flatten()
    lists = items.field("places")
    blocks = items.field("block").to_numpy(zero_copy_only=False)
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    places = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(blocks, counts).astype(np.int64) * BLOCK
    return places, np.repeat(rows, counts)


def covered(places: np.ndarray, texts: np.ndarray, bounds: np.ndarray, before: int, after: int) -> np.ndarray:
    """Marks the units from `before` units before each place to `after` units behind it, within its text."""
    change = np.zeros(bounds[-1] + 1, np.int32)
    at = bounds[texts] + places
    np.add.at(change, np.maximum(at - before, bounds[texts]), 1)
    np.add.at(change, np.minimum(at + after, bounds[texts + 1]), -1)
    return np.cumsum(change)[:-1] > 0


def repeated(near: pa.Array, copied: pa.Array, bounds: np.ndarray, length: int) -> np.ndarray:
    """Marks the units inside windows of `length` that start anywhere else, by the columns of `with_repeats`."""
    sizes = np.diff(bounds)
    whole = copied.fill_null(False).to_numpy(zero_copy_only=False) & (sizes >= length)
    return covered(*placed(near), bounds, 0, length) | np.repeat(whole, sizes)


def _near(near: pa.Array, bounds: np.ndarray, reach: int) -> np.ndarray:
    places, texts = placed(near)
    return np.append(covered(places, texts, bounds, reach, 1), False)


def _matched(width: int, buckets: int):
    """Of one part of the hash space: the places whose hash occurs again, one of them marked, in a row per bucket of texts.

    The same place of equal texts is one place.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, marks, texts, places, settled = [], [], [], [], []
        for row in table.to_pylist():
            counts = np.frombuffer(row["counts"], np.int32)
            text = np.repeat(np.frombuffer(row["texts"], np.int64), counts)
            place = _widened_by_text(row["places"])
            if not row["keys"]:
                settled.append((text, place))
                continue
            own = np.frombuffer(row["keys"], np.uint8).reshape(-1, width)
            key = np.zeros((len(own), 8), np.uint8)
            key[:, :width] = own
            keys.append(key.view(np.uint64).ravel())
            marks.append(np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=len(own)).astype(bool))
            texts.append(text if len(text) else np.zeros(len(own), np.int64))
            places.append(place if len(text) else np.full(len(own), -1))
        found_texts, found_places = [t for t, _ in settled], [p for _, p in settled]
        if keys:
            keys, marks, texts, places = map(np.concatenate, (keys, marks, texts, places))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(starts, len(keys)))
            other = np.append(False, (np.diff(texts[order]) != 0) | (np.diff(places[order]) != 0))
            other[starts] = False
            good = np.logical_or.reduceat(other, starts) & np.logical_or.reduceat(marks[order], starts)
            hit = order[np.repeat(good, counts)]
            hit = hit[places[hit] >= 0]
            found_texts.append(texts[hit])
            found_places.append(places[hit])
        return _by_bucket(*_distinct(found_texts, found_places), buckets)

    return run


def _widened_by_text(data: bytes) -> np.ndarray:
    return _widened(data) if data else np.zeros(0, np.int64)


def _distinct(texts: list[np.ndarray], places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts and places in order, each once: equal texts share a hash and give the same places."""
    none = np.zeros(0, np.int64)
    texts, places = np.concatenate([none, *texts]), np.concatenate([none, *places])
    order = np.lexsort((places, texts))
    texts, places = texts[order], places[order]
    new = np.append(True, (texts[1:] != texts[:-1]) | (places[1:] != places[:-1]))[:len(texts)]
    return texts[new], places[new]


def _by_bucket(texts: np.ndarray, places: np.ndarray, buckets: int) -> pa.Table:
    """Places in order of their texts, packed into a row per bucket; hashes in order are buckets in order."""
    # Flipping the sign bit turns the order of signed hashes into that of unsigned ones.
    bucket = _share(texts.view(np.uint64) ^ np.uint64(1 << 63), buckets)
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(texts) else np.zeros(1, np.int64)
    rows = []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        own, counts = np.unique(texts[start:end], return_counts=True)
        rows.append((int(bucket[start]), own.tobytes(), counts.astype(np.int32).tobytes(), _narrow(places[start:end])))
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, [pa.int32()] + [pa.binary()] * 3, strict=True)], ["bucket", "texts", "counts", "places"])


def _gathered(reach: int):
    """The texts of one bucket with all their places, as lists of (block, places), and how many windows begin up to `reach` before one."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts, places = _distinct(
            [np.repeat(np.frombuffer(r["texts"], np.int64), np.frombuffer(r["counts"], np.int32)) for r in rows], [_widened(r["places"]) for r in rows])
        blocks = places // BLOCK
        new_text = np.append(True, texts[1:] != texts[:-1])
        starts = np.flatnonzero(new_text | np.append(True, blocks[1:] != blocks[:-1]))
        in_block = pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)).astype(np.int32)), pa.array((places % BLOCK).astype(np.int16)))
        items = pa.StructArray.from_arrays([pa.array(blocks[starts].astype(np.int32)), in_block], ["block", "places"])
        firsts = np.flatnonzero(new_text[starts])
        near = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(starts)).astype(np.int32)), items)
        begins = np.minimum(np.where(new_text, places + 1, np.diff(places, prepend=0)), reach + 1)
        return pa.table({"text_hash": texts[starts[firsts]], "near": near, "windows": np.add.reduceat(begins, starts[firsts])})

    return run


def parts_for(size: int) -> int:
    """Into how many parts the hash space is cut for texts of so many bytes, so that each fits in a task."""
    return max(min(PARTS, 1 + size // SMALL_PART_BYTES), -(-size // PART_BYTES))


def _places(rows: DataFrame, search: Search, parts: int, buckets: int, whole: bool, turns: int = 1) -> DataFrame:
    """(text_hash, near, windows): for each text the repeated places, as a list of (block, places)."""
    found = [
        saved(rows.mapInArrow(_sender(search, parts, whole, turn, turns), EXCHANGE).groupBy("part").applyInArrow(_matched(7 if whole else 4, buckets), FOUND), "repeats")
        for turn in range(turns)]
    return saved(reduce(DataFrame.unionByName, found).groupBy("bucket").applyInArrow(_gathered(search.reach), NEAR), "repeats")


def with_repeats(docs: DataFrame, search: Search) -> DataFrame:
    """Add `near`, the first units of windows of a text that also start elsewhere, and `copied`: the whole text occurs again.

    `docs` has text and text_hash, equal for equal texts.  Every row counts as a text of its own.  All windows
    of a copied text start elsewhere; its `near` holds only those that are found at other places too.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = parts_for(size)
    anchors = _places(docs.select("text_hash", "text"), search, parts, BUCKETS + size // PART_BYTES, False)
    windows = anchors.agg(F.sum("windows")).first()[0] or 0
    turns = max(1, -(-8 * windows // max(size, 1)))  # a hash takes about 8 bytes
    found = _places(docs.join(anchors, "text_hash").select("text_hash", "text", "near"), search, parts, BUCKETS + windows // BUCKET_PLACES, True, turns)
    copied = docs.groupBy("text_hash").agg(F.count("*").alias("n")).where("n > 1").select("text_hash", F.lit(True).alias("copied"))
    return docs.join(found.drop("windows").join(copied, "text_hash", "full"), "text_hash", "left")
