"""A block of ids for every region, so that ids of different regions never meet."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a block where no region's offset tells how large blocks are.
DEFAULT_SIZE = 20_000_000
BLOCKS = pa.schema([("code", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64())])


class RegionBlockOverflow(RuntimeError):
    """A region holds more companies (or reports) than its id block allows."""


class RegionBlockConflict(RuntimeError):
    """A region's declared offset lies in a block that another region already uses."""


def id_blocks(offsets: Mapping[int, int | None], kept: Mapping[int, tuple[int, int]] | None = None) -> dict[int, tuple[int, int]]:
    """First and last id of each region, given the offsets that regions declare.

    A declared block ends where the next one begins.  Regions without an offset, or with one that a
    smaller region code declares too, get the next free blocks, in order of their codes.  `kept` holds
    blocks given out earlier; those regions keep theirs, whatever other regions have come since.
    """
    kept = dict(kept or {})
    declared: dict[int, int] = {}
    for code, offset in sorted(offsets.items()):
        if offset is not None and offset not in declared.values():
            declared[code] = offset
    starts = sorted(declared.values())
    ends = {a: b - 1 for a, b in zip(starts, starts[1:])}
    size = max((end - start + 1 for start, end in ends.items()), default=DEFAULT_SIZE)
    blocks = {code: (start, ends.get(start, start + size - 1)) for code, start in declared.items()}
    for code, (first, last) in kept.items():
        if code in blocks:
            continue
        for other, start in declared.items():
            if first <= start <= last:
                raise RegionBlockConflict(f"region {other} declares id {start}, which region {code} was given")
        blocks[code] = (first, last)
    free = max([last for _, last in blocks.values()], default=0) + 1
    for code in sorted(set(offsets) - set(blocks)):
        blocks[code] = (free, free + size - 1)
        free += size
    return blocks


def region_blocks(regions: DataFrame, kept: Mapping[int, tuple[int, int]] | None = None) -> DataFrame:
    """The region table (code, id_offset: tens of rows) as (code, first_id, last_id)."""
    blocks = id_blocks({r["code"]: r["id_offset"] for r in regions.select("code", "id_offset").collect()}, kept)
    # From an Arrow table Spark plans local rows, which take no tasks to read.
    rows = [{"code": code, "first_id": first, "last_id": last} for code, (first, last) in blocks.items()]
    return regions.sparkSession.createDataFrame(pa.Table.from_pylist(rows, BLOCKS))


def in_blocks(stamped: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows with a known region `code`, their `id_offset` being the first id of its block."""
    first = blocks.select("code", F.col("first_id").alias("_first"))
    return stamped.join(F.broadcast(first), "code").withColumn("id_offset", F.col("_first")).drop("_first")


def check_blocks(blocks: DataFrame, highest: DataFrame, what: str) -> None:
    """Fail when a region's highest id (code, max_id) lies past its block: a row per region, collected."""
    past = highest.join(F.broadcast(blocks), "code").where("max_id > last_id").first()
    if past is not None:
        raise RegionBlockOverflow(f"{what} ids of region {past['code']} reach {past['max_id']}, past {past['last_id']}")
