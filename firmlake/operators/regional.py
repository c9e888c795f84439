"""Tables by region, of which all of a region's rows are replaced at once.

Every load writes its rows of all tables into folders of its own, `<table>/load=<id>/province=<code>`.
A manifest then names the load that holds each region.  Writing a new manifest is the only step
that readers notice, so a stopped load changes nothing, and a region without new rows in a
table loses its old ones there.  The manifest also remembers each region's block of ids.

Folders of earlier loads stay until someone deletes them; `unused_loads` lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from firmlake.session import join_path
from firmlake.sources.tables import names_in, write_counted

MANIFEST = "code int, load string, first_id long, last_id long"
WRITERS = 8  # table writes submitted at once
_switching = Lock()


@dataclass(frozen=True)
class Region:
    """Where a region's rows are (no load: it has none) and which ids it may use."""

    load: str | None
    first_id: int
    last_id: int


class RegionalTables:
    """The tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Loads written through this object: the regions they hold and the rows of their tables.
        self._loads: dict[str, tuple[set[int], dict[str, int]]] = {}

    def _names(self, *parts: str) -> list[str]:
        """Names of the folders in a folder; none if it doesn't exist."""
        return names_in(self.spark, join_path(self.root, *parts))

    def _versions(self) -> list[int]:
        """Complete manifests, the newest last."""
        return sorted(int(n) for n in self._names("_manifest") if n.isdigit() and "_SUCCESS" in self._names("_manifest", n))

    def regions(self) -> dict[int, Region]:
        """The newest manifest: a row per region."""
        versions = self._versions()
        if not versions:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(join_path(self.root, "_manifest", str(versions[-1]))).collect()
        return {r["code"]: Region(r["load"], r["first_id"], r["last_id"]) for r in rows}

    def write(self, tables: Mapping[str, DataFrame], codes: Iterable[int]) -> str:
        """Write a load's rows of all tables, which nobody reads yet; returns its id.  `codes` are the regions that it replaces.

        The tables are independent projections, so their writes are submitted side by side.
        """
        load = uuid4().hex

        def put(item: tuple[str, DataFrame]) -> int:
            return write_counted(item[1], join_path(self.root, item[0], f"load={load}"), "province")

        with ThreadPoolExecutor(WRITERS) as pool:
            self._loads[load] = set(codes), dict(zip(tables, pool.map(put, tables.items())))
        return load

    def counted(self) -> list[tuple[set[int], dict[str, int]]]:
        """Rows of each table for every present load's regions, known from writing them.

        Nothing if a region's rows came another way, or a load has lost some of its regions to a later one.
        """
        held = self._held()
        whole = all(load in self._loads and self._loads[load][0] == set(codes) for load, codes in held.items())
        return [self._loads[load] for load in held] if whole else []

    def switch(self, change: Callable[[dict[int, Region]], dict[int, Region]]) -> None:
        """Replace the manifest by what `change` makes of it.  Loads of one process may end at the same time; others must wait."""
        with _switching:
            number = max([int(n) for n in self._names("_manifest") if n.isdigit()], default=0) + 1
            rows = [(code, r.load, r.first_id, r.last_id) for code, r in change(self.regions()).items()]
            self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(join_path(self.root, "_manifest", str(number)))

    def _held(self) -> dict[str, list[int]]:
        """The present loads with their regions."""
        held: dict[str, list[int]] = {}
        for code, region in self.regions().items():
            if region.load:
                held.setdefault(region.load, []).append(code)
        return held

    def read(self, schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
        """The current rows of the named tables, read from the regions' present loads only."""
        held = self._held()
        return {name: self._current(name, schema, held) for name, schema in schemas.items()}

    def _current(self, table: str, schema: StructType, held: Mapping[str, list[int]]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], schema)
        columns = [f for f in schema if f.name != "province"]
        base = join_path(self.root, table)
        rows = self.spark.read.option("basePath", base).schema(
            StructType([*columns, StructField("load", StringType()), StructField("province", IntegerType())])).parquet(
            *[join_path(base, f"load={load}") for load in held])
        current = F.lit(False)
        for load, codes in held.items():
            current |= (F.col("load") == load) & F.col("province").isin(codes)
        return rows.where(current).select(*[f.name for f in schema])

    def unused_loads(self, table: str) -> list[str]:
        """Loads of a table that no region uses any more."""
        used = {r.load for r in self.regions().values()}
        return sorted(n for n in self._names(table) if n.startswith("load=") and n.removeprefix("load=") not in used)
