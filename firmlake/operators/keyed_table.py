"""A table with one row per key, of which a change rewrites only a part.

Rows lie in buckets chosen by their key.  A change writes the buckets that it touches anew, into a
folder of its own, `load=<id>/bucket=<n>`.  A manifest then names the load that holds each bucket;
writing a new one is the only step that readers notice, so a stopped change leaves the table as it was,
and nothing is written twice.

No column may be called bucket or load.  One writer at a time; readers may read meanwhile.  Folders of earlier loads stay until someone
deletes them; `unused_loads` lists them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from firmlake.session import join_path
from firmlake.sources.tables import names_in

# One row per bucket; one without rows has no load.  The columns' layout is repeated on each.
MANIFEST = "bucket int, load string, layout string"
BUCKETS = 64


class KeyedTable:
    """The table under ``root``, whose rows are told apart by ``keys``.

    ``buckets`` counts for a new table only; choose it so that one task can sort a bucket.  A null key is a
    key like any other.  Of several new rows with one key, the greatest counts, so columns must have an order.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.buckets = buckets

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        """The current rows."""
        held, layout = self._manifest()
        return self._rows(held, layout).drop("bucket")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole content; the table may be among what they are computed from."""
        names = [c for c in rows.columns if c not in self.keys]
        load = uuid4().hex
        one = rows.repartition(self.buckets, self._bucket(self.buckets)).groupBy(
            self._bucket(self.buckets).alias("bucket"), *self.keys).agg(F.max(F.struct(F.lit(0).alias("_"), *names)).alias("_new"))
        self._write(one.select("bucket", *[c if c in self.keys else F.col("_new")[c].alias(c) for c in rows.columns]), load)
        written = self._written(load)
        self._publish({b: load if b in written else None for b in range(self.buckets)}, _nullable(rows.schema))
        return self.read()

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Add rows with new keys, and set the given columns of rows with known ones.

        Columns that ``rows`` lack keep their values (null in new rows); unknown columns are added, and
        null elsewhere.  The new rows are saved first, which also tells the buckets they touch.  They and the old
        rows of those buckets then meet in one shuffle.
        """
        if not self.exists():
            return self.replace(rows)
        held, layout = self._manifest()
        known = {f.name: f for f in layout}
        layout = StructType([*layout, *[f for f in _nullable(rows.schema) if f.name not in known]])
        typed = rows.select(*[F.col(c).cast(known[c].dataType if c in known else rows.schema[c].dataType).alias(c) for c in rows.columns])
        load = uuid4().hex
        changes = join_path(self.root, "_changes", load)
        bucket = self._bucket(len(held))
        typed.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(changes)
        touched = _bucket_numbers(names_in(self.spark, changes))
        if not touched:
            return self.read()
        values = [f.name for f in layout if f.name not in self.keys]
        given = [c for c in values if c in rows.columns]
        # A leading constant tells a row of nulls from no row.
        side = lambda names: F.struct(F.lit(0).alias("_"), *[F.col(c) for c in names])
        old = self._rows({b: held[b] for b in touched}, layout).select("bucket", *self.keys, side(values).alias("_old"))
        new = self.spark.read.schema(StructType([*typed.schema, StructField("bucket", IntegerType())])).parquet(changes).select(
            "bucket", *self.keys, side(given).alias("_new"))
        both = old.unionByName(new, allowMissingColumns=True).repartition(len(touched), "bucket")
        merged = both.groupBy("bucket", *self.keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        value = lambda c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col("_old")[c]) if c in given else F.col("_old")[c]
        self._write(merged.select("bucket", *[c if c in self.keys else value(c).alias(c) for c in layout.names]), load)
        self._publish(held | {b: load for b in touched}, layout)
        return self.read()

    def unused_loads(self) -> list[str]:
        """Loads that hold no current bucket."""
        used = set(self._manifest()[0].values()) if self.exists() else set()
        return sorted(n for n in names_in(self.spark, self.root) if n.startswith("load=") and n.removeprefix("load=") not in used)

    def _bucket(self, buckets: int) -> Column:
        # As text, so that a key of another number type finds its bucket; nulls are told from empty texts.
        parts = [F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in self.keys]
        return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    def _versions(self) -> list[int]:
        """Complete manifests, the newest last."""
        found = names_in(self.spark, join_path(self.root, "_manifest"))
        return sorted(int(n) for n in found if n.isdigit() and "_SUCCESS" in names_in(self.spark, join_path(self.root, "_manifest", n)))

    def _manifest(self) -> tuple[dict[int, str | None], StructType]:
        versions = self._versions()
        if not versions:
            raise LookupError(f"there is no table in {self.root}")
        rows = self.spark.read.schema(MANIFEST).parquet(join_path(self.root, "_manifest", str(versions[-1]))).collect()
        return {r["bucket"]: r["load"] for r in rows}, StructType.fromJson(json.loads(rows[0]["layout"]))

    def _publish(self, held: dict[int, str | None], layout: StructType) -> None:
        number = max([int(n) for n in names_in(self.spark, join_path(self.root, "_manifest")) if n.isdigit()], default=0) + 1
        rows = [(bucket, load, layout.json()) for bucket, load in held.items()]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(join_path(self.root, "_manifest", str(number)))

    def _write(self, rows: DataFrame, load: str) -> None:
        rows.write.partitionBy("bucket").parquet(join_path(self.root, f"load={load}"))

    def _written(self, load: str) -> set[int]:
        return _bucket_numbers(names_in(self.spark, join_path(self.root, f"load={load}")))

    def _rows(self, held: dict[int, str | None], layout: StructType) -> DataFrame:
        """The rows of the given buckets, read from their own folders only."""
        schema = StructType([*layout, StructField("load", StringType()), StructField("bucket", IntegerType())])
        folders = [join_path(self.root, f"load={load}", f"bucket={bucket}") for bucket, load in held.items() if load]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("load")
        return self.spark.read.option("basePath", self.root).schema(schema).parquet(*folders).drop("load")


def _bucket_numbers(names: list[str]) -> set[int]:
    return {int(n.removeprefix("bucket=")) for n in names if n.startswith("bucket=")}


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in schema])
