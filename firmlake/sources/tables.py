"""Parquet tables of a data folder, and sets of tables that are published together."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.session import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_rows(lookup: DataFrame) -> DataFrame:
    """A lookup of some tens of rows, read once and kept in the plans that use it."""
    return lookup.sparkSession.createDataFrame(lookup.toArrow())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def write_counted(df: DataFrame, path: str, *partitions: str) -> int:
    """Write rows as Parquet; returns how many, counted on the way so that nobody reads them again for that."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partitions).parquet(path)
    return seen.get["rows"]


class Build:
    """Tables written by one run, each of which later steps of the run read back.

    ``rows`` holds the row counts of the tables written through this object.  It knows their columns too, so that
    reading one back takes no look into its files.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.rows: dict[str, int] = {}
        self._columns: dict[str, StructType] = {}

    def path(self, *parts: str) -> str:
        return join_path(self.root, f"build={self.name}", *parts)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        self.rows[table] = write_counted(df, self.path(table))
        self._columns[table] = df.schema
        return self.read(table)

    def write_json(self, table: str, df: DataFrame) -> None:
        """Write rows as JSON lines, for people and tools that read text."""
        df.write.json(self.path(table))

    def read(self, table: str) -> DataFrame:
        columns = self._columns.get(table)
        return (self.spark.read.schema(columns) if columns else self.spark.read).parquet(self.path(table))


class PublishedTables:
    """A set of tables that readers always see from one build.

    A build writes into a folder of its own.  Its record, written last, makes it the
    current one, so a failed build changes nothing and a new one leaves nothing of the
    one before.  Folders of earlier builds stay until someone deletes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self) -> Build:
        return Build(self.spark, self.root, uuid4().hex)

    def publish(self, build: Build, counts: DataFrame, inputs: Mapping[str, str]) -> DataFrame:
        """Make a build the current one; returns its record.

        ``counts`` holds table_name and row_count; ``inputs`` names the version of each input table.
        """
        versions = F.create_map(*[F.lit(x) for item in sorted(inputs.items()) for x in item])
        number = max(self._numbers(), default=0) + 1
        counts.coalesce(1).withColumns({"build": F.lit(build.name), "inputs": versions}).write.parquet(
            join_path(self.root, "_published", str(number)))
        return self.record()

    def record(self) -> DataFrame:
        """The current build's tables: table_name, row_count, build and inputs."""
        complete = [n for n in self._numbers() if "_SUCCESS" in names_in(self.spark, join_path(self.root, "_published", str(n)))]
        if not complete:
            raise LookupError(f"nothing has been published in {self.root}")
        return self.spark.read.parquet(join_path(self.root, "_published", str(max(complete))))

    def current(self) -> Build:
        return Build(self.spark, self.root, self.record().first()["build"])

    def _numbers(self) -> list[int]:
        return [int(n) for n in names_in(self.spark, join_path(self.root, "_published")) if n.isdigit()]
