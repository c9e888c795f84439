"""Loading the warehouse inputs once per job."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import registry
from firmlake.operators.link import one_company_per_name
from firmlake.operators.publish import path_exists
from firmlake.session import configure, join_path, run_dir
from firmlake.sources.tables import read_table


class Inputs:
    """The input tables of one data folder, with the parsed registry derived lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None, job: str = "job",
                 materialize: bool = True, parsed_registry: str | None = None):
        """``parsed_registry`` names an already written parsed registry (from an earlier
        job's ``_parsed_registry`` folder) to read instead of parsing the lines again."""
        self.spark = configure(spark)
        self._parsed_registry = parsed_registry
        self.data_dir = data_dir
        self._out_dir = out_dir
        self._job = job
        self._materialize = materialize

    @staticmethod
    def no_lines(spark: SparkSession) -> DataFrame:
        """Parsed registry lines, none of them, for their columns."""
        return registry.parse_lines(spark.createDataFrame([], "line_id long, province string, batch string, line string")).where(F.lit(False))

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or run_dir(self.spark, self._job)

    def path(self, *parts: str) -> str:
        return join_path(self.out_dir, *parts)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def version(self, name: str) -> str:
        """Names the present content of an input table, by its files' names, size and time of change."""
        spark, path = self.spark, self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(self.data_dir, f"{name}.parquet"))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        facts = [files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime(), *sorted(self.table(name).inputFiles())]
        return hashlib.md5(repr(facts).encode()).hexdigest()

    @cached_property
    def regions(self) -> DataFrame:
        return registry.province_regions(self.table("code_tables"))

    @cached_property
    def lines(self) -> DataFrame:
        """Registry lines with ``doc`` parsed (null when rejected), parsed once.

        By default the parsed documents are written once under the run folder
        and read back, so every consumer reads pruned nested Parquet columns
        instead of parsing JSON again.
        """
        if self._parsed_registry:
            return self.spark.read.parquet(self._parsed_registry)
        parsed = registry.parse_lines(self.table("registry_lines"))
        if not self._materialize:
            return parsed
        # Jobs that write into one output folder share the parsed registry, as long as its input is the same.
        path = self.path("_parsed_registry", self.version("registry_lines"))
        if path_exists(self.spark, join_path(path, "_SUCCESS")):
            return self.spark.read.parquet(path)
        parsed.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed registry lines only."""
        return self.lines.where(F.col("doc").isNotNull())

    @cached_property
    def stamped(self) -> DataFrame:
        """Parsed lines with region ``code`` and ``id_offset``."""
        return registry.stamp_regions(self.parsed, self.regions)

    @cached_property
    def known(self) -> DataFrame:
        """Parsed lines of known regions, keyed by line_id (company_id) and region code."""
        return self.stamped.where(F.col("code") != -1).select(
            F.col("line_id").alias("company_id"), F.col("code").alias("province"), "batch", "doc"
        )

    @cached_property
    def companies(self) -> DataFrame:
        """The company dimension (no sole traders; names not unique)."""
        return registry.company_dimension(self.parsed)

    @cached_property
    def company_names(self) -> DataFrame:
        """The lowest company_id of each name, written once.

        Read back, it is a plain side of a join: Spark can then split the rows of a frequent name, which it can't
        where the join continues the grouping by name.
        """
        names = one_company_per_name(self.companies)
        if not self._materialize:
            return names
        path = self.path("_company_names", self.version("registry_lines"))
        if not path_exists(self.spark, join_path(path, "_SUCCESS")):
            names.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def materialize_registry(self) -> "Inputs":
        """Make sure the parsed registry is materialised (it is by default)."""
        if not self._materialize:
            self._materialize = True
            for k in ("lines", "parsed", "stamped", "known", "companies", "company_names"):
                self.__dict__.pop(k, None)
        return self
