"""JDBC sources and sinks: whole tables, numeric ranges, predicate slices and pushed-down queries.

Connection settings (URL, user, password, driver) are parameters; nothing is
hard-coded.  Range scans take their bounds from one small min/max query on
the source, then split the key range across ``num_partitions`` parallel reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, props: Mapping[str, str]) -> DataFrame:
    """Scan a whole table (one partition)."""
    return spark.read.jdbc(url, table, properties=dict(props))


def read_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                props: Mapping[str, str]) -> DataFrame:
    """Scan a table in parallel slices of a numeric column's [min, max] range."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=dict(props)).collect()[0]
    if bounds["lo"] is None:
        return read_table(spark, url, table, props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=dict(props))


def read_slices(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
                props: Mapping[str, str]) -> DataFrame:
    """Scan a table as one partition per WHERE predicate (predicates should not overlap)."""
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=dict(props))


def read_query(spark: SparkSession, url: str, query: str, props: Mapping[str, str]) -> DataFrame:
    """Run a query (such as a join) in the source database and scan its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in props.items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str, props: Mapping[str, str],
                batch_size: int = 10000, truncate: bool = True) -> None:
    """Append or overwrite a table; overwrite truncates rather than drops when ``truncate``."""
    df.write.mode(mode).option("batchsize", batch_size).option("truncate", str(truncate).lower()).jdbc(
        url, table, properties=dict(props))
