"""Small helpers shared by the operators: reading, words, saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.session import join_path, run_dir

# What separates words: space and the control characters 0x09 to 0x0D.
SEPARATORS = r"[ \t-\r]+"

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """An input table.  Python workers that share the driver's folders also learn where this package lies."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


@contextmanager
def shuffles_given_up(spark: SparkSession) -> Iterator[None]:
    """The shuffle files behind each table written inside are given up as soon as it is written."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage and gives up its shuffle files."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffles_given_up(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column | str) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), SEPARATORS), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` applied to a value that is worked out once, however often `use` names it.

    A plain column reference may be replaced by its expression, which inside a lambda runs per element.
    """
    return F.get(F.transform(F.array(value), use), 0)


def carried(df: DataFrame) -> DataFrame:
    """The rows as one struct column `row`, so that working columns clash with none of theirs."""
    return df.select(F.struct(*[df[f"`{name}`"] if df.columns.count(name) == 1 else F.col(f"`{name}`") for name in df.columns]).alias("row"))


def summed_before(df: DataFrame, amount: str, key: str, name: str, buckets: int = 1024) -> DataFrame:
    """Add the sum of `amount` over all rows before this one, in an order that `key` fixes.

    Rows are summed within hash buckets of the unique key; only the buckets' totals are summed in one line.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("_bucket").agg(F.sum(amount).alias("_total")).select(
        "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy(key)
    return (
        df.withColumn(name, F.sum(amount).over(inside) - F.col(amount))
        .join(F.broadcast(starts), "_bucket")  # a row for each bucket
        .withColumn(name, F.col(name) + F.col("_start")).drop("_bucket", "_start")
    )
