"""Publishing results: replace, insert-ignore, upsert and partition replacement.

Every mode first computes its result into a staging folder of the current run
and only then touches the target, so a target is never truncated before the
new content exists and a plan never overwrites a table it still reads.
Reruns give the same target: insert-ignore and upsert are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a work folder that the caller has made itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stage(df: DataFrame, staging: str) -> DataFrame:
    """Materialise ``df`` in a staging folder and read it back (cuts lineage)."""
    df.write.mode("overwrite").parquet(staging)
    return df.sparkSession.read.parquet(staging)


def next_version(target: str) -> str:
    """The folder beside a target that holds its next content until the target is complete."""
    return f"{target.rstrip('/')}__next"


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Complete a replacement that stopped while the target was being overwritten.

    A complete table has a success marker, which an overwrite removes first and
    writes last; the next version is complete before that begins.
    """
    ready = path_exists(spark, f"{next_version(target)}/_SUCCESS")
    if ready and not path_exists(spark, f"{target.rstrip('/')}/_SUCCESS"):
        spark.read.parquet(next_version(target)).write.mode("overwrite").parquet(target)


def replace_table(df: DataFrame, target: str, staging: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Full refresh: compute the next version beside the target, then overwrite the target with it.

    Partitioned targets, which no upsert completes later, are computed into ``staging``.
    """
    staged = stage(df, staging if partition_by else next_version(target))
    w = staged.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return df.sparkSession.read.parquet(target)


def insert_ignore(
    spark: SparkSession, incoming: DataFrame, target: str, keys: Sequence[str], staging: str
) -> DataFrame:
    """Append incoming rows whose key is not in the target; existing rows win.

    Incoming rows may lack some target columns; they are null in the new rows.
    Several incoming rows with one new key are all appended, as the input holds them.
    """
    finish_replacement(spark, target)
    if not path_exists(spark, target):
        return replace_table(incoming, target, staging)
    current = spark.read.parquet(target)
    fresh = incoming.join(current.select(*keys).distinct(), list(keys), "left_anti")
    fresh = fresh.select(
        *[F.col(c) if c in fresh.columns else F.lit(None).cast(current.schema[c].dataType).alias(c)
          for c in current.columns]
    )
    staged = stage(fresh, staging)
    staged.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def upsert(
    spark: SparkSession, incoming: DataFrame, target: str, keys: Sequence[str], staging: str
) -> DataFrame:
    """Insert new keys and update the incoming columns of existing keys.

    Columns the incoming rows lack keep the target's values (null for new keys).
    The merge is a full outer join on the keys with a presence flag, computed
    into staging before the target is replaced.
    """
    finish_replacement(spark, target)
    if not path_exists(spark, target):
        return replace_table(incoming, target, staging)
    current = spark.read.parquet(target)
    inc = incoming.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in incoming.columns if c not in keys]).withColumn(
        "_present", F.lit(True)
    )
    merged = current.join(inc, list(keys), "full")
    cols = []
    for c in current.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in incoming.columns:
            cols.append(F.when(F.col("_present"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.col(f"_new_{c}").alias(c) for c in incoming.columns if c not in keys and c not in current.columns]
    return replace_table(merged.select(*cols, *extra), target, staging)


def replace_partitions(
    spark: SparkSession, load: DataFrame, target: str, partition_col: str, staging: str
) -> DataFrame:
    """Replace only the target partitions present in the load; others stay untouched."""
    staged = stage(load, staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(target)
    return spark.read.parquet(target)
