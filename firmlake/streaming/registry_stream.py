"""Continuous registry import: each micro-batch is parsed, quarantined and shredded.

Company and report ids continue per region from the highest id written by
earlier micro-batches, which each micro-batch notes for the next one.  Every micro-batch writes into its own ``stream_batch``
partition of each table with dynamic partition overwrite, so a batch replayed
after a failure replaces its own rows instead of duplicating them; the
checkpoint records which batches are done.

The parsed and numbered documents of a micro-batch are written to a work folder while its
tables are made, so each table reads only the columns that it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.operators import registry as R
from firmlake.operators import shred as S
from firmlake.operators.id_blocks import in_blocks, region_blocks
from firmlake.operators.publish import path_exists, remove_folder
from firmlake.plans.registry import (
    ID_BUCKETS, KEYED, WRITE_PARALLELISM, _warehouse_tables, check_ids, number_after, numbered_reports, rejected_lines, written,
)
from firmlake.session import join_path

HIGHEST_IDS = "code int, max_id long, max_report_id long"


def _highest_ids(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """Each region's highest company and report id in earlier batches: a row per region, read before this batch writes.

    The batch before has noted them.  Only where it hasn't are the ids of all earlier rows read.
    """
    notes = f"{out_dir}/highest_ids"
    if path_exists(spark, notes):
        noted = spark.read.schema(f"{HIGHEST_IDS}, stream_batch long").parquet(notes).where(F.col("stream_batch") == batch_id - 1)
        if rows := noted.drop("stream_batch").collect():
            return spark.createDataFrame(rows, HIGHEST_IDS)
    found = []
    for table, name in (("company", "max_id"), ("company_report_base", "max_report_id")):
        path = f"{out_dir}/tables/{table}"
        columns = "id long, province int, stream_batch long"
        rows = spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)
        found.append(rows.where(F.col("stream_batch") < batch_id).groupBy(F.col("province").alias("code")).agg(F.max("id").alias(name)))
    highest = found[0].join(found[1], "code", "left")
    return spark.createDataFrame(highest.collect(), HIGHEST_IDS)


def import_batch(batch: DataFrame, batch_id: int, regions: DataFrame, out_dir: str, buckets: int = ID_BUCKETS) -> None:
    """Parse, quarantine and shred one micro-batch of registry lines into the 31 tables."""
    spark = batch.sparkSession
    work = join_path(out_dir, "_work", uuid4().hex)

    def append(df: DataFrame, path: str, *partitions: str) -> None:
        df.withColumn("stream_batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("stream_batch", *partitions).parquet(path)

    try:
        lines = written(R.parse_lines(batch), join_path(work, "lines"))
        append(rejected_lines(lines, regions), f"{out_dir}/quarantine")
        stamped = R.stamp_regions(lines.where(F.col("doc").isNotNull()), regions)
        blocks = region_blocks(regions)
        earlier = _highest_ids(spark, out_dir, batch_id)
        numbered = number_after(in_blocks(stamped, blocks), earlier, buckets)
        keyed = written(numbered.drop("province").withColumnRenamed("code", "province").select(*KEYED), join_path(work, "documents"))
        highest = check_ids(keyed, blocks).unionByName(earlier).groupBy("code").agg(
            F.max("max_id").alias("max_id"), F.max("max_report_id").alias("max_report_id"))
        reports = written(numbered_reports(keyed), join_path(work, "reports"))
        with ThreadPoolExecutor(WRITE_PARALLELISM) as pool:
            list(pool.map(lambda t: append(t[1], f"{out_dir}/tables/{t[0]}", "province"), _warehouse_tables(keyed, reports).items()))
        append(highest.coalesce(1), f"{out_dir}/highest_ids")
    finally:
        remove_folder(spark, work)  # made above


def start_registry_stream(lines: DataFrame, regions: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Run the import over a streaming DataFrame of registry lines (line_id, province, batch, line)."""
    regions = regions.persist()
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: import_batch(df, bid, regions, out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def table_frames(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The 31 tables as written by the stream; one without any rows has only its partition columns."""
    out = {}
    for spec in S.SHRED_SPEC:
        path = f"{out_dir}/tables/{spec.name}"
        try:
            out[spec.name] = spark.read.parquet(path)
        except AnalysisException:  # no file has a schema
            out[spec.name] = spark.createDataFrame([], "stream_batch long, province int")
    return out
