"""Streaming posting jobs: a monthly hiring trend with late data, and change-log upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.operators.keyed_table import KeyedTable

# How far behind the newest crawl a posting may arrive.
LATENESS = "400 days"


def trend_updates(rows: DataFrame) -> DataFrame:
    """Streaming monthly counts over refreshed posting rows (company_id, source_id, publish_at, crawled_at).

    Time is when a posting was crawled, so neither an old nor a far-future
    publish date makes later rows late.  Duplicates of a posting are dropped
    within the watermark.  Counts stay in state for good, one per company and
    month, since a posting may name any month.
    """
    marked = rows.withWatermark("crawled_at", LATENESS).dropDuplicates(["source_id", "crawled_at"])
    return marked.where(F.col("publish_at").isNotNull()).groupBy(
        "company_id", F.year("publish_at").alias("year"), F.month("publish_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("number"))


def start_trend_stream(rows: DataFrame, target: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Upsert each micro-batch's updated counts into the trend table, keyed by company_id, year and month.

    Replays set the same values.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        target.upsert(batch)

    return trend_updates(rows).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        merge).trigger(availableNow=True).start()


def start_upsert_stream(changes: DataFrame, refresh: Callable[[DataFrame], DataFrame], target: KeyedTable,
                        checkpoint: str) -> StreamingQuery:
    """Per micro-batch of change-log entries, refresh the named postings and upsert them into ``target``, keyed by source_id.

    ``refresh`` maps a DataFrame of posting ids to refreshed posting rows.
    Repeated entries and unknown ids change nothing further, so a replayed
    batch leaves the same target.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select(F.col("posting_id").alias("id")).distinct()
        target.upsert(refresh(ids))

    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(
        availableNow=True).start()
