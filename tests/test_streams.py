"""Streaming operators on made-up rows arriving in file batches."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from firmlake.operators.keyed_table import KeyedTable
from firmlake.streaming.postings_stream import start_trend_stream
from firmlake.streaming.registry_stream import _highest_ids, import_batch, table_frames

SCHEMA = "company_id long, source_id long, publish_at date, crawled_at timestamp"


def at(*day: int) -> dt.datetime:
    return dt.datetime(*day, 12)


# Made up: batches arrive in the order of their crawl.
BATCHES = [
    [(1, 10, dt.date(2017, 1, 5), at(2017, 1, 6)), (1, 11, dt.date(2099, 1, 20), at(2017, 1, 21)), (2, 12, dt.date(2017, 2, 1), at(2017, 2, 1))],
    [(1, 13, dt.date(2018, 1, 3), at(2018, 1, 4)), (1, 13, dt.date(2018, 1, 3), at(2018, 1, 4))],  # a repeated row
    [(1, 14, dt.date(2017, 1, 9), at(2018, 3, 1)), (3, 15, None, at(2018, 3, 1))],  # published over 400 days before; undated
]
COUNTS = [(1, 2017, 1, 2), (1, 2018, 1, 1), (1, 2099, 1, 1), (2, 2017, 2, 1)]


def test_trend_counts_late_rows_and_goes_on_after_a_stop(spark, tmp_path):
    src = str(tmp_path / "arriving")
    target = KeyedTable(spark, str(tmp_path / "trend"), ["company_id", "year", "month"], buckets=4)
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        # Each turn starts the stream anew from its checkpoint.
        start_trend_stream(stream, target, str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(tuple(r) for r in target.read().collect()) == COUNTS


def test_registry_stream_numbers_reports_after_a_batch_without_any(spark, tmp_path):
    regions = spark.createDataFrame([("a", 1, 1)], "province string, code int, id_offset long")
    # Made up: only the second company has a report.
    lines = ['{"bus": {"base": {"name": "x"}}}', '{"bus": {"base": {"name": "y"}}, "ent": {"reports": [{"year": "2016"}]}}']
    for i, line in enumerate(lines):
        batch = spark.createDataFrame([(i, "a", "base", line)], "line_id long, province string, batch string, line string")
        import_batch(batch, i, regions, str(tmp_path))
    tables = table_frames(spark, str(tmp_path))
    assert sorted(r.id for r in tables["company"].collect()) == [1, 2]
    assert [r.id for r in tables["company_report_base"].collect()] == [1]


def test_registry_stream_notes_the_highest_ids(spark, tmp_path):
    regions = spark.createDataFrame([("a", 1, 1), ("b", 2, 101)], "province string, code int, id_offset long")
    # Made up: two equal companies, one of no known region, then one of the other region; the last batch is repeated.
    company = '{"bus": {"base": {"name": "x"}}, "ent": {"reports": [{"year": "2016"}, null, {"year": "2017"}]}}'
    batches = [[(1, "a", "base", company), (2, "a", "base", company), (3, None, "base", company)], [(4, "b", "base", '{"bus": {"base": {}}}')]]
    for i in (0, 1, 1):
        import_batch(spark.createDataFrame(batches[i], "line_id long, province string, batch string, line string"), i, regions, str(tmp_path))
    noted = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "highest_ids" / "stream_batch=1")).collect())
    assert noted == [(1, 2, 4), (2, 101, None)]
    assert sorted(tuple(r) for r in _highest_ids(spark, str(tmp_path), 2).collect()) == noted
    assert sorted(tuple(r) for r in _highest_ids(spark, str(tmp_path), 9).collect()) == noted  # from the tables


def test_registry_stream_writes_a_small_batch_as_one_file(spark, tmp_path):
    regions = spark.createDataFrame([("a", 1, 1)], "province string, code int, id_offset long")
    # Made-up companies.
    lines = [(i, "a", "base", '{"bus": {"base": {"name": "c%d"}, "changes": [{"item": "x"}]}}' % i) for i in range(200)]
    import_batch(spark.createDataFrame(lines, "line_id long, province string, batch string, line string"), 0, regions, str(tmp_path))
    for table in ("company", "company_change"):
        assert len(list(Path(tmp_path, "tables", table).rglob("*.parquet"))) == 1
    assert list(Path(tmp_path, "_work").iterdir()) == []
