"""Builds of the whole warehouse: what they hold, and what failed and repeated ones leave."""

from __future__ import annotations

import json

import pytest

from firmlake.operators.media import import_patents, parse_exports
from firmlake.operators.regional import Region, RegionalTables
from firmlake.plans import warehouse
from firmlake.plans.registry import imported_counts, table_counts
from firmlake.sources.tables import PublishedTables
from tests.oracle import assert_matches


def publish(tables, inputs, **rows):
    build = tables.start()
    for name, values in rows.items():
        build.write(name, tables.spark.createDataFrame([(v,) for v in values], "v int"))
    counts = tables.spark.createDataFrame([(n, len(v)) for n, v in rows.items()], "table_name string, row_count long")
    return tables.publish(build, counts, inputs)


def test_readers_see_one_build(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    with pytest.raises(LookupError):
        tables.current()
    publish(tables, {"source": "1"}, a=[1, 2], b=[3])
    unfinished = tables.start()
    unfinished.write("a", spark.range(9))
    assert tables.current().read("a").count() == 2
    record = publish(tables, {"source": "2"}, a=[4]).collect()
    assert [(r.table_name, r.row_count, r.inputs) for r in record] == [("a", 1, {"source": "2"})]
    assert [r.v for r in tables.current().read("a").collect()] == [4]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.current().read("b")


def test_counts_of_written_tables_read_nothing(spark, tmp_path):
    build = PublishedTables(spark, str(tmp_path)).start()
    pairs = "id int, name string"
    build.write("full", spark.createDataFrame([(1, None), (1, None), (None, "x")], pairs))  # null keys and a repeated row
    build.write("empty", spark.createDataFrame([], pairs))
    imported = RegionalTables(spark, build.path("registry"))
    rows = spark.createDataFrame([(7, 1), (8, 2), (8, 2)], "id int, province int")
    load = imported.write({"company": rows, "company_change": rows.where("id > 8")}, [1, 2])
    imported.switch(lambda _: {1: Region(load, 1, 9), 2: Region(load, 10, 19)})
    tables = {n: build.read(n) for n in ("full", "empty")} | imported.read({n: rows.schema for n in ("company", "company_change")})
    counts = table_counts(spark, tables, build.rows | imported_counts(imported))
    expected = [("company", 3), ("company_change", 0), ("empty", 0), ("full", 3)]
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in table_counts(spark, tables).collect()) == expected
    assert counts.inputFiles() == []

    # The first load has lost a region to another one, so the tables must be read.
    other = imported.write({"company": rows.where("province = 2"), "company_change": rows.where("id > 8")}, [2])
    imported.switch(lambda now: now | {2: Region(other, 10, 19)})
    assert imported_counts(imported) == {}


def test_a_failed_step_fails_the_build(spark, odd_dir, tmp_path, monkeypatch):
    tables = PublishedTables(spark, str(tmp_path / "warehouse"))
    publish(tables, {}, company=[1])
    before = tables.current().name

    def fails(inp, build):
        build.write("company", spark.range(3))
        raise RuntimeError("step failed")

    monkeypatch.setattr(warehouse, "registry_tables", fails)
    with pytest.raises(RuntimeError, match="step failed"):
        warehouse.warehouse_build(spark, odd_dir, str(tmp_path))
    assert tables.current().name == before


def test_whole_build(spark, odd_dir, tmp_path):
    assert_matches(warehouse.warehouse_build(spark, odd_dir, str(tmp_path)), warehouse.WAREHOUSE_BUILD_SQL, odd_dir)


def test_unreadable_exports_give_empty_rows(spark):
    """Made-up exports: one with a header that the warehouse drops, one cut off, one missing."""
    lines = [json.dumps({"名称": "lamp", "地址": None, "页数": "3"}, ensure_ascii=False), '{"名称": "cut', None]
    found = import_patents(parse_exports(spark.createDataFrame([(x,) for x in lines], "line string"))).collect()
    assert sorted((r.mingcheng or "", r.dizhi) for r in found) == [("", None), ("", None), ("lamp", None)]
    assert len(found[0]) == 36
