"""Importing regions on their own: ids that never meet, no stale rows, stops that harm nobody."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from firmlake.operators.id_blocks import RegionBlockConflict, id_blocks
from firmlake.operators.regional import Region, RegionalTables
from firmlake.plans import registry


def test_blocks_never_meet():
    offsets = {1: 1, 2: 101, 3: None, 4: None, 5: 101}
    blocks = id_blocks(offsets)
    assert blocks == {1: (1, 100), 2: (101, 200), 3: (201, 300), 4: (301, 400), 5: (401, 500)}
    # A region that comes later takes no block of an earlier one.
    later = id_blocks({**offsets, 0: None}, {c: b for c, b in blocks.items() if c != 0})
    assert {c: later[c] for c in blocks} == blocks and later[0] == (501, 600)
    with pytest.raises(RegionBlockConflict):
        id_blocks({**offsets, 6: 250}, blocks)


def inputs(spark, folder, lines):
    """Made-up registry lines (line_id, province, batch, document) of three regions, two of them without an offset."""
    spark.createDataFrame([(i, p, b, json.dumps(d)) for i, p, b, d in lines], "line_id long, province string, batch string, line string").write.mode(
        "overwrite").parquet(f"{folder}/registry_lines.parquet")
    spark.createDataFrame([("province", "1", "north", None, 1), ("province", "2", "south", None, None), ("province", "3", "west", None, None)],
                          "kind string, code string, name string, parent string, id_offset long").write.mode("overwrite").parquet(f"{folder}/code_tables.parquet")


def company(name, reports=0, **bus):
    return {"bus": {"base": {"name": name}, **bus}, "ent": {"reports": [None, *[{"year": str(2010 + i), "websites": [{"url": name}]} for i in range(reports)]]}}


def rows(spark, out, table, *columns):
    return sorted(tuple(r) for r in registry.imported_table(spark, out, table).select(*columns).collect())


def test_regions_are_replaced_whole(spark, tmp_path):
    data, out = str(tmp_path / "in"), str(tmp_path / "out")
    change = [{"item": "address"}, None]
    inputs(spark, data, [(1, "north", "base", company("a", 2, changes=change)), (2, "south", "base", company("b", 1, changes=change)),
                         (3, "west", "base", company("c", 3)), (4, "west", "base", company("d", 1))])
    registry.registry_import(spark, data, out)
    ids = rows(spark, out, "company", "id", "province", "name")
    assert len({i for i, _, _ in ids}) == 4
    reports = rows(spark, out, "company_report_base", "id", "province", "company_id", "year")
    assert len({r[0] for r in reports}) == 7
    assert [r[0] for r in reports if r[1] == 3] == list(range(reports[3][0], reports[3][0] + 4))
    assert {r[2] for r in reports} == {i for i, _, _ in ids}

    # The region's new documents hold no changes, and one company is gone.
    inputs(spark, data, [(1, "north", "base", company("gone")), (2, "south", "base", company("new"))])
    registry.registry_import(spark, data, out, regions=["south"])
    assert rows(spark, out, "company", "province", "name") == [(1, "a"), (2, "new"), (3, "c"), (3, "d")]
    assert rows(spark, out, "company_change", "province", "item") == [(1, "address")]
    assert [i for i in ids if i[1] != 2] == [i for i in rows(spark, out, "company", "id", "province", "name") if i[1] != 2]

    warehouse = RegionalTables(spark, f"{out}/tables")
    assert warehouse.unused_loads("company") == []  # the first one still holds two regions
    registry.registry_import(spark, data, out, regions=["west", "south"])
    assert rows(spark, out, "company", "province", "name") == [(1, "a"), (2, "new")]
    assert len(warehouse.unused_loads("company")) == 1


def test_a_stopped_load_changes_nothing(spark, tmp_path, monkeypatch):
    data, out = str(tmp_path / "in"), str(tmp_path / "out")
    inputs(spark, data, [(1, "north", "base", company("a")), (2, "south", "base", company("b"))])
    registry.registry_import(spark, data, out)
    inputs(spark, data, [(1, "north", "base", company("A")), (2, "south", "base", company("B"))])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(RegionalTables, "switch", stopped)
        with pytest.raises(KeyboardInterrupt):
            registry.registry_import(spark, data, out, regions=["north"])
    assert rows(spark, out, "company", "name") == [("a",), ("b",)]
    registry.registry_import(spark, data, out, regions=["north"])
    assert rows(spark, out, "company", "name") == [("A",), ("b",)]


def test_one_region_after_the_other_gives_the_whole_import(spark, tmp_path):
    data = str(tmp_path / "in")
    inputs(spark, data, [(i, p, b, company(f"{p}{i}", i % 3)) for i, (p, b) in enumerate(
        [("north", "base"), ("north", "supplement"), ("south", "base"), ("west", "supplement"), ("elsewhere", "base")] * 4)])
    found = registry.registry_import_by_region(spark, data, str(tmp_path / "out")).collect()
    whole = dict(registry.registry_import(spark, data, str(tmp_path / "whole")).collect())
    assert {(r.province, r.row_count) for r in found if r.table_name == "company"} == {(1, 8), (2, 4), (3, 4)}
    assert all(sum(r.row_count for r in found if r.table_name == t) == n for t, n in whole.items())


def test_counts_of_regions_written_alone_read_nothing(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(None, 1), (8, 2), (8, 2)], "id int, province int")
    monkeypatch.setattr(registry, "table_schemas", lambda _: {"company": rows.schema, "company_change": rows.schema})
    warehouse = RegionalTables(spark, str(tmp_path))
    for code in (1, 2, 3):  # the last region has no rows
        load = warehouse.write({"company": rows.where(F.col("province") == code), "company_change": rows.where("id > 8")}, [code])
        warehouse.switch(lambda now: now | {code: Region(load, 10 * code, 10 * code + 9)})
    counted = registry.region_counts(spark, warehouse)
    read = registry.region_counts(spark, RegionalTables(spark, str(tmp_path)))
    assert sorted(tuple(r) for r in counted.collect()) == sorted(tuple(r) for r in read.collect()) == [(1, "company", 1), (2, "company", 2)]
    assert read.inputFiles() and not counted.inputFiles()


def test_a_region_is_read_from_files_of_its_own(spark, tmp_path, monkeypatch):
    data, files = str(tmp_path / "in"), []
    inputs(spark, data, [(i, p, "base", company(f"{p}{i}")) for i, p in enumerate(["north", "south", "west"] * 4)])
    run = registry.import_regions

    def watched(inp, warehouse, lines, *rest):
        if not files:
            files.extend(lines.groupBy(F.input_file_name()).agg(F.countDistinct("code").alias("regions")).collect())
        run(inp, warehouse, lines, *rest)

    monkeypatch.setattr(registry, "import_regions", watched)
    monkeypatch.setattr(registry, "REGIONS_AT_ONCE", 1)
    registry.registry_import_by_region(spark, data, str(tmp_path / "out"))
    assert len(files) >= 3 and {f.regions for f in files} == {1}
