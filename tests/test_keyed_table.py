"""Tables of which a change rewrites only the touched buckets, on made-up rows."""

from __future__ import annotations

import os
import random

from firmlake.operators.keyed_table import KeyedTable
from firmlake.sources.tables import names_in


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upserts_equal_a_dictionary(spark, tmp_path):
    rng = random.Random(5)
    table = KeyedTable(spark, str(tmp_path / "t"), ["a", "b"], buckets=8)
    want: dict = {}
    keys = [(a, b) for a in (None, 0, 1, 2) for b in (None, "", "x", "中")]
    for turn in range(4):
        chosen = rng.sample(keys, 6)
        rows = [(a, b, turn if rng.random() < 0.7 else None) for a, b in chosen]
        want |= {(a, b): v for a, b, v in rows}
        for _ in range(2):  # a second time changes nothing
            found = table.upsert(spark.createDataFrame(rows, "a long, b string, v int"))
            assert rows_of(found) == sorted(((a, b, v) for (a, b), v in want.items()), key=repr)


def test_a_small_change_rewrites_one_bucket(spark, tmp_path):
    root = str(tmp_path / "t")
    table = KeyedTable(spark, root, ["id"], buckets=16)
    table.replace(spark.range(500).selectExpr("id", "'old' x", "id * 2 y"))
    before = set(names_in(spark, root))
    found = table.upsert(spark.createDataFrame([(7, "new", 1.5)], "id int, x string, z double"))
    (load,) = set(n for n in names_in(spark, root) if n.startswith("load=")) - before
    assert len([n for n in os.listdir(f"{root}/{load}") if n.startswith("bucket=")]) == 1
    assert found.columns == ["id", "x", "y", "z"] and found.count() == 500
    assert rows_of(found.where("x = 'new' or z is not null")) == [(7, "new", 14, 1.5)]
    assert table.unused_loads() == []


def test_repeated_keys_clashing_names_and_no_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], buckets=4)
    schema = "id long, _old string, _new string"
    assert table.replace(spark.createDataFrame([], schema)).count() == 0
    assert table.upsert(spark.createDataFrame([], schema)).count() == 0
    found = table.upsert(spark.createDataFrame([(1, "a", None), (1, "b", "c"), (1, "b", None)], schema))
    assert rows_of(found) == [(1, "b", "c")]


def test_a_stopped_change_leaves_the_table(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], buckets=4)
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string"))
    change = spark.createDataFrame([(2, "c"), (3, "d")], "id long, x string")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(table, "_publish", stop)
        try:
            table.upsert(change)
        except InterruptedError:
            pass
    assert rows_of(table.read()) == [(1, "a"), (2, "b")] and table.unused_loads()
    assert rows_of(table.upsert(change)) == [(1, "a"), (2, "c"), (3, "d")]
    assert rows_of(table.replace(table.read().where("id > 1"))) == [(2, "c"), (3, "d")]
