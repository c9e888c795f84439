"""Timelines, release changes, technologies and repaired names on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from firmlake.functions.text import plain_name
from firmlake.operators import registry
from firmlake.plans.releases import release_changes


def test_names_that_differ_in_space_width_and_case_agree(spark):
    names = ["ＡＢＣ（中国）有限公司", "abc(中国)有限公司", "Abc (中国)　有限 公司 ", "aBc\t（中国)有限公司\u0085"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(plain_name(F.col("n")).alias("p"))
    assert {r.p for r in rows.collect()} == {"abc(中国)有限公司"}


def test_release_changes_compare_the_last_versions(spark):
    def line(i, batch, reg_no, people=(), **base):
        bus = {"base": {"reg_no": reg_no, **base}, "members": people if people is None else [p and {"name": p} for p in people]}
        return i, batch, json.dumps({"bus": bus})

    rows = [
        line(1, "base", "A", ["x"], state="oldest"), line(2, "base", "A", ["x", "y", "y", None], state="", name="n"),
        line(3, "supplement", "A", state="dropped"), line(4, "supplement", "A", ["z", "y"], name="n"),
        line(5, "supplement", "B", None, name="new"), line(6, "base", "C", name="gone"), line(7, "supplement", "  ", name="blank"),
        line(8, "supplement", None, name="none"), line(9, "base", "D", name="same"), line(10, "supplement", "D", name="same"),
    ]
    known = registry.parse_lines(spark.createDataFrame(rows, "company_id long, batch string, line string"))
    assert {tuple(r) for r in release_changes(known).collect()} == {
        ("A", "state", "", None, False), ("A", "members", None, "z", False), ("A", "members", "x", None, False), ("B", "name", None, "new", True)}
