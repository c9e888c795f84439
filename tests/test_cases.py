"""Hand-written cases for the cleaning rules, tie-breaks and publishing modes.

All rows, names, salary texts and HTML below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from firmlake.functions.amounts import leading_amount
from firmlake.functions.dates import clean_filing_text, filing_date, leading_date
from firmlake.functions.salary import monthly_salary, recognised
from firmlake.operators import registry
from firmlake.operators.media import relocate_images
from firmlake.operators.pages import visible_text
from firmlake.operators.publish import insert_ignore, replace_partitions, upsert

SALARIES = [
    ("51job", "1-2万/月", 15000), ("51job", "1+ 万/月", 10000), ("51job", "3-4千/月", 3500),
    ("51job", "2000-2999/月", 2499), ("51job", "3+ 千/月", 3000), ("51job", "3000+ /月", 3000),
    ("51job", "80000-150000/年", 9583), ("51job", "10-15万/年", 10416), ("51job", "6+ 万/年", 5000),
    ("51job", "100元/小时", -1), ("51job", "150元/天", -1), ("51job", "100万以上/年", 83333),
    ("51job", "10万以上/月", 100000), ("51job", "130000+ /年", 10833), ("51job", "2万以下/年", 1666),
    ("51job", "100000及以上/月", 100000), ("51job", "0.6-0.7万/月", 6499), ("51job", "2万以下/月", -1),
    ("智联招聘", "4001-6000元/月 ", 5000), ("智联招聘", "4001-6000元/月", 5000), ("智联招聘", "4000~6000", 5000),
    ("智联招聘", "1000元以下", 1000), ("智联招聘", "80000-150000/年", 9583), ("智联招聘", "面议", -1),
    ("猎聘", "10k-20k", -1), (None, "1-2万/月", -1), ("51job", None, -1), ("51job", "  ", -1),
]


def test_salaries(spark):
    df = spark.createDataFrame(SALARIES, "source string, salary string, want int")
    rows = df.select("want", monthly_salary(F.col("source"), F.col("salary")).alias("got")).collect()
    assert [r.got for r in rows] == [float(r.want) for r in rows]


def test_unrecognised_salary_texts(spark):
    df = spark.createDataFrame([("51job", "面谈"), ("51job", "1-2万/月"), ("智联招聘", "面议"), ("智联招聘", "薪资保密")],
                               "source string, salary string")
    got = [r.rec for r in df.select(recognised(F.col("source"), F.col("salary")).alias("rec")).collect()]
    assert got == [False, True, True, False]


def test_dates(spark):
    df = spark.createDataFrame([("2016.03.09",), ("2016.3.9",), ("2016.3",), ("20160309",), (" 2016-02-30 ",), (None,)], "s string")
    rows = df.select(clean_filing_text(F.col("s")).alias("c")).select("c", filing_date(F.col("c")).alias("d")).collect()
    assert [r.c for r in rows] == ["2016-03-09", "2016-3-9", None, "20160309", "2016-02-30", None]
    assert [r.d for r in rows] == [dt.date(2016, 3, 9), dt.date(2016, 3, 9), None, None, None, None]
    t = spark.createDataFrame([("2017-1-5",), ("2017-01-05 10:00",), ("2017-13-45",), ("昨天",), (" 2017-01-05 ",), ("2017/1/5",)], "t string")
    got = [r.d for r in t.select(leading_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2017, 1, 5), dt.date(2017, 1, 5), None, None, dt.date(2017, 1, 5), None]


def test_amounts(spark):
    df = spark.createDataFrame([("100.5万元",), (".5",), ("人民币100",), ("1,000",), ("1.2.3",), (" 808 ",)], "a string")
    assert [r.v for r in df.select(leading_amount(F.col("a")).alias("v")).collect()] == [100.5, 0.5, 0.0, 1.0, None, 808.0]


def test_images(spark):
    routes = spark.createDataFrame([("CN3", "201405"), ("US9", "209901")], "code string, name string")
    pics = spark.createDataFrame([("a", "images/patent/CN301234.jpg"), ("b", "images/patent/US12345.jpg"),
                                  ("c", "other/CN301234.jpg"), ("d", "images/patent/CN")], "shouquan_gonggaohao string, pic string")
    got = {r.shouquan_gonggaohao: r.image for r in relocate_images(pics, routes).collect()}
    assert got == {"a": "images/patent/201405/CN301234.jpg", "b": None, "c": None, "d": None}


def documents(spark, *reports_of_companies):
    """Made-up companies 1, 2, ... with these annual reports, as parsed documents."""
    lines = [(i, json.dumps({"bus": {"base": {"name": f"c{i}"}}, "ent": {"reports": reports}})) for i, reports in enumerate(reports_of_companies, 1)]
    return registry.parse_lines(spark.createDataFrame(lines, "company_id long, line string"))


def test_publish_modes(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", "x")], "id long, salary string, title string").write.parquet(target)
    incoming = spark.createDataFrame([(1, "b"), (2, "c")], "id long, salary string")
    for i in range(2):
        out = insert_ignore(spark, incoming, target, ["id"], str(tmp_path / f"s{i}"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", "x"), (2, "c", None)]
    target2 = str(tmp_path / "u")
    spark.createDataFrame([(1, "a", "x")], "id long, salary string, title string").write.parquet(target2)
    for i in range(2):
        out = upsert(spark, incoming, target2, ["id"], str(tmp_path / f"v{i}"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "b", "x"), (2, "c", None)]
    parts = str(tmp_path / "p")
    spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id long, name string, province int").write.partitionBy("province").parquet(parts)
    load = spark.createDataFrame([(3, "c", 2)], "id long, name string, province int")
    out = replace_partitions(spark, load, parts, "province", str(tmp_path / "w"))
    assert sorted((r.id, r.province) for r in out.collect()) == [(1, 1), (3, 2)]


def test_page_text(spark):
    html = '<html><head><style>p{x}</style><script>var t="</p>";</script></head><body><!-- c --><p>A &amp; B</p><div>C'
    got = spark.createDataFrame([(html,)], "h string").select(visible_text(F.col("h")).alias("t")).collect()[0].t
    assert got == "A & B C"


def test_longest_beginnings_of_any_length(spark):
    from firmlake.operators.geo import longest_beginnings

    names = ["a", "ab", "abcd", "b" * 500, "中文"]
    texts = ["a", "abc", "abcde", "b" * 501, "b" * 499, "中文字", "", None, "xab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = longest_beginnings(rows, "id", "text", spark.createDataFrame([(n, len(n)) for n in names], "beginning string, size int"))
    want = {i: max((n for n in names if (t or "").startswith(n)), key=len, default=None) for i, t in enumerate(texts)}
    assert {r.id: (r.beginning, r["size"]) for r in found.collect()} == {i: (n, len(n)) for i, n in want.items() if n}
