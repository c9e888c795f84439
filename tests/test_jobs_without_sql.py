"""Jobs whose output is not fixed by SQL, checked by brute force, round trips or properties.

Rows built here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from firmlake.operators import geo as G
from firmlake.operators.classify import NUM_FEATURES
from firmlake.operators.media import PATENT_HEADERS, import_patents
from firmlake.plans import postings, vendors
from firmlake.plans.inputs import Inputs


def test_vendor_directory_numbers_every_link_once(spark, small_dir):
    first = {(r.companyTitle, r.company_id): r.id for r in vendors.vendor_directory(spark, small_dir).collect()}
    again = {(r.companyTitle, r.company_id): r.id for r in vendors.vendor_directory(spark, small_dir).collect()}
    assert first == again
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    inp = Inputs(spark, small_dir)
    titles = {r.companyTitle for r in inp.table("vendor_listings").select("companyTitle").distinct().collect()}
    brute = {(c.name, c.company_id) for c in inp.companies.collect() if c.name in titles}
    assert set(first) == brute


def test_classify_titles_agree_with_labels(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = postings.classify_titles(spark, d)
    rows = out.collect()
    by_title = {}
    for r in rows:
        by_title.setdefault(r.title, set()).add(r.predicted)
    assert all(len(v) == 1 for v in by_title.values())
    labels = {r.id: r.fenlei_num for r in Inputs(spark, d).table("postings").where("fenlei_num IS NOT NULL").collect()}
    hits = [r.predicted == labels[r.id] for r in rows if r.id in labels]
    assert len(rows) == Inputs(spark, d).table("postings").select("id").distinct().count()
    assert sum(hits) / len(hits) >= 0.85


def test_title_features_cover_every_posting(spark, small_dir):
    feats = postings.title_features(spark, small_dir)
    rows = feats.collect()
    assert len(rows) == len({r.id for r in rows})
    assert all(r.features.size == NUM_FEATURES for r in rows)
    assert all(r.tokens for r in rows if r.title and r.title.strip())


def test_region_audit_matches_a_brute_force_reading(spark):
    shorts = spark.createDataFrame([("浙江",), ("黑龙江",), ("北京",), ("内蒙古",)], "short string")
    pats = spark.createDataFrame([
        (1, "浙江省杭州市西湖区1号", "杭州", "浙江"), (2, "黑龙江省哈尔滨市道里区2号", "哈尔滨", "黑龙"),
        (3, "北京市朝阳区3号", "北京", "北京"), (4, "某地5号", None, None),
        (5, "内蒙古自治区呼和浩特市6号", "呼和浩特", "内蒙古"),
        (6, "浙江省市中市镇7号", "市中", "浙江"), (7, "浙江省杭州湾市8号", "杭州", "浙江"), (8, None, None, None),
    ], "id long, dizhi string, city string, province string")
    # Made-up names: one begins with 市, one is another's beginning.
    cities = spark.createDataFrame([("杭州市",), ("杭州",), ("市中市",), ("杭州湾市",), ("",)], "city string")
    got = {r.id: (r.new_province, r.new_city) for r in G.audit_regions(pats, shorts, cities).collect()}
    assert got == {2: ("黑龙江", "哈尔滨"), 7: ("浙江", "杭州湾")}


def test_patent_import_round_trip(spark, small_dir):
    pats = Inputs(spark, small_dir).table("patents")
    to_header = {dst: src for src, dst in PATENT_HEADERS}
    raw = pats.select(*[F.col(c).alias(to_header[c]) for c in pats.columns if c in to_header], F.lit(1).alias("extra"))
    out = import_patents(raw)
    assert out.columns == [dst for _, dst in PATENT_HEADERS]
    kept = [c for c in pats.columns if c in to_header]
    assert sorted(map(tuple, out.select(*kept).collect()), key=repr) == sorted(map(tuple, pats.select(*kept).collect()), key=repr)
