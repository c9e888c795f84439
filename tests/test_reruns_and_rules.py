"""Second loads, interrupted replacements, and small rules that odd inputs break."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmlake.functions import salary
from firmlake.operators import registry
from firmlake.operators.pages import visible_text
from firmlake.operators.publish import next_version, upsert
from firmlake.plans.inputs import Inputs


def test_a_second_load_into_one_folder_is_read(spark, tmp_path):
    line = '{"bus": {"base": {"name": "%s"}}}'
    out, data = str(tmp_path / "out"), str(tmp_path / "in")
    for name in ("first", "second"):
        spark.createDataFrame([(1, "x", "base", line % name)], "line_id long, province string, batch string, line string").write.mode(
            "overwrite").parquet(f"{data}/registry_lines.parquet")
        assert [r.n for r in Inputs(spark, data, out).parsed.select(F.col("doc.bus.base.name").alias("n")).collect()] == [name]


def test_upsert_completes_a_stopped_replacement(spark, tmp_path):
    target = str(tmp_path / "target")
    # Made up: the state that a stop leaves behind, a complete next version and no target.
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string").write.parquet(next_version(target))
    incoming = spark.createDataFrame([(2, "c"), (3, "d")], "id long, x string")
    found = upsert(spark, incoming, target, ["id"], str(tmp_path / "staging"))
    assert sorted(map(tuple, found.collect())) == [(1, "a"), (2, "c"), (3, "d")]


@pytest.mark.parametrize("text,good", [
    ('{"bus": {"base": {"name": "a"}}}', True), ('{"bus": {"base": {"name": "a"}}} ', True),
    ('{"bus": {"base": {"name": "a"}}}]', False), ('{"bus": {"base": {"name": "a"}}}] junk', False),
    ("{'bus': {'base': {'name': 'a'}}}", False), ('{"bus": {"base": {"name": NaN}}}', False),
])
def test_only_standard_json_parses(spark, text, good):
    df = spark.createDataFrame([(1, text)], "line_id long, line string")
    assert registry.parse_lines(df).where("doc is not null").count() == good


@pytest.mark.parametrize("html,text", [
    ("a &copy; &#20013;&#x4e2d; b", "a © 中中 b"), ("1 < 2 <b>and</b> 3", "1 < 2 and 3"), ("&amp;lt; &nope; &", "&lt; &nope; &"),
])
def test_page_text(spark, html, text):
    assert spark.createDataFrame([(html,)], "h string").select(visible_text(F.col("h"))).first()[0] == text


def test_salary_with_two_dashes_is_recognised(spark):
    df = spark.createDataFrame([("智联招聘", "4000-6000-8000元/月")], "source string, salary string")
    assert df.select(salary.rule_index(F.col("source"), F.col("salary"))).first()[0] >= 0


def test_regional_import_keeps_other_regions(spark, small_dir, tmp_path):
    from firmlake.plans.registry import imported_table, registry_import

    out = str(tmp_path / "warehouse")
    regions = lambda: {r.province for r in imported_table(spark, out, "company").select("province").distinct().collect()}
    registry_import(spark, small_dir, out, regions=["guangdong"]).count()
    first = regions()
    registry_import(spark, small_dir, out, regions=["jiangsu"]).count()
    assert first and first < regions()


def test_numbers_and_undeclared_fields_are_kept(spark):
    # Made up: a fraction ending in zero, one inside a text, and a field that the layout lacks.
    text = '{"bus": {"base": {"name": "a, 1.50,", "reg_capi": 1.10}, "changes": [{"item": "x", "clerk": "y"}, null]}}'
    doc = registry.parse_lines(spark.createDataFrame([(1, text)], "line_id long, line string")).first()["doc"]
    assert (doc.bus.base.name, doc.bus.base.reg_capi) == ("a, 1.50,", "1.10")
    assert (doc.bus.changes[0]["item"], doc.bus.changes[0][registry.OTHER_FIELDS], doc.bus.changes[1]) == ("x", {"clerk": "y"}, None)


def test_patent_links_join_the_imported_companies(spark, small_dir, tmp_path):
    from firmlake.plans import patents
    from firmlake.plans.registry import imported_table, registry_import

    out = str(tmp_path / "warehouse")
    registry_import(spark, small_dir, out).count()
    patents.patent_links(spark, small_dir, out).count()
    company, bridge = imported_table(spark, out, "company"), spark.read.parquet(f"{out}/zhuanli_company")
    joined = bridge.join(company, bridge["company_md5"] == company["md5"])
    assert joined.count() > 0 and joined.where("company_id != line_id or zhuanli_quanren != name").isEmpty()


def test_an_overfull_region_block_stops_the_import(spark):
    from firmlake.operators.id_blocks import RegionBlockOverflow, check_blocks, region_blocks

    blocks = region_blocks(spark.createDataFrame([("a", 1, 1), ("b", 2, 11)], "province string, code int, id_offset long"))
    highest = lambda n: spark.createDataFrame([(1, n)], "code int, max_id long")
    check_blocks(blocks, highest(10), "company")
    with pytest.raises(RegionBlockOverflow):
        check_blocks(blocks, highest(11), "company")
