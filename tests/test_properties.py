"""Properties: repeatable dense ids, shredding loses no elements, plans stay JVM-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmlake.operators import registry as R
from firmlake.operators import shred as S
from firmlake.operators.keys import dense_ids
from firmlake.plans import registry, patents
from firmlake.plans.inputs import Inputs


def test_dense_ids_gap_free_and_repeatable(spark, small_dir):
    a = {r.line_id: r.company_id for r in registry.dense_company_ids(spark, small_dir).collect()}
    inp = Inputs(spark, small_dir)
    shuffled = inp.stamped.repartition(7, F.rand(3))
    b = {r.line_id: r.company_id for r in registry.number_companies(shuffled, buckets=16).select("line_id", "company_id").collect()}
    c = {r.line_id: r.company_id for r in registry.number_companies(shuffled, buckets=1024).select("line_id", "company_id").collect()}
    assert a == c
    per_region = {}
    for r in registry.dense_company_ids(spark, small_dir).join(inp.stamped.select("line_id", "id_offset"), "line_id").collect():
        per_region.setdefault((r.code, r.id_offset), []).append(r.company_id)
    for (code, offset), ids in per_region.items():
        assert sorted(ids) == list(range(offset, offset + len(ids)))
    assert len(b) == len(a)


def test_dense_ids_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select(F.lit(1).alias("g"), F.lit(100).cast("long").alias("off"), (F.col("id") * 7919 % 5003).alias("k"))
    out = dense_ids(df, "g", "off", F.col("k"), [F.col("k")], "new_id", buckets=32)
    ids = sorted(r.new_id for r in out.collect())
    assert ids == list(range(100, 5100))


def test_shredding_counts_every_non_null_element(spark, small_dir):
    inp = Inputs(spark, small_dir)
    docs = inp.known
    expected = docs.select(F.sum(F.size(F.array_compact(F.col("doc.bus.changes")))).alias("n")).collect()[0].n
    got = S.shred_table(S.SPEC_BY_NAME["company_change"], docs, ["company_id"]).count()
    assert got == expected


def test_missing_parts_give_typed_empty_tables(spark):
    # A made-up document holding only bus.base.name.
    lines = spark.createDataFrame([(1, "x", "base", '{"bus":{"base":{"name":"n"}}}')], "line_id long, province string, batch string, line string")
    docs = R.parse_lines(lines).select(F.col("line_id").alias("company_id"), F.lit(1).alias("province"), "doc")
    for spec in S.SHRED_SPEC:
        parents = docs if spec.level == S.COMPANY else S.report_rows(docs)
        keys = ["company_id"] if spec.level == S.COMPANY else ["company_id", "report_pos"]
        n = S.shred_table(spec, parents, keys).count()
        assert n == (1 if spec.name == "company" else 0), spec.name


def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir):
    plan = patents.portfolio_query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_each_line_is_parsed_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/registry_lines.parquet")
    plan = R.parse_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_import_rerun_leaves_identical_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    registry.registry_import(spark, small_dir, out).collect()
    first = {t: sorted(map(tuple, registry.imported_table(spark, out, t).collect()), key=repr)
             for t in ("company", "company_report_base", "company_stock_holder")}
    registry.registry_import(spark, small_dir, out).collect()
    again = {t: sorted(map(tuple, registry.imported_table(spark, out, t).collect()), key=repr) for t in first}
    assert first == again and all(first.values())
