"""What each region's registry documents fill in, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import registry as R
from firmlake.operators import shred as S
from firmlake.operators.coverage import column_coverage
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import REPORTS_CTE, element_rows


def registry_column_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns that each region fills in the 31 registry tables, with the number of values and rows.

    Shows where regions' layouts differ and which fields nobody declared.  Tables made
    from lists or single structs report every field that occurs; the company and report
    tables report their fixed columns.
    """
    inp = Inputs(spark, data_dir, out_dir, "registry_column_coverage")
    tables = S.shred_all(inp.known, S.report_rows(inp.known, keys=()), company_keys=(), report_keys=())
    fixed = {s.name for s in S.SHRED_SPEC if s.kind == "base"}
    tables = {name: df.drop(R.OTHER_FIELDS) if name in fixed else df for name, df in tables.items()}
    return column_coverage(tables, "province").select("province", "table_name", "column_name", "filled", "row_count")


# ---- reference SQL -------------------------------------------------------------------------

def _rows_sql(spec: S.TableSpec) -> str:
    """A table's rows as (table_name, province, e), e being the JSON object that holds the row's fields."""
    mortgages = element_rows("known", "line", "$.bus.mortgages", "company_id")
    parent, doc = ("known", "line") if spec.level == S.COMPANY else ("reports", "r")
    if spec.kind == "base" and spec.level == S.COMPANY:
        rows = "(SELECT province, json_extract(line, '$.bus.base') AS e FROM known)"
    elif spec.kind == "base":
        rows = ("(SELECT province, json_merge_patch(coalesce(CASE WHEN json_type(r, '$.ent_base') = 'OBJECT' THEN json_extract(r, '$.ent_base') END, '{}'), "
                "json_object('year', json_extract(r, '$.year'), 'report_at', json_extract(r, '$.report_at'))) AS e FROM reports)")
    elif spec.kind == "struct":
        rows = f"(SELECT province, json_extract({doc}, '$.{spec.path}') AS e FROM {parent})"
    elif spec.kind == "list":
        rows = element_rows(parent, doc, f"$.{spec.path}", "company_id")
    elif spec.kind == "mortgage_struct":
        rows = f"(SELECT province, json_extract(e, '$.{spec.path}') AS e FROM {mortgages} m)"
    else:
        rows = element_rows(f"(SELECT company_id, province, e AS m FROM {mortgages})", "m", f"$.{spec.path}", "company_id")
    return f"SELECT '{spec.name}' AS table_name, province, e FROM {rows} x WHERE json_type(e) = 'OBJECT'"


def _text(value: str) -> str:
    return f"'{value}'"


_RENAMES = ", ".join(f"('{s.name}', '{old}', '{new}')" for s in S.SHRED_SPEC for old, new in s.renames.items())
_FIXED = {"company": R.BASE_FIELDS, "company_report_base": ("year", "report_at", *R.REPORT_BASE_FIELDS)}

REGISTRY_COLUMN_COVERAGE_SQL = "WITH " + REPORTS_CTE + ",\nelements AS MATERIALIZED (\n" + "\nUNION ALL\n".join(_rows_sql(s) for s in S.SHRED_SPEC) + f"""
),
renames AS (SELECT * FROM (VALUES {_RENAMES}) v(table_name, field, renamed)),
names AS (SELECT table_name, province, e, unnest(json_keys(e)) AS field FROM elements),
filled AS (
  SELECT table_name, province, field FROM names
  WHERE json_type(e, '$."' || field || '"') <> 'NULL'
""" + "".join(f"    AND (table_name <> '{t}' OR field IN ({', '.join(map(_text, names))}))\n" for t, names in _FIXED.items()) + """
),
totals AS (SELECT table_name, province, count(*) AS row_count FROM elements GROUP BY ALL)
SELECT f.province, f.table_name, coalesce(r.renamed, f.field) AS column_name, count(*) AS filled, any_value(t.row_count) AS row_count
FROM filled f JOIN totals t ON t.table_name = f.table_name AND t.province = f.province
LEFT JOIN renames r ON r.table_name = f.table_name AND r.field = f.field
GROUP BY ALL
"""
