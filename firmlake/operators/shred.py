"""Shredding registry documents into 31 flat, keyed warehouse tables.

One declarative spec drives every table: which level it hangs from (company or
annual report), the nested path it takes, how it takes it, and renames.  Each
table is a pruned projection of the keyed documents with ``inline`` over
compacted arrays, so it runs inside one scan with no shuffle; null arrays, null
elements and missing parts give no rows rather than errors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPANY = "company"
REPORT = "report"


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: ``kind`` is how ``path`` is taken.

    kinds: ``base`` (a struct lifted to columns, one row per parent),
    ``list`` (one row per non-null array element), ``struct`` (one row per
    non-null one-to-one struct), ``mortgage_struct`` (a struct inside each
    mortgage) and ``mortgage_list`` (a list inside each mortgage, flattened
    over all of a company's mortgages).
    """

    name: str
    level: str
    path: str
    kind: str = "list"
    renames: dict = field(default_factory=dict)


# The 31 tables: 21 per company, 10 per annual report.
SHRED_SPEC: tuple[TableSpec, ...] = (
    TableSpec("company", COMPANY, "bus.base", "base"),
    TableSpec("company_abnormal", COMPANY, "bus.abnormals"),
    TableSpec("company_branch", COMPANY, "bus.branchs"),
    TableSpec("company_change", COMPANY, "bus.changes"),
    TableSpec("company_equity_pledge", COMPANY, "bus.equity_pledges"),
    TableSpec("company_stock_investment", COMPANY, "bus.investment"),
    TableSpec("company_family_member", COMPANY, "bus.members"),
    TableSpec("company_mortgage_debt_secure", COMPANY, "debt_secured", "mortgage_struct", {"type": "type_name"}),
    TableSpec("company_mortgage_register", COMPANY, "mortgage_reg", "mortgage_struct",
              {"type": "type_name", "debut_type": "debt_type", "no": "register_num"}),
    TableSpec("company_mortgage_collateral", COMPANY, "collateral", "mortgage_list"),
    TableSpec("company_mortgagee", COMPANY, "mortgagee", "mortgage_list"),
    TableSpec("company_punish_icbc", COMPANY, "bus.punishs", "list", {"type": "type_name"}),
    TableSpec("company_spot_check", COMPANY, "bus.spot_checks", "list", {"type": "type_name"}),
    TableSpec("company_stock_holder", COMPANY, "bus.stockholders", "list", {"type": "type_name"}),
    TableSpec("company_ent_change", COMPANY, "ent.changes"),
    TableSpec("company_aic_change", COMPANY, "aic.changes"),
    TableSpec("company_intellectual", COMPANY, "ent.intellectuals", "list", {"no": "register_num"}),
    TableSpec("company_contribution", COMPANY, "ent.investment"),
    TableSpec("company_license", COMPANY, "ent.licenses", "list", {"no": "number"}),
    TableSpec("company_punish_ent", COMPANY, "ent.punishs", "list", {"type": "type_name"}),
    TableSpec("company_stock_change", COMPANY, "ent.stock_changes"),
    TableSpec("company_report_base", REPORT, "ent_base", "base", {"telphone": "telephone", "type": "type_name"}),
    TableSpec("company_report_branch", REPORT, "branchs"),
    TableSpec("company_report_change", REPORT, "changes"),
    TableSpec("company_report_guarantee", REPORT, "guarantees"),
    TableSpec("company_report_invest_enterprise", REPORT, "inv_ents"),
    TableSpec("company_report_stock_investment", REPORT, "investment"),
    TableSpec("company_report_licence", REPORT, "licenses"),
    TableSpec("company_report_operation", REPORT, "operation", "struct", {"fund_subsidy": "gover_subsidy"}),
    TableSpec("company_report_stock_change", REPORT, "stock_changes"),
    TableSpec("company_report_website", REPORT, "websites", "list", {"type": "type_name"}),
)

SPEC_BY_NAME = {s.name: s for s in SHRED_SPEC}


def _nested(root: str, path: str) -> Column:
    c = F.col(root)
    for part in path.split("."):
        c = c[part]
    return c


def report_rows(docs: DataFrame, keys: Sequence[str] = ("company_id",), extra: Sequence[str] = ()) -> DataFrame:
    """One row per non-null annual report: parent keys, ``report_pos``, ``province``, ``r``.

    ``report_pos`` is the 0-based position in the report array (null elements
    keep their place), so (company key, report_pos) identifies a report.
    """
    exploded = docs.select(*keys, *extra, "province", F.posexplode(F.col("doc.ent.reports")).alias("report_pos", "r"))
    return exploded.where(F.col("r").isNotNull())


def _rename(df: DataFrame, renames: dict) -> DataFrame:
    for old, new in renames.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def shred_table(spec: TableSpec, parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one table from its parents (company docs with ``doc`` or reports with ``r``).

    Output: ``keys``, the element's fields (renamed), then ``province``.
    """
    root = "doc" if spec.level == COMPANY else "r"
    keys = list(keys)
    if spec.kind in ("base", "struct"):
        s = _nested(root, spec.path)
        rows = parents.where(s.isNotNull()) if spec.kind == "struct" else parents
        extra = [F.col("r.year").alias("year"), F.col("r.report_at").alias("report_at")] if (
            spec.kind == "base" and spec.level == REPORT) else []
        fields = [f.name for f in rows.select(s.alias("_s")).schema["_s"].dataType.fields]
        out = rows.select(*keys, *extra, *[s[f].alias(f) for f in fields], "province")
    elif spec.kind == "list":
        arr = _nested(root, spec.path)
        out = parents.select(*keys, F.inline(F.array_compact(arr)), "province")
    elif spec.kind == "mortgage_struct":
        mortgages = F.col("doc.bus.mortgages")
        picked = F.filter(F.transform(mortgages, lambda m: m[spec.path]), lambda x: x.isNotNull())
        out = parents.select(*keys, F.inline(picked), "province")
    elif spec.kind == "mortgage_list":
        mortgages = F.col("doc.bus.mortgages")
        lists = F.array_compact(F.transform(mortgages, lambda m: m[spec.path]))
        out = parents.select(*keys, F.inline(F.array_compact(F.flatten(lists))), "province")
    else:
        raise ValueError(f"unknown table kind {spec.kind!r}")
    return _rename(out, spec.renames)


def shred_all(
    companies: DataFrame,
    reports: DataFrame,
    company_keys: Sequence[str] = ("company_id",),
    report_keys: Sequence[str] = ("company_id", "report_pos"),
    spec: Sequence[TableSpec] = SHRED_SPEC,
) -> dict[str, DataFrame]:
    """Every table of the spec, as lazy DataFrames keyed by table name."""
    out = {}
    for s in spec:
        if s.level == COMPANY:
            out[s.name] = shred_table(s, companies, company_keys)
        else:
            out[s.name] = shred_table(s, reports, report_keys)
    return out
