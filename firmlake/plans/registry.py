"""Registry jobs: parse and quarantine, region stamps, ids, dimension and the shredded tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.operators import registry as R
from firmlake.operators import shred as S
from firmlake.operators.id_blocks import check_blocks, in_blocks, region_blocks
from firmlake.operators.keys import dense_ids, first_per_key, row_token
from firmlake.operators.regional import Region, RegionalTables
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import (
    COMPANIES_CTE, KNOWN_CTE, PARSED_LINES_CTE, REPORTS_CTE, element_rows, fields,
)
from firmlake.session import join_path
from firmlake.sources.tables import held_rows

# Buckets used to number companies and reports without a single-partition pass.
ID_BUCKETS = 1024
# Buckets for the import of a single region.
REGION_BUCKETS = 64
# Regions imported side by side.
REGIONS_AT_ONCE = 4
# Table writes submitted at once by the import.
WRITE_PARALLELISM = 8


def parse_registry_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per line: whether it parses, its name, report count and aic presence; quarantines rejects."""
    inp = Inputs(spark, data_dir, out_dir, "parse_registry_lines")
    lines = inp.lines
    write_quarantine(lines, inp.path("quarantine"))
    ok = F.col("doc").isNotNull()
    return lines.select(
        "line_id", "province", "batch",
        ok.alias("parsed"),
        F.when(ok, F.col("doc.bus.base.name")).alias("name"),
        F.when(ok, F.coalesce(F.size(F.array_compact(F.col("doc.ent.reports"))), F.lit(0))).otherwise(0).cast("int").alias("report_count"),
        F.when(ok, F.col("doc.aic").isNotNull()).alias("has_aic"),
    ).withColumn("report_count", F.greatest(F.col("report_count"), F.lit(0)))


def rejected_lines(lines: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Rejected lines with line_id and reason; with ``regions``, unknown slugs too."""
    bad = lines.where(F.col("doc").isNull()).select(
        "line_id", "province", "batch", R.rejection_reason(F.col("line")).alias("reason"), "line"
    )
    if regions is not None:
        unknown = lines.where(F.col("doc").isNotNull()).join(
            F.broadcast(regions.select("province")), "province", "left_anti"
        ).select("line_id", "province", "batch", F.lit("unknown region").alias("reason"), "line")
        bad = bad.unionByName(unknown)
    return bad


def write_quarantine(lines: DataFrame, path: str, regions: DataFrame | None = None) -> None:
    rejected_lines(lines, regions).write.mode("overwrite").parquet(path)


def stamp_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region code and id offset of each parsed line; unknown slugs get -1 and 1."""
    inp = Inputs(spark, data_dir)
    return inp.stamped.select("line_id", "province", "code", "id_offset")


def number_companies(stamped: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Dense company ids per region from its ``id_offset``, fixed by each line's content.

    Buckets and order come from the line text (md5) with line_id breaking ties
    between identical documents, so reruns and reshuffled copies give the same ids.
    Reports are numbered along with their companies, from ``report_offset`` if there is
    one: ``first_report_id`` is a company's first, and the others follow without a gap.
    """
    known = stamped.where(F.col("code") != -1)
    if "report_offset" not in known.columns:
        known = known.withColumn("report_offset", F.col("id_offset"))
    return dense_ids(
        known.withColumn("n_reports", F.coalesce(F.size(F.array_compact(F.col("doc.ent.reports"))), F.lit(0)).cast("long")),
        "code", "id_offset",
        bucket=F.col("line_hash"),
        order=[F.col("line_md5"), F.col("line_id")],
        id_col="company_id", buckets=buckets, cluster_by_range=True,
        parts={"first_report_id": ("n_reports", "report_offset")},
    )


def dense_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free, content-determined company ids within each region's block."""
    inp = Inputs(spark, data_dir)
    return number_companies(in_blocks(inp.stamped, region_blocks(inp.regions))).select("line_id", "code", "company_id")


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-sole-trader company, keyed by line_id."""
    return Inputs(spark, data_dir).companies


def stable_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One company per untrimmed reg_no (lowest id), keyed by md5 of the number."""
    return stable_keys(Inputs(spark, data_dir).companies)


def stable_keys(companies: DataFrame) -> DataFrame:
    cand = companies.where(F.col("reg_no").isNotNull() & (F.trim("reg_no") != ""))
    one = first_per_key(cand, ["reg_no"], [F.col("company_id")], ["company_id"])
    return one.select("company_id", "reg_no", F.md5(F.col("reg_no")).alias("company_md5"))


# ---- shredded tables keyed by line_id (one job per table) -------------------------------

def _query_tables(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    companies = inp.known
    reports = S.report_rows(companies)
    return companies, reports


def _shred_query(spark: SparkSession, data_dir: str, table: str, columns: Sequence[str]) -> DataFrame:
    inp = Inputs(spark, data_dir)
    companies, reports = _query_tables(inp)
    spec = S.SPEC_BY_NAME[table]
    keys = ["company_id"] if spec.level == S.COMPANY else ["company_id", "report_pos"]
    parents = companies if spec.level == S.COMPANY else reports
    return S.shred_table(spec, parents, keys).select(*columns)


def shred_company_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company table: bus.base lifted to columns, id = line_id."""
    inp = Inputs(spark, data_dir)
    t = S.shred_table(S.SPEC_BY_NAME["company"], inp.known, ["company_id"])
    return t.withColumnRenamed("company_id", "id").select("id", *R.BASE_FIELDS, "province")


def shred_company_changes(spark, data_dir):
    """Registration changes (bus.changes), one row per non-null element."""
    return _shred_query(spark, data_dir, "company_change", ["company_id", "item", "before", "after", "change_at", "province"])


def shred_stockholders(spark, data_dir):
    """Shareholders (bus.stockholders) with type renamed type_name."""
    return _shred_query(spark, data_dir, "company_stock_holder", ["company_id", "name", "type_name", "cert_type", "province"])


def shred_mortgage_registers(spark, data_dir):
    """The registration struct of every mortgage."""
    return _shred_query(spark, data_dir, "company_mortgage_register",
                        ["company_id", "type_name", "debt_type", "register_num", "amount", "reg_org", "province"])


def shred_mortgage_debts(spark, data_dir):
    """The secured-debt struct of every mortgage that has one."""
    return _shred_query(spark, data_dir, "company_mortgage_debt_secure", ["company_id", "type_name", "amount", "scope", "province"])


def shred_mortgage_collateral(spark, data_dir):
    """Collateral of all of a company's mortgages, keyed by company only."""
    return _shred_query(spark, data_dir, "company_mortgage_collateral", ["company_id", "name", "owner", "detail", "province"])


def shred_mortgagees(spark, data_dir):
    """Mortgagees of all of a company's mortgages."""
    return _shred_query(spark, data_dir, "company_mortgagee", ["company_id", "name", "cert_type", "province"])


def shred_aic_changes(spark, data_dir):
    """The aic change list; documents without aic give no rows."""
    return _shred_query(spark, data_dir, "company_aic_change", ["company_id", "item", "before", "after", "at", "province"])


REPORT_BASE_COLUMNS = ["company_id", "report_pos", "year", "report_at", "name", "reg_no", "email", "telephone",
                       "postcode", "employ_num", "is_guarantee", "province"]


def shred_report_base(spark, data_dir):
    """Annual reports with their base fields; telphone renamed telephone."""
    return _shred_query(spark, data_dir, "company_report_base", REPORT_BASE_COLUMNS)


def shred_report_operation(spark, data_dir):
    """Each report's operation struct; fund_subsidy renamed gover_subsidy."""
    return _shred_query(spark, data_dir, "company_report_operation",
                        ["company_id", "report_pos", "gover_subsidy", "total_assets", "total_sales", "net_income", "total_tax", "province"])


def shred_report_websites(spark, data_dir):
    """Each report's websites; type renamed type_name."""
    return _shred_query(spark, data_dir, "company_report_website", ["company_id", "report_pos", "type_name", "url", "name", "province"])


def shred_report_contributions(spark, data_dir):
    """Each report's capital contributions (investment)."""
    return _shred_query(spark, data_dir, "company_report_stock_investment",
                        ["company_id", "report_pos", "name", "act_amount", "sub_amount", "act_form", "province"])


def shred_report_investees(spark, data_dir):
    """Each report's invested enterprises (inv_ents)."""
    return _shred_query(spark, data_dir, "company_report_invest_enterprise", ["company_id", "report_pos", "name", "reg_no", "province"])


# ---- the whole import ----------------------------------------------------------------------

KEYED = ["company_id", "line_id", "batch", "province", "n_reports", "first_report_id", "doc"]


def numbered_reports(companies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The non-null reports of numbered companies, with their ids; no rows are moved."""
    return companies.select("company_id", *carry, "province", "first_report_id", F.posexplode(F.array_compact("doc.ent.reports")).alias("_place", "r")).select(
        (F.col("first_report_id") + F.col("_place")).alias("report_id"), "company_id", *carry, "province", "r")


def _warehouse_tables(companies: DataFrame, reports: DataFrame, carry: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The 31 tables with dense keys; ``carry`` columns follow the keys (for bookkeeping)."""
    carry = list(carry)
    tables = S.shred_all(companies, reports, company_keys=["company_id", *carry], report_keys=["report_id", *carry])
    # line_id and the token made from it join the company table to links and statistics.
    company = S.shred_table(S.SPEC_BY_NAME["company"], companies, ["company_id", "line_id", *carry])
    tables["company"] = company.withColumnRenamed("company_id", "id").withColumn("md5", row_token("company", "line_id")).select(
        "id", "line_id", *carry, *R.BASE_FIELDS, R.OTHER_FIELDS, "md5", "province")
    rb = S.shred_table(S.SPEC_BY_NAME["company_report_base"], reports, ["report_id", "company_id", *carry])
    rb = rb.withColumnRenamed("report_id", "id").withColumn("md5", row_token("company_report", "id"))
    tables["company_report_base"] = rb.select(*[c for c in rb.columns if c != "province"], "province")
    return tables


def _write_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "overwrite", parallel: int = WRITE_PARALLELISM) -> None:
    """Write every table partitioned by region code.

    The tables are independent projections of the same materialised input, so
    their write jobs are submitted from a small thread pool and run side by
    side instead of one after another.
    """
    def write(item):
        name, df = item
        df.write.mode(mode).partitionBy("province").parquet(f"{out_dir.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, tables.items()))


def table_counts(spark: SparkSession, tables: dict[str, DataFrame], counted: Mapping[str, int] | None = None) -> DataFrame:
    """One row per table with its row count (0 when empty), as one lazy union of counts.

    Tables in ``counted``, whose rows were counted while they were written, aren't read.
    """
    counted = counted or {}
    known = [(name, counted[name]) for name in tables if name in counted]
    parts = [spark.createDataFrame(known, "table_name string, row_count long").coalesce(1)] if known else []
    parts += [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("long")) for name, df in tables.items() if name not in counted]
    return reduce(DataFrame.unionByName, parts)


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_ids(keyed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fail when companies or reports outgrow their region's block; returns each region's highest ids."""
    highest = held_rows(highest_ids(keyed))
    for what, column in (("company", "max_id"), ("report", "max_report_id")):
        check_blocks(blocks, highest.select("code", F.col(column).alias("max_id")), what)
    return highest


def lines_by_region(inp: Inputs) -> DataFrame:
    """Parsed lines of known regions, written in a folder for each region code, so that importing one region reads no other's."""
    path = inp.path("_work", "by_region", uuid4().hex)
    known = inp.stamped.where(F.col("code") != -1)
    # Rows of a region meet in as few files as their size asks for.
    known.hint("rebalance", "code").write.partitionBy("code").parquet(path)
    return inp.spark.read.schema(known.schema).parquet(path)


def import_regions(inp: Inputs, warehouse: RegionalTables, lines: DataFrame, regions: Sequence[str] | None, work: str,
                   buckets: int = ID_BUCKETS) -> None:
    """Number and shred ``lines`` (parsed, with a region code), then replace all rows of the given regions by them.

    ``regions`` are slugs; with None all regions are replaced.  Regions keep the block of ids that they were given first.
    """
    known = {r["province"]: r["code"] for r in inp.regions.collect()}
    kept = {code: (r.first_id, r.last_id) for code, r in warehouse.regions().items()}
    blocks = region_blocks(inp.regions, kept)
    if regions is not None:
        # The codes tell which folders to read where the lines are kept by region.
        lines = lines.where(F.col("province").isin(list(regions)) & F.col("code").isin([known[r] for r in regions if r in known]))
    numbered = number_companies(in_blocks(lines, blocks), buckets).drop("province").withColumnRenamed("code", "province")
    keyed = written(numbered.select(*KEYED), inp.path("_work", work, "documents"))
    check_ids(keyed, blocks)
    reports = written(numbered_reports(keyed), inp.path("_work", work, "reports"))
    replaced = set(known.values()) if regions is None else {known[r] for r in regions if r in known}
    load = warehouse.write(_warehouse_tables(keyed, reports), replaced)
    ids = {r["code"]: (r["first_id"], r["last_id"]) for r in blocks.collect()}

    def change(now: dict[int, Region]) -> dict[int, Region]:
        old = {code: now[code].load if code in now else None for code in ids}
        return {code: Region(load if code in replaced else old[code], *block) for code, block in ids.items()}

    warehouse.switch(change)


@cache
def table_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The columns of the imported tables, by table name."""
    empty = Inputs.no_lines(spark).select(
        F.lit(0).cast("long").alias("company_id"), "line_id", "batch", F.lit(0).alias("province"), F.lit(0).cast("long").alias("n_reports"),
        F.lit(0).cast("long").alias("first_report_id"), "doc")
    return {name: df.schema for name, df in _warehouse_tables(empty, numbered_reports(empty)).items()}


def warehouse_tables(spark: SparkSession, warehouse: RegionalTables) -> dict[str, DataFrame]:
    """The imported tables as they are now, by name."""
    return warehouse.read(table_schemas(spark))


def imported_counts(warehouse: RegionalTables) -> dict[str, int]:
    """Rows of the imported tables as far as they are known from writing them."""
    loads = [rows for _, rows in warehouse.counted()]
    return {name: sum(rows[name] for rows in loads) for name in (loads[0] if loads else ())}


def imported_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the 31 tables that ``registry_import`` keeps in ``out_dir``."""
    return RegionalTables(spark, join_path(out_dir, "tables")).read({name: table_schemas(spark)[name]})[name]


def registry_import(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    regions: Sequence[str] | None = None) -> DataFrame:
    """Whole import: quarantine, dense ids, 31 tables by region; returns row counts.

    ``regions`` limits the import to the given slugs (all when None) and
    replaces all rows of those regions and no others; the counts are of the whole tables.  Reruns
    into the same ``out_dir`` give identical tables.
    """
    inp = Inputs(spark, data_dir, out_dir, "registry_import").materialize_registry()
    write_quarantine(inp.lines, inp.path("quarantine"), inp.regions)
    warehouse = RegionalTables(spark, inp.path("tables"))
    import_regions(inp, warehouse, inp.stamped, regions, "registry_import")
    return table_counts(spark, warehouse_tables(spark, warehouse), imported_counts(warehouse))


def region_counts(spark: SparkSession, warehouse: RegionalTables) -> DataFrame:
    """Rows per region and imported table that has any; read only where they aren't known from writing each region on its own."""
    loads = warehouse.counted()
    if loads and all(len(codes) == 1 for codes, _ in loads):
        known = [(code, name, n) for codes, rows in loads for code in codes for name, n in rows.items() if n]
        return spark.createDataFrame(known, "province int, table_name string, row_count long")
    counts = [df.groupBy("province").agg(F.count(F.lit(1)).alias("row_count")).select("province", F.lit(name).alias("table_name"), "row_count")
              for name, df in warehouse_tables(spark, warehouse).items()]
    return reduce(DataFrame.unionByName, counts)


def registry_import_by_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import every region on its own, then again those with newer documents; returns rows per region and table.

    The first run of a region takes its base batch, the second one both batches.  Runs replace
    their own region's rows only, so a few go side by side and any of them can be repeated.
    """
    inp = Inputs(spark, data_dir, out_dir, "registry_import_by_region").materialize_registry()
    write_quarantine(inp.lines, inp.path("quarantine"), inp.regions)
    inp.regions = held_rows(inp.regions)
    warehouse = RegionalTables(spark, inp.path("tables"))
    slugs = sorted(r["province"] for r in inp.regions.collect())
    newer = {r["province"] for r in inp.lines.where("batch = 'supplement'").select("province").distinct().collect()}
    stamped = lines_by_region(inp)
    base = stamped.where(F.col("batch") == "base")
    for lines, wanted, turn in ((base, slugs, "base"), (stamped, [s for s in slugs if s in newer], "all")):
        with ThreadPoolExecutor(REGIONS_AT_ONCE) as pool:
            # A region is small enough to be numbered in a few buckets.
            list(pool.map(lambda slug: import_regions(inp, warehouse, lines, [slug], f"{turn}_{slug}", REGION_BUCKETS), wanted))
    return region_counts(spark, warehouse)


# ---- reference SQL -------------------------------------------------------------------------


PARSE_REGISTRY_LINES_SQL = "WITH " + PARSED_LINES_CTE + """,
facts AS (
  SELECT line_id, json_extract_string(line, '$.bus.base.name') AS name,
         (SELECT count(*) FROM unnest(coalesce(json_extract(line, '$.ent.reports[*]'), [])) AS u(x) WHERE json_type(x) <> 'NULL') AS n_reports,
         coalesce(json_type(line, '$.aic') <> 'NULL', false) AS has_aic
  FROM parsed
)
SELECT l.line_id, l.province, l.batch, f.line_id IS NOT NULL AS parsed, f.name,
       CAST(coalesce(f.n_reports, 0) AS INTEGER) AS report_count, f.has_aic
FROM registry_lines l LEFT JOIN facts f ON f.line_id = l.line_id
"""

STAMP_REGIONS_SQL = "WITH " + PARSED_LINES_CTE + """,
regions AS (SELECT DISTINCT name AS slug, CAST(code AS INTEGER) AS code, id_offset FROM code_tables WHERE kind = 'province')
SELECT p.line_id, p.province, coalesce(r.code, -1) AS code, CAST(coalesce(r.id_offset, 1) AS BIGINT) AS id_offset
FROM parsed p LEFT JOIN regions r ON p.province = r.slug
"""

COMPANY_DIMENSION_SQL = "WITH " + COMPANIES_CTE + "\nSELECT * FROM companies\n"

STABLE_COMPANY_KEYS_SQL = "WITH " + COMPANIES_CTE + """
SELECT min(company_id) AS company_id, reg_no, md5(reg_no) AS company_md5
FROM companies WHERE reg_no IS NOT NULL AND trim(reg_no, ' ') <> ''
GROUP BY reg_no
"""

SHRED_COMPANY_BASE_SQL = "WITH " + KNOWN_CTE + "\nSELECT company_id AS id, " + fields(
    list(R.BASE_FIELDS), source="json_extract(line, '$.bus.base')") + ", province FROM known\n"


def _company_list_sql(path: str, names: list, renames: dict | None = None) -> str:
    return "WITH " + KNOWN_CTE + f"\nSELECT company_id, {fields(names, renames)}, province FROM " + element_rows(
        "known", "line", path, "company_id") + "\n"


SHRED_COMPANY_CHANGES_SQL = _company_list_sql("$.bus.changes", ["item", "before", "after", "change_at"])
SHRED_STOCKHOLDERS_SQL = _company_list_sql("$.bus.stockholders", ["name", "type", "cert_type"], {"type": "type_name"})
SHRED_AIC_CHANGES_SQL = _company_list_sql("$.aic.changes", ["item", "before", "after", "at"])

_MORTGAGES = element_rows("known", "line", "$.bus.mortgages", "company_id")

SHRED_MORTGAGE_REGISTERS_SQL = "WITH " + KNOWN_CTE + "\nSELECT company_id, " + fields(
    ["type", "debut_type", "no", "amount", "reg_org"], {"type": "type_name", "debut_type": "debt_type", "no": "register_num"},
    source="json_extract(e, '$.mortgage_reg')") + f", province FROM {_MORTGAGES} m WHERE json_type(e, '$.mortgage_reg') = 'OBJECT'\n"

SHRED_MORTGAGE_DEBTS_SQL = "WITH " + KNOWN_CTE + "\nSELECT company_id, " + fields(
    ["type", "amount", "scope"], {"type": "type_name"},
    source="json_extract(e, '$.debt_secured')") + f", province FROM {_MORTGAGES} m WHERE json_type(e, '$.debt_secured') = 'OBJECT'\n"

SHRED_MORTGAGE_COLLATERAL_SQL = "WITH " + KNOWN_CTE + f", mortgages AS (SELECT company_id, province, e AS m FROM {_MORTGAGES})\n" + \
    "SELECT company_id, " + fields(["name", "owner", "detail"]) + " , province FROM " + \
    element_rows("mortgages", "m", "$.collateral", "company_id") + "\n"

SHRED_MORTGAGEES_SQL = "WITH " + KNOWN_CTE + f", mortgages AS (SELECT company_id, province, e AS m FROM {_MORTGAGES})\n" + \
    "SELECT company_id, " + fields(["name", "cert_type"]) + " , province FROM " + \
    element_rows("mortgages", "m", "$.mortgagee", "company_id") + "\n"

SHRED_REPORT_BASE_SQL = "WITH " + REPORTS_CTE + """
SELECT company_id, report_pos, json_extract_string(r, '$.year') AS year, json_extract_string(r, '$.report_at') AS report_at, """ + fields(
    ["name", "reg_no", "email", "telphone", "postcode", "employ_num", "is_guarantee"], {"telphone": "telephone"},
    source="json_extract(r, '$.ent_base')") + ", province FROM reports\n"

SHRED_REPORT_OPERATION_SQL = "WITH " + REPORTS_CTE + "\nSELECT company_id, report_pos, " + fields(
    ["fund_subsidy", "total_assets", "total_sales", "net_income", "total_tax"], {"fund_subsidy": "gover_subsidy"},
    source="json_extract(r, '$.operation')") + ", province FROM reports WHERE json_type(r, '$.operation') = 'OBJECT'\n"


def _report_list_sql(path: str, names: list, renames: dict | None = None) -> str:
    return "WITH " + REPORTS_CTE + f"\nSELECT company_id, report_pos, {fields(names, renames)}, province FROM " + element_rows(
        "reports", "r", path, "company_id, report_pos") + "\n"


SHRED_REPORT_WEBSITES_SQL = _report_list_sql("$.websites", ["type", "url", "name"], {"type": "type_name"})
SHRED_REPORT_CONTRIBUTIONS_SQL = _report_list_sql("$.investment", ["name", "act_amount", "sub_amount", "act_form"])
SHRED_REPORT_INVESTEES_SQL = _report_list_sql("$.inv_ents", ["name", "reg_no"])


def highest_ids(keyed: DataFrame) -> DataFrame:
    """Each region's highest company and report id: (code, max_id, max_report_id).  The latter is null where no company has reports."""
    last_report = F.when(F.col("n_reports") > 0, F.col("first_report_id") + F.col("n_reports") - 1)
    return keyed.groupBy(F.col("province").alias("code")).agg(
        F.max("company_id").alias("max_id"), F.max(last_report).alias("max_report_id"))


def number_after(stamped: DataFrame, highest: DataFrame, buckets: int) -> DataFrame:
    """Number companies and reports from one past their region's highest ids (a row per region), else from its offset."""
    start = stamped.join(F.broadcast(highest), "code", "left")
    return number_companies(start.withColumns({
        "id_offset": F.coalesce(F.col("max_id") + 1, F.col("id_offset")),
        "report_offset": F.coalesce(F.col("max_report_id") + 1, F.col("id_offset")),
    }).drop("max_id", "max_report_id"), buckets)


def registry_import_with_supplement(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    buckets: int = ID_BUCKETS) -> DataFrame:
    """Import the base batch minus excluded names, then the whole supplement batch.

    A base line is dropped when its name is empty or exactly (untrimmed) on the
    exclusion list; a null name stays.  Supplement companies and reports are
    numbered from one past the highest base id of their region.  Both batches
    are appended to the same 31 tables.  Returns rows contributed per batch and table.
    """
    inp = Inputs(spark, data_dir, out_dir, "registry_import_with_supplement").materialize_registry()
    write_quarantine(inp.lines, inp.path("quarantine"), inp.regions)
    excluded = inp.table("name_lists").where(F.col("list_id") == 6).select(F.col("name").alias("_x")).distinct()
    blocks = region_blocks(inp.regions)
    known = in_blocks(inp.stamped, blocks).withColumn("_name", F.col("doc.bus.base.name"))
    base = known.where(F.col("batch") == "base").where(F.col("_name").isNull() | (F.col("_name") != ""))
    base = base.join(excluded, base["_name"] == excluded["_x"], "left_anti").drop("_name")
    supplement = known.where(F.col("batch") == "supplement").drop("_name")

    keys = lambda df: df.drop("province").withColumnRenamed("code", "province").select(*KEYED)
    base_docs = written(keys(number_companies(base, buckets)), inp.path("_keyed_base"))
    keyed = written(base_docs.unionByName(keys(number_after(supplement, highest_ids(base_docs), buckets))), inp.path("_keyed_documents"))
    check_ids(keyed, blocks)
    reports = written(numbered_reports(keyed, ["batch"]), inp.path("_keyed_reports"))

    tables = _warehouse_tables(keyed, reports, carry=["batch"])
    out = inp.path("tables")
    for batch, mode in (("base", "overwrite"), ("supplement", "append")):
        _write_tables({n: df.where(F.col("batch") == batch).drop("batch") for n, df in tables.items()}, out, mode)
    counts = [df.groupBy("batch").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n))
              for n, df in tables.items()]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    grid = spark.createDataFrame([(b, n) for b in ("base", "supplement") for n in tables], "batch string, table_name string")
    return grid.join(total, ["batch", "table_name"], "left").select(
        "batch", "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def _table_count_sql(spec: S.TableSpec, companies: str, group: str) -> str:
    """Reference SQL counting one table's rows from the JSON lines of ``companies``."""
    sel = f"SELECT {group} AS g FROM "
    reports = (f"(SELECT {group}, province, company_id, r FROM (SELECT {group}, province, company_id, "
               f"unnest(json_extract(line, '$.ent.reports[*]')) AS r FROM {companies}) WHERE json_type(r) = 'OBJECT')")
    mortgages = element_rows(companies, "line", "$.bus.mortgages", f"company_id, {group}")
    if spec.level == S.COMPANY:
        if spec.kind == "base":
            body = sel + companies
        elif spec.kind == "list":
            body = sel + element_rows(companies, "line", "$." + spec.path, f"company_id, {group}")
        elif spec.kind == "mortgage_struct":
            body = sel + mortgages + f" m WHERE json_type(e, '$.{spec.path}') = 'OBJECT'"
        else:
            body = sel + element_rows(f"(SELECT company_id, {group}, province, e AS m FROM {mortgages})", "m",
                                      "$." + spec.path, f"company_id, {group}")
    else:
        if spec.kind == "base":
            body = sel + reports
        elif spec.kind == "struct":
            body = sel + reports + f" x WHERE json_type(r, '$.{spec.path}') = 'OBJECT'"
        else:
            body = sel + element_rows(reports, "r", "$." + spec.path, f"company_id, {group}")
    return f"SELECT '{spec.name}' AS table_name, g, count(*) AS n FROM ({body}) GROUP BY g"


_KNOWN_BATCH_CTE = PARSED_LINES_CTE + """,
regions AS (SELECT DISTINCT name AS slug, CAST(code AS INTEGER) AS code FROM code_tables WHERE kind = 'province'),
known AS (
  SELECT p.line_id AS company_id, r.code AS province, p.batch, p.line, json_extract_string(p.line, '$.bus.base.name') AS name
  FROM parsed p JOIN regions r ON p.province = r.slug
),
kept AS (
  SELECT * FROM known
  WHERE batch = 'supplement'
     OR (batch = 'base' AND (name IS NULL OR (name <> '' AND name NOT IN
         (SELECT name FROM name_lists WHERE list_id = 6 AND name IS NOT NULL))))
)"""

REGISTRY_IMPORT_SQL = "WITH " + _KNOWN_BATCH_CTE + ",\ncounts AS (\n" + "\nUNION ALL\n".join(
    _table_count_sql(s, "known", "1") for s in S.SHRED_SPEC) + """
),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{s.name}')" for s in S.SHRED_SPEC) + """) v(table_name))
SELECT n.table_name, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS row_count
FROM names n LEFT JOIN counts c USING (table_name) GROUP BY n.table_name
"""

REGISTRY_IMPORT_BY_REGION_SQL = "WITH " + _KNOWN_BATCH_CTE + """,
regional AS (SELECT *, province AS region FROM known)
SELECT g AS province, table_name, n AS row_count FROM (
""" + "\nUNION ALL\n".join(_table_count_sql(s, "regional", "region") for s in S.SHRED_SPEC) + "\n)\n"

REGISTRY_IMPORT_WITH_SUPPLEMENT_SQL = "WITH " + _KNOWN_BATCH_CTE + ",\ncounts AS (\n" + "\nUNION ALL\n".join(
    _table_count_sql(s, "kept", "batch") for s in S.SHRED_SPEC) + """
),
names AS (SELECT b.batch, v.table_name FROM (VALUES """ + ", ".join(f"('{s.name}')" for s in S.SHRED_SPEC) + """) v(table_name),
          (VALUES ('base'), ('supplement')) b(batch))
SELECT n.batch, n.table_name, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS row_count
FROM names n LEFT JOIN counts c ON c.table_name = n.table_name AND c.g = n.batch GROUP BY n.batch, n.table_name
"""
