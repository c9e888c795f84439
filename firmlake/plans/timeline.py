"""Every dated event of a company, from its registry document and the records that name it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import clean_filing_text, filing_date, leading_date
from firmlake.functions.text import trim_control
from firmlake.operators.link import link_by_name, unmasked_companies
from firmlake.operators.registry import without_sole_traders
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import COMPANIES_CTE
from firmlake.sources.tables import PublishedTables

COLUMNS = ["company_id", "event_at", "kind", "event_id", "detail"]
INPUTS = ["registry_lines", "court_docs", "taxpayer_notices", "patents", "copyrights"]

# Lists of a registry document that hold events: kind, list, and the fields with the day and the detail.
DOCUMENT_EVENTS = [
    ("change", "bus.changes", "change_at", "item"), ("abnormal", "bus.abnormals", "in_at", "reason"),
    ("punishment", "bus.punishs", "at", "content"), ("report", "ent.reports", "report_at", "year"),
]


def company_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per company and dated event, published as a table in which a company's rows lie together.

    Rows are sorted across files by company and day, so a reader who asks for one company skips all other
    files and row groups by their statistics.  A company with very many events fills several files.
    """
    inp = Inputs(spark, data_dir, out_dir, "company_timeline")
    tables = PublishedTables(spark, inp.path("timeline"))
    build = tables.start()
    events = build.write("events", document_events(inp).unionByName(record_events(inp)))
    written = build.write("company_timeline", events.repartitionByRange("company_id", "event_at").sortWithinPartitions("company_id", "event_at"))
    counts = written.groupBy(F.lit("company_timeline").alias("table_name")).agg(F.count(F.lit(1)).alias("row_count"))
    tables.publish(build, counts, {name: inp.version(name) for name in INPUTS})
    return written


def document_events(inp: Inputs) -> DataFrame:
    """Events in the companies' own documents, found in one pass over them and numbered by their place in their list."""
    def entries(kind: str, path: str, day: str, detail: str) -> Column:
        found = F.transform(F.col(f"doc.{path}"), lambda e, i: F.struct(
            F.lit(kind).alias("kind"), i.cast("long").alias("event_id"), e[day].alias("day"), e[detail].alias("detail")))
        return F.coalesce(found, F.array())

    listed = without_sole_traders(inp.parsed).select(F.col("line_id").alias("company_id"), F.inline(F.concat(*[entries(*e) for e in DOCUMENT_EVENTS])))
    return listed.withColumn("event_at", leading_date(F.col("day"))).where(F.col("event_at").isNotNull()).select(*COLUMNS)


def record_events(inp: Inputs) -> DataFrame:
    """Events in outside records, one per record and company however often the record names it."""
    def linked(kind: str, records: str, names: str, day: Column, detail: str, companies: DataFrame = inp.companies, **cleaning) -> DataFrame:
        dated = inp.table(records).select("id", names, day.alias("event_at"), F.col(detail).alias("detail")).where(F.col("event_at").isNotNull())
        return link_by_name(dated, companies, names, ["id", "event_at", "detail"], **cleaning).withColumn("kind", F.lit(kind))

    links = [
        linked("lawsuit", "court_docs", "appellor", F.to_date("date"), "caseReason", unmasked_companies(inp.companies), delimiter=","),
        linked("tax", "taxpayer_notices", "taxpayer_name", F.to_date("notice_at"), "tax_type"),
        linked("patent", "patents", "zhuanli_quanren", filing_date(clean_filing_text(F.col("shenqingri"))), "mingcheng", delimiter=";", clean=trim_control),
        linked("copyright", "copyrights", "owner", leading_date(F.col("reg_date")), "title", delimiter=";"),
    ]
    once = reduce(DataFrame.unionByName, links).groupBy("company_id", "kind", F.col("id").alias("event_id")).agg(
        F.min(F.struct("event_at", "detail")).alias("event"))
    return once.select("company_id", "event.event_at", "kind", "event_id", "event.detail")


_DAY = """CAST(try_strptime(regexp_extract(trim({0}, ' '), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}', 0), '%Y-%m-%d') AS DATE)"""

_LISTS = "\nUNION ALL\n".join(
    f"""SELECT company_id, {_DAY.format(f"json_extract_string(e, '$.{day}')")} AS event_at, '{kind}' AS kind, place - 1 AS event_id,
  json_extract_string(e, '$.{detail}') AS detail
FROM (SELECT company_id, unnest(l) AS e, generate_subscripts(l, 1) AS place
      FROM (SELECT line_id AS company_id, json_extract(line, '$.{path}[*]') AS l FROM parsed JOIN companies ON company_id = line_id))"""
    for kind, path, day, detail in DOCUMENT_EVENTS)

# Reference SQL: each kind by a query of its own.
COMPANY_TIMELINE_SQL = "WITH " + COMPANIES_CTE + """,
mentions AS (
  SELECT 'lawsuit' AS kind, id, unnest(string_split(appellor, ',')) AS name, CAST(date AS DATE) AS event_at, caseReason AS detail FROM court_docs
  UNION ALL SELECT 'tax', id, taxpayer_name, CAST(notice_at AS DATE), tax_type FROM taxpayer_notices
  UNION ALL SELECT 'copyright', id, unnest(string_split(owner, ';')), """ + _DAY.format("reg_date") + """, title FROM copyrights
  UNION ALL SELECT 'patent', id, regexp_replace(unnest(string_split(zhuanli_quanren, ';')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
    CASE WHEN length(trim(shenqingri, ' ')) BETWEEN 8 AND 10
         AND regexp_full_match(replace(trim(shenqingri, ' '), '.', '-'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(replace(trim(shenqingri, ' '), '.', '-'), '%Y-%m-%d') AS DATE) END, mingcheng FROM patents
),
events AS (
""" + _LISTS + """
UNION ALL
SELECT DISTINCT c.company_id, m.event_at, m.kind, m.id, m.detail FROM mentions m JOIN companies c USING (name)
WHERE m.name <> '' AND (m.kind <> 'lawsuit' OR (trim(name, ' ') <> '' AND NOT contains(name, '*') AND NOT contains(name, '＊＊')))
)
SELECT company_id, event_at, kind, event_id, detail FROM events WHERE event_at IS NOT NULL
"""
