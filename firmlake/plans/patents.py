"""Patent jobs: filing dates, holder links (the bridge table) and the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import trim_control
from firmlake.operators import patents as P
from firmlake.operators.link import link_by_name
from firmlake.operators.publish import replace_table
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import COMPANIES_CTE


def filing_date_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patent's normalised filing text and the real date it names, if any."""
    inp = Inputs(spark, data_dir)
    return P.clean_filing_dates(inp.table("patents")).select("id", "shenqingri_clean", "filing_date")


def _bridge(inp: Inputs) -> DataFrame:
    cols = ["id", "tag", "mingcheng", "md5", "shenqingri_clean", "filing_date"]
    pats = P.clean_filing_dates(inp.table("patents").select("id", "zhuanli_quanren", "tag", "mingcheng", "md5", "shenqingri"))
    return P.patent_links(pats, P.company_keys(inp.companies), keep=cols)


def patent_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the patent-holder bridge table (with company id and token) and return the links."""
    inp = Inputs(spark, data_dir, out_dir, "patent_links")
    bridge = _bridge(inp).select(
        F.col("id").alias("zhuanli_id"), "zhuanli_quanren", "company_id", "company_md5"
    )
    written = replace_table(bridge, inp.path("zhuanli_company"), inp.path("_staging", "zhuanli_company"))
    return written.select("zhuanli_id", "zhuanli_quanren", "company_id")


def patent_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-company patent counts by kind and latest patent; writes bridge and portfolio.

    Both results are computed into staging before either target is replaced.
    One join (patent holders to companies by name) and one partially combined
    aggregation.
    """
    inp = Inputs(spark, data_dir, out_dir, "patent_portfolio")
    linked = _bridge(inp)
    staged_links = inp.path("_staging", "links")
    linked.write.mode("overwrite").parquet(staged_links)
    linked = spark.read.parquet(staged_links)
    bridge = linked.select(F.col("id").alias("zhuanli_id"), "zhuanli_quanren", "company_id", "company_md5")
    result = P.portfolio(linked)
    staged_portfolio = inp.path("_staging", "portfolio")
    result.write.mode("overwrite").parquet(staged_portfolio)
    replace_table(bridge, inp.path("zhuanli_company"), inp.path("_staging", "bridge"))
    return replace_table(spark.read.parquet(staged_portfolio), inp.path("company_zhuanli"), inp.path("_staging", "portfolio2"))


def company_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents filed and granted per company and technical field, from the raw exports."""
    inp = Inputs(spark, data_dir)
    facts = ["export_id", "field", "granted", "filing_date"]
    linked = link_by_name(P.export_facts(inp.table("patent_exports")), inp.companies, "owners", facts, delimiter=";", clean=trim_control)
    return P.technologies(linked.distinct())


def portfolio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio computed without writing (for inspection and plans)."""
    return P.portfolio(_bridge(Inputs(spark, data_dir)))


# Reference SQL: the patent-holder links.
PATENT_LINKS_SQL = """
WITH """ + COMPANIES_CTE + """,
tokens AS (
  SELECT id, regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tok
  FROM (SELECT id, unnest(string_split(zhuanli_quanren, ';')) AS t FROM patents WHERE zhuanli_quanren IS NOT NULL)
)
SELECT t.id AS zhuanli_id, t.tok AS zhuanli_quanren, c.company_id
FROM tokens t JOIN companies c ON c.name = t.tok
WHERE t.tok <> ''
"""

# Reference SQL: the per-company portfolio, latest patent chosen by a ranking window.
PATENT_PORTFOLIO_SQL = """
WITH """ + COMPANIES_CTE + """,
pat AS (
  SELECT id, tag, mingcheng, md5,
         CASE WHEN length(trim(shenqingri, ' ')) BETWEEN 8 AND 10 THEN replace(trim(shenqingri, ' '), '.', '-') END AS clean
  FROM patents
),
pat2 AS (
  SELECT *, CASE WHEN regexp_full_match(clean, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(clean, '%Y-%m-%d') AS DATE) END AS fdate
  FROM pat
),
tokens AS (
  SELECT id, regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tok
  FROM (SELECT id, unnest(string_split(zhuanli_quanren, ';')) AS t FROM patents WHERE zhuanli_quanren IS NOT NULL)
),
links AS (
  SELECT c.company_id, p.* FROM tokens t JOIN companies c ON c.name = t.tok JOIN pat2 p ON p.id = t.id WHERE t.tok <> ''
),
counts AS (
  SELECT company_id, CAST(count(*) AS BIGINT) AS zhuanli_zongshu,
         CAST(count(*) FILTER (WHERE tag = '外观设计') AS BIGINT) AS waiguansheji,
         CAST(count(*) FILTER (WHERE tag = '发明专利') AS BIGINT) AS famingzhuanli,
         CAST(count(*) FILTER (WHERE tag = '实用新型') AS BIGINT) AS shiyongxinxing
  FROM links GROUP BY company_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY fdate DESC NULLS LAST, id DESC) AS rn FROM links
)
SELECT c.*, r.id AS last_zhuanli_id, r.mingcheng AS last_zhuanli_name, r.clean AS last_zhuanli_shenqingri, r.md5 AS last_zhuanli_md5
FROM counts c JOIN ranked r ON r.company_id = c.company_id AND r.rn = 1
"""

# Reference SQL: filing-date cleaning.
FILING_DATE_CLEANING_SQL = """
WITH pat AS (
  SELECT id, CASE WHEN length(trim(shenqingri, ' ')) BETWEEN 8 AND 10 THEN replace(trim(shenqingri, ' '), '.', '-') END AS clean
  FROM patents
)
SELECT id, clean AS shenqingri_clean,
       CASE WHEN regexp_full_match(clean, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(clean, '%Y-%m-%d') AS DATE) END AS filing_date
FROM pat
"""

# Reference SQL: exports per company and technical field.
COMPANY_TECHNOLOGIES_SQL = """
WITH """ + COMPANIES_CTE + """,
objects AS (SELECT export_id, line FROM patent_exports WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
facts AS (
  SELECT export_id, CASE WHEN trim(line ->> '专利权人', ' ') <> '' THEN line ->> '专利权人' ELSE line ->> '申请人' END AS owners,
         CASE WHEN length(trim(line ->> '分类号', ' ')) >= 4 THEN left(trim(line ->> '分类号', ' '), 4) END AS field,
         coalesce(trim(line ->> '授权公告号', ' ') <> '', false) AS granted, replace(trim(line ->> '申请日', ' '), '.', '-') AS day
  FROM objects
),
owned AS (
  SELECT DISTINCT c.company_id, f.* EXCLUDE (owners, tok)
  FROM (SELECT *, regexp_replace(unnest(string_split(owners, ';')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tok FROM facts) f
  JOIN companies c ON c.name = f.tok WHERE f.tok <> ''
),
dated AS (
  SELECT *, CASE WHEN length(day) BETWEEN 8 AND 10 AND regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS filed FROM owned
)
SELECT company_id, field, count(*) AS patents, count(*) FILTER (granted) AS granted, min(filed) AS first_filed, max(filed) AS last_filed,
       count(*) / (SELECT count(*) FROM dated a WHERE a.company_id = d.company_id) AS share
FROM dated d GROUP BY company_id, field
"""
