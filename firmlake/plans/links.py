"""Link jobs: outside records to companies by exact name, and counts over the links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import plain_name, trim_control
from firmlake.operators.keys import first_per_key
from firmlake.operators.link import link_by_name, name_tokens, unmasked_companies
from firmlake.operators.publish import replace_table
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import COMPANIES_CTE, PARSED_LINES_CTE

# Distinction lists by list_id: high-tech enterprise, NEEQ (new third board), regional
# equity market (new fourth board), grade-A taxpayer, main-board listed.
TAG_NAMES = {1: "高新技术企业", 2: "新三板企业", 3: "新四板企业", 4: "A级纳税人", 5: "主板企业"}
SHORT_NAME_LIST = 0
# Separates names in some records beside the separator of their source.
WIDE_SEPARATOR = "；"


def _court_links(inp: Inputs, keep=("id",)) -> DataFrame:
    docs = inp.table("court_docs")
    return link_by_name(docs, unmasked_companies(inp.companies), "appellor", list(keep), delimiter=",")


def court_document_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Document-company bridge: parties split on ',' untrimmed; masked names ignored."""
    inp = Inputs(spark, data_dir, out_dir, "court_document_links")
    links = _court_links(inp).select("id", "company_id")
    return replace_table(links, inp.path("wenshu_company"), inp.path("_staging", "wenshu_company"))


def litigation_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per company and cause of action (the cause rides along the split, no join back)."""
    return cases_by_cause(_court_links(Inputs(spark, data_dir), keep=("id", "caseReason")))


def cases_by_cause(links: DataFrame) -> DataFrame:
    return links.groupBy("company_id", "caseReason").agg(F.count(F.lit(1)).alias("number"))


def litigation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per company and UTC calendar year of the document date; undated documents skipped."""
    return cases_by_year(_court_links(Inputs(spark, data_dir), keep=("id", "date")))


def cases_by_year(links: DataFrame) -> DataFrame:
    return links.where(F.col("date").isNotNull()).groupBy("company_id", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("number"))


def copyright_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copyright-company links: owners split on ';' untrimmed."""
    return copyrights_of(Inputs(spark, data_dir))


def copyrights_of(inp: Inputs) -> DataFrame:
    links = link_by_name(inp.table("copyrights"), inp.companies, "owner", ["id"], delimiter=";")
    return links.select("company_id", F.col("id").alias("zhuzuoquan_id"))


def missing_taxpayer_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notice-company links on the untrimmed taxpayer name; replaces the link table."""
    inp = Inputs(spark, data_dir, out_dir, "missing_taxpayer_links")
    return replace_table(notices_of(inp), inp.path("shizong_company"), inp.path("_staging", "shizong_company"))


def notices_of(inp: Inputs) -> DataFrame:
    links = link_by_name(inp.table("taxpayer_notices"), inp.companies, "taxpayer_name", ["id"])
    return links.select("company_id", F.col("id").alias("shizong_id"))


def company_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (company, short name) pairs from the short-name list."""
    return short_names_of(Inputs(spark, data_dir))


def short_names_of(inp: Inputs) -> DataFrame:
    aliases = inp.table("name_lists").where((F.col("list_id") == SHORT_NAME_LIST) & F.col("short_name").isNotNull())
    links = link_by_name(aliases, inp.companies, "name", ["short_name"])
    return links.select("company_id", "short_name").distinct()


def _tag_names() -> DataFrame:
    return F.create_map(*[x for k, v in sorted(TAG_NAMES.items()) for x in (F.lit(k), F.lit(v))])


def company_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tags from the five distinction lists, national (null province) or for the company's own region.

    Companies here are all parsed lines, sole traders included.  Lists are
    de-duplicated before the single join on name.
    """
    inp = Inputs(spark, data_dir, out_dir, "company_tags")
    return replace_table(tags_of(inp), inp.path("company_tag"), inp.path("_staging", "company_tag"))


def tags_of(inp: Inputs) -> DataFrame:
    lists = inp.table("name_lists").where(F.col("list_id").isin(list(TAG_NAMES))).select(
        F.col("name").alias("_name"), F.col("province").alias("_prov"), F.col("list_id").alias("tag_id")
    ).distinct()
    comps = inp.parsed.select(F.col("line_id").alias("company_id"), F.col("doc.bus.base.name").alias("_name"), "province")
    tagged = comps.join(lists, "_name").where(F.col("_prov").isNull() | (F.col("_prov") == F.col("province")))
    return tagged.select("company_id", F.col("tag_id").cast("int")).distinct().withColumn(
        "tag_name", _tag_names()[F.col("tag_id")])


def employer_profile_rows(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    """One profile per name (lowest id) linked to one company per name (lowest company_id)."""
    one_profile = first_per_key(profiles, ["company_name"], [F.col("id")],
                                ["id", "company_size", "content", "source", "company_logo"])
    one_company = companies.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("company_id").alias("company_id"))
    joined = one_profile.join(one_company, one_profile["company_name"] == one_company["name"])
    return joined.select(
        "company_id", F.col("id").alias("source_id"), F.col("company_name").alias("name"),
        F.col("company_size").alias("size"), F.col("company_logo").alias("logo"), "content", "source",
    )


def employer_profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer profiles linked to companies, one per company."""
    inp = Inputs(spark, data_dir)
    return employer_profile_rows(inp.table("employer_profiles"), inp.companies)


def posting_company_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve unlinked postings by exact employer name; writes the updated posting table.

    The posting table gets the lowest matching company_id of each newly
    resolved posting; the pairs returned list every match.
    """
    inp = Inputs(spark, data_dir, out_dir, "posting_company_backfill")
    pairs = unresolved_matches(inp)
    staged = inp.path("_staging", "pairs")
    pairs.write.mode("overwrite").parquet(staged)
    pairs = spark.read.parquet(staged)
    replace_table(resolved_postings(inp.table("postings"), pairs), inp.path("postings"), inp.path("_staging", "postings"))
    return pairs


def unresolved_matches(inp: Inputs) -> DataFrame:
    """Every (posting id, company_id) match of a posting without a company."""
    pending = inp.table("postings").where(F.col("company_id").isNull())
    return link_by_name(pending, inp.companies, "company_name", ["id"]).select("id", "company_id")


def resolved_postings(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """The postings, those without a company with their lowest match."""
    chosen = pairs.groupBy("id").agg(F.min("company_id").alias("_resolved"))
    return postings.join(chosen, "id", "left").withColumn(
        "company_id", F.coalesce(F.col("company_id"), F.col("_resolved"))).drop("_resolved").select(*postings.columns)


# Outside records whose company names are looked up: the name column, its delimiter and how a name is cleaned.
NAME_SOURCES = {
    "patents": ("zhuanli_quanren", ";", trim_control),
    "court_docs": ("appellor", ",", None),
    "copyrights": ("owner", ";", None),
    "taxpayer_notices": ("taxpayer_name", None, None),
    "postings": ("company_name", None, None),
    "employer_profiles": ("company_name", None, None),
}


def looked_up_names(inp: Inputs) -> DataFrame:
    """Per source and name: how often it is mentioned (n), and how many companies bear it (found).

    Names are counted before they meet the companies, so a frequent name is one row in the join.
    """
    per_name = inp.companies.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("found"))
    admitted = unmasked_companies(per_name).select("name", F.lit(True).alias("admitted"))
    per_name = per_name.join(admitted, "name", "left")
    names = [
        name_tokens(inp.table(source), column, [], delimiter, clean, "name").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("source", F.lit(source)) for source, (column, delimiter, clean) in NAME_SOURCES.items()
    ]
    found = F.when((F.col("source") != "court_docs") | F.col("admitted"), F.col("found")).otherwise(0)
    return reduce(DataFrame.unionByName, names).join(per_name, "name", "left").select(
        "source", "name", "n", F.coalesce(found, F.lit(0)).alias("found"))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: names looked up, how many find a company and how many find several, and all companies found."""
    counted = looked_up_names(Inputs(spark, data_dir))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    sources = spark.createDataFrame([(source,) for source in NAME_SOURCES], "source string")
    return sources.join(counted, "source", "left").groupBy("source").agg(
        total(F.col("n")).alias("mentions"), total(F.when(F.col("found") > 0, F.col("n"))).alias("matched"),
        total(F.when(F.col("found") > 1, F.col("n"))).alias("ambiguous"), total(F.col("n") * F.col("found")).alias("links"))


def name_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that exact names miss because of white space, letter width, case or a full-width separator.

    Per source, name and company: how often the name stands in mentions that find no company.
    """
    inp = Inputs(spark, data_dir)
    lost = looked_up_names(inp).where(F.col("found") == 0)
    names = lost.select("source", "n", F.explode(F.split("name", WIDE_SEPARATOR)).alias("name")).groupBy("source", "name").agg(
        F.sum("n").alias("mentions")).withColumn("plain", plain_name(F.col("name")))
    companies = inp.companies.select("company_id", plain_name(F.col("name")).alias("plain"))
    usable = (F.col("plain") != "") & ~F.col("plain").contains("*")
    return names.where(usable).join(companies.where(usable), "plain").select("source", "name", "company_id", "mentions")


# ---- reference SQL -------------------------------------------------------------------------

_COURT = "WITH " + COMPANIES_CTE + """,
ok AS (SELECT * FROM companies WHERE name IS NOT NULL AND trim(name, ' ') <> '' AND NOT contains(name, '*') AND NOT contains(name, '＊＊')),
toks AS (SELECT id, caseReason, date, unnest(string_split(appellor, ',')) AS tok FROM court_docs WHERE appellor IS NOT NULL),
links AS (SELECT t.id, t.caseReason, t.date, c.company_id FROM toks t JOIN ok c ON c.name = t.tok WHERE t.tok <> '')
"""

COURT_DOCUMENT_LINKS_SQL = _COURT + "SELECT id, company_id FROM links\n"
LITIGATION_BY_CAUSE_SQL = _COURT + "SELECT company_id, caseReason, count(*) AS number FROM links GROUP BY ALL\n"
LITIGATION_BY_YEAR_SQL = _COURT + """SELECT company_id, CAST(year(date) AS INTEGER) AS year, count(*) AS number
FROM links WHERE date IS NOT NULL GROUP BY ALL
"""

COPYRIGHT_LINKS_SQL = "WITH " + COMPANIES_CTE + """,
toks AS (SELECT id, unnest(string_split(owner, ';')) AS tok FROM copyrights WHERE owner IS NOT NULL)
SELECT c.company_id, t.id AS zhuzuoquan_id FROM toks t JOIN companies c ON c.name = t.tok WHERE t.tok <> ''
"""

MISSING_TAXPAYER_LINKS_SQL = "WITH " + COMPANIES_CTE + """
SELECT c.company_id, n.id AS shizong_id FROM taxpayer_notices n JOIN companies c ON c.name = n.taxpayer_name
"""

COMPANY_SHORT_NAMES_SQL = "WITH " + COMPANIES_CTE + """
SELECT DISTINCT c.company_id, l.short_name FROM name_lists l JOIN companies c ON c.name = l.name
WHERE l.list_id = 0 AND l.short_name IS NOT NULL
"""

COMPANY_TAGS_SQL = "WITH " + PARSED_LINES_CTE + """,
comp AS (SELECT line_id AS company_id, json_extract_string(line, '$.bus.base.name') AS name, province FROM parsed)
SELECT DISTINCT c.company_id, CAST(l.list_id AS INTEGER) AS tag_id,
       CASE l.list_id WHEN 1 THEN '高新技术企业' WHEN 2 THEN '新三板企业' WHEN 3 THEN '新四板企业'
                      WHEN 4 THEN 'A级纳税人' WHEN 5 THEN '主板企业' END AS tag_name
FROM name_lists l JOIN comp c ON c.name = l.name
WHERE l.list_id BETWEEN 1 AND 5 AND (l.province IS NULL OR l.province = c.province)
"""

EMPLOYER_PROFILE_LINKS_SQL = "WITH " + COMPANIES_CTE + """,
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY id) AS rn FROM employer_profiles) WHERE rn = 1),
c AS (SELECT name, min(company_id) AS company_id FROM companies WHERE name IS NOT NULL GROUP BY name)
SELECT c.company_id, p.id AS source_id, p.company_name AS name, p.company_size AS size, p.company_logo AS logo, p.content, p.source
FROM p JOIN c ON c.name = p.company_name
"""

POSTING_COMPANY_BACKFILL_SQL = "WITH " + COMPANIES_CTE + """
SELECT p.id, c.company_id FROM postings p JOIN companies c ON c.name = p.company_name WHERE p.company_id IS NULL
"""

_MENTIONS = "WITH " + COMPANIES_CTE + """,
mentions AS (
  SELECT 'patents' AS source, regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
  FROM (SELECT unnest(string_split(zhuanli_quanren, ';')) AS t FROM patents)
  UNION ALL SELECT 'court_docs', unnest(string_split(appellor, ',')) FROM court_docs
  UNION ALL SELECT 'copyrights', unnest(string_split(owner, ';')) FROM copyrights
  UNION ALL SELECT 'taxpayer_notices', taxpayer_name FROM taxpayer_notices
  UNION ALL SELECT 'postings', company_name FROM postings
  UNION ALL SELECT 'employer_profiles', company_name FROM employer_profiles
)"""

LINK_COVERAGE_SQL = _MENTIONS + """,
found AS (
  SELECT m.source, (SELECT count(*) FROM companies c WHERE c.name = m.name AND (m.source <> 'court_docs'
    OR (trim(c.name, ' ') <> '' AND NOT contains(c.name, '*') AND NOT contains(c.name, '＊＊')))) AS n
  FROM mentions m WHERE m.name <> ''
),
sources AS (SELECT unnest(['patents', 'court_docs', 'copyrights', 'taxpayer_notices', 'postings', 'employer_profiles']) AS source)
SELECT s.source, count(f.n) AS mentions, count(*) FILTER (f.n > 0) AS matched, count(*) FILTER (f.n > 1) AS ambiguous,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS links
FROM sources s LEFT JOIN found f USING (source) GROUP BY s.source
"""

# Reference SQL: the same changes made by ASCII case folding, character numbers and a list of white space.
_PLAIN = """list_aggregate(list_transform(regexp_split_to_array(regexp_replace({name},
  '[\\x{{9}}-\\x{{d}}\\x{{20}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]', '', 'g'), ''),
  lambda c: CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END), 'string_agg', '')"""
_FOLDED = "translate(" + _PLAIN + ", 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NAME_LINK_REPAIRS_SQL = _MENTIONS + """,
lost AS (
  SELECT source, unnest(string_split(name, '；')) AS name FROM mentions m WHERE name <> '' AND NOT EXISTS (
    FROM companies c WHERE c.name = m.name AND (m.source <> 'court_docs'
      OR (trim(c.name, ' ') <> '' AND NOT contains(c.name, '*') AND NOT contains(c.name, '＊＊'))))
),
names AS (SELECT source, name, count(*) AS mentions, """ + _FOLDED.format(name="name") + """ AS plain FROM lost GROUP BY source, name)
SELECT n.source, n.name, c.company_id, n.mentions
FROM names n JOIN (SELECT company_id, """ + _FOLDED.format(name="name") + """ AS plain FROM companies) c USING (plain)
WHERE plain <> '' AND NOT contains(plain, '*')
"""
