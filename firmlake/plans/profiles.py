"""One profile per registry company, gathered from what all other jobs know about it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import consolidate as K
from firmlake.operators import patents as PT
from firmlake.operators.id_blocks import in_blocks, region_blocks
from firmlake.operators.keys import row_token
from firmlake.operators.publish import replace_table
from firmlake.plans import company_stats, geo, links, patents
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import KNOWN_CTE
from firmlake.plans.registry import number_companies

COUNTED = ["gudong", "investment", "zhaopin", "wenshu", "ruanzhu"]
COLUMNS = ["line_id", "company_id", "province", "name", "email", "telephone", "website", *COUNTED,
           "zhuanli_zongshu", "last_zhuanli_name", "latitude", "longitude", "tags"]


def gathered(companies: DataFrame, facts: list[DataFrame], tags: DataFrame) -> DataFrame:
    """Companies with all facts known about them, in one grouping by ``line_id``.

    ``companies`` and each of ``facts`` have one row per line_id and columns of their own, ``tags`` has
    (line_id, tag_id, tag_name).  The rows are put below each other and grouped, which moves each of them
    once, however many tables there are.  Facts about ids that are no company's are left out.
    """
    tag = F.struct("tag_id", "tag_name")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        companies.withColumn("_listed", F.lit(True)), *facts, tags.select("line_id", tag.alias("_tag"))])
    single = [c for df in (companies, *facts) for c in df.columns if c != "line_id"]
    grouped = rows.groupBy("line_id").agg(
        F.max("_listed").alias("_listed"), *[F.first(c, ignorenulls=True).alias(c) for c in single], F.collect_list("_tag").alias("_tags"))
    return grouped.where("_listed").withColumn("tags", F.transform(F.array_sort("_tags"), lambda t: t["tag_name"])).drop("_listed", "_tags")


def company_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One profile per imported company: its ids, contacts, counts, patents, place and tags.

    Also publishes ``company_keys``, which maps line ids to the dense ids and row tokens of the imported tables.
    """
    inp = Inputs(spark, data_dir, out_dir, "company_profiles")
    imported = number_companies(in_blocks(inp.stamped, region_blocks(inp.regions))).select(
        "line_id", "company_id", F.col("code").alias("province"), F.col("doc.bus.base.name").alias("name"))
    keys = replace_table(imported.withColumn("md5", row_token("company", "line_id")), inp.path("company_keys"), inp.path("_staging"))
    by_line = lambda df, *columns, key="company_id": df.select(F.col(key).alias("line_id"), *columns)
    facts = [
        by_line(K.contact_cards(inp.known), "email", "telephone", "website"),
        by_line(company_stats.related_counts_of(inp), *COUNTED),
        by_line(PT.portfolio(patents._bridge(inp)), "zhuanli_zongshu", "last_zhuanli_name"),
        by_line(geo._geocoded(inp), "latitude", "longitude", key="id"),
    ]
    profiles = gathered(keys.drop("md5"), facts, by_line(links.tags_of(inp), "tag_id", "tag_name"))
    return replace_table(profiles.select(*COLUMNS), inp.path("company_profiles"), inp.path("_staging"))


# ---- reference SQL -------------------------------------------------------------------------

# All columns but company_id: the known companies, and the reference results of the jobs that a profile draws on.
COMPANY_PROFILES_SQL = f"""
SELECT k.line_id, k.province, k.name, c.email, c.telephone, c.website, r.gudong, r.investment, r.zhaopin, r.wenshu, r.ruanzhu,
       p.zhuanli_zongshu, p.last_zhuanli_name, g.latitude, g.longitude, coalesce(t.tags, []) AS tags
FROM (WITH {KNOWN_CTE} SELECT company_id AS line_id, province, json_extract_string(line, '$.bus.base.name') AS name FROM known) k
LEFT JOIN ({company_stats.CONTACT_CARDS_SQL}) c ON c.company_id = k.line_id
LEFT JOIN ({company_stats.RELATED_COUNTS_SQL}) r ON r.company_id = k.line_id
LEFT JOIN ({patents.PATENT_PORTFOLIO_SQL}) p ON p.company_id = k.line_id
LEFT JOIN ({geo.GEOCODE_COMPANIES_SQL}) g ON g.id = k.line_id
LEFT JOIN (SELECT company_id, list(tag_name ORDER BY tag_id) AS tags FROM ({links.COMPANY_TAGS_SQL}) GROUP BY 1) t ON t.company_id = k.line_id
"""
