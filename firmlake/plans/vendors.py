"""Vendor directory: golden records, links to registry companies, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import consolidate as K
from firmlake.operators.keys import dense_ids
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import COMPANIES_CTE

DIRECTORY_COLUMNS = ["id", "company_id", "companyTitle", "companyType", "majorProduct", "userRatings", "publicPraise",
                     "popularity", "address", "postcodes", "telephone", "fax", "website", "email"]
NUMBER_BUCKETS = 256


def vendor_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per vendor name."""
    return K.vendor_golden_records(Inputs(spark, data_dir).table("vendor_listings"))


def _directory(inp: Inputs) -> DataFrame:
    golden = K.vendor_golden_records(inp.table("vendor_listings"))
    comps = inp.companies.where(F.col("name").isNotNull()).select(F.col("name").alias("companyTitle"), "company_id")
    linked = golden.join(comps, "companyTitle").withColumn("_group", F.lit(0)).withColumn("_offset", F.lit(1).cast("long"))
    numbered = dense_ids(linked, "_group", "_offset", bucket=F.xxhash64("companyTitle", "company_id"),
                         order=[F.col("companyTitle"), F.col("company_id")], id_col="id", buckets=NUMBER_BUCKETS)
    return numbered.drop("_group", "_offset")


def vendor_directory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Golden vendors linked to companies and numbered 1..n; writes the detail and category tables."""
    inp = Inputs(spark, data_dir, out_dir, "vendor_directory")
    full = _directory(inp)
    staged = inp.path("_staging", "directory")
    full.write.mode("overwrite").parquet(staged)
    full = spark.read.parquet(staged)
    full.select("id", "details").write.mode("overwrite").parquet(inp.path("gongkong_detail"))
    categories_of(full).write.mode("overwrite").parquet(inp.path("gongkong_category"))
    main = full.select(*DIRECTORY_COLUMNS)
    main.write.mode("overwrite").parquet(inp.path("gongkong_company"))
    return spark.read.parquet(inp.path("gongkong_company"))


def categories_of(directory: DataFrame) -> DataFrame:
    return directory.select("company_id", F.explode("categories").alias("category")).distinct()


def vendor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed product categories of each linked vendor company."""
    return categories_of(_directory(Inputs(spark, data_dir)))


# ---- reference SQL -------------------------------------------------------------------------

_GOLDEN = """
WITH cats AS (
  SELECT companyTitle, list(DISTINCT c) FILTER (WHERE c <> '') AS categories
  FROM (SELECT companyTitle, trim(unnest(string_split(companyCategory, ',')), ' ') AS c FROM vendor_listings WHERE companyCategory IS NOT NULL)
  GROUP BY 1
),
best AS (
  SELECT v.companyTitle, """ + ",\n         ".join(
    f"arg_max({col}, (length({col}), {col})) FILTER (WHERE {col} IS NOT NULL) AS {col}" for col in K.VENDOR_TEXT_COLUMNS) + """
  FROM vendor_listings v GROUP BY v.companyTitle
),
golden AS (
  SELECT b.companyTitle, coalesce(c.categories, []) AS categories, b.* EXCLUDE (companyTitle)
  FROM best b LEFT JOIN cats c USING (companyTitle)
)
"""

VENDOR_GOLDEN_RECORDS_SQL = _GOLDEN + "SELECT * FROM golden\n"

VENDOR_CATEGORIES_SQL = _GOLDEN.replace("WITH cats", "WITH " + COMPANIES_CTE + ",\ncats") + """
SELECT DISTINCT c.company_id, u.category
FROM golden g JOIN companies c ON c.name = g.companyTitle, unnest(g.categories) AS u(category)
"""
