"""Geodata jobs: geocoding companies, the backlog, re-keying, and patent region audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import geo as G
from firmlake.operators.publish import insert_ignore, stage
from firmlake.plans import registry
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import COMPANIES_CTE, PARSED_LINES_CTE


def _geocoded(inp: Inputs) -> DataFrame:
    return G.geocode(G.geocodable_companies(inp.parsed), inp.table("gazetteer"))


def geocode_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates for companies whose trimmed address is in the gazetteer, one hit each."""
    return _geocoded(Inputs(spark, data_dir))


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose address has no gazetteer hit (null addresses included)."""
    inp = Inputs(spark, data_dir)
    return G.backlog(G.geocodable_companies(inp.parsed), inp.table("gazetteer"))


def street_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places for companies without a gazetteer hit, from the addresses that share the longest beginning with theirs."""
    inp = Inputs(spark, data_dir)
    gazetteer = inp.table("gazetteer")
    return G.street_geocodes(G.backlog(G.geocodable_companies(inp.parsed), gazetteer), gazetteer)


def rekey_company_geodata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Geodata keyed by the stable registration-number key; insert-ignore into the keyed table.

    The key map is built and written before it is read.
    """
    inp = Inputs(spark, data_dir, out_dir, "rekey_company_geodata")
    keys = stage(registry.stable_company_keys(spark, data_dir), inp.path("company_key_map"))
    rows = G.rekey(_geocoded(inp), keys)
    insert_ignore(spark, rows, inp.path("company_geodata"), ["company_md5"], inp.path("_staging", "geodata"))
    return rows


def audit_patent_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents whose stored province or city differs from the one read off the address."""
    return region_differences(Inputs(spark, data_dir))


def region_differences(inp: Inputs) -> DataFrame:
    shorts = inp.table("code_tables").where((F.col("kind") == "province") & F.col("parent").isNotNull()).select(
        F.col("parent").alias("short"))
    return G.audit_regions(inp.table("patents"), shorts, inp.table("gazetteer").select("city"))


# ---- reference SQL -------------------------------------------------------------------------

_GEO = "WITH " + PARSED_LINES_CTE + """,
comp AS (
  SELECT line_id AS id, nullif(regexp_replace(json_extract_string(line, '$.bus.base.address'),
         '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS address
  FROM parsed
  WHERE json_extract_string(line, '$.bus.base.type') IS NULL OR NOT starts_with(json_extract_string(line, '$.bus.base.type'), '个体')
),
hits AS (
  SELECT c.id, c.address, g.latitude, g.longitude, g.city, g.district, g.text,
         row_number() OVER (PARTITION BY c.id ORDER BY g.latitude NULLS LAST, g.longitude NULLS LAST, g.text NULLS LAST) AS rn
  FROM comp c JOIN gazetteer g ON g.address = c.address
)
"""

GEOCODE_COMPANIES_SQL = _GEO + "SELECT id, address, latitude, longitude, city, district, text FROM hits WHERE rn = 1\n"
GEOCODE_BACKLOG_SQL = _GEO + "SELECT id, address FROM comp WHERE id NOT IN (SELECT id FROM hits)\n"
STREET_GEOCODES_SQL = _GEO + """,
pairs AS (
  SELECT c.id, c.address, g.city, g.latitude, g.longitude,
         list_max([n FOR n IN range(1, length(c.address) + 1) IF left(c.address, n) = left(g.address, n) AND n <= length(g.address)]) AS n
  FROM comp c JOIN gazetteer g ON g.city <> '' AND starts_with(g.address, g.city) AND starts_with(c.address, g.city)
  WHERE c.id NOT IN (SELECT id FROM hits)
),
nearest AS (SELECT * FROM pairs QUALIFY n = max(n) OVER (PARTITION BY id))
SELECT id, address, left(address, n) AS matched, arg_max(city, length(city)) AS city, count(*) AS neighbours,
       avg(latitude) AS latitude, avg(longitude) AS longitude FROM nearest GROUP BY id, address, n
"""
REKEY_COMPANY_GEODATA_SQL = _GEO.replace("WITH " + PARSED_LINES_CTE, "WITH " + COMPANIES_CTE) + """,
keys AS (SELECT min(company_id) AS company_id, md5(reg_no) AS company_md5 FROM companies
         WHERE reg_no IS NOT NULL AND trim(reg_no, ' ') <> '' GROUP BY reg_no)
SELECT k.company_md5, h.city, h.district, h.latitude, h.longitude, h.text
FROM hits h JOIN keys k ON k.company_id = h.id WHERE h.rn = 1
"""
