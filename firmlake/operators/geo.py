"""Geocoding companies by exact address, re-keying geodata, and auditing patent regions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import trim_control
from firmlake.operators.keys import first_per_key

GEO_COLUMNS = ["latitude", "longitude", "city", "district", "text"]


def geocodable_companies(parsed: DataFrame) -> DataFrame:
    """Parsed companies whose type does not start with 个体 (sole trader), with a trimmed address."""
    t = F.col("doc.bus.base.type")
    addr = trim_control(F.col("doc.bus.base.address"))
    return parsed.where(t.isNull() | ~t.startswith("个体")).select(
        F.col("line_id").alias("id"), F.when(addr != "", addr).alias("address"))


def best_gazetteer_hits(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer row per address: smallest latitude, then longitude, then text (nulls last).

    Reduced per address before the join, so a company never meets more than one hit.
    """
    order = [F.col("latitude").isNull(), F.col("latitude"), F.col("longitude").isNull(), F.col("longitude"),
             F.col("text").isNull(), F.col("text")]
    return first_per_key(gazetteer, ["address"], order, GEO_COLUMNS)


def geocode(companies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    hits = best_gazetteer_hits(gazetteer)
    return companies.where(F.col("address").isNotNull()).join(hits, "address").select("id", "address", *GEO_COLUMNS)


def backlog(companies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Companies without a hit, null addresses included."""
    addresses = gazetteer.select("address").distinct()
    return companies.join(addresses, "address", "left_anti").select("id", "address")


def rekey(geodata: DataFrame, keys: DataFrame) -> DataFrame:
    """Swap the company id for the stable registration-number key; one row per key."""
    joined = geodata.join(keys.select(F.col("company_id").alias("id"), "company_md5"), "id")
    one = first_per_key(joined, ["company_md5"], [F.col("id")], ["city", "district", "latitude", "longitude", "text"])
    return one.select("company_md5", "city", "district", "latitude", "longitude", "text")


def longest_beginnings(rows: DataFrame, key: str, text: str, beginnings: DataFrame) -> DataFrame:
    """Rows of ``beginnings`` (one per distinct ``beginning``) that are the longest beginning of a row's text: key, then their columns.

    Each text is cut at the lengths that occur, and the pieces are joined by equality, so no text is
    compared with all beginnings.  ``key`` is unique; rows without a match are left out.
    """
    lengths = sorted(r["n"] for r in beginnings.select(F.length("beginning").alias("n")).distinct().collect())
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(text))
    pieces = rows.select(key, F.explode(F.transform(fitting, lambda n: F.substring(F.col(text), F.lit(1), n))).alias("beginning"))
    found = pieces.join(beginnings, "beginning")
    columns = [c for c in beginnings.columns if c != "beginning"]
    best = found.groupBy(key).agg(F.max_by(F.struct("beginning", *columns), F.length("beginning")).alias("_best"))
    return best.select(key, "_best.*")


def street_geocodes(companies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Place companies by the gazetteer addresses that share the longest beginning with theirs, their city at least.

    ``companies``: id and address.  The gazetteer is summed up per beginning first, so a company meets one
    row per length of beginning, however many addresses lie in its street.
    """
    cut = gazetteer.where((F.col("city") != "") & F.col("address").startswith(F.col("city"))).select(
        "city", "latitude", "longitude", "address", F.explode(F.sequence(F.length("city"), F.length("address"))).alias("_n"))
    beginnings = cut.groupBy(F.substring("address", F.lit(1), F.col("_n")).alias("beginning")).agg(
        F.count(F.lit(1)).alias("neighbours"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.max_by("city", F.length("city")).alias("city"))
    placed = longest_beginnings(companies.where(F.col("address").isNotNull()), "id", "address", beginnings)
    return placed.join(companies, "id").select("id", "address", F.col("beginning").alias("matched"), "city", "neighbours", "latitude", "longitude")


def audit_regions(patents: DataFrame, provinces: DataFrame, cities: DataFrame) -> DataFrame:
    """Re-derive province and city from each patent address and keep rows that differ.

    ``provinces`` holds the short province names, a fixed lookup of about 30
    rows.  The province is the longest short name the address starts with.
    After it and its 省 or 自治区 comes the city: the longest name in ``cities``
    (``city``, such as 杭州市) that the rest starts with, or else what ends in 市, 自治州,
    地区 or 盟.  A municipality, whose name 市 follows at once, is its own city.
    """
    shorts = sorted({r["short"] for r in provinces.select("short").distinct().collect() if r["short"]}, key=lambda n: (-len(n), n))
    address = F.coalesce(F.col("dizhi"), F.lit(""))
    province = F.regexp_extract(address, f"^({'|'.join(map(re.escape, shorts))})", 1)
    ending = "(?:市|自治州|地区|盟)$"
    read = patents.select("id", "dizhi", F.col("city").alias("old_city"), F.col("province").alias("old_province"),
                          province.alias("_province"))
    rest = F.expr("substring(coalesce(dizhi, ''), length(_province) + 1)")
    after = F.regexp_replace(rest, "^(?:省|(?:壮族|回族|维吾尔)?自治区)", "")
    known = longest_beginnings(read.select("id", after.alias("_after")), "id", "_after", cities.where("city != ''").select(
        F.col("city").alias("beginning")).distinct()).select("id", F.regexp_replace("beginning", ending, "").alias("_known"))
    read = read.join(known, "id", "left")
    city = F.when((F.col("_province") != "") & rest.startswith("市"), F.col("_province")).otherwise(
        F.coalesce("_known", F.regexp_extract(after, "^([^市省]+?)(?:市|自治州|地区|盟)", 1)))
    out = read.select("id", "dizhi", "old_city", "old_province", F.nullif(city, F.lit("")).alias("new_city"),
                      F.nullif("_province", F.lit("")).alias("new_province"))
    same = F.col("old_city").eqNullSafe(F.col("new_city")) & F.col("old_province").eqNullSafe(F.col("new_province"))
    return out.where(~same)
