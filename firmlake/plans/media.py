"""Patent media and import jobs, and page text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import media as M
from firmlake.operators.keyed_table import KeyedTable
from firmlake.operators.keys import first_per_key
from firmlake.operators.pages import visible_text
from firmlake.operators.publish import replace_table
from firmlake.plans.inputs import Inputs


def relocate_patent_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite image paths into per-period directories; upsert the picture table by grant number."""
    inp = Inputs(spark, data_dir, out_dir, "relocate_patent_images")
    rows = images_of(inp)
    staged = inp.path("_staging", "images")
    rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    KeyedTable(spark, inp.path("zhuanli_picture"), ["shouquan_gonggaohao"]).upsert(pictures_of(rows))
    return rows


def images_of(inp: Inputs) -> DataFrame:
    pics = inp.table("patents").where(F.col("shouquan_gonggaohao").isNotNull() & F.col("pic").isNotNull())
    routes = inp.table("code_tables").where(F.col("kind") == "image_route").select("code", "name")
    return M.relocate_images(pics, routes)


def pictures_of(images: DataFrame) -> DataFrame:
    """One image per grant number."""
    return first_per_key(images, ["shouquan_gonggaohao"], [F.col("image").isNull(), F.col("image")], ["image"])


def patent_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the patent table with the raw exports under their warehouse names."""
    inp = Inputs(spark, data_dir, out_dir, "patent_import")
    return replace_table(M.import_patents(M.parse_exports(inp.table("patent_exports"))), inp.path("zhuanli_xinxi"), inp.path("_staging", "patents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's visible text in place of its HTML."""
    pages = Inputs(spark, data_dir).table("pages")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))


RELOCATE_PATENT_IMAGES_SQL = """
WITH p AS (
  SELECT shouquan_gonggaohao, CASE WHEN starts_with(pic, 'images/patent/') THEN substr(pic, 15) END AS f
  FROM patents WHERE shouquan_gonggaohao IS NOT NULL AND pic IS NOT NULL
),
r AS (SELECT code, name FROM code_tables WHERE kind = 'image_route')
SELECT p.shouquan_gonggaohao,
       CASE WHEN coalesce(r3.name, r4.name, r5.name) IS NOT NULL
            THEN 'images/patent/' || coalesce(r3.name, r4.name, r5.name) || '/' || p.f END AS image
FROM p LEFT JOIN r r3 ON length(p.f) >= 3 AND r3.code = substr(p.f, 1, 3)
       LEFT JOIN r r4 ON length(p.f) >= 4 AND r4.code = substr(p.f, 1, 4)
       LEFT JOIN r r5 ON length(p.f) >= 5 AND r5.code = substr(p.f, 1, 5)
"""
