"""Patent media and raw patent exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_ROOT = "images/patent/"
PREFIX_LENGTHS = (3, 4, 5)

# Raw patent export headers and their warehouse column names, in export order.
PATENT_HEADERS = (
    ("专利代理机构", "zhuanye_daili_jigou"), ("专利权人", "zhuanli_quanren"), ("优先权", "youxianquan"),
    ("代理人", "dailiren"), ("分案原申请", "fenan_yuanshenqing"), ("分类号", "fenleihao"), ("名称", "mingcheng"),
    ("地址", "dizhi"), ("授权公告号", "shouquan_gonggaohao"), ("授权公告日", "shouquan_gonggaori"),
    ("摘要", "zhaiyao"), ("申请号", "shenqinghao"), ("申请日", "shenqingri"),
    ("类型", "leixing"), ("设计人", "shejiren"), ("邮编", "youbian"), ("缩略图", "suolvetu"),
    ("PCT公布数据", "pct_gongbu_shuju"), ("PCT申请数据", "pct_shenqing_shuju"), ("PCT进入国家阶段日", "pct_guojia_jieduanri"),
    ("主办单位", "zhuban_danwei"), ("公告号", "gonggaohao"), ("公告日", "gonggaori"),
    ("发明人", "famingren"), ("同一申请的已公布的文献号", "yigongbu_wenhao"),
    ("审定公告日", "shending_gonggaori"), ("审定号", "shendinghao"),
    ("对比文件", "duibi_wenjian"), ("更正文献出版日", "gengzhen_wenxian_chubanri"),
    ("本国优先权", "benguo_youxianquan"), ("版权所有", "banquan_suoyou"),
    ("生物保藏", "shengwu_baocang"), ("申请人", "shenqingren"),
    ("申请公布号", "shenqing_gongbuhao"), ("申请公布日", "shenqing_gongburi"),
    ("解密公告日", "jiemi_gonggaori"),
)


def relocate_images(pictures: DataFrame, routes: DataFrame) -> DataFrame:
    """Insert a per-period directory after ``images/patent/``, chosen by the file name's prefix.

    ``routes`` (file-name prefix ``code`` -> directory ``name``) is a fixed
    lookup of a few dozen rows; it is broadcast and probed with the file
    name's first 3, 4 and 5 characters (no code is a prefix of another, so
    at most one matches).  Foreign paths and unknown prefixes give null.
    """
    pic = F.col("pic")
    own = pic.startswith(IMAGE_ROOT)
    file_name = F.when(own, F.expr(f"substring(pic, {len(IMAGE_ROOT) + 1})"))
    rows = pictures.select("shouquan_gonggaohao", file_name.alias("_file"))
    r = routes.select(F.col("code").alias("_code"), F.col("name").alias("_dir"))
    out = rows
    for n in PREFIX_LENGTHS:
        probe = r.select(F.col("_code").alias(f"_c{n}"), F.col("_dir").alias(f"_d{n}"))
        cond = (F.length("_file") >= n) & (F.substring(F.col("_file"), 1, n) == F.col(f"_c{n}"))
        out = out.join(F.broadcast(probe), cond, "left")
    directory = F.coalesce(*[F.col(f"_d{n}") for n in PREFIX_LENGTHS])
    image = F.when(directory.isNotNull(), F.concat(F.lit(IMAGE_ROOT), directory, F.lit("/"), F.col("_file")))
    return out.select("shouquan_gonggaohao", image.alias("image"))


def parse_exports(exports: DataFrame, headers=PATENT_HEADERS) -> DataFrame:
    """Exports of one JSON object per ``line`` as columns; an unreadable line gives a row of nulls."""
    layout = T.StructType([T.StructField(src, T.StringType()) for src, _ in headers])
    return exports.select(F.from_json("line", layout).alias("_export")).select("_export.*")


def import_patents(raw: DataFrame, headers=PATENT_HEADERS) -> DataFrame:
    """Rename the export's Chinese headers to warehouse names and drop other columns.

    Headers absent from an export become typed null columns, so every import
    has the same layout.
    """
    cols = []
    for src, dst in headers:
        cols.append(F.col(f"`{src}`").alias(dst) if src in raw.columns else F.lit(None).cast("string").alias(dst))
    return raw.select(*cols)
