"""Registry documents: the declared layout, parsing with quarantine, region stamps.

A registry line is one crawled JSON document per company.  Lines are parsed
against a declared layout (known fields typed, missing fields null), so no pass
over the data is spent on schema inference and every region yields the same
columns even when its documents lack a part (such as ``aic``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _list_of(*names: str) -> T.ArrayType:
    return T.ArrayType(_strings(*names))


# Fields of bus.base, in warehouse column order.
BASE_FIELDS = (
    "address", "check_at", "credit_no", "end_at", "formation", "leg_rep", "name", "reg_capi",
    "reg_no", "reg_org", "scope", "start_at", "state", "term_end_at", "term_start_at", "type",
)

# Fields of a report's ent_base; is_guarantee and type exist only in some regions.
REPORT_BASE_FIELDS = (
    "address", "amount", "credit_no", "email", "employ_num", "is_invest", "is_stock", "is_website",
    "leg_rep", "name", "postcode", "reg_no", "relationship", "state", "telphone", "is_guarantee", "type",
)

MORTGAGE = T.StructType([
    T.StructField("debt_secured", _strings("type", "amount", "scope")),
    T.StructField("mortgage_reg", _strings("type", "debut_type", "no", "amount", "reg_org")),
    T.StructField("collateral", _list_of("name", "owner", "detail")),
    T.StructField("mortgagee", _list_of("name", "cert_type")),
])

REPORT = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("report_at", T.StringType()),
    T.StructField("ent_base", _strings(*REPORT_BASE_FIELDS)),
    T.StructField("branchs", _list_of("name", "reg_no")),
    T.StructField("changes", _list_of("item", "before", "after", "change_at")),
    T.StructField("guarantees", _list_of("creditor", "amount", "period")),
    T.StructField("licenses", _list_of("name", "no", "valid_to")),
    T.StructField("stock_changes", _list_of("name", "before", "after", "change_at")),
    T.StructField("inv_ents", _list_of("name", "reg_no")),
    T.StructField("investment", _list_of("name", "act_amount", "sub_amount", "act_form")),
    T.StructField("websites", _list_of("type", "url", "name")),
    T.StructField("operation", _strings("fund_subsidy", "total_assets", "total_sales", "net_income", "total_tax")),
])

DOCUMENT = T.StructType([
    T.StructField("bus", T.StructType([
        T.StructField("base", _strings(*BASE_FIELDS)),
        T.StructField("abnormals", _list_of("reason", "in_at", "out_at")),
        T.StructField("branchs", _list_of("name", "reg_no")),
        T.StructField("changes", _list_of("item", "before", "after", "change_at")),
        T.StructField("equity_pledges", _list_of("pledgor", "amount")),
        T.StructField("investment", _list_of("name", "amount")),
        T.StructField("members", _list_of("name", "position")),
        T.StructField("punishs", _list_of("type", "content", "at")),
        T.StructField("spot_checks", _list_of("type", "result", "check_at")),
        T.StructField("stockholders", _list_of("name", "type", "cert_type")),
        T.StructField("mortgages", T.ArrayType(MORTGAGE)),
    ])),
    T.StructField("aic", T.StructType([
        T.StructField("changes", _list_of("item", "before", "after", "at")),
    ])),
    T.StructField("ent", T.StructType([
        T.StructField("changes", _list_of("item", "before", "after", "change_at")),
        T.StructField("investment", _list_of("name", "amount")),
        T.StructField("stock_changes", _list_of("name", "before", "after")),
        T.StructField("intellectuals", _list_of("no", "name")),
        T.StructField("licenses", _list_of("no", "name", "valid_to")),
        T.StructField("punishs", _list_of("type", "content")),
        T.StructField("reports", T.ArrayType(REPORT)),
    ])),
])


# Fields of an element that the layout doesn't declare, as a map from name to text.
OTHER_FIELDS = "other_fields"


def _is_flat(layout: T.DataType) -> bool:
    return isinstance(layout, T.StructType) and all(isinstance(f.dataType, T.StringType) for f in layout)


def _open_layout(layout: T.DataType) -> T.DataType:
    """The layout to parse with: flat elements are read as maps, which keep undeclared fields too."""
    if _is_flat(layout):
        return T.MapType(T.StringType(), T.StringType())
    if isinstance(layout, T.ArrayType):
        return T.ArrayType(_open_layout(layout.elementType))
    if isinstance(layout, T.StructType):
        return T.StructType([T.StructField(f.name, _open_layout(f.dataType)) for f in layout])
    return layout


def with_declared_fields(value: Column, layout: T.DataType) -> Column:
    """A part parsed with the open layout, with declared fields as columns and the others in a map."""
    if isinstance(layout, T.ArrayType):
        return F.transform(value, lambda x: with_declared_fields(x, layout.elementType))
    if not isinstance(layout, T.StructType):
        return value
    if _is_flat(layout):
        names = [f.name for f in layout]
        fields = [value[n].alias(n) for n in names]
        fields.append(F.map_filter(value, lambda name, text: ~name.isin(names)).alias(OTHER_FIELDS))
    else:
        fields = [with_declared_fields(value[f.name], f.dataType).alias(f.name) for f in layout]
    return F.when(value.isNotNull(), F.struct(*fields))


# From where the last match ended: anything but numbers, whole strings included, then one number.
_NEXT_NUMBER = (r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])')


def quote_numbers(line: Column) -> Column:
    """Put JSON numbers in quotes where a line has fractions, which parsing would rewrite (1.10 as 1.1)."""
    return F.when(line.rlike(r"[:\[,]\s*-?[0-9]+[.eE]"), F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"')).otherwise(line)


STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_wrapped(line: Column, layout: T.StructType = DOCUMENT) -> Column:
    """Parse a line wrapped as a JSON array before an empty closing object.

    Truncated text, anything after the object, several objects and non-objects
    all fail to give exactly two elements.  Only standard JSON is read.  Numbers keep their JSON text.
    """
    return F.from_json(F.concat(F.lit("["), quote_numbers(line), F.lit(",{}]")), T.ArrayType(_open_layout(layout)), STANDARD_JSON)


def document_of(wrapped: Column) -> Column:
    """The document of a parsed wrapper; null unless it is one object with a bus.base object."""
    doc = F.get(wrapped, 0)
    return F.when((F.size(wrapped) == 2) & doc["bus"]["base"].isNotNull(), doc)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line once: ``doc`` (null when rejected), content hashes, and the raw text of rejects.

    The JSON is parsed in its own projection, referenced twice by the next
    one, so the optimizer keeps a single parse per line.  Parsed lines keep
    only ``line_md5`` and ``line_hash`` (what dense ids need); the raw text is
    kept for rejected lines only, for the quarantine table.
    """
    keep = [c for c in lines.columns if c != line_col]
    step = lines.select(*keep, F.col(line_col).alias("_line"), parse_wrapped(F.col(line_col)).alias("_wrapped"))
    step = step.select(*keep, "_line", document_of(F.col("_wrapped")).alias("_doc"))
    step = step.select(*keep, "_line", with_declared_fields(F.col("_doc"), DOCUMENT).alias("doc"))
    return step.select(
        *keep, "doc",
        F.md5(F.coalesce(F.col("_line"), F.lit(""))).alias("line_md5"),
        F.xxhash64(F.col("_line")).alias("line_hash"),
        F.when(F.col("doc").isNull(), F.col("_line")).alias("line"),
    )


def rejection_reason(line: Column) -> Column:
    """Why a rejected line was rejected, for the quarantine table."""
    return (
        F.when(line.isNull() | (F.trim(line) == ""), F.lit("empty line"))
        .otherwise(F.lit("not one JSON object with a bus.base object"))
    )


def province_regions(code_tables: DataFrame) -> DataFrame:
    """Region table (province slug, code, id_offset) from the province lookup rows."""
    return code_tables.where(F.col("kind") == "province").select(
        F.col("name").alias("province"),
        F.col("code").cast("int").alias("code"),
        F.col("id_offset").cast("long").alias("id_offset"),
    ).dropDuplicates(["province"])


def stamp_regions(parsed: DataFrame, regions: DataFrame, province_col: str = "province") -> DataFrame:
    """Add region ``code`` and ``id_offset``; an unknown slug gets -1 and 1.

    The region table has one row per region (tens of rows, bounded by the
    lookup, not by the data), so it is broadcast.
    """
    r = regions.select(
        F.col("province").alias("_slug"), F.col("code").alias("_code"), F.col("id_offset").alias("_offset")
    )
    joined = parsed.join(F.broadcast(r), parsed[province_col] == r["_slug"], "left")
    return joined.withColumn("code", F.coalesce(F.col("_code"), F.lit(-1)).cast("int")).withColumn(
        "id_offset", F.coalesce(F.col("_offset"), F.lit(1)).cast("long")
    ).drop("_slug", "_code", "_offset")


def without_sole_traders(parsed: DataFrame) -> DataFrame:
    kind = F.col("doc.bus.base.type")
    return parsed.where(F.col("doc").isNotNull()).where(kind.isNull() | ~kind.contains("个体"))


def company_dimension(parsed: DataFrame) -> DataFrame:
    """Every parsed company that is not a sole trader, keyed by line_id.

    Names are not unique: several companies may share one, and links by name
    fan out to all of them.
    """
    base = F.col("doc.bus.base")
    return without_sole_traders(parsed).select(
        F.col("line_id").alias("company_id"),
        base["name"].alias("name"),
        base["reg_no"].alias("reg_no"),
        base["type"].alias("type"),
        base["address"].alias("address"),
        F.col("province"),
    )
