"""Posting jobs: cleaning, classification, the full and incremental refresh, and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import leading_date
from firmlake.functions.salary import BOARD_RULES, matching_rule, monthly_salary, rule_index
from firmlake.functions.text import trim_control
from firmlake.operators import classify as C
from firmlake.operators import postings as P
from firmlake.operators.keyed_table import KeyedTable
from firmlake.operators.publish import insert_ignore, path_exists, replace_table
from firmlake.plans.inputs import Inputs
from firmlake.plans.links import employer_profile_rows
from firmlake.plans.reference_sql import COMPANIES_CTE


def salary_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly salary of every posting row."""
    p = Inputs(spark, data_dir).table("postings")
    return p.select("id", "source", "salary", monthly_salary(F.col("source"), F.col("salary")).alias("salary_num"))


def unmatched_salary_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary texts of known boards that no rule recognises, with their row counts."""
    p = Inputs(spark, data_dir).table("postings")
    known = p.where(F.col("source").isin(list(BOARD_RULES)) & F.col("salary").isNotNull())
    return unmatched_of(known)


def unmatched_of(postings: DataFrame) -> DataFrame:
    miss = postings.where(F.col("source").isin(list(BOARD_RULES)) & rule_index(F.col("source"), F.col("salary")).isNull())
    return miss.groupBy("source", "salary").agg(F.count(F.lit(1)).alias("n"))


def unmatched_board_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary texts of the boards' later releases that no rule recognises, with their row counts.

    Only null texts and those of control characters and plain spaces count as missing here: an
    ideographic space is a text that needs a rule.
    """
    seen = Inputs(spark, data_dir).table("board_salaries").where(F.col("source").isin(list(BOARD_RULES)))
    text = trim_control(F.col("salary"))
    negotiable = (F.col("source") == "智联招聘") & (text == "面议")
    return seen.where((text != "") & ~negotiable & (matching_rule(F.col("source"), F.col("salary")).isNull())).groupBy(
        "source", "salary").agg(F.count(F.lit(1)).alias("n"))


def publish_date_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real date at the start of each posting's publish text."""
    p = Inputs(spark, data_dir).table("postings")
    return p.select("id", "time", leading_date(F.col("time")).alias("publish_at"))


def posting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's work city; remote postings go to the province capital."""
    inp = Inputs(spark, data_dir)
    capitals = inp.table("code_tables").where(F.col("kind") == "capital").select("code", "name")
    return P.posting_cities(inp.table("postings"), capitals).select("id", "city", "location", "city_name")


def pay_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of monthly pay per work city and line of business, over all postings that name both pay and city.

    Equal salaries are counted before they meet, so a large city costs one row per distinct salary.
    """
    inp = Inputs(spark, data_dir)
    capitals = inp.table("code_tables").where(F.col("kind") == "capital").select("code", "name")
    posts = P.posting_cities(P.distinct_postings(inp.table("postings").select("id", "city", "location", "hangye", "source", "salary")), capitals)
    paid = posts.select(trim_control(F.col("city_name")).alias("city_name"), "hangye", monthly_salary(F.col("source"), F.col("salary")).alias("pay"))
    counted = paid.where((F.col("pay") > 0) & F.col("city_name").isNotNull()).groupBy("city_name", "hangye", "pay").agg(F.count(F.lit(1)).alias("n"))
    levels = counted.groupBy("city_name", "hangye").agg(
        F.sum("n").alias("postings"), F.percentile("pay", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("q"))
    return levels.select("city_name", "hangye", "postings", *[F.col("q")[i].alias(name) for i, name in enumerate(["low", "median", "high"])])


def changed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting rows whose id appears in the change log (a semi join: log repeats add nothing)."""
    inp = Inputs(spark, data_dir)
    return changed_of(inp.table("postings"), inp.table("posting_changes"))


def changed_of(postings: DataFrame, changes: DataFrame) -> DataFrame:
    ids = changes.select(F.col("posting_id").alias("id"))
    return postings.join(ids, "id", "left_semi").select(*postings.columns)


def class_names(inp: Inputs) -> DataFrame:
    return inp.table("code_tables").where(F.col("kind") == "title_class").select(
        F.col("code").cast("int").alias("code"), "name")


def labelled_postings(postings: DataFrame) -> DataFrame:
    return P.distinct_postings(postings).where(F.col("fenlei_num").isNotNull()).select(
        "id", "title", "fenlei_num", F.col("fenlei_num").alias("label"))


def training_postings(inp: Inputs) -> DataFrame:
    """Labelled postings of classes that have a name.

    A class without one would only drop the postings predicted to be in it, so it isn't learned.
    Whether a posting is kept then never depends on its prediction.
    """
    named = F.broadcast(class_names(inp).select(F.col("code").alias("label")))
    return labelled_postings(inp.table("postings")).join(named, "label", "left_semi")


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and TF-IDF vectors of every distinct posting title, IDF fitted over all of them."""
    posts = P.distinct_postings(Inputs(spark, data_dir).table("postings")).select("id", "title")
    model = C.fit_features(posts)
    return model.transform(C.with_tokens(posts)).select("id", "title", "tokens", "features")


def train_title_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on labelled ids not divisible by 5, report predictions for the held-out rest; saves the model."""
    inp = Inputs(spark, data_dir, out_dir, "train_title_classifier")
    train = training_postings(inp).where(F.col("id") % 5 != 0)
    held = labelled_postings(inp.table("postings")).where(F.col("id") % 5 == 0)
    model = C.fit_classifier(train)
    model.write().overwrite().save(inp.path("title_model"))
    return C.predict(model, held).select("id", F.col("fenlei_num").cast("int"), "predicted")


def title_model(inp: Inputs, path: str | None = None) -> PipelineModel:
    """The saved title classifier at ``path``, else one trained on all labelled postings and saved.

    Without ``path`` a model is used again only for the same postings and class names.
    """
    path = path or inp.path("title_models", inp.version("postings") + inp.version("code_tables"))
    if path_exists(inp.spark, path):
        return PipelineModel.load(path)
    model = C.fit_classifier(training_postings(inp))
    model.write().overwrite().save(path)
    return model


def classify_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted class number and name for every distinct posting."""
    inp = Inputs(spark, data_dir, out_dir, "classify_titles")
    model = title_model(inp)
    posts = P.distinct_postings(inp.table("postings")).select("id", "title")
    scored = C.predict(model, posts)
    names = class_names(inp).select(F.col("code").alias("predicted"), F.col("name").alias("fenlei"))
    return scored.join(F.broadcast(names), "predicted").select("id", "title", "predicted", "fenlei")


def refresh_rows(inp: Inputs, postings: DataFrame, model: PipelineModel, dedupe: bool = True,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Refreshed posting rows for the given raw postings, with the raw columns ``keep`` (streams pass
    ``dedupe=False`` and drop duplicates within their watermark instead)."""
    scored = C.predict(model, P.distinct_postings(postings) if dedupe else postings)
    return P.refreshed_rows(scored, inp.company_names, class_names(inp), keep)


def employers_of(inp: Inputs, postings: DataFrame) -> DataFrame:
    """The postings that a refresh keeps, with their company: enough to count them without scoring titles."""
    return P.with_employer(P.distinct_postings(postings), inp.company_names)


def posting_table(inp: Inputs) -> KeyedTable:
    """The refreshed postings under the output folder, by posting id."""
    return KeyedTable(inp.spark, inp.path("zhaopin"), ["source_id"])


def refresh_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str = "full",
    parts: Sequence[str] = ("profiles", "postings"),
    model_path: str | None = None,
) -> DataFrame | None:
    """Refresh the profile and/or posting tables under ``out_dir``.

    ``full`` replaces both tables (each only after its result exists) and
    writes the unmatched salary formats; ``incremental`` reprocesses the
    postings named in the change log and upserts them by source_id, and
    inserts only profiles of companies not yet present.  Returns the posting
    table when postings are refreshed.
    """
    inp = Inputs(spark, data_dir, out_dir, "refresh_postings")
    profile_target = inp.path("company_profile")
    profiles = employer_profile_rows(inp.table("employer_profiles"), inp.companies)
    result = None
    if "profiles" in parts:
        if mode == "full":
            replace_table(profiles, profile_target, inp.path("_staging", "profiles"))
        else:
            insert_ignore(spark, profiles, profile_target, ["company_id"], inp.path("_staging", "profiles"))
    if "postings" in parts:
        model = title_model(inp, model_path)
        raw = inp.table("postings")
        if mode == "full":
            unmatched_of(raw).write.mode("overwrite").parquet(inp.path("unmatched_salary_formats"))
            result = posting_table(inp).replace(refresh_rows(inp, raw, model))
        else:
            changed = changed_of(raw, inp.table("posting_changes"))
            result = posting_table(inp).upsert(refresh_rows(inp, changed, model))
    return result


def refresh_postings_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of profiles and postings; returns the posting table."""
    return refresh_postings(spark, data_dir, out_dir, mode="full")


def hiring_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly postings per company over the refreshed postings; replaces the trend table."""
    inp = Inputs(spark, data_dir, out_dir, "hiring_trend")
    rows = employers_of(inp, inp.table("postings")).withColumn("publish_at", leading_date(F.col("time")))
    return replace_table(P.hiring_trend(rows), inp.path("zhaopin_qushi"), inp.path("_staging", "trend"))


# ---- reference SQL -------------------------------------------------------------------------

PUBLISH_DATE_CLEANING_SQL = """
SELECT id, time,
       CASE WHEN regexp_matches(trim(time, ' '), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(regexp_extract(trim(time, ' '), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0), '%Y-%m-%d') AS DATE) END AS publish_at
FROM postings
"""

POSTING_CITIES_SQL = """
WITH cap AS (SELECT code, name FROM code_tables WHERE kind = 'capital'),
p AS (SELECT id, city, location,
             regexp_replace(location, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tl,
             regexp_replace(city, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS c FROM postings)
SELECT p.id, p.city, p.location,
       CASE WHEN p.location IS NOT NULL AND p.tl <> '' AND p.tl <> '异地招聘' THEN p.location
            WHEN p.city IS NULL OR p.c = '' THEN NULL
            ELSE coalesce(cap.name, p.c) END AS city_name
FROM p LEFT JOIN cap ON cap.code = replace(p.c, '省', '')
"""

CHANGED_POSTINGS_SQL = """
SELECT * FROM postings WHERE id IN (SELECT posting_id FROM posting_changes)
"""

HIRING_TREND_SQL = "WITH " + COMPANIES_CTE + """,
one AS (SELECT name, min(company_id) AS company_id FROM companies WHERE name IS NOT NULL GROUP BY name),
p AS (SELECT DISTINCT ON (id) id, company_name, time FROM postings),
d AS (SELECT o.company_id,
             CASE WHEN regexp_matches(trim(time, ' '), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN CAST(try_strptime(regexp_extract(trim(time, ' '), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0), '%Y-%m-%d') AS DATE) END AS pub
      FROM p JOIN one o ON o.name = p.company_name)
SELECT company_id, CAST(year(pub) AS INTEGER) AS year, CAST(month(pub) AS INTEGER) AS month, count(*) AS number
FROM d WHERE pub IS NOT NULL GROUP BY ALL
"""


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _sql_regex(pattern: str) -> str:
    return _sql_text(pattern.replace("\\u00a0", "\\x{00a0}").replace("\\u3000", "\\x{3000}"))


def _sql_match(r) -> str:
    if r.match == "ends":
        return f"ends_with(salary, {_sql_text(r.marker)})"
    if r.match == "contains":
        return f"contains(salary, {_sql_text(r.marker)})"
    return f"regexp_matches(salary, {_sql_regex(r.marker)})"


def _sql_value(r) -> str:
    if r.read == "reject":
        return "NULL"
    if r.match == "ends":
        body = f"left(salary, length(salary) - {len(r.marker)})"
    elif r.match == "contains":
        body = f"split_part(salary, {_sql_text(r.marker)}, 1)"
    else:
        body = f"regexp_replace(salary, {_sql_regex('元/月[\\s\\u00a0]*$')}, '')"
    num = "TRY_CAST(trim({}, ' ') AS DOUBLE)"
    if r.read == "single":
        return f"{r.mult!r} * {num.format(body)} / {r.div!r}"
    sep = _sql_text(r.sep)
    ranged = (f"{r.mult!r} * ({num.format(f'split_part({body}, {sep}, 1)')} + "
              f"{num.format(f'split_part({body}, {sep}, 2)')}) / {r.range_div!r}")
    plus = "NULL" if r.plus_div != r.plus_div else f"{r.mult!r} * {num.format(f'split_part({body}, {_sql_text(chr(43))}, 1)')} / {r.plus_div!r}"
    return f"CASE WHEN contains({body}, {sep}) THEN {ranged} WHEN contains({body}, '+') THEN {plus} END"


def _sql_rules(value: bool) -> str:
    blank = "salary IS NULL OR regexp_replace(salary, '[\\s\\x{00a0}\\x{3000}]', '', 'g') = ''"
    boards = []
    for board, rules in BOARD_RULES.items():
        arms = [f"WHEN {blank} THEN {'NULL' if value else '-1'}"]
        for i, r in enumerate(rules):
            arms.append(f"WHEN {_sql_match(r)} THEN {_sql_value(r) if value else i}")
        boards.append(f"WHEN source = {_sql_text(board)} THEN (CASE {' '.join(arms)} END)")
    return "CASE " + " ".join(boards) + " END"


# Reference SQL: the salary rules read in DuckDB, first matching rule deciding.
SALARY_NORMALIZATION_SQL = f"""
SELECT id, source, salary, coalesce(CAST(floor({_sql_rules(True)}) AS DOUBLE), -1.0) AS salary_num FROM postings
"""

# Reference SQL: quartiles over all single salaries of a city and line of business.
PAY_LEVELS_SQL = f"""
WITH posts AS (SELECT DISTINCT ON (id) * FROM postings),
pay AS ({SALARY_NORMALIZATION_SQL.replace("FROM postings", "FROM posts")}),
place AS ({POSTING_CITIES_SQL.replace("FROM postings", "FROM posts")})
SELECT regexp_replace(city_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS city_name, hangye, count(*) AS postings,
       quantile_cont(salary_num, 0.25) AS low, quantile_cont(salary_num, 0.5) AS median, quantile_cont(salary_num, 0.75) AS high
FROM posts JOIN pay USING (id) JOIN place USING (id) WHERE salary_num > 0 AND city_name IS NOT NULL GROUP BY 1, 2
"""

UNMATCHED_SALARY_FORMATS_SQL = f"""
SELECT source, salary, count(*) AS n FROM postings
WHERE source IN ('51job', '智联招聘') AND salary IS NOT NULL AND ({_sql_rules(False)}) IS NULL
GROUP BY ALL
"""

# Reference SQL: the texts that the rules recognise, stated by their endings and parts.
UNMATCHED_BOARD_SALARIES_SQL = """
WITH texts AS (
  SELECT source, salary, regexp_replace(salary, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS inner_text
  FROM board_salaries WHERE source IN ('51job', '智联招聘') AND salary IS NOT NULL
)
SELECT source, salary, count(*) AS n FROM texts
WHERE inner_text <> '' AND NOT CASE source
  WHEN '51job' THEN regexp_matches(salary, '/月|/年') OR ends_with(salary, '/小时') OR ends_with(salary, '/天') OR ends_with(salary, '...')
  ELSE regexp_matches(salary, '-|~|元以|/年') OR ends_with(salary, '以下/月') OR ends_with(salary, '/小时') OR ends_with(salary, '/时')
       OR ends_with(salary, '/天') OR ends_with(salary, '...') OR inner_text = '面议' END
GROUP BY source, salary
"""
