"""What a newer batch of registry documents changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.registry import BASE_FIELDS
from firmlake.plans.inputs import Inputs
from firmlake.plans.reference_sql import KNOWN_CTE

COMPARED = [name for name in BASE_FIELDS if name != "reg_no"]
NAME_LISTS = ["members", "stockholders"]


def registry_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company of the supplement batch: changed fields, and members and shareholders who joined or left."""
    return release_changes(Inputs(spark, data_dir).known)


def release_changes(known: DataFrame) -> DataFrame:
    """Differences between each registration number's last supplement document and its last base document.

    ``known`` holds company_id, batch and doc.  Both versions are picked in one grouping, which Spark
    combines before the shuffle.  A list's distinct names are compared; null names don't count.
    """
    base = F.col("doc.bus.base")
    names = lambda part: F.array_distinct(F.array_compact(F.coalesce(F.col(f"doc.bus.{part}.name"), F.array().cast("array<string>"))))
    version = F.struct("company_id", *[base[f].alias(f) for f in COMPARED], *[names(part).alias(part) for part in NAME_LISTS])
    last = lambda batch: F.max(F.when(F.col("batch") == batch, F.col("version")))
    versions = known.where(F.trim(base["reg_no"]) != "").select(base["reg_no"].alias("reg_no"), "batch", version.alias("version")).groupBy(
        "reg_no").agg(last("base").alias("old"), last("supplement").alias("new")).where(F.col("new").isNotNull())
    return versions.select("reg_no", F.col("old").isNull().alias("is_new"), F.inline(F.concat(_changed_fields(), *map(_moves, NAME_LISTS)))).select(
        "reg_no", "field", "old_value", "new_value", "is_new")


def _change(field: str, old: Column, new: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))


def _changed_fields() -> Column:
    pairs = F.array(*[_change(f, F.col("old")[f], F.col("new")[f]) for f in COMPARED])
    return F.filter(pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"]))


def _moves(part: str) -> Column:
    """Names only in the new version, then those only in the old one."""
    old, new = [F.coalesce(F.col(version)[part], F.array().cast("array<string>")) for version in ("old", "new")]
    joined = F.transform(F.array_except(new, old), lambda name: _change(part, F.lit(None), name))
    left = F.transform(F.array_except(old, new), lambda name: _change(part, name, F.lit(None)))
    return F.concat(joined, left)


# Reference SQL: one row per version and value, compared by joins.
REGISTRY_RELEASE_CHANGES_SQL = "WITH " + KNOWN_CTE.replace("p.line\n", "p.line, p.batch\n") + """,
versions AS (
  SELECT * FROM (SELECT *, json_extract_string(line, '$.bus.base.reg_no') AS reg_no,
                        row_number() OVER (PARTITION BY json_extract_string(line, '$.bus.base.reg_no'), batch ORDER BY company_id DESC) AS place FROM known)
  WHERE place = 1 AND trim(reg_no, ' ') <> ''
),
new AS (FROM versions WHERE batch = 'supplement'),
old AS (FROM versions WHERE batch = 'base'),
fields AS (SELECT unnest([""" + ", ".join(f"'{f}'" for f in COMPARED) + """]) AS field),
both_versions AS (SELECT n.reg_no, n.line AS new_line, o.line AS old_line, o.reg_no IS NULL AS is_new FROM new n LEFT JOIN old o USING (reg_no)),
compared AS (
  SELECT reg_no, field, json_extract_string(old_line, '$.bus.base.' || field) AS old_value, json_extract_string(new_line, '$.bus.base.' || field) AS new_value, is_new
  FROM both_versions, fields
),
listed AS (
  SELECT DISTINCT reg_no, is_new, part AS field, is_old,
    unnest(json_extract_string(json_extract(CASE WHEN is_old THEN old_line ELSE new_line END, '$.bus.' || part), '$[*].name')) AS name
  FROM both_versions, (SELECT unnest(['members', 'stockholders']) AS part), (SELECT unnest([true, false]) AS is_old)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT reg_no, field, CASE WHEN bool_and(is_old) THEN name END, CASE WHEN NOT bool_or(is_old) THEN name END, is_new
FROM listed WHERE name IS NOT NULL GROUP BY reg_no, field, name, is_new HAVING count(*) = 1
"""
