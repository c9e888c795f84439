"""Entity linking: attach outside records to companies by exact name.

Names are the only key that outside data shares with the registry.  A record
field may hold several names joined by a delimiter; each token links to every
company of exactly that name, since names are not unique.  The join is an equi
join shuffled on the name; Spark's adaptive skew handling splits a name that
holds a large share of the records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import split_tokens


def name_tokens(
    records: DataFrame,
    name_col: str,
    keep: Sequence[str],
    delimiter: str | None = None,
    clean: Callable[[Column], Column] | None = None,
    token_col: str = "_token",
) -> DataFrame:
    """One row per (record, name token); null and empty tokens give nothing."""
    src = F.col(name_col)
    if delimiter is not None:
        rows = records.select(*keep, F.explode(split_tokens(src, delimiter)).alias(token_col))
    else:
        rows = records.select(*keep, src.alias(token_col))
    if clean is not None:
        rows = rows.withColumn(token_col, clean(F.col(token_col)))
    return rows.where(F.col(token_col).isNotNull() & (F.col(token_col) != ""))


def link_by_name(
    records: DataFrame,
    companies: DataFrame,
    name_col: str,
    keep: Sequence[str],
    delimiter: str | None = None,
    clean: Callable[[Column], Column] | None = None,
    company_cols: Sequence[str] = ("company_id",),
    token_alias: str | None = None,
) -> DataFrame:
    """Records joined to every company whose name equals a token exactly.

    ``companies`` needs ``name`` and the ``company_cols``.  The result holds
    ``keep``, the matched token (as ``token_alias`` if given) and
    ``company_cols``; a repeated token or record gives repeated rows.
    """
    tokens = name_tokens(records, name_col, keep, delimiter, clean)
    dim = companies.where(F.col("name").isNotNull()).select(
        F.col("name").alias("_token"), *company_cols
    )
    linked = tokens.join(dim, "_token")
    out = [*keep]
    if token_alias:
        out.append(F.col("_token").alias(token_alias))
    return linked.select(*out, *company_cols)


def unmasked_companies(companies: DataFrame) -> DataFrame:
    """Companies whose name is usable for linking court parties.

    Drops null and blank names and names containing '*' or '＊＊' (masked);
    a single full-width '＊' stays.
    """
    n = F.col("name")
    return companies.where(
        n.isNotNull() & (F.trim(n) != "") & ~n.contains("*") & ~n.contains("＊＊")
    )


def one_company_per_name(companies: DataFrame) -> DataFrame:
    """The lowest company_id per exact name (for jobs that need a unique name)."""
    return companies.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("company_id").alias("company_id")
    )
