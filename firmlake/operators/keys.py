"""Keys: one row per key, dense repeatable ids and key-derived row tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Written as ``min`` over a struct, which Spark aggregates partially on the
    map side, so a key holding a large share of the rows is reduced before the
    shuffle instead of landing whole in one task (as a window would).
    For descending or nulls-last orders pass e.g. ``-c`` or ``c.isNull()``.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c).alias(c) for c in keep])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return agg.select(*keys, *[F.col("_w")[c].alias(c) for c in keep])


def row_token(table: str, *key_cols: str) -> Column:
    """Key-derived md5 token: repeatable, unlike a random one."""
    return F.md5(F.concat_ws("|", F.lit(table), *[F.col(c).cast("string") for c in key_cols]))


def dense_ids(
    df: DataFrame,
    group_col: str,
    offset_col: str,
    bucket: Column,
    order: Sequence[Column],
    id_col: str,
    buckets: int,
    cluster_by_range: bool = False,
    parts: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Gap-free ids ``offset .. offset+n-1`` per group, without a single-partition pass.

    Rows are spread over ``buckets`` buckets by ``bucket`` (a deterministic
    function of the row's content).  A small table of per-(group, bucket)
    counts, bounded by groups x buckets rather than by the data, gives each
    bucket its starting id; rows are then numbered inside their bucket by
    ``order``.  The result equals a global ``row_number`` ordered by
    (bucket, order) within each group, and does not depend on file order or
    partitioning.

    Things inside the rows can be numbered along with them: ``parts`` maps a new
    column to (column with a row's number of parts, offset column), and gives the
    id of the row's first part.
    """
    parts = dict(parts or {})
    b = df.withColumn("_bucket", F.pmod(bucket, F.lit(buckets)).cast("int"))
    if cluster_by_range:
        # Range partitioning on (group, bucket) satisfies the window's clustering, so it
        # replaces the window's shuffle; each output partition then holds one group or a
        # few, and a large group still spreads over many partitions by bucket.
        b = b.repartitionByRange(group_col, "_bucket")
    counted = {id_col: (F.lit(1), offset_col), **{name: (F.col(n), offset) for name, (n, offset) in parts.items()}}
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_order = before(Window.partitionBy(group_col).orderBy("_bucket"))
    totals = df.withColumn("_bucket", F.pmod(bucket, F.lit(buckets)).cast("int")).groupBy(group_col, "_bucket").agg(
        *[F.sum(n).alias(f"_n_{name}") for name, (n, _) in counted.items()])
    start = totals.select(group_col, "_bucket", *[
        F.coalesce(F.sum(f"_n_{name}").over(bucket_order), F.lit(0)).alias(f"_start_{name}") for name in counted])
    within = before(Window.partitionBy(group_col, "_bucket").orderBy(*order))
    numbered = b.select("*", *[F.coalesce(F.sum(n).over(within), F.lit(0)).alias(f"_before_{name}") for name, (n, _) in counted.items()])
    out = numbered.join(F.broadcast(start), [group_col, "_bucket"])
    ids = {name: (F.col(offset) + F.col(f"_start_{name}") + F.col(f"_before_{name}")).cast("long") for name, (_, offset) in counted.items()}
    return out.select(*df.columns, *[c.alias(name) for name, c in ids.items()])
