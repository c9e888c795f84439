"""Which columns of a table hold values, undeclared fields included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.registry import OTHER_FIELDS


def filled_names(table: DataFrame, group: str) -> Column:
    """Names of a row's non-null columns and non-null undeclared fields, each once."""
    declared = [F.when(F.col(f"`{c}`").isNotNull(), F.lit(c)) for c in table.columns if c not in (group, OTHER_FIELDS)]
    names = F.array_compact(F.array(*declared))
    if OTHER_FIELDS in table.columns:
        others = F.map_keys(F.map_filter(OTHER_FIELDS, lambda _, text: text.isNotNull()))
        names = F.array_distinct(F.concat(names, F.coalesce(others, F.array().cast("array<string>"))))
    return names


def column_coverage(tables: dict[str, DataFrame], group: str) -> DataFrame:
    """Per group, table and column with a value: the rows that fill it, and all rows of the group in that table.

    Every row counts once under no column name, so both figures come from one
    partially combined aggregation; what follows it is one row per column.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(group, F.lit(name).alias("table_name"), F.explode(F.array_append(filled_names(df, group), F.lit(None).cast("string"))).alias("column_name"))
        for name, df in tables.items()])
    counted = rows.groupBy(group, "table_name", "column_name").agg(F.count(F.lit(1)).alias("filled"))
    all_rows = F.max(F.when(F.col("column_name").isNull(), F.col("filled"))).over(Window.partitionBy(group, "table_name"))
    return counted.withColumn("row_count", all_rows).where(F.col("column_name").isNotNull())
