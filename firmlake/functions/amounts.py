"""Free-text capital amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_amount(text: Column) -> Column:
    """The leading run of digits and dots of the space-trimmed text, as a number.

    Units and anything after the run are ignored: '100.5万元' gives 100.5, '.5'
    0.5, '人民币100' 0 (empty run), '1,000' 1, and '1.2.3' null (two dots).
    """
    run = F.regexp_extract(F.trim(text), "^[0-9.]*", 0)
    dots = F.length(run) - F.length(F.regexp_replace(run, "\\.", ""))
    return (
        F.when(run == "", F.lit(0.0))
        .when(dots >= 2, F.lit(None).cast("double"))
        .otherwise(run.try_cast("double"))
    )
