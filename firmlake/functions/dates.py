"""Date texts: patent filing dates and job-board publish times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then month and day of one or two digits, joined by '-'.
_YMD = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def clean_filing_text(shenqingri: Column) -> Column:
    """Space-trimmed filing text of 8 to 10 characters with '.' turned into '-'; else null.

    No padding and no validation: 2016.3.9 becomes 2016-3-9, 20160309 stays.
    """
    t = F.trim(shenqingri)
    return F.when(F.length(t).between(8, 10), F.translate(t, ".", "-"))


def filing_date(clean_text: Column) -> Column:
    """The calendar date a cleaned filing text names, null unless it is a real y-m-d date."""
    return F.when(clean_text.rlike(f"^{_YMD}$"), F.try_to_date(clean_text, "yyyy-M-d"))


def leading_date(text: Column) -> Column:
    """The real date at the start of a space-trimmed text, whatever follows it.

    Months and days take two digits where present; 2017-13-45 and 2017-02-30
    give null.
    """
    t = F.trim(text)
    prefix = F.regexp_extract(t, f"^{_YMD}", 0)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-M-d"))
