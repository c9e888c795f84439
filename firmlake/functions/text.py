"""Trimming and blank tests with explicit character sets.

Spark's ``trim`` strips only the ASCII space.  Registry and board texts also
carry tabs, control characters and ideographic spaces, so each job states which
set it strips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space, U+0000 to U+0020 (what Java's String.trim strips).
_CONTROL_AND_SPACE = "[\\x00-\\x20]"


def trim_control(c: Column) -> Column:
    """Strip U+0000..U+0020 from both ends."""
    return F.regexp_replace(c, f"^{_CONTROL_AND_SPACE}+|{_CONTROL_AND_SPACE}+$", "")


def present(c: Column) -> Column:
    """Not null and not empty after stripping spaces."""
    return c.isNotNull() & (F.trim(c) != "")


def split_tokens(c: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty tokens (callers drop them)."""
    import re

    return F.split(c, re.escape(delimiter))


def number_order(digits: Column) -> Column:
    """A key that orders texts of ASCII digits as whole numbers, however long they are; null for other texts."""
    number = F.regexp_replace(digits, "^0+", "")
    return F.when(digits.rlike("^[0-9]+\\z"), F.struct(F.length(number).alias("length"), number.alias("number")))


# U+FF01 to U+FF5E are the wide forms of the ASCII characters from ! to ~.
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F)))
_NARROW = "".join(map(chr, range(0x21, 0x7F)))


def plain_name(c: Column) -> Column:
    """A name without white space, letter width and ASCII case, for telling names that differ only in these."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(F.regexp_replace(c, r"\p{IsWhite_Space}+", ""), _WIDE + upper, _NARROW.lower() + upper.lower())
