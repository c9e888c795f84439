"""Visible text of HTML pages, with built-in functions (no HTML parser)."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE = "^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def _character(reference: Column) -> Column:
    """The character a reference like ``#20013``, ``#x4e2d`` or ``copy`` stands for; null if none."""
    names = F.create_map(*[F.lit(x) for name, code in [*name2codepoint.items(), ("apos", 39)] for x in (name, code)])
    number = F.when(reference.rlike("^#[xX]"), F.conv(F.substring(reference, 3, 6), 16, 10).cast("int")).when(
        reference.startswith("#"), F.substring(reference, 2, 7).cast("int")).otherwise(F.try_element_at(names, reference))
    valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))


def decoded(text: Column) -> Column:
    """Replace every character reference once; an unknown one stays as it is."""
    def part(piece: Column, i: Column) -> Column:
        found = F.regexp_extract(piece, REFERENCE, 1)
        char = F.when((i > 0) & (found != ""), _character(found))
        return F.when(i == 0, piece).when(char.isNull(), F.concat(F.lit("&"), piece)).otherwise(
            F.concat(char, F.substr(piece, F.length(found) + 2)))

    return F.array_join(F.transform(F.split(text, "&"), part), "")


def visible_text(html: Column) -> Column:
    """Drop scripts, styles, comments and tags, decode character references, collapse white space.

    ``<`` begins a tag only before a letter, ``/``, ``!`` or ``?``.
    """
    t = F.regexp_replace(html, "(?is)<script\\b.*?(</script\\s*>|$)", " ")
    t = F.regexp_replace(t, "(?is)<style\\b.*?(</style\\s*>|$)", " ")
    t = F.regexp_replace(t, "(?s)<!--.*?(-->|$)", " ")
    t = F.regexp_replace(t, "(?s)<[A-Za-z/!?][^>]*(>|$)", " ")
    return F.trim(F.regexp_replace(decoded(t), "[\\s\\u00a0]+", " "))
