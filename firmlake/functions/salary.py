"""Monthly pay from each job board's free-text salary.

The rules are data: an ordered list per board, the first matching rule
deciding.  Each rule names how it recognises a text (``ends``/``contains``/
``regex``) and how it reads the numbers:

* ``range``: before the marker, ``a-b`` gives mult*(a+b)/range_div; ``a+``
  gives mult*a/plus_div; a bare number gives -1.
* ``single``: the text before the suffix is ``a``; gives mult*a/div.
* ``reject``: recognised, deliberately -1 (hourly or daily pay, negotiable).

Values are floored and kept as doubles; a parse failure gives -1.  Annual
ranges divide the sum by 24 (the midpoint over twelve months); that divisor
is part of the rule data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WAN = 10000.0  # 万
QIAN = 1000.0  # 千


@dataclass(frozen=True)
class Rule:
    match: str           # "ends", "contains" or "regex"
    marker: str
    read: str            # "range", "single" or "reject"
    mult: float = 1.0
    range_div: float = 2.0
    plus_div: float = 1.0
    div: float = 1.0
    sep: str = "-"


# Rules of the board 51job, in order.
RULES_51JOB = (
    Rule("ends", "/小时", "reject"),
    Rule("ends", "/天", "reject"),
    Rule("contains", "万/月", "range", mult=WAN),
    Rule("ends", "千/月", "range", mult=QIAN),
    Rule("ends", "千以下/月", "single", mult=QIAN),
    Rule("ends", "以下/月", "single"),
    Rule("ends", "万以上/月", "single", mult=WAN),
    Rule("ends", "及以上/月", "single"),
    Rule("contains", "/月", "range"),
    Rule("ends", "千/年", "range", mult=QIAN, range_div=24.0, plus_div=12.0),
    Rule("contains", "万/年", "range", mult=WAN, range_div=24.0, plus_div=12.0),
    Rule("ends", "万以下/年", "single", mult=WAN, div=12.0),
    Rule("ends", "万以上/年", "single", mult=WAN, div=12.0),
    Rule("contains", "/年", "range", range_div=24.0, plus_div=12.0),
    Rule("ends", "...", "range", range_div=24.0, plus_div=float("nan")),
)

# Rules of the board 智联招聘, in order: annual rules before the monthly range rule,
# whose unit 元/月 may be followed by any trailing white space.
RULES_ZHAOPIN = (
    Rule("regex", "^面议$", "reject"),
    Rule("ends", "/小时", "reject"),
    Rule("ends", "/时", "reject"),
    Rule("ends", "/天", "reject"),
    Rule("ends", "万以下/年", "single", mult=WAN, div=12.0),
    Rule("ends", "万以上/年", "single", mult=WAN, div=12.0),
    Rule("contains", "千/年", "range", mult=QIAN, range_div=24.0, plus_div=float("nan")),
    Rule("contains", "/年", "range", range_div=24.0, plus_div=12.0),
    Rule("ends", "...", "range", range_div=24.0, plus_div=float("nan")),
    Rule("regex", "-", "range", sep="-"),
    Rule("regex", "~", "range", sep="~"),
    Rule("contains", "元以", "single"),
    Rule("ends", "千以下/月", "single", mult=QIAN),
    Rule("ends", "以下/月", "single"),
)

BOARD_RULES = {"51job": RULES_51JOB, "智联招聘": RULES_ZHAOPIN}


def _num(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _matches(s: Column, r: Rule) -> Column:
    if r.match == "ends":
        return s.endswith(r.marker)
    if r.match == "contains":
        return s.contains(r.marker)
    return s.rlike(r.marker)


def _before(s: Column, r: Rule) -> Column:
    """The text before the rule's marker (or unit) that holds the numbers."""
    if r.match == "regex":
        return F.regexp_replace(s, "元/月[\\s\\u00a0]*$", "")
    if r.match == "ends":
        return F.regexp_replace(s, _escape(r.marker) + "$", "")
    return F.substring_index(s, r.marker, 1)


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def _value(s: Column, r: Rule) -> Column:
    if r.read == "reject":
        return F.lit(None).cast("double")
    body = _before(s, r)
    if r.read == "single":
        return F.lit(r.mult) * _num(body) / F.lit(r.div)
    parts = F.split(body, _escape(r.sep))
    a, b = _num(F.get(parts, 0)), _num(F.get(parts, 1))
    plus = _num(F.substring_index(body, "+", 1))
    ranged = F.lit(r.mult) * (a + b) / F.lit(r.range_div)
    plus_value = F.lit(None).cast("double") if r.plus_div != r.plus_div else F.lit(r.mult) * plus / F.lit(r.plus_div)
    return F.when(body.contains(r.sep), ranged).when(body.contains("+"), plus_value)


def _blank(s: Column) -> Column:
    return s.isNull() | (F.regexp_replace(s, "[\\s\\u00a0\\u3000]", "") == "")


def matching_rule(source: Column, salary: Column) -> Column:
    """Index (per board) of the first rule recognising the text; null for none."""
    first = lambda rules: F.coalesce(*[F.when(_matches(salary, r), F.lit(i)) for i, r in enumerate(rules)])
    return F.coalesce(*[F.when(source == board, first(rules)) for board, rules in BOARD_RULES.items()])


def rule_index(source: Column, salary: Column) -> Column:
    """As `matching_rule`, with -1 for a blank text of a known board."""
    return F.when(source.isin(list(BOARD_RULES)) & _blank(salary), F.lit(-1)).otherwise(matching_rule(source, salary))


def monthly_salary(source: Column, salary: Column) -> Column:
    """Floored monthly pay as a double; -1 when unusable or the board is unknown.

    A board's rules are one chain of conditions, so the first that recognises the text gives the value.
    """
    pay = F.lit(None).cast("double")
    for board, rules in BOARD_RULES.items():
        found = F.when(_blank(salary), F.lit(None).cast("double"))
        for r in rules:
            found = found.when(_matches(salary, r), _value(salary, r))
        pay = F.when(source == board, found).otherwise(pay)
    return F.coalesce(F.floor(pay).cast("double"), F.lit(-1.0))


def recognised(source: Column, salary: Column) -> Column:
    """True when a rule of the text's board recognises it (blank counts as recognised)."""
    return rule_index(source, salary).isNotNull()
