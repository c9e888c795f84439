"""The main text of web pages, found by the ratio of text to tag paths.

A page is cut into blocks of text, each with the path of block elements from the page's root down to
it.  What a page marks as no part of its article (menus, forms, adverts, reader comments and so on)
is left out first.  For every other path the text outside links and the punctuation are summed and
divided by the path's blocks; both ratios are multiplied, smoothed over neighbouring blocks, and
paths above a threshold that follows from their spread are the article's.  Headings, lists and
quotes between them stay with them.

Each page is worked out on its own, so the job is one scan without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.frames import read_table

THRESHOLD = 0.5  # a path is content from this many standard deviations of all paths' scores on
KERNEL = [0.25, 0.5, 1.0, 0.5, 0.25]  # how much neighbouring blocks count in the smoothed score
MARKED = 4.0  # how much more a path through an article element counts
MAJORITY = 0.8  # the article lies in the innermost element that holds this share of the chosen text

# A comment, a marked section, a declaration, or the beginning of a tag.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?][^>]*(?:>|\Z)|(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*))", re.S)
_TAG_END = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
_TEXT_PARTS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote ul ol li dl dt dd figure figcaption table thead tbody tfoot tr td th caption".split())
_BLOCKS = _TEXT_PARTS | frozenset(
    "address article aside body center details dialog dir div fieldset footer form head header hgroup hr html legend main menu nav option "
    "search section select summary".split())
_NO_ARTICLE = frozenset("aside button canvas datalist dialog fieldset footer head menu nav noscript object search select svg template".split())
_NO_ARTICLE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())

# Words in class names and ids of elements around or between articles.
_NO_ARTICLE_WORDS = re.compile(
    r"ads?|adverts?|advertisement|advertising|adsense|adslot|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay"
    r"|comments?|disqus|respond|replies|reply|sidebar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|topbar"
    r"|share|sharing|social|related|recommended|recommendations|newsletter|subscribe|subscription|signup|login|search|toolbar|copyright|disclaimer")
_ARTICLE_WORDS = frozenset("article body container content entry has layout main no page post story text with without wrapper".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# An opening tag ends the open element of the first name, unless one of the others was opened since.
_ENDS = {name: [("p", "table button object".split())] for name in _BLOCKS}
for _names, _ended, _walls in [
        ("li", "li", "ul ol menu dir"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"), ("tr", "tr", "table"),
        ("thead tbody tfoot", "thead tbody tfoot", "table"), ("option", "option", "select datalist")]:
    for _name in _names.split():
        _ENDS[_name] = _ENDS[_name] + [(e, _walls.split()) for e in _ended.split()]
_PUNCTUATION = re.compile("[.,;:!?…،؛؟。，、；：！？]")


@dataclass
class Element:
    """An open element: what it inherits from those around it, and its place in the page."""

    name: str
    path: int = 0  # number of the path of block elements that ends here
    left_out: bool = False
    in_form: bool = False
    in_link: bool = False
    in_article: bool = False
    around: Element | None = None  # the next block element around it
    blocks: int = 0  # blocks of text inside
    chosen: int = 0  # characters of chosen ones
    kept: bool = False


@dataclass
class Block:
    """A run of text between two boundaries of block elements."""

    text: str
    linked: int  # characters of it in links
    inside: Element


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    paths: dict[tuple[int, str], int] = field(default_factory=dict)


def _attributes(rest: str) -> dict[str, str]:
    return {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(rest)} if "=" in rest else {}


def _is_left_out(name: str, has: dict[str, str], rest: str, outer: Element) -> bool:
    if name in _NO_ARTICLE or name == "header" and not outer.in_article:
        return True
    if not rest or name in ("html", "body", "main"):
        return False
    if has.get("role", "").lower() in _NO_ARTICLE_ROLES or has.get("aria-hidden") == "true" or re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", rest)):
        return True
    if re.search(r"display\s*:\s*none", has.get("style", "")):
        return True
    words = {w.lower() for w in _NAME_PARTS.findall(f"{has.get('class', '')} {has.get('id', '')}")}
    return not words & _ARTICLE_WORDS and any(map(_NO_ARTICLE_WORDS.fullmatch, words)) or "comment" in words or "comments" in words and "no" not in words


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in page order.  Unclosed and wrongly nested tags are read as browsers do, roughly."""
    page = _Page()
    stack = [Element("")]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if stack[-1].in_link:
                linked += len(text.strip())

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                top = stack[-1]
                page.blocks.append(Block(text, linked, top if top.name in _BLOCKS or top.around is None else top.around))
            pieces.clear()
            linked = 0

    def close(depth: int) -> None:
        if any(e.name in _BLOCKS for e in stack[depth:]):
            finish()
        for e in stack[depth:]:
            opened[e.name] -= 1
        del stack[depth:]

    at, quoted = 0, True
    while (found := _MARKUP.search(html, at)) is not None:
        name, rest, end = (found["name"] or "").lower(), "", found.end()
        if name:
            tag = _TAG_END.match(html, end) if quoted else None
            quoted = tag is not None  # where quotes don't pair up, no later tag can rely on them
            close_at = tag.end() if tag else html.find(">", end) + 1
            if not close_at:
                break
            rest, end = html[end:close_at - 1], close_at
        add(html[at:found.start()])
        at = end
        if not name:
            continue
        if found["close"]:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
            elif name in _BLOCKS:
                finish()
            continue
        if name in _RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in _VOID:
            if name == "hr":
                finish()
            elif name == "br":
                add(" ")
            continue
        for ended, walls in _ENDS.get(name, ()):
            if opened[ended]:
                i = next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == ended or stack[i].name in walls)
                if stack[i].name == ended:
                    close(i)
        if name in _BLOCKS:
            finish()
        outer = stack[-1]
        has = _attributes(rest)
        new = Element(name, outer.path, outer.left_out, outer.in_form or name == "form", outer.in_link or name == "a",
                      outer.in_article or name in ("article", "main"), outer if outer.name in _BLOCKS else outer.around)
        new.left_out = outer.left_out or _is_left_out(name, has, rest, outer)
        if name in _BLOCKS:
            label = f"{name}.{has.get('class', '')}"
            new.path = page.paths.setdefault((outer.path, label), len(page.paths) + 1)
        stack.append(new)
        opened[name] += 1
    add(html[at:])
    finish()
    return page.blocks


def _path_scores(blocks: list[Block]) -> dict[int, float]:
    """Each path's text and punctuation for each of its blocks, multiplied and smoothed along the page."""
    text: defaultdict[int, int] = defaultdict(int)
    marks: defaultdict[int, int] = defaultdict(int)
    count = Counter(b.inside.path for b in blocks)
    for b in blocks:
        text[b.inside.path] += max(len(b.text) - b.linked, 0)
        marks[b.inside.path] += len(_PUNCTUATION.findall(b.text)) if b.linked < len(b.text) / 2 else 0
    ratio = [text[p] / count[p] * (1 + marks[p] / count[p]) * (MARKED if b.inside.in_article else 1) for b in blocks for p in [b.inside.path]]
    scores: defaultdict[int, float] = defaultdict(float)
    half = len(KERNEL) // 2
    for i, b in enumerate(blocks):
        near = range(max(i - half, 0), min(i + half + 1, len(blocks)))
        weights = [KERNEL[j - i + half] for j in near]
        scores[b.inside.path] += sum(w * ratio[j] for w, j in zip(weights, near, strict=True)) / sum(weights) / count[b.inside.path]
    return scores


def _around(blocks: list[Block]) -> list[Element]:
    """All block elements that hold the blocks, outer ones before those inside them."""
    known: dict[int, Element] = {}
    for b in blocks:
        e, new = b.inside, []
        while e is not None and id(e) not in known:
            new.append(e)
            e = e.around
        known.update((id(x), x) for x in reversed(new))
    return list(known.values())


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line; empty if there is none.  A null page is empty."""
    found = [b for b in blocks_of(html or "") if not b.inside.left_out]
    # Some pages are one large form.
    blocks = [b for b in found if not b.inside.in_form] or found
    if not blocks:
        return ""
    scores = _path_scores(blocks)
    mean = sum(scores.values()) / len(scores)
    spread = math.sqrt(sum((s - mean) ** 2 for s in scores.values()) / len(scores))
    own_words = [2 * b.linked <= len(b.text) for b in blocks]
    chosen = [own and scores[b.inside.path] >= THRESHOLD * spread for b, own in zip(blocks, own_words, strict=True)]
    total = sum(len(b.text) for b, yes in zip(blocks, chosen, strict=True) if yes)
    for b, yes in zip(blocks, chosen, strict=True):
        b.inside.blocks += 1
        b.inside.chosen += len(b.text) * yes
    elements = _around(blocks)
    for e in reversed(elements):
        if e.around is not None:
            e.around.blocks += e.blocks
            e.around.chosen += e.chosen
    # The innermost element with several blocks that holds most of the chosen text, and what belongs to it.
    holding = [e for e in elements if e.blocks > 1 and e.name not in _TEXT_PARTS and e.chosen >= MAJORITY * total]
    root = holding[-1] if holding else elements[0]
    for e in elements:
        e.kept = e is root or e.around is not None and e.around.kept and (e.name in _TEXT_PARTS or e.in_article or e.chosen > 0)
    kept = []
    for b, own in zip(blocks, own_words, strict=True):
        title = b.inside.name == "h1" and not kept  # it often stands above the article's own element
        if total and (b.inside.kept or title) and own:
            kept.append(b.text)
    return "\n".join(kept)


def _main_texts(html: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in html), pa.string())


def main_text_of(html: Column | str) -> Column:
    """The main text of a column of web pages; never null."""
    return F.arrow_udf(_main_texts, "string")(html)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's article as plain text, and its length."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", main_text_of("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
