"""Web page articles, clusters and repaired conversations against plain versions, on small invented rows."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm import clustering, conversations, pages

# Made up for the tests, as are all pages and conversations below.
SENTENCES = "The council met on Tuesday, and after two hours of debate, it agreed on a budget. "

PAGES = {
    # no class names or article elements: only the text tells
    f"<body><div><a href=/>Home</a> <a href=/n>News</a></div><div><h1>Budget</h1><p>{SENTENCES * 3}</p><ul><li>one<li>two</ul>"
    f"<p>{SENTENCES}<a href=x>More</a> here.</p></div><div>Some company, Inc.</div></body>":
        ["Budget", SENTENCES * 3, "one", "two", SENTENCES + "More here."],
    # a marked article with its own header, reader comments, and a form beside it
    f"<header><h1>Site</h1></header><main><header><h1>T&eacute;l&amp;</h1></header><p>{SENTENCES}<p>a\n <b>b</b>&nbsp;c<section class='comments'><p>"
    f"{SENTENCES * 4}</p></section></main><form><p>Sign up, now.</p></form><footer>f</footer>": ["Tél&", SENTENCES, "a b c"],
    # adverts, notices and scripts around an article of one word
    "<div class='cookie-notice'>We use cookies, as you know, and more.</div><article><p>Short.</article><div class=ad>Buy, now!</div><script>'</p>'</script>": ["Short."],
    "<nav><a href=/>only a menu</a></nav>": [],
    f"<form id=page><div><h1>A</h1><p>{SENTENCES}</p></div></form>": ["A", SENTENCES],
    "no <markup": ["no <markup"],
    "<!-- open <p>text": [],
    "": [],
}


def test_articles(spark):
    rows = [(i, html, "clash") for i, html in enumerate([*PAGES, None])]
    found = spark.createDataFrame(rows, "page_id int, html string, text string").select("page_id", pages.main_text_of("html").alias("found"))
    want = {i: "\n".join(line.strip() for line in lines) for i, lines in enumerate([*PAGES.values(), []])}
    assert dict(found.collect()) == want


@pytest.mark.parametrize("bad", ["<a '", '<a b="x>" ', "<div>x", "<li><b>", "<table><tr><td>", "<!--", "<script>", "</p>"])
def test_broken_pages_take_no_longer_than_their_length_allows(bad):
    pages.main_text(bad * 20_000)


def test_clusters(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-5, 5, (700, 6)) + 8 * rng.integers(-1, 2, (700, 1)), np.zeros((5, 6), int)])
    starts, rounds = vectors[:7].copy(), 6
    starts[6] = starts[5]  # the second of equal centroids stays empty
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>").repartition(3)
    found, centroids = clustering.clustered(rows, starts.tolist(), rounds)

    distances = lambda c: ((vectors[:, None] - c[None]) ** 2).sum(2)
    want = starts
    for _ in range(rounds):
        nearest = distances(want).argmin(1)
        want = np.array([vectors[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else want[c] for c in range(len(want))])
    squared = distances(want)
    assert centroids == want.tolist()
    assert sorted(map(tuple, found.collect())) == list(zip(range(len(vectors)), squared.argmin(1).tolist(), squared.min(1).tolist()))


def test_only_used_up_gaps_are_looked_at(monkeypatch):
    vectors = np.array([[0, 0], [1, 0], [100, 0], [52, 0]])
    heaps = [[(48.0, 3), (98.0, 1), (100.0, 0)], [(100.0, 2)]]
    heaps[0][0], looked_at = (1.0, 3), []
    plain = clustering.nearest
    monkeypatch.setattr(clustering, "nearest", lambda v, c: looked_at.append(len(v)) or plain(v, c))
    clustering.reassign(vectors, heaps, np.array([[0, 0], [98, 0]]), np.array([2.0, 2.0]))
    assert looked_at == [1] and [r for _, r in heaps[1]].count(3) == 1


def test_no_or_few_vectors_to_cluster(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert clustering.clustered(none, [], 3)[0].collect() == []
    one = spark.createDataFrame([(None, [3]), (None, [3])], "id long, vector array<long>")
    assert [tuple(r) for r in clustering.clustered(one, [[1]], 2)[0].collect()] == [(None, 0, 0)] * 2


def plain_edits(turns: bytes) -> tuple[int, str]:
    """The cheapest repair by trying all in order of price, then letters."""
    following = {0: 2, 1: 2, 2: 3, 3: 2}
    kept = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, i, state = heapq.heappop(waiting)
        if i == len(turns) and state in (0, 3):
            return cost, letters
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(waiting, (cost + 2, letters + "I", i, following[state]))
        if i < len(turns):
            fault, role = divmod(turns[i], 4)
            heapq.heappush(waiting, (cost + 3, letters + "D", i + 1, state))
            if fault < 2:
                heapq.heappush(waiting, (cost + 2 + fault, letters + "R", i + 1, following[state]))
                if (role, state) in kept:
                    heapq.heappush(waiting, (cost + fault, letters + "K", i + 1, kept[role, state]))


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(3000):
        turns = bytes(rng.choices(range(16), [4, 9, 9, 1, 1, 2, 2] + [1] * 9, k=rng.randint(0, 12)))
        assert conversations.cheapest_edits(turns) == plain_edits(turns)


def test_repaired_conversations(spark):
    rows = [  # made-up conversations, damaged on purpose
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, 5, "user", "What?"), (2, 5, "user", "What?"), (2, 8, "user", " "), (2, 9, "assistant", "This is cut o"),
        (3, 1, "assistant", "First."), (3, None, "user", None), (3, 2, None, "Who?"),
        (None, 1, "", "No role."),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, *[(4, i, ["user", "assistant"][i % 2], f"{i}.") for i in range(300)]]],
                                  "conv_id int, turn int, role string, text string, conv string").repartition(4)
    found = conversations.repairs(table).persist()
    facts = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert facts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert facts[2] == (2, 1, 1, 1, 2, 7, "KDDK")
    assert facts[3] == (0, 1, 0, 0, 1, 7, "DRR")
    assert facts[None] == (0, 0, 0, 0, 0, 3, "D")
    assert facts[4] == (0, 0, 0, 0, 0, 0, "K" * 300)
    turns = conversations.repaired_turns(table, found).orderBy("conv", "place").collect()
    assert [tuple(r)[1:] for r in turns if r["conv"] == 3] == [(0, 1, "user", "First."), (1, 2, "assistant", "Who?")]
    assert [r["text"] for r in turns if r["conv"] == 4] == [f"{i}." for i in range(300)]
    sums = dict(conversations.repaired_checksums(table, found).collect())
    sha = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert sums[2] == sha("user:What?\nassistant:This is cut o") and set(sums) == {1, 2, 3, 4}


def test_no_conversations(spark):
    assert conversations.repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
