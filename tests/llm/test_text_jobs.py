"""Each operator against a plain version, an exact round trip or held-out text, on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm import (
    lines, mixing, near_duplicates, ordering, packing, passages, quality, repeats, scoring, search, substrings, tokens,
)
from firmlake.llm.frames import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, node long"
WORD = re.compile("[^\x20\x09-\x0D]+")


def invented(count: int = 120) -> list[tuple]:
    """Made-up documents: random words, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéinorst", k=rng.randint(2, 7))) for _ in range(800)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = line(60)
    texts = ["\n".join(line(rng.randint(5, 60)) for _ in range(rng.randint(1, 8))) for _ in range(count)]
    texts += [texts[0], texts[1] + " more", texts[2].replace(" ", "  "), texts[3] + "\n" + shared, shared + "\n" + texts[4], texts[5].upper()]
    texts += [None, "", " \t\n", "one", "one two", "a" * 450, "é" * 150, "x y z " * 60, line(30_000)]
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None, "ä"][i % 4], len(t or ""), "clash", i) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[-1]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts():
    return [(r[0], r[1] or "") for r in invented()]


def test_byte_strings(docs, texts):
    seen = Counter(t[i:i + 200] for t in (t.encode() for _, t in texts) for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        text = text.encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want.append((doc_id, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(text, gone) if not g)))
    found = substrings.without_repeated_strings(docs).collect()
    assert sorted(want) == sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found)


def test_copies_and_turns_keep_exchanges_small(spark, monkeypatch):
    """Copies of whole texts send no windows to compare, and much repeated text is compared in several turns."""
    rng = random.Random(8)
    line = lambda n: " ".join("".join(rng.choices("abcdeinorst", k=5)) for _ in range(n))
    calls, places = [], repeats._places
    monkeypatch.setattr(repeats, "_places", lambda *args: calls.append(args) or places(*args))

    def kept(rows):
        found = substrings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
        return [bytes(r.kept).decode() for r in found.orderBy("doc_id").collect()]

    one, shared = line(300), line(400)
    assert kept([(i, one) for i in range(5)]) == [""] * 5
    assert calls[-1][0].count() == 0
    ends = [(f"{line(3)}{i}", f"{i}{line(3)}") for i in range(6)]
    assert kept([(i, f"{a} {shared} {b}") for i, (a, b) in enumerate(ends)]) == [a + b for a, b in ends]
    assert calls[-1][-1] == 8


@pytest.mark.parametrize("whole", [False, True])
def test_packed_hashes_take_rows_in_step_with_the_texts(whole):
    """Four times the texts take about four times the rows, not four times for each part of a finer hash space."""
    def rows(count: int) -> int:
        letters = np.random.default_rng(3).integers(97, 123, (count, 4000), np.uint8)  # made-up texts
        batch = pa.RecordBatch.from_pydict({
            "text_hash": pa.array(range(count), pa.int64()), "text": [x.tobytes().decode() for x in letters],
            "near": pa.array([[{"block": 0, "places": [900]}]] * count, pa.list_(pa.struct({"block": pa.int32(), "places": pa.list_(pa.int16())})))})
        sent = repeats._sender(substrings.SEARCH, repeats.parts_for(letters.size), whole, 0, 1)(iter([batch]))
        return sum(x.num_rows for x in sent)

    assert rows(16_000) <= 5 * rows(4_000)


def test_copies_within_and_across_slices_are_sent_once(monkeypatch):
    """Equal texts are one text, wherever a task meets them: their places are not settled as repeated."""
    monkeypatch.setattr(repeats.Search, "slice_bytes", 1000)
    text = "".join(random.Random(5).choices("abcdeinorst", k=900))
    batch = pa.RecordBatch.from_pydict({"text_hash": pa.array([7] * 6, pa.int64()), "text": [text] * 6})
    sent = pa.Table.from_batches(repeats._sender(substrings.SEARCH, 8, False, 0, 1)(iter([batch])))
    assert all(row["keys"] and row["places"] for row in sent.to_pylist())


def test_passages(docs, texts):
    words = [(i, WORD.findall(t)) for i, t in texts]
    seen = Counter(tuple(w[i:i + 35]) for _, w in words for i in range(len(w) - 34))
    want = []
    for doc_id, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        want.append((doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g).encode()))
    found = passages.without_repeated_passages(docs).collect()
    assert sorted(want) == sorted((r[0], r[1], r[2], bytes(r[3])) for r in found)


def without_earlier_runs(texts: list[tuple]) -> dict:
    """Each document's text without any run of lines of 50 words or more that stands earlier, by comparing all runs."""
    seen, want = set(), {}
    for doc_id, text in sorted(dict(texts).items()):
        parts = text.split("\n")
        full = [i for i, x in enumerate(parts) if WORD.search(x)]
        gone = set()
        for k, a in enumerate(full):
            n = 0
            for end, b in enumerate(full[k:], k + 1):
                n += len(WORD.findall(parts[b]))
                if n >= 50:
                    run = tuple(parts[i].strip(" ") for i in full[k:end])
                    gone |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        want[doc_id] = "\n".join(x for i, x in enumerate(parts) if i not in gone)
    return want


def test_lines(docs, texts):
    want = without_earlier_runs(texts)
    found = lines.without_repeated_lines(docs).select("row.doc_id", "text").collect()
    assert len(found) == len(texts)
    assert all((text or "") == want[doc_id] for doc_id, text in found)


def test_repeated_lines_go_up_to_the_end_of_their_run(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, other, tail = line("long", 60), line("short", 30), line("other", 20), line("tail", 5)
    rows = [
        (0, "\n".join([long, short, "first"])), (1, "\n".join([long, other, tail, "second"])),
        (2, "\n".join(["third", long, short])), (3, "\n".join([long, other, "", tail, short])), (4, "\n".join([short, other])),
    ]
    found = dict(lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text").collect())
    assert found == without_earlier_runs(rows)
    assert (found[2], found[3], found[4]) == ("third", short, rows[4][1])


def groups_of(texts: list[tuple], length: int) -> tuple[dict, dict]:
    """Each document's shingles and the smallest doc_id of its group, by comparing all pairs."""
    sets = {}
    for doc_id, text in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} - {()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {k: x if v == y else v for k, v in root.items()}
    return sets, root


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates(docs, texts, length):
    sets, root = groups_of(texts, length)
    found = near_duplicates.near_duplicates(docs, shingle_words=length).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    kept = near_duplicates.without_near_duplicates(docs, shingle_words=length)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i in root if root[i] == i})


def test_sketches_rule_out_no_more_links_than_bands_miss():
    n, band = near_duplicates.BUCKETS, near_duplicates.BAND
    ruled_out = sum(math.comb(n, k) * 0.8 ** k * 0.2 ** (n - k) for k in range(near_duplicates._fewest_equal(0.8)))
    assert ruled_out <= (1 - 0.8 ** band) ** (n // band)


def test_scattered_changes_make_no_near_duplicate(spark):
    words = [f"w{i}" for i in range(900)]
    changed = [f"new{i}" if i % 20 == 9 else w for i, w in enumerate(words)]
    rows = [(0, " ".join(words)), (1, " ".join(changed)), (2, " ".join(words[:-20]))]
    assert sorted(r.doc_id for r in near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == [0, 1]


def test_documents_are_dropped_for_their_text_only(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [
        (1, text("a")), (1, text("b")), (None, text("c")), (None, text("d")), (None, None), (None, ""),
        (5, text("e")), (None, text("e")), (6, text("e") + " more"), (None, text("f")), (None, text("f") + " more"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert len(kept) == 8 and {*rows[:7]} <= {*kept} and len({*kept} & {*rows[9:]}) == 1
    groups = near_duplicates.near_duplicates(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 8
    assert sum(r.component_id == 5 for r in groups) == 3


def test_near_duplicates_among_documents_that_are_almost_similar_enough(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    form = [f"form{i}" for i in range(300)]
    rows = []
    for i in range(120):  # made-up filled-in forms: any two share about 70%, each third one has a twin
        own = form + [f"own{i}x{k}" for k in range(rng.randint(50, 70))]
        rows.append((len(rows), " ".join(own)))
        if i % 3 == 0:
            rows.append((len(rows), " ".join(own[:-rng.randint(5, 40)])))
    _, root = groups_of(rows, 2)
    assert 50 < len(set(root.values())) < len(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == root


def test_quality_counts(docs, texts):
    want = []
    for doc_id, text in texts:
        w = WORD.findall(text)
        parts = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        twice = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        want.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(parts) - len(set(parts)), len(twice), len(w) < 10 or 100 * len(twice) > 20 * len(w)))
    found = quality.with_statistics(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(want) == sorted(map(tuple, found.collect()))


def test_quality_keeps_ordinary_rows(spark):
    """Of normal statistics without outliers, about one row in a thousand is far enough out."""
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((40_000, 5)) @ rng.standard_normal((5, 5)) * 20
    rows = spark.createDataFrame([("g", False, tuple(v)) for v in mixed.tolist()], "group string, base_failed boolean, vector struct<" + ", ".join(
        f"{n}: double" for n in quality.NAMES) + ">")
    rejected = quality.judged(rows, quality.fit_groups(rows)).where("not kept").count()
    assert 20 <= rejected <= 70


def test_quality_rejects_outliers(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeinorst", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(rng.randint(30, 300))) for _ in range(80)]
    bad = [" ".join(word() + "&&&" for _ in range(100)) for _ in range(6)]  # corrupted on purpose
    rows = [(i, t, "en", "web", len(t), "", 0) for i, t in enumerate(good + bad)]
    assert sorted(r.doc_id for r in quality.good_documents(spark.createDataFrame(rows, SCHEMA)).collect()) == list(range(80))


def test_mixing(docs):
    found = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    again = mixing.mix_sources(docs.repartition(5)).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == docs.count()
    sizes, target = defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    weights = dict(zip(["a", "b", "ä", None], [5, 2, 1, 5]))
    level = (0.0, 1e9)
    for _ in range(200):  # the common level by bisection
        mid = sum(level) / 2
        over = sum(min(3 * sizes[s], mid * w) for s, w in weights.items()) > sum(sizes.values())
        level = (level[0], mid) if over else (mid, level[1])
    assert all(math.isclose(target[s], min(3 * sizes[s], level[0] * w), rel_tol=1e-6) for s, w in weights.items())


def test_packing_and_order(docs, texts):
    tokenizer = Tokenizer.from_str(tokens.vocabulary())
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.packed(docs).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        assert r.doc_tokens == len(ids[r.doc_id]) + 1
    for doc_id, count in Counter(i for i, _ in texts).items():
        assert sum(len(x) for _, x in pieces[doc_id]) == count * (len(ids[doc_id]) + 1)
        assert all(x == (ids[doc_id] + [packing.END])[a:a + len(x)] for a, x in pieces[doc_id])
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert ends[:-1] == [a for a, _ in sorted(places)] and ends[-1] <= packing.LENGTH
    assert sum(n for p in sequences.values() for _, n in p) > 0.95 * packing.LENGTH * (len(sequences) - 1)
    records = ordering.in_training_order(ordering.tokenized(docs)).collect()
    assert [r.slot for r in records] == list(range(len(records)))
    assert all(np.frombuffer(bytes(r.record), "<u2")[:r.length].tolist() == (ids[r.doc_id] + [ordering.END])[r.start:r.start + r.length] for r in records)


def test_tokenizing_looks_up_each_distinct_word_once(monkeypatch):
    looked_up, is_kept = [], tokens.WordEncoder.is_kept
    monkeypatch.setattr(tokens.WordEncoder, "is_kept", lambda self, hashes: looked_up.append(len(hashes)) or is_kept(self, hashes))
    texts = ["one two, one <b> née " * 50, None, "", "two, 日本 don't"]
    found = [x.tolist() for x in tokens.token_ids(pa.array(texts), tokens.vocabulary())]
    assert found == [Tokenizer.from_str(tokens.vocabulary()).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert looked_up == [6]


def test_slots_are_a_permutation():
    for n in (1, 2, 3, 1000, 4097):
        assert sorted(ordering.slots(np.arange(n), n, 9)) == list(range(n))


def test_any_slot_can_be_read_from_its_shard(docs, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "SHARD", 16)
    ordered = ordering.in_training_order(ordering.tokenized(docs)).persist()
    ordering.write_shards(ordered, str(tmp_path / "shards"))
    records = ordered.collect()
    assert len(records) > 16 * 3
    for r in records:
        (shard,) = (tmp_path / "shards" / f"shard={r.slot // 16}").glob("part-*")
        assert shard.read_bytes()[r.offset:r.offset + len(r.record)] == bytes(r.record) and r.offset == r.slot % 16 * len(r.record)


def test_groups_of_shards_hold_every_record_once(docs, monkeypatch):
    monkeypatch.setattr(ordering, "SHARD", 16)
    tokens = ordering.tokenized(docs)
    records = ordering.in_training_order(tokens).collect()
    groups = [ordering.in_training_order(tokens, group=i, groups=3).collect() for i in range(3)]
    assert all({r.shard % 3 for r in g} == {i} and [r.slot for r in g] == sorted(r.slot for r in g) for i, g in enumerate(groups))
    assert sorted(r for g in groups for r in g) == records


def test_likelihood_prefers_known_order(spark):
    rng = random.Random(2)
    story = "the cat sat on a mat and then the dog ran to it".split()
    rows = [(i, " ".join(story[rng.randrange(12):] + story * rng.randint(3, 9))) for i in range(300)]
    values = scoring.train(spark.createDataFrame(rows, "doc_id long, text string"))
    mixed = story * 6
    rng.shuffle(mixed)
    test = spark.createDataFrame([(0, " ".join(story * 6)), (1, " ".join(mixed)), (2, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in scoring.scored(test, values).collect()}
    assert scores[0].per_word > scores[1].per_word + 0.5
    assert (scores[2].n_words, scores[2].log_likelihood, scores[2].per_word) == (0, 0.0, None)


@pytest.mark.parametrize("most_frequent", [100_000, 8])
def test_likelihood_tells_words_of_one_class_apart(spark, monkeypatch, most_frequent):
    monkeypatch.setattr(scoring, "MOST_FREQUENT", most_frequent)
    hashed = lambda words: next(scoring._windows(pa.array([" ".join(words)])))[1]
    names = [f"rare{i}" for i in range(40_000)]
    like = [names[i] for i in np.flatnonzero(hashed(names) == hashed(["cat"])[0])[:3]]
    rows = [(i, "the cat sat on a mat") for i in range(50)] + [(None, " ".join(["the", like[0]])), (None, like[1] + " " + like[1])]
    model = scoring.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n for r in model.counts.collect()} == {51, 50, 1, 2}
    test = spark.createDataFrame([(i, f"the {x} sat") for i, x in enumerate(["cat", *like])], "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood for r in scoring.scored(test, model).collect()}
    # Seen 50 times, once, twice and never.
    assert np.allclose([scores[0] - scores[i] for i in (1, 2, 3)], np.log([50, 25, 50]), atol=1e-4)


def test_search(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.integers(-200, 200, (400, 20)), np.ones((40, 20), int) * 150]).astype(float)  # with ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    want = []
    for q in range(0, len(x), 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(len(x)) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(want) == sorted(map(tuple, search.nearest(df, F.col("vec_id") % 50 == 0).collect()))
    assert search.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("run", [
    substrings.without_repeated_strings, passages.without_repeated_passages, lines.without_repeated_lines, quality.good_documents,
    near_duplicates.near_duplicates, near_duplicates.without_near_duplicates, mixing.mix_sources, packing.packed,
    lambda docs: ordering.in_training_order(ordering.tokenized(docs)),
])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_saved_tables_give_up_their_shuffle_files(spark):
    def kept() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return files.mkString("\n").count("/shuffle_")

    rows = spark.range(1000).repartition(4, "id")
    before = kept()
    table = saved(rows, "rows")
    assert kept() <= before
    assert table.count() == 1000
