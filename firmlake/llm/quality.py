"""Quality rules and robust outlier detection on document statistics.

Fixed rules reject texts that are too short or repeat themselves.  What is
left is judged by a minimum-covariance-determinant estimate for each language
and source: the centre and spread of the tightest three quarters of its
documents.  A document whose transformed statistics lie too far from that
centre, by Mahalanobis distance, is rejected.

Estimates come from grouped sums, so no group is gathered in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.frames import carried, let, read_documents, saved, words

SYMBOLS = "#*$%&|<>"
MARKS = "!?()[]{}=+_/\\@~^"
WINDOW = 5  # words in a window that counts as a repetition
TIGHTEST = 0.75  # share of a group's documents that its estimate rests on
# The tightest three quarters of five normal statistics vary less than all of them, by this factor.
TIGHTNESS = 1.412
STEPS = 3  # concentration steps
CUTOFF = 20.5  # squared distance of an outlier: one in a thousand at five normal statistics

# Transformed statistics, and for each the spread that every group has at least: its ordinary noise.
FLOORS = {"length": 0.08, "symbols": 0.05, "marks": 0.05, "lines": 0.15, "repeats": 0.12}
NAMES = list(FLOORS)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def _repeated_words(found: Column) -> Column:
    """How many words lie in a window of five that the text holds twice or more."""
    hashes = F.transform(found, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
    ordered = lambda w: F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, e, k: F.coalesce(F.get(s, k)["h"] == e["h"], F.lit(False))
    twice = lambda s: F.sort_array(F.filter(F.transform(
        s, lambda e, k: F.when(F.when(k > 0, same(s, e, k - 1)).otherwise(False) | same(s, e, k + 1), e["i"])), lambda i: i.isNotNull()))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda n, m: n + m)
    # Only texts with a repeated window need to know which words it covers.
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), let(let(ordered(w), twice), covered)).otherwise(0)
    return F.when(F.size(found) >= WINDOW, let(let(hashes, windows), count)).otherwise(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, group, vector).

    A null text has no words.  `row` holds the input row; a null language or source is a group of its own.
    """
    text = F.coalesce("row.text", F.lit(""))
    has_word = lambda line: F.length(F.trim(F.translate(line, "\t\n\x0b\f\r", "     "))) > 0
    lines = F.filter(F.split(text, "\n"), has_word)
    counts = lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        _repeated_words(found).cast("long").alias("n_repeat_words"))
    df = carried(docs).select(
        "row", let(words("row.text"), counts).alias("of_words"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("of_lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, MARKS, ""))).alias("n_marks"),
    ).select("row", "of_words.*", "of_lines.*", "n_symbols", "n_marks")
    # Counts are shrunk by a few words' worth, so that short texts don't look extreme by chance.
    share = lambda n, of, more: F.sqrt(F.col(n) / (F.col(of) + F.lit(float(more))))
    vector = {
        "length": F.log((F.col("word_chars") + 250.0) / (F.col("n_words") + 50.0)),
        "symbols": share("n_symbols", "word_chars", 250),
        "marks": share("n_marks", "word_chars", 250),
        "lines": share("n_dup_lines", "n_lines", 10),
        "repeats": share("n_repeat_words", "n_words", 50),
    }
    return df.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.to_json(F.struct("row.lang", "row.source")).alias("group"),
        F.struct(*[vector[n].alias(n) for n in NAMES]).alias("vector"),
    )


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance of `vector` from a group's centre."""
    off = [F.col(f"vector.{n}") - F.col(centre)[i] for i, n in enumerate(NAMES)]
    return reduce(add, [F.col(inverse)[k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)])


def _inverted(sums: DataFrame) -> DataFrame:
    """Add the inverse and log-determinant of each group's covariance `spread`, by sweeping its rows."""
    n = len(NAMES)
    at = lambda i, j: PAIRS.index((max(i, j), min(i, j)))

    def sweep(done: Column, k: Column) -> Column:
        m, pivot = done["m"], F.get(done["m"], k * (n + 1))

        def cell(x: Column, t: Column) -> Column:
            i, j = F.floor(t / n).cast("int"), t % n
            return F.when((i == k) & (j == k), -1 / pivot).when((i == k) | (j == k), x / pivot).otherwise(
                x - F.get(m, i * n + k) * F.get(m, k * n + j) / pivot)

        return F.struct(F.transform(m, cell).alias("m"), (done["v"] + F.log(pivot)).alias("v"))

    matrix = F.array(*[F.col("spread")[at(i, j)] for i in range(n) for j in range(n)])
    start = F.struct(matrix.alias("m"), F.lit(0.0).alias("v"))
    return sums.withColumn("swept", F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), start, sweep)).withColumns({
        "inverse": F.transform(F.array(*[F.col("swept.m")[i * n + j] for i, j in PAIRS]), lambda x: -x),
        "volume": F.col("swept.v"),
    }).drop("swept")


def _estimate(rows: DataFrame, keys: list[str], scale: float = 1.0) -> DataFrame:
    """Mean and covariance, times `scale`, of each group's vectors; every variance has its floor added."""
    column = [F.col(f"vector.{n}") for n in NAMES]
    return _inverted(rows.groupBy(*keys).agg(
        F.array(*[F.avg(c) for c in column]).alias("centre"),
        F.array(*[scale * F.covar_pop(column[i], column[j]) + (FLOORS[NAMES[i]] ** 2 if i == j else 0.0) for i, j in PAIRS]).alias("spread"),
    ))


def fit_groups(rated: DataFrame) -> DataFrame:
    """Robust centre and inverse covariance of each group: (group, centre, inverse).

    `rated` has group and vector, without documents that failed the fixed rules.  Two starts, one from
    all documents and one from medians and quartiles, take concentration steps: keep the closest
    three quarters, estimate again.  The start that ends with the smaller determinant stays.
    """
    quartiles = [F.percentile_approx(f"vector.{n}", [0.25, 0.5, 0.75], 1000) for n in NAMES]
    medians = _inverted(rated.groupBy("group").agg(*[q.alias(f"q{i}") for i, q in enumerate(quartiles)]).select(
        "group", F.array(*[F.col(f"q{i}")[1] for i in range(len(NAMES))]).alias("centre"),
        F.array(*[F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + FLOORS[NAMES[i]] ** 2 if i == j else F.lit(0.0)
                  for i, j in PAIRS]).alias("spread"),
    )).withColumn("start", F.lit(1))
    found = saved(_estimate(rated, ["group"]).withColumn("start", F.lit(0)).unionByName(medians), "quality")
    for _ in range(STEPS):
        near = rated.join(found, "group").select("group", "start", "vector", _distance().alias("distance"))
        limits = near.groupBy("group", "start").agg(F.percentile_approx("distance", F.lit(TIGHTEST), F.lit(1000)).alias("most"))
        tight = near.join(limits, ["group", "start"]).where(F.col("distance") <= F.col("most"))
        found = saved(_estimate(tight, ["group", "start"], TIGHTNESS), "quality")
    return saved(found.groupBy("group").agg(F.min_by(F.struct("centre", "inverse"), F.struct("volume", "start")).alias("best")).select("group", "best.*"), "quality")


def judged(rated: DataFrame, groups: DataFrame) -> DataFrame:
    """Add kept: false if the fixed rules failed or the statistics lie far from the document's group."""
    return rated.join(groups, "group", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(_distance() <= CUTOFF, F.lit(True))).drop("centre", "inverse", "group")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.  An empty table stays empty."""
    # Saved, so that the statistics are worked out once and not again in every term of the distance.
    rated = saved(with_statistics(docs), "quality")
    return judged(rated, fit_groups(rated.where("not base_failed").select("group", "vector"))).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document, and whether it passes the fixed rules and the outlier test."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text", "lang", "source")
    rated = saved(with_statistics(docs).withColumn("row", F.struct("row.doc_id")), "quality")
    return judged(rated, fit_groups(rated.where(~F.col("base_failed")).select("group", "vector"))).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "vector",
    )
