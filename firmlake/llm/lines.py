"""Delete runs of lines that repeat earlier ones, found by winnowing.

A window is the shortest stretch of consecutive lines from a given line on, or
back from a given line, that holds 50 words.  Every run of at least 50 words is
covered by windows that lie inside it: those from its lines on reach all but the
last lines, and the one back from its end holds these.  So a match extends to
both ends of a repeated run, whichever earlier place it is equal to.

Of each window the line with the smallest hash is its fingerprint, so equal
windows have equal fingerprints wherever they stand.  Fingerprints found in one
place only rule out most windows.  Around the others whole windows are compared,
and overlapping matches join into runs.  The first occurrence of a passage
stays, by document id and place; later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from firmlake.llm.frames import carried, let, read_documents, saved, words

LEAST_WORDS = 50


def _windows(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, text_hash, first, last, print, place, whole): every window of lines with its fingerprint."""
    lines = (
        docs.select("doc_id", "text_hash", F.posexplode(F.split("row.text", "\n")).alias("i", "line"))
        .select("doc_id", "text_hash", "i", F.xxhash64(F.trim("line")).alias("h"), F.size(words("line")).alias("n"))
        .where("n > 0")
        .repartition("doc_id", "text_hash")
        .dropDuplicates(["doc_id", "text_hash", "i"])
    )
    of_doc = Window.partitionBy("doc_id", "text_hash")
    # Lines that begin before the window has its words belong to it; looking back, lines that end after it has them.
    onward = of_doc.orderBy("before").rangeBetween(0, least_words - 1)
    back = of_doc.orderBy("after").rangeBetween(1 - least_words, 0)

    def found(window: WindowSpec, full: Column) -> Column:
        return F.struct(
            F.min("i").over(window).alias("first"), F.max("i").over(window).alias("last"),
            F.min(F.struct("h", "i")).over(window).alias("least"), F.xxhash64(F.collect_list("h").over(window)).alias("whole"),
            full.alias("full"))

    return (
        lines.withColumn("after", F.sum("n").over(of_doc.orderBy("i"))).withColumn("before", F.col("after") - F.col("n"))
        .select("doc_id", "text_hash", F.array(
            found(onward, F.sum("n").over(onward) >= least_words),
            # One that has its words only with its last line is also a window from its first line on.
            found(back, F.sum("n").over(back) - F.col("n") >= least_words)).alias("found"))
        .select("doc_id", "text_hash", F.inline("found"))
        .where("full")
        .select("doc_id", "text_hash", "first", "last", F.col("least.h").alias("print"), F.col("least.i").alias("place"), "whole")
    )


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row, text, n_lines, n_removed): each document's text without runs of lines that stand earlier elsewhere.

    A run has at least `least_words` words.  Lines are compared without outer spaces; empty lines inside
    a deleted run go with it.  A null text stays null.  Rows with equal doc_id and text count as one
    document and lose the same lines.
    """
    keyed = carried(docs).withColumns({"doc_id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text")})
    windows = saved(_windows(keyed, least_words), "lines")
    place = F.struct("doc_id", "text_hash", "place")
    prints = windows.groupBy("print").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("print")
    start = F.struct("doc_id", "text_hash", "first")
    found = windows.join(prints, "print", "left_semi")
    passages = found.groupBy("whole").agg(F.min(start).alias("earliest"), F.max(start).alias("b")).where("earliest != b")
    gone = (
        windows.join(passages.select("whole", "earliest"), "whole")
        .where(start != F.col("earliest"))
        .select("doc_id", "text_hash", F.explode(F.sequence("first", "last")).alias("i"))
        .groupBy("doc_id", "text_hash").agg(F.collect_set("i").alias("gone"))
    )
    lines = F.split("row.text", "\n")
    left = lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("gone")), lambda i: F.get(all_lines, i)), "\n")
    return keyed.join(gone, ["doc_id", "text_hash"], "left").select(
        "row",
        F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(let(lines, left)).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages of lines that an earlier document, or its own beginning, already holds."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "text", "n_lines", "n_removed")
