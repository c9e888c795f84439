"""Mix sources to target weights by systematic sampling.

Every source has a target share of all words.  A document of a source with
target t and w words in all is expected t / w times.  Documents of a source
stand in one line, ordered by size; expected copies are summed along the line
from a random start, and a document is taken once for each whole number that
the sum crosses inside it.  So each source's words come close to its target,
and no two documents of a source differ by more than one copy.

The place in the line comes from counts per size class and bucket, so a source
that holds most of the documents is numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import carried, read_documents, saved, words

BUCKETS = 64  # parts of a size class that are numbered apart


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Words to take of every source: (unnamed, name, source_size, target).

    `sizes` has one row per source: unnamed (true for the null source), name, source_size.
    Sources in name order, the null source last, weigh `weights`, repeating.  All targets add up to
    all words.  A target stops at most_copies times its source's size; what is over is shared
    among the others by weight.  A source without words has target 0.
    """
    by_name = Window.orderBy("unnamed", "name")
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1,
    )).withColumn("most", F.col("source_size") * float(most_copies))
    # Sources reach their limit in the order of limit / weight.  The common level, in words per unit
    # of weight, is the highest level found when the first k of them are held at their limits.
    filled = Window.orderBy(F.col("most") / F.col("weight"), "unnamed", "name")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - before) / rest)
        .withColumn("level", F.max("level").over(everything))
        .select("unnamed", "name", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3, seed: int = 0,
                size: str | None = None) -> DataFrame:
    """How often to take each document: (row, size, source_size, target, copies), `row` holding the input row.

    `docs` needs doc_id and source, and text or a column named by `size` with the words of each document.
    A null text has size 0.  A null source is a source of its own.  Repeated rows count as documents of
    their own.  The same rows and seed give the same copies, whatever their order.
    """
    placed = carried(docs).select(
        "row", F.col("row.source").isNull().alias("unnamed"), F.coalesce("row.source", F.lit("")).alias("name"),
        (F.coalesce(F.col(f"row.`{size}`"), F.lit(0)) if size else F.size(words("row.text"))).cast("long").alias("size"),
    ).withColumns({
        "step": F.floor(16 * F.log2(F.col("size") + F.lit(1.0))).cast("int"),
        "bucket": F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(BUCKETS)).cast("int"),
    })
    groups = placed.groupBy("unnamed", "name", "step", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    steps = groups.groupBy("unnamed", "name", "step").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = source_targets(steps.groupBy("unnamed", "name").agg(F.sum("words").alias("source_size")), weights, most_copies)

    def earlier(*keys: str, order: str):
        line = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(line), F.lit(0))

    source, step = ["unnamed", "name"], ["unnamed", "name", "step"]
    starts = (
        groups.select(*step, "bucket", earlier(*step, order="bucket").alias("in_step"))
        .join(steps.select(*step, earlier(*source, order="step").alias("in_source")), step)
        .join(targets, source)
        .select(*step, "bucket", (F.col("in_step") + F.col("in_source")).alias("start"), "source_size", "target")
    )
    line = Window.partitionBy(*step, "bucket").orderBy("size", "row.doc_id", F.xxhash64("row"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("name", "unnamed", F.lit(seed + 1)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        placed.withColumn("place", F.row_number().over(line))
        .join(starts, [*step, "bucket"])
        .withColumn("place", F.col("place") + F.col("start"))
        .withColumn("copies", F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset))
        .select("row", "size", "source_size", "target", F.least("copies", F.lit(most_copies)).cast("long").alias("copies"))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: words each one holds and words the mix takes of it, repeats counted."""
    sized = saved(read_documents(spark, sf_dir).select("doc_id", "source", F.size(words("text")).alias("words")), "mixing")
    return mix_sources(sized, size="words").select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
    )
