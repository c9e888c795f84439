"""Score documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side; the
logarithms of its probabilities for the words that do stand there are summed
over a document.  Words fall into 4096 hashed classes, predicted in two steps
of 64.  A word's share of its class, by a count of every distinct word of the
collection, makes the class's probability the word's own.  Text like the rest of the collection scores high, scrambled or foreign
text low.

Every task trains a copy of the network on its own documents, and the copies
are averaged, so that all text takes part.  Each half of the collection makes
one round, the second starting from the first one's average.

The counts stay a table.  Only the words that make up a noticeable part of all
text, a bounded number, are handed to every task; others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.frames import read_documents, saved
from firmlake.llm.hashing import Words, slices, words_of

SIDE = 64
CLASSES = SIDE * SIDE
HIDDEN = 32
OFFSETS = (-2, -1, 1, 2)
BATCH = 8192
RATE = 0.15
PIECE = 4096  # parameters that are averaged together
ROUNDS = 2
MOST_FREQUENT = 100_000  # a word is frequent if it is at least one in so many

SHAPES = {"near": (len(OFFSETS), CLASSES + 1, HIDDEN), "first": (HIDDEN, SIDE), "second": (HIDDEN, SIDE), "given": (SIDE, HIDDEN), "bias": (SIDE,), "biases": (SIDE, SIDE)}


class Network:
    """Parameters as one flat vector with named views."""

    def __init__(self, values: np.ndarray | None = None):
        size = sum(int(np.prod(s)) for s in SHAPES.values())
        self.values = (np.random.default_rng(5).normal(0, 0.1, size).astype(np.float32) if values is None else values.copy())
        at = 0
        for name, shape in SHAPES.items():
            n = int(np.prod(shape))
            setattr(self, name, self.values[at:at + n].reshape(shape))
            at += n
        self.squares = np.full(self.near.shape[:2], 1e-2, np.float32)

    def forward(self, around: np.ndarray, words: np.ndarray):
        """Log-probability of each word given the words around it, and what training needs.

        Tables hold a column for each word, so that sums over a word's values run along whole rows.
        """
        a, b = words // SIDE, words % SIDE
        total = self.near[0].take(around[0], 0)
        for k in range(1, len(OFFSETS)):
            total += self.near[k].take(around[k], 0)
        hidden = np.tanh(total.T, order="C")
        columns = np.arange(len(words))
        p = _softmax(self.first.T @ hidden + self.bias[:, None])
        mixed = hidden + self.given.take(a, 0).T
        q = self.second.T @ mixed
        q += self.biases.take(a, 0).T
        q = _softmax(q)
        return np.log(p[a, columns]) + np.log(q[b, columns]), (a, b, hidden, mixed, columns, p, q)

    def learn(self, around: np.ndarray, words: np.ndarray) -> None:
        """One step of gradient descent on a batch."""
        _, (a, b, hidden, mixed, columns, p, q) = self.forward(around, words)
        p[a, columns] -= 1
        q[b, columns] -= 1
        rate = np.float32(RATE / len(words))
        back = self.second @ q
        slope = (back + self.first @ p) * (1 - hidden * hidden)
        self.first -= rate * 8 * (hidden @ p.T)
        self.second -= rate * 8 * (mixed @ q.T)
        self.bias -= rate * 8 * p.sum(1)
        chosen = np.zeros((len(words), SIDE), np.float32)
        chosen[columns, a] = 1
        self.given -= rate * 8 * (back @ chosen).T
        self.biases -= rate * 8 * (q @ chosen).T
        slope = slope.astype(np.float64)
        for k in range(len(OFFSETS)):
            # Rare words take larger steps: each row's rate falls with its own past gradients.
            change = np.array([np.bincount(around[k], row, CLASSES + 1) for row in slope], np.float32).T
            self.squares[k] += np.einsum("ij,ij->i", change, change) / np.float32(HIDDEN)
            self.near[k] -= change * (np.float32(RATE) / np.sqrt(self.squares[k]))[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    """The softmax of each column, worked out in place."""
    x -= x.max(0)
    np.exp(x, out=x)
    x /= x.sum(0)
    return x


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    """For each slice: the classes around every word, the words' classes, and the words."""
    for part in slices(texts):
        found = words_of(part)
        words = (found.hashes % np.uint64(CLASSES)).astype(np.int64)
        text = np.repeat(np.arange(len(part)), np.diff(found.bounds))
        around = np.full((len(OFFSETS), len(words)), CLASSES)  # beyond a text's ends stands a class of its own
        for k, shift in enumerate(OFFSETS):
            to = slice(max(0, -shift), len(words) - max(0, shift))
            at = slice(max(0, shift), len(words) - max(0, -shift))
            if len(words) > abs(shift):
                around[k][to] = np.where(text[to] == text[at], words[at], CLASSES)
        yield around, words, found


def _trained(start: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(start), 0
        for batch in batches:
            for around, words, _ in _windows(batch["text"]):
                order = np.random.default_rng(seen).permutation(len(words))
                for at in range(0, len(words), BATCH):
                    pick = order[at:at + BATCH]
                    network.learn(around[:, pick], words[pick])
                seen += len(words)
        if seen:
            pieces = [network.values[i:i + PIECE] for i in range(0, len(network.values), PIECE)]
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([task % 256] * len(pieces), pa.int32()), pa.array([float(seen)] * len(pieces)), pa.array([x.tobytes() for x in pieces], pa.binary())],
                ["piece", "part", "weight", "numbers"])

    return run


def _averaged(table: pa.Table) -> pa.Table:
    """The mean of some copies of one piece, by the words that each copy has seen."""
    total, weight = 0.0, 0.0
    for numbers, w in zip(table["numbers"], table["weight"].to_pylist(), strict=True):
        total, weight = total + w * np.frombuffer(numbers.as_buffer(), np.float32).astype(np.float64), weight + w
    return pa.table({"piece": table["piece"][:1], "part": pa.array([0], pa.int32()), "weight": [weight], "numbers": pa.array([(total / weight).astype(np.float32).tobytes()], pa.binary())})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            words, counts = np.unique(words_of(part).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])


class Model(NamedTuple):
    """What a collection tells about its language."""

    values: np.ndarray  # the network's parameters
    totals: np.ndarray  # how many words of each class the collection has
    counts: DataFrame  # (word, n): how often each distinct word, given by its hash, stands in it


def train(docs: DataFrame) -> Model:
    """The counts of all words and the network after every text of `docs` took part once; untrained if there is no word."""
    counts = saved(docs.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "scoring")
    totals = np.zeros(CLASSES)
    for r in counts.groupBy(F.col("word").bitwiseAND(F.lit(CLASSES - 1).cast("long")).alias("class")).agg(F.sum("n").alias("n")).collect():
        totals[r["class"]] = r["n"]
    kind = "piece int, part int, weight double, numbers binary"
    values = None
    for turn in range(ROUNDS):
        half = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        copies = half.mapInArrow(_trained(values), kind)
        mean = copies.groupBy("piece", "part").applyInArrow(_averaged, kind).groupBy("piece").applyInArrow(_averaged, kind)
        rows = sorted(saved(mean, "scoring").select("piece", "numbers").collect())  # one network, whatever the input
        if rows:
            values = np.frombuffer(b"".join(bytes(r["numbers"]) for r in rows), np.float32)
    return Model(Network(values).values, totals, counts)


def _scored(values: np.ndarray, totals: np.ndarray, frequent: np.ndarray, logs: np.ndarray):
    """Scores that lack the logarithms of the other words' counts, and these words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(values)
        # Words that the collection lacks share the place of one more word.
        of_class = np.log(totals + 1)
        for batch in batches:
            counts, sums, others, ends = [], [], [], [np.zeros(1, np.int64)]
            for around, words, found in _windows(batch["text"]):
                hashes = found.hashes.view(np.int64)
                at = np.searchsorted(frequent, hashes)
                known = frequent[at] == hashes
                scores = np.concatenate([[0.0], *(network.forward(around[:, i:i + BATCH], words[i:i + BATCH])[0] for i in range(0, len(words), BATCH))])
                scores[1:] += np.where(known, logs[at], 0) - of_class[words]
                sums.append(np.diff(np.cumsum(scores)[found.bounds]))
                counts.append(np.diff(found.bounds))
                others.append(hashes[~known])
                ends.append(ends[-1][-1] + np.concatenate([[0], np.cumsum(~known)])[found.bounds[1:]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(counts or [[]]).astype(np.int64)), pa.array(np.concatenate(sums or [[]]).astype(np.float64)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(others or [[]]).astype(np.int64)))],
                ["doc_id", "n_words", "known", "others"])

    return run


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word); without words the sum is 0 and per_word null."""
    top = sorted(model.counts.where(F.col("n") * MOST_FREQUENT >= float(model.totals.sum())).collect())
    # A last entry that stands for no word, so that every search ends inside.
    frequent = np.array([*(r["word"] for r in top), np.iinfo(np.int64).max], np.int64)
    logs = np.log(np.array([*(r["n"] for r in top), 1], float))
    rows = saved(
        docs.select("doc_id", "text")
        .mapInArrow(_scored(model.values, model.totals, frequent, logs), "doc_id long, n_words long, known double, others array<long>")
        .withColumn("key", F.monotonically_increasing_id()), "scoring")
    # The logarithm of a single occurrence is 0.
    rest = (
        rows.select("key", F.explode("others").alias("word")).join(model.counts.where("n > 1"), "word")
        .groupBy("key").agg(F.sum(F.log("n")).alias("rest")))
    return (
        rows.join(rest, "key", "left").select("doc_id", "n_words", (F.col("known") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))
        .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well each document fits the language of the whole collection."""
    docs = read_documents(spark, sf_dir)
    return scored(docs, train(docs))
