"""Score texts by how well each word can be guessed from the words on both sides.

Words are sorted into classes: the most frequent words have one each, the others
share theirs by ending. A small network sees the classes of two words before and
two after a gap and predicts the class in the gap; the word's share of its class,
from counts over the whole corpus, completes its probability. A text's score is
the sum of the logs over its words: a pseudo-likelihood.

Every task trains the network on its own part of the corpus, and the mean of
these networks starts the next round. So the training data grows with the corpus
while the network keeps its size.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder

#: Classes: 0 is the space beyond a text's ends, then frequent words, then endings.
FREQUENT, ENDINGS, HIDDEN, SIDE = 63, 64, 32, 2
CLASSES = 1 + FREQUENT + ENDINGS
#: Words whose own counts every task knows; those of rarer ones are joined to the texts.
VOCABULARY = 30_000
ROUNDS = 2
BATCH, SLICE = 512, 4096
DISTINCT = 300_000


class WordNumbers(dict):
    """Numbers of the frequent words; any other word has its ending's class as its number."""

    def __missing__(self, word: str) -> int:
        return _class_of(word[-3:])


@dataclass
class WordClasses:
    """Class, and log share of its class, by a word's number."""

    numbers: WordNumbers
    classes: np.ndarray
    shares: np.ndarray

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Class and log share of each word of a text, and its rarer words, whose shares are those of a word seen once."""
        words = (text or "").lower().split()
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        return self.classes[found], self.shares[found], [words[k] for k in np.flatnonzero(found < CLASSES).tolist()]

    def read_classes(self, text: str | None) -> np.ndarray:
        """Class of each word of a text."""
        words = (text or "").lower().split()
        return self.classes[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))]


@functools.lru_cache(100_000)
def _class_of(ending: str) -> int:
    return 1 + FREQUENT + zlib.crc32(ending.encode("utf-8", "replace")) % ENDINGS


def ending_class(word: str) -> int:
    return _class_of(word[-3:])


def count_words(documents: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in the text column: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").lower().split())
                if len(counts) > DISTINCT:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_classes(counts: DataFrame) -> WordClasses:
    """Classes from the counts of all words of the corpus."""
    ending = (F.crc32(F.encode(F.substring("word", -3, 3), "UTF-8")) % ENDINGS + 1 + FREQUENT).cast("int")
    totals = np.ones(CLASSES)
    for row in counts.groupBy(ending.alias("class")).agg(F.sum("n").alias("n")).collect():  # one row per ending
        totals[row["class"]] += row["n"]
    frequent = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    for row in frequent[:FREQUENT]:
        totals[ending_class(row["word"])] -= row["n"]
    classes = [k + 1 if k < FREQUENT else ending_class(row["word"]) for k, row in enumerate(frequent)]
    shares = [0.0 if k < FREQUENT else np.log(row["n"] / totals[classes[k]]) for k, row in enumerate(frequent)]
    return WordClasses(
        WordNumbers((row["word"], CLASSES + k) for k, row in enumerate(frequent)),
        np.array([*range(CLASSES), *classes]),
        np.array([*-np.log(np.maximum(totals, 1)), *shares]),
    )


class Network:
    """Weights of the window network, kept in one flat array so that networks can be averaged."""

    SHAPES = ((2 * SIDE, CLASSES, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
    SIZE = sum(int(np.prod(x)) for x in SHAPES)

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        ends = np.cumsum([0, *(int(np.prod(x)) for x in self.SHAPES)])
        self.enter, self.enter_bias, self.leave, self.leave_bias = (
            flat[a:b].reshape(shape) for a, b, shape in zip(ends[:-1], ends[1:], self.SHAPES, strict=True)
        )

    @classmethod
    def new(cls) -> Network:
        return cls((np.random.default_rng(3).standard_normal(cls.SIZE) * 0.1).astype(np.float32))

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the classes around each gap: the hidden layer, and all classes' scores below the best, one column per gap."""
        hidden = self.enter_bias + self.enter[0].take(around[:, 0], axis=0)
        for k in range(1, 2 * SIDE):
            hidden += self.enter[k].take(around[:, k], axis=0)
        np.tanh(hidden, out=hidden)
        scores = self.leave.T @ hidden.T
        scores += self.leave_bias[:, None]
        scores -= scores.max(axis=0)
        return hidden, scores

    def log_probability(self, around: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Log-probability of the class in each gap."""
        scores = self.forward(around)[1]
        return scores[gap, np.arange(len(gap))] - np.log(np.exp(scores).sum(axis=0))

    def slope(self, around: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss, laid out as the weights."""
        hidden, error = self.forward(around)
        np.exp(error, out=error)
        error *= 1 / (error.sum(axis=0) * len(gap))
        error[gap, np.arange(len(gap))] -= 1 / len(gap)
        back = error.T @ self.leave.T
        back *= 1 - hidden**2
        found = Network(np.zeros_like(self.flat))
        # Each class gets the sum over the places where it stands. Two weights are added at a time, as one complex number.
        pairs = HIDDEN // 2
        places = ((around + CLASSES * np.arange(2 * SIDE)) * pairs)[:, :, None] + np.arange(pairs)
        np.add.at(found.enter.reshape(-1).view(np.complex64), places.ravel(), np.repeat(back.view(np.complex64), 2 * SIDE, axis=0).ravel())
        found.enter_bias[:], found.leave_bias[:] = back.sum(axis=0), error.sum(axis=1)
        found.leave[:] = (error @ hidden).T
        return found.flat


def windows(classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every word of some texts: the classes around it, and its own. Texts don't see each other."""
    space = np.zeros(SIDE, np.int64)
    flat = np.concatenate([space, *(y for x in classes for y in (x, space))])
    gaps = np.flatnonzero(flat)
    return np.stack([flat[gaps + k] for k in range(-SIDE, SIDE + 1) if k], axis=1), flat[gaps]


def _train_round(documents: DataFrame, shared: object, start: np.ndarray) -> np.ndarray:
    """One pass of every task over its own documents from the same start; returns the mean network."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, draw = Network(start.copy()), np.random.default_rng(5)
        speed, size, turn, words = np.zeros_like(start), np.zeros_like(start), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                texts = batch.column(0)[at : at + 256]
                around, gap = windows([shared.value.read_classes(x.as_py()) for x in texts])
                order = draw.permutation(len(gap))
                words += len(gap)
                for some in (order[k : k + BATCH] for k in range(0, len(order), BATCH)):
                    turn += 1
                    slope = network.slope(around.take(some, axis=0), gap[some])
                    speed += 0.1 * (slope - speed)
                    size += 0.01 * (slope**2 - size)
                    pace = 0.005 * math.sqrt(1 - 0.99**turn) / (1 - 0.9**turn)
                    network.flat -= pace * speed / (np.sqrt(size) + 1e-8)
        if words:
            total = (network.flat.astype(np.float64) * words).tobytes()
            yield pa.RecordBatch.from_pylist([{"place": words % 512, "words": words, "total": total}])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float64) for x in table["total"])
        return pa.table({"place": [0], "words": [sum(table["words"].to_pylist())], "total": [total.tobytes()]})

    kind = "place long, words long, total binary"
    # Sums of some networks, then of those sums: no task gets them all.
    parts = documents.mapInArrow(learn, kind).groupBy("place").applyInArrow(add, kind)
    rows = parts.groupBy("place").applyInArrow(add, kind).collect()
    return (np.frombuffer(rows[0]["total"]) / rows[0]["words"]).astype(np.float32) if rows else start


@dataclass
class MaskedWordModel:
    """Counts of all words, word classes shared with all tasks, and the network's weights."""

    counts: DataFrame
    shared: object
    weights: np.ndarray


def train(documents: DataFrame, rounds: int = ROUNDS) -> MaskedWordModel:
    """Learn from every text of the text column; null and empty texts teach nothing, and without words nothing is learned."""
    spark = documents.sparkSession
    folder = run_folder(spark, "word_counts")
    count_words(documents).write.parquet(folder)
    counts = spark.read.parquet(folder)
    shared = spark.sparkContext.broadcast(word_classes(counts))  # VOCABULARY words
    weights = Network.new().flat
    for _ in range(rounds):
        weights = _train_round(documents.select("text"), shared, weights)
    return MaskedWordModel(counts, shared, weights)


def pseudo_likelihood(documents: DataFrame, model: MaskedWordModel) -> DataFrame:
    """Words and log_likelihood of each whole text, in place of the text column: 0 and 0.0 for one without words, or null.

    A word that the model has never seen counts as seen once.
    """
    shared, weights = model.shared, model.weights

    @F.arrow_udf("struct<words:bigint, log_likelihood:double, rare:array<string>>")
    def of(texts: pa.Array) -> pa.Array:
        network = Network(weights)
        sizes, sums, rare = np.zeros(len(texts), np.int64), np.zeros(len(texts)), []
        for at in range(0, len(texts), 256):
            read = [shared.value.read(x.as_py()) for x in texts[at : at + 256]]
            around, gap = windows([x[0] for x in read])
            logs = np.concatenate([x[1] for x in read])
            for k in range(0, len(gap), SLICE):
                some = gap[k : k + SLICE]
                logs[k : k + SLICE] += network.log_probability(around[k : k + SLICE], some)
            lengths = np.array([len(x[0]) for x in read])
            sizes[at : at + len(read)] = lengths
            ends = np.cumsum(lengths)
            sums[at : at + len(read)] = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[np.concatenate([[0], ends])])
            rare += [x[2] for x in read]
        arrays = [pa.array(sizes), pa.array(sums), pa.array(rare, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["words", "log_likelihood", "rare"])

    spark = documents.sparkSession
    folder = run_folder(spark, "pseudo_likelihood")
    names = [x for x in documents.columns if x != "text"]
    others = [F.struct(*[F.col(f"`{x}`") for x in names]).alias("others")] if names else []
    scored = documents.select(F.monotonically_increasing_id().alias("row"), *others, of(F.col("text")).alias("found"))
    scored.write.parquet(folder)  # row numbers may differ when they are made again
    scored = spark.read.parquet(folder)
    rare = scored.select("row", F.explode("found.rare").alias("word")).join(model.counts.where("n > 1"), "word")
    shares = rare.groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    whole = F.col("found.log_likelihood") + F.coalesce("more", F.lit(0.0))
    kept = [F.col(f"others.`{x}`") for x in names]
    return scored.join(shares, "row", "left").select(*kept, F.col("found.words").alias("words"), whole.alias("log_likelihood"))
