"""Name the language of texts with an error-correcting code.

Every language has a codeword of bits. One binary classifier per bit, over the
frequencies of letter groups, predicts whether the text's language has a 1
there. The languages' codewords are compared with all predictions at once, a
confident wrong bit weighing more than a doubtful one and a reliable classifier
more than a weak one, and the codeword with the smallest loss wins. As codewords
differ in many bits, a few wrong classifiers do no harm, and a text that lies
between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
FEATURES = 2048
#: Different texts of each language that the classifiers learn from, at most.
DOCUMENTS_PER_LANGUAGE = 400
#: Share of the second-best language's loss above which the best one is in doubt.
AMBIGUOUS = 0.8


def letter_groups(text: str) -> np.ndarray:
    """Frequencies of a whole text's groups of two and three bytes, hashed to a fixed number of features."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    twos = data[:-1] * 257 + data[1:]
    threes = twos[:-1] * 263 + data[2:]
    counts = np.bincount((twos * 2654435761 >> 16) % FEATURES, minlength=FEATURES)
    counts = counts + np.bincount((threes * 2654435761 >> 16) % FEATURES, minlength=FEATURES)
    found = np.sqrt(counts.astype(np.float32))
    return found / np.linalg.norm(found)


def codewords(languages: int, bits: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language, as far apart as the best of many random draws."""
    draw = np.random.default_rng(seed)
    tries = (np.sign(draw.random((languages, bits)) - 0.5) for _ in range(500))
    apart = lambda code: np.max(code @ code.T - 2 * bits * np.eye(languages)) + bits * np.any(np.abs(code.sum(axis=0)) == languages)
    return min(tries, key=apart)


@dataclass
class LanguageModel:
    """Learned languages with their codewords, and each bit's classifier with its reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """Weighted mean loss of every language's codeword, one row per text."""
        margins = features @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        return loss @ self.reliability

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1, and whether another language is about as near."""
        found = [(UNKNOWN, 0.0, True)] * len(texts)
        known = [k for k, text in enumerate(texts) if text and LETTER.search(text)] if self.languages else []
        if known:
            losses = self.losses(np.array([letter_groups(texts[k]) for k in known]))
            order = np.argsort(losses, axis=1, kind="stable")
            likely = np.exp(-len(self.reliability) * (losses - losses.min(axis=1, keepdims=True)))
            scores = 1 / likely.sum(axis=1)
            ranked = np.take_along_axis(losses, order, axis=1)
            doubt = ranked[:, 0] > AMBIGUOUS * ranked[:, 1] if len(self.languages) > 1 else np.zeros(len(known), bool)
            for k, best, score, unsure in zip(known, order[:, 0], scores, doubt, strict=True):
                found[k] = (self.languages[best], float(score), bool(unsure))
        return found


def _learn(features: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Logistic regressions for all bits at once, each language weighing the same."""
    code = codewords(len(languages), max(15, 4 * len(languages).bit_length()))
    target = code[labels]
    share = (1 / np.bincount(labels)[labels] / len(languages))[:, None].astype(np.float32)
    weights, bias = np.zeros((FEATURES, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    pace, before, bias_before = np.float32(30), weights, bias
    for turn in range(200):
        ahead = np.float32(turn / (turn + 3))
        at, bias_at = weights + ahead * (weights - before), bias + ahead * (bias - bias_before)
        slope = -target * share / (1 + np.exp(target * (features @ at + bias_at)))
        before, bias_before = weights, bias
        weights = (at - pace * (features.T @ slope + 1e-5 * at)).astype(np.float32)
        bias = (bias_at - slope.sum(axis=0)).astype(np.float32)
    right = ((features @ weights + bias) * target > 0).mean(axis=0)
    reliability = np.maximum(right - 0.5, 1e-3)
    return LanguageModel(languages, code, weights, bias, reliability / reliability.sum())


def train(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the text and lang columns of labelled documents.

    Of each language at most `per_language` different texts are used, chosen by their
    hash; copies of a text count once. Rows without text, letters or language teach
    nothing; without any others the model knows no language.
    """
    labelled = documents.select("text", "lang", F.xxhash64("text").alias("hash")).where("text is not null and lang is not null")
    different = labelled.select("lang", "hash").distinct()
    counts = {x["lang"]: x["count"] for x in different.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel([], *[np.zeros(0)] * 4)
    share = F.create_map(*[F.lit(x) for pair in ((k, min(1.0, 2 * per_language / n)) for k, n in counts.items()) for x in pair])
    # About twice as many texts as needed are drawn, and the first of them by hash are taken.
    drawn = labelled.where(F.pmod("hash", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    once = drawn.groupBy("lang", "hash").agg(F.first("text").alias("text"))
    chosen = once.withColumn("place", place).where(F.col("place") <= per_language)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([letter_groups(x.as_py()).tobytes() if LETTER.search(x.as_py()) else None for x in texts], pa.binary())

    rows = [x for x in chosen.select("lang", features("text").alias("features")).collect() if x["features"]]
    languages = sorted({x["lang"] for x in rows})
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)
    labels = np.array([languages.index(x["lang"]) for x in rows])
    return _learn(np.array([np.frombuffer(x["features"], np.float32) for x in rows]), labels, languages)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, score and ambiguous for each whole text.

    `und` with score 0 stands for a null text or one without letters. Rows don't
    depend on each other, and no other column is read.
    """

    @F.arrow_udf("struct<lang:string, score:double, ambiguous:boolean>")
    def of(texts: pa.Array) -> pa.Array:
        found = [x for at in range(0, len(texts), 1024) for x in model.predict(texts[at : at + 1024].to_pylist())]
        names, scores, doubts = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())],
            ["lang", "score", "ambiguous"],
        )

    return of(text)
