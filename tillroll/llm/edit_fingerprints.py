"""Fingerprints that stay alike when a text is edited.

A random walk reads a text character by character: a shared table of coin flips,
one for every step and character, decides whether to stay or to move on. Two
texts with common passages fall into step with each other again after an edit,
so the number of edits between them shows as the number of steps at which they
read different things. The fingerprint keeps what is read at a fixed sample of
the steps. Long texts take several walks, which start at places that the text
around them chooses: an edit moves these places along with the text, and so
disturbs no walk but its own. Texts with equal samples in one of several bands are candidates, and
the share of equal samples over the whole fingerprint confirms them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.cells import pair_cells

#: Sampled steps; each gives one byte, two hexadecimal digits.
SAMPLES = 128
BANDS = 32
#: A walk starts where the hash of 16 characters is the largest among so many places on both sides.
APART = 2048
#: Steps with coin flips of their own; longer walks use them again.
STEPS = 1 << 15
#: Characters walked at once.
BATCH = 4_000_000
LARGEST_BUCKET = 2048


@functools.cache
def coin_flips() -> np.ndarray:
    """0 or 1 for every step and character class; class 0, the end of a text, never moves on."""
    flips = np.random.default_rng(11).integers(0, 2, (STEPS, 256), np.uint8)
    flips[:, 0] = 0
    return flips


@functools.cache
def sample_marks() -> list[np.ndarray]:
    """For each sample, steps from which the largest below a text's number of steps is taken.

    Every step is equally likely, and texts of nearly the same length nearly always share it.
    """
    draw, marks = np.random.default_rng(13), []
    for _ in range(SAMPLES):
        chain = [1 << 44]
        while chain[-1]:
            chain.append(int(draw.integers(0, chain[-1])))
        marks.append(np.array(chain[::-1]))
    return marks


def _sampled_steps(sizes: np.ndarray) -> np.ndarray:
    """One row of sampled steps for each text size."""
    return np.stack([x[np.maximum(np.searchsorted(x, 2 * sizes) - 1, 0)] for x in sample_marks()], axis=1)


def _walk_starts(text: np.ndarray) -> list[int]:
    """Where the walks through a text start: at 0, and at places that only the characters around them choose."""
    if len(text) < 2 * APART + 16:
        return [0]
    mixed = text * np.uint32(2654435761)
    for k in (1, 2, 4, 8):
        mixed = (mixed[:-k] ^ mixed[:-k] >> 15) * np.uint32(2246822519) + mixed[k:]
    mixed = (mixed ^ mixed >> 15) * np.uint32(3266489917)
    mixed ^= mixed >> 16
    blocks = mixed[: len(mixed) // APART * APART].reshape(-1, APART)
    largest = (blocks.argmax(axis=1) + APART * np.arange(len(blocks))).tolist()
    inside = (k for k in largest if APART <= k < len(mixed) - APART)
    return [0, *(k for k in inside if mixed[k - APART : k].max() < mixed[k] >= mixed[k + 1 : k + 1 + APART].max())]


def _walk(texts: list[str]) -> np.ndarray:
    """Samples of each text, one row of bytes per text."""
    points = [np.frombuffer(x.encode("utf-32-le", "surrogatepass"), np.uint32) for x in texts]
    sizes = np.array([len(x) for x in points])
    pieces, lengths, first_walk = [], [], []
    for text in points:
        first_walk.append(len(lengths))
        for piece in np.split(text, _walk_starts(text)[1:]):
            pieces += [piece, np.zeros(1, np.uint32)]
            lengths.append(len(piece))
    flat, lengths = np.concatenate(pieces), np.array(lengths)
    starts = np.cumsum(lengths + 1) - lengths - 1
    kinds = np.where(flat == 0, 0, flat * np.uint32(2654435761) >> 24 | 1).astype(np.uint8)
    # What a step reads: its character and the next one, as one byte.
    mixed = (flat * np.uint32(31) + np.append(flat[1:], np.uint32(0))) * np.uint32(2246822519)
    read = np.where(kinds == 0, 0, mixed >> 24).astype(np.uint8)

    # Long walks come first, so that those still under way are always in front.
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    at = starts[order]
    # A sampled step of the whole text names the walk, and one of that walk's own steps is read.
    before = np.cumsum(lengths) - lengths
    walk = np.searchsorted(before, before[first_walk][:, None] + _sampled_steps(sizes) // 2, "right") - 1
    walk[sizes == 0] = np.array(first_walk)[sizes == 0, None]
    lane = place[walk].ravel()
    step = _sampled_steps(lengths)[walk, np.arange(SAMPLES)].ravel()
    by_step = np.argsort(step, kind="stable")
    last = 2 * int(lengths.max())
    bounds = np.searchsorted(step[by_step], np.arange(last + 2))
    under_way = np.searchsorted(-2 * lengths[order], -np.arange(last + 1), "left")
    found, flips = np.zeros(step.size, np.uint8), coin_flips()
    for k in range(last):
        now = by_step[bounds[k] : bounds[k + 1]]
        if len(now):
            found[now] = read[at[lane[now]]]
        front = at[: under_way[k]]
        front += flips[k % STEPS][kinds[front]]
    return found.reshape(len(texts), SAMPLES)


def text_fingerprints(texts: Iterable[str | None]) -> list[str]:
    """Fingerprints of whole texts as hexadecimal digits; null counts as empty."""
    found: list[str] = []
    batch: list[str] = []
    size = 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size > BATCH:
            found += [x.tobytes().hex() for x in _walk(batch)]
            batch, size = [], 0
    return found + [x.tobytes().hex() for x in _walk(batch)] if batch else found


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text. Equal texts have equal fingerprints; null and empty texts too."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(x.as_py() for x in texts), pa.string())

    return of(text)


def _samples(prints: pa.Array) -> np.ndarray:
    """Fingerprints as rows of sampled bytes."""
    return np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8).reshape(-1, SAMPLES)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1: about the share of text left unedited."""

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_samples(a) == _samples(b)).mean(axis=1))

    return of(left, right)


def similar_texts(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs a < b of distinct fingerprints with a likeness of at least `least`: a, b, likeness.

    `prints` has a column fingerprint; repeated and null ones count once and not
    at all. Only fingerprints with an equal band are compared.
    """
    digits = 2 * SAMPLES // BANDS
    bands = F.array(*[F.concat(F.lit(f"{k}:"), F.substring("fingerprint", 1 + k * digits, digits)) for k in range(BANDS)])
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    cells = pair_cells(distinct.select(F.explode(bands).alias("key"), F.col("fingerprint").alias("value")), LARGEST_BUCKET)
    kind = pa.struct([("a", pa.string()), ("b", pa.string()), ("likeness", pa.float64())])

    @F.arrow_udf("array<struct<a:string, b:string, likeness:double>>")
    def confirm(lists: pa.Array) -> pa.Array:
        found = []
        for members in lists:
            names = sorted(members.as_py())
            samples = _samples(pa.array(names))
            alike = ((k, (samples[k + 1 :] == samples[k]).mean(axis=1)) for k in range(len(names) - 1))
            found.append([
                {"a": names[k], "b": names[k + 1 + x], "likeness": float(share[x])}
                for k, share in alike
                for x in np.flatnonzero(share >= least)
            ])
        return pa.array(found, pa.list_(kind))

    return cells.select(F.explode(confirm("members")).alias("pair")).select("pair.*").distinct()
