"""Pack documents into training sequences of a fixed length, with as little padding as can be.

The plan needs only how many pieces there are of each length, at most one count
per possible length, however many documents there are. It takes the longest
pieces first and looks in an index of what is left for one, two or three
lengths that fill the gap exactly; where there are none, the longest piece that
fits goes in and the search goes on for the rest. Each combination is used as
often as its pieces last. Spark then numbers the pieces within each length and
every piece finds its place by its number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.chunks import ChunkEncoder
from tillroll.llm.vocabulary import library_encoder

#: Pieces of one length that are numbered together.
GROUP_ROWS = 50_000
PIECES = "array<struct<piece:int, start:bigint, length:bigint, ids_crc32:bigint>>"


def token_pieces(text: Column, vocabulary: str, end_id: int = 1, capacity: int = 4096) -> Column:
    """Each text's ids and `end_id`, cut into pieces of at most `capacity` ids.

    Only longer documents are cut. A piece has its number, the ids before it,
    its length and the CRC-32 of its ids as little-endian unsigned 32-bit
    integers. A null or empty text is the end id alone.
    """

    def cut(texts: pa.Array, encoder: ChunkEncoder) -> pa.Array:
        end = np.array([end_id], np.uint32)
        sizes, rows = [0], []
        for text in texts:
            ids = np.concatenate([encoder.ids(text.as_py()), end])
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append((piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
            sizes.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        kinds = {"piece": np.int32, "start": np.int64, "length": np.int64, "ids_crc32": np.int64}
        values = pa.StructArray.from_arrays(
            [pa.array(x.astype(kind)) for x, kind in zip(columns, kinds.values(), strict=True)], list(kinds)
        )
        return pa.ListArray.from_arrays(pa.array(np.array(sizes, np.int32)), values)

    @F.arrow_udf(PIECES)
    def pieces_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = library_encoder(vocabulary)
        try:
            for texts in batches:
                yield cut(texts, encoder)
        finally:
            encoder.forget()

    return pieces_of(text)


def _exact_fill(available: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to `gap`, long ones first."""
    if available[gap]:
        return [gap]
    pairs = np.flatnonzero(available[1:gap] & available[gap - 1 : 0 : -1])
    if len(pairs):
        return [gap - 1 - int(pairs[0]), int(pairs[0]) + 1]
    for first in np.flatnonzero(available[:gap])[::-1]:
        rest = gap - int(first)
        if 3 * first < gap:
            break
        pairs = np.flatnonzero(available[1:rest] & available[rest - 1 : 0 : -1])
        if len(pairs):
            return [int(first), rest - 1 - int(pairs[0]), int(pairs[0]) + 1]
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences are filled with each; all pieces are used."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        taken, gap = [longest], capacity - longest
        left[longest] -= 1  # so that a length with one piece isn't taken twice
        while gap:
            fill = _exact_fill(left > 0, gap)
            if fill and all(left[x] >= n for x, n in Counter(fill).items()):
                taken, gap = taken + fill, 0
            else:
                fitting = np.flatnonzero(left[1 : gap + 1])
                if not len(fitting):
                    break
                fill = [int(fitting[-1]) + 1]
                taken, gap = taken + fill, gap - fill[0]
            for x in fill:
                left[x] -= 1
        for x in taken:
            left[x] += 1
        times = min(int(left[x]) // n for x, n in Counter(taken).items())
        for x in taken:
            left[x] -= times
        plan.append((taken, times))


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to pieces; `length` (1 to `capacity`) is the only column that is read.

    Places in a sequence are gapless from 0. Pieces of equal length, repeated
    rows too, may take each other's places. An empty table stays empty.
    `pieces` is read three times and has to give the same rows: pass a written table.
    """
    counts = {x["length"]: x["count"] for x in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_sequences(counts, capacity)

    # For each length, runs of piece numbers that go to sequences in a row at the same offset.
    runs: list[tuple[int, int, int]] = []
    used: Counter[int] = Counter()
    sequences = 0
    for taken, times in plan:
        offset = 0
        for length in taken:
            runs.append((length << 48 | used[length], sequences - used[length], offset))
            used[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)

    @F.arrow_udf("struct<sequence_id:bigint, offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy(zero_copy_only=False)
        run = table[np.searchsorted(table[:, 0], lengths.to_numpy(zero_copy_only=False) << 48 | number, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 1] + number), pa.array(run[:, 2])], ["sequence_id", "offset"])

    # Pieces of one length may be a third of all: they are numbered in groups, after those before them.
    groups = max(1, sum(counts.values()) // GROUP_ROWS)
    row = F.struct(*[F.col(f"`{x}`") for x in pieces.columns])
    rows = pieces.select(row.alias("row"), F.col("length").cast("long").alias("length"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.to_json("row")), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("length", "part").orderBy("row")
    numbered = rows.withColumn("number", F.row_number().over(within) - 1).join(bases, ["length", "part"])
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("base")))
    return placed.select("row.*", "place.sequence_id", "place.offset")
