"""Exact top-k search by inner product over a bit-sliced index.

Vectors are integers. The index keeps, for each dimension, one bitmap per bit of
its values over a block of rows. A query's scores come out as bitmaps too: every
1 bit of its weights adds the dimension's bitmaps at the right place, with
adders made of bitmap operations that handle all rows at once. The best rows are
then picked from the highest score bit downward, without writing any score out,
and only for rows on the edge do ties need the row ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of the index, and queries that meet a block at once.
BLOCK_ROWS, BATCH_QUERIES = 16_384, 256


def quantised(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null for a vector that is or holds null or a non-finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("bigint"))
    return F.when(F.forall(vector, finite), whole)


@dataclass
class BitSlices:
    """Bitmaps of a block of integer vectors: slices[d][b] has bit b of dimension d, less its smallest value."""

    ids: np.ndarray
    slices: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlices:
        order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
        ids, vectors = ids[order], vectors[order]
        least = vectors.min(axis=0)
        raised = (vectors - least).astype(np.uint64)
        width = max(1, int(raised.max()).bit_length())
        padded = np.zeros((vectors.shape[1], width, -(-len(ids) // 64) * 64), np.uint8)
        for bit in range(width):
            padded[:, bit, : len(ids)] = (raised >> np.uint64(bit) & np.uint64(1)).T
        return cls(ids, np.packbits(padded, axis=2, bitorder="little").view("<u8"), least)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the inner products, lowest bit first, all raised by the same amount.

        A negative weight adds the complement of a dimension instead.
        """
        waiting: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        signed = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        for shift in range(int(size.max()).bit_length() if len(size) else 0):
            picked = signed[(size >> shift & 1).astype(bool)]
            for bit in range(picked.shape[1]):
                waiting.setdefault(shift + bit, []).append(picked[:, bit])
        result, place = [], 0
        while waiting:
            layer = np.concatenate(waiting.pop(place, [np.zeros((0, self.slices.shape[2]), np.uint64)]))
            carried = []
            while len(layer) > 1:  # three bitmaps of one place make one of it and one of the next
                if len(layer) == 2:
                    layer, carry = (layer[:1] ^ layer[1:]), layer[:1] & layer[1:]
                else:
                    n = len(layer) // 3
                    a, b, c = layer[:n], layer[n : 2 * n], layer[2 * n : 3 * n]
                    either = a ^ b
                    carry = a & b | either & c
                    layer = np.concatenate([either ^ c, layer[3 * n :]])
                carried.append(carry)
            if carried:
                waiting.setdefault(place + 1, []).extend(carried)
            result.append(layer[0] if len(layer) else np.zeros(self.slices.shape[2], np.uint64))
            place += 1
        return result

    def best(self, query: np.ndarray, k: int, own: int | None = None) -> np.ndarray:
        """Rows of the k largest inner products, ties to the smaller id; `own` is left out."""
        n = len(self.ids)
        there = np.ones(n, np.uint8)
        if own is not None:
            there[self.ids == own] = 0
        tied = np.zeros(self.slices.shape[2] * 64, np.uint8)
        tied[:n] = there
        tied = np.packbits(tied, bitorder="little").view("<u8")
        sure = np.zeros_like(tied)
        for bits in reversed(self.scores(query)):
            higher = sure | tied & bits
            count = int(np.bitwise_count(higher).sum())
            if count > k:
                tied = tied & bits
            else:
                sure, tied = higher, tied & ~bits
                if count == k:
                    break
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")[:n]) for x in (sure, tied)]
        return np.concatenate([rows[0], rows[1][: k - len(rows[0])]])


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (id, vector) in blocks of about `size`: one row per block with its number, ids and values."""
    count = max(1, -(-rows.count() // size))
    number = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)
    return rows.groupBy(number).agg(F.collect_list(F.struct("id", "vector")).alias(f"{name}_rows"))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k candidates with the largest inner products: query_id, rank (from 1), id, score.

    Both tables have columns id (long) and vector (array<bigint>), all of one
    length. Ties go to the smaller id. A candidate with a query's own id isn't its
    result. Rows with a null in either column take no part; repeated candidates
    are separate results. With fewer than k candidates all come out.
    """
    whole = "id is not null and vector is not null"
    index = _blocks(candidates.select("id", "vector").where(whole), BLOCK_ROWS, "block")
    asked = _blocks(queries.select("id", "vector").where(whole), BATCH_QUERIES, "batch")
    # Every batch of queries goes to every block of the index: blocks meet, never single rows.
    blocks = index.select("block")
    total = blocks.agg(F.max("block")).first()[0]
    if total is None:
        total = -1
    sent = asked.select(F.explode(F.sequence(F.lit(0), F.lit(max(total, 0)))).alias("block"), "batch_rows")

    @F.arrow_udf("array<struct<query_id:bigint, id:bigint, score:bigint>>")
    def search(blocks: pa.Array, batches: pa.Array) -> pa.Array:
        found = []
        for block, batch in zip(blocks, batches, strict=True):
            (ids, vectors), (query_ids, weights) = map(_arrays, (block, batch))
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            index = BitSlices.of(ids, vectors)
            rows = []
            for own, query in zip(query_ids, weights, strict=True):
                best = index.best(query, k, own)
                scores = vectors[best] @ query
                rows += [{"query_id": own, "id": x, "score": y} for x, y in zip(ids[best].tolist(), scores.tolist(), strict=True)]
            found.append(rows)
        kind = pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        return pa.array(found, pa.list_(kind))

    # Spark takes a batch's size for that of all its copies, and would gather these on the driver to broadcast them.
    near = sent.hint("merge").join(index, "block").select(F.explode(search("block_rows", "batch_rows")).alias("hit")).select("hit.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _arrays(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a list of (id, vector)."""
    ids, vectors = rows.values.field("id"), rows.values.field("vector")
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)
