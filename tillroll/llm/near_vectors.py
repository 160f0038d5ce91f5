"""Group vectors whose cosine reaches a threshold, with inverted lists and product quantisation.

Every vector belongs to the list of its nearest centroid and is kept there as a
short code: its residual is cut into parts, each named by the nearest of 256
typical ones. A vector also visits the lists that its partners may be in. There,
distances to all codes are sums of looked-up values; what a code may be off by is
known, so no partner is passed over, and the cosine of those left is computed exactly.

Which lists to visit follows from geometry: if two vectors at most r apart lie on
different sides of the plane halfway between two centroids, one of them is within
r / 2 of the plane. So it is enough that every vector visits the lists behind planes
that near, and no pair is lost. When two lists meet, the distances of two partners to
the plane add up to r at most, so most pairs of well separated lists need no look at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.session import run_folder

#: Vectors that the centroids and typical parts are learned from, and the most lists there are.
SAMPLE, MOST_LISTS = 16_384, 1024
#: Vectors in a list on average, and about the most of a list that are compared at once.
LIST_ROWS, PART_ROWS = 4096, 4096
PARTS, TYPICAL = 8, 256
STEP, PAIRS = 128, 32_768


def k_means(rows: np.ndarray, count: int, turns: int = 8) -> np.ndarray:
    """Centroids of the rows; fewer than `count` if there are fewer different rows."""
    different = np.unique(rows, axis=0)
    centres = different[np.random.default_rng(1).permutation(len(different))[:count]]
    for _ in range(turns):
        nearest = nearest_of(rows, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_of(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centroid nearest to each row."""
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


@dataclass
class Quantiser:
    """List centroids, and the typical parts of what vectors differ from them by."""

    centres: np.ndarray
    parts: list[np.ndarray]

    @classmethod
    def of(cls, sample: np.ndarray, lists: int) -> Quantiser:
        """Learn from unit vectors."""
        centres = k_means(sample, lists)
        rest = sample - centres[nearest_of(sample, centres)]
        return cls(centres, [k_means(x, TYPICAL) for x in np.array_split(rest, PARTS, axis=1) if x.shape[1]])

    def split(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.split(rows, np.cumsum([x.shape[1] for x in self.parts])[:-1], axis=1)

    def lists(self, rows: np.ndarray, apart: float) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own list, and a table of the lists that it visits for partners at most `apart` away."""
        to_all = (self.centres**2).sum(axis=1) - 2 * rows @ self.centres.T
        own = np.argmin(to_all, axis=1)
        square = (self.centres**2).sum(axis=1)
        between = np.sqrt(np.maximum(0, square[:, None] + square - 2 * self.centres @ self.centres.T))[own]
        # Twice the distance to the plane, times that between the centroids.
        behind = to_all - to_all[np.arange(len(rows)), own][:, None]
        return own, behind <= between * apart * (1 + 1e-9) + 1e-9

    def behind(self, rows: np.ndarray, own: int, other: int) -> np.ndarray:
        """Distance of rows of one list to the plane halfway to another, times that between the centroids."""
        here, there = self.centres[own], self.centres[other]
        return (there @ there - here @ here) / 2 - rows @ (there - here)

    def codes(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's code, and how far it is from what the code stands for."""
        rest = self.split(rows - self.centres[own])
        codes = np.stack([nearest_of(x, y) for x, y in zip(rest, self.parts, strict=True)], axis=1)
        off = sum(((x - y[c]) ** 2).sum(axis=1) for x, y, c in zip(rest, self.parts, codes.T, strict=True))
        return codes.astype(np.uint8), np.sqrt(off)

    def squared_distances(self, rows: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """From what each code of one list stands for to each row, summed from tables.

        A table has one line for each typical part, so that a look-up copies a whole line.
        """
        total = np.zeros((len(codes), len(rows)), np.float32)
        for x, y, code in zip(self.split(rows - self.centres[centre]), self.parts, codes.T, strict=True):
            table = (y**2).sum(axis=1)[:, None] - 2 * y @ x.T + (x**2).sum(axis=1)
            total += table.astype(np.float32)[code]
        return total


def _joined(hits: np.ndarray) -> list[tuple[int, int]]:
    """Rows and columns of hits that connect all that the hits connect, one fewer than there are of them."""
    links, seen_rows, seen_columns = [], np.zeros(hits.shape[0], bool), np.zeros(hits.shape[1], bool)
    for first in np.flatnonzero(hits.any(axis=1)):
        if seen_rows[first]:
            continue
        seen_rows[first], edge = True, [int(first)]
        while edge:
            row = edge.pop()
            new = np.flatnonzero(hits[row] & ~seen_columns)
            seen_columns[new] = True
            links += [(row, x) for x in new.tolist()]
            for column in new.tolist():
                more = np.flatnonzero(hits[:, column] & ~seen_rows)
                seen_rows[more] = True
                links += [(x, column) for x in more.tolist()]
                edge += more.tolist()
    return links


def _partners(
    model: Quantiser, lists: tuple[int, int], left: pa.StructArray, right: pa.StructArray, same: bool, cosine: float
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Compare rows of one list with those of another, or with themselves: (node, partners) and links that connect them.

    A pair is compared if its distances to the plane between the lists add up to no more than partners are apart.
    """
    read = lambda rows, name: rows.field(name).to_numpy(zero_copy_only=False)
    ids, other_ids, copies, other_copies = read(left, "node"), read(right, "node"), read(left, "copies"), read(right, "copies")
    own, others = _unit(left.field("vector")), _unit(right.field("vector"))
    codes = np.frombuffer(b"".join(right.field("code").to_pylist()), np.uint8).reshape(len(right), -1)
    apart = np.sqrt(2 - 2 * cosine)
    room = (apart + read(right, "off")) * (1 + 1e-4) + 1e-4
    behind, others_behind = model.behind(own, *lists), model.behind(others, *reversed(lists))
    most = np.linalg.norm(model.centres[lists[0]] - model.centres[lists[1]]) * apart * (1 + 1e-9) + 1e-9
    rows, nearest = np.argsort(behind), np.argsort(others_behind)
    hits = np.zeros((len(own), len(others)), bool)
    partners, other_partners = np.zeros(len(own), np.int64), np.zeros(len(others), np.int64)
    for at in range(0, len(rows), STEP):
        some = rows[at : at + STEP]
        columns = nearest[: np.searchsorted(others_behind[nearest], most - behind[some[0]], "right")]
        near = model.squared_distances(own[some], lists[1], codes[columns]) <= room[columns, None] ** 2
        column, row = np.divmod(np.flatnonzero(near), len(some))
        for first in range(0, len(row), PAIRS):
            a, b = some[row[first : first + PAIRS]], columns[column[first : first + PAIRS]]
            alike = (ids[a] != other_ids[b]) & (np.einsum("ij,ij->i", own[a], others[b]) >= cosine)
            a, b = a[alike], b[alike]
            hits[a, b] = True
            np.add.at(partners, a, other_copies[b])
            np.add.at(other_partners, b, copies[a])
    counts = list(zip(ids.tolist(), partners.tolist(), strict=True))
    if not same:
        counts += zip(other_ids.tolist(), other_partners.tolist(), strict=True)
    return [x for x in counts if x[1]], [(int(ids[a]), int(other_ids[b])) for a, b in _joined(hits)]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placed(nodes: DataFrame, cosine: float) -> tuple[DataFrame, Quantiser]:
    """Nodes with their list, lists to visit and code, and the quantiser."""
    lists = min(MOST_LISTS, max(1, nodes.count() // LIST_ROWS))
    sample = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    model = Quantiser.of(_unit(sample), lists)
    apart = float(np.sqrt(2 - 2 * cosine))

    @F.arrow_udf("struct<home:int, visits:array<int>, code:binary, off:double>")
    def place(vectors: pa.Array) -> pa.Array:
        rows = _unit(vectors)
        home, visits = model.lists(rows, apart)
        codes, off = model.codes(rows, home)
        parts = [
            pa.array(home.astype(np.int32)),
            pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32)), pa.array(np.nonzero(visits)[1].astype(np.int32))
            ),
            pa.array([x.tobytes() for x in codes], pa.binary()),
            pa.array(off),
        ]
        return pa.StructArray.from_arrays(parts, ["home", "visits", "code", "off"])

    return nodes.select("node", "copies", "vector", place("vector").alias("place")).select("node", "copies", "vector", "place.*"), model


def _meetings(placed: DataFrame, folder: str) -> DataFrame:
    """Arrays of nodes that have to be compared: lists (the two lists' numbers), same, left, right.

    Lists are cut into blocks of bounded size. Every two blocks meet once, if any
    node visits the other's list; a block also meets itself.
    """
    spark = placed.sparkSession
    parts = placed.groupBy("home").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))  # one row per list
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    row = F.struct("node", "copies", "vector", "code", "off")
    block = F.struct(F.col("home").alias("list"), part.alias("part")).alias("block")
    placed.join(F.broadcast(parts), "home").groupBy(block).agg(F.collect_list(row).alias("rows")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    visits = placed.select("home", F.explode("visits").alias("visited"))
    lists = visits.select(F.least("home", "visited").alias("a"), F.greatest("home", "visited").alias("b")).distinct()
    side = lambda x: blocks.select(F.col("block.list").alias(x), F.col("block").alias(f"block_{x}"))
    pairs = lists.join(side("a"), "a").join(side("b"), "b").where("block_a <= block_b").select("block_a", "block_b")
    sent = blocks.select(F.col("block").alias("block_a"), F.col("rows").alias("left")).join(pairs, "block_a")
    met = sent.join(blocks.select(F.col("block").alias("block_b"), F.col("rows").alias("right")), "block_b")
    return met.select(F.array("block_a.list", "block_b.list").alias("lists"), (F.col("block_a") == F.col("block_b")).alias("same"), "left", "right")


def near_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and group of every vector: id, n_links, component_id, kept.

    Vectors are linked if their cosine is at least `cosine`. n_links counts the
    other rows linked with a row, component_id is the smallest id that links reach,
    and kept marks the row that has it. Equal vectors are compared once, so copies
    cost nothing.

    `vectors` has columns id (long) and vector (array of float or double). Rows
    without an id, and vectors that are null, zero, hold a null or non-finite
    component or have another length than most, are linked with nothing. Rows that
    share an id count as one place that all their links meet in.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near_vectors")
    fits = F.col("id").isNotNull() & usable(F.col("vector"))
    rows = vectors.select("id", F.when(fits, F.col("vector")).alias("vector"))
    usual = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if usual is None:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.withColumn("vector", F.when(F.size("vector") == usual["n"], F.col("vector")))
    once = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    once.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    placed, model = _placed(nodes, cosine)
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    @F.arrow_udf("struct<counts:array<struct<node:bigint, n:bigint>>, links:array<struct<a:bigint, b:bigint>>>")
    def compare(lists: pa.Array, same: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        rows = zip(lists.to_pylist(), left, right, same.to_pylist(), strict=True)
        found = [_partners(model, tuple(x), y.values, z.values, one, cosine) for x, y, z, one in rows]
        return pa.array(
            [{"counts": [{"node": k, "n": n} for k, n in x], "links": [{"a": a, "b": b} for a, b in y]} for x, y in found],
            pa.struct([
                ("counts", pa.list_(pa.struct([("node", pa.int64()), ("n", pa.int64())]))),
                ("links", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
            ]),
        )

    pairs = _meetings(placed, folder)
    pairs.select(compare("lists", "same", "left", "right").alias("found")).select("found.*").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    counts = found.select(F.explode("counts").alias("x")).groupBy("x.node").agg(F.sum("x.n").alias("others"))
    groups = components(found.select(F.explode("links").alias("x")).select("x.*"))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    component = F.coalesce("component_id", "id")
    hashed = lambda table: table.withColumn("hash", F.xxhash64("vector"))  # sorting by it first spares comparing whole vectors
    return hashed(rows).join(hashed(known), ["hash", "vector"], "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
