"""Mine hard negatives: rows of another label that score close to an anchor's own positives.

Anchors are clustered by angle. In each block of candidates a cluster has one
list, sorted by the largest inner product that any of its members could have with
a candidate: the candidate lies at least as far from a member as from the
centroid, less the cluster's width. All members walk down this list together, and
each stops once no candidate further down can change its result. Blocks are
merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import run_folder

#: Candidates in a block, anchors that meet a block at once, anchors in a cluster on average, and steps of a walk.
BLOCK_ROWS, SHELF_ANCHORS, CLUSTER_ANCHORS, STEP = 8192, 2048, 64, 1024
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
NOTHING = np.iinfo(np.int64).min


def clusters(directions: np.ndarray, turns: int = 4) -> np.ndarray:
    """Cluster number of each unit vector, by a few rounds of spherical k-means."""
    count = max(1, len(directions) // CLUSTER_ANCHORS)
    centres = directions[:: max(1, len(directions) // count)][:count]
    for _ in range(turns):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return np.argmax(directions @ centres.T, axis=1)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; a zero vector has direction zero."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def walk(
    members: np.ndarray,
    candidates: np.ndarray,
    allowed: np.ndarray,
    asked_by: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """For each question the k allowed candidates with the highest score from low to high, ties to earlier rows.

    Question q is of member asked_by[q]; allowed has a row for each member and a
    column for each candidate. Returns rows of candidates (-1: none) and scores.
    """
    directions, lengths = _unit(members.astype(np.float64))
    towards, sizes = _unit(candidates.astype(np.float64))
    centre = directions.sum(axis=0)
    centre /= np.linalg.norm(centre) or 1
    width = np.arccos(np.clip(directions @ centre, -1, 1)).max()
    apart = np.arccos(np.clip(towards @ centre, -1, 1))
    most = sizes * np.cos(np.maximum(0, apart - width))
    order = np.argsort(-most, kind="stable")
    largest = float(np.abs(members).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * members.shape[1]
    kind = np.float64 if largest < EXACT else np.int64
    members, candidates = members.astype(kind), candidates.astype(kind)
    rows = np.full((len(asked_by), k), -1)
    scores = np.full((len(asked_by), k), NOTHING)
    open_questions = np.arange(len(asked_by))
    for at in range(0, len(order), STEP):
        # No candidate from here on scores higher; a little room covers rounding.
        limit = most[order[at]] * lengths[asked_by[open_questions]] * (1 + 1e-9) + 1e-3
        open_questions = open_questions[(scores[open_questions, -1] <= limit) & (low[open_questions] <= limit)]
        if not len(open_questions):
            break
        part = order[at : at + STEP]
        asking, place = np.unique(asked_by[open_questions], return_inverse=True)
        score = (members[asking] @ candidates[part].T).astype(np.int64)
        score[~allowed[np.ix_(asking, part)]] = NOTHING
        found = score[place]
        least = np.maximum(np.maximum(low[open_questions], scores[open_questions, -1]), NOTHING + 1)
        fits = (found >= least[:, None]) & (found <= high[open_questions, None])
        for q in np.flatnonzero(fits.any(axis=1)):
            new, question = np.flatnonzero(fits[q]), open_questions[q]
            all_rows = np.concatenate([rows[question], part[new]])
            all_scores = np.concatenate([scores[question], found[q, new]])
            best = np.lexsort((all_rows, ~all_scores))[:k]
            rows[question], scores[question] = all_rows[best], all_scores[best]
    return rows, scores


def _rows(values: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a list of rows."""
    rows = values.values
    vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False)
    return rows.field("id").to_numpy(), rows.field("label").to_numpy(), vectors.reshape(len(rows), len(vectors) // max(1, len(rows)))


def _in_blocks(rows: DataFrame, columns: list[str], size: int, name: str) -> tuple[DataFrame, int]:
    """Rows sorted by id in arrays of about `size`, and the number of arrays."""
    count = max(1, -(-rows.count() // size))
    number = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)
    return rows.groupBy(number).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(f"{name}_rows")), count


def best_in_ranges(anchors: DataFrame, blocks: DataFrame, block_count: int, k: int, same_label: bool) -> DataFrame:
    """The k best candidates for every range of every anchor: anchor_id, range (its number), rank, id, score.

    `anchors` has id, label, vector and ranges, an array of (low, high); `blocks`
    has the candidates. They have the anchor's label or, if not `same_label`, another.
    """
    shelves, shelf_count = _in_blocks(anchors, ["id", "label", "vector", "ranges"], SHELF_ANCHORS, "shelf")
    numbers = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    tasks = min(block_count * shelf_count, 20_000)
    to_shelves = blocks.select("block", "block_rows", numbers(shelf_count, "shelf")).repartition(tasks, "block", "shelf")
    to_blocks = shelves.select("shelf", "shelf_rows", numbers(block_count, "block")).repartition(tasks, "block", "shelf")
    # Spark takes a shelf's size for that of all its copies, and would gather these on the driver to broadcast them.
    near = to_shelves.join(to_blocks.hint("merge"), ["block", "shelf"])

    @F.arrow_udf("array<struct<anchor_id:bigint, range:int, id:bigint, score:bigint>>")
    def search(block_rows: pa.Array, shelf_rows: pa.Array) -> pa.Array:
        result = []
        for block, shelf in zip(block_rows, shelf_rows, strict=True):
            (ids, labels, vectors), (own_ids, own_labels, members) = _rows(block), _rows(shelf)
            ranges = shelf.values.field("ranges")
            counts = np.diff(ranges.offsets.to_numpy())
            asked_by = np.repeat(np.arange(len(own_ids)), counts)
            number = np.arange(len(asked_by)) - np.repeat(np.cumsum(counts) - counts, counts)
            low, high = (ranges.flatten().field(x).to_numpy() for x in ("low", "high"))
            cluster, found = clusters(_unit(members.astype(np.float64))[0]), []
            for one in np.unique(cluster):
                mine = np.flatnonzero(cluster == one)
                asks = np.flatnonzero(cluster[asked_by] == one)
                allowed = (own_labels[mine, None] == labels[None]) == same_label
                allowed &= own_ids[mine, None] != ids[None]
                rows, scores = walk(members[mine], vectors, allowed, np.searchsorted(mine, asked_by[asks]), low[asks], high[asks], k)
                at = rows >= 0
                ask = np.repeat(asks, at.sum(axis=1))
                parts = own_ids[asked_by[ask]], number[ask], ids[rows[at]], scores[at]
                found += zip(*[x.tolist() for x in parts], strict=True)
            result.append([dict(zip(("anchor_id", "range", "id", "score"), x, strict=True)) for x in found])
        kind = pa.struct([("anchor_id", pa.int64()), ("range", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
        return pa.array(result, pa.list_(kind))

    hits = near.select(F.explode(search("block_rows", "shelf_rows")).alias("hit")).select("hit.*")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and positive the best rows of other labels whose score is a given share of the positive's.

    `rows` has id (long), label (int) and vector (array<bigint>). Scores are inner
    products; higher ones come first, ties go to the smaller id. An anchor's
    positives are its first `positives` other rows of the same label. Negatives
    score from share[0] to share[1] per cent of a positive, so a positive with a
    negative score has none.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Rows with a null in any column take no part, nor do those whose
    vector has another length than most. Of rows that share an id, the one with the
    smallest label and vector counts. Scores must stay below 2 ** 62. Other columns
    are not read.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "hard_negatives")
    whole = rows.select("id", "label", "vector").where("id is not null and label is not null and vector is not null")
    once = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    once.withColumn("anchor", is_anchor).write.parquet(f"{folder}/rows")
    table = spark.read.parquet(f"{folder}/rows")
    usual = table.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    table = table.where(F.size("vector") == (usual["n"] if usual else 0))
    blocks, count = _in_blocks(table.select("id", "label", "vector"), ["id", "label", "vector"], BLOCK_ROWS, "block")
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    anchors = table.where("anchor").select("id", "label", "vector")
    span = lambda low, high: F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
    everything = anchors.withColumn("ranges", F.array(span(F.lit(-(1 << 62)), F.lit(1 << 62))))
    best_in_ranges(everything, blocks, count, positives, same_label=True).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives").select(
        "anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Whole numbers from share[0] to share[1] per cent of the score, both included.
    low = F.expr(f"(positive_score * {share[0]} + pmod(-positive_score * {share[0]}, 100)) div 100")
    high = F.expr(f"(positive_score * {share[1]} - pmod(positive_score * {share[1]}, 100)) div 100")
    bounds = span(low, high)
    asked = found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("range", bounds.alias("span")))).alias("spans"))
    anchors = anchors.join(asked.select("id", F.col("spans.span").alias("ranges")), "id")
    hits = best_in_ranges(anchors, blocks, count, negatives, same_label=False)
    return hits.join(found, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
