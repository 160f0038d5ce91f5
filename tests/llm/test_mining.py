"""Repetitions, hard negatives and near vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives, near_vectors, similar_vectors
from tillroll.llm.periodic_runs import collapse, find_runs, repetitions


def runs_by_trial(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every period compared with every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((*x, y) for x, y in found.items()), key=lambda x: (x[0], x[2]))


def test_runs_are_those_of_a_trial_of_all_periods():
    draw = random.Random(3)
    total = 0
    for _ in range(1500):
        signs, words = draw.choice([1, 2, 3, 5, 50]), []
        made_up = lambda n: [b"%d" % draw.randrange(signs) for _ in range(n)]
        while len(words) < draw.choice([30, 100, 250]):
            kind = draw.randrange(3)
            if kind == 0:
                words += made_up(draw.randrange(1, 20))
            elif kind == 1:
                words += (made_up(draw.randrange(1, 12)) * 90)[: draw.randrange(1, 90)]
            elif words:
                at = draw.randrange(len(words))
                words += words[at : at + draw.randrange(1, 40)] * draw.randrange(1, 4)
        expected = runs_by_trial(words)
        assert find_runs(words) == expected
        total += len(expected)
    assert total > 1000


def test_collapsed_texts(spark):
    texts = [None, "", " a\n", "x " * 23, "x " * 24, "start " + "one two " * 20_000 + "end", "é " * 30]
    table = spark.createDataFrame([(x, 1) for x in texts], "text string, runs int")
    found = [x["found"] for x in table.select(repetitions(F.col("text")).alias("found")).collect()]
    assert [x["n_words"] for x in found] == [0, 0, 1, 23, 24, 40_002, 30]
    assert [x["kept"] for x in found] == ["", "", "a", " ".join("x" * 23), "x", "start one two end", "é"]
    assert [tuple(y) for y in found[5]["runs"]] == [(1, 40_000, 2)]
    assert collapse("b " + "a b " * 12)[1] == [(0, 25, 2)]


def negatives_by_trial(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    found = set()
    for own, label, vector in rows:
        if own not in anchors:
            continue
        others = sorted((-int(np.dot(vector, v)), k, y) for k, y, v in rows if k != own)
        for score, positive, _ in [x for x in others if x[2] == label][:5]:
            fits = [x for x in others if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            found |= {(own, positive, n, x[1], -score, -x[0]) for n, x in enumerate(fits, 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.integers(-9, 9, (4, 6))
    vectors = (centres[draw.integers(0, 4, 400)] + draw.integers(-3, 3, (400, 6))) * draw.integers(0, 4, (400, 1))
    rows = [(k, int(draw.integers(0, 3)), v.tolist()) for k, v in enumerate(vectors)]
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (50, 2, None), (950, 1, [1, 2]), rows[7], rows[50]]
    table = spark.createDataFrame([(*x, "own") for x in rows + odd], "id long, label int, vector array<bigint>, rank string")
    expected = negatives_by_trial(rows, set(range(0, 400, 10)))
    assert len(expected) > 100
    for block, shelf, cluster, step in ((8192, 2048, 64, 1024), (64, 16, 4, 8)):
        sizes = {"BLOCK_ROWS": block, "SHELF_ANCHORS": shelf, "CLUSTER_ANCHORS": cluster, "STEP": step}
        for name, value in sizes.items():
            monkeypatch.setattr(hard_negatives, name, value)
        found = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_near_vectors(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 10))
    vectors = centres[draw.integers(0, 40, 600)] + draw.normal(size=(600, 10)) * draw.choice([0, 0.15, 0.4], (600, 1))
    odd = [None, [0.0] * 10, [None] + [1.0] * 9, [float("nan")] * 10, [1.0] * 3]
    values = [x.tolist() for x in vectors] + odd
    table = spark.createDataFrame([(k + 3, x, 1) for k, x in enumerate(values)] + [(None, values[0], 1)], "id long, vector array<double>, node int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(600)
    for _ in range(600):
        after = np.minimum(group, np.where(linked, group, 600).min(axis=1))
        if (after == group).all():
            break
        group = after
    expected = {k + 3: (int(linked[k].sum()), int(group[k]) + 3, bool(group[k] == k)) for k in range(600)}
    expected |= {k + 603: (0, k + 603, True) for k in range(5)} | {None: (0, None, True)}
    assert linked.sum() > 1000
    for rows, part in ((2048, 2048), (40, 16)):
        monkeypatch.setattr(near_vectors, "LIST_ROWS", rows)
        monkeypatch.setattr(near_vectors, "PART_ROWS", part)
        found = near_vectors.near_groups(table.repartition(3)).collect()
        assert {x["id"]: (x["n_links"], x["component_id"], x["kept"]) for x in found} == expected
    assert near_vectors.near_groups(table.limit(0)).count() == 0


def test_lists_are_compared_only_near_their_plane(monkeypatch):
    angles = np.linspace(0, np.pi / 2, 600)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    model = near_vectors.Quantiser(np.eye(2), [np.linspace(-1, 1, 50)[:, None]] * 2)
    home = model.lists(vectors, 0.1)[0]
    codes, off = model.codes(vectors, home)
    ids = np.arange(600)
    ids[305] = 295  # two vectors of one id are no partners
    copies = ids % 3 + 1
    parts = [pa.array(ids), pa.array(copies), pa.array(vectors.tolist()), pa.array([x.tobytes() for x in codes]), pa.array(off)]
    rows = pa.StructArray.from_arrays(parts, ["node", "copies", "vector", "code", "off"])
    left, right = (rows.filter(pa.array(home == x)) for x in (0, 1))
    looked_up, summed = [], near_vectors.Quantiser.squared_distances
    monkeypatch.setattr(near_vectors, "STEP", 10)
    monkeypatch.setattr(near_vectors.Quantiser, "squared_distances", lambda *x: looked_up.append(len(x[1]) * len(x[3])) or summed(*x))
    cosine = float(np.cos(0.1))
    counts, links = near_vectors._partners(model, (0, 1), left, right, False, cosine)
    linked = (vectors @ vectors.T >= cosine) & (home[:, None] != home) & (ids[:, None] != ids)
    expected = [(int(k), int(n)) for k, n in zip(ids, linked @ copies, strict=True) if n]
    assert sorted(counts) == sorted(expected) and len(counts) > 70
    assert {x for link in links for x in link} == {k for k, _ in expected}
    assert linked.sum() // 2 <= sum(looked_up) < linked.sum()


def test_copies_are_matched_by_hash_first(spark):
    values = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, 0.0]), (1, [5.0, -5.0]), (4, None), (None, [0.0, 1.0])]
    found = near_vectors.near_groups(spark.createDataFrame(values, "id long, vector array<float>"))
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == [(1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (None, 0, None, True)]
    assert "Join [hash#" in found._jdf.queryExecution().executedPlan().toString()


def test_copies_of_anchors_are_not_broadcast(spark):
    rows = spark.range(40).selectExpr("id", "1 as label", "array(id, 1L) as vector")
    anchors = rows.selectExpr("*", "array(struct(-9L as low, 9999L as high)) as ranges")
    blocks, count = hard_negatives._in_blocks(rows, ["id", "label", "vector"], 8, "block")
    found = hard_negatives.best_in_ranges(anchors, blocks, count, 2, same_label=True)
    products = similar_vectors.top_products(rows, rows)
    for table in (found, products):
        assert table.count() >= 80
        assert "BroadcastHashJoin" not in table._jdf.queryExecution().executedPlan().toString()
