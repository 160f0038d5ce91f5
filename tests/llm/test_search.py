"""Near copies, repeated passages, edit fingerprints and top products against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import edit_fingerprints, repeated_passages, similar_vectors, simhash
from tillroll.llm.components import components
from tillroll.session import settings


def made_up_texts(count: int, words: int = 60) -> list[str | None]:
    """Invented texts with copies, small edits, shared passages, nulls and short rows."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    fresh = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, texts = fresh(30), [None, "", "One", "one", " \n "]
    while len(texts) < count:
        text = fresh(words)
        kind = draw.randrange(4)
        if kind == 1:
            text[10:10] = passage[: draw.randrange(18, 30)]
        elif kind == 2 and len(texts) > 10:
            text = (texts[draw.randrange(5, len(texts))]).split()
            text[draw.randrange(len(text))] = "edited"
        elif kind == 3:
            text = text[:25] + text[:25]
        texts.append("\n".join(text))
    return texts


def test_fingerprints_and_groups(spark):
    texts = made_up_texts(150, words=400) + ["One"]
    table = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {x["doc_id"]: x for x in simhash.near_copies(table).collect()}
    assert rows[0]["fingerprint"] == rows[4]["fingerprint"] == 0 and rows[4]["component_id"] == 0
    assert rows[3]["component_id"] == 2 and rows[len(texts) - 1]["component_id"] == 2
    prints = np.array([rows[k]["fingerprint"] for k in range(len(texts))], np.int64).view(np.uint64)
    group = np.arange(len(texts))
    for _ in texts:
        for k, x in enumerate(prints):
            group[k] = group[np.bitwise_count(prints ^ x) <= 4].min()
    assert [rows[k]["component_id"] for k in range(len(texts))] == group.tolist()


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(5)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(200)) for _ in range(4))
    rows = [(None, a), (3, b), (3, b), (None, b), (9, c), (4, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((x["text"], x["doc_id"]) for x in found) == sorted([(a, None), (b, 3), (c, 4), (d, None)])


def test_no_pair_of_fingerprints_is_lost():
    draw = np.random.default_rng(2)
    for count in (1, 5_000, 10**7, 10**10):
        masks = simhash.block_masks(count, 4)
        for _ in range(300):
            changed = sum(1 << int(x) for x in draw.choice(64, 4, replace=False))
            assert any(not changed & x for x in masks)


def test_crowded_keys_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 16)
    prints = [(1 << k) - 1 for k in range(63)]  # each one bit from the next
    links = simhash.near_links(spark.createDataFrame([(x,) for x in prints], "print long"), radius=1)
    assert {x["component"] for x in components(links).collect()} == {0}


def test_components_of_chains_and_empty_links(spark):
    links = [(k, k + 1) for k in range(0, 40) if k != 20] + [(7, 7), (None, 3), (1, 0)]
    found = {x["node"]: x["component"] for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 if k <= 20 else 21 for k in range(41)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_are_shuffled_once_to_find_passages_and_to_take_them_out(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "'a b' as text", "'aa' as lang", "3L as n_chars")
    with settings(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = corpus_pipeline.new_passages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[id#\w+, tie#\w+, document#", plan)


def test_repeated_passages(spark, monkeypatch):
    texts = made_up_texts(200)
    expected, seen = {}, set()
    for k, text in enumerate(texts):
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        expected[k] = (len(words), keep.count(False), " ".join(x for x, stays in zip(words, keep, strict=True) if stays))
    assert sum(x[1] for x in expected.values()) > 100
    table = spark.createDataFrame([(k, x, 0) for k, x in enumerate(texts)], "doc_id long, text string, start int")
    for common in (20_000, 3):
        monkeypatch.setattr(repeated_passages, "COMMON", common)
        found = repeated_passages.remove_repeats(table.repartition(4)).collect()
        assert {x["document"]["doc_id"]: (x["n_words"], x["n_removed"], x["kept"]) for x in found} == expected
    assert repeated_passages.remove_repeats(table.limit(0)).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    passage, short = " ".join(f"p{k}" for k in range(25)), " ".join(f"s{k}" for k in range(22))
    long = " ".join(f"w{k}" for k in range(60)) + " " + passage
    rows = [(None, short), (None, long), (5, long), (5, short), (7, "own " + passage), (8, short), (8, short)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    left = sorted((x["document"]["doc_id"] or 0, x["n_words"], x["n_removed"]) for x in found)
    assert left == [(0, 22, 0), (0, 85, 0), (5, 22, 22), (5, 85, 85), (7, 26, 25), (8, 22, 22), (8, 22, 22)]


def test_edit_fingerprints_follow_edits(spark):
    texts = [x for x in made_up_texts(40, words=900) if x and len(x) > 1000]
    edited = [x[: len(x) // 2] + "new" + x[len(x) // 2 :] for x in texts]
    rows = [(x, y, z) for x, y, z in zip(texts, edited, texts[1:] + texts[:1], strict=True)] + [(None, "", "")]
    table = spark.createDataFrame(rows, "text string, edited string, other string")
    names = table.columns
    prints = table.select(*[edit_fingerprints.fingerprint(F.col(x)).alias(x) for x in names])
    near = [edit_fingerprints.likeness(F.col("text"), F.col(x)).alias(x) for x in names]
    found = prints.select(*near).toPandas()
    # Walks take a random number of steps to fall in step again after an edit.
    assert (found["text"] == 1).all() and found["edited"].median() > 0.85
    assert found["edited"].min() > 0.4 and found["other"][:-1].median() < 0.2
    both = prints.select(F.col("text").alias("fingerprint")).union(prints.select("edited"))
    pairs = {(x["a"], x["b"]) for x in edit_fingerprints.similar_texts(both).collect()}
    alike = [sorted(x[:2]) for x, y in zip(prints.collect(), found["edited"], strict=True) if 0.8 <= y < 1]
    assert alike and all(tuple(x) in pairs for x in alike)


def test_a_short_insertion_hardly_changes_a_long_text():
    draw = random.Random(12)
    texts = ["".join(draw.choices("abcdefgh ", k=100_000)) for _ in range(12)]
    prints = [np.frombuffer(bytes.fromhex(x), np.uint8) for x in edit_fingerprints.text_fingerprints([*texts, *("ten chars." + x for x in texts)])]
    near = [(a == b).mean() for a, b in zip(prints[:12], prints[12:], strict=True)]
    assert min(near) > 0.85
    assert edit_fingerprints.text_fingerprints(texts[3:4] + ["", None]) == [prints[3].tobytes().hex(), "00" * 128, "00" * 128]


def test_top_products_are_exact(spark):
    draw = np.random.default_rng(6)
    vectors = draw.integers(-40, 40, (300, 5)).tolist()
    rows = [(k, x) for k, x in enumerate(vectors)] + [(900, None), (None, [1] * 5)]
    table = spark.createDataFrame(rows, "id long, vector array<bigint>")
    found = similar_vectors.top_products(table.where("id % 50 = 0"), table).collect()
    for query in range(0, 300, 50):
        scores = [(-int(np.dot(vectors[query], x)), k) for k, x in enumerate(vectors) if k != query]
        own = sorted((x["rank"], -x["score"], x["id"]) for x in found if x["query_id"] == query)
        assert [x[1:] for x in own] == sorted(scores)[:10]
    few = similar_vectors.top_products(table.where("id = 0"), table.where("id < 4"))
    assert few.count() == 3 and similar_vectors.top_products(table, table.limit(0)).count() == 0


def test_vectors_with_missing_or_infinite_parts_have_no_integers(spark):
    rows = [([0.5, -0.5001],), ([None, 1.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,)]
    found = spark.createDataFrame(rows, "x array<float>").select(similar_vectors.quantised(F.col("x")).alias("y")).collect()
    assert [x["y"] for x in found] == [[512, -513], None, None, None, None]
