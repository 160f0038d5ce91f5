"""Encoders, token files and packing against the tokenizers library and their own inverses."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, chunks, packing, token_files
from tillroll.llm.vocabulary import library_encoder, read_vocabulary
from tillroll.session import run_folder

SCHEMA = "doc_id long, text string, ids string, length string"


def vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def odd_texts(count: int) -> list[str]:
    """Made-up texts of parts that encoders cut differently: signs, blanks, contractions, special tokens."""
    parts = ["a", "aaa", " ", "  ", "\n", "\t", "é", "日本", "'s", "<|endoftext|>", "\x1c", "\xa0", "12", "!!", "the", "ing", "ß", "😀", "́", "\0"]
    draw = random.Random(4)
    return ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(count)]


@pytest.fixture()
def documents(spark):
    """Texts with nulls, repeats, a very long one, and columns named like results."""
    texts = [None, "", "the the the", "the the the", "word " * 20_000, *odd_texts(60)]
    return spark.createDataFrame([(k * 3, x, "own", "own") for k, x in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(name):
    content = vocabulary(name)
    tokenizer, encoder = Tokenizer.from_str(content), library_encoder(content)
    for text in odd_texts(3000):
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_merges_and_decoding_are_exact(spark, documents):
    content = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    encoded = documents.withColumn("found", bpe.encode(F.col("text"), content))
    for row in encoded.withColumn("back", bpe.decode(F.col("found"), content)).collect():
        assert row["found"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")
    codec = bpe.codec(content)
    some = np.random.default_rng(1).integers(0, 50_257, (500, 9))
    assert [codec.decode(x) for x in some] == [tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in some]


def test_texts_are_encoded_once_for_all_uses(documents, capsys):
    content = vocabulary("byte_bpe_50k.json")
    encoded = documents.select(bpe.encode(F.col("text"), content).alias("ids"))
    encoded.select(F.size("ids"), bpe.decode(F.col("ids"), content)).explain()
    assert capsys.readouterr().out.count("ids_of(text") == 1


def test_an_encoder_keeps_as_many_pieces_as_it_is_told():
    content, words = vocabulary("byte_bpe_50k.json"), " ".join(f"w{k}" for k in range(600))
    for most, again in ((2000, 0), (100, 600)):
        encoder, asked = library_encoder(content, most), []
        first = encoder.ids(words).tolist()
        encode = encoder.known.encode
        encoder.known.encode = lambda piece, encode=encode, asked=asked: asked.append(piece) or encode(piece)
        assert encoder.ids(words).tolist() == first and len(asked) == again


def test_packing_leaves_no_pieces_in_its_workers(spark):
    content = vocabulary("word_bpe_49k.json")
    table = spark.range(64).repartition(64).select(F.lit("one two three").alias("text"))
    assert table.select(packing.token_pieces(F.col("text"), content).alias("pieces")).where("size(pieces) = 1").count() == 64

    @F.arrow_udf("long")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([len(library_encoder(content).known)] * len(texts), pa.int64())

    assert table.select(held("text").alias("held")).agg(F.max("held")).first()[0] == 0


def test_forgotten_pieces_give_their_memory_back(monkeypatch):
    encoder, released = library_encoder(vocabulary("word_bpe_49k.json")), []
    monkeypatch.setattr(chunks, "release_memory", lambda: released.append(len(encoder.known) + len(encoder.known.older)))
    encoder.ids("one two three")
    encoder.forget()
    assert released == [0]


def test_byte_pairs_leave_nothing_in_their_workers(spark):
    content = vocabulary("byte_bpe_50k.json")
    table = spark.range(64).repartition(64).select(F.lit("zebrafishes unwontedly dozed").alias("text"))
    assert table.select(bpe.encode(F.col("text"), content).alias("ids")).where("size(ids) > 3").count() == 64

    @F.arrow_udf("long")
    def held(texts: pa.Array) -> pa.Array:
        encoder = bpe.codec(content).encoder
        return pa.array([len(encoder.known) + len(encoder.known.older)] * len(texts), pa.int64())

    assert table.select(held("text").alias("held")).agg(F.max("held")).first()[0] == 0


def test_token_files_give_back_what_was_written(spark, documents):
    content = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    manifest = token_files.write_token_files(documents.repartition(5), run_folder(spark, "test"), content)
    rows = sorted(token_files.read_token_files(spark, manifest).collect())
    start = 0
    for row, (key, text, *_) in zip(rows, sorted(documents.collect()), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (key, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_an_empty_table_and_of_rows_without_id(spark):
    content = vocabulary("byte_bpe_50k.json")
    for rows in ([], [(None, "one"), (None, None), (5, "two"), (5, "two")]):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        manifest = token_files.write_token_files(table, run_folder(spark, "test"), content)
        found = token_files.read_token_files(spark, manifest).collect()
        assert sorted(str(x["doc_id"]) for x in found) == sorted(str(x[0]) for x in rows)


def test_pieces_hold_whole_documents(spark, documents):
    content = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    pieces = documents.select("doc_id", "text", F.explode(packing.token_pieces(F.col("text"), content)).alias("x"))
    for row in pieces.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        part = ids[row["x"]["start"] : row["x"]["start"] + row["x"]["length"]]
        assert row["x"]["start"] == 4096 * row["x"]["piece"]
        assert (len(part), zlib.crc32(part.tobytes())) == (row["x"]["length"], row["x"]["ids_crc32"])


@pytest.mark.parametrize("lengths", [[], [10], [3] * 100, [7, 3, 5, 5, 1, 9, 10, 2, 2, 6] * 20, [6] * 7 + [2] * 9 + [1]])
def test_sequences_are_gapless_and_few(spark, lengths):
    table = spark.createDataFrame([(k // 2, x, "own") for k, x in enumerate(lengths)], "id long, length long, place string")
    found = packing.pack(table, capacity=10).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(found["length"]) == sorted(lengths)
    ends = found.groupby("sequence_id")["length"].cumsum()
    assert (ends - found["length"] == found["offset"]).all() and (ends <= 10).all()
    # No sequences fit into one: a common bound for packings by best fit.
    sums = sorted(found.groupby("sequence_id")["length"].sum())
    assert len(sums) < 2 or sums[0] + sums[1] > 10
