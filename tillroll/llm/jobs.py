"""Jobs over a folder of tables: each takes (spark, tables_dir) and applies an operator with its usual settings.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, language, masked_words, near_vectors, packing, repeated_passages, similar_vectors, simhash, text_quality, token_files
from tillroll.llm.vocabulary import read_vocabulary
from tillroll.session import run_folder, small_batches
from tillroll.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document, and the text that they decode to, as digests to compare with other encoders."""
    small_batches(spark)
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(bpe.decode(F.col("ids"), vocabulary)).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to flat token files and read them back, one row per document."""
    folder = run_folder(spark, "token_files")
    documents = read_table(spark, tables_dir, "documents")
    manifest = token_files.write_token_files(documents, folder, tokenizer_file(BYTE_VOCABULARY))
    rows = token_files.read_token_files(spark, manifest)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(documents: DataFrame) -> DataFrame:
    """Place every document, cut where it is longer, in sequences of 4096 ids."""
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    pieces = packing.token_pieces(F.col("text"), tokenizer_file(WORD_VOCABULARY))
    documents.select("doc_id", F.explode(pieces).alias("piece")).select("doc_id", "piece.*").write.parquet(folder)
    return packing.pack(spark.read.parquet(folder))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed training sequences of all documents."""
    return packed_documents(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    rows = vectors.select(F.col("vec_id").alias("id"), similar_vectors.quantised(F.col("embedding")).alias("vector"))
    found = similar_vectors.top_products(rows.where("id % 100 = 0"), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is usual for its language."""
    documents = read_table(spark, tables_dir, "documents")
    model = text_quality.train(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", "lang", text_quality.perplexity(F.col("text"), model).alias("perplexity"))
    return scored.withColumn("accepted", text_quality.accepted(F.col("perplexity"), F.col("lang"), model))


def document_pseudo_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and summed log-probability of every document under a model of the whole corpus."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return masked_words.pseudo_likelihood(documents, masked_words.train(documents))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage, and a digest of the others."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_passages.remove_repeats(documents)
    return found.select("document.doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector among all those with a cosine of 0.9 or more."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = near_vectors.near_groups(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return found.withColumnRenamed("id", "vec_id")
