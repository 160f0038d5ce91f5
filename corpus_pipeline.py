"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a table. `run` writes
every stage's table to the shared folder and reads it back for the next, so a
lost executor never costs more than one stage. All stages but the last return
documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs, language, repeated_passages, simhash, text_quality
from tillroll.session import run_folder, small_batches
from tillroll.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is clear. The documents' own labels teach it; without any, all stay."""
    small_batches(spark)
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(F.col("text"), model)
    return docs.where((found["lang"] != language.UNKNOWN) & ~found["ambiguous"])


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that read like trusted ones of their language; those without text go."""
    small_batches(spark)
    model = text_quality.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(text_quality.accepted(text_quality.perplexity(F.col("text"), model), F.col("lang"), model))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, or any one if none has an id."""
    small_batches(spark)
    folder = run_folder(spark, "one_of_each_group")
    document = F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("document")
    docs.select(F.monotonically_increasing_id().alias("row"), document).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_copies(rows.select(F.col("row").alias("doc_id"), "document.text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "row")).alias("first")
    chosen = members.groupBy("component_id").agg(first).select("first.row")
    return rows.join(chosen, "row", "left_semi").select("document.*")


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out that an earlier document has. Untouched texts keep their white space."""
    small_batches(spark)
    found = repeated_passages.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[changed.get(x, F.col(f"document.`{x}`")).alias(x) for x in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in sequences of equal length."""
    small_batches(spark)
    return jobs.packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_text),
    ("near copies", one_of_each_group),
    ("repeated passages", new_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
