"""Flat token files: the ids of many documents in a row, read through memory maps.

A folder holds one pair of files per writing task. `<name>.ids` has the ids of
its documents one after the other, as unsigned integers of 2 or 4 bytes.
`<name>.docs` has, as 64-bit integers, the number n of documents, n + 1 offsets
into the ids, and the n document ids. The manifest, a small table, lists the
files in ascending order of document id with the number of ids before each, a
prefix sum over the files.

A task that is run again writes new files under a new name. Only files that the
manifest lists belong to the set, so lost executors leave no trace in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.vocabulary import library_encoder

#: Document id that stands for null in a file.
NO_ID = np.iinfo(np.int64).min
#: Ids sent to Spark at once while reading.
READ_IDS = 4_000_000
#: Pieces whose ids a writing worker keeps, about 250 MB: rare words come up again over many files.
REMEMBERED = 1_500_000


def _write_file(folder: str, rows: Iterator[tuple[int | None, np.ndarray]], width: int) -> dict | None:
    """Write documents in the order they come; returns the file's line in the manifest, or None without documents."""
    files, root = pafs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    sizes, keys = [], []
    with files.open_output_stream(f"{root}/{name}.ids") as out:
        for key, ids in rows:
            out.write(ids.astype(f"<u{width}").tobytes())
            sizes.append(len(ids))
            keys.append(NO_ID if key is None else key)
    if not keys:
        return None
    with files.open_output_stream(f"{root}/{name}.docs") as out:
        out.write(np.array([len(keys), 0, *np.cumsum(sizes), *keys], "<i8").tobytes())
    return {"name": name, "first_id": keys[0], "documents": len(keys), "ids": int(sum(sizes))}


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts and write them under `folder` in ascending doc_id order; returns the manifest.

    `documents` needs doc_id and text; other columns are not read. `vocabulary`
    is the content of a tokenizer file. Every document ends with `end_id`, so a
    null or empty text has that id alone. Documents without an id come first;
    repeated ids stay side by side. An empty table gives an empty manifest.
    """
    spark = documents.sparkSession
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(f"{root}/tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary, REMEMBERED)
        width = 2 if encoder.largest_id < 1 << 16 and end_id < 1 << 16 else 4
        end = np.array([end_id], np.uint32)
        rows = (
            (key.as_py(), np.concatenate([encoder.ids(text.as_py()), end]))
            for batch in batches
            for key, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        if line := _write_file(f"{folder}/tokens", rows, width):
            yield pa.RecordBatch.from_pylist([line | {"width": width}])

    (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "name string, first_id long, documents long, ids long, width long")
        .write.parquet(f"{folder}/files")
    )
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    manifest = spark.read.parquet(f"{folder}/files")
    return manifest.select(
        F.concat(F.lit(f"{folder}/tokens/"), "name").alias("file"),
        "documents",
        "ids",
        "width",
        F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"),
    )


def _open_flat(path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the store allows it, else read."""
    files, root = pafs.FileSystem.from_uri(path)
    if isinstance(files, pafs.LocalFileSystem):
        return pa.memory_map(root).read_buffer()
    with files.open_input_file(root) as file:
        return file.read_buffer()


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and its ids.

    `ids` is binary: little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in (x for batch in batches for x in batch.to_pylist()):
            table = np.frombuffer(_open_flat(line["file"] + ".docs"), "<i8")
            flat = np.frombuffer(_open_flat(line["file"] + ".ids"), f"<u{line['width']}")
            n = int(table[0])
            offsets, keys = table[1 : n + 2], table[n + 2 :]
            at = 0
            while at < n:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, "right")) - 1)
                texts = [flat[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1 : to + 1], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[at:to], mask=keys[at:to] == NO_ID),
                        pa.array(offsets[at:to] + line["base"]),
                        pa.array(np.diff(offsets[at : to + 1])),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                at = to

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
