"""Find near copies of documents by 64-bit SimHash fingerprints.

Texts whose word shingles mostly agree have fingerprints that differ in few
bits. Two fingerprints within the radius must agree on some of the blocks that
the 64 bits are cut into, so only those that share such blocks are compared, and
no pair is lost. The comparison is bit-sliced: bit planes hold one bit of 64
fingerprints in a word, counters made of such words add up 64 distances at a
time, and blocks whose distances all exceed the radius are dropped on the way.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.cells import pair_cells
from tillroll.llm.components import components
from tillroll.session import run_folder

SEED = 42
LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Fingerprints that share a key on average, and the most that are compared in one go.
BUCKET, LARGEST_BUCKET = 256, 4096
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned integer: a bit is 1 if it is set in over half the shingles' hashes."""
    words = (text or "").encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - shingle_words] + 1).tolist()]
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = np.array(hashes[at : at + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of each text as a signed 64-bit integer.

    Words are cut at ASCII white space, with A to Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words, or null, gives 0.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(x.as_py(), shingle_words) for x in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _near(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which fingerprints lie within the radius: rows, columns in words of 64, and those words' bits."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    width = -(-n // 64)
    padded = np.zeros((64, width * 64), np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    asked = np.where(bits == 1, FULL, np.uint64(0))
    row, word = (x.ravel() for x in np.indices((n, width)))
    levels = radius.bit_length()
    # Counters start so that they run over, into `far`, as soon as a distance exceeds the radius.
    start = (1 << levels) - 1 - radius
    counters = [np.full(n * width, FULL if start >> k & 1 else 0, np.uint64) for k in range(levels)]
    far = np.zeros(n * width, np.uint64)
    for bit in range(64):
        carry = planes[bit][word] ^ asked[bit][row]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        far |= carry
        if bit >= 15 and bit % 8 == 7:
            open_blocks = far != FULL
            row, word, far = row[open_blocks], word[open_blocks], far[open_blocks]
            counters = [x[open_blocks] for x in counters]
    return row, word, ~far


def close_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join every group of fingerprints connected within the radius; one fewer than its members."""
    n = len(prints)
    row, word, near = _near(prints, radius)
    matrix = np.zeros((n, -(-n // 64)), np.uint64)
    matrix[row, word] = near
    if n % 64:
        matrix[:, -1] &= np.uint64((1 << n % 64) - 1)
    unseen = np.bitwise_count(matrix).sum(axis=1) > 1
    links = []
    for first in np.flatnonzero(unseen):
        if not unseen[first]:
            continue
        unseen[first], edge = False, np.array([first])
        while len(edge):
            reached = np.bitwise_or.reduce(matrix[edge], axis=0)
            reached = np.unpackbits(reached.view(np.uint8), bitorder="little")[:n].astype(bool)
            edge = np.flatnonzero(reached & unseen)
            unseen[edge] = False
            links += [(int(prints[first]), int(prints[x])) for x in edge]
    return links


def block_masks(count: int, radius: int) -> list[int]:
    """Bits to agree on: fingerprints within the radius agree on at least one of these masks.

    With b blocks, `radius` differing bits leave b - radius blocks untouched. More
    blocks make the masks wider and more; a mask only has as many bits as `count`
    fingerprints need to spread over buckets of the usual size.
    """
    wanted = max(0, math.ceil(math.log2(max(count, 1) / BUCKET)))
    for blocks in range(radius + 1, 2 * radius + 2):
        edges = [64 * k // blocks for k in range(blocks + 1)]
        shared = [sum((list(range(edges[k], edges[k + 1])) for k in some), []) for some in combinations(range(blocks), blocks - radius)]
        if min(map(len, shared)) >= wanted:
            break
    return [sum(1 << bit for bit in bits[:wanted]) for bits in shared]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most `radius` bits.

    Not all pairs come out, but the links connect whatever the pairs connect.
    `prints` has one column, print, without repeats.
    """
    masks = [x - (1 << 64) if x >> 63 else x for x in block_masks(prints.count(), radius)]
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(x)).alias("bits")) for k, x in enumerate(masks)])
    groups = pair_cells(prints.select(F.explode(keys).alias("key"), F.col("print").alias("value")), LARGEST_BUCKET)

    @F.arrow_udf("array<struct<a:bigint, b:bigint>>")
    def compare(lists: pa.Array) -> pa.Array:
        found = [close_links(x.values.to_numpy().view(np.uint64), radius) for x in lists]
        signed = [[(a - (a >> 63 << 64), b - (b >> 63 << 64)) for a, b in x] for x in found]
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in signed], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return groups.select(F.explode(compare("members")).alias("link")).select("link.*").distinct()


def near_copies(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint (long), component_id.

    Documents whose fingerprints differ in at most `radius` bits are linked, and
    a group is all that links connect; component_id is its smallest doc_id. Equal
    fingerprints are one node, so copies cost nothing. Null and wordless texts
    share fingerprint 0. Repeated rows stay; rows without an id belong to a group
    but don't name it. Only doc_id and text are read.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "simhash")
    documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    nodes = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first"))
    joined = components(near_links(nodes.select(F.col("node").alias("print")), radius))
    labels = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labels.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
