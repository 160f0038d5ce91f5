"""Remove passages that already stand in an earlier document, or earlier in the same one.

A passage repeats if WINDOW words in a row do. Each window is filed under its
anchor: the word group in it with the smallest hash. Equal windows have equal
anchors, so passages whose anchor occurs once need no look, and the others meet
in the shard of their anchor. A shard reads its passages in document order. Each
is streamed through a suffix automaton of those before it, which gives the
longest match that ends at every word; where that reaches WINDOW, the window is
a repeat. Then the passage joins the automaton.

Equal passages are read once, at their first place; all their other places are
repeats. An anchor that very many documents share has its windows filed one by
one, by their own words, so no shard grows with the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder

WINDOW, ANCHOR_WORDS = 20, 4
#: Occurrences of an anchor from which its windows are filed one by one.
COMMON = 20_000
#: Passages that a task holds before it sends them on.
PASSAGES = 50_000
#: Stands for a document without an id, which comes before all others.
NO_ID = -(1 << 63)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def anchored(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the first window, and how many follow each other."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = len(words) - ANCHOR_WORDS + 1
    mixed = np.zeros(size, np.uint64)
    for k in range(ANCHOR_WORDS):
        mixed = (mixed ^ single[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = np.lib.stride_tricks.sliding_window_view(mixed, WINDOW - ANCHOR_WORDS + 1)
    place = inside.argmin(axis=1) + np.arange(len(inside))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return mixed[place[first]].view(np.int64), first, np.diff(first, append=len(place))


class Automaton:
    """Suffix automaton of several passages: the longest known match at each word of a new one."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.suffix, self.size = [-1], [0]

    def matches(self, words: list[bytes]) -> list[int]:
        """Length of the longest match with a known passage that ends at each word."""
        steps, suffix, size = self.steps, self.suffix, self.size
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in steps[state]:
                state = suffix[state]
                length = size[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            found.append(length)
        return found

    def _state(self, steps: dict[bytes, int], suffix: int, size: int) -> int:
        self.steps.append(steps)
        self.suffix.append(suffix)
        self.size.append(size)
        return len(self.size) - 1

    def _follow(self, state: int, word: bytes) -> int:
        """The state that `word` leads to from `state`, split off if longer matches share it."""
        steps, suffix, size = self.steps, self.suffix, self.size
        target = steps[state][word]
        if size[target] == size[state] + 1:
            return target
        split = self._state(dict(steps[target]), suffix[target], size[state] + 1)
        suffix[target] = split
        while state != -1 and steps[state].get(word) == target:
            steps[state][word] = split
            state = suffix[state]
        return split

    def add(self, words: list[bytes]) -> None:
        steps, suffix, size = self.steps, self.suffix, self.size
        last = 0
        for word in words:
            if word in steps[last]:
                last = self._follow(last, word)
                continue
            new, state = self._state({}, 0, size[last] + 1), last
            while state != -1 and word not in steps[state]:
                steps[state][word] = new
                state = suffix[state]
            if state != -1:
                suffix[new] = self._follow(state, word)
            last = new


def _keyed(documents: DataFrame) -> DataFrame:
    """Rows as id, tie and document. Rows with the same id, or none, differ in tie, which is written once for them."""
    spark = documents.sparkSession
    shared, tied = run_folder(spark, "shared_ids"), run_folder(spark, "tied_documents")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    rows = documents.select(key, F.struct(*[F.col(f"`{x}`") for x in documents.columns]).alias("document"))
    documents.select(key).groupBy("id").count().where("count > 1").select("id").write.parquet(shared)
    ids = spark.read.parquet(shared)
    rows.join(ids, "id", "left_semi").withColumn("tie", F.monotonically_increasing_id()).write.parquet(tied)
    alone = rows.join(ids, "id", "left_anti").withColumn("tie", F.lit(0).cast("long"))
    return alone.unionByName(spark.read.parquet(tied)).select("id", "tie", "document")


def _anchors(documents: DataFrame) -> DataFrame:
    """Every run of windows with one anchor: anchor, id, tie, start, windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                runs = [anchored(split_words(x.as_py())) for x in part.column(2)]
                ids, ties = (np.repeat(part.column(k).to_numpy(), [len(x[0]) for x in runs]) for k in (0, 1))
                anchors, starts, windows = (np.concatenate(x) for x in zip(*runs, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchors, ids, ties, starts.astype(np.int32), windows.astype(np.int32))],
                    ["anchor", "id", "tie", "start", "windows"],
                )

    return documents.mapInArrow(find, "anchor long, id long, tie long, start int, windows int")


def _passages(marked: DataFrame) -> DataFrame:
    """The words of every run whose anchor repeats: shard, words, and its place (id, tie, start).

    Equal passages that a task meets in a row of documents go out once, with their first place.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple[int, bytes], tuple[int, int, int]] = {}

        def rows() -> pa.RecordBatch:
            shards, words = zip(*places, strict=True)
            columns = (shards, words, *zip(*places.values(), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shard", "words", "id", "tie", "start"])

        def note(shard: int, words: bytes, place: tuple[int, int, int]) -> None:
            places[shard, words] = min(place, places.get((shard, words), place))

        for batch in batches:
            for key, tie, document, runs in zip(*batch.columns, strict=True):
                if not runs.is_valid:
                    continue
                key, tie, words = key.as_py(), tie.as_py(), split_words(document["text"].as_py())
                for run in runs.as_py():
                    start, end = run["start"], run["start"] + run["windows"]
                    if run["common"]:
                        for k in range(start, end):
                            window = b" ".join(words[k : k + WINDOW])
                            note(xxhash.xxh64_intdigest(window) - (1 << 63), window, (key, tie, k))
                    else:
                        note(run["anchor"], b" ".join(words[start : end + WINDOW - 1]), (key, tie, start))
                if len(places) > PASSAGES:
                    yield rows()
                    places.clear()
        if places:
            yield rows()

    return marked.select("id", "tie", "document", "runs").mapInArrow(cut, "shard long, words binary, id long, tie long, start long")


def _first_places(passages: DataFrame) -> DataFrame:
    """Windows of repeated runs that are no repeats themselves: id, tie, start, and one bit per window from there."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ([y.as_py() for y in x] for batch in batches for x in zip(*batch.columns, strict=True))
        found: list[tuple[int, int, int, int]] = []
        for _, members in groupby(rows, lambda x: x[0]):
            automaton, waiting = None, None
            for _, joined, key, tie, start in members:
                if joined == waiting:
                    continue
                words = joined.split(b" ")
                new = (1 << len(words) - WINDOW + 1) - 1
                if waiting is not None:  # a shard with one passage needs no automaton
                    if automaton is None:
                        automaton = Automaton()
                        automaton.add(waiting.split(b" "))
                    lengths = automaton.matches(words)[WINDOW - 1 :]
                    new = sum(1 << k for k, length in enumerate(lengths) if length < WINDOW)
                    if new:
                        automaton.add(words)
                if new:
                    waiting = joined
                    found.append((key, tie, start, new))
            if len(found) > PASSAGES:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["id", "tie", "start", "new"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["id", "tie", "start", "new"])

    ordered = passages.repartition("shard").sortWithinPartitions("shard", "id", "tie", "start")
    return ordered.mapInArrow(match, "id long, tie long, start long, new long")


def _without_repeats(documents: pa.Array, runs: pa.Array, firsts: pa.Array) -> pa.Array:
    """What is left of each document's text once all windows of its repeated runs but the first places are taken out."""
    rows = []
    for text, repeated, new in zip(documents.field("text"), runs, firsts, strict=True):
        words = split_words(text.as_py())
        windows = np.zeros(max(len(words) - WINDOW + 1, 0), bool)
        for run in repeated.as_py() or ():
            windows[run["start"] : run["start"] + run["windows"]] = True
        for first in new.as_py() or ():
            bits = np.array([first["new"] >> k & 1 for k in range(first["new"].bit_length())], bool)
            windows[first["start"] : first["start"] + len(bits)] &= ~bits
        edges = np.zeros(len(words) + 1, np.int64)
        places = np.flatnonzero(windows)
        edges[places] += 1
        edges[places + WINDOW] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        kept = b" ".join([x for x, stays in zip(words, keep.tolist(), strict=True) if stays])
        rows.append((len(words), len(words) - int(keep.sum()), kept.decode()))
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]
    return pa.StructArray.from_arrays(arrays, ["n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Take repeated passages out of every document: document (its row), n_words, n_removed, kept.

    A word goes if one of the WINDOW-word windows around it also starts earlier:
    in a document with a smaller doc_id, or before it in the same one. Windows are
    judged on the texts as they came. `kept` has the other words, joined by one
    blank. Only doc_id and text are read; the row keeps all its columns. A null text
    has no words. Rows that share an id are documents of their own, in any order;
    so are those without an id, which come first.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated_passages")
    rows = _keyed(documents)
    anchors = _anchors(rows.select("id", "tie", "document.text"))
    repeated = anchors.groupBy("anchor").count().where("count > 1")
    repeated.select("anchor", (F.col("count") > COMMON).alias("common")).write.parquet(folder)
    repeated = spark.read.parquet(folder)  # a plain table, so that the join can split a common anchor's rows
    runs = anchors.join(repeated, "anchor").groupBy("id", "tie").agg(F.collect_list(F.struct("start", "windows", "anchor", "common")).alias("runs"))
    marked = rows.join(runs, ["id", "tie"], "left")
    firsts = _first_places(_passages(marked))
    firsts = firsts.groupBy("id", "tie").agg(F.collect_list(F.struct("start", "new")).alias("firsts"))
    without_repeats = F.arrow_udf(_without_repeats, "struct<n_words:bigint, n_removed:bigint, kept:string>")
    # The whole document, not its text: with the same columns as above, its rows are shuffled once for both.
    found = marked.join(firsts, ["id", "tie"], "left").withColumn("found", without_repeats("document", "runs", "firsts"))
    return found.select("document", "found.*")
