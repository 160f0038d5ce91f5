"""Find stretches of text that repeat themselves over and over, and keep their first period only.

Only words in a repeated group of 16 can belong to such a run, so a document is
first cut down to these stretches. Re-Pair then turns a stretch into a grammar: it
replaces the most frequent pair of neighbours by a new symbol until no pair
recurs. Every run crosses the border inside the smallest symbol that contains it,
so each symbol is searched once, around its border, however often it occurs. What
is found moves to all places of the symbol, and intervals within others of the
same period are merged into them.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of a run that equal those one period later, at least; half of them lie on one side of any border.
SAME = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
HALF = SAME // 2

Run = tuple[int, int, int]


def grouped(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` numbers that start at each place."""
    found = np.zeros(max(0, len(numbers) - size + 1), np.uint64)
    for k in range(size):
        found = (found ^ found >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + len(found)]
    return found


def repeated_stretches(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Stretches covered by groups of SAME words that occur more than once."""
    groups = grouped(numbers, SAME)
    ordered = np.sort(groups)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    starts = np.flatnonzero(np.isin(groups, twice))
    cuts = np.flatnonzero(np.diff(starts) > SAME) + 1
    return [(int(x[0]), int(x[-1]) + SAME) for x in np.split(starts, cuts)]


def re_pair(ids: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """Rules and what is left of the sequence. Rule k makes symbol max(ids) + 1 + k; ties go to smaller symbols."""
    n, symbols = len(ids), list(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at in range(n - 1):
        places[symbols[at], symbols[at + 1]].add(at)
    waiting = [(-len(x), pair) for pair, x in places.items() if len(x) > 1]
    heapify(waiting)
    rules, new = [], max(ids) + 1
    while waiting:
        size, pair = heappop(waiting)
        now = len(places[pair])
        if now < 2 or now != -size:
            if now > 1:
                heappush(waiting, (-now, pair))
            continue
        left, right = pair
        touched = set()
        for at in sorted(places.pop(pair)):
            other = after[at]
            if symbols[at] != left or other >= n or symbols[other] != right:
                continue  # overlaps a pair just replaced
            back, ahead = before[at], after[other]
            if back >= 0:
                places[symbols[back], left].discard(back)
                places[symbols[back], new].add(back)
                touched.add((symbols[back], new))
            if ahead < n:
                places[right, symbols[ahead]].discard(other)
                places[new, symbols[ahead]].add(at)
                touched.add((new, symbols[ahead]))
                before[ahead] = at
            symbols[at], symbols[other], after[at] = new, -1, ahead
        places.pop(pair, None)
        for x in touched:
            if len(places[x]) > 1:
                heappush(waiting, (-len(places[x]), x))
        rules.append(pair)
        new += 1
    return rules, [x for x in symbols if x >= 0]


def _alike(ids: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words from `a` on equal those from `b` on, going forward (1) or backward (-1), up to `most`."""
    done, size = 0, 64
    while done < most:
        size = min(size, most - done)
        if step > 0:
            differ = ids[a + done : a + done + size] != ids[b + done : b + done + size]
        else:
            differ = (ids[a - done - size + 1 : a - done + 1] != ids[b - done - size + 1 : b - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 4
    return most


def _across(ids: np.ndarray, groups: np.ndarray, start: int, middle: int, end: int) -> set[Run]:
    """Runs (start, end, period) of ids[start:end] with words on both sides of `middle`.

    On one side a run has a period or more. So the border's own words recur one
    period away, and these places are looked up among groups of HALF words.
    """
    found: set[Run] = set()
    for side in (1, -1):
        periods = []
        for own in (middle, middle - HALF):
            if start <= own and own + HALF <= end:
                low, high = (own + 1, end - HALF + 1) if side > 0 else (start, own)
                same = np.flatnonzero(groups[low:high] == groups[own]) + low
                periods.append(np.abs(same - own))
        open_periods = np.unique(np.concatenate(periods)) if periods else np.zeros(0, int)
        open_periods = open_periods[open_periods <= (end - start) // LEAST_PERIODS]
        while len(open_periods):
            period = int(open_periods[0])
            open_periods = open_periods[1:]
            low, high = (middle, middle + period) if side > 0 else (middle - period, middle)
            if low < start or high > end:
                continue
            first = low - _alike(ids, low - 1, high - 1, low - start, -1)
            last = high + _alike(ids, low, high, end - high, 1)
            if last - first >= LEAST_PERIODS * period:
                if last - first >= LEAST_WORDS:
                    found.add((first, last, period))
                # Multiples of a period give the same stretch again, as far as it reaches.
                reach = last - middle if side > 0 else middle - first
                open_periods = open_periods[(open_periods % period != 0) | (open_periods > reach)]
    return found


def _stretch_runs(ids: np.ndarray) -> set[Run]:
    """Runs of one stretch as (start, end, period); a stretch found with several periods may come out with each."""
    own = int(ids.max()) + 1
    rules, left = re_pair(ids.tolist())
    while len(left) > 1:  # what Re-Pair leaves is joined two by two
        pairs = list(zip(left[::2], left[1::2], strict=False))
        joined = [own + len(rules) + k for k in range(len(pairs))]
        rules += pairs
        left = joined + left[2 * len(pairs) :]
    sizes: list[int] = []
    size_of = lambda x: 1 if x < own else sizes[x - own]
    for a, b in rules:
        sizes.append(size_of(a) + size_of(b))
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    places[len(rules) - 1].append(np.zeros(1, int))
    groups, found = grouped(ids.astype(np.uint64), HALF), set()
    for rule in range(len(rules) - 1, -1, -1):
        if sizes[rule] < LEAST_WORDS or rule not in places:
            continue
        at = np.concatenate(places.pop(rule))
        a, b = rules[rule]
        border = size_of(a)
        if a >= own:
            places[a - own].append(at)
        if b >= own:
            places[b - own].append(at + border)
        first = int(at[0])
        for start, end, period in _across(ids, groups, first, first + border, first + sizes[rule]):
            found.update((start + x, end + x, period) for x in (at - first).tolist())
    return found


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs (start, length, period) by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    runs: list[Run] = []
    for low, high in repeated_stretches(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)):
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(x, len(numbers)) for x in words[low:high]])
        period_of: dict[tuple[int, int], int] = {}
        for start, end, period in _stretch_runs(ids):
            period_of[start, end] = min(period, period_of.get((start, end), period))
        reach: dict[int, int] = {}
        for (start, end), period in sorted(period_of.items(), key=lambda x: (x[0][0], -x[0][1])):
            if end > reach.get(period, 0):  # else part of a longer run of this period
                reach[period] = end
                runs.append((low + start, end - start, period))
    return sorted(runs, key=lambda x: (x[0], x[2]))


def collapse(text: str | None) -> tuple[int, list[Run], str]:
    """Number of words, runs, and the text's words without those after the first period of a run."""
    words = (text or "").encode().split()
    runs = find_runs(words)
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        kept = b" ".join(words[k] for k in np.flatnonzero(np.cumsum(drop[:-1]) == 0))
    else:
        kept = b" ".join(words)
    return len(words), runs, kept.decode()


def repetitions(text: Column) -> Column:
    """Struct of n_words, runs (array of start, length, period) and kept for each whole text.

    A run is a stretch of words that equals itself shifted by `period` words, its
    smallest period, and that no neighbouring word extends. It has at least 24
    words and three periods. `kept` joins by blanks all words but those that a run
    holds after its first period. Words are cut at ASCII white space. A null or
    empty text has no words. Rows don't depend on each other, and no other column
    is read.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<n_words:bigint, runs:array<struct<start:bigint, length:bigint, period:bigint>>, kept:string>")
    def of(texts: pa.Array) -> pa.Array:
        found = [collapse(x.as_py()) for x in texts]
        runs = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in row[1]] for row in found]
        parts = [pa.array([x[0] for x in found], pa.int64()), pa.array(runs, pa.list_(run)), pa.array([x[2] for x in found], pa.string())]
        return pa.StructArray.from_arrays(parts, ["n_words", "runs", "kept"])

    return of(text)
