"""Byte-pair encoding and decoding of whole texts.

Encoding walks a word from left to right. An Aho-Corasick automaton names the
longest token that starts at each byte. The encoder takes it if its neighbour
on the left allows it, else the next shorter token, else it steps back. Two
tokens may stand side by side if no merge would ever have joined across their
border; these answers are kept in a table. Each border is closed once at most,
so the work is linear in the word's length, and the result is exactly what
applying the merges one by one gives.

Decoding copies each token's bytes out of one flat string by a table of offsets.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.chunks import SPACED_WORDS, ChunkEncoder, byte_alphabet

#: The published split of byte-level vocabularies: contractions, words, numbers, signs, white space.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ANY_TIME = 1 << 40
#: Pieces whose ids a task keeps; merges cost more than the library's, so more than usual.
REMEMBERED = 700_000


class PairEncoder:
    """Exact merges of one vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size_of = {number: len(token) for token, number in vocabulary.items()}
        self.joined_at: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for time, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.joined_at.setdefault(pair, time)
            if whole not in self.halves:
                self.halves[whole], self.made_at[whole] = pair, time
        self.reachable = reachable = {x: n for x, n in vocabulary.items() if len(x) == 1 or n in self.halves}
        self.shorter = {
            number: next((reachable[x[:k]] for k in range(len(x) - 1, 0, -1) if x[:k] in reachable), None)
            for x, number in reachable.items()
        }
        self.automaton = ahocorasick.Automaton()
        # Each node is searched from its first branch on. Merges are listed by use, so common signs go first.
        for token, number in sorted(reachable.items(), key=lambda x: len(x[0]) == 1):
            self.automaton.add_word(token, number)
        self.automaton.make_automaton()
        self.side_by_side: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stood at a token's left (0) or right (1) edge while it was merged, and until when."""
        found, until = [(token, ANY_TIME)], ANY_TIME
        while token in self.halves:
            until = self.made_at[token]
            token = self.halves[token][side]
            found.append((token, until))
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens apart. Equal merges go from left to right."""
        answer = self.side_by_side.get((left, right))
        if answer is None:
            answer = not any(
                (time := self.joined_at.get((x, y))) is not None and time < x_until and time <= y_until
                for x, x_until in self._edge(left, 1)
                for y, y_until in self._edge(right, 0)
            )
            if len(self.side_by_side) > 1_000_000:
                self.side_by_side.clear()
            self.side_by_side[left, right] = answer
        return answer

    def encode(self, word: str) -> list[int]:
        """Ids of one word, written in the byte alphabet."""
        whole = self.reachable.get(word)
        if whole is not None:
            return [whole]
        n, size_of, shorter, apart = len(word), self.size_of, self.shorter, self.side_by_side
        longest_from = self.automaton.iter_long  # longest tokens one after another
        closed = bytearray(n + 1)
        taken: list[int] = []
        matches = longest_from(word)
        at, before, longest = 0, None, next(matches)[1]
        token = longest
        while True:
            while token is not None:
                end = at + size_of[token]
                if not closed[end]:
                    if before is None:
                        break
                    fits = apart.get((before, token))
                    if fits or (fits is None and self.compatible(before, token)):
                        break
                token = shorter[token]
            if token is None:  # nothing fits here: the token before has to be another
                closed[at] = 1
                token = taken.pop()
                at -= size_of[token]
                before = taken[-1] if taken else None
                token, longest = shorter[token], None
            else:
                taken.append(token)
                if end == n:
                    break
                if token is not longest:
                    matches = longest_from(word, end)
                at, before, longest = end, token, next(matches)[1]
                token = longest
        return taken


class Codec:
    """Encoder and decoder for the content of a byte-level tokenizer file."""

    def __init__(self, content: str):
        self.content = content
        self.pairs: PairEncoder | None = None
        file = json.loads(content)
        vocabulary: dict[str, int] = file["model"]["vocab"]
        specials = {x["content"]: x["id"] for x in file.get("added_tokens", [])}
        byte_of = {sign: x for x, sign in enumerate(byte_alphabet())}
        tokens = {number: bytes(byte_of[x] for x in token) for token, number in vocabulary.items()}
        tokens |= {number: token.encode() for token, number in specials.items()}
        pieces = [tokens.get(x, b"") for x in range(max(tokens) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)

    @functools.cached_property
    def encoder(self) -> ChunkEncoder:
        """Made when first asked for: workers that only decode do without."""
        file = json.loads(self.content)
        vocabulary: dict[str, int] = file["model"]["vocab"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in file["model"]["merges"]]
        pairs = self.pairs = PairEncoder(vocabulary, merges)
        signs = dict(enumerate(byte_alphabet()))

        def encode_chunk(chunk: str) -> list[int]:
            if chunk[chunk[0] == " " :].isalpha():  # one word, in any script
                return pairs.encode(chunk.encode().decode("latin-1").translate(signs))
            ids: list[int] = []
            for word in WORD_PATTERN.findall(chunk):
                ids += pairs.encode(word.encode().decode("latin-1").translate(signs))
            return ids

        specials = {x["content"]: x["id"] for x in file.get("added_tokens", [])}
        largest = max(*vocabulary.values(), *specials.values())
        return ChunkEncoder(encode_chunk, SPACED_WORDS, specials, largest, REMEMBERED)

    def forget(self) -> None:
        """Drop what encoding has met so far: a Python worker outlives its task, and would hold it beside those that work."""
        self.pairs.side_by_side.clear()
        self.encoder.forget()

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids; bytes that are no valid UTF-8 become replacement signs."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        before = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(starts - before, sizes)
        return self.flat[places].tobytes().decode("utf-8", "replace")


@functools.cache
def codec(content: str) -> Codec:
    """One codec for each vocabulary and Python worker."""
    return Codec(content)


def encode(text: Column, vocabulary: str) -> Column:
    """Ids of each text as array<int>; an empty array for a null or empty text.

    `vocabulary` is the content of a byte-level tokenizer file. Strings of its
    special tokens become their ids. Rows don't depend on each other, so
    repeated rows, ties and further columns change nothing.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = codec(vocabulary)
        encoder = table.encoder
        try:
            for texts in batches:
                found = [encoder.ids(x.as_py()) for x in texts]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([np.empty(0, np.uint32), *found]).view(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        finally:
            table.forget()

    # Else Spark encodes once more for each function that takes the ids, such as `decode`.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of each array of ids; an empty text for null."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        table = codec(vocabulary)
        values = rows.values.to_numpy(zero_copy_only=False)
        offsets = rows.offsets.to_numpy()
        return pa.array([table.decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())

    return text_of(ids)
