"""Cut texts where byte-pair encoders cannot merge, and remember what each piece encodes to.

Byte-pair encoders never merge across the start of a word, so a text's ids are
its chunks' ids in a row. Prose repeats its words, so a task looks most chunks
up and encodes only new ones.
"""

from __future__ import annotations

import ctypes
import re
import sys
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: White space as the Unicode property has it (Python's own class also holds \x1c to \x1f).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters up to a sign that always starts a new piece: most words, whatever follows them.
PLAIN_WORD = rf"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[{SPACE},.;:!?|)]|\Z)"
#: A word with the blank before it; else white space, less the blank that the next word takes.
SPACED_WORDS = re.compile(rf" ?{PLAIN_WORD}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
WORDS = re.compile(rf"{PLAIN_WORD}|[^{SPACE}]+")
#: Pieces that are one word to every vocabulary, with nothing to normalise but their case.
ONE_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: Entries a task keeps. The older half goes when the newer one is full, but for words that came up again.
REMEMBERED = 400_000


def byte_alphabet() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 signs stand for themselves; the others take the code points from 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(x) if x in plain else chr(next(others)) for x in range(256)]


def release_memory() -> None:
    """Give freed memory back to the system: allocators keep it, and idle Python workers would hold it beside busy ones."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


class Known(dict):
    """Ids of the pieces met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], list[int]], most: int):
        super().__init__()
        self.encode = encode
        self.most = most
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(chunk)
        if found is None:
            found = array("I", self.encode(chunk)).tobytes()
        self[chunk] = found
        return found


class ChunkEncoder:
    """Ids of whole texts from an encoder of small pieces.

    `specials` are strings that stand for one id each wherever they occur;
    `largest_id` is the largest id of the vocabulary.
    """

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        chunk_pattern: re.Pattern,
        specials: dict[str, int],
        largest_id: int,
        remembered: int = REMEMBERED,
    ):
        self.largest_id = largest_id
        self.chunk_pattern = chunk_pattern
        self.specials = specials
        self.split_specials = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self.known = Known(encode, remembered)

    def forget(self) -> None:
        """Drop the pieces met so far: a Python worker outlives its task, and would hold them through all later ones."""
        self.known.clear()
        self.known.older = {}
        release_memory()

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return np.empty(0, np.uint32)
        if self.split_specials and any(x in text for x in self.specials):
            parts = self.split_specials.split(text)
            found = [
                np.array([self.specials[part]], np.uint32) if part in self.specials else self._plain(part)
                for part in parts
            ]
            return np.concatenate(found)
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.chunk_pattern.findall(text))), np.uint32)
