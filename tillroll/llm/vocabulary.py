"""Encode texts with a published tokenizer file through the tokenizers library.

The file's content travels with the job (its size is fixed), so executors need
no copy of it.
"""

from __future__ import annotations

import functools
import os
import re

from tillroll.llm.chunks import ONE_WORD, REMEMBERED, SPACED_WORDS, WORDS, ChunkEncoder, byte_alphabet


@functools.cache
def library_encoder(vocabulary: str, remembered: int = REMEMBERED) -> ChunkEncoder:
    """An encoder for a tokenizer file's content, with the ids that the library gives whole texts.

    It keeps the ids of `remembered` pieces at most.

    Vocabularies that mark a word's end drop white space; the others keep it with the next word.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    drops_space = re.search(r'"end_of_word_suffix":\s*"', vocabulary) is not None
    signs, model = dict(enumerate(byte_alphabet())), tokenizer.model

    def encode(chunk: str) -> list[int]:
        if not ONE_WORD.fullmatch(chunk):
            return tokenizer.encode(chunk, add_special_tokens=False).ids
        word = chunk.lower() if drops_space else chunk
        return [x.id for x in model.tokenize(word.encode().decode("latin-1").translate(signs))]

    specials = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    return ChunkEncoder(encode, WORDS if drops_space else SPACED_WORDS, specials, max(tokenizer.get_vocab().values()), remembered)


def read_vocabulary(path: str) -> str:
    """The content of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
