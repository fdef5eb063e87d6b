"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Lower-case letters followed by one mark: the tokenizer splits the two before it merges.
LETTERS_AND_MARK = re.compile("([a-zß-öø-ÿ]+)([.,])")


class WordEncoder(dict):
    """Encodes texts with a word-splitting, lower-casing tokenizer, remembering each word's ids.

    Such a tokenizer never merges across white space, so a text's ids are those of its words in
    turn. Ids are bytes: little-endian unsigned 32-bit integers. ``limit`` bounds the number of
    remembered words; when it is reached, remembering starts afresh. Words of more than ``LONGEST``
    bytes, such as encoded files, are not remembered, which bounds the memory too.
    """

    LONGEST = 64

    def __init__(self, tokenizer: Tokenizer, limit: int = 700_000):
        super().__init__()
        self.tokenizer = tokenizer
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if parts := LETTERS_AND_MARK.fullmatch(text):
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= self.LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text; a null text has none.

        ASCII letters are lowered first so that fewer words differ. That changes no id unless an
        accent follows as a character of its own (such accents start with the byte 0xCC) or the
        text spells a special token.
        """
        if not text:
            return b""
        if b"\xcc" not in text and b"<|" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of the tokenizer file at ``path``, kept for all tasks of a worker process."""
    return WordEncoder(Tokenizer.from_file(path))


def slices(batch, rows: int = 500) -> Iterator:
    """An Arrow batch in parts of at most ``rows`` rows, so that results stay small in memory."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
