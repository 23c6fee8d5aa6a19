"""Token ids of whole texts by the tokenizers library, with a memo of words."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridmart.llm.byte_bpe import Memo

END_ID = 2
# The tokenizer's own split pattern, for lower-case printable ASCII.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")
# Python splits words here too, but the tokenizer takes these for visible characters.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokens:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    The library encodes each distinct piece of a word once; texts are joined from the memo.
    Packed ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces = Memo(self._piece, entries=300_000)
        self.words = Memo(self._word, entries=600_000)

    def _piece(self, piece: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            return b"".join([self.pieces[piece] for piece in ASCII_PIECES.findall(word.lower())])
        return b"".join([self.pieces[piece] for piece, _ in self.split(self.normalize(word))])

    def encode(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(definition: bytes) -> WordTokens:
    """The encoder of a tokenizer file's content; a worker keeps it between tasks."""
    return WordTokens(Tokenizer.from_str(definition.decode()))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
