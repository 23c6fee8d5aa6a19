"""Byte-level BPE encoding in linear time, and decoding.

A token sequence is what the merge rules produce exactly when every two adjacent tokens are:
encoding the bytes of such a pair alone must give the pair back. So a piece of text is encoded
by taking the longest token at each position and stepping back to a shorter one where two
neighbours don't agree. The answers for pairs of tokens are kept, and each position is given
up at most once, so the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrow import map_batches

# Splits text into the pieces that are encoded separately. White space is Unicode's property,
# which leaves out the separators U+001C to U+001F that Python's own \s has.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
# A blank before a visible character always begins a piece, so text may be cut there.
SAFE_CUT = re.compile(r" (?=\S)")
UNUSUAL_SPACE = re.compile(r"\s\s|[^\S \n]|\s\Z|\A\s")
MEMO_ENTRIES = 500_000
NEVER = 1 << 40


class Memo(dict):
    """A bounded memo: it starts over when full, so a worker's memory stays bounded."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES, longest: int = 64):
        super().__init__()
        self.compute, self.entries, self.longest = compute, entries, longest

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, str) or len(key) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # Tokens are stored backwards and texts are read backwards: a match then ends where
        # the token starts, and the automaton reports the longest one first.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.agree = Memo(self._agree)
        self.halves = Memo(self._halves)
        self.shorter = Memo(self._shorter)
        self.inner = Memo(lambda word: self._pack(word))
        self.spaced = Memo(lambda word: self._pack(" " + word))

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        parts = [self.ranks[bytes((b,))] for b in self.bytes_of[token]]
        while len(parts) > 2:
            joined = [self.ranks.get(self.bytes_of[a] + self.bytes_of[b], NEVER) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at : at + 2] = [joined[at]]
        return parts[0], parts[1]

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        text = self.bytes_of[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)

    def _agree(self, pair: tuple[int, int]) -> bool:
        """Whether no merge ever crosses the border between the two tokens.

        Undo the merges inside both tokens from the last to the first. Each state shows the
        two parts that met at the border then; they would have merged if their rank came
        before the merges that took them away (on the left also at equal rank, as merges of
        one rank go from left to right).
        """
        left, right = pair
        left_until = right_until = NEVER
        while True:
            rank = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            can_left, can_right = len(self.bytes_of[left]) > 1, len(self.bytes_of[right]) > 1
            if can_right and (right >= left or not can_left):
                right_until, right = right, self.halves[right][0]
            elif can_left:
                left_until, left = left, self.halves[left][1]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        size = len(piece)
        longest: list[int | None] = [None] * (size + 1)
        for end, rank in self.automaton.iter(piece[::-1].decode("latin-1")):
            if longest[size - 1 - end] is None:
                longest[size - 1 - end] = rank
        tokens: list[int] = []
        given_up = bytearray(size + 1)
        at, token = 0, longest[0]
        while at < size:
            while token is not None:
                end = at + len(self.bytes_of[token])
                if not given_up[end] and (not tokens or self.agree[tokens[-1], token]):
                    break
                token = self.shorter[token]
            if token is None:
                given_up[at] = 1
                last = tokens.pop()
                at -= len(self.bytes_of[last])
                token = self.shorter[last]
            else:
                tokens.append(token)
                at, token = end, longest[end]
        return tokens

    def _pack(self, text: str) -> bytes:
        ids = [i for piece in PIECES.findall(text) for i in self.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if UNUSUAL_SPACE.search(text):
            first, *rest = SAFE_CUT.split(text)
            return self.inner[first] + b"".join(map(self.spaced.__getitem__, rest))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.inner[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.inner["\n"].join(lines)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def coder(table: bytes) -> ByteBpe:
    """The coder of a rank table's text; a worker keeps it, with its memo, between tasks."""
    pairs = (line.split() for line in table.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs})


def _broadcast(frame: DataFrame, path: str):
    with open(path, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's token ids, packed as little-endian uint32.

    ``path`` names a rank table (a line per token: its bytes in base64, its rank). A NULL text
    counts as empty and gets no ids; repeated rows and NULL ``doc_id`` stay rows of their own,
    other columns are ignored.
    """
    table = _broadcast(documents, path)

    def make():
        encode = coder(table.value).encode
        return lambda doc_ids, texts: (doc_ids, [encode(text) for text in texts])

    source = documents.select("doc_id", F.coalesce("text", F.lit("")))
    return map_batches(source, make, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the UTF-8 bytes that the ids of ``encode_texts`` stand for."""
    table = _broadcast(encoded, path)

    def make():
        decode = coder(table.value).decode
        return lambda doc_ids, ids: (doc_ids, ids, [decode(packed) for packed in ids])

    return map_batches(encoded.select("doc_id", "ids"), make, "doc_id bigint, ids binary, decoded binary")
