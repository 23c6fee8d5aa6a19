"""Token counts of whole texts by byte-level BPE, merging many words at once in arrays.

The words of a batch lie end to end in one array of symbols. In each round every word finds its
lowest-ranked pair and all of them are merged together, so a round costs a few array operations
however many words there are. Only how many symbols are left matters: no ids are made.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrow import map_batches
from gridmart.llm.byte_bpe import PIECES, SAFE_CUT, UNUSUAL_SPACE
from gridmart.llm.word_tokens import broadcast_tokenizer

TOKEN_LIMIT = 512
# Texts are taken in slices of about this many characters, so a very long one needs no more memory.
SLICE_CHARS = 1 << 20
MEMO_LETTERS = 8_000_000
NO_PAIR = np.int64(1) << 40


def byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: visible Latin-1 letters for themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


class Sizes(dict):
    """A memo of words' token counts that starts over when full, so a worker's memory stays bounded."""

    letters = 0

    def missing(self, words: set[str]) -> set[str]:
        """The words to count now, so that the memo then holds all of ``words``."""
        new = words.difference(self)
        self.letters += sum(map(len, new))
        if self.letters > MEMO_LETTERS:
            self.clear()
            new, self.letters = words, sum(map(len, words))
        return new


class TokenCounter:
    """Counts tokens as a tokenizer file's merges make them; bytes are symbols 0 to 255, merge r makes 256 + r."""

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        symbols, pairs = byte_of_letter(), []
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs.append((symbols[left], symbols[right]))
            symbols[left + right] = 256 + rank
        self.base = 256 + len(pairs)
        keys = np.array([left * self.base + right for left, right in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.first, self.spaced, self.pieces = Sizes(), Sizes(), Sizes()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merged_sizes(self, words: list[bytes]) -> np.ndarray:
        """How many symbols are left of each word (none empty) once no pair can be merged."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        left, word = sizes.copy(), np.arange(len(words))
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        # The rank of the pair that each symbol forms with the next one of its word.
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(left) - 1] = NO_PAIR
        while len(word):
            lowest = np.minimum.reduceat(ranks, np.cumsum(left) - left)
            going = lowest < NO_PAIR
            if not going.all():
                sizes[word[~going]] = left[~going]
                stays = np.repeat(going, left)
                symbols, ranks = symbols[stays], ranks[stays]
                word, left, lowest = word[going], left[going], lowest[going]
                if not len(word):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, left))
            # In a run of one letter neighbouring pairs overlap: every other one is merged, from the left.
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, hits, 0))
            hits = hits[(hits - run) % 2 == 0]
            symbols[hits] = 256 + ranks[hits]
            keep = np.ones(len(symbols), dtype=np.int64)
            keep[hits + 1] = 0
            left = np.add.reduceat(keep, np.cumsum(left) - left)
            symbols, ranks = symbols[keep == 1], ranks[keep == 1]
            # Only the pairs on both sides of a merged symbol are new.
            merged = hits - np.arange(len(hits))
            new = np.maximum(np.concatenate([merged - 1, merged]), 0)
            ranks[new] = self._rank(symbols[new], symbols[np.minimum(new + 1, len(symbols) - 1)])
            ranks[np.cumsum(left) - 1] = NO_PAIR
        return sizes

    def _learn(self, memo: Sizes, words: set[str], before: str) -> None:
        """Count the words that the memo lacks, all their pieces in one go."""
        cut = {word: PIECES.findall(before + word) for word in memo.missing(words)}
        if pieces := list(self.pieces.missing({piece for found in cut.values() for piece in found})):
            self.pieces.update(zip(pieces, self.merged_sizes([piece.encode() for piece in pieces]).tolist(), strict=True))
        memo.update({word: sum(map(self.pieces.__getitem__, found)) for word, found in cut.items()})

    def _slices(self, text: str) -> Iterable[str]:
        """The text between special tokens, cut before a blank where it is long."""
        for part in self.special.split(text):
            at = 0
            while len(part) - at > SLICE_CHARS and (cut := SAFE_CUT.search(part, at + SLICE_CHARS)):
                yield part[at : cut.start()]
                at = cut.start()
            yield part[at:] if at else part

    def _count(self, slices: list[str]) -> list[int]:
        words = []
        for text in slices:
            if UNUSUAL_SPACE.search(text):
                first, *rest = SAFE_CUT.split(text)
                words.append(([first], rest, 0))
            else:
                firsts, rest = [], []
                for line in text.split("\n"):
                    first, *others = line.split(" ")
                    firsts.append(first)
                    rest += others
                # Between visible characters a line break is a token of its own.
                words.append((firsts, rest, len(firsts) - 1))
        self._learn(self.first, set().union(*(firsts for firsts, _, _ in words)), "")
        self._learn(self.spaced, set().union(*(rest for _, rest, _ in words)), " ")
        return [sum(map(self.first.__getitem__, a)) + sum(map(self.spaced.__getitem__, b)) + breaks for a, b, breaks in words]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's name in a text is that one token."""
        totals = [len(self.special.findall(text)) for text in texts]
        waiting: list[tuple[int, str]] = []
        chars = 0

        def finish() -> None:
            for (at, _), size in zip(waiting, self._count([part for _, part in waiting]), strict=True):
                totals[at] += size
            waiting.clear()

        for at, text in enumerate(texts):
            for part in self._slices(text):
                waiting.append((at, part))
                chars += len(part)
                if chars > SLICE_CHARS:
                    finish()
                    chars = 0
        finish()
        return totals


@lru_cache(maxsize=1)
def token_counter(definition: bytes) -> TokenCounter:
    """The counter of a tokenizer file's content; a worker keeps it, with its memo, between tasks."""
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    ``path`` names a byte-level BPE file of the tokenizers library. No begin or end tokens are added;
    the name of a special token inside a text counts as that token. A NULL text counts as empty, with
    no tokens; repeated rows and a NULL ``doc_id`` stay rows of their own, other columns are ignored.
    """
    definition = broadcast_tokenizer(documents.sparkSession, path)

    def make():
        counter = token_counter(definition.value)
        return lambda doc_ids, sizes, texts: (doc_ids, sizes, counter.count(texts))

    text = F.coalesce("text", F.lit(""))
    source = documents.select("doc_id", F.octet_length(text).cast("bigint"), text)
    counted = map_batches(source, make, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
