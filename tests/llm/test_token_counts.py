import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmart.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up fragments that meet at the borders of words, repeat letters or name a special token.
FRAGMENTS = ["a", "aaa", "the", " ", "  ", "\n", "\t", "é", "\x1c", "\x85", "12", "!!", "==", "'s", "ing", "漢", "😀", "Σ", "\x00", "<|endoftext|>", "<|endo", "."]


@pytest.fixture(scope="module")
def counter():
    with open(PATH, "rb") as file:
        return token_counts.TokenCounter(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def _sizes(library, texts):
    return [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.text(max_size=30)), max_size=5))
def test_counts_equal_the_library(counter, library, texts):
    assert counter.count(texts) == _sizes(library, texts)


def test_slices_and_a_full_memo_change_nothing(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_CHARS", 40)
    monkeypatch.setattr(token_counts, "MEMO_LETTERS", 60)
    texts = ["the  quick brown fox\njumps over " * 9, "", "a" * 500, "word " * 60 + "\n\n x"]
    assert counter.count(texts) == _sizes(library, texts)


def test_words_of_one_letter_merge_from_the_left(counter):
    words = [b"a" * size for size in range(1, 40)] + [b"ab"]
    alone = [int(counter.merged_sizes([word])[0]) for word in words]
    assert np.array_equal(counter.merged_sizes(words), alone)


def test_every_row_is_counted(spark, library):
    texts = ["one two", None, "", "one two", "x" * 200_000, "é<|endoftext|>", "so long " * 40_000]
    rows = [(i, text, "n", 2) for i, text in enumerate(texts)] + [(0, "one two", None, None), (None, "no id", None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, n_bytes string, n_tokens int")
    expected = sorted((str(i), len((t or "").encode()), n, n > 512) for (i, t, *_), n in zip(rows, _sizes(library, [t or "" for _, t, *_ in rows])))
    assert sorted((str(row[0]), *row[1:]) for row in token_counts.count_tokens(frame, PATH).collect()) == expected
    assert token_counts.count_tokens(frame.limit(0), PATH).count() == 0
