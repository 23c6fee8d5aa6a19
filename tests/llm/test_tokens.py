import base64
import os
import struct
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmart.llm import byte_bpe, id_files, packing
from gridmart.llm.word_tokens import END_ID, word_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up fragments that meet at the borders of pieces.
PARTS = st.lists(
    st.sampled_from(["a", "the", " ", "  ", "\n", "\t", "é", "\x1c", "\x85", " ", "aaaa", "12", "!!", "'s", "ing", "漢", "😀", "́", "Σ", "\x00", "<|endoftext|>", "."]),
    max_size=25,
).map("".join)
TEXTS = ["", None, "one two  three", "x" * 50_000, "the the the", "Ünï\n\n code <|endoftext|> ", " "]
ROWS = [(i, text, "fr", 1.5) for i, text in enumerate(TEXTS)] + [(2, TEXTS[2], None, None), (None, "no id", "en", 0.0)]
SCHEMA = "doc_id bigint, text string, ids string, length double"


@pytest.fixture(scope="module")
def coder():
    with open(RANKS, "rb") as file:
        return byte_bpe.coder(file.read())


@pytest.fixture(scope="module")
def reference(coder):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


@pytest.fixture(scope="module")
def words():
    with open(WORDS, "rb") as file:
        return word_tokens(file.read())


def ids_of(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(PARTS, st.text(max_size=60)))
def test_byte_bpe_equals_the_library(coder, reference, text):
    packed = coder.encode(text)
    assert ids_of(packed) == reference.encode_ordinary(text)
    assert coder.decode(packed) == text.encode()


def test_byte_bpe_on_a_small_table_of_ambiguous_merges():
    ranks = {bytes((b,)): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259, b"aab": 260, b"cab": 261}
    table = b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in ranks.items())
    coder, library = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for n in range(3**7):
        text = "".join("abc"[n // 3**i % 3] for i in range(7))
        assert coder.encode_piece(text.encode()) == library.encode_ordinary(text)
    assert byte_bpe.coder(table).ranks == ranks


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(PARTS, st.text(max_size=60)))
def test_word_tokens_equal_the_library(words, text):
    assert ids_of(words.encode(text)) == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_odd_rows(spark, reference):
    encoded = byte_bpe.encode_texts(spark.createDataFrame(ROWS, SCHEMA), RANKS)
    rows = byte_bpe.decode_ids(encoded, RANKS).collect()
    expected = sorted(((i, text or "") for i, text, *_ in ROWS), key=str)
    assert sorted(((row["doc_id"], row["decoded"].decode()) for row in rows), key=str) == expected
    assert all(ids_of(row["ids"]) == reference.encode_ordinary(row["decoded"].decode()) for row in rows)
    assert byte_bpe.encode_texts(spark.createDataFrame([], SCHEMA), RANKS).count() == 0


def whole_ids(text):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("lengths", [[1], [2], [6], [21], [1, 2, 6, 21, 300, 4096], [2048]])
def test_packing_pads_short_pieces_little(spark, lengths):
    pieces = spark.range(5000).select(
        "id", F.element_at(F.array(*map(F.lit, lengths)), (F.col("id") % len(lengths) + 1).cast("int")).cast("bigint").alias("length")
    ).selectExpr("id AS doc_id", "0L AS start", "length", "id AS ids_crc32", "length AS doc_tokens")
    rows = packing.pack(pieces).groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max("offset").alias("last"), F.count("*").alias("n")).collect()
    used = [row["used"] for row in rows]
    assert max(used) <= 4096 and sum(row["n"] for row in rows) == 5000
    assert 4096 * (len(rows) - 3) <= 1.01 * sum(used)


def test_packing_places_every_id_once(spark):
    rows = ROWS + [(100 + i, "word " * (i * 37 % 900), "en", 0.0) for i in range(200)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), WORDS, 512).collect()
    pieces, sequences = {}, {}
    for row in packed:
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    for doc_id, text, *_ in rows:
        ids = whole_ids(text)
        own = {row["start"]: row for row in pieces[doc_id]}
        at = 0
        while at < len(ids):
            row = own[at]
            assert (row["doc_tokens"], row["ids_crc32"]) == (len(ids), crc(ids[at : at + row["length"]]))
            at += row["length"]
        assert at == len(ids)
    for held in sequences.values():
        end = 0
        for row in sorted(held, key=lambda row: row["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= 512
    assert sum(row["length"] for row in packed) == sum(len(whole_ids(text)) for _, text, *_ in rows)
    assert sum(row["length"] for row in packed) > 0.9 * 512 * len(sequences)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), WORDS).count() == 0


def test_cutting_patterns_use_every_piece_and_few_sequences():
    counts = {7: 1000, 9: 1000, 16: 10, 3: 501}
    plan = packing.cutting_patterns(counts, 16)
    used = {size: sum(pattern.get(size, 0) * times for pattern, times in plan) for size in counts}
    assert used == counts
    assert all(sum(size * n for size, n in pattern.items()) <= 16 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1 + 1000 + 10 + -(-501 // 5)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 49407), min_size=1, max_size=300), st.integers(1, 4))
def test_range_coder_round_trip(ids, copies):
    import numpy as np

    blocks = [np.array(ids * 2)] * copies + [np.array(ids)]
    payloads = id_files.encode_blocks(blocks)
    for block, read in zip(blocks, id_files.decode_blocks(payloads, [len(b) for b in blocks]), strict=True):
        assert (block == read).all()


def test_id_files_keep_documents_in_order(spark, scratch):
    files = id_files.write_id_files(spark.createDataFrame(ROWS, SCHEMA), f"file://{scratch}/ids", WORDS)
    read = sorted(id_files.read_id_files(files).collect(), key=lambda row: row["start"])
    expected = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    assert [row["doc_id"] for row in read] == [row[0] for row in expected]
    start = 0
    for row in read:
        ids = ids_of(row["ids"])
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    assert sorted(ids_of(row["ids"]) for row in read) == sorted(whole_ids(row[1]) for row in ROWS)
    empty = id_files.write_id_files(spark.createDataFrame([], SCHEMA), f"file://{scratch}/none", WORDS)
    assert id_files.read_id_files(empty).count() == 0


def test_damaged_id_file_is_noticed(spark, scratch):
    files = id_files.write_id_files(spark.createDataFrame(ROWS, SCHEMA), f"file://{scratch}/ids", WORDS)
    path = files.first()["path"].removeprefix("file://")
    with open(path, "r+b") as file:
        file.seek(40)
        byte = file.read(1)
        file.seek(40)
        file.write(bytes((byte[0] ^ 255,)))
    with pytest.raises(Exception, match="damaged"):
        id_files.read_id_files(files).collect()


def test_documents_without_id_are_spread_over_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(id_files, "FILE_BYTES", 1500)
    rows = [(None, f"no id {i}", "en", 0.0) for i in range(300)] + [(i, f"text {i}", "en", 0.0) for i in range(100)]
    files = id_files.write_id_files(spark.createDataFrame(rows, SCHEMA), f"file://{scratch}/ids", WORDS)
    assert max(row["documents"] for row in files.collect()) < 100
    read = sorted(id_files.read_id_files(files).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in read] == [None] * 300 + list(range(100))
    assert sorted(ids_of(row["ids"]) for row in read) == sorted(whole_ids(row[1]) for row in rows)


def test_documents_are_handed_out_before_later_blocks_are_read():
    taken = []

    def blocks():
        for at in range(0, 50, 10):
            taken.append(at)
            yield np.arange(at, at + 10, dtype=np.int64)

    documents = id_files.split_documents(blocks(), np.array([3, 0, 12, 35]))
    assert ids_of(next(documents)) == [0, 1, 2] and taken == [0]
    assert next(documents) == b"" and taken == [0]
    assert ids_of(next(documents)) == list(range(3, 15)) and taken == [0, 10]
    assert ids_of(next(documents)) == list(range(15, 50)) and next(documents, None) is None
    for lengths in ([49], [51]):
        with pytest.raises(ValueError, match="ids than its index"):
            list(id_files.split_documents(blocks(), np.array(lengths)))
