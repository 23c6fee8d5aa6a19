"""Near duplicates by SimHash fingerprints, found with balls of variants that meet half way."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrow import map_batches
from gridmart.llm.components import connected_components
from gridmart.llm.exact import text_sha256
from gridmart.llm.storage import kept

SHINGLE_WORDS = 3
MOST_BITS = 3
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Three blocks of the 64 bits. Of three differing bits at least one lies in some block, so
# without it at most two differ, and both sides reach a common variant by flipping one bit each.
BLOCKS = tuple(((1 << size) - 1) << start for start, size in ((0, 21), (21, 21), (42, 22)))
# Runs up to this length are compared by shifting; longer ones each on their own.
SHORT_RUN = 8
TILE = 1024


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = WORD.findall(text.encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends[:-1]]
    count = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts[:count], last, strict=True)], dtype="<u8")
    # Long texts are counted in slices, so the bits of one text never fill the memory.
    totals = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``; a NULL text has no words and gets fingerprint 0."""

    def make():
        return lambda doc_ids, texts: (doc_ids, [fingerprint(text, shingle_words) for text in texts])

    return map_batches(documents.select("doc_id", F.coalesce("text", F.lit(""))), make, "doc_id bigint, bits bigint")


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for block in BLOCKS:
            flips = [0, *(1 << i for i in range(64) if not block >> i & 1)]
            kept = bits & np.uint64(~block & (1 << 64) - 1)
            for at in range(0, len(bits), 8192):
                variants = kept[at : at + 8192, None] ^ np.array(flips, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [variants.ravel().view(np.int64), np.repeat(bits[at : at + 8192], len(flips)).view(np.int64)],
                    names=["variant", "bits"],
                )


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_BITS


def spanning_links(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints of one long run, one per fingerprint that joins a component.

    Tiles of the run are compared, never stored as pairs: each found fingerprint looks for the
    ones that no component has yet.
    """
    found_a, found_b = [], []
    left = bits
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            owner = np.full(len(left), -1)
            for at in range(0, len(front), TILE):
                open_ = np.flatnonzero(owner < 0)
                for some in np.array_split(open_, len(open_) // TILE + 1):
                    near = _near(left[some, None], front[None, at : at + TILE])
                    hit = near.any(axis=1)
                    owner[some[hit]] = at + near[hit].argmax(axis=1)
            hit = owner >= 0
            found_a.append(front[owner[hit]])
            found_b.append(left[hit])
            front, left = left[hit], left[~hit]
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _run_links(variants: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
    """Verified links within runs of equal variants."""
    starts = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]]) if len(variants) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(variants)])
    found = [(np.zeros(0, dtype=np.uint64),) * 2]
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for step in range(1, SHORT_RUN):
        hit = np.flatnonzero((variants[step:] == variants[:-step]) & short[step:])
        hit = hit[_near(bits[hit], bits[hit + step])]
        found.append((bits[hit], bits[hit + step]))
    for run in np.flatnonzero(sizes > SHORT_RUN):
        found.append(spanning_links(np.unique(bits[starts[run] : starts[run] + sizes[run]])))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.RecordBatch.from_arrays(
        [np.ascontiguousarray(pairs[:, i]).view(np.int64) for i in (0, 1)], names=["a", "b"]
    )


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by variant; the last run of a batch waits for the next one."""
    held_variants = held_bits = np.zeros(0, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        variants, bits = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))
        variants, bits = np.concatenate([held_variants, variants]), np.concatenate([held_bits, bits])
        cut = int(np.flatnonzero(variants != variants[-1])[-1]) + 1 if variants[0] != variants[-1] else 0
        yield _run_links(variants[:cut], bits[:cut])
        held_variants, held_bits = variants[cut:], bits[cut:]
    yield _run_links(held_variants, held_bits)


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``bits`` which differ in three bits or fewer.

    Every fingerprint emits, without each block of its bits in turn, all variants within one bit:
    131 rows. Two near fingerprints share a variant; sorting brings them together, and the whole
    fingerprints are then compared.
    """
    variants = distinct.select("bits").mapInArrow(_variants, "variant bigint, bits bigint")
    met = variants.repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(_meet, "a bigint, b bigint").distinct()


def _components(marked: DataFrame, name: Column) -> DataFrame:
    """``bits`` and ``component_id``, the smallest ``name`` of all rows in the component of these bits."""
    distinct = marked.groupBy("bits").agg(F.min(name).alias("first_doc")).transform(kept)
    roots = connected_components(near_fingerprints(distinct)).withColumnRenamed("node", "bits")
    grouped = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return grouped.select("bits", "root").join(smallest, "root").select("bits", "component_id").transform(kept)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at most
    three bits. Texts without words, NULL among them, have fingerprint 0 and link like any other.
    Documents with one fingerprint are joined by it, so thousands of copies cost no pairs. A NULL
    ``doc_id`` stays a row, and is its component's id only if there is no other.
    """
    marked = fingerprints(documents, shingle_words).transform(kept)
    return marked.join(_components(marked, F.col("doc_id")), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def representatives(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``kept`` for every row of ``documents``.

    Kept are the rows of one id and text in each near-duplicate component: of its smallest
    ``doc_id``, or NULL if there is no other, the text with the smallest digest.
    """

    def make():
        return lambda doc_ids, digests, texts: (doc_ids, digests, [fingerprint(text, shingle_words) for text in texts])

    texts = documents.select("doc_id", text_sha256().alias("text_sha256"), F.coalesce("text", F.lit("")))
    marked = map_batches(texts, make, "doc_id bigint, text_sha256 string, bits bigint").transform(kept)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")
    return marked.join(_components(marked, name), "bits").select(
        "doc_id", "text_sha256", name.eqNullSafe(F.col("component_id")).alias("kept")
    )
