"""Pack documents into fixed-length training sequences: cutting stock by column generation."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.arrow import map_batches
from gridmart.llm.storage import kept
from gridmart.llm.word_tokens import END_ID, broadcast_tokenizer, word_tokens

SEQUENCE_TOKENS = 4096
# The linear program counts in units of this many tokens, so it has at most 256 sizes.
UNIT = 16
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
GROUP_ROWS = 50_000


def document_pieces(documents: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces to pack: each document's ids and an end id, cut only where longer than a sequence."""
    definition = broadcast_tokenizer(documents.sparkSession, path)
    end = np.array([END_ID], "<u4").tobytes()

    def make():
        encode = word_tokens(definition.value).encode

        def pieces(doc_ids, texts):
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    part = ids[4 * start : 4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            return zip(*rows, strict=True) if rows else [[]] * 5

        return pieces

    return map_batches(documents.select("doc_id", F.coalesce("text", F.lit(""))), make, PIECE)


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack by dynamic programming: the most valuable filling of one sequence."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            worth = values[:fits] + best[room - sizes[:fits]]
            at = int(worth.argmax())
            if worth[at] > best[room] + 1e-12:
                best[room], chosen[room] = worth[at], at
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return best[capacity], pattern


def cutting_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces per size) and how often to use each, so that all ``counts`` are packed.

    Solves the linear program by column generation: start from one size per pattern and bring in
    the pattern that the knapsack prices best, until none improves. Its solution is rounded down;
    the few pieces left over, less than one sequence per pattern, are packed largest first.
    """
    if not counts:
        return []
    sizes = np.array(sorted(counts), dtype=np.int64)
    left = np.array([counts[int(size)] for size in sizes], dtype=np.int64)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ left
    for _ in range(40 * len(sizes)):
        worth, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + 1e-7:
            break
        direction = inverse @ pattern
        limits = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(limits.argmin())
        patterns[:, out] = pattern
        inverse[out] /= direction[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(direction[others], inverse[out])
        used = np.maximum(inverse @ left, 0)
    plan = []
    for column, times in zip(patterns.T.round().astype(np.int64), np.floor(used + 1e-6).astype(np.int64), strict=True):
        held = column > 0
        times = int(min(times, (left[held] // column[held]).min()))
        if times > 0:
            left -= times * column
            plan.append((column, times))
    while left.any():
        column, room = np.zeros_like(left), capacity
        for at in reversed(range(len(sizes))):
            column[at] = min(left[at], room // sizes[at])
            room -= column[at] * sizes[at]
        times = int((left[column > 0] // column[column > 0]).min())
        left -= times * column
        plan.append((column, times))
    return [({int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}, times) for column, times in plan]


def bundled(lengths: dict[int, int], capacity: int) -> tuple[list[tuple[int, ...]], dict[int, int]]:
    """How pieces form the items that are packed, and the number of items per size in units.

    ``UNIT`` short pieces of one length make an item of exactly as many units as a piece has tokens,
    so nothing is lost by rounding. Only long pieces, and fewer than ``UNIT`` short ones per length,
    are items of their own and rounded up. The rows hold a length, its ranks from and to, the pieces
    an item has, the items' size and the first item's rank in that size.
    """
    items, sizes = [], Counter()
    for length, times in sorted(lengths.items()):
        whole = times // UNIT * UNIT if length <= capacity else 0
        for start, end, each, size in ((0, whole, UNIT, length), (whole, times, 1, -(-length // UNIT))):
            if start < end:
                items.append((length, start, end, each, size, sizes[size]))
                sizes[size] += (end - start) // each
    return items, dict(sizes)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there, without gaps from 0.

    Only the histogram of lengths reaches the driver, at most a row per length. Pieces of one
    length are ranked in groups dealt by a hash, so a length that many documents share spreads
    over tasks; a rank then tells the sequence by the plan. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    stored = pieces.transform(kept)
    lengths = {row["length"]: row["n"] for row in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # A power-of-two number of groups per length, at most GROUP_ROWS rows each on average.
    spread = [(length, 1 << (times // GROUP_ROWS).bit_length()) for length, times in lengths.items()]
    dealt = stored.join(F.broadcast(spark.createDataFrame(spread, "length bigint, groups bigint")), "length")
    dealt = dealt.withColumn("deal", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), "groups"))
    per_group = dealt.groupBy("length", "deal").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = per_group.select("length", "deal", before.alias("before"))

    items, counts = bundled(lengths, sequence_tokens // UNIT)
    segments, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for pattern, times in cutting_patterns(counts, sequence_tokens // UNIT):
        for size, each in pattern.items():
            segments.append((size, taken[size], taken[size] + each * times, each, sequence))
            taken[size] += each * times
        sequence += times
    plan = spark.createDataFrame(segments, "size bigint, from_item bigint, to_item bigint, items bigint, first_sequence bigint")
    bundles = spark.createDataFrame(items, "length bigint, from_rank bigint, to_rank bigint, each bigint, size bigint, first_item bigint")

    in_group = Window.partitionBy("length", "deal").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("place", F.row_number().over(in_group)).join(first, ["length", "deal"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place") - 1).join(F.broadcast(bundles), "length")
    ranked = ranked.where("rank >= from_rank and rank < to_rank").withColumn("item", F.expr("first_item + (rank - from_rank) div each"))
    placed = ranked.join(F.broadcast(plan), "size").where("item >= from_item and item < to_item").select(
        *pieces.columns, F.expr("first_sequence + (item - from_item) div items").alias("sequence_id")
    )
    # A sequence holds at most as many pieces as tokens.
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    filled = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(filled, F.lit(0)))


def pack_documents(documents: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    A row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. ``path`` names the tokenizer's
    file. A NULL text counts as empty and holds the end id alone; repeated rows are packed again.
    """
    return pack(document_pieces(documents, path, sequence_tokens), sequence_tokens)
