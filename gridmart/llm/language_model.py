"""Score texts with a word trigram model smoothed by deleted interpolation.

A token's probability mixes four estimates: how often it followed the previous two tokens, how
often it followed the previous one, how often it occurs at all, and one share for every known token
and the unknown. The mixture depends on how often the context was seen, and its weights are learned
by expectation-maximisation on texts whose own counts are taken out first.

Documents are kept in blocks of about two million tokens. A block sends each of its distinct words,
pairs and triples once, with its counts, to the task that adds them up, and gets the corpus's counts back
in the same order. So a word that every text has costs one entry per block.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import kept, new_folder, remove_folder

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BLOCK_TOKENS = 2_000_000
BUCKET_KEYS = 2_000_000
FOLDS, UNSEEN_FOLD, TUNING_FOLD = 10, 0, 1
BLOCK = "block bigint, doc_ids array<bigint>, folds array<int>, lengths array<int>, tokens binary, words binary"
ASKED = "kind int, bucket int, block bigint, keys binary, learned binary, tuning binary"
ANSWER = "block bigint, kind int, bucket int, learned binary, tuning binary, known bigint"
SCORED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
PLACES = ("word", "previous", "pair", "context", "triple")
MIX = np.uint64(0x9E3779B97F4A7C15)
KEY_BITS = 40
CONTEXT_BUCKETS = 24
STEPS_PER_OCTAVE = 4


def _array(values, kind: str) -> bytes:
    return np.ascontiguousarray(values, dtype=kind).tobytes()


def _counts(values) -> bytes:
    """Counts are mostly zeros and ones, so packing them saves most of what is shuffled."""
    return zlib.compress(_array(values, "<u4"), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<u4")


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 24
    schema = pa.schema(
        [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("folds", pa.list_(pa.int32())),
         ("lengths", pa.list_(pa.int32())), ("tokens", pa.binary()), ("words", pa.binary())]
    )

    def empty():
        return {b"": 0}, [], [], [], []

    def made(vocabulary, doc_ids, folds, lengths, tokens):
        # The empty word stands for the end of a text. A word's id is the place of its hash.
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in vocabulary], dtype=np.uint64)
        order = np.argsort(hashes, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        row = [[number], [doc_ids], [folds], [lengths], [_array(place[np.concatenate(tokens)], "<i4")], [_array(hashes[order], "<u8")]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    vocabulary, doc_ids, folds, lengths, tokens = state = empty()
    held = 0
    for batch in batches:
        for doc_id, text, fold in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            number_of = vocabulary.setdefault
            words = [number_of(word, len(vocabulary)) for word in WORD.findall(text.encode().lower())]
            words.append(0)
            doc_ids.append(doc_id)
            folds.append(fold)
            lengths.append(len(words))
            tokens.append(np.array(words, dtype=np.int32))
            held += len(words)
            if held >= BLOCK_TOKENS:
                yield made(*state)
                vocabulary, doc_ids, folds, lengths, tokens = state = empty()
                held, number = 0, number + 1
    if held:
        yield made(*state)


def _extended(contexts: np.ndarray, context: np.ndarray, tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hash keys of the distinct contexts with their next words, and each token's place there."""
    distinct, index = np.unique(context.astype(np.int64) * len(words) + tokens, return_inverse=True)
    first, second = contexts[distinct // len(words)], words[distinct % len(words)]
    keys = (first ^ (first >> np.uint64(31))) * MIX + second
    keys = (keys ^ (keys >> np.uint64(29))) * MIX
    order = np.argsort(keys, kind="stable")
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return keys[order], place[index]


def _grams(tokens: np.ndarray, words: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of a block's words, pairs and triples; and places: of each token, its previous token, pair, previous pair and triple.

    Texts start after an end. What came before that end is another text, so there the end alone is
    the context, and the place of the previous pair is one past the last pair.
    """
    end = tokens[-1]
    previous = np.concatenate([[end], tokens[:-1]]).astype(np.int32)
    pairs, pair = _extended(words, previous, tokens, words)
    context = np.where(previous == end, len(pairs), np.concatenate([[0], pair[:-1]])).astype(np.int32)
    triples, triple = _extended(np.append(pairs, words[end]), context, tokens, words)
    return [words, pairs, triples], [tokens, previous, pair, context, triple]


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys of ``KEY_BITS`` bits as packed differences, whose upper bytes are mostly zero."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return zlib.compress(_array(steps.view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8].T, "u1"), 1)


def _unpacked_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(KEY_BITS // 8, -1)
    wide = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    wide[:, : KEY_BITS // 8] = planes.T
    return np.cumsum(wide.view("<u8").ravel(), dtype=np.uint64)


def _ask(buckets: int):
    width = (1 << 64) // buckets + 1
    edges = np.array([i * width for i in range(1, buckets)], dtype=np.uint64)
    # Within its bucket a key needs few bits: the chance of a mix-up is the same at any size.
    spare = np.uint64(max(0, width.bit_length() - KEY_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, words = np.frombuffer(row["tokens"], "<i4"), np.frombuffer(row["words"], "<u8")
                fold = np.repeat(row["folds"], row["lengths"])
                learned, tuning = fold != UNSEEN_FOLD, fold == TUNING_FOLD
                grams, (_, _, pair, _, triple) = _grams(tokens, words)
                for kind, (keys, place) in enumerate(zip(grams, (tokens, pair, triple), strict=True)):
                    counts = [np.bincount(place[mask], minlength=len(keys)) for mask in (learned, tuning)]
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        packed = _packed_keys((keys[a:b] - np.uint64(bucket * width)) >> spare) if kind else _array(keys[a:b], "<u8")
                        yield pa.RecordBatch.from_pydict(
                            {
                                "kind": pa.array([kind], pa.int32()), "bucket": pa.array([bucket], pa.int32()), "block": [row["block"]],
                                "keys": [packed], "learned": [_counts(counts[0][a:b])], "tuning": [_counts(counts[1][a:b])],
                            }
                        )

    return run


def _add_up(asked: pa.Table) -> pa.Table:
    """The corpus's counts for all keys of a bucket, for each block in the order it asked."""
    kind = asked["kind"][0].as_py()
    parts = [_unpacked_keys(packed) if kind else np.frombuffer(packed, "<u8") for packed in asked["keys"].to_pylist()]
    sizes = [len(part) for part in parts]
    distinct, key = np.unique(np.concatenate(parts), return_inverse=True)
    totals = []
    for name in ("learned", "tuning"):
        counts = np.concatenate([_unpacked(packed) for packed in asked[name].to_pylist()])
        totals.append(np.bincount(key, counts, minlength=len(distinct)))
    cuts = np.cumsum(sizes)[:-1]
    answers = [[_counts(part) for part in np.split(total[key], cuts)] for total in totals]
    known = [int((totals[0] > 0).sum()) if kind == 0 else 0] + [0] * (len(sizes) - 1)
    return pa.table(
        {"block": asked["block"], "kind": asked["kind"], "bucket": asked["bucket"], "learned": answers[0], "tuning": answers[1],
         "known": pa.array(known, pa.int64())}
    )


def _places(row: dict) -> list[np.ndarray]:
    """Where the answers for each token of a block stand, as ``_grams`` lists them."""
    return _grams(np.frombuffer(row["tokens"], "<i4"), np.frombuffer(row["words"], "<u8"))[1]


def _answered(answers: pa.Table, name: str) -> list[np.ndarray]:
    """A block's corpus counts of words, pairs and triples, in the order it asked."""
    parts = sorted(answers.select(["kind", "bucket", name]).to_pylist(), key=lambda part: (part["kind"], part["bucket"]))
    return [np.concatenate([_unpacked(part[name]) for part in parts if part["kind"] == kind]).astype(np.float64) for kind in (0, 1, 2)]


def _tuning_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            held = np.repeat(row["folds"], row["lengths"]) == TUNING_FOLD
            packed = [[_array(places[held], "<i4")] for places in _places(row)]
            yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), *map(pa.array, packed)], names=["block", *PLACES])


def _looked_up(counts: list[np.ndarray], places: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Counts of each token's triple, pair and word, and of its contexts of two words and of one."""
    (words, pairs, triples), (word, previous, pair, context, triple) = counts, places
    one = words[previous]
    two = np.where(context < len(pairs), pairs.take(context, mode="clip"), one)
    return triples[triple], pairs[pair], words[word], two, one


def _context_bucket(two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """By how often two words of context were seen, or where they never were, the last one."""
    steps = np.minimum(np.ceil(np.log2(np.where(two > 0, two, one) + 1)).astype(np.int64), CONTEXT_BUCKETS - 1)
    return steps + CONTEXT_BUCKETS * (two > 0)


def learn_weights(evidence: np.ndarray, known: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (triple, pair, word, uniform) per context bucket by expectation-maximisation.

    ``evidence`` has columns bucket, triple, pair and word probability, and count of held-out
    tokens. One imagined token per estimate keeps every weight above zero.
    """
    weights = np.full((2 * CONTEXT_BUCKETS, 4), 1 / 4)
    bucket, times = evidence[:, 0].astype(np.int64), evidence[:, 4]
    estimates = np.column_stack([evidence[:, 1:4], np.full(len(evidence), 1 / (known + 1))])
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (times / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], minlength=len(weights)) for i in range(4)], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    # With the held-out texts' counts put back, a context may reach a bucket that none of them had.
    for at in np.setdiff1d(np.arange(len(weights)), bucket):
        if at % CONTEXT_BUCKETS:
            weights[at] = weights[at - 1]
    return weights


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts: a smoothed word count's and the interpolated model's.

    Learns from rows whose crc32(doc_id as text) mod 10 is not 0; weights are tuned on remainder 1.
    A NULL text is empty and has its end token alone; a NULL ``doc_id`` counts as held out; repeated
    rows are scored, and learned from, each time. Words are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(UNSEEN_FOLD)).cast("int")
    folder = new_folder(spark, "language-model")
    source = documents.select("doc_id", F.coalesce("text", F.lit("")), fold.alias("fold"))
    source.mapInArrow(_to_blocks, BLOCK).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")

    learned_from = F.expr("aggregate(zip_with(folds, lengths, (f, n) -> if(f <> 0, n, 0)), 0L, (s, n) -> s + n)")
    tuned_on = F.expr("aggregate(zip_with(folds, lengths, (f, n) -> if(f = 1, n, 0)), 0L, (s, n) -> s + n)")
    every = F.expr("aggregate(lengths, 0L, (s, n) -> s + n)")
    tokens, tuning, total = (x or 0 for x in blocks.agg(F.sum(learned_from), F.sum(tuned_on), F.sum(every)).first())
    asked = blocks.mapInArrow(_ask(max(4, total // BUCKET_KEYS)), ASKED)
    asked.groupBy("kind", "bucket").applyInArrow(_add_up, ANSWER).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.schema(ANSWER).parquet(f"{folder}/counts")
    known = counts.agg(F.sum("known")).first()[0] or 0
    by_block = counts.drop("known").groupBy("block")

    def tune(block: pa.Table, answers: pa.Table) -> pa.Table:
        at = [np.frombuffer(block[name][0].as_py(), "<i4") for name in PLACES]
        counts = [a - b for a, b in zip(_answered(answers, "learned"), _answered(answers, "tuning"), strict=True)]
        triple, pair, word, two, one = _looked_up(counts, at)
        steps = [np.full(len(word), 9999) for _ in range(3)]
        wholes = (np.maximum(two, 1), np.maximum(one, 1), np.full(len(word), max(1, tokens - tuning)))
        for step, part, whole in zip(steps, (triple, pair, word), wholes, strict=True):
            step[part > 0] = np.round(-np.log2((part / whole)[part > 0]) * STEPS_PER_OCTAVE)
        cells, times = np.unique(np.stack([_context_bucket(two, one), *steps], axis=1), axis=0, return_counts=True)
        return pa.table(dict(zip(("context", "triple", "pair", "word", "times"), (*cells.T, times.astype(np.int64)), strict=True)))

    # Only the tuning texts' tokens travel here; rounded probabilities keep the table small at any size.
    places = blocks.mapInArrow(_tuning_places, "block bigint, " + ", ".join(f"{name} binary" for name in PLACES))
    tuned = places.groupBy("block").cogroup(by_block).applyInArrow(tune, "context bigint, triple bigint, pair bigint, word bigint, times bigint")
    cells = tuned.groupBy("context", "triple", "pair", "word").agg(F.sum("times").alias("times")).toArrow()
    evidence = np.column_stack([column.to_numpy() for column in cells.columns]).astype(np.float64)
    evidence[:, 1:4] = np.where(evidence[:, 1:4] == 9999, 0, 2 ** (-evidence[:, 1:4] / STEPS_PER_OCTAVE))
    weights = learn_weights(evidence, known)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        triple, pair, word, two, one = _looked_up(_answered(answers, "learned"), _places(row))
        weight = weights[_context_bucket(two, one)]
        mixed = weight[:, 0] * triple / np.maximum(two, 1) + weight[:, 1] * pair / np.maximum(one, 1)
        mixed += weight[:, 2] * word / max(1, tokens) + weight[:, 3] / (known + 1)
        base = np.log10((word + 0.1) / (tokens + 0.1 * (known + 1)))
        starts = np.cumsum([0, *row["lengths"][:-1]])
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": [fold == UNSEEN_FOLD for fold in row["folds"]],
                "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                "train_tokens": pa.array([tokens] * len(starts), pa.int64()), "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(mixed), starts),
            }
        )

    by_block = counts.select("block", "kind", "bucket", "learned").groupBy("block")
    scored = blocks.groupBy("block").cogroup(by_block).applyInArrow(score, SCORED).transform(kept)
    remove_folder(spark, folder)
    return scored
