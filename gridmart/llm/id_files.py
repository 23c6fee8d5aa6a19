"""Token ids in compact binary files: context mixing drives a range coder in separate blocks.

File format (all integers little-endian): the line ``MAGIC``; blocks, each with the number of ids,
the number of payload bytes and the CRC-32 of the payload and of the ids, then the payload; a
header of zeros; the index, as its CRC-32, its packed size and its zlib-packed bytes: the number of documents, a byte
per document (1: it has a doc_id), all doc_ids (int64) and all lengths (int64); the index's place in
the file (int64).

Every block starts from an empty model, so it is read without any other. A reader takes the index
first and then hands out documents as their blocks are decoded.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import kept
from gridmart.llm.warc import _open
from gridmart.llm.word_tokens import END_ID, broadcast_tokenizer, word_tokens

MAGIC = b"TOKEN-IDS-2\n"
BLOCK_IDS = 8192
# A file takes texts up to about this size, each document counting for some bytes of the index as well.
FILE_BYTES, ENTRY_BYTES = 256 << 20, 64
# Documents are handed out in batches of at most so many rows, cut after so many bytes.
BATCH_ROWS, BATCH_BYTES = 1000, 16 << 20
# Blocks coded side by side, each step for all of them at once.
LANES = 1024
SLOT_BITS, SHARE_BITS, RAW_BITS = 13, 10, 16
SLOTS, SHARES = 1 << SLOT_BITS, 1 << SHARE_BITS
ORDER1, ORDER2 = 1 << 12, 1 << 13
# The order-0 frequencies are counted anew whenever the block's history has doubled.
COUNTED_AT = (0, 64, 128, 256, 512, 1024, 2048, 4096)
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)


class Mixer:
    """What orders 1 and 2 predict in every lane, and how far each order has been right there.

    Each order names the id that last followed its context. The shares of the three orders are
    learned apart for three states: no order-2 prediction, both orders agree, they differ.
    """

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.after1 = np.full((lanes, ORDER1), -1, dtype=np.int32)
        self.after2 = np.full((lanes, ORDER2), -1, dtype=np.int32)
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before = np.zeros(lanes, dtype=np.int64)
        self.right = np.ones((lanes, 3, 3), dtype=np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, ...]:
        self.n, lane = n, self.lane[:n]
        self.slot1 = self.last[:n] & (ORDER1 - 1)
        self.slot2 = (self.last[:n] * 40503 + self.before[:n] * 9973) & (ORDER2 - 1)
        first, second = self.after1[lane, self.slot1], self.after2[lane, self.slot2]
        self.state = np.where(second < 0, 0, np.where(first == second, 1, 2))
        right = self.right[lane, self.state]
        total = right.sum(axis=1)
        share2 = right[:, 2] * (SHARES - 3) // total + 1
        share1 = right[:, 1] * (SHARES - 3) // total + 1
        return first, second, share1, share2

    def learn(self, ids: np.ndarray, order: np.ndarray) -> None:
        lane = self.lane[: self.n]
        self.after1[lane, self.slot1] = ids
        self.after2[lane, self.slot2] = ids
        self.right[lane, self.state, order] += 1
        self.before[: self.n] = self.last[: self.n]
        self.last[: self.n] = ids


def order0(history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids seen so far with their first slot and number of slots; slots from 0 on mean a new id."""
    if not len(history):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    counts = np.bincount(history)
    seen = np.flatnonzero(counts)
    new = max(1, SLOTS * len(seen) // (len(history) + len(seen)) // 2)
    slots = 1 + counts[seen] * (SLOTS - new - len(seen)) // len(history)
    return seen, SLOTS - slots.sum() + np.cumsum(slots) - slots, slots


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Payloads of blocks of ids below 65536; only the last block may be shorter than the first."""
    lanes, size = len(blocks), len(blocks[0])
    ids = np.zeros((size, lanes), dtype=np.int64)
    for at, block in enumerate(blocks):
        ids[: len(block), at] = block
    mixer = Mixer(lanes)
    low, reach = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    put_lanes, put_words = [], []

    def code(lane, start, width, bits):
        unit = reach[lane] >> np.uint64(bits)
        at = low[lane] + start.astype(np.uint64) * unit
        span = width.astype(np.uint64) * unit
        full = np.flatnonzero(span <= LOW_WORD)
        if len(full):
            # The top word is settled once the interval is cut at the border it may cross.
            room = LOW_WORD - (at[full] & LOW_WORD)
            put_lanes.append(lane[full])
            put_words.append((at[full] >> WORD).astype(np.uint32))
            span[full] = np.minimum(span[full], room + np.uint64(1)) << WORD
            at[full] <<= WORD
            span[full] -= span[full] == 0
        low[lane], reach[lane] = at, span

    for t in range(size):
        n = lanes if t < len(blocks[-1]) else lanes - 1
        if t in COUNTED_AT:
            end = min([c for c in COUNTED_AT if c > t] + [size])
            starts = np.zeros((end - t, lanes), dtype=np.int64)
            widths = np.zeros((end - t, lanes), dtype=np.int64)
            fresh = np.full(lanes, SLOTS)
            for lane in range(lanes):
                seen, first_slot, slots = order0(ids[:t, lane])
                if len(seen):
                    fresh[lane] = first_slot[0]
                    place = np.minimum(np.searchsorted(seen, ids[t:end, lane]), len(seen) - 1)
                    known = seen[place] == ids[t:end, lane]
                    starts[:, lane], widths[:, lane] = first_slot[place] * known, slots[place] * known
            began = t
        now, lane = ids[t, :n], mixer.lane[:n]
        first, second, share1, share2 = mixer.predict(n)
        order = np.where(now == second, 2, np.where(now == first, 1, 0))
        start0, width0 = starts[t - began, :n], widths[t - began, :n]
        new = width0 == 0
        rest = SHARES - share1 - share2
        start = np.where(order == 2, 0, np.where(order == 1, share2 * SLOTS, (share1 + share2) * SLOTS + start0 * rest))
        width = np.where(order == 2, share2 * SLOTS, np.where(order == 1, share1 * SLOTS, np.where(new, fresh[:n], width0) * rest))
        code(lane, start, width, SLOT_BITS + SHARE_BITS)
        raw = np.flatnonzero(new & (order == 0))
        if len(raw):
            code(raw, now[raw], np.ones(len(raw), dtype=np.int64), RAW_BITS)
        mixer.learn(now, order)
    every = np.arange(lanes)
    lane = np.concatenate([*put_lanes, every, every])
    word = np.concatenate([*put_words, (low >> WORD).astype(np.uint32), (low & LOW_WORD).astype(np.uint32)])
    by_lane = np.argsort(lane, kind="stable")
    return [part.astype("<u4").tobytes() for part in np.split(word[by_lane], np.cumsum(np.bincount(lane))[:-1])]


def decode_blocks(payloads: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of blocks that ``encode_blocks`` made in one call."""
    lanes, size = len(payloads), sizes[0]
    words = np.frombuffer(b"".join(payloads) + bytes(8), "<u4").astype(np.uint64)
    lengths = np.array([len(p) // 4 for p in payloads])
    at_word = np.cumsum(lengths) - lengths
    value = words[at_word] << WORD | words[at_word + 1]
    at_word += 2
    ids = np.zeros((size, lanes), dtype=np.int64)
    mixer = Mixer(lanes)
    # ``value`` is counted from the interval's lower end; ``low`` only tells where borders lie.
    low, reach = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)

    def take(lane, start, width, unit):
        skip = start.astype(np.uint64) * unit
        at, rest, span = low[lane] + skip, value[lane] - skip, width.astype(np.uint64) * unit
        full = np.flatnonzero(span <= LOW_WORD)
        if len(full):
            room = LOW_WORD - (at[full] & LOW_WORD)
            span[full] = np.minimum(span[full], room + np.uint64(1)) << WORD
            at[full] <<= WORD
            rest[full] = rest[full] << WORD | words[at_word[lane[full]]]
            at_word[lane[full]] += 1
            span[full] -= span[full] == 0
        low[lane], value[lane], reach[lane] = at, rest, span

    for t in range(size):
        n = lanes if t < sizes[-1] else lanes - 1
        if t in COUNTED_AT:
            fresh = np.full(lanes, SLOTS)
            symbol, begins, wide = (np.zeros((lanes, SLOTS), dtype=np.uint16) for _ in range(3))
            for lane in range(lanes):
                seen, first_slot, slots = order0(ids[:t, lane])
                if len(seen):
                    fresh[lane] = first_slot[0]
                    for table, values in ((symbol, seen), (begins, first_slot), (wide, slots)):
                        table[lane, first_slot[0] :] = np.repeat(values, slots)
        lane = mixer.lane[:n]
        first, second, share1, share2 = mixer.predict(n)
        rest = SHARES - share1 - share2
        unit = reach[:n] >> np.uint64(SLOT_BITS + SHARE_BITS)
        found = np.minimum(value[:n] // unit, np.uint64(SLOTS * SHARES - 1)).astype(np.int64)
        share = found >> SLOT_BITS
        order = np.where(share < share2, 2, np.where(share < share1 + share2, 1, 0))
        base = (share1 + share2) * SLOTS
        slot = np.where(order == 0, (found - base) // rest, 0)
        new = slot < fresh[:n]
        start0 = np.where(new, 0, begins[lane, slot])
        width0 = np.where(new, fresh[:n], wide[lane, slot])
        start = np.where(order == 2, 0, np.where(order == 1, share2 * SLOTS, base + start0 * rest))
        width = np.where(order == 2, share2 * SLOTS, np.where(order == 1, share1 * SLOTS, width0 * rest))
        take(lane, start, width, unit)
        now = np.where(order == 2, second, np.where(order == 1, first, symbol[lane, slot])).astype(np.int64)
        raw = np.flatnonzero(new & (order == 0))
        if len(raw):
            unit = reach[raw] >> np.uint64(RAW_BITS)
            now[raw] = np.minimum(value[raw] // unit, np.uint64((1 << RAW_BITS) - 1)).astype(np.int64)
            take(raw, now[raw], np.ones(len(raw), dtype=np.int64), unit)
        ids[t, :n] = now
        mixer.learn(now, order)
    return [ids[:n, lane] for lane, n in enumerate(sizes)]


def _write_wave(out, ids: np.ndarray) -> None:
    blocks = [ids[at : at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS)]
    for block, payload in zip(blocks, encode_blocks(blocks), strict=True):
        checks = zlib.crc32(payload), zlib.crc32(block.astype("<u4").tobytes())
        out.write(struct.pack("<4I", len(block), len(payload), *checks) + payload)


def write_id_files(documents: DataFrame, folder: str, path: str) -> DataFrame:
    """Write all documents' ids, each with an end id, to files in ascending ``doc_id`` order.

    Returns the list of files: ``part`` (their order), ``path``, ``documents`` and ``n_ids``. A NULL
    text has the end id alone; NULL ``doc_id`` come first; repeated rows are written again. Texts that
    share a ``doc_id``, or have none, lie in the order of their hashes and may be spread over files.
    Every task attempt writes a file of its own, of which only the listed one counts.
    """
    _open(folder)
    definition = broadcast_tokenizer(documents.sparkSession, path)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(definition.value).encode
        context = TaskContext.get()
        store, base = _open(folder)
        name = f"ids-{context.partitionId():05d}-{context.taskAttemptId()}.bin"
        known, doc_ids, lengths = array("B"), array("q"), array("q")
        waiting, held, out = [], 0, None
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(MAGIC)
                packed = encode(text) + end
                known.append(doc_id is not None)
                doc_ids.append(doc_id or 0)
                lengths.append(len(packed) // 4)
                waiting.append(packed)
                held += len(packed) // 4
                while held >= LANES * BLOCK_IDS:
                    ids = np.frombuffer(b"".join(waiting), "<u4")
                    _write_wave(out, ids[: LANES * BLOCK_IDS])
                    waiting, held = [ids[LANES * BLOCK_IDS :].tobytes()], held - LANES * BLOCK_IDS
        if out is None:
            return
        if held:
            _write_wave(out, np.frombuffer(b"".join(waiting), "<u4"))
        listed, sizes = (np.asarray(values, "<i8").tobytes() for values in (doc_ids, lengths))
        index = struct.pack("<q", len(doc_ids)) + known.tobytes() + listed + sizes
        small = zlib.compress(index)
        out.write(bytes(16))
        place = out.tell()
        out.write(struct.pack("<IQ", zlib.crc32(index), len(small)) + small + struct.pack("<q", place))
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"part": [context.partitionId()], "path": [f"{folder}/{name}"], "documents": [len(doc_ids)], "n_ids": [sum(lengths)]}
        )

    # The hash spreads texts without a ``doc_id`` of their own over files.
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(ENTRY_BYTES).cast("bigint"))).first()[0] or 0
    files = size // FILE_BYTES + 1
    enough = files <= int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a number Spark may join small partitions.
    ordered = rows.repartitionByRange("doc_id", "hash") if enough else rows.repartitionByRange(files, "doc_id", "hash")
    ordered = ordered.sortWithinPartitions("doc_id", "hash").drop("hash")
    return ordered.mapInArrow(run, "part bigint, path string, documents bigint, n_ids bigint").transform(kept)


def _exactly(stream, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError("the file ends too soon")
    return data


def read_blocks(stream) -> Iterator[np.ndarray]:
    """The ids of a file, block after block; raises ValueError if one doesn't match its checksum."""
    if _exactly(stream, len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token ids")
    more = True
    while more:
        wave = []
        while len(wave) < LANES and (not wave or wave[-1][0][0] == BLOCK_IDS):
            head = struct.unpack("<4I", _exactly(stream, 16))
            if not head[0]:
                more = False
                break
            payload = _exactly(stream, head[1])
            if zlib.crc32(payload) != head[2]:
                raise ValueError("damaged block")
            wave.append((head, payload))
        if wave:
            blocks = decode_blocks([payload for _, payload in wave], [head[0] for head, _ in wave])
            for (head, _), block in zip(wave, blocks, strict=True):
                if zlib.crc32(block.astype("<u4").tobytes()) != head[3]:
                    raise ValueError("damaged block")
                yield block


def read_index(stream) -> tuple[pa.Array, np.ndarray]:
    """``doc_id`` and number of ids of each document, from a stream that can be searched."""
    stream.seek(stream.size() - 8)
    stream.seek(struct.unpack("<q", _exactly(stream, 8))[0])
    crc, size = struct.unpack("<IQ", _exactly(stream, 12))
    index = zlib.decompress(_exactly(stream, size))
    if zlib.crc32(index) != crc:
        raise ValueError("damaged index")
    n = struct.unpack_from("<q", index)[0]
    known = np.frombuffer(index, np.uint8, n, 8)
    doc_ids, lengths = (np.frombuffer(index, "<i8", n, 8 + n + k * 8 * n) for k in (0, 1))
    return pa.array(doc_ids, mask=known == 0), lengths


def split_documents(blocks: Iterator[np.ndarray], lengths: np.ndarray) -> Iterator[bytes]:
    """Each document's packed ids, taking blocks only as they are needed."""
    block, at = b"", 0
    for length in lengths:
        parts, missing = [], 4 * int(length)
        while missing > len(block) - at:
            parts.append(block[at:])
            missing -= len(parts[-1])
            block, at = next(blocks, np.zeros(0)).astype("<u4").tobytes(), 0
            if not block:
                raise ValueError("the file holds fewer ids than its index lists")
        parts.append(block[at : at + missing])
        at += missing
        yield b"".join(parts)
    if at < len(block) or next(blocks, None) is not None:
        raise ValueError("the file holds more ids than its index lists")


def read_id_files(files: DataFrame, ids: bool = True) -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before it over all files. ``ids`` is packed as
    little-endian uint32; ``ids=False`` leaves it NULL. All checksums are verified. Memory holds a wave
    of blocks, a batch of documents and the file's index, however long the file is.
    """
    # The list has a row per file, so its running totals are small.
    before, total = {}, 0
    for row in files.select("part", "n_ids").orderBy("part").collect():
        before[row["part"]], total = total, total + row["n_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, place = _open(path)
                with store.open_input_file(place) as stream:
                    doc_ids, lengths = read_index(stream)
                    starts = before[part] + np.cumsum(lengths) - lengths
                    stream.seek(0)
                    done, packed, held = 0, [], 0
                    for document in split_documents(read_blocks(stream), lengths):
                        packed.append(document)
                        held += len(document)
                        end = done + len(packed)
                        if len(packed) < BATCH_ROWS and held < BATCH_BYTES and end < len(lengths):
                            continue
                        yield pa.RecordBatch.from_arrays(
                            [
                                doc_ids[done:end],
                                pa.array(starts[done:end]),
                                pa.array(lengths[done:end]),
                                pa.array([zlib.crc32(p) for p in packed], pa.int64()),
                                pa.array(packed if ids else [None] * len(packed), pa.binary()),
                            ],
                            names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                        )
                        done, packed, held = end, [], 0

    return files.select("part", "path").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
    )
