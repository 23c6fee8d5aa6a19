"""The trie of conversation prefixes, from sorted neighbours.

Conversations that share their first turns lie side by side once they are sorted, and two neighbours
part ways at a node of the trie: the length of their common beginning is its depth. Joining
neighbours from the deepest such border to the shallowest therefore grows the trie from its leaves,
with a union-find structure that knows which conversations already hang together. Each partition of
the sorted conversations does so by itself. Only nodes on its two outer edges can go on in a
neighbouring partition; their parts are added up by the prefix they stand for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmart.llm.storage import kept

# A turn is known by 16 bytes of its digest and 4 bytes for its number of words.
TURN_BYTES = 20
# Conversations are dealt to partitions by this many turns, which bounds what the sampling for it reads.
DEALT_TURNS = 64
LIST_IDS = 100_000
STATS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = f"conv_id bigint, depth bigint, parent_conv_id bigint, {', '.join(f'{name} bigint' for name in STATS)}, path string, edge string, parent_edge string"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, each turn's digest and words as hexadecimal text, in order of ``turn``.

    A NULL ``turn`` comes first and equal numbers are ordered by digest. A NULL role or text counts as
    empty. Rows without a ``conv_id`` belong to no conversation. Texts stay where they are read: what
    is gathered by conversation is some sixty bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    turns = conversations.where("conv_id is not null").select("conv_id", F.struct("turn", F.concat(digest, words).alias("turn_key")).alias("at"))
    ordered = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["turn_key"])
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def _path():
    return F.unhex(F.array_join("turns", ""))


def shared_turns(left: bytes, right: bytes) -> int:
    """The number of turns that two paths have in common from the start."""
    low, high = 0, min(len(left), len(right)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if left[: middle * TURN_BYTES] == right[: middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _edge_names(path: bytes, depth: int) -> list[str]:
    """A name for each prefix of ``path``, from none to ``depth`` turns."""
    running, names = hashlib.sha256(), []
    for at in range(depth + 1):
        names.append(running.hexdigest())
        running.update(path[at * TURN_BYTES : (at + 1) * TURN_BYTES])
    return names


class Forest:
    """The part of the trie that one partition's sorted, distinct paths make.

    ``before`` and ``after`` are the turns shared with the last path of the partition before and the
    first one after, or -1 at the table's ends. ``extends``: whether the first path goes on from the
    end of the one before. A node that began in an earlier partition counts there as its parent's child
    and as the one copy of its text that is not saved, so the parts of a node add up.
    """

    def __init__(self, paths: list[bytes], conv_ids: list[int], copies: list[int], before: int, extends: bool, after: int):
        self.paths, self.before, self.extends, self.after = paths, before, extends, after
        self.left_names, self.right_names = _edge_names(paths[0], before), _edge_names(paths[-1], after)
        size = len(paths)
        # Per component, at its leftmost path: its open top node, and what hangs below it.
        self.joined, self.right = list(range(size)), list(range(size))
        self.depth = [len(path) // TURN_BYTES for path in paths]
        self.conv_id, self.convs = list(conv_ids), list(copies)
        self.children, self.leaves, self.saved = [0] * size, [1] * size, [0] * size
        self.below: list[list[int]] = [[] for _ in paths]
        self.nodes: list[tuple] = []
        self.parent: list[int] = []

    def _component(self, at: int) -> int:
        while self.joined[at] != at:
            self.joined[at] = at = self.joined[self.joined[at]]
        return at

    def _raise(self, at: int, depth: int) -> None:
        """Finish the component's nodes deeper than ``depth``; its top node then has that depth."""
        path = self.paths[at]
        while self.depth[at] > depth:
            level = self.depth[at]
            continued = at == 0 and level <= self.before
            words = int.from_bytes(path[level * TURN_BYTES - 4 : level * TURN_BYTES]) if level else 0
            self.saved[at] += (self.convs[at] - (not continued)) * words
            edge = None
            if continued:
                edge = self.left_names[level]
            elif self.right[at] == len(self.paths) - 1 and level <= self.after:
                edge = self.right_names[level]
            ended = hashlib.sha256(path).hexdigest() if len(path) == level * TURN_BYTES else None
            for child in self.below[at]:
                self.parent[child] = len(self.nodes)
            self.below[at] = [len(self.nodes)]
            self.nodes.append((self.conv_id[at], level, self.convs[at], self.children[at], self.leaves[at], self.saved[at], ended, edge))
            self.parent.append(-1)
            self.depth[at], self.children[at] = level - 1, int(not continued)
            if self.extends and at == 0 and level == self.before + 1:
                # The path before ends at this node's parent, which is no leaf after all.
                self.leaves[at] -= 1

    def _join(self, left: int, right: int) -> None:
        """Make one node of two neighbouring components' tops, which have the same depth."""
        if not self.below[left]:
            self.leaves[left] = 0
        self.joined[right], self.right[left] = left, self.right[right]
        self.conv_id[left] = min(self.conv_id[left], self.conv_id[right])
        for numbers in (self.convs, self.children, self.leaves, self.saved):
            numbers[left] += numbers[right]
        more, fewer = sorted((self.below[left], self.below[right]), key=len, reverse=True)
        more += fewer
        self.below[left], self.below[right] = more, []

    def grow(self) -> list[tuple]:
        """All nodes, in the columns of ``NODE``."""
        borders = np.array([shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:])], dtype=np.int64)
        for border in np.argsort(-borders, kind="stable").tolist():
            left, right, depth = self._component(border), self._component(border + 1), int(borders[border])
            self._raise(left, depth)
            self._raise(right, depth)
            self._join(left, right)
        self._raise(0, -1)
        rows = []
        for (conv_id, depth, *stats, ended, edge), parent in zip(self.nodes, self.parent, strict=True):
            above = self.nodes[parent] if parent >= 0 else (None,) * 8
            rows.append((conv_id, depth, above[0], *stats, ended, edge, above[-1]))
        return rows


def prefix_trie(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (see ``conversation_turns``).

    ``conv_id`` is the smallest id of the conversations that begin so, ``n_convs`` of them, and with
    ``depth`` (in turns) it names the node. ``parent_conv_id`` belongs to the node one turn shorter (NULL
    for the root), ``n_children`` counts those one turn longer and ``n_leaves`` the nodes without
    children from here on down. ``saved_tokens`` is how many words needn't be read again if each shared
    beginning below is read once. ``path`` names the whole conversation that ends at the node, as in
    ``ended_conversations``; it is NULL if none does.

    Equal conversations are counted before anything is sorted, so copies don't meet in one task. A
    conversation without turns is at the root. An empty table has no nodes.
    """
    distinct = turns.select("conv_id", _path().alias("path")).groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    start = F.substring("path", 1, DEALT_TURNS * TURN_BYTES)
    dealt = distinct.repartitionByRange(partitions, start) if partitions else distinct.repartitionByRange(start)
    # The checkpoint fixes which partition holds which paths.
    ordered = dealt.sortWithinPartitions("path").withColumn("part", F.spark_partition_id()).transform(kept)

    # Two paths per partition reach the driver.
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    borders = [shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(ends, ends[1:])]
    extends = [len(a["last"]) == shared * TURN_BYTES for a, shared in zip(ends, borders)]
    around = {row["part"]: place for row, place in zip(ends, zip([-1, *borders], [False, *extends], [*borders, -1], strict=False))}
    schema = to_arrow_schema(StructType.fromDDL(NODE))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        paths, conv_ids, copies, part = (table[name].to_pylist() for name in ("path", "conv_id", "copies", "part"))
        rows = Forest(paths, conv_ids, copies, *around[part[0]]).grow()
        for at in range(0, len(rows), 20_000):
            columns = zip(*rows[at : at + 20_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema)

    nodes = ordered.mapInArrow(grow, NODE).transform(kept)
    sums = [F.sum(name).alias(name) for name in STATS]
    on_edges = nodes.where("edge is not null").groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("path").alias("path"), F.max("parent_edge").alias("parent_edge")
    )
    parents = on_edges.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent_conv_id"))
    columns = ("conv_id", "depth", "parent_conv_id", *STATS, "path")
    inside = nodes.where("edge is null")
    return (
        inside.where("parent_edge is null").select(*columns)
        .unionByName(inside.where("parent_edge is not null").drop("parent_conv_id").join(parents, "parent_edge").select(*columns))
        .unionByName(on_edges.join(parents, "parent_edge", "left").select(*columns))
    )


def ended_conversations(turns: DataFrame) -> DataFrame:
    """``path``, which names a whole conversation, and ``ids_sha256`` for each distinct one.

    That is the digest of the ids of all conversations equal to it, ascending and joined by commas. Ids
    are dealt by conversation and id and joined into long lists first, so a conversation with very many
    copies spreads over tasks; the lists of each are then digested one after the other.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            found = [(path, [conv_id for _, conv_id in group]) for path, group in groupby(rows, key=lambda row: row[0])]
            columns = ([path for path, _ in found], [ids[0] for _, ids in found], [",".join(map(str, ids)) for _, ids in found])
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.string()))], names=["path", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, running = None, None
        for batch in batches:
            done = []
            for following, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if following == path:
                    running.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, running.hexdigest()))
                path, running = following, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in done], pa.string()) for at in (0, 1)], names=["path", "ids_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([running.hexdigest()])], names=["path", "ids_sha256"])

    ids = turns.select(F.sha2(_path(), 256).alias("path"), "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = ids.mapInArrow(lists, "path string, first bigint, ids string")
    return joined.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digests, "path string, ids_sha256 string")
