"""The trie of conversations that begin with the same turns.

Conversations are sorted by their turns and cut into shards of similar size at
splitters, which are conversations themselves.  All members of a node follow each
other in this order.  A node that isn't the beginning of a splitter therefore lies
in one shard, which finishes it.  The beginnings of the splitters, the skeleton,
may reach over several shards.  Every task knows the splitters, adds up its part of
these nodes, and one small aggregation completes them: all figures of a node are
sums, if each shard gives only what no other one gives.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import ship_code
from ledgerlake.session import stored

#: Bytes by which a path names a turn.
STEP = 16
#: Conversations of a shard at most, about, and those that are drawn for each splitter.
SHARD, DRAWN = 50_000, 30

_NODE_SCHEMA = (
    "shard int, node binary, parent binary, conv_id {id}, depth long, parent_conv_id {id}, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string"
)


@dataclass
class _Node:
    """A node on the way to the current conversation, as far as it was read."""

    size: int = 0
    n_convs: int = 0
    smallest: object = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    extended: bool = False
    ends: list[str] = field(default_factory=list)
    children: list[tuple] = field(default_factory=list)


def _common(a: bytes, b: bytes | None) -> int:
    """The number of turns with which both paths begin, -1 if there is no ``b``."""
    if b is None:
        return -1
    if a == b:
        return len(a) // STEP
    depth, most = 0, min(len(a), len(b))
    while depth < most and a[depth : depth + STEP] == b[depth : depth + STEP]:
        depth += STEP
    return depth // STEP


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


class _Shard:
    """Nodes of one shard, whose conversations come in order.

    ``before``, ``first`` and ``after`` are the paths of the splitter before the
    shard's own, its own (its first conversation) and the next one.
    """

    def __init__(self, number: int, before: bytes | None, first: bytes | None, after: bytes | None):
        self.number, self.before, self.first, self.after = number, before, first, after
        self.path, self.nodes, self.done = b"", [_Node()], []

    def add(self, conv_id, path: bytes, sizes: list[int]) -> None:
        shared = _common(path, self.path)
        while len(self.nodes) > shared + 1:
            self._close()
        for size in sizes[shared:]:
            self.nodes[-1].extended = True
            self.nodes.append(_Node(size=size))
        self.path = path
        node = self.nodes[-1]
        node.n_convs += 1
        node.smallest = _smaller(node.smallest, conv_id)
        if conv_id is not None:
            node.ends.append(str(conv_id))

    def _close(self) -> None:
        """Finish the deepest open node, or the shard's part of it."""
        node, depth = self.nodes.pop(), len(self.nodes)
        path = self.path[: depth * STEP]
        begins, goes_on = (splitter is not None and splitter.startswith(path) for splitter in (self.first, self.after))
        skeleton = begins or goes_on
        # Of the shards that share a node, one counts it, and the last one sees whether it has children.
        counts = not skeleton or begins and not (self.before is not None and self.before.startswith(path))
        if not node.extended and not goes_on:
            node.n_leaves = 1
        node.saved += (node.n_convs - counts) * node.size
        if depth:
            above = self.nodes[-1]
            above.n_convs += node.n_convs
            above.smallest = _smaller(above.smallest, node.smallest)
            above.n_children += counts
            above.n_leaves += node.n_leaves
            above.saved += node.saved
        name = hashlib.md5(path).digest() if skeleton else None
        self.done += [(self.number, None, name, *child[:2], None if skeleton else node.smallest, *child[2:]) for child in node.children]
        ends = ",".join(node.ends)
        if skeleton:
            parent = hashlib.md5(path[:-STEP]).digest() if depth else None
            self.done.append((self.number, name, parent, node.smallest, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends))
            return
        row = (node.smallest, depth, node.n_convs, node.n_children, node.n_leaves, node.saved, hashlib.sha256(ends.encode()).hexdigest())
        if depth:
            above.children.append(row)
        else:
            self.done.append((self.number, None, None, *row[:2], None, *row[2:]))

    def close(self) -> list[tuple]:
        while self.nodes:
            self._close()
        return self.done


def _as_batches(rows: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    figures = [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    schema = pa.schema(
        [("shard", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", id_type), ("depth", pa.int64()), ("parent_conv_id", id_type), *figures, ("ends", pa.string())]
    )
    for first in range(0, len(rows), 10_000):
        columns = zip(*rows[first : first + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _order(path: bytes, conv_id) -> tuple:
    return path, conv_id is not None, 0 if conv_id is None else conv_id


def _splitters(paths: DataFrame, shards: int) -> list[tuple]:
    """At most ``shards - 1`` conversations, from a draw over all, that cut the
    order into similar parts."""
    every = max(1, paths.count() // (shards * DRAWN))
    drawn = paths.where(F.pmod(F.xxhash64("conv_id", "path"), F.lit(every)) == 0).select("path", "conv_id").collect()
    ordered = sorted({_order(bytes(r.path), r.conv_id) for r in drawn})
    return sorted({ordered[len(ordered) * i // shards] for i in range(1, shards)}) if ordered else []


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct beginning of conversations.

    ``conversations`` holds an id and an array of (role, text) structs for each.
    A node is a sequence of turns with which at least one conversation begins; the
    root has none, and all conversations are its members.  Columns: ``conv_id``,
    the smallest member; ``depth``, its number of turns; ``parent_conv_id``;
    ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes in its
    subtree, itself included; ``saved_tokens``, the UTF-8 bytes of texts that the
    subtree's nodes spare by being stored once instead of once a member; and
    ``ends_sha256``, the SHA-256 of the comma-joined ids of members that end here.

    Null roles and texts count as empty; a null turn or array counts as an empty turn or as no turns.
    Rows that repeat an id are members of their own.  A null id counts as a member,
    but is never the smallest and isn't in the digest.  No rows give no nodes.
    """
    spark = conversations.sparkSession
    ship_code(spark)
    text = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    name = lambda turn: F.md5(F.concat(F.octet_length(text(turn, "role")).cast("string"), F.lit(":"), text(turn, "role"), text(turn, "text")).cast("binary"))
    turns = F.coalesce(F.col(turns_col), F.array())
    paths = stored(
        conversations.select(
            F.col(id_col).alias("conv_id"),
            F.unhex(F.array_join(F.transform(turns, name), "")).alias("path"),
            F.transform(turns, lambda turn: F.octet_length(text(turn, "text")).cast("long")).alias("sizes"),
        ),
        "paths",
    )
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), paths.count() // SHARD + 1)
    splitters = _splitters(paths, shards)
    id_type = paths.schema["conv_id"].dataType.simpleString()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(splitters, _order(*key)) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], names=["shard", *batch.schema.names])

    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [None, None, *[path for path, *_ in splitters], None]
        shard = id_type = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for number, conv_id, path, sizes in zip(*[column.to_pylist() for column in batch.columns]):
                if shard is None or shard.number != number:
                    if shard is not None:
                        yield from _as_batches(shard.close(), id_type)
                    shard = _Shard(number, *ends[number : number + 3])
                shard.add(conv_id, path, sizes)
        if shard is not None:
            yield from _as_batches(shard.close(), id_type)

    dealt = paths.mapInArrow(deal, f"shard int, conv_id {id_type}, path binary, sizes array<long>")
    in_order = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    found = stored(in_order.mapInArrow(nodes, _NODE_SCHEMA.format(id=id_type)), "nodes")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.array_sort(F.collect_list(F.when(F.col("ends") != "", F.struct("shard", "ends")))).getField("ends")
    skeleton = stored(
        found.where("node is not null").groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures], F.sha2(F.array_join(ends, ","), 256).alias("ends")),
        "skeleton",
    )
    finished = found.where("node is null")
    columns = ["conv_id", "depth", "parent_conv_id", *figures, F.col("ends").alias("ends_sha256")]
    # The skeleton has no more nodes than the splitters have turns, and each task already held those.
    above = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    hanging = finished.where("parent is not null").drop("parent_conv_id").join(above, "parent")
    return (
        finished.where("parent is null").select(columns)
        .unionByName(hanging.select(columns))
        .unionByName(skeleton.join(above, "parent", "left").select(columns))
    )
