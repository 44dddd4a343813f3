"""The prefix trie of conversations: which openings many conversations share.

A node stands for a distinct sequence of first turns.  Serving and training systems
can compute such a sequence once for all conversations that start with it; the trie
tells where that pays, and how much it saves below any node.

Conversations are dealt to partitions by key range, ties by conv_id, so that neither
a common opening nor many equal conversations fill one task.  Each partition keeps
its keys in an adaptive radix tree.  Only nodes on the borders between partitions
occur in more than one.  The keys next to a partition are put into its tree as
guides: they show which nodes the neighbours share, so every figure is counted in
one partition only and the parts of a shared node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions.joins import checked_broadcast
from timeclerk.llm.radix_tree import Node, insert
from timeclerk.llm.storage import staged
from timeclerk.llm.turn_ids import ID_BYTES, turn_sequences

# A partition's keys take about this many bytes, which bounds its tree.
PART_BYTES = 8 << 20

FIGURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"part int, conv_id long, depth long, parent_conv_id long, {FIGURES}, turn_id binary, ends_sha256 string, ends string, node binary, parent binary"
BEFORE, AFTER = 1, 2


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `turns` has conv_id, turn, role and text; see `turn_sequences` for its order, nulls and
    `conversations`.  Returns conv_id (the smallest of the conversations that start with the
    sequence), depth (its turns), parent_conv_id (that of the sequence without its last turn),
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (what sharing
    saves in the subtree: UTF-8 bytes of texts that needn't be read again), ends_sha256 (digest
    of the conv_ids that end here, ascending, comma-joined) and turn_id (of the last turn; null
    for the root).  Without conversations there are no rows.  Other columns are ignored.

    A conversation's ids are one value, 20 bytes a turn.
    """
    spark = turns.sparkSession
    keys = staged(turn_sequences(turns, conversations), "tries")
    size = keys.agg(F.sum(F.length("key") + 8)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)
    dealt = staged(keys.repartitionByRange(parts, "key", "conv_id").withColumn("part", F.spark_partition_id()), "tries")

    # One row per partition, with the keys beside it.
    ends = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    in_order = Window.orderBy("part")
    beside = ends.select("part", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    rows = dealt.withColumn("guide", F.lit(0))
    for name, guide in (("before", BEFORE), ("after", AFTER)):
        one = beside.where(F.col(name).isNotNull()).select(F.lit(None).cast("long").alias("conv_id"), F.col(name).alias("key"), "part")
        rows = rows.unionByName(one.withColumn("guide", F.lit(guide)))
    nodes = staged(rows.groupBy("part").applyInArrow(_part_nodes, NODES), "tries")

    shared = nodes.where("node is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shared.groupBy("node", "parent", "depth", "turn_id").agg(F.min("conv_id").alias("conv_id"), *sums)
    chunks = shared.where("ends is not null").select("node", "part", "ends").repartition("node").sortWithinPartitions("node", "part")
    merged = staged(merged.join(chunks.mapInArrow(_digests, "node binary, digest string"), "node", "left"), "tries")
    nothing = F.lit(hashlib.sha256().hexdigest())
    merged = merged.withColumn("ends_sha256", F.coalesce("digest", nothing)).withColumn("parent_conv_id", F.lit(None).cast("long"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "turn_id"]
    whole = nodes.where("node is null").select(*columns, "parent").unionByName(merged.select(*columns, "parent"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    named = whole.join(checked_broadcast(parents), "parent", "left")
    return named.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found")).select(*columns)


class _Below:
    """Figures of the part of a tree below some point, and the topmost trie nodes in it (`tops`, by row number)."""

    __slots__ = ("convs", "least", "tops", "new", "leaves", "saved", "guides")

    def __init__(self):
        self.convs, self.least, self.tops, self.new, self.leaves, self.saved, self.guides = 0, None, [], 0, 0, 0, 0

    def add(self, other: _Below) -> None:
        self.convs += other.convs
        if self.least is None or (other.least is not None and other.least < self.least):
            self.least = other.least
        self.tops += other.tops
        self.new += other.new
        self.leaves += other.leaves
        self.saved += other.saved
        self.guides |= other.guides


def _part_nodes(keys: pa.Table) -> pa.Table:
    """The trie nodes of one partition's keys."""
    part = keys["part"][0].as_py()
    root, guide_ids = Node(b"", []), {}
    for conv_id, key, guide in zip(keys["conv_id"].to_pylist(), keys["key"].to_pylist(), keys["guide"].to_pylist()):
        insert(root, key, (guide, conv_id))
        if guide:
            guide_ids[guide] = _path_ids(key)
    rows, parents = [], []  # parents[i] is the row number of row i's parent

    def emit(below: _Below, depth: int, turn_id: bytes | None, values: list) -> _Below:
        """Make the node at `depth` from what lies below it; return what its parent then has below."""
        if not below.convs:  # a guide's own turns
            return below
        size = int.from_bytes(turn_id[-4:], "big") if turn_id else 0
        below.saved += size * (below.convs - (not below.guides & BEFORE))
        if not below.tops and not below.guides & AFTER:
            below.leaves += 1
        ids = sorted(conv_id for guide, conv_id in values if not guide)
        ends = ",".join(map(str, ids))
        node = next((guide_ids[guide][depth] for guide in (BEFORE, AFTER) if below.guides & guide), None)
        for row in below.tops:
            parents[row] = len(rows)
        digest = None if node else hashlib.sha256(ends.encode()).hexdigest()
        rows.append((part, below.least, depth, below.convs, below.new, below.leaves, below.saved, turn_id, digest, ends if node and ids else None, node))
        parents.append(None)
        below.tops, below.new = [len(rows) - 1], int(not below.guides & BEFORE)
        return below

    # Depth first without recursion: [node, its children still to visit, what lies below it, where its run starts].
    path = bytearray()
    stack = [(root, iter(root.children), _Below(), 0)]
    while stack:
        node, children, below, start = stack[-1]
        child = next(children, None)
        if child is not None:
            stack.append((child, iter(child.children), _Below(), len(path)))
            path += child.run
            continue
        for guide, conv_id in node.values:
            below.guides |= guide
            if not guide:
                below.convs += 1
                below.least = conv_id if below.least is None else min(below.least, conv_id)
        values = node.values
        for depth in range(len(path) // ID_BYTES, start // ID_BYTES, -1):  # only whole turns are nodes
            emit(below, depth, bytes(path[(depth - 1) * ID_BYTES : depth * ID_BYTES]), values if depth * ID_BYTES == len(path) else [])
        stack.pop()
        del path[start:]
        if stack:
            stack[-1][2].add(below)
        else:
            emit(below, 0, None, values)

    parent_rows = [None if row is None else rows[row] for row in parents]
    names = ["part", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "turn_id", "ends_sha256", "ends", "node"]
    columns = dict(zip(names, map(list, zip(*rows)) if rows else [[] for _ in names]))
    columns["parent_conv_id"] = [None if p is None or p[-1] else p[1] for p in parent_rows]
    columns["parent"] = [None if p is None else p[-1] for p in parent_rows]
    types = {"part": pa.int32(), "turn_id": pa.binary(), "node": pa.binary(), "parent": pa.binary(), "ends_sha256": pa.string(), "ends": pa.string()}
    order = [field.split()[0] for field in NODES.split(", ")]
    return pa.table({name: pa.array(columns[name], types.get(name, pa.int64())) for name in order})


def _path_ids(key: bytes) -> list[bytes]:
    """A digest for every node on the path of `key`, from the root on."""
    running = hashlib.sha256()
    ids = [running.digest()]
    for start in range(0, len(key), ID_BYTES):
        running.update(key[start : start + ID_BYTES])
        ids.append(running.digest())
    return ids


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined chunks, which come in order; only one chunk is held at a time."""
    current, running = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"], batch["ends"]):
            if node.as_py() == current:
                running.update(b",")
            else:
                if current is not None:
                    done.append((current, running.hexdigest()))
                current, running = node.as_py(), hashlib.sha256()
            running.update(ends.as_py().encode())
        yield _digest_batch(done)
    if current is not None:
        yield _digest_batch([(current, running.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], ["node", "digest"])
