"""The tree of all beginnings that conversations share.

Each distinct sequence of first turns is a node.  A node's id is the digest of
its parent's id and its last turn, and a conversation's path is the sequence of
its nodes' ids, so conversations that share a beginning lie side by side in the
order of their paths.  Paths are range-partitioned and sorted, equal ones by
conversation, so that many copies of one conversation fill several partitions.

The paths at which the partitions split form a skeleton: only a beginning that
the last path of one partition shares with the first of the next can have
members on both sides.  The skeleton's ids go to all tasks.  A task finishes
every other node within its own partition, in one pass with a stack as deep as
the path, and hands over partial sums for the skeleton's nodes.  These are
summed up by node, and then from the deepest node to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.text import saved

ID_BYTES = 16
ROOT = bytes(ID_BYTES)
#: Conversation ids of equal conversations are handed over in texts of about this length.
TEXT_AT_ONCE = 1 << 20
NODE = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_bytes long, ends_sha256 string")
PARTIAL = NODE + ", last_bytes long, part int, piece long, ends string"


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id, turn, digest (of role and text) and size (bytes of the text); NULL role or text is empty."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    framed = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.unhex(F.md5(framed.cast("binary"))).alias("digest"),
                        F.octet_length(text).cast("long").alias("size"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (ids of its nodes, joined) and sizes (bytes of each turn's text)."""
    each = turn_digests(turns).withColumn("present", F.lit(True))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                                .withColumn("present", F.lit(False)), allowMissingColumns=True)
    # collect_list leaves out the NULLs of conversations without turns.
    turn = F.when(F.col("present"), F.struct("turn", "digest", "size"))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1):
                node, path = ROOT, []
                for digest in digests.as_py():
                    node = hashlib.md5(node + digest).digest()
                    path.append(node)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), batch.column(2)],
                                             ["conv_id", "path", "sizes"])

    return whole.select("conv_id", "turns.digest", F.col("turns.size").alias("sizes")).mapInArrow(
        work, "conv_id long, path binary, sizes array<long>")


def _shared_depth(a: bytes, b: bytes) -> int:
    """How many nodes two paths share below the root."""
    depth, most = 0, min(len(a), len(b)) // ID_BYTES
    while depth < most and a[depth * ID_BYTES:(depth + 1) * ID_BYTES] == b[depth * ID_BYTES:(depth + 1) * ID_BYTES]:
        depth += 1
    return depth


def _first_and_last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1)
            last = batch.slice(batch.num_rows - 1)
    if first:
        yield pa.RecordBatch.from_arrays([first.column(0), first.column(1), last.column(1)],
                                         ["part", "first", "last"])


def splitter_skeleton(paths: DataFrame) -> frozenset[bytes]:
    """Ids of the nodes that reach over a partition's end, and the root's.

    There are at most as many as partitions times the turns of a conversation.
    """
    ends = sorted(paths.select(F.spark_partition_id().alias("part"), "path")
                  .mapInArrow(_first_and_last, "part int, first binary, last binary").collect())
    shared = {ROOT}
    for before, after in zip(ends, ends[1:]):
        path = bytes(after.first)
        depth = _shared_depth(bytes(before.last), path)
        shared.update(path[i * ID_BYTES:(i + 1) * ID_BYTES] for i in range(depth))
    return frozenset(shared)


class _Node:
    """An open node: totals of the members seen so far and finished children that wait for its name."""

    __slots__ = ("id", "size", "split", "least", "members", "children", "leaves", "saved", "ends", "digest",
                 "piece", "waiting")

    def __init__(self, id: bytes, size: int, split: bool):
        self.id, self.size, self.split = id, size, split
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.digest, self.piece, self.waiting = [], None, 0, []

    def include(self, least: int | None, members: int) -> None:
        self.members += members
        if least is not None and (self.least is None or least < self.least):
            self.least = least


def _least(a: int | None, b: int | None) -> int | None:
    return a if b is None else b if a is None else min(a, b)


def _local_nodes(skeleton: frozenset[bytes]):
    """Finished nodes of a sorted partition, and partial sums (with a last_bytes) for the skeleton's."""
    names = [field.strip().split(" ")[0] for field in PARTIAL.split(",")]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Node] = [_Node(ROOT, 0, True)]
        out: list[tuple] = []
        part, before = None, b""

        def partial(depth: int, node: _Node, last: bool) -> None:
            sums = (node.least, None, node.members, node.children, node.leaves, node.saved) if last else (
                None, None, 0, 0, 0, 0)
            out.append((node.id, stack[depth - 1].id if depth else None, depth, *sums, None, node.size, part,
                        node.piece, ",".join(node.ends) if node.ends else None))
            node.ends, node.piece = [], node.piece + 1

        def close() -> None:
            depth, node = len(stack) - 1, stack[-1]
            if node.split:
                partial(depth, node, last=True)
            else:
                above = stack[-2]
                leaves = node.leaves or 1
                saved_bytes = node.saved + (node.members - 1) * node.size
                ends = (node.digest or hashlib.sha256()).hexdigest()
                above.include(node.least, node.members)
                above.children += 1
                above.leaves += leaves
                above.saved += saved_bytes
                done = [node.id, above.id, depth, node.least, None, node.members, node.children, leaves,
                        saved_bytes, ends, None, None, None, None]
                if above.split:
                    out.append(tuple(done))
                else:
                    above.waiting.append(done)
                for row in node.waiting:
                    row[4] = node.least
                    out.append(tuple(row))
            stack.pop()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.int64(), pa.int32(), pa.int64(),
                 pa.string()]
        for batch in batches:
            for conv, path, sizes, own in zip(*(column.to_pylist() for column in batch.columns)):
                part = own
                if path != before or len(stack) == 1:
                    shared = _shared_depth(before, path)
                    while len(stack) > shared + 1:
                        close()
                    for depth in range(shared, len(path) // ID_BYTES):
                        node = path[depth * ID_BYTES:(depth + 1) * ID_BYTES]
                        stack.append(_Node(node, sizes[depth], node in skeleton))
                    before = path
                top = stack[-1]
                top.include(conv, 1)
                if conv is None:
                    pass
                elif top.split:
                    top.ends.append(str(conv))
                    if len(top.ends) * 8 > TEXT_AT_ONCE:
                        partial(len(stack) - 1, top, last=False)
                else:
                    joined = str(conv) if top.digest is None else f",{conv}"
                    top.digest = top.digest or hashlib.sha256()
                    top.digest.update(joined.encode())
                if len(out) >= 10_000:
                    yield batch_of(out)
                    out.clear()
        if part is not None:
            while stack:
                close()
            yield batch_of(out)

    return work


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each skeleton node from its sorted partial sums; the ids of its ends are hashed in order."""
    held, digest, some = None, None, False

    def row() -> pa.RecordBatch:
        held["ends_sha256"] = digest.hexdigest()
        return pa.RecordBatch.from_pylist([held], schema)

    for batch in batches:
        schema = batch.schema.remove(batch.schema.get_field_index("ends"))
        for part in batch.to_pylist():
            ends = part.pop("ends")
            if held is None or held["node"] != part["node"]:
                if held is not None:
                    yield row()
                held, digest, some = part, hashlib.sha256(), False
            else:
                held["conv_id"] = _least(held["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                    held[name] += part[name]
            if ends:
                digest.update(f",{ends}".encode() if some else ends.encode())
                some = True
    if held is not None:
        yield row()


def _rolled_up(nodes: list[dict]) -> list[dict]:
    """Add each skeleton node's totals to its parent's, from the deepest node to the root."""
    by_id = {bytes(node["node"]): node for node in nodes}
    for node in sorted(nodes, key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_bytes"] += max(node["n_convs"] - 1, 0) * node["last_bytes"]
        if node["depth"]:
            above = by_id[bytes(node["parent"])]
            above["conv_id"] = _least(above["conv_id"], node["conv_id"])
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_bytes"):
                above[name] += node[name]
    for node in nodes:
        node["parent_conv_id"] = by_id[bytes(node["parent"])]["conv_id"] if node["depth"] else None
    return nodes


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has conv_id (a whole number), turn, role and text.  A conversation's
    turns are ordered by turn, NULL first, then by a digest of role and text.
    ``conversations`` may name more conv_ids, which then have no turns.

    Returns node and parent (ids), depth, conv_id and parent_conv_id (the
    smallest conversation of the node and of its parent), n_convs, n_children,
    n_leaves (childless nodes below or at it), saved_bytes (text bytes that its
    conversations would share if every beginning were stored once) and ends_sha256
    (digest of the ids of conversations that end there, ascending, joined by commas).

    Repeated turns are turns.  Turns without a conv_id form one conversation, which
    is counted but names no node.  Without conversations there are no nodes.
    One conversation's digests, 24 bytes a turn, have to fit in a task.
    """
    order = ["path", "conv_id"]
    paths = saved(conversation_paths(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order))
    skeleton = splitter_skeleton(paths)
    found = saved(paths.select("conv_id", "path", "sizes", F.spark_partition_id().alias("part"))
                  .mapInArrow(_local_nodes(skeleton), PARTIAL))
    columns = [field.strip().split(" ")[0] for field in NODE.split(",")]
    partial = found.where("part IS NOT NULL").repartition("node").sortWithinPartitions("node", "part", "piece")
    split = [row.asDict() for row in partial.select(*columns, "last_bytes", "ends").mapInArrow(
        _summed, NODE + ", last_bytes long").collect()]                    # as many as the skeleton has ids
    split = _rolled_up(split)
    spark = turns.sparkSession
    top = spark.createDataFrame([tuple(node[name] for name in columns) for node in split], NODE)
    names = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    local = found.where("part IS NULL").select(*columns).join(names, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("_above", "parent_conv_id"))
    return local.select(*columns).unionByName(top)
