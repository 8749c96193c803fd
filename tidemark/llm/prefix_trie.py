"""Share the openings of conversations: a trie over turns, with what each node stands for.

A node is a distinct sequence of first turns. Conversations are sorted by their turns and dealt into
ranges, so a node's members stand together, however many there are. Each range enumerates its
distinct prefix digests and gives each a slot by a minimal perfect hash, which checks the whole
digest. Counts are scattered into flat arrays by slot, and sums over subtrees run through the array
of parent slots, deepest nodes first.

Only nodes on the path of a range's first or last conversation can have members in other ranges. They
are merged by digest, and their sums then run through one more such table. It holds at most two
paths for each range, whatever the number of conversations.

Turns are ordered by number, nulls first, ties by role and then by a digest of the text; null roles
and texts are empty. Rows that repeat are repeated turns. Rows without a conversation id belong to no
conversation and take no part. A conversation has to fit a row. No conversations give an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mixed, span_hashes
from tidemark.session import work_dir

RANGE_TURNS = 250_000
NOTHING = hashlib.sha256(b"").hexdigest()
_KEYS = [("a", pa.int64()), ("b", pa.int64()), ("up_a", pa.int64()), ("up_b", pa.int64()), ("depth", pa.int64())]
_SUMS = [(c, pa.int64()) for c in ("n_bytes", "first", "n_convs", "n_children", "n_leaves", "saved")]
NODES = pa.schema([*_KEYS, *_SUMS, ("parent", pa.int64()), ("open", pa.bool_()), ("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64()))])
MERGED = pa.schema([*_KEYS, *_SUMS, ("ends_sha256", pa.string())])


def _sql(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests (a, b), with the digests beside it to verify lookups.

    Digests that fall on a place of their own stay there; the others go on to the next, smaller level.
    A digest's slot is the number of taken places before its own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = np.arange(len(a)), 0
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        while len(left):
            places = self._places(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            here = alone[places]
            own = slots[places[here]]
            self.a[own], self.b[own] = a[left[here]], b[left[here]]
            self.levels.append(slots)
            left, taken = left[~here], taken + int(alone.sum())

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a ^ mixed(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for digests that are not in the table."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            found[left] = slots[self._places(a[left], b[left], level, len(slots))]
            left = left[found[left] < 0]
        known = found >= 0
        found[known] = np.where((self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known]), found[known], -1)
        return found


def accumulate(parent: np.ndarray, depth: np.ndarray, sums: list[np.ndarray], closed: np.ndarray) -> None:
    """Add the sums of each closed node to those of its parent, deepest nodes first."""
    nodes = np.flatnonzero(closed & (parent >= 0))
    nodes = nodes[np.argsort(-depth[nodes], kind="stable")]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        for total in sums:
            np.add.at(total, parent[level], total[level])


def _ends_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations, which come sorted by their turns."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    convs, paths = table["conv"].to_numpy(), pa.concat_arrays(table["path"].chunks)
    lengths, steps = paths.value_lengths().to_numpy().astype(np.int64), paths.flatten()
    turn_a, turn_b = (steps.field(c).to_numpy().view(np.uint64) for c in ("a", "b"))
    ends = np.cumsum(lengths)
    starts, at = np.repeat(ends - lengths, lengths), np.arange(len(steps))
    a, b = (span_hashes(t, starts, at + 1) for t in (turn_a, turn_b))

    # the root has the digest (0, 0)
    by_digest = np.lexsort((b, a))
    sorted_a, sorted_b = a[by_digest], b[by_digest]
    distinct = np.concatenate([[True], (sorted_a[1:] != sorted_a[:-1]) | (sorted_b[1:] != sorted_b[:-1])])[:len(a)]
    slots = SlotTable(np.append(sorted_a[distinct], np.uint64(0)), np.append(sorted_b[distinct], np.uint64(0)))
    size = len(slots.a)
    root = int(slots.slots(np.zeros(1, np.uint64), np.zeros(1, np.uint64))[0])
    node = slots.slots(a, b)
    above = np.where(at == starts, root, np.concatenate([[root], node[:-1]])[:len(node)])

    parent, depth, n_bytes = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
    parent[node], depth[node], n_bytes[node] = above, at - starts + 1, steps.field("size").to_numpy()
    members = np.bincount(node, minlength=size)
    members[root] = len(convs)
    first = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(first, node, np.repeat(convs, lengths))
    first[root] = convs.min()

    closed = np.ones(size, bool)
    closed[[root, *node[:lengths[0]], *node[ends[-1] - lengths[-1]:]]] = False
    children = np.bincount(parent[closed], minlength=size)
    leaves, saved = (closed & (children == 0)).astype(np.int64), np.where(closed, (members - 1) * n_bytes, 0)
    accumulate(parent, depth, [leaves, saved], closed)

    last = np.full(len(convs), root)
    last[lengths > 0] = node[ends[lengths > 0] - 1]
    order = np.lexsort((convs, last))
    ended = np.split(convs[order], np.flatnonzero(np.diff(last[order])) + 1)
    digests, lists = [NOTHING] * size, [None] * size
    for slot, ids in zip(last[order][np.cumsum([0, *map(len, ended[:-1])])].tolist(), ended):
        if closed[slot]:
            digests[slot] = _ends_digest(ids)
        else:
            lists[slot] = ids
    known = (parent >= 0) & closed[parent]
    up = np.where(parent >= 0, parent, 0)
    columns = [slots.a.view(np.int64), slots.b.view(np.int64), slots.a[up].view(np.int64), slots.b[up].view(np.int64), depth, n_bytes, first,
               members, children, leaves, saved]
    yield pa.record_batch([*map(pa.array, columns), pa.array(first[up], mask=~known), pa.array(~closed), pa.array(digests, pa.string()),
                           pa.array(lists, pa.list_(pa.int64()))], schema=NODES)


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which follow each other in order of the ids that end there."""
    def merged() -> pa.RecordBatch:
        row = {**now, "ends_sha256": digest.hexdigest()}
        return pa.RecordBatch.from_pylist([row], schema=MERGED)

    now, digest, ids = None, None, 0
    for batch in batches:
        for i in range(batch.num_rows):
            part = {name: batch.column(name)[i].as_py() for name in MERGED.names[:-1]}
            if now is None or (now["a"], now["b"]) != (part["a"], part["b"]):
                if now:
                    yield merged()
                now, digest, ids = part, hashlib.sha256(), 0
            else:
                for name in ("n_convs", "n_children", "n_leaves", "saved"):
                    now[name] += part[name]
                now["first"] = min(now["first"], part["first"])
            ends = batch.column("ends")[i]
            if ends.is_valid:
                digest.update(b"," * (ids > 0) + ",".join(map(str, ends.as_py())).encode())
                ids += len(ends)
    if now:
        yield merged()


def _finish_open(table: pa.Table) -> pa.Table:
    """Sums over subtrees for the nodes that several ranges share."""
    columns = {name: table[name].to_numpy().copy() for name in MERGED.names[:-1]}
    a, b, up_a, up_b = (columns[c].view(np.uint64) for c in ("a", "b", "up_a", "up_b"))
    slots, depth = SlotTable(a, b), columns["depth"]
    rows = np.empty(len(a), np.int64)
    rows[slots.slots(a, b)] = np.arange(len(a))
    parent = np.where(depth > 0, rows[slots.slots(up_a, up_b)], -1)
    columns["n_children"] += np.bincount(parent[depth > 0], minlength=len(a))
    columns["n_leaves"] += columns["n_children"] == 0
    columns["saved"] += (columns["n_convs"] - 1) * columns["n_bytes"]
    accumulate(parent, depth, [columns["n_leaves"], columns["saved"]], np.ones(len(a), bool))
    return pa.table([*map(pa.array, columns.values()), table["ends_sha256"]], schema=MERGED)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children, n_leaves
    (nodes of the subtree without children), saved_bytes (text that the subtree's shared turns would
    repeat) and ends_sha256 (digest of the ids that end here, in order, joined by commas).
    ``conversations`` may name, in the same id column, conversations that have no turns.
    """
    work_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digests = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), *digests, F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(conversation_col).cast("long").alias("conv"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation_col).cast("long").alias("conv")), allowMissingColumns=True)
    # nulls sort first, and collecting leaves out the missing turn of a conversation without turns
    paths = (rows.filter("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("path")).checkpoint())
    total = paths.agg(F.coalesce(F.sum(F.size("path") + 1), F.lit(0))).first()[0]
    nodes = (paths.repartitionByRange(1 + total // range_turns, "path", "conv").sortWithinPartitions("path", "conv")
             .mapInArrow(_range_nodes, _sql(NODES)).checkpoint())
    shared = (nodes.filter("open").repartition("a", "b").sortWithinPartitions("a", "b", F.element_at("ends", 1))
              .mapInArrow(_merge_ranges, _sql(MERGED)).groupBy().applyInArrow(_finish_open, _sql(MERGED)).checkpoint())
    parents = shared.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("first").alias("shared_parent"))
    every = nodes.filter("not open").select(*MERGED.names, "parent").unionByName(shared.withColumn("parent", F.lit(None).cast("long")))
    found = every.join(parents, ["up_a", "up_b"], "left")
    return found.select(F.col("first").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "shared_parent")).alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"), "ends_sha256")
