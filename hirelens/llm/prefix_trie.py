"""The tree of shared beginnings of conversations.

Conversations become rows of turn digests, sorted over the whole table.  For
every row, the number of turns that it shares with the row before it (its LCP)
is known.  A node of the tree, the first d turns of some row, then covers the
stretch of rows around it whose LCPs are at least d.  A sparse table answers
range-minimum queries over the LCPs, so each node finds the two ends of its
stretch by binary search on its own, whatever the other nodes do.  All figures
of a node are differences of running sums at the ends of its stretch.

The sorted rows are searched in tiles, wherever Spark reads them.  Only nodes
that reach the edge of a tile, one for each turn of its first and last row,
are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.sizing import small_side
from hirelens.session import materialise

#: Bytes of a turn's digest.
WIDTH = 16

#: Ids that are gathered in one row; they lie in a range of this length.
ID_RANGE = 4096

_ROWS = ("path binary, n bigint, conv_id bigint, chars array<int>, ends_sha256 string, "
         "part int, nth bigint, shared int, extends boolean, last boolean")
_NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string, node binary, parent binary")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(path, part of the id range, ids, n, conv_id, chars): equal conversations
    together, their ids in rows of at most ``ID_RANGE``."""
    known = turns.where(F.col("conv_id").isNotNull())
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col("conv_id").isNotNull()).distinct(), allowMissingColumns=True)
    rows = (known.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(
        F.col("digest").isNotNull(), F.struct("place", "digest", "chars")))).alias("turns"))
        .select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")).alias("path"),
                F.transform("turns", lambda t: t["chars"]).alias("chars")))
    return (rows.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
                 F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars")))


def shared_turns(one: bytes, other: bytes) -> int:
    """Equal turns at the beginning of two paths."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // WIDTH
    pairs = [np.frombuffer(path[:size], np.uint64).reshape(-1, 2) for path in (one, other)]
    return int((pairs[0] != pairs[1]).any(1).argmax())


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path of a sorted partition.  The ids of its equal
    conversations pass through a running digest and are never held together."""
    part, nth, before, current, digest = TaskContext.get().partitionId(), 0, None, None, None

    def closed(last: bool) -> dict:
        shared = shared_turns(before, current["path"]) if before is not None else -1
        return current | {"ends_sha256": digest.hexdigest(), "part": part, "nth": nth, "shared": shared,
                          "extends": before is not None and shared * WIDTH == len(before), "last": last}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            ids = row.pop("ids").encode()
            if current is not None and row["path"] == current["path"]:
                digest.update(b"," + ids)
                current["n"] += row["n"]
                current["conv_id"] = min(current["conv_id"], row["conv_id"])
                continue
            if current is not None:
                done.append(closed(False))
                nth, before = nth + 1, current["path"]
            current, digest = row, hashlib.sha256(ids)
        if done:
            yield pa.RecordBatch.from_pylist(done, _arrow_schema())
    if current is not None:
        yield pa.RecordBatch.from_pylist([closed(True)], _arrow_schema())


def _arrow_schema() -> pa.Schema:
    return pa.schema({"path": pa.binary(), "n": pa.int64(), "conv_id": pa.int64(), "chars": pa.list_(pa.int32()),
                      "ends_sha256": pa.string(), "part": pa.int32(), "nth": pa.int64(), "shared": pa.int32(),
                      "extends": pa.bool_(), "last": pa.bool_()})


def _seams(rows: DataFrame) -> dict[int, tuple[int, bool]]:
    """For each sorted partition: the turns that its first row shares with the
    last row before it, and whether it extends that row.  Only the first and
    last rows of partitions are compared."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part, nth, path in zip(*(column.to_pylist() for column in batch.columns)):
                if nth == 0 and before is not None:
                    shared = shared_turns(before, path)
                    yield pa.RecordBatch.from_pydict(
                        {"part": pa.array([part], pa.int32()), "shared": pa.array([shared], pa.int32()),
                         "extends": [shared * WIDTH == len(before)]})
                before = path

    edges = rows.where("nth = 0 OR last").select("part", "nth", "path")
    compared = edges.repartition(1).sortWithinPartitions("part", "nth").mapInArrow(
        compare, "part int, shared int, extends boolean")
    return {row.part: (row.shared, row.extends) for row in compared.collect()}


class RangeMinimum:
    """Sparse table: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            step = 1 << len(self.levels) - 1
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of each stretch, both ends included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        result = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            result[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << k) + 1])
        return result

    def extents(self, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the stretch around each row in which
        neighbours share at least ``depths`` turns."""
        first, last, n = rows.copy(), rows.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            table, step = self.levels[k], 1 << k
            fits = np.flatnonzero(last + step < n)
            fits = fits[table[last[fits] + 1] >= depths[fits]]
            last[fits] += step
            fits = np.flatnonzero(first >= step)
            fits = fits[table[first[fits] - step + 1] >= depths[fits]]
            first[fits] -= step
        return first, last


def _prefix_keys(path: bytes) -> pa.Array:
    """A digest of every beginning of a path, the empty one first."""
    running = hashlib.blake2b(digest_size=WIDTH)
    keys = [running.digest()]
    for at in range(0, len(path), WIDTH):
        running.update(path[at:at + WIDTH])
        keys.append(running.digest())
    return pa.array(keys, pa.binary())


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, in a row."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def tile_nodes(tile: pa.RecordBatch, seam: tuple[int, bool] | None) -> pa.RecordBatch:
    """Nodes that begin in a tile of sorted rows, and the parts in it of nodes
    that began before.  Nodes that reach its edges carry a key."""
    column = {name: tile.column(name) for name in tile.schema.names}
    n, convs = column["n"].to_numpy(), column["conv_id"].to_numpy()
    shared = column["shared"].to_numpy().astype(np.int64)
    extends = column["extends"].to_numpy(zero_copy_only=False).astype(np.int64)
    if seam:
        shared[0], extends[0] = seam
    chars = column["chars"]
    begins = chars.offsets.to_numpy().astype(np.int64) - chars.offsets[0].as_py()
    length, begins = np.diff(begins), begins[:-1]
    running = np.concatenate(([0], np.cumsum(chars.flatten().to_numpy(), dtype=np.int64)))
    total = running[begins + length] - running[begins]
    own = total - (running[begins + np.maximum(shared, 0)] - running[begins])

    # A row begins the nodes deeper than what it shares; the first row of a
    # tile also stands for those that it continues.
    least = shared + 1
    least[0] = 0
    rows = np.repeat(np.arange(len(n)), length - least + 1)
    depths = _ranges(length - least + 1) + least[rows]
    table, smallest = RangeMinimum(shared), RangeMinimum(convs)
    first, last = table.extents(rows, depths)
    up_first, up_last = table.extents(rows, np.maximum(depths - 1, 0))

    def sums(values: np.ndarray) -> np.ndarray:
        added = np.concatenate(([0], np.cumsum(values)))
        return added[last + 1] - added[first]

    begun = shared[first] < depths
    above = running[begins[rows] + np.maximum(depths - 1, 0)] - running[begins[rows]]
    members = sums(n)
    saved = sums(n * total) - members * above - sums(own) + begun * (own[first] - total[first] + above)
    leaves = last - first + 1 - sums(extends) + begun * extends[first]
    # A child begins at each row that shares exactly this node with the row before.
    places = np.sort(shared * len(n) + np.arange(len(n)))
    children = (np.searchsorted(places, depths * len(n) + last, "right")
                - np.searchsorted(places, depths * len(n) + first, "right")
                + np.where(begun, length[first] > depths, shared[first] == depths))

    keys = pa.chunked_array([_prefix_keys(column["path"][len(n) - 1].as_py()), _prefix_keys(column["path"][0].as_py())])
    shift = int(length[-1]) + 1

    def key(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> pa.Array:
        at_end = right == len(n) - 1
        at_edge = (depth >= 0) & (at_end | (left == 0) & (shared[0] >= depth))
        return keys.take(pa.array(np.where(at_end, depth, depth + shift), mask=~at_edge)).combine_chunks()

    parent = key(up_first, up_last, depths - 1)
    unknown = (depths == 0) | parent.is_valid().to_numpy(zero_copy_only=False)
    ended = (depths == length[rows]) & (shared[rows] < depths)
    return pa.RecordBatch.from_arrays(
        [pa.array(smallest.least(first, last)), pa.array(depths),
         pa.array(smallest.least(up_first, up_last), mask=unknown), pa.array(members), pa.array(children),
         pa.array(leaves), pa.array(saved), column["ends_sha256"].take(pa.array(rows, mask=~ended)),
         key(first, last, depths), parent],
        ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
         "node", "parent"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    Two turns are equal if role and text are.  ``conv_id`` is the smallest
    conversation that begins so, ``parent_conv_id`` that of the beginning
    without its last turn (null for the root), ``n_convs`` counts the
    conversations, ``n_children`` the different next turns and ``n_leaves`` the
    different endings.  ``saved_tokens`` says how many characters of text need
    not be processed again, here and further down, if shared beginnings are
    processed once.  ``ends_sha256`` is the SHA-256 of the ascending,
    comma-joined ids of the conversations that end here.

    Null roles and texts count as empty; null turn numbers come first, and of
    equal ones the smaller digest.  Turns without a conversation are left out.
    ``conversations`` may name conversations that have no turns.  No
    conversations give no rows.

    A conversation is one row of about 20 bytes for each of its turns; texts
    are not moved.  Very many equal conversations, or very many with the same
    beginning, spread over many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    role = F.coalesce(F.col(role_col), F.lit(""))
    digests = turns.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(order_col).alias("place"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.char_length(text).alias("chars"))
    others = conversations and conversations.select(F.col(id_col).cast("long").alias("conv_id"))
    ordered = _paths(digests, others).repartitionByRange("path").sortWithinPartitions("path", "range")
    rows = materialise(ordered.select("path", "ids", "n", "conv_id", "chars").mapInArrow(_sorted_rows, _ROWS),
                       "sorted-conversations")
    seams = rows.sparkSession.sparkContext.broadcast(_seams(rows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, nth = batch.column("part").to_numpy(), batch.column("nth").to_numpy()
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(nth) != 1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)]):
                if b > a:
                    yield tile_nodes(batch.slice(a, b - a), seams.value.get(part[a]) if nth[a] == 0 else None)

    found = materialise(rows.mapInArrow(search, _NODES), "conversation-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = materialise(found.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *sums, F.max("ends_sha256").alias("ends_sha256")), "conversation-edge-nodes")
    parents = small_side(joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    nodes = found.where("node IS NULL").unionByName(joined, allowMissingColumns=True).join(parents, "parent", "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
