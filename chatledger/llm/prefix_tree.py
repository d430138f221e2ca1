"""The tree of all beginnings that conversations share, and what storing each shared turn once saves.

Conversations that start with the same turns share a path from the root.  They are sorted by their turns and cut into
shards, so that each shard holds one stretch of the tree, written as balanced parentheses: a node opens one, and closes it
after its subtree.  The depth at every place, with the least depth of each block, finds where a node closes (Navarro and
Sadakane, ACM TALG 10(3), 2014).  That delimits its subtree, in which leaves are the pairs ``()``, and sums over nodes and
conversations are differences of running totals.

Only the nodes on the first and last path of a shard can go on in other shards.  They are merged at the end, and what two
neighbouring shards both counted is taken out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.shared import saved, small

#: Turns and conversations that a shard holds, about.
PER_SHARD = 1_000_000
#: Parentheses whose least depth is kept together.
BLOCK = 64
#: Bytes that stand for a turn in a path.
KEY = 16

_NODES = pa.schema([("shard", pa.int64()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("n_bytes", pa.int64()), ("ends", pa.binary()), ("key", pa.binary()), ("parent_key", pa.binary())])


class Parentheses:
    """Balanced parentheses, with the least depth of each block and of ever larger groups of blocks."""

    def __init__(self, opens: np.ndarray) -> None:
        self.depth = np.cumsum(np.where(opens, 1, -1))
        self.pairs = np.cumsum(opens & ~np.append(opens[1:], True))
        least = np.minimum.reduceat(self.depth, np.arange(0, len(opens), BLOCK))
        self.first = 1 << (len(least) - 1).bit_length()  # place of the first block; node i of the tree is over 2i and 2i + 1
        self.least = np.full(2 * self.first, len(opens), np.int64)
        self.least[self.first : self.first + len(least)] = least
        for i in range(self.first.bit_length() - 2, -1, -1):
            below = self.least[2 << i : 4 << i]
            self.least[1 << i : 2 << i] = np.minimum(below[::2], below[1::2])

    def _scan(self, at: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Go on from each place while the depth is above the target, but not beyond the block."""
        at, going = at.copy(), np.arange(len(at))
        while len(going := going[self.depth[at[going]] > target[going]]):
            at[going] += 1
            going = going[at[going] % BLOCK > 0]
        return at

    def close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at the given places close."""
        target = self.depth[at] - 1
        found = self._scan(at + 1, target)
        beyond = np.flatnonzero(self.depth[found] > target)
        node, target = self.first + found[beyond] // BLOCK, target[beyond]
        while (high := self.least[node] > target).any():
            node[high] += 1
            node[high] //= node[high] & -node[high]  # the largest group that starts there
        while (inside := node < self.first).any():
            node[inside] *= 2
            node[inside] += self.least[node[inside]] > target[inside]
        found[beyond] = self._scan((node - self.first) * BLOCK, target)
        return found


def shared_turns(lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before; ``keys`` has all paths, one after the other."""
    starts = np.cumsum(lengths) - lengths
    most = np.minimum(lengths[1:], lengths[:-1])
    begins = np.cumsum(most) - most
    step = np.arange(most.sum()) - np.repeat(begins, most)
    differ = np.flatnonzero((keys[np.repeat(starts[1:], most) + step] != keys[np.repeat(starts[:-1], most) + step]).any(axis=1))
    first = np.append(differ, most.sum())[np.searchsorted(differ, begins)]
    return np.append(0, np.minimum(first - begins, most))


def prefix_keys(path: bytes) -> list[bytes]:
    """One key for each beginning of a path, the empty one included."""
    so_far, keys = hashlib.blake2b(digest_size=KEY), []
    for end in range(0, len(path) + 1, KEY):
        so_far.update(path[max(0, end - KEY) : end])
        keys.append(so_far.digest())
    return keys


def shard_nodes(shard: int, conv_ids: np.ndarray, paths: list[bytes], n_bytes: np.ndarray) -> pa.RecordBatch:
    """All nodes of a shard, whose conversations come sorted by path and id; ``n_bytes`` has a number for each turn.

    Nodes that other shards may have too get a ``key``, and the ids of the conversations that end there as text in place
    of a digest.
    """
    lengths = np.array([len(p) // KEY for p in paths])
    shared = shared_turns(lengths, np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2))
    new = lengths - shared
    # Each conversation closes what it doesn't share with the one before, and opens the rest of its own path.
    runs = np.column_stack([np.append(0, lengths[:-1] - shared[1:]), new]).ravel()
    runs[1] += 1  # the root
    opens = np.repeat(np.append(np.tile([False, True], len(paths)), False), np.append(runs, lengths[-1] + 1))
    tree, at = Parentheses(opens), np.flatnonzero(opens)
    close = tree.close(at)
    n = len(at)
    after = np.arange(n) + (close - at + 1) // 2  # the first node that is not in the subtree
    depth = tree.depth[at] - 1
    leaves = tree.pairs[close] - tree.pairs[at] + (close == at + 1)

    def totals(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))

    ends = np.cumsum(new)  # the node where each conversation ends
    until = totals(np.bincount(ends, minlength=n))
    n_convs = until[after] - until[:n]
    smallest = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), np.column_stack([until[:n], until[after]]).ravel())[::2]
    turn = np.repeat(np.cumsum(lengths) - lengths + shared - (np.cumsum(new) - new), new) + np.arange(n - 1)
    own_bytes = np.append(0, n_bytes[turn])
    saving = totals((n_convs - 1) * own_bytes)

    by_depth = np.argsort(depth, kind="stable")
    place = depth[by_depth] * n + by_depth
    parent = by_depth[np.searchsorted(place, (depth[1:] - 1) * n + np.arange(1, n)) - 1]
    children = np.bincount(parent, minlength=n)

    key, edge = np.full(n, None, object), np.zeros(n, bool)
    for nodes, path in ((np.arange(lengths[0] + 1), paths[0]), (np.flatnonzero(after == n), paths[-1])):
        key[nodes], edge[nodes] = prefix_keys(path), True
    ids = list(map(str, conv_ids.tolist()))
    ending = [b""] * n
    for node in np.unique(ends).tolist():
        text = ",".join(ids[until[node] : until[node + 1]]).encode()
        ending[node] = text if edge[node] else hashlib.sha256(text).digest()
    parent_ids = pa.array(np.append(0, smallest[parent]), mask=np.append(True, edge[parent]))
    columns = [np.full(n, shard), depth, smallest, parent_ids, n_convs, children, leaves, saving[after] - saving[:n], own_bytes, ending, key, np.append(None, key[parent])]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)


def _tree_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    number = TaskContext.get().partitionId() << 32

    def nodes() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        n_bytes = np.concatenate([c.flatten().to_numpy() for c in rows.column("n_bytes").chunks])
        return shard_nodes(number, rows.column("conv_id").to_numpy(), rows.column("path").to_pylist(), n_bytes)

    for batch in batches:
        held.append(batch)
        if sum(len(b) + len(b.column("n_bytes").flatten()) for b in held) > PER_SHARD:
            yield nodes()
            number, held = number + 1, []
    if held:
        yield nodes()


def _hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 for all texts of each key, which come sorted; no more than one batch is held."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, text in zip(batch["key"], batch["ends"]):
            if own != key:
                done.append((key, digest.digest()))
                key, digest = own, hashlib.sha256()
            elif text:
                digest.update(b",")
            digest.update(text)
        yield pd.DataFrame([d for d in done if d[0] is not None], columns=["key", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, digest.digest())], columns=["key", "ends"])


def merged_edges(nodes: DataFrame) -> DataFrame:
    """One row for each node that several shards may have, from the part that each of them counted.

    Two neighbouring shards share the beginning of a path.  Both counted its turns once, both counted each of its nodes as a
    child, and where the first shard's last conversation is the whole of it, that was no leaf or is one in the next, too.
    """
    own = Window.partitionBy("shard")
    below = own.orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    goes_on = F.max("shard").over(Window.partitionBy("key")) > F.col("shard")

    def both(value: Column) -> Column:
        return F.when(F.col("goes_on"), value).otherwise(0)

    edges = nodes.where(F.col("key").isNotNull()).withColumn("goes_on", goes_on)
    edges = edges.select(
        "*", both(F.sum(both(F.col("n_bytes"))).over(below)).alias("twice_saved"),
        both(F.max(both(F.when(F.col("n_children") == 0, 1).otherwise(0))).over(own)).alias("twice_leaf"),
        both((F.max(both(F.col("depth"))).over(own) > F.col("depth")).cast("long")).alias("twice_child"))
    sums = edges.groupBy("key").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum(F.col("n_children") - F.col("twice_child")).alias("n_children"),
        F.sum(F.col("n_leaves") - F.col("twice_leaf")).alias("n_leaves"), F.sum(F.col("saved_tokens") + F.col("twice_saved")).alias("saved_tokens"), F.first("parent_key").alias("parent_key"))
    texts = nodes.where("key IS NOT NULL AND ends != X''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    return sums.join(texts.select("key", "ends").mapInPandas(_hash_texts, "key binary, ends binary"), "key", "left")


def prefix_tree(turns: DataFrame, is_turn: Column | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``: ``conv_id, turn, role, text``.

    The turns of a conversation are ordered by ``turn`` (null first), then by role.  Null roles and texts count as empty
    ones, rows without ``conv_id`` are left out.  Where ``is_turn`` is false, a row just says that the conversation exists.

    Returns ``conv_id`` (the smallest id of the conversations that begin so), ``depth`` (turns; the root has none),
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_tokens`` (bytes of text that the subtree saves when each shared turn is stored once), and ``ends_sha256``: the
    SHA-256 of the comma-joined ids, in order, of the conversations that end there.  Without conversations there are no rows.

    A conversation is one record, of 20 bytes or so for each turn; equal conversations may spread over many shards.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turn = F.struct("turn", role.alias("role"), F.substring(digest, 1, 2 * KEY).alias("key"), F.octet_length(text).alias("n_bytes"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), (turn if is_turn is None else F.when(is_turn, turn)).alias("own"))
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    paths = saved(paths.select("conv_id", F.unhex(F.array_join("own.key", "")).alias("path"), F.col("own.n_bytes").alias("n_bytes")), "conversation-paths")

    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = saved(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _tree_of_shards, "shard long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, n_bytes long, "
                         "ends binary, key binary, parent_key binary"), "tree-shards")
    edges = saved(merged_edges(nodes), "tree-edges")
    found = nodes.where(F.col("key").isNull()).unionByName(edges, allowMissingColumns=True)
    parents = small(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found_id")))
    return found.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce(F.when(F.length("ends") > 0, F.lower(F.hex("ends"))), F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
