"""The prefix trie of conversations: which openings they share, and what it saves to store each once.

Conversations are sorted by their turns, so those with a common opening are
neighbours, and split into shards.  Each shard writes its part of the trie as
balanced parentheses and reads all figures of a node from ranges between its
parentheses.  Only the nodes on the first and the last path of a shard can go on
in another one; they are merged by adding up their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.llm.parentheses import Parentheses
from supplydesk.llm.tables import small_batches, stored
from supplydesk.llm.talks import WORD

#: Turns in one shard, about: a task with more of them writes several shards.
SHARD_TURNS = 500_000
#: Shards of one task are numbered from a multiple of this.
_SHARDS_PER_TASK = 1 << 32

_NODES = pa.schema([("shard", pa.int64()), ("key", pa.binary()), ("up", pa.binary()), ("depth", pa.int64()),
                    ("id", pa.int64()), ("parent_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("weight", pa.int64()), ("ends", pa.string())])
_NODES_DDL = ("shard long, key binary, up binary, depth long, id long, parent_id long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, weight long, ends string")


def prefix_trie(talks: DataFrame, id_col: str, turns_col: str, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node: each distinct sequence of first turns, from the root without any.

    ``talks`` has one row for each conversation: a whole number as its id, and
    an array of turns with the fields ``role`` and ``text`` (nulls count as
    empty, also a null array; rows without an id are left out).  An empty
    table has no nodes.

    Columns: ``id_col`` (smallest id of the conversations that begin so),
    ``depth``, ``parent_id`` (the parent's smallest id; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, top included), ``saved_tokens`` (words that are stored once
    instead of for each conversation, in the subtree) and ``ends_sha256`` (of
    the ids of the conversations that end here, ascending, joined by commas).

    Turns are compared by 128 bits of their SHA-256.  A conversation must fit in
    a task; any number of them may share an opening or be the same.
    """
    small_batches(talks.sparkSession)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce(F.col(turns_col), F.array().cast(talks.schema[turns_col].dataType))
    digest = lambda t: F.substring(F.unhex(F.sha2(F.concat(
        F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256)), 1, 16)
    paths = talks.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(turns, digest).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD))).alias("words"))
    shards = (paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
              .withColumn("task", F.spark_partition_id()).mapInArrow(lambda rows: _write_shards(rows, shard_turns), _NODES_DDL))
    nodes = stored(shards, "trie-nodes")
    border = stored(_merge(nodes.where("key is not null")), "trie-border")

    figures = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("key is null").withColumnRenamed("ends", "ends_sha256")
    below_border = inner.where("up is not null").select("up", "id", *figures).unionByName(border.select("up", "id", *figures))
    parents = border.select(F.col("key").alias("up"), F.col("id").alias("parent_id"))
    all_nodes = (inner.where("up is null").select("id", "parent_id", *figures)
                 .unionByName(below_border.join(parents, "up", "left").select("id", "parent_id", *figures)))
    return all_nodes.select(F.col("id").alias(id_col), "depth", "parent_id", *figures[1:])


def _merge(parts: DataFrame) -> DataFrame:
    """Nodes on the borders of shards, each from its parts in one or more shards.

    The parts of a node add up, except that a node that goes on from an earlier
    shard was counted anew: as a child of its parent, and once too seldom in
    the savings of all nodes above it.  If it had no children before, it also
    counted as a leaf there.  These nodes are the beginning of the shard's first
    path, so what is to be mended in a node is a sum over the path below it.
    """
    earlier = Window.partitionBy("key").orderBy("shard")
    below = Window.partitionBy("shard").orderBy(F.desc("depth"))
    again = F.col("again")
    mended = (parts.withColumn("before", F.lag("n_children").over(earlier)).withColumn("again", F.col("before").isNotNull())
              .withColumn("continued", F.count(F.when(again, 1)).over(below))
              .withColumn("weights", F.sum(F.when(again, F.col("weight"))).over(below))
              .withColumn("not_leaves", F.count(F.when(again & (F.col("before") == 0), 1)).over(below)))
    fix = lambda amount: F.when(again, amount).otherwise(0)
    merged = mended.groupBy("key").agg(
        F.first("up").alias("up"), F.first("depth").alias("depth"), F.min("id").alias("id"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - fix((F.col("continued") > 1).cast("long"))).alias("n_children"),
        F.sum(F.col("n_leaves") - fix(F.col("not_leaves"))).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + fix(F.col("weights"))).alias("saved_tokens"))
    ends = (parts.select("key", "shard", "ends").where("ends <> ''").repartition("key").sortWithinPartitions("key", "shard")
            .mapInArrow(_hash_joined, "key binary, ends_sha256 string"))
    none = hashlib.sha256(b"").hexdigest()
    return merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))


def _hash_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, joined by commas; the rows come sorted."""
    def row(key, digest):
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    now, digest = None, None
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if digest is not None and key == now:
                digest.update(b",")
            else:
                if digest is not None:
                    yield row(now, digest)
                now, digest = key, hashlib.sha256()
            digest.update(text.encode())
    if digest is not None:
        yield row(now, digest)


def _write_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a task's conversations, which come sorted by path and id."""
    ids, paths, words, turns, shard = [], [], [], 0, None
    for batch in batches:
        shard = batch.column(3)[0].as_py() * _SHARDS_PER_TASK if shard is None and batch.num_rows else shard
        for one, path, weights in zip(*(batch.column(i).to_pylist() for i in range(3))):
            ids.append(one), paths.append(path), words.append(weights)
            turns += len(path) + 1
            if turns >= shard_turns:
                yield from shard_nodes(shard, ids, paths, words)
                ids, paths, words, turns, shard = [], [], [], 0, shard + 1
    if ids:
        yield from shard_nodes(shard, ids, paths, words)


def shard_nodes(shard: int, ids: list[int], paths: list[list[bytes]], words: list[list[int]]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, with ``key`` where another shard may hold a part of the node.

    ``ends`` is a digest, or the ids themselves for nodes with a key.
    """
    bits, end_of_row = bytearray(b"\1"), np.zeros(len(ids), np.int64)
    depth, weight, parent, open_nodes, before = [0], [0], [-1], [0], []
    for row, path in enumerate(paths):
        common, most = 0, min(len(before), len(path))
        while common < most and before[common] == path[common]:
            common += 1
        bits += b"\0" * (len(before) - common) + b"\1" * (len(path) - common)
        del open_nodes[common + 1:]
        for at in range(common, len(path)):
            parent.append(open_nodes[-1])
            open_nodes.append(len(depth))
            depth.append(at + 1)
            weight.append(words[row][at])
        end_of_row[row] = len(bits) - 1
        before = path
    bits += b"\0" * (len(before) + 1)

    tree = Parentheses(np.frombuffer(bytes(bits), np.bool_))
    opens, closes = tree.opens, tree.find_close(tree.opens)
    # Each row stands at the parenthesis that opens its last node, so a subtree's rows are neighbours.
    first, last = np.searchsorted(end_of_row, opens), np.searchsorted(end_of_row, closes)
    ending = np.searchsorted(end_of_row, opens, side="right")
    smallest = np.minimum.reduceat(np.array(ids + [ids[-1]], np.int64), np.stack([first, last], 1).ravel())[::2]
    n_convs, weight, parent = last - first, np.array(weight, np.int64), np.array(parent)
    saved = np.concatenate([[0], np.cumsum((n_convs - 1) * weight)])
    nodes = np.arange(len(opens))

    keys: dict[int, bytes] = {}
    for path, places in ((paths[0], range(len(paths[0]) + 1)), (paths[-1], open_nodes)):
        key = b""
        for turn, node in zip([b""] + path, places):
            key = keys[node] = hashlib.blake2b(key + turn, digest_size=16).digest()
    ends = []
    for node, (start, stop) in enumerate(zip(first.tolist(), ending.tolist())):
        joined = ",".join(map(str, ids[start:stop]))
        ends.append(joined if node in keys else hashlib.sha256(joined.encode()).hexdigest())
    columns = [np.full(len(nodes), shard), pa.array([keys.get(k) for k in nodes.tolist()], pa.binary()),
               pa.array([keys.get(k) for k in parent.tolist()], pa.binary()), np.array(depth), smallest,
               pa.array(smallest[parent], mask=parent < 0), n_convs, np.bincount(parent[1:], minlength=len(nodes)),
               tree.leaves_between(opens, closes), saved[nodes + (closes - opens + 1) // 2] - saved[nodes], weight,
               pa.array(ends, pa.string())]
    yield from pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                    schema=_NODES).to_batches(max_chunksize=50_000)
