"""The prefix tree of conversations: turns that many of them begin with, and what sharing saves.

A conversation is the path of its turns, each known by a digest of role and text. Paths are sorted
into shards, so that the conversations below a node stand side by side. A shard numbers its turns,
pads them to matrices and sorts those. A node begins wherever a row differs from the one above it
in the node's column or any column before. Sums over the rows between two beginnings give all
figures of a depth at once. Only nodes that run on into the next shard are left; there are at most
as many as the neighbouring rows of two shards have turns in common, and they are added up last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python, written

SHARD_TURNS = 250_000

# Columns of a padded matrix; only conversations that go on take part in the next one.
BLOCK = 32

DIGEST_BYTES = 16

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_chars long")
# `key` names a node that other shards share, `parent_key` such a parent.
SHARD_NODE = NODE + ", n_chars long, ends string, key binary, parent_key binary, shard int"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row a conversation: the digests of its turns in order, and the lengths of their texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.length(text).alias("n_chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
        F.col("turns.n_chars").alias("n_chars"))


def shared_turns(ends: pd.DataFrame) -> pd.DataFrame:
    """How many turns the outer rows of each shard share with the shards before and after it."""
    ends = ends.sort_values("shard")
    shared = []
    for last, first in zip(ends["last"][:-1], ends["first"][1:]):
        size = min(len(last), len(first))
        differ = np.frombuffer(last[:size], np.uint8) != np.frombuffer(first[:size], np.uint8)
        shared.append((int(differ.argmax()) if differ.any() else size) // DIGEST_BYTES)
    return pd.DataFrame({"shard": ends["shard"], "before": [-1, *shared], "after": [*shared, -1]})


def sorted_rows(turn: np.ndarray, size: np.ndarray, conv_id: np.ndarray):
    """Order of the rows by their turns, and for each depth its rows and where nodes begin.

    ``turn`` holds the turn numbers (from 1) of all rows one after another, ``size`` how many
    belong to each row. Rows are positions in the final order; beginnings index into them.
    """
    offset = np.cumsum(size) - size
    order = rows = np.lexsort((conv_id, size > 0))
    place = np.arange(len(size))
    group = np.zeros(len(size), np.int64)
    levels = [(place, np.zeros(1, np.int64))]
    column = np.arange(BLOCK)
    going_on = size[rows] > 0
    done = 0
    while going_on.any():
        rows, place, group = rows[going_on], place[going_on], group[going_on]
        used = column < (size[rows] - done)[:, None]
        matrix = np.zeros(used.shape, np.int64)
        matrix[used] = turn[((offset[rows] + done)[:, None] + column)[used]]
        longer = size[rows] > done + BLOCK
        by = np.lexsort((conv_id[rows], longer, *matrix.T[::-1], group))
        rows, matrix, group, going_on = rows[by], matrix[by], group[by], longer[by]
        order[place] = rows
        new = np.ones((len(rows), BLOCK + 1), bool)
        new[1:, 0] = group[1:] != group[:-1]
        new[1:, 1:] = matrix[1:] != matrix[:-1]
        new = np.logical_or.accumulate(new, axis=1)
        for i in range(min(BLOCK, int(size[rows].max()) - done)):
            in_use = np.flatnonzero(matrix[:, i])
            levels.append((place[in_use], np.flatnonzero(new[in_use, i + 1])))
        group = np.cumsum(new[:, -1])
        done += BLOCK
    return order, levels


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard; those shared with other shards hold this shard's part only."""
    conv_id = shard["conv_id"].to_numpy(np.int64)
    size = shard["path"].map(len).to_numpy(np.int64) // DIGEST_BYTES
    digest = np.frombuffer(b"".join(shard["path"]), f"S{DIGEST_BYTES}")
    turn = np.unique(digest, return_inverse=True)[1] + 1
    n_chars = np.concatenate([np.asarray(c, np.int64) for c in shard["n_chars"]])
    offset = np.cumsum(size) - size
    order, levels = sorted_rows(turn, size, conv_id)
    conv_id, size, offset = conv_id[order], size[order], offset[order]
    before, after = int(shard["before"].iloc[0]), int(shard["after"].iloc[0])
    keys = {0: node_keys(shard["path"].iloc[order[0]], before),
            -1: node_keys(shard["path"].iloc[order[-1]], after)}

    children, leaves, saved = (np.zeros(len(shard), np.int64) for _ in range(3))
    found = []
    for depth in range(len(levels) - 1, -1, -1):
        place, begin = levels[depth]
        first = place[begin]
        n_convs = np.diff(begin, append=len(place))
        key = np.full(len(begin), None, object)
        for side, known in keys.items():
            if depth < len(known):
                key[side] = known[depth]
        own = np.array([k is None for k in key])
        last_text = n_chars[offset[first] + depth - 1] if depth else np.zeros(1, np.int64)
        n_children = np.add.reduceat(children[place], begin)
        leaves[first] += own & (n_children == 0)
        saved[first] += own * (n_convs - 1) * last_text
        children[:] = 0
        children[first] = own
        ending = place[size[place] == depth]
        ends = np.full(len(begin), "", object)
        node, start = np.unique(np.searchsorted(first, ending, "right") - 1, return_index=True)
        for i, ids in zip(node, np.split(conv_id[ending], start[1:])):
            ends[i] = ",".join(map(str, ids.tolist()))
        found.append(pd.DataFrame({
            "conv_id": np.minimum.reduceat(conv_id[place], begin), "depth": depth,
            "n_convs": n_convs, "n_children": n_children,
            "n_leaves": np.add.reduceat(leaves[place], begin),
            "saved_chars": np.add.reduceat(saved[place], begin),
            "n_chars": last_text, "ends": ends, "key": key}))
    found.reverse()
    for depth, nodes in enumerate(found):
        if depth:
            above, begins = found[depth - 1], [place[begin] for place, begin in levels[depth - 1:depth + 1]]
            parent = np.searchsorted(begins[0], begins[1], "right") - 1
            nodes["parent_conv_id"] = above["conv_id"].to_numpy()[parent]
            nodes["parent_key"] = above["key"].to_numpy()[parent]
        else:
            nodes["parent_conv_id"] = pd.array([None], "Int64")
            nodes["parent_key"] = None
    return pd.concat(found, ignore_index=True).assign(shard=int(shard["shard"].iloc[0]))


def node_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes on ``path`` from the root down to ``depth``; none if that is -1."""
    running = hashlib.sha256()
    keys = []
    for end in range(0, (depth + 1) * DIGEST_BYTES, DIGEST_BYTES):
        running.update(path[max(end - DIGEST_BYTES, 0):end])
        keys.append(running.digest())
    return keys


def join_shared(nodes: pd.DataFrame) -> pd.DataFrame:
    """Final figures of the nodes that several shards share, from the deepest up."""
    figures = {row["key"]: row for row in nodes.to_dict("records")}
    # Leaves and savings of shared nodes alone; the shards have counted those of all others.
    missing = {key: [0, 0] for key in figures}
    for row in sorted(figures.values(), key=lambda row: -row["depth"]):
        added = missing[row["key"]]
        added[0] += row["n_children"] == 0
        added[1] += (row["n_convs"] - 1) * row["n_chars"]
        row["n_leaves"] += added[0]
        row["saved_chars"] += added[1]
        if row["parent_key"]:
            figures[row["parent_key"]]["n_children"] += 1
            above = missing[row["parent_key"]]
            above[:] = above[0] + added[0], above[1] + added[1]
    return pd.DataFrame(figures.values(), columns=nodes.columns)


def digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest a node over the ids that its shards list, which arrive in order."""
    key, running, begun = None, None, False
    for batch in batches:
        for next_key, ends in zip(batch["key"], batch["ends"]):
            if next_key != key:
                if running:
                    yield pd.DataFrame({"key": [key], "ends_sha256": [running.hexdigest()]})
                key, running, begun = next_key, hashlib.sha256(), False
            if ends:
                running.update(("," * begun + ends).encode())
                begun = True
    if running:
        yield pd.DataFrame({"key": [key], "ends_sha256": [running.hexdigest()]})


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations (``conv_id, turn, role, text``) as a tree node.

    A node is named by its smallest conversation ``conv_id`` and its ``depth`` in turns; the root
    has depth 0. It tells its parent's conversation, how many conversations begin with it
    (``n_convs``), its children, the leaves below it, and ``saved_chars``: the characters that
    need not be read again when each node below it is processed once. ``ends_sha256`` digests the
    ascending, comma-joined ids of the conversations that end there.

    Turns are ordered by ``turn``, null first; equal numbers keep an order that depends on role
    and text only. A null role or text counts as empty, repeated rows are turns of their own, and
    rows without a ``conv_id`` belong to no conversation. ``conversations`` may name more ids, for
    those without any turn. No conversation at all gives no node. All turns of one conversation
    pass through one row, with some 40 bytes each.
    """
    spark = turns.sparkSession
    prepare_python(spark)
    paths = written(conversation_paths(turns, conversations), "paths")
    n_turns = paths.agg(F.sum(F.size("n_chars") + 1)).first()[0] or 0
    shards = written(
        paths.repartitionByRange(1 + n_turns // SHARD_TURNS, "path", "conv_id").withColumn(
            "shard", F.spark_partition_id()), "path_shards")
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    shared = ends.groupBy().applyInPandas(shared_turns, "shard int, before int, after int")
    nodes = written(shards.join(F.broadcast(shared), "shard").groupBy("shard").applyInPandas(
        shard_nodes, SHARD_NODE), "nodes")

    parts = nodes.where("key is not null")
    sums = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    joined = parts.groupBy("key", "parent_key", "depth", "n_chars").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
    joined = written(joined.groupBy().applyInPandas(join_shared, joined.schema), "shared_nodes")
    digests = parts.select("key", "shard", "ends").repartition("key").sortWithinPartitions(
        "key", "shard").mapInPandas(digest_ends, "key binary, ends_sha256 string")
    whole = nodes.where("key is null").withColumn("ends_sha256", F.sha2("ends", 256))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return whole.unionByName(joined.join(digests, "key"), allowMissingColumns=True).join(
        parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns, "ends_sha256")
