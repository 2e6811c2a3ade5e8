"""The trie of conversation beginnings, built by peeling off last turns.

Conversations that begin alike share the nodes of their common turns.  The
work descends from the deepest level: the conversations that end at a level
join the nodes that survived from the level below, equal beginnings merge into
one node with all its totals, the last turn is stripped, and the shorter
beginnings are regrouped.

Deep in the trie, few conversations still share their beginning.  Below a cut,
chosen so that what follows any one beginning is small, each such remainder is
peeled in one task, however long it is.  From the cut up, each level is one
aggregate over the cluster, whose map side already merges copies, so a beginning
that most conversations share never gathers in one task.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_path
from .digests import EMPTY_SHA256, joined_sha256
from .frames import whole_text

#: A node with more than this share of all nodes as children is joined to them by broadcast;
#: at most 1 / HOT_SHARE nodes can have so many.
HOT_SHARE = 0.001
#: Turns below one beginning that a task peels by itself, at most.
TASK_TURNS = 20_000

_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    """``nodes`` has one row per distinct beginning, ``ends`` the node of every conversation."""

    nodes: DataFrame
    ends: DataFrame


def _node(path: Column) -> Column:
    """A node's name: the digest of its parent's name and its last turn."""
    return F.aggregate(path, F.lit(""), lambda name, turn: F.sha2(F.concat(name, F.hex(turn["said"])), 256))


def _names(path: list[dict]) -> list[str]:
    """The names of a path's nodes, the root's first."""
    names = [""]
    for turn in path:
        names.append(hashlib.sha256((names[-1] + turn["said"].hex().upper()).encode()).hexdigest())
    return names


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path: the digest and the text's UTF-8 length of every turn, in order.

    Turns are ordered by turn, null first, then by role and text; null roles and
    texts are empty.  ``conversations`` may name more conversations, without turns.
    """
    role, text = whole_text("role"), whole_text("text")
    said = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16)
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"), F.col("turn"), role.alias("role"), said.alias("said"),
        F.octet_length(text).alias("n_bytes"),
    )
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("path"))
    path = F.transform("path", lambda t: F.struct(t["said"].alias("said"), t["n_bytes"].alias("n_bytes")))
    paths = paths.select("conv_id", path.alias("path"))
    if conversations is None:
        return paths
    known = conversations.select(F.col("conv_id").alias("other")).distinct()
    joined = known.join(paths, F.col("other").eqNullSafe(F.col("conv_id")), "left")
    silent = F.array().cast(paths.schema["path"].dataType)
    return joined.select(F.col("other").alias("conv_id"), F.coalesce("path", silent).alias("path"))


def choose_cut(paths: DataFrame, deepest: int) -> int:
    """The least depth, of the powers of two, below which no beginning has more than ``TASK_TURNS`` turns."""
    cuts = [1 << i for i in range(max(deepest, 1).bit_length())]
    cut = F.explode(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.size("path")))
    below = paths.select("path", cut.alias("cut")).groupBy("cut", F.xxhash64(F.slice("path", 1, F.col("cut"))).alias("start"))
    turns = below.agg(F.sum(F.size("path") - F.col("cut")).alias("turns")).groupBy("cut").agg(F.max("turns").alias("most"))
    most = dict(turns.collect())
    return next((c for c in cuts if most.get(c, 0) <= TASK_TURNS), deepest)


def peel_below(paths: DataFrame, cut: int) -> DataFrame:
    """All nodes deeper than ``cut``, and with a path, what is left of their conversations at the cut itself.

    ``paths`` has path, conv_id and n_convs, each path once.
    """
    kind = paths.schema["conv_id"].dataType
    fields = [("node", T.StringType()), ("parent", T.StringType()), ("depth", T.IntegerType()), ("conv_id", kind)]
    fields += [(c, T.LongType()) for c in _TOTALS] + [("path", paths.schema["path"].dataType)]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def peel(table: pa.Table) -> pa.Table:
        ended: dict[int, list] = {}
        for row in table.to_pylist():
            ended.setdefault(len(row["path"]), []).append((row["path"], _names(row["path"]), row["conv_id"], row["n_convs"]))
        out, level = [], {}
        for depth in range(max(ended), cut - 1, -1):
            for path, names, conv, n in ended.get(depth, []):
                merge(level, path, names, depth, conv, [n, 0, 0, 0])
            above: dict[str, list] = {}
            for name, (path, names, conv, totals) in level.items():
                if depth == cut:
                    out.append((None, None, depth, conv, *totals, path[:cut]))
                    continue
                totals[2] = max(totals[2], 1)
                totals[3] += (totals[0] - 1) * path[depth - 1]["n_bytes"]
                out.append((name, names[depth - 1], depth, conv, *totals, None))
                merge(above, path, names, depth - 1, conv, [totals[0], 1, *totals[2:]])
            level = above
        same = {c: table.schema.field(c).type for c in ("conv_id", "path")}
        kinds = [pa.string(), pa.string(), pa.int32(), same["conv_id"], *[pa.int64()] * len(_TOTALS), same["path"]]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=schema.names)

    def merge(level: dict, path: list, names: list, depth: int, conv: object, totals: list) -> None:
        if names[depth] not in level:
            level[names[depth]] = [path, names, conv, totals]
            return
        node = level[names[depth]]
        node[2] = min((c for c in (node[2], conv) if c is not None), default=None)
        node[3] = [a + b for a, b in zip(node[3], totals)]

    start = F.xxhash64(F.slice("path", 1, cut)).alias("start")
    return paths.groupBy(start).applyInArrow(peel, schema)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Every distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; see ``conversation_paths``.
    ``nodes``: node, conv_id (the smallest that begins so), depth, parent,
    parent_conv_id, n_convs, n_children, n_leaves, and saved_tokens, the bytes
    that storing each shared turn once saves in the node's subtree.  ``ends``:
    node and conv_id, one row per conversation.  Without conversations both are
    empty.
    """
    spark = turns.sparkSession
    ended = conversation_paths(turns, conversations).checkpoint()
    paths = ended.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).checkpoint()
    deepest = paths.agg(F.max(F.size("path"))).first()[0] or 0
    cut = choose_cut(paths, deepest)
    deep_at = fresh_path(spark, "trie")
    peel_below(paths.filter(F.size("path") > cut), cut).write.parquet(deep_at)
    deep = spark.read.parquet(deep_at)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    nodes, below = deep.filter("path is null").drop("path"), deep.filter("path is not null").select("path", "conv_id", *_TOTALS)
    for depth in range(cut, -1, -1):
        level = paths.filter(F.size("path") == depth).select(
            "path", "conv_id", "n_convs", *[zero.alias(c) for c in _TOTALS[1:]]
        )
        last_bytes = F.coalesce(F.try_element_at("path", F.lit(-1))["n_bytes"], F.lit(0))
        merged = level.unionByName(below).groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _TOTALS])
        merged = merged.withColumn("n_leaves", F.greatest("n_leaves", one)).withColumn(
            "saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * last_bytes
        ).checkpoint()
        parent = _node(F.slice("path", 1, depth - 1)) if depth else F.lit(None).cast("string")
        named = merged.select(
            _node(F.col("path")).alias("node"), parent.alias("parent"), F.lit(depth).alias("depth"), "conv_id", *_TOTALS
        )
        nodes = nodes.unionByName(named)
        below = merged.select(F.slice("path", 1, max(depth - 1, 0)).alias("path"), "conv_id", "n_convs", one.alias("n_children"), *_TOTALS[2:])
    return Trie(_with_parents(nodes), ended.select(_node(F.col("path")).alias("node"), "conv_id"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id, without gathering the children of one node in one task."""
    most = HOT_SHARE * nodes.count()
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.filter(F.col("n_children") > most).drop("n_children"))
    rest = parents.filter(F.col("n_children") <= most).drop("n_children")
    below_rest = nodes.filter("depth > 0").join(hot, "parent", "left_anti")
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    return root.unionByName(nodes.join(hot, "parent")).unionByName(below_rest.join(rest, "parent"))


def ending_digests(trie: Trie) -> DataFrame:
    """The nodes with ends_sha256: the digest of the ids that end there, ascending and comma-joined.

    Ids are joined within ranges first, so a node where most conversations end
    is a few long pieces to its digest, not a row for each.
    """
    ranged = trie.ends.filter("conv_id is not null").repartitionByRange("conv_id").withColumn("range", F.spark_partition_id())
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ranged.groupBy("node", "range").agg(ids.alias("ids"))
    digests = joined_sha256(pieces, "node", "range", "ids", ",").withColumnRenamed("sha256", "ends_sha256")
    return trie.nodes.join(digests, "node", "left").fillna(EMPTY_SHA256, ["ends_sha256"])
