"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; the root is the empty one. Conversations that
begin alike share nodes, so training or serving can compute a common beginning once. For every
node this module tells how many conversations share it, how many ends lie below, and how many
characters sharing saves there.

What lies below a node comes from an Euler tour: a walk around the tree that enters and leaves
every node once. Each of these arcs knows the next one. Ranking this list sums up what every arc
still has ahead of it, and the difference between entering and leaving a node is its subtree.
Neither a deep nor a wide tree needs more rounds than a small one of the same number of nodes:

- nodes are numbered by smallest conversation and depth, so the tour mostly stays within a block
  of numbers, and each block replaces the arcs it holds by the few that lead out of it;
- of what is left, each round skips about a quarter of the arcs, chosen by coin;
- the last ``LOCAL`` arcs are ranked in one task, and the skipped ones follow in reverse.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import numbered
from marquee.session import land

#: Turns of a conversation whose keys depend on each other; longer ones are cut into such parts.
PART = 1 << 16
#: Arcs in a block, and arcs that one task ranks at most.
BLOCK = LOCAL = 1 << 17
#: Conversation ids in one fragment of a list.
FRAGMENT = 1 << 16
SUMS = ["steps", "leaves", "saved"]


def _chained(rows: DataFrame) -> DataFrame:
    """``rows`` (conv, part, place, digest, start, end) with ``key``, which stands for all turns from
    the first one to this, and ``above``, the key of the turn before. A part's first turn goes on
    from ``start``; ``end`` is the key of its last one where that is known."""

    def run(batches):
        last, key = None, b""
        for b in batches:
            keys, above = [], []
            for conv, part, digest, start, end in zip(*(b.column(k).to_pylist() for k in (0, 1, 3, 4, 5)), strict=True):
                if (conv, part) != last:
                    last, key = (conv, part), start or b""
                above.append(key)
                key = end or hashlib.blake2b(key + digest, digest_size=16).digest()
                keys.append(key)
            yield pa.RecordBatch.from_arrays([*b.columns[:3], *b.columns[6:], pa.array(keys, pa.binary()), pa.array(above, pa.binary())], names)

    rest = [f for f in rows.schema if f.name not in ("digest", "start", "end")]
    names = [f.name for f in rest] + ["key", "above"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest) + ", key binary, above binary"
    return rows.repartition("conv", "part").sortWithinPartitions("conv", "part", "place").mapInArrow(run, schema)


def _keyed_turns(turns: DataFrame, part: int) -> DataFrame:
    """(conv, place, chars, last, key, above) of every turn; ``turns`` has conv, turn, role, text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv", "turn", F.substring(F.unhex(F.sha2(said.cast("binary"), 256)), 1, 16).alias("digest"), F.length(text).cast("long").alias("chars"))
    rows = land(numbered(rows, "conv", "turn", "digest"), "turns")
    size = rows.groupBy("conv").agg(F.min("number").alias("first"), F.max("number").alias("final"))
    place = F.col("number") - F.col("first")
    rows = rows.join(size, "conv").select("conv", F.floor(place / part).alias("part"), place.alias("place"), "digest", "chars",
                                          (F.col("number") == F.col("final")).alias("last"), (F.col("final") - F.col("first") + 1).alias("size"))
    # the last turn of a full part has the key of all parts up to there, chained like turns
    none = F.lit(None).cast("binary")
    full = _chained(rows.where((F.col("part") + 1) * part <= F.col("size")).select("conv", "part", "place", "digest", none.alias("start"), none.alias("end")))
    full = full.where((F.col("place") + 1) % part == 0)
    ends = land(_chained(full.select("conv", F.lit(0).cast("long").alias("part"), F.col("part").alias("place"), F.col("key").alias("digest"),
                                     none.alias("start"), none.alias("end"))), "part-ends").select("conv", F.col("place").alias("part"), F.col("key").alias("end"))
    rows = (rows.join(ends, ["conv", "part"], "left")
            .join(ends.select("conv", (F.col("part") + 1).alias("part"), F.col("end").alias("start")), ["conv", "part"], "left")
            .withColumn("end", F.when((F.col("place") + 1) % part == 0, F.col("end"))))
    return _chained(rows.select("conv", "part", "place", "digest", "start", "end", "chars", "last")).drop("part")


def follow(arcs: np.ndarray, to: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For arcs in ascending order, where each leads to outside of them (-1 for the end of the
    list), and what is summed up on the way there."""
    at = np.searchsorted(arcs, to)
    inside = arcs[np.minimum(at, len(arcs) - 1)] == to
    outside = len(arcs)  # a place that stands for every arc elsewhere
    step = np.append(np.where(inside, at, outside), outside)
    out, sums = np.append(np.where(inside, -1, to), -1), np.vstack([sums, np.zeros((1, sums.shape[1]), sums.dtype)])
    last = np.arange(outside + 1)  # the last arc inside on the way
    while (step != outside).any():
        last = np.where(step != outside, last[step], last)
        sums = sums + sums[step]
        step = step[step]
    return out[last[:-1]], sums[:-1]


def _followed(arcs: DataFrame, block: Column) -> DataFrame:
    """Every arc with the first one on its way that is in another block."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("arc")
        arc, to, *sums = (table.column(c).to_numpy() for c in ("arc", "to", *SUMS))
        to, sums = follow(arc, to, np.stack(sums, 1))
        return pa.table({"arc": arc, "to": to, **{c: sums[:, k] for k, c in enumerate(SUMS)}})

    return arcs.withColumn("block", block).groupBy("block").applyInArrow(run, "arc long, to long, " + ", ".join(f"{c} long" for c in SUMS))


def list_rank(arcs: DataFrame, block: int = BLOCK, local: int = LOCAL) -> DataFrame:
    """Sums from every arc to the end of the list, itself included.

    ``arcs`` has arc, to (the next one, -1 after the last) and the columns of ``SUMS``. The first is 0.
    """
    added = lambda rows, ahead: rows.join(ahead.select(F.col("arc").alias("to"), *(F.col(c).alias(f"{c}_ahead") for c in SUMS)), "to", "left").select(
        "arc", *((F.col(c) + F.coalesce(f"{c}_ahead", F.lit(0))).alias(c) for c in SUMS))
    hops = land(_followed(arcs, F.floor(F.col("arc") / block)), "arc-blocks")
    entered = hops.select(F.col("to").alias("arc")).distinct()
    rest = land(hops.join(entered, "arc", "left_semi").union(hops.where("arc = 0 AND `to` <> 0")).distinct(), "arcs")
    skipped = []
    while rest.count() > local:
        coin = lambda c, k=len(skipped): F.xxhash64(c, F.lit(k)).bitwiseAND(F.lit(1)) == 1
        tails = rest.where(~coin("arc"))
        heads = rest.where(coin("arc") & (F.col("arc") != 0))
        met = tails.join(heads.select(*(F.col(c).alias(f"{c}_next") for c in heads.columns)), F.col("to") == F.col("arc_next"), "left")
        met = land(met, "met-arcs")
        gone = met.where("arc_next IS NOT NULL").select(*(F.col(f"{c}_next").alias(c) for c in rest.columns))
        moved = met.select("arc", F.coalesce("to_next", "to").alias("to"), *((F.col(c) + F.coalesce(f"{c}_next", F.lit(0))).alias(c) for c in SUMS))
        stay = heads.join(gone, "arc", "left_anti").union(rest.where(coin("arc") & (F.col("arc") == 0)))
        skipped.append(gone)
        rest = land(moved.union(stay), "arcs")
    ranked = land(_followed(rest, F.lit(0)).drop("to"), "ranks")
    for gone in reversed(skipped):
        ranked = land(ranked.union(added(gone, ranked)), "ranks")
    return added(hops, ranked)


def _list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of every key of ``ends`` (key, conv).

    Parts of a list are written out where they are sorted, so that the task that hashes a long
    list reads a few fragments, one after another.
    """

    def fragments(batches):
        last, held = None, []
        for b in batches:
            out = []
            for key, conv in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if key != last or len(held) == FRAGMENT:
                    if held:
                        out.append((last, held[0], ",".join(map(str, held))))
                    last, held = key, []
                held.append(conv)
            yield batch(out)
        if held:
            yield batch([(last, held[0], ",".join(map(str, held)))])

    def hashes(batches):
        last, digest = None, None
        for b in batches:
            out = []
            for key, ids in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), strict=True):
                if key == last:
                    digest.update(b",")
                else:
                    if digest:
                        out.append((last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], ["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.string()))], ["key", "first", "ids"])

    parts = ends.repartitionByRange("key", "conv").sortWithinPartitions("key", "conv").mapInArrow(fragments, "key binary, first long, ids string")
    return parts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(hashes, "key binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", part: int = PART, block: int = BLOCK, local: int = LOCAL) -> DataFrame:
    """One row per node: conv_id (smallest conversation that begins with it), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens of its subtree, ends_sha256 (of the ids of the
    conversations that end there, ascending and comma-joined) and tour_position.

    Turns are ordered by ``turn_col``, null first, ties in a fixed order. A null role or text is an
    empty one; repeated rows are repeated turns. ``ids`` lists all conversations, so that those
    without any turn count at the root. Rows without a conversation id are left out. Without
    conversations there is no node.
    """
    rows = turns.select(turns[conv_col].cast("long").alias("conv"), turns[turn_col].alias("turn"), turns[role_col].alias("role"),
                        turns[text_col].alias("text")).where("conv IS NOT NULL")
    keyed = land(_keyed_turns(rows, part), "turn-keys")
    convs = rows.select("conv") if ids is None else rows.select("conv").union(ids.select(ids[conv_col].cast("long").alias("conv")).where("conv IS NOT NULL"))
    convs = land(convs.distinct(), "conversations")
    top = F.lit(b"")

    root = convs.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        top.alias("key"), F.lit(None).cast("binary").alias("above"), "conv", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = keyed.groupBy("key").agg(F.min("above").alias("above"), F.min("conv").alias("conv"), (F.min("place") + 1).alias("depth"),
                                     F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"))
    nodes = land(numbered(root.union(nodes), "conv", "depth"), "nodes")  # the root is number 0
    parents = nodes.select(F.col("key").alias("above"), F.col("number").alias("parent"), F.col("conv").alias("parent_conv_id"))
    nodes = land(numbered(nodes.join(parents, "above", "left"), "parent", "number", name="place"), "nodes")

    # the next child of the same parent stands in the next place
    follower = nodes.select((F.col("place") - 1).alias("place"), F.col("number").alias("sibling"), F.col("parent").alias("of"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("number")).agg(F.min("number").alias("child"), F.count(F.lit(1)).alias("n_children"))
    linked = land(nodes.join(follower, "place", "left").withColumn("sibling", F.when(F.col("of") == F.col("parent"), F.col("sibling"))).join(children, "number", "left"), "links")
    enter, leave, none = lambda c: 2 * F.col(c), lambda c: 2 * F.col(c) + 1, F.lit(0).cast("long")
    arcs = linked.select(F.explode(F.array(
        F.struct(enter("number").alias("arc"), F.coalesce(enter("child"), leave("number")).alias("to"), F.lit(1).cast("long").alias("steps"),
                 F.col("child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")),
        F.struct(leave("number").alias("arc"), F.coalesce(enter("sibling"), leave("parent"), F.lit(-1)).alias("to"), none.alias("steps"), none.alias("leaves"), none.alias("saved")),
    )).alias("a")).select("a.*")
    ranked = list_rank(arcs, block, local)
    within = lambda c: F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c)))
    below = ranked.groupBy(F.shiftright("arc", 1).alias("number")).agg(
        within("leaves").alias("n_leaves"), within("saved").alias("saved_tokens"), F.max("steps").alias("ahead"))

    ends = keyed.where("last").select("key", "conv")
    ends = ends.union(convs.join(ends, "conv", "left_anti").select(top.alias("key"), "conv"))
    total = nodes.count()
    return (linked.join(below, "number").join(_list_hashes(ends), "key", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), (F.lit(total) - F.col("ahead")).alias("tour_position")))
