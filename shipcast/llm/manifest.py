"""Merkle manifest of a table: one hash that vouches for every row, and a short proof for each.

Rows are leaves of one tree per group, in key order; the roots of the groups are the
leaves of a last tree. Up the tree, the node in slot zero of each run is joined with
the nodes at its computed sibling positions and emits the parent. Down the tree, each
run hands its members the hashes that stand beside them, so that a proof is put
together by equijoins too. Every level is stored, a table of an eighth of the last one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipcast.llm.common import stored

#: Row numbers within a partition are the low bits of ``monotonically_increasing_id``.
ROW_BITS = 33
STEPS = "array<struct<before: string, after: string>>"


def row_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of the values in turn, each as byte count, colon and text; a null as a dash."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``pos``, their place in their tree, and ``size``, the number of nodes there.

    One range partitioning sorts all trees at once, so a tree may spread over many
    tasks; what is joined back are the row counts per task and tree.
    """
    spread = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", ROW_BITS)
    counts = spread.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    counts = counts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return (spread.withColumn("part", part).join(counts, ["tree", "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def parents(nodes: DataFrame, arity: int) -> DataFrame:
    """One row per run of ``arity`` neighbours: its members' hashes in order and the hash of them all."""
    slot_zero = (nodes.filter(F.col("pos") % arity == 0)
                 .select("tree", "size", F.col("pos").alias("run"), F.explode(F.sequence(F.lit(0), F.lit(arity - 1))).alias("slot"))
                 .withColumn("pos", F.col("run") + F.col("slot")).filter("pos < size"))
    beside = slot_zero.join(nodes.select("tree", "pos", "hash"), ["tree", "pos"])
    return (beside.groupBy("tree", "run", "size").agg(F.sort_array(F.collect_list(F.struct("slot", "hash"))).alias("found"))
            .select("tree", F.expr(f"run div {arity}").alias("pos"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
                    F.col("found.hash").alias("members"), F.sha2(F.array_join("found.hash", ""), 256).alias("hash")))


def grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of runs above ``leaves`` (``tree, pos, size, hash``), and the ``hash`` left in each tree."""
    levels, roots, nodes = [], leaves.filter("size = 1").select("tree", "hash"), leaves.filter("size > 1")
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        level = stored(parents(nodes, arity), "manifest-level")
        levels.append(level)
        roots = roots.unionByName(level.filter("size = 1").select("tree", "hash"))
        nodes, largest = level.filter("size > 1"), -(-largest // arity)
    return levels, stored(roots, "manifest-roots")


def beside(members: Column, slot: Column) -> Column:
    """The hashes of a run before and after one of its members."""
    return F.struct(F.array_join(F.slice(members, 1, slot.cast("int")), "").alias("before"),
                    F.array_join(F.slice(members, slot.cast("int") + 2, F.size(members)), "").alias("after"))


def with_steps(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``leaves`` with the columns of ``tops`` for their tree and ``steps`` from them up to the end of those of ``tops``.

    ``tops`` has one row per tree. Its columns pass down through the levels, so that no
    join is on the tree alone, which may hold most rows.
    """
    extra = [c for c in tops.columns if c not in ("tree", "steps")]
    # Runs whose own node is the last of the tree take the steps of the tree's row in tops.
    above = None
    for number in range(len(levels) - 1, -1, -1):
        level = levels[number]
        runs = level.filter("size = 1").select("tree", "pos", "members").join(tops, "tree")
        if above is not None:
            runs = runs.unionByName(level.filter("size > 1").select("tree", "pos", "members").join(above, ["tree", "pos"]))
        if number:
            above = (runs.select("tree", F.col("pos").alias("run"), "members", "steps", *extra, F.posexplode("members").alias("slot", "_"))
                     .select("tree", (F.col("run") * arity + F.col("slot")).alias("pos"), *extra,
                             F.concat(F.array(beside(F.col("members"), F.col("slot"))), "steps").alias("steps")))
    alone = leaves.filter("size = 1").join(tops, "tree")
    if not levels:
        return alone
    many = leaves.filter("size > 1").withColumn("run", F.expr(f"pos div {arity}"))
    joined = many.join(runs.withColumnRenamed("pos", "run"), ["tree", "run"])
    joined = joined.withColumn("steps", F.concat(F.array(beside(F.col("members"), F.col("pos") % arity)), "steps"))
    return joined.select(*alone.columns).unionByName(alone)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's hash and the hashes beside it lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (the given columns, ``tree, pos, size, hash``), the stored ``levels`` above them and ``subroots``,
    ``top_levels`` over the subroots, and the ``root`` of everything (None for an empty table)."""
    leaves: DataFrame
    levels: list[DataFrame]
    subroots: DataFrame
    top_levels: list[DataFrame]
    root: str | None
    arity: int

    def proofs(self) -> DataFrame:
        """Every leaf with its ``subroot``, the ``root`` and ``steps``, the hashes beside its path, from below."""
        nodes = self.subroots.withColumn("subroot", F.col("hash")).withColumnRenamed("tree", "group").withColumn("tree", F.lit(""))
        top = self.subroots.sparkSession.createDataFrame([("", self.root)], "tree string, root string").withColumn(
            "steps", F.array().cast(STEPS))
        tops = with_steps(nodes, self.top_levels, top, self.arity)
        tops = stored(tops.select(F.col("group").alias("tree"), "subroot", "root", "steps"), "manifest-tops")
        return with_steps(self.leaves, self.levels, tops, self.arity)


def build_manifest(rows: DataFrame, group: str, key: str, columns: list[str], carried: dict[str, Column] | None = None,
                   arity: int = 8) -> Manifest:
    """Hash ``columns`` of every row into one tree per ``group``, leaves by ascending ``key``, and the groups into one root.

    Null groups form a tree of their own, which comes first, as do null keys in a tree.
    Equal keys are ordered by their hash. A tree with one row has that row's hash as
    its root; an empty table has no root. ``carried`` columns stay beside the leaves.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    # Texts are hashed once and stay behind; only hashes are sorted.
    hashed = stored(rows.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), row_hash(columns).alias("hash"),
                                *[c.alias(name) for name, c in (carried or {}).items()]), "leaf-hashes")
    leaves = stored(numbered(hashed, ["key", "hash"]), "manifest-leaves")
    levels, roots = grow(leaves, arity)
    subroots = stored(numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), ["name"])
                      .select(F.col("name").alias("tree"), "pos", "size", "hash"), "manifest-subroots")
    top_levels, top = grow(subroots.withColumn("tree", F.lit("")), arity)
    last = top.first()
    return Manifest(leaves, levels, subroots, top_levels, last and last.hash, arity)
