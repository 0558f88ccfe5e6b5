"""Merkle manifest of a dataset: one hash that commits to every document, and a proof for each.

Documents are the leaves of one tree per language, in ascending ``doc_id``; the trees' roots are the
leaves of a last tree, whose root stands for the whole dataset. A leaf's rank is split into binary
digits. Within a block of leaves, the digits are grouped away one after another, from the last to the
first, and every grouping nests two nodes in their parent. A block is then one row holding its
whole subtree, from which all its proofs unfold. Blocks are the leaves of the next level's blocks, so no
row or task ever holds more than one block, however many documents a language has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.common import written
from wattcast.operators.joins import broadcast_if_small

#: A block holds up to two to this power leaves.
BLOCK_BITS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Languages, or runs of leaves in one written partition, that are sent to every task; more are shuffled.
TREES_MAX_ROWS = 100_000
NO_STEPS = "cast(array() as array<struct<before:string,after:string>>)"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of values, each led by its size in bytes and a colon; null is ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings of its proof, bottom to top."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings(steps: Column) -> Column:
    """All sibling hashes of a proof in one string, bottom to top."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step.before, step.after)), "")


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's rank ``pos`` within its ``tree``, and the ``height`` of that tree.

    Leaves are sorted across the cluster and written; what meets in one window are counts per written
    partition, not leaves.
    """
    sorted_ = written(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("place", F.monotonically_increasing_id())
                      .withColumn("part", F.shiftright("place", 33)), "sorted-leaves")
    runs = sorted_.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(tree)
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                       F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
    return (sorted_.join(broadcast_if_small(runs, TREES_MAX_ROWS), ["tree", "part"])
            .withColumn("pos", F.col("place") + F.col("shift")))


def nested(nodes: DataFrame) -> DataFrame:
    """``(tree, height, block, node)``: the subtree over every block of nodes as nested structs.

    Nodes have ``tree``, ``height``, ``pos``, ``hash`` and ``item``. ``height`` counts the levels that
    are left to hash; above them a tree has a single node, which passes unchanged.
    """
    digits = [f"digit{i}" for i in range(BLOCK_BITS)]
    level = nodes.select(
        "tree", "height", F.shiftright("pos", BLOCK_BITS).alias("block"),
        *[F.shiftright("pos", i).bitwiseAND(1).alias(digit) for i, digit in enumerate(digits)],
        F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        pair = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        level = level.groupBy("tree", "height", "block", *digits[i + 1:]).agg(pair.alias("below"))
        joined = F.concat_ws("", F.transform("below", lambda one: one.node.hash))
        level = level.withColumn("node", F.struct(
            F.when(F.col("height") > i, F.sha2(joined, 256)).otherwise(joined).alias("hash"), "below")).drop("below")
    return level


def unfolded(node: Column, height: Column, steps: Column) -> Column:
    """All leaves below a node with their proofs: the node's own ``steps``, led by those within the block."""
    def down(above: Column, hashed: Column) -> Column:
        below = above["node"]["below"]

        def one(child: Column) -> Column:
            step = F.struct(
                F.when(child["digit"] == 1, below[0]["node"]["hash"]).otherwise("").alias("before"),
                F.when((child["digit"] == 0) & (F.size(below) == 2), F.get(below, F.lit(1))["node"]["hash"])
                .otherwise("").alias("after"))
            return F.struct(child["node"].alias("node"), F.when(hashed, F.concat(F.array(step), above["steps"]))
                            .otherwise(above["steps"]).alias("steps"))

        return F.transform(below, one)

    found = F.array(F.struct(node.alias("node"), steps.alias("steps")))
    for hashed in [height >= level for level in range(BLOCK_BITS, 0, -1)]:
        found = F.flatten(F.transform(found, lambda above: down(above, hashed)))
    return F.transform(found, lambda one: F.struct(
        one["node"]["item"].alias("item"), one["node"]["hash"].alias("leaf"), one["steps"].alias("steps")))


def climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build all trees over ranked nodes: ``(tree, top)``, and ``(tree, item, leaf, steps)`` per node."""
    blocks = written(nested(nodes), "tree-blocks")
    if blocks.where(F.col("height") > BLOCK_BITS).isEmpty():
        tops = blocks.select("tree", F.col("node.hash").alias("top"))
        blocks = blocks.withColumn("steps", F.expr(NO_STEPS))
    else:
        tops, above = climb(blocks.select(
            "tree", F.greatest(F.col("height") - BLOCK_BITS, F.lit(0)).alias("height"), F.col("block").alias("pos"),
            F.col("node.hash").alias("hash"), F.struct("block").alias("item")))
        blocks = blocks.join(above.select("tree", "item.block", "steps"), ["tree", "block"])
    leaves = F.explode(unfolded(F.col("node"), F.col("height"), F.col("steps")))
    return tops, blocks.select("tree", leaves.alias("found")).select("tree", "found.*")


def manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, leaf, subroot, root, steps)`` per document, and the columns named in ``keep``.

    ``steps`` is the proof: for every level from the leaf to the root, the siblings' hashes ``before`` and
    ``after`` the document's own node, both empty where it has none. A document without a language
    belongs to a tree of its own kind, which comes first. Nulls are hashed as such; a repeated
    ``doc_id`` gives a leaf for each row, ordered by hash; an empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = written(docs.select(
        tree.alias("tree"), "doc_id", leaf_hash(*map(F.col, FIELDS)).alias("hash"),
        F.struct("doc_id", *keep).alias("item")), "leaves")
    tops, proofs = climb(ranked(leaves, "doc_id", "hash"))
    roots, above = climb(ranked(tops.select(
        F.lit("").alias("tree"), F.col("top").alias("hash"), F.struct("tree", "top").alias("item")), "item"))
    above = above.join(F.broadcast(roots), "tree").select(
        "item.tree", F.col("item.top").alias("subroot"), F.col("top").alias("root"), F.col("steps").alias("last_steps"))
    return proofs.join(broadcast_if_small(above, TREES_MAX_ROWS), "tree").select(
        "item.doc_id", "leaf", "subroot", "root", F.concat("steps", "last_steps").alias("steps"),
        *[F.col("item")[name].alias(name) for name in keep])
