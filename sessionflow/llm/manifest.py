"""A Merkle manifest of a data set: digests that prove each document's place and content under one root.

Every document is a leaf.  Each tree (one per language, say) orders its leaves by id and replaces every
``fanout`` consecutive digests by their common digest until one is left, the subroot.  The subroots, ordered by
their trees, are the leaves of one more tree, whose last digest is the root.  A document's path holds, level by level,
the digests beside its own; folding them with the document's digest gives the root again if nothing has changed.

Leaves are cut into blocks of ``fanout ** levels`` consecutive ones, and each block builds its own subtree.  Above that the
blocks trade roots as in a butterfly network.  In round r, blocks whose numbers differ in digit r alone form a group
and swap the roots of their subtrees of ``fanout ** r`` blocks.  Each hashes the common parent for itself and notes its
siblings, so that all blocks know their way to the top after the last round and nothing is handed down again.  Where the last
subtree has fewer blocks than the others, those it has answer for the missing ones in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.tables import stored
from sessionflow.operators.ordering import global_row_number

#: levels of the tree that one block of leaves builds alone
LEVELS = 10


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each as its UTF-8 length, a colon and the value; a null is a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a document's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf to the root and from left to right."""
    return joined_digest(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])))


def whole(number: Column | int, divisor: Column | int) -> Column:
    return F.floor(number / divisor).cast("long")


def beside(level: Column, at: Column, fanout: int) -> Column:
    """The digests before and after place ``at`` (from 0) within its run of ``fanout`` ones."""
    before = at % fanout
    cut = lambda first, length: F.array_join(F.slice(level, (first + 1).cast("int"), length.cast("int")), "")
    return F.struct(cut(at - before, before).alias("before"), cut(at + 1, fanout - 1 - before).alias("after"))


def subtrees(leaves: DataFrame, order: list[str], fanout: int, levels: int) -> DataFrame:
    """(tree, block, blocks, rounds, rows, levels, node): each block's rows, digests by level and top digest.

    ``leaves`` has tree, leaf, row and the columns to order by within a tree.
    """
    numbered = global_row_number(leaves, ["tree", *order, "leaf"], "place", 0)
    trees = stored(numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("leaves")), "trees")
    height = F.size(F.filter(F.array(*[F.lit(fanout**k) for k in range(63) if fanout**k < 1 << 62]), lambda reach: reach < F.col("leaves")))
    placed = numbered.join(trees, "tree").select(
        "tree", whole(F.col("place") - F.col("first"), fanout**levels).alias("block"), whole(F.col("leaves") - 1, fanout**levels).alias("last"), height.alias("height"), "place", "leaf", "row"
    )
    blocks = placed.groupBy("tree", "block", "last", "height").agg(F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("rows"))
    parents = lambda level: F.transform(
        F.sequence(F.lit(0), whole(F.size(level) - 1, fanout).cast("int")), lambda run: joined_digest(F.slice(level, run * fanout + 1, F.lit(fanout)))
    )
    own = F.slice(F.array(*map(F.lit, range(levels))), F.lit(1), F.least("height", F.lit(levels)))
    digests = F.aggregate(own, F.array(F.transform("rows", lambda r: r["leaf"])), lambda built, _: F.concat(built, F.array(parents(F.element_at(built, -1)))))
    built = blocks.select(
        "tree", "block", (F.col("last") + 1).alias("blocks"), F.greatest(F.col("height") - levels, F.lit(0)).alias("rounds"), "rows", digests.alias("levels")
    )
    return stored(built.withColumn("node", F.element_at(F.element_at("levels", -1), 1)), "subtrees")


def swapped(state: DataFrame, turn: int, fanout: int) -> DataFrame:
    """One round: each block sends its node to one block of every subtree in its run, hashes what it gets and notes its siblings."""
    unit, block = fanout**turn, F.col("block")
    subtree = whole(block, unit)
    first = subtree - subtree % fanout
    present = F.least(F.lit(unit), F.col("blocks") - subtree * unit)  # blocks of the own subtree that exist
    receivers = lambda other: F.sequence(other * unit + block % unit, F.least((other + 1) * unit, F.col("blocks")) - 1, present)
    others = F.filter(F.sequence(first, first + fanout - 1), lambda other: other * unit + block % unit < F.col("blocks"))
    active = F.lit(turn) < F.col("rounds")
    sent = state.select(
        "tree", "blocks", "rounds", F.explode(F.when(active, F.flatten(F.transform(others, receivers))).otherwise(F.array(block))).alias("to"), "block", subtree.alias("subtree"), "node", "path"
    ).withColumn("path", F.when(F.col("to") == block, F.col("path")))
    got = sent.groupBy("tree", F.col("to").alias("block"), "blocks", "rounds").agg(
        F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("run"), F.first("path", ignorenulls=True).alias("path")
    )
    nodes = F.transform("run", lambda sibling: sibling["node"])
    return got.select(
        "tree", "block", "blocks", "rounds", F.when(active, joined_digest(nodes)).otherwise(nodes[0]).alias("node"),
        F.when(active, F.array_append("path", beside(nodes, subtree % fanout, fanout))).otherwise(F.col("path")).alias("path"),
    )


def climb(blocks: DataFrame, fanout: int) -> DataFrame:
    """(tree, block, node, path): the top digest of each block's tree and the path from the block's own top digest to it."""
    none = F.array().cast("array<struct<before: string, after: string>>")
    state = blocks.select("tree", "block", "blocks", "rounds", "node", none.alias("path"))
    for turn in range(blocks.agg(F.max("rounds")).first()[0] or 0):
        state = swapped(state, turn, fanout)
    return stored(state.select("tree", "block", "node", "path"), "block-paths")


def opened(blocks: DataFrame, climbed: DataFrame, fanout: int) -> DataFrame:
    """(row, leaf, path and what else ``climbed`` has) of every row in the blocks."""
    more = [c for c in climbed.columns if c not in ("tree", "block", "path")]
    below = lambda at: F.transform("levels", lambda level, k: beside(level, whole(at, F.pow(F.lit(float(fanout)), k)), fanout))
    # the last level of a block has its top digest alone: what lies beside that is in the climbed path
    path = lambda at: F.concat(F.slice(below(at), F.lit(1), F.size("levels") - 1), F.col("path"))
    rows = F.transform("rows", lambda r, at: F.struct(r["row"].alias("row"), r["leaf"].alias("leaf"), path(at).alias("path")))
    found = blocks.select("tree", "block", "rows", "levels").join(climbed, ["tree", "block"])
    return found.select(*more, F.explode(rows).alias("found")).select("found.*", *more)


def build_manifest(
    leaves: DataFrame, id_column: str = "doc_id", tree_column: str = "lang", leaf_column: str = "leaf", fanout: int = 2, levels: int = LEVELS
) -> DataFrame:
    """One row per input row: row (its columns), leaf, path, subroot, root.

    ``path`` lists from the leaf to the root the digests before and after the row's own.  Rows without tree form a tree of
    their own, the first one; rows without id come first in theirs.  Rows that repeat an id are ordered by their digests, so
    that reruns agree.  A tree of one row has that row's digest as subroot.  An empty table has no rows and no root.
    """
    rows = leaves.select(F.struct(tree_column).alias("tree"), F.col(id_column).alias("id"), F.col(leaf_column).alias("leaf"), F.struct("*").alias("row"))
    blocks = subtrees(stored(rows, "leaves"), ["id"], fanout, levels)
    climbed = climb(blocks, fanout)
    subroots = climbed.where("block = 0").select(F.lit(0).alias("tree"), F.col("node").alias("leaf"), F.col("tree").alias("row"))
    upper = subtrees(subroots, ["row"], fanout, levels)
    roots = opened(upper, climb(upper, fanout), fanout).select(F.col("row").alias("tree"), F.col("node").alias("root"), F.col("path").alias("above"))
    whole_path = climbed.join(stored(roots, "roots"), "tree").select("tree", "block", F.concat("path", "above").alias("path"), F.col("node").alias("subroot"), "root")
    return opened(blocks, whole_path, fanout)
