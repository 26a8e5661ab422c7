"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it.  Of all rates that give each source its target number
of words and stay within ``most`` copies, those nearest to 1 in relative entropy are wanted.  They have the form
``min(most, exp(lambda * words))`` with one ``lambda`` per source, the solution of a convex dual, found by
Newton steps.  A document's part in the sums depends on its source and its length alone, so documents are first
counted by both and the steps run over these classes, in parallel over the sources.

Rates become whole copies in descending order of length: a class gets what its rates add to the floor of the
running total, which never takes more than the target and falls short by less than the longest document.
A few passes then hand out single copies that still fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.tables import WORD, stored, text_or_empty
from sessionflow.operators.ordering import global_row_number

NEWTON_STEPS = 14
FILL_PASSES = 6


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, target): sources in code point order, null last, take the weights in turn.

    They share the words of all sources.  A target stops at ``most`` times its source's size and the excess goes
    to the others by weight; that is ``min(most * size, level * weight)`` for the one level at which the targets
    add up.  Taking sources in the order in which they reach their limit, the level is the largest of what would
    be left per weight.  The windows without a key hold one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limit = F.col("source_size") * most
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.sum(c).over(Window.partitionBy())
    given = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (total(F.col("source_size")) - given(limit)) / (total(F.col("weight")) - given(F.col("weight")))
    sources = sources.withColumn("level", level)
    return sources.select("source", "source_size", F.least(limit.cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight")).alias("target"))


def balanced_copies(classes: DataFrame, most: int) -> DataFrame:
    """Add ``copies``, those that all ``documents`` of a (source, size) class get together.

    Sums run in the order of size, so that a rerun gives the same floating-point values.
    """
    ordered = Window.partitionBy("source").orderBy(F.col("size").desc())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = F.col("documents") * F.col("size")

    def rate(tilt: Column) -> Column:
        return F.exp(F.least(tilt * F.col("x"), F.lit(math.log(most))))

    df = classes.withColumn("x", F.col("size") / F.max("size").over(whole)).withColumn("least_x", F.min("x").over(whole))
    # below 0 the tilt has no bound of its own: at this one the shortest document has a rate of exp(-50)
    df = df.withColumn("low", -50 / F.col("least_x")).withColumn("high", math.log(most) / F.col("least_x")).withColumn("tilt", F.lit(0.0))
    for _ in range(NEWTON_STEPS):
        r = rate(F.col("tilt"))
        df = df.withColumn("taken", F.sum(words * r).over(whole)).withColumn("slope", F.sum(F.when(r < most, words * r * F.col("x")).otherwise(0.0)).over(whole))
        df = df.withColumn("low", F.when(F.col("taken") <= F.col("target"), F.col("tilt")).otherwise(F.col("low")))
        df = df.withColumn("high", F.when(F.col("taken") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")))
        # Newton's step for log(taken) = log(target), halving the bracket where the step leaves it
        df = df.withColumn("step", F.col("tilt") + F.try_divide(F.log(F.col("target") / F.col("taken")) * F.col("taken"), F.col("slope")))
        df = df.withColumn("tilt", F.when(F.col("step").between(F.col("low"), F.col("high")), F.col("step")).otherwise((F.col("low") + F.col("high")) / 2))
    full = F.col("target") >= F.col("source_size") * most
    rates = F.when(full, F.lit(float(most))).otherwise(rate(F.col("tilt")))
    df = df.withColumn("expected", F.sum(F.col("documents") * rates).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("until", F.floor(F.col("expected") + 1e-6))
    limit = F.col("documents") * most
    df = df.withColumn("copies", F.least(limit, F.col("until") - F.coalesce(F.lag("until").over(ordered), F.lit(0))))
    for _ in range(FILL_PASSES):
        df = df.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
        df = df.withColumn("one", F.when((F.col("copies") < limit) & (F.col("size") <= F.col("missing")), F.col("size")).otherwise(0))
        filled = F.sum("one").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        df = df.withColumn("filled", filled).withColumn("copies", F.col("copies") + ((F.col("one") > 0) & (F.col("filled") <= F.col("missing"))).cast("long"))
    return df.select("source", "size", "documents", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """One row per input row: id, size, source_size, target, taken, copies.

    ``size`` counts words, ``taken`` is size times copies.  A null or blank text has no words and one copy;
    documents without source form a source of their own.  Which documents of a class get the odd copies follows a
    hash of the id; repeated rows are told apart by chance alone, with the same result.  In a source that is
    cut down, long documents go first, as each of them moves the sum most.  Other columns are not read.
    """
    sizes = stored(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.regexp_count(text_or_empty(text_column), F.lit(WORD)).cast("long").alias("size")),
        "document-sizes",
    )
    classes = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sizes, weights, most)
    same_source = classes["source"].eqNullSafe(targets["source"])
    classes = stored(balanced_copies(classes.join(targets, same_source).drop(targets["source"]), most), "mix-classes")
    # the place of a document within its class, without bringing a class into one task
    numbered = global_row_number(sizes.where("size > 0"), ["source", "size", F.xxhash64("id"), "id"], "place", 0)
    starts = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    source_starts = classes.groupBy("source").agg(F.sum("documents").alias("in_source"))
    source_starts = source_starts.withColumn(
        "before", F.coalesce(F.sum("in_source").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(F.col("source").alias("of"), "before")
    classes = classes.withColumn("start", F.coalesce(F.sum("documents").over(starts), F.lit(0)))
    classes = classes.join(source_starts, classes["source"].eqNullSafe(F.col("of"))).withColumn("start", F.col("start") + F.col("before")).drop("of", "before")
    classes = classes.withColumnRenamed("source", "class_source").withColumnRenamed("size", "class_size")
    odd = (F.col("place") - F.col("start") < F.col("copies") % F.col("documents")).cast("long")
    mixed = numbered.join(classes, (F.col("size") == F.col("class_size")) & F.col("source").eqNullSafe(F.col("class_source"))).select(
        "id", "size", "source_size", "target", (F.floor(F.col("copies") / F.col("documents")) + odd).alias("copies")
    )
    blank = sizes.where("size = 0").join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    blank = blank.select("id", "size", "source_size", "target", F.lit(1).cast("long").alias("copies"))
    return mixed.union(blank).select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
