"""Intra-session item-pair graph.

Pair statistics are computed from the de-duplicated incidence ``(SessionID, ItemID)``:

* ``total_ocr_dupla(a, b)``: ordered pair rows (a, b) = sessions holding both items.  Each two items of
  a session are sent once, as arrays that go to the pair's rarer item, and counted there for both
  orders.  Very long sessions are cut into parts, so no session's pairs are produced by one task.
* ``total_ocr(a)``: pair rows starting at a = sum of dupla over b, which equals the sum over a's
  sessions of (distinct items in the session - 1); it is taken from the incidence in O(rows), so
  the pair table is enumerated once per job, not a second time for the totals.
* ``prob = dupla / total``.

Reach sets of several hops are unions of neighbour sets; they are kept as bitmaps and ORed, so a
hub item's walks are never enumerated as rows.

The positioned pair table of pair models only needs pairs at most ``max_rel`` positions apart,
so each row looks that far ahead in its session, and all pairs are never enumerated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions import bitsets as B
from sessionflow.operators import interactions as I
from sessionflow.operators.ordering import global_row_number
from sessionflow.session import checkpoint_dir

#: about as many items of a session are in one part of it
PART_ITEMS = 256
#: about as many pairs are counted by one task, which holds them in memory
TASK_PAIRS = 1 << 19


def prepared_sessions(interactions: DataFrame, days: int | None = None) -> DataFrame:
    """Earliest row per (session, item), optional recency filter.

    Sessions of one item stay: they give no pairs, and a filter on the session would leave the rows dealt by session,
    so that Spark could not split a very long one in the self-join that follows.
    """
    dedup = I.dedup_earliest(interactions)
    return dedup if days is None else I.recency_filter(dedup, days)


def pair_parts(incidence: DataFrame, reach: int | None = None) -> int:
    """In how many parts the pairs of the sessions are counted, so that a task's share stays the same however many sessions there are.

    With ``reach``, only items fewer than so many places apart are pairs.
    """
    length = F.col("length").cast("double")
    ahead = (length if reach is None else F.least(length, F.lit(float(reach)))) - 1
    lengths = incidence.groupBy("SessionID").agg(F.count(F.lit(1)).alias("length"))
    return task_parts(incidence.sparkSession, lengths.agg(F.sum(ahead * length - ahead * (ahead + 1) / 2)).first()[0] or 0)


def task_parts(spark: SparkSession, pairs: float) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(pairs / TASK_PAIRS))


def pairs_once(incidence: DataFrame, facts: DataFrame | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """``pair_counts`` with one row for both orders: (low, high, total_ocr_dupla), where ``low`` is the rarer item and has all its rows in one place."""
    rows = incidence.where("ItemID is not null")
    about = rows.groupBy(F.col("ItemID").alias("item")).agg(F.count(F.lit(1)).alias("sessions"))
    if facts is not None:
        about = about.join(facts.withColumnRenamed("item_a", "item"), "item")
    more = [c for c in about.columns if c not in ("item", "sessions")]
    lengths = incidence.groupBy("SessionID").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # a session is cut into parts, and each two parts meet in a cell of their own
    parts = F.ceil(F.col("length") / PART_ITEMS)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.struct(F.least("part", other).alias("one"), F.greatest("part", other).alias("two")))
    dealt = rows.join(lengths, "SessionID").withColumnRenamed("ItemID", "item").join(about, "item").withColumn("part", F.pmod(F.xxhash64("item"), parts))
    dealt = dealt.select("SessionID", "length", F.explode(cells).alias("cell"), F.struct("sessions", "item", "part", *more).alias("member"))
    met = dealt.groupBy("SessionID", "length", "cell").agg(F.sort_array(F.collect_list("member")).alias("members"))
    # the rarer item of a pair takes the other ones along, so that no item has very many
    each = met.select("length", "cell", "members", F.posexplode("members").alias("at", "low"))
    after = F.slice("members", F.col("at") + 2, F.size("members"))
    after = F.when(F.col("cell.one") == F.col("cell.two"), after).otherwise(F.filter(after, lambda x: x["part"] != F.col("low.part")))
    sent = each.select("low", after.alias("after"), *[holds.cast("int").alias(name) for name, holds in (also or {}).items()]).where(F.size("after") > 0)
    sent = sent.select(
        F.col("low.item").alias("low"), *[F.col(f"low.{c}").alias(f"low_{c}") for c in more],
        F.col("after.item").alias("high"), *[F.col(f"after.{c}").alias(f"high_{c}") for c in more], *(also or {}),
    ).repartition(pair_parts(incidence), "low")
    own, others = ["low", *[f"low_{c}" for c in more]], ["high", *[f"high_{c}" for c in more]]
    pairs = sent.select(*own, *(also or {}), F.inline(F.arrays_zip(*others)))
    return pairs.groupBy(*own, *others).agg(F.count(F.lit(1)).alias("total_ocr_dupla"), *[F.sum(name).alias(name) for name in also or {}])


def both_orders(pairs: DataFrame) -> DataFrame:
    """What ``pairs_once`` gives as (item_a, item_b) and (item_b, item_a)."""
    more = [c.removeprefix("low_") for c in pairs.columns if c.startswith("low_")]

    def order(a: str, b: str) -> Column:
        named = [F.col(a).alias("item_a"), F.col(b).alias("item_b")]
        return F.struct(*named, *[F.col(f"{side}_{c}").alias(c + end) for c in more for side, end in ((a, ""), (b, "_b"))])

    counts = [c for c in pairs.columns if c.split("_")[0] not in ("low", "high")]
    return pairs.select(F.inline(F.array(order("low", "high"), order("high", "low"))), *counts)


def pair_counts(incidence: DataFrame, facts: DataFrame | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """(item_a, item_b, total_ocr_dupla) over distinct (SessionID, ItemID) rows, a != b.

    ``facts`` (item_a, more columns of numbers) tells more about items: a column ``x`` comes as ``x`` of item_a and ``x_b`` of item_b, and pairs with an
    item that it lacks are left out.  ``also`` names further counts, of the pair's sessions where a condition on their ``length`` holds.
    """
    return both_orders(pairs_once(incidence, facts, also))


def item_pair_totals(incidence: DataFrame) -> DataFrame:
    """(item_a, total_ocr): pair rows starting at each item, from distinct (SessionID, ItemID) rows.

    total_ocr(a) = sum over sessions holding a of (distinct items of the session - 1); items whose
    sessions hold nothing else have no pairs and no row.
    """
    sizes = incidence.groupBy("SessionID").agg(F.count(F.lit(1)).alias("_n"))
    return (
        incidence.join(sizes, "SessionID")
        .groupBy(F.col("ItemID").alias("item_a"))
        .agg(F.sum(F.col("_n") - 1).alias("total_ocr"))
        .filter(F.col("total_ocr") > 0)
    )


def transition_probabilities(counts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add total_ocr(a) and prob = dupla / total_ocr.

    ``totals`` comes from :func:`item_pair_totals` when the incidence is at hand; without it the
    totals are summed from the pair table (a maintained pair table has no incidence).
    """
    if totals is None:
        counts = counts.withColumn("total_ocr", F.sum("total_ocr_dupla").over(Window.partitionBy("item_a")))
    else:
        counts = counts.join(totals, "item_a")
    return counts.select(
        "item_a",
        "item_b",
        F.col("total_ocr_dupla").cast("long").alias("total_ocr_dupla"),
        F.col("total_ocr").cast("long").alias("total_ocr"),
        (F.col("total_ocr_dupla") / F.col("total_ocr")).alias("prob"),
    )


def pair_shares(incidence: DataFrame, totals: DataFrame | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """``transition_probabilities`` of distinct (SessionID, ItemID) rows; the totals travel with the items, so pairs are not joined to them.

    ``totals`` may hold more than :func:`item_pair_totals`, and ``also`` is as in :func:`pair_counts`; both add their columns.
    """
    totals = item_pair_totals(incidence) if totals is None else totals
    counts = pair_counts(incidence, totals, also)
    more = [*[c for c in totals.columns if c not in ("item_a", "total_ocr")], *(also or {})]
    return counts.select("item_a", "item_b", "total_ocr_dupla", "total_ocr", (F.col("total_ocr_dupla") / F.col("total_ocr")).alias("prob"), *more)


def top_neighbours(counts: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """Up to k items b per item_a with the largest dupla, ties smaller b first, with their prob.

    The rank filter is a window group limit (Spark keeps at most k rows per key on the map side
    before the shuffle), and the totals are joined to the k kept rows only, not to every pair.
    """
    w = Window.partitionBy("item_a").orderBy(F.col("total_ocr_dupla").desc(), F.col("item_b"))
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "item_a").select(
        "item_a",
        F.col("rank").cast("int").alias("rank"),
        "item_b",
        F.col("total_ocr_dupla").cast("long").alias("total_ocr_dupla"),
        (F.col("total_ocr_dupla") / F.col("total_ocr")).alias("prob"),
    )


def positioned(sessions: DataFrame) -> DataFrame:
    """Positions 1, 2, ... per session by (Timestamp, ItemID) and the session's latest time."""
    w = Window.partitionBy("SessionID").orderBy("Timestamp", "ItemID")
    whole = Window.partitionBy("SessionID")
    return sessions.withColumn("pos", F.row_number().over(w)).withColumn("session_time", F.max("Timestamp").over(whole))


def near_pairs(pos: DataFrame, max_rel: int, max_pos_a: int, item: str = "ItemID") -> DataFrame:
    """Pair rows with relative_pos <= max_rel and pos_a <= max_pos_a, of what the column ``item`` holds.

    A row looks ahead within its session, which stands sorted in one place already, so no row is sent to meet another.
    """
    ahead = Window.partitionBy("SessionID").orderBy("pos")
    # wrapped, so that a null item differs from the end of the session
    later = F.array(*[F.struct(F.lit(d).alias("d"), F.lead(F.struct(F.col(item).alias("item")), d).over(ahead).alias("other")) for d in range(1, max_rel + 1)])
    met = pos.where("SessionID is not null").select("SessionID", "session_time", F.col(item).alias("item"), "pos", later.alias("later"))
    met = met.select("SessionID", "session_time", "item", "pos", F.inline(F.filter("later", lambda x: x["other"].isNotNull())))
    row = lambda a, b, pos_a: F.struct(a.alias("item_a"), b.alias("item_b"), pos_a.cast("int").alias("pos_a"))
    this, other = F.col("item"), F.col("other.item")
    both = F.array(row(this, other, F.col("pos")), row(other, this, F.col("pos") + F.col("d")))
    pairs = met.select("SessionID", "session_time", F.inline(both), F.col("d").alias("relative_pos"))
    return pairs.where(F.col("pos_a") <= max_pos_a).select("SessionID", "session_time", "item_a", "item_b", "pos_a", "relative_pos")


def pair_graph(sessions: DataFrame, min_count: int = 3, max_rel: int = 3, max_pos_a: int = 15, counts: DataFrame | None = None) -> DataFrame:
    """Filtered positioned pair table with statistics taken before filtering.

    One row per (item_a, item_b, relative_pos); session_id / session_time of the row whose session has
    the earliest (session_time, session_id).  ``counts`` are the sessions' pair counts where they are at hand.
    """
    incidence = sessions.select("SessionID", "ItemID")
    stats = transition_probabilities(pair_counts(incidence) if counts is None else counts, item_pair_totals(incidence)).filter(F.col("total_ocr_dupla") >= min_count)
    rows = near_pairs(positioned(sessions), max_rel, max_pos_a)
    kept = rows.join(stats, ["item_a", "item_b"])
    return kept.groupBy("item_a", "item_b", "relative_pos").agg(
        F.min(F.struct("session_time", "SessionID")).alias("_first"),
        F.first("total_ocr").alias("total_ocr"),
        F.first("total_ocr_dupla").alias("total_ocr_dupla"),
        F.first("prob").alias("prob"),
    ).select(
        "item_a",
        "item_b",
        "relative_pos",
        F.col("_first.SessionID").alias("session_id"),
        F.col("_first.session_time").alias("session_time"),
        "total_ocr",
        "total_ocr_dupla",
        "prob",
    )


def neighbour_sets(counts: DataFrame, min_support: int = 1) -> DataFrame:
    """Ascending distinct neighbours b of each item with dupla(item, b) >= min_support."""
    return (
        counts.filter(F.col("total_ocr_dupla") >= min_support)
        .groupBy(F.col("item_a").alias("item"))
        .agg(F.array_sort(F.collect_set("item_b")).alias("neighbours"))
        .withColumn("n_neighbours", F.size("neighbours").cast("int"))
    )


def khop_reachable(counts: DataFrame, depth: int = 1, min_support: int = 1) -> DataFrame:
    """Items reachable by a walk of 1 .. depth + 1 co-session edges (may include the item itself).

    Items get dense ids in ascending item order and every reach set is kept as bitmaps
    ``(item, bucket, bm)``.  A hop ORs, per item, the neighbour bitmaps of the items it reached last, so
    the walks of a hub item are never produced as rows.  The next frontier is the set difference with
    the previous reach, read back as ids; each hop is checkpointed to the shared checkpoint folder.
    The items that the bitmaps stand for are written out last, a few rows at a time, and not shuffled.
    """
    checkpoint_dir(counts.sparkSession)
    edges = counts.filter(F.col("total_ocr_dupla") >= min_support).select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")).distinct()
    ids = global_row_number(edges.select(F.col("src").alias("item")).distinct(), ["item"], "id", start=1)
    last = ids.count()
    e = (
        edges.join(ids.select(F.col("item").alias("src"), F.col("id").alias("s")), "src")
        .join(ids.select(F.col("item").alias("dst"), F.col("id").alias("t")), "dst")
        .select("s", "t")
        .checkpoint(eager=True)
    )
    neighbours = e.groupBy(F.col("s").alias("mid"), B.bucket_of("t").alias("bucket")).agg(B.bitmap_of("t").alias("bm"))
    reached = neighbours.withColumnRenamed("mid", "item").checkpoint(eager=True)
    frontier = e.select(F.col("s").alias("item"), F.col("t").alias("mid"))
    for hop in range(depth):
        step = B.unions_by_member(frontier, neighbours, last)
        grown = reached.unionByName(step).groupBy("item", "bucket").agg(B.union_of("bm").alias("bm")).checkpoint(eager=True)
        if hop < depth - 1:
            fresh = grown.join(reached.withColumnRenamed("bm", "_old"), ["item", "bucket"], "left")
            frontier = fresh.select("item", F.explode(B.member_ids("bucket", "bm", F.col("_old"))).alias("mid")).checkpoint(eager=True)
        reached = grown
    members = B.items_of_sets(reached, B.items_by_bucket(ids, "id", "item"))
    return members.select("item", F.col("items").alias("reachable"), F.size("items").alias("n_reachable"))
