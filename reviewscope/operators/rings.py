"""Rings of reviewers who keep rating the same businesses at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.dates import posting_epoch_seconds
from reviewscope.operators.components import connected_components
from reviewscope.session import work_dir


#: A business that had more reviewers than this within one span of days never gives candidates alone.
CROWD = 50

#: A reviewer who was at crowded businesses in more spans than this is compared with everyone there.
REGULAR = 100


def _visits(reviews: DataFrame, seconds: int) -> DataFrame:
    """(user_id, business_id, since, until): reviews of one business by one reviewer, none more than ``seconds`` after the one before.

    Two reviewers were at a business at most ``seconds`` apart exactly if one of each one's visits was, so
    somebody who reviews a business all the time is one row there.
    """
    rows = reviews.select("user_id", "business_id", posting_epoch_seconds("date").alias("posted")).dropna().distinct()
    in_order = Window.partitionBy("user_id", "business_id").orderBy("posted")
    pause = F.coalesce(F.col("posted") - F.lag("posted").over(in_order) > seconds, F.lit(True)).cast("int")
    rows = rows.withColumn("pause", pause).withColumn("visit", F.sum("pause").over(in_order))
    return rows.groupBy("user_id", "business_id", "visit").agg(F.min("posted").alias("since"), F.max("posted").alias("until")).drop("visit")


def _meetings(ones: DataFrame, others: DataFrame, keys: list[str], seconds: int, places: tuple[str, ...] = ("",)) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose visits are at most ``seconds`` apart, at each of ``places``.

    The visits are ``since`` and ``until`` with the place's name behind, and with ``other_`` before in ``others``.
    Time is cut into spans of that length, and two visits meet in the first span that they share.
    """
    span = lambda time: F.floor(F.col(time) / seconds)
    for place in places:
        ones = ones.withColumn(f"span{place}", F.explode(F.sequence(span(f"since{place}"), span(f"until{place}"))))
        others = others.withColumn(f"span{place}", F.explode(F.sequence(span(f"other_since{place}") - 1, span(f"other_until{place}") + 1)))
    met = ones.join(others, [*keys, *(f"span{place}" for place in places)])
    for place in places:
        met = met.where((F.col(f"span{place}") == F.greatest(span(f"since{place}"), span(f"other_since{place}") - 1))
                        & (F.col(f"since{place}") - F.col(f"other_until{place}") <= seconds) & (F.col(f"other_since{place}") - F.col(f"until{place}") <= seconds))
    return met


def _named(rows: DataFrame, **names: str) -> DataFrame:
    """``rows`` with columns renamed, and their visits as those of others."""
    return rows.withColumnsRenamed({**names, "since": "other_since", "until": "other_until"})


def linked_reviewers(reviews: DataFrame, days: int = 30, crowd: int = CROWD, regular: int = REGULAR) -> DataFrame:
    """(u, v) with u < v: reviewers of at least two businesses that both reviewed no more than ``days`` apart.

    Most businesses have few reviewers at a time, and those are paired. At a crowded business everybody would meet
    everybody, so only its regulars, who are few, are paired with all others there. For the rest, a pair that met once elsewhere is
    looked up at crowded businesses, and those who met at crowded businesses only are found by two of these at once.
    """
    seconds = days * 86400
    work_dir(reviews.sparkSession)
    visits = _visits(reviews, seconds)
    spans = F.explode(F.sequence(F.floor(F.col("since") / seconds), F.floor(F.col("until") / seconds)))
    crowded = visits.select("business_id", spans.alias("span")).groupBy("business_id", "span").count().where(F.col("count") > crowd).select("business_id").distinct()
    visits = visits.join(crowded.withColumn("crowded", F.lit(True)), "business_id", "left").fillna(False, ["crowded"]).checkpoint()
    regulars = visits.where("crowded").select("user_id", spans.alias("span")).groupBy("user_id").count().where(F.col("count") > regular).select("user_id", F.lit(True).alias("regular"))
    visits = visits.join(regulars, "user_id", "left").fillna(False, ["regular"]).checkpoint()

    others = _named(visits.drop("crowded"), user_id="v", regular="other_regular")
    met = _meetings(visits.where("regular or not crowded").withColumnRenamed("user_id", "u"), others, ["business_id"], seconds)
    met = met.where("u < v or u > v and crowded and not other_regular").select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "business_id", (F.col("regular") | F.col("other_regular")).alias("regular"))
    pairs = met.distinct().groupBy("u", "v", "regular").agg(F.count("*").alias("n")).checkpoint()

    busy = visits.where("crowded and not regular").select("user_id", "business_id", "since", "until")
    once = pairs.where("n = 1 and not regular").select("u", "v").join(busy.withColumnRenamed("user_id", "u"), "u")
    once = _meetings(once, _named(busy, user_id="v"), ["v", "business_id"], seconds).select("u", "v")
    first, second = (busy.withColumnsRenamed({name: f"{name}_{n}" for name in ("business_id", "since", "until")}) for n in (1, 2))
    twice = first.join(second, "user_id").where("business_id_1 < business_id_2")
    theirs = twice.withColumnsRenamed({"user_id": "v"} | {f"{name}_{n}": f"other_{name}_{n}" for name in ("since", "until") for n in (1, 2)})
    twice = _meetings(twice.withColumnRenamed("user_id", "u"), theirs, ["business_id_1", "business_id_2"], seconds, ("_1", "_2")).where("u < v").select("u", "v")
    return pairs.where("n > 1").select("u", "v").unionByName(once).unionByName(twice).distinct()


def reviewer_rings(reviews: DataFrame, days: int = 30, links: int = 2) -> DataFrame:
    """(user_id, ring_id, n_member, n_link): the reviewers of each ring, named by its first member.

    A ring is a connected part of the largest set in which everyone is linked to at least ``links`` others of
    the set. Reviewers with fewer links are dropped round by round, which takes one small job a round and as many
    rounds as the longest chain of reviewers that hangs together only by its end. Rows without a user, a
    business or a valid posting time are left out.
    """
    ends = linked_reviewers(reviews, days)
    ends = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v"))).checkpoint()
    while True:
        weak = ends.groupBy("u").count().where(F.col("count") < links).select("u").checkpoint()
        if weak.isEmpty():
            break
        ends = ends.join(weak, "u", "left_anti").join(weak.withColumnRenamed("u", "v"), "v", "left_anti").select("u", "v").checkpoint()
    rings = connected_components(ends).select(F.col("node").alias("user_id"), F.col("component").alias("ring_id"))
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("n_member"))
    return rings.join(sizes, "ring_id").join(ends.groupBy(F.col("u").alias("user_id")).agg(F.count("*").alias("n_link")), "user_id").select(
        "user_id", "ring_id", "n_member", "n_link")
