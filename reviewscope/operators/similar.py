"""Which businesses share their reviewers, and which businesses a reviewer would like."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.ranking import top_k_per_group, with_position
from reviewscope.session import work_dir

#: A reviewer of more businesses than this is never expanded into pairs of businesses.
BUSY_BUSINESSES = 300

#: A business with more busy reviewers than this is compared with all others that share one of them.
FEW_BUSY = 8

#: What the most popular business may gain in a recommendation's score, where liking for certain is about 1.
POPULARITY = (0.0, 1.0, 10.0, 100.0, 10_000.0)


def similar_businesses(reviews: DataFrame, k: int = 10, busy: int = BUSY_BUSINESSES) -> DataFrame:
    """(business_id, position, other_business_id, n_shared, similarity): the ``k`` most alike others of each business.

    Similarity is the number of shared reviewers over the number of reviewers of either. Rows without user
    or business are left out. Reviewers of up to ``busy`` businesses give pairs to count. The businesses of a
    busier one would give too many. They are listed under each set of busy reviewers that they share. In such a list, a
    business with fewer reviewers is always more alike than one with more, so the first k + 1 of each list
    are all that can be among anyone's ``k`` best through busy reviewers alone. The few businesses with more than
    ``FEW_BUSY`` busy reviewers would be in too many lists; they are paired with all that share one.

    Pairs are by far the most rows. Each is counted and scored once for both of its businesses, which have numbers
    in the order of their ids until the ``k`` best are known.
    """
    work_dir(reviews.sparkSession)
    known = reviews.where("user_id is not null and business_id is not null").select("user_id", "business_id")
    names = _numbered(known, "business_id").withColumnRenamed("business_id_n", "business")
    pairs = known.join(names, "business_id").select("user_id", "business").distinct().checkpoint()
    active = with_position(pairs.groupBy("user_id").count().where(F.col("count") > busy).select("user_id"), [F.col("user_id")], "busy_user")
    busy_pairs = pairs.join(active, "user_id").select("business", "busy_user")
    profiles = pairs.groupBy("business").agg(F.count("*").alias("n_user")).join(
        busy_pairs.groupBy("business").agg(F.array_sort(F.collect_set("busy_user")).alias("busy_users")), "business", "left")
    profiles = profiles.select("business", "n_user", F.coalesce("busy_users", F.array().cast("array<bigint>")).alias("busy_users")).checkpoint()

    listed = pairs.join(active, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list("business").alias("listed"))
    through_few = listed.select("listed", F.explode("listed").alias("business")).select("business", F.explode("listed").alias("other")).where("business < other")

    # Per set of busy reviewers, the k + 1 businesses with the fewest reviewers among all that have the whole set.
    n_busy = F.size("busy_users")
    subsets = F.expr("transform(sequence(1, shiftleft(1, size(busy_users)) - 1), chosen -> filter(busy_users, (user, n) -> getbit(chosen, n) = 1))")
    sharing = profiles.where(n_busy.between(1, FEW_BUSY)).select("business", "n_user", F.explode(subsets).alias("shared"))
    first = top_k_per_group(sharing, ["shared"], [F.col("n_user"), F.col("business")], k + 1).select("shared", F.col("business").alias("other"))
    near = sharing.join(first, "shared").select("business", "other")
    wide = profiles.where(n_busy > FEW_BUSY).select(F.col("business").alias("other"), F.explode("busy_users").alias("busy_user"))
    to_wide = busy_pairs.join(wide, "busy_user").select("business", "other")
    through_busy = near.unionByName(to_wide).where("business <> other").select(F.least("business", "other").alias("business"), F.greatest("business", "other").alias("other"))

    found = through_few.withColumn("n_few", F.lit(1)).unionByName(through_busy.withColumn("n_few", F.lit(0))).groupBy("business", "other").agg(F.sum("n_few").alias("n_few"))
    own, theirs = (profiles.select(F.col("business").alias(name), F.col("n_user").alias(f"{side}_n"), F.col("busy_users").alias(f"{side}_busy"))
                   for name, side in (("business", "own"), ("other", "their")))
    n_shared = F.col("n_few") + F.size(F.array_intersect("own_busy", "their_busy"))
    scored = found.join(own, "business").join(theirs, "other").withColumn("n_shared", n_shared).select(
        "business", "other", "n_shared", (F.col("n_shared") / (F.col("own_n") + F.col("their_n") - F.col("n_shared"))).alias("similarity"))
    both_ways = F.inline(F.array(F.struct("business", "other"), F.struct(F.col("other").alias("business"), F.col("business").alias("other"))))
    ranked = top_k_per_group(scored.select(both_ways, "n_shared", "similarity"), ["business"], [F.desc("similarity"), F.col("other")], k)
    return ranked.join(names, "business").join(names.select(F.col("business_id").alias("other_business_id"), F.col("business").alias("other")), "other").select(
        "business_id", "position", "other_business_id", "n_shared", "similarity")


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """Distinct ids with a whole number each, from 0 and in the order of the ids."""
    return with_position(ids.select(name).distinct(), [F.col(name)], f"{name}_n").withColumn(f"{name}_n", (F.col(f"{name}_n") - 1).cast("int"))


def _best_of_block(k: int, step: int = 2048, together: int = 512):
    """Finds each user's ``k`` best unseen businesses of a block.

    ``together`` users at a time meet ``step`` businesses at a time, those that can score high first. By the lengths of the factors it is known
    how much any later business can score at most, so a user whose ``k`` best are above that is done.
    """
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        users, items, seen = (rows[rows.kind == kind] for kind in ("user", "business", "seen"))
        if not len(users) or not len(items):
            return pd.DataFrame({"user": [], "business": [], "score": []})
        tastes, offers = np.stack(users.factors), np.stack(items.factors)
        long, far = np.linalg.norm(tastes[:, :-1], axis=1), np.linalg.norm(offers[:, :-1], axis=1)
        extra = offers[:, -1] * tastes[0, -1]  # what popularity adds is the same for every user
        order = np.lexsort((items.business, -(far * long.mean() + extra)))
        offers, names = offers[order], items.business.to_numpy()[order]
        far, extra = (np.maximum.accumulate(most[order][::-1])[::-1] for most in (far, extra))
        row, column = (pd.Series(range(len(ids)), index=ids).reindex(wanted).to_numpy(int) for ids, wanted in ((users.user, seen.user), (names, seen.business)))
        n_step = -(-len(names) // step)
        tile = row // together * n_step + column // step
        row, column, tile = (values[np.argsort(tile, kind="stable")] for values in (row, column, tile))

        best, place = np.full((len(users), k), -np.inf, tastes.dtype), np.zeros((len(users), k), int)
        for top in range(0, len(users), together):
            for left in range(0, len(names), step):
                some = slice(top, top + together)
                able = long[some] * far[left] + extra[left]
                open_ = top + np.flatnonzero(able + 1e-4 * np.abs(able) >= best[some].min(axis=1))
                if not len(open_):
                    break
                scores = tastes[open_] @ offers[left:left + step].T
                known = slice(*np.searchsorted(tile, top // together * n_step + left // step + np.arange(2)))
                at = np.searchsorted(open_, row[known])
                still = open_[np.minimum(at, len(open_) - 1)] == row[known]
                scores[at[still], column[known][still] - left] = -np.inf
                better = np.flatnonzero(scores.max(axis=1) > best[open_].min(axis=1))
                both = np.hstack([best[open_[better]], scores[better]])
                chosen = np.argpartition(both, -k, axis=1)[:, -k:]
                places = np.where(chosen < k, np.take_along_axis(place[open_[better]], np.minimum(chosen, k - 1), 1), left + chosen - k)
                best[open_[better]], place[open_[better]] = np.take_along_axis(both, chosen, 1), places
        found = pd.DataFrame({"user": np.repeat(users.user.to_numpy(), k), "business": names[place.ravel()], "score": best.ravel().astype(float)})
        return found[found.score > -np.inf]
    return score


def _factors(known: DataFrame, **settings) -> tuple[DataFrame, DataFrame]:
    """(id, features) of users and of businesses; a business's last feature is how popular it is, 1 at most."""
    model = ALS(implicitPrefs=True, seed=7, checkpointInterval=5, userCol="user", itemCol="business", ratingCol="liking", **settings).fit(known)
    popular = known.groupBy("business").agg(F.count("*").alias("n"))
    share = (F.col("n") / popular.agg(F.max("n")).scalar()).cast("float")
    return model.userFactors, model.itemFactors.join(popular, F.col("id") == F.col("business")).select("id", F.array_append("features", share).alias("features"))


def _best_unseen(users: DataFrame, businesses: DataFrame, seen: DataFrame, popularity: float, k: int, block: int) -> DataFrame:
    """(user, business, score, position): the ``k`` best unseen businesses of each of ``users``.

    Blocks of users meet blocks of businesses, each with the pairs seen between the two, so a task's memory
    doesn't depend on how many businesses somebody has reviewed.
    """
    n_users, n_businesses = (-(-side.count() // block) or 1 for side in (users, businesses))
    number = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("int")
    rows = (users.select(F.lit("user").alias("kind"), F.col("id").alias("user"), none.alias("business"), F.array_append("features", F.lit(popularity).cast("float")).alias("factors"))
            .withColumn("u", number("user", n_users)).withColumn("b", every(n_businesses))
            .unionByName(businesses.select(F.lit("business").alias("kind"), none.alias("user"), F.col("id").alias("business"), F.col("features").alias("factors"))
                         .withColumn("b", number("business", n_businesses)).withColumn("u", every(n_users)))
            .unionByName(seen.join(users, F.col("user") == F.col("id"), "left_semi").select(
                F.lit("seen").alias("kind"), "user", "business", F.lit(None).cast("array<float>").alias("factors"),
                number("user", n_users).alias("u"), number("business", n_businesses).alias("b"))))
    best = rows.groupBy("u", "b").applyInPandas(_best_of_block(k), "user int, business int, score double")
    return top_k_per_group(best, ["user"], [F.desc("score"), F.col("business")], k)


def recommend_businesses(reviews: DataFrame, k: int = 10, rank: int = 16, rounds: int = 10, weight: float = 4.0,
                         regularization: float = 0.05, block: int = 32_768, trial_users: int = 2000) -> DataFrame:
    """(user_id, position, business_id, score): ``k`` businesses that each reviewer hasn't reviewed and would like.

    Reviewers and businesses get factors by alternating least squares. Every review shows that a reviewer likes a
    business, the more surely the more stars above two it has on average; one or two stars, or none given, hardly
    count. Where tastes differ little, a business's popularity says more than its factors. How much it adds to the
    score is therefore tried out first: a model without a fifth of the reviews recommends to up to ``trial_users``
    reviewers, and the addition that finds most of what they liked among that fifth is taken. Rows without user
    or business are left out. A reviewer gets fewer than ``k`` if fewer are left.
    """
    work_dir(reviews.sparkSession)
    known = reviews.where("user_id is not null and business_id is not null").groupBy("user_id", "business_id").agg(
        F.greatest(F.avg("stars") - 2, F.lit(0.1)).alias("liking"))
    users, businesses = _numbered(known, "user_id"), _numbered(known, "business_id")
    known = known.join(users, "user_id").join(businesses, "business_id").select(
        F.col("user_id_n").alias("user"), F.col("business_id_n").alias("business"), F.col("liking").cast("float").alias("liking")).checkpoint()
    if known.isEmpty():
        return reviews.sparkSession.createDataFrame([], "user_id string, position bigint, business_id string, score double")
    settings = {"rank": rank, "maxIter": rounds, "regParam": regularization, "alpha": weight}

    apart = F.pmod(F.xxhash64("user", "business"), F.lit(5)) == 0
    rest, liked = known.where(~apart), known.where(apart & (F.col("liking") > 1))
    popularity = POPULARITY[0]
    if not rest.isEmpty() and not liked.isEmpty():
        tried, offered = _factors(rest, **settings)
        tried = tried.join(liked, F.col("id") == F.col("user"), "left_semi").orderBy(F.xxhash64("id"), "id").limit(trial_users).checkpoint()
        hits = {share: _best_unseen(tried, offered, rest, share, k, block).join(liked, ["user", "business"]).count() for share in POPULARITY}
        popularity = max(POPULARITY, key=hits.__getitem__)
    ranked = _best_unseen(*_factors(known, **settings), known, popularity, k, block)
    return ranked.join(users, F.col("user") == F.col("user_id_n")).join(businesses, F.col("business") == F.col("business_id_n")).select(
        "user_id", "position", "business_id", "score")
