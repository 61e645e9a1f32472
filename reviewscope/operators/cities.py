"""Reviews joined to business cities.

The join is an inner equi-join on exact ``business_id``: null ids never match, reviews of
unknown businesses drop, and a business row repeated m times multiplies its reviews by m, each
copy taking that row's city. City names are kept verbatim; the empty string is a city and null
is one group.

Only :func:`join_review_city` returns joined rows; it and the (user, business) join of
:func:`user_reach` keep hot businesses spread over several tasks (adaptive skew-join splitting,
or salting where that is off). Every per-city figure is computed on
**pre-aggregated** reviews instead: reviews are first reduced to one row per business (or per
business and rating, year, user), and only those rows meet the business table. The hot business
that holds a tenth of all reviews becomes one row before the join, so the join moves
dimension-sized data on both sides and no task sees the skew. The multiplication by repeated
business rows is preserved, because each business-level row is joined to every matching
business row and sums add up the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.dates import review_year
from reviewscope.functions.text import city_key
from reviewscope.operators.joins import balanced_join
from reviewscope.operators.ranking import count_then_key, top_k_per_group, top_k_with_position, with_position


def business_cities(businesses: DataFrame) -> DataFrame:
    """(business_id, city) of every business row with an id; repeated rows stay."""
    return businesses.select("business_id", "city").where(F.col("business_id").isNotNull())


def join_review_city(reviews: DataFrame, businesses: DataFrame, salt: bool | None = None) -> DataFrame:
    """(business_id, stars, city) for every matching pair of review and business rows.

    The row-level join cannot be pre-aggregated; a hot business is split over several tasks,
    at run time by adaptive execution or by salting (see :func:`balanced_join`).
    """
    ratings = reviews.select("business_id", "stars").where(F.col("business_id").isNotNull())
    joined = balanced_join(ratings, business_cities(businesses), "business_id", salt)
    return joined.select("business_id", "stars", "city")


def _per_business(reviews: DataFrame, keys=()) -> DataFrame:
    """Reviews reduced to one row per business (and ``keys``): rows, rated rows, star sum."""
    return (reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id", *keys)
            .agg(F.count("*").alias("_rows"), F.count("stars").alias("_rated"),
                 F.sum("stars").alias("_stars_sum")))


def _to_cities(per_business: DataFrame, businesses: DataFrame) -> DataFrame:
    return per_business.join(business_cities(businesses), "business_id", "inner")


def _mean(sum_col: str = "_stars_sum", count_col: str = "_rated"):
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def city_avg_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """(city, stars): the mean of non-null stars over each city's joined reviews, weighted by
    review; null when a city has no rating."""
    joined = _to_cities(_per_business(reviews), businesses)
    return joined.groupBy("city").agg(_mean().alias("stars"))


def city_order():
    """Order of city rankings: mean rating descending with null last, then city by code point with null last."""
    return [F.col("stars").desc_nulls_last(), F.col("city").asc_nulls_last()]


def rank_cities(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """(city, stars, position): every city, best mean rating first, then by name."""
    return with_position(city_avg_stars(reviews, businesses), city_order())


def top_cities(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """(city, stars, position) of the k best-rated cities, with no minimum number of reviews."""
    return top_k_with_position(city_avg_stars(reviews, businesses), city_order(), k)


def city_review_stats(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per city: joined reviews, distinct businesses among them, mean rating."""
    joined = _to_cities(_per_business(reviews), businesses)
    return joined.groupBy("city").agg(
        F.sum("_rows").cast("long").alias("n_review"),
        F.count_distinct("business_id").alias("n_business"),
        _mean().alias("avg_stars"))


def city_key_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per normalised city name (outer white space trimmed, inner runs made one space,
    lower-cased; null and empty names left out): joined reviews, distinct raw spellings among
    them and their mean rating. This is the grouping that verbatim city names split."""
    named = (business_cities(businesses).where(F.col("city").isNotNull())
             .withColumn("city_key", city_key("city")).where(F.col("city_key") != ""))
    joined = _per_business(reviews).join(named, "business_id", "inner")
    return joined.groupBy("city_key").agg(
        F.sum("_rows").cast("long").alias("n_review"),
        F.count_distinct("city").alias("n_spellings"),
        _mean().alias("avg_stars"))


def business_open_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per ``is_open`` value of the joined business rows (null one group): joined reviews,
    distinct businesses among them and their mean rating."""
    status = businesses.select("business_id", "is_open").where(F.col("business_id").isNotNull())
    joined = _per_business(reviews).join(status, "business_id", "inner")
    return joined.groupBy("is_open").agg(
        F.sum("_rows").cast("long").alias("n_review"),
        F.count_distinct("business_id").alias("n_business"),
        _mean().alias("avg_stars"))


def city_star_histogram(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per (city, stars), null stars one value: the number of joined reviews."""
    per = (reviews.where(F.col("business_id").isNotNull())
           .groupBy("business_id", "stars").agg(F.count("*").alias("_rows")))
    return (_to_cities(per, businesses).groupBy("city", "stars")
            .agg(F.sum("_rows").cast("long").alias("n_review")))


def city_year_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per (city, year of posting): joined reviews and their mean rating."""
    with_year = reviews.withColumn("year", review_year("date"))
    joined = _to_cities(_per_business(with_year, ["year"]), businesses)
    return joined.groupBy("city", "year").agg(
        F.sum("_rows").cast("long").alias("n_review"), _mean().alias("avg_stars"))


def top_businesses_per_city(reviews: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """Per city, the k businesses with the most joined reviews, numbered within the city."""
    per = (reviews.where(F.col("business_id").isNotNull())
           .groupBy("business_id").agg(F.count("*").alias("_rows")))
    counts = (_to_cities(per, businesses).groupBy("city", "business_id")
              .agg(F.sum("_rows").cast("long").alias("n_review")))
    ranked = top_k_per_group(counts, ["city"], count_then_key("n_review", "business_id"), k)
    return ranked.select("city", "business_id", "n_review", "position")


def top_cities_by_review_count(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most joined reviews, numbered from 1."""
    per = (reviews.where(F.col("business_id").isNotNull())
           .groupBy("business_id").agg(F.count("*").alias("_rows")))
    counts = _to_cities(per, businesses).groupBy("city").agg(F.sum("_rows").cast("long").alias("n_review"))
    return top_k_with_position(counts, count_then_key("n_review", "city"), k)


def user_reach(reviews: DataFrame, businesses: DataFrame, salt: bool | None = None) -> DataFrame:
    """Per reviewer: reviews, distinct businesses (null as one) and distinct non-null cities of
    their joined reviews (0 when none joins).

    Reviews are reduced to distinct (user, business) pairs, and each business to its set of
    non-null cities (one row per business, bounded by that business's own spellings). A left
    join keeps every pair once; exploding the city set with positions lets one aggregate per
    user count each pair's reviews once and the cities distinctly, from a single scan.
    """
    pairs = reviews.groupBy("user_id", "business_id").agg(F.count("*").alias("_rows"))
    city_sets = (business_cities(businesses).where(F.col("city").isNotNull())
                 .groupBy("business_id").agg(F.collect_set("city").alias("_cities")))
    tagged = balanced_join(pairs, city_sets, "business_id", salt, how="left")
    exploded = tagged.select("user_id", "_rows", F.posexplode_outer("_cities").alias("_pos", "_city"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.groupBy("user_id").agg(
        F.sum(F.when(first, F.col("_rows"))).cast("long").alias("n_review"),
        F.count_if(first).alias("n_business"),
        F.count_distinct("_city").alias("n_city"))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviewed business ids the business table lacks (and null), with their review counts."""
    per = reviews.groupBy("business_id").agg(F.count("*").alias("n_review"))
    known = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return per.join(known, "business_id", "left_anti")


def unreviewed_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct business ids with no review at all."""
    known = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    reviewed = reviews.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return known.join(reviewed, "business_id", "left_anti")


def rating_cube(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Joined reviews by every subset of state, city and year, the empty one included.

    Returns ``by_state``, ``by_city`` and ``by_year`` (whether the subset has the column), ``state``, ``city`` and ``year``
    (null where it hasn't), ``n_review``, ``avg_stars`` and ``n_user_approx``. Reviewers are counted by mergeable sketches
    of about 2 % error, so reviews are read once and every subtotal is made from the finest figures.
    """
    sketch = lambda column: F.hll_sketch_agg(column)
    per_business = reviews.where("business_id is not null").groupBy("business_id", review_year("date").alias("year")).agg(
        F.count("*").alias("rows"), F.count("stars").alias("rated"), F.sum("stars").alias("total"), sketch("user_id").alias("users"))
    copies = businesses.where("business_id is not null").groupBy("business_id", "state", "city").agg(F.count("*").alias("copies"))
    finest = per_business.join(copies, "business_id").groupBy("state", "city", "year").agg(
        *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in ("rows", "rated", "total")), F.hll_union_agg("users").alias("users"))
    return finest.cube("state", "city", "year").agg(
        *((F.grouping(name) == 0).alias(f"by_{name}") for name in ("state", "city", "year")), F.sum("rows").alias("n_review"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_stars"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_user_approx")).select(
        "by_state", "by_city", "by_year", "state", "city", "year", "n_review", "avg_stars", "n_user_approx")
