"""The skew-splitting join: same rows as a plain inner join, hot keys spread over tasks."""

import os

from pyspark.sql import functions as F

from reviewscope.operators import cities
from reviewscope.operators.joins import hot_keys, skew_split_join
from reviewscope.sources.tables import load_businesses, load_reviews


def test_hot_key_is_spread_and_result_is_exact(spark):
    # One key holds a third of the fact rows; one dimension key is repeated; nulls never match.
    fact_rows = [("hot", float(i % 5)) for i in range(3000)]
    fact_rows += [(f"k{i % 400}", float(i % 3)) for i in range(6000)]
    fact_rows += [(None, 1.0)] * 50
    fact = spark.createDataFrame(fact_rows, "key string, v double").repartition(6)
    dim_rows = [("hot", "H"), ("hot", "H2")] + [(f"k{i}", f"c{i}") for i in range(300)] + [(None, "nobody")]
    dim = spark.createDataFrame(dim_rows, "key string, city string")

    assert sorted(r["key"] for r in hot_keys(fact, "key", 0.01).collect()) == ["hot"]

    joined = skew_split_join(fact, dim, "key", hot_share=0.01, salts=8)
    plain = fact.join(dim, "key", "inner")
    assert joined.columns == ["key", "v", "city"]
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.select("key", "v", "city").collect()))

    # Watch placement with a plain shuffle join: no broadcast, no coalescing of small partitions.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        placed = skew_split_join(fact, dim, "key", hot_share=0.01, salts=8)
        tasks = placed.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        plain_tasks = plain.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain_tasks == 1 and tasks > 1


def test_city_join_salted_and_plain_agree(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    reviews, businesses = load_reviews(spark, tables), load_businesses(spark, tables)
    salted = cities.join_review_city(reviews, businesses, salt=True)
    plain = cities.join_review_city(reviews, businesses, salt=False)
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
    reach_salted = cities.user_reach(reviews, businesses, salt=True)
    reach_plain = cities.user_reach(reviews, businesses, salt=False)
    assert sorted(map(repr, reach_salted.collect())) == sorted(map(repr, reach_plain.collect()))
