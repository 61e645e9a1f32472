"""Reviewer, word and category figures, and the business audit, on small rows."""

from reviewscope.operators import businesses, reviewers


def test_audit_statuses(spark):
    columns = "business_id string, name string, city string, state string, is_open long"
    table = spark.createDataFrame([
        ("a", "A", None, "X", 1), ("a", "A", None, "X", 1), ("a", "A", "old", "X", 0), ("b", "B", "b ", "X", 1),
        ("c", "C", "c", "X", 1), (None, "D", "d", "X", 1)], columns)
    feed = spark.createDataFrame([("a", "A", None, "X", 1), ("b", "B", "b", "X", 1), ("e", None, None, None, None)], columns)
    found = {tuple(row) for row in businesses.reconcile_businesses(table, feed).collect()}
    assert found == {("a", "same", 3), ("b", "differs", 1), ("c", "table_only", 1), (None, "table_only", 1), ("e", "feed_only", 0)}


def test_words_are_runs_of_letters_counted_once_a_review(spark):
    reviews = spark.createDataFrame([("Don't, DON über3Über", 4.0), ("don", 1.0), ("", 5.0), (None, 5.0), ("don", None)],
                                    "text string, stars double")
    found = {row.word: (row.n_review, row.avg_stars) for row in reviewers.word_ratings(reviews).collect()}
    assert found == {"don": (2, 2.5), "t": (1, 4.0), "über": (1, 4.0)}


def test_adjusted_ratings_keep_the_overall_mean(spark):
    reviews = spark.createDataFrame([("strict", "a", 1.0), ("strict", "b", 2.0), ("kind", "b", 5.0), ("kind", "c", 5.0),
                                     (None, "c", 1.0), ("kind", None, 1.0), ("kind", "c", None)],
                                    "user_id string, business_id string, stars double")
    found = {row.business_id: row for row in reviewers.reviewer_adjusted_ratings(reviews).collect()}
    assert {key: row.adjusted_stars for key, row in found.items()} == {"a": 2.75, "b": 3.5, "c": 3.25}
    assert sum(row.n_review * row.adjusted_stars for row in found.values()) / 4 == 3.25
