"""The review index against scoring every current review."""

import json
import math
import re
from collections import Counter
from datetime import datetime

import pytest

from reviewscope.operators import merge
from reviewscope.plans.search import SEARCHES, extend_index, review_search, search_reviews
from reviewscope.schemas import REVIEW_FIELDS
from reviewscope.sources.tables import load_review_lines
from tests.conftest import data_dir


def score_all(texts, searches, k=10):
    words = {key: Counter(re.findall(r"[^\W\d_]+", text.lower())) for key, text in texts.items() if text is not None}
    mean = sum(map(Counter.total, words.values())) / len(words)
    found = {}
    for search in searches:
        scores = Counter()
        for word in set(search.lower().split()):
            df = sum(word in own for own in words.values())
            for key, own in words.items():
                if own[word]:
                    scores[key] += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * 2.2 * own[word] / (own[word] + 0.3 + 0.9 * own.total() / mean)
        best = sorted((-round(score, 9), key) for key, score in scores.items())[:k]
        found |= {(search, n + 1): (key, pytest.approx(-score, abs=2e-9)) for n, (score, key) in enumerate(best)}
    return found


def result(df):
    return {(r.search, r.position): (r.review_id, r.score) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_equals_scoring_every_review(spark, scale):
    current = merge.upsert_reviews(load_review_lines(spark, data_dir(scale)))
    want = score_all({r.review_id: r.text for r in current.collect()}, SEARCHES)
    assert result(review_search(spark, data_dir(scale))) == want and want


def test_new_files_extend_the_index(spark, scratch):
    lines = load_review_lines(spark, data_dir("sf0.001"))
    searches = ["the food", "FOOD The food", "zzz"]
    assert search_reviews(spark, scratch, searches).collect() == []
    for part in (lines.where("arrived_at < '2018-01-01'"), lines.where("arrived_at < '2020-01-01'"), lines, lines):
        extend_index(part, scratch)
        texts = {r.review_id: r.text for r in merge.upsert_reviews(part).collect()}
        found = result(search_reviews(spark, scratch, searches))
        assert found == score_all(texts, searches)
    assert [v for (search, _), v in found.items() if search == searches[0]] == [v for (search, _), v in found.items() if search == searches[1]]


def test_odd_rows_and_edits(spark, scratch):
    """Made-up feed lines: repeated ones, reviews without an id, text or words, and reviews edited within a file and by a later one."""
    def lines(file, month, *values):
        rows = [(f"{file}-{n}", file, n, datetime(2020, month, 1), value) for n, value in enumerate(values)]
        return spark.createDataFrame([*rows, rows[0]], "line_id string, file_name string, line_no bigint, arrived_at timestamp, value string")

    def line(key, text):
        return json.dumps({"review_id": key, "text": text})

    extend_index(lines("f1", 1, line("a", "soup soup bread"), line("b", "soup"), line("b", "Soup and cake"), line("c", "cake"), line(None, "soup"),
                       line("d", None), line("e", "123"), line("g", "soup"), "", "no json"), scratch)
    extend_index(lines("f2", 2, line("c", "cold soup"), line("a", "tea"), line("g", None)), scratch)
    texts = {"a": "tea", "b": "Soup and cake", "c": "cold soup", "d": None, "e": "123", "g": None}
    searches = ["soup", "bread", "cake TEA"]
    assert result(search_reviews(spark, scratch, searches)) == score_all(texts, searches)


def test_a_search_opens_few_parts_and_shuffles_each_document_once(spark, scratch):
    extend_index(load_review_lines(spark, data_dir("sf0.001")), scratch)
    found = search_reviews(spark, scratch, SEARCHES[:1])
    assert found.count() and found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("partial_max(struct(seen") == 1 and "PartitionFilters: [part" in plan


def test_words_are_counted_where_the_merge_leaves_the_reviews(spark):
    objects = merge.feed_objects(load_review_lines(spark, data_dir("sf0.001")), REVIEW_FIELDS)
    counted = merge.merge_latest(objects, "review_id", ["review_id", "text"]).groupBy("review_id", "text").count()
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
