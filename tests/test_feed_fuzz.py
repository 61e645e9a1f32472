"""The feed parser against a brute-force reading on generated lines: objects with fields of
every JSON type, arrays of objects, other JSON values, joined and truncated text and padding."""

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewscope.schemas import FEED_LINE_SCHEMA, REVIEW_FIELDS
from reviewscope.sources import feeds
from tests.test_feeds import brute_force, typed

SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=12))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.text(max_size=4), inner, max_size=3)),
                      max_leaves=6)
FIELD_NAMES = [name for name, _ in REVIEW_FIELDS] + ["extra", "Stars"]
OBJECTS = st.dictionaries(st.sampled_from(FIELD_NAMES), VALUES, max_size=6)
DOCUMENTS = st.one_of(OBJECTS, st.lists(OBJECTS, max_size=3), VALUES)


@st.composite
def lines(draw):
    text = json.dumps(draw(DOCUMENTS), ensure_ascii=draw(st.booleans()))
    if draw(st.integers(0, 4)) == 0:  # a missing line break joins two lines
        text += draw(st.sampled_from(["", " ", ",", " junk "])) + json.dumps(draw(DOCUMENTS))
    if draw(st.booleans()) and len(text) > 1:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    return draw(st.sampled_from(["", " ", "\t"])) + text + draw(st.sampled_from(["", " ", "\r"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(lines(), min_size=1, max_size=12))
def test_generated_lines(spark, values):
    stamp = datetime.datetime(2021, 5, 1, 0, 0, 0)
    rows = [(i + 1, "incoming/reviews/2021-05/batch-generated.json", i + 1, stamp, v) for i, v in enumerate(values)]
    lines_df = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    got = {r["line_id"]: r["outcome"] for r in feeds.line_outcomes(lines_df, REVIEW_FIELDS).collect()}
    want = {i + 1: brute_force(v, REVIEW_FIELDS)[0] for i, v in enumerate(values)}
    assert got == want
    parsed, _ = feeds.parse_quarantine(lines_df, REVIEW_FIELDS)
    expected = sorted(repr((i + 1,) + typed(o, REVIEW_FIELDS)) for i, v in enumerate(values)
                      for o in brute_force(v, REVIEW_FIELDS)[1])
    assert sorted(repr(tuple(r)) for r in parsed.collect()) == expected
