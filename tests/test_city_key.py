"""The city name normal form against Python on generated names."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewscope.functions.text import city_key

NAMES = st.text(alphabet=st.sampled_from(list("aBcÉøß ,-\t ")), max_size=14)


def python_key(name: str) -> str:
    trimmed = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", name)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", trimmed).lower()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(NAMES, min_size=1, max_size=20))
def test_city_key_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "city string")
    got = [r[0] for r in df.select(city_key("city")).collect()]
    assert got == [python_key(n) for n in names]
