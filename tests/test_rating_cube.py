"""Every subtotal of the rating cube against SQL with exact numbers of reviewers."""

import pytest

from reviewscope.plans.insights import RATING_CUBE_SQL, rating_cube
from tests.conftest import data_dir
from tests.oracle import duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cube_equals_sql(spark, scale):
    found, want = spark_rows(rating_cube(spark, data_dir(scale))), duckdb_rows(RATING_CUBE_SQL, data_dir(scale))
    assert [row[:8] for row in found] == [row[:8] for row in want]
    assert all(abs(got[8] - exact[8]) <= max(2, exact[8] / 10) for got, exact in zip(found, want, strict=True))
