"""Random samples of review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_reviews(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling).

    Takes a table read from files. What is drawn for a row depends on ``seed``, its file's name
    and its place in the file, so the same files give the same rows however tasks split them. No
    shuffle and no row count is needed.
    """
    drawn = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return reviews.where(F.pmod(drawn, F.lit(1 << 53)) < int(fraction * (1 << 53)))
