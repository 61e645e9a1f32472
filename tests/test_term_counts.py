import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer

from reviewscope.operators.term_counts import NOT_IN_WORDS, TermCounts


@pytest.mark.parametrize("num_features", [1 << 16, 1000])
def test_equals_the_stages_of_spark_ml(spark, num_features):
    rng = random.Random(3)
    # Texts made up for the test: words of every length, signs, accents, other scripts and emoji.
    texts = ["", " ", "...", "one", "One one ONE", "don't", " Ça va ?", "ΟΔΟΣ İstanbul", "很好 吃", "I ❤️ it", "x" * 3001, "a\u00a0b\nc\0d"]
    texts += ["".join(rng.choices("aBcé9 ,'€😀", k=rng.randrange(80))) for _ in range(2500)]
    table = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    stages = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=NOT_IN_WORDS),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="want", numFeatures=num_features),
        TermCounts(inputCol="text", outputCol="found", numFeatures=num_features)])
    rows = stages.fit(table).transform(table).select("text", "want", "found").collect()
    assert len(rows) == len(texts)
    assert [r.text for r in rows if r.want != r.found] == []


def test_a_null_text_has_no_terms(spark):
    table = spark.createDataFrame([(None,)], "text string")
    assert TermCounts(inputCol="text", outputCol="found", numFeatures=8).transform(table).first().found.numNonzeros() == 0
