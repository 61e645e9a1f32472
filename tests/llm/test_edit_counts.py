import random

from pyspark.sql import functions as F

from reviewscope.llm.edit_counts import TokenTree, apply_edits, count_tokens
from reviewscope.llm.tokens import default_ranks_path, load_encoding

PIECES = [" ", "  ", "\n", "\n\n ", "a", "it's", "'ll", "don't", " word", "über", "12", " 3", "...", "!", "日本", " ", "\x1c", " <|endoftext|>"]


def test_any_edits_give_the_full_count():
    encoding, rng = load_encoding(default_ranks_path()), random.Random(12)
    for round_ in range(120):
        text = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 30, 3000])))
        tree = TokenTree.of(text, encoding)
        for _ in range(25):
            start, length = rng.randrange(len(text) + 3), rng.choice([0, 0, 1, 5, 900])
            new = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 2, 8, 400])))
            text, _ = tree.edit(text, start, length, new, encoding)
            assert tree.n_tokens == len(encoding.encode_ordinary(text)) and tree.characters[1] == len(text)


def test_edits_encode_little_of_a_long_document(documents):
    text = "word " * 100_000
    counted = count_tokens(documents([(1, text), (2, None), (2, "repeated id"), (None, "")]), default_ranks_path())
    edits = F.expr("array(named_struct('start', 250001L, 'length', 2L, 'text', 'changed'), named_struct('start', 999999999L, 'length', 1L, 'text', null))")
    rows = apply_edits(counted.withColumn("edits", F.when(F.col("text").isNotNull() | F.col("doc_id").isNull(), edits)), default_ranks_path()).collect()
    encoding = load_encoding(default_ranks_path())
    assert len(rows) == 4 and all(r.n_tokens == len(encoding.encode_ordinary(r.text)) for r in rows)
    assert next(r.n_encoded for r in rows if r.doc_id == 1) < 5000


def test_empty_table(documents):
    counted = count_tokens(documents([]), default_ranks_path())
    assert apply_edits(counted.withColumn("edits", F.expr("array(named_struct('start', 1L, 'length', 2L, 'text', 'x'))")), default_ranks_path()).count() == 0
