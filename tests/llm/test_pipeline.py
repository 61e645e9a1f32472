import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, documents, scratch):
    # Invented words, noise and benchmark text.
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    new = lambda n: " ".join(rng.choices(words, k=n))
    rows, labels = [], []
    for k in range(300):
        noise = k % 5 == 0
        rows.append((k, " | ".join(w.upper() + "%%" for w in new(80).split()) if noise else new(80)))
        labels.append((k, int(not noise), 0))
    passage, leak = new(90), new(20)
    rows += [(1000, new(60) + passage), (1001, passage + new(60)), (1002, rows[1][1]), (1003, f"{leak} {new(30)}"), (1004, None), (1005, "")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, columns = spark.read.parquet(f"{scratch}/documents.parquet"), None
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns = columns or docs.columns
        assert docs.columns == columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {k for k in range(300) if k % 5}
    assert kept[0] >= good and len(kept[0] - good) < 10
    assert kept[0] - kept[1] == {1002}
    left = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/repeated passages").collect()}
    assert kept[2] == kept[1] and passage not in left[1000] + left[1001] and left[1] == rows[1][1]
    assert kept[2] - kept[3] == {1003} and kept[4] == kept[3]
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == len(kept[4])
