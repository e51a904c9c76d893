import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, sf001, work):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = work.keep(stage(spark, docs, sf001))
        last = number == len(corpus_pipeline.STAGES)
        assert docs.columns == ([*columns, "shard", "slot"] if last else columns)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0] and counts[4] == counts[5] > 0
