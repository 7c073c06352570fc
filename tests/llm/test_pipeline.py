"""The whole pipeline on a small folder."""


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    import corpus_pipeline as cp
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in cp.STAGES[:-1]:
        docs = cp.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        if name != "source mixing":
            assert before // 2 < docs.count() <= before
            before = docs.count()
    out = cp.STAGES[-1][1](spark, docs, folder)
    assert out.count() == docs.count()


def test_one_of_repeated_rows_stays(spark):
    import corpus_pipeline as cp
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [(1, text(1), "a"), (1, text(1), "a"), (1, text(2), "b"), (2, text(1) + " more", "a"), (3, text(3), None), (4, None, "a"), (4, None, "a"),
            (None, text(4), "a"), (5, "", "a"), (6, "short", "a"), (7, "short", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = cp.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, {r for r in rows if r[0] not in (2, 7)}))
