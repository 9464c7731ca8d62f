"""The corpus pipeline over the smallest documents table."""

import corpus_pipeline
from deliverlens.llm.jobs import table


def test_each_stage_takes_what_the_one_before_kept(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == left
    assert packed.count() == corpus_pipeline.run(spark, sf0001).count()


def test_one_copy_of_repeated_and_unnamed_rows_stays_whole(spark, sf0001):
    """Made-up texts, with one row repeated under its id and another under no id."""
    texts = [" ".join(f"{name}{i}" for i in range(70)) for name in ("one", "two", "three", "four")]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (9, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars int").repartition(3)
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_duplicates(spark, docs, sf0001), sf0001).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], 7), (texts[1], None), (texts[2], 9), (texts[3], 7)])


def test_columns_named_like_those_of_a_stage_are_kept(spark, sf0001):
    """Made-up rows with their own scores and counts."""
    docs = spark.createDataFrame([(1, "some words", 10, 0.5, "a", 7, "b"), (2, None, None, None, None, None, None)], "doc_id bigint, text string, n_chars int, score double, predicted string, n_words int, n_removed string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, sf0001).collect()) == sorted(docs.collect())
