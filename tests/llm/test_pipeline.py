"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

import corpus_pipeline


def test_repeated_rows_are_kept_once_and_shared_ids_lose_no_text(spark):
    one, two = "the first text of this small table", "quite another story that shares its number"
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, two + " "), (3, two + " "), (4, "alone")], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_duplicates):
        assert sorted(row.text.strip() for row in stage(spark, docs, "").collect()) == ["alone", two, one]


def test_documents_pass_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(row) for row in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some words", None)]


def test_sequences_follow_the_written_order(spark, tmp_path):
    text = "word " * 1500  # more than half a sequence, so each document opens one
    sizes, start = [1, 9, 3, 6], 0
    for part, size in enumerate(sizes):
        rows = spark.createDataFrame([(start + i, text) for i in range(size)], "doc_id long, text string").coalesce(1)
        rows.write.option("parquet.enable.dictionary", "false").option("compression", "none").parquet(f"{tmp_path}/part={part}")
        start += size
    docs = spark.read.parquet(str(tmp_path))
    assert [row.doc_id for row in docs.collect()] != list(range(start))
    packed = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id").collect()
    assert [row.doc_id for row in packed] == list(range(start))
