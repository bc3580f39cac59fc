import corpus_pipeline
from forumpulse.llm.corpus import store
from tests.comparing import collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, make_dataframe
from tests.llm.test_packing import assert_valid_packing


def write_input_tables(spark, data_dir, texts, labels, items) -> str:
    docs_df = documents(spark, texts).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)}
    spam_texts = {doc_id: f"WIN{doc_id}!!! $$$ " * 50 for doc_id in range(30, 50)}
    benchmark_text = generate_text("item", 30)
    unique_text = generate_text("own", 150)
    dirty_texts = {
        50: clean_texts[0],
        51: f"{clean_texts[1]}\n{unique_text}",
        52: f"{clean_texts[2]} and more",
        53: f"{generate_text(53, 170)} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 45)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*(clean_texts | spam_texts | dirty_texts).items()],
        labels,
        [(0, benchmark_text)],
    )
    assert_valid_packing(
        collect_dicts(corpus_pipeline.run(spark, data_dir)),
        [*clean_texts.items(), (51, unique_text)],
        4096,
    )


def test_stages_preserve_schema_for_edge_case_documents(spark, tmp_path):
    data_dir = write_input_tables(
        spark, tmp_path, EDGE_CASE_TEXTS, [(None, None)], [(None, None)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_df = store(stage(spark, docs_df, data_dir)), docs_df
        assert docs_df.dtypes == input_df.dtypes
    expected = [
        (doc_id, text)
        for doc_id, text in dict.fromkeys(EDGE_CASE_TEXTS)
        if doc_id not in (5, 2**63 - 1)
    ]
    assert_valid_packing(
        collect_dicts(corpus_pipeline.pack_sequences(spark, docs_df, data_dir)),
        expected,
        4096,
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
