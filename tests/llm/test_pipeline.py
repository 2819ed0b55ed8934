import corpus_pipeline
from millwright.sources.scratch import stage
from tests.comparing import as_tuples
from tests.llm.corpus import documents, replace_random_words, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(100, 20)
    footer = "A footer that many pages share"
    texts = {seed: f"{generate_text(seed, 300)}\n{footer}" for seed in range(20)}
    texts |= {
        20: None,
        21: "",
        22: generate_text(22, 300).upper(),
        23: texts[3],
        24: replace_random_words(texts[4], 1, 3),
    }
    texts |= {
        25: f"{generate_text(25, 300)} {benchmark_text}",
        26: generate_text(26, 30_000),
        None: generate_text(27, 300),
    }
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    write_corpus(spark, tmp_path, [*rows, rows[5]], [(1, benchmark_text)])

    docs_df, remaining_ids, dropped_ids = (
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        set(texts),
        [],
    )
    input_dtypes = docs_df.dtypes
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        dropped_ids.append(
            remaining_ids
            - {doc_id for (doc_id,) in as_tuples(docs_df.select("doc_id"))}
        )
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [{20, 21, 22}, {23}, {24}, {25}]
    assert docs_df.where("NOT n_chars <=> length(text)").count() == 0

    decoded_rows = as_tuples(
        corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).select(
            "doc_id", "decoded"
        )
    )
    assert len(decoded_rows) == len(remaining_ids)
    assert dict(decoded_rows) == {
        doc_id: texts[doc_id].partition("\n")[0] for doc_id in remaining_ids
    } | {0: texts[0]}


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
