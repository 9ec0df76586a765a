import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hearthbook.toolkit.scratch import materialize
from tests.llm.texts import FUNCTION_WORDS, ODD_TEXTS, documents, edited, generate_prose
from tests.support import collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("n_chars", pa.int64())]
)


def write_data_folder(path, texts):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_prose(99, 40)]}),
        path / "benchmark.parquet",
    )
    return str(path)


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, library_tokenizer
):
    clean = [generate_prose(1, 300), generate_prose(2)]
    low_quality = [generate_prose(3).upper(), None]
    duplicates = [clean[1], edited(clean[0], 1, 3)]
    contaminated = f"{generate_prose(4)} {generate_prose(99, 15)}"
    # The email address is synthetic.
    with_pii = f"{generate_prose(5)} jo@mail.example.com"
    result_df = corpus_pipeline.run(
        spark,
        write_data_folder(
            tmp_path, [*clean, *low_quality, *duplicates, contaminated, with_pii]
        ),
    )
    texts = {
        doc_id: library_tokenizer.decode(ids)
        for doc_id, ids in collect_rows(result_df, "doc_id", "token_ids")
    }
    assert texts == {0: clean[0], 1: clean[1], 7: f"{generate_prose(5)} [EMAIL]"}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    # The IP address is synthetic.
    rows = [
        *enumerate(ODD_TEXTS),
        (None, generate_prose(1)),
        (20, f"{generate_prose(2)} 10.0.0.1"),
        (20, f"{generate_prose(2)} 10.0.0.1"),
    ]
    df = documents(spark, rows).selectExpr(
        "*", "cast(length(text) as bigint) as n_chars"
    )
    data_dir = write_data_folder(tmp_path, [])
    *filtered_dfs, encoded_df = [
        materialize(stage(spark, df, data_dir)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result_df.dtypes == df.dtypes for result_df in filtered_dfs)
    assert [result_df.count() for result_df in [*filtered_dfs, encoded_df]] == [
        3,
        12,
        13,
        13,
        13,
    ]
    assert (
        filtered_dfs[-1]
        .filter("n_chars != length(text) or text like '%10.0.0.1'")
        .isEmpty()
    )


def test_stages_process_multi_megabyte_texts_without_truncation(
    spark, tmp_path, library_tokenizer
):
    body = generate_prose(1, 400_000)
    other_body = generate_prose(2, 400_000)
    # The email address is synthetic.
    texts = [
        f"{body} jo@mail.example.com",
        f"{body} end",
        f"{other_body} {generate_prose(99, 15)}",
        generate_prose(3) + " echo" * 500_000,
    ]
    ((doc_id, token_ids),) = collect_rows(
        corpus_pipeline.run(spark, write_data_folder(tmp_path, texts)),
        "doc_id",
        "token_ids",
    )
    assert (doc_id, library_tokenizer.decode(token_ids) == f"{body} [EMAIL]") == (
        0,
        True,
    )


def test_quality_filter_keeps_non_english_text_with_custom_stop_words(spark):
    words = [
        "и" if word in FUNCTION_WORDS else f"я{word}"
        for word in generate_prose(1).split()
    ]
    df = documents(spark, [(1, " ".join(words))])
    assert corpus_pipeline.filter_quality(spark, df, "").isEmpty()
    assert corpus_pipeline.filter_quality(spark, df, "", stop_words=["и"]).count() == 1


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [])).isEmpty()
