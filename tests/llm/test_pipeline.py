import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_random_text, stored
from txlens.llm.secret_scan import REDACTED


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    long_text = generate_random_text(1, 20_000)
    benchmark_text = stored(small_dir, "benchmark", "text")[0][0]
    # The token is a fake credential.
    text_with_secret = f'{generate_random_text(2, 40)} token = "3f9a1c07be5d48e2a6b0c9d17e4f8a25b3c6d901" {generate_random_text(3, 5)}'
    texts = {
        1: None,
        2: "",
        3: "ha " * 50,
        4: long_text,
        5: f"{long_text} more",
        6: f"{generate_random_text(4, 30)} {benchmark_text}",
        7: text_with_secret,
    }
    rows = [
        *texts.items(),
        (None, generate_random_text(5, 40)),
        (8, generate_random_text(6, 40)),
        (8, generate_random_text(6, 40)),
    ]
    docs = create_documents_df(spark, [(*row, None, None) for row in rows]).withColumns(
        {"row": lit(1), "kept": lit(2)}
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(spark, docs, small_dir).checkpoint()
        ids_per_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert ids_per_stage == [
        [0, 4, 5, 6, 7, 8, 8],
        [0, 4, 6, 7, 8],
        [0, 4, 7, 8],
        [0, 4, 7, 8],
        [0, 4, 7, 8],
    ]
    actual = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    redacted_text = re.sub("[0-9a-f]{40}", REDACTED, text_with_secret)
    assert (actual[4], actual[7]) == (
        (long_text, len(long_text)),
        (redacted_text, len(redacted_text)),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("simhash_near_dedup", [1, 3]),
        ("benchmark_decontamination", [0, 1, 2, 3, 3]),
        ("secret_scan", [0, 1, 2, 3, 3]),
        ("temperature_mixing", [3, 3]),
    ],
)
def test_downstream_stage_handles_unfiltered_input(spark, small_dir, name, expected):
    rows = [(None, None), (1, None), (2, ""), (3, "short"), (3, "short")]
    docs = create_documents_df(spark, [(*row, None, None) for row in rows]).withColumn(
        "length_before", lit("mine")
    )
    actual = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
        .select(docs.columns)
        .collect()
    )
    assert sorted(row.doc_id or 0 for row in actual) == expected
    assert set(actual) <= set(docs.collect())


def test_empty_corpus_produces_empty_stream(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
