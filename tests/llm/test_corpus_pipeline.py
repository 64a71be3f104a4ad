import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm.queries import PACKING_TOKENIZER, vocabulary_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    replaced,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, text string, lang string, n_chars long"
PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 30)
TEXTS = {
    0: f"{generate_text(10, 200)}\n{PASSAGE}",
    1: "12345 678",
    2: generate_text(11, 200),
    3: replaced(generate_text(11, 200), [100]),
    4: f"{generate_text(12, 200)} {PASSAGE}",
    5: f"{generate_text(13, 100)} {replaced(ITEM, [9, 20])}",
    6: generate_text(14, 2000),
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", len(text or ""))
        for doc_id, text in [*TEXTS.items(), *make_edge_case_rows()]
    ]
    docs_df = input_df = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
            if doc_id in (*TEXTS, 10_000, 10_005, 10_006)
        ]
    assert doc_ids_by_stage == {
        "language_id": [0, 2, 3, 4, 5, 6, 10_005, 10_006],
        "near_dedup": [0, 2, 4, 5, 6, 10_005],
        "suffix_dedup": [0, 2, 4, 5, 6, 10_005],
        "decontamination": [0, 2, 4, 6, 10_005],
    }
    texts = dict(
        collect_sorted_rows(docs_df.filter("n_chars = length(text)"), "doc_id", "text")
    )
    assert [texts[0], texts[2], texts[4]] == [
        TEXTS[0],
        TEXTS[2],
        f"{generate_text(12, 200)} ",
    ]

    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder), "doc_id", "start", "ids"
    )
    token_ids = np.frombuffer(
        b"".join(token_bytes for doc_id, _, token_bytes in pieces if doc_id == 6), "<u4"
    ).tolist()
    assert {doc_id for doc_id, _, _ in pieces} == set(texts)
    assert (
        Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER)).decode(token_ids[:-1])
        == TEXTS[6]
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
