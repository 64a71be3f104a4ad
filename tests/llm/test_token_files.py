import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer

from smeltery.llm import token_files
from smeltery.llm.queries import STORAGE_TOKENIZER, vocabulary_path
from smeltery.llm.seekable import CorruptTokenFileError, FrameReader, FrameWriter
from smeltery.llm.token_files import read_token_files, write_token_files
from smeltery.session import setting
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *((n * 37 % 200, generate_text(n, n)) for n in range(200)),
    *make_edge_case_rows(),
]


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(STORAGE_TOKENIZER))
    texts = resolve_document_texts(rows)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    return list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), map(bytes, ids))
    )


def build_token_file(id_bytes=4):
    writer = FrameWriter(stream := io.BytesIO(), id_bytes)
    for doc_id in (5, 6, 7):
        writer.add(doc_id, np.arange(100) * doc_id * 1000)
    writer.finish()
    return bytearray(stream.getvalue())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "with 100% odd name"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(
            documents(spark, ROWS),
            vocabulary_path(STORAGE_TOKENIZER),
            str(path),
            1,
            4000,
        )
    return path


def test_round_trip_preserves_tokens_and_offsets(spark, written):
    assert collect_sorted_rows(read_token_files(spark, str(written))) == expected_rows(
        ROWS
    )


def test_reads_only_requested_documents(spark, written):
    doc_ids_df = spark.createDataFrame(
        [(3,), (3,), (150,), (999,), (None,)], "doc_id long"
    )
    expected = [row for row in expected_rows(ROWS) if row[0] in (3, 150)]
    assert (
        collect_sorted_rows(read_token_files(spark, str(written), doc_ids_df))
        == expected
    )


def test_standard_zstd_reader_decompresses_all_token_ids_in_order(written):
    files = sorted(written.glob("tokens/*.zst"))
    stream = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(files) > 10
    assert bytes(np.frombuffer(decompressed, "<u2").astype("<u4")) == b"".join(
        row[3] for row in expected_rows(ROWS)
    )


def test_rejects_non_empty_output_directory(spark, written):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["new"]),
            vocabulary_path(STORAGE_TOKENIZER),
            str(written),
            1,
        )


def test_corruption_is_detected_and_isolated_to_one_frame():
    content = build_token_file()
    content[100] ^= 1
    reader = FrameReader(io.BytesIO(content), "damaged")
    assert reader.doc_ids.tolist() == [5, 6, 7]
    assert reader.ids(2).tolist() == list(range(0, 700_000, 7000))
    with pytest.raises(CorruptTokenFileError):
        reader.ids(0)


@pytest.mark.parametrize("size", [0, 5, 300, -1])
def test_rejects_truncated_file(size):
    with pytest.raises(CorruptTokenFileError):
        FrameReader(io.BytesIO(build_token_file()[:size]), "cut")


def test_task_retry_during_write_does_not_affect_output(spark, tmp_path, monkeypatch):
    def fail_first_attempt(*args):
        from smeltery.llm.token_files import _write

        for batch_index, batch in enumerate(_write(*args)):
            assert batch_index < 5 or TaskContext.get().attemptNumber() > 0
            yield batch

    monkeypatch.setattr(token_files, "_write", fail_first_attempt)
    docs = documents(spark, ROWS[:200])
    write_token_files(docs, vocabulary_path(STORAGE_TOKENIZER), str(tmp_path), 1, 4000)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected_rows(
        ROWS[:200]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), vocabulary_path(STORAGE_TOKENIZER), str(tmp_path), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
