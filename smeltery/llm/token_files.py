"""Store a tokenized corpus as compressed files with random access to individual documents.

    <path>/tokens/*.zst   token ids in the ``seekable`` format; sorted by document id across files in name order
    <path>/documents      Parquet: maps each document to its file
    <path>/files          Parquet, written last: each file and its starting token offset

Tasks access the files through Arrow, so the path must be on a file system it supports: a shared mount,
HDFS, S3 or GCS. Files are renamed to their final name only once complete, and a retried task writes the
same files, so writes tolerate executor loss.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from smeltery.llm.arrays import (
    binary_column,
    changed,
    lengths_to_offsets,
    slice_batches,
)
from smeltery.llm.documents import select_texts
from smeltery.llm.seekable import FrameReader, FrameWriter
from smeltery.llm.shipping import with_library_shipped
from smeltery.llm.tokens import broadcast_tokenizer, encoder_for
from smeltery.operators.ranking import with_running_total
from smeltery.tables.folders import Folder

_SLICE_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20

_DOCUMENTS = "doc_id long, file string, n_tokens long"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    file_bytes: int = 64 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write files of about ``file_bytes`` to a new folder.

    A null or empty text encodes to just ``end_id``. Each text is a single frame regardless of its length,
    and identical texts are stored separately. Null and duplicate document ids are handled according to the
    package conventions.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.count("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    write_partition = partial(
        _write, tokenizer, folder.path_of("tokens"), end_id, file_bytes
    )
    sorted_docs.mapInArrow(write_partition, _DOCUMENTS).write.parquet(
        folder.path_of("documents")
    )

    files = (
        _read_documents(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    files = with_running_total(files, ["file"], "n_tokens")
    files = files.selectExpr("file", "running_total - n_tokens AS start", "n_tokens")
    files.write.parquet(folder.path_of("files"))


def read_token_files(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose ``doc_id`` is in ``wanted``, skipping all other frames.

    Returns ``doc_id``, its token offset in the whole corpus (``start``), ``n_tokens``, and ``ids`` as
    little-endian uint32. Unknown document ids are ignored. Corrupt data fails the job.
    """
    folder = Folder(spark, path)
    files = spark.read.schema("file string, start long").parquet(
        folder.path_of("files")
    )
    num_partitions = max(files.count(), 1)
    if wanted is not None:
        matched_docs = _read_documents(spark, folder).join(
            wanted.select("doc_id"), "doc_id", "semi"
        )
        files = files.join(
            matched_docs.groupBy("file").agg(collect_list("doc_id").alias("wanted")),
            "file",
        )
    read_partition = partial(_read, folder.path_of("tokens"))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return (
        with_library_shipped(files)
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def _read_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_DOCUMENTS).parquet(folder.path_of("documents"))


def _get_file_system(uri: str) -> tuple[FileSystem, str]:
    # Hadoop doesn't URL-encode its path strings, so Arrow's URI parser can fail on them.
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


def _write(
    tokenizer: Broadcast,
    uri: str,
    end_id: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, (file_system, folder) = encoder_for(tokenizer.value), _get_file_system(uri)
    pending_batches = slice_batches(batches, min(_SLICE_BYTES, file_bytes))
    for file_idx, first_batch in enumerate(pending_batches):
        file_name = f"{TaskContext.get().partitionId():07d}-{file_idx:05d}.zst"
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            writer = FrameWriter(
                stream, 2 if max(encoder.greatest_id, end_id) < 1 << 16 else 4
            )
            for batch in chain([first_batch], pending_batches):
                ids, offsets = encoder.documents(batch["text"], end_id)
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
                ):
                    writer.add(doc_id, ids[start:end])
                file_names = pa.repeat(file_name, len(batch))
                yield pa.record_batch(
                    dict(
                        doc_id=batch["doc_id"],
                        file=file_names,
                        n_tokens=np.diff(offsets),
                    )
                )
                if writer.size >= file_bytes:
                    break
            writer.finish()
        file_system.move(temp_path, f"{folder}/{file_name}")


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, folder = _get_file_system(uri)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{row['file']}") as stream:
            reader = FrameReader(stream, row["file"])
            starts = row["start"] + lengths_to_offsets(reader.lengths)
            frames = np.flatnonzero(
                np.isin(reader.doc_ids, row.get("wanted", reader.doc_ids))
            )
            batch_starts = np.flatnonzero(
                changed(np.cumsum(reader.lengths[frames]) // _IDS_PER_BATCH)
            )
            for batch_frames in np.split(frames, batch_starts)[1:]:
                ids = np.concatenate(
                    [reader.ids(frame_idx) for frame_idx in batch_frames.tolist()],
                    dtype="<u4",
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[batch_frames],
                        "start": starts[batch_frames],
                        "n_tokens": reader.lengths[batch_frames],
                        "ids": binary_column(
                            ids, lengths_to_offsets(reader.lengths[batch_frames])
                        ),
                    }
                )
