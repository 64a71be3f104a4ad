"""Queries that run each operator with its production settings on the tables in a data directory.

The directory holds Parquet tables named ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from smeltery.llm.chunk_dedup import remove_repeated_chunks
from smeltery.llm.decontamination import detect_contamination
from smeltery.llm.html_text import extract_text
from smeltery.llm.language import train_language_model
from smeltery.llm.near_dedup import cluster_near_duplicates
from smeltery.llm.neighbours import quantize, top_inner_products
from smeltery.llm.packing import pack_documents
from smeltery.llm.suffix_dedup import remove_repeated_substrings
from smeltery.llm.token_files import read_token_files, write_token_files
from smeltery.llm.toxicity import train_toxicity_model
from smeltery.tables.scratch import scratch_path

END_ID = 1
TOXICITY_THRESHOLD = 0.3

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal stats and a digest of the kept bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the earliest in each cluster as duplicates."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the labels of one of four folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = model.score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer_path = vocabulary_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer_path, path, END_ID
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of chunks seen in earlier documents; return the remaining text and removal stats."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language, with one of five folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = train_language_model(
        docs.filter(~held_out), vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence and offset."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, END_ID
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
