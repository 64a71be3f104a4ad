"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Edge cases follow the
conventions of ``smeltery.llm``: rows with a null id are dropped, rows are deduplicated by id, null text is
treated as empty, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.language import train_language_model
from smeltery.llm.near_dedup import drop_near_duplicates
from smeltery.llm.packing import assemble_sequences, pack_documents
from smeltery.llm.queries import (
    END_ID,
    LANGUAGE_VOCABULARY,
    PACKING_TOKENIZER,
    read_table,
    vocabulary_path,
)
from smeltery.llm.spans import remove_text_spans
from smeltery.llm.suffix_dedup import find_repeated_spans
from smeltery.llm.workspace import stored
from smeltery.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labeled documents and drop documents it cannot identify."""
    return train_language_model(
        docs, vocabulary_path(LANGUAGE_VOCABULARY)
    ).drop_unidentified(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that appear in earlier documents, and recompute ``n_chars`` if present."""
    deduped = remove_text_spans(docs, find_repeated_spans(docs))
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), name)
    return df


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument("--pad-id", type=int, default=0, help="default: %(default)s")
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(args.master), args.data_dir), args.pad_id
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
