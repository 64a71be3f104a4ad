"""Input normalisation shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from smeltery.functions.rows import quoted
from smeltery.llm.shipping import with_library_shipped
from smeltery.operators.joins import broadcast_if_small, lookup_join


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one full row per non-null key, keeping the row with the maximum ``content_col`` value.

    Only the keys are shuffled to detect duplicates, so full rows are never shuffled if the keys are unique.
    """
    df = with_library_shipped(df).filter(isnotnull(key_col))
    duplicate_keys = df.groupBy(key_col).count().filter("count > 1").select(key_col)
    if duplicate_keys.isEmpty():
        return df
    row = struct(*quoted(df.columns))
    max_row = max_by(row, struct(content_col, to_json(row))).alias("row")
    deduped = (
        lookup_join(df, duplicate_keys, key_col, "semi")
        .groupBy(key_col)
        .agg(max_row)
        .select("row.*")
    )
    return deduped.unionByName(lookup_join(df, duplicate_keys, key_col, "anti"))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate documents by id and select ``doc_id``, ``text`` as valid UTF-8, and any extra columns."""
    return deduplicate_by_key(docs).select(
        col("doc_id").cast("long"), readable("text"), *extra_cols
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and select ``doc_id`` and ``text``, with the text as UTF-8 bytes."""
    text = coalesce("text", lit("")).cast("binary")
    return deduplicate_by_key(docs).select(
        col("doc_id").cast("long"), text.alias("text")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join documents against the materialised ``excluded`` table on ``doc_id``, preserving all columns.

    If the excluded ids are small enough to broadcast, the join does not shuffle any text.
    """
    docs = deduplicate_by_key(docs)
    excluded_ids = excluded.select("doc_id")
    return docs.join(
        broadcast_if_small(excluded_ids), docs.doc_id == excluded_ids.doc_id, "anti"
    )


def readable(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)
