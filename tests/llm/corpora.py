"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count row start end size key score first home shard bag pivot node class_id others edges spans "
    "hits toxic words item seeds ids length rank offset file group cell lettered"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    letters = "bcdfghklmnprstaeiouéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replaced(text: str, positions, marker: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    positions = set(positions)
    return " ".join(
        f"zz{marker}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame with conflicting columns from (id, text) rows or auto-numbered texts."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "a.b": create_map(lit(1), lit(2))
    }
    return df.withColumns(extra_columns)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    duplicate_text = generate_text(9001, 40)
    long_text = generate_text(9002, 60_000)
    texts = [
        None,
        "",
        " \n ",
        "?!",
        "x",
        duplicate_text,
        duplicate_text,
        long_text,
        "a" * 100_000,
        "日本語のテキスト 😀 \0 " * 9,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (first_id + 5, None),
        (first_id + 4, "w"),
        (None, duplicate_text),
        (-7, generate_text(9003, 20)),
    ]


def resolve_document_texts(rows) -> dict[int, str]:
    """Map each non-null ID, in ascending order, to its max text, treating null texts as empty."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
