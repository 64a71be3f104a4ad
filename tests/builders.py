"""Builders for synthetic landing rows, with defaults for the fields a test doesn't specify."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import CSV_LINES_SCHEMA, ORDER_ITEMS, ORDERS, STATUS_FEED, Source
from smeltery.sources.inline import create_typed_df


def at(timestamp: str | None) -> datetime | None:
    return None if timestamp is None else datetime.fromisoformat(timestamp)


def order(
    order_id,
    bought="2017-05-01 10:00",
    landed="2017-06-01",
    customer="c1",
    status="created",
) -> tuple:
    return (order_id, customer, status, at(bought), None, None, None, None, at(landed))


def item(order_id, number=1, product_id="p1", price=10.0, landed="2017-06-01") -> tuple:
    return (order_id, number, product_id, "s1", None, price, 1.5, at(landed))


def customer(customer_id, city="Varn", state="ZH", landed="2017-06-01") -> tuple:
    return (customer_id, f"buyer of {customer_id}", "01310", city, state, at(landed))


def product(product_id, category="toys", landed="2017-06-01") -> tuple:
    return (product_id, category, 1, 1, 1, 100, 10, 10, 10, at(landed))


def account(client_id, status, landed, name="Teva") -> tuple:
    return (client_id, name, status, at(landed))


def orders(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_typed_df(spark, rows, ORDERS.schema)


def items(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_typed_df(spark, rows, ORDER_ITEMS.schema)


def make_status_feed(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_typed_df(spark, rows, STATUS_FEED.schema)


def csv_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_typed_df(spark, rows, CSV_LINES_SCHEMA)


def write_landing_csv(
    directory: Path,
    source: Source,
    rows: Iterable[tuple | str],
    file: str | None = None,
) -> None:
    """Write a CSV file for a source. Rows passed as strings are written verbatim."""
    lines = [
        (
            row
            if isinstance(row, str)
            else ",".join("" if value is None else str(value) for value in row)
        )
        for row in [source.schema.names, *rows]
    ]
    path = directory / (file or f"{source.name}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
