"""Small landing archives for tests. All rows, including the malformed CSV lines, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import schemas

SCHEMAS = {
    "landing_orders": schemas.ORDERS.schema,
    "landing_order_items": schemas.ORDER_ITEMS.schema,
    "landing_customers": schemas.CUSTOMERS.schema,
    "landing_products": schemas.PRODUCTS.schema,
    "status_feed": schemas.STATUS_FEED.schema,
    "landing_csv_lines": schemas.CSV_LINES_SCHEMA,
    "task_runs": schemas.TASK_ATTEMPTS_SCHEMA,
}

ORDER_HEADER = ",".join(schemas.ORDERS.schema.names[:-1])

_NON_ASCII = ["é", "e\u0301", "\uff5e", "\U0001f600"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    " a ",
    *_NON_ASCII,
    'say "hi"',
    "a,b",
    "c:\\",
    "x\ny",
]

_PURCHASE_TIMES = [
    datetime(2017, 4, 30, 23, 59, 59, 999999),
    datetime(2017, 5, 1),
    datetime(2017, 5, 1, 23, 59, 59),
    datetime(2017, 5, 2, 8),
    datetime(2017, 9, 30, 12),
    datetime(2017, 10, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 12, 1, 9),
]
_LANDING_TIMES = [
    datetime(2017, 5, 2, 1),
    datetime(2017, 5, 3),
    datetime(2017, 10, 2),
    datetime(2017, 12, 2, 1),
]
_EXPORT_TIMES = [
    datetime(2017, 5, 2, 3),
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 10, 15, 0, 30, 0, 1),
]


def write_table(path: Path, schema: StructType, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_archive(archive_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table of an archive. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(archive_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(archive_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables that cover combinations of nulls, ties, duplicates and skewed keys."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        hot_keys = [f"{prefix}0"] * (count // 2)
        return [
            *hot_keys,
            "",
            f"{prefix}1 ",
            f"{prefix.upper()}1",
            *(f"{prefix}{n}" for n in range(count)),
        ]

    def sample_rows(
        count: int, columns: Sequence[Sequence], landing_times: Sequence[datetime]
    ) -> list[tuple]:
        rows = [
            (
                *(
                    None if rng.random() < 0.1 else rng.choice(values)
                    for values in columns
                ),
                landed_at,
            )
            for landed_at in rng.choices(landing_times, k=count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    def add_null_key_batch(
        rows: list[tuple], landing_times: Sequence[datetime]
    ) -> list[tuple]:
        landed_at = rng.choice(landing_times[:-2]) + timedelta(hours=1)
        return [*rows, (None, *rows[0][1:-1], landed_at)]

    shifted = [
        timestamp + timedelta(days=days)
        for timestamp in _PURCHASE_TIMES
        for days in (-1, 3)
    ]
    prices = [0.0, -0.0, -5.25, 0.01, 19.99, 4500.0] * 12 + [float("nan")]
    measures = [[-1, 0, 3, 40, 2**31 - 1]] * 7
    order_columns = [
        make_ids("o", 60),
        make_ids("c", 25),
        EDGE_CASE_STRINGS,
        _PURCHASE_TIMES,
        shifted,
        shifted,
        shifted,
        shifted,
    ]
    item_columns = [
        make_ids("o", 70),
        range(1, 7),
        make_ids("p", 24),
        make_ids("s", 3),
        shifted[:2],
        prices,
        prices[:6],
    ]
    zip_codes = ["01310", "99", "x", ""]
    states = ["ZH", " zh", "", "QB"]
    customer_columns = [
        make_ids("c", 22),
        make_ids("b", 8),
        zip_codes,
        EDGE_CASE_STRINGS,
        states,
    ]
    client_columns = [
        [-1, 2**40, *[1] * 20, *range(60)],
        EDGE_CASE_STRINGS,
        ["active", "ACTIVE", "closed", ""],
    ]
    return {
        "landing_orders": sample_rows(260, order_columns, _LANDING_TIMES),
        "landing_order_items": add_null_key_batch(
            sample_rows(600, item_columns, _EXPORT_TIMES), _EXPORT_TIMES
        ),
        "landing_customers": add_null_key_batch(
            sample_rows(90, customer_columns, _EXPORT_TIMES), _EXPORT_TIMES
        ),
        "landing_products": sample_rows(
            80, [make_ids("p", 20), EDGE_CASE_STRINGS[:5], *measures], _EXPORT_TIMES
        ),
        "status_feed": add_null_key_batch(
            sample_rows(200, client_columns, _LANDING_TIMES), _LANDING_TIMES
        ),
        "landing_csv_lines": _generate_edge_case_csv_lines(rng),
        "task_runs": _generate_edge_case_task_runs(rng),
    }


def _generate_edge_case_task_runs(rng: random.Random) -> list[tuple]:
    tasks = ["bronze_orders", "bronze_orders", "silver_orders", "dimensions"]
    days = [timestamp.date() for timestamp in _PURCHASE_TIMES]
    states = ["success", "success", "failed", "SUCCESS", None]
    attempts = [
        tuple(map(rng.choice, (tasks, days, [*_LANDING_TIMES, None], states)))
        for _ in range(50)
    ]
    return attempts + [(task, date(2017, 10, 14), None, "success") for task in tasks]


def _generate_edge_case_csv_lines(rng: random.Random) -> list[tuple]:
    texts = ["o1", "", '""', '"a,b"', '"say ""hi"""', '""""', " padded ", "é"] * 6 + [
        'a"b',
        '"open',
        '"a"b',
    ]
    timestamps = [
        "2017-05-01 10:00:00",
        '"2017-10-15 00:30:00"',
        "2016-02-29 23:59:59",
        "",
        '""',
    ] * 20 + [
        "2017-02-29 10:00:00",
        "2017-05-01 24:00:00",
        "2017-05-01 10:00:60",
        "2017-5-1 10:00:00",
        "2017-05-01T10:00:00",
        "2017-05-01 10:00:00 ",
        "2017-05-01 10:00:00\u2028",
        "01/05/2017 10:00:00",
        "0000-00-00 00:00:00",
    ]

    def make_order_line() -> str:
        return ",".join(
            rng.choices(texts, k=3)
            + rng.choices(timestamps, k=rng.choice([5] * 9 + [4, 6]))
        )

    files = {
        "orders/1.csv": [
            ORDER_HEADER,
            "",
            " ",
            ORDER_HEADER,
            *(make_order_line() for _ in range(150)),
        ],
        "orders/2.csv": [ORDER_HEADER + ",channel", make_order_line(), ""],
        "orders/3.csv": [ORDER_HEADER],
        "orders/4.csv": [
            ORDER_HEADER,
            '"' + 'x"",' * 20_000 + '",c,s,2017-05-01 10:00:00,,,,',
        ],
        "orders/5.csv": [
            "order_channel,," + ORDER_HEADER,
            *(f"{text},x,{make_order_line()}" for text in texts),
        ],
        "orders/6.csv": [ORDER_HEADER + ",order_id", make_order_line() + ",o2"],
        "products/1.csv": [
            "product_id,size,Size,code",
            "p1,1,1.5,-01",
            '"p1",2,,7',
            ",3,,",
            "p2,4",
            'p",,,',
        ],
        "products/2.csv": ["seen,product_id,line", "2017-05-01 10:00:00,p2,", '"",p4,'],
        "customers/1.csv": ["customer_id,zip", ",1"],
        "numbers.csv": [
            "zip,small,wide,huge,decimal,signed,,time,text",
            '01310,2147483647,2147483648,9223372036854775808,1,-01,,"2017-05-01 10:00:00",1.',
            '"99",-2147483648,-9223372036854775808,1,00.5,-0,"",,+1',
            "too,few",
        ],
        "blank_header.csv": ["", "1", "٣"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, ("orders/headless.csv", 2, make_order_line())]
