"""Tests for reading and writing CSV files. All inputs, including malformed files, are synthetic."""

import math
import os
from datetime import datetime

from pyspark.sql.functions import isnull, spark_partition_id

from smeltery import CsvLanding
from smeltery.schemas import CUSTOMERS, LANDED_AT, ORDER_ITEMS
from smeltery.session import setting
from smeltery.sources.csv_files import write_csv
from smeltery.sources.inline import create_typed_df
from smeltery.sources.landing import BAD_HEADER, MALFORMED_RECORD
from tests.archives import EDGE_CASE_STRINGS
from tests.builders import customer, item, write_landing_csv
from tests.comparing import collect_sorted_rows, sort_rows

AWKWARD_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    '\\"',
    "#1",
    "null",
    "\\N",
    "\t",
    "a\0b",
    "x" * 100_000,
]


def round_trip(spark, inbox, source, rows):
    write_csv(create_typed_df(spark, rows, source.schema), str(inbox / source.name))
    records_df = CsvLanding(spark, inbox).records(source)
    return collect_sorted_rows(
        records_df.filter(isnull(MALFORMED_RECORD)), *source.schema.names
    )


def test_strings_round_trip_except_empty_becomes_null(spark, inbox):
    texts = [*EDGE_CASE_STRINGS, *AWKWARD_TEXTS, None]
    landed_at = datetime(2017, 6, 1)
    rows = [(*[text] * 5, landed_at) for text in texts]
    expected = [(*[text or None] * 5, landed_at) for text in texts]
    assert round_trip(spark, inbox, CUSTOMERS, rows) == sort_rows(expected)


def test_numbers_and_timestamps_round_trip_exactly(spark, inbox):
    amounts = [0.1 + 0.2, -0.0, 5e-324, 1.7e308, math.inf, -math.inf, math.nan, None]
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2017, 10, 15, 0, 30, 0, 1),
        None,
    ]
    rows = [
        ("o", -(2**63), "p", "s", ts, amount, amount, ts)
        for amount in amounts
        for ts in timestamps
    ]
    assert sorted(map(repr, round_trip(spark, inbox, ORDER_ITEMS, rows))) == sorted(
        map(repr, rows)
    )


def test_malformed_record_preserves_raw_text(inbox, landing):
    bad_lines = [
        "o2,one,p1,s1,,1.0,1.0,2017-06-01 00:00:00",
        "o3,1",
        "o4,1,p1,s1,,1,5,1.0,2017-06-01 00:00:00",
    ]
    write_landing_csv(inbox, ORDER_ITEMS, [item("o1"), *bad_lines])
    records = collect_sorted_rows(
        landing.records(ORDER_ITEMS), MALFORMED_RECORD, *ORDER_ITEMS.schema.names
    )
    assert [record[0] for record in records] == [None, *bad_lines]


def test_each_file_is_parsed_with_its_own_header(inbox, landing):
    write_landing_csv(inbox, CUSTOMERS, [customer("c1")], file="customers/usual.csv")
    columns = CUSTOMERS.schema.names
    files = {
        "reordered": [
            ["note", *reversed(columns)],
            ["x", *map(str, reversed(customer("c2")))],
        ],
        "lacking": [columns[1:], "abcde"],
        "repeating": [[*columns, "customer_city"], "abcdefg"],
    }
    for name, lines in files.items():
        (inbox / "customers" / f"{name}.csv").write_text(
            "\n".join(map(",".join, lines))
        )
    df = landing.records(CUSTOMERS)
    assert collect_sorted_rows(df.filter(isnull(MALFORMED_RECORD)), *columns) == [
        customer("c1"),
        customer("c2"),
    ]
    assert collect_sorted_rows(df.filter(BAD_HEADER), MALFORMED_RECORD) == [
        ("a,b,c,d,e",),
        ("a,b,c,d,e,f,g",),
    ]


def test_missing_landing_time_defaults_to_file_modification_time(spark, inbox, landing):
    (inbox / "customers.csv").write_text(
        ",".join(CUSTOMERS.schema.names[:-1]) + "\nc1,b1,01310,Varn,ZH\n"
    )
    os.utime(inbox / "customers.csv", (0, 86_400))
    with setting(spark, "spark.sql.session.timeZone", "UTC"):
        assert collect_sorted_rows(
            landing.records(CUSTOMERS), "customer_id", LANDED_AT
        ) == [("c1", datetime(1970, 1, 2))]


def test_source_file_name_can_be_overridden(spark, inbox):
    write_landing_csv(inbox, CUSTOMERS, [customer("c1")], file="shop_people.csv")
    landing = CsvLanding(spark, inbox, files={"customers": "shop_people.csv"})
    assert collect_sorted_rows(landing.records(CUSTOMERS), *CUSTOMERS.schema.names) == [
        customer("c1")
    ]


def test_large_file_is_split_across_partitions(spark, inbox):
    write_landing_csv(
        inbox, CUSTOMERS, [customer(f"c{index}") for index in range(2000)]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        records_df = CsvLanding(spark, inbox).records(CUSTOMERS)
        partition_ids, customer_ids = records_df.select(
            spark_partition_id().alias("task"), "customer_id"
        ).toArrow()
    assert len(set(partition_ids)) > 4
    assert len(set(customer_ids)) == len(customer_ids) == 2000


def test_infers_lossless_schema_for_undeclared_source(inbox, landing):
    lines = [
        "id,zip,share,seen,note",
        "1,01310,1,2017-05-01 10:00:00,",
        "4000000000,99,0.5,,x",
    ]
    (inbox / "sellers.csv").write_text("\n".join(lines))
    types = [
        field.dataType.simpleString() for field in landing.source("sellers").schema
    ]
    assert types == [
        "bigint",
        "string",
        "double",
        "timestamp_ntz",
        "string",
        "timestamp_ntz",
    ]
