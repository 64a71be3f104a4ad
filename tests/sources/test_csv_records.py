"""Tests for multiline CSV records. All inputs, including malformed files, are synthetic."""

import csv
import random
from uuid import uuid4

import pytest
from pyspark.sql.functions import concat_ws, isnull, substring

from smeltery.schemas import CUSTOMERS
from smeltery.session import setting
from smeltery.sources import csv_records
from smeltery.sources.landing import MALFORMED_RECORD, SOURCE_FILE
from tests.comparing import collect_sorted_rows, sort_rows
from tests.functions.test_csv_text import reference_split_csv_line

COLUMNS = CUSTOMERS.schema.names[:-1]


@pytest.fixture(autouse=True)
def files_are_split(spark, inbox, monkeypatch):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 5)
    (inbox / "customers").mkdir()
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        yield


@pytest.fixture(params=["batch", "stream"])
def read(request, spark, landing):
    """Return a batch or streaming reader. Streaming does not split files but must yield the same records."""

    def read_stream():
        query_name = f"records_{uuid4().hex}"
        writer = landing.stream(CUSTOMERS).writeStream.format("memory")
        writer.queryName(query_name).trigger(
            availableNow=True
        ).start().awaitTermination()
        return spark.table(query_name)

    return (
        read_stream if request.param == "stream" else lambda: landing.records(CUSTOMERS)
    )


def write_landing_lines(inbox, file_name, lines):
    (inbox / "customers" / file_name).write_text("\n".join([",".join(COLUMNS), *lines]))


def reference_multiline_records(lines):
    odd_quote_indices = [
        index for index, line in enumerate(lines) if line.count('"') % 2
    ]
    while len(odd_quote_indices) > 1:
        fields = (
            reference_split_csv_line(
                "\n".join(lines[odd_quote_indices[0] : odd_quote_indices[1] + 1])
            )
            or []
        )
        if len(fields) == len(COLUMNS):
            yield [field or None for field in fields]
        odd_quote_indices = odd_quote_indices[2 if len(fields) == len(COLUMNS) else 1 :]


def test_records_are_reassembled_across_file_splits(inbox, read):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a,"\n\r ', k=rng.randint(1, 6))) for _ in range(500)]
    rows = [rng.choices(texts, k=len(COLUMNS)) for _ in range(1000)]
    rows.insert(500, ["across\nseveral\n\npieces" * 1200, *"abcd"])
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        with open(
            inbox / "customers" / name, "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows([COLUMNS, *rows])

    assert collect_sorted_rows(read(), MALFORMED_RECORD, *COLUMNS) == sort_rows(
        [None, *row] for row in rows * 2
    )


def test_unclosed_quote_does_not_consume_valid_lines(inbox, read):
    truncated = 'c2,b,1,Varn,"Z'
    write_landing_lines(
        inbox,
        "a.csv",
        ['c1,b,1,5" disk,ZH', truncated, "c3,b,1,Varn,ZH", 'c4,b,1,"Upper', 'Varn",ZH'],
    )
    write_landing_lines(inbox, "b.csv", [truncated, *["single,b,1,Varn,ZH"] * 1000])
    write_landing_lines(
        inbox, "c.csv", [truncated, *['double,b,1,"Upper', 'Varn",ZH'] * 100]
    )
    write_landing_lines(inbox, "d.csv", ['long,b,1,"', *["x,,,,"] * 11_000, '",ZH'])

    counts_df = (
        read()
        .groupBy(substring(SOURCE_FILE, -5, 1), "customer_id", MALFORMED_RECORD)
        .count()
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        [("a", "c1", None, 1), ("a", "c3", None, 1), ("a", "c4", None, 1)]
        + [
            ("b", "single", None, 1000),
            ("c", "double", None, 100),
            ("d", "long", None, 1),
        ]
        + [(file, None, truncated, 1) for file in "abc"]
    )


def test_truncated_lines_are_not_merged_into_invalid_record(inbox, read):
    truncated_lines = ['c1,b,1,Varn,"Z', 'c3,b,1,"Va']
    write_landing_lines(
        inbox, "a.csv", [truncated_lines[0], "c2,b,1,Varn,ZH", truncated_lines[1]]
    )
    expected = [("c2", None), *((None, line) for line in truncated_lines)]
    assert collect_sorted_rows(read(), "customer_id", MALFORMED_RECORD) == sort_rows(
        expected
    )


def test_reassembly_of_random_fragments_matches_sequential_parser(inbox, read):
    fragments = [
        'a,b,"c',
        'c",d,e',
        '",",",d,"',
        'a,b,c,"',
        '"',
        '",e',
        "plain",
        '""',
        'x","y',
        '"q",b,c,d,e',
    ]
    lines = random.Random(1).choices(fragments, k=3000)
    write_landing_lines(inbox, "a.csv", lines)
    multiline_df = read().filter(
        isnull(MALFORMED_RECORD) & concat_ws("", *COLUMNS).contains("\n")
    )
    assert collect_sorted_rows(multiline_df, *COLUMNS) == sort_rows(
        reference_multiline_records(lines)
    )
