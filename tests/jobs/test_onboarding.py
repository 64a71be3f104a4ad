"""Tests for source onboarding. The malformed CSV files are synthetic."""

import pytest

from smeltery.errors import EmptyInputError
from smeltery.jobs.onboarding import describe_columns, onboard_source
from tests.builders import csv_lines
from tests.comparing import collect_sorted_rows

FILES = {
    "sellers/1.csv": ["id,zip,share,line", "1,-05,1,", "2,7,2,", ",7,3,", "cut"],
    "sellers/2.csv": [
        "share,Share,,id",
        '0.5,2017-05-01 10:00:00,5000000000,"1"',
        'bad"quote,,,3',
    ],
    "sellers/keyless.csv": ["zip,other", "1,2"],
    "sellers/twice.csv": ["id,id", "4,4"],
    "sellers_old/1.csv": ["id", "x"],
}


def test_unions_columns_by_name_and_keeps_last_row_per_key(spark, lake):
    result = onboard_source(lake, csv_lines(spark, FILES), "sellers", ["id"], "shops")
    assert (result.bronze.rows, result.silver.rows, result.quarantined_rows) == (
        4,
        2,
        4,
    )
    assert collect_sorted_rows(describe_columns(lake, result)) == [
        ("shops", "", "bigint", 2, 1, 5e9),
        ("shops", "Share", "timestamp", 2, 1, None),
        ("shops", "id", "int", 2, 2, 3.0),
        ("shops", "line", "string", 2, 0, None),
        ("shops", "share", "double", 2, 2, 2.5),
        ("shops", "zip", "string", 2, 1, None),
    ]


@pytest.mark.parametrize("lines", [[], ["id,zip", "cut"], ["id,zip", ",1"]])
def test_batch_without_valid_rows_fails_and_leaves_silver_unchanged(spark, lake, lines):
    onboard_source(
        lake, csv_lines(spark, {"sellers/1.csv": ["id", "1"]}), "sellers", ["id"]
    )
    with pytest.raises(EmptyInputError):
        onboard_source(
            lake, csv_lines(spark, {"sellers/2.csv": lines}), "sellers", ["id"]
        )
    assert lake.silver("sellers").snapshot().version == 0
