"""Tests for line-based CSV parsing. All inputs, including malformed files, are synthetic."""

from pyspark.sql.functions import isnull, substring_index
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampNTZType

from smeltery.session import setting
from smeltery.sources.csv_lines import parse_lines, read_lines
from tests.comparing import collect_sorted_rows

SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("size", IntegerType())
    .add("seen", TimestampNTZType())
)


def test_line_numbers_are_consecutive_across_file_splits(spark, inbox):
    files = {
        "long.csv": ["x" * (number % 70) for number in range(1, 3000)],
        "short.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (inbox / name).write_text("\n".join(lines) + "\n")

    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        lines = read_lines(spark, str(inbox)).withColumn(
            "file_name", substring_index("file_name", "/", -1)
        )
    expected = [
        (name, number, line)
        for name, text in files.items()
        for number, line in enumerate(text, 1)
    ]
    assert collect_sorted_rows(lines) == expected


def test_each_malformed_line_gets_a_reason_without_affecting_other_lines(spark, inbox):
    expected_reasons = {
        '"never closed,1,': "bad_quoting",
        '"a,""b""",1,2017-05-01 10:00:00': None,
        "a;1;": "field_count",
        "a,1,01/05/2017 10:00:00": "bad_timestamp",
        "a,one,": "bad_value",
        ',"",': None,
    }
    (inbox / "good.csv").write_text(
        "\n".join(["name,size,seen", "", *expected_reasons])
    )
    (inbox / "swapped.csv").write_text("size,name,seen\n1,1,\n")
    parsed_df = parse_lines(read_lines(spark, str(inbox)), SCHEMA)
    assert dict(
        collect_sorted_rows(parsed_df, "line", "reason")
    ) == expected_reasons | {"1,1,": "bad_header"}
    assert collect_sorted_rows(parsed_df.filter(isnull("reason")), "name", "size") == [
        (None, None),
        ('a,"b"', 1),
    ]
