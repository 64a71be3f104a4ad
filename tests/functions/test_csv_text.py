"""All CSV lines in these tests, including the malformed ones, are synthetic."""

from itertools import product

from pyspark.sql.functions import col

from smeltery.functions.csv_text import (
    compatible_type_mask,
    narrowest_type,
    split_fields,
)
from smeltery.sources.inline import create_typed_df


def reference_split_csv_line(line):
    fields, field, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = field + char, "plain"
    return None if state == "quoted" else fields


def apply_to_texts(spark, texts, column_fn):
    df = create_typed_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a," ', repeat=length)
    ]
    assert apply_to_texts(spark, lines, split_fields) == {
        line: reference_split_csv_line(line) for line in lines
    }


def test_split_fields_handles_very_long_line(spark):
    line = '"' + 'x"",' * 200_000 + '",last'
    assert apply_to_texts(spark, [line], split_fields)[line] == [
        'x",' * 200_000,
        "last",
    ]


def test_infers_narrowest_compatible_type(spark):
    expected = {
        "-2147483648": "int",
        "007": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "-0.5": "double",
        "2016-02-29 23:59:59": "timestamp",
        "2017-02-29 10:00:00": "string",
        "1.": "string",
        "1e5": "string",
        " 1": "string",
        "1\n": "string",
        "٣": "string",
    }
    assert (
        apply_to_texts(
            spark, expected, lambda text: narrowest_type(compatible_type_mask(text))
        )
        == expected
    )
