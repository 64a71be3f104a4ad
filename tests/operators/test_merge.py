from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.operators.merge import (
    ACTION,
    CHANGED,
    INSERTED,
    RETAINED,
    REJECTED,
    UNCHANGED,
    ambiguous_rows,
    merge_few_rows,
    merge_rows,
    merge_unique_rows,
)
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows, sort_rows

SCHEMA = "key int, value string"

GENERAL_MERGE_FUNCTIONS = [
    pytest.param(merge_rows, id="any"),
    pytest.param(partial(merge_few_rows, merge=merge_rows), id="any, few"),
]
UNIQUE_KEY_MERGE_FUNCTIONS = [
    pytest.param(merge_unique_rows, id="unique"),
    pytest.param(partial(merge_few_rows, merge=merge_unique_rows), id="unique, few"),
]

ROW = st.tuples(st.none() | st.integers(0, 15), st.sampled_from(["a", "b", None]))
ROWS = st.lists(ROW, min_size=8, max_size=20)
UNIQUE_ROWS = st.lists(ROW, min_size=5, max_size=12, unique_by=lambda row: row[0])


def merged(spark, merge, target, source):
    return collect_sorted_rows(
        merge(
            create_typed_df(spark, target, SCHEMA),
            create_typed_df(spark, source, SCHEMA),
            ["key"],
        )
    )


def reference_merge(target, source):
    def find_matches(key, rows):
        return [value for row_key, value in rows if key is not None and row_key == key]

    result = []
    for key, value in target:
        source_values = find_matches(key, source)
        if len(source_values) == 1:
            result.append(
                (
                    key,
                    source_values[0],
                    UNCHANGED if source_values[0] == value else CHANGED,
                )
            )
        else:
            result.append((key, value, RETAINED))
    for key, value in source:
        if not find_matches(key, target):
            result.append((key, value, INSERTED))
        elif len(find_matches(key, source)) > 1:
            result.append((key, value, REJECTED))
    return sort_rows(result)


@pytest.mark.parametrize("merge", GENERAL_MERGE_FUNCTIONS + UNIQUE_KEY_MERGE_FUNCTIONS)
def test_matched_rows_are_overwritten_and_null_keys_never_match(spark, merge):
    target = [(1, "old"), (2, "same"), (3, "old"), (None, "stored")]
    source = [(1, None), (2, "same"), (4, "new"), (None, "offered")]
    assert merged(spark, merge, target, source) == [
        (None, "offered", INSERTED),
        (None, "stored", RETAINED),
        (1, None, CHANGED),
        (2, "same", UNCHANGED),
        (3, "old", RETAINED),
        (4, "new", INSERTED),
    ]


@pytest.mark.parametrize("merge", GENERAL_MERGE_FUNCTIONS)
def test_duplicate_keys_do_not_cause_join_fanout(spark, merge):
    target = [(1, "t1"), (1, "t2"), (2, "t3"), (2, "t4")]
    source = [(1, "s"), (2, "x"), (2, "x"), (9, "p"), (9, "q")]
    assert merged(spark, merge, target, source) == [
        (1, "s", CHANGED),
        (1, "s", CHANGED),
        (2, "t3", RETAINED),
        (2, "t4", RETAINED),
        (2, "x", REJECTED),
        (2, "x", REJECTED),
        (9, "p", INSERTED),
        (9, "q", INSERTED),
    ]


@pytest.mark.parametrize("merge", GENERAL_MERGE_FUNCTIONS)
@given(target=ROWS, source=ROWS)
def test_general_merge_matches_reference(spark, merge, target, source):
    assert merged(spark, merge, target, source) == reference_merge(target, source)


@given(target=ROWS, source=ROWS)
def test_ambiguous_rows_returns_rows_rejected_by_merge(spark, target, source):
    rejected = [
        (key, value)
        for key, value, action in reference_merge(target, source)
        if action == REJECTED
    ]
    assert merged(spark, ambiguous_rows, target, source) == rejected


@pytest.mark.parametrize("merge", UNIQUE_KEY_MERGE_FUNCTIONS)
@given(target=UNIQUE_ROWS, source=UNIQUE_ROWS)
def test_unique_key_merge_matches_reference(spark, merge, target, source):
    assert merged(spark, merge, target, source) == reference_merge(target, source)


@pytest.mark.parametrize("merge", UNIQUE_KEY_MERGE_FUNCTIONS)
def test_unique_key_merge_detects_duplicate_source_keys(spark, merge):
    actions = [
        action for *_, action in merged(spark, merge, [(1, "t")], [(1, "a"), (1, "b")])
    ]
    assert REJECTED in actions


@pytest.mark.parametrize("merge", GENERAL_MERGE_FUNCTIONS + UNIQUE_KEY_MERGE_FUNCTIONS)
def test_composite_key_must_match_on_all_columns(spark, merge):
    schema = "value string, first int, second int"
    target = create_typed_df(spark, [("a", 1, 1), ("b", 1, None)], schema)
    source = create_typed_df(spark, [("c", 1, 1), ("d", 1, None), ("e", 1, 2)], schema)
    assert collect_sorted_rows(merge(target, source, ["first", "second"])) == [
        ("b", 1, None, RETAINED),
        ("c", 1, 1, CHANGED),
        ("d", 1, None, INSERTED),
        ("e", 1, 2, INSERTED),
    ]


@pytest.mark.parametrize("merge", GENERAL_MERGE_FUNCTIONS + UNIQUE_KEY_MERGE_FUNCTIONS)
def test_merges_key_only_tables(spark, merge):
    result_df = merge(spark.range(2), spark.range(1, 3), ["id"])
    assert collect_sorted_rows(result_df) == [
        (0, RETAINED),
        (1, UNCHANGED),
        (2, INSERTED),
    ]


def test_recency_merge_updates_only_when_source_row_ranks_higher(spark):
    schema = "key int, value string, version int"
    target = create_typed_df(spark, [(key, "m", 5) for key in range(4)], schema)
    source = create_typed_df(
        spark, [(0, "z", 4), (1, "a", 6), (2, "z", 5), (3, None, 5)], schema
    )
    result_df = merge_unique_rows(target, source, ["key"], recency=["version"]).drop(
        ACTION
    )
    assert collect_sorted_rows(result_df) == [
        (0, "m", 5),
        (1, "a", 6),
        (2, "z", 5),
        (3, "m", 5),
    ]
