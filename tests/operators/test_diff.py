import math

import pytest

from smeltery.operators.diff import compare_by_key
from smeltery.operators.merge import CHANGED, INSERTED, find_changes
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows

SCHEMA = "key int, amount double, stamp string"


@pytest.fixture
def old(spark):
    return create_typed_df(
        spark,
        [(1, 1.0, "x"), (2, None, "x"), (3, math.nan, "x"), (4, 1.0, "x")],
        SCHEMA,
    )


@pytest.fixture
def new(spark):
    return create_typed_df(
        spark,
        [(1, None, "y"), (2, None, "y"), (3, math.nan, "y"), (5, None, "y")],
        SCHEMA,
    )


def test_comparison_is_null_and_nan_safe(old, new):
    changes = collect_sorted_rows(
        compare_by_key(old, new, ["key"], ignore=["stamp"]), "key", "change_type"
    )
    assert changes == [
        (1, "update"),
        (2, None),
        (3, None),
        (4, "delete"),
        (5, "insert"),
    ]


def test_changed_rows_preserve_target_only_columns(old, new):
    changes = find_changes(old, new.drop("stamp"), ["key"], delete_others=False)
    assert collect_sorted_rows(changes) == [
        (1, None, "x", CHANGED),
        (5, None, None, INSERTED),
    ]
