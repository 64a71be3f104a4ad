import math

from hypothesis import given
from hypothesis import strategies as st

from smeltery.operators.dedup import drop_null_keys, latest_per_key
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows, sort_rows

SCHEMA = "key string, number int, text string, amount double, version int"

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "a ", "", None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from(["", "z", "～", "\U0001f600", None]),
        st.sampled_from([-1.5, 2.0, None]),
        st.integers(1, 2),
    ),
    min_size=30,
    max_size=60,
)


def reference_latest_rows(rows):
    ranked = sort_rows((row[4], *row) for row in rows if None not in row[:2])
    return sort_rows({row[1:3]: row[1:] for row in ranked}.values())


@given(rows=ROWS, partitions=st.integers(1, 4))
def test_latest_per_key_matches_reference_regardless_of_partitioning(
    spark, rows, partitions
):
    df = create_typed_df(spark, rows, SCHEMA).repartition(partitions)
    assert collect_sorted_rows(
        latest_per_key(df, ["key", "number"], ["version"])
    ) == reference_latest_rows(rows)


@given(rows=ROWS)
def test_column_projection_does_not_change_selected_row(spark, rows):
    projected_df = latest_per_key(
        create_typed_df(spark, rows, SCHEMA), ["key", "number"], ["version"], ["amount"]
    )
    assert collect_sorted_rows(projected_df) == [
        (key, number, amount)
        for key, number, _, amount, _ in reference_latest_rows(rows)
    ]


def test_nan_ranks_above_all_other_values(spark):
    df = create_typed_df(
        spark, [(1, math.inf), (1, math.nan), (1, None)], "key int, amount double"
    )
    assert math.isnan(latest_per_key(df, ["key"], []).first().amount)


def test_deduplicates_key_only_table(spark):
    assert collect_sorted_rows(
        latest_per_key(
            create_typed_df(spark, [(1,), (1,), (None,)], "key int"), ["key"], []
        )
    ) == [(1,)]


def test_drop_null_keys_drops_nan_but_keeps_empty_string(spark):
    keys = [("", 1.0), ("a", math.nan), ("a", None), (None, 1.0)]
    df = create_typed_df(spark, keys, "text string, size double")
    assert collect_sorted_rows(drop_null_keys(df, ["text", "size"])) == [("", 1.0)]
