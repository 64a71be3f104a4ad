import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from smeltery.operators.ranking import (
    rank_within,
    read_with_positions,
    with_running_total,
    write_sorted,
)
from smeltery.session import setting
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows, sort_rows


@pytest.fixture(autouse=True)
def many_files(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


def test_output_is_globally_sorted_in_filename_order(spark, tmp_path):
    rng = random.Random(1)
    keys = list(
        {"".join(rng.choices("aB1 é", k=rng.randint(0, 5))) for _ in range(500)}
    )
    df = create_typed_df(spark, [(key,) for key in keys], "key string")
    path = tmp_path / "sorted"
    write_sorted(df, ["key"], str(path), files=12)

    files = sorted(path.glob("*.parquet"))
    assert len(files) == 12
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == sorted(keys)
    positions = read_with_positions(spark, str(path), df.schema, "position")
    assert collect_sorted_rows(positions, "position", "key") == list(
        enumerate(sorted(keys), 1)
    )


def test_ranks_continue_across_files_including_null_group(spark):
    sizes = {None: 40, "hot": 300, "single": 1}
    rows = [(group, value) for group, size in sizes.items() for value in range(size)]
    ranked_df = rank_within(
        create_typed_df(spark, rows, "name string, value int"), "name", [desc("value")]
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(
        (group, value, sizes[group] - value) for group, value in rows
    )


def test_running_totals_continue_across_files(spark):
    amounts = random.Random(1).choices(range(-5, 50), k=200)
    df = create_typed_df(spark, enumerate(amounts), "key int, amount int")
    totals = with_running_total(df, ["key"], "amount")
    expected = [
        (position, total, sum(amounts))
        for position, total in enumerate(accumulate(amounts), 1)
    ]
    assert (
        collect_sorted_rows(totals, "position", "running_total", "grand_total")
        == expected
    )


def test_rejects_file_count_above_filename_ordering_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="at most 100000 files"):
        write_sorted(spark.range(1), ["id"], str(tmp_path / "sorted"), files=100_001)
