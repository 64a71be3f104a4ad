from pyspark.sql.functions import col

from smeltery.schemas import STATUS_FEED
from smeltery.tables import latest_rows
from smeltery.tables.latest_rows import LatestRows
from tests.builders import account, make_status_feed
from tests.comparing import collect_sorted_rows


def test_small_batch_does_not_rewrite_existing_rows(spark, table):
    state = LatestRows(table, STATUS_FEED)
    state.add(
        make_status_feed(
            spark,
            *(account(client, "active", "2017-06-01") for client in range(20_000)),
        )
    )
    state.add(
        make_status_feed(
            spark,
            *(
                account(client, "closed", "2017-06-02")
                for client in range(0, 20_000, 1000)
            ),
        )
    )
    removed_df, added_df = table.read_differing_files(0, 1)
    assert (removed_df.count(), added_df.count()) == (0, 20)
    lookup_keys_df = spark.range(2).select(col("id").alias("client_id"))
    assert collect_sorted_rows(state.of(lookup_keys_df), "client_id", "status") == [
        (0, "closed"),
        (1, "active"),
    ]


def test_superseded_rows_are_dropped_when_table_size_doubles(spark, table, monkeypatch):
    monkeypatch.setattr(latest_rows, "COMPACT_EVERY", 1)
    state = LatestRows(table, STATUS_FEED)
    row_counts = []
    for day in (2, 4, 1, 3):
        state.add(
            make_status_feed(spark, account(1, f"of day {day}", f"2017-06-0{day}"))
        )
        state.tidy()
        row_counts.append(table.snapshot().table_rows)
    assert row_counts == [1, 2, 1, 2]
    assert collect_sorted_rows(
        state.of(table.read().select("client_id")), "status"
    ) == [("of day 4",)]
