import pytest

from smeltery.sources import deliveries
from tests.builders import account, at, make_status_feed
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "scanned_separately", [8, 1], ids=["scanned separately", "sorted into folders"]
)
def test_deliveries_are_ordered_by_landing_time_with_microsecond_precision(
    spark, monkeypatch, scanned_separately
):
    monkeypatch.setattr(deliveries, "SCANNED_SEPARATELY", scanned_separately)
    landing_times = ["2017-10-15 00:30:00", "2017-10-15 00:30:00.000001", "2017-12-01"]
    batches = [
        (at(time), [account(None, "active", time), account(1, None, time)])
        for time in landing_times
    ]
    reversed_df = make_status_feed(
        spark, *(row for _, rows in reversed(batches) for row in rows)
    )
    actual = deliveries.split_by_landing_time(reversed_df)
    assert [(time, collect_sorted_rows(df)) for time, df in actual.items()] == batches
