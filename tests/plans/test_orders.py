from datetime import date

import pytest

from smeltery import Lake
from smeltery.functions.days import days_between
from smeltery.jobs.bronze import ingest_orders_day
from smeltery.jobs.silver import cleanse_orders_day
from smeltery.plans import orders as orders_flow
from smeltery.plans.orders import backfill_orders, catch_up_orders
from smeltery.plans.run_log import SILVER_ORDERS, RunLog, get_completed_days
from smeltery.schemas import ORDERS
from tests.builders import write_landing_csv, order
from tests.comparing import collect_sorted_rows

DAYS = days_between("2017-05-01", "2017-05-03")


@pytest.fixture(autouse=True)
def landed_orders(inbox):
    backdated_rows = [
        order("moved", "2017-05-03", landed="2017-06-01"),
        order("moved", landed="2017-06-02"),
    ]
    other_rows = [
        order("too early", "2017-04-30"),
        order("o1"),
        order("o3", "2017-05-03"),
    ]
    write_landing_csv(inbox, ORDERS, backdated_rows + other_rows)


def silver_orders(lake):
    return collect_sorted_rows(lake.silver("orders").read(), *ORDERS.schema.names)


def test_backfill_matches_daily_runs_with_single_merge(spark, tmp_path, lake, landing):
    daily_lake = Lake(spark, tmp_path / "daily")
    for day in DAYS:
        ingest_orders_day(daily_lake, landing, day)
        cleanse_orders_day(daily_lake, day)

    run = backfill_orders(lake, landing)
    assert (run.days, run.bronze.rows, run.silver.rows, run.silver.version) == (
        DAYS,
        4,
        3,
        0,
    )
    assert silver_orders(lake) == silver_orders(daily_lake)
    assert get_completed_days(RunLog(lake).attempts(), SILVER_ORDERS) == DAYS


def test_catch_up_skips_completed_days(lake, landing):
    backfill_orders(lake, landing, "2017-05-01", "2017-05-02")
    assert catch_up_orders(lake, landing, DAYS[0], DAYS[-1]).days == [date(2017, 5, 3)]
    assert catch_up_orders(lake, landing, DAYS[0], DAYS[-1]).days == []
    assert lake.silver("orders").snapshot().version == 1


def test_catch_up_retries_failed_merge_without_duplicates(lake, landing, monkeypatch):
    def fail(lake, days):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(orders_flow, "cleanse_orders", fail)
        catch_up_orders(lake, landing, DAYS[0], DAYS[-1])
    assert catch_up_orders(lake, landing, DAYS[0], DAYS[-1]).days == DAYS
    assert lake.bronze("orders").read().count() == 4


def test_misdated_order_is_loaded_without_marking_future_days_complete(
    lake, inbox, landing
):
    write_landing_csv(
        inbox, ORDERS, [order("o3", "2017-05-03"), order("misdated", "9999-12-31")]
    )
    assert backfill_orders(lake, landing).silver.rows == 2
    assert get_completed_days(RunLog(lake).attempts(), SILVER_ORDERS) == DAYS


@pytest.mark.parametrize(
    "days", [("May 1", None), (DAYS[0], "2017-13-01"), (DAYS[1], DAYS[0])]
)
def test_invalid_date_range_is_rejected_before_writing(lake, landing, days):
    with pytest.raises(ValueError):
        backfill_orders(lake, landing, *days)
    assert not lake.bronze("orders").exists()
