from datetime import date, datetime

import pytest

from smeltery.functions.days import (
    calendar,
    days_between,
    hour_start,
    on_days,
    parse_day,
    timestamp_ntz_literal,
)
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "day", ["2017-5-1", "20170501", "2017-02-30", "2017-05-01 ", "", None, datetime.min]
)
def test_parse_day_rejects_malformed_dates(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_days_between_is_inclusive():
    days = days_between("2016-02-28", "2016-03-01")
    assert days == [date(2016, 2, 28), date(2016, 2, 29), date(2016, 3, 1)]


def test_days_between_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the first day"):
        days_between("2017-05-02", "2017-05-01")


@pytest.mark.parametrize("numbers", [[], [2], [2, 3, 4], [2, 2, 4]])
def test_on_days_selects_exactly_the_given_days(spark, numbers):
    days = [date(2017, 5, day_of_month) for day_of_month in numbers]
    filtered_df = calendar(spark, "2017-05-01", "2017-05-06", "day").filter(
        on_days("day", days)
    )
    assert collect_sorted_rows(filtered_df) == [(day,) for day in sorted(set(days))]


def test_hour_start_is_unaffected_by_dst_gap(spark):
    hour_df = spark.range(1).select(
        hour_start(timestamp_ntz_literal("2017-10-15 00:30:00"))
    )
    assert collect_sorted_rows(hour_df) == [(datetime(2017, 10, 15),)]
