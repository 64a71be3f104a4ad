import pytest

from smeltery.plans.star_runs import StarRun, read_star_as_of, run_delivery
from smeltery.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.builders import at, customer, item, write_landing_csv, order, product
from tests.comparing import collect_sorted_rows

MAY = "2017-05-20"
JUNE = "2017-06-01"
JULY = "2017-07-01"


def test_star_can_be_read_as_of_each_run(lake, inbox, landing):
    write_landing_csv(inbox, ORDERS, [order("o1"), order("o2", landed=JULY)])
    item_rows = [
        item("o1", landed=MAY),
        item("o1"),
        item("o2"),
        item("o2", price=7.0, landed=JULY),
    ]
    write_landing_csv(inbox, ORDER_ITEMS, item_rows)
    write_landing_csv(
        inbox,
        CUSTOMERS,
        [customer("c1", landed=MAY), customer("c1", state="BE", landed=JULY)],
    )
    write_landing_csv(inbox, PRODUCTS, [product("p1", landed=JULY)])

    runs = [run_delivery(lake, landing, at(day)) for day in (MAY, JUNE, JULY, JULY)]
    assert runs[:2] == [StarRun(at(MAY), None, None, None), StarRun(at(JUNE), 0, 0, 0)]
    assert runs[2] == runs[3] == StarRun(at(JULY), 1, 1, 1)
    with pytest.raises(ValueError, match="already been run"):
        run_delivery(lake, landing, at(JUNE))

    def collect_star_as_of(day):
        return collect_sorted_rows(
            read_star_as_of(lake, at(day)),
            "order_id",
            "product_value",
            "state",
            "category",
        )

    assert collect_star_as_of("2017-01-01") == collect_star_as_of(MAY) == []
    assert collect_star_as_of("2017-06-15") == [("o1", 10.0, "ZH", None)]
    assert collect_star_as_of(JULY) == [
        ("o1", 10.0, "BE", "toys"),
        ("o2", 7.0, "BE", "toys"),
    ]
