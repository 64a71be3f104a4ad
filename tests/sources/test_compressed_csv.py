from smeltery.schemas import ORDERS
from smeltery.sources import csv_files
from smeltery.sources.landing import filter_well_formed
from tests.builders import order, orders
from tests.comparing import collect_sorted_rows


def test_compressed_files_respect_row_limit_and_round_trip(
    spark, inbox, landing, monkeypatch
):
    monkeypatch.setattr(csv_files, "COMPRESSED_FILE_ROWS", 2)
    # Synthetic statuses exercise quoting and multiline fields.
    statuses = ["plain", 'a "quoted", one', "two\nlines", None, "three\r\nshort\nlines"]
    rows = [order(f"o{index}", status=status) for index, status in enumerate(statuses)]
    csv_files.write_csv(
        orders(spark, *rows).coalesce(1), str(inbox / ORDERS.name), compressed=True
    )
    assert len(list(inbox.glob("orders/part-*.csv.gz"))) == 3
    assert (
        collect_sorted_rows(filter_well_formed(landing.records(ORDERS), ORDERS)) == rows
    )
