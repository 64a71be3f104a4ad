import json

import pyarrow.parquet as pq
import pytest

from smeltery.cli import main
from smeltery.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.archives import ORDER_HEADER
from tests.builders import customer, item, write_landing_csv, order, product


@pytest.fixture
def status_of(spark, lake):
    return lambda *args: main(["--lake", lake.root, *map(str, args)], spark)


@pytest.fixture
def output_of(status_of, capsys):
    def run_cli(*args):
        assert status_of(*args) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def result_of(output_of):
    return lambda *args: json.loads(output_of(*args))


@pytest.fixture
def landed(inbox):
    write_landing_csv(inbox, ORDERS, [order("o1"), order("o2", "2017-05-02")])
    write_landing_csv(inbox, ORDER_ITEMS, [item("o1", 1), item("o1", 2), item("o2")])
    write_landing_csv(inbox, CUSTOMERS, [customer("c1")])
    write_landing_csv(inbox, PRODUCTS, [product("p1")], file="catalogue.csv")
    return [inbox, "--file", "products=catalogue.csv", "--single-line"]


def test_individual_jobs_run_from_landing_to_gold(result_of, landed, tmp_path):
    assert result_of("ingest-orders", *landed)["rows"] == 1
    assert (
        result_of("ingest-orders", *landed, "--day", "2017-07-01")["outcome"]
        == "skipped"
    )
    assert result_of("cleanse-orders")["rows"] == 1
    for source in (ORDER_ITEMS, CUSTOMERS, PRODUCTS):
        ingest_result = result_of("ingest-table", *landed, source.name)
        assert (
            result_of("cleanse-table", source.name, ",".join(source.keys))
            == ingest_result
        )
    assert result_of("model-fact") == {
        "outcome": "written",
        "rows": 2,
        "version": 0,
        "quarantined_rows": 0,
    }
    assert result_of("model-dimensions")["dim_products"]["rows"] == 1
    assert result_of("remove-deleted-facts")["rows"] == 0
    export_result = result_of("export-orders", tmp_path / "export")
    assert export_result["rows"] == pq.read_table(tmp_path / "export").num_rows == 1


def test_pipelines_run_from_landing_to_gold(result_of, status_of, landed):
    assert result_of("backfill", *landed, "--last-day", "2017-05-01")["days"] == [
        "2017-05-01"
    ]
    assert result_of("catch-up", *landed, "2017-05-02")["days"] == ["2017-05-02"]
    assert status_of("refresh-star") == 1
    assert [
        report["silver_rows"] for report in result_of("refresh-exports", *landed)
    ] == [1, 1, 3]
    assert result_of("refresh-star")["fact_sales"]["rows"] == 3
    assert result_of("run-all", *landed)["gold/fact_sales"]["outcome"] == "merged"


def test_table_inspection_and_maintenance_commands(
    result_of, output_of, status_of, small_dir
):
    assert [merge["version"] for merge in result_of("merge-accounts", small_dir)] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert "client_name" in output_of(
        "show", "silver/accounts", "--version", 0, "--order-by", "client_id"
    )
    assert result_of("restore", "silver/accounts", 0) == {"version": 5}
    assert "RESTORE" in output_of("history", "silver/accounts")
    assert result_of("compact", "silver/accounts")["files"] == 1
    assert len(result_of("expire", "silver/accounts", 1)) >= 4
    assert status_of("show", "silver/accounts", "--version", 1) == 1


def test_streaming_and_line_based_order_ingestion(result_of, inbox, lake):
    # The truncated CSV lines are synthetic test data.
    (inbox / "orders").mkdir()
    assert result_of("stream-orders", inbox) == {}
    write_landing_csv(
        inbox,
        ORDERS,
        [order("o1"), order("o1"), "o2,c1,created,2017-05-01 10:00:00"],
        file="orders/1.csv",
    )
    assert result_of("stream-orders", inbox) == {"bronze": 2, "silver": 1}
    assert lake.quarantine("streamed_orders").read().first().reason == "malformed"

    (inbox / "orders.csv").write_text(f"{ORDER_HEADER}\no1,c1,cre\n")
    assert result_of("ingest-lines", inbox / "orders.csv")[1] == {"field_count": 1}


def test_query_runs_without_lake_option(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "reports.daily_sales",
                small_dir,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert "trailing_value" in pq.read_table(tmp_path / "out").column_names


def test_failed_job_exits_with_code_1_and_reports_error(status_of, inbox, capsys):
    assert status_of("ingest-table", inbox, "customers") == 1
    assert "customers" in capsys.readouterr().err
    assert status_of("refresh-exports", inbox) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        "model-fact",
        "--lake lake",
        "--lake lake cleanse-table customers",
        "--lake lake cleanse-orders --day 01/05/2017",
        "--lake lake ingest-orders inbox --file orders",
        "query reports.no_such_report archive",
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_onboards_and_publishes_new_source(inbox, tmp_path, result_of, status_of):
    (inbox / "sellers").mkdir()
    (inbox / "sellers" / "a.csv").write_text("id,zip\n1,01310\n1,99\n")
    assert result_of("onboard", inbox, "sellers", "id")["silver"]["rows"] == 1
    assert result_of("publish", "silver/sellers", tmp_path / "plain")["rows"] == 1
    assert pq.read_table(tmp_path / "plain")["zip"].to_pylist() == ["99"]
    assert status_of("publish", "silver/sellers", tmp_path / "plain") == 1
    assert status_of("onboard", inbox, "missing", "id") == 1


def test_delete_preserves_star_schema_snapshot_of_earlier_run(
    inbox, output_of, result_of
):
    write_landing_csv(
        inbox,
        ORDERS,
        [order("o1"), order("o1", landed="2017-07-01", status="canceled")],
    )
    for source, row in (
        (ORDER_ITEMS, item("o1")),
        (CUSTOMERS, customer("c1")),
        (PRODUCTS, product("p1")),
    ):
        write_landing_csv(inbox, source, [row])
    assert result_of("run-delivery", inbox, "2017-06-01")["fact_sales"] == 0
    changes = result_of("apply-order-feed", inbox, "order_status = 'canceled'")
    assert changes["gold/fact_sales"]["deleted_rows"] == 1
    assert "Varn" in output_of("show-star", "2017-08-01")
