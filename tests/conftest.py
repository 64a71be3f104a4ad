import os
from functools import partial

import pytest
from hypothesis import HealthCheck, settings

from smeltery import CsvLanding, Lake, VersionedTable, build_session
from smeltery.operators import joins
from smeltery.session import run_concurrently, setting
from smeltery.tables import rewrites
from smeltery.tables.scratch import pinned
from tests.archives import generate_edge_case_tables, write_archive
from tests.comparing import get_physical_plan

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        # DST skipped midnight on 2017-10-15 in this zone, exposing any time zone conversion of naive timestamps.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table")


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Capture the physical plans that merges use for change detection, with broadcast joins disabled."""
    plans = []

    def capture_plan(df, purpose):
        if purpose == "changes":
            plans.append(get_physical_plan(df))
        return pinned(df, purpose)

    monkeypatch.setattr(rewrites, "pinned", capture_plan)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield plans


@pytest.fixture
def inbox(tmp_path):
    """Create the landing directory for input files."""
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def landing(spark, inbox):
    return CsvLanding(spark, inbox)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def on_every_archive(spark, sample_dir, odd_dir, empty_dir):
    """Run a check concurrently on the realistic, edge-case and empty archives."""

    def run(check):
        def check_archive(data_dir):
            try:
                check(data_dir)
            except Exception as error:
                error.add_note(f"on the archive {data_dir}")
                raise

        run_concurrently(
            spark,
            [partial(check_archive, path) for path in (sample_dir, odd_dir, empty_dir)],
        )

    return run
