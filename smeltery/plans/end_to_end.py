"""End-to-end pipeline from landed files through bronze and silver to the gold star schema."""

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from smeltery import star
from smeltery.functions.days import Day
from smeltery.jobs.bronze import ingest_full_load, ingest_orders
from smeltery.jobs.gold import refresh_dimension, refresh_fact
from smeltery.jobs.result import JobResult
from smeltery.jobs.silver import cleanse_full_load
from smeltery.plans.orders import DayRange, complete_days
from smeltery.plans.run_log import RunLog
from smeltery.schemas import FULL_LOAD_SOURCES, START_DAY, Source
from smeltery.session import run_concurrently
from smeltery.sources.landing import Landing
from smeltery.tables.folders import Folder
from smeltery.tables.lake import Lake


def build_star(
    lake: Lake,
    landing: Landing,
    first_day: Day = START_DAY,
    last_day: Day | None = None,
    resume: bool = True,
    results: dict[str, JobResult] | None = None,
) -> dict[str, JobResult]:
    """Load the orders for a date range and the three full exports, then refresh gold.

    The four sources are loaded into bronze and silver concurrently, and gold starts once all have succeeded.
    Returns the result for each ``<layer>/<table>``. If a step fails, its error is raised, and the next
    call for the same range resumes from the unfinished steps. Pass ``resume=False`` to start over if files
    that were already loaded have since been corrected. ``results`` is updated in place as steps finish, so
    the caller keeps partial results if a later step fails.
    """
    day_range = DayRange(first_day, last_day)
    run_log = RunLog(lake)
    steps = _StepCheckpoints(
        lake, day_range, resume, {} if results is None else results
    )

    def load_orders() -> None:
        steps.run(
            "bronze/orders", lambda: ingest_orders(lake, landing, day_range.condition())
        )
        steps.run(
            "silver/orders", lambda: complete_days(lake, run_log, day_range.days(lake))
        )

    def load_export(source: Source) -> None:
        steps.run(
            f"bronze/{source.name}",
            lambda: ingest_full_load(lake, landing, source.name),
        )
        steps.run(
            f"silver/{source.name}",
            lambda: cleanse_full_load(lake, source.name, source.keys),
        )

    def load_dimension(dimension: star.Dimension) -> None:
        steps.run(f"gold/{dimension.name}", lambda: refresh_dimension(lake, dimension))

    full_load_jobs = [partial(load_export, source) for source in FULL_LOAD_SOURCES]
    run_concurrently(lake.spark, [load_orders, *full_load_jobs])
    steps.run(f"gold/{star.FACT_SALES}", lambda: refresh_fact(lake))
    run_concurrently(
        lake.spark,
        [partial(load_dimension, dimension) for dimension in star.DIMENSIONS],
    )
    return steps.finish()


class _StepCheckpoints:
    """Tracks the completed steps of the current run for a date range, with one checkpoint file per step.

    A step interrupted before its checkpoint is written runs again, which is safe because every job is idempotent.
    """

    def __init__(
        self,
        lake: Lake,
        day_range: DayRange,
        resume: bool,
        results: dict[str, JobResult],
    ):
        runs = Folder(
            lake.spark,
            f"{lake.root}/runs/{day_range.first}_to_{day_range.last or 'newest'}",
        )
        last_run = runs.count("*")
        is_unfinished = last_run > 0 and not runs.has(f"{last_run}/finished")
        self._notes = Folder(
            lake.spark,
            runs.path_of(str(last_run if resume and is_unfinished else last_run + 1)),
        )
        self._results = results

    def run(self, step: str, job: Callable[[], JobResult]) -> None:
        checkpoint_file = f"{step}.json"
        if not self._notes.has(checkpoint_file):
            self._notes.publish_text(checkpoint_file, json.dumps(asdict(job())))
        self._results[step] = JobResult(
            **json.loads(self._notes.read_text(checkpoint_file))
        )

    def finish(self) -> dict[str, JobResult]:
        self._notes.publish_text("finished", "")
        return self._results
