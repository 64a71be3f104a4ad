"""The result type returned by jobs. A failed job raises an exception instead."""

from dataclasses import dataclass

from smeltery.tables.commits import Commit

WRITTEN = "written"
MERGED = "merged"
DELETED = "deleted"
SKIPPED = "skipped"
FAILED = "failed"

_OUTCOMES = {"WRITE": WRITTEN, "MERGE": MERGED, "DELETE": DELETED}


@dataclass(frozen=True)
class JobResult:
    """Outcome of a job run.

    ``rows`` counts the rows written, merged or deleted in ``version``, and ``quarantined_rows`` counts
    the newly quarantined rows.
    """

    outcome: str
    rows: int = 0
    version: int | None = None
    quarantined_rows: int = 0

    @classmethod
    def of(cls, commit: Commit) -> "JobResult":
        rejected_rows = commit.metrics.get("rejected_rows", 0)
        return cls(
            _OUTCOMES[commit.operation],
            commit.source_rows,
            commit.version,
            rejected_rows,
        )
