"""Row-level expressions over multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    """Backtick-quote each column name."""
    return [quote_identifier(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return all_of(isnotnull(name) for name in quoted(names))


def first_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining = conditions.items()
    reason = when(condition, name)
    for name, condition in remaining:
        reason = reason.when(condition, name)
    return reason
