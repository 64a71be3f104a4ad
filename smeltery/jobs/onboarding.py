"""Onboard a new CSV source into bronze and silver, given only its name and key columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
)

from smeltery.errors import EmptyInputError, SchemaMismatchError
from smeltery.functions.csv_text import lossless_type, type_from_name, parse_as_type
from smeltery.functions.rows import quote_identifier
from smeltery.jobs.bronze import REASON, store_full_load
from smeltery.jobs.result import JobResult
from smeltery.operators.dedup import latest_per_key
from smeltery.schemas import INGESTED_AT
from smeltery.sources.csv_lines import (
    get_field_by_name,
    get_header_names,
    holds_columns,
    split_lines,
)
from smeltery.tables.lake import Lake
from smeltery.tables.scratch import pinned

# Column names are collected to the driver to build the schema, so wider sources are rejected.
MAX_COLUMNS = 2000

_LINEAGE_COLUMNS = {"file_name": "_file_name", "line_no": "_line_no"}


@dataclass(frozen=True)
class OnboardingResult:
    """Result of onboarding a source. ``columns`` maps header names to stored column names."""

    table_name: str
    columns: dict[str, str]
    bronze: JobResult
    silver: JobResult
    quarantined_rows: int


def onboard_source(
    lake: Lake,
    lines: DataFrame,
    source_name: str,
    keys: Sequence[str],
    table_name: str | None = None,
) -> OnboardingResult:
    """Overwrite a source's bronze and silver tables from the files in the ``source_name`` folder.

    Columns are matched by name across files and cast to the narrowest lossless type. Lines that don't match
    their header, and files with missing key columns or duplicate column names, are quarantined. Silver keeps
    the last line per key. Raises ``EmptyInputError`` and leaves silver unchanged if no row is valid.
    """
    if not keys or isinstance(keys, str):
        raise ValueError(f"expected a list of key columns, got {keys!r}")
    name = table_name or source_name
    is_valid_header = partial(holds_columns, keys)
    lines = lines.filter(col("file_name").startswith(f"{source_name}/"))
    columns = _resolve_column_names(
        get_header_names(lines).filter(is_valid_header(col("names"))), keys
    )

    with pinned(split_lines(lines, is_valid_header), "lines") as (split_df, _):
        invalid_df = split_df.filter(isnotnull(REASON)).select(
            *_LINEAGE_COLUMNS, "line", REASON
        )
        quarantined_rows = (
            lake.quarantine(f"{name}_lines").overwrite(invalid_df).source_rows
        )
        valid_df = split_df.filter(isnull(REASON))
        dtypes = valid_df.agg(
            *(lossless_type(get_field_by_name(header)) for header in columns)
        ).first()
        values = [
            parse_as_type(get_field_by_name(header), type_from_name(dtype))
            for header, dtype in zip(columns, dtypes)
        ]
        typed_df = valid_df.withColumnsRenamed(_LINEAGE_COLUMNS).select(
            *(
                value.alias(stored_name)
                for value, stored_name in zip(values, columns.values())
            ),
            *_LINEAGE_COLUMNS.values(),
        )
        bronze_result = store_full_load(lake, name, typed_df)
    if not bronze_result.rows:
        raise EmptyInputError(f"{source_name} has no line that fits its header")
    cleansed_df = latest_per_key(
        lake.bronze(name).read(),
        [columns[key] for key in keys],
        list(_LINEAGE_COLUMNS.values()),
    )
    silver_result = JobResult.of(
        lake.silver(name).overwrite(cleansed_df, allow_empty=False)
    )
    return OnboardingResult(
        name, columns, bronze_result, silver_result, quarantined_rows
    )


def describe_columns(lake: Lake, result: OnboardingResult) -> DataFrame:
    """Profile each source column in the silver table: data type, row count, non-null count and sum."""
    silver_df = lake.silver(result.table_name).read(result.silver.version)
    profiles = []
    for header, name in result.columns.items():
        dtype = dict(silver_df.dtypes)[name].removesuffix("_ntz")
        value = col(quote_identifier(name))
        numeric_value = lit(None) if dtype in ("string", "timestamp") else value
        profiles.append(
            struct(
                lit(result.table_name).alias("table_name"),
                lit(header).alias("column_name"),
                lit(dtype).alias("stored_type"),
                count("*").alias("row_count"),
                count(value).alias("value_count"),
                F.sum(numeric_value.cast("double")).alias("value_sum"),
            )
        )
    return silver_df.agg(array(profiles).alias("reports")).select(inline("reports"))


def _resolve_column_names(headers: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Map headers to unique column names, appending underscores to empty, reserved or duplicate names.

    Names are compared in lowercase because Spark resolves columns case-insensitively.
    """
    positions = headers.select(posexplode("names").alias("place", "name")).groupBy(
        "name"
    )
    header_rows = (
        positions.agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(header_rows) > MAX_COLUMNS:
        raise SchemaMismatchError(
            f"the headers have over {MAX_COLUMNS} different names"
        )
    used_names = {
        "",
        "_write",
        "_latest",
        "_metadata",
        INGESTED_AT,
        *_LINEAGE_COLUMNS.values(),
    }
    stored_names = {}
    for header in dict.fromkeys([*(name for name, _ in header_rows), *keys]):
        stored_names[header] = header
        while stored_names[header].lower() in used_names:
            stored_names[header] += "_"
        used_names.add(stored_names[header].lower())
    return stored_names
