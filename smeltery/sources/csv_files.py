"""Read and write CSV files with headers so that values round-trip losslessly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    ltrim,
    min_by,
    size,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from smeltery.errors import SourceNotFoundError
from smeltery.functions.csv_text import (
    empty_as_null,
    has_odd_quotes,
    lossless_type,
    split_fields,
    split_records,
    type_from_name,
    parse_as_type,
    strip_carriage_return,
)
from smeltery.functions.rows import all_of, quoted
from smeltery.operators.joins import lookup_join
from smeltery.schemas import LANDED_AT, SOURCES, Source
from smeltery.sources.csv_lines import number_lines, read_file_splits
from smeltery.sources.csv_records import merge_multiline_records
from smeltery.sources.landing import (
    BAD_HEADER,
    MALFORMED_RECORD,
    SOURCE_FILE,
    SOURCE_FILE_TIME,
    provenance_columns,
    filter_well_formed,
)
from smeltery.tables.folders import Folder
from smeltery.tables.scratch import materialize

# Gzip files are not splittable, so cap the number of rows per file.
COMPRESSED_FILE_ROWS = 1 << 15


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV files to a new folder. All values except empty strings round-trip through ``CsvLanding``."""
    options = (
        {"compression": "gzip", "maxRecordsPerFile": COMPRESSED_FILE_ROWS}
        if compressed
        else {}
    )
    rows.write.options(**options).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    ).csv(
        path,
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


class CsvLanding:
    """Reader for a landing folder with a ``<name>.csv`` file or a ``<name>`` subfolder for each source.

    ``files`` overrides the file or folder name for any source that lands under a different name.

    The same parsing rules apply regardless of file size, and large files are split across tasks. Embedded
    quotes are escaped by doubling, backslashes are literal, and whitespace is preserved. Quoted fields may
    contain line breaks unless ``multiline=False``, which treats each line as a separate record.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        files: Mapping[str, str] | None = None,
        multiline: bool = True,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._files = dict(files or {})
        self._multiline = multiline

    def source(self, name: str) -> Source:
        """Return the declared source with this name, or infer one from its files if none is declared."""
        if not name:
            raise ValueError("a source name is required")
        return SOURCES.get(name) or Source(name, (), self._infer_schema(name))

    def records(self, source: Source) -> DataFrame:
        """Parse the files against the source's schema. Empty strings become null.

        Columns are resolved by name from each file's header, and extra columns are ignored. If a file has a
        missing or duplicate column, all its records are malformed. Files without a ``landed_at`` column use
        their modification time instead. Empty lines and repeated headers are skipped.
        """
        lines, headers = self._read(source.name)
        return _parse_records(
            lookup_join(lines, _with_column_indexes(headers, source), "file_name"),
            source,
        )

    def stream(self, source: Source) -> DataFrame:
        """Stream new files from the source's folder, parsed as in ``records``. Each must fit in a task's memory."""
        text = ltrim(col("value"), lit("\N{BYTE ORDER MARK}"))
        files = self._spark.readStream.text(self._path_of(source.name), wholetext=True)
        files = files.select(
            text.alias("text"), *provenance_columns()
        ).withColumnRenamed(SOURCE_FILE, "file_name")
        files = _with_column_indexes(
            _with_header_names(files, substring_index("text", "\n", 1)), source
        )
        raw_records = (
            split_records(col("text"), col("width"))
            if self._multiline
            else split("text", "\n")
        )
        return _parse_records(files.withColumn("line", explode(raw_records)), source)

    def _path_of(self, source_name: str) -> str:
        name = self._files.get(source_name, source_name)
        for entry in (f"{name}.csv", name):
            if self._folder.has(entry):
                return self._folder.path_of(entry)
        raise SourceNotFoundError(
            f"{self._folder.path} has neither {name}.csv nor {name}"
        )

    def _read(self, source_name: str) -> tuple[DataFrame, DataFrame]:
        """Return the raw records and file headers. Lines are numbered only if a record may span several."""
        lines = read_file_splits(
            self._spark, self._path_of(source_name), "\n", provenance_columns()[1:]
        )
        first_line = min_by("line", when(col("piece_start") == 0, col("serial")))
        files = lines.groupBy("file_name").agg(
            first_line.alias("first_line"),
            count_if(has_odd_quotes(col("line"))).alias("fragments"),
        )
        files = files.observe(
            observation := Observation(), count_if(col("fragments") > 1).alias("broken")
        )
        headers = materialize(_with_header_names(files, col("first_line")), "headers")
        if self._multiline and observation.get["broken"]:
            lines = merge_multiline_records(
                number_lines(lines), headers.select("file_name", "width")
            )
        return lines, headers

    def _infer_schema(self, source_name: str) -> StructType:
        """Infer a schema from the most common header, using the narrowest lossless type for each column."""
        lines, headers = self._read(source_name)
        most_common = (
            headers.groupBy("names").count().orderBy(desc("count"), "names").first()
        )
        names = [
            name
            for name in dict.fromkeys(most_common.names if most_common else ())
            if name not in ("", LANDED_AT)
        ]
        schema = StructType(
            [StructField(name, type_from_name("string")) for name in names]
        )
        if names:
            raw_source = Source(source_name, (), schema)
            records = _parse_records(
                lookup_join(
                    lines, _with_column_indexes(headers, raw_source), "file_name"
                ),
                raw_source,
            )
            type_names = (
                filter_well_formed(records, raw_source)
                .agg(*map(lossless_type, map(col, quoted(names))))
                .first()
            )
            schema = StructType(
                [
                    StructField(name, type_from_name(type_name))
                    for name, type_name in zip(names, type_names)
                ]
            )
        return schema.add(LANDED_AT, TimestampNTZType())


def _with_header_names(files: DataFrame, first_line: Column) -> DataFrame:
    names = coalesce(split_fields(col("header")), array("header"))
    files = files.withColumn("header", strip_carriage_return(first_line)).withColumn(
        "names", names
    )
    return files.withColumn("width", size("names"))


def _with_column_indexes(headers: DataFrame, source: Source) -> DataFrame:
    """Add each source column's index in the file's header (-1 if missing) and flag invalid headers."""
    names = col("names")
    indexes = array(
        *(array_position(names, name).cast("int") - 1 for name in source.schema.names)
    )
    is_valid_header = all_of(
        (col("width") - size(array_remove(names, name))).between(
            int(name != LANDED_AT), 1
        )
        for name in source.schema.names
    )
    return headers.withColumns({"places": indexes, BAD_HEADER: ~is_valid_header})


def _parse_records(raw_records: DataFrame, source: Source) -> DataFrame:
    line = col("line")
    fields = col("fields")
    values = col("values")
    has_valid_layout = ~col(BAD_HEADER) & array_size(fields).eqNullSafe(col("width"))
    indexes = [col("places")[i] for i in range(len(source.schema))]
    raw_values = [empty_as_null(get(fields, index)) for index in indexes]

    def parse_field(field: StructField, index: Column, raw_value: Column) -> Column:
        parsed = parse_as_type(raw_value, field.dataType, fractions=True)
        if field.name == LANDED_AT:
            # If the layout is invalid, a different timestamp may have shifted into this position.
            file_time = col(SOURCE_FILE_TIME).cast("timestamp_ntz")
            parsed = when(
                has_valid_layout, when(index < 0, file_time).otherwise(parsed)
            )
        return parsed.alias(field.name)

    names = source.schema.names
    all_parsed = all_of(
        raw_value.isNull() | values[name].isNotNull()
        for raw_value, name in zip(raw_values, names)
    )
    malformed = when(~(has_valid_layout & all_parsed), line).alias(MALFORMED_RECORD)
    return (
        raw_records.withColumn("line", strip_carriage_return(line))
        .filter((line != "") & (line != col("header")))
        .withColumn("fields", split_fields(line, stray_quotes=True))
        .withColumn(
            "values", struct(*map(parse_field, source.schema, indexes, raw_values))
        )
        # The explode blocks predicate pushdown, which would re-parse the record for each filter.
        .withColumn("record", explode(array(struct("values.*", malformed))))
        .select(
            "record.*",
            BAD_HEADER,
            col("file_name").alias(SOURCE_FILE),
            SOURCE_FILE_TIME,
        )
    )
