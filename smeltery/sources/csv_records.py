"""The records of CSV files whose fields hold line breaks, without reading any file in one task.

A record that spans lines has an odd number of quotes in its first line and in its last, and in none
between. So a line that opens a quote is joined to the next such line, provided that the result is well
quoted and has as many fields as the header. Otherwise it stays alone, and costs no other line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from smeltery.functions.csv_text import (
    has_odd_quotes,
    split_fields,
    strip_carriage_return,
)
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import rank_within
from smeltery.tables.scratch import materialize, pinned

# A task orders the broken lines of one block, and lines meet spans by stretches. Neither affects the result.
BLOCK_LINES = 1 << 20
_STRETCH_LINES = 128


def merge_multiline_records(lines: DataFrame, widths: DataFrame) -> DataFrame:
    """Turn numbered lines, split at line feeds only, into one ``line`` per record.

    ``widths`` has the ``width`` of each ``file_name``. A record has the number of its first line. Lines
    that are no part of a longer record are returned as they are, so nothing is lost.
    """
    # Once written, few spans are known to be few, and are sent to the lines instead of these being shuffled.
    with pinned(_find_candidate_spans(lines), "candidates") as (candidates, count):
        if not count:
            return lines
        spans = _drop_overlapping_spans(
            materialize(_filter_valid_spans(candidates, lines, widths), "spans")
        )
    placed = _join_spans(lines, spans, "left")
    text = array_join(sort_array(collect_list(struct("line_no", "line")))["line"], "\n")
    joined = (
        placed.filter(isnotnull("first"))
        .groupBy(*lines.drop("line_no", "line").columns, col("first").alias("line_no"))
        .agg(text.alias("line"))
    )
    return placed.filter(isnull("first")).select(lines.columns).unionByName(joined)


def _find_candidate_spans(lines: DataFrame) -> DataFrame:
    """Successive lines with odd quotes, of which the ``first`` can open a record and the ``last`` close it.

    A line's successor is sought in its own block, and failing that among the outermost lines of all blocks.
    Judging both ends here drops nearly all of the long gaps between records, whose lines need no judging.
    """
    opens, closes = (
        isnotnull(_count_delimiters(lit(inside), lit(not inside)))
        for inside in (False, True)
    )
    fragment = struct("line_no", opens.alias("opens"), closes.alias("closes")).alias(
        "fragment"
    )
    in_block = Window.partitionBy(
        "file_name", expr(f"line_no DIV {BLOCK_LINES}")
    ).orderBy("line_no")
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    fragments = (
        lines.filter(has_odd_quotes(col("line")))
        .select("file_name", "line_no", fragment)
        .withColumns(
            {
                "next": lead("fragment").over(in_block),
                "place": row_number().over(in_block),
            }
        )
    )
    across_blocks = when(isnull("next"), lead("fragment").over(in_file))
    outermost = fragments.filter("place = 1 OR next IS NULL").withColumn(
        "next", across_blocks
    )
    pairs = fragments.union(outermost).filter("fragment.opens AND next.closes")
    return pairs.selectExpr("file_name", "line_no AS first", "next.line_no AS last")


def _filter_valid_spans(
    spans: DataFrame, lines: DataFrame, widths: DataFrame
) -> DataFrame:
    """The spans that make a record. Each line is judged where it is, with the quotes that others supply."""
    judged = (
        _join_spans(lines, spans, "inner")
        .withColumn(
            "commas", _count_delimiters(expr("line_no > first"), expr("line_no < last"))
        )
        .groupBy(spans.columns)
        .agg(
            when(F.count("commas") == F.count("*"), F.sum("commas") + 1).alias("width")
        )
    )
    return lookup_join(judged, widths, ["file_name", "width"], "semi").select(
        spans.columns
    )


def _count_delimiters(starts_quoted: Column, ends_quoted: Column) -> Column:
    """How many commas part the fields of a line that may start or end within quotes, or null if it cannot."""
    before = when(starts_quoted, '"')
    after = when(ends_quoted, '"')
    return (
        array_size(
            split_fields(
                concat_ws("", before, strip_carriage_return(col("line")), after)
            )
        )
        - 1
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """A line that closes one record cannot open the next, so every second span of a chain goes."""
    closed = spans.selectExpr("file_name", "last AS first")
    chained = spans.join(closed, closed.columns, "semi")
    if chained.isEmpty():
        return spans
    ends = spans.select(
        "file_name", explode(array("first", "last")).alias("first")
    ).distinct()
    ranked = rank_within(spans, "file_name", ["first"]).withColumnRenamed(
        "rank", "span"
    )
    # Along a chain, the ranks of the spans and those of their ends grow alike.
    ranked = ranked.join(
        rank_within(ends, "file_name", ["first"]), ["file_name", "first"]
    )
    ranked = ranked.withColumn("chain", col("rank") - col("span"))
    heads = ranked.groupBy("file_name", "chain").agg(F.min("span").alias("head"))
    return (
        lookup_join(ranked, heads, ["file_name", "chain"])
        .filter("(span - head) % 2 = 0")
        .select(spans.columns)
    )


def _join_spans(lines: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    stretches = f"explode(sequence(first DIV {_STRETCH_LINES}, last DIV {_STRETCH_LINES})) AS stretch"
    same_stretch = expr(
        f"file_name = span_file AND line_no DIV {_STRETCH_LINES} = stretch"
    )
    spans = spans.selectExpr("file_name AS span_file", "first", "last", stretches)
    return lines.join(spans, same_stretch & expr("line_no BETWEEN first AND last"), how)
