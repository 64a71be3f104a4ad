import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from smeltery.errors import SchemaMismatchError
from smeltery.operators.conform import conform
from smeltery.sources.inline import create_inferred_df
from tests.comparing import collect_sorted_rows

SCHEMA = StructType().add("name", StringType()).add("weight", IntegerType())


def test_selects_columns_by_name_and_casts_to_schema_types(spark):
    drifted_df = create_inferred_df(
        spark, [("12", True, "a"), (None, True, "b")], ["weight", "extra", "name"]
    )
    result_df = conform(drifted_df, SCHEMA)
    assert result_df.dtypes == [("name", "string"), ("weight", "int")]
    assert collect_sorted_rows(result_df) == [("a", 12), ("b", None)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(SchemaMismatchError, match="weight"):
        conform(create_inferred_df(spark, [("a",)], ["name"]), SCHEMA)


@pytest.mark.parametrize("weight", ["heavy", "", 2**31, 1.9, "1.9"])
def test_rejects_invalid_or_lossy_cast(spark, weight):
    with pytest.raises(SchemaMismatchError, match="weight must be int"):
        conform(create_inferred_df(spark, [("a", weight)], ["name", "weight"]), SCHEMA)


def test_casts_integral_float_to_int(spark):
    assert collect_sorted_rows(
        conform(create_inferred_df(spark, [("a", 2.0)], ["name", "weight"]), SCHEMA)
    ) == [("a", 2)]
