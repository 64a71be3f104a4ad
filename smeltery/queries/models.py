"""Predictions from models that are trained on the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from smeltery.functions.rows import first_reason
from smeltery.models.categories import suggest_categories
from smeltery.models.forecast import forecast_units
from smeltery.models.freight import predict_freight
from smeltery.models.late_delivery import predict_late_delivery
from smeltery.models.recommendations import recommend_products
from smeltery.models.segments import segment_buyers
from smeltery.queries.defaults import PREDICT_FROM
from smeltery.queries.landed_star import LandedStar
from smeltery.reports.buyers import BUYER_KEY
from smeltery.schemas import PURCHASE_DATE


def freight_model(
    spark: SparkSession, data_dir: str, from_day: date = PREDICT_FROM
) -> DataFrame:
    """Predict freight for items purchased on or after ``from_day``, training on earlier items."""
    star = LandedStar(spark, data_dir)
    return predict_freight(star.facts(), star.customers(), star.products(), from_day)


def late_delivery_model(
    spark: SparkSession, data_dir: str, from_day: date = PREDICT_FROM
) -> DataFrame:
    """Predict late-delivery risk for orders placed on or after ``from_day``, training on earlier orders."""
    star = LandedStar(spark, data_dir)
    return predict_late_delivery(star.orders(), star.customers(), from_day)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product.

    Labelled products whose ID ends in 0, 1 or 2 are held out as the ``test`` split for evaluation.
    """
    category = col("product_category_name")
    is_holdout = substring("product_id", -1, 1).isin("0", "1", "2")
    split = first_reason(unlabeled=category.isNull(), test=is_holdout, train=lit(True))
    products = LandedStar(spark, data_dir).products().withColumn("split_name", split)
    predictions = suggest_categories(products, training=col("split_name") == "train")
    return predictions.select(
        "product_id", category.alias("category"), "split_name", "predicted_category"
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    star = LandedStar(spark, data_dir)
    return segment_buyers(star.facts(), star.customers(BUYER_KEY))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily unit sales per category for the next two weeks."""
    star = LandedStar(spark, data_dir)
    return forecast_units(star.facts(), star.dim_products())


def product_recommendations(
    spark: SparkSession, data_dir: str, from_day: date = PREDICT_FROM
) -> DataFrame:
    """Recommend ten products each buyer has not bought, training on all purchases before ``from_day``."""
    star = LandedStar(spark, data_dir)
    return recommend_products(
        star.facts().filter(col(PURCHASE_DATE) < from_day), star.customers(BUYER_KEY)
    )
