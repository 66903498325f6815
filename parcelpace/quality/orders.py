"""Data quality check for the requested delivery dates on orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.json_fields import with_delivery_date
from parcelpace.sources.tables import Source, open_sources


def order_delivery_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per shop and requested date, or per error type if the date cannot be parsed."""
    orders = with_delivery_date(open_sources(spark, source).orders)
    return orders.groupBy("shop_id", "state", "delivery_date").agg(
        F.count("*").alias("orders")
    )
