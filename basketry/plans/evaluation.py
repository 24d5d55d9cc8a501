"""How good the customer models are, as a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import stable_token
from basketry.operators import rfm
from basketry.plans import forecast, segments


def _metrics(results: DataFrame, model: str, part: Column, names: list[str]) -> DataFrame:
    """Rows (model, part, metric, value) from one column per metric."""
    values = results.select(F.lit(model).alias("model"), part.alias("part"), *(F.col(n).cast("double") for n in names))
    return values.unpivot(["model", "part"], names, "metric", "value")


def model_evaluation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run both customer models; return the forecast's holdout error and each segment's size and means.

    The report is stored beside the models' tables.
    """
    valued = segments.default_output(spark, f"valued_orders_{stable_token(source_dir)}")
    orders = segments.store_valued_orders(spark, source_dir, valued)
    segmented = segments.customer_segmentation(spark, source_dir, show=False, orders=orders)
    forecast.clv_forecast(spark, source_dir, show=False, orders=orders)
    stored = forecast.metrics_path(forecast.predictions_path(spark, source_dir))
    holdout = spark.read.parquet(stored).withColumnRenamed("rows", "customers")
    profile = rfm.cluster_profile(segmented, by="segment")
    means = ["customers", "avg_recency", "avg_frequency", "avg_monetary"]
    report = _metrics(holdout, "clv_forecast", F.lit("holdout"), ["customers", "rmse", "r2"]).union(
        _metrics(profile, "customer_segmentation", F.col("segment"), means)
    )
    target = segments.default_output(spark, f"model_evaluation_{stable_token(source_dir)}")
    report.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
