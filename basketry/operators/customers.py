"""Customer enrichment with model outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.expressions import round_half_up
from basketry.schema import CUSTOMERS, MONEY


def _as_money(prediction: Column) -> Column:
    return round_half_up(prediction, 2).try_cast(MONEY)


def oversized_predictions(predictions: DataFrame, prediction_col: str = "predicted_future_spend") -> int:
    """How many predictions are too large for ``clv_predicted``."""
    prediction = F.col(prediction_col)
    return predictions.where(prediction.isNotNull() & _as_money(prediction).isNull()).count()


def enrich_customers(
    customers: DataFrame,
    segments: DataFrame | None = None,
    predictions: DataFrame | None = None,
    segment_col: str = "segment",
    prediction_col: str = "predicted_future_spend",
) -> DataFrame:
    """Customers with ``customer_segment`` and ``clv_predicted``; NULL where no output matches.

    ``segments`` and ``predictions`` hold one row per customer_id. Either may be
    omitted, leaving its column NULL. Predictions are rounded half up to cents; one too
    large for the column is NULL (``oversized_predictions`` counts them).
    """
    out = customers.select(*CUSTOMERS.column_names)
    if segments is not None:
        out = out.join(
            segments.select("customer_id", F.col(segment_col).alias("customer_segment")), "customer_id", "left"
        )
    else:
        out = out.withColumn("customer_segment", F.lit(None).cast("string"))
    if predictions is not None:
        out = out.join(
            predictions.select("customer_id", F.col(prediction_col).alias("_prediction")), "customer_id", "left"
        ).withColumn("clv_predicted", _as_money(F.col("_prediction")))
    else:
        out = out.withColumn("clv_predicted", F.lit(None).cast(MONEY))
    return out.select(*CUSTOMERS.column_names, "customer_segment", "clv_predicted")
