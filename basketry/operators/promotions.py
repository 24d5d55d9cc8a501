"""What promotion codes change, judged against comparable orders without a code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.expressions import month_key
from basketry.operators.intervals import first_orders
from basketry.operators.rfm import orders_with_net

NO_CODE = 1
#: Orders that agree in these are alike: when they were placed, by whom, and whether it was a first order.
STRATUM = ("order_month", "acquisition_channel", "is_first")


def promotion_effect(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean difference in value between orders with a code and like orders without one, per code.

    Buyers who use codes differ from others, and so do seasons. So each order is compared
    with the mean of the orders without a code in its own stratum, and the differences are
    weighted by how many orders with the code each stratum has. Orders in a stratum without
    such a mean are counted but not compared. Only registered customers count.

    Orders are summed up per stratum and code before anything is compared. Variances are
    combined from those within strata and those of the strata's means, which loses no digits.
    """
    buyers = customers.select("customer_id", "acquisition_channel").join(first_orders(orders), "customer_id")
    value = F.coalesce("net", F.lit(0)).cast("double")
    stratum = (month_key("order_date").alias("order_month"), "acquisition_channel", F.col("first.order_id") == F.col("order_id"))
    valued = orders_with_net(orders, lines).join(buyers, "customer_id").select(
        "promotion_id", *stratum[:2], stratum[2].alias("is_first"), value.alias("value")
    )
    groups = valued.groupBy(*STRATUM, "promotion_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance")
    )
    without_code = F.max(F.when(F.col("promotion_id") == NO_CODE, F.col("mean"))).over(Window.partitionBy(*STRATUM))
    compared = groups.withColumn("gain", F.col("mean") - without_code).where(F.col("promotion_id") != NO_CODE)

    matched = F.when(F.col("gain").isNotNull(), F.col("n"))
    code = Window.partitionBy("promotion_id")
    effect = F.sum(matched * F.col("gain")).over(code) / F.sum(matched).over(code)
    spread = matched * (F.col("variance") + F.pow(F.col("gain") - F.col("effect"), 2))
    return (
        compared.withColumn("effect", effect)
        .groupBy("promotion_id", "effect")
        .agg(F.sum("n").alias("orders"), F.coalesce(F.sum(matched), F.lit(0)).alias("matched_orders"), F.sum(spread).alias("spread"))
        .select("promotion_id", "orders", "matched_orders", "effect", (F.sqrt("spread") / F.col("matched_orders")).alias("std_error"))
    )
