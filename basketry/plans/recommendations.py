"""Recommendation job over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.config import stable_token
from basketry.operators import recommendations
from basketry.plans.segments import default_output
from basketry.sources.tables import ShopTables


def product_recommendations(spark: SparkSession, source_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Recommend to every buyer the ``k`` products they haven't bought yet that best go with those they have.

    The table goes to ``output_dir`` (default: a folder for this source below the shared
    work folder), replacing earlier contents.
    """
    t = ShopTables(spark, source_dir)
    found = recommendations.recommend_products(t.raw("fact_orders"), t.raw("fact_order_items"), t.products(), k)
    target = output_dir or default_output(spark, f"recommendations_{stable_token(source_dir)}")
    found.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
