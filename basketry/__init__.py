"""Retail order analytics on Apache Spark.

The package loads and validates a web shop's order tables (promotions, products,
customers, orders, order lines) and one checkout experiment, then answers the
shop's questions as Spark jobs: sales reports, purchase intervals, data-quality
reports, RFM customer segmentation with k-means, customer-value forecasting with a
random forest, A/B test statistics, approximate sketches and streaming updates.

Every operator is a plain function over DataFrames; the ``plans`` modules wrap
them into jobs that take a ``SparkSession`` and a folder of source tables.
"""

__all__ = ["config", "schema"]
