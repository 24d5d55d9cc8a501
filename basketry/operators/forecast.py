"""Customer-value forecast: features before a cutoff, spend after it, encoding, split, forest, metrics.

Features and target are per-customer aggregations over orders that carry
their line sums, joined to the customer table once.  The holdout split is an
exact-size, hash-based choice that needs no global sort: customers are spread
over 65,536 hash buckets, bucket sizes locate the bucket holding the cut, and
only ranks within buckets are computed.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.config import ensure_checkpoint_dir, spread_rows
from basketry.functions.expressions import timestamp_ntz_literal, to_amount, whole_days
from basketry.operators.forest import Forest, fit_forest
from basketry.operators.rfm import customer_activity, orders_with_net

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)
DEFAULT_RECENCY = 365
NUMERIC_FEATURES = ("age", "recency", "frequency", "monetary")
CATEGORICAL_FEATURES = ("region", "acquisition_channel")


def cutoff_literal(cutoff) -> Column:
    """The cutoff as a TIMESTAMP_NTZ literal."""
    return timestamp_ntz_literal(cutoff)


def split_by_cutoff(orders: DataFrame, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(history, future): orders before the cutoff, and at or after it."""
    c = cutoff_literal(cutoff)
    return orders.where(F.col("order_date") < c), orders.where(F.col("order_date") >= c)


def clv_features(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    default_recency: int = DEFAULT_RECENCY,
) -> DataFrame:
    """Profile attributes and RFM from orders before the cutoff, for every distinct customer row.

    Without history: recency ``default_recency`` (a fill value, not a cap),
    frequency 0, monetary 0.00. Later orders never change a column.
    """
    history, _ = split_by_cutoff(orders, cutoff)
    return _with_profile(customers, customer_activity(history, lines), cutoff, default_recency)


def _with_profile(
    customers: DataFrame, activity: DataFrame, cutoff, default_recency: int, others: tuple[Column, ...] = ()
) -> DataFrame:
    """Features of every customer from ``activity`` before the cutoff, and ``others`` of its columns."""
    joined = customers.select("customer_id", "age", "region", "acquisition_channel").join(
        activity, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        "age",
        "region",
        "acquisition_channel",
        F.coalesce(whole_days(F.col("last_order_date"), cutoff_literal(cutoff)), F.lit(default_recency))
        .cast("bigint")
        .alias("recency"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        to_amount(F.coalesce("monetary", F.lit(0))).alias("monetary"),
        *others,
    )


def future_spend(orders: DataFrame, lines: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Net spend per customer on orders at or after the cutoff (customers with such an order)."""
    _, future = split_by_cutoff(orders, cutoff)
    return customer_activity(future, lines).select("customer_id", F.col("monetary").alias("future_spend"))


def _activity_around(orders: DataFrame, lines: DataFrame, cutoff) -> DataFrame:
    """Each buyer's orders and sums on either side of the cutoff, from one pass over orders and lines."""
    is_past = F.col("order_date") < cutoff_literal(cutoff)
    is_future = F.col("order_date") >= cutoff_literal(cutoff)
    return orders_with_net(orders, lines).groupBy("customer_id").agg(
        F.max(F.when(is_past, F.col("order_date"))).alias("last_order_date"),
        F.count_if(is_past).alias("frequency"),
        F.sum(F.when(is_past, F.col("net"))).alias("monetary"),
        F.sum(F.when(is_future, F.col("net"))).alias("future_spend"),
        F.count_if(is_future).alias("future_orders"),
    )


def clv_training_set(customers: DataFrame, orders: DataFrame, lines: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One modelling row per customer: features before the cutoff and spend from it on (0.00 if none)."""
    spend = to_amount(F.coalesce("future_spend", F.lit(0))).alias("future_spend")
    return _with_profile(customers, _activity_around(orders, lines, cutoff), cutoff, DEFAULT_RECENCY, (spend,))


def churn_training_set(customers: DataFrame, orders: DataFrame, lines: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Features before the cutoff, and ``churned``: whether an earlier buyer orders nothing from it on.

    ``churned`` is NULL for customers without an order before the cutoff.
    """
    churned = F.when(F.col("frequency") > 0, F.col("future_orders") == 0).alias("churned")
    return _with_profile(customers, _activity_around(orders, lines, cutoff), cutoff, DEFAULT_RECENCY, (churned,))


def in_months_before(at, months: int = 12) -> Column:
    """Whether an order falls in the ``months`` before ``at``."""
    first = cutoff_literal(at) - F.make_ym_interval(F.lit(0), F.lit(months))
    return (F.col("order_date") >= first) & (F.col("order_date") < cutoff_literal(at))


# Encoding ------------------------------------------------------------------


@dataclass(frozen=True)
class FeatureEncoding:
    """Levels learned per categorical feature, in order (NULL last); the first is dropped."""

    levels: dict[str, list[str | None]]

    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        for col, levels in self.levels.items():
            names += [f"{col}={'NULL' if v is None else v}" for v in levels[1:]]
        return names

    def columns(self) -> list[Column]:
        """One double column per feature; NULL numbers stay NULL."""
        cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
        for col, levels in self.levels.items():
            for v in levels[1:]:
                hit = F.col(col).isNull() if v is None else (F.col(col) == F.lit(v))
                name = f"{col}={'NULL' if v is None else v}"
                cols.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
        return cols


def learn_encoding(rows: DataFrame, categorical=CATEGORICAL_FEATURES) -> FeatureEncoding:
    """Distinct levels of each categorical column, by code point with NULL last.

    The level lists are model parameters bounded by the number of distinct
    categories, gathered with one aggregation.
    """
    agg = rows.agg(
        *[F.array_sort(F.collect_set(c)).alias(f"{c}_levels") for c in categorical],
        *[F.max(F.col(c).isNull().cast("int")).alias(f"{c}_null") for c in categorical],
    ).first()
    levels = {}
    for c in categorical:
        values: list[str | None] = list(agg[f"{c}_levels"] or [])
        if agg[f"{c}_null"]:
            values.append(None)
        levels[c] = values
    return FeatureEncoding(levels)


def clv_feature_encoding(training: DataFrame, encoding: FeatureEncoding | None = None) -> DataFrame:
    """Long form of the encoded features: one row per customer and feature with its double value.

    Level names (which may differ only in case or spacing) stay data, never
    column names: each row expands an array of (feature, value) pairs.
    """
    encoding = encoding or learn_encoding(training)
    pairs = [
        F.struct(F.lit(name).alias("feature"), col.cast("double").alias("value"))
        for name, col in zip(encoding.feature_names(), encoding.columns())
    ]
    return training.select("customer_id", F.inline(F.array(*pairs)))


# Holdout split ---------------------------------------------------------------

_BUCKET_SHIFT = 48


def holdout_flags(df: DataFrame, key: str = "customer_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction x n) rows, chosen by a seeded hash of ``key``.

    The choice depends only on the key and the seed, never on partitioning or
    row order. Rows are ordered by (hash, key); the first m are test. Bucket
    counts (at most 65,536 rows) locate the bucket that holds the m-th row, and
    row numbers are taken within hash buckets only. The cut (a bucket and a
    rank) is fetched once, so the bucket counts are computed a single time.
    """
    fraction = Fraction(str(test_fraction))
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_h", h).withColumn(
        "_bucket", F.shiftright(F.col("_h"), _BUCKET_SHIFT).cast("int") + F.lit(1 << (63 - _BUCKET_SHIFT))
    )
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = counts.select(
        "_bucket",
        "_n",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
    )
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    target = F.expr(f"CAST(({fraction.numerator} * _total + {fraction.denominator} - 1) div {fraction.denominator} AS BIGINT)")
    cut = (
        running.withColumn("_total", total)
        .withColumn("_m", target)
        .where(F.col("_cum") >= F.col("_m"))
        .orderBy("_bucket")
        .select("_bucket", (F.col("_m") - (F.col("_cum") - F.col("_n"))).alias("_left"))
        .first()
    )
    if cut is None:
        return df.withColumn("is_test", F.lit(False))
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", key)
    ranked = hashed.withColumn("_rank", F.row_number().over(in_bucket))
    is_test = (F.col("_bucket") < F.lit(cut["_bucket"])) | (
        (F.col("_bucket") == F.lit(cut["_bucket"])) & (F.col("_rank") <= F.lit(cut["_left"]))
    )
    return ranked.withColumn("is_test", is_test).drop("_h", "_bucket", "_rank")


def clv_holdout_split(training: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """customer_id and is_test for every training row."""
    return holdout_flags(training.select("customer_id"), "customer_id", test_fraction, seed)


# Model -----------------------------------------------------------------------


@dataclass
class SpendModel:
    """A fitted spend forecaster: the learned encoding and a random-forest model."""

    encoding: FeatureEncoding
    forest: Forest | None

    def inputs(self) -> tuple[list[Column], list[Column]]:
        """Numeric features, a NULL age as -1, and the level number of each categorical one, 0 for an unknown level."""
        numeric = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) if c == "age" else F.col(c) for c in NUMERIC_FEATURES]
        numbers = []
        for col, levels in self.encoding.levels.items():
            number = F.lit(0)
            for i, v in enumerate(levels):
                number = F.when(F.col(col).eqNullSafe(F.lit(v)), F.lit(i)).otherwise(number)
            numbers.append(number)
        return numeric, numbers

    def predict(self, rows: DataFrame, output: str = "predicted_future_spend") -> DataFrame:
        numeric, numbers = self.inputs()
        features = [c.cast("double") for c in numeric] + [c.cast("int") for c in numbers]
        return rows.withColumn(output, self.forest.predict(features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path``, replacing an earlier one."""
        levels = spark.createDataFrame(list(self.encoding.levels.items()), "feature string, levels array<string>")
        levels.write.mode("overwrite").parquet(f"{path}/encoding")
        self.forest.save(spark, f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpendModel:
        """A model that ``save`` wrote."""
        levels = {r["feature"]: r["levels"] for r in spark.read.parquet(f"{path}/encoding").collect()}
        encoding = FeatureEncoding({c: levels[c] for c in CATEGORICAL_FEATURES})
        return cls(encoding, Forest.load(spark, f"{path}/forest"))

    def importances(self, spark: SparkSession) -> DataFrame:
        pairs = list(zip(self.encoding.feature_names(), self.forest.importances()))
        return spark.createDataFrame(pairs, "feature string, importance double")


def clv_fit(
    spark: SparkSession,
    train: DataFrame,
    label: str = "future_spend",
    trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
) -> SpendModel:
    """Fit the encoding and a random-forest regressor of ``label`` on the training rows.

    Every feature is a split candidate at every node, as in a plain random
    forest over bootstrapped rows.
    """
    model = SpendModel(learn_encoding(train), None)
    levels = [len(v) for v in model.encoding.levels.values()]
    labelled = train.withColumn("label", F.col(label).cast("double"))
    model.forest = fit_forest(labelled, *model.inputs(), levels, trees, max_depth, seed)
    return model


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """rows, RMSE and R^2 (1 - SSE/SST, may be negative; NULL when every label is equal).

    Errors are taken in exact decimals where the inputs are decimals, then
    squared and summed as doubles.
    """
    err = (F.col(label) - F.col(prediction)).cast("double")
    y = F.col(label).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(y).alias("_var"),
    )
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def churn_scores(
    spark: SparkSession, dataset: DataFrame, test_fraction: float = 0.2, seed: int = 42, trees: int = 100, max_depth: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Estimate how likely each earlier buyer in ``dataset`` (``churn_training_set``) is to have churned.

    A regression forest on the outcome 0 or 1 has outcome shares as its leaves, so it
    predicts a probability. Returns (scores, error on held-out customers); scores have
    customer_id, churned and churn_risk_score, NULL where ``churned`` is.
    """
    known = dataset.where("churned is not null").withColumn("outcome", F.col("churned").cast("double"))
    flagged = holdout_flags(known, "customer_id", test_fraction, seed)
    model = clv_fit(spark, flagged.where(~F.col("is_test")), "outcome", trees, max_depth, seed)
    error = regression_metrics(model.predict(flagged.where("is_test"), "risk"), "outcome", "risk")
    risk = F.when(F.col("churned").isNotNull(), F.col("risk")).cast("decimal(5,4)")
    return model.predict(dataset, "risk").select("customer_id", "churned", risk.alias("churn_risk_score")), error


def clv_forecast(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    test_fraction: float = 0.2,
    seed: int = 42,
    trees: int = 100,
    max_depth: int = 10,
) -> tuple[DataFrame, DataFrame, SpendModel]:
    """Train on a seeded 80% of customers, evaluate on the rest, score everyone.

    Returns (predictions, holdout metrics, model); predictions have
    customer_id, future_spend and predicted_future_spend for every customer.
    """
    ensure_checkpoint_dir(spark)
    dataset = clv_training_set(customers, orders, lines, cutoff).checkpoint(eager=True)
    flagged = spread_rows(holdout_flags(dataset, "customer_id", test_fraction, seed), "customer_id", dataset.count())
    flagged = flagged.checkpoint(eager=True)
    model = clv_fit(spark, flagged.where(~F.col("is_test")), trees=trees, max_depth=max_depth, seed=seed)
    scored = model.predict(flagged)
    metrics = regression_metrics(scored.where(F.col("is_test")), "future_spend", "predicted_future_spend")
    predictions = scored.select("customer_id", "future_spend", "predicted_future_spend")
    return predictions, metrics, model
