"""RFM customer segmentation: metrics, z-scores, k-means, assignment, profiles and labels.

Recency, frequency and monetary value come from one aggregation per customer
over orders that already carry their line sums.  Clustering uses Spark ML's
k-means on a checkpointed feature table; only centroids (k rows) ever reach the
driver.  Assignment to given centroids is a column expression, not a join.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.config import ensure_checkpoint_dir, spread_rows
from basketry.functions.expressions import timestamp_ntz_literal, to_amount, whole_days
from basketry.operators.lines import order_sums

log = logging.getLogger(__name__)

FEATURES = ("recency", "frequency", "monetary")
Z_FEATURES = ("recency_z", "frequency_z", "monetary_z")

# Segment names, given to clusters in descending order of mean monetary value.
SEGMENT_LABELS = ("Champions / VIPs", "Loyal / Regular", "Active - Low Spend", "At Risk / Churned")


def orders_with_net(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with ``net`` and ``line_count`` of their lines, NULL without lines; orders that have ``net`` stay as they are."""
    if "net" in orders.columns:
        return orders
    return orders.join(order_sums(lines).select("order_id", "net", "line_count"), "order_id", "left")


def customer_activity(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer_id in ``orders``: last order time, order count and net spend.

    Orders without lines add 0; lines without an order are ignored.
    """
    return orders_with_net(orders, lines).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        to_amount(F.coalesce(F.sum("net"), F.lit(0))).alias("monetary"),
    )


def customer_monetary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net spend per ordering customer (orders without lines add 0)."""
    return customer_activity(orders, lines).select("customer_id", "monetary")


def customer_frequency(orders: DataFrame) -> DataFrame:
    """Distinct orders per customer."""
    return orders.groupBy("customer_id").agg(F.count_distinct("order_id").cast("bigint").alias("frequency"))


def customer_recency(orders: DataFrame, as_of=None) -> DataFrame:
    """Whole days from each customer's last order to ``as_of`` (default: latest order plus one day)."""
    as_of_col = as_of_column(orders, as_of)
    return orders.groupBy("customer_id").agg(F.max("order_date").alias("_last")).select(
        "customer_id", whole_days(F.col("_last"), as_of_col).alias("recency")
    )


def default_as_of(orders: DataFrame) -> Column:
    """The latest order time of all orders plus one day, as a scalar-subquery column.

    Repeated rows do not change it, so the table as stored will do.
    """
    return orders.agg(F.max("order_date") + F.expr("INTERVAL 1 DAY")).scalar()


def as_of_column(orders: DataFrame, as_of=None) -> Column:
    """``as_of`` (a column, a time or None for the default) as a column."""
    if as_of is None:
        return default_as_of(orders)
    return as_of if isinstance(as_of, Column) else timestamp_ntz_literal(as_of)


def rfm_metrics(orders: DataFrame, lines: DataFrame, as_of=None) -> DataFrame:
    """Recency (whole days to ``as_of``), frequency and monetary value per ordering customer."""
    as_of_col = as_of_column(orders, as_of)
    activity = customer_activity(orders, lines)
    return activity.select(
        "customer_id",
        whole_days(F.col("last_order_date"), as_of_col).alias("recency"),
        "frequency",
        "monetary",
    )


def registered_rfm(customers: DataFrame, orders: DataFrame, lines: DataFrame, as_of=None) -> DataFrame:
    """RFM rows of customers present in both the customer table and the orders."""
    ids = customers.select("customer_id").distinct()
    return rfm_metrics(orders, lines, as_of).join(ids, "customer_id", "left_semi")


def standardize(df: DataFrame, columns=FEATURES, suffix: str = "_z") -> DataFrame:
    """Z-scores with the population standard deviation; 0 where the deviation is 0.

    Means and deviations come from one aggregation, fetched once like a fitted
    scaler's parameters (two numbers per column), then applied as literals.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    ).first()
    out = [F.col(c) for c in df.columns]
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"{c}{suffix}"))
    return df.select(*out)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later passes read it instead of recomputing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rfm_standardized(customers: DataFrame, orders: DataFrame, lines: DataFrame, as_of=None) -> DataFrame:
    """Registered customers with orders and their z-scored recency, frequency and monetary value.

    The per-customer RFM table is checkpointed once; the scaler statistics and
    the scores both read it.
    """
    z = standardize(checkpointed(registered_rfm(customers, orders, lines, as_of)))
    return z.select("customer_id", *Z_FEATURES)


def centroid_rows(centroids) -> list[tuple[int, list[float]]]:
    """Normalise centroids (a small DataFrame or a list of (cluster, coords)) to Python values."""
    if isinstance(centroids, DataFrame):
        rows = centroids.select("cluster", *Z_FEATURES).orderBy("cluster").collect()
        return [(int(r["cluster"]), [float(r[c]) for c in Z_FEATURES]) for r in rows]
    return [(int(c), [float(x) for x in coords]) for c, coords in centroids]


def nearest_centroid(points: DataFrame, centroids, features=Z_FEATURES) -> DataFrame:
    """Add ``cluster`` (nearest centroid, ties to the lower number) and ``distance`` (squared).

    The k centroids are model parameters (k rows); they become literals in one
    projection, so assignment needs no join and no shuffle.
    """
    cents = centroid_rows(centroids)
    candidates = []
    for number, coords in cents:
        sq = sum(F.pow(F.col(f) - F.lit(v), 2) for f, v in zip(features, coords))
        candidates.append(F.struct(sq.alias("d"), F.lit(number).alias("c")))
    best = F.array_min(F.array(*candidates))
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.c").cast("int").alias("cluster"),
        F.col("_best.d").cast("double").alias("distance"),
    )


def assign_clusters(points: DataFrame, centroids) -> DataFrame:
    """customer_id, cluster and squared distance of each point to its nearest centroid."""
    return nearest_centroid(points, centroids).select("customer_id", "cluster", "distance")


def fit_kmeans(
    spark: SparkSession,
    points: DataFrame,
    k: int = 4,
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-9,
    features=Z_FEATURES,
    parallel_restarts: int = 4,
) -> tuple[list[tuple[int, list[float]]], float]:
    """Euclidean k-means from ``restarts`` seeds (seed, seed+1, ...), keeping the lowest cost.

    The feature table is checkpointed to the shared checkpoint folder first, so
    every restart reads it without recomputing the lineage and a lost executor
    costs only its partitions. Returns (centroids, cost).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(spark)
    points = spread_rows(points.select("customer_id", *features), "customer_id", points.count())
    points = points.sortWithinPartitions("customer_id").checkpoint(eager=True)
    # Persisted once, or else each restart would keep a copy of its own.
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(points).select("features").persist()

    def fit(i: int):
        model = KMeans(
            k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="features", initMode="k-means||", solver="block"
        ).fit(vectors)
        log.info("k-means restart %d: cost %.6f after %d iterations", i, model.summary.trainingCost, model.summary.numIter)
        return float(model.summary.trainingCost), i, [list(map(float, c)) for c in model.clusterCenters()]

    # Restarts are independent jobs over the same checkpointed points; submitting
    # them concurrently keeps the cluster busy while each one's small stages finish.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_restarts, restarts))) as pool:
        fits = list(pool.map(fit, range(restarts)))
    vectors.unpersist()
    best_cost, _, best_centers = min(fits, key=lambda f: (f[0], f[1]))
    centroids = settled(points, list(enumerate(best_centers)), features)
    cost = nearest_centroid(points, centroids).agg(F.sum("distance")).first()[0]
    return centroids, best_cost if cost is None else float(cost)


def settled(points: DataFrame, centroids: list[tuple[int, list[float]]], features=Z_FEATURES, tol: float = 1e-9):
    """Go on from ``centroids`` until each is the mean of its members; one without members stays where it is."""
    while True:
        means = nearest_centroid(points, centroids).groupBy("cluster").agg(*(F.avg(c).alias(c) for c in features))
        found = {r["cluster"]: [float(r[c]) for c in features] for r in means.collect()}
        moved = [(k, found.get(k, old)) for k, old in centroids]
        step = max(abs(a - b) for (_, new), (_, old) in zip(moved, centroids, strict=True) for a, b in zip(new, old, strict=True))
        centroids = moved
        if step <= tol:
            return centroids


def kmeans_centroids(spark: SparkSession, points: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """The kept fit's centroids with member counts and total cost (k rows)."""
    centroids, _ = fit_kmeans(spark, points, k=k, restarts=restarts, seed=seed)
    assigned = nearest_centroid(points, centroids)
    members = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    cost = assigned.agg(F.sum("distance")).scalar()
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in Z_FEATURES]
    )
    centers = spark.createDataFrame([(c, *coords) for c, coords in centroids], schema)
    return (
        centers
        .join(members, "cluster", "left")
        .select(
            "cluster",
            *Z_FEATURES,
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            cost.cast("double").alias("cost"),
        )
    )


def cluster_profile(clustered: DataFrame, by: str = "cluster") -> DataFrame:
    """Per cluster (or segment) with members: their count and mean unscaled recency, frequency and monetary value."""
    return clustered.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        (F.sum("recency") / F.count(F.lit(1))).cast("double").alias("avg_recency"),
        (F.sum("frequency") / F.count(F.lit(1))).cast("double").alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
    )


def label_segments(profile: DataFrame, labels=SEGMENT_LABELS) -> DataFrame:
    """Name clusters by descending mean monetary value (ties to the lower cluster number).

    The window runs over the k profile rows only.
    """
    w = Window.orderBy(F.col("avg_monetary").desc(), F.col("cluster").asc())
    names = F.array(*[F.lit(x) for x in labels])
    return profile.select(
        "cluster",
        "avg_monetary",
        F.element_at(names, F.row_number().over(w).cast("int")).alias("segment"),
    )


def attach_segments(clustered: DataFrame, segment_labels: DataFrame) -> DataFrame:
    """Add ``segment`` to clustered rows; the label table has one row per cluster, so it is broadcast unchecked."""
    return clustered.join(F.broadcast(segment_labels.select("cluster", "segment")), "cluster", "left")


def segment_distribution(segmented: DataFrame) -> DataFrame:
    """Customers per named segment, largest first, then by name."""
    return (
        segmented.groupBy("segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment").asc())
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many customers moved from each segment of one run to each of a later run.

    A customer missing from one run has a NULL segment there. ``share`` is the part of all
    customers with that ``from_segment``.
    """
    moves = before.select("customer_id", F.col("segment").alias("from_segment")).join(
        after.select("customer_id", F.col("segment").alias("to_segment")), "customer_id", "full"
    )
    counts = moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counts.withColumn("share", F.col("customers") / everyone)


def segment_customers(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    k: int = 4,
    restarts: int = 10,
    seed: int = 42,
    as_of=None,
) -> DataFrame:
    """The customer_segments table: RFM, profile columns, k-means cluster and segment name.

    One row per customer found in both the customer table and the orders.
    """
    z = standardize(checkpointed(registered_rfm(customers, orders, lines, as_of)))
    centroids, cost = fit_kmeans(spark, z.select("customer_id", *Z_FEATURES), k=k, restarts=restarts, seed=seed)
    log.info("kept k-means fit with cost %.6f", cost)
    clustered = nearest_centroid(z, centroids)
    labels = label_segments(cluster_profile(clustered))
    profile = customers.select("customer_id", "sign_up_date", "age", "region", "acquisition_channel")
    return attach_segments(clustered, labels).join(profile, "customer_id").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "sign_up_date",
        "age",
        "region",
        "acquisition_channel",
        "cluster",
        "segment",
    )
