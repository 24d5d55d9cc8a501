"""Two-arm experiment analysis: per-arm summary, contingency, chi-square and Welch t-tests.

Every statistic is one aggregation over the experiment table; the tests then
work on a handful of aggregated rows, and their p-values come from the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.expressions import rounded_ratio
from basketry.functions.stats import chi_square_upper_tail, student_t_two_sided
from basketry.schema import MONEY

CONTROL = "Control"
TREATMENT = "Treatment"


def arm_sums(experiment: DataFrame) -> DataFrame:
    """Additive per-arm sums behind the summary: users, converters, positive amounts and their count."""
    amount = F.col("purchase_amount")
    positive = F.when(amount > 0, amount)
    return experiment.groupBy("group").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("converted").cast("bigint").alias("converted_users"),
        F.sum(positive).alias("positive_sum"),
        F.count(positive).alias("positive_n"),
    )


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """Rates from per-arm sums, rounded half to even to 2 places from exact decimals."""
    rate = rounded_ratio(F.col("converted_users") * 100, "total_users", half_even=True)
    average = rounded_ratio("positive_sum", "positive_n", half_even=True)
    return sums.select(
        "group",
        F.col("total_users").cast("bigint").alias("total_users"),
        F.col("converted_users").cast("bigint").alias("converted_users"),
        rate.cast("double").alias("conversion_rate"),
        average.cast("double").alias("average_order_value"),
    )


def ab_summary(experiment: DataFrame) -> DataFrame:
    """Per arm: users, converters, conversion rate (percent) and average order value.

    The average is over rows with a positive amount, whatever the flag says;
    rate and average are rounded half to even to 2 places. Both come from
    exact decimal sums.
    """
    return summary_from_sums(arm_sums(experiment))


def ab_contingency(experiment: DataFrame) -> DataFrame:
    """Observed and expected users for every arm and outcome, empty cells included.

    Counts are aggregated first (one row per non-empty cell); the full grid is
    built by pivoting outcomes into columns and unpivoting back, so empty cells
    appear with 0. Margins come from windows over those few cells.
    """
    cells = experiment.groupBy("group", "converted").agg(F.count(F.lit(1)).alias("observed"))
    wide = cells.groupBy("group").pivot("converted").agg(F.first("observed"))
    outcome_cols = [c for c in wide.columns if c != "group"]
    long = wide.unpivot(["group"], outcome_cols, "converted", "observed")
    grid = long.select(
        "group",
        F.col("converted").cast("int").alias("converted"),
        F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
    )
    arm_total = F.sum("observed").over(Window.partitionBy("group"))
    outcome_total = F.sum("observed").over(Window.partitionBy("converted"))
    all_rows = F.sum("observed").over(Window.partitionBy(F.lit(1)))
    return grid.select(
        "group",
        "converted",
        "observed",
        (arm_total.cast("double") * outcome_total.cast("double") / all_rows.cast("double")).alias("expected"),
    )


def chi_square_from_cells(cells: DataFrame, correction: bool = True) -> DataFrame:
    """Pearson chi-square test of independence from contingency cells.

    With ``correction`` and one degree of freedom each term is
    max(|O - E| - 0.5, 0)^2 / E (Yates). dof 0 gives statistic 0 and p 1.
    """
    diff = F.abs(F.col("observed") - F.col("expected"))
    summary = cells.agg(
        F.count_distinct("group").alias("_arms"),
        F.count_distinct("converted").alias("_outcomes"),
        F.sum(F.pow(diff, 2) / F.col("expected")).alias("_plain"),
        F.sum(F.pow(F.greatest(diff - F.lit(0.5), F.lit(0.0)), 2) / F.col("expected")).alias("_yates"),
    )
    dof = ((F.col("_arms") - 1) * (F.col("_outcomes") - 1)).cast("bigint")
    use_yates = F.lit(correction) & (dof == 1)
    statistic = F.when(dof == 0, F.lit(0.0)).when(use_yates, F.col("_yates")).otherwise(F.col("_plain"))
    with_stat = summary.select(statistic.alias("statistic"), dof.alias("dof"))
    p_value = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(
        chi_square_upper_tail(F.col("statistic"), F.col("dof"))
    )
    return with_stat.select("statistic", "dof", p_value.alias("p_value"))


def chi_square_test(experiment: DataFrame, correction: bool = True) -> DataFrame:
    """Chi-square test of independence between arm and conversion; one row."""
    return chi_square_from_cells(ab_contingency(experiment), correction)


def converter_amounts(experiment: DataFrame, arms=(CONTROL, TREATMENT)) -> DataFrame:
    """Purchase amounts of converted users in the named arms (NULL amounts dropped, zeros kept)."""
    return experiment.where(
        F.col("group").isin(*arms) & (F.col("converted") == 1) & F.col("purchase_amount").isNotNull()
    ).select("group", "purchase_amount")


def welch_t_test(experiment: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Welch's two-sided t-test on converters' purchase amounts, control minus treatment.

    NULL amounts are dropped, zero amounts kept. statistic, dof and p_value are
    NULL when an arm has fewer than two amounts or the variance sum is 0.
    """
    amount = F.col("purchase_amount")
    sample = converter_amounts(experiment, (control, treatment))

    def arm(name: str):
        return F.when(F.col("group") == F.lit(name), amount)

    moments = sample.agg(
        F.count(arm(control)).cast("bigint").alias("n_control"),
        F.count(arm(treatment)).cast("bigint").alias("n_treatment"),
        (F.sum(arm(control)) / F.count(arm(control))).cast("double").alias("mean_control"),
        (F.sum(arm(treatment)) / F.count(arm(treatment))).cast("double").alias("mean_treatment"),
        F.var_samp(arm(control).cast("double")).alias("_var_c"),
        F.var_samp(arm(treatment).cast("double")).alias("_var_t"),
    )
    a = F.col("_var_c") / F.col("n_control")
    b = F.col("_var_t") / F.col("n_treatment")
    valid = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & ((a + b) > 0)
    statistic = F.when(valid, (F.col("mean_control") - F.col("mean_treatment")) / F.sqrt(a + b))
    dof = F.when(
        valid,
        F.pow(a + b, 2)
        / (F.pow(a, 2) / (F.col("n_control") - 1) + F.pow(b, 2) / (F.col("n_treatment") - 1)),
    )
    with_t = moments.select(
        "n_control",
        "n_treatment",
        F.when(F.col("n_control") > 0, F.col("mean_control")).alias("mean_control"),
        F.when(F.col("n_treatment") > 0, F.col("mean_treatment")).alias("mean_treatment"),
        statistic.alias("statistic"),
        dof.alias("dof"),
    )
    return with_t.withColumn("p_value", student_t_two_sided(F.col("statistic"), F.col("dof")))


def ab_test_analysis(
    experiment: DataFrame,
    alpha: float = 0.05,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """One row per test: 'conversion' (chi-square) and 'order_value' (Welch t).

    ``difference`` is treatment minus control: converted share for conversion,
    mean converter amount for order value. ``significant`` is p < alpha, false
    when p is NULL.
    """
    cells = ab_contingency(experiment)
    chi = chi_square_from_cells(cells, correction=True)

    def share(arm: str):
        in_arm = F.col("group") == F.lit(arm)
        return F.sum(F.when(in_arm, F.col("converted") * F.col("observed"))) / F.sum(F.when(in_arm, F.col("observed")))

    # Converted shares come from the few contingency cells, not another pass over the users.
    difference = cells.agg((share(treatment) - share(control)).cast("double")).scalar()
    conversion = chi.select(
        F.lit("conversion").alias("test"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("dof").cast("double").alias("dof"),
        F.col("p_value").cast("double").alias("p_value"),
        difference.alias("difference"),
    )
    welch = welch_t_test(experiment, control, treatment).select(
        F.lit("order_value").alias("test"),
        "statistic",
        "dof",
        "p_value",
        (F.col("mean_treatment") - F.col("mean_control")).alias("difference"),
    )
    both = conversion.unionByName(welch)
    return both.withColumn("significant", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def experiment_users(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per experiment user from a raw checkout log, and the users who saw both arms.

    A user's arm is that of their assignments; the arm on purchases is ignored. Their amount
    is that of the first purchase at or after the first assignment (``event_id`` decides
    between purchases of the same second), 0.00 without one. Users assigned to both arms
    are left out, since the tests need separate arms. Minima don't change with
    repeated rows, so copies needn't be removed first.
    """
    assigned = events.where("event_type = 'assigned'").groupBy("user_id").agg(
        F.min("group").alias("group"), F.max("group").alias("other_group"), F.min("event_time").alias("assigned_at")
    )
    in_one_arm = F.col("group") == F.col("other_group")
    bought = events.where("event_type = 'purchase'").select("user_id", "event_time", "event_id", "amount")
    first = (
        bought.join(assigned.where(in_one_arm).select("user_id", "assigned_at"), "user_id")
        .where("event_time >= assigned_at")
        .groupBy("user_id")
        .agg(F.min(F.struct("event_time", "event_id", "amount")).alias("purchase"))
    )
    has_bought = F.col("purchase").isNotNull()
    users = assigned.where(in_one_arm).join(first, "user_id", "left").select(
        "user_id",
        "group",
        has_bought.cast("int").alias("converted"),
        F.when(has_bought, F.col("purchase.amount")).otherwise(0).cast(MONEY).alias("purchase_amount"),
    )
    return users, assigned.where(~in_one_arm).select("user_id")
