"""Users made from a raw checkout log, and resampled revenue, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

import numpy as np
import pytest

from basketry.operators.experiments import experiment_users
from basketry.operators.resampling import ab_revenue_interval
from tests.fixtures import experiment_rows, ts

EVENTS = "event_id long, user_id long, group string, event_type string, amount decimal(10,2), event_time timestamp_ntz"


def test_users_from_a_log(spark):
    day = "2026-07-01 10:00:0"
    rows = [
        # The purchase before the assignment doesn't count; of two at the same second the lower id does.
        (1, 1, "Control", "assigned", None, ts(day + "5")),
        (2, 1, "Control", "purchase", D("9.00"), ts(day + "4")),
        (4, 1, "Treatment", "purchase", D("8.00"), ts(day + "5")),
        (3, 1, "Control", "purchase", D("7.00"), ts(day + "5")),
        (3, 1, "Control", "purchase", D("7.00"), ts(day + "5")),
        # Both arms: left out.
        (5, 2, "Control", "assigned", None, ts(day + "1")),
        (6, 2, "Treatment", "assigned", None, ts(day + "2")),
        # No assignment: no user. No amount: it stays unknown. No purchase: zero.
        (7, 3, "Control", "purchase", D("5.00"), ts(day + "1")),
        (8, 4, "Treatment", "assigned", None, ts(day + "1")),
        (9, 4, "Treatment", "purchase", None, ts(day + "2")),
        (10, 5, "Treatment", "assigned", None, ts(day + "1")),
    ]
    users, left_out = experiment_users(spark.createDataFrame(rows, EVENTS))
    assert sorted(map(tuple, users.collect())) == [
        (1, "Control", 1, D("7.00")), (4, "Treatment", 1, None), (5, "Treatment", 0, D("0.00")),
    ]
    assert [row[0] for row in left_out.collect()] == [2]


def _experiment(spark, control, treatment):
    (spec, rows), = experiment_rows([(0, a) for a in control], [(1, a) for a in treatment]).items()
    return spark.createDataFrame(rows, spec.struct)


def test_interval_matches_drawing_users_one_by_one(spark):
    draw = np.random.default_rng(4)
    control, treatment = (np.round(draw.exponential(40, n) * (draw.random(n) < 0.2), 2) for n in (400, 300))
    experiment = _experiment(spark, [*control, None], treatment)
    row = ab_revenue_interval(experiment).first()
    drawn = [draw.choice(treatment, (20_000, 300)).mean(axis=1), draw.choice(control, (20_000, 400)).mean(axis=1)]
    low, high = np.percentile(drawn[0] - drawn[1], [2.5, 97.5])
    assert (row.control_users, row.treatment_users) == (400, 300)
    assert row.difference == pytest.approx(treatment.mean() - control.mean())
    assert abs(row.ci_low - low) < 0.05 * (high - low) and abs(row.ci_high - high) < 0.05 * (high - low)
    assert ab_revenue_interval(experiment.orderBy("purchase_amount").repartition(3)).first() == row


def test_interval_without_an_arm(spark):
    row = ab_revenue_interval(_experiment(spark, [1.0, 3.0], [])).first()
    assert tuple(row) == (2, 0, 2.0, None, None, None, None)
    assert tuple(ab_revenue_interval(_experiment(spark, [1.0], []).limit(0)).first()) == (0, 0, None, None, None, None, None)
