from datetime import date

import numpy as np
import pandas as pd
import pytest

from barsieve.operators.learning import (
    fit_kmeans,
    fit_logistic_regression,
    fit_least_squares,
)
from barsieve.plans import models
from barsieve.plans.shared_sql import DATE_WINDOW, MARKET_CTES
from tests.support import make_df, collect_sorted_rows, run_sql, write_tables

FEATURES = ["x50", "x200", "xhigh"]
TRAINING_END = date(2024, 2, 29)


def reference_features(data_dir):
    return run_sql(
        data_dir,
        f"""WITH {MARKET_CTES}
        SELECT dt, code, "close" / sma50 - 1 AS x50, "close" / sma200 - 1 AS x200,
          "close" / high52 - 1 AS xhigh, lead("close", 20) OVER w / "close" - 1 AS y
        FROM history {DATE_WINDOW}
        QUALIFY "close" > 0 AND sma50 > 0 AND sma200 > 0 AND high52 > 0 ORDER BY dt, code""",
    ).to_pandas()


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(["dt", "code"], ignore_index=True)


def test_regression_matches_numpy_least_squares(spark, data_dir):
    expected = {}
    for day, day_pdf in reference_features(data_dir).dropna().groupby("dt"):
        if len(day_pdf) >= 8:
            design_matrix = np.column_stack([np.ones(len(day_pdf)), day_pdf[FEATURES]])
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, day_pdf.y)
            r2 = 1 - rss / (len(day_pdf) * day_pdf.y.var(ddof=0))
            expected[day] = pytest.approx(
                (len(day_pdf), *coefficients, r2), rel=1e-8, abs=1e-10
            )
    result_df = models.factor_return_regression(spark, data_dir)
    assert {row.dt: row[1:] for row in result_df.collect()} == expected != {}


def test_regression_returns_null_without_unique_solution(spark):
    points = [(0.1 * n, 0.3 * (n * n % 7)) for n in range(12)]
    rows = [
        *(("collinear", a, 3 * a + 0.7, b) for a, b in points),
        *(("constant feature", 0.1, a, b) for a, b in points),
        *(("constant target", a, b, 0.1) for a, b in points),
        *(("exact", a, b, 1 + 2 * a - 3 * b) for a, b in points),
    ]
    df = make_df(spark, "name STRING, a DOUBLE, b DOUBLE, y DOUBLE", rows).repartition(
        5
    )
    fits = [
        row[2:]
        for row in collect_sorted_rows(fit_least_squares(df, "name", ["a", "b"], "y"))
    ]
    assert fits[:2] == [(None,) * 4] * 2
    assert fits[2:] == [pytest.approx((0.1, 0, 0, None)), pytest.approx((1, 2, -3, 1))]


def test_stage_clusters_are_ordered_by_trend_and_fit_no_worse_than_quartiles(
    spark, data_dir
):
    stages_pdf = to_sorted_pandas(models.trend_stage_clusters(spark, data_dir))
    expected_pdf = reference_features(data_dir)
    pd.testing.assert_frame_equal(
        stages_pdf[["dt", "code"]], expected_pdf[["dt", "code"]]
    )
    pd.testing.assert_frame_equal(
        stages_pdf[FEATURES], expected_pdf[FEATURES].clip(-0.5, 0.5)
    )

    def compute_inertia(labels):
        centroids = stages_pdf[FEATURES].groupby(labels).transform("mean")
        return ((stages_pdf[FEATURES] - centroids) ** 2).values.sum()

    quartiles = 4 * (stages_pdf.x200.rank(method="first") - 1) // len(stages_pdf)
    means = stages_pdf.groupby("stage").x200.mean()
    assert list(means.index) == [0, 1, 2, 3] and means.is_monotonic_increasing
    assert stages_pdf.groupby(FEATURES).stage.nunique().max() == 1
    assert compute_inertia(stages_pdf.stage) <= compute_inertia(quartiles)


def test_kmeans_finds_small_clusters_despite_many_duplicate_points(spark):
    points_df = make_df(
        spark, "x DOUBLE", [(0.0,)] * 90 + [(-3.0,), (2.0,), (9.0,)] * 3
    )
    clustered_df = points_df.select(
        "x", fit_kmeans(points_df, ["x"], "x", 4)
    ).distinct()
    assert collect_sorted_rows(clustered_df) == [(-3, 0), (0, 1), (2, 2), (9, 3)]


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_generalizes_to_holdout_period(spark, data_root, scale):
    data_dir = str(data_root / scale)
    scored_pdf = to_sorted_pandas(models.rise_classifier(spark, data_dir))
    holdout_pdf = (
        reference_features(data_dir).query("dt > @TRAINING_END").reset_index(drop=True)
    )
    pd.testing.assert_frame_equal(
        scored_pdf[["dt", "code"]], holdout_pdf[["dt", "code"]]
    )
    has_label = holdout_pdf.y.notna()
    labels = holdout_pdf.y[has_label] > 0
    assert (scored_pdf.rose.notna() == has_label).all() and (
        scored_pdf.rose[has_label] == labels
    ).all()
    assert scored_pdf.probability.between(0, 1).all()
    baseline_auc = area_under_curve(holdout_pdf.x200[has_label], labels)
    assert area_under_curve(scored_pdf.probability[has_label], labels) >= max(
        baseline_auc - 0.05, 0.5
    )


def test_classifier_has_no_lookahead_bias(spark, sample_dir, tmp_path):
    earlier_bars = run_sql(
        sample_dir, "FROM stock_bars WHERE dt <= DATE '2024-03-08'"
    ).to_pylist()
    truncated_df = models.rise_classifier(
        spark, write_tables(tmp_path, stock_bars=earlier_bars[::-1])
    )
    full_df = models.rise_classifier(spark, sample_dir).where("dt <= DATE '2024-03-08'")
    columns = ("dt", "code", "probability")
    assert (
        collect_sorted_rows(truncated_df, *columns)
        == collect_sorted_rows(full_df, *columns)
        != []
    )


def test_logistic_regression_returns_smoothed_frequency_for_single_class(spark):
    df = make_df(spark, "x DOUBLE, rose BOOLEAN", [(0.1, True), (0.2, True)])
    assert (
        collect_sorted_rows(
            df.select(fit_logistic_regression(df, ["x"], "rose", ridge=1.0))
        )
        == [(0.75,)] * 2
    )
