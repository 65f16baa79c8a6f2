"""Models fitted from aggregates, so that training data is never collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barsieve.functions.numeric import varies
from barsieve.sources.scratch import materialize, scratch_scope

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, group: str, features: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS per group, returning the ``rows`` count, ``intercept``, feature slopes and ``r2``.

    One aggregation computes each group's covariance matrix, which is solved in column expressions
    with the sweep operator (Goodnight, 1979). The fit is null if the slopes are not unique, and
    ``r2`` is also null if the target is constant.
    """
    names = [*features, target]
    target_idx = len(features)
    cells = list(combinations_with_replacement(range(len(names)), 2))

    def cell(i: int, j: int) -> Column:
        return F.col(f"c{min(i, j)}_{max(i, j)}")

    def sweep_cell(i: int, j: int, pivot: int) -> Column:
        if i == j == pivot:
            return -F.col("inverse")
        if pivot in (i, j):
            return cell(i, j) * F.col("inverse")
        return cell(i, j) - cell(i, pivot) * cell(pivot, j) * F.col("inverse")

    fit = df.groupBy(group).agg(
        F.count("*").alias("rows"),
        reduce(and_, map(varies, features)).alias("unique"),
        varies(target).alias("target_varies"),
        *(F.avg(name).alias(f"mean{i}") for i, name in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in cells),
    )
    fit = fit.withColumns({f"variance{i}": cell(i, i) for i in range(len(names))})
    for pivot in range(target_idx):
        full_rank = F.col("unique") & (
            cell(pivot, pivot) > _COLLINEARITY_TOLERANCE * F.col(f"variance{pivot}")
        )
        inverse = F.try_divide(F.lit(1.0), cell(pivot, pivot))
        fit = fit.withColumn("inverse", F.when(full_rank, inverse))
        fit = fit.withColumns({f"c{i}_{j}": sweep_cell(i, j, pivot) for i, j in cells})

    mean_effect = reduce(
        add, (cell(i, target_idx) * F.col(f"mean{i}") for i in range(target_idx))
    )
    residual_ratio = F.try_divide(
        cell(target_idx, target_idx), F.col(f"variance{target_idx}")
    )
    return fit.select(
        group,
        "rows",
        (F.col(f"mean{target_idx}") - mean_effect).alias("intercept"),
        *(cell(i, target_idx).alias(name) for i, name in enumerate(features)),
        F.when(F.col("target_varies"), 1 - residual_ratio).alias("r2"),
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    order_by: str,
    k: int,
    *,
    tolerance: float = 0.01,
) -> Column:
    """Fit up to ``k`` clusters and return labels numbered from 0 by ascending ``order_by`` mean.

    Uses Lloyd's k-means, initialized from quantile bins of ``order_by``. The error never increases,
    so the fit is at least as good as those bins, which random initialization does not guarantee.
    Each iteration is one aggregation over ``df``, which should be materialized. Iteration stops
    when the relative reduction in squared error falls below ``tolerance`` or, while a cluster is
    still empty, when the error stops decreasing.
    """

    def summarize(label: Column) -> list[Row]:
        clusters = df.groupBy(label.alias("label")).agg(
            F.array(*map(F.avg, features)).alias("centre"),
            F.array(*map(F.min, features)).alias("lowest"),
            F.array(*map(F.max, features)).alias("highest"),
            (F.count("*") * reduce(add, map(F.var_pop, features))).alias("error"),
        )
        return sorted(
            clusters.collect(), key=lambda row: row.centre[features.index(order_by)]
        )

    quantiles = df.approxQuantile(order_by, [i / k for i in range(1, k)], 1e-4)
    label = sum(
        ((F.col(order_by) > quantile).cast("int") for quantile in quantiles), F.lit(0)
    )
    clusters, error = summarize(label), math.inf
    while True:
        previous_error = error
        error = sum(cluster.error for cluster in clusters)
        seeds = _reseed_empty_clusters(clusters)[: k - len(clusters)]
        min_improvement = 0 if seeds else tolerance
        if not (clusters and error < previous_error * (1 - min_improvement)):
            break
        label = _nearest_centroid(
            features, [*(cluster.centre for cluster in clusters), *seeds]
        )
        clusters = summarize(label)
    sorted_labels = F.lit([cluster.label for cluster in clusters]).cast("array<bigint>")
    return (F.array_position(sorted_labels, label.cast("long")) - 1).cast("int")


def _reseed_empty_clusters(clusters: Sequence[Row]) -> list[list[float]]:
    """Return candidate centroids for clusters left empty by ties.

    Each is an existing centroid moved to its cluster's farthest bound, highest-error cluster first.
    """
    seeds = []
    for cluster in sorted(clusters, key=lambda cluster: -cluster.error):
        if cluster.lowest != cluster.highest:
            centroid = list(cluster.centre)
            bounds = [*enumerate(cluster.lowest), *enumerate(cluster.highest)]
            axis, bound = max(bounds, key=lambda item: abs(item[1] - centroid[item[0]]))
            centroid[axis] = bound
            seeds.append(centroid)
    return seeds


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        deltas = (
            f"({name} - {coordinate!r}D)"
            for name, coordinate in zip(features, centroid)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")
    return F.array_position(distances, F.array_min(distances))


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    ridge: float,
    grid: float = 0.01,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as a column.

    Features are first rounded to multiples of ``grid`` and rows are counted per cell, so that for
    bounded features the solver iterates over a bounded table. If only one class is present, the
    probability is the Laplace-smoothed frequency of the positive class.
    """
    cell = F.array(*(F.rint(F.col(name) / grid) * grid for name in features))
    with scratch_scope():
        label_col = F.col(label).cast("double")
        counts = df.groupBy(cell.alias("cell"), label_col.alias("label")).count()
        counts = materialize(counts)
        class_counts = dict(counts.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            return F.lit(
                (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
            )
        estimator = LogisticRegression(weightCol="count", regParam=ridge)
        model = estimator.fit(counts.withColumn("features", array_to_vector("cell")))

    # Round off floating-point noise from summation order, so that probabilities are reproducible.
    weights = model.coefficients.toArray().round(6).tolist()
    terms = (F.col(name) * weight for name, weight in zip(features, weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
