"""Deduplication, change detection and revision history for versioned rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.limits import TASK_ROWS, broadcast_if_small, limit
from barsieve.operators.slicing import with_slices
from barsieve.schemas import BAR_KEY, FIGURES
from barsieve.sources.scratch import materialize


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_cols``. Nulls sort first.

    Tied rows must be exact duplicates, and a single order column must not be null. Uses an
    aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    if len(order_cols) > 1:
        return _deduplicate_by_order(df, key_cols, order_cols, F.max)
    # Aggregate each column separately so numeric rows stay in Spark's codegen hash aggregate.
    agg_exprs = (
        F.max_by(name, order_cols[0]).alias(name)
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*agg_exprs)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_cols``."""
    return _deduplicate_by_order(df, key_cols, order_cols, F.min)


def _deduplicate_by_order(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*order_cols, *value_cols)).alias("_kept")
    )
    return deduplicated_df.select(*key_cols, "_kept.*")


def classify_changes(stored_bars: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each bar in a batch as an insert, an update or unchanged against the stored bars."""
    old = F.col("old")
    changed_fields = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(F.col(name)), name) for name in FIGURES)
    )
    outcome = (
        F.when(old.isNull(), "insert")
        .when(changed_fields == "", "unchanged")
        .otherwise("update")
    )
    existing_df = stored_bars.select(*BAR_KEY, F.struct(*FIGURES).alias("old"))
    return batch.join(existing_df, list(BAR_KEY), "left").select(
        *BAR_KEY,
        "seq",
        outcome.alias("outcome"),
        F.when(outcome == "update", changed_fields).alias("changed_fields"),
        old["close"].alias("old_close"),
        F.col("close").alias("new_close"),
    )


def build_revision_history(stored_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each updated bar: the stored row, then changes by ``seq``.

    Each version has a ``version_no`` and is valid from ``from_seq`` until ``to_seq``. A bar with
    too many updates for one task is range-partitioned by ``seq``, and the results are merged.
    """
    key_cols = list(BAR_KEY)
    update_counts = materialize(updates.groupBy(*key_cols).count())
    changelog = updates.unionByName(
        stored_bars.join(update_counts, key_cols, "left_semi"), allowMissingColumns=True
    )
    changelog = changelog.select(*key_cols, "seq", F.struct(*FIGURES).alias("figures"))

    skewed_keys = update_counts.filter(
        F.col("count") > limit(changelog.sparkSession, TASK_ROWS)
    )
    skewed_key_count = skewed_keys.count()
    if skewed_key_count:
        skewed_keys = broadcast_if_small(skewed_keys, skewed_key_count)
        unskewed_versions = _assign_version_numbers(
            changelog.join(skewed_keys, key_cols, "left_anti"), key_cols
        )
        skewed_changelog = materialize(
            changelog.join(skewed_keys, key_cols, "left_semi").distinct()
        )
        versions = unskewed_versions.unionByName(
            _assign_version_numbers_by_slice(skewed_changelog)
        )
    else:
        versions = _assign_version_numbers(changelog, key_cols)
    from_seq = F.col("seq").alias("from_seq")
    return versions.select(*key_cols, "version_no", from_seq, "to_seq", "figures.*")


def _assign_version_numbers(
    changelog: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("seq")
    return (
        changelog.withColumn(
            "_repeats", F.col("figures").eqNullSafe(F.lag("figures").over(window))
        )
        .filter(~F.col("_repeats"))
        .select(
            *changelog.columns,
            F.row_number().over(window).cast("long").alias("version_no"),
            F.lead("seq").over(window).alias("to_seq"),
        )
    )


def _assign_version_numbers_by_slice(changelog: DataFrame) -> DataFrame:
    slice_key = [*BAR_KEY, "_slice"]
    sliced_df = with_slices(changelog, BAR_KEY, "seq", "seq")
    slice_versions = materialize(_assign_version_numbers(sliced_df, slice_key))

    # A slice's first row is not a new version if the previous slice ended with the same values.
    window = Window.partitionBy(*BAR_KEY).orderBy("_slice")
    reverse_window = Window.partitionBy(*BAR_KEY).orderBy(F.desc("_slice"))
    is_continuation = F.col("_continues")
    new_version_count = F.col("states") - is_continuation.cast("long")
    first_change_seq = F.when(is_continuation, F.col("head.to_seq")).otherwise(
        F.col("head.seq")
    )
    slice_offsets = materialize(
        slice_versions.groupBy(*slice_key)
        .agg(
            F.count("*").alias("states"),
            F.min_by(F.struct("seq", "to_seq", "figures"), "version_no").alias("head"),
            F.max_by("figures", "version_no").alias("tail"),
        )
        .withColumn(
            "_continues", F.col("head.figures").eqNullSafe(F.lag("tail").over(window))
        )
        .select(
            *slice_key,
            is_continuation,
            (F.sum(new_version_count).over(window) - F.col("states")).alias("_offset"),
            F.min(first_change_seq)
            .over(reverse_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_next_change"),
        )
    )
    return (
        slice_versions.join(
            broadcast_if_small(slice_offsets, slice_offsets.count()), slice_key
        )
        .filter(~is_continuation | (F.col("version_no") > 1))
        .select(
            *changelog.columns,
            (F.col("version_no") + F.col("_offset")).alias("version_no"),
            F.coalesce("to_seq", "_next_change").alias("to_seq"),
        )
    )
