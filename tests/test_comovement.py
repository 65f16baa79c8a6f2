import numpy as np
import pyarrow as pa
import pytest

from barsieve.operators.comovement import find_correlated_groups, find_similar_pairs
from barsieve.plans import comovement
from tests.support import date_range, make_df, june, collect_sorted_rows, run_sql


def recent_returns(data_dir):
    """Build a date-by-symbol matrix of the last 120 returns for eligible symbols."""
    bars_pdf = run_sql(data_dir, "FROM stock_bars").to_pandas()
    closes = bars_pdf.pivot(index="dt", columns="code", values="close").tail(121)
    returns = closes.loc[:, (closes > 0).all()].pct_change().iloc[1:]
    return returns.loc[:, returns.nunique() > 1]


def assert_pairs_match(result_df, codes, correlations):
    rows, columns = np.nonzero(np.triu(correlations >= 0.9, 1))
    true_pairs = {
        (codes[a], codes[b]): correlations[a, b] for a, b in zip(rows, columns)
    }
    actual = result_df.collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.9 * len(true_pairs) > 0
    expected = [true_pairs[row[:2]] for row in actual]
    assert [row.correlation for row in actual] == pytest.approx(expected)


def test_approx_pairs_match_full_correlation_matrix(spark, data_dir):
    returns = recent_returns(data_dir)
    result_df = comovement.approx_comoving_pairs(spark, data_dir)
    assert_pairs_match(result_df, returns.columns, returns.corr().to_numpy())


def test_finds_pairs_near_threshold_and_in_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((150, 120))
    noisy_copies = base_vectors + 0.47 * rng.standard_normal((150, 120))
    dense_cluster = rng.standard_normal(120) + 0.01 * rng.standard_normal((150, 120))
    matrix = np.vstack([base_vectors, noisy_copies, dense_cluster])
    matrix -= matrix.mean(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    codes = [f"{i:03d}" for i in range(len(matrix))]
    vectors_df = spark.createDataFrame(
        pa.table({"code": codes, "vector": list(matrix)})
    )
    result_df = find_similar_pairs(vectors_df, 120, 0.9, tile_symbols=40)
    assert_pairs_match(result_df, codes, matrix @ matrix.T)


def test_market_component_matches_svd(spark, data_dir):
    returns = recent_returns(data_dir)
    first_component = np.linalg.svd(
        (returns - returns.mean()) / returns.std(), full_matrices=False
    )[0][:, 0]
    expected_loadings = np.array(
        [np.corrcoef(returns[code], first_component)[0, 1] for code in returns]
    )
    expected_loadings *= np.sign(expected_loadings.sum())
    codes, actual_loadings, explained_variance = zip(
        *collect_sorted_rows(comovement.market_component(spark, data_dir))
    )
    assert list(codes) == list(returns.columns)
    assert actual_loadings == pytest.approx(expected_loadings)
    assert explained_variance == pytest.approx(
        [np.mean(expected_loadings**2)] * len(codes)
    )


def test_correlated_groups_are_transitive_and_constant_returns_are_singletons(spark):
    days = date_range(june(1), 80)
    returns = np.random.default_rng(4).standard_normal(len(days))
    # Adjacent symbols in the chain overlap on ten dates; non-adjacent symbols do not overlap.
    rows = [
        (days[i], code, returns[i])
        for start, code in zip(range(0, 60, 10), "FBDAEC")
        for i in range(start, start + 20)
    ]
    rows += [(days[i], "BRIEF", returns[i]) for i in range(9)]
    rows += [(day, code, 0.1) for day in days for code in ("FLAT", "LEVEL")]
    groups_df = find_correlated_groups(
        make_df(spark, "dt DATE, code STRING, gain DOUBLE", rows), 10, 0.5
    )
    singletons = [(code, code, 1) for code in ("BRIEF", "FLAT", "LEVEL")]
    assert collect_sorted_rows(groups_df) == sorted(
        [*((code, "A", 6) for code in "ABCDEF"), *singletons]
    )
