import random

from pyspark.sql import functions as F

from barsieve.operators.components import component_roots
from barsieve.operators.lookup import salted_join
from tests.support import make_df, collect_sorted_rows


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    chain_nodes = random.Random(0).sample(range(60), 60)
    star_edges = [(99, leaf) for leaf in range(70, 90)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (65, 66),
        (66, 65),
        (67, 67),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        (66, 65),
        *((n, 70) for n in (*range(71, 90), 99)),
    ]
    assert (
        collect_sorted_rows(
            component_roots(make_df(spark, "a BIGINT, b BIGINT", edges))
        )
        == expected
    )


def test_salted_join_matches_unsalted_join(spark, large_plans):
    skewed_df = spark.range(90).withColumn(
        "k", F.when(F.col("id") < 60, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 90, 2).select(
        F.col("id").alias("k"), (-F.col("id")).alias("v")
    )
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, "k", "left")
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "k", "left"))
