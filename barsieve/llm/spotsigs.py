"""SpotSigs fingerprinting and near-duplicate clustering using only built-in Spark functions.

Articles and auxiliaries are common in prose and rare in menus and lists. A *signature* is one such
anchor word plus the chain of content words after it, and a text's fingerprint is the set of its
signatures. See Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate
Detection in Large Web Collections" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.functions.planning import prevent_inlining
from barsieve.limits import TASK_ROWS, limit
from barsieve.llm.expressions import array_indexes, let
from barsieve.operators.components import component_roots
from barsieve.operators.lookup import salted_join
from barsieve.sources.scratch import written

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = (
    *"a an and are as be by for from has have in is it of on that the this to was with".split(),
    *"auf das dem den der des die ein eine einen für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las los no para por se su una y".split(),
)

# Prevents rounding errors from pruning a pair whose similarity is exactly the threshold.
_EPSILON = 1e-9


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    If their sizes alone rule out reaching ``threshold``, skip the comparison and return 0.
    """
    sizes = F.size(left), F.size(right)
    min_size = F.least(*sizes)
    max_size = F.greatest(*sizes)
    jaccard = let(
        F.size(F.array_intersect(left, right)), lambda n: n / (min_size + max_size - n)
    )
    is_pruned = min_size < (threshold - _EPSILON) * max_size
    return F.when(max_size == 0, 1.0).when(is_pruned, 0.0).otherwise(jaccard)


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures of ``chain_words`` content words, taking every ``spot_distance``-th one."""

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_words: int = 2
    spot_distance: int = 1

    def __post_init__(self):
        require_count("chain_words", self.chain_words)
        require_count("spot_distance", self.spot_distance)

    def fingerprint(self, text: Column) -> Column:
        """Return the text's sorted, distinct signatures, formatted like ``the:quick:fox``.

        Words are lowercased runs of letters and digits. Chains are truncated at the end of the
        text. If a text has no anchor, every word is used as one, so only null texts and texts
        without words have an empty fingerprint. The cost is linear in the text length.
        """

        def build_signature(
            anchor: Column, content_words: Column, start: Column
        ) -> Column:
            steps = range(1, self.chain_words + 1)
            chain = (
                F.get(content_words, start + (step * self.spot_distance - 1))
                for step in steps
            )
            return F.concat_ws(":", anchor, *chain)

        def extract_signatures(words: Column, is_anchor: Column) -> Column:
            def build_chains(content_words: Column) -> Column:
                # Of the words before the n-th anchor, all but n are content words.
                anchor_indexes = F.filter(array_indexes(words), lambda i: is_anchor[i])
                anchored = F.transform(
                    anchor_indexes,
                    lambda i, n: build_signature(words[i], content_words, i - n),
                )
                fallback = F.transform(
                    words, lambda word, i: build_signature(word, content_words, i + 1)
                )
                return F.when(
                    F.size(content_words) < F.size(words), anchored
                ).otherwise(fallback)

            return let(F.filter(words, lambda _, i: ~is_anchor[i]), build_chains)

        def words_to_signatures(words: Column) -> Column:
            anchor_flags = F.transform(words, lambda word: word.isin(*self.anchors))
            return let(
                anchor_flags, lambda is_anchor: extract_signatures(words, is_anchor)
            )

        tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
        return F.sort_array(
            F.array_distinct(let(F.array_remove(tokens, ""), words_to_signatures))
        )

    def compare(
        self, df: DataFrame, other_cols: Sequence[str], threshold: float = 0.0
    ) -> DataFrame:
        """Add the ``fingerprint`` of ``text`` and compare it with each column in ``other_cols``.

        Each adds ``NAME_fingerprint`` and its ``jaccard_similarity`` as ``near_NAME``. Existing
        columns with those names are replaced and the rest are kept. The comparison is row-wise, so
        it needs no shuffle.
        """
        df = df.withColumn(
            "fingerprint", prevent_inlining(self.fingerprint(F.col("text")))
        )
        for name in other_cols:
            fingerprint_col = f"{name}_fingerprint"
            df = df.withColumn(
                fingerprint_col, prevent_inlining(self.fingerprint(F.col(name)))
            )
            similarity = jaccard_similarity(
                F.col("fingerprint"), F.col(fingerprint_col), threshold
            )
            df = df.withColumn(f"near_{name}", similarity)
        return df

    def classes(self, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``class_id`` per row.

        Documents share an edge if their ``jaccard_similarity`` is at least ``threshold``, and
        ``class_id`` is the minimum id in the connected component. Pruning causes no false
        negatives. Identical fingerprints are deduplicated before matching, so all null texts and
        texts without words form one cluster.

        Ids may be null or duplicated: each row gets its own result, and ``class_id`` is null only
        if all ids in the cluster are. Other columns are ignored, and empty input returns no rows.
        """
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold!r}"
            )
        hashes = F.transform(self.fingerprint(F.col("text")), lambda x: F.xxhash64(x))
        df = docs.select("doc_id", prevent_inlining(hashes).alias("signatures"))
        df = written(df.withColumn("set", F.xxhash64("signatures")))
        signature_sets = written(df.select("set", "signatures").dropDuplicates(["set"]))

        roots = _cluster_sets(signature_sets, threshold).withColumnRenamed(
            "node", "set"
        )
        members = df.select("doc_id", "set", F.size("signatures").alias("n_signatures"))
        members = salted_join(members, roots, "set", "left")
        members = written(members.withColumn("root", F.coalesce("root", "set")))
        cluster_ids = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        return salted_join(members, cluster_ids, "root").select(
            "doc_id", "n_signatures", "class_id"
        )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index, partitioned by set size, in which similar sets share a ``bucket``.

    Length filtering: the threshold bounds the size ratio of similar sets, so each set is indexed
    in its own partition and the next. Prefix filtering: with signatures ordered by ascending
    frequency, similar sets share one of their first few, so only those are indexed. ``rest`` counts
    the signatures from the indexed one onward.
    """
    size = F.col("size")
    sized = signature_sets.select(
        "set", F.size("signatures").alias("size"), "signatures"
    )
    exploded = sized.select("set", "size", F.explode("signatures").alias("signature"))
    shared_counts = written(exploded.groupBy("signature").count().filter("count > 1"))
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    ordered = salted_join(exploded, shared_counts, "signature").groupBy("set", "size")
    ordered = ordered.agg(by_frequency.alias("shared"), F.count("*").alias("n_shared"))

    entries = ordered.select("*", F.posexplode("shared").alias("place", "signature"))
    entries = entries.withColumn("rest", F.col("n_shared") - F.col("place"))
    entries = entries.filter(F.col("rest") >= (threshold - _EPSILON) * size)
    size_partition = F.floor(F.log(1.001 / threshold, size))
    entries = entries.withColumn(
        "partition", F.explode(F.array(size_partition, size_partition + 1))
    )
    bucket = F.xxhash64("signature", "partition").alias("bucket")
    return written(entries.select(bucket, "set", "size", "rest"))


def _cluster_sets(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Cluster the signature sets and return their ``component_roots``.

    Each set is first compared with one representative of each of its buckets, which merges large
    groups of near-duplicates in linear time. Only sets still in different clusters are then paired.
    """
    index = _build_inverted_index(signature_sets, threshold)
    representatives = index.groupBy("bucket").agg(F.min("set").alias("other"))
    initial_edges = _verify_pairs(
        salted_join(index, representatives, "bucket"), signature_sets, threshold
    )
    roots = component_roots(initial_edges)
    labeled = index.join(roots.withColumnRenamed("node", "set"), "set", "left")
    labeled = written(labeled.withColumn("root", F.coalesce("root", "set")))
    cross_edges = _verify_pairs(
        _pairs_across_classes(labeled, threshold), signature_sets, threshold
    )
    return component_roots(roots.union(cross_edges))


def _pairs_across_classes(index: DataFrame, threshold: float) -> DataFrame:
    """Pair each set outside a bucket's largest cluster with the bucket's sets in other clusters."""
    cluster_sizes = index.groupBy("bucket", "root").count()
    bucket_size = F.sum("count")
    num_probes = F.sum("count") - F.max("count")
    required_tiles = F.ceil(
        bucket_size.cast("double") * num_probes / limit(index.sparkSession, TASK_ROWS)
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.least(required_tiles, bucket_size).alias("tiles"),
    )
    entries = written(salted_join(index, bucket_stats.filter("tiles > 0"), "bucket"))

    in_largest_cluster = F.col("root") == F.col("largest")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    probe = F.struct("set", "size", "rest", "root").alias("probe")
    probes = entries.filter(~in_largest_cluster).select("bucket", probe, all_tiles)
    pairs = entries.withColumn("tile", F.pmod("set", "tiles")).join(
        probes, ["bucket", "tile"]
    )
    max_overlap = F.least("rest", "probe.rest")
    min_union = F.col("size") + F.col("probe.size") - max_overlap
    may_match = max_overlap >= (threshold - _EPSILON) * min_union
    is_canonical_pair = in_largest_cluster | (F.col("root") < F.col("probe.root"))
    return pairs.filter(is_canonical_pair & may_match).select(
        "set", F.col("probe.set").alias("other")
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct ``(set, other)`` pairs whose Jaccard similarity meets ``threshold``."""
    pairs = written(pairs.select("set", "other").filter("set != other").distinct())
    other_sets = signature_sets.toDF("other", "other_signatures")
    joined = salted_join(salted_join(pairs, signature_sets, "set"), other_sets, "other")
    is_similar = (
        jaccard_similarity(F.col("signatures"), F.col("other_signatures"), threshold)
        >= threshold
    )
    return joined.filter(is_similar).select("set", "other")
