"""Repository similarity based on shared developers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from repoweave.model import Graph
from repoweave.operators.edges import (
    contributions,
    linked_pairs,
    with_endpoint_attributes,
)
from repoweave.operators.overlaps import shared_groups
from repoweave.operators.skew import (
    many_to_many_join,
    with_running_totals,
    spread_join,
    with_group_totals,
)
from repoweave.sources.scratch import materialize, releases_scratch

# Loosens the size filters so that floating-point rounding cannot drop a valid pair.
_FLOAT_TOLERANCE = 1e-9


def shared_developers(graph: Graph) -> DataFrame:
    """Return developer counts, shared developer count and Jaccard index for each pair of linked repositories."""
    memberships = materialize(_repo_memberships(graph))
    pairs = materialize(linked_pairs(graph, "repo"))
    shared_counts = (
        shared_groups(pairs, memberships)
        .groupBy("src", "dst")
        .agg(count("*").alias("shared"))
    )
    developer_counts = memberships.groupBy("member").count().toDF("id", "size")
    pair_counts = with_endpoint_attributes(
        pairs.join(shared_counts, ["src", "dst"], "left"), developer_counts, "left"
    ).fillna(0)
    return pair_counts.selectExpr(
        "src AS repo_a",
        "dst AS repo_b",
        "src_size AS developers_a",
        "dst_size AS developers_b",
        "shared",
        "try_divide(shared, src_size + dst_size - shared) AS jaccard",
    )


@releases_scratch
def similar_repos(
    graph: Graph, threshold: float = 0.5, min_developers: int = 3
) -> DataFrame:
    """Return every pair of repositories whose developer sets have a Jaccard index of at least ``threshold``.

    This is an exact set-similarity join. Identical developer sets are deduplicated before comparison,
    so large numbers of forks add no cost until the result is expanded.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not {threshold}")
    memberships = materialize(_repo_memberships(graph))
    canonical_mapping = materialize(
        _group_identical_developer_sets(memberships, min_developers)
    )
    canonical_repos = canonical_mapping.filter("member = original")
    canonical_memberships = materialize(
        spread_join(memberships, canonical_repos.select("member", "size"), "member")
    )

    similar_pairs = (
        shared_groups(
            _prefix_filter_candidates(canonical_memberships, threshold),
            canonical_memberships.drop("size"),
        )
        .groupBy("src", "dst", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr("src", "dst", "shared", "shared / (sizes - shared) AS jaccard")
        .filter(col("jaccard") >= threshold)
    )
    identical_pairs = canonical_repos.filter("copies > 1").selectExpr(
        "original AS src", "original AS dst", "size AS shared", "1D AS jaccard"
    )
    src_expanded = spread_join(
        similar_pairs.unionByName(identical_pairs),
        canonical_mapping.selectExpr("original AS src", "member AS a"),
        "src",
    )
    expanded_pairs = many_to_many_join(
        src_expanded,
        canonical_mapping.selectExpr("original AS dst", "member AS b"),
        "dst",
    )
    return expanded_pairs.filter("src <> dst OR a < b").selectExpr(
        "least(a, b) AS repo_a", "greatest(a, b) AS repo_b", "shared", "jaccard"
    )


def _repo_memberships(graph: Graph) -> DataFrame:
    """Return repositories as ``member`` and developers as ``group``, so ``shared_groups`` finds shared developers."""
    return contributions(graph).selectExpr("repo_id AS member", "actor_id AS group")


def _group_identical_developer_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Group repositories by developer set and return ``(member, size, original, copies)``.

    ``original`` is the smallest repository id with the same set, and ``copies`` is how many repositories have it.
    Sets are compared by an order-independent 128-bit hash, so no set has to be collected into a single row.
    """
    digests = memberships.groupBy("member").agg(
        count("*").alias("size"),
        expr(
            "struct(bit_xor(xxhash64(1, group)), bit_xor(xxhash64(2, group)), count(*)) AS digest"
        ),
    )
    eligible = digests.filter(col("size") >= min_size)
    return with_group_totals(
        eligible, "digest", original=F.min("member"), copies=count("*")
    ).drop("digest")


def _prefix_filter_candidates(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``(src, dst, sizes)`` that can reach the threshold (Xiao et al., 2008).

    With developers sorted by ascending frequency, a similar pair must share a developer early enough in both
    lists to still reach the required overlap. High-frequency developers fall outside these prefixes and generate
    no pairs. The smaller repository's size, bucketed geometrically, is part of the join key to prune pairs by size.
    """
    band_template = "floor(log(1.25, {}))"
    min_overlap_ratio = threshold / (1 + threshold) - _FLOAT_TOLERANCE
    with_frequencies = with_group_totals(memberships, "group", repos=count("*"))
    ranked = with_running_totals(
        with_frequencies, "member", [desc("repos"), "group"], remaining=lit(1)
    )

    smaller_prefixes = ranked.filter(
        f"remaining >= {2 * min_overlap_ratio}D * size"
    ).selectExpr(
        "group",
        f"{band_template.format('size')} AS band",
        "member AS dst",
        "size AS dst_size",
        "remaining AS dst_remaining",
    )
    larger_prefixes = (
        ranked.withColumns(
            {
                "fewest": expr(
                    f"greatest(ceil({threshold - _FLOAT_TOLERANCE}D * size), 1)"
                ),
                "most": expr(
                    f"least(size, floor(remaining / {min_overlap_ratio}D) - size)"
                ),
            }
        )
        .filter("fewest <= most")
        .selectExpr(
            "group",
            "member AS src",
            "size",
            "remaining",
            f"explode(sequence({band_template.format('fewest')}, {band_template.format('most')})) AS band",
        )
    )
    return (
        many_to_many_join(larger_prefixes, smaller_prefixes, ["group", "band"])
        .filter("dst_size < size OR (dst_size = size AND dst < src)")
        .filter(
            f"least(remaining, dst_remaining) >= {min_overlap_ratio}D * (size + dst_size)"
        )
        .selectExpr("src", "dst", "size + dst_size AS sizes")
        .distinct()
    )
