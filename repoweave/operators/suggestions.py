"""Fuzzy matching of mistyped repository names in requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    expr,
    levenshtein,
    lit,
    nullif,
    xxhash64,
)

from repoweave.functions.names import normalize_name
from repoweave.model import Graph
from repoweave.operators.skew import spread_join, top_k


def suggest_names(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return ``(seed, repo_id, repo_name, distance)`` for each distinct ``seed`` that matches no repository name.

    Matching ignores case and surrounding spaces, and allows a Levenshtein distance of at most 1. Candidates
    are ranked by smallest distance, then highest influence, then smallest id; no match yields nulls.

    Strings within one edit become equal when at most one character is deleted from each, so an equi-join
    on deletion variants finds every match. Such strings also share their first or second half, which
    serves as a blocking key to prune most names before their variants are generated.
    """
    repos = graph.named("repo")
    unmatched = (
        seeds.select("seed")
        .distinct()
        .join(repos.selectExpr("name AS seed").distinct(), "seed", "left_anti")
    )
    unmatched = unmatched.withColumn("text", normalize_name("seed")).withColumn(
        "text_id", xxhash64("text")
    )
    names = top_k(
        repos.withColumn("text", normalize_name("name")),
        "text",
        [desc_nulls_last("influence"), "id"],
        1,
    )

    name_halves = _halves(names.select("id", "text"), "array(length(text))")
    seed_halves = _halves(
        unmatched.select("text_id", "text"),
        "sequence(length(text) - 1, length(text) + 1)",
    )
    variant_matches = spread_join(
        _hash_deletion_variants(seed_halves, name_halves),
        _hash_deletion_variants(name_halves, seed_halves),
        "variant",
    )
    candidates = spread_join(
        variant_matches.select("text_id", "id").distinct(), repos, "id"
    )

    scored = spread_join(unmatched, candidates, "text_id", "left").withColumn(
        "distance", nullif(levenshtein("text", normalize_name("name"), 1), lit(-1))
    )
    best_matches = top_k(
        scored,
        "seed",
        [asc_nulls_last("distance"), desc_nulls_last("influence"), "id"],
        1,
    )
    return best_matches.selectExpr(
        "seed",
        "if(distance IS NULL, NULL, id) AS repo_id",
        "if(distance IS NULL, NULL, name) AS repo_name",
        "distance",
    )


def _halves(texts: DataFrame, name_lengths: str) -> DataFrame:
    """Add a ``half`` blocking key for the text's prefix and suffix, each sized to half of every given name length."""
    prefix_hash = "xxhash64(n, 0, left(text, int(n DIV 2)))"
    suffix_hash = "xxhash64(n, 1, right(text, int(n - n DIV 2)))"
    with_lengths = texts.selectExpr("*", f"explode({name_lengths}) AS n")
    return with_lengths.selectExpr(
        *texts.columns, f"explode(array({prefix_hash}, {suffix_hash})) AS half"
    )


def _hash_deletion_variants(halves: DataFrame, other_halves: DataFrame) -> DataFrame:
    """Hash each text that shares a ``half`` key with the other side, along with its one-character deletions."""
    texts = (
        spread_join(halves, other_halves.select("half").distinct(), "half", "left_semi")
        .drop("half")
        .distinct()
    )
    with_positions = texts.selectExpr("*", "explode(sequence(0, length(text))) AS cut")
    deletion_variant = expr("concat(left(text, cut), substr(text, cut + 2))")
    return with_positions.withColumn("variant", xxhash64(deletion_variant)).drop(
        "text", "cut"
    )
