"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clustered vectors cannot cause task skew.
Queries are partitioned into blocks the same way. Every block searches every shard, and the results are
merged into a global top k, with scores recomputed in double precision.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, expr, lit, pmod, size, xxhash64

from repoweave.llm.pruned_graph import NO_EDGE, PrunedGraph, beam_search, build_graph
from repoweave.operators.skew import top_k
from repoweave.sources.scratch import materialize

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index with one row per distinct vector per shard, which can be stored as a regular table.

    ``nodes`` has ``(shard, dimensions, node, vec_ids, vector, edges, entry)``; ``edges`` lists nodes in the same shard.
    """

    nodes: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 96,
        skip_own_id: bool = False,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return the approximate top ``k`` as ``(query_id, rank, vec_id, score)`` for each ``(vec_id, embedding)`` query.

        Ranks start at 1 and ties go to the smaller id. A query is compared only with vectors of the same dimension,
        and rows that ``build_index`` would drop return no results. A larger ``beam_width`` trades speed for recall.
        """
        queries = _filter_valid_vectors(queries)
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        replicated_queries = queries.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks))
        )
        replicated_queries = replicated_queries.withColumn(
            "shard", expr(f"explode(sequence(0L, {self.shards - 1}L))")
        )
        replicated_nodes = self.nodes.withColumn(
            "block", expr(f"explode(sequence(0L, {num_blocks - 1}L))")
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(
                shard.sort_by("node"), block, k, max(beam_width, k + 1), skip_own_id
            )

        group_keys = "shard", "block", "dimensions"
        cogrouped = _repartition_and_group(
            replicated_nodes, self.shards * num_blocks, *group_keys
        ).cogroup(
            _repartition_and_group(
                replicated_queries, self.shards * num_blocks, *group_keys
            )
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        top_matches = top_k(candidates, "query_id", [desc("score"), "vec_id"], k)
        return top_matches.selectExpr("query_id", "pos AS rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> VectorIndex:
    """Build an index over ``(vec_id, embedding)`` rows, in shards of about ``shard_rows`` rows.

    Pruning limits each node to ``degree`` edges, and reverse edges can double that. Rows are dropped if the id
    or vector is null, or the vector is zero or has a null or non-finite component. Rows are deduplicated by
    id and dimension, keeping the lexicographically smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(valid_vectors.count() / shard_rows))

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        ids, matrix = _deduplicate_by_id(table)
        unique_vectors, node_ids = np.unique(matrix, axis=0, return_inverse=True)
        graph = build_graph(
            (unique_vectors / np.abs(unique_vectors).max()).astype(np.float32),
            degree,
            beam_width,
            alpha,
        )
        node_range = np.arange(len(unique_vectors) + 1)
        order = node_ids.argsort(kind="stable")
        columns = {
            "shard": pa.repeat(key[0], len(unique_vectors)),
            "dimensions": pa.repeat(key[1], len(unique_vectors)),
            "node": node_range[:-1],
            "vec_ids": pa.ListArray.from_arrays(
                node_ids[order].searchsorted(node_range), ids[order]
            ),
            "vector": _matrix_to_lists(unique_vectors),
            "edges": _matrix_to_lists(graph.edges),
            "entry": np.isin(node_range[:-1], graph.entries),
        }
        return pa.table(columns)

    schema = (
        "shard BIGINT, dimensions INT, node BIGINT, vec_ids ARRAY<BIGINT>, vector ARRAY<DOUBLE>, edges ARRAY<INT>,"
        "entry BOOLEAN"
    )
    sharded_vectors = valid_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    return VectorIndex(
        materialize(
            _repartition_and_group(
                sharded_vectors, num_shards, "shard", "dimensions"
            ).applyInArrow(build_shard, schema)
        ),
        num_shards,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_valid = "forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"
    return typed_vectors.filter(f"vec_id IS NOT NULL AND {is_valid}").withColumn(
        "dimensions", size("vector")
    )


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count.

    The groups are small but compute-heavy, so the number of partitions should not depend on data size.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(num_groups, min(8 * num_groups, shuffle_partitions)), *keys
    ).groupBy(*keys)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int, skip_own_id: bool
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        vectors, (query_ids, queries) = _lists_to_matrix(
            shard["vector"]
        ), _deduplicate_by_id(block)
        graph = PrunedGraph(
            _lists_to_matrix(shard["edges"]), np.flatnonzero(shard["entry"].to_numpy())
        )
        # Identical vectors tie on score, so only their smallest ids can reach the top k.
        vec_ids_by_node = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k + 1)
        scaled_vectors = vectors / np.abs(vectors).max()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            nodes = beam_search(
                graph,
                scaled_vectors,
                query_batch / np.abs(query_batch).max(axis=1, keepdims=True),
                beam_width,
            )[0]
            hit_queries = np.nonzero(nodes != NO_EDGE)[0]
            nodes = nodes[nodes != NO_EDGE]
            with np.errstate(over="ignore", invalid="ignore"):
                scores = np.cumsum(query_batch[hit_queries] * vectors[nodes], axis=1)[
                    :, -1
                ]
            vec_ids = vec_ids_by_node.take(nodes)
            hit_indexes = pc.list_parent_indices(vec_ids).to_numpy()
            hit_queries = query_ids[start + hit_queries[hit_indexes]]
            vec_ids = vec_ids.flatten().to_numpy()
            results.append(
                _top_k_per_query(
                    hit_queries, vec_ids, scores[hit_indexes], k, skip_own_id
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k_per_query(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vec_ids, -scores, query_ids))
    if skip_own_id:
        order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return query_ids[order], vec_ids[order], scores[order]


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    matrix = _lists_to_matrix(table["vector"])
    order = np.lexsort((*matrix.T[::-1], ids))
    ids, first_indexes = np.unique(ids[order], return_index=True)
    return ids, matrix[order[first_indexes]]


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
