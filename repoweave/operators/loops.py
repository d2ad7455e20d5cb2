"""Partitioning, caching and checkpointing for iterative graph algorithms."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, repeat
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr

from repoweave.sources.scratch import (
    MaterializedResult,
    Trail,
    enable_checkpoints,
    materialize,
)

# Steps chained into one job. Higher values reduce writes; lower values keep plans small and recomputation cheap.
STEPS_PER_JOB = 10

# Below the minimum, task startup overhead exceeds the run time. The maximum bounds memory per task.
_MIN_EDGES_PER_TASK = 20_000
_TARGET_EDGES_PER_TASK = 500_000
_MAX_EDGES_PER_TASK = 8_000_000

# Source vertices with fewer edges than this are not worth sharding.
_MIN_HUB_EDGES = 1_000

Step = Callable[[DataFrame], DataFrame]


class _EdgeLayout(NamedTuple):
    edges: DataFrame
    hubs: DataFrame | None


class GraphLoop:
    """Edges ``(src, dst, ...)`` prepared for repeated joins with a changing per-vertex state.

    The edges are written once, then partitioned by source and cached, so a step shuffles only the
    map-side combined messages and never the edges. Those messages arrive partitioned for the next
    step. A source with more than half of an average partition's edges is sharded, and its state is
    replicated to each shard. After an executor failure, lost partitions are recomputed from the written
    edges and the last saved state. Merge duplicate pairs first, as they always hash to the same shard.
    """

    def __init__(self, edges: DataFrame):
        self._spark = edges.sparkSession
        self._written_edges, self._states, self._held = (
            Trail(self._spark),
            Trail(self._spark),
            Trail(self._spark),
        )
        self.edges, metrics = self._written_edges.save(edges, size=count("*"))
        self._size = metrics["size"]
        self._partitions = _partition_count(self._spark, self._size)
        self._session = create_fixed_plan_session(self._spark, self._partitions)
        self._layouts: dict[bool, _EdgeLayout] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        for layout in self._layouts.values():
            layout.edges.unpersist()

    def along(
        self, state: DataFrame, how: str = "inner", reverse: bool = False
    ) -> DataFrame:
        """Build a step's messages by joining each edge to the state ``(id, ...)`` of its source.

        ``reverse`` swaps ``src`` and ``dst`` before the join.
        """
        if reverse not in self._layouts:
            self._layouts[reverse] = self._lay_out(reverse)
        edges, hubs = self._layouts[reverse]
        if hubs is None:
            return edges.join(state.hint("shuffle_hash"), expr("src = id"), how)
        replicated_state = state.join(hubs, expr("id = _hub"), "left").selectExpr(
            *state.columns, "explode(sequence(0L, coalesce(_shards, 1L) - 1)) AS _copy"
        )
        return edges.join(
            replicated_state.hint("shuffle_hash"),
            expr("src = id AND _shard = _copy"),
            how,
        )

    @contextmanager
    def held(self, vertices: DataFrame) -> Iterator[DataFrame]:
        """Cache rows ``(id, ...)`` co-partitioned with incoming messages, so steps join them without a shuffle."""
        self._held.save(vertices)
        saved_vertices = self._session.read.schema(vertices.schema).parquet(
            self._held.last_path
        )
        cached = (
            saved_vertices.repartition(self._partitions, "id")
            .sortWithinPartitions("id")
            .persist()
        )
        try:
            yield cached
        finally:
            cached.unpersist()

    def is_crowd(self, message_count: int) -> bool:
        """Return whether this many messages to one vertex exceed a task's share and need map-side combining."""
        return message_count > max(self._size // self._partitions, _MIN_HUB_EDGES)

    def advance(
        self, state: DataFrame, step: Step, num_steps: int, **metrics: Column
    ) -> MaterializedResult:
        """Apply ``step`` at least once and save the result, replacing the previously saved state."""
        full_jobs, extra_steps = (
            divmod(num_steps - 1, STEPS_PER_JOB) if self._size else (0, 0)
        )
        if full_jobs:
            state = self._run_jobs(state, step, full_jobs)
        return self._states.save(_apply_steps(state, step, extra_steps + 1), **metrics)

    def _run_jobs(self, state: DataFrame, step: Step, num_jobs: int) -> DataFrame:
        """Run jobs that each end in a reliable checkpoint, planning the next while the current one runs."""
        enable_checkpoints(self._spark)
        # The first action on a lazy checkpoint writes it in full, even one as cheap as isEmpty().
        write_checkpoint = inheritable_thread_target(self._spark)(
            lambda df: df.isEmpty()
        )
        with ThreadPoolExecutor(max_workers=1) as pool:
            future = None
            for _ in range(num_jobs):
                state = _apply_steps(state, step, STEPS_PER_JOB).checkpoint(eager=False)
                if future:
                    future.result()
                future = pool.submit(write_checkpoint, state)
            future.result()
        return state

    def _lay_out(self, reverse: bool) -> _EdgeLayout:
        edges = self._session.read.schema(self.edges.schema).parquet(
            self._written_edges.last_path
        )
        if reverse:
            edges = edges.withColumns({"src": col("dst"), "dst": col("src")})
        hubs = self._find_hubs(edges)
        partition_keys = ["src"]
        if hubs is not None:
            with_hubs = edges.join(hubs, expr("src = _hub"), "left")
            edges = with_hubs.selectExpr(
                *edges.columns, "pmod(xxhash64(dst), coalesce(_shards, 1L)) AS _shard"
            )
            partition_keys.append("_shard")
        return _EdgeLayout(
            edges.repartition(self._partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
            .persist(),
            hubs,
        )

    def _find_hubs(self, edges: DataFrame) -> DataFrame | None:
        """Find sources with over half a partition's edges. Fewer than two per partition exist, so broadcast them."""
        threshold = max(self._size // (2 * self._partitions), _MIN_HUB_EDGES)
        hubs = edges.groupBy("src").count().filter(col("count") > threshold)
        if self._size <= threshold or hubs.count() == 0:
            return None
        return broadcast(
            materialize(
                hubs.selectExpr(
                    "src AS _hub", f"ceil(8 * count / {threshold}) AS _shards"
                )
            )
        )


def phase_lengths() -> Iterator[int]:
    """Yield the step counts between checks for a loop that prunes its edges at each check.

    Early phases are shorter because the edge set is still large.
    """
    return chain((STEPS_PER_JOB // 2, STEPS_PER_JOB), repeat(2 * STEPS_PER_JOB))


def by_target(messages: DataFrame, *keys: str) -> GroupedData:
    """Group a step's messages by destination vertex, which becomes the ``id`` of the next state."""
    return messages.groupBy(expr("dst AS id"), *keys)


def _apply_steps(state: DataFrame, step: Step, num_steps: int) -> DataFrame:
    for _ in range(num_steps):
        state = step(state)
    return state


def _partition_count(spark: SparkSession, num_edges: int) -> int:
    """Use at most one partition per core for small graphs, and at least the configured number for large ones."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(cores, math.ceil(num_edges / _MIN_EDGES_PER_TASK)),
        min(shuffle_partitions, math.ceil(num_edges / _TARGET_EDGES_PER_TASK)),
        math.ceil(num_edges / _MAX_EDGES_PER_TASK),
    )


def create_fixed_plan_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a separate session for running steps without changing the caller's configuration.

    Every step has the same known plan, so adaptive execution and constraint propagation are unnecessary.
    Omitting codegen stage ids from class names lets all steps share one compiled class.
    """
    session = spark.newSession()
    caller_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    step_overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    for key, value in (caller_overrides | step_overrides).items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
