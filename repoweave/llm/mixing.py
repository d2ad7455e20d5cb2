"""Mix sources according to target weights, producing shards of fixed-length word blocks.

1. The documents of each source are concatenated in a seeded order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. The n-th slot of a source is mapped to a block by a pseudorandom permutation that changes with each
   epoch (pass over the source), so no block repeats until all others have been used.
4. Slots are joined to blocks by index.

These steps shuffle only ids and positions. ``Mixture`` joins the texts once, at the end.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from repoweave.llm.batches import Batches, sizes_to_offsets, splitmix64
from repoweave.llm.columns import let, temp_column_name, text_column, split_into_words
from repoweave.operators.skew import with_running_totals
from repoweave.sources.scratch import materialize

# The number of sources is capped because a few values per source are sent to every task.
MAX_SOURCES = 1_000_000
_FEISTEL_ROUNDS = 4

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that maps spans of document words to output blocks.

    ``documents`` has ``(doc_id, source, size, source_size, target)``, measured in words. ``spans`` has one row
    per contiguous span of a document in a block: ``(shard, slot, source, epoch, block, offset, doc_id, start,
    length)``, where ``offset`` is relative to the start of the block and ``start`` to that of the document.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return (
            self.documents.drop("checksum")
            .join(sampled_counts, "doc_id", "left")
            .fillna(0, "taken")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training blocks ``(shard, slot, source, doc_ids, text)`` from the documents that were mixed."""
        doc_spans = self.spans.groupBy("doc_id").agg(
            collect_list(struct(*self.spans.columns)).alias("parts")
        )
        joined = self._attach(docs.select("doc_id", "text"), doc_spans, "plan")

        def extract_spans(words: Column) -> Column:
            return transform(
                "plan.parts",
                lambda span: span.withField("text", _span_text(words, span)),
            )

        span_texts = joined.select(
            inline(let(split_into_words(text_column()), extract_spans))
        )
        sorted_spans = sort_array(collect_list(struct("offset", "doc_id", "text")))
        return span_texts.groupBy("shard", "slot", "source").agg(
            sorted_spans.doc_id.alias("doc_ids"),
            array_join(sorted_spans.text, " ").alias("text"),
        )

    def as_documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixture with the columns of ``docs``, with one row per epoch in which a document is sampled.

        A fully sampled document keeps its original text. Otherwise each sampled span becomes a line.
        """
        epoch_spans = self.spans.groupBy("doc_id", "epoch").agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(struct("start", "length"))).alias("spans"),
        )
        parts = epoch_spans.groupBy("doc_id").agg(
            collect_list(struct("taken", "spans")).alias("parts")
        )
        plan_col = temp_column_name()
        epoch_col = temp_column_name()
        doc_epochs = self._attach(docs, parts, plan_col).withColumn(
            epoch_col, explode(f"{plan_col}.parts")
        )
        spans = col(f"{epoch_col}.spans")
        lines = let(
            split_into_words(text_column()),
            lambda words: transform(spans, lambda span: _span_text(words, span)),
        )
        is_fully_sampled = col(f"{epoch_col}.taken") == col(f"{plan_col}.size")
        text = when(is_fully_sampled, col("text")).otherwise(array_join(lines, "\n"))
        return doc_epochs.withColumn("text", text).drop(plan_col, epoch_col)

    def _attach(self, docs: DataFrame, parts: DataFrame, plan_col: str) -> DataFrame:
        """Return one row of ``docs`` per document in ``parts``, adding ``size`` and ``parts`` as the struct ``plan_col``."""
        checksum_col = temp_column_name()
        row_number_col = temp_column_name()
        plans = self.documents.join(parts, "doc_id").select(
            "doc_id", "checksum", struct("size", "parts")
        )
        # The deduplication window is partitioned by the join keys, so the texts are shuffled only once.
        join_keys = ["doc_id", checksum_col]
        joined = docs.withColumn(checksum_col, xxhash64(text_column())).join(
            plans.toDF(*join_keys, plan_col), join_keys
        )
        numbered = joined.withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
        )
        return numbered.filter(col(row_number_col) == 1).drop(
            checksum_col, row_number_col
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the total word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function that takes all sources, in
    code point order with null last, and returns their weights. No word is sampled more than ``max_epochs`` times;
    a source's shortfall is redistributed to the others. Each source contributes its target, rounded to the nearest
    word, and only the last block of an epoch can be partial. The result is deterministic given the rows and seed.

    Null is treated as a regular source. Texts with no words are never sampled. Rows with a null ``doc_id`` are
    ignored, and rows are deduplicated by ``doc_id``, keeping one with the most words.
    """
    if budget < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "budget must not be negative, and epochs, blocks and shards must not be empty"
        )
    doc_sizes = materialize(_document_sizes(docs))
    sources, source_sizes = _source_sizes(doc_sizes)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(source, 0.0) for source in sources]
    )
    targets = allocate_capped_budget(
        np.array(source_weights, float),
        max_epochs * source_sizes,
        budget * source_sizes.sum(),
    )
    allocation = {
        "source": pa.array(sources, pa.string()),
        "source_size": source_sizes,
        "target": targets,
    }
    allocation = docs.sparkSession.createDataFrame(
        pa.table(allocation | {"number": np.arange(len(sources))})
    )
    documents = doc_sizes.join(
        broadcast(allocation.withColumnRenamed("source", "name")),
        expr("source <=> name"),
    )

    slots = _assign_slots(
        docs.sparkSession,
        source_sizes,
        np.rint(targets).astype(np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    # Force a sort-merge join: the optimiser estimates only one slot row per shard and would broadcast the slots.
    spans = (
        slots.hint("merge")
        .join(_pack_blocks(documents, block_words, seed), ["number", "block"])
        .filter("offset < room")
    )
    return Mixture(
        documents.select(
            "doc_id", "source", "size", "source_size", "target", "checksum"
        ),
        spans.withColumn("length", expr("least(length, room - offset)")).select(
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "offset",
            "doc_id",
            "start",
            "length",
        ),
    )


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, capping each allocation and redistributing the excess among the rest."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (budget - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return targets


def shard_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts for all preceding shards combined, and for this shard.

    The shard range is bisected repeatedly, and a seeded sample splits each range's slots between its halves.
    Each shard recomputes the samples along its own path, so shards are consistent without coordination.
    """
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    preceding_counts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = _sample_capped_multinomial(
            counts,
            (middle - low) * shard_blocks,
            np.random.default_rng([seed, low, high]),
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            preceding_counts = preceding_counts + left_counts
            counts = counts - left_counts
    return preceding_counts, counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, without materialising the permutation.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(right + splitmix64(keys[pending] + round_index)) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    caps: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``caps``, resampling any draws that exceed a source's cap."""
    counts = np.zeros_like(caps)
    while remaining_draws := num_draws - counts.sum():
        available = caps - counts
        counts += np.minimum(
            rng.multinomial(remaining_draws, available / available.sum()), available
        )
    return counts


def _document_sizes(docs: DataFrame) -> DataFrame:
    metadata = struct(
        size(split_into_words(text_column())).cast("long").alias("size"),
        xxhash64(text_column()).alias("checksum"),
        col("source").cast("string").alias("source"),
    )
    doc_metadata = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", metadata.alias("row")
    )
    return (
        doc_metadata.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals_table = (
        totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(totals_table) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh up to {MAX_SOURCES} sources; group them first"
        )
    return totals_table["source"].to_pylist(), totals_table["size"].to_numpy()


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack documents into blocks, returning ``(number, source, block, offset, doc_id, start, length)``.

    A large source is distributed across many tasks.
    """
    non_empty_docs = documents.filter("size > 0").select(
        "number", "source", "doc_id", "size"
    )
    doc_offsets = with_running_totals(
        non_empty_docs,
        "number",
        [xxhash64("doc_id", lit(seed)), "doc_id"],
        stop=col("size"),
    )
    return (
        doc_offsets.withColumn("first", expr("stop - size"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(first DIV {block_words}, (stop - 1) DIV {block_words}))"
            ),
        )
        .withColumn("low", expr(f"greatest(first, block * {block_words})"))
        .selectExpr(
            "number",
            "source",
            "block",
            f"low % {block_words} AS offset",
            "doc_id",
            "low - first AS start",
            f"least(stop, (block + 1) * {block_words}) - low AS length",
        )
    )


def _assign_slots(
    spark: SparkSession,
    source_sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a block to each slot, returning ``(shard, slot, number, epoch, block, room)``.

    ``number`` is the source index and ``room`` is the maximum number of words the slot may use.
    """
    blocks_per_epoch = -(-source_sizes // block_words)
    full_epochs, remainder = np.divmod(targets, np.maximum(source_sizes, 1))
    quotas = full_epochs * blocks_per_epoch + -(-remainder // block_words)

    def build_shard_slots(shard: int) -> pa.RecordBatch:
        preceding_counts, counts = shard_counts(quotas, shard, shard_blocks, seed)
        source_ids = np.repeat(np.arange(len(counts)), counts)
        draw_indexes = (
            preceding_counts[source_ids]
            + np.arange(len(source_ids))
            - sizes_to_offsets(counts)[source_ids]
        )
        epochs, positions = np.divmod(draw_indexes, blocks_per_epoch[source_ids])
        # Keep a partial block last in its epoch, so the number of words sampled before any slot is known.
        blocks = positions.copy()
        num_full_blocks = source_sizes[source_ids] // block_words
        is_full = positions < num_full_blocks
        keys = splitmix64(
            splitmix64(splitmix64(source_ids.astype(np.uint64) + 1) + seed)
            + epochs.astype(np.uint64)
        )
        blocks[is_full] = permute(
            positions[is_full], num_full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            targets[source_ids]
            - epochs * source_sizes[source_ids]
            - positions * block_words
        )
        slots = np.random.default_rng([seed, shard]).permutation(len(source_ids))
        return pa.record_batch(
            [
                np.full(len(source_ids), shard),
                slots,
                source_ids,
                epochs,
                blocks,
                remaining_words,
            ],
            column_names,
        )

    def generate_slots(batches: Batches) -> Batches:
        return (
            build_shard_slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    column_names = ["shard", "slot", "number", "epoch", "block", "room"]
    num_shards = -(-int(quotas.sum()) // shard_blocks)
    num_partitions = max(
        1, min(num_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return spark.range(0, num_shards, 1, num_partitions).mapInArrow(
        generate_slots, ", ".join(f"{name} BIGINT" for name in column_names)
    )


def _span_text(words: Column, span: Column) -> Column:
    return concat_ws(
        " ", F.slice(words, (span.start + 1).cast("int"), span.length.cast("int"))
    )
