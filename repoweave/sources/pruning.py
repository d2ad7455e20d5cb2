"""Prune large tables by key using predicate pushdown, Bloom filters and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    xxhash64,
)

from repoweave.sources.commits import CommitLog
from repoweave.sources.scratch import CODEC, materialize

_MAX_PUSHED_KEYS = 1000
_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS, _MAX_BUCKETS = 16, 4096

# Maximum rows of 64-bit words in a broadcast Bloom filter. Once capped, more keys raise the false positive rate.
_MAX_FILTER_ROWS = 1 << 18
_WORDS_PER_ROW = 16
_KEYS_PER_WORD = 6


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter ``df`` by the integer ``keys``, matching columns by name. Some non-matching rows may remain.

    Up to 1,000 keys are pushed down as a scan predicate, which skips files and pages using their statistics.
    Larger key sets use a Bloom filter, which drops most non-matching rows before the next shuffle.
    """
    collected_keys = keys.limit(_MAX_PUSHED_KEYS + 1).collect()
    if len(collected_keys) > _MAX_PUSHED_KEYS:
        return BloomFilter(keys).possible(df, *keys.columns)
    for column in keys.columns:
        values = ", ".join(
            f"{value:d}L" for value in {key[column] for key in collected_keys}
        )
        df = df.filter(f"{column} IN ({values})" if collected_keys else "false")
    return df


class BloomFilter:
    """A size-bounded, broadcast Bloom filter that drops most rows not matching ``keys`` without a shuffle.

    Each key's hash selects one word and three bits within it. A row passes if all three of its bits are set.
    Key columns must be integers or strings.
    """

    def __init__(self, keys: DataFrame):
        self._size = min(
            1 + keys.count() // (_KEYS_PER_WORD * _WORDS_PER_ROW), _MAX_FILTER_ROWS
        )
        row_sql, word_sql, mask_sql = self._place("digest")
        hashes = keys.selectExpr(
            f"{_key_hash_sql(keys, keys.columns)} AS digest"
        ).repartition(expr(row_sql))
        bit_positions = hashes.selectExpr(
            f"{row_sql} AS _row", f"{word_sql} AS word", f"{mask_sql} AS bits"
        )
        words = array(
            *(expr(f"bit_or(if(word = {n}, bits, 0L))") for n in range(_WORDS_PER_ROW))
        )
        self._rows = broadcast(
            materialize(bit_positions.groupBy("_row").agg(words.alias("_words")))
        )

    def possible(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return all rows whose ``columns`` match a key, plus any false positives."""
        return df.join(self._rows, self._passes(df, columns), "left_semi")

    def impossible(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows that definitely match no key: the complement of ``possible``."""
        return df.join(self._rows, self._passes(df, columns), "left_anti")

    def _passes(self, df: DataFrame, columns: Sequence[str]) -> Column:
        row_sql, word_sql, mask_sql = self._place(_key_hash_sql(df, columns))
        return expr(f"{row_sql} = _row AND (({mask_sql}) & ~_words[{word_sql}]) = 0")

    def _place(self, hash_sql: str) -> tuple[str, str, str]:
        """Return SQL expressions for a hash's filter row index, word index and bit mask."""
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        word_sql = f"int(pmod(shiftright({hash_sql}, 18), {_WORDS_PER_ROW}))"
        return f"pmod(shiftright({hash_sql}, 26), {self._size})", word_sql, mask_sql


def _key_hash_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns independently of integer width."""
    types = dict(df.dtypes)
    return "xxhash64({})".format(
        ", ".join(
            name if types[name] == "string" else f"bigint({name})" for name in columns
        )
    )


class BucketedCopy:
    """A Parquet copy of an immutable table, hash-partitioned and sorted by key.

    The copy is written to ``path`` unless it already exists. A hot key's bucket is split across several files.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], path: str):
        self._key = list(key)
        commit_log = CommitLog(df.sparkSession, path)
        if not commit_log.commits():
            num_buckets = min(
                max(df.count() // _ROWS_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
            )
            sort_columns = list(dict.fromkeys(["bucket", *key, *df.columns]))
            sorted_df = df.withColumn("bucket", self._bucket(num_buckets)).orderBy(
                *sort_columns
            )
            writer = sorted_df.write.partitionBy("bucket").option("compression", CODEC)
            commit_log.commit("replace", writer.parquet, buckets=num_buckets)
        self._buckets = commit_log.notes()["buckets"]
        schema = f"{df.schema.toNullable().toDDL()}, bucket INT"
        self._rows = df.sparkSession.read.schema(schema).parquet(
            commit_log.latest().path
        )

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys``, scanning only the buckets those keys hash to."""
        keys = keys.select(*self._key)
        (bucket_ids,) = keys.select(collect_set(self._bucket(self._buckets))).first()
        return prune_by_keys(
            self._rows.filter(col("bucket").isin(bucket_ids)), keys
        ).drop("bucket")

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._key), lit(buckets)).cast("int")
