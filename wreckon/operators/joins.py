"""Skew-tolerant many-to-one joins against lookup tables of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from wreckon.functions.sql import aggregate, assign, project, quoted
from wreckon.session import get_shuffle_partitions
from wreckon.sources import files, scratch
from wreckon.sources.tables import write_table

BROADCAST_LIMIT_SETTING = "spark.wreckon.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Disable compression and dictionary encoding so that on-disk size approximates in-memory size.
_PLAIN_ENCODING = {"compression": "none", "parquet.enable.dictionary": "false"}


class LookupTable:
    """A lookup table with at most one row per key, materialized to scratch storage.

    Its size on disk determines the join strategy. Join keys are compared with null-safe equality.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        spark = table.sparkSession
        path = scratch.new_scratch_path(spark, "lookup")
        broadcast_limit = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        self.keys = tuple(keys)
        self.table = write_table(table, path, **_PLAIN_ENCODING)
        self.is_small = files.size(spark, path) <= broadcast_limit

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table in a single join; ``how`` is inner, left, semi or anti.

        A small table is broadcast to avoid shuffling ``df``. Otherwise, a key-only count finds the
        hot keys, whose rows are salted across tasks with the lookup row replicated for each salt.
        The salt is derived from the input partition ID, so it is deterministic across task retries.
        """
        if self.is_small:
            return _join(df, broadcast(self.table), self.keys, how)
        hot_keys_df = broadcast(self._salts_of_busiest(df))
        num_salts_sql = "coalesce(_salts, 1)"
        salted_df = assign(
            _join(df, hot_keys_df, self.keys, "left"),
            _salt=f"spark_partition_id() % {num_salts_sql}",
        )
        replicated_df = assign(
            _join(self.table, hot_keys_df, self.keys, "left"),
            _salt=f"explode(sequence(0, {num_salts_sql} - 1))",
        )
        joined_df = _join(
            salted_df,
            replicated_df.drop("_salts").hint("merge"),
            (*self.keys, "_salt"),
            how,
        )
        return joined_df.drop("_salts", "_salt")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (semi join)."""
        return self.attach(df, "semi")

    def excluding(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (anti join)."""
        return self.attach(df, "anti")

    def _salts_of_busiest(self, df: DataFrame) -> DataFrame:
        """Allocate salts to the most frequent keys in proportion to their row counts.

        The salt budget and the number of keys considered are both twice the shuffle partition
        count, so no salt bucket or unsalted key exceeds half the rows of an average partition.
        """
        salt_budget = 2 * get_shuffle_partitions(df.sparkSession)
        key_counts_df = aggregate(df, self.keys, _rows="count(*)")
        hot_keys_df = key_counts_df.orderBy(desc("_rows")).limit(salt_budget)
        num_salts_sql = f"int(ceil({salt_budget} * _rows / sum(_rows) OVER ()))"
        return scratch.materialize(
            project(hot_keys_df, *self.keys, _salts=num_salts_sql).filter("_salts > 1")
        )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())
