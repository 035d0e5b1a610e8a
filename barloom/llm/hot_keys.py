"""Salted joins for skewed data, where one key, such as a host or fingerprint, may hold a large share of the rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from barloom.functions.expressions import derive, project
from barloom.llm.frames import get_shuffle_partitions
from barloom.sources.literals import literal_frame


class HotKeys:
    """Join keys with more rows than an average shuffle partition, detected from a materialized ``counts`` table.

    The broadcast size is bounded: there are fewer hot keys than partitions, and only their hashes are stored.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str], rows: str):
        self._keys = list(keys)
        self._hash = f"xxhash64({', '.join(keys)})"
        rows_per_partition = math.ceil(
            (counts.selectExpr(f"sum({rows})").first()[0] or 1)
            / get_shuffle_partitions(counts)
        )
        hot_keys_df = project(
            counts.filter(f"{rows} > {rows_per_partition}"),
            key=self._hash,
            salts=f"ceil({rows} / {rows_per_partition})",
        )
        self._salts: dict[int, int] = dict(hot_keys_df.collect())

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join on the keys, with the same result as an unsalted join.

        A hot key's rows are spread across tasks by hashing ``salt_by``, and its lookup rows are replicated per salt.
        """
        if not self._salts:
            return rows.join(lookup_df, self._keys, how)
        return (
            self._dealt(rows, salt_by)
            .join(self._copied(lookup_df), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    @contextmanager
    def repeated_join(
        self, rows: DataFrame, salt_by: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable function that inner-joins the materialized ``rows`` with a lookup table.

        The rows are shuffled and sorted once, then cached, so each join shuffles only its lookup table. Partitions
        lost with an executor are recomputed from the materialized rows.
        """
        join_keys = [*self._keys, "_salt"]
        partitioned_df = (
            self._dealt(rows, salt_by)
            .repartition(get_shuffle_partitions(rows), *join_keys)
            .sortWithinPartitions(*join_keys)
        )
        try:
            # The optimizer only sees a cache's partitioning after the cache is populated.
            partitioned_df.persist().count()
            yield lambda lookup_df: partitioned_df.join(
                self._copied(lookup_df).hint("shuffle_merge"), join_keys
            ).drop("_salt")
        finally:
            partitioned_df.unpersist()

    def _dealt(self, rows: DataFrame, salt_by: str) -> DataFrame:
        return self._salted(rows, f"pmod(xxhash64({salt_by}), nvl(_salts, 1))")

    def _copied(self, lookup_df: DataFrame) -> DataFrame:
        return self._salted(lookup_df, "explode(sequence(0L, nvl(_salts, 1) - 1))")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        records = [
            {"_key": key, "_salts": num_salts} for key, num_salts in self._salts.items()
        ]
        hot_keys_df = literal_frame(
            df.sparkSession, "_key bigint, _salts bigint", records
        ).hint("broadcast")
        return derive(
            derive(df, _key=self._hash).join(hot_keys_df, "_key", "left"),
            _salt=salt_expr,
        ).drop("_key", "_salts")
