"""Skew-aware joins of a large DataFrame to a lookup table of any size with one row per key."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.operators.skew import row_bytes, salted_join
from trendmood.workspace import materialize

# Spark sizes join tasks by compressed bytes, which greatly underestimates the memory needed to sort narrow rows.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table of string and numeric columns with one row per ``key``, and its size statistics.

    ``frequency`` names the column that holds each key's frequency, and ``total_frequency`` is its sum.
    """

    table: DataFrame
    key: list[str]
    frequency: str
    n_bytes: int
    total_frequency: float

    @classmethod
    def measure(cls, table: DataFrame, key: list[str], frequency: str) -> "Lookup":
        """Build a lookup from a stored or materialized table by computing its size and total frequency."""
        n_bytes, total_frequency = table.agg(
            F.sum(row_bytes(table)), F.sum(frequency)
        ).first()
        return cls(table, key, frequency, n_bytes or 0, total_frequency or 0)

    def renamed(self, renames: dict[str, str]) -> "Lookup":
        """Return a copy with renamed columns, so the table can be joined to the same DataFrame again."""
        return replace(
            self,
            table=self.table.withColumnsRenamed(renames),
            key=[renames.get(name, name) for name in self.key],
            frequency=renames.get(self.frequency, self.frequency),
        )

    def fits(self) -> bool:
        return self.n_bytes <= settings.broadcast_bytes(self.table.sparkSession)

    def is_common(self) -> Column:
        """Return a predicate for keys whose row size is at most their relative frequency times the broadcast limit.

        Relative frequencies sum to at most 1, so the selected rows together fit within the limit.
        """
        relative_frequency = F.col(self.frequency) / self.total_frequency
        return row_bytes(self.table) <= relative_frequency * settings.broadcast_bytes(
            self.table.sparkSession
        )

    def attach(
        self,
        rows: DataFrame,
        how: str = "inner",
        expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Join the lookup table to ``expand(rows)`` with an ``inner`` or ``left`` join.

        A table within the broadcast limit is broadcast. For a larger table, only the common keys are broadcast and
        the unmatched rows are shuffled. Those rows can still have hot keys that are missing from the table or listed
        as rare, so that join is salted, with at most about ``TASK_ROWS`` rows per task. This path scans ``rows``
        several times, so it is materialized. The output of ``expand``, such as one row per term of a text, is not.
        """
        if self.fits():
            return expand(rows).join(F.broadcast(self.table), self.key, how)

        is_common = self.is_common()
        rows = expand(materialize(rows))
        broadcast_joined = rows.join(
            F.broadcast(self.table.filter(is_common)), self.key, "left"
        )
        is_matched = F.col(self.frequency).isNotNull()
        needs_shuffle = ~is_matched
        for name in self.key:
            needs_shuffle &= F.col(name).isNotNull()
        unmatched = broadcast_joined.filter(needs_shuffle).select(rows.columns)
        shuffle_joined = salted_join(
            unmatched, self.table.filter(~is_common), self.key, how, task_rows=TASK_ROWS
        )
        return broadcast_joined.filter(
            ~needs_shuffle if how == "left" else is_matched
        ).unionByName(shuffle_joined)
