"""Merge-on-read tables. Streams upsert by appending, so each batch writes only changed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from wattledger.schemas import Table


@dataclass(frozen=True, eq=False, kw_only=True)
class VersionedTable(Table):
    """A table in which a row supersedes those with the same ``key`` and a lower ``version``.

    Attributes:
        deleted: SQL predicate that identifies a version as a tombstone (delete marker).
    """

    key: tuple[str, ...]
    version: str
    deleted: str = "false"

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest version for each key, excluding deleted rows."""
        agg_exprs = (max_by(name, self.version).alias(name) for name in self._values())
        latest_df = df.groupBy(*self.key).agg(*agg_exprs)
        return latest_df.filter(f"NOT ({self.deleted})").select(*self.columns)

    def _values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]
