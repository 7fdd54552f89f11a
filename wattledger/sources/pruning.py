"""Filters that prune table scans to the rows relevant to a small batch.

They are simple comparisons with literals, so Spark pushes them down and skips whole files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros

from wattledger.functions import dates
from wattledger.schemas import Table
from wattledger.sources.tables import Tables

# Maximum number of IDs to collect and inline in an IN filter.
MAX_IN_LIST_IDS = 1000

# Time ranges separated by less than this are merged to keep the filter short.
_MAX_MERGE_GAP = timedelta(days=1)


@dataclass(frozen=True)
class BatchTimeRanges:
    """The time ranges a batch covers, in epoch microseconds, and their month partitions."""

    spans: list[tuple[int, int]]
    months: set[str]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, margin: timedelta = timedelta(0)
    ) -> BatchTimeRanges:
        """Compute the ranges of ``column``, padded by ``margin``. Collects one row per day."""
        bounds = [
            dates.add_duration(F.min(column), -margin),
            dates.add_duration(F.max(column), margin),
        ]
        daily_bounds_df = df.groupBy(dates.utc_date(column).alias("day")).agg(
            *map(unix_micros, bounds),
            *(dates.month_key(dates.utc_date(ts)) for ts in bounds),
        )
        spans, months = [], set()
        for start, end, first_month, last_month in sorted(
            daily_bounds_df.drop("day").collect()
        ):
            if spans and start - spans[-1][1] < dates.micros(_MAX_MERGE_GAP):
                start, _ = spans.pop()
            spans.append((start, end))
            months.update(dates.periods_between(first_month, last_month))
        return cls(spans, months)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Build a filter for rows whose interval ``[start_col, end_col]`` overlaps any range."""
        predicates = [
            f"{end_col} >= timestamp_micros({start}) AND {start_col} <= timestamp_micros({end})"
            for start, end in self.spans
        ]
        return expr(" OR ".join(predicates) or "false")

    def read(self, tables: Tables, table: Table) -> DataFrame:
        """Read the rows whose ``month_column``, which must be a timestamp, is in any range."""
        in_range = self.overlaps(table.month_column, table.month_column)
        return tables.read(table, self.months).filter(in_range)


def build_contract_filter(df: DataFrame) -> Column:
    """Build an IN filter on the ``contract_id`` values in ``df``. Triggers a Spark job.

    Falls back to matching every row if there are more than ``MAX_IN_LIST_IDS`` distinct IDs.
    """
    id_rows = df.select("contract_id").dropna().distinct().head(MAX_IN_LIST_IDS + 1)
    ids = [f"{contract_id}L" for (contract_id,) in id_rows]
    if not ids or len(ids) > MAX_IN_LIST_IDS:
        return lit(bool(ids))
    return expr(f"contract_id IN ({', '.join(ids)})")
