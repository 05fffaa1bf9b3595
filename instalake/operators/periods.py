"""Compute the date ranges a batch covers, so that scans of long history tables can be pruned to those ranges."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_date

# Maximum number of gaps to exclude in a pushdown predicate.
_SKIPPED_GAPS = 32


def period_start(timestamp: Column, days: int) -> Column:
    """Return the start of the period of length `days` that contains `timestamp`, in days since the Unix epoch."""
    epoch_day = unix_date(timestamp.cast("date"))
    return epoch_day - pmod(epoch_day, lit(days))


@dataclass(frozen=True)
class Periods:
    """Sorted half-open date ranges `[start, end)`, in days since the Unix epoch."""

    runs: list[tuple[int, int]]

    @classmethod
    def covering(
        cls,
        df: DataFrame,
        start_ts: Column,
        end_ts: Column,
        days: int = 1,
        bridge: timedelta = timedelta(0),
    ) -> "Periods":
        """Return the periods of length `days` that overlap any row's interval, merged across gaps of up to `bridge`.

        Only one pair of bounds per period is collected to the driver, regardless of the row count.
        """
        bounds_df = df.groupBy(period_start(start_ts, days)).agg(
            F.max(period_start(end_ts, days)) + days
        )
        ranges = []
        for start, end in sorted(bounds_df.dropna().collect()):
            if ranges and timedelta(days=start - ranges[-1][1]) <= bridge:
                ranges[-1] = (ranges[-1][0], max(ranges[-1][1], end))
            else:
                ranges.append((start, end))
        return cls(ranges)

    def __contains__(self, epoch_day: int) -> bool:
        return any(start <= epoch_day < end for start, end in self.runs)

    def may_overlap(self, start_ts: Column, end_ts: Column) -> Column:
        """Build a pushdown predicate excluding intervals before or after all ranges, or within the widest gaps."""
        if not self.runs:
            return lit(False)
        gaps = (
            (next_start - end, end, next_start)
            for (_, end), (next_start, _) in pairwise(self.runs)
        )
        widest_gaps = nlargest(_SKIPPED_GAPS, gaps)
        gap_filters = (
            (start_ts < _midnight(end)) | (end_ts >= _midnight(next_start))
            for _, end, next_start in widest_gaps
        )
        return reduce(
            and_,
            gap_filters,
            (end_ts >= _midnight(self.runs[0][0]))
            & (start_ts < _midnight(self.runs[-1][1])),
        )


def _midnight(epoch_day: int) -> Column:
    return date_from_unix_date(lit(epoch_day)).cast("timestamp_ntz")
