"""The run timestamp and the dates derived from it. Jobs never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.functions.dates import CYCLE_DAYS, DAYS_SINCE_WORKDAY, timestamp_literal
from routebook.functions.daysets import DateBitsets
from routebook.schemas import DAY_COLUMNS

LOOKBACK_DAYS = 6


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def rows_of(self, df: DataFrame, ts_col: str) -> DataFrame:
        """Filter ``df`` to rows whose ``ts_col`` timestamp falls within the period.

        Spark cannot push ``timestamp_ntz`` predicates down to Parquet, so date-partitioned tables are
        also filtered on their partition column to enable partition pruning.
        """
        if DAY_COLUMNS.get(ts_col) in df.columns:
            df = df.where(F.col(DAY_COLUMNS[ts_col]).between(self.first, self.last))
        end = self.last + timedelta(days=1)
        return df.where(
            (F.col(ts_col) >= timestamp_literal(self.first))
            & (F.col(ts_col) < timestamp_literal(end))
        )

    @property
    def day_sets(self) -> DateBitsets:
        """An expression builder for date bitsets over this period."""
        return DateBitsets(self.first, self.last)


@dataclass(frozen=True)
class Run:
    """Time parameters for a single daily run.

    Attributes:
        time: Local time of the run, as a timezone-naive datetime.
        lookback_days: Number of days before ``time`` in which an invoice counts as recent service.
        history_start: Start date of the first route cycle covered by historical reports.
    """

    time: datetime
    lookback_days: int = LOOKBACK_DAYS
    history_start: date = date(2023, 8, 14)

    def __post_init__(self) -> None:
        if self.time.tzinfo is not None:
            raise ValueError(
                f"the run time must be a local time without a zone, not {self.time}"
            )
        if self.lookback_days < 1:
            raise ValueError(
                f"the lookback must be at least one day, not {self.lookback_days}"
            )

    @property
    def today(self) -> date:
        """The date of the run."""
        return self.time.date()

    @property
    def expected_day(self) -> date:
        """The visit date being evaluated: the last workday before the run."""
        return self.today - timedelta(days=DAYS_SINCE_WORKDAY[self.today.weekday()])

    @property
    def cutoff(self) -> datetime:
        """The start of the lookback window, at the same time of day as the run."""
        return self.time - timedelta(days=self.lookback_days)

    @property
    def history(self) -> Period:
        """The period from ``history_start`` through the expected day."""
        return Period(self.history_start, self.expected_day)

    @property
    def closed_cycles(self) -> Period:
        """The period covering all complete cycles before the one containing the expected day."""
        return Period(self.history_start, self.cycle(-1).last)

    def cycle(self, offset: int = 0) -> Period:
        """Return the cycle containing the expected day, shifted by ``offset`` cycles."""
        cycle_index = (
            self.expected_day - self.history_start
        ).days // CYCLE_DAYS + offset
        start_date = self.history_start + timedelta(days=cycle_index * CYCLE_DAYS)
        return Period(start_date, start_date + timedelta(days=CYCLE_DAYS - 1))


# Default for jobs called without a run. The timestamp is fixed to keep results reproducible.
DEFAULT_RUN = Run(datetime(2024, 1, 30, 8))
