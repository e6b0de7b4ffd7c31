"""Business rules for connections, train/test periods, sampling and safe layover recommendations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ConnectionRules:
    """Connection time limits in minutes, all inclusive.

    Two flights connect if the scheduled layover is between ``min_layover`` and ``max_layover``.
    The connection is made if the actual layover leaves at least ``transfer`` minutes to change gates.
    """

    min_layover: int = 30
    max_layover: int = 360
    transfer: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.min_layover <= self.max_layover:
            raise ValueError(
                "layover limits must satisfy 0 < min_layover <= max_layover"
            )
        if self.transfer < 0:
            raise ValueError("the transfer time cannot be negative")

    @property
    def window_minutes(self) -> int:
        """The width of the layover window in minutes, including both endpoints."""
        return self.max_layover - self.min_layover + 1


def month_start(day: date, months_later: int = 0) -> date:
    """Return the first day of the month containing ``day``, offset by ``months_later`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A flight date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of_months(cls, first_month: date, months: int = 1) -> Period:
        """Create a period of consecutive full calendar months."""
        return cls(
            month_start(first_month),
            month_start(first_month, months) - timedelta(days=1),
        )

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        num_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [month_start(self.first, offset) for offset in range(num_months)]

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, date_col: str = "flight_date") -> Column:
        """Return a predicate that is true when ``date_col`` falls within the period."""
        return F.col(date_col).between(self.first, self.last)


@dataclass(frozen=True)
class Periods:
    """An out-of-time split in which the ``test`` period follows the ``train`` period."""

    train: Period
    test: Period

    def __post_init__(self) -> None:
        if self.test.first <= self.train.last:
            raise ValueError(
                "the test period must start after the training period ends"
            )

    @classmethod
    def for_year(cls, train_year: int, test_months: int = 3) -> Periods:
        """Create a split that trains on one calendar year and tests on the start of the next."""
        return cls(
            Period.of_months(date(train_year, 1, 1), 12),
            Period.of_months(date(train_year + 1, 1, 1), test_months),
        )

    @property
    def span(self) -> Period:
        """The period from the first training date to the last test date."""
        return Period(self.train.first, self.test.last)

    def data_split(self, date_col: str = "flight_date") -> Column:
        """Label each date 'train' or 'test', or 'unused' if it is null or outside both periods."""
        return (
            F.when(self.train.covers(date_col), "train")
            .when(self.test.covers(date_col), "test")
            .otherwise("unused")
        )


@dataclass(frozen=True)
class GoldSampling:
    """Sampling fractions for the connections in the gold tables.

    About 4% of connections are missed, so the two training fractions roughly balance the classes.
    """

    missed: float = 0.05
    made: float = 0.002
    test: float = 0.1
    seed: int = 67

    @property
    def by_label(self) -> dict[int, float]:
        """The training sampling fractions, keyed by label."""
        return {0: self.missed, 1: self.made}


@dataclass(frozen=True)
class LayoverAdvice:
    """Settings for recommending a safe layover.

    The recommendation is the first layover in ``grid`` whose success probability is strictly above
    ``threshold``, or ``fallback`` if there is none.
    """

    grid: range = range(5, 185, 2)
    threshold: float = 0.8
    fallback: int = 90


DEFAULT_RULES = ConnectionRules()
DEFAULT_PERIODS = Periods.for_year(2024)
DEFAULT_SAMPLING = GoldSampling()
DEFAULT_ADVICE = LayoverAdvice()
