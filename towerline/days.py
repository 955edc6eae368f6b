"""Day and hour ranges that define the period a run processes."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self


@dataclass(frozen=True)
class Days:
    """An inclusive range of calendar days from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range {self.first} to {self.last} ends before it starts"
            )

    @classmethod
    def single(cls, day: date) -> Self:
        return cls(day, day)

    @classmethod
    def behind(cls, run_time: datetime, lag_hours: int) -> Self:
        """Return the day to process at ``run_time``, allowing ``lag_hours`` of delivery lag."""
        return cls.single((run_time - timedelta(hours=lag_hours)).date())

    def shifted(self, days: int) -> Self:
        return type(self)(
            self.first + timedelta(days=days), self.last + timedelta(days=days)
        )

    def whole_weeks(self) -> Self:
        """Return the range expanded to full Monday-to-Sunday weeks."""
        return type(self)(
            self.first - timedelta(days=self.first.weekday()),
            self.last + timedelta(days=6 - self.last.weekday()),
        )

    def mondays(self) -> list[date]:
        return [day for day in self if day.weekday() == 0]

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


@dataclass(frozen=True)
class Hours:
    """An inclusive range of wall-clock hours, each identified by its start time."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range {self.first} to {self.last} ends before it starts"
            )
        if any(bound != _truncate_to_hour(bound) for bound in (self.first, self.last)):
            raise ValueError(f"{self.first} and {self.last} must be whole hours")

    @classmethod
    def behind(cls, run_time: datetime, lag_hours: int) -> Self:
        """Return the hour to process at ``run_time``, allowing ``lag_hours`` of delivery lag."""
        start = _truncate_to_hour(run_time - timedelta(hours=lag_hours))
        return cls(start, start)

    @classmethod
    def of_days(cls, days: Days) -> Self:
        return cls(
            datetime.combine(days.first, time(0)), datetime.combine(days.last, time(23))
        )

    @property
    def end(self) -> datetime:
        """The exclusive upper bound of the range."""
        return self.last + timedelta(hours=1)

    def and_next(self) -> Self:
        """Return the range extended to include the following hour."""
        return type(self)(self.first, self.end)

    def __iter__(self) -> Iterator[datetime]:
        num_hours = (self.end - self.first) // timedelta(hours=1)
        return (self.first + timedelta(hours=n) for n in range(num_hours))


def _truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)
