"""Date ranges for weekly runs, derived from the run date and never from the system clock."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DateRange:
    """A range of calendar days from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def including(cls, first: date, last: date) -> "DateRange":
        """Create a range from `first` to `last`, both inclusive."""
        return cls(first, last + timedelta(days=1))


def get_week_start(day: date) -> date:
    """Return the Monday on or before `day`."""
    year, week, _ = day.isocalendar()
    return date.fromisocalendar(year, week, 1)


def get_fetch_range(run_date: date) -> DateRange:
    """Return the dates to fetch: Monday through Saturday of the previous week."""
    return _get_previous_week_range(run_date, 6)


def get_load_range(run_date: date) -> DateRange:
    """The days that a run loads into the warehouse: last week's Monday to Friday."""
    return _get_previous_week_range(run_date, 5)


def _get_previous_week_range(run_date: date, n_days: int) -> DateRange:
    monday = get_week_start(run_date) - timedelta(weeks=1)
    return DateRange(monday, monday + timedelta(days=n_days))
