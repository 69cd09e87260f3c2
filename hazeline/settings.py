"""Run parameters that affect job results."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

# Terms in a site name that indicate a temporary or test installation.
EXCLUDED_SITE_TERMS = (
    "ebam",
    "temporary",
    "decommissioned",
    "pilot",
    "test",
    "unit",
    "mammoth",
    "gbuapcd",
)


@dataclass(frozen=True)
class Period:
    """An inclusive range of days or, if ``step_days`` is 7, of weeks identified by their Mondays."""

    start: date
    end: date
    step_days: int = 1

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def of_weeks(cls, start: date, end: date) -> Period:
        """Return the period from the ISO week containing ``start`` through the week containing ``end``."""
        return cls(
            start - timedelta(start.weekday()),
            end - timedelta(end.weekday()),
            step_days=7,
        )


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run. Jobs never read the system clock, so runs are reproducible.

    Attributes:
        run_time: Logical current time of the run, also used as the load timestamp.
        start: First date that the weather and flu tables should cover.
        end: Last date to cover. Defaults to the run date.
        weeks_per_chunk: Maximum number of weeks per flu request.
        sensors_per_box: Number of PM2.5 sensors that the sweep selects per bounding box.
        lookback_hours: Maximum age of a reading that counts as recent.
        fallback_days: Maximum age of an older reading used as a fallback.
        excluded_site_terms: Sites whose name contains any of these terms are excluded from the sweep.
        region_label: Weather label of the region covered by the daily models.
        weather_zone: Time zone that defines the weather feed's day boundaries.
        calendar_weeks: Number of past weeks in the week calendar.
        silver_schema: Catalog schema for the cleaned and aggregated models.
        gold_schema: Catalog schema for the joined models.
        sensor_buckets: Number of hash partitions in the current conditions table. A batch rewrites those containing its sensors.
    """

    run_time: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(microsecond=0)
    )
    start: date = date(2022, 1, 1)
    end: date | None = None
    weeks_per_chunk: int = 26
    sensors_per_box: int = 20
    lookback_hours: int = 720
    fallback_days: int = 3650
    excluded_site_terms: tuple[str, ...] = EXCLUDED_SITE_TERMS
    region_label: str = "CA"
    weather_zone: str = "America/Los_Angeles"
    calendar_weeks: int = 312
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    sensor_buckets: int = 64

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        for name in ("weeks_per_chunk", "sensors_per_box", "sensor_buckets"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in ("lookback_hours", "fallback_days", "calendar_weeks"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def today(self) -> date:
        """The UTC date of the run."""
        return self.run_time.astimezone(timezone.utc).date()

    @property
    def run_name(self) -> str:
        """The run time formatted for use in directory names."""
        return self.run_time.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")

    def days(self) -> Period:
        """Return the date range that the weather table should cover. Raises ``ValueError`` if it is reversed."""
        return Period(self.start, self.end or self.today)

    def weeks(self) -> Period:
        """Return the week range that the flu table should cover. Raises ``ValueError`` if it is reversed."""
        return Period.of_weeks(self.start, self.end or self.today)
