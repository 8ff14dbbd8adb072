"""Configuration for a counting network that cannot be derived from its input tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all queries and jobs.

    Attributes:
        weather_site: The site whose weather readings are used for the whole network.
        first_year: First year of the calendar.
        last_year: Last year of the calendar, inclusive. Day-weighted metrics cover only these years.
        legacy_until: Last year in which the publisher's weekday value included Saturdays.
        base_year: The fixed baseline year that every other year is compared with.
        site_buckets: Number of site hash buckets per month in incrementally updated tables.
            A merge reads only the affected buckets; aim for a few gigabytes per bucket.
        correct_shifts: Whether to shift the series listed in `site_shifts` to their correct months in the
            monthly counts, and therefore also in the comparison and the database.
    """

    weather_site: str = "zirbelkai"
    first_year: int = 2002
    last_year: int = 2015
    legacy_until: int = 2010
    base_year: int = 2011
    site_buckets: int = 1
    correct_shifts: bool = False

    @property
    def years(self) -> range:
        """The range of years covered by the calendar."""
        if self.last_year < self.first_year:
            raise ValueError(
                f"the calendar cannot run from {self.first_year} to {self.last_year}"
            )
        return range(self.first_year, self.last_year + 1)


DEFAULT_SETTINGS = Settings()
