"""Study-wide constants and site-specific settings."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from wardline.errors import InputError

# The study's data cutoff date. Jobs take it as an argument instead of reading the system clock,
# so runs are reproducible. It must match the date used to close open stays.
DEFAULT_AS_OF = date(2021, 1, 31)
DEFAULT_AS_OF_TIME = datetime.combine(DEFAULT_AS_OF, time(18))

# Sentinel values for missing dates, labels and numbers, since result tables do not allow nulls.
MISSING_DATE = date(1900, 1, 1)
MISSING_LABEL = "other"
MISSING_VALUE = -999


@dataclass(frozen=True)
class SiteSettings:
    """Configuration for a single hospital site.

    Each code prefix is a literal string that identifies the site's codes for one vocabulary.
    A missing or empty prefix means that the site does not use that vocabulary.
    """

    siteid: str
    include_race: int = 1
    code_prefix_icd9cm: str | None = None
    code_prefix_icd10cm: str | None = None
    code_prefix_icd9proc: str | None = None
    code_prefix_icd10pcs: str | None = None

    @classmethod
    def from_table(cls, site_config: DataFrame) -> SiteSettings:
        """Collect and validate the single config row, so query plans use its values as literals."""
        rows = site_config.select(*(field.name for field in fields(cls))).take(2)
        if len(rows) != 1:
            found = "several" if rows else "none"
            raise InputError(f"site_config must have exactly one row, but has {found}")
        site = cls(**rows[0].asDict())
        if site.siteid is None or site.include_race is None:
            raise InputError("site_config must give siteid and include_race")
        return site

    @property
    def prefixes(self) -> list[str]:
        """The prefixes of the vocabularies that the site uses."""
        configured_prefixes = (
            self.code_prefix_icd9cm,
            self.code_prefix_icd10cm,
            self.code_prefix_icd9proc,
            self.code_prefix_icd10pcs,
        )
        return [prefix for prefix in configured_prefixes if prefix]
