"""Run-wide settings of a build.

The owner-specific constants of the models (the valuation gap that is patched
from an anchor month, the budget-envelope account names, ...) are parameters
here rather than literals in the models, with the published models' values as
defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class GapPatch:
    """A run of months whose valuations are replaced by an anchor month's."""

    anchor: dt.date
    first: dt.date
    last: dt.date

    def months(self) -> list[dt.date]:
        out, d = [], self.first
        while d <= self.last:
            out.append(d)
            d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
        return out


# Months without valuations in the source sheet, patched from May 2023.
DEFAULT_GAP = GapPatch(anchor=dt.date(2023, 5, 1), first=dt.date(2023, 6, 1), last=dt.date(2023, 10, 1))

# The eight budget-envelope accounts whose running balances are published.
ENVELOPE_ACCOUNTS = (
    "Envelope Holidays",
    "Envelope Car",
    "Envelope Gifts",
    "Envelope Repairs",
    "Envelope Health",
    "Envelope Education",
    "Envelope Emergency",
    "Envelope Home",
)

# Envelopes whose incoming flows are listed, and origins never listed.
ENVELOPE_FLOW_DESTINATIONS = (
    "Envelope Holidays",
    "Envelope Car",
    "Envelope Gifts",
    "Envelope Repairs",
    "Envelope Health",
    "Envelope Education",
)
ENVELOPE_FLOW_EXCLUDED_ORIGINS = ("Groceries", "Card Clearing", "Suspense")


def start_of_utc_day(now: dt.datetime | None = None) -> dt.datetime:
    """The logical run time of a daily build: midnight UTC of the run's day.

    Using the build's logical day rather than the wall clock makes a rerun on
    the same day reproduce identical tables.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    return dt.datetime(now.year, now.month, now.day, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class BuildConfig:
    """Settings shared by every model of one build."""

    run_ts: dt.datetime = field(default_factory=start_of_utc_day)
    gap: GapPatch | None = DEFAULT_GAP
    # (entity_name, first_day_of_month) pairs left out of the per-asset series.
    excluded_asset_months: tuple[tuple[str, dt.date], ...] = ()
    envelope_accounts: tuple[str, ...] = ENVELOPE_ACCOUNTS
    envelope_flow_destinations: tuple[str, ...] = ENVELOPE_FLOW_DESTINATIONS
    envelope_flow_excluded_origins: tuple[str, ...] = ENVELOPE_FLOW_EXCLUDED_ORIGINS
    # Label the calendar reports' year with the ISO week-numbering year.
    iso_year: bool = True
    # Ledger snapshots: negate debits to revenue accounts (double-entry signs)
    # instead of counting them as positive revenue.
    negate_revenue_debits: bool = False
    # Warehouse target: "local" prefixes every layer with "dev_".
    target: str = "prod"

    def layer(self, name: str) -> str:
        return f"dev_{name}" if self.target == "local" else name
