"""Planner parameters and the budget tiers that derive from them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

ALL_ISPS = "All ISPs"
ALL_SPONSORS = "All Sponsors"

# Built-in option lists shown when the data offers no value for a dimension.
DEFAULT_SPONSORS = ("PDS", "W4", "GWM", "Madrivo", "EFL", "CFW", "DAG", "DFO", "BSK", "NIW", "LLS", "W4E")
DEFAULT_ISPS = ("RR", "Comcast-ESP", "Comcast", "Charter-ESP", "Juno-Ded", "Charter - Ded", "Atlanticbb",
                "TWC-Ded", "TWC-ESP", "Cox", "AOL", "Yahoo")

# Phase labels written into the plan's category column.
RECENT_LABEL = "Recent High CPM Offer"
HISTORICAL_LABEL = "Historical Best Offer"
NEW_TEST_LABEL = "New Test Offer"
BORROWED_LABEL = "Other ISP Selected Offer"
BACKFILL_HISTORICAL_LABEL = "Additional Historical Offer"
BACKFILL_RECENT_LABEL = "Additional Recent Offer"

# Thresholds of the planner's phases.
RECENT_MIN_CPM = 1.75
HISTORICAL_MIN_CPM = 1.5
RECENT_DAYS = 3
FILE_USE_CAP = 2
FILES_PER_OFFER = 5
BORROW_FILES_PER_OFFER = 4
BORROW_SOFT_VOLUME = 10_000
NEW_TEST_VOLUME_CAP = 500_000
NEW_TEST_MIN_OFFERS = 2
TEST_PHASES_MIN_BUDGET = 1_500_000

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


# The budgets from which the next tier of offer quotas applies.
TIER_BUDGETS = (0, 750_000, 1_500_000, 2_000_000)


@dataclass(frozen=True)
class BudgetTier:
    """Offer quotas for one budget.  ``recent_limit`` of None means "the count
    of recent high-CPM rows in scope", which the planner only knows at run time."""

    recent_limit: int | None
    historical_limit: int
    new_limit: int
    min_offers: int
    max_offers: int


def budget_tier(volume: int) -> BudgetTier:
    """The quotas that apply to a per-ISP budget ``volume``."""
    if volume < 750_000:
        return BudgetTier(2, 4, 0, 7, 12)
    if volume < 1_500_000:
        return BudgetTier(5, 7, 0, 10, 15)
    if volume < 2_000_000:
        return BudgetTier(None, 10, 2, 15, 18)
    return BudgetTier(None, 10, 5, 15, 23)


@dataclass(frozen=True)
class PlanParams:
    """Everything a planning run depends on.

    ``as_of`` replaces every wall-clock read, so a run is reproducible.
    ``mode`` is ``"repaired"`` (default) or ``"as_written"``; the latter keeps
    four legacy planning behaviours, so plans can be compared with ones made
    under the legacy rules.
    """

    as_of: str = "2025-04-30 12:00:00"
    projection_volume: int = 800_000
    exclude_days: int = 15
    selected_isps: tuple[str, ...] = (ALL_ISPS,)
    selected_sponsors: tuple[str, ...] = (ALL_SPONSORS,)
    prediction_basis: tuple[str, ...] = ("revenue",)
    mode: str = "repaired"

    def __post_init__(self):
        if self.projection_volume < 1:
            raise ValueError("projection_volume must be at least 1")
        if self.exclude_days < 0:
            raise ValueError("exclude_days must be at least 0")
        if not self.selected_isps:
            raise ValueError("selected_isps must not be empty")
        if not self.selected_sponsors:
            raise ValueError("selected_sponsors must not be empty")
        if self.mode not in ("repaired", "as_written"):
            raise ValueError("mode must be 'repaired' or 'as_written'")
        if not set(self.prediction_basis) <= {"revenue", "cpm"} or not self.prediction_basis:
            raise ValueError("prediction_basis must be a non-empty subset of revenue, cpm")
        datetime.strptime(self.as_of, TS_FORMAT)

    def with_(self, **changes) -> "PlanParams":
        return replace(self, **changes)

    @property
    def as_of_dt(self) -> datetime:
        return datetime.strptime(self.as_of, TS_FORMAT)

    @property
    def cutoff(self) -> str:
        """``as_of`` minus three days, time of day kept: the recency boundary."""
        return (self.as_of_dt - timedelta(days=RECENT_DAYS)).strftime(TS_FORMAT)

    @property
    def cooldown_start(self) -> str:
        """Earliest log date (as a timestamp) that still blocks a pair."""
        return (self.as_of_dt - timedelta(days=self.exclude_days)).strftime(TS_FORMAT)

    @property
    def run_date(self) -> str:
        return self.as_of_dt.strftime("%Y-%m-%d")

    @property
    def all_isps(self) -> bool:
        return ALL_ISPS in self.selected_isps

    @property
    def all_sponsors(self) -> bool:
        return ALL_SPONSORS in self.selected_sponsors

    @property
    def tier(self) -> BudgetTier:
        return budget_tier(self.projection_volume)
