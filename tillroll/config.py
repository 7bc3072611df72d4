"""Run parameters shared by every job: the clock, the tenant and business rates."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from decimal import Decimal


def _utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


@dataclass(frozen=True)
class RunConfig:
    """Explicit clock and parameters; jobs never read the wall clock.

    as_of      -- the moment the run reports on (UTC); replaces NOW().
    brand      -- tenant filter for reports that are per brand; None keeps all.
    local_tz   -- zone of the shop's trading day and month.
    since/until-- incremental window on updated_at for ingest jobs; None means
                  as_of minus ``lookback`` and as_of.  ``full_history`` ignores both.
    """

    as_of: datetime
    brand: str | None = None
    local_tz: str = "Europe/London"
    since: datetime | None = None
    until: datetime | None = None
    lookback: timedelta = timedelta(days=3)
    full_history: bool = False
    # Card processor plan: 1.7 % + 25p per order paid through the shop's own gateway.
    card_fee_rate: Decimal = Decimal("0.017")
    card_fee_fixed: Decimal = Decimal("0.25")
    # Cost of goods assumed for orders whose provider cost is not known yet.
    cogs_estimate_rate: Decimal = Decimal("0.421")
    # Share of revenue kept after cost of goods, used for the live net-profit card.
    net_margin_rate: Decimal = Decimal("0.579")
    # Whether the catalogue sync ran without errors; only then do unseen variants become inactive.
    catalogue_run_ok: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", _utc(self.as_of))
        if self.since is not None:
            object.__setattr__(self, "since", _utc(self.since))
        if self.until is not None:
            object.__setattr__(self, "until", _utc(self.until))

    @property
    def window(self) -> tuple[datetime | None, datetime | None]:
        """Incremental window on updated_at, or (None, None) for a backfill."""
        if self.full_history:
            return None, None
        since = self.since if self.since is not None else self.as_of - self.lookback
        until = self.until if self.until is not None else self.as_of
        return since, until

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)
