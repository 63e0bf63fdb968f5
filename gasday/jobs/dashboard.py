"""Job that publishes the three dashboard tables."""

from __future__ import annotations

from gasday.operators.versions import get_latest_daily_rows
from gasday.reports import cards
from gasday.session import cached
from gasday.sources.warehouse import Warehouse


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Compute all three cards from the same mart version and publish them atomically."""
    version = warehouse.mart.versions.current()
    with cached(get_latest_daily_rows(warehouse.mart.read(version))) as daily:
        warehouse.dashboard.replace(
            {
                "current_price": cards.current_price_change(daily),
                "monthly_volume": cards.monthly_volume(daily),
                "daily_price_volume": cards.daily_price_volume(daily),
            },
            label=f"mart version {version.number}",
        )
