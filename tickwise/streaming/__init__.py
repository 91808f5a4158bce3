"""Structured Streaming jobs: bar stream, live signals, ledger consumer and latest price per pair."""
from tickwise.streaming.latest import latest_price_stream, read_latest_prices, write_latest_prices
from tickwise.streaming.quarantine import count_defects, read_defect_counts

__all__ = [
    "count_defects",
    "read_defect_counts",
    "latest_price_stream",
    "read_latest_prices",
    "write_latest_prices",
]
