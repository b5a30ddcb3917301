"""Readers for the landed tables and the engine's own folders."""

from fareclock.sources.tables import (
    read_fare_polls,
    read_fare_responses,
    read_quote_store,
    read_quote_topic,
    read_route_list,
    table_path,
)

__all__ = [
    "read_fare_polls", "read_fare_responses", "read_quote_store",
    "read_quote_topic", "read_route_list", "table_path",
]
