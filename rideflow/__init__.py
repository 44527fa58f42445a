"""A Spark lakehouse for ride-hailing events: feed, landing, bronze, silver and gold."""

from rideflow.session import configure, start_session
from rideflow.sources.catalog import CatalogSettings
from rideflow.sources.lake import Lake

__all__ = ["CatalogSettings", "Lake", "configure", "start_session"]
