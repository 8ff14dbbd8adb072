"""Spark jobs that turn traffic-counter pages into clean time series, growth metrics and models."""

from tallyway.network import Network
from tallyway.session import build_session
from tallyway.settings import Settings

__all__ = ["Network", "Settings", "build_session"]
