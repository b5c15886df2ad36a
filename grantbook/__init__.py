"""Snapshots, reports and change plans for permissions across a fleet of database servers."""

from grantbook.session import build_session
from grantbook.sources.tables import Catalog, History, read_requests

__all__ = ["Catalog", "History", "build_session", "read_requests"]
