"""Bronze, silver and gold tables for an online marketplace, built with PySpark."""

from smeltery.session import build_session
from smeltery.sources.archive import Archive
from smeltery.sources.csv_files import CsvLanding
from smeltery.tables.lake import Lake
from smeltery.tables.versioned import VersionedTable

__all__ = ["Archive", "CsvLanding", "Lake", "VersionedTable", "build_session"]
