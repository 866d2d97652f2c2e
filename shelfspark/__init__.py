"""Load, validate, update and query a book catalogue with Spark."""

from shelfspark.catalog import Catalog
from shelfspark.session import build_session
from shelfspark.sources.folder import DataFolder
from shelfspark.sources.store import Store

__all__ = ["Catalog", "DataFolder", "Store", "build_session"]
