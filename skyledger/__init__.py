"""Flight and ticketing data jobs for Apache Spark."""

from skyledger.session import build_session
from skyledger.sources.database import Database
from skyledger.sources.store import Store

__all__ = ["Database", "Store", "build_session"]
