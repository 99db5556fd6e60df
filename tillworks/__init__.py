"""PySpark jobs for sales ETL, identity resolution and table maintenance."""

from tillworks.session import build_session
from tillworks.sources.database import Database
from tillworks.sources.warehouse import Warehouse

__all__ = ["Database", "Warehouse", "build_session"]
