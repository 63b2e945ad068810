"""Daily subscription and product-usage reporting on Apache Spark."""

from daybook.dates import DayRange, ReportDates
from daybook.session import build_session
from daybook.settings import ExtractSettings
from daybook.sinks.output import Output
from daybook.sources.tables import Catalog, Database, Folder, Tables

__all__ = [
    "Catalog",
    "Database",
    "DayRange",
    "ExtractSettings",
    "Folder",
    "Output",
    "ReportDates",
    "Tables",
    "build_session",
]
