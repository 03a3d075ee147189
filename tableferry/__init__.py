"""Replicate and transform tables with Spark."""

from tableferry.operators.columns import ColumnRules
from tableferry.operators.transforms import RowScript, SqlTransform
from tableferry.plans.journal import Journal, RunReport
from tableferry.plans.preview import Preview, preview
from tableferry.plans.repair import repair_table
from tableferry.plans.request import InvalidRequestError, SyncRequest
from tableferry.plans.sync import Replicator, StopSignal
from tableferry.session import build_session, exact_column_names
from tableferry.sinks.parquet import ParquetTable, Warehouse
from tableferry.sources.base import Stream, discover
from tableferry.sources.files import CatalogSource, FolderSource, FrameSource
from tableferry.sources.log_files import LogSource

__all__ = [
    "CatalogSource",
    "ColumnRules",
    "FolderSource",
    "FrameSource",
    "InvalidRequestError",
    "Journal",
    "LogSource",
    "ParquetTable",
    "Preview",
    "Replicator",
    "RowScript",
    "RunReport",
    "SqlTransform",
    "StopSignal",
    "Stream",
    "SyncRequest",
    "Warehouse",
    "build_session",
    "discover",
    "exact_column_names",
    "preview",
    "repair_table",
]
