"""Load and query a historised data warehouse with Spark."""

from varve.context import LoadContext, LoadType
from varve.loaders.base import Batch, LoadRefused, LoadResult, LoadStillRunning
from varve.loaders.presets import PRESETS, loader_for
from varve.operators.checks import ChecksFailed, LoadError
from varve.session import build_session
from varve.sources.logs import Status
from varve.sources.warehouse import Warehouse
from varve.spec import Floats, RowLimits, Severity, TableSpec, UnknownMember

__all__ = [
    "PRESETS",
    "Batch",
    "ChecksFailed",
    "Floats",
    "LoadContext",
    "LoadError",
    "LoadRefused",
    "LoadResult",
    "LoadStillRunning",
    "LoadType",
    "RowLimits",
    "Severity",
    "Status",
    "TableSpec",
    "UnknownMember",
    "Warehouse",
    "build_session",
    "loader_for",
]
