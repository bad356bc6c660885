"""Presets for common warehouse table types, each pairing a loader with its layer's defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from varve.loaders.base import Loader
from varve.loaders.child import ParentLookup
from varve.loaders.daily import DailyDimensionLoader, DailyHistoryLoader
from varve.loaders.history import HistoryLoader, HistoryPairLoader
from varve.loaders.overwrite import FactLoader, Type1Loader
from varve.loaders.registry import MasterKeyLookup
from varve.loaders.replace import ReplaceLoader, StaticLoader
from varve.sources.warehouse import Warehouse
from varve.spec import Floats, Severity, TableSpec, UnknownMember


@dataclass(frozen=True)
class Preset:
    """A loader class, its default ``TableSpec`` options, and whether to cluster files by key."""

    loader: type[Loader]
    options: dict = field(default_factory=dict)
    ordered: bool = False


_INTEGER_UNKNOWN_OPTIONS = {"unknown_member": UnknownMember.INTEGERS}
_NUMERIC_UNKNOWN_OPTIONS = {"unknown_member": UnknownMember.NUMBERS}
_DOMAIN_OPTIONS = {"floats": Floats.ROUND, "statistics": True}
_NO_TRAILING_SEPARATOR_OPTIONS = {"trailing_separator": False}

PRESETS = {
    "stage": Preset(ReplaceLoader),
    "full_fact": Preset(ReplaceLoader),
    "type1": Preset(
        Type1Loader,
        {**_NUMERIC_UNKNOWN_OPTIONS, "severities": {"unknown_member": Severity.FATAL}},
    ),
    "daily_history": Preset(
        DailyHistoryLoader,
        {**_NUMERIC_UNKNOWN_OPTIONS, "severities": {"key_not_null": Severity.WARNING}},
    ),
    "daily_dimension": Preset(DailyDimensionLoader, _NUMERIC_UNKNOWN_OPTIONS),
    "store_history": Preset(HistoryLoader, {"floats": Floats.TRUNCATE}),
    "domain_history": Preset(
        HistoryLoader, {**_DOMAIN_OPTIONS, **_INTEGER_UNKNOWN_OPTIONS}
    ),
    "master_pair": Preset(
        HistoryPairLoader,
        {
            **_DOMAIN_OPTIONS,
            **_INTEGER_UNKNOWN_OPTIONS,
            **_NO_TRAILING_SEPARATOR_OPTIONS,
        },
    ),
    "lookup_pair": Preset(
        HistoryPairLoader,
        {**_NUMERIC_UNKNOWN_OPTIONS, **_NO_TRAILING_SEPARATOR_OPTIONS},
    ),
    "transactions": Preset(HistoryPairLoader, _DOMAIN_OPTIONS),
    "mart_dimension": Preset(HistoryLoader, _NUMERIC_UNKNOWN_OPTIONS, ordered=True),
    "keyed_dimension": Preset(HistoryLoader, ordered=True),
    "static_dimension": Preset(StaticLoader, ordered=True),
    "fact": Preset(FactLoader),
}


def loader_for(
    kind: str,
    warehouse: Warehouse,
    name: str,
    master_key: Mapping | None = None,
    parent: Mapping | None = None,
    **options,
) -> Loader:
    """Create a loader from one of the ``PRESETS``. ``options`` are passed to ``TableSpec``.

    Args:
        master_key: ``MasterKeyLookup`` arguments, for a table with a master key.
        parent: ``ParentLookup`` arguments, for a table that references a parent table's versions.
    """
    if kind not in PRESETS:
        raise ValueError(
            f"unknown kind of table {kind!r}; choose from {', '.join(PRESETS)}"
        )
    preset = PRESETS[kind]
    clustering = {"cluster_by": options["keys"]} if preset.ordered else {}
    spec_options = (
        preset.options
        | clustering
        | (_NO_TRAILING_SEPARATOR_OPTIONS if master_key else {})
        | options
    )
    spec_options["severities"] = {
        **preset.options.get("severities", {}),
        **options.get("severities", {}),
    }
    lookups = [MasterKeyLookup(warehouse, **master_key)] if master_key else []
    if parent:
        lookups.append(ParentLookup(warehouse, **parent))
        spec_options["sources"] = list(
            dict.fromkeys([*spec_options.get("sources", ()), parent["table"]])
        )
    return preset.loader(warehouse, TableSpec(name, **spec_options), lookups=lookups)
