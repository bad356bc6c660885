"""Load a table from a source extract, one batch at a time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from varve.loaders.base import Loader
from varve.loaders.presets import loader_for
from varve.loaders.registry import MasterKeyLookup
from varve.loaders.series import landed_batches
from varve.plans.inputs import (
    EXTRACT_KEYS,
    LANDING_ORDER,
    Inputs,
    create_manual_context,
    create_warehouse,
)


class Feed:
    """Loads the batches of a source extract into a new warehouse.

    Args:
        snapshots_only: Skip incremental (Delta) batches, for tables that need full snapshots.
        settings: Fields of ``LoadContext`` to set for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        extract_name: str,
        snapshots_only: bool = False,
        **settings,
    ):
        self.inputs = Inputs(spark, data_dir)
        self.extract = extract_name
        self.rows = self.inputs[extract_name]
        self.warehouse = create_warehouse(spark)
        series = self.inputs.series().with_settings(**settings)
        self.series = series.snapshots() if snapshots_only else series

    def loader(self, preset: str, table_name: str, **options) -> Loader:
        """Create a loader from ``preset``, defaulting to the extract's keys and ingestion order."""
        defaults = {
            "keys": EXTRACT_KEYS[self.extract],
            "newest_by": LANDING_ORDER,
            "sources": [self.extract],
        }
        return loader_for(preset, self.warehouse, table_name, **{**defaults, **options})

    def load(
        self, loader: Loader, df: DataFrame | None = None, keep_going: bool = False
    ) -> None:
        """Run ``loader`` on every batch of the extract, or of ``df`` derived from it if given."""
        source_df = self.rows if df is None else df
        with landed_batches(source_df, self.series, loader.spec) as batches:
            loader.run_all(batches, keep_going)

    def import_master_keys(self, key_config: Mapping) -> None:
        """Seed the warehouse with registered systems, domains and one sequence's existing keys."""
        lookup = MasterKeyLookup(self.warehouse, **key_config)
        context = create_manual_context()
        for table_name in (lookup.systems, lookup.domains):
            self.warehouse.save(table_name, self.inputs[table_name])
        lookup.registry(context).inherit(self.inputs["key_registry"], context)
