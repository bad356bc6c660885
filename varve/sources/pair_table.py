"""Store a current table and its history table so that both are published atomically."""

from varve.operators.pairs import HISTORY_ONLY_COLUMNS, HistoryPair
from varve.sources.table import PART_COLUMN, Table


class PairTable:
    """A ``HistoryPair`` stored as two partitions of one table, using the history schema."""

    def __init__(self, table: Table):
        self.table = table

    def overwrite(self, pair: HistoryPair) -> None:
        """Overwrite both tables atomically."""
        self.table.overwrite(pair.stacked(PART_COLUMN), HistoryPair._fields)

    def read(self) -> HistoryPair:
        """Read both tables from the same snapshot."""
        snapshot = self.table.latest()
        current_df, history_df = (
            self.table.read(partition, snapshot=snapshot)
            for partition in HistoryPair._fields
        )
        return HistoryPair(current_df.drop(*HISTORY_ONLY_COLUMNS), history_df)
