"""Session views through which SQL readers open published tables by name.

A view follows every load of its own session. A query that is already running keeps its files for
the retention time. To see the loads of other sessions, create the views again.
"""

from varve.functions.names import quoted
from varve.layout import DAILY_COLUMN_MAPPING
from varve.operators.history import with_validity_columns
from varve.operators.pairs import PointInTimeView
from varve.sources.table import CURRENT, QUARANTINE, Table


def register_table_view(table: Table, name: str) -> None:
    """Offer the table's rows, but not its quarantine, as the view ``name``."""

    def show(table: Table) -> None:
        snapshot = table.latest()
        parts = {CURRENT, *snapshot.lasting_parts} - {QUARANTINE}
        table.read(*parts, snapshot=snapshot).createOrReplaceTempView(quoted(name))

    show(table)
    table.follow(name, show)


def is_history_table(table: Table) -> bool:
    """Whether the table's rows are versions with a period."""
    names = set(table.schema.names)
    return names >= DAILY_COLUMN_MAPPING.keys() or names >= set(
        DAILY_COLUMN_MAPPING.values()
    )


def register_point_in_time_view(
    table: Table, name: str, surrogate_key: str | None = None
) -> PointInTimeView:
    """Offer a history at an instant that the reader chooses."""
    view = PointInTimeView(with_validity_columns(table.read()), name, surrogate_key)
    table.follow(
        name, lambda published: view.refresh(with_validity_columns(published.read()))
    )
    return view
