"""SCD Type 2 loaders for daily-grain tables with ``scd_*`` columns and ``Y``/``N`` flags."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from varve.context import LoadContext
from varve.functions.times import start_of_day, subtract_one_second
from varve.layout import DAILY_COLUMN_MAPPING
from varve.loaders.base import LoadRefused, loaded_until
from varve.loaders.keyed import replace_fields, changed, get_load_parameter, stored
from varve.loaders.versioned import LAST_CLOSED, VersionedLoader

_FLAG_COLUMNS = ("dw_is_current", "dw_is_deleted")


class DailyDimensionLoader(VersionedLoader):
    """Loads an SCD Type 2 dimension in which every version starts at 00:00 on its load date.

    A superseded version always ends one second before the next starts, so reinserting a deleted
    key leaves no gap. This overwrites the deletion time, so the table cannot be rolled back and
    batches dated before the last load are refused.
    """

    def _guard(self, context: LoadContext) -> None:
        super()._guard(context)
        last_load_date = loaded_until(self.table.latest()).date()
        if context.effective_at.date() < last_load_date:
            raise LoadRefused(f"the table is loaded up to {last_load_date} already")

    def _effective_at(self, context: LoadContext) -> datetime:
        return start_of_day(context.effective_at.date())

    def _first_start(self) -> Column:
        return get_load_parameter("effective_at")

    def _before_return(self) -> Column:
        return replace_fields(
            stored(LAST_CLOSED),
            dw_end_date=subtract_one_second(get_load_parameter("effective_at")),
        )

    def _file_schema(self) -> StructType:
        def to_physical_field(field: StructField) -> StructField:
            data_type = StringType() if field.name in _FLAG_COLUMNS else field.dataType
            return StructField(
                DAILY_COLUMN_MAPPING.get(field.name, field.name), data_type
            )

        return StructType([to_physical_field(field) for field in self.schema])

    def _to_files(self, df: DataFrame) -> DataFrame:
        yn_flags = {flag: F.expr(f"if({flag}, 'Y', 'N')") for flag in _FLAG_COLUMNS}
        return df.withColumns(yn_flags).withColumnsRenamed(DAILY_COLUMN_MAPPING)

    def _from_files(self, df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {physical: logical for logical, physical in DAILY_COLUMN_MAPPING.items()}
        )
        return renamed_df.withColumns(
            {flag: F.expr(f"{flag} = 'Y'") for flag in _FLAG_COLUMNS}
        )


class DailyHistoryLoader(DailyDimensionLoader):
    """A daily loader that expires deleted versions on the load date, not one second earlier."""

    def _closing_time(self) -> Column:
        deleted_at = F.when(changed("Delete"), get_load_parameter("effective_at"))
        return deleted_at.otherwise(super()._closing_time())
