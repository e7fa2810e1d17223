"""The change data capture (CDC) window, which selects a run's staged orders by entry date."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starload.functions.dates import OPEN_END_DATE, get_load_day, in_time_range
from starload.plans.warehouse import Warehouse
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input


@dataclass(frozen=True)
class ChangeWindow:
    """The half-open interval ``[load_day, end)``, with both bounds at midnight.

    The control table stores the start as ``current_load`` and the end as ``last_load``.
    """

    load_day: date
    end: date = OPEN_END_DATE

    @classmethod
    def from_control(cls, cdc_time: DataFrame) -> Self | None:
        """Read the window from a control table, or return ``None`` if the table is empty."""
        load_day, end = cdc_time.agg(F.max("current_load"), F.max("last_load")).first()
        return cls(load_day, end) if load_day and end else None

    def store(self, warehouse: Warehouse) -> None:
        """Overwrite the warehouse's control table with a single row for this window."""
        warehouse.cdc_time.replace(
            self.with_bounds(warehouse.spark.range(1, numPartitions=1))
        )

    def select(self, lines: DataFrame) -> DataFrame:
        """Filter to lines entered in the window. Literal bounds allow predicate pushdown."""
        return lines.filter(in_time_range("entry_date", self.load_day, self.end))

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Add both window bounds to ``df`` as literal columns."""
        bounds = {"current_load": lit(self.load_day), "last_load": lit(self.end)}
        return df.withColumns(bounds)


def open_window(warehouse: Warehouse, run_date: date | None = None) -> ChangeWindow:
    """Write the window for ``run_date`` (default: today) to the control table and read it back."""
    ChangeWindow(get_load_day(run_date)).store(warehouse)
    return ChangeWindow.from_control(warehouse.cdc_time.read())


def cdc_window_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = date(2024, 3, 2),
    root: str | None = None,
) -> DataFrame:
    """Set the run's CDC window and return the staged order lines inside it.

    The window starts on the day before ``run_date``. Pass ``None`` to use today as the run date.
    """
    window = open_window(Warehouse(work_folder(spark, root)), run_date)
    return window.with_bounds(window.select(read_input(spark, data_dir, "sales_order")))
