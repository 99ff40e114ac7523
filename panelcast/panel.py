"""Column roles for panel data: a long-format table with at most one row per series and day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Panel:
    """Maps column roles to names so that operators don't hard-code them.

    ``keys`` identify a series and ``row_id`` a single row. Features that need the ``store``,
    ``family`` or ``promotion`` column are skipped if that column is missing.

    A series has at most one row per date, so its length is bounded by the date range regardless
    of table size. It is therefore the only group that operators process in full in a single task.
    Store and family groups are unbounded and are always pre-aggregated.
    """

    keys: tuple[str, ...] = ("store_nbr", "family")
    date: str = "date"
    target: str = "sales"
    row_id: str = "id"
    store: str = "store_nbr"
    family: str = "family"
    promotion: str = "onpromotion"

    def __post_init__(self) -> None:
        if self.row_id in self.keys:
            raise ValueError(
                f"{self.row_id!r} identifies a row and cannot be a series key: "
                "every series would have one row and no history"
            )

    @property
    def row_key(self) -> list[str]:
        """The composite key of a row: the date column and the series keys."""
        return [self.date, *self.keys]

    def series(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.date)
