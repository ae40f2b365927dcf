"""Stored copies that consumers go on reading while they are replaced.

A copy is a view over one of two tables, its slots.  New content is written to the free slot, and one
``CREATE OR REPLACE VIEW`` moves all readers to it: they see the old copy or the new one, never a
mixture and never a missing table.  The old slot stays until the next replacement, so queries that began on it can end,
unless it holds rows that had to go.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from ferry.sinks.landing import LandingZone

SLOTS = ("_slot_a", "_slot_b")
# View property naming the slot that the view shows.
SHOWN = "ferry.copy.slot"


class VersionedCopy:
    def __init__(self, zone: LandingZone, name: str):
        self.zone = zone
        self.name = name

    @property
    def shown(self) -> str | None:
        """The table behind the view, None before the first switch."""
        return self.zone.property(self.name, SHOWN) if self.zone.exists(self.name) else None

    @property
    def free(self) -> str:
        return next(self.name + s for s in SLOTS if self.name + s != self.shown)

    def stage(self, df: DataFrame) -> str:
        """Write ``df``, which may read the copy, to the free slot; readers notice nothing."""
        slot = self.free
        self.zone.write(df, slot)
        return slot

    def switch(self, slot: str) -> None:
        self.zone.spark.sql(f"CREATE OR REPLACE VIEW {self.zone.qualified(self.name)} TBLPROPERTIES ('{SHOWN}' = '{slot}') "
                            f"AS SELECT * FROM {self.zone.qualified(slot)}")

    def replace(self, df: DataFrame) -> None:
        self.switch(self.stage(df))

    def previous(self) -> DataFrame:
        """The content before the last switch, while its slot is kept."""
        return self.zone.table(self.free)

    def drop_previous(self) -> None:
        self.zone.drop(self.free)
