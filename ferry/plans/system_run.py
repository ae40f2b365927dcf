"""One run of a source system over all its tables, from full load to published views.

The eight steps, in order: full load, change-flag column, delta load, purge, timezone dimension, redacted copies,
anonymised copies, publishing.  Each finished step is logged, and within a step each finished table, so a run that
stopped goes on where it ended.  Consumers read versioned copies (``ferry.sinks.versions``): what an
earlier run published stays readable until the new copy is complete, and a purge renews existing copies in the same
replacement as the tables, so a stop never leaves purged rows in view.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame

from ferry.plans import loads, own_rules
from ferry.plans.runs import StepLog, run_steps
from ferry.sinks import LandingZone, VersionedCopy
from ferry.spec import TableSpec

FULL_LOAD, EXTENSION, DELTA_LOAD, DELETIONS, TIMEZONE, REDACTED, ANONYMIZED, PUBLISHING = map(str, range(1, 9))


@dataclass(frozen=True)
class SystemTables:
    """The tables of one system, parents before their children, and what is made of them."""

    specs: Sequence[TableSpec]
    sources: dict[str, DataFrame]
    # Change logs of the tables that have one.
    changes: dict[str, DataFrame]
    redact: dict[str, Callable[[DataFrame], DataFrame]]
    anonymize: dict[str, Callable[[DataFrame], DataFrame]]
    # Further published tables, such as the timezone dimension.
    dimensions: dict[str, DataFrame] = field(default_factory=dict)

    def copies(self) -> dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]:
        """Every governed copy with the landed table it comes from and how it is made."""
        landed = {s.name: s.landed_name for s in self.specs}
        return ({f"{landed[t]}_perf": (landed[t], make) for t, make in self.redact.items()}
                | {f"{landed[t]}_anon": (landed[t], make) for t, make in self.anonymize.items()})


def run_system(zone: LandingZone, tables: SystemTables, system: str, run_id: str, load_ts: Column,
               publish: Callable[[], object]) -> list[str]:
    """Run the unfinished steps of ``run_id``; returns the steps that ran."""
    log = StepLog(zone)
    copies = tables.copies()

    def each(step: str, action: Callable[[TableSpec], object], specs: Sequence[TableSpec] = tables.specs) -> Callable[[], object]:
        return partial(run_steps, log, run_id, system, [(f"{step}.{s.name}", partial(action, s)) for s in specs])

    def full_load(spec: TableSpec) -> None:
        parent = tables.sources[spec.parent.parent] if spec.parent else None
        loads.full_load(zone, tables.sources[spec.name], spec, load_ts, parent)

    def purge() -> None:
        own_rules.purge(zone, tables.specs, "purged_rows_" + run_id.replace("-", "_"), {c: how for c, how in copies.items() if zone.exists(c)})

    def store(suffix: str, spec: TableSpec) -> None:
        name = f"{spec.landed_name}_{suffix}"
        origin, make = copies[name]
        VersionedCopy(zone, name).replace(make(zone.table(origin)))

    def dimensions() -> None:
        for name, df in tables.dimensions.items():
            VersionedCopy(zone, name).replace(df)

    return run_steps(log, run_id, system, [
        (FULL_LOAD, each(FULL_LOAD, full_load)),
        (EXTENSION, each(EXTENSION, lambda s: loads.add_change_flag(zone, s.landed_name))),
        (DELTA_LOAD, each(DELTA_LOAD, lambda s: loads.delta_load(zone, tables.changes[s.name], s, load_ts=load_ts),
                          [s for s in tables.specs if s.name in tables.changes])),
        (DELETIONS, purge),
        (TIMEZONE, dimensions),
        (REDACTED, each(REDACTED, partial(store, "perf"), [s for s in tables.specs if s.name in tables.redact])),
        (ANONYMIZED, each(ANONYMIZED, partial(store, "anon"), [s for s in tables.specs if s.name in tables.anonymize])),
        (PUBLISHING, publish),
    ])
