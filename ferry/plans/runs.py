"""Ordered, resumable runs of steps with a per-run step log.

The step log is a table of the landing database: one row per finished
(run, step, system).  A step is logged after its table is swapped in, so a
run stopped at any point and restarted with the same run id redoes at most
the step that was in flight; every step here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from ferry.sinks import LandingZone

STEP_LOG = "step_log"
STEP_LOG_SCHEMA = "run_id string, step_id string, system string, completed string, end_time timestamp"


class StepLog:
    def __init__(self, zone: LandingZone, table: str = STEP_LOG):
        self.zone = zone
        self.table = table
        if not zone.exists(table):
            zone.append(zone.spark.createDataFrame([], STEP_LOG_SCHEMA), table)

    def finished(self, run_id: str, system: str) -> set[str]:
        """Finished step ids of one run and system (a handful of rows)."""
        rows = (self.zone.table(self.table)
                .filter((F.col("run_id") == run_id) & (F.col("system") == system)
                        & F.col("completed").eqNullSafe("X"))
                .select("step_id").distinct().collect())
        return {r["step_id"] for r in rows}

    def mark(self, run_id: str, step_id: str, system: str) -> None:
        row = self.zone.spark.createDataFrame([(run_id, step_id, system, "X")],
                                              "run_id string, step_id string, system string, completed string")
        self.zone.append(row.withColumn("end_time", F.current_timestamp()), self.table)


def run_steps(log: StepLog, run_id: str, system: str,
              steps: Sequence[tuple[str, Callable[[], object]]]) -> list[str]:
    """Run the unfinished steps in order; returns the step ids that ran."""
    done = log.finished(run_id, system)
    ran = []
    for step_id, action in steps:
        if step_id in done:
            continue
        action()
        log.mark(run_id, step_id, system)
        ran.append(step_id)
    return ran
