"""Set-based reports over the control tables of many systems and runs at once.

They answer what a single-machine loop over control rows would: which
requested tables are landed, which tables hold sensitive columns, which steps
of a run are unfinished.  Each is one or two shuffles over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.spec import MASKING_POLICIES, POLICY_BOT_ONLY, POLICY_HASH, POLICY_NULL, POLICY_USER, POLICY_USER_ORG


def landed_name() -> Column:
    """The name that ``table_name`` of ``system`` has once it is landed."""
    return F.concat("table_name", F.lit("_"), F.lower("system"))


def load_coverage(requests: DataFrame, inventory: DataFrame, use_case: str | None = None,
                  systems: Sequence[str] | None = None, tables: Sequence[str] | None = None) -> DataFrame:
    """Distinct requested (system, table) pairs in scope, each marked landed or missing.

    ``requests``: use_case, system, table_name.  ``inventory``: landed_name, the
    landed table ``<table>_<system in lower case>``.  Returns system, table_name, landed_name,
    status (``landed``/``missing``), sorted by system and table.
    """
    r = requests
    if use_case is not None:
        r = r.filter(F.col("use_case") == use_case)
    if systems:
        r = r.filter(F.col("system").isin(list(systems)))
    if tables:
        r = r.filter(F.col("table_name").isin(list(tables)))
    pairs = (r.select("system", "table_name").distinct()
             .withColumn("landed_name", landed_name()))
    landed = inventory.select("landed_name").distinct().withColumn("__landed", F.lit(True))
    return (pairs.join(landed, ["landed_name"], "left")
            .select("system", "table_name", "landed_name",
                    F.when(F.col("__landed"), F.lit("landed")).otherwise(F.lit("missing")).alias("status"))
            .orderBy("system", "table_name"))


def sensitive_tables(column_catalog: DataFrame, change_ts_column: str = "change_ts") -> DataFrame:
    """Tables with a required column under a masking policy (1, 2, 3, 5 or 6).

    Columns with a NULL name, a name starting ``/`` or ``_``, or the change
    timestamp do not count.  ``not_required`` is ``'X'`` when flagged; NULL or
    anything else means required.  Returns distinct system, table_name.
    """
    name = F.col("column_name")
    return (column_catalog
            .filter(~F.col("not_required").eqNullSafe("X"))
            .filter(F.col("policy").isin(list(MASKING_POLICIES)))
            .filter(name.isNotNull() & ~name.startswith("/") & ~name.startswith("_")
                    & (name != F.lit(change_ts_column)))
            .select("system", "table_name").distinct())


# How a consumer sees a column of each masking policy through the anonymised view.
EXPOSURES = {POLICY_NULL: "removed", POLICY_USER: "user", POLICY_USER_ORG: "user_org", POLICY_BOT_ONLY: "robot",
             POLICY_HASH: "hashed"}


def column_exposure(requests: DataFrame, inventory: DataFrame, column_catalog: DataFrame,
                    identity_tables: Sequence[str]) -> DataFrame:
    """What each use case can read of each column of its landed tables.

    A column under a masking policy is removed from the redacted view, so it is only
    seen in masked form where the table has an anonymised view, which sensitive tables
    have.  Any other column is clear.  Identity tables are never published, and columns
    that are not required are not landed.  Takes the tables of ``load_coverage`` and
    ``sensitive_tables``; returns use_case, system, table_name, column_name, policy, exposure.
    """
    table = ["system", "table_name"]
    granted = (requests.filter(~F.col("table_name").isin(list(identity_tables)))
               .select("use_case", *table).distinct().withColumn("landed_name", landed_name())
               .join(inventory.select("landed_name"), "landed_name", "left_semi"))
    columns = (column_catalog.filter(~F.col("not_required").eqNullSafe("X"))
               .select(*table, "column_name", "policy").distinct()
               .join(sensitive_tables(column_catalog).withColumn("anonymised", F.lit(True)), table, "left"))
    masked = F.create_map(*[F.lit(x) for pair in EXPOSURES.items() for x in pair])[F.col("policy")]
    exposure = (F.when(~F.coalesce(F.col("policy").isin(list(EXPOSURES)), F.lit(False)), "clear")
                .when(F.col("anonymised"), masked).otherwise("removed"))
    return granted.join(columns, table).select("use_case", *table, "column_name", "policy", exposure.alias("exposure"))


def run_status(step_log: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per run (or per run and system): the sorted distinct unfinished steps and
    the next step to run, -1 when none is left.

    A step is finished when ``completed = 'X'``; NULL or blank is unfinished.
    Steps are numbers held as text and sort as numbers.  ``unfinished_steps``
    is a comma-joined list.
    """
    step = F.col("step_id").try_cast("bigint")
    open_step = F.when(~F.col("completed").eqNullSafe("X"), step)
    return (step_log.groupBy(*by)
            .agg(F.sort_array(F.collect_set(open_step)).alias("__open"), F.min(open_step).alias("__next"))
            .select(*by, F.array_join(F.transform("__open", lambda x: x.cast("string")), ",").alias("unfinished_steps"),
                    F.coalesce(F.col("__next"), F.lit(-1).cast("bigint")).alias("next_step")))
