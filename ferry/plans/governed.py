"""Anonymised copies that follow their landed table without being made anew.

Two things change a masked row: the row itself, and what the identity tables say about the users it names.  A
refresh masks again only the rows loaded since the last one and the rows of users whose type, robot status, timezone or
organisation changed; every other row is taken over from the stored copy.  What the identity tables said is kept
beside the copy, as a hash per user.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import is_true
from ferry.sinks import LandingZone, VersionedCopy

# How a row came into the current version of a copy.
DELTA, REMASKED, KEPT = "delta", "remasked", "kept"


def identity_state(bots: DataFrame, users: DataFrame, organisation: DataFrame, client_zones: DataFrame) -> DataFrame:
    """client, user_name, state: a hash of all that masking looks up.  Robots have no client, and client defaults no user."""
    none = F.lit(None).cast("string")
    facts = [(bots, none, "bot_id", []), (users, "client", "user_name", ["user_type", "tzone"]),
             (organisation, "client", "user_name", ["cost_center", "department"]), (client_zones, "client", none, ["tzone"])]
    column = lambda c, name: (F.col(c) if isinstance(c, str) else c).alias(name)
    union = reduce(DataFrame.unionByName, [
        df.select(column(client, "client"), column(user, "user_name"), F.xxhash64(F.lit(i), *said).alias("hash"))
        for i, (df, client, user, said) in enumerate(facts)])
    # Repeated rows count once and their order doesn't matter.
    return union.distinct().groupBy("client", "user_name").agg(F.bit_xor("hash").alias("state"))


def changed_users(old: DataFrame, new: DataFrame) -> DataFrame:
    """client and user_name of all whose state differs or exists on one side only."""
    return (old.unionByName(new).groupBy("client", "user_name").agg(F.min("state").alias("a"), F.max("state").alias("b"), F.count("*").alias("n"))
            .where("n = 1 OR a != b").select("client", "user_name"))


def naming(df: DataFrame, users: DataFrame, user_cols: Sequence[str], client_col: str, keys: Sequence[str]) -> DataFrame:
    """Keys of the rows of ``df`` that name one of ``users`` or belong to a client whose defaults changed.  Reads keys and user columns only."""
    named = df.select(*keys, F.col(client_col).alias("__client"), F.explode(F.array_distinct(F.array(*user_cols))).alias("user_name"))
    robots = users.where("client IS NULL").select("user_name")
    clients = users.where("user_name IS NULL").select(F.col("client").alias("__client"))
    people = users.where("client IS NOT NULL AND user_name IS NOT NULL").select(F.col("client").alias("__client"), "user_name")
    return (named.join(robots, "user_name", "left_semi").select(*keys)
            .union(named.join(people, ["__client", "user_name"], "left_semi").select(*keys))
            .union(named.join(clients, "__client", "left_semi").select(*keys)))


class GovernedCopy:
    """The anonymised copy ``name`` of a landed table, with its identity state and the report of its last refresh."""

    def __init__(self, zone: LandingZone, name: str, landed: str, keys: Sequence[str], user_cols: Sequence[str],
                 mask: Callable[[DataFrame], DataFrame], identities: DataFrame, client_col: str = "client"):
        self.zone, self.copy, self.landed = zone, VersionedCopy(zone, name), landed
        self.keys, self.user_cols, self.client_col = list(keys), list(user_cols), client_col
        self.mask, self.identities = mask, identities
        self.state = f"{name}_identities"
        self.report = f"{name}_refreshed"

    def build(self) -> None:
        """Mask the whole landed table."""
        self.zone.swap_in(self.identities, self.state, keep_backup=False)
        self.copy.replace(self.mask(self.zone.table(self.landed)))

    def refresh(self, loaded: Column) -> DataFrame:
        """Bring the copy in line with the landed table and the identity tables; returns the new version.

        ``loaded`` tells the rows of the landed table that are new since the last refresh.  Rows whose key left the landed table
        leave the copy.  Started again after a stop, it gives the same copy.
        """
        landed, stored = self.zone.table(self.landed), self.zone.table(self.copy.name)
        fresh = landed.where(loaded)
        users = changed_users(self.zone.table(self.state), self.identities)
        touched = (fresh.select(*self.keys, F.lit(DELTA).alias("refresh"))
                   .union(naming(landed, users, self.user_cols, self.client_col, self.keys).withColumn("refresh", F.lit(REMASKED)))
                   .groupBy(*self.keys).agg(F.min("refresh").alias("refresh")))
        # A small table of keys, written once, so Spark knows its size for the joins below.
        self.zone.write(touched, self.report)
        touched = self.zone.table(self.report)
        keys = touched.select(*self.keys)
        masked = self.mask(landed.join(keys, self.keys, "left_semi"))
        taken_over = stored.join(keys, self.keys, "left_anti").join(landed.select(*self.keys), self.keys, "left_semi")
        self.copy.replace(taken_over.select(*masked.columns).unionByName(masked))
        self.zone.swap_in(self.identities, self.state, keep_backup=False)
        return self.zone.table(self.copy.name)

    def with_refresh(self, columns: Sequence[str]) -> DataFrame:
        """The copy with how each row came into it: by a delta, masked again with another result in ``columns``, or kept."""
        now, before = self.zone.table(self.copy.name), self.copy.previous()
        how = self.zone.table(self.report)
        remasked = before.join(how.where(F.col("refresh") == REMASKED), self.keys, "left_semi")
        old = remasked.select(*self.keys, F.struct(*columns).alias("__old"))
        differs = is_true(F.col("refresh") == REMASKED) & ~F.struct(*columns).eqNullSafe(F.col("__old"))
        return (now.join(how, self.keys, "left").join(old, self.keys, "left")
                .withColumn("refresh", F.when(F.col("refresh") == DELTA, DELTA).when(differs, REMASKED).otherwise(KEPT)).drop("__old"))
