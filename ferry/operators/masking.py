"""Policy-driven masking of user and customer columns, and the governed views.

Policies (see ``ferry.spec``): 1 NULL, 2 user masked with type and timezone,
3 as 2 plus cost centre and department, 5 robots only with a person/robot
type, 6 unsalted SHA-1; anything else stays in clear.

Every lookup joins on the original value, so attributes are attached before
the name is masked.  Matching is exact (case and spaces count); robots match
on the name alone, users on (client, name).  Lookups are de-duplicated by key
and broadcast only under a proven row bound (``ferry.operators.lookups``), so
the fact table is streamed once per view without a shuffle in the usual case.

Masking is pseudonymisation, not anonymity: an unsalted SHA-1 of a user name
can be guessed, and a cost centre with a department can single a person out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import sha1_text, typed_null
from ferry.operators.lookups import BROADCAST_MAX_ROWS, distinct_lookup, salted_left_join, tables_at_most
from ferry.spec import (
    KNOWN_POLICIES, MASKING_POLICIES, POLICY_BOT_ONLY, POLICY_HASH, POLICY_NULL, POLICY_USER,
    POLICY_USER_ORG, ColumnSpec,
)

# User types that identify a person (or nobody) and so are never shown.
PERSON_USER_TYPES = ("A", " ")
ROBOT_TYPE = "R"
PERSON_TYPE = "A"
DEFAULT_VARIANT = " "


@dataclass
class _Lookup:
    df: DataFrame
    small: bool

    def join(self, fact: DataFrame, on: list[str], *cols: Column) -> DataFrame:
        """Left join of ``fact`` with the renamed lookup: broadcast when small,
        else salted so a hot key is split over several tasks; fact columns keep
        their order, the lookup's new columns follow."""
        lookup = self.df.select(*cols)
        added = [c for c in lookup.columns if c not in on]
        if self.small:
            joined = fact.join(F.broadcast(lookup), on, "left")
        else:
            joined = salted_left_join(fact, lookup, on)
        return joined.select(*[F.col(f"`{c}`") for c in fact.columns], *added)


class IdentityLookups:
    """Identity tables prepared once for any number of masked columns.

    ``users``: client, user_name, user_type, tzone.  ``bots``: bot_id.
    ``client_tz``: client, tzone (the client default zone).  ``user_org``:
    client, user_name, cost_center, address_id, person_id.  ``person_dept``:
    client, address_id, person_id, nation, department.  ``source`` restricts
    users and client zones to one source system when given.
    """

    def __init__(self, users: DataFrame | None = None, bots: DataFrame | None = None,
                 client_tz: DataFrame | None = None, user_org: DataFrame | None = None,
                 person_dept: DataFrame | None = None, source: str | None = None,
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS):
        self._raw = dict(users=users, bots=bots, client_tz=client_tz, user_org=user_org,
                         person_dept=person_dept)
        self.source = source
        self.max_rows = max_broadcast_rows
        self._cache: dict[str, _Lookup] = {}
        self._bounded: dict[str, bool] | None = None

    def _small(self, raw_name: str) -> bool:
        """Whether a given identity table is proven small (all checked in one job)."""
        if self._bounded is None:
            given = {k: v for k, v in self._raw.items() if v is not None}
            self._bounded = tables_at_most(given, self.max_rows)
        return self._bounded.get(raw_name, False)

    def _prepare(self, name: str) -> _Lookup:
        if name in self._cache:
            return self._cache[name]
        raw = self._raw.get(name if name != "org" else "user_org")
        if raw is None:
            raise ValueError(f"lookup table {name} is needed but was not given")
        if name == "users":
            if self.source is not None and "source" in raw.columns:
                raw = raw.filter(F.col("source") == self.source)
            df = distinct_lookup(raw.select("client", "user_name", "user_type", "tzone"), ["client", "user_name"])
        elif name == "bots":
            df = raw.select("bot_id").distinct()
        elif name == "client_tz":
            if self.source is not None and "source" in raw.columns:
                raw = raw.filter(F.col("source") == self.source)
            df = distinct_lookup(raw.select("client", "tzone"), ["client"])
        elif name == "org":
            org = distinct_lookup(raw.select("client", "user_name", "cost_center", "address_id", "person_id"),
                                  ["client", "user_name"])
            pd = self._raw.get("person_dept")
            if pd is None:
                df = org.withColumn("department", typed_null("string"))
            else:
                dept = distinct_lookup(
                    pd.filter(F.col("nation") == F.lit(DEFAULT_VARIANT))
                    .select("client", "address_id", "person_id", "department"),
                    ["client", "address_id", "person_id"])
                dept = dept.withColumnRenamed("department", "__dept")
                df = org.join(F.broadcast(dept) if self._small("person_dept") else dept,
                              ["client", "address_id", "person_id"], "left")
                df = df.select("client", "user_name", "cost_center", F.col("__dept").alias("department"))
        else:
            raise KeyError(name)
        lk = _Lookup(df, self._small("user_org" if name == "org" else name))
        self._cache[name] = lk
        return lk

    def organisation(self) -> DataFrame:
        """Cost centre and department per client and user name."""
        return self._prepare("org").df

    def attach_bot(self, df: DataFrame, col: str) -> DataFrame:
        """Adds ``__bot_<col>``: TRUE when the value is a listed robot id."""
        flag = f"__bot_{col}"
        if flag in df.columns:
            return df
        joined = self._prepare("bots").join(df, [col], F.col("bot_id").alias(col), F.lit(True).alias(flag))
        return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    def attach_user(self, df: DataFrame, col: str, client_col: str) -> DataFrame:
        """Adds ``__uexists_/__utype_/__utz_<col>`` from the user of (client, value)."""
        if f"__uexists_{col}" in df.columns:
            return df
        return self._prepare("users").join(
            df, [client_col, col], F.col("client").alias(client_col), F.col("user_name").alias(col),
            F.lit(True).alias(f"__uexists_{col}"), F.col("user_type").alias(f"__utype_{col}"),
            F.col("tzone").alias(f"__utz_{col}"))

    def attach_client_zone(self, df: DataFrame, client_col: str) -> DataFrame:
        """Adds ``__client_tz``, the client's default zone (joined once per table)."""
        if "__client_tz" in df.columns:
            return df
        return self._prepare("client_tz").join(df, [client_col], F.col("client").alias(client_col),
                                               F.col("tzone").alias("__client_tz"))

    def attach_org(self, df: DataFrame, col: str, client_col: str) -> DataFrame:
        """Adds ``__cc_/__dept_<col>``: cost centre and default-variant department."""
        if f"__cc_{col}" in df.columns:
            return df
        return self._prepare("org").join(
            df, [client_col, col], F.col("client").alias(client_col), F.col("user_name").alias(col),
            F.col("cost_center").alias(f"__cc_{col}"), F.col("department").alias(f"__dept_{col}"))


def _hidden(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("__")]


def _drop_hidden(df: DataFrame) -> DataFrame:
    return df.drop(*_hidden(df))


# Expressions over attached lookup columns -------------------------------------------------

def _is_bot(col: str) -> Column:
    return F.col(f"__bot_{col}")


def masked_user_expr(col: str) -> Column:
    """Robot id kept; a known user of a type other than person/blank/NULL kept; else NULL."""
    utype = F.col(f"__utype_{col}")
    keep_user = F.col(f"__uexists_{col}").isNotNull() & utype.isNotNull() & ~utype.isin(*PERSON_USER_TYPES)
    return F.when(_is_bot(col), F.col(col)).when(keep_user, F.col(col)).otherwise(typed_null("string"))


def user_type_expr(col: str) -> Column:
    return F.when(_is_bot(col), F.lit(ROBOT_TYPE)).otherwise(F.col(f"__utype_{col}"))


def user_timezone_expr(col: str) -> Column:
    """The user's zone, or the client default when there is no user or its zone
    is NULL.  A blank zone is a value and does not fall back."""
    return F.coalesce(F.col(f"__utz_{col}"), F.col("__client_tz"))


def bot_only_expr(col: str) -> Column:
    return F.when(_is_bot(col), F.col(col)).otherwise(typed_null("string"))


def bot_or_person_expr(col: str) -> Column:
    return F.when(_is_bot(col), F.lit(ROBOT_TYPE)).otherwise(F.lit(PERSON_TYPE))


# Single-purpose operators -------------------------------------------------------------------

def mask_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by a NULL of its own type; the column stays in place."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[typed_null(types[c]).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def mask_sha1(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by the lower-case hex SHA-1 of its text; NULL stays NULL."""
    return df.select(*[sha1_text(F.col(c)).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def mask_user(df: DataFrame, col: str, client_col: str, lookups: IdentityLookups) -> DataFrame:
    """Keep robot ids and non-person users, NULL for persons and unknown users."""
    out = lookups.attach_user(lookups.attach_bot(df, col), col, client_col)
    return _drop_hidden(out.withColumn(col, masked_user_expr(col)))


def mask_bot_only(df: DataFrame, col: str, lookups: IdentityLookups) -> DataFrame:
    """Keep listed robots only, and add ``user_type_<col>``: ``R`` robot, ``A`` any other row."""
    out = lookups.attach_bot(df, col)
    out = out.withColumn(f"user_type_{col}", bot_or_person_expr(col)).withColumn(col, bot_only_expr(col))
    return _drop_hidden(out)


def enrich_user_type(df: DataFrame, col: str, client_col: str, lookups: IdentityLookups) -> DataFrame:
    """Add ``user_type_<col>``: ``R`` for a robot, else the user's type (NULL when unknown)."""
    out = lookups.attach_user(lookups.attach_bot(df, col), col, client_col)
    return _drop_hidden(out.withColumn(f"user_type_{col}", user_type_expr(col)))


def enrich_user_timezone(df: DataFrame, col: str, client_col: str, lookups: IdentityLookups) -> DataFrame:
    """Add ``timezone_<col>``: the user's zone, else the client's default zone."""
    out = lookups.attach_client_zone(lookups.attach_user(df, col, client_col), client_col)
    return _drop_hidden(out.withColumn(f"timezone_{col}", user_timezone_expr(col)))


def enrich_cost_center(df: DataFrame, col: str, client_col: str, lookups: IdentityLookups) -> DataFrame:
    """Add ``cost_center_<col>`` from the organisation record of (client, value)."""
    out = lookups.attach_org(df, col, client_col)
    return _drop_hidden(out.withColumn(f"cost_center_{col}", F.col(f"__cc_{col}")))


def enrich_department(df: DataFrame, col: str, client_col: str, lookups: IdentityLookups) -> DataFrame:
    """Add ``department_<col>`` through the person record's default address variant."""
    out = lookups.attach_org(df, col, client_col)
    return _drop_hidden(out.withColumn(f"department_{col}", F.col(f"__dept_{col}")))


# Governed views ---------------------------------------------------------------------------

def _view_columns(columns: Sequence[ColumnSpec], present: Sequence[str], strict: bool):
    ordered = [c for c in sorted(columns, key=lambda c: c.position) if c.required and c.name in present]
    if strict:
        bad = [c.name for c in ordered if c.policy is not None and c.policy not in KNOWN_POLICIES]
        if bad:
            raise ValueError(f"unknown masking policy on columns {bad}")
    clear = [c for c in ordered if c.policy not in MASKING_POLICIES]
    masked = [c for c in ordered if c.policy in MASKING_POLICIES]
    return clear, masked


def _tail(df: DataFrame, is_delta: bool, load_ts: str, flag_col: str) -> list[Column]:
    tail = []
    if load_ts in df.columns:
        tail.append(F.col(load_ts))
    if is_delta:
        tail.append(F.col(flag_col) if flag_col in df.columns else typed_null("string").alias(flag_col))
    return tail


def redacted_view(df: DataFrame, columns: Sequence[ColumnSpec], is_delta: bool, load_ts: str = "load_ts",
                  flag_col: str = "dml_flag", strict: bool = False) -> DataFrame:
    """Clear columns, then every sensitive column as a typed NULL (catalogue order),
    then ``load_ts`` and, on delta systems, ``dml_flag``.  No lookups, no joins."""
    clear, masked = _view_columns(columns, df.columns, strict)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[F.col(c.name) for c in clear],
                     *[typed_null(types[c.name]).alias(c.name) for c in masked],
                     *_tail(df, is_delta, load_ts, flag_col))


_GROUP_ORDER = (POLICY_NULL, POLICY_USER, POLICY_USER_ORG, POLICY_BOT_ONLY, POLICY_HASH)


def anonymized_view(df: DataFrame, columns: Sequence[ColumnSpec], client_col: str, lookups: IdentityLookups,
                    is_delta: bool, load_ts: str = "load_ts", flag_col: str = "dml_flag",
                    strict: bool = False) -> DataFrame:
    """Clear columns; masked columns grouped by policy 1, 2, 3, 5, 6; added
    attributes grouped by policy 2, 3, 5; then ``load_ts`` and ``dml_flag``.

    Only the joins a policy needs are planned: a table with only NULL and hash
    policies has none.  One output row per input row.
    """
    clear, masked = _view_columns(columns, df.columns, strict)
    out = df
    for c in masked:
        if c.policy in (POLICY_USER, POLICY_USER_ORG):
            out = lookups.attach_bot(out, c.name)
            out = lookups.attach_user(out, c.name, client_col)
            out = lookups.attach_client_zone(out, client_col)
            if c.policy == POLICY_USER_ORG:
                out = lookups.attach_org(out, c.name, client_col)
        elif c.policy == POLICY_BOT_ONLY:
            out = lookups.attach_bot(out, c.name)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    sel = [F.col(c.name) for c in clear]
    for code in _GROUP_ORDER:
        for c in masked:
            if c.policy != code:
                continue
            if code == POLICY_NULL:
                sel.append(typed_null(types[c.name]).alias(c.name))
            elif code in (POLICY_USER, POLICY_USER_ORG):
                sel.append(masked_user_expr(c.name).alias(c.name))
            elif code == POLICY_BOT_ONLY:
                sel.append(bot_only_expr(c.name).alias(c.name))
            else:
                sel.append(sha1_text(F.col(c.name)).alias(c.name))
    for code in (POLICY_USER, POLICY_USER_ORG, POLICY_BOT_ONLY):
        for c in masked:
            if c.policy != code:
                continue
            n = c.name
            if code in (POLICY_USER, POLICY_USER_ORG):
                sel += [user_timezone_expr(n).alias(f"timezone_{n}"), user_type_expr(n).alias(f"user_type_{n}")]
                if code == POLICY_USER_ORG:
                    sel += [F.col(f"__cc_{n}").alias(f"cost_center_{n}"), F.col(f"__dept_{n}").alias(f"department_{n}")]
            else:
                sel.append(bot_or_person_expr(n).alias(f"user_type_{n}"))
    return out.select(*sel, *_tail(df, is_delta, load_ts, flag_col))
