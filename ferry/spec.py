"""Specs of replicated tables: columns, keys, masking policies and rules.

A ``TableSpec`` carries what the column catalogue and the table rules of a
source system say about one table.  Operators take plain arguments; the
specs only bundle them so a job can be described in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Masking policy codes of the column catalogue.
POLICY_CLEAR = 0        # value stays in clear (so do NULL, 4 and unknown codes)
POLICY_NULL = 1         # value replaced by NULL
POLICY_USER = 2         # user masked; adds timezone_<c>, user_type_<c>
POLICY_USER_ORG = 3     # as 2, plus cost_center_<c>, department_<c>
POLICY_TEXT_CLEAR = 4   # documented as clear; leaves the value unchanged
POLICY_BOT_ONLY = 5     # keeps listed robots only; adds user_type_<c>
POLICY_HASH = 6         # unsalted SHA-1 of the text

MASKING_POLICIES = (POLICY_NULL, POLICY_USER, POLICY_USER_ORG, POLICY_BOT_ONLY, POLICY_HASH)
KNOWN_POLICIES = (POLICY_CLEAR, POLICY_NULL, POLICY_USER, POLICY_USER_ORG,
                  POLICY_TEXT_CLEAR, POLICY_BOT_ONLY, POLICY_HASH)


@dataclass(frozen=True)
class ColumnSpec:
    """One column of the catalogue: order, key flag, required flag, policy."""

    name: str
    position: int
    is_key: bool = False
    required: bool = True
    policy: int | None = None

    @property
    def masked(self) -> bool:
        return self.policy in MASKING_POLICIES


@dataclass(frozen=True)
class ParentRule:
    """A parent table joined by a free-form condition with a row filter.

    ``condition`` and ``parent_filter`` are Spark SQL text; child columns are
    qualified ``c.`` and parent columns ``p.``.
    """

    parent: str
    condition: str
    parent_filter: str | None = None
    # Shared key columns when the condition is plain equality on them.
    keys: tuple[str, ...] = ()
    # A child's time column and the parent's first and last moment that it has to lie between.
    within: tuple[str, str, str] | None = None


@dataclass(frozen=True)
class PurgeRules:
    """Retention rules of one table.  Each deletes rows where it is TRUE."""

    time_predicate: str | None = None
    general_predicates: tuple[str, ...] = ()
    parent: ParentRule | None = None


@dataclass(frozen=True)
class TableSpec:
    """Everything the jobs need to know about one replicated table."""

    name: str
    system: str
    columns: tuple[ColumnSpec, ...]
    client_col: str = "client"
    change_ts: str = "change_ts"
    time_filter: str | None = None
    other_filter: str | None = None
    parent: ParentRule | None = None
    purge: PurgeRules | None = None
    delta_enabled: bool = True
    identity: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def ordered(self) -> tuple[ColumnSpec, ...]:
        return tuple(sorted(self.columns, key=lambda c: c.position))

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.ordered if c.is_key]

    @property
    def landed_name(self) -> str:
        return f"{self.name}_{self.system}".lower()

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def sensitive(self) -> bool:
        return any(c.masked and c.required for c in self.columns)
