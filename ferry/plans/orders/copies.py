"""The stored anonymised headers, kept current after each delta and identity change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferry.operators import masking
from ferry.plans.governed import GovernedCopy, identity_state
from ferry.plans.orders import specs
from ferry.sinks import LandingZone
from ferry.sources import SourceFolder


def anonymized_heads(zone: LandingZone, src: SourceFolder, users: DataFrame | None = None, bots: DataFrame | None = None) -> GovernedCopy:
    """The copy ``doc_head_pr1_anon`` of the headers landed in ``zone``; users and robots are those of ``src`` unless given."""
    users, bots = src.sys_users if users is None else users, src.bot_list if bots is None else bots
    lookups = masking.IdentityLookups(source=specs.SOURCE, users=users, bots=bots, client_tz=src.client_tz,
                                      user_org=src.user_org, person_dept=src.person_dept)
    mask = lambda heads: masking.anonymized_view(heads, specs.HEAD_VIEW_COLUMNS, "client", lookups, is_delta=True)
    own = lambda df: df.where(df["source"] == specs.SOURCE)
    return GovernedCopy(zone, f"{specs.HEAD.landed_name}_anon", specs.HEAD.landed_name, specs.HEADER_KEYS, ["created_by", "changed_by"], mask,
                        identity_state(bots, own(users), lookups.organisation(), own(src.client_tz)))
