"""Declared schemas of the replicated source tables of one system.

Text stays text: blanks, padded values and mixed case are real values, so no
reader trims or re-cases anything.  Timestamps are instants (UTC on disk).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HEADER_FIELDS = (
    ("client", S), ("doc_no", S), ("doc_type", S), ("sales_org", S), ("sold_to", S),
    ("created_by", S), ("created_on", D), ("changed_by", S),
    ("net_value", T.DecimalType(15, 2)), ("currency", S), ("header_text", S),
    ("change_ts", TS),
)

DOC_HEAD = _schema(*HEADER_FIELDS)
DOC_HEAD_HIST = _schema(("change_seq", T.LongType()), *HEADER_FIELDS, ("dml_flag", S))
DOC_ITEM = _schema(
    ("client", S), ("doc_no", S), ("item_no", S), ("material", S), ("item_text", S),
    ("quantity", T.DecimalType(13, 3)), ("unit", S), ("net_value", T.DecimalType(15, 2)),
    ("plant", S), ("reject_reason", S), ("created_by", S), ("created_on", D), ("change_ts", TS),
)
SYS_USERS = _schema(("source", S), ("client", S), ("user_name", S), ("user_type", S),
                    ("user_group", S), ("tzone", S), ("last_logon", TS))
BOT_LIST = _schema(("bot_id", S), ("bot_group", S), ("added_on", D))
USER_ORG = _schema(("client", S), ("user_name", S), ("cost_center", S), ("address_id", S),
                   ("person_id", S))
PERSON_DEPT = _schema(("client", S), ("address_id", S), ("person_id", S), ("nation", S),
                      ("department", S))
CLIENT_TZ = _schema(("source", S), ("client", S), ("tzone", S))
TZ_ZONE = _schema(("source", S), ("client", S), ("tzone", S), ("offset_rule", S), ("dst_rule", S))
TZ_OFFSET = _schema(("source", S), ("client", S), ("offset_rule", S), ("utc_sign", S), ("utc_diff", S))
TZ_DST = _schema(("source", S), ("client", S), ("dst_rule", S), ("dst_diff", S))
TZ_DST_PERIOD = _schema(
    ("source", S), ("client", S), ("dst_rule", S), ("year_from", S), ("month_from", S),
    ("weekday_from", S), ("week_from", S), ("time_from", S), ("month_to", S),
    ("weekday_to", S), ("week_to", S), ("time_to", S),
)

DECLARED = {
    "doc_head": DOC_HEAD,
    "doc_head_hist": DOC_HEAD_HIST,
    "doc_item": DOC_ITEM,
    "sys_users": SYS_USERS,
    "bot_list": BOT_LIST,
    "user_org": USER_ORG,
    "person_dept": PERSON_DEPT,
    "client_tz": CLIENT_TZ,
    "tz_zone": TZ_ZONE,
    "tz_offset": TZ_OFFSET,
    "tz_dst": TZ_DST,
    "tz_dst_period": TZ_DST_PERIOD,
}
