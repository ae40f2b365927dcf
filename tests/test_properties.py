"""Properties on generated rows: purges split the input exactly, masking
keeps one row per input row whatever the lookups repeat.

All names below are generated for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.operators import masking, retention
from ferry.spec import ColumnSpec

kinds = st.sampled_from(["OR", "ZQT", " ", None])
years = st.one_of(st.none(), st.integers(2019, 2027))
heads = st.lists(st.tuples(st.sampled_from(["100", "200"]), st.sampled_from(list("ABCDEF")), kinds, years),
                 min_size=0, max_size=20)
items = st.lists(st.tuples(st.sampled_from(["100", "200"]), st.sampled_from(list("ABCDEFG")),
                           st.sampled_from(["10", "20"])), min_size=0, max_size=20)
HEAD = "client string, doc string, kind string, year int"
ITEM = "client string, doc string, item string"


@settings(max_examples=8, deadline=None)
@given(head_rows=heads, item_rows=items)
def test_survivors_and_deleted_rows_make_the_input(spark, head_rows, item_rows):
    h = spark.createDataFrame(head_rows, HEAD)
    i = spark.createDataFrame(item_rows, ITEM)
    rules = ["year < 2024", "kind = 'ZQT'"]
    kept = retention.purge_by_filter(h, rules)
    deleted = h.filter("coalesce(year < 2024, false) OR coalesce(kind = 'ZQT', false)")
    assert sorted(map(tuple, kept.unionAll(deleted).collect()), key=str) == sorted(map(tuple, head_rows), key=str)
    assert kept.intersectAll(deleted).count() == 0
    kept_items = retention.purge_by_parent(i, h, ["client", "doc"], "year < 2024")
    gone = retention.purge_count(i, {"parent": retention.Present(h, ("client", "doc"), "year < 2024")}).first()
    assert kept_items.count() + gone["deleted_rows"] == len(item_rows)


users = st.lists(st.tuples(st.sampled_from(["100", "200"]), st.sampled_from(["U1", "U2", "U3", "R1"]),
                           st.sampled_from(["A", "B", " ", None])), min_size=0, max_size=8)
facts = st.lists(st.tuples(st.sampled_from(["100", "200"]), st.sampled_from(["U1", "U2", "U3", "R1", "X", None])),
                 min_size=1, max_size=15)


@settings(max_examples=8, deadline=None)
@given(user_rows=users, fact_rows=facts)
def test_masking_keeps_one_row_per_input_row(spark, user_rows, fact_rows):
    # key-equal user rows are copies, as the identity tables promise
    first = {}
    for c, n, t in user_rows:
        first.setdefault((c, n), (c, n, t))
    u = spark.createDataFrame([(c, n, t, "CET") for c, n, t in first.values()] * 2,
                              "client string, user_name string, user_type string, tzone string")
    b = spark.createDataFrame([("R1",), ("R1",)], "bot_id string")
    z = spark.createDataFrame([("100", "UTC")], "client string, tzone string")
    lk = masking.IdentityLookups(users=u, bots=b, client_tz=z)
    df = spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(fact_rows)], "id int, client string, user string")
    cols = [ColumnSpec("id", 1, is_key=True), ColumnSpec("client", 2), ColumnSpec("user", 3, policy=2)]
    out = masking.anonymized_view(df, cols, "client", lk, is_delta=False).collect()
    assert sorted(r["id"] for r in out) == list(range(len(fact_rows)))
    persons = {(c, n) for c, n, t in first.values() if t in ("A", " ", None)}
    for r in out:
        src = fact_rows[r["id"]]
        if src[1] != "R1" and (src[0], src[1]) in persons:
            assert r["user"] is None
