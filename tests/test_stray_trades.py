"""Homes of stray trades compared with a loop over all buckets of their account."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.replay import parse_date
from tradelake.plans.stray_trades import homes_of_stray_trades, repaired_buckets
from tradelake.sources.collections import read_buckets


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_homes_equal_a_nested_loop(spark, tables, request):
    buckets = read_buckets(spark, request.getfixturevalue(tables))
    docs = [r.asDict(recursive=True) for r in buckets.collect()]
    periods = {}
    for d in docs:
        d["period"] = parse_date(d["bucket_start_date"]), parse_date(d["bucket_end_date"])
        if d["account_id"] is not None and None not in d["period"]:
            periods.setdefault(d["account_id"], []).append((*d["period"], d["doc_seq"]))
    want = {}
    for d in docs:
        start, end = d["period"]
        for pos, trade in enumerate(d["transactions"] or ()) if start and end else ():
            time = parse_date(trade and trade["date"])
            if time and not start <= time <= end:
                covering = [p for p in periods.get(d["account_id"], ()) if p[0] <= time <= p[1]]
                home = max(covering, key=lambda p: p[1:])[2] if covering else None
                want[d["doc_seq"], pos] = (time, len(covering), home)
    homes = homes_of_stray_trades(buckets)
    assert {(r.doc_seq, r.pos): (r.trade_ts, r.n_covering, r.home_doc_seq) for r in homes.collect()} == want
    assert any(home is not None for *_, home in want.values())

    repaired = {r.doc_seq: r.asDict(recursive=True) for r in repaired_buckets(buckets, homes).collect()}
    assert repaired.keys() == {d["doc_seq"] for d in docs}
    expected = {d["doc_seq"]: Counter() for d in docs}
    for d in docs:
        for pos, trade in enumerate(d["transactions"] or ()):
            home = want.get((d["doc_seq"], pos), (None,) * 3)[2]
            expected[d["doc_seq"] if home is None else home][str(trade)] += 1
    assert {seq: Counter(map(str, d["transactions"] or ())) for seq, d in repaired.items()} == expected


def test_no_buckets(spark, tiny_dir):
    buckets = read_buckets(spark, tiny_dir).where(F.lit(False))
    assert repaired_buckets(buckets, homes_of_stray_trades(buckets)).collect() == []
