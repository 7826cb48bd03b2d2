"""First-in-first-out gains compared with a queue of shares that is replayed trade by trade."""

import random
from collections import defaultdict, deque
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tradelake.plans.gains import matched_lots, realized_gains, share_stretches, warehouse_trades

SCHEMA = "id_account long, name_symbol string, transaction_date timestamp_ntz, id_transaction long, is_sale boolean, shares double, price double"


def replayed(trades):
    """Lots as {(buy, sale): shares} and totals per account and symbol."""
    queues, lots, totals = defaultdict(deque), defaultdict(dict), defaultdict(lambda: [0.0] * 6)
    for key, _, number, is_sale, shares, price in sorted(((t[:2], *t[2:]) for t in trades), key=lambda t: (t[1], t[2])):
        queue, total = queues[key], totals[key]
        if not is_sale:
            queue.append([number, shares, price])
            continue
        while shares and queue:
            taken = min(shares, queue[0][1])
            lots[key][queue[0][0], number] = taken
            for i, value in enumerate((taken, taken * price, taken * queue[0][2])):
                total[i] += value
            shares -= taken
            queue[0][1] -= taken
            if not queue[0][1]:
                queue.popleft()
        total[3] += shares
    for key, queue in queues.items():
        for number, shares, price in queue:
            lots[key][number, None] = shares
            totals[key][4] += shares
            totals[key][5] += shares * price
    return lots, totals


def assert_gains(df, totals):
    got = {(r.id_account, r.name_symbol): list(r)[2:] for r in df.collect()}
    assert got.keys() == totals.keys()
    for key, values in totals.items():
        assert got[key] == pytest.approx(values), key


def test_lots_and_gains_equal_a_queue(spark):
    draw = random.Random(12)
    day = F.expr("timestamp_ntz'2024-01-01'")
    trades = []
    for number in range(3000):
        account = 1 if draw.random() < 0.7 else draw.randint(2, 60)
        # Sales often exceed the holding; half of the numbers share their time with others.
        trades.append((account, draw.choice("xy"), draw.randint(0, 400), number, draw.random() < 0.5, draw.choice([1.0, 2.5, 7.0, 40.0]), draw.uniform(1, 9)))
    rows = spark.createDataFrame(trades, SCHEMA.replace("transaction_date timestamp_ntz", "hour long"))
    rows = rows.withColumn("transaction_date", day + F.make_dt_interval(hours=F.col("hour").cast("int"))).drop("hour")
    lots, totals = replayed(trades)
    found = defaultdict(dict)
    for r in matched_lots(share_stretches(rows)).collect():
        found[r.id_account, r.name_symbol][r.bought_by, r.sold_by] = r.shares
    assert found == {key: pairs for key, pairs in lots.items() if pairs}
    assert_gains(realized_gains(rows), totals)


def test_gains_of_a_warehouse(spark, small_dir):
    from tradelake import jobs

    trades = warehouse_trades(SimpleNamespace(**{t: getattr(jobs, t)(spark, small_dir) for t in ("fact_transactions", "dim_accounts", "dim_symbol")}))
    names = ["id_account", "name_symbol", "transaction_date", "id_transaction", "is_sale", "shares", "price"]
    _, totals = replayed([tuple(r[n] for n in names) for r in trades.collect()])
    assert_gains(jobs.realized_gains(spark, small_dir), totals)


def test_no_trades(spark):
    assert realized_gains(spark.createDataFrame([], SCHEMA)).collect() == []
