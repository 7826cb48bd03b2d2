"""Round trips compared with a search that goes through the trades one by one."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tradelake.plans.round_trips import round_trips

SCHEMA = "id_account long, name_symbol string, transaction_date timestamp_ntz, id_transaction long, is_sale boolean"


def plain_trips(trades, hours):
    found, groups = set(), defaultdict(list)
    for account, symbol, *trade in trades:
        groups[account, symbol].append(tuple(trade))
    for key, rows in groups.items():
        rows.sort()
        begin = 0
        while begin < len(rows):
            sell = next((i for i in range(begin + 1, len(rows)) if rows[i][2]), None)
            again = sell and next((i for i in range(sell + 1, len(rows)) if not rows[i][2]), None)
            if not rows[begin][2] and again and rows[again][0] - rows[begin][0] <= timedelta(hours=hours):
                found.add((*key, rows[begin][1], rows[sell][1], rows[again][1], rows[begin][0], rows[again][0]))
                begin = again
            begin += 1
    return found


def test_trips_equal_a_sequential_search(spark):
    draw = random.Random(21)
    trades = []
    for number in range(5000):
        # One account holds most trades; stretches of single trades make long chains of trips.
        account = 1 if draw.random() < 0.6 else draw.randint(2, 150)
        at = datetime(2020, 1, 1) + timedelta(hours=draw.randint(0, 4000))
        is_sale = draw.random() < 0.5 if at.month % 2 else at.hour % 2 == 0
        trades.append((account, draw.choice("xy"), at, number, is_sale))
    rows = spark.createDataFrame(trades, SCHEMA)
    for hours in (2, 30, 720):
        got = round_trips(rows, hours).collect()
        assert {tuple(r) for r in got} == plain_trips(trades, hours) and len(got) == len({r.buy_id for r in got})


def test_no_trades(spark):
    assert round_trips(spark.createDataFrame([], SCHEMA)).collect() == []
