"""Small hand-built inputs that exercise every edge rule of the matching,
profile and change logic (inclusive bounds, NULL keys, open and reversed
sessions, empty and NULL phase lists, ties, zero divisors)."""

from __future__ import annotations

from decimal import Decimal

from chargeflow.schemas import SESSION_SCHEMA, STATUS_SCHEMA

# id, charger_id, energy, start_time, end_time
SESSIONS = [
    (1, 10, 500, 100, 200),
    (2, 10, 300, 200, 300),
    (3, 20, 0, 100, 200),
    (4, None, 50, 100, 160),
    (5, 10, 70, 100, None),
    (6, 10, 70, 200, 100),
    (7, 30, 5, 150, 150),
    (8, 40, 9, 100, 200),
]

# id, charger_id, phases as (phase id, temperature, current, voltage), charger_timestamp
STATUS = [
    (1, 10, [(1, 99, 99, 999)], 99),
    (2, 10, [(1, 110, 16, 230), (2, 90, 10, 230)], 100),
    (3, 10, [(1, 100, 0, 230), (2, 100, None, 200)], 150),
    (4, 10, [(1, 100, 16, 231), (2, 100, 20, 200)], 200),
    (5, 10, [(1, 42, 16, 231)], 300),
    (6, 10, [(1, 99, 99, 999)], 301),
    (7, 20, [], 150),
    (8, 20, None, 160),
    (9, None, [(3, 42, 0, 230)], 120),
    (10, None, [(3, 38, 0, 230)], 130),
    (11, 30, [(1, 50, 8, 230)], 150),
    (12, 30, [(1, 20, 8, 230)], 150),
]


def session_rows(rows=SESSIONS):
    return [(i, c, None, e, Decimal("1.5") if e else None, s, t) for i, c, e, s, t in rows]


def status_rows(rows=STATUS):
    import datetime as dt

    out = []
    for i, c, phases, ts in rows:
        server = dt.datetime(1970, 1, 1, 0, 10) if ts is not None else None
        out.append((i, c, phases, ts, server))
    return out


def sessions_df(spark, rows=SESSIONS):
    return spark.createDataFrame(session_rows(rows), SESSION_SCHEMA)


def status_df(spark, rows=STATUS):
    return spark.createDataFrame(status_rows(rows), STATUS_SCHEMA)
