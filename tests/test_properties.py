"""Sliced operators against brute-force definitions on random small inputs.

Times are drawn near the edges that matter: hour and day boundaries, exactly
5 minutes, 3 hours, 7 and 30 days apart, and equal times.
"""

from datetime import datetime, timedelta

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from chargewise.operators.sequence import recent_count, sequence_measures

DDL = ("transaction_id long, merchant_id long, user_id long, card_number string, "
       "transaction_date timestamp_ntz, transaction_amount double, device_id long, has_cbk boolean")
BASE = datetime(2024, 3, 1, 0, 0, 0)
US = 1_000_000
OFFSETS = [0, 1, -1, 300 * US, 300 * US - 1, 3600 * US, 3600 * US - 1, 3 * 3600 * US, 86400 * US,
           7 * 86400 * US, 7 * 86400 * US + 1, 30 * 86400 * US, 30 * 86400 * US - 1, 59 * 60 * US]

row = st.tuples(
    st.integers(1, 3),                                   # account
    st.lists(st.sampled_from(OFFSETS), min_size=1, max_size=3),
    st.one_of(st.none(), st.sampled_from([0.0, 5.0, 10.0, 100.0, 250.0, 1000.0])),
    st.one_of(st.none(), st.booleans()),
)


def build(rows):
    out = []
    for i, (user, offs, amount, cbk) in enumerate(rows, 1):
        us = 40 * 86400 * US + sum(offs) * (1 if i % 2 else -1) + i * 7 * US * (i % 3 == 0)
        out.append((i, 1, user, f"card{user % 2}", BASE + timedelta(microseconds=us), amount, None, cbk))
    return out


def brute_rules(data):
    res = {}
    for i, _, u, _, t, a, _, _ in data:
        tu = (t - BASE) // timedelta(microseconds=1)
        hist = [((tt - BASE) // timedelta(microseconds=1), aa or 0.0, c) for (_, _, uu, _, tt, aa, _, c) in data
                if uu == u]
        r1 = any(c and h <= tu - 7 * 86400 * US for h, _, c in hist)
        before = [(h, x) for h, x, _ in hist if h < tu]
        r2 = sum(1 for h, _ in before if h >= tu - 300 * US) >= 3
        h30 = [x for h, x in before if h >= tu - 30 * 86400 * US]
        if h30:
            s3 = sum(x for h, x in before if h >= tu - 3 * 3600 * US)
            r3 = (a or 0.0) + s3 > np.mean(h30) + 2 * np.std(h30)
        else:
            r3 = False
        res[i] = (r1, r2, bool(r3))
    return res


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_sequence_measures_equal_brute_force(spark, rows):
    data = build(rows)
    df = spark.createDataFrame([(i, u, (t - BASE) // timedelta(microseconds=1), a) for i, _, u, _, t, a, _, _ in data],
                               "transaction_id long, user_id long, us long, a double")
    from pyspark.sql import functions as F
    got = sequence_measures(df, "user_id", running={"n": F.lit(1), "s": F.coalesce("a", F.lit(0.0))},
                            include_current=False, slice_us=3600 * US)
    got = recent_count(got, "user_id", 3600 * US, "recent", slice_us=3600 * US)
    got = {r.transaction_id: (r.prev_us, r.n, r.s, r.recent) for r in got.collect()}
    for i, u, us, a in [(i, u, (t - BASE) // timedelta(microseconds=1), a) for i, _, u, _, t, a, _, _ in data]:
        earlier = sorted((uu, ii, aa) for ii, _, u2, _, t2, aa, _, _ in data
                         for uu in [(t2 - BASE) // timedelta(microseconds=1)] if u2 == u and (uu, ii) < (us, i))
        prev = earlier[-1][0] if earlier else None
        n, s = len(earlier), sum((x or 0.0) for _, _, x in earlier)
        recent = sum(1 for t2, _, _ in earlier if t2 >= us - 3600 * US)
        assert got[i][0] == prev and got[i][1] == n and abs(got[i][2] - s) < 1e-9 and got[i][3] == recent, i
