"""Hand-worked boundary cases of the operators, on small frames built here."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chargewise.operators import detectors, encoding, features, models, screening

DDL = ("transaction_id long, merchant_id long, user_id long, card_number string, "
       "transaction_date timestamp_ntz, transaction_amount double, device_id long, has_cbk boolean")
T0 = datetime(2024, 2, 1, 9, 0, 0)


def rows(spark, specs):
    """specs: (id, minutes after T0, amount, device, label, user, card, merchant)."""
    out = []
    for s in specs:
        i, minutes, amount, device, label = s[:5]
        user = s[5] if len(s) > 5 else 1
        card = s[6] if len(s) > 6 else "411111******1111"
        merchant = s[7] if len(s) > 7 else 5
        out.append((i, merchant, user, card, T0 + timedelta(minutes=minutes), amount, device, label))
    return spark.createDataFrame(out, DDL)


def by_id(df, col):
    return {r.transaction_id: r[col] for r in df.collect()}


def test_amount_percentile_history(spark):
    p = features.prepare(rows(spark, [(1, 0, 10.0, 1, False), (2, 1, 20.0, 1, False), (3, 2, 20.0, 1, False),
                                      (4, 3, 5.0, 1, False)]))
    got = by_id(p.select("transaction_id", features.amount_percentile().alias("v")), "v")
    assert [got[i] for i in (1, 2, 3, 4)] == [0.5, 1.0, 0.5, 0.0]


def test_novelty_treats_missing_device_as_a_value(spark):
    p = features.prepare(rows(spark, [(1, 0, 1.0, None, False), (2, 1, 1.0, None, False), (3, 2, 1.0, 7, False),
                                      (4, 3, 1.0, 7, False)]))
    got = by_id(features.novelty_flags(p), "is_new_device")
    assert [got[i] for i in (1, 2, 3, 4)] == [1, 0, 1, 0]


def test_chargeback_rate_uses_earlier_labels_only(spark):
    p = features.prepare(rows(spark, [(1, 0, 1.0, 1, True), (2, 1, 1.0, 1, False), (3, 2, 1.0, 1, False)]))
    got = by_id(p.select("transaction_id", features.chargeback_rate().alias("v")), "v")
    assert [got[i] for i in (1, 2, 3)] == [0.0, 1.0, 0.5]


def test_user_amount_anomaly_z(spark):
    df = rows(spark, [(i, i, a, 1, False) for i, a in enumerate([10.0, 10.0, 10.0, 10.0, 10.0, 70.0], 1)])
    got = detectors.user_amount_anomalies(df).collect()
    assert [r.transaction_id for r in got] == [6]
    assert got[0].z == pytest.approx(2.041241, abs=1e-6)


def test_unusual_hours(spark):
    def at(i, hour, user):
        return (i, (hour - 9) * 60 + 24 * 60, 1.0, 1, False, user)
    wrap = rows(spark, [at(1, 23, 1), at(2, 24, 1), at(3, 25, 1)])
    assert detectors.unusual_hours(wrap).count() == 0
    odd = rows(spark, [at(11, 10, 2), at(12, 10, 2), at(13, 10, 2), at(14, 22, 2)])
    assert [r.transaction_id for r in detectors.unusual_hours(odd).collect()] == [14]


def test_device_fence(spark):
    df = rows(spark, [(i, i, a, 3, False) for i, a in enumerate([10.0, 20.0, 30.0, 40.0, 61.0], 1)])
    got = detectors.device_amount_outliers(df).collect()
    assert [(r.transaction_id, r.upper_fence) for r in got] == [(5, 60.0)]
    df60 = rows(spark, [(i, i, a, 3, False) for i, a in enumerate([10.0, 20.0, 30.0, 40.0, 60.0], 1)])
    assert detectors.device_amount_outliers(df60).count() == 0


def test_screening_reasons_for_a_card_burst(spark):
    df = rows(spark, [(1, 0, 5.0, 1, False), (2, 10, 5.0, 1, False), (3, 20, 5.0, 1, False),
                      (4, 30, 5.0, 1, False)])
    got = by_id(screening.screen(df), "fraud_reason")
    assert got[1] == "" and got[2] == ""
    assert got[3] == "Card fast repeat pattern (<60min); User fast repeat pattern (<60min)"
    assert got[4] == ("Card repeated in <1h; Card fast repeat pattern (<60min); "
                      "User fast repeat pattern (<60min)")


def test_threshold_before_rounding(spark):
    df = spark.createDataFrame([(0.64996,), (0.65,)], "p double")
    got = models.classify(df).collect()
    assert (got[0].fraud_probability, got[0].predicted_class) == (0.65, False)
    assert got[1].predicted_class is True


def test_codes_in_text_order_and_unseen_zero(spark):
    fit = spark.createDataFrame([(2,), (10,), (33,)], "user_id long").withColumns(
        {"card_number": F.lit("c"), "merchant_id": F.lit(1).cast("long"), "device_id": F.lit(None).cast("long")})
    codes = encoding.fit_codes(fit, ["user_id"])
    apply = spark.createDataFrame([(1, 2), (2, 10), (3, 33), (4, 99)], "transaction_id long, user_id long")
    got = by_id(encoding.apply_codes(apply, codes, ["user_id"]), "user_id")
    assert [got[i] for i in (1, 2, 3, 4)] == [1, 0, 2, 0]


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "transaction_id long, v double")
    m = encoding.moments_of(encoding.fit_moments(df, ["v"]))
    got = by_id(encoding.standardize(df, m, ["v"]), "v")
    assert [round(got[i], 6) for i in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]


def test_normalize_and_calendar(spark):
    from chargewise.functions.columns import with_calendar
    from chargewise.sources.tables import normalize_transactions
    # Text fields as a legacy feed would send them; values made up for the test.
    raw = spark.createDataFrame([("7", "5", "3", "411111******1111 ", "2024-04-01 10:00:00", "12.5", None, "true"),
                                 ("8", "5", "3", "c", "2024-04-07 23:00:00", "1", "285475.0", "false")],
                                ", ".join(f"{c} string" for c in ["transaction_id", "merchant_id", "user_id",
                                                                  "card_number", "transaction_date",
                                                                  "transaction_amount", "device_id", "has_cbk"]))
    rows = with_calendar(normalize_transactions(raw)).orderBy("transaction_id").collect()
    assert rows[0].device_id == 0 and rows[1].device_id == 285475
    assert rows[0].card_number.endswith(" ") and rows[0].has_cbk is True
    assert (rows[0].hour, rows[0].weekday, rows[0].weekday_name) == (10, 0, "Monday")
    assert (rows[1].weekday, rows[1].weekday_name, str(rows[1].date)) == (6, "Sunday", "2024-04-07")


def test_active_entities(spark):
    df = rows(spark, [(1, 0, 1.0, 1, False, 1), (2, 1, 1.0, 1, False, 1), (3, 2, 1.0, 1, False, 2)])
    assert sorted(r.transaction_id for r in detectors.active_entities(df, "user_id", 2).collect()) == [1, 2]
