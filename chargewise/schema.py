"""Column names and types of the payment tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight payment fields, in export order.
PAYMENT_COLUMNS = [
    "transaction_id", "merchant_id", "user_id", "card_number",
    "transaction_date", "transaction_amount", "device_id", "has_cbk",
]

PAYMENT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("has_cbk", T.BooleanType()),
])

# Decision columns the service adds to each stored payment.
DECISION_COLUMNS = ["fraud_probability", "predicted_class", "recommendation", "recommendation_type"]

# Stored ledger column order.
LEDGER_COLUMNS = [
    "transaction_id", "merchant_id", "user_id", "device_id", "card_number",
    "transaction_date", "transaction_amount", "has_cbk",
] + DECISION_COLUMNS

LEDGER_SCHEMA = T.StructType(
    [PAYMENT_SCHEMA[c] for c in LEDGER_COLUMNS[:8]] + [
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("predicted_class", T.BooleanType()),
        T.StructField("recommendation", T.StringType()),
        T.StructField("recommendation_type", T.StringType()),
    ])

# The 24 model features of the boosted chargeback model, in matrix order.
BOOSTED_FEATURES = [
    "transaction_amount", "hour", "card_number", "user_id", "merchant_id", "device_id",
    "time_since_last_tx", "tx_last_24h", "mean_amount_last5", "std_amount_last5",
    "user_mean_amount", "user_median_amount", "user_std_amount",
    "amount_vs_user_mean", "amount_vs_user_median", "amount_zscore_user", "amount_percentile_user",
    "is_new_device", "is_new_merchant", "is_new_card", "tx_last_1h", "tx_last_6h", "tx_last_7d",
    "user_cbk_rate",
]

# The 25 features of the three-model ensemble.
ENSEMBLE_FEATURES = [
    "transaction_amount", "hour", "card_number", "user_id", "merchant_id", "device_id",
    "time_since_last_tx", "tx_last_24h", "mean_amount_last5", "std_amount_last5",
    "user_mean_amount", "user_median_amount", "user_std_amount",
    "amount_vs_user_mean", "amount_vs_user_median", "amount_zscore_user",
    "amount_deviation_user", "amount_percentile_user",
    "is_new_device", "is_new_merchant", "is_new_card", "tx_last_1h", "tx_last_6h", "tx_last_7d",
    "user_amount_trend",
]

# Feature columns left unscaled: category codes and novelty flags.
CATEGORY_FEATURES = ["card_number", "user_id", "merchant_id", "device_id"]
UNSCALED_FEATURES = CATEGORY_FEATURES + ["is_new_device", "is_new_merchant", "is_new_card"]
