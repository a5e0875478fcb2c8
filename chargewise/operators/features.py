"""Point-in-time behavioural features per account, as used for training.

Each payment is compared with the same account's earlier payments in
``(transaction_date, transaction_id)`` order; amounts are ``x = ln(1 + a)``.
All window expressions share one partitioning by account and one sort, so the
whole feature set costs one shuffle of the payments. Accounts too large for one
task are handled by :mod:`chargewise.operators.large_accounts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.columns import (DAY_US, HOUR_US, epoch_micros, hour_of_day, log_amount,
                                          minutes_between, safe_ratio, zero_if_not_finite)

FIRST_ROW_RECENCY = 99999.0
COUNT_WINDOWS = {"tx_last_1h": HOUR_US, "tx_last_6h": 6 * HOUR_US, "tx_last_24h": DAY_US, "tx_last_7d": 7 * DAY_US}
LABELLED_COUNTS = {"tx_last_24h"}  # counts only payments whose label is known
NOVELTY = {"device_id": "is_new_device", "merchant_id": "is_new_merchant", "card_number": "is_new_card"}


def _seq(key: str = "user_id") -> Window:
    return Window.partitionBy(key).orderBy("us", "transaction_id")


def _prior(key: str = "user_id") -> Window:
    return _seq(key).rowsBetween(Window.unboundedPreceding, -1)


def _upto(key: str = "user_id") -> Window:
    return _seq(key).rowsBetween(Window.unboundedPreceding, 0)


def _last(w_us: int, key: str = "user_id") -> Window:
    """Rows with time in ``[t - w, t)``."""
    return Window.partitionBy(key).orderBy("us").rangeBetween(-w_us, -1)


def prepare(tx: DataFrame) -> DataFrame:
    """Add ``us`` (epoch microseconds), ``x`` (log amount) and ``hour``."""
    return tx.withColumns({"us": epoch_micros("transaction_date"), "x": log_amount(), "hour": hour_of_day()})


def recency_and_counts(p: DataFrame) -> dict[str, Column]:
    """Minutes since the previous payment and payment counts in the last 1h, 6h, 24h, 7d."""
    prev = F.lag("us").over(_seq())
    labelled = F.when(F.col("has_cbk").isNotNull(), F.lit(1))
    return {
        "time_since_last_tx": F.coalesce(minutes_between(F.col("us"), prev), F.lit(FIRST_ROW_RECENCY)),
        **{name: F.count(labelled if name in LABELLED_COUNTS else F.lit(1)).over(_last(width))
           for name, width in COUNT_WINDOWS.items()},
    }


def recent_amount_stats(n: int = 5) -> dict[str, Column]:
    frame = _seq().rowsBetween(-(n - 1), 0)
    return {
        "mean_amount_last5": F.avg("x").over(frame),
        "std_amount_last5": F.coalesce(F.stddev_samp("x").over(frame), F.lit(0.0)),
    }


def expanding_amount_stats() -> dict[str, Column]:
    """Running mean, median and std of ``x``, this payment included."""
    std = F.stddev_samp("x").over(_upto())
    return {
        "user_mean_amount": F.avg("x").over(_upto()),
        "user_median_amount": F.percentile("x", F.lit(0.5)).over(_upto()),
        "user_std_amount": F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std),
    }


def relative_amounts(df: DataFrame) -> DataFrame:
    """Ratios, z-score and deviation of ``x`` against the running statistics."""
    x, mean, median = F.col("x"), F.col("user_mean_amount"), F.col("user_median_amount")
    return df.withColumns({
        "amount_vs_user_mean": zero_if_not_finite(safe_ratio(x, mean)),
        "amount_vs_user_median": zero_if_not_finite(safe_ratio(x, median)),
        "amount_zscore_user": zero_if_not_finite((x - mean) / F.col("user_std_amount")),
        "amount_deviation_user": F.abs(x - mean),
    })


def amount_percentile() -> Column:
    """Share of earlier payments with a strictly smaller ``x``; 0.5 on the first payment.

    Earlier amounts are gathered in the account's running frame; the cost per
    account grows with the square of its payment count.
    """
    earlier = F.collect_list("x").over(_prior())
    below = F.size(F.filter(earlier, lambda v: v < F.col("x")))
    return F.when(F.size(earlier) == 0, F.lit(0.5)).otherwise(F.try_divide(below, F.size(earlier)))


def novelty_flags(df: DataFrame) -> DataFrame:
    """1 on the account's first use of its device, merchant and card (NULL device is a value).

    The rows are partitioned by account once; each window keyed by account
    and value is satisfied by that partitioning and only re-sorts.
    """
    out = df.repartition("user_id")
    for col_name, flag in NOVELTY.items():
        w = Window.partitionBy("user_id", col_name).orderBy("us", "transaction_id")
        out = out.withColumn(flag, (F.row_number().over(w) == 1).cast("int"))
    return out


def amount_trend(n: int = 10) -> Column:
    """Least-squares slope of the last ``n`` values of ``x`` against position; 0 before ``n`` rows."""
    rn = F.row_number().over(_seq())
    slope = F.regr_slope("x", F.col("_pos")).over(_seq().rowsBetween(-(n - 1), 0))
    return F.when(rn >= n, slope).otherwise(F.lit(0.0))


def chargeback_rate(inclusive: bool = False) -> Column:
    """Mean of earlier labels (NULL labels skipped), 0 when there are none."""
    frame = _upto() if inclusive else _prior()
    return F.coalesce(F.avg(F.col("has_cbk").cast("double")).over(frame), F.lit(0.0))


def whole_account_features(prepared: DataFrame) -> DataFrame:
    """Every training feature of prepared payments, each account's history in one task.

    Output keeps the payment columns (``x`` holds the log amount) and adds all
    features; model code picks its subset.
    """
    # One exchange by account serves every window: the novelty windows, keyed
    # by account and value, are satisfied by the account partitioning and only
    # re-sort; they run first, on the narrow rows, before the account windows
    # widen each row.
    p = novelty_flags(prepared).withColumn("_pos", F.row_number().over(_seq()).cast("double"))
    cols = {**recency_and_counts(p), **recent_amount_stats(), **expanding_amount_stats(),
            "amount_percentile_user": amount_percentile(), "user_cbk_rate": chargeback_rate(),
            "user_amount_trend": amount_trend()}
    return relative_amounts(p.withColumns(cols)).drop("_pos")
