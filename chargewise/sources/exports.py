"""Payment exports in CSV form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.schema import PAYMENT_COLUMNS, PAYMENT_SCHEMA


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a payment CSV with a header into the eight typed payment columns.

    Columns are matched by header name, in any order. Every field is read as
    text and cast: ids through an exact decimal so that '285475.0' is accepted, times as
    ISO text with or without a 'T', booleans in any letter case; an empty
    field is NULL. Whitespace is kept, as card numbers compare exactly.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").csv(path))
    casts = {}
    for field in PAYMENT_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in ("transaction_id", "merchant_id", "user_id", "device_id"):
            casts[field.name] = F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,6)").try_cast("bigint"))
        elif field.name == "transaction_date":
            casts[field.name] = F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz")
        elif field.name == "has_cbk":
            casts[field.name] = F.lower(c).try_cast("boolean")
        else:
            casts[field.name] = c.try_cast(field.dataType)
    return raw.select(*[casts[c].alias(c) for c in PAYMENT_COLUMNS])
