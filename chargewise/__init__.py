"""Card-payment risk analytics on Spark.

Profiles payment exports, flags unusual accounts, cards, devices and merchants,
builds point-in-time behavioural features, trains and explains chargeback
models with MLlib, combines history rules and model scores into approve or
deny decisions, and monitors those decisions, all as DataFrame jobs.
"""

__version__ = "0.1.0"
