"""Chargeback models on MLlib: feature encoding, training, scoring, bundles.

A bundle is one versioned folder holding the fitted model, the category codes
and the scaler moments of its training rows, its metadata and its metrics,
with a marker written last; readers only use folders that carry the marker.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.operators import boosting, encoding
from chargewise.functions.columns import zero_if_not_finite
from chargewise.operators.large_accounts import behavioural_features
from chargewise.schema import BOOSTED_FEATURES, CATEGORY_FEATURES, ENSEMBLE_FEATURES, UNSCALED_FEATURES
from chargewise.session import fs_children, fs_exists, fs_read_text, fs_touch, fs_write_text

FEATURE_SETS = {"boosted": BOOSTED_FEATURES, "ensemble": ENSEMBLE_FEATURES}
THRESHOLD = 0.65
DONE = "_BUNDLE_COMPLETE"

# Boosted-model settings of the published chargeback model.
BOOSTED_SETTINGS = {"rounds": 700, "depth": 3, "rate": 0.03, "subsample": 0.8}


def scaled_columns(names: list[str]) -> list[str]:
    return [n for n in names if n not in UNSCALED_FEATURES]


def raw_features(tx: DataFrame, feature_set: str = "boosted", *kept: str, accounts: DataFrame | None = None) -> DataFrame:
    """Behavioural features with raw category columns; ``transaction_amount`` is the log amount.

    Numeric features that are NULL, NaN or infinite (a log of a negative
    amount, a ratio without history) become 0, as trees and the scaler need
    finite inputs. Columns of ``tx`` named in ``kept`` are passed on; for ``accounts`` see ``behavioural_features``.
    """
    names = FEATURE_SETS[feature_set]
    f = behavioural_features(tx, accounts=accounts)
    f = f.withColumn("transaction_amount", F.col("x"))
    clean = {n: zero_if_not_finite(F.col(n).cast("double")) for n in names if n not in CATEGORY_FEATURES}
    return f.withColumns(clean).select("transaction_id", "has_cbk", *names, *kept)


@dataclass
class Encoder:
    """Category codes and scaler moments fitted on training rows."""
    codes: DataFrame
    moments: dict[str, float]
    names: list[str]

    @classmethod
    def fit(cls, train: DataFrame, names: list[str]) -> "Encoder":
        codes = encoding.fit_codes(train, CATEGORY_FEATURES)
        coded = encoding.apply_codes(train, codes, CATEGORY_FEATURES)
        moments = encoding.moments_of(encoding.fit_moments(coded, scaled_columns(names)))
        return cls(codes, moments, names)

    def transform(self, df: DataFrame) -> DataFrame:
        coded = encoding.apply_codes(df, self.codes, CATEGORY_FEATURES)
        scaled = encoding.standardize(coded, self.moments, scaled_columns(self.names))
        cast = scaled.withColumns({n: F.col(n).cast("double") for n in self.names})
        return VectorAssembler(inputCols=self.names, outputCol="features").transform(cast)


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def classify(df: DataFrame, p: str = "p", threshold: float = THRESHOLD) -> DataFrame:
    """``predicted_class`` compares the unrounded probability; ``fraud_probability`` is rounded to 4 places."""
    return df.withColumns({"fraud_probability": F.bround(F.col(p), 4),
                           "predicted_class": F.col(p) >= F.lit(threshold)})


PARTITIONS_SETTING = "spark.chargewise.trainingPartitions"


def training_partitions(df: DataFrame) -> DataFrame:
    """Training rows in as many partitions as ``spark.chargewise.trainingPartitions`` says (8 if unset).

    Forests sample rows per partition, so a fitted one depends on their
    number. It is therefore a setting and never follows from the row count. Give
    a large cluster about one partition per core, and a few million rows each.
    """
    return df.repartition(int(df.sparkSession.conf.get(PARTITIONS_SETTING, "8")))


def fit_boosted_each(trains: list[DataFrame], *, rounds: int, depth: int, rate: float, subsample: float = 1.0,
                     feature_share: float = 1.0, weight_col: str | None = "weight", seed: int = 42
                     ) -> list[GBTClassificationModel]:
    """Gradient-boosted trees for each table of ``features`` and ``label``, grown side by side."""
    cores = trains[0].sparkSession.sparkContext.defaultParallelism
    return boosting.fit_side_by_side(trains, cores, rounds=rounds, depth=depth, rate=rate, subsample=subsample,
                                     feature_share=feature_share, weight_col=weight_col, seed=seed)


def fit_boosted(train: DataFrame, **settings) -> GBTClassificationModel:
    """Gradient-boosted trees on an assembled ``features`` column and ``label``; see ``fit_boosted_each``."""
    return fit_boosted_each([train], **settings)[0]


def weighted_training_rows(train: DataFrame, label: str = "has_cbk") -> DataFrame:
    """Training rows with ``label`` as double and ``weight``: negatives/positives for positives."""
    weights = encoding.class_weights(train, label)
    return encoding.with_weights(train, weights).withColumn("label", F.col(label).cast("double"))


@dataclass
class Bundle:
    """A fitted model with the encoder of its training rows."""
    model: GBTClassificationModel
    encoder: Encoder
    feature_set: str = "boosted"
    threshold: float = THRESHOLD
    metrics: dict = field(default_factory=dict)
    path: str | None = None

    def score(self, features: DataFrame) -> DataFrame:
        """``fraud_probability`` (4 places), ``predicted_class`` and the raw ``p`` for feature rows."""
        out = self.model.transform(self.encoder.transform(features))
        return classify(out.withColumn("p", positive_probability(out)), threshold=self.threshold)

    def save(self, root: str) -> str:
        """Write a new version folder below ``root`` and return its path."""
        spark = self.encoder.codes.sparkSession
        version = f"v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        path = f"{root.rstrip('/')}/{version}"
        self.model.save(f"{path}/model")
        self.encoder.codes.write.parquet(f"{path}/codes")
        meta = {"feature_set": self.feature_set, "features": self.encoder.names, "threshold": self.threshold,
                "moments": self.encoder.moments}
        fs_write_text(spark, f"{path}/meta.json", json.dumps(meta))
        fs_write_text(spark, f"{path}/metrics.json", json.dumps(self.metrics))
        fs_touch(spark, f"{path}/{DONE}")
        self.path = path
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        meta = json.loads(fs_read_text(spark, f"{path}/meta.json"))
        metrics = json.loads(fs_read_text(spark, f"{path}/metrics.json"))
        encoder = Encoder(spark.read.parquet(f"{path}/codes"), meta["moments"], meta["features"])
        return cls(GBTClassificationModel.load(f"{path}/model"), encoder, meta["feature_set"], meta["threshold"],
                   metrics, path)


def latest_bundle(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder below ``root``."""
    done = [v for v in fs_children(spark, root) if fs_exists(spark, f"{root}/{v}/{DONE}")]
    return f"{root}/{done[-1]}" if done else None
