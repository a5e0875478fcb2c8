"""Model jobs: retraining on the ledger, scoring, decisions and the boosted
model on the labelled export.

Jobs that apply "the published model" share one bundle per ledger version: the
newest complete bundle trained on that ledger is loaded, and one is trained
first when there is none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.columns import zero_if_not_finite
from chargewise.operators import metrics, models, rules
from chargewise.operators.encoding import split_train_test
from chargewise.operators.ranking import ordered_positions
from chargewise.operators.serving import serving_features
from chargewise.plans.intake import undecided_payments
from chargewise.schema import CATEGORY_FEATURES, PAYMENT_COLUMNS
from chargewise.session import fresh_dir, shared_dir
from chargewise.sources.ledger import Ledger
from chargewise.sources.tables import payments, read_ledger, table_path

DECISION_COLUMNS = PAYMENT_COLUMNS + ["fraud_probability", "predicted_class", "recommendation",
                                      "recommendation_type", "rule_fired"]
RETRAIN_COLUMNS = ["n_train", "n_test", "test_positives", "roc_auc", "pr_auc", "precision_1", "recall_1"]


def table_version(spark: SparkSession, path: str) -> str:
    """A key that changes when the stored table changes (path, size and time)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    stamp = max(int(s.getModificationTime()) for s in fs.listStatus(p))
    raw = f"{fs.makeQualified(p)}|{summary.getLength()}|{stamp}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def ledger_bundle_root(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_dir(spark)}/bundles/ledger-{table_version(spark, table_path(data_dir, 'decision_ledger'))}"


def split_features(tx: DataFrame, feature_set: str = "boosted", stratify: bool = True) -> DataFrame:
    """Features of labelled rows with ``is_test`` (70/30, seed 42), checkpointed for reuse."""
    f = models.raw_features(tx.where(F.col("has_cbk").isNotNull()), feature_set)
    shared_dir(tx.sparkSession)
    return split_train_test(f, stratify=stratify).checkpoint(eager=True)


def train_on_split(split: DataFrame, feature_set: str = "boosted", **settings) -> models.Bundle:
    names = models.FEATURE_SETS[feature_set]
    train = split.where(~F.col("is_test"))
    encoder = models.Encoder.fit(train, names)
    rows = models.weighted_training_rows(encoder.transform(train)).select("features", "label", "weight")
    params = {**models.BOOSTED_SETTINGS, **settings}
    model = models.fit_boosted(rows.checkpoint(eager=True), **params)
    return models.Bundle(model, encoder, feature_set)


def test_metrics(scored_test: DataFrame, n_train: int) -> dict:
    """Held-out metrics of scored rows (``p``, ``has_cbk``, ``predicted_class``)."""
    auc = metrics.roc_auc(scored_test, "p").first()
    pr = metrics.pr_auc(scored_test, "p").first()
    report = {r.label: r for r in metrics.classification_report(scored_test).collect()}
    return {"n_train": n_train, "n_test": int(auc.positives + auc.negatives), "test_positives": int(auc.positives),
            "roc_auc": auc.roc_auc, "pr_auc": pr.pr_auc, "precision_1": report["true"].precision,
            "recall_1": report["true"].recall}


def retrain(spark: SparkSession, ledger: DataFrame, root: str, **settings) -> models.Bundle:
    """Featurize the whole ledger, split, fit codes, scaler and model on the
    training rows, evaluate on the held-out rows and publish a new bundle."""
    split = split_features(ledger)
    bundle = train_on_split(split, **settings)
    n_train = split.where(~F.col("is_test")).count()
    scored = bundle.score(split.where("is_test")).select("has_cbk", "p", "predicted_class")
    bundle.metrics = test_metrics(scored.checkpoint(eager=True), n_train)
    bundle.save(root)
    return bundle


def split_newest(ledger: DataFrame, share: float = 0.3) -> DataFrame:
    """Features of all ledger rows with ``is_test``, true for the newest ``share`` of them.

    Rows are ordered by time, then id. Features use an account's own and earlier rows, so none looks
    from the older part into the newer.
    """
    keyed = ledger.select("transaction_id", F.lit(0).alias("all"), F.struct("transaction_date", "transaction_id").alias("at"))
    placed = ordered_positions(keyed, "all", "at")
    n = ledger.count()
    newest = placed.select("transaction_id", (F.col("position") >= n - int(n * round(100 * share) // 100)).alias("is_test"))
    return models.raw_features(ledger).join(newest, "transaction_id").checkpoint(eager=True)


def promote(spark: SparkSession, ledger: DataFrame, root: str, **settings) -> DataFrame:
    """Train on the older ledger rows and publish below ``root`` only if the new model beats the live one.

    Both are judged on the newest 30 % of the rows: the live model by its stored scores, the new one by its own.
    The new one must have the higher ROC AUC; otherwise no bundle is written and the current one stays.
    """
    split = split_newest(ledger)
    bundle = train_on_split(split, **settings)
    newest = split.where("is_test")
    judged = ["has_cbk", F.col("fraud_probability").alias("p"), "predicted_class"]
    n_train = split.where("NOT is_test").count()
    live = test_metrics(ledger.join(newest.select("transaction_id"), "transaction_id", "left_semi").select(*judged), n_train)
    new = test_metrics(bundle.score(newest).select(*judged).checkpoint(eager=True), n_train)
    better = None not in (live["roc_auc"], new["roc_auc"]) and new["roc_auc"] > live["roc_auc"]
    if better:
        bundle.metrics = new
        bundle.save(root)
    columns = ["n_test", *RETRAIN_COLUMNS[2:]]
    rows = [(name, *[found[c] for c in columns], publish)
            for name, found, publish in (("live", live, False), ("new", new, better))]
    return spark.createDataFrame(rows, "model string, test_rows long, test_positives long, roc_auc double, pr_auc double, "
                                       "precision_1 double, recall_1 double, publish boolean")


def published_bundle(spark: SparkSession, data_dir: str) -> models.Bundle:
    """The newest bundle trained on this ledger, training one first if there is none."""
    root = ledger_bundle_root(spark, data_dir)
    path = models.latest_bundle(spark, root)
    if path:
        return models.Bundle.load(spark, path)
    return retrain(spark, read_ledger(spark, data_dir), root)


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the whole ledger, publish a new bundle and report its held-out metrics."""
    bundle = retrain(spark, read_ledger(spark, data_dir), ledger_bundle_root(spark, data_dir))
    return spark.createDataFrame([tuple(bundle.metrics[c] for c in RETRAIN_COLUMNS)],
                                 "n_train long, n_test long, test_positives long, roc_auc double, pr_auc double, "
                                 "precision_1 double, recall_1 double")


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the older ledger rows; publish the model only if it beats the live one on the newest."""
    return promote(spark, read_ledger(spark, data_dir), ledger_bundle_root(spark, data_dir))


def score_payments(bundle: models.Bundle, tx: DataFrame) -> DataFrame:
    """Score one-row-per-payment input with a bundle, features from each account's own rows."""
    return bundle.score(models.raw_features(tx, bundle.feature_set))


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeback probability and class of every payment of the export, by the published model."""
    scored = score_payments(published_bundle(spark, data_dir), payments(spark, data_dir))
    return scored.select("transaction_id", "fraud_probability", "predicted_class")


def score_requests(bundle: models.Bundle, new: DataFrame, ledger: DataFrame) -> DataFrame:
    """Score new payments (with ``request_id``) by what is stored of their accounts before them.

    The features shown are those of the history; undefined ones count as 0 in the model.
    """
    shown = ["time_since_last_tx", "tx_last_24h", "user_cbk_rate"]
    measured = [n for n in bundle.encoder.names if n not in CATEGORY_FEATURES]
    features = serving_features(new, ledger).select(
        "transaction_id", "request_id", F.struct(*shown).alias("shown"), *CATEGORY_FEATURES,
        *[zero_if_not_finite(F.col(n).cast("double")).alias(n) for n in measured])
    return bundle.score(features).join(new.select("transaction_id", "has_cbk"), "transaction_id").select(
        "transaction_id", "request_id", "has_cbk", "shown.*", "fraud_probability", "predicted_class")


def decision_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new payment request with the published model, as the live service would on its arrival."""
    ledger = read_ledger(spark, data_dir)
    shared_dir(spark)
    new = undecided_payments(spark, data_dir, ledger).checkpoint()
    return score_requests(published_bundle(spark, data_dir), new, ledger)


def decide_payments(bundle: models.Bundle, tx: DataFrame) -> DataFrame:
    """Ledger rows for payments: every payment scored, the live rules applied, then decided."""
    scored = score_payments(bundle, tx).select("transaction_id", "fraud_probability", "predicted_class")
    flagged = rules.live_rule_flags(tx)
    return rules.decide(flagged.join(scored, "transaction_id")).select(*DECISION_COLUMNS)


def decide_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every payment of the export and store the decisions once per id.

    Decisions are appended to a new ledger folder partitioned by payment date;
    the result is what that ledger holds.
    """
    ledger = Ledger(spark, fresh_dir(spark, "decisions"))
    ledger.append(decide_payments(published_bundle(spark, data_dir), payments(spark, data_dir)))
    return ledger.rows().select(*DECISION_COLUMNS)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model on the export's 24 features; held-out scores of the test rows.

    The model is saved with its codes and scaler below the shared folder.
    """
    split = split_features(payments(spark, data_dir))
    bundle = train_on_split(split)
    bundle.save(f"{shared_dir(spark)}/bundles/export-boosted")
    scored = bundle.score(split.where("is_test"))
    return scored.select("transaction_id", "has_cbk", "fraud_probability", "predicted_class")


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the published bundle as a new version, reload it and compare scores
    on the ledger: ``identical`` must hold on every row."""
    original = published_bundle(spark, data_dir)
    copy_root = f"{shared_dir(spark)}/bundles/roundtrip"
    reloaded = models.Bundle.load(spark, models.Bundle(original.model, original.encoder, original.feature_set,
                                                       original.threshold, original.metrics).save(copy_root))
    features = models.raw_features(read_ledger(spark, data_dir), original.feature_set).checkpoint(eager=True)
    a = original.score(features).select("transaction_id", F.col("p").alias("p_saved"))
    b = reloaded.score(features).select("transaction_id", F.col("p").alias("p_loaded"))
    return a.join(b, "transaction_id").withColumn("identical", F.col("p_saved") == F.col("p_loaded"))
