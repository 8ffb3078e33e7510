"""Train, save, reload and apply the severity classifier of a workspace."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.operators import model as MD
from bloomscan.operators.boosting import BoostedTrees
from bloomscan.plans.materialize import finished_attempt


def fit(ws, rows: DataFrame, mapping: DataFrame) -> BoostedTrees:
    """Fit the classifier on ``rows`` with the session's settings."""
    return MD.fit_model(rows, mapping, rounds=ws.model_rounds, parts=ws.model_parts)


def load_or_train(ws) -> tuple[BoostedTrees, list[tuple[int, int]]]:
    """Reload the saved model of ``ws`` or fit it on the train split and save it.

    Its label mapping (``labels``), scores, split sizes and accuracies with the
    round count used (``metrics``) and feature importances (``importance``) are
    saved next to it.
    """
    spark, path = ws.spark, ws.model_path("classifier")
    mapping = ws.mapping_rows()
    saved = finished_attempt(spark, path)
    if saved is not None:
        return BoostedTrees.load(spark, saved), mapping
    model = fit(ws, ws.training().where(F.col("split") == "train"), ws.label_mapping())
    model.save(spark, f"{path}/{uuid.uuid4().hex}")
    return model, mapping


def reloaded_model(ws) -> BoostedTrees:
    """The saved model, read from its files."""
    ws.model()
    return BoostedTrees.load(ws.spark, finished_attempt(ws.spark, ws.model_path("classifier")))


def _saved(ws, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return ws.once(f"model_{name}", lambda: ws.materialize(ws.spark, ws.model_path(name), build))


def scores(ws) -> DataFrame:
    """Saved scores of every training row."""
    model, mapping = ws.model()
    return _saved(ws, "scores", lambda: MD.score(model, ws.training(), mapping))


def metrics(ws) -> DataFrame:
    """Saved validation and test metrics, with the round count used."""
    importance(ws)
    return _saved(ws, "metrics", lambda: MD.split_accuracy(scores(ws)).withColumn("rounds", F.lit(ws.model_rounds)))


def importance(ws) -> DataFrame:
    """Saved feature importances."""
    model, _ = ws.model()
    return _saved(ws, "importance", lambda: MD.importance_table(ws.spark, MD.feature_importance(model)))
