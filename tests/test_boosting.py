"""The boosted-tree trainer: learned classes, probabilities recomputed tree by tree, save and load."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomscan.operators import boosting
from bloomscan.operators.boosting import BoostedTrees, fit_boosted_trees


@pytest.fixture(scope="module")
def rows(spark):
    x = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    y = F.pmod(F.xxhash64(F.col("id") + 7), F.lit(1000)) / 1000
    kind = F.when(x < 0.3, 0).when(y < 0.5, 1).otherwise(2)
    frame = spark.range(900).select("id", F.array(x, y, F.lit(1.0)).alias("features"), kind.alias("class_index"))
    return frame.repartition(3, "id").sortWithinPartitions("id")


@pytest.fixture(scope="module")
def model(rows) -> BoostedTrees:
    return fit_boosted_trees(rows, 3, rounds=12, learning_rate=0.3, depth=3)


def recomputed(model: BoostedTrees, features: list[float]) -> list[float]:
    """Walk every tree from its root, comparing with the bin edges themselves."""
    scores = [0.0, 0.0, 0.0]
    trees = model.trees
    inner = trees.feature.shape[2]
    for t in range(len(trees.feature)):
        for c in range(3):
            node = 0
            while node < inner:
                edges, cut = model.edges[trees.feature[t, c, node]], trees.cut[t, c, node]
                right = cut < len(edges) and features[trees.feature[t, c, node]] > edges[cut]
                node = 2 * node + (2 if right else 1)
            scores[c] += float(trees.value[t, c, node - inner])
    total = sum(math.exp(s) for s in scores)
    return [math.exp(s) / total for s in scores]


def test_learns_the_classes_and_ignores_a_constant_feature(rows, model):
    data = rows.collect()
    chances = model.probabilities(np.array([r["features"] for r in data]))
    right = np.mean(chances.argmax(axis=1) == [r["class_index"] for r in data])
    assert right > 0.98
    assert model.gain[2] == 0 and model.gain[:2].min() > 0


def test_probabilities_equal_a_walk_through_every_tree(spark, rows, model):
    scored = rows.where("id % 40 = 0").withColumn("p", model.column(spark, "features")).collect()
    assert len(scored) == 23
    for r in scored:
        assert r["p"] == pytest.approx(recomputed(model, r["features"]), abs=1e-9)
        assert sum(r["p"]) == pytest.approx(1, abs=1e-9)


def test_saved_model_scores_alike_and_a_second_fit_is_equal(spark, rows, model):
    path = f"{tempfile.mkdtemp(prefix='boosted-')}/model"
    model.save(spark, path)
    features = np.random.default_rng(1).random((50, 3))
    assert (BoostedTrees.load(spark, path).probabilities(features) == model.probabilities(features)).all()
    again = fit_boosted_trees(rows, 3, rounds=12, learning_rate=0.3, depth=3)
    assert (again.probabilities(features) == model.probabilities(features)).all()


def test_rows_of_one_class_get_that_class(spark):
    only = spark.range(5).select(F.array(F.col("id").cast("double")).alias("features"), F.lit(0).alias("class_index"))
    model = fit_boosted_trees(only, 1, rounds=3, learning_rate=0.1, depth=2)
    assert (model.probabilities(np.array([[1.0], [9.0]])) == 1).all()
    with pytest.raises(ValueError):
        fit_boosted_trees(only.limit(0), 1, rounds=3, learning_rate=0.1, depth=2)


def test_every_task_helps_to_grow_one_tree_per_round_and_class(spark, rows, model, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 300)
    spread = fit_boosted_trees(rows, 3, rounds=12, learning_rate=0.3, depth=3)
    assert spread.trees.feature.shape == (12, 3, 7)
    for part in ("feature", "cut", "value"):
        assert (getattr(spread.trees, part) == getattr(model.trees, part)).all()
