"""Severity classifier: label encoding, stratified split, boosted trees, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomscan.functions.labels import model_label
from bloomscan.operators.boosting import BoostedTrees, fit_boosted_trees
from bloomscan.operators.features import FEATURES
from bloomscan.sources.tables import spread_small_scan

LEVELS = (0, 1, 2, 3)

# Boosting settings of the severity model.
ROUNDS = 500
LEARNING_RATE = 0.05
MAX_DEPTH = 6
SEED = 42

TEST_SHARE = 0.2
VALIDATION_SHARE_OF_REST = 0.25
# Hash buckets per label for the split; two of them per label are ranked.
SPLIT_BUCKETS = 1024
# Parts of the training rows whose quantiles give the bin edges.  A setting that never
# follows rows or cores: the same data gives the same model on every cluster.
# Raise it for histories whose parts would not fit a task (about 100 bytes a row).
FIT_PARTS = 4


def encode_labels(training: DataFrame) -> DataFrame:
    """Distinct labels in ascending order mapped to 0..k-1, with row counts.

    The window runs over at most one row per severity level.
    """
    counts = training.groupBy(F.col("label").alias("level")).agg(F.count("*").alias("rows"))
    return counts.select(
        F.col("level").cast("int").alias("level"),
        (F.row_number().over(Window.orderBy("level")) - 1).cast("int").alias("class_index"),
        "rows",
    )


def _row_key(df: DataFrame) -> F.Column:
    if "obs_key" in df.columns:
        return F.col("obs_key")
    return F.xxhash64(*[F.col(c) for c in df.columns])


def stratified_split(
    training: DataFrame,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
    validation_share_of_rest: float = VALIDATION_SHARE_OF_REST,
    buckets: int = SPLIT_BUCKETS,
) -> DataFrame:
    """Exact per-label split into train / validation / test.

    Labels share out the running totals: with c rows up to and including a
    label, test holds round(test_share * c) rows of them and validation
    floor(share * c), so each label is within one row of its share and so is the
    whole table.  Which rows are taken follows a seeded hash order.  Rows are counted
    per (label, hash bucket).  A bucket that lies in one split is decided by these
    counts alone; only the two buckets a label that a limit between splits may
    cut are shuffled and ranked.
    """
    key = _row_key(training)
    h = F.xxhash64(F.lit(seed), key)
    with_bucket = training.withColumns({"_h": h, "_k": key, "_b": F.pmod(h, F.lit(buckets))})
    counts = with_bucket.groupBy("label", "_b").agg(F.count("*").alias("_c"))
    earlier = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per label, so this window is as small as the list of levels.
    upto = counts.groupBy("label").agg(F.sum("_c").alias("_n")).select(
        "label", "_n", F.sum("_n").over(Window.orderBy("label")).alias("_upto")
    )
    validation_share = (1 - test_share) * validation_share_of_rest

    def share(rows: F.Column, part: float, rounding: float) -> F.Column:
        return F.floor(rows * part + rounding)

    before = F.col("_upto") - F.col("_n")
    quotas = upto.select(
        "label",
        (share(F.col("_upto"), test_share, 0.5) - share(before, test_share, 0.5)).alias("_test"),
        (share(F.col("_upto"), validation_share, 1e-9) - share(before, validation_share, 1e-9)).alias("_validation"),
    )
    def split(position: F.Column) -> F.Column:
        return (
            F.when(position < F.col("_test"), "test")
            .when(position < F.col("_test") + F.col("_validation"), "validation").otherwise("train")
        )

    offsets = counts.select(
        "label", "_b", "_c", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off")
    ).join(quotas, "label").withColumn("_cut", split(F.col("_off")) != split(F.col("_off") + F.col("_c") - 1))
    # At most (levels x buckets) rows: a bounded broadcast.
    placed = with_bucket.join(F.broadcast(offsets), ["label", "_b"])
    rank = F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "_k"))
    ranked = placed.where("_cut").withColumn("_r", rank).withColumn("split", split(F.col("_off") + F.col("_r") - 1))
    whole = placed.where("NOT _cut").withColumn("split", split(F.col("_off")))
    return whole.unionByName(ranked.drop("_r")).drop("_h", "_k", "_b", "_c", "_off", "_cut", "_test", "_validation")


def _with_class(df: DataFrame, mapping: DataFrame) -> DataFrame:
    m = F.broadcast(mapping.select(F.col("level").alias("label"), "class_index"))
    return df.join(m, "label").withColumn("class_index", F.col("class_index").cast("double"))


def fit_model(
    train: DataFrame,
    mapping: DataFrame,
    rounds: int = ROUNDS,
    learning_rate: float = LEARNING_RATE,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    parts: int = FIT_PARTS,
) -> BoostedTrees:
    """Fit the boosted trees of all classes on the train rows; ``seed`` deals the rows into parts."""
    key = F.xxhash64(F.lit(seed), _row_key(train)).alias("_key")
    dealt = _with_class(train, mapping).select("features", "class_index", key).repartition(parts, "_key")
    return fit_boosted_trees(dealt, mapping.count(), rounds, learning_rate, max_depth)


def score(model: BoostedTrees, rows: DataFrame, mapping_rows: list[tuple[int, int]]) -> DataFrame:
    """Add p0..p3 (by level), pred_level and label to rows with ``features``.

    ``mapping_rows`` is the (level, class_index) list, at most four pairs.
    A level absent from training gets probability 0; the predicted level is
    the most probable one, ties to the lower level.
    """
    scored = spread_small_scan(rows).withColumn("_chances", model.column(rows.sparkSession, "features"))
    class_of = dict(mapping_rows)
    out = scored.withColumns({
        f"p{lv}": F.element_at("_chances", class_of[lv] + 1) if lv in class_of else F.lit(0.0) for lv in LEVELS
    }).drop("_chances")
    best = F.greatest(*[F.col(f"p{lv}") for lv in LEVELS])
    pred = F.lit(None).cast("int")
    for lv in reversed(LEVELS):
        pred = F.when(F.col(f"p{lv}") == best, F.lit(lv)).otherwise(pred)
    return out.withColumns({"pred_level": pred}).withColumn("label_text", model_label(F.col("pred_level")))


def split_accuracy(scored: DataFrame) -> DataFrame:
    """Rows, accuracy and majority-class share per evaluation split."""
    ev = scored.where(F.col("split").isin("validation", "test"))
    per_label = ev.groupBy("split", "label").agg(F.count("*").alias("n"))
    majority = per_label.groupBy("split").agg(F.max("n").alias("top"))
    acc = ev.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.avg((F.col("pred_level") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return acc.join(majority, "split").select(
        "split", "rows", "accuracy", (F.col("top") / F.col("rows")).alias("majority")
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Rows per (split, label, predicted level) on the validation and test splits."""
    return (
        scored.where(F.col("split").isin("validation", "test"))
        .groupBy("split", "label", F.col("pred_level").alias("predicted"))
        .agg(F.count("*").alias("n"))
        .select("split", F.col("label").cast("int"), F.col("predicted").cast("int"), "n")
    )


def feature_importance(model: BoostedTrees) -> list[tuple[str, float]]:
    """Each feature's share of the gain of all splits; equal shares where nothing was split."""
    total = float(model.gain.sum())
    return [(name, float(g) / total if total > 0 else 1.0 / len(FEATURES)) for name, g in zip(FEATURES, model.gain)]


def importance_table(spark, pairs: list[tuple[str, float]]) -> DataFrame:
    """Feature importances ranked, with a top-five flag."""
    df = spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.select(
        "feature", "importance",
        F.row_number().over(w).cast("int").alias("rank"),
    ).withColumn("top5", F.col("rank") <= 5)


def top_risk(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of highest score = predicted level + its probability.

    Ties go to the higher predicted level; remaining ties by place and date
    so reruns agree.  A distributed top-n (take-ordered) keeps only ``n``
    rows per task.
    """
    confidence = F.greatest(*[F.col(f"p{lv}") for lv in LEVELS])
    order = [F.col("score").desc(), F.col("pred_level").desc(), F.col("place"), F.col("date")]
    top = scored.select(
        "place", "date", "pred_level", model_label(F.col("pred_level")).alias("label"),
        confidence.alias("confidence"), (F.col("pred_level") + confidence).alias("score"),
        *[f"p{lv}" for lv in LEVELS],
    ).orderBy(*order).limit(n)
    # At most n rows remain for the numbering window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Reliability of the stated probabilities on the validation and test splits.

    Rows fall in ``bands`` equal bands of their top-class probability; per
    (split, band): rows, mean stated probability and the observed share of
    correct predictions.  Well-calibrated forecasts have the two close.
    """
    confidence = F.greatest(*[F.col(f"p{lv}") for lv in LEVELS])
    band = F.least(F.floor(confidence * bands).cast("int"), F.lit(bands - 1))
    return (
        scored.where(F.col("split").isin("validation", "test"))
        .groupBy("split", band.alias("band"))
        .agg(
            F.count("*").alias("rows"),
            F.avg(confidence).alias("mean_confidence"),
            F.avg((F.col("pred_level") == F.col("label")).cast("double")).alias("accuracy"),
        )
        .select(
            "split", "band",
            (F.col("band") / F.lit(float(bands))).alias("band_lo"),
            ((F.col("band") + 1) / F.lit(float(bands))).alias("band_hi"),
            "rows", "mean_confidence", "accuracy",
        )
    )
