"""Factor table, direction-model training, scoring, validation and walk-forward jobs.

The factor table and the fitted model are written below the shared work
folder and reused by later jobs on the same landing data: a table or model
is keyed by a fingerprint of the input files (size and modification time)
and the settings, so changed inputs always get a fresh build.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions import series_window
from barflow.operators import ledger as lg
from barflow.operators import models as md
from barflow.operators.cleaning import add_simple_return
from barflow.operators.factor_table import FACTOR_COLUMNS, add_factors, drop_incomplete
from barflow.operators.labels import rises
from barflow.operators.settle import BAR_VALUES
from barflow.plans.inputs import primary_bars
from barflow.session import work_path
from barflow.sources.tables import read_written

FACTOR_TABLE_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "return")
KEY = ("symbol", "trade_date")
DEFAULT_MODEL = {"trees": 100, "depth": 5, "rate": 0.1, "seed": 42}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, root: str, tables: Sequence[str], **settings) -> str:
    """A short hash of the input tables' sizes and modification times and of ``settings``."""
    parts = [root.rstrip("/")]
    for name in tables:
        p, fs = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}.parquet")
        parts.append(f"{name}:{fs.getContentSummary(p).getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    parts.append(json.dumps(settings, sort_keys=True))
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def compute_factor_table(spark: SparkSession, root: str) -> DataFrame:
    """Settled primary bars plus ``return`` and the 52 factors, incomplete rows dropped."""
    bars = primary_bars(spark, root, *BAR_VALUES)
    return drop_incomplete(add_factors(add_simple_return(bars)))


def write_factor_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("symbol").parquet(path)


def factors_ahead(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """The factor table for ``root`` with ``ahead``, the close ``horizon`` bars later (NULL for the last bars of a series).

    It is built and written once, then read from the work folder. Its readers
    take all symbols, so it is not split into a file for each of them. Every
    settled bar counts for ``ahead``, incomplete ones too; finding it before
    they are dropped saves each reader a join of the whole table with the bars.
    """
    path = work_path(spark, "factors", input_fingerprint(spark, root, ["price_bars"], horizon=horizon))
    bars = primary_bars(spark, root, *BAR_VALUES).withColumn("ahead", F.lead("close", horizon).over(series_window()))
    factors = add_factors(add_simple_return(bars))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        factors.dropna(subset=[c for c in factors.columns if c != "ahead"]).write.mode("overwrite").parquet(path)
    return read_written(spark, path, factors.schema).select(*FACTOR_TABLE_COLUMNS, *FACTOR_COLUMNS, "ahead")


def factor_table(spark: SparkSession, root: str) -> DataFrame:
    """The factor table for ``root``, built and written once."""
    return factors_ahead(spark, root).drop("ahead")


def build_factor_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the 52 factors per symbol, drop incomplete rows, and write the table partitioned by symbol."""
    target = out or work_path(spark, "factor_table", fresh=True)
    computed = compute_factor_table(spark, root)
    write_factor_table(computed, target)
    table = read_written(spark, target, computed.schema)
    return table.select(*FACTOR_TABLE_COLUMNS, "ret_1d", "ma_5", "rsi", "macd", "kdj_k", "kurt_20")


def labelled_factors(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """The factor table with the direction label of each bar."""
    return factors_ahead(spark, root, horizon).withColumn("target", rises("ahead")).drop("ahead")


def feature_vectors(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Each factor row's 52 model features as one ordered array, with its label."""
    labelled = labelled_factors(spark, root, horizon)
    features = md.feature_columns(labelled)
    return labelled.select(*KEY, F.array(*[F.col(c).cast("double") for c in features]).alias("features"), "target")


def training_frame(spark: SparkSession, root: str, horizon: int = 3, train: float = 0.8) -> DataFrame:
    """Factor rows with ``target`` and a calendar ``split``."""
    return md.date_split(labelled_factors(spark, root, horizon), train)


def model_path(spark: SparkSession, root: str, **settings) -> str:
    params = {**DEFAULT_MODEL, **settings}
    return work_path(spark, "models", input_fingerprint(spark, root, ["price_bars"], **params))


def fit_direction_model(spark: SparkSession, root: str, **settings):
    """Fit the direction pipeline on the training dates; save it with its importances. Returns (model, path, frame)."""
    params = {**DEFAULT_MODEL, **settings}
    frame = training_frame(spark, root)
    pipeline = md.direction_pipeline(FACTOR_COLUMNS, md.classifier(**params))
    model, _ = md.fit_timed(pipeline, frame.filter(F.col("split") == "train"))
    path = model_path(spark, root, **settings)
    md.save_model(model, f"{path}/model")
    md.importance_table(spark, model, top=None).write.mode("overwrite").parquet(f"{path}/importances")
    return model, path, frame


def direction_model(spark: SparkSession, root: str, **settings):
    """The saved direction model for ``root``, fitted first if there is none."""
    path = model_path(spark, root, **settings)
    if path_exists(spark, f"{path}/model/metadata/_SUCCESS"):
        return md.load_model(f"{path}/model"), path
    model, path, _ = fit_direction_model(spark, root, **settings)
    return model, path


def saved_importances(spark: SparkSession, root: str) -> DataFrame:
    """All factors of the saved direction model by importance; the model is fitted first if there is none."""
    path = model_path(spark, root)
    if not path_exists(spark, f"{path}/importances/_SUCCESS"):
        fit_direction_model(spark, root)
    return spark.read.parquet(f"{path}/importances")


def train_direction_model(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Label, split by date, fit the boosted-tree classifier, save it, and report test accuracy."""
    model, _path, frame = fit_direction_model(spark, root, **settings)
    tested = md.accuracy(md.score(model, frame.filter(F.col("split") == "test"))).withColumnsRenamed({"rows": "test_rows", "accuracy": "test_accuracy"})
    trained = frame.filter(F.col("split") == "train").agg(F.count("*").alias("train_rows"))
    return trained.join(tested, F.lit(True), "left").select("train_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "test_accuracy")


def score_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the saved direction model, or the current one of a model ``store``, to every factor row."""
    model = md.current_model(spark, store) if store else direction_model(spark, root)[0]
    return md.score(model, factor_table(spark, root), keep=KEY)


def retrain_saved_model(spark: SparkSession, root: str, store: str | None = None, k: int = 5, **settings) -> DataFrame:
    """Fit a new model on the last fold's training dates and promote it if it beats the saved one on that fold's test dates.

    ``store`` holds the saved model. Without a store, or with an empty one, the
    model it begins with is fitted on the fold before, so neither model has
    seen the dates they are compared on. A tie keeps the saved model.
    """
    params = {**DEFAULT_MODEL, **settings}
    store = store or work_path(spark, "model_store", fresh=True)
    folds = md.fold_frames(labelled_factors(spark, root), k)
    part = lambda fold, role: folds.filter((F.col("fold") == fold) & (F.col("role") == role))
    train_rows, test = part(k, "train").count(), part(k, "test")
    saved_accuracy = new_accuracy = None
    test_rows = 0
    if train_rows:
        stored = path_exists(spark, f"{store}/promotions")
        fit = lambda fold: md.fit_timed(md.direction_pipeline(FACTOR_COLUMNS, md.classifier(**params)), part(fold, "train"))[0]
        new, *first = md.side_by_side(fit, [k] if stored else [k, k - 1])
        if first:
            md.promote_model(spark, first[0], store)
        test_rows, saved_accuracy = md.accuracy(md.score(md.current_model(spark, store), test)).first() or (0, None)
        _, new_accuracy = md.accuracy(md.score(new, test)).first() or (0, None)
    promoted = new_accuracy is not None and new_accuracy > saved_accuracy
    if promoted:
        md.promote_model(spark, new, store)
    return spark.createDataFrame(
        [(train_rows, test_rows, saved_accuracy, new_accuracy, promoted)],
        "train_rows long, test_rows long, saved_accuracy double, new_accuracy double, promoted boolean",
    )


def write_signals(spark: SparkSession, root: str, threshold: float = 0.55, out: str | None = None, **settings) -> tuple[DataFrame, DataFrame]:
    """Score every factor row (training period included) and write the signal table and, beside it, its counts.

    Returns both as written: all columns with ``pred_prob`` and
    ``pred_signal``, and the number of rows of each signal value.
    """
    model, _ = direction_model(spark, root, **settings)
    scored = md.score(model, factor_table(spark, root)).drop("prediction")
    signals = lg.threshold_signal(scored, threshold)
    target = out or work_path(spark, "signals", fresh=True)
    signals.write.mode("overwrite").parquet(f"{target}/signals")
    table = read_written(spark, f"{target}/signals", signals.schema)
    counts = table.groupBy("pred_signal").agg(F.count("*").alias("rows"))
    counts.write.mode("overwrite").parquet(f"{target}/counts")
    return table, read_written(spark, f"{target}/counts", counts.schema)


def export_signals(spark: SparkSession, root: str) -> DataFrame:
    """The written signal table: every factor row with the model's probability and signal."""
    return write_signals(spark, root)[0].select(*KEY, "close", "pred_prob", "pred_signal")


def signal_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per signal value of the written signal table."""
    return write_signals(spark, root)[1]


def feature_importance(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The saved model's factors ranked by importance, top ``top``."""
    return saved_importances(spark, root).filter(F.col("rank") <= top)


def model_roundtrip(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Fit a model, score every row with it, save it, and compare with the scores of its copy loaded in a new session."""
    model, path, _ = fit_direction_model(spark, root, **settings)
    original = md.score(model, factor_table(spark, root), keep=KEY).select(*KEY, F.col("pred_prob").alias("_original"))
    scores = work_path(spark, "original_scores", fresh=True)
    original.write.parquet(scores)
    other = spark.newSession()
    reloaded = md.load_model(f"{path}/model", other)
    again = md.score(reloaded, factor_table(other, root), keep=KEY).drop("prediction")
    both = again.join(other.read.parquet(scores), on=list(KEY), how="inner")
    return both.select(*KEY, "pred_prob", (F.col("pred_prob") == F.col("_original")).alias("same"))


def purged_cross_validation(spark: SparkSession, root: str, k: int = 5, gap: int = 0, **settings) -> DataFrame:
    """Refit on ``k`` expanding date folds (training ends ``gap`` dates before each test window)."""
    params = {**DEFAULT_MODEL, **settings}
    folds = md.fold_frames(labelled_factors(spark, root), k, gap)

    def judge(f: int) -> DataFrame:
        train, test = (folds.filter((F.col("fold") == f) & (F.col("role") == role)) for role in ("train", "test"))
        model, _ = md.fit_timed(md.direction_pipeline(FACTOR_COLUMNS, md.classifier(**params)), train)
        tested = md.accuracy(md.score(model, test)).select(F.lit(f).alias("fold"), F.lit(train.count()).alias("train_rows"), F.col("rows").alias("test_rows"), "accuracy")
        return tested.checkpoint()

    results = md.side_by_side(judge, range(1, k + 1))
    return reduce(DataFrame.unionByName, results)


DEFAULT_CANDIDATES = (
    ("gbt_100_d5", {"trees": 100, "depth": 5, "rate": 0.1}),
    ("gbt_100_d3", {"trees": 100, "depth": 3, "rate": 0.1}),
)


def compare_classifiers(spark: SparkSession, root: str, candidates=DEFAULT_CANDIDATES) -> DataFrame:
    """Fit each candidate on one date split; test accuracy, fit time, gap to the first (baseline), winner."""
    frame = training_frame(spark, root).persist()
    train = frame.filter(F.col("split") == "train")
    test = frame.filter(F.col("split") == "test")

    # One after another, so that their fit times can be compared.
    parts = []
    for order, (name, params) in enumerate(candidates):
        pipeline = md.direction_pipeline(FACTOR_COLUMNS, md.classifier(**{**DEFAULT_MODEL, **params}))
        model, seconds = md.fit_timed(pipeline, train)
        acc = md.accuracy(md.score(model, test)).select(
            F.lit(name).alias("name"), F.lit(order).alias("_order"), "accuracy", F.lit(seconds).alias("fit_seconds")
        )
        parts.append(acc.checkpoint())
    frame.unpersist()
    out = reduce(DataFrame.unionByName, parts)
    everything = Window.partitionBy()
    base = F.first(F.when(F.col("_order") == 0, F.col("accuracy")), ignorenulls=True).over(everything)
    best = Window.orderBy(F.col("accuracy").desc(), F.col("_order").asc())
    out = out.withColumn("diff", F.col("accuracy") - base).withColumn("winner", F.row_number().over(best) == 1)
    return out.select("name", "accuracy", "fit_seconds", "diff", "winner")


def walk_forward_backtest(spark: SparkSession, root: str, k: int = 5, gap: int = 3, threshold: float = 0.5, **settings) -> DataFrame:
    """Retrain on each expanding fold, score its test window, and chain the out-of-sample ledgers.

    Training ends ``gap`` dates before each test window, so no training label
    looks into it. The report ledger (previous day's signal, no fee or cap)
    runs over the concatenated test windows of each symbol, giving one equity
    curve per symbol.
    """
    params = {**DEFAULT_MODEL, **settings}
    folds = md.fold_frames(labelled_factors(spark, root), k, gap)

    def out_of_sample(f: int) -> DataFrame:
        fold = folds.filter(F.col("fold") == f)
        pipeline = md.direction_pipeline(FACTOR_COLUMNS, md.classifier(**params))
        model, _ = md.fit_timed(pipeline, fold.filter(F.col("role") == "train"))
        test = fold.filter(F.col("role") == "test").select(*KEY, "fold", "return", "target", *FACTOR_COLUMNS)
        return md.score(model, test).select(*KEY, "fold", "return", "target", "pred_prob").checkpoint()

    oos = reduce(DataFrame.unionByName, md.side_by_side(out_of_sample, range(1, k + 1)))
    ledger = lg.add_curves(lg.report_ledger(oos, threshold, keys=("symbol",)), keys=("symbol",))
    return ledger.select(*KEY, "fold", "pred_prob", "position", "strategy_return", "equity", "drawdown")
