"""The whole study in one job: from terminal exports to after-cost results of a freshly trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import series_window
from barflow.operators import ledger as lg
from barflow.operators import metrics as mt
from barflow.operators import models as md
from barflow.operators.factor_table import FACTOR_COLUMNS, add_factors, drop_incomplete
from barflow.operators.labels import direction_label
from barflow.plans.file_queries import BAR_COLUMNS, EXPORT_ORDER, placed_vendor_bars
from barflow.plans.model_queries import DEFAULT_MODEL, write_factor_table
from barflow.session import work_path
from barflow.sources.tables import read_written

# A symbol can have several rows a day, so series are ordered by their row number.
ROW = "row"


def exports_to_backtest(spark: SparkSession, root: str, out: str | None = None, horizon: int = 3, **settings) -> DataFrame:
    """Clean exported bars, build factors, train on the first 80 % of dates and compare thresholds on the rest, after costs.

    Below ``out`` it leaves ``bars``, the files ``rejected``, ``factors`` with
    their label, and the fitted ``model``. Without training rows there is no
    model, and the ledgers stay flat.
    """
    target = out or work_path(spark, "study", fresh=True)
    cleaned, rejected = placed_vendor_bars(spark, root)
    rejected.write.parquet(f"{target}/rejected")
    bars = cleaned.withColumn(ROW, F.row_number().over(series_window(order=EXPORT_ORDER))).select(*BAR_COLUMNS, "return", ROW)
    bars.write.partitionBy("symbol").parquet(f"{target}/bars")
    bars = read_written(spark, f"{target}/bars", bars.schema)

    factors = drop_incomplete(add_factors(direction_label(bars, horizon, order=ROW), order=ROW))
    write_factor_table(factors, f"{target}/factors")
    frame = md.date_split(read_written(spark, f"{target}/factors", factors.schema), order="date")
    train, test = (frame.filter(F.col("split") == side) for side in ("train", "test"))
    if train.isEmpty():
        scored = test.withColumn("pred_prob", F.lit(None).cast("double"))
    else:
        model, _ = md.fit_timed(md.direction_pipeline(FACTOR_COLUMNS, md.classifier(**{**DEFAULT_MODEL, **settings})), train)
        md.save_model(model, f"{target}/model")
        scored = md.score(model, test)

    series, key = ("symbol",), ("symbol", "threshold")
    ledgers = lg.sweep_ledgers(scored.select("symbol", ROW, "return", "pred_prob"), keys=series, order=ROW)
    results = mt.mark_best(mt.sweep_summary(ledgers, key, order=ROW), series, "threshold")
    return results.select(*key, "days", "total_return", "annual_return", "sharpe", "max_drawdown", "win_rate", "trades", "best")
