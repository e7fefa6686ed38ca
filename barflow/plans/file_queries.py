"""Jobs over raw uploaded files: bar CSVs and charting-terminal exports.

Output tables go below the shared work folder (``spark.checkpoint.dir``), one
fresh folder per run, so re-runs never read half-written output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.cleaning import clean_bars, clean_vendor_bars, drop_null_prices, filter_date_range
from barflow.operators.labels import best_source
from barflow.operators.settle import BAR_VALUES
from barflow.plans.inputs import all_feed_bars
from barflow.session import work_path
from barflow.sources import bar_files as bf
from barflow.sources import vendor
from barflow.sources.tables import BAR_SCHEMA, read_csv_table, read_table, read_written, write_csv_table

BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
# Rows of one symbol's exports in order; a date can stand in several files and lines.
EXPORT_ORDER = ("date", "path", "pos")
# Where a symbol's bars can come from, best first.
SOURCES = ("file", "export", "primary", "fallback")
# The fallback feed counts volume in lots of so many shares.
FALLBACK_LOT = 100


def discover_symbol_files(spark: SparkSession, root: str) -> DataFrame:
    """One raw file per symbol, chosen by extension priority."""
    return bf.discover_symbol_files(read_table(spark, root, "bar_files"))


def decode_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed bar rows of every usable chosen file (repeats kept); the others are written to a table of rejected files."""
    rows, rejected = bf.load_bar_files(read_table(spark, root, "bar_files"))
    rejected.write.parquet(work_path(spark, "rejected_bar_files", fresh=True))
    return rows.select(*BAR_COLUMNS)


def rejected_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Chosen bar files that yield no rows, with the missing columns or the bad date."""
    return bf.load_bar_files(read_table(spark, root, "bar_files"))[1]


def normalize_bar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per chosen file and standard column: the header cell it maps to, and whether any is missing."""
    headed = bf.with_header(bf.decode_files(bf.chosen_files(read_table(spark, root, "bar_files"))))
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("standard"), F.col(f"src_{s}").alias("source")) for s in bf.STANDARD]))
    missing_any = F.greatest(*[F.col(f"src_{s}").isNull() for s in bf.STANDARD])
    return headed.select("path", each.alias("_m"), missing_any.alias("missing_any")).select("path", "_m.standard", "_m.source", "missing_any")


def load_local_bars(
    spark: SparkSession, root: str, start: str = "2020-01-01", end: str | None = None, out: str | None = None, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Raw files to a clean bar table: discover, decode, map aliases, reject bad files, repair, winsorize, restrict dates.

    ``symbols`` limits the files that are opened. Exact repeated lines count once; remaining same-date rows keep file order.
    The table is written as Parquet partitioned by symbol and read back.
    """
    rows, _ = bf.load_bar_files(read_table(spark, root, "bar_files"), symbols=symbols)
    rows = rows.groupBy(*BAR_COLUMNS).agg(F.min("line_no").alias("line_no"))
    cleaned = clean_bars(rows, keys=("symbol",), order=["date", "line_no"])
    kept = filter_date_range(cleaned, start, end, col="date").select(*BAR_COLUMNS, "return")
    target = out or work_path(spark, "local_bars", fresh=True)
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol").parquet(target)
    return read_written(spark, target, kept.schema).select(*BAR_COLUMNS, "return")


def placed_vendor_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned export rows (simple return, moves of 10% or more dropped) with ``path`` and line ``pos``, and the rejected files."""
    rows, rejected = vendor.parse_exports(read_table(spark, root, "export_files"))
    return clean_vendor_bars(rows, keys=("symbol",), order=list(EXPORT_ORDER)), rejected


def vendor_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned export rows and the rejected files."""
    cleaned, rejected = placed_vendor_bars(spark, root)
    return cleaned.select(*BAR_COLUMNS, "return"), rejected


def clean_vendor_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse terminal exports, add the simple return, drop extreme moves, write the table by symbol and the rejected files."""
    cleaned, rejected = vendor_bars(spark, root)
    target = out or work_path(spark, "vendor_bars", fresh=True)
    write_csv_table(cleaned, f"{target}/bars", partition_by="symbol")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return read_csv_table(spark, f"{target}/bars", BAR_SCHEMA)


def rejected_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export files that give no rows, by path, with the reason."""
    return vendor_bars(spark, root)[1]


def roundtrip_bar_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write cleaned export bars as headed BOM CSV by symbol, and read them back with a fixed schema."""
    cleaned, _ = vendor_bars(spark, root)
    target = out or work_path(spark, "roundtrip", fresh=True)
    write_csv_table(cleaned, target, partition_by="symbol")
    return read_csv_table(spark, target, BAR_SCHEMA)


def unify_bar_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One cleaned bar table from raw files, terminal exports and both feeds, written by symbol.

    Each symbol takes all its bars from the first of ``SOURCES`` that has a row
    with a date and all prices. Of rows that share a date in files or exports
    the last counts. Prices are repaired and returns winsorized as for any panel.
    """
    key = ("symbol", "trade_date", "source")
    files, _ = bf.load_bar_files(read_table(spark, root, "bar_files"))
    exports, _ = vendor.parse_exports(read_table(spark, root, "export_files"))
    uploads = [
        drop_null_prices(rows.filter(F.col("date").isNotNull())).select("symbol", F.col("date").alias("trade_date"), F.lit(source).alias("source"), place.alias("_place"), *BAR_VALUES)
        for rows, source, place in (
            (files, "file", F.struct(F.lit("").alias("path"), F.col("line_no").alias("line"))),
            (exports, "export", F.struct("path", F.col("pos").alias("line"))),
        )
    ]
    last = uploads[0].unionByName(uploads[1]).groupBy(*key).agg(F.max_by(F.struct(*BAR_VALUES), "_place").alias("_bar")).select(*key, "_bar.*")
    volume = F.when(F.col("feed") == "fallback", F.col("volume") * FALLBACK_LOT).otherwise(F.col("volume"))
    feeds = drop_null_prices(all_feed_bars(spark, root)).withColumns({"source": F.col("feed"), "volume": volume}).select(*key, *BAR_VALUES)
    bars = clean_bars(best_source(last.unionByName(feeds), SOURCES)).select(*key, *BAR_VALUES, "return")
    target = out or work_path(spark, "unified_bars", fresh=True)
    bars.write.partitionBy("symbol").parquet(target)
    return read_written(spark, target, bars.schema).select(*key, *BAR_VALUES, "return")
