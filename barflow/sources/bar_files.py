"""Raw bar files as uploaded: choose one file per symbol, decode it, map its header, type its rows.

Files arrive as rows of a landing table (``path``, ``content`` bytes, ...).
Only decoding runs in Python, as a small helper that tries the
encodings in order on each file's bytes; splitting lines, finding the header,
mapping column aliases, parsing dates and numbers are Spark expressions over
one row per line, so a large upload spreads across tasks line by line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import finite
from barflow.session import checkpoint_root
from barflow.sources.tables import BOM

# File-name suffixes of bar files, in priority order (``_data.csv`` is tested before ``.csv``).
SUFFIX_PRIORITY = (".csv", ".CSV", ".txt", "_data.csv")

# Accepted header names per standard bar column (case-sensitive).
ALIASES = {
    "date": ("date", "Date", "DATE", "日期", "trade_date", "tradeDate"),
    "open": ("open", "Open", "OPEN", "开盘", "开盘价"),
    "high": ("high", "High", "HIGH", "最高", "最高价"),
    "low": ("low", "Low", "LOW", "最低", "最低价"),
    "close": ("close", "Close", "CLOSE", "收盘", "收盘价"),
    "volume": ("volume", "Volume", "VOLUME", "vol", "成交量"),
}
STANDARD = tuple(ALIASES)

# Encodings tried in order on each file.
ENCODINGS = ("utf-8", "gbk", "gb2312")

# Cell texts that mean "no value".
MISSING_CELLS = ("", "nan", "N/A")

# Date layouts accepted in bar files.
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd")


def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def discover_symbol_files(files: DataFrame) -> DataFrame:
    """One file per symbol: the highest-priority of ``SYMBOL.csv``, ``.CSV``, ``.txt``, ``_data.csv``.

    Other names (``.bak``, ``.md``, ``.xlsx``) are ignored. Only the file list
    is read, never the content.
    """
    name = file_name()
    symbol = F.lit(None).cast("string")
    prio = F.lit(None).cast("int")
    # _data.csv first, so "X_data.csv" is symbol X, not "X_data".
    order = ["_data.csv", ".csv", ".CSV", ".txt"]
    for suffix in reversed(order):
        hit = name.endswith(suffix) & (F.length(name) > len(suffix))
        symbol = F.when(hit, F.expr(f"substring(name_, 1, length(name_) - {len(suffix)})")).otherwise(symbol)
        prio = F.when(hit, F.lit(SUFFIX_PRIORITY.index(suffix))).otherwise(prio)
    listed = files.select("file_id", "path").withColumn("name_", name)
    cands = listed.select("file_id", "path", symbol.alias("symbol"), prio.alias("_prio")).filter(F.col("symbol").isNotNull())
    best = cands.groupBy("symbol").agg(F.min_by(F.struct("path", "file_id"), F.struct("_prio", "file_id")).alias("_f"))
    return best.select("symbol", F.col("_f.path").alias("path"), F.col("_f.file_id").alias("file_id"))


def chosen_files(files: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """The chosen files with their content, of all symbols or only those named; no other content is read."""
    chosen = discover_symbol_files(files)
    if symbols is not None:
        chosen = chosen.filter(F.col("symbol").isin(list(symbols)))
    return files.select("file_id", "content").join(chosen, on="file_id", how="inner")


def _decode_first(encodings: Sequence[str]):
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("encoding", T.StringType())])

    # Files are large, so a worker is given a hundred at a time and not an Arrow batch of up to ten thousand.
    @F.udf(schema, useArrow=False)
    def decode(content: bytes | None) -> tuple[str | None, str | None]:
        for encoding in encodings if content is not None else ():
            try:
                return bytes(content).decode(encoding).removeprefix(BOM), encoding
            except UnicodeDecodeError:
                continue
        return None, None

    return decode


def decode_files(files: DataFrame, encodings: Sequence[str] = ENCODINGS) -> DataFrame:
    """Add ``text`` (a leading byte-order mark dropped) and ``encoding``; both NULL when nothing decodes.

    The decoded rows are checkpointed to the shared checkpoint folder: header
    detection, typed rows and the rejection report all read them, and without
    the cut each of those branches would scan the raw bytes and run the Python
    decoder again. Files compress well, so one part of the landing table can
    hold very many; they are first spread over all tasks.
    """
    checkpoint_root(files.sparkSession)
    decoded = files.repartition("file_id").withColumn("_d", _decode_first(tuple(encodings))(F.col("content")))
    decoded = decoded.drop("content").withColumns({"text": F.col("_d.text"), "encoding": F.col("_d.encoding")}).drop("_d")
    return decoded.checkpoint()


def with_header(decoded: DataFrame, aliases: dict = ALIASES) -> DataFrame:
    """Each file with its header, the first line that isn't blank, mapped to the standard columns.

    ``src_<name>`` is the leftmost cell that is an alias of ``<name>`` and
    ``idx_<name>`` its 1-based place; both are NULL when no cell is. ``missing``
    lists the standard columns without one. The header is found in the file's
    own row, before the text is split into lines.
    """
    blank, line = (F.regexp_extract("text", r"^((?:[ \t\r]*\n)*)([^\n]*)", group) for group in (1, 2))
    cells = F.split(F.regexp_replace(line, "\r$", ""), ",")
    heads = decoded.withColumns({"header_pos": F.regexp_count(blank, F.lit("\n")), "_cells": cells})
    places = {std: F.array_min(F.filter(F.array(*(F.array_position("_cells", a) for a in names)), lambda p: p > 0)) for std, names in aliases.items()}
    heads = heads.withColumns({f"idx_{std}": place.cast("int") for std, place in places.items()})
    heads = heads.withColumns({f"src_{std}": F.try_element_at("_cells", F.col(f"idx_{std}")) for std in aliases})
    missing = F.array_compact(F.array(*(F.when(F.col(f"idx_{std}").isNull(), F.lit(std)) for std in aliases)))
    return heads.withColumn("missing", missing).drop("_cells")


def _cell(cells: Column, idx: str) -> Column:
    v = F.btrim(F.try_element_at(cells, F.col(idx)), F.lit(" \t"))
    return F.when(~v.isin(*MISSING_CELLS), v)


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def typed_lines(headed: DataFrame) -> DataFrame:
    """Every line after the headers of files with all standard columns, as typed values with the text of its date."""
    complete = headed.filter(F.col("text").isNotNull() & (F.size("missing") == 0))
    keep = ["file_id", "symbol", "header_pos", *(f"idx_{c}" for c in STANDARD)]
    lines = complete.select(*keep, F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter(F.col("line_no") > F.col("header_pos"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", "")).filter(F.btrim(F.col("line"), F.lit(" \t\r")) != "")
    cells = F.split("line", ",")
    values = [finite(_cell(cells, f"idx_{c}").try_cast("double")).alias(c) for c in STANDARD[1:]]
    typed = lines.select("file_id", "symbol", "line_no", _cell(cells, "idx_date").alias("date_text"), *values)
    return typed.withColumn("date", parse_date(F.col("date_text")))


def load_bar_files(files: DataFrame, encodings: Sequence[str] = ENCODINGS, symbols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Discover, decode and type the chosen bar files, of all symbols or only those named.

    Returns ``(rows, rejected)``: bar rows ``symbol, date, open, high, low,
    close, volume, line_no`` (repeats kept, ``line_no`` the line in the file),
    and one row per rejected file with ``path``, ``reason`` and the missing
    columns or bad date. A file is rejected when nothing decodes it, when a
    standard column is missing from its header or when a date cell does not
    parse; rows with a missing date are dropped. Each file is decoded and split
    once: what comes out is checkpointed for rows and report.
    """
    headed = with_header(decode_files(chosen_files(files, symbols), encodings))
    lines = typed_lines(headed).checkpoint()
    bad = lines.filter(F.col("date_text").isNotNull() & F.col("date").isNull()).groupBy("file_id").agg(F.min("date_text").alias("bad_date"))
    rows = lines.filter(F.col("date").isNotNull()).join(bad, on="file_id", how="left_anti")
    missing = F.when(F.col("text").isNull(), F.array().cast("array<string>")).otherwise(F.col("missing"))
    judged = headed.select("file_id", "path", "symbol", F.col("text").isNull().alias("undecodable"), missing.alias("missing")).join(bad, on="file_id", how="left")
    reason = (
        F.when(F.col("undecodable"), F.lit("undecodable"))
        .when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
        .when(F.col("bad_date").isNotNull(), F.concat(F.lit("bad date: "), F.col("bad_date")))
    )
    rejected = judged.select("path", "symbol", reason.alias("reason"), "missing", "bad_date").filter(F.col("reason").isNotNull())
    return rows.select("symbol", "date", "open", "high", "low", "close", "volume", "line_no"), rejected
