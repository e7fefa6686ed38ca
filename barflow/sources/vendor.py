"""Charting-terminal text exports: a quoted title, a tab-separated header, rows, a footer.

Per file the header is the first line that, once trimmed of whitespace and
quote characters, contains both 时间 and 开盘. Its tab-separated cells map to
bar columns by substring, the last matching cell winning. Later lines are
trimmed, lose one pair of enclosing quotes and split on tabs; blank lines,
lines too short for the mapped columns and lines whose numbers or date do not
parse are skipped. A file with no header, a missing column or no parsed row
is rejected. Everything after decoding is Spark expressions over one row per
line.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import finite
from barflow.sources.bar_files import decode_files, file_name

# Header substrings per bar column, tested in this order on each cell.
HEADER_MARKS = (
    ("date", ("时间", "日期")),
    ("open", ("开盘",)),
    ("high", ("最高",)),
    ("low", ("最低",)),
    ("close", ("收盘",)),
    ("volume", ("成交量",)),
)
COLUMNS = tuple(name for name, _ in HEADER_MARKS)

# Characters trimmed from both ends of a line (whitespace as Python's str.strip sees it).
WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u3000"

EXPORT_DATE_FORMAT = "yyyy/MM/dd"


def export_symbol(path: str = "path") -> Column:
    """The file name minus its final ``.txt`` or ``.csv``."""
    return F.regexp_replace(file_name(path), r"\.(txt|csv)$", "")


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def _cell_class(cell: Column) -> Column:
    """The bar column a header cell names, by the first matching mark, else NULL."""
    cases = [(reduce(or_, (cell.contains(mark) for mark in marks)), name) for name, marks in HEADER_MARKS]
    return F.coalesce(*(F.when(found, F.lit(name)) for found, name in cases))


def with_header(decoded: DataFrame) -> DataFrame:
    """Each file with its ``lines``, the 1-based place of its header (0 without one) and, per bar column, the 0-based index of its cell."""
    bare = lambda line: F.btrim(_strip(line), F.lit('"'))
    files = decoded.withColumn("lines", F.split("text", "\n"))
    is_header = F.transform("lines", lambda line: bare(line).contains("时间") & bare(line).contains("开盘"))
    files = files.withColumn("header_pos", F.array_position(is_header, F.lit(True)))
    cells = F.split(bare(F.try_element_at("lines", F.nullif("header_pos", F.lit(0)).cast("int"))), "\t")
    files = files.withColumn("_kinds", F.transform(cells, lambda cell: _cell_class(_strip(cell))))
    last = lambda name: F.array_max(F.transform("_kinds", lambda kind, i: F.when(kind == name, i)))
    return files.withColumns({f"idx_{c}": last(c) for c in COLUMNS}).drop("_kinds")


def parse_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows ``symbol, date, open, high, low, close, volume`` (with ``path``, ``pos``) and rejected files.

    ``files`` has ``file_id, path, content``. Files are decoded as GBK only.
    Each is split and parsed once; the rows are checkpointed, since the list
    of rejected files needs to know which gave none.
    """
    decoded = decode_files(files.select("file_id", "path", "content"), ("gbk",)).withColumn("symbol", export_symbol())
    headed = with_header(decoded)
    places = [f"idx_{c}" for c in COLUMNS]
    complete = reduce(and_, (F.col(c).isNotNull() for c in places))
    body = headed.filter(complete).select("file_id", "path", "symbol", "header_pos", *places, F.posexplode("lines").alias("pos", "raw"))
    body = body.filter(F.col("pos") >= F.col("header_pos")).withColumn("_l", _strip(F.col("raw")))
    quoted = F.col("_l").startswith('"') & F.col("_l").endswith('"')
    body = body.withColumn("_l", F.when(quoted, F.expr("substring(_l, 2, length(_l) - 2)")).otherwise(F.col("_l"))).filter(F.col("_l") != "")
    body = body.withColumn("_parts", F.split("_l", "\t")).filter(F.size("_parts") > F.greatest(*places))

    def part(c: str) -> Column:
        return _strip(F.try_element_at("_parts", F.col(f"idx_{c}") + 1))

    values = {c: part(c).try_cast("double") for c in COLUMNS[1:]}
    parsed = body.withColumns(values | {"date": F.try_to_date(part("date"), EXPORT_DATE_FORMAT)})
    parsed = parsed.filter(reduce(and_, (F.col(c).isNotNull() for c in COLUMNS)))
    rows = parsed.select("file_id", "path", "symbol", "pos", "date", *[finite(c).alias(c) for c in COLUMNS[1:]]).checkpoint()
    reason = (
        F.when(F.col("text").isNull(), F.lit("undecodable as GBK"))
        .when(F.col("header_pos") == 0, F.lit("no header"))
        .when(~complete, F.lit("missing column"))
        .otherwise(F.lit("no parsed row"))
    )
    rejected = headed.select("file_id", "path", reason.alias("reason")).join(rows.select("file_id").distinct(), on="file_id", how="left_anti")
    return rows, rejected
