"""CSV folders read record by record, each with its file and line number.

Quarantine reports and reviews point at a line of a file, so rows need the
number that a person sees there: the header is line 1, and a line break inside
quotes starts no new line.  Files are read in splits like any text, which loses
both.  Here every split first sums up what it holds: how many records begin in
it, and whether it ends inside quotes, for either way it may have begun.  A
running total over the splits of a file then settles how each begins, without
reading a file in one task.  Files without such line breaks, the usual case, are
numbered from the lengths of their splits alone.

Each file's own header says where its values belong, so columns may be missing,
added or in another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sluice.operators.lookup import bounded_broadcast
from sluice.sinks.warehouse import stage
from sluice.sources.csv import CSV_OPTIONS

# A line that ends inside a quoted field: complete fields, then an opening quote and no closing one.
OPEN_LINE = r'(?s)\A(?:(?:"(?:[^"\\]|\\.)*+"|(?!")[^,]*+),)*+"(?:[^"\\]|\\.)*+\\?\z'


def relative_path(path: str, folder: str) -> Column:
    """The file name that column ``path`` holds as a URL, below ``folder``."""
    # url_decode takes a plus for a blank.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    inner = folder.split("://")[-1].removeprefix("file:").strip("/") + "/"
    return F.substr(path, F.instr(path, inner) + F.lit(len(inner)))


def read_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Lines as they lie in the files, each with its split, its place, and how quotes stand at its end.

    ``opens`` is 1 if the line ends inside quotes when it begins outside,
    ``stays`` if it does when it begins inside.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    quoted = F.contains("value", F.lit('"'))
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
        (quoted & F.col("value").rlike(OPEN_LINE)).cast("int").alias("opens"),
        (~quoted | F.concat(F.lit('"'), "value").rlike(OPEN_LINE)).cast("int").alias("stays"),
    )


def with_quote_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``inside_0`` and ``inside_1``: whether a row begins inside quotes, if the first one begins outside or inside.

    A row either decides how it ends, leaves things as they were, or turns them
    round.  So the last row that decided and the number of turns since then tell.
    """
    turns = (F.col("opens") > F.col("stays")).cast("int")
    upto, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    rows = rows.withColumn("_turns", F.sum(turns).over(upto))
    rows = rows.withColumn("_decided", F.when(F.col("opens") == F.col("stays"), (F.col("opens") + F.col("_turns")) % 2))
    last = F.last("_decided", ignorenulls=True).over(before)
    states = [((F.coalesce(last, F.lit(start)) + F.col("_turns") - turns) % 2).alias(f"inside_{start}") for start in (0, 1)]
    return rows.select("*", *states).drop("_turns", "_decided")


def joined_records(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, text`` of files whose quoted fields hold line breaks."""
    in_split = Window.partitionBy("source_file", "split").orderBy("place")
    lines = with_quote_state(lines, in_split)

    def ends(start: int) -> Column:
        return F.max_by(F.when(F.col(f"inside_{start}") == 0, F.col("opens")).otherwise(F.col("stays")), "place")

    splits = lines.groupBy("source_file", "split").agg(
        ends(0).alias("opens"), ends(1).alias("stays"), *[F.count_if(F.col(f"inside_{start}") == 0).alias(f"records_{start}") for start in (0, 1)]
    )
    in_file = Window.partitionBy("source_file").orderBy("split")
    splits = with_quote_state(splits, in_file).select(
        "source_file", "split", F.col("inside_0").alias("begins_inside"), F.when(F.col("inside_0") == 0, F.col("records_0")).otherwise(F.col("records_1")).alias("records")
    )
    splits = splits.withColumn("earlier", F.coalesce(F.sum("records").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = F.when(F.col("begins_inside") == 0, F.col("inside_0")).otherwise(F.col("inside_1"))
    number = F.col("earlier") + F.sum((inside == 0).cast("int")).over(in_split)
    numbered = lines.join(bounded_broadcast(splits), ["source_file", "split"]).withColumn("line_no", number)
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "text")))
    return numbered.groupBy("source_file", "line_no").agg(F.array_join(F.transform(parts, lambda part: part["text"]), "\n").alias("text"))


def read_records(spark: SparkSession, folder: str, staging_path: str, glob: str = "*.csv") -> DataFrame:
    """``source_file, line_no, text`` of every record, headers included, of all CSV files below ``folder``.

    The lines are staged first: their places hold for one reading only.  A
    quote that never closes takes in what follows up to the next quoted field.
    """
    lines = stage(read_lines(spark, folder, glob), f"{staging_path}/lines")
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"), F.max("opens").alias("broken"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file",
        "split",
        relative_path("file", folder).alias("source_file"),
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.max("broken").over(Window.partitionBy("file")).alias("broken"),
    )
    # Every use of the lines needs this small table.
    splits = stage(splits, f"{staging_path}/splits")
    lines = lines.join(bounded_broadcast(splits), ["file", "split"]).drop("file")
    whole = lines.where("broken = 0").select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "text")
    if splits.where("broken = 1").isEmpty():
        return whole
    return whole.unionByName(joined_records(lines.where("broken = 1").drop("shift", "broken")))


def fields_of(records: DataFrame, width: int) -> DataFrame:
    """Add ``fields``: the first ``width`` or more values of each record's ``text``, NULL for empty ones.

    Only records with a quote need a CSV parser; the others are cut at their commas.
    """
    quoted = F.when(F.contains("text", F.lit('"')), F.col("text"))
    records = records.withColumn("row", F.from_csv(quoted, ", ".join(f"c{k} string" for k in range(width)), CSV_OPTIONS | {"header": "false"}))
    plain = F.transform(F.split("text", ","), lambda value: F.nullif(value, F.lit("")))
    return records.withColumn("fields", F.when(F.col("row").isNull(), plain).otherwise(F.array(*[F.col(f"row.c{k}") for k in range(width)]))).drop("row")


def read_csv_records(spark: SparkSession, folder: str, columns: list[str], staging_path: str, glob: str = "*.csv") -> DataFrame:
    """``source_file, line_no`` and ``columns`` as text, one row for each data line of all CSV files below ``folder``.

    Columns are found by the names in each file's header.  A missing column, an
    empty field and empty text are NULL; white space is kept.  Blank lines count
    but give no row.  Names that start with '_' or '.' are left out, as Spark does.
    """
    text = F.when(F.endswith("text", F.lit("\r")), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    records = read_records(spark, folder, staging_path, glob).withColumn("text", text)
    headers = stage(records.where("line_no = 1"), f"{staging_path}/headers")
    width = headers.agg(F.max(F.size(F.split("text", ",")))).first()[0] or 1
    names = F.transform("fields", lambda name: F.trim(F.replace(name, F.lit("﻿"), F.lit(""))))
    places = fields_of(headers, width).select("source_file", *[(F.array_position(names, column) - 1).cast("int").alias(f"at_{k}") for k, column in enumerate(columns)])
    rows = fields_of(records.where("line_no > 1 AND text <> ''"), width).join(bounded_broadcast(places), "source_file")
    return rows.select("source_file", "line_no", *[F.get("fields", F.col(f"at_{k}")).alias(column) for k, column in enumerate(columns)])
