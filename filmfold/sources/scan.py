"""Records of large single files, found by many tasks at once.

Spark can cut a text file anywhere at a separator: a line break for CSV, a closing brace for JSON. Such a
piece is not always a record, since line breaks and braces also stand inside quotes, and objects can be nested.
Whether a piece ends a record depends on what is open before it. Each split of the file is first summed up for both cases,
starting outside or inside of quotes; the sums of the splits before it then tell which one holds. Only
records that span pieces are put together again. Spark's own parsers read the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A split of a file.
_SPLIT = ["file", "block"]


def read_pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Return ``file, block, at, value`` for each piece of text between separators; ``at`` rises within a block."""
    return spark.read.option("lineSep", separator).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")


def _number(pieces: DataFrame) -> DataFrame:
    """Number the record that each piece belongs to, from 0 in each file.

    Takes ``quotes`` of a piece and how its depth changes if it starts outside of quotes (``outside``) or inside
    (``inside``). A record ends with the piece that leaves neither a quote nor an object open.
    Returns ``file, block, at, record`` and whether the piece is ``whole``, a record of its own.
    """
    upto = Window.partitionBy(*_SPLIT).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*_SPLIT).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))

    odd = (F.col("open_after") + F.col("quotes")) % 2 == 1
    pieces = (pieces.withColumn("open_after", total("quotes", upto) % 2)
              .withColumns({"closed": F.when(odd, F.col("inside")).otherwise(F.col("outside")),
                            "opened": F.when(odd, F.col("outside")).otherwise(F.col("inside"))})
              .withColumns({"depth_closed": total("closed", upto), "depth_opened": total("opened", upto)}))
    splits = (pieces.groupBy(*_SPLIT).agg(F.sum("quotes").alias("n"), F.sum("closed").alias("c"), F.sum("opened").alias("o"))
              .withColumn("open", total("n", earlier) % 2)
              .withColumn("depth", total(F.when(F.col("open") == 0, F.col("c")).otherwise(F.col("o")), earlier)).select(*_SPLIT, "open", "depth"))
    depth = F.col("depth") + F.when(F.col("open") == 0, F.col("depth_closed")).otherwise(F.col("depth_opened"))
    ends = (pieces.join(splits, _SPLIT).withColumn("ends", (((F.col("open") + F.col("open_after")) % 2 == 0) & (depth == 0)).cast("int"))
            .select(*_SPLIT, "at", "ends"))
    records = (ends.groupBy(*_SPLIT).agg(F.sum("ends").alias("n")).withColumn("first", total("n", earlier)).select(*_SPLIT, "first"))
    alone = (F.col("ends") == 1) & (F.lag("ends").over(Window.partitionBy(*_SPLIT).orderBy("at")) == 1)
    return (ends.withColumns({"inner": total("ends", before), "whole": F.coalesce(alone, F.lit(False))}).join(records, _SPLIT)
            .select(*_SPLIT, "at", (F.col("first") + F.col("inner")).alias("record"), "whole"))


def _put_together(pieces: DataFrame, separator: str, quotes: Column, outside: Column, inside: Column) -> DataFrame:
    """Return ``file, record, value`` for each record; only records of several pieces are grouped."""
    numbers = _number(pieces.select(*_SPLIT, "at", quotes.cast("bigint").alias("quotes"), outside.cast("bigint").alias("outside"),
                                    inside.cast("bigint").alias("inside")))
    numbered = pieces.join(numbers, [*_SPLIT, "at"])
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = numbered.filter("NOT whole").groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["value"]), separator).alias("value"))
    return numbered.filter("whole").select("file", "record", "value").unionByName(joined)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, record, value`` for each row of CSV files whose quoted fields may hold line breaks.

    Quotes count where a field can begin or end, so one inside an unquoted field, as in ``a 5" disk``, does no harm.
    """
    quotes = F.regexp_count("value", F.lit(r'(?:^|(?<=[",]))"|"(?=[",]|\r?$)'))
    lines = read_pieces(spark, path, "\n")
    return _put_together(lines, "\n", quotes, F.lit(0), F.lit(0))


def json_array_objects(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, record, value`` for each object of files that hold one JSON array of objects each."""
    pieces = read_pieces(spark, path, "}")
    # Between quotes that are not escaped, every other stretch is text.
    stretches = F.split(F.regexp_replace("value", r"\\.", ""), '"', -1)
    quotes = F.size(stretches) - 1
    braces = lambda odd: F.aggregate(F.filter(stretches, lambda _, i: i % 2 == odd), F.lit(0), lambda n, s: n + F.length(s) - F.length(F.replace(s, F.lit("{"), F.lit(""))))
    objects = _put_together(pieces, "}", quotes, braces(0) - (quotes % 2 == 0).cast("int"), braces(1) - (quotes % 2 == 1).cast("int"))
    # What follows the last object is no record.
    return objects.filter(F.contains("value", F.lit("{"))).withColumn("value", F.concat(F.ltrim("value", F.lit(" \t\r\n[,")), F.lit("}")))
