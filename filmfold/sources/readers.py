"""Readers for the three film inputs, always with declared schemas.

Declared schemas avoid an inference pass over the data and keep dirty text
columns as text until a cleaning step converts them on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmfold.functions.sql import name
from filmfold.functions.values import bind
from filmfold.sources.scan import csv_records, json_array_objects

RECORD_SCHEMA = T.StructType([
    T.StructField("rec_ord", T.LongType()),
    T.StructField("payload", T.StringType()),
])

METADATA_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]
METADATA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in METADATA_COLUMNS])

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# Text that pandas-style CSV readers treat as missing; Spark would keep it.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "#N/A")


def _reader(spark: SparkSession, schema: T.StructType):
    return spark.read.schema(schema)


_DEDUPE_KEYS = (
    "CASE WHEN size(array_distinct(map_keys(m__))) = size(m__) THEN m__ "
    "ELSE map_from_entries(filter(map_entries(m__), (e__, i__) -> NOT array_contains("
    "slice(map_keys(m__), i__ + 2, greatest(size(m__) - i__ - 1, 0)), e__.key))) END")


def parse_record_sql(payload: str) -> str:
    """SQL: one JSON object parsed into ``map<string, variant>``.

    Keys keep their case and spaces, a JSON null stays a present variant null,
    and a list stays a list. When an object repeats a key the last occurrence
    wins. The parsed map is bound once through a one-element ``transform`` so
    that the optimizer, when it pushes a filter below this projection, copies
    a single parse rather than one per reference.
    """
    return bind(f"from_json({payload}, 'map<string,variant>')", _DEDUPE_KEYS, var="m__")


def parse_record(payload: str = "payload") -> Column:
    """The parsed record of the JSON text column named ``payload``."""
    return F.expr(parse_record_sql(name(payload)))


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read scraped records as ``(rec_ord bigint, rec map<string,variant>)``.

    ``fmt='parquet'`` reads ``(rec_ord, payload)`` rows; ``fmt='jsonl'`` reads
    JSON Lines where each line is a ``{"rec_ord": .., "payload": ..}`` object.
    """
    if fmt == "parquet":
        raw = _reader(spark, RECORD_SCHEMA).parquet(path)
    elif fmt == "jsonl":
        raw = _reader(spark, RECORD_SCHEMA).json(path)
    else:
        raise ValueError(f"unknown record format {fmt!r}")
    return raw.select("rec_ord", parse_record("payload").alias("rec"))


def read_json_array_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one top-level JSON array of objects.

    ``rec_ord`` is ``file_number * 2**32 + position``: files are numbered in
    path order and records keep their position in the array, so ``rec_ord``
    follows the scrape order across files (with gaps). Several tasks share a large file.
    """
    objects = json_array_objects(spark, path)
    # One row per input file, numbered in path order; the join against it is
    # left to adaptive execution, which broadcasts it only once measured.
    files = spark.read.text(path).select(F.col("_metadata.file_path").alias("file")).distinct().select(
        "file", F.row_number().over(Window.orderBy("file")).cast("bigint").alias("file_no"))
    return (objects.join(files, "file")
            .select((F.col("file_no") * F.lit(1 << 32) + F.col("record")).alias("rec_ord"),
                    parse_record("value").alias("rec")))


def read_metadata(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the film metadata with every column as text."""
    if fmt == "parquet":
        return _reader(spark, METADATA_SCHEMA).parquet(path)
    if fmt == "csv":
        return read_text_csv(spark, path, METADATA_SCHEMA)
    raise ValueError(f"unknown metadata format {fmt!r}")


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType,
                  null_tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Read headed CSV files with free text and corrupt rows, all columns text.

    Quoted fields may span lines; several tasks share a large file all the same.
    Columns go by position, and missing ones are NULL. Common missing-value tokens become NULL.
    """
    rows = csv_records(spark, path).filter("record > 0").withColumn("value", F.regexp_replace("value", r"\r$", "")).filter("value <> ''")
    parsed = rows.select(F.from_csv("value", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), {"escape": '"'}).alias("row"))
    return parsed.select([
        F.when(F.col("row")[c].isin(list(null_tokens)), F.lit(None)).otherwise(F.col("row")[c]).alias(c)
        for c in schema.names])


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the ratings log with its declared numeric types."""
    if fmt == "parquet":
        return _reader(spark, RATINGS_SCHEMA).parquet(path)
    if fmt == "csv":
        return read_typed_csv(spark, path, RATINGS_SCHEMA)
    raise ValueError(f"unknown ratings format {fmt!r}")


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a large numeric CSV with a header; splittable across tasks."""
    return (spark.read.schema(schema).option("header", True)
            .option("mode", "FAILFAST").csv(path))
