"""Jobs over the film metadata extract: cleaning, validation and profiles.

Each public function takes ``(spark, data_dir)`` and reads
``movies_metadata`` (all columns text) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.parsing import exact_flag
from filmfold.operators.profile import schema_profile, value_counts
from filmfold.operators.tables import blank_rows, domain_violations
from filmfold.plans import catalog as C

RAW_ID_COLUMNS = ("adult", "id", "imdb_id", "title")
ADULT_FLAGS = ("True", "False")
QUARANTINE_CHECKS = ("adult", "id", "budget", "popularity", "release_date")


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.metadata_rows(spark, data_dir)


def clean_movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult and corrupt rows removed, text converted to numbers and dates."""
    return C.clean_metadata(_metadata(spark, data_dir))


def metadata_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column: non-NULL values, conversion failures, and whether it is clean."""
    return C.metadata_cast_failures(_metadata(spark, data_dir))


def metadata_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing at least one check, with the list of failed checks.

    The clean rows go on to :func:`clean_movie_metadata`; these are kept
    apart for inspection rather than silently dropped.
    """
    raw = _metadata(spark, data_dir)
    conv = C.metadata_conversions()
    failed = {
        "adult": ~F.coalesce(F.col("adult").isin(*ADULT_FLAGS), F.lit(False)),
        **{c: F.col(c).isNotNull() & F.expr(conv[c]).isNull() for c in QUARANTINE_CHECKS if c != "adult"},
    }
    reasons = F.filter(F.array(*[F.when(failed[c], F.lit(c)) for c in QUARANTINE_CHECKS]),
                       lambda r: r.isNotNull())
    return (raw.select(*RAW_ID_COLUMNS, reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def adult_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose adult flag is neither True nor False (NULL included)."""
    return domain_violations(_metadata(spark, data_dir), "adult", ADULT_FLAGS).select(*RAW_ID_COLUMNS)


def adult_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw adult text, exposing corrupt values."""
    return value_counts(_metadata(spark, data_dir), "adult", dropna=True)


def video_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the raw video text among kept rows, NULL included."""
    return value_counts(C.kept_metadata_rows(_metadata(spark, data_dir)), "video", dropna=False)


def video_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised video flag (true only for the exact text True)."""
    kept = C.kept_metadata_rows(_metadata(spark, data_dir))
    return (kept.selectExpr(f"{exact_flag('video')} AS video")
            .groupBy("video").agg(F.count(F.lit(1)).alias("rows")))


def blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose title is missing or the empty string."""
    return blank_rows(_metadata(spark, data_dir), "title").select("id", "imdb_id", "adult")


def metadata_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of each cleaned metadata column."""
    return schema_profile(clean_movie_metadata(spark, data_dir))


def metadata_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMDb ids held by more than one cleaned metadata row."""
    clean = clean_movie_metadata(spark, data_dir)
    return (clean.filter(F.col("imdb_id").isNotNull())
            .groupBy("imdb_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2))


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_DEC = r"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_WHOLE = f"CASE WHEN ({_DEC}) = floor({_DEC}) THEN CAST({_DEC} AS BIGINT) END"

_CLEAN_COLUMNS = {
    "belongs_to_collection": "belongs_to_collection", "budget": _INT.format(c="budget"),
    "genres": "genres", "homepage": "homepage", "id": _INT.format(c="id"), "imdb_id": "imdb_id",
    "original_language": "original_language", "original_title": "original_title",
    "overview": "overview", "popularity": _DEC.format(c="popularity"), "poster_path": "poster_path",
    "production_companies": "production_companies", "production_countries": "production_countries",
    "release_date": _DATE.format(c="release_date"), "revenue": _DEC.format(c="revenue"),
    "runtime": _DEC.format(c="runtime"), "spoken_languages": "spoken_languages", "status": "status",
    "tagline": "tagline", "title": "title", "vote_average": _DEC.format(c="vote_average"),
    "vote_count": _WHOLE.format(c="vote_count"),
}
_CLEAN_TYPES = {"budget": "bigint", "id": "bigint", "popularity": "double", "release_date": "date",
                "revenue": "double", "runtime": "double", "vote_average": "double", "vote_count": "bigint"}

CLEAN_MOVIE_METADATA_SQL = ("SELECT " + ",\n  ".join(f"{e} AS {c}" for c, e in _CLEAN_COLUMNS.items())
                            + "\nFROM movies_metadata WHERE adult = 'False'")

METADATA_CAST_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_CLEAN_COLUMNS[c]}) IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_CLEAN_COLUMNS[c]}) IS NULL) = 0 AS converted "
    f"FROM movies_metadata WHERE adult = 'False'"
    for c in ("budget", "id", "popularity", "release_date"))

METADATA_QUARANTINE_SQL = """
SELECT adult, id, imdb_id, title, reasons FROM (
  SELECT adult, id, imdb_id, title, list_filter([
    CASE WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'adult' END,
    CASE WHEN id IS NOT NULL AND ({id}) IS NULL THEN 'id' END,
    CASE WHEN budget IS NOT NULL AND ({budget}) IS NULL THEN 'budget' END,
    CASE WHEN popularity IS NOT NULL AND ({popularity}) IS NULL THEN 'popularity' END,
    CASE WHEN release_date IS NOT NULL AND ({release_date}) IS NULL THEN 'release_date' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM movies_metadata)
WHERE len(reasons) > 0
""".format(**_CLEAN_COLUMNS)

ADULT_DOMAIN_VIOLATIONS_SQL = """
SELECT adult, id, imdb_id, title FROM movies_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

ADULT_VALUE_COUNTS_SQL = """
SELECT adult, count(*) AS rows FROM movies_metadata WHERE adult IS NOT NULL GROUP BY adult
"""

VIDEO_VALUE_COUNTS_SQL = """
SELECT video, count(*) AS rows FROM movies_metadata WHERE adult = 'False' GROUP BY video
"""

VIDEO_FLAG_COUNTS_SQL = """
SELECT coalesce(video = 'True', false) AS video, count(*) AS rows
FROM movies_metadata WHERE adult = 'False' GROUP BY 1
"""

BLANK_TITLES_SQL = """
SELECT id, imdb_id, adult FROM movies_metadata WHERE title IS NULL OR title = ''
"""

METADATA_DUPLICATE_KEYS_SQL = """
SELECT imdb_id, count(*) AS rows FROM movies_metadata
WHERE adult = 'False' AND imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) >= 2
"""

METADATA_SCHEMA_PROFILE_SQL = (
    f"WITH m AS ({CLEAN_MOVIE_METADATA_SQL})\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, '{_CLEAN_TYPES.get(c, 'string')}' AS data_type, count({c}) AS non_null FROM m"
        for c in _CLEAN_COLUMNS))
