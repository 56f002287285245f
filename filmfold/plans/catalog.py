"""The film catalogue pipeline: clean, reconcile and enrich.

Steps, in order:

1. :func:`clean_wiki_films` - scraped records -> one typed row per film id.
2. :func:`clean_metadata` - metadata text -> typed rows, adult and corrupt rows removed.
3. :func:`build_movies` - both sources -> the 31-column ``movies`` table.
4. :func:`movies_with_ratings` - ``movies`` plus its count of ratings per level.

The key lists and rename rules below are the configuration of the catalogue
job; the operators they feed are generic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmfold.functions.parsing import (
    date_from_token, date_token, decimal_or_null, duration_token, epoch_seconds_to_ntz, imdb_id,
    integer_or_null, iso_date_or_null, minutes_from_token, money_text, money_token, money_value,
    whole_number_or_null,
)
from filmfold.functions.sql import col, key, name
from filmfold.functions.values import bind, flattened_text, is_present_value, list_value, string_value
from filmfold.operators.aggregate import RATING_LEVELS, level_column, pivot_counts
from filmfold.operators.reconcile import attach_counts, merge_sources, zero_fallback_sql
from filmfold.operators.records import filter_by_keys, fold_keys, merge_synonyms, merged_value
from filmfold.operators.tables import convert_columns, dedupe_first, drop_implausible
from filmfold.sources.readers import read_metadata, read_ratings, read_records

# --- configuration -----------------------------------------------------------

# A film page has a director key and an IMDb link; a series page has an
# episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# The twenty alternate-title keys, folded into one "alt_titles" field.
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
)
ALT_TITLES = "alt_titles"

# Synonymous keys per canonical key, highest priority first; the canonical
# key itself has the lowest priority. A present key wins even when its value
# is JSON null.
SYNONYMS: dict[str, tuple[str, ...]] = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "Release date": ("Released", "Release Date", "Original release", "Release date"),
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Producer(s)": ("Producer", "Produced by", "Producer(s)"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies ", "Production company(s)"),
    "Country": ("Country of origin", "Country"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Running time": ("Length", "Running time"),
}

# Merged keys carried as lists, with their output column names, in order.
LIST_FIELDS = (
    ("Country", "country"), ("Distributor", "distributor"), ("Producer(s)", "producers"),
    ("Director", "director"), ("Starring", "starring"), ("Cinematography", "cinematography"),
    ("Editor(s)", "editors"), ("Writer(s)", "writers"), ("Composer(s)", "composers"),
    ("Based on", "based_on"), ("Language", "language"),
    ("Production company(s)", "production_companies"),
)

# Free-text fields parsed into numbers and dates.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
RELEASE_DATE_KEY = "Release date"
RUNNING_TIME_KEY = "Running time"

# A field at least this share NULL in the deduplicated films is dropped.
SPARSE_NULL_RATIO = 0.9

WIKI_FILM_COLUMNS = (
    "imdb_id", "rec_ord", "url", "imdb_link", "title", "box_office", "budget", "release_date",
    "running_time", *[out for _, out in LIST_FIELDS],
)

# Metadata text columns converted to numbers and dates, by rule.
METADATA_INTEGER = ("budget", "id")
METADATA_DECIMAL = ("revenue", "runtime", "popularity", "vote_average")
METADATA_WHOLE = ("vote_count",)
METADATA_DATE = ("release_date",)

MOVIES_COLUMNS = (
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
)

# A wiki page released after this date matched to a metadata row released
# before the second date describes a different film.
IMPLAUSIBLE_WIKI_AFTER = "1996-01-01"
IMPLAUSIBLE_KAGGLE_BEFORE = "1965-01-01"

RATING_COUNT_COLUMNS = tuple(level_column("rating_", lv) for lv in RATING_LEVELS)


# --- inputs --------------------------------------------------------------------

def wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, f"{data_dir}/wiki_movies.parquet")


def metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_metadata(spark, f"{data_dir}/movies_metadata.parquet")


def ratings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, f"{data_dir}/ratings.parquet")


# --- wiki ----------------------------------------------------------------------

def film_records(records: DataFrame) -> DataFrame:
    """Records describing single films: a director key, a link, no episode count."""
    return filter_by_keys(records, any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,), none_of=(SERIES_KEY,))


def with_imdb_id(records: DataFrame) -> DataFrame:
    """Add ``imdb_id``: the title id in the record's link, when the link is text."""
    link = key("rec", LINK_KEY)
    return records.withColumn("imdb_id", col(bind(link, imdb_id(string_value("v__")))))


def normalize_record_keys(records: DataFrame) -> DataFrame:
    """Fold alternate titles, then resolve synonyms onto canonical keys."""
    return merge_synonyms(fold_keys(records, ALT_TITLE_KEYS, ALT_TITLES), SYNONYMS)


def first_per_film(records: DataFrame) -> DataFrame:
    """First record per ``imdb_id`` in scrape order (records without an id: one group)."""
    return dedupe_first(records, ["imdb_id"], "rec_ord")


def deduplicated_films(records: DataFrame) -> DataFrame:
    """Film records with their ``imdb_id``, first per film (keys as scraped).

    The link is not a synonym, so deduplication does not depend on the key
    rewrite; typed columns read each canonical field straight from its
    synonyms (:func:`field`), and only the sparsity report rewrites the map,
    after deduplication has cut the rows.
    """
    return first_per_film(with_imdb_id(film_records(records)))


def field(canonical: str, rec: str = "rec") -> str:
    """SQL: the value of a field after synonym resolution, read from the raw record."""
    if canonical in SYNONYMS:
        return merged_value(rec, SYNONYMS[canonical])
    return key(rec, canonical)


def film_free_text(films: DataFrame) -> DataFrame:
    """The four free-text fields of film records, flattened and ready for parsing."""
    return films.selectExpr(*[f"{flattened_text(field(k))} AS {out}" for k, out in (
        (BOX_OFFICE_KEY, "box_office"), (BUDGET_KEY, "budget"), (RELEASE_DATE_KEY, "release_date"), (RUNNING_TIME_KEY, "running_time"))])


def film_fields(films: DataFrame) -> DataFrame:
    """The fields of film records that the typed columns need, synonyms resolved, free text flattened."""
    return films.selectExpr(
        "imdb_id", "rec_ord",
        f"{string_value(field('url'))} AS url",
        f"{string_value(field(LINK_KEY))} AS imdb_link",
        f"{string_value(field('title'))} AS title",
        f"{flattened_text(field(BOX_OFFICE_KEY))} AS box_office_text",
        f"{flattened_text(field(BUDGET_KEY))} AS budget_text",
        f"{flattened_text(field(RELEASE_DATE_KEY))} AS release_date_text",
        f"{flattened_text(field(RUNNING_TIME_KEY))} AS running_time_text",
        *[f"{list_value(field(k))} AS {name(out)}" for k, out in LIST_FIELDS])


def typed_film_columns(texts: DataFrame) -> DataFrame:
    """Turn the free text of :func:`film_fields` into amounts, dates and minutes.

    Free text is matched, then converted, each in its own projection, so
    every regular expression runs once per row and the generated code of
    each step stays small.
    """
    lists = [out for _, out in LIST_FIELDS]
    tokens = texts.selectExpr(
        "imdb_id", "rec_ord", "url", "imdb_link", "title", "running_time_text",
        f"{money_token(money_text('box_office_text'))} AS box_office_token",
        f"{money_token(money_text('budget_text', strip_citation_marks=True))} AS budget_token",
        f"{date_token('release_date_text')} AS release_date_token",
        f"{duration_token('running_time_text')} AS running_time_token",
        *lists)
    return tokens.selectExpr(
        "imdb_id", "rec_ord", "url", "imdb_link", "title",
        f"{money_value('box_office_token')} AS box_office",
        f"{money_value('budget_token')} AS budget",
        f"{date_from_token('release_date_token')} AS release_date",
        f"{minutes_from_token('running_time_text', 'running_time_token')} AS running_time",
        *lists)


def sparse_field_report(films: DataFrame, ratio: float = SPARSE_NULL_RATIO) -> DataFrame:
    """How empty each field of the deduplicated films is, and what the rule drops.

    One row per field present in at least one record (keys merged and
    alternate titles folded), plus ``imdb_id``. ``kept`` is true when the
    NULL count is below ``ratio`` times the number of records. One pass:
    every record contributes its fields plus a marker row, all counted by a
    partial aggregation; the record count is read back from the marker over
    the small per-field result.
    """
    entries = (f"concat(transform(map_entries(rec), e__ -> named_struct('field', e__.key, "
               f"'filled', {is_present_value('e__.value')})), "
               f"array(named_struct('field', CAST(NULL AS STRING), 'filled', true), "
               f"named_struct('field', 'imdb_id', 'filled', imdb_id IS NOT NULL)))")
    counts = (normalize_record_keys(films).selectExpr(f"inline({entries})")
              .groupBy("field").agg(F.count(F.lit(1)).alias("seen"), F.count_if("filled").alias("filled")))
    rows = F.max(F.when(F.col("field").isNull(), F.col("seen"))).over(Window.partitionBy())
    return (counts.withColumn("rows", rows).filter(F.col("field").isNotNull())
            .select("field", (F.col("rows") - F.col("filled")).cast("bigint").alias("null_count"),
                    F.col("rows").cast("bigint").alias("rows"))
            .withColumn("kept", F.col("null_count") < F.col("rows") * F.lit(ratio)))


class WikiFilms:
    """Cleaned films and the sparse-field report of the same pages.

    Both are lazy DataFrames; the report is only built when asked for. The films
    keep just the fields they need before pages are deduplicated, so whole
    records are not shuffled for them.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages

    @cached_property
    def deduplicated(self) -> DataFrame:
        return first_per_film(self.pages)

    @cached_property
    def films(self) -> DataFrame:
        return typed_film_columns(first_per_film(film_fields(self.pages)))

    @cached_property
    def sparse_fields(self) -> DataFrame:
        return sparse_field_report(self.deduplicated)


def clean_wiki_films(records: DataFrame) -> WikiFilms:
    """Raw scraped records -> one typed row per film id.

    The film filter runs before deduplication, so a series page never hides
    a film page with the same id. The output columns are fixed: fields the
    sparsity rule would drop are reported, never removed from this table.
    """
    return WikiFilms(with_imdb_id(film_records(records)))


# --- metadata ------------------------------------------------------------------

def metadata_conversions() -> dict[str, str]:
    """SQL of each converted metadata column; text breaking its rule gives NULL."""
    conv: dict[str, str] = {}
    for c in METADATA_INTEGER:
        conv[c] = integer_or_null(name(c))
    for c in METADATA_DECIMAL:
        conv[c] = decimal_or_null(name(c))
    for c in METADATA_WHOLE:
        conv[c] = whole_number_or_null(name(c))
    for c in METADATA_DATE:
        conv[c] = iso_date_or_null(name(c))
    return conv


def kept_metadata_rows(metadata: DataFrame) -> DataFrame:
    """Rows whose ``adult`` flag is exactly the text ``False``."""
    return metadata.filter(F.col("adult") == F.lit("False"))


def clean_metadata(metadata: DataFrame, on_error: str = "null") -> DataFrame:
    """Filter adult and corrupt rows, drop the flags, convert text to types.

    By default conversions never fail: text that does not follow its rule
    becomes NULL (see :func:`metadata_cast_failures` for the counts);
    ``on_error='skip'`` leaves a column with failures as text and
    ``on_error='raise'`` fails the job. Zeros stay zeros.
    """
    kept = kept_metadata_rows(metadata).drop("adult", "video")
    return convert_columns(kept, metadata_conversions(), on_error)


def metadata_cast_failures(metadata: DataFrame, columns=("budget", "id", "popularity", "release_date")) -> DataFrame:
    """Per column: non-NULL values and how many fail to convert."""
    conv = metadata_conversions()
    kept = kept_metadata_rows(metadata)
    aggs = []
    for c in columns:
        aggs += [F.count(F.col(c)).alias(f"n_{c}"),
                 F.count_if(F.col(c).isNotNull() & col(conv[c]).isNull()).alias(f"f_{c}")]
    wide = kept.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("non_null"),
                              F.col(f"f_{c}").alias("failures")) for c in columns])
    return (wide.select(F.inline(rows))
            .withColumn("converted", F.col("failures") == 0))


def wiki_text_failures(wiki: WikiFilms) -> DataFrame:
    """Per parsed wiki field: texts checked and how many gave no value."""
    parsed = {"box_office": money_value(money_token(money_text("box_office"))),
              "budget": money_value(money_token(money_text("budget", strip_citation_marks=True))),
              "release_date": date_from_token(date_token("release_date")), "running_time": duration_token("running_time")}
    texts = film_free_text(wiki.deduplicated).selectExpr(*parsed, *[f"{c} IS NOT NULL AND {p} IS NULL AS failed_{c}" for c, p in parsed.items()])
    wide = texts.agg(*[x for c in parsed for x in (F.count(c).alias(c), F.count_if(f"failed_{c}").alias(f"failed_{c}"))])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"),
                                                   F.col(f"failed_{c}").alias("failures")) for c in parsed])))


def cleaning_report(wiki: WikiFilms, metadata: DataFrame) -> DataFrame:
    """What cleaning both sources loses, one row per loss.

    ``conversion`` rows count, for each converted column, the texts checked and
    those that gave no value; ``dropped_field`` rows name the wiki fields that
    are too sparse to keep, with their records and how many lack the field.
    """
    schema = "'conversion' AS kind", "{} AS source", "column_name AS name", "non_null AS checked", "failures AS failed"
    of_metadata = metadata_cast_failures(metadata, tuple(metadata_conversions()))
    of_wiki = wiki_text_failures(wiki)
    dropped = wiki.sparse_fields.filter("NOT kept").selectExpr(
        "'dropped_field' AS kind", "'wiki' AS source", "field AS name", "rows AS checked", "null_count AS failed")
    return (of_metadata.selectExpr(*(x.format("'metadata'") for x in schema))
            .unionByName(of_wiki.selectExpr(*(x.format("'wiki'") for x in schema))).unionByName(dropped))


# --- reconciliation ----------------------------------------------------------------

def matched_pairs(wiki_films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join of cleaned films and metadata on equal non-NULL ``imdb_id``."""
    return merge_sources(wiki_films, metadata, "imdb_id", suffixes=("_wiki", "_kaggle"))


def implausible() -> Column:
    """Wiki date after the first bound and metadata date before the second."""
    return ((F.col("release_date_wiki") > F.lit(IMPLAUSIBLE_WIKI_AFTER).cast("date"))
            & (F.col("release_date_kaggle") < F.lit(IMPLAUSIBLE_KAGGLE_BEFORE).cast("date")))


def build_movies(wiki_films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Reconcile cleaned films and cleaned metadata into the ``movies`` table.

    Metadata wins; a metadata runtime, budget or revenue of exactly 0 takes
    the wiki value instead (even a NULL one). Pairs whose dates show two
    different films are dropped; a NULL date keeps the pair.
    """
    pairs = drop_implausible(matched_pairs(wiki_films, metadata), implausible())
    return pairs.selectExpr(
        "imdb_id", "id AS kaggle_id", "title_kaggle AS title", "original_title", "tagline",
        "belongs_to_collection", "url AS wikipedia_url", "imdb_link",
        f"{zero_fallback_sql('runtime', 'running_time')} AS runtime",
        f"{zero_fallback_sql('CAST(budget_kaggle AS DOUBLE)', 'budget_wiki')} AS budget",
        f"{zero_fallback_sql('revenue', 'box_office')} AS revenue",
        "release_date_kaggle AS release_date",
        "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
        "spoken_languages", "country", "production_companies_kaggle AS production_companies",
        "production_countries", "distributor", "producers", "director", "starring",
        "cinematography", "editors", "writers", "composers", "based_on")


def rating_level_counts(ratings: DataFrame, empty_as_null: bool = True) -> DataFrame:
    """One row per rated film with a count per rating level."""
    return pivot_counts(ratings, "movieId", "rating", RATING_LEVELS, "rating_", empty_as_null)


def movies_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every movie with its number of ratings at each level, 0 when none.

    Ratings are aggregated to one row per film before the join, so the join
    sees one small row per film instead of the whole log.
    """
    counts = rating_level_counts(ratings, empty_as_null=False)
    return attach_counts(movies, counts, "kaggle_id", "movieId", RATING_COUNT_COLUMNS)


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with Unix seconds turned into zone-less UTC date-times."""
    return ratings.withColumn("timestamp", col(epoch_seconds_to_ntz(name("timestamp"))))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest, and of equally late ones the highest.

    Rows without a value don't count, and a missing time counts as earliest. The
    result of parts can be passed in again with further rows, in any order.
    """
    latest = F.max(F.struct("timestamp", "rating")).alias("latest")
    return (ratings.filter(F.col("rating").isNotNull()).groupBy("userId", "movieId").agg(latest)
            .select("userId", "movieId", "latest.rating", "latest.timestamp"))


# --- whole catalogue --------------------------------------------------------------

@dataclass
class Catalog:
    wiki: WikiFilms
    metadata: DataFrame
    movies: DataFrame


def build_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    wiki = clean_wiki_films(wiki_records(spark, data_dir))
    meta = clean_metadata(metadata_rows(spark, data_dir))
    return Catalog(wiki=wiki, metadata=meta, movies=build_movies(wiki.films, meta))
