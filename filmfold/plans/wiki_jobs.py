"""Jobs over the scraped film records: cleaning steps and their diagnostics.

Each public function takes ``(spark, data_dir)``, reads ``wiki_movies``
from that folder and returns a DataFrame. Records are parsed once per job
into ``rec map<string, variant>``; everything after is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.parsing import (
    date_form_matches, duration_form_matches, money_form_matches, money_text,
    parse_money, parse_release_date, parse_running_time,
)
from filmfold.functions.sql import col, key
from filmfold.functions.values import comparable_json, flattened_text, is_present_value, list_value, string_value, value_kind
from filmfold.operators import records as R
from filmfold.operators.ordered import with_previous
from filmfold.operators.tables import head_rows, slice_rows, tail_rows
from filmfold.plans import catalog as C
from filmfold.sources.readers import RECORD_SCHEMA

FREE_TEXT_KEYS = (C.BOX_OFFICE_KEY, C.BUDGET_KEY, C.RELEASE_DATE_KEY, C.RUNNING_TIME_KEY)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.wiki_records(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{data_dir}/wiki_movies.parquet")


def _merged(canonical: str) -> str:
    return R.merged_value("rec", C.SYNONYMS[canonical])


def _free_texts(records: DataFrame) -> DataFrame:
    """Per record: flattened Box office, Budget, merged Release date and Running time."""
    return records.selectExpr(
        "rec_ord",
        f"{flattened_text(key('rec', C.BOX_OFFICE_KEY))} AS box_office_text",
        f"{flattened_text(key('rec', C.BUDGET_KEY))} AS budget_text",
        f"{flattened_text(_merged(C.RELEASE_DATE_KEY))} AS release_date_text",
        f"{flattened_text(_merged(C.RUNNING_TIME_KEY))} AS running_time_text")


# --- cleaning -----------------------------------------------------------------

def clean_wiki_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per film id, with parsed money, dates and running times."""
    return C.clean_wiki_films(_records(spark, data_dir)).films


def film_record_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that describe single films (director key, link, no episode count)."""
    return C.film_records(_records(spark, data_dir)).select("rec_ord")


def wiki_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMDb title id of every record's link, NULL when there is none."""
    return C.with_imdb_id(_records(spark, data_dir)).select("rec_ord", "imdb_id")


def wiki_first_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film id: the first record in scrape order and how many records share the id.

    A partial aggregation: each task sends one (min, count) row per id, so
    an id shared by a large share of the records costs no more than others.
    """
    films = C.with_imdb_id(C.film_records(_records(spark, data_dir)))
    return films.groupBy("imdb_id").agg(F.min("rec_ord").alias("rec_ord"),
                                         F.count(F.lit(1)).alias("records"))


def wiki_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records whose link yields no IMDb id, so they can never be matched."""
    films = C.with_imdb_id(C.film_records(_records(spark, data_dir)))
    return (films.filter(F.col("imdb_id").isNull())
            .selectExpr("rec_ord", f"{string_value(key('rec', C.LINK_KEY))} AS imdb_link"))


def alt_title_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and alternate-title key it carries, as a list of titles."""
    entries = R.key_entries(_records(spark, data_dir), C.ALT_TITLE_KEYS, key_col="title_key")
    return entries.selectExpr("rec_ord", "title_key", f"{list_value('value')} AS titles")


def synonym_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which key wins for each canonical field of each record, and its value."""
    resolved = R.synonym_resolution(_records(spark, data_dir), C.SYNONYMS)
    return resolved.selectExpr("rec_ord", "canonical_key", "source_key", f"{list_value('value')} AS `values`")


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How empty each field of the deduplicated films is, and what the 90% rule drops."""
    return C.clean_wiki_films(_records(spark, data_dir)).sparse_fields


def flattened_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text fields (lists joined by a space) ready for parsing, one row per field."""
    texts = _free_texts(_records(spark, data_dir))
    pairs = F.array(
        F.struct(F.lit(C.BOX_OFFICE_KEY).alias("field"), F.col("box_office_text").alias("text")),
        F.struct(F.lit(C.BUDGET_KEY).alias("field"), F.col("budget_text").alias("text")),
        F.struct(F.lit(C.RELEASE_DATE_KEY).alias("field"), F.col("release_date_text").alias("text")),
        F.struct(F.lit(C.RUNNING_TIME_KEY).alias("field"), F.col("running_time_text").alias("text")))
    return (texts.select("rec_ord", F.inline(pairs)).filter(F.col("text").isNotNull()))


def wiki_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office and budget of every record as dollar amounts."""
    texts = _free_texts(_records(spark, data_dir))
    return texts.selectExpr("rec_ord",
                            f"{parse_money('box_office_text')} AS box_office",
                            f"{parse_money('budget_text', strip_citation_marks=True)} AS budget")


def wiki_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date of every record as a calendar date."""
    texts = _free_texts(_records(spark, data_dir))
    return texts.selectExpr("rec_ord", f"{parse_release_date('release_date_text')} AS release_date")


def wiki_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time of every record in minutes."""
    texts = _free_texts(_records(spark, data_dir))
    return texts.selectExpr("rec_ord", f"{parse_running_time('running_time_text')} AS running_time")


# --- diagnostics ---------------------------------------------------------------

def wiki_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of every record with the kind of its JSON value."""
    return R.record_fields(_records(spark, data_dir))


def wiki_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records widened to one text column per distinct key."""
    return R.records_to_table(_records(spark, data_dir))


def wiki_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records carry each distinct key."""
    return R.key_inventory(_records(spark, data_dir))


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text fields holding a list, number, boolean or object instead of text."""
    entries = R.key_entries(_records(spark, data_dir), FREE_TEXT_KEYS, key_col="field")
    kinds = entries.selectExpr("rec_ord", "field", f"{value_kind('value')} AS kind")
    return kinds.filter(~F.col("kind").isin("string", "null"))


def unmatched_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and box-office texts that neither money form matches."""
    texts = _free_texts(_records(spark, data_dir))
    pairs = (f"array(named_struct('field', '{C.BOX_OFFICE_KEY}', 'text', {money_text('box_office_text')}), "
             f"named_struct('field', '{C.BUDGET_KEY}', 'text', "
             f"{money_text('budget_text', strip_citation_marks=True)}))")
    rows = texts.selectExpr("rec_ord", f"inline({pairs})").filter(F.col("text").isNotNull())
    return rows.filter(col(f"NOT {money_form_matches('text', 'word')} AND NOT {money_form_matches('text', 'grouped')}"))


def unmatched_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-date texts that none of the four date forms matches."""
    texts = _free_texts(_records(spark, data_dir)).select(
        "rec_ord", F.col("release_date_text").alias("text")).filter(F.col("text").isNotNull())
    any_form = " OR ".join(date_form_matches("text", f) for f in ("F1", "F2", "F3", "F4"))
    return texts.filter(col(f"NOT ({any_form})"))


def unmatched_duration_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts the duration pattern does not match (they become 0)."""
    texts = _free_texts(_records(spark, data_dir)).select(
        "rec_ord", F.col("running_time_text").alias("text")).filter(F.col("text").isNotNull())
    return texts.filter(col(f"NOT {duration_form_matches('text', 'any')}"))


def money_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many budget and box-office texts each money form matches (one pass)."""
    texts = _free_texts(_records(spark, data_dir))
    fields = ((C.BOX_OFFICE_KEY, "box_office_text"), (C.BUDGET_KEY, "budget_text"))
    aggs, rows = [], []
    for i, (field, column) in enumerate(fields):
        word, grouped = money_form_matches(column, "word"), money_form_matches(column, "grouped")
        aggs += [f"count({column}) AS n{i}", f"count_if({word}) AS w{i}", f"count_if({grouped}) AS g{i}",
                 f"count_if({word} OR {grouped}) AS e{i}",
                 f"count_if({column} IS NOT NULL AND NOT {word} AND NOT {grouped}) AS x{i}"]
        rows.append(f"named_struct('field', '{field}', 'non_null', n{i}, 'word_form', w{i}, "
                    f"'grouped_form', g{i}, 'either', e{i}, 'neither', x{i})")
    return texts.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


def date_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many release-date texts each date form matches."""
    texts = _free_texts(_records(spark, data_dir))
    t = "release_date_text"
    forms = ("F1", "F2", "F3", "F4")
    any_form = " OR ".join(date_form_matches(t, f) for f in forms)
    wide = texts.selectExpr(f"count({t}) AS non_null",
                            *[f"count_if({date_form_matches(t, f)}) AS {f}" for f in forms],
                            f"count_if({any_form}) AS any")
    rows = F.array(*[F.struct(F.lit(f).alias("form"), F.col(f).alias("matches"))
                     for f in (*forms, "any")])
    return wide.select(F.inline(rows), "non_null")


def duration_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many running-time texts the hours form and the minutes form match."""
    texts = _free_texts(_records(spark, data_dir))
    t = "running_time_text"
    forms = ("hours", "minutes", "any")
    wide = texts.selectExpr(f"count({t}) AS non_null",
                            *[f"count_if({duration_form_matches(t, f)}) AS `{f}`" for f in forms])
    rows = F.array(*[F.struct(F.lit(f).alias("form"), F.col(f).alias("matches")) for f in forms])
    return wide.select(F.inline(rows), "non_null")


def rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later scrape of a film page added, removed or changed, one row per field.

    A scrape is compared with the one before it of the same film, after synonyms
    are merged. Missing values and JSON nulls are alike.
    """
    pages = C.with_imdb_id(C.film_records(_records(spark, data_dir))).filter(F.col("imdb_id").isNotNull())
    scrapes = with_previous(pages.select("imdb_id", "rec_ord"), ["imdb_id"], "rec_ord", "previous_rec_ord")
    values = R.merge_synonyms(pages, C.SYNONYMS).selectExpr(
        "rec_ord", f"transform_values(map_filter(rec, (k, v) -> {is_present_value('v')}), (k, v) -> {comparable_json('v')}) AS fields")
    both = (scrapes.filter(F.col("previous_rec_ord").isNotNull()).join(values, "rec_ord")
            .join(values.select(F.col("rec_ord").alias("previous_rec_ord"), F.col("fields").alias("old")), "previous_rec_ord"))
    fields = both.select("rec_ord", "imdb_id", "previous_rec_ord", "fields", "old",
                         F.explode(F.array_union(F.map_keys("fields"), F.map_keys("old"))).alias("field"))
    now, before = F.col("fields")[F.col("field")], F.col("old")[F.col("field")]
    change = F.when(before.isNull(), "added").when(now.isNull(), "removed").when(now != before, "changed")
    return (fields.select("rec_ord", "field", "imdb_id", "previous_rec_ord", change.alias("change"))
            .filter(F.col("change").isNotNull()))


def language_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of whole Language values among kept films; a list is one value."""
    films = C.deduplicated_films(_records(spark, data_dir))
    v = key("rec", "Language")
    values = films.selectExpr(
        f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN CAST(NULL AS BOOLEAN) "
        f"ELSE startswith(schema_of_variant({v}), 'ARRAY') END AS is_list",
        f"{list_value(v)} AS languages")
    return values.groupBy("is_list", "languages").agg(F.count(F.lit(1)).alias("rows"))


def wiki_records_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw records in scrape order."""
    return head_rows(_raw(spark, data_dir), "rec_ord", 5)


def wiki_records_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five raw records in scrape order."""
    return tail_rows(_raw(spark, data_dir), "rec_ord", 5)


def wiki_records_slice(spark: SparkSession, data_dir: str, start: int = 3600, stop: int = 3605) -> DataFrame:
    """Raw records at zero-based positions ``start`` to ``stop - 1`` in scrape order."""
    return slice_rows(_raw(spark, data_dir), "rec_ord", start, stop)


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

def _has(key: str) -> str:
    return f"list_contains(json_keys(payload), '{key}')"


def _kind(path: str) -> str:
    return (f"CASE json_type(payload, {path}) WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' "
            "WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' "
            "ELSE 'number' END")


_FILM_FILTER = (f"({_has('Director')} OR {_has('Directed by')}) AND {_has('imdb_link')} "
                f"AND NOT {_has('No. of episodes')}")
_LINK = "CASE WHEN json_type(payload, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(payload, '$.imdb_link') END"
_IMDB_ID = f"nullif(regexp_extract({_LINK}, 'tt[0-9]{{7}}'), '')"
_FILMS = f"SELECT rec_ord, payload, {_IMDB_ID} AS imdb_id FROM wiki_movies WHERE {_FILM_FILTER}"

FILM_RECORD_FILTER_SQL = f"SELECT rec_ord FROM wiki_movies WHERE {_FILM_FILTER}"

WIKI_IMDB_IDS_SQL = f"SELECT rec_ord, {_IMDB_ID} AS imdb_id FROM wiki_movies"

WIKI_FIRST_PER_FILM_SQL = f"""
WITH f AS ({_FILMS})
SELECT imdb_id, min(rec_ord) AS rec_ord, count(*) AS records FROM f GROUP BY imdb_id
"""

WIKI_MISSING_IDS_SQL = f"""
WITH f AS ({_FILMS})
SELECT rec_ord, {_LINK} AS imdb_link FROM f WHERE imdb_id IS NULL
"""

WIKI_KEY_INVENTORY_SQL = """
SELECT key, count(*) AS records FROM (SELECT unnest(json_keys(payload)) AS key FROM wiki_movies) GROUP BY key
"""

WIKI_RECORD_FIELDS_SQL = f"""
SELECT rec_ord, key, {_kind(chr(39) + '$."' + chr(39) + ' || key || ' + chr(39) + '"' + chr(39))} AS kind
FROM (SELECT rec_ord, payload, unnest(json_keys(payload)) AS key FROM wiki_movies)
"""

NON_STRING_CELLS_SQL = f"""
SELECT rec_ord, field, kind FROM (
  SELECT rec_ord, field, json_type(payload, '$."' || field || '"') AS t,
         {_kind(chr(39) + '$."' + chr(39) + ' || field || ' + chr(39) + '"' + chr(39))} AS kind
  FROM wiki_movies, (VALUES ('Box office'), ('Budget'), ('Release date'), ('Running time')) AS f(field))
WHERE t IS NOT NULL AND t NOT IN ('VARCHAR', 'NULL')
"""

WIKI_RECORDS_HEAD_SQL = "SELECT rec_ord, payload FROM wiki_movies ORDER BY rec_ord LIMIT 5"
WIKI_RECORDS_TAIL_SQL = "SELECT rec_ord, payload FROM wiki_movies ORDER BY rec_ord DESC LIMIT 5"
WIKI_RECORDS_SLICE_SQL = "SELECT rec_ord, payload FROM wiki_movies ORDER BY rec_ord LIMIT 5 OFFSET 3600"


def _path(k: str) -> str:
    return "'$.\"" + k.replace("'", "''") + "\"'"


def _json_list(v: str) -> str:
    """DuckDB: a JSON value as a list of strings (NULL for JSON null)."""
    return (f"CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN NULL "
            f"WHEN json_type({v}) = 'ARRAY' THEN json_extract_string({v}, '$[*]') "
            f"ELSE [json_extract_string({v}, '$')] END")


def _json_flat(v: str) -> str:
    """DuckDB: a JSON string as is, a list joined by one space, else NULL."""
    return (f"CASE json_type({v}) WHEN 'VARCHAR' THEN json_extract_string({v}, '$') "
            f"WHEN 'ARRAY' THEN array_to_string(json_extract_string({v}, '$[*]'), ' ') END")


def _winning(sources) -> tuple[str, str]:
    """DuckDB: (winning key, its JSON value) of the first present source key."""
    key_case = " ".join(f"WHEN {_has(k)} THEN '{k}'" for k in sources)
    value_case = " ".join(f"WHEN {_has(k)} THEN json_extract(payload, {_path(k)})" for k in sources)
    return f"CASE {key_case} END", f"CASE {value_case} END"


ALT_TITLE_ENTRIES_SQL = f"""
SELECT rec_ord, title_key, {_json_list('v')} AS titles FROM (
  SELECT rec_ord, title_key, json_extract(payload, '$."' || title_key || '"') AS v
  FROM wiki_movies, (SELECT unnest({[*C.ALT_TITLE_KEYS]!r}) AS title_key)
  WHERE list_contains(json_keys(payload), title_key))
"""

SYNONYM_MERGE_SQL = "\nUNION ALL\n".join(
    f"SELECT rec_ord, '{canon}' AS canonical_key, {_winning(srcs)[0]} AS source_key, "
    f"{_json_list(_winning(srcs)[1])} AS \"values\" FROM wiki_movies "
    f"WHERE {' OR '.join(_has(k) for k in srcs)}"
    for canon, srcs in C.SYNONYMS.items())

FLATTENED_FREE_TEXT_SQL = f"""
SELECT rec_ord, field, text FROM (
  SELECT rec_ord, 'Box office' AS field, {_json_flat("json_extract(payload, '$.\"Box office\"')")} AS text FROM wiki_movies
  UNION ALL SELECT rec_ord, 'Budget', {_json_flat("json_extract(payload, '$.\"Budget\"')")} FROM wiki_movies
  UNION ALL SELECT rec_ord, 'Release date', {_json_flat(_winning(C.SYNONYMS['Release date'])[1])} FROM wiki_movies
  UNION ALL SELECT rec_ord, 'Running time', {_json_flat(_winning(C.SYNONYMS['Running time'])[1])} FROM wiki_movies)
WHERE text IS NOT NULL
"""

FIRST_FILM_PAGES_SQL = f"""
SELECT * FROM ({_FILMS}) QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY rec_ord) = 1
"""

LANGUAGE_LIST_COUNTS_SQL = f"""
WITH f AS ({FIRST_FILM_PAGES_SQL}), v AS (SELECT json_extract(payload, '$."Language"') AS j FROM f)
SELECT CASE WHEN j IS NULL OR json_type(j) = 'NULL' THEN NULL ELSE json_type(j) = 'ARRAY' END AS is_list,
       {_json_list('j')} AS languages, count(*) AS rows
FROM v GROUP BY ALL
"""


# DuckDB's regular expressions are RE2: ``\s`` does not include U+00A0, so
# white space is spelled out; there is no lookahead, so the money grammar has
# no SQL here.
_WS = r"[\s\x{00A0}]"
_RE2_HOURS = rf"(\d+){_WS}*ho?u?r?s?{_WS}*(\d*)"
_RE2_MINUTES = rf"(\d+){_WS}*m"
_RE2_DURATION = f"{_RE2_HOURS}|{_RE2_MINUTES}"
_RE2_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_RE2_DATE_FORMS = {
    "F1": rf"{_RE2_MONTHS}{_WS}[123]\d,{_WS}\d{{4}}",
    "F2": r"\d{4}.[01]\d.[123]\d",
    "F3": rf"{_RE2_MONTHS}{_WS}\d{{4}}",
    "F4": r"\d{4}",
}
_RE2_DATE_ANY = "|".join(_RE2_DATE_FORMS.values())
_RUNNING_TEXT = _json_flat(_winning(C.SYNONYMS["Running time"])[1])
_RELEASE_TEXT = _json_flat(_winning(C.SYNONYMS["Release date"])[1])

WIKI_RUNNING_TIMES_SQL = f"""
WITH t AS (SELECT rec_ord, {_RUNNING_TEXT} AS s FROM wiki_movies),
g AS (SELECT rec_ord, s, regexp_extract(s, '{_RE2_DURATION}', ['h', 'mi', 'm']) AS x FROM t)
SELECT rec_ord,
       CASE WHEN s IS NULL THEN NULL
            WHEN NOT regexp_matches(s, '{_RE2_DURATION}') THEN CAST(0 AS DOUBLE)
            WHEN coalesce(TRY_CAST(x.m AS DOUBLE), 0) <> 0 THEN TRY_CAST(x.m AS DOUBLE)
            ELSE 60 * coalesce(TRY_CAST(x.h AS DOUBLE), 0) + coalesce(TRY_CAST(x.mi AS DOUBLE), 0) END
         AS running_time
FROM g
"""

UNMATCHED_DURATION_TEXT_SQL = f"""
SELECT rec_ord, s AS text FROM (SELECT rec_ord, {_RUNNING_TEXT} AS s FROM wiki_movies)
WHERE s IS NOT NULL AND NOT regexp_matches(s, '{_RE2_DURATION}')
"""

DURATION_PATTERN_COVERAGE_SQL = f"""
WITH t AS (SELECT {_RUNNING_TEXT} AS s FROM wiki_movies)
SELECT 'hours' AS form, count(*) FILTER (WHERE regexp_matches(s, '{_RE2_HOURS}')) AS matches,
       count(s) AS non_null FROM t
UNION ALL SELECT 'minutes', count(*) FILTER (WHERE regexp_matches(s, '{_RE2_MINUTES}')), count(s) FROM t
UNION ALL SELECT 'any', count(*) FILTER (WHERE regexp_matches(s, '{_RE2_DURATION}')), count(s) FROM t
"""

WIKI_RELEASE_DATES_SQL = f"""
WITH t AS (SELECT rec_ord, {_RELEASE_TEXT} AS s FROM wiki_movies),
k AS (SELECT rec_ord, nullif(regexp_extract(s, '{_RE2_DATE_ANY}'), '') AS tok FROM t),
n AS (SELECT rec_ord, tok, regexp_replace(tok, '{_WS}', ' ', 'g') AS sp FROM k)
SELECT rec_ord,
       CASE WHEN tok IS NULL THEN NULL
            WHEN regexp_full_match(tok, '{_RE2_DATE_FORMS["F1"]}') THEN CAST(try_strptime(sp, '%B %d, %Y') AS DATE)
            WHEN regexp_full_match(tok, '{_RE2_DATE_FORMS["F2"]}')
              THEN CAST(try_strptime(substr(tok, 1, 4) || '-' || substr(tok, 6, 2) || '-' || substr(tok, 9, 2),
                                     '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(tok, '{_RE2_DATE_FORMS["F3"]}') THEN CAST(try_strptime(sp, '%B %Y') AS DATE)
            ELSE CAST(try_strptime(tok, '%Y') AS DATE) END AS release_date
FROM n
"""

UNMATCHED_DATE_TEXT_SQL = f"""
SELECT rec_ord, s AS text FROM (SELECT rec_ord, {_RELEASE_TEXT} AS s FROM wiki_movies)
WHERE s IS NOT NULL AND NOT regexp_matches(s, '{_RE2_DATE_ANY}')
"""

DATE_PATTERN_COVERAGE_SQL = (
    f"WITH t AS (SELECT {_RELEASE_TEXT} AS s FROM wiki_movies)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{form}' AS form, count(*) FILTER (WHERE regexp_matches(s, '{pattern}')) AS matches, "
        f"count(s) AS non_null FROM t"
        for form, pattern in [*_RE2_DATE_FORMS.items(), ("any", _RE2_DATE_ANY)]))
