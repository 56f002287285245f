"""Record, table and profile operators on small rows built here."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from filmfold.operators import records as R
from filmfold.operators.reconcile import merge_sources, zero_fallback
from filmfold.operators.tables import dedupe_first, drop_implausible, slice_rows, tail_rows
from filmfold.plans import catalog as C
from filmfold.sources.readers import parse_record


def _records(spark, objs):
    rows = [(i, o if isinstance(o, str) else json.dumps(o)) for i, o in objs]
    return spark.createDataFrame(rows, "rec_ord bigint, payload string").select(
        "rec_ord", parse_record("payload").alias("rec"))


def test_film_filter_uses_presence_only(spark):
    recs = _records(spark, [
        (1, {"Director": None, "imdb_link": "x"}),
        (2, {"Directed by": "A", "imdb_link": "x", "No. of episodes": None}),
        (3, {"director": "A", "imdb_link": "x"}),
        (4, {"Directed by": "A"}),
        (5, {"Directed by": "A", "imdb_link": None}),
    ])
    assert sorted(r.rec_ord for r in C.film_records(recs).collect()) == [1, 5]


def test_repeated_key_keeps_last_value(spark):
    recs = _records(spark, [(1, '{"a": 1, "b": "x", "a": "last"}')])
    fields = {r.key: r.kind for r in R.record_fields(recs).collect()}
    assert fields == {"a": "string", "b": "string"}
    assert recs.select(F.col("rec")["a"].cast("string")).first()[0] == "last"


def test_value_kinds(spark):
    recs = _records(spark, [(1, {"s": "x", "l": ["a"], "n": 1, "f": 1.5, "b": True, "o": {"k": 1}, "z": None})])
    kinds = {r.key: r.kind for r in R.record_fields(recs).collect()}
    assert kinds == {"s": "string", "l": "list", "n": "number", "f": "number", "b": "boolean",
                     "o": "object", "z": "null"}


def test_synonym_precedence(spark):
    recs = _records(spark, [
        (1, {"Screenplay by": "A", "Story by": "B", "Writer(s)": "C"}),
        (2, {"Released": "A", "Release Date": "B", "Original release": "C"}),
        (3, {"Director": "A", "Directed by": None}),
    ])
    got = {(r.rec_ord, r.canonical_key): (r.source_key, r.value.toJson() if r.value is not None else None)
           for r in R.synonym_resolution(recs, C.SYNONYMS).collect()}
    assert got[(1, "Writer(s)")] == ("Story by", '"B"')
    assert got[(2, "Release date")] == ("Released", '"A"')
    assert got[(3, "Director")] == ("Directed by", "null")
    merged = C.normalize_record_keys(recs)
    keys = {r.rec_ord: sorted(r.keys) for r in merged.select("rec_ord", F.map_keys("rec").alias("keys")).collect()}
    assert keys == {1: ["Writer(s)"], 2: ["Release date"], 3: ["Director"]}


def test_alt_titles_fold_into_one_field(spark):
    recs = _records(spark, [(1, {"French": "A", "Hangul": "B", "title": "T"}), (2, {"title": "U"})])
    folded = R.fold_keys(recs, C.ALT_TITLE_KEYS, "alt_titles")
    keys = {r.rec_ord: sorted(r.k) for r in folded.select("rec_ord", F.map_keys("rec").alias("k")).collect()}
    assert keys == {1: ["alt_titles", "title"], 2: ["title"]}
    alt = folded.filter("rec_ord = 1").select(F.to_json(F.col("rec")["alt_titles"])).first()[0]
    assert json.loads(alt) == {"French": "A", "Hangul": "B"}


def test_dedupe_keeps_first_and_groups_nulls(spark):
    df = spark.createDataFrame([("a", 7), ("a", 2), (None, 5), (None, 3), ("b", 1)], "k string, o bigint")
    got = {(r.k, r.o) for r in dedupe_first(df, ["k"], "o").collect()}
    assert got == {("a", 2), (None, 3), ("b", 1)}


def test_sparse_rule_drops_exactly_ninety_percent(spark):
    objs = [(i, {"Directed by": "D", "imdb_link": f"tt{i:07d}", "x": "v" if i < 1 else None,
                 "y": "v" if i < 2 else None}) for i in range(10)]
    report = {r.field: (r.null_count, r.kept) for r in C.clean_wiki_films(_records(spark, objs)).sparse_fields.collect()}
    assert report["x"] == (9, False)
    assert report["y"] == (8, True)


def test_implausible_filter_keeps_null_dates(spark):
    rows = [("2006-12-08", "1953-08-05"), ("1996-01-01", "1953-08-05"), (None, "1953-08-05")]
    df = spark.createDataFrame(rows, "w string, k string").select(
        F.col("w").cast("date").alias("release_date_wiki"), F.col("k").cast("date").alias("release_date_kaggle"))
    kept = drop_implausible(df, C.implausible()).collect()
    assert len(kept) == 2


def test_zero_fallback(spark):
    df = spark.createDataFrame([(0.0, 5.0), (3.0, 5.0), (None, 5.0), (0.0, None)], "p double, s double")
    got = [r[0] for r in df.select(zero_fallback(F.col("p"), F.col("s"))).collect()]
    assert got == [5.0, 3.0, None, None]


def test_merge_sources_suffixes_and_null_keys(spark):
    left = spark.createDataFrame([("k1", "a"), (None, "b")], "id string, title string")
    right = spark.createDataFrame([("k1", "x"), ("k1", "y"), (None, "z")], "id string, title string")
    got = merge_sources(left, right, "id")
    assert sorted(got.columns) == ["id", "title_kaggle", "title_wiki"]
    assert sorted((r.title_wiki, r.title_kaggle) for r in got.collect()) == [("a", "x"), ("a", "y")]
    assert merge_sources(left, right, "id", null_safe=True).count() == 3


def test_head_tail_slice(spark):
    df = spark.range(100).withColumnRenamed("id", "o")
    assert [r.o for r in tail_rows(df, "o", 3).collect()] == [97, 98, 99]
    assert sorted(r.o for r in slice_rows(df, "o", 10, 15).collect()) == [10, 11, 12, 13, 14]
    assert slice_rows(df, "o", 200, 205).count() == 0


def test_slices_anywhere_equal_a_full_sort(spark):
    values = [None, None, None, *range(0, 900, 3), *range(400, 500)]
    df = spark.createDataFrame([(x,) for x in values], "o int").repartition(5)
    everything = sorted(values, key=lambda x: -1 if x is None else x)
    for start, stop in [(0, 2), (2, 5), (0, 403), (150, 260), (398, 500), (403, 404), (7, 7)]:
        assert [r.o for r in slice_rows(df, "o", start, stop).collect()] == everything[start:stop]


def test_a_deep_slice_reads_only_its_ranges(spark, scratch_dir):
    spark.range(1_000_000).write.parquet(f"{scratch_dir}/rows")
    deep = slice_rows(spark.read.parquet(f"{scratch_dir}/rows"), "id", 999_990, 999_995)
    assert [r.id for r in deep.collect()] == list(range(999_990, 999_995))
    bound = re.search(r"PushedFilters: .*GreaterThanOrEqual\(id,(\d+)\)", deep._jdf.queryExecution().toString())
    assert int(bound[1]) > 600_000


def test_drop_sparse_columns_threshold_and_protection(spark):
    from filmfold.operators.tables import drop_sparse_columns
    rows = [(i, "x" if i < 1 else None, "y" if i < 2 else None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "id bigint, nine string, eight string, empty string")
    assert drop_sparse_columns(df).columns == ["id", "eight"]
    assert drop_sparse_columns(df, protect=("empty",)).columns == ["id", "eight", "empty"]


def test_convert_columns_error_modes(spark):
    from filmfold.functions.parsing import integer_or_null
    from filmfold.operators.tables import convert_columns
    df = spark.createDataFrame([("1", "2"), ("x", "3")], "a string, b string")
    conv = {"a": integer_or_null("a"), "b": integer_or_null("b")}
    assert [tuple(r) for r in convert_columns(df, conv).collect()] == [(1, 2), (None, 3)]
    skipped = convert_columns(df, conv, on_error="skip")
    assert dict(skipped.dtypes) == {"a": "string", "b": "bigint"}
    with pytest.raises(ValueError, match="'a': 1"):
        convert_columns(df, conv, on_error="raise")


def test_row_and_column_steps(spark):
    from filmfold.operators import tables as T
    from filmfold.operators.reconcile import fill_from_secondary
    df = spark.createDataFrame([("False", "", 0.0, 5.0, None), ("True", "t", 3.0, 5.0, 1), (None, None, None, 5.0, 2),
                                ("false", "u", 0.0, None, 3)], "adult string, title string, p double, s double, n bigint")
    assert T.domain_violations(df, "adult", ["True", "False"]).count() == 2
    assert T.blank_rows(df, "title").count() == 2
    assert T.filter_equals(df, "adult", "False").count() == 1
    assert T.filter_nulls(df, "n", keep="missing").count() == 1
    assert T.filter_range(df, "n", hi=3).count() == 2
    assert T.column_mismatches(df, "p", "s").count() == 4
    filled = fill_from_secondary(df, [("p", "s")])
    assert [r.p for r in filled.collect()] == [5.0, 3.0, None, None] and "s" not in filled.columns
    assert [r.n for r in T.fill_nulls(df, 0, ["n"]).collect()] == [0, 1, 2, 3]
    assert T.prefix_columns(df.select("p", "s"), "rating_", exclude=("p",)).columns == ["p", "rating_s"]
    assert T.rename_columns(df, {"n": "count"}).columns[-1] == "count"
    assert T.select_columns(df, ["n", "adult"]).columns == ["n", "adult"]
    with pytest.raises(ValueError):
        T.drop_columns(df, ["missing"])


def test_estimated_raters_stay_within_five_percent(spark, sf001):
    from filmfold.plans.rating_jobs import approx_distinct_raters_per_movie
    exact = spark.read.parquet(f"{sf001}/ratings.parquet").groupBy("movieId").agg(F.count_distinct("userId").alias("n"))
    both = approx_distinct_raters_per_movie(spark, sf001).join(exact, "movieId")
    assert both.count() == exact.count() and both.filter("abs(raters - n) > 0.05 * n").count() == 0
