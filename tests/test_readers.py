"""Readers: JSON-array record files, dirty CSV text, typed CSV."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from filmfold.sources.readers import (
    METADATA_SCHEMA, RATINGS_SCHEMA, read_json_array_records, read_metadata, read_ratings,
)


def test_json_array_files_keep_order_and_nulls(spark, scratch_dir):
    folder = f"{scratch_dir}/pages"
    os.makedirs(folder)
    first = [{"title": "A", "Director": None}, {"title": "B", "Budget": ["$1 million", "[2]"]}]
    second = [{"title": "C", "Released": "1990"}]
    with open(f"{folder}/part-0.json", "w") as f:
        json.dump(first, f)
    with open(f"{folder}/part-1.json", "w") as f:
        json.dump(second, f)
    recs = read_json_array_records(spark, folder)
    rows = recs.orderBy("rec_ord").select(
        F.expr("CAST(rec['title'] AS STRING)").alias("title"),
        F.expr("map_contains_key(rec, 'Director')").alias("has_director"),
        F.expr("is_variant_null(rec['Director'])").alias("director_is_json_null"),
        F.expr("try_cast(rec['Budget'] AS ARRAY<STRING>)").alias("budget")).collect()
    assert [r.title for r in rows] == ["A", "B", "C"]
    assert rows[0].has_director and rows[0].director_is_json_null
    assert rows[1].budget == ["$1 million", "[2]"]


def test_dirty_csv_reads_every_column_as_text(spark, scratch_dir):
    path = f"{scratch_dir}/metadata.csv"
    header = ",".join(f.name for f in METADATA_SCHEMA.fields)
    good = ['False', '', '0', '[]', '', '12', 'tt0000012', 'en', 'Film', '"Two\nlines, quoted"', '1.5', '',
            '[]', '[]', '1990-01-02', '0.0', '95.0', '[]', 'Released', '', 'Film', 'False', '6.5', '10']
    # An invented corrupt row whose fields slid sideways.
    corrupt = ['Some prose', '', 'NA', '', '', '1990-01-02'] + [''] * 18
    with open(path, "w") as f:
        f.write(header + "\n" + ",".join(good) + "\n" + ",".join(corrupt) + "\n")
    rows = sorted(read_metadata(spark, path, fmt="csv").collect(), key=lambda r: r["id"])
    assert len(rows) == 2
    assert rows[0]["overview"] == "Two\nlines, quoted"
    assert rows[0]["id"] == "12" and rows[1]["id"] == "1990-01-02"
    assert rows[1]["budget"] is None


def test_typed_csv_ratings(spark, scratch_dir):
    path = f"{scratch_dir}/ratings.csv"
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,2,3.5,100\n4,5,,\n")
    df = read_ratings(spark, path, fmt="csv")
    assert df.schema == RATINGS_SCHEMA
    assert [tuple(r) for r in df.collect()] == [(1, 2, 3.5, 100), (4, 5, None, None)]
