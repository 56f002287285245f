"""Records of single files that many tasks read together."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql import types as T

from filmfold.sources import scan
from filmfold.sources.readers import CSV_NULL_TOKENS, read_text_csv


@pytest.fixture
def small_splits(spark):
    """Files are cut every 2,000 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _value(chance, depth=0):
    """Made-up JSON values with braces, quotes and backslashes where they mislead."""
    text = chance.choice(["a", "x{y", "}", '"q"', "back\\", '{"', '\\"}', "é\n", "[1]", ","]) * chance.randint(0, 4)
    nested = {"n": _value(chance, depth + 1), "m": {"z": text}} if depth < 2 else None
    return chance.choice([text, [text, "}"], None, 3, nested])


@pytest.mark.parametrize("indent", [None, 1])
def test_objects_of_one_array_come_in_order(spark, scratch_dir, small_splits, indent):
    chance = random.Random(5)
    rows = [{f"k{i}": _value(chance) for i in range(chance.randint(0, 4))} for _ in range(300)]
    with open(f"{scratch_dir}/a.json", "w") as f:
        json.dump(rows, f, indent=indent, ensure_ascii=indent is None)
    assert scan.read_pieces(spark, scratch_dir, "}").select("block").distinct().count() > 4
    got = sorted((r.record, r.value) for r in scan.json_array_objects(spark, scratch_dir).collect())
    assert [n for n, _ in got] == list(range(300))
    assert [json.loads(v) for _, v in got] == rows


def test_an_empty_array_has_no_objects(spark, scratch_dir):
    with open(f"{scratch_dir}/a.json", "w") as f:
        f.write("[ ]\n")
    assert scan.json_array_objects(spark, scratch_dir).count() == 0


def test_rows_with_line_breaks_in_quotes_stay_whole(spark, scratch_dir, small_splits):
    chance = random.Random(6)
    cells = ["a", 'b "q" c', "x\ny", "1,2", "", "é", '\n\n"', '5" d']
    rows = [[chance.choice(cells) for _ in range(3)] for _ in range(800)]
    with open(f"{scratch_dir}/a.csv", "w", newline="") as f:
        csv.writer(f).writerows(rows)
    got = sorted((r.record, r.value) for r in scan.csv_records(spark, scratch_dir).collect())
    assert [next(csv.reader(io.StringIO(v, newline=""))) for _, v in got] == rows


def test_text_csv_equals_the_whole_file_reader(spark, scratch_dir, small_splits):
    lines = ["a,b,c", '1,"x\ny""z",', "", ' "q" ,,nan', '5" d,e', "1,2,3,4", '"a\nb",\\,"\\"', *(f'{i},"line\n{i}",NA' for i in range(500))]
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write("\n".join(lines))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    whole = spark.read.schema(schema).options(header=True, multiLine=True, escape='"').csv(scratch_dir).collect()
    missing = lambda row: tuple(None if x in CSV_NULL_TOKENS else x for x in row)
    assert sorted(map(tuple, read_text_csv(spark, scratch_dir, schema).collect()), key=str) == sorted(map(missing, whole), key=str)
