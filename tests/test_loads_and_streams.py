"""Sinks, the restartable batched load and the incremental streams."""

from __future__ import annotations

import json
import time

RATINGS = [(1, 10, 4.0, 1_000_000_000), (2, 10, 0.5, 1_000_000_100), (1, 20, None, None),
           (3, 10, 4.0, 1_000_000_000), (1, 10, 4.0, 1_000_000_000)]


def _write_files(spark, rows, folder, schema, fmt="parquet", per_file=1):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    writer = df.write.option("maxRecordsPerFile", per_file)
    if fmt == "csv":
        writer.option("header", True).mode("append").csv(folder)
    else:
        writer.mode("append").parquet(folder)


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


def test_json_lines_records_keep_their_order_column(spark, scratch_dir):
    from filmfold.sources.readers import read_records
    path = f"{scratch_dir}/pages.jsonl"
    with open(path, "w") as f:
        for rec_ord, obj in [(7, {"title": "B"}), (3, {"title": "A", "Director": None})]:
            f.write(json.dumps({"rec_ord": rec_ord, "payload": json.dumps(obj)}) + "\n")
    recs = read_records(spark, path, fmt="jsonl").orderBy("rec_ord")
    got = [(r.rec_ord, r.t) for r in recs.selectExpr("rec_ord", "CAST(rec['title'] AS STRING) AS t").collect()]
    assert got == [(3, "A"), (7, "B")]
