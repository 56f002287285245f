"""The documents' personal data against plain regular expressions."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from filmfold.llm import pii


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _spans(text):
    """Return start, kind and end of every strict span."""
    n = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(n(m)) <= 19 and _luhn(n(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(n(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, good) in enumerate(rules) for m in re.finditer(pattern, text or "") if good(m))


def test_documents_have_the_counts_and_digest_of_plain_patterns(spark, sf001):
    names = ("email", "ip", "card", "phone")
    want = {}
    for row in pq.read_table(f"{sf001}/documents.parquet").to_pylist():
        spans = _spans(row["text"])
        written = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        want[row["doc_id"]] = (*(sum(k == i for _, k, _ in spans) for i in range(4)), hashlib.sha256(written.encode()).hexdigest(), set(written.split(",")))
    got = pii.document_spans(spark, sf001).collect()
    assert {r[0]: tuple(r)[1:6] for r in got} == {i: w[:5] for i, w in want.items()}
    assert all(want[r.doc_id][5] <= set(r.spans.split(",")) for r in got)
    assert len({w[:4] for w in want.values()}) > 4


def test_proposals_that_touch_strict_spans_go(spark):
    span = "array<struct<start:int,stop:int,tag:string>>"
    spans = [(0, 3, "a"), (3, 5, "b"), (6, 9, "c"), (12, 20, "d"), (30, 31, "e")]
    strict = [(5, 7, ""), (13, 14, ""), (31, 40, ""), (2, 3, "")]
    df = spark.createDataFrame([(spans, strict), (spans, []), ([], strict)], f"p {span}, s {span}")
    got = df.select(F.transform(pii.apart_from(F.col("p"), F.col("s")), lambda x: x["tag"])).collect()
    assert [r[0] for r in got] == [["b", "e"], ["a", "b", "c", "d", "e"], []]


def test_a_text_of_many_addresses_and_a_table_without_rows(spark):
    """Made-up addresses, and a key whose name is also used inside."""
    model, n = pii.Model(9.0, [], (0.0,) * 4), 40_000
    df = spark.createDataFrame([(1, " ".join(f"n{i}@example.org" for i in range(n)))], "body bigint, text string")
    assert pii.find_spans(df, model, key="body").select("body", F.size("spans")).first() == (1, n)
    assert pii.find_spans(df.limit(0), model, key="body").count() == 0
