"""Exact duplicates: groups by a 128-bit content hash, with the texts themselves compared.

Main path: DataFrame functions only. The aggregation's key is the MD5 of the text followed by the
text, so rows meet by hash and are told apart by their bytes; texts that only share a hash stay
separate. Each task reduces its copies to one row before the shuffle, so a text that a third of all
rows repeat costs one row for each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import free_name

#: DuckDB SQL for the duplicates of documents, largest doc_id kept.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _body(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def mark_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Return one row for each input row: its id, the id that stays, the group's size, ``kept`` and the text's SHA-256.

    Of equal texts the row with the smallest (or ``keep="largest"``) id stays. Null texts equal the
    empty text. Rows that repeat both id and text are marked alike. Null ids stay only where the
    whole group has none.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    hashed = df.select(F.col(key).alias("id"), _body(text).alias("body")).select(
        "id", "body", F.unhex(F.md5("body")).alias("md5"))
    groups = (hashed.groupBy("md5", "body").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("md5", F.unhex(F.sha2("body", 256)).alias("sha"), "keep_id", "group_size"))
    # A row finds its group by both digests, so the texts move once only.
    rows = hashed.select("id", "md5", F.unhex(F.sha2("body", 256)).alias("sha"))
    return rows.join(groups, ["md5", "sha"]).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Return the rows of ``df`` without those whose text another row holds too.

    The row with the smallest (or largest) id stays, whole; of rows that also share the id, the one
    whose other columns sort first (or last).
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    md5, body, row = (free_name(df.columns, x) for x in ("md5", "body", "row"))
    rest = [F.col(c) for c in df.columns if c not in (key, text)]
    return (df.groupBy(F.unhex(F.md5(_body(text))).alias(md5), _body(text).alias(body))
            .agg(best(F.struct(F.col(key).isNull().alias("without_id"), F.col(key), F.col(text).isNull().alias("without_text"),
                               *rest)).alias(row))
            .select(*(F.when(~F.col(row)["without_text"], F.col(body)).alias(c) if c == text else F.col(row)[c].alias(c)
                      for c in df.columns)))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the duplicates among all documents; the largest doc_id of each text stays."""
    return mark_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
