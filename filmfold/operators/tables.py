"""Row and column operators over ordinary tables.

Most are one declarative call; they exist so that the pipeline reads as a
chain of named steps, and so that the null logic of each step is written
once (SQL three-valued logic differs from the intended "missing counts as
different" or "missing survives the filter" in several of them).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key by ``order_by``; NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most one row per key: a key that holds a
    large share of all rows does not overload the task that owns it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
    return (df.withColumn("__first", F.row_number().over(w))
            .filter(F.col("__first") == 1).drop("__first"))


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on names that do not exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project columns in the given order (names may hold spaces or dots)."""
    require_columns(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    require_columns(df, mapping)
    return df.withColumnsRenamed(mapping)


def prefix_columns(df: DataFrame, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    return df.toDF(*[c if c in exclude else f"{prefix}{c}" for c in df.columns])


def filter_nulls(df: DataFrame, col: str, keep: str = "present") -> DataFrame:
    """Rows where ``col`` is populated (``keep='present'``) or missing."""
    c = F.col(col)
    return df.filter(c.isNotNull() if keep == "present" else c.isNull())


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; NULL never matches."""
    return df.filter(F.col(col) == F.lit(value))


def domain_violations(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Rows whose value is outside ``allowed``; NULL is a violation."""
    return df.filter(~F.coalesce(F.col(col).isin(list(allowed)), F.lit(False)))


def blank_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or the empty string."""
    return df.filter(F.coalesce(F.col(col), F.lit("")) == "")


def differs(a: Column, b: Column) -> Column:
    """True when values differ; a NULL on either side counts as different."""
    return F.coalesce(a != b, F.lit(True))


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.filter(differs(F.col(a), F.col(b)))


def drop_implausible(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col < hi``; NULL values are excluded."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) < hi)
    return df.filter(cond)


def fill_nulls(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by`` (a top-n sort, not a full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def tail_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Last ``n`` rows by ``order_by``, returned in ascending order."""
    return df.orderBy(F.col(order_by).desc()).limit(n).orderBy(order_by)


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int) -> DataFrame:
    """Rows at zero-based positions ``start`` to ``stop - 1`` by ``order_by``, NULLs first.

    The order column alone is dealt by ranges and counted. Then only the rows of those ranges that hold
    wanted positions are sorted, wherever in the table they are; the ranges' bounds filter the scan.
    """
    if stop <= start:
        return df.limit(0)
    key = F.col(f"`{order_by}`")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (df.select(key.alias("k")).repartitionByRange(parts, "k").withColumn("part", F.spark_partition_id())
              .groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("k").isNull()).alias("nulls"),
                                   F.min("k").alias("low"), F.max("k").alias("high")).orderBy("part").collect())
    ends = list(accumulate(r.n for r in ranges))
    touched = [r for r, end in zip(ranges, ends, strict=True) if end > start and end - r.n < stop]
    if not touched:
        return df.limit(0)
    wanted = F.lit(False)
    bounded = [r for r in touched if r.low is not None]
    if bounded:
        wanted = key.between(F.lit(bounded[0].low), F.lit(bounded[-1].high))
    if touched[0].nulls:
        wanted = wanted | key.isNull()
    skipped = sum(r.n for r in ranges if r.part < touched[0].part)
    return df.filter(wanted).orderBy(key.asc()).offset(start - skipped).limit(stop - start)


def drop_sparse_columns(df: DataFrame, max_null_ratio: float = 0.9,
                        protect: Sequence[str] = ()) -> DataFrame:
    """Keep a column only if its NULL count is below ``max_null_ratio`` x rows.

    A column exactly at the ratio is dropped. Columns in ``protect`` are kept
    whatever their sparsity, so a later step can rely on them. The counts
    come from one aggregation; the rows themselves never leave the tasks.
    """
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    rows = stats["__rows"]
    keep = [c for i, c in enumerate(df.columns) if c in protect or stats[f"c{i}"] < rows * max_null_ratio]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def convert_columns(df: DataFrame, conversions: dict[str, str], on_error: str = "null") -> DataFrame:
    """Convert text columns with SQL expressions that give NULL on bad input.

    ``conversions`` maps a column to the SQL expression of its converted value
    (for example :func:`filmfold.functions.parsing.integer_or_null`).
    ``on_error`` decides what a cell that does not convert does:

    * ``"null"``  - it becomes NULL;
    * ``"skip"``  - a column with any such cell is left unconverted, as text;
    * ``"raise"`` - the job fails, naming the columns and their failure counts.

    The failure counts for ``skip`` and ``raise`` come from one aggregation.
    """
    if on_error not in ("null", "skip", "raise"):
        raise ValueError("on_error must be 'null', 'skip' or 'raise'")
    if on_error == "null":
        return df.withColumns({c: F.expr(e) for c, e in conversions.items()})
    cols = list(conversions)
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & F.expr(conversions[c]).isNull()).alias(f"f{i}")
                   for i, c in enumerate(cols)]).first()
    failures = {c: row[f"f{i}"] for i, c in enumerate(cols)}
    bad = {c: n for c, n in failures.items() if n}
    if on_error == "raise" and bad:
        raise ValueError(f"values that do not convert: {bad}")
    return df.withColumns({c: F.expr(conversions[c]) for c in cols if c not in bad})
