"""Joining two sources of the same entities and choosing between their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.sql import name


def merge_sources(left: DataFrame, right: DataFrame, on: str,
                  suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
                  null_safe: bool = False) -> DataFrame:
    """Inner equi-join; columns present on both sides get the two suffixes.

    With ``null_safe=False`` NULL keys never match, so one unparseable key
    cannot join every row of the other side that also lacks one. Repeated
    keys on either side fan out. Spark compares names case-insensitively, so
    collisions are found that way too.
    """
    lower_right = {c.lower() for c in right.columns}
    shared = {c.lower() for c in left.columns if c.lower() in lower_right and c != on}
    lsuf, rsuf = suffixes
    lkey, rkey = "__key_l", "__key_r"

    def renamed(df: DataFrame, suffix: str, key_alias: str) -> DataFrame:
        cols = [f"{name(c)} AS {name(c + suffix if c.lower() in shared else c)}" for c in df.columns if c != on]
        return df.selectExpr(*cols, f"{name(on)} AS {key_alias}")

    l2, r2 = renamed(left, lsuf, lkey), renamed(right, rsuf, rkey)
    cond = l2[lkey].eqNullSafe(r2[rkey]) if null_safe else (l2[lkey] == r2[rkey])
    joined = l2.join(r2, cond, "inner")
    return joined.selectExpr(f"{lkey} AS {name(on)}", *[name(c) for c in joined.columns if c not in (lkey, rkey)])


def zero_fallback(primary: Column, secondary: Column, sentinel=0) -> Column:
    """``secondary`` when ``primary`` equals ``sentinel``, else ``primary``.

    Only the sentinel triggers the fallback: a NULL primary stays NULL, and a
    sentinel with a NULL secondary becomes NULL. This is not ``coalesce``.
    """
    return F.when(primary == F.lit(sentinel), secondary).otherwise(primary)


def zero_fallback_sql(primary: str, secondary: str, sentinel: str = "0") -> str:
    """SQL form of :func:`zero_fallback` over two SQL expressions (result double)."""
    return (f"CAST(CASE WHEN {primary} = {sentinel} THEN {secondary} ELSE {primary} END AS DOUBLE)")


def fill_from_secondary(df: DataFrame, pairs: Sequence[tuple[str, str]], sentinel=0) -> DataFrame:
    """Apply :func:`zero_fallback` to each (primary, secondary) pair, then drop the secondaries."""
    out = df.withColumns({p: zero_fallback(F.col(p), F.col(s).cast("double"), sentinel).cast("double")
                          for p, s in pairs})
    return out.drop(*[s for _, s in pairs])


def attach_counts(left: DataFrame, counts: DataFrame, left_on: str, right_on: str,
                  count_cols: Sequence[str]) -> DataFrame:
    """Left join of per-key counts; keys without counts get 0 in every count.

    The count table has one row per key, so the join never multiplies left
    rows. Adaptive execution turns it into a broadcast join when the counts
    prove small at run time and keeps a shuffle join otherwise.
    """
    right = counts.withColumnRenamed(right_on, "__count_key")
    joined = left.join(right, left[left_on] == right["__count_key"], "left")
    filled = set(count_cols)
    return joined.selectExpr(*[f"CAST(coalesce({name(c)}, 0) AS BIGINT) AS {name(c)}" if c in filled else name(c)
                               for c in joined.columns if c != "__count_key"])
