"""Operators over free-form records held as ``rec map<string, variant>``.

Key presence carries meaning in scraped records (a key with a JSON null value
is present), so these operators test presence on the key list and move
values around as variants, converting them to typed columns only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.sql import array_of_texts, col, first_present, name, text
from filmfold.functions.values import is_present_value, json_text, value_kind


def filter_by_keys(df: DataFrame, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                   none_of: Sequence[str] = (), rec: str = "rec") -> DataFrame:
    """Keep records having one of ``any_of``, all of ``all_of``, none of ``none_of``.

    Only presence counts; names match exactly, case included. The key list
    is bound once in a lambda, so the condition reads the record a single
    time even after the optimizer inlines how the record was computed.
    """
    parts = ["true"]
    if any_of:
        parts.append(f"arrays_overlap(k__, {array_of_texts(any_of)})")
    parts += [f"array_contains(k__, {text(k)})" for k in all_of]
    parts += [f"NOT array_contains(k__, {text(k)})" for k in none_of]
    return df.filter(col(f"exists(array(map_keys({name(rec)})), k__ -> {' AND '.join(parts)})"))


def key_entries(df: DataFrame, keys: Sequence[str], rec: str = "rec",
                key_col: str = "key", value_col: str = "value") -> DataFrame:
    """One row per record and listed key present in it, with the variant value."""
    picked = f"map_filter({name(rec)}, (k__, v__) -> array_contains({array_of_texts(keys)}, k__))"
    return df.selectExpr("*", f"explode({picked}) AS ({name(key_col)}, {name(value_col)})").drop(rec)


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, rec: str = "rec") -> DataFrame:
    """Move the listed keys into one nested object under ``into``.

    The nested object is absent when a record has none of the keys, so a
    later null count treats it like any other missing field.
    """
    r, wanted = name(rec), array_of_texts(keys)
    folded = f"map_filter({r}, (k__, v__) -> array_contains({wanted}, k__))"
    rest = f"map_filter({r}, (k__, v__) -> NOT array_contains({wanted}, k__) AND k__ != {text(into)})"
    nested = f"map({text(into)}, to_variant_object({folded}))"
    return df.withColumn(rec, col(f"CASE WHEN size({folded}) > 0 THEN map_concat({rest}, {nested}) ELSE {rest} END"))


def winning_key(rec: str, sources: Sequence[str]) -> str:
    """SQL: name of the first key of ``sources`` present in the record."""
    whens = " ".join(f"WHEN map_contains_key({rec}, {text(k)}) THEN {text(k)}" for k in sources)
    return f"CASE {whens} END"


def merged_value(rec: str, sources: Sequence[str]) -> str:
    """SQL: variant value of the first present key of ``sources``.

    A present key with a JSON null value wins over later keys, because a JSON
    null is a non-NULL variant.
    """
    return first_present(rec, sources)


def rename_precedence(renames: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    """Turn renames, done one after another, into the rules of :func:`merge_synonyms`.

    Each ``(old, new)`` moves the value of ``old``, if the record has it, to ``new`` and overwrites what is there. So
    a later rename wins over an earlier one, and all of them over the key itself; a value that has moved moves on with
    its new name. A name that only gives its value away keeps none.
    """
    held: dict[str, list[str]] = {}
    for old, new in renames:
        if old != new:
            moved = held.get(old, [old])
            held[new] = moved + [k for k in held.get(new, [new]) if k not in moved]
            held[old] = []
    return {key: sources for key, sources in held.items() if sources}


def merge_synonyms(df: DataFrame, rules: dict[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Resolve synonymous keys onto canonical keys inside the record map.

    ``rules`` maps each canonical key to its source keys, highest priority
    first (the canonical key itself normally comes last). All source keys are
    removed and the winning value is stored under the canonical key.
    """
    r = name(rec)
    all_sources = sorted({k for srcs in rules.values() for k in srcs} | set(rules))
    rest = f"map_filter({r}, (k__, v__) -> NOT array_contains({array_of_texts(all_sources)}, k__))"
    entries = ", ".join(f"named_struct('key', {text(canon)}, 'value', {merged_value(r, srcs)})"
                        for canon, srcs in rules.items())
    merged = f"map_from_entries(filter(array({entries}), e__ -> e__.value IS NOT NULL))"
    return df.withColumn(rec, col(f"map_concat({rest}, {merged})"))


def synonym_resolution(df: DataFrame, rules: dict[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """One row per record and canonical key with any source key present.

    Columns: ``canonical_key``, ``source_key`` (the winning key) and ``value``.
    """
    r = name(rec)
    entries = ", ".join(
        f"named_struct('canonical_key', {text(canon)}, 'source_key', {winning_key(r, srcs)}, "
        f"'value', {merged_value(r, srcs)})"
        for canon, srcs in rules.items())
    return df.selectExpr("*", f"inline(filter(array({entries}), e__ -> e__.source_key IS NOT NULL))").drop(rec)


def record_fields(df: DataFrame, rec: str = "rec") -> DataFrame:
    """One row per record and key, with the kind of its JSON value."""
    exploded = df.selectExpr("*", f"explode({name(rec)}) AS (key, value)").drop(rec)
    return exploded.withColumn("kind", col(value_kind("value"))).drop("value")


def key_inventory(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Number of records carrying each distinct key (JSON nulls included).

    Keys are exploded and counted with a partial aggregation, so a key that
    occurs in every record costs one row per task in the shuffle.
    """
    return (df.selectExpr(f"explode(map_keys({name(rec)})) AS key")
            .groupBy("key").agg(F.count(F.lit(1)).alias("records")))


def distinct_keys(df: DataFrame, rec: str = "rec") -> list[str]:
    """Sorted distinct key names (a small, column-level statistic)."""
    rows = key_inventory(df, rec).select("key").collect()
    return sorted(r["key"] for r in rows)


def records_to_table(df: DataFrame, keys: Sequence[str] | None = None, rec: str = "rec",
                     keep: Sequence[str] = ("rec_ord",)) -> DataFrame:
    """Widen records to one text column per key.

    Absent keys and JSON nulls become NULL; strings stay as they are and other
    values are rendered as JSON text. Keys that differ only in case (Spark
    resolves column names case-insensitively) get a numbered alias.
    """
    if keys is None:
        keys = distinct_keys(df, rec)
    seen: dict[str, int] = {c.lower(): 1 for c in keep}
    exprs = [name(c) for c in keep]
    for key in keys:
        folded = key.lower()
        seen[folded] = seen.get(folded, 0) + 1
        alias = key if seen[folded] == 1 else f"{key}__{seen[folded]}"
        exprs.append(f"{json_text(f'{name(rec)}[{text(key)}]')} AS {name(alias)}")
    return df.selectExpr(*exprs)
