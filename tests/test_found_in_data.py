"""Operators that take from the data or from renames what else has to be listed by hand."""

from __future__ import annotations

import random

import pytest
from filmfold.operators.records import rename_precedence


def _renamed(record, renames):
    """Do the renames one by one on a record."""
    record = dict(record)
    for old, new in renames:
        if old in record and old != new:
            record[new] = record.pop(old)
    return record


def test_renames_in_order_give_precedence_lists():
    assert rename_precedence([("Director", "Directed by"), ("Length", "Running time"), ("Released", "Release Date"), ("Release Date", "Release date")]) == {
        "Directed by": ["Director", "Directed by"], "Running time": ["Length", "Running time"], "Release date": ["Released", "Release Date", "Release date"]}


def test_random_renames_agree_with_a_record_renamed_step_by_step():
    chance = random.Random(4)
    for _ in range(2000):
        keys = "abcdef"
        renames = [tuple(chance.choices(keys, k=2)) for _ in range(chance.randint(0, 7))]
        record = {k: k for k in keys if chance.random() < 0.6}
        rules = rename_precedence(renames)
        named = {k for pair in renames if pair[0] != pair[1] for k in pair}
        got = {k: v for k, v in record.items() if k not in named}
        got |= {key: next(record[k] for k in sources if k in record) for key, sources in rules.items() if any(k in record for k in sources)}
        assert got == _renamed(record, renames)
