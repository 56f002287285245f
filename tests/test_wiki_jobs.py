"""Wiki jobs against the brute-force Python model of the cleaning rules."""

from __future__ import annotations

import os

import pytest

from filmfold.plans import wiki_jobs as W
from tests import brute_force as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def raw_rows(spark, folder):
    return [(r.rec_ord, r.payload) for r in W._raw(spark, folder).collect()]


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def test_clean_wiki_movies_matches_model(spark, folder, raw_rows):
    got = {r.rec_ord: r.asDict() for r in W.clean_wiki_movies(spark, folder).collect()}
    want = {r["rec_ord"]: r for r in B.clean_wiki(raw_rows)}
    assert set(got) == set(want)
    for rec_ord, row in want.items():
        for col, value in row.items():
            assert _close(got[rec_ord][col], value), (rec_ord, col, got[rec_ord][col], value)


def test_money_dates_durations_for_every_record(spark, folder, raw_rows):
    money = {r.rec_ord: r for r in W.wiki_money_amounts(spark, folder).collect()}
    dates = {r.rec_ord: r.release_date for r in W.wiki_release_dates(spark, folder).collect()}
    times = {r.rec_ord: r.running_time for r in W.wiki_running_times(spark, folder).collect()}
    assert len(money) == len(dates) == len(times) == len(raw_rows)
    for rec_ord, payload in raw_rows:
        rec = B.parse(payload)
        assert _close(money[rec_ord].box_office, B.money(B.flatten(rec.get("Box office")))), rec_ord
        assert _close(money[rec_ord].budget, B.money(B.flatten(rec.get("Budget")), budget=True)), rec_ord
        assert dates[rec_ord] == B.release_date(B.flatten(B.value_of(rec, "Release date"))), rec_ord
        assert _close(times[rec_ord], B.running_time(B.flatten(B.value_of(rec, "Running time")))), rec_ord


def test_sparse_column_report_matches_model(spark, folder, raw_rows):
    got = {r.field: (r.null_count, r.rows, r.kept) for r in W.sparse_column_report(spark, folder).collect()}
    assert got == B.sparse_report(raw_rows)


def test_synonym_merge_picks_first_present_key(spark, folder, raw_rows):
    got = {(r.rec_ord, r.canonical_key): (r.source_key, r["values"])
           for r in W.synonym_merge(spark, folder).collect()}
    want = {}
    for rec_ord, payload in raw_rows:
        rec = B.parse(payload)
        for canonical, sources in B.SYNONYMS.items():
            for key in sources:
                if key in rec:
                    want[(rec_ord, canonical)] = (key, B.as_list(rec[key]))
                    break
    assert got == want


def test_alt_titles_and_flattened_text(spark, folder, raw_rows):
    alt = {(r.rec_ord, r.title_key): r.titles for r in W.alt_title_entries(spark, folder).collect()}
    flat = {(r.rec_ord, r.field): r.text for r in W.flattened_free_text(spark, folder).collect()}
    want_alt, want_flat = {}, {}
    for rec_ord, payload in raw_rows:
        rec = B.parse(payload)
        for key in B.ALT_TITLE_KEYS:
            if key in rec:
                want_alt[(rec_ord, key)] = B.as_list(rec[key])
        for field in ("Box office", "Budget", "Release date", "Running time"):
            text = B.flatten(B.value_of(rec, field))
            if text is not None:
                want_flat[(rec_ord, field)] = text
    assert alt == want_alt
    assert flat == want_flat


def test_unmatched_texts(spark, folder, raw_rows):
    import re
    dates = {r.rec_ord: r.text for r in W.unmatched_date_text(spark, folder).collect()}
    durations = {r.rec_ord: r.text for r in W.unmatched_duration_text(spark, folder).collect()}
    want_dates, want_durations = {}, {}
    for rec_ord, payload in raw_rows:
        rec = B.parse(payload)
        d = B.flatten(B.value_of(rec, "Release date"))
        if d is not None and not B._DATE.search(d):
            want_dates[rec_ord] = d
        t = B.flatten(B.value_of(rec, "Running time"))
        if t is not None and not B._DURATION.search(t):
            want_durations[rec_ord] = t
    assert dates == want_dates
    assert durations == want_durations
    money = {(r.rec_ord, r.field) for r in W.unmatched_money_text(spark, folder).collect()}
    want_money = set()
    for rec_ord, payload in raw_rows:
        rec = B.parse(payload)
        for field, budget in (("Box office", False), ("Budget", True)):
            s = B.flatten(rec.get(field))
            if s is None:
                continue
            s = B._RANGE.sub("$", s)
            if budget:
                s = B._CITATION.sub("", s)
            if not re.search(B._WORD, s, re.I) and not re.search(B._GROUPED, s, re.I):
                want_money.add((rec_ord, field))
    assert money == want_money


def test_language_list_counts(spark, folder, raw_rows):
    got = {(r.is_list, tuple(r.languages) if r.languages is not None else None): r.rows
           for r in W.language_list_counts(spark, folder).collect()}
    firsts = {}
    for rec_ord, payload in sorted(raw_rows):
        rec = B.parse(payload)
        if B.is_film(rec):
            firsts.setdefault(B.imdb_id(rec), rec)
    want = {}
    for rec in firsts.values():
        v = rec.get("Language")
        key = (None, None) if v is None else (isinstance(v, list), tuple(B.as_list(v)))
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_coverage_counts_are_consistent(spark, folder):
    money = W.money_pattern_coverage(spark, folder).collect()
    for r in money:
        assert r.either + r.neither == r.non_null
        assert max(r.word_form, r.grouped_form) <= r.either <= r.word_form + r.grouped_form
    dates = {r.form: r for r in W.date_pattern_coverage(spark, folder).collect()}
    assert set(dates) == {"F1", "F2", "F3", "F4", "any"}
    assert len({r.non_null for r in dates.values()}) == 1
    assert dates["any"].matches >= max(r.matches for f, r in dates.items() if f != "any")
    durations = {r.form: r for r in W.duration_pattern_coverage(spark, folder).collect()}
    assert durations["any"].matches >= max(durations["hours"].matches, durations["minutes"].matches)


def test_wide_table_has_one_column_per_key(spark, folder, raw_rows):
    wide = W.wiki_wide_table(spark, folder)
    keys = {k for _, p in raw_rows for k in B.parse(p)}
    assert len(wide.columns) == len(keys) + 1
    assert wide.count() == len(raw_rows)


def test_coverage_counts_match_model(spark, folder, raw_rows):
    import re
    texts = {"Box office": [], "Budget": [], "Release date": [], "Running time": []}
    for _, payload in raw_rows:
        rec = B.parse(payload)
        for field in texts:
            t = B.flatten(B.value_of(rec, field))
            if t is not None:
                texts[field].append(t)
    money = {r.field: r for r in W.money_pattern_coverage(spark, folder).collect()}
    for field in ("Box office", "Budget"):
        word = [bool(re.search(B._WORD, t, re.I)) for t in texts[field]]
        grouped = [bool(re.search(B._GROUPED, t, re.I)) for t in texts[field]]
        r = money[field]
        assert (r.non_null, r.word_form, r.grouped_form, r.either) == (
            len(word), sum(word), sum(grouped), sum(a or b for a, b in zip(word, grouped)))
    dates = {r.form: r.matches for r in W.date_pattern_coverage(spark, folder).collect()}
    forms = {"F1": B._F1, "F2": B._F2, "F3": B._F3, "F4": B._F4}
    for form, pattern in forms.items():
        assert dates[form] == sum(bool(re.search(pattern, t)) for t in texts["Release date"]), form
    assert dates["any"] == sum(bool(B._DATE.search(t)) for t in texts["Release date"])
    durations = {r.form: r.matches for r in W.duration_pattern_coverage(spark, folder).collect()}
    assert durations["hours"] == sum(bool(re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)", t)) for t in texts["Running time"])
    assert durations["minutes"] == sum(bool(re.search(r"(\d+)\s*m", t)) for t in texts["Running time"])
    assert durations["any"] == sum(bool(B._DURATION.search(t)) for t in texts["Running time"])
