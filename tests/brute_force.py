"""A plain-Python model of the film cleaning rules, for checking the Spark jobs.

It works record by record with the standard ``json`` and ``re`` modules,
whose semantics (``\\s`` includes a non-breaking space, ``.`` stops only at
a newline, leftmost-first alternation with backtracking) are the ones the
cleaning grammar is written in. It is deliberately naive: no Spark, no
shared code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune-Reischauer", "Original title", "Polish", "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]
# Keys that mean the same, by the name they are merged into; the first one present wins.
SYNONYMS = {
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Running time": ["Length", "Running time"],
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
}
# Fields that hold lists, with their column names.
LIST_FIELDS = [
    ("Based on", "based_on"), ("Cinematography", "cinematography"), ("Composer(s)", "composers"), ("Country", "country"),
    ("Director", "director"), ("Distributor", "distributor"), ("Editor(s)", "editors"), ("Language", "language"),
    ("Producer(s)", "producers"), ("Production company(s)", "production_companies"), ("Starring", "starring"),
    ("Writer(s)", "writers"),
]

_RANGE = re.compile(r"\$.*[-—–](?![a-z])")
_CITATION = re.compile(r"\[\d+\]\s*")
_WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
_GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
_EITHER = re.compile(f"({_WORD}|{_GROUPED})", re.IGNORECASE)
_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_F1 = rf"{_MONTHS}\s[123]\d,\s\d{{4}}"
_F2 = r"\d{4}.[01]\d.[123]\d"
_F3 = rf"{_MONTHS}\s\d{{4}}"
_F4 = r"\d{4}"
_DATE = re.compile(f"({_F1}|{_F2}|{_F3}|{_F4})")
_DURATION = re.compile(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m")
_MONTH_NO = {m: i + 1 for i, m in enumerate(_MONTHS[3:-1].split("|"))}


def parse(payload: str) -> dict:
    return json.loads(payload)


def is_film(rec: dict) -> bool:
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def imdb_id(rec: dict):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def merged(rec: dict, canonical: str):
    """(present, value) of the first present source key."""
    for key in SYNONYMS[canonical]:
        if key in rec:
            return True, rec[key]
    return False, None


def value_of(rec: dict, key: str):
    if key in SYNONYMS:
        return merged(rec, key)[1]
    return rec.get(key)


def flatten(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join("" if x is None else (x if isinstance(x, str) else json.dumps(x)) for x in v
                        if x is not None)
    return None


def as_list(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":")) for x in v]
    if isinstance(v, str):
        return [v]
    return [json.dumps(v, separators=(",", ":"))]


def money(s, budget: bool = False):
    if s is None:
        return None
    s = _RANGE.sub("$", s)
    if budget:
        s = _CITATION.sub("", s)
    m = _EITHER.search(s)
    if not m:
        return None
    tok = m.group(0)
    if re.match(_WORD, tok, re.IGNORECASE):
        number = float(re.search(r"\d+\.?\d*", tok).group())
        return number * (10 ** 6 if "m" in tok.lower() else 10 ** 9)
    try:
        return float(tok[re.search(r"\d", tok).start():].replace(",", ""))
    except ValueError:
        return None


def release_date(s):
    if s is None:
        return None
    m = _DATE.search(s)
    if not m:
        return None
    tok = m.group(0)
    try:
        if re.fullmatch(_F1, tok):
            month, day, year = re.fullmatch(rf"({_MONTHS})\s(\d\d),\s(\d{{4}})", tok).groups()
            return dt.date(int(year), _MONTH_NO[month], int(day))
        if re.fullmatch(_F2, tok):
            return dt.date(int(tok[0:4]), int(tok[5:7]), int(tok[8:10]))
        if re.fullmatch(_F3, tok):
            month, year = re.fullmatch(rf"({_MONTHS})\s(\d{{4}})", tok).groups()
            return dt.date(int(year), _MONTH_NO[month], 1)
        return dt.date(int(tok), 1, 1)
    except ValueError:
        return None


def running_time(s):
    if s is None:
        return None
    m = _DURATION.search(s)
    if not m:
        return 0.0
    g = [float(x) if x else 0.0 for x in m.groups()]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


def string_or_none(v):
    return v if isinstance(v, str) else None


def clean_wiki(rows: list[tuple[int, str]]) -> list[dict]:
    """The expected cleaned films: first film record per id, typed columns."""
    firsts: dict = {}
    for rec_ord, payload in sorted(rows):
        rec = parse(payload)
        if not is_film(rec):
            continue
        key = imdb_id(rec)
        if key not in firsts:
            firsts[key] = (rec_ord, rec)
    out = []
    for key, (rec_ord, rec) in firsts.items():
        row = {
            "imdb_id": key, "rec_ord": rec_ord,
            "url": string_or_none(rec.get("url")),
            "imdb_link": string_or_none(rec.get("imdb_link")),
            "title": string_or_none(rec.get("title")),
            "box_office": money(flatten(rec.get("Box office"))),
            "budget": money(flatten(rec.get("Budget")), budget=True),
            "release_date": release_date(flatten(value_of(rec, "Release date"))),
            "running_time": running_time(flatten(value_of(rec, "Running time"))),
        }
        for src, name in LIST_FIELDS:
            row[name] = as_list(value_of(rec, src))
        out.append(row)
    return out


def sparse_report(rows: list[tuple[int, str]], ratio: float = 0.9) -> dict[str, tuple[int, int, bool]]:
    """field -> (null_count, rows, kept) over the deduplicated film records."""
    firsts: dict = {}
    for rec_ord, payload in sorted(rows):
        rec = parse(payload)
        if is_film(rec):
            firsts.setdefault(imdb_id(rec), rec)
    n = len(firsts)
    filled: dict[str, int] = {}
    ids = 0
    for key, rec in firsts.items():
        ids += key is not None
        fields: dict = {}
        alt = {k: v for k, v in rec.items() if k in ALT_TITLE_KEYS}
        synonym_sources = {s for srcs in SYNONYMS.values() for s in srcs}
        for k, v in rec.items():
            if k not in ALT_TITLE_KEYS and k not in synonym_sources:
                fields[k] = v
        for canonical in SYNONYMS:
            present, v = merged(rec, canonical)
            if present:
                fields[canonical] = v
        if alt:
            fields["alt_titles"] = alt
        for k, v in fields.items():
            filled.setdefault(k, 0)
            filled[k] += v is not None
    report = {k: (n - f, n, (n - f) < n * ratio) for k, f in filled.items()}
    report["imdb_id"] = (n - ids, n, (n - ids) < n * ratio)
    return report
