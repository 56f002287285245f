"""Personal data in texts: strict patterns, and boosted trees over the spans of looser ones.

Main path: DataFrame functions only. Strict patterns with their checks (number ranges, the Luhn sum)
give spans that always stay. Looser patterns propose more: numbers with odd separators, addresses
with a written-out "at". Boosted trees score each proposal by its format and surroundings, and
those above their kind's threshold are added. The trees are small nested conditions in the plan.

The trees learn without hand labels. Spans that a strict pattern confirms are rewritten as people
also write them, in forms that no strict pattern finds: these are the good ones. The others are
proposals whose form tells that they are something else: plain runs of digits, parts of hex strings,
dates, amounts. Made-up examples of both are always among them, so a corpus without numbers in
strict form still teaches the loose ones.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone")

#: Patterns as Java reads them. Runs are matched whole (``++``) and from their start on, which finds the
#: same spans as plain repetition but never tries a run again from each of its characters.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text has to hold before its strict pattern is tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Loose proposals: addresses with "@", "(at)" or "[at]", and numbers of seven digits or more.
#: Punctuation after an address is not part of it.
LOOSE_ADDRESS = r"(?:(?<![^\s@(\[])|\G)[^\s@(\[]++(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@]*[^\s@\p{Punct}]"
#: A hex digit or underscore right after a number is taken along, to tell it from a number that stands apart.
LOOSE_NUMBER = r"[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,}+[A-Fa-f_]?+"
#: Numbers that read as years, as an amount with separated thousands, or hold a date.
FIGURE = (r"^(?:(?:19|20)[0-9]{2}[\x20().-]*+)++$|^[0-9]{1,3}([\x20.])[0-9]{3}(?:\1[0-9]{3})*+$"
          r"|(?<![0-9])(?:19|20)[0-9]{2}[.-][01]?[0-9][.-][0-3]?[0-9](?![0-9])|(?<![0-9])[0-3]?[0-9][.-][0-3]?[0-9][.-](?:19|20)[0-9]{2}(?![0-9])")

#: What the trees see of a proposal; the last tells whether a word like "phone" or "mail" stands before it.
FEATURES = ("kind", "length", "digits", "dots", "gaps", "plus", "bracket", "apart", "figure", "named")
#: Proposals of a corpus that the trees learn from at most, and the share of right ones asked of a threshold.
TRAINING_SPANS, PRECISION = 20_000, 0.9
#: Made-up examples of each form that the trees learn from besides.
EXAMPLES = 300


#: Items of an array that are gone through at once.
CHUNK = 64


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Return ``step(last, item)`` for each item, where ``last`` is the result for the item before and starts as ``first``.

    Appending copies an array, so results are gathered in chunks: time stays near to proportional for very long arrays.
    """
    last = lambda done: F.element_at(done, -1)
    through = lambda chunk, start: F.aggregate(chunk, F.array(start), lambda done, item: F.array_append(done, step(last(done), item)))

    def whole(items: Column) -> Column:
        numbers = F.when(F.size(items) > 0, F.sequence(F.lit(0), ((F.size(items) - 1) / CHUNK).cast("int"))).otherwise(F.array().cast("array<int>"))
        chunks = F.aggregate(F.transform(numbers, lambda k: F.slice(items, k * CHUNK + 1, CHUNK)), F.array(F.array(first)),
                             lambda done, chunk: F.array_append(done, through(chunk, last(last(done)))))
        return F.flatten(F.transform(chunks, lambda c: F.slice(c, F.lit(2), F.size(c))))  # the first of each is where it started

    # As the parameter of a function, the items are worked out once and not again for each chunk.
    return F.flatten(F.transform(F.array(items), whole))


def matches(text: Column, pattern: str) -> Column:
    """Return ``start, stop, body`` of each match, in characters, and the text just ``before``; leftmost first, not overlapping."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # One piece more than matches: the rest after the last.
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda body, before: F.struct(
        F.length(before).alias("gap"), F.length(body).alias("size"), body.alias("body"), F.right(before, F.lit(24)).alias("before")))

    def place(last: Column, pair: Column) -> Column:
        start = last["stop"] + pair["gap"]
        return F.struct(start.alias("start"), (start + pair["size"]).alias("stop"), pair["body"].alias("body"), pair["before"].alias("before"))

    return running(pairs, F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("body"), F.lit("").alias("before")), place)


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _valid(kind: str, body: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(body, r"\."), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.length(_digits(body)).between(12, 19) & F.call_function("luhn_check", _digits(body))
    return F.length(_digits(body)).between(9, 15) if kind == "phone" else F.lit(True)


class Tree(NamedTuple):
    """Splits on ``feature`` at ``cut``; the branches are trees or numbers."""

    feature: int
    cut: float
    low: Tree | float
    high: Tree | float

    def column(self, span: Column) -> Column:
        low, high = (x.column(span) if isinstance(x, Tree) else F.lit(float(x)) for x in (self.low, self.high))
        return F.when(span[FEATURES[self.feature]] <= self.cut, low).otherwise(high)

    def values(self, x: np.ndarray) -> np.ndarray:
        low, high = (t.values(x) if isinstance(t, Tree) else np.full(len(x), float(t)) for t in (self.low, self.high))
        return np.where(x[:, self.feature] <= self.cut, low, high)


class Model(NamedTuple):
    """``start`` plus the trees' values is a proposal's score; each kind has a threshold of its own."""

    start: float
    trees: list[Tree]
    thresholds: tuple[float, ...]

    def score(self, span: Column) -> Column:
        total = F.lit(self.start)
        for tree in self.trees:
            total = total + tree.column(span)
        return total


def strict_spans(text: Column, also: tuple[str, ...] = ()) -> Column:
    """Return ``start, kind, stop`` of every span that a strict pattern and its check confirm, sorted; ``also`` names more fields of its match."""
    def of(i: int, kind: str) -> Column:
        maybe = F.contains(text, F.lit(HINTS[kind])) & (F.lit(True) if kind == "email" else F.regexp_like(text, F.lit("[0-9]")))
        good = F.filter(matches(text, STRICT[kind]), lambda m: _valid(kind, m["body"]))
        return F.when(maybe, F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["stop"].alias("stop"),
                                                                    *(m[name].alias(name) for name in also))))

    return F.array_sort(F.flatten(F.array_compact(F.array(*(of(i, kind) for i, kind in enumerate(KINDS))))))


def proposals(text: Column) -> Column:
    """Return the spans of the loose patterns with their features."""
    def described(address: bool):
        def of(m: Column) -> Column:
            size, digits = F.length(m["body"]), F.length(_digits(m["body"]))
            # Of an address, only the dots after its "at" count.
            dots = F.length(F.regexp_replace(m["body"], r"^.*(?:@|at[)\]])|[^.]" if address else "[^.]", ""))
            flag = lambda c: c.cast("int")
            plus, bracket = m["body"].startswith("+"), F.contains(m["body"], F.lit("("))
            quad, fours = (F.regexp_like(m["body"], F.lit(p)) for p in (r"^[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}$", "^[0-9]{4}"))
            kind = F.lit(0) if address else F.when(quad, 1).when(fours & ~bracket & (digits >= 12), 2).otherwise(3)
            apart = ~F.regexp_like(m["before"], F.lit(r"[\p{L}0-9_]$"))
            if not address:
                apart = apart & F.regexp_like(m["body"], F.lit("[0-9]$"))
            gaps = F.length(F.regexp_replace(m["body"], "[0-9A-Fa-f_]", ""))
            figure = F.lit(False) if address else F.regexp_like(m["body"], F.lit(FIGURE))
            named = F.regexp_like(m["before"], F.lit(r"(?i)\b(?:e-?mail|phone|tel|call|fax|card|visa|address|ip|contact)\W*$"))
            values = [kind, size, digits, dots, gaps, flag(plus), flag(bracket), flag(apart), flag(figure), flag(named)]
            return F.struct(m["start"].alias("start"), m["stop"].alias("stop"), *(v.alias(n) for n, v in zip(FEATURES, values, strict=True)))
        return of

    address = F.contains(text, F.lit("@")) | F.contains(text, F.lit("at)")) | F.contains(text, F.lit("at]"))
    return F.flatten(F.array_compact(F.array(
        F.when(address, F.transform(matches(text, LOOSE_ADDRESS), described(True))),
        F.when(F.regexp_like(text, F.lit("[0-9]")), F.transform(matches(text, LOOSE_NUMBER), described(False))))))


def apart_from(proposed: Column, strict: Column) -> Column:
    """Return the proposed spans that overlap no strict one.

    Both are gone through in the order of their starts, forwards for how far strict spans reach and backwards for where the next begins.
    """
    event = lambda span, at: F.struct(span["start"].alias("start"), at.alias("at"), span["stop"].alias("stop"))
    # Strict spans have place -1, so they come first among equal starts.
    events = F.array_sort(F.concat(F.transform(strict, lambda s: event(s, F.lit(-1))), F.transform(proposed, event)))

    def free(events: Column) -> Column:
        reach = running(events, F.lit(0), lambda last, e: F.when(e["at"] < 0, F.greatest(last, e["stop"])).otherwise(last))
        following = F.reverse(running(F.reverse(events), F.lit(2**31 - 1), lambda last, e: F.when(e["at"] < 0, e["start"]).otherwise(last)))
        found = F.filter(F.arrays_zip(events.alias("event"), reach.alias("reach"), following.alias("following")), lambda x: (
            (x["event"]["at"] >= 0) & (x["reach"] <= x["event"]["start"]) & (x["following"] >= x["event"]["stop"])))
        return F.transform(found, lambda x: F.element_at(proposed, x["event"]["at"] + 1))

    return F.when((F.size(strict) == 0) | (F.size(proposed) == 0), proposed).otherwise(F.flatten(F.transform(F.array(events), free)))


def _loosened(span: Column) -> Column:
    """Rewrite a confirmed span in one of the forms that only loose patterns find, chosen by a hash of it."""
    body, digits = span["body"], _digits(span["body"])
    mistyped = F.concat(F.left(digits, F.length(digits) - 1), F.pmod(F.right(digits, F.lit(1)).cast("int") + 1, F.lit(10)).cast("string"))
    grouped = lambda number, size, gap: F.regexp_replace(number, f"({'.' * size})(?=.)", f"$1{gap}")
    national = F.right(digits, F.lit(10))
    forms = {
        "email": [*(F.replace(body, F.lit("@"), F.lit(at)) for at in ("(at)", "[at]", " (at) ", " [at] ", "\u00e9@"))],
        "ip": [F.replace(body, F.lit("."), F.lit(dot)) for dot in (". ", " .")],
        "card": [grouped(digits, 4, "."), grouped(digits, 4, "  "), grouped(mistyped, 4, " "), grouped(mistyped, 4, "-")],
        "phone": [grouped(national, 2, " "), *(F.regexp_replace(national, "^(...)(...)(.+)$", form) for form in (
            "($1) $2-$3", "1 ($1) $2-$3", "$1-$2-$3", "1-$1-$2-$3", "$1.$2.$3", "$1 $2 $3"))],
    }
    chosen = F.lit(None).cast("string")
    for i, kind in enumerate(KINDS):
        one = F.element_at(F.array(*forms[kind]), (F.pmod(F.xxhash64(body), F.lit(len(forms[kind]))) + 1).cast("int"))
        chosen = F.when(span["kind"] == i, one).otherwise(chosen)
    return chosen


def labelled_proposals(df: DataFrame, key: str, text: str) -> DataFrame:
    """Return the features of proposals with ``right``: 1 for rewritten confirmed spans, 0 for what has the form of something else.

    Proposals that could be either are left out. Rows come in the order of a hash of their place.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    label = lambda span, right: F.struct(span["start"].alias("start"), *(span[name].alias(name) for name in FEATURES), F.lit(right).alias("right"))
    snippet = lambda s: F.struct(s["kind"].alias("kind"), F.length(s["before"]).alias("at"), F.concat(s["before"], _loosened(s)).alias("text"))
    rewritten = lambda s: F.transform(F.filter(proposals(s["text"]), lambda p: (p["stop"] > s["at"]) & (p["kind"] == s["kind"])), lambda p: label(p, 1))

    def other(span: Column) -> Column:
        number = (span["gaps"] == 0) | (span["apart"] == 0) | ((span["figure"] == 1) & (span["named"] == 0)) | ((span["kind"] == 1) & (span["gaps"] == 3))
        return F.when(span["kind"] == 0, span["dots"] == 0).otherwise(number)

    rows = (df.filter(F.regexp_like(body, F.lit(r"[0-9@]|at[)\]]"))).select(F.col(key).alias("id"), body.alias("body"))
            .withColumns({"strict": strict_spans(F.col("body"), ("body", "before")), "proposed": F.filter(proposals(F.col("body")), other)}))
    good = F.flatten(F.transform(F.transform("strict", snippet), rewritten))
    bad = F.transform(apart_from(F.col("proposed"), F.col("strict")), lambda p: label(p, 0))
    return (rows.select("id", F.posexplode(F.concat(good, bad)).alias("at", "span"))
            .orderBy(F.xxhash64("id", "at"), "id", "at").select("span.*").select(*FEATURES, "right"))


def examples(spark: SparkSession) -> DataFrame:
    """Return made-up texts, ``id`` and ``text``, with personal data in strict form and with other numbers and words."""
    chance = random.Random(3)
    n = lambda size: str(chance.randrange(10 ** (size - 1), 10**size))
    lines = []
    for _ in range(EXAMPLES):
        cue = chance.choice(("", "", "see ", "phone: ", "call "))
        day, month, year = chance.randint(10, 28), chance.randint(10, 12), chance.randint(1950, 2049)
        lines += [f"{cue}+1 ({n(3)}) {n(3)}-{n(4)}", f"name{n(3)}.{n(2)}@host{n(2)}.example.org", f"name{n(2)}@example.org",
                  f"{n(2)}.{chance.randint(100, 255)}.{n(2)}.{n(2)}", f"{chance.randint(300, 999)}.{n(3)}.{n(2)}.{n(2)}",
                  *(f"{n(16)}" for _ in range(10)), f"{cue}{n(chance.randint(7, 14))}", f"x{n(4)}-{n(4)}-{n(4)}", f"{n(8)}-{n(4)}-{n(4)}-{n(1)}b", f"{n(1)}fa{n(10)}bc",
                  f"{year}-{month}-{day} {n(2)}:{n(2)}", f"{day}.{month}.{year}", f"{year}-{year + 5}", f"{n(2)} {n(3)} {n(3)}", f"{n(1)}.{n(3)}.{n(3)}.{n(3)}",
                  f"name{n(2)}@host", "look (at) this", f"meet [at] {n(2)}"]
    return spark.range(1).select(F.posexplode(F.split(F.lit("\n".join(lines)), "\n")).alias("id", "text"))


def _grow(x: np.ndarray, wrong: np.ndarray, weight: np.ndarray, depth: int) -> Tree | float:
    """Split where the squared error of the gradients falls most; leaves hold a damped Newton step."""
    best, split = 1e-9, None
    for k in range(x.shape[1] if depth else 0):
        for cut in np.unique(np.quantile(x[:, k], np.arange(1, 16) / 16, method="lower")):
            low = x[:, k] <= cut
            if 0 < low.sum() < len(x):
                gain = wrong[low].sum() ** 2 / low.sum() + wrong[~low].sum() ** 2 / (~low).sum() - wrong.sum() ** 2 / len(x)
                if gain > best:
                    best, split = gain, (k, float(cut), low)
    if split is None:
        return float(0.3 * wrong.sum() / (weight.sum() + 1))
    k, cut, low = split
    return Tree(k, cut, _grow(x[low], wrong[low], weight[low], depth - 1), _grow(x[~low], wrong[~low], weight[~low], depth - 1))


def fit(x: np.ndarray, right: np.ndarray, rounds: int = 15, depth: int = 2) -> Model:
    """Boost trees on two thirds of the rows; on the rest, choose for each kind the precise enough threshold of fewest mistakes."""
    check = np.arange(len(x)) % 3 == 0
    learn = ~check
    if not right[learn].any():
        return Model(0.0, [], (np.inf,) * len(KINDS))
    share = np.clip(right[learn].mean(), 0.01, 0.99)
    start, trees = float(np.log(share / (1 - share))), []
    total = np.full(len(x), start)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        trees.append(_grow(x[learn], (right - chance)[learn], (chance * (1 - chance))[learn], depth))
        total = total + (trees[-1].values(x) if isinstance(trees[-1], Tree) else trees[-1])
    thresholds = []
    for kind in range(len(KINDS)):
        own = check & (x[:, 0] == kind)
        cuts = [t for t in np.unique(total[own]) if right[own & (total >= t)].mean() >= PRECISION]
        thresholds.append(float(min(cuts, key=lambda t: ((total[own] >= t) != right[own]).sum(), default=np.inf)))
    return Model(start, [t for t in trees if isinstance(t, Tree)], tuple(thresholds))


def train(df: DataFrame, key: str = "doc_id", text: str = "text", most: int = TRAINING_SPANS) -> Model:
    """Learn from made-up examples and at most ``most`` proposals, taken over all texts in the order of a hash of their place."""
    rows = labelled_proposals(examples(df.sparkSession), "id", "text").collect() + labelled_proposals(df, key, text).limit(most).collect()
    table = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
    return fit(table[:, :-1], table[:, -1] > 0)


def find_spans(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, ``strict`` and ``spans`` for each row: ``start, kind, stop`` in characters, sorted.

    ``spans`` holds the strict spans and the proposals that the model adds; these never overlap a
    strict one. ``kind`` counts from 0 in ``KINDS``. Null texts have no spans.
    """
    rows = df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body")).withColumn("strict", strict_spans(F.col("body")))
    kept = [(i, t) for i, t in enumerate(model.thresholds) if np.isfinite(t)]
    if not kept:
        return rows.select(F.col("id").alias(key), "strict", F.col("strict").alias("spans"))

    def good(span: Column) -> Column:
        limit = F.lit(np.inf)
        for i, t in kept:
            limit = F.when(span["kind"] == i, F.lit(t)).otherwise(limit)
        return model.score(span) >= limit

    rows = rows.withColumn("proposed", F.filter(proposals(F.col("body")), good))
    added = F.transform(apart_from(F.col("proposed"), F.col("strict")),
                        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return rows.select(F.col("id").alias(key), "strict", F.array_sort(F.concat("strict", added)).alias("spans"))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts of strict spans, a digest of them, and all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_spans(documents, train(documents))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    # The function has one parameter: a second would be given the span's place in the array.
    count = lambda i: F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("bigint")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("strict")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
