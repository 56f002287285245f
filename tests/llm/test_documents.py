"""The text operators against brute force, on small tables made up for the tests and on the small sample."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmfold.llm import chat, decontaminate, exact_dedup, ngram_join, pii, quality, tokens, toxicity, url_filter
from filmfold.llm.labelled import held_out

DOCS = "doc_id bigint, text string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _made_up(seed, n=120):
    """Variations of made-up word rows, many below a shared line, with copies, nulls and empty texts."""
    rnd, texts = random.Random(seed), [None, "", " \n", "x", "x"]
    while len(texts) < n:
        base = [rnd.choice("abcdefgh") + str(rnd.randint(0, 9)) for _ in range(rnd.randint(0, 50))]
        for _ in range(rnd.randint(1, 6)):
            words = [str(rnd.random()) if rnd.random() < 0.02 else w for w in base]
            texts.append(rnd.choice(["A line THAT many share\n", ""]) + " ".join(words))
    return list(enumerate(texts))


# --- exact and near duplicates

def test_duplicates_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    want = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.document_duplicates(spark, sf001).collect())) == sorted(want)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    df = spark.createDataFrame([(3, "a", 1), (1, "a", 2), (1, "a", 2), (2, None, 3), (4, "", 4), (None, "b", 5)], f"{DOCS}, md5 int")
    kept = exact_dedup.drop_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a", 2), (2, None, 3), (None, "b", 5)], key=str)
    assert exact_dedup.drop_duplicates(df.limit(0)).count() == 0


def _components(rows, n, percent):
    sets, holders = {}, defaultdict(list)
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        for gram in sets[i]:
            holders[gram].append(i)
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, own in sets.items():
        for j, common in Counter(j for gram in own for j in holders[gram] if j < i).items():
            if 100 * common >= percent * (len(own) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(own), find(i)) for i, own in sets.items()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_lose_no_link(spark, n, percent):
    rows = _made_up(n)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), n, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == _components(rows, n, percent)


def test_blocks_dealt_over_tasks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 100)
    rows = _made_up(8, 80)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), 3, 60).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == _components(rows, 3, 60)


def test_near_duplicates_with_few_members_in_a_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", 4)
    words = [f"w{i}" for i in range(60)]
    # Each text changes one more word than the last, so only neighbours in this chain are similar enough.
    rows = [(i, " ".join([f"x{j}" for j in range(i)] + words[i:])) for i in range(30)]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(i, 0) for i in range(30)]


def test_near_duplicates_of_an_empty_table(spark):
    df = spark.createDataFrame([], f"{DOCS}, stays int")
    assert ngram_join.drop_near_duplicates(df).collect() == []


# --- benchmark passages

def _words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _passages(docs, items, width=10):
    windows, found = defaultdict(set), {}
    for i, t in items:
        w = _words(t)
        for k in range(max(1, len(w) - width + 1) if w else 0):
            windows[tuple(w[k:k + width])].add(str(i))
    for i, t in docs:
        w, hit, held = _words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (x := tuple(w[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    held |= windows[x]
        found[i] = (len(w), len(hit), sorted(held))
    return found


@pytest.mark.parametrize("block_bytes", [40, decontaminate.BLOCK_BYTES])
def test_passages_match_brute_force(spark, monkeypatch, block_bytes):
    whole = decontaminate.find_passages
    monkeypatch.setattr(decontaminate, "find_passages", lambda *a, **k: whole(*a, **k, block_bytes=block_bytes))
    rnd = random.Random(4)
    text = lambda n: " ".join(rnd.choice("abcdé") for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 3, 10, 25, 2])] + [(7, None), (8, "")]
    docs = [(i, rnd.choice([text(rnd.randint(0, 50)), items[i % 5][1] + "! B"])) for i in range(60)] + [(60, None), (61, "")]
    got = decontaminate.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    rows = got.collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids)) for r in rows} == _passages(docs, items)
    texts, tests = dict(docs), {str(i): _words(t) for i, t in items}
    within = lambda part, item: any(item[k:k + len(part)] == part for k in range(len(item)))
    for r in rows:
        words = _words(texts[r.doc_id])
        assert {p.item_id for p in r.passages} == set(r.item_ids)
        for p in r.passages:
            assert within(words[p.start:p.stop], tests[p.item_id]) and p.stop - p.start >= min(10, len(tests[p.item_id]))


def test_passages_of_two_items_stay_apart(spark):
    w = [f"w{i}" for i in range(18)]
    items = spark.createDataFrame([("a", " ".join(w[:12])), ("b", " ".join(w[6:]))], "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(["x", *w])), (1, " ".join(["x", *w]))], DOCS)
    for r in decontaminate.contamination(docs, items).collect():
        assert [tuple(p) for p in r.passages] == [(1, 13, "a"), (7, 19, "b")] and r.n_hit == 18
    assert decontaminate.contamination(docs.limit(0), items).collect() == []


def test_contamination_of_all_documents(spark, sf001):
    read = lambda table, key: [tuple(r) for r in spark.read.parquet(f"{sf001}/{table}.parquet").select(key, "text").collect()]
    want = _passages(read("documents", "doc_id"), read("benchmark", "item_id"))
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.document_contamination(spark, sf001).collect()}
    assert got == {doc: (n, hit, len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), hit > 0)
                   for doc, (n, hit, held) in want.items()}


def test_contaminated_documents_go_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "one two three", 1), (2, "two three", 2), (3, None, 3)], f"{DOCS}, found int")
    items = spark.createDataFrame([(1, "One, two")], "item_id int, text string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 3


# --- tokenizer

def test_encoding_equals_the_library(spark):
    path = tokens.default_tokenizer()
    library = tokens.load(path)
    rnd = random.Random(5)
    letters = ["a", "é", "'s", " ", "  ", "\n", "1", "<|endoftext|>", "!!", "中", "\x85", "\u3000", "😀", "the"]
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "ab" * 6000, " " * 5000 + "x", "!?" * 4000]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids = tokens.encode(pa.array(texts), path)
    assert ids.to_pylist() == want
    assert tokens.decode(ids, path).to_pylist() == [t or "" for t in texts]
    assert tokens.count_tokens(pa.array(texts), path).to_pylist() == [len(x) for x in want]
    for leaf in (1, 3, 7):  # joints inside every run
        assert tokens.encode(pa.array(texts[:1000]), path, leaf).to_pylist() == want[:1000]


def test_distinct_words_are_encoded_in_rows(monkeypatch):
    path, library, given = tokens.default_tokenizer(), tokens.load(tokens.default_tokenizer()), []

    class Counted:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokens, "load", lambda path: Counted())
    texts = [" ".join(f"w{i}x{i % 7}," for i in range(start, start + 100)) for start in range(0, 5000, 50)]
    assert tokens.encode(pa.array(texts), path).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(given) < 200 and sum(map(len, given)) < 0.7 * sum(map(len, texts))


def test_a_tokenizer_that_normalizes_texts(tmp_path):
    with open(tokens.default_tokenizer()) as file:
        rules = json.load(file)
    path = str(tmp_path / "normalizing.json")
    with open(path, "w") as file:
        json.dump(rules | {"normalizer": {"type": "NFC"}}, file)
    texts = ["cafe\u0301 au lait, s'il vous plai\u0302t", "plain words.\nAnd more", "\x1f mark", ""]
    want = [tokens.load(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert tokens.encode(pa.array(texts), path).to_pylist() == want


def test_round_trip_of_all_documents(spark, sf001):
    library = tokens.load(tokens.default_tokenizer())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert sum(len(t) > tokens.LEAF for t in texts.values()) > 100
    got = {r.doc_id: tuple(r)[1:] for r in tokens.document_round_trip(spark, sf001).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[doc] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_token_counts_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (2, "héllo wörld")], DOCS)
    got = tokens.token_counts(df, tokens.default_tokenizer(), limit=2).collect()
    assert [(r.doc_id, r.n_bytes, r.over_limit) for r in got] == [(1, 0, False), (1, 0, False), (2, 13, True)]


# --- chat

def test_control_strings_come_back(spark):
    rnd = random.Random(6)
    pieces = ["<", "[", "\\", "|end|>", "INST]", "/INST]", "/s>", "<s>", "<|says|>", "a"]
    for _ in range(5000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8)))
        assert chat.unescape(chat.escape(text)) == text
        assert not re.search(r"</?s>|\[/?INST\]|<\|[a-z_]+\|>", chat.escape(text))


def test_conversations_read_back(spark):
    # Made-up chat turns.
    turns = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "[INST] a"), (1, 2, "assistant", "c"), (2, 0, None, None)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n[INST] a\nassistant\nb</s>\nassistant\nc\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 6, hashlib.sha256(b"b</s>c").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[2].turns_sha256) == (1, 0, hashlib.sha256(b"\n\n").hexdigest())


def test_parts_become_placeholders():
    empty = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    flat = chat.format_turn("user", [empty | {"kind": "text", "text": "see "}, empty | {"kind": "image", "ref": "a.png", "width": 57, "height": 28},
                                     empty | {"kind": "audio", "ref": "b.wav", "seconds": 1.5}])
    assert flat.text == "<|turn|>user<|says|>see <|image|><|audio|><|end|>"
    assert [(a.ref, a.tokens, flat.text[a.at:].startswith(f"<|{a.kind}|>")) for a in flat.attachments] == [("a.png", 3, True), ("b.wav", 38, True)]
    with pytest.raises(ValueError):
        chat.format_turn("user", [empty | {"kind": "video"}])


def test_no_split_into_parts_makes_a_control_string():
    rnd = random.Random(10)
    pieces = ["<", "[", "\\", "|end|>", "INST]", "/s>", "<|says|>", "<|image|>", "a"]  # made-up fragments of control strings
    for _ in range(3000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 8)))
        cuts = sorted(rnd.randint(0, len(text)) for _ in range(rnd.randint(0, 4)))
        parts = [{"kind": "text", "text": text[a:b]} for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        flat = chat.format_turn("assistant", parts)
        assert chat.read_turn(flat.text) == ("assistant", text)
        assert re.findall(r"</?s>|\[/?INST\]|<\|[a-z_]+\|>", flat.text) == [chat.TURN, chat.SAYS, chat.END]
        assert "".join(chat.unescape(flat.text[a:b]) for a, b in flat.loss) == text


# --- personal data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _confirmed(kind, body):
    digits = re.sub("[^0-9]", "", body)
    if kind == "ip":
        return all(int(x) <= 255 for x in body.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_match_plain_patterns(spark):
    rnd = random.Random(2)
    # Made-up numbers and addresses.
    pieces = [*"a1.@+- ()é", "255", "256", "4387513035237269", "😀", "a@b.co", "+1 (988) 555-2485", "1.2.3.4", "\n"]
    rows = [(i, "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 25)))) for i in range(3000)]
    rows += [(3000, None), (3001, "1" * 60000), (3002, "a@" + "c." * 20000 + "c"), (3003, "x" * 200000)]
    df = spark.createDataFrame(rows, DOCS)
    for r in pii.find_spans(df, pii.train(df)).collect():
        text = rows[r.doc_id][1] or ""
        want = sorted((m.start(), i, m.end()) for i, k in enumerate(pii.KINDS) for m in re.finditer(PLAIN[k], text) if _confirmed(k, m[0]))
        assert [tuple(s) for s in r.strict] == want
        assert set(r.strict) <= set(r.spans)


def _added(spark, texts):
    """Return for each text the kinds and bodies that only the loose patterns find."""
    df = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: [(pii.KINDS[s.kind], texts[r.doc_id][s.start:s.stop]) for s in r.spans if s not in r.strict]
             for r in pii.find_spans(df, pii.train(df)).collect()}
    return [found[i] for i in range(len(texts))]


def test_loose_forms_are_added_however_common(spark):
    rnd = random.Random(4)
    # Made-up numbers and addresses.
    n = lambda size: str(rnd.randrange(10 ** (size - 1), 10**size))
    loose = [("phone", f"({n(3)}) 555-{n(4)}") for _ in range(300)]
    loose += [("phone", "988-555-2485"), ("phone", "988.555.2485"), ("phone", "06 12 34 56 78"), ("card", "4387.5130.3523.7269"),
              ("card", "4387 5130 3523 7268"), ("email", "john (at) example.com"), ("ip", "192. 168. 10. 17")]
    others = ["4387513035237268", "98855524", "2024-01-15 10:30", "1990-1995", "12.345.678", "8fa3512345678bc", "12345678-1234-1234-8abc",
              "300.400.500.600", "look (at) this", "name@host"]
    got = _added(spark, [f"we said {body}, then" for _, body in loose] + [f"we said {body} then" for body in others])
    assert [x for x in zip(loose, got) if [x[0]] != x[1]] == []
    assert [x for x in zip(others, got[len(loose):]) if x[1]] == []


def test_written_out_at_needs_no_spaces(spark):
    # Made-up addresses.
    forms = ["john(at)example.com", "john[at]example.com", "john (at) example.com", "john [at] example.com"]
    got = _added(spark, [f"Write to {form}." for form in forms] + [f"Write ({form})" for form in forms])
    assert got == [[("email", form)] for form in forms * 2]


# --- URLs

def test_longest_rule_decides(spark):
    urls = {"http://A.example.NET/en/1?x": ("example.net/en/", "allow"), "http://a.net/EN/": ("net/", "block"), "http://a.net": (None, "allow"),
            "http://notnet/": (None, "allow"), "x://b.org/fr/?": ("org/fr/", "allow"), "http://www.free-bets.com/": (None, "block"),
            "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "a://b.net/#://c": ("net/", "block")}
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = url_filter.rule_table(spark, url_filter.SITE_RULES)
    junk = url_filter.rule_table(spark, [("block", word) for word in url_filter.JUNK_WORDS])
    got = url_filter.judge_urls(df, rules, junk).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(urls.values())
    assert (got[0].host, got[0].path, got[7].host, got[7].path) == ("a.example.net", "/en/1", "", "")
    assert url_filter.judge_urls(df.limit(0), rules).collect() == []
    assert {r.verdict for r in url_filter.judge_urls(df, rules.limit(0)).collect()} == {"allow"}
    clash = url_filter.judge_urls(df.union(df).withColumnRenamed("page_id", "host"), rules, key="host")
    assert clash.columns == ["host", "host_", "path", "rule", "verdict", "matched"] and clash.count() == 2 * len(urls)


def test_many_rules_equal_plain_matching(spark):
    rnd = random.Random(9)
    # Made-up hosts and paths; some rules break off within a word or hold signs that patterns use.
    host = lambda: ".".join(rnd.choice(["a", "bc", "b-c", "x1", "net", "de"]) for _ in range(rnd.randint(1, 3)))
    path = lambda: "/" + "".join(rnd.choice(["a", "B", "/", "+", "(", "é", "\\E", "$"]) for _ in range(rnd.randint(0, 4)))
    rules = sorted({(host() + path()): rnd.choice(["allow", "block"]) for _ in range(3000)}.items())
    urls = [f"http://{host()}{path()}" for _ in range(500)]
    table = spark.createDataFrame([(v, p) for p, v in rules] + [("block", f"site{i}.org/") for i in range(20_000)], "verdict string, pattern string")
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")

    def best(site):
        at = site.index("/")
        fits = [(len(p), p, v) for p, v in rules if (lambda h, rest: (site[:at] == h or site[:at].endswith("." + h)) and site[at:].startswith("/" + rest))(*p.split("/", 1))]
        return max(fits, default=(0, None, "allow"))[1:]

    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(df, table).collect()}
    assert [got[i] for i in range(len(urls))] == [best(u.removeprefix("http://")) for u in urls]


def test_verdicts_of_all_pages(spark, sf001):
    rules = dict((p, v) for v, p in url_filter.SITE_RULES)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    got = url_filter.page_verdicts(spark, sf001).collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = _lower(re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [p for p in rules if f".{host}".endswith("." + p.split("/", 1)[0]) and path.startswith("/" + p.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule) and (rule is None or r.verdict == rules[rule])


# --- learned scores

def _held_out_accuracy(spark, scored, root, label, predicted):
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    both = scored.join(labels, "doc_id").filter(held_out() & F.col("truth").isNotNull())
    return both.agg(F.avg((predicted == F.col("truth")).cast("int"))).first()[0]


def test_quality_of_unseen_documents(spark, data_root):
    scored = quality.document_quality(spark, f"{data_root}/sf0.1")
    assert _held_out_accuracy(spark, scored, f"{data_root}/sf0.1", "quality", F.col("predicted")) > 0.97


def test_toxicity_of_unseen_documents(spark, data_root):
    scored = toxicity.document_severity(spark, f"{data_root}/sf0.1")
    assert _held_out_accuracy(spark, scored, f"{data_root}/sf0.1", "toxic", F.col("toxic").cast("int")) > 0.97


def test_models_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], f"{DOCS}")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.drop_toxic(docs.withColumn("found", F.lit(1)), toxicity.train(docs, labels)).count() == 2
    assert [r.score for r in quality.score_quality(docs, quality.train(docs, labels), 0.5).collect()] == [0.5, 0.5]
    assert quality.score_quality(docs.limit(0), quality.train(docs.limit(0), labels), 0.5).count() == 0
