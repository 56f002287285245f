"""Neighbour search, conversation repair and tokenizer alignment against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from filmfold.llm import alignment, neighbours, structure, tokens
from filmfold.llm.tokens import default_tokenizer, token_bytes

# --- nearest neighbours


def _nearest(queries, rows, k):
    """Compare every query with every row."""
    usable = {i: v for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    found = []
    for q, _ in queries:
        if q in usable:
            # Python's own sum corrects for rounding; plain additions do not.
            scores = [(-reduce(lambda total, ab: total + ab[0] * ab[1], zip(usable[q], v, strict=True), 0.0), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            found += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("tile_bytes", [neighbours.TILE_BYTES, 2000])
def test_neighbours_equal_brute_force(spark, tile_bytes):
    """Made-up vectors with copies, close copies and vectors that take no part; small tiles spread them over a grid."""
    chance = np.random.default_rng(3)
    base = chance.normal(size=(12, 5)).round(2)
    rows = [(i, [float(x) for x in base[i % 12] + (i % 3 == 0) * chance.normal(size=5) / 100]) for i in range(300)]
    rows += [(400, None), (401, [0.0] * 5), (402, [1.0, None, 0.0, 0.0, 1.0]), (403, [float("nan")] * 5), (404, [float("inf")] * 5), (405, []),
             (406, [1e-3, 2.0]), (420, [3.0, 4.0]), (-20, [1e9] * 5)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumnRenamed("vec_id", "id")
    queries = df.filter("id % 20 = 0")
    got = neighbours.nearest(queries, df, 7, key="id", tile_bytes=tile_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(_nearest([r for r in rows if r[0] % 20 == 0], rows, 7))


def test_neighbours_of_empty_tables(spark):
    df = spark.createDataFrame([(20, [1.0, 2.0]), (20, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest(df.limit(0), df, 3).count() == 0
    assert neighbours.nearest(df, df.limit(0), 3).count() == 0
    assert neighbours.nearest(df, df, 3).count() == 0


def test_rounded_vectors_stay_within_their_error():
    vectors = np.random.default_rng(4).normal(size=(50, 8))
    code, scale, length, lost = neighbours.codes(vectors)
    about = (code @ code.T) * scale[:, None] * scale
    error = lost[:, None] * length + (length + lost)[:, None] * lost
    assert (np.abs(vectors @ vectors.T - about) <= error + 1e-12).all()


# --- conversation structure


def _cheapest(turns):
    """Dynamic programming over cost and letters."""
    best = None
    for at in range(len(turns), -1, -1):
        now = {}
        for state in range(4):
            ways = [(structure.END[state], "")] if at == len(turns) else []
            if at < len(turns):
                ways += [(a.cost + best[a.state][0], a.letter + best[a.state][1]) for a in structure._TURN_ARCS[turns[at]][state] if a.used]
            now[state] = min(ways)
        for _ in range(4):
            for state in range(4):
                now[state] = min([now[state], *((a.cost + now[a.state][0], a.letter + now[a.state][1]) for a in structure._END_ARCS[state])])
        best = now
    return best[structure.EMPTY]


def test_auction_finds_the_cheapest_and_first_repair():
    chance = random.Random(1)
    for _ in range(3000):
        turns = bytes(chance.choice([0, 1, 2, 1, 2, 1, 2, 3, 5, 9, 13, 14, 12, *range(16)]) for _ in range(chance.choice([0, 1, 2, 3, 5, 8, 20, 40])))
        edits, _ = structure.Lattice(turns).trace(structure.EMPTY)
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == _cheapest(turns)


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")


def test_a_conversation_over_many_tasks_is_repaired_as_a_whole(spark):
    """One made-up conversation holds nearly all rows, so every task has a part of it."""
    chance = random.Random(2)
    rows = [(7, i, chance.choice(["user", "assistant", "assistant", "system", "tool"]), chance.choice(["Yes.", f"No {i}.", f"cut {i}", " "])) for i in range(2000)]
    few = [(1, 0, "user", "Hi."), (9, 0, "assistant", "Hi.")]
    repaired, report = structure.repair_conversations(_turns(spark, rows + few))
    assert report.count() == 3
    seen, codes = set(), []
    for _, _, role, text in rows:
        fault = 1 if not text.strip() else 2 if (role, text) in seen else 0 if text[-1] == "." else 3
        seen.add((role, text))
        codes.append({"s": 0, "u": 1, "a": 2}.get(role[0], 3) + 4 * fault)
    got = report.filter("conv_id = 7").first()
    assert (got.cost, got.audit) == _cheapest(bytes(codes))
    assert got.illegal == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    roles = [r.role for r in repaired.filter("conv_id = 7").orderBy("part", "step").collect()]
    assert roles[roles[0] == "system":] == ["user", "assistant"] * (len(roles) // 2)


def test_odd_turns_have_defined_repairs(spark):
    """Null ids, turns, roles and texts, repeated rows, and a conversation without any turn."""
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."),
            (None, 0, "user", "Hello"), (3, 1, "user", "x" * 300_000 + ".")]
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (1,)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:-1] for r in structure.repair_report(_turns(spark, rows), ids).collect()}
    assert got == {1: (1, 1, 1, 0, 2, 4, "DKKD"), 2: (0, 0, 0, 0, 0, 0, ""), 3: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 0, 2, "D")}
    assert structure.repair_report(_turns(spark, []), ids.limit(0)).count() == 0


# --- tokenizer alignment

MODEL = os.path.join(os.path.dirname(default_tokenizer()), "piece_bpe_32k.model")


def _aligned(texts):
    """Encode whole texts and compare the ends of all tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, known = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=MODEL), token_bytes(default_tokenizer())
    a.encode_special_tokens = True
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, links = [], []
    for text in texts:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts = [known[i] for i in ids[0]], [piece(i) for i in ids[1]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = [{len(b"".join(p[:n])): n for n in range(1, len(p) + 1)} for p in parts]
        cuts = [0, *sorted(ends[0].keys() & ends[1].keys())]
        groups = [tuple(i[e.get(x, 0):e[y]] for i, e in zip(ids, ends, strict=True)) for x, y in zip(cuts, cuts[1:], strict=False)]
        rows.append((len(ids[0]), len(ids[1]), len(groups), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
        links.append([(g[0][-1], g[1][-1]) for g in groups])
    count = Counter(x for own in links for x in own)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    return [(*row, len(own), sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own)) for row, own in zip(rows, links, strict=True)]


def test_alignment_equals_whole_texts(spark):
    """Made-up texts with odd white space, special strings and characters that a tokenizer does not keep."""
    chance = random.Random(8)
    parts = [" ", "  ", "\n", "\r\n", "\t", "word", "Word", "don't", "é", "é", "123456", "<|endoftext|>", "</s>", "日本語", "　", "\xa0", "🙂", ";", "}\r", "▁", "\0", "a" * 300]
    texts = [None, "", " ", "\n", " a", "a ", "a  b", *("".join(chance.choices(parts, k=chance.randint(1, 30))) for _ in range(300)), "one two " * 5000]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "block bigint, text string, number bigint").repartition(5)
    got = alignment.align_documents(df, default_tokenizer(), MODEL, key="block").collect()
    assert [tuple(r)[1:] for r in sorted(got)] == _aligned(texts)
    assert alignment.align_documents(df.limit(0), default_tokenizer(), MODEL, key="block").count() == 0


def test_packed_bitmaps_keep_every_number():
    chance = np.random.default_rng(5)
    for n_docs in (1, 15, 16, 17, 1000, 65536):
        numbers = [np.flatnonzero(chance.random(n_docs) < share) for share in (0, 0.001, 0.05, 0.5, 1)]
        row = np.repeat(np.arange(5), [*map(len, numbers)])
        got = alignment.unpack(alignment.pack(row, np.concatenate(numbers), 5, n_docs), n_docs)
        assert sorted(zip(*map(np.ndarray.tolist, got), strict=True)) == sorted(zip(row.tolist(), np.concatenate(numbers).tolist(), strict=True))


def test_pieces_of_a_large_batch_are_encoded_few_at_a_time():
    sizes = []
    known = tokens.Pieces(lambda new: sizes.append(len(new)) or [len(x) for x in new])
    assert [len(x) for x in known.of([" ".join(f"w{i}" for i in range(10_000))])] == [10_000]
    assert sum(sizes) == 10_000 and max(sizes) <= 4_000
