"""Byte-pair encoding with a given tokenizer file: token counts, ids and decoding.

The tokenizer's own library does the encoding. Two facts keep it affordable and exact:

* A byte-level tokenizer never merges across the start of white space that follows another
  character, so a text may be cut there ("safe boundary") and its pieces encoded alone. Most words
  repeat, so a task encodes each distinct piece once.
* Two neighbouring encodings may be joined, wherever the text was cut, if the text around the joint,
  encoded again, begins and ends with the tokens that stood there before: every pair of neighbours is
  then one that the encoder itself would leave unmerged.

Counting uses the first alone. Encoding halves each text until its parts are short, encodes the distinct
pieces of all parts at once, and joins the parts again in a tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import attach

#: A space that white space or the end follows; without one, every space is a safe boundary.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_PIECE = re.compile(r"\s*\S+|\s+")
#: Stands at safe boundaries while a text is cut.
_MARK = "\x1f"
_WHITE = r"\s\v\x1c-\x1f\x85\pZ"
#: Texts with a loose space, or with the mark itself, are not cut.
_UNCUT = rf" (?:[{_WHITE}]|\z)|{_MARK}"
#: Besides spaces: a line break after other characters, and punctuation after a letter. An apostrophe may belong to the word.
_BOUNDARIES = (rf"([^{_WHITE}])(\n)", r"(\pL)([!-&(-/:-@\[-`{-~])")
#: Pieces that start with one white character and end with another character.
_IN_ROW = rf"(?s)\A[ \n][^{_WHITE}](?:.*[^{_WHITE}])?\z"
#: Characters that are encoded without being halved.
LEAF = 2_000


def default_tokenizer() -> str:
    """Return the path of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load(path: str):
    """Load a tokenizer file once for each Python process, without truncation or padding."""
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut(text: str) -> list[str]:
    """Cut a text at safe boundaries and name its pieces.

    A name without a space stands for itself with one space before it, the usual case; other names
    are a space and the piece as it is.
    """
    if _LOOSE_SPACE.search(text):
        return [f" {x}" for x in _PIECE.findall(text)]
    names = text.split(" ")
    names[0] = f" {names[0]}"
    return names


def piece(name: str) -> str:
    """Return the piece of text that a name stands for."""
    return name[1:] if name[:1] == " " else f" {name}"


#: Pieces that are encoded at once. The tokenizer's own results take about 2 KB a piece, far more than the ids.
AT_ONCE = 4_000


#: Pieces that are encoded as one text.
ROW = 500


class Pieces:
    """What the encoder gives for each distinct piece, kept up to a bound of entries.

    Most pieces are rare, so a larger bound would cost memory and save few calls.
    """

    def __init__(self, encode_new, most: int = 200_000, longest: int = 100):
        self._encode_new, self._most, self._longest, self._known = encode_new, most, longest, {}

    def of(self, texts: Iterable[str]) -> list[list]:
        """Return for each text the encoded values of its pieces, in order."""
        cuts = [cut(t) for t in texts]
        if len(self._known) > self._most:
            self._known.clear()
        new = list(set().union(*cuts) - self._known.keys())
        known = self._known
        for i in range(0, len(new), AT_ONCE):
            some = new[i:i + AT_ONCE]
            known.update(zip(some, self._encode_new([piece(x) for x in some]), strict=True))
        found = [[*map(known.__getitem__, names)] for names in cuts]
        for name in new:
            if len(name) > self._longest:
                del known[name]
        return found


@lru_cache(maxsize=2)
def _lengths(path: str) -> Pieces:
    tokenizer = load(path)
    return Pieces(lambda new: [len(x) for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)])


def count_tokens(texts: pa.Array, path: str) -> pa.Array:
    """Return the number of tokens of each text, as the tokenizer file gives them; null counts as empty."""
    pieces = _lengths(path).of(pc.fill_null(texts, "").to_pylist())
    return pa.array([sum(x) for x in pieces], pa.int64())


def token_counts(df: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, bytes and tokens of each row's whole text, and whether its tokens exceed ``limit``.

    Only the lengths leave the Arrow function. Each call gets a batch of about equal bytes.
    """
    counted, found = attach(df, text, [key], "n_bytes bigint, n_tokens bigint", lambda texts: (
        pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), count_tokens(texts, tokenizer)))
    return counted.select(key, f"{found}.*").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those that exceed a context of 1,024 tokens."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer(), limit=1024)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """List the bytes of each token. Vocabulary files write bytes as letters: printable ones as themselves, others from U+0100."""
    tokenizer = load(path)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    added = tokenizer.get_added_tokens_decoder()
    tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    tokens |= {i: t.content.encode() for i, t in added.items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(maxsize=2)
def _token_table(path: str) -> pa.Array:
    return pa.array(token_bytes(path), pa.binary())


def _encode_apart(texts: pa.Array, path: str, at_once: int) -> pa.ListArray:
    """Encode each text by itself, few at once."""
    ids = [np.array(x.ids, np.int32) for i in range(0, len(texts), at_once)
           for x in load(path).encode_batch_fast(texts[i:i + at_once].to_pylist(), add_special_tokens=False)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_pieces(pieces: pa.Array, path: str) -> pa.ListArray:
    """Return the token ids of pieces of text.

    The encoder spends more on a text than on a word. So pieces with a safe boundary on both sides are
    encoded in rows, and told apart by the bytes of their tokens. If those are not the bytes of the
    pieces, as with a tokenizer that normalizes texts, every piece is encoded by itself.
    """
    in_row = pc.match_substring_regex(pieces, _IN_ROW)
    plain, others = pieces.filter(in_row), pieces.filter(pc.invert(in_row))
    rows = pa.ListArray.from_arrays(pa.array([*range(0, len(plain), ROW), len(plain)], pa.int32()), plain)
    ids = _encode_apart(pc.binary_join(rows, ""), path, at_once=AT_ONCE // ROW).values
    reached = np.cumsum([0, *pc.binary_length(_token_table(path).take(ids)).to_numpy()])
    ends = np.cumsum([0, *pc.binary_length(plain).to_numpy()])
    cuts = np.searchsorted(reached, ends)
    if reached[-1] != ends[-1] or (reached[cuts] != ends).any():
        return _encode_apart(pieces, path, AT_ONCE)
    found = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), ids), _encode_apart(others, path, AT_ONCE)])
    return found.take(pa.array(np.argsort(np.argsort(~in_row.to_numpy(zero_copy_only=False), kind="stable"))))


def encode_parts(parts: list[str], path: str) -> list[np.ndarray]:
    """Return the token ids of each text, encoding each distinct piece of them once."""
    texts = pa.array(parts, pa.string())
    whole = pc.match_substring_regex(texts, _UNCUT)
    marked = pc.replace_substring(texts.filter(pc.invert(whole)), " ", f"{_MARK} ")
    for boundary in _BOUNDARIES:
        marked = pc.replace_substring_regex(marked, boundary, rf"\1{_MARK}\2")
    uncut = texts.filter(whole)
    lists = pa.concat_arrays([pc.split_pattern(marked, _MARK), pa.ListArray.from_arrays(pa.array(range(len(uncut) + 1), pa.int32()), uncut)])
    lists = lists.take(pa.array(np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))))
    pieces = lists.flatten().dictionary_encode()
    ids = encode_pieces(pieces.dictionary, path).take(pieces.indices)
    ends = ids.offsets.to_numpy()[np.cumsum([0, *pc.list_value_length(lists).to_numpy()])]
    flat = ids.values.to_numpy()
    return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def join_encodings(path: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the encoding of two neighbouring texts from the encodings of each.

    A window of tokens around the joint is encoded again. It grows until its first and last token
    come out as they were, or until it reaches the end of its side. It must not end in white space, which
    the tokenizer splits by what follows.
    """
    if not (len(left) and len(right)):
        return np.concatenate([left, right])
    tokenizer, table, width = load(path), token_bytes(path), 4
    while True:
        near, far = left[-width:].tolist(), right[:width].tolist()
        try:
            window = b"".join([table[i] for i in near + far]).decode()
        except UnicodeDecodeError:  # the window begins or ends inside a character
            width *= 2
            continue
        again = tokenizer.encode(window, add_special_tokens=False).ids
        if (width >= len(left) or again[0] == near[0]) and (
                width >= len(right) or (again[-1] == far[-1] and not window[-1].isspace())):
            return np.concatenate([left[:-width], np.array(again, np.int32), right[width:]])
        width *= 2


def halve(text: str, leaf: int) -> list[str]:
    """Halve a text, and its halves, until no part has more than ``leaf`` characters."""
    n = 1 << max(0, (len(text) - 1) // leaf).bit_length()
    return [text[len(text) * i // n:len(text) * (i + 1) // n] for i in range(n)]


def encode(texts: pa.Array, path: str, leaf: int = LEAF) -> pa.ListArray:
    """Return the token ids of each text; null counts as empty.

    Added tokens written in a text are cut out first, as the tokenizer does. What lies between is halved,
    the parts of all texts are encoded together, and neighbours are joined level by level.
    """
    added = {t.content: np.array([i], np.int32) for i, t in load(path).get_added_tokens_decoder().items()}
    apart = re.compile(f"({'|'.join(map(re.escape, added))})" if added else r"(?!)")
    trees = [[[x] if x in added else halve(x, leaf) for x in apart.split(t)] for t in pc.fill_null(texts, "").to_pylist()]
    parts = iter(encode_parts([part for text in trees for tree in text for part in tree if part not in added], path))
    joined = []
    for text in trees:
        for tree in text:
            level = [added[part] if part in added else next(parts) for part in tree]
            while len(level) > 1:
                level = [join_encodings(path, a, b) for a, b in zip(level[::2], level[1::2], strict=True)]
            joined.append(level[0])
    sizes = np.array([len(x) for x in joined])
    ends = np.cumsum([0, *sizes])[np.cumsum([0, *map(len, trees)])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *joined])))


def decode(ids: pa.ListArray, path: str) -> pa.Array:
    """Return the text of each list of ids; added tokens are written out, broken characters replaced."""
    written = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, _token_table(path).take(ids.values)), b"")
    try:
        return written.cast(pa.string())
    except pa.ArrowInvalid:  # some text has broken characters
        return pa.array([x.decode("utf-8", "replace") for x in written.to_pylist()], pa.string())


def encode_texts(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, token ids (``ids``) and the text decoded from them (``decoded``) for each row's whole text."""
    def both(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encode(texts, tokenizer)
        return ids, decode(ids, tokenizer)

    encoded, found = attach(df, text, [key], "ids array<int>, decoded string", both)
    return encoded.select(key, f"{found}.*")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; ids and text are given as SHA-256 digests."""
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
