"""Benchmark passages in training documents, found with suffix arrays over the documents.

Each batch of documents is a shard with a suffix array of its own: the word positions from which a
whole test window could be read, sorted by the words that follow. Every test suffix is looked up in
it by binary search, which gives all places where its window stands. Windows that follow each other in
a document as they do in one item add up to that item's longest verbatim passages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import attach
from filmfold.llm.words import BY_LETTER, Words

#: Bytes of test items that tasks hold at once; a larger test set is searched for in several passes.
BLOCK_BYTES = 32_000_000

_FIELDS = "n_words bigint, passages array<struct<start:bigint,stop:bigint,item_id:string>>, item_ids array<string>"


class TestSuffixes:
    """The test items' windows: ``width`` words from each word on, or all words of a shorter item."""

    def __init__(self, items: Sequence[tuple[str, str]], width: int):
        self.width = width
        self.names = np.array([i for i, _ in items], object)
        words = Words(pa.array([t for _, t in items], pa.string()), BY_LETTER)
        self.vocabulary = np.unique(words.hashes)
        counts, owner = words.counts(), words.texts()
        rest = words.offsets[1:][owner] - np.arange(len(owner))
        short = (counts[owner] < width) & (rest == counts[owner])
        starts = np.flatnonzero((rest >= width) | short)
        lengths = np.minimum(rest[starts], width)
        self.bits = max(1, int(len(self.vocabulary)).bit_length())
        ids = np.concatenate([self.known(words.hashes), np.zeros(width, np.uint64)])
        rows = np.stack([np.where(k < lengths, ids[starts + k], 0) for k in range(width)] + [lengths.astype(np.uint64)], 1)
        windows, which = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = windows[:, -1].astype(np.int64)
        self.low = self.pack(windows[:, :-1].T)
        # The largest suffix that still begins with the window: every further word is past the vocabulary's last.
        last = np.uint64(2**self.bits - 1)
        self.high = self.pack([np.where(k < self.lengths, windows[:, k], last) for k in range(width)])
        # Where each window stands in the items: window k at places_at[k] to places_at[k + 1].
        order = np.argsort(which.ravel(), kind="stable")
        self.starts, self.items = starts[order], owner[starts[order]]
        self.places_at = np.searchsorted(which.ravel()[order], np.arange(len(windows) + 1))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number words by the test vocabulary, from 1; other words are 0 and end every match."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint64) if len(self.vocabulary) else np.zeros(len(hashes), np.uint64)

    def pack(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Write successive words into as few 64-bit keys as hold them, first word highest."""
        each, keys = 64 // self.bits, []
        for k in range(0, self.width, each):
            key = np.zeros(len(columns[0]), np.uint64)
            for column in columns[k:k + each]:
                key = (key << np.uint64(self.bits)) | column
            keys.append(key)
        return keys

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
        """Return text, first word (counted over all texts) and window of each occurrence, and the words."""
        words = Words(texts, BY_LETTER)
        owner = words.texts()
        ids = np.concatenate([self.known(words.hashes), np.zeros(self.width, np.uint64)])
        # Words that can be read on from each position, up to an unknown word or the text's end.
        at = np.arange(len(owner))
        stop = np.minimum.accumulate(np.where(ids[:len(at)] == 0, at, len(at))[::-1])[::-1]
        run = np.minimum(stop, words.offsets[1:][owner]) - at
        suffixes = np.flatnonzero(run >= (self.lengths.min() if len(self.lengths) else self.width))
        suffixes = suffixes[run[suffixes] > 0]
        keys = self.pack([np.where(k < run[suffixes], ids[suffixes + k], 0) for k in range(self.width)])
        order = np.lexsort(keys[::-1])
        suffixes, keys = suffixes[order], [k[order] for k in keys]
        first, last = _bisect(keys, self.low, False), _bisect(keys, self.high, True)
        found = np.repeat(np.arange(len(first)), last - first)
        places = suffixes[np.arange(len(found)) - np.repeat(np.cumsum(last - first) - last, last - first)]
        return owner[places], places, found, words


def _bisect(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search for many suffixes at once: the first place not below (or, ``after``, above) each."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below, equal = np.zeros(len(low), bool), open_.copy()
        for key, want in zip(keys, wanted, strict=True):
            have = key[np.minimum(middle, len(key) - 1)]
            below |= equal & (have < want)
            equal &= have == want
        right = (below | (equal & after)) & open_
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def passages(texts: pa.Array, tests: TestSuffixes) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each text's number of words, its passages (first word, word after the last, item) and their items."""
    owner, places, found, words = tests.search(texts)
    n = tests.places_at[found + 1] - tests.places_at[found]
    match = np.repeat(np.arange(len(found)), n)
    at = np.arange(len(match)) - np.repeat(np.cumsum(n) - n - tests.places_at[found], n)
    text, start, item = owner[match], places[match], tests.items[at]
    shift, stop = start - tests.starts[at], start + tests.lengths[found[match]]
    order = np.lexsort((start, shift, item, text))
    text, start, item, shift, stop = (x[order] for x in (text, start, item, shift, stop))
    # A passage goes on while the next window stands one word further in both the text and the item.
    goes_on = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(shift) == 0) & (np.diff(start) == 1)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(text)), bool), ~goes_on]))
    last = np.append(first[1:], len(text))[:len(first)] - 1
    text, start, stop, names = text[first], start[first], stop[last], tests.names[item[first]]
    base = words.offsets[text]
    at = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(stop - base), pa.array(names, pa.string())],
                                       ["start", "stop", "item_id"])
    held = [sorted(set(names[a:b])) for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(at), spans), pa.array(held, pa.list_(pa.string()))


def _blocks(items: DataFrame, key: str, text: str, most: int) -> Iterator[list[tuple[str, str]]]:
    """Read the test items in blocks of at most ``most`` bytes of text, or one item; one block at least."""
    block, size = [], 0
    for row in items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if block and size + len(row[1]) > most:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    yield block


def find_passages(df: DataFrame, items: DataFrame, keep: Sequence[str], text: str = "text", width: int = 10,
                  item_key: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, list[str]]:
    """Search whole texts for passages of the test items.

    Returns the ``keep`` columns with one struct column for each block of items (``n_words``,
    ``passages``, ``item_ids``), and those columns' names. A passage is a longest run of words, ``width``
    at least, that stands word for word in the item it names; an item of fewer words counts as a whole. Words are
    runs of letters and digits, A-Z as a-z. Null texts have no words; a null item id is ''.
    """
    found: list[str] = []
    blocks = [TestSuffixes(block, width) for block in _blocks(items, item_key, item_text, block_bytes)]
    for i, tests in enumerate(blocks):
        kept = [*keep, *found]
        if i + 1 < len(blocks) and text not in kept:
            kept.append(text)
        df, name = attach(df, text, kept, _FIELDS, lambda texts, tests=tests: passages(texts, tests))
        found.append(name)
    return df.select(*keep, *found), found


def contamination(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", width: int = 10) -> DataFrame:
    """Return id, ``n_words``, ``n_hit`` (words inside passages), ``passages`` and ``item_ids`` for each row of ``df``."""
    searched, found = find_passages(df, items, [key], text, width)
    spans = F.array_sort(F.flatten(F.array(*(F.col(f)["passages"] for f in found))))
    start = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("at"))
    merged = F.aggregate(spans, start, lambda total, span: F.struct(
        (total["hit"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], total["at"]))).alias("hit"),
        F.greatest(total["at"], span["stop"]).alias("at")))
    return searched.select(F.col(key), F.col(found[0])["n_words"].alias("n_words"), merged["hit"].alias("n_hit"),
                           spans.alias("passages"),
                           F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f)["item_ids"] for f in found))))).alias("item_ids"))


def drop_contaminated(df: DataFrame, items: DataFrame, text: str = "text", width: int = 10) -> DataFrame:
    """Return the rows of ``df`` whose text holds no window of any test item; all columns stay."""
    searched, found = find_passages(df, items, df.columns, text, width)
    for name in found:
        searched = searched.filter(F.size(F.col(name)["passages"]) == 0)
    return searched.drop(*found)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items stand in each document, ten words in a row or more."""
    documents, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(documents, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
