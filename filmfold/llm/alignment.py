"""Token alignment of two tokenizers over a corpus, with an inverted index of linked token pairs.

Tokenizer A is a byte-level vocabulary file, B a sentencepiece model. Both encode the same bytes: the
text with a space before it. Where tokens of both end at the same byte, the text is cut into groups,
and the two tokens that end there are linked.

How often a pair of ids is linked anywhere tells how reliable a link is. These counts come from an
inverted index. Documents are numbered within blocks, and for each pair a block holds a compressed bitmap
of its documents. Where a document links a pair several times, the further times are written in
binary, each digit in a bitmap of its own (a multiplicity plane). A block has documents of its own, so the bitmaps
of a pair are OR-ed by laying them side by side, and popcounts add up to the corpus's counts. The
postings then carry each pair's count back to the documents.

Neither tokenizer merges across the start of white space that follows another character, so texts
are cut there and each distinct piece is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from filmfold.llm.batches import BATCH_BYTES, by_bytes, free_name, runs
from filmfold.llm.tokens import AT_ONCE, default_tokenizer, token_bytes
from filmfold.session import fresh_dir

#: Documents of a block, at most; a document's number in its block takes 16 bits.
BLOCK_DOCS = 1 << 16
#: Postings after which a block is closed.
BLOCK_POSTINGS = 1_000_000
#: Postings of a block that are packed at once; a pair's stay together.
PACKED_AT_ONCE = 100_000

_LOOSE_SPACE = re.compile(r"\A | (?:\s|\Z)")
#: White space, a word, and whatever follows without a space; white space at the text's end stays with its word.
_PIECE = re.compile(r"\s*\S+(?:(?! )\s+\S*)*(?:\s+\Z)?|\s+")


def cut(text: str) -> list[str]:
    """Cut a text, taken with a space before it, at spaces that follow a word; each piece is given without its first space."""
    if _LOOSE_SPACE.search(text):
        return [p[1:] for p in _PIECE.findall(f" {text}")]
    return text.split(" ")


def _piece_bytes(model) -> list[bytes]:
    """List the bytes that each id of a sentencepiece model stands for."""
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


class Aligner:
    """Encodes and aligns distinct pieces once; holds up to ``most`` of them."""

    def __init__(self, path_a: str, path_b: str, most: int = 150_000):
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True  # their strings inside texts are plain text
        self._bytes_a, self._bytes_b = token_bytes(path_a), _piece_bytes(self._b)
        self.size_b = len(self._bytes_b)
        self._length_a, self._length_b = (np.array([*map(len, x)]) for x in (self._bytes_a, self._bytes_b))
        #: How ids are written: two entries each, within a group and at the end of its tokens.
        self._written = [f"{i}{end}" for n, last in ((len(self._bytes_a), "|"), (self.size_b, ";")) for i in range(n) for end in (",", last)]
        self._written_length = np.array([*map(len, self._written)])
        # A model that merges across a word's end needs whole texts.
        self._whole = any("▁" in self._b.id_to_piece(i).lstrip("▁") for i in range(self.size_b))
        self._most = most
        self.forget()

    def forget(self) -> None:
        """Drop all pieces."""
        self._known: dict[str, int] = {}
        self._groups: list[str | None] = []
        self._sizes = np.zeros((0, 3), np.int64)
        self._starts, self._pairs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, new: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Encode pieces with both tokenizers, and tell which ones both give back byte by byte."""
        # The library's own results take far more memory than the ids, so few are held at once.
        a = [x.ids for i in range(0, len(new), AT_ONCE)
             for x in self._a.encode_batch_fast([f" {w}" for w in new[i:i + AT_ONCE]], add_special_tokens=False)]
        b = self._b.encode(new, num_threads=1)
        given = [f" {w}".encode() for w in new]
        return a, b, np.array([b"".join([self._bytes_a[i] for i in x]) == g == b"".join([self._bytes_b[i] for i in y])
                               for x, y, g in zip(a, b, given, strict=True)], bool)

    def _learn(self, new: list[str]) -> None:
        """Align new pieces, all at once; one that a tokenizer does not give back gets no groups."""
        if not new:
            return
        a, b, kept = self._encode(new)
        if not kept.all():
            a, b = ([x if k else [] for x, k in zip(ids, kept, strict=True)] for ids in (a, b))
        many_a, many_b = (np.fromiter(map(len, ids), np.int64, len(new)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, many_a), (b, many_b)))
        # Bytes at which tokens end, counted through all pieces; a group ends where both have one.
        end_a, end_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        ends = np.zeros((2, 1 + (end_a[-1] if len(a) else 0)), bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        # In writing, a group's A tokens come first: before a token stand all tokens of earlier groups.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before_b, through_a = np.concatenate([[0], np.flatnonzero(last_b) + 1]), np.flatnonzero(last_a) + 1
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + before_b[group_a]] = 2 * a + last_a
        written[np.arange(len(b)) + through_a[group_b]] = 2 * (len(self._bytes_a) + b) + last_b
        text = "".join(map(self._written.__getitem__, written.tolist()))
        stops = np.concatenate([[0], np.cumsum(self._written_length[written])])[np.cumsum(many_a + many_b)].tolist()
        n_groups = np.diff(np.concatenate([[0], np.cumsum(last_a)])[np.cumsum(many_a)], prepend=0)
        self._known.update(zip(new, range(len(self._groups), len(self._groups) + len(new)), strict=True))
        self._groups += [text[i:j - 1] if k else None for i, j, k in zip([0, *stops], stops, kept.tolist(), strict=False)]
        self._starts = np.concatenate([self._starts, len(self._pairs) + np.cumsum(n_groups) - n_groups])
        self._sizes = np.concatenate([self._sizes, np.stack([many_a, many_b, n_groups], 1)])
        self._pairs = np.concatenate([self._pairs, a[last_a] * self.size_b + b[last_b]])

    def align(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's groups as text and its numbers of A tokens, B tokens and groups; then all linked pairs with their text's index.

        A text that is empty or that a tokenizer does not give back has no tokens.
        """
        if len(self._known) > self._most:
            self.forget()
        cuts = [([t] if self._whole else cut(t)) if t else [] for t in texts]
        self._learn([*(set().union(*cuts) - self._known.keys())])
        found, written = [], []
        for names in cuts:
            at = [*map(self._known.__getitem__, names)]
            parts = [self._groups[k] for k in at]
            if None in parts:
                at, parts = [], []
            found.append(at)
            written.append(";".join(parts))
        ends = np.cumsum([0, *map(len, found)])
        at = np.fromiter(chain.from_iterable(found), np.int64, ends[-1])
        sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self._sizes[at], 0)])
        many = self._sizes[at, 2]
        pairs = self._pairs[np.repeat(self._starts[at] - sums[:-1, 2], many) + np.arange(sums[-1, 2])]
        sizes = sums[ends[1:]] - sums[ends[:-1]]
        return written, sizes, pairs, np.repeat(np.arange(len(texts)), sizes[:, 2])


@lru_cache(maxsize=2)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def pack(rows: np.ndarray, numbers: np.ndarray, n_rows: int, n_docs: int) -> pa.Array:
    """Compress a bitmap for each row from sorted (row, document number) entries.

    A bitmap is the list of its 16-bit numbers, or a bit for each document where that is no longer. Its length tells which.
    """
    width = -(-n_docs // 16) * 2
    many = np.bincount(rows, minlength=n_rows)
    dense = 2 * many >= width
    ends = np.concatenate([[0], np.cumsum(np.where(dense, width, 2 * many))])
    out = np.zeros(ends[-1] // 2, np.uint16)
    listed = ~dense[rows]
    first = np.cumsum(many) - many
    out[(ends[rows] // 2 + np.arange(len(rows)) - first[rows])[listed]] = numbers[listed]
    own = rows[~listed]
    np.bitwise_or.at(out, ends[own] // 2 + numbers[~listed] // 16, np.left_shift(1, numbers[~listed] % 16).astype(np.uint16))
    return pa.Array.from_buffers(pa.large_binary(), n_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())


def unpack(bitmaps: pa.Array, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and document number of every entry of packed bitmaps."""
    width = -(-n_docs // 16) * 2
    sizes = pc.fill_null(pc.binary_length(bitmaps), 0).to_numpy(zero_copy_only=False)
    flat = np.frombuffer(b"".join(x or b"" for x in bitmaps.to_pylist()), np.uint16)
    row = np.repeat(np.arange(len(sizes)), sizes // 2)
    dense = sizes[row] == width
    bits = np.unpackbits(flat[dense].view(np.uint8), bitorder="little").reshape(-1, 16)
    word, bit = np.nonzero(bits)
    at = (np.cumsum(sizes // 2) - sizes // 2)[row[dense]]
    return (np.concatenate([row[~dense], row[dense][word]]),
            np.concatenate([flat[~dense].astype(np.int64), (np.flatnonzero(dense) - at)[word] * 16 + bit]))


class Index(NamedTuple):
    """``documents``: key, ``block``, ``number``, ``groups`` and sizes. ``postings``: bitmaps of each block and pair.

    ``key`` is the name that the documents' key has here, which differs from its own if that clashes.
    """

    documents: DataFrame
    postings: DataFrame
    size_b: int
    key: str


def build_index(df: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> Index:
    """Align every whole text and store the result with its inverted index in the shared folder.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not give back byte by byte.
    Every row counts as a document of its own, whatever its key.
    """
    fields = T.StructType.fromDDL("block bigint, number int, n_a bigint, n_b bigint, n_groups bigint, groups string, "
                                  "n_docs int, pair bigint, documents bigint, links bigint, plane int, bitmap binary")
    name = free_name(fields.names, key)
    schema = T.StructType([T.StructField(name, df.schema[key].dataType), *fields])

    arrow = to_arrow_schema(schema)

    def table(n: int, **columns) -> pa.RecordBatch:
        """Make rows of the stored table; columns that are not given are null."""
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow)

    def planes(held: list[np.ndarray], times: list[np.ndarray], block: int, n_docs: int) -> Iterator[pa.RecordBatch]:
        """Yield a block's bitmaps: of a pair's documents (plane -1) and of the digits of their further links."""
        entries, times = np.concatenate(held), np.concatenate(times)
        order = np.argsort(entries, kind="stable")
        entries, times = entries[order], times[order]
        start = 0
        while start < len(entries):
            last = entries[min(start + PACKED_AT_ONCE, len(entries)) - 1] // BLOCK_DOCS
            stop = int(np.searchsorted(entries, (last + 1) * BLOCK_DOCS))
            yield from packed(entries[start:stop], times[start:stop], block, n_docs)
            start = stop

    def packed(entries: np.ndarray, times: np.ndarray, block: int, n_docs: int) -> Iterator[pa.RecordBatch]:
        """Yield the bitmaps of some of a block's pairs, from their sorted entries."""
        pairs, numbers = entries // BLOCK_DOCS, entries % BLOCK_DOCS
        for plane in range(-1, int(times.max(initial=1) - 1).bit_length()):
            own = slice(None) if plane < 0 else ((times - 1) >> plane & 1).astype(bool)
            own_pairs = pairs[own]
            if not len(own_pairs):
                continue
            first = np.flatnonzero(np.diff(own_pairs, prepend=-1))
            row = np.cumsum(np.diff(own_pairs, prepend=-1) != 0) - 1
            many = np.diff(first, append=len(own_pairs))
            n = len(first)
            yield table(n, block=np.full(n, block), n_docs=np.full(n, n_docs), pair=own_pairs[first], plane=np.full(n, plane),
                        documents=many if plane < 0 else np.zeros(n), links=many << max(plane, 0), bitmap=pack(row, numbers[own], n, n_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, n_docs, postings = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32, 0, 0
        held, times = [], []
        for batch in by_bytes(batches, text, BATCH_BYTES // 2):
            if n_docs + batch.num_rows > BLOCK_DOCS or postings > BLOCK_POSTINGS:
                yield from planes(held, times, block, n_docs)
                held, times, block, n_docs, postings = [], [], block + 1, 0, 0
            written, sizes, pairs, of = aligner.align(pc.fill_null(batch.column(text), "").to_pylist())
            entries, many = np.unique(pairs * BLOCK_DOCS + n_docs + of, return_counts=True)
            held.append(entries)
            times.append(many)
            postings += len(entries)
            n = batch.num_rows
            yield table(n, **{name: batch.column(key)}, block=np.full(n, block), number=n_docs + np.arange(n), groups=written,
                        n_a=sizes[:, 0], n_b=sizes[:, 1], n_groups=sizes[:, 2])
            n_docs += n
        if n_docs:
            yield from planes(held, times, block, n_docs)
        # The process lives on beside later stages.
        aligner.forget()
        pa.default_memory_pool().release_unused()

    spark, folder = df.sparkSession, f"{fresh_dir(df.sparkSession, 'alignment')}/index"
    df.select(*dict.fromkeys([key, text])).mapInArrow(run, schema).write.parquet(folder)
    stored = spark.read.parquet(folder)
    return Index(stored.filter("pair IS NULL").select(name, "block", "number", "n_a", "n_b", "n_groups", "groups"),
                 stored.filter("pair IS NOT NULL").select("block", "n_docs", "pair", "documents", "links", "plane", "bitmap"),
                 _aligner(path_a, path_b).size_b, name)


def pair_counts(index: Index) -> DataFrame:
    """Return each linked pair of ids: ``pair, a, b, documents, links`` and whether no other A id is linked with ``b`` more often (``best``)."""
    counts = index.postings.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    counts = counts.select("pair", F.expr(f"int(pair DIV {index.size_b})").alias("a"), F.expr(f"int(pair % {index.size_b})").alias("b"), "documents", "links")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))  # at most a row for each id of the model
    return counts.join(F.broadcast(most), "b").select("pair", "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def score_postings(index: Index, counts: DataFrame) -> DataFrame:
    """Carry the pairs' counts back along the postings: ``block, number, n_links, n_best, count_sum`` of each document with links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["block"]):
            n_docs = rows[0].column("n_docs")[0].as_py()
            total = np.zeros((3, n_docs), np.int64)
            for batch in rows:
                row, number = unpack(batch.column("bitmap"), n_docs)
                times = np.left_shift(1, np.maximum(batch.column("plane").to_numpy(), 0)).astype(np.int64)
                count, best = batch.column("count").to_numpy(), batch.column("best").to_numpy(zero_copy_only=False)
                for k, weight in enumerate((times, times * best, times * count)):
                    np.add.at(total[k], number, weight[row])
            there = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(there), rows[0].column("block")[0].as_py()), pa.int64()), pa.array(there, pa.int32()),
                                              *(pa.array(x[there]) for x in total)], ["block", "number", "n_links", "n_best", "count_sum"])

    scored = index.postings.join(counts.select("pair", F.col("links").alias("count"), "best"), "pair")
    return (scored.select("block", "n_docs", "plane", "bitmap", "count", "best").repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, "block bigint, number int, n_links bigint, n_best bigint, count_sum bigint"))


def align_documents(df: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return for each row its key, ``n_a, n_b, n_groups, groups`` and how well its links agree with the corpus.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts links, ``n_best`` those that are their B id's
    most frequent (ties included), ``count_sum`` adds up the links' counts. Rows without tokens have
    zeros and empty ``groups``.
    """
    index = build_index(df, path_a, path_b, key, text)
    return with_scores(index.documents, score_postings(index, pair_counts(index))).withColumnRenamed(index.key, key)


def with_scores(documents: DataFrame, scores: DataFrame) -> DataFrame:
    """Join documents with what their postings returned."""
    return (documents.join(scores, ["block", "number"], "left").drop("block", "number")
            .fillna(0, ["n_links", "n_best", "count_sum"]))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two public vocabularies over all documents; the groups are given as a SHA-256 digest."""
    folder = os.path.dirname(default_tokenizer())
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("bigint"), "text"),
                        default_tokenizer(), os.path.join(folder, "piece_bpe_32k.model"))
    digests = index.documents.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    return with_scores(digests, score_postings(index, pair_counts(index)))
