"""Near duplicates by exact Jaccard similarity of word n-grams.

The links are the large enough entries of the product of the document by n-gram incidence matrix
with its transpose. Computing it whole would take all pairs, so the rows are blocked first:

1. One pass turns each text into its set of n-gram hashes and counts, in a table of fixed size, how
   many sets hold each n-gram. Texts with equal sets are one node from here on.
2. Two sets similar enough to link differ in a bounded number of n-grams. If the n-grams are dealt
   over more parts than that, the two sets agree on a whole part, so nodes that share a part go to
   the same block, for each class of sizes apart. Very common n-grams are left out of the parts, so
   passages that many documents quote do not tie them together; leaving n-grams out never raises the
   number of differences.
3. Each block's product is summed up over slices of n-grams. Pairs that can no longer reach the
   overlap that their sizes ask for are discarded on the way. Blocks with many n-grams or members
   are dealt over tasks by pairs of sub-blocks.

No link is lost and nothing is sampled. Sets are compared as 64-bit hashes of their n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.batches import add_chunks, by_bytes, chunks, runs
from filmfold.llm.components import connected_components
from filmfold.llm.words import BY_SPACE, Words, mix
from filmfold.session import fresh_dir

#: Slots of the table that counts n-grams.
SLOTS = 1 << 20
#: An n-gram is very common if its slot counts so many sets more than chance would put there.
COMMON = 30
#: N-grams that the members of one block hold at most, unless a single member holds more.
BLOCK_NGRAMS = 4_000_000
#: Members of one block, about. A task holds the overlaps of two blocks' members.
BLOCK_MEMBERS = 2_500


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' distinct n-gram hashes, sorted within each text, and the texts' offsets.

    A text of fewer than ``n`` words, but not none, has its whole sequence as its only n-gram.
    """
    words = Words(texts, BY_SPACE)
    starts, ends = words.offsets[:-1], words.offsets[1:]
    end, first = np.repeat(ends, ends - starts), np.repeat(starts, ends - starts)
    at = np.arange(len(words.hashes))
    grams = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        grams = mix(grams * np.uint64(3) + np.where(at + k < end, padded[k:k + len(at)], np.uint64(k)))
    whole = (at + n <= end) | ((at == first) & (end - first < n))
    offsets = np.concatenate([[0], np.cumsum(whole)])[words.offsets]
    grams = grams[whole]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[offsets[:-1][offsets[:-1] < len(grams)]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def node_ids(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one value for each set, equal for equal sets."""
    return mix(_sums(mix(grams), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


class Scheme:
    """How sets of each size are dealt over parts so that sets similar enough agree on one."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, bounds = percent, [1]
        while bounds[-1] < largest:
            # A set's larger partner is in the same class or the next.
            bounds.append(max(bounds[-1] * 3 // 2, bounds[-1] * 100 // percent + 1))
        self.bounds = np.array(bounds)
        most = self.bounds[1:] - 1  # size of a pair's smaller set in each class
        self.reach = most * 100 // percent  # and of its larger
        self.differ = (most + self.reach) * (100 - percent) // (100 + percent)
        self.parts = self.differ + 2 + self.differ // 6

    def classes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indexes into ``sizes`` with a class for each; some sets belong to two classes."""
        own = np.searchsorted(self.bounds, sizes, "right") - 1
        also = np.flatnonzero((own > 0) & (sizes <= self.reach[own - 1]))
        kept = np.flatnonzero(sizes > 0)
        rows, classes = np.concatenate([kept, also]), np.concatenate([own[kept], own[also] - 1])
        open_ = self.differ[classes] > 0  # else only equal sets link
        return rows[open_], classes[open_]


def places(nodes: np.ndarray, sizes: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of sets and a value for each class that a set belongs to; blocks form among these."""
    rows, classes = scheme.classes(sizes)
    return rows, mix(nodes[rows].view(np.uint64) + (classes + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def rarity(counts: np.ndarray) -> np.ndarray:
    """Return for each slot how telling its n-grams are, by the number of sets that it counts; 0 for very common ones."""
    common = counts > counts.mean() + 6 * np.sqrt(counts.mean()) + COMMON
    bits = np.log2(max(counts.sum(), 1) / np.maximum(counts, 1))
    return np.where(common, 0, np.clip(6 * bits, 1, 255)).astype(np.uint8)


def part_keys(grams: np.ndarray, offsets: np.ndarray, telling: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray]:
    """Return keys, and for each the index of its set's place; sets similar enough share one key at least.

    Of all parts, similar sets agree on more than the number that each leaves out here, if all sets
    leave out the least telling ones. So unrelated sets seldom meet over a part of one n-gram.
    """
    weights = telling[grams >> np.uint64(64 - 20)].astype(np.int64)
    keys, owners = [], []
    for place, (row, kind) in enumerate(zip(*scheme.classes(np.diff(offsets)), strict=True)):
        own, weight = (x[offsets[row]:offsets[row + 1]] for x in (grams, weights))
        few, needed = own[weight > 0], scheme.differ[kind] + 1
        tag = np.uint64((int(kind) + 1) * 0xD6E8FEB86659FD93 % 2**64)
        filled = 0
        if len(few):
            part = ((few >> np.uint64(32)) * np.uint64(scheme.parts[kind])) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            filled = len(first)
            found = np.add.reduceat(mix(few ^ tag), first) + part[first]
            best = np.lexsort((found, -np.add.reduceat(weight[weight > 0], first)))[:needed]
            keys.append(found[best])
            owners.append(np.full(len(best), place))
        if filled < needed:
            # Too few parts are filled: the most telling n-grams do the same.
            best = np.lexsort((own, -weight))[:needed]
            keys.append(own[best] + tag)
            owners.append(np.full(len(best), place))
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return mix(np.concatenate(keys)).view(np.int64), np.concatenate(owners)


def linked_roots(sets: list[np.ndarray], percent: int, width: int = 4_000_000) -> np.ndarray:
    """Return for each set the smallest index that links of ``percent`` similarity lead to.

    The overlaps are summed up over slices of n-grams. After each slice, sets that no longer have a
    partner within reach of the overlap that their sizes ask for leave the product.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[columns] > 1
    order = np.argsort(columns[shared], kind="stable")
    columns, rows = columns[shared][order], rows[shared][order]
    need = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    rest = np.bincount(rows, minlength=len(sets))
    alive = np.arange(len(sets))
    at = 0
    while at < len(rows) and len(alive) > 1:
        last = np.searchsorted(columns, columns[at] + max(64, width // len(alive)), "left")
        place = np.full(len(sets), -1)
        place[alive] = np.arange(len(alive))
        r, c = place[rows[at:last]], columns[at:last] - columns[at]
        used, c = np.unique(c[r >= 0], return_inverse=True)
        block = np.zeros((len(alive), len(used)), np.float32)
        block[r[r >= 0], c] = 1
        overlap[np.ix_(alive, alive)] += block @ block.T
        rest -= np.bincount(rows[at:last], minlength=len(sets))
        bound = overlap[np.ix_(alive, alive)] + np.minimum.outer(rest[alive], rest[alive])
        able = bound >= need[np.ix_(alive, alive)]
        np.fill_diagonal(able, False)
        alive = alive[able.any(1)]
        at = last
    links = overlap >= need
    roots = np.full(len(sets), -1)
    for i in range(len(sets)):
        if roots[i] < 0:
            reached = edge = np.arange(len(sets)) == i
            while edge.any():
                edge = links[edge].any(0) & ~reached
                reached = reached | edge
            roots[reached] = i
    return roots


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, ``n_shingles`` (distinct n-grams) and ``component_id`` for each row of ``df``.

    Two texts link if their sets' Jaccard similarity is ``percent`` or more; ``component_id`` is the
    smallest id that links lead to, the row's own included. Words end at white space and A-Z count as
    a-z. Texts without words, and null texts, link with nothing. Repeated rows are returned as
    often as they come. A null id is returned with its group's smallest id, if any.
    """
    spark = df.sparkSession
    work = fresh_dir(spark, "near-duplicates")
    docs = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    scheme = Scheme(percent)

    names = ["id", "size", "node", "places", "chunk", "counts"]

    def measure(batches):
        counts = np.zeros(SLOTS)
        for batch in by_bytes(batches, "text"):
            grams, offsets = ngram_sets(batch.column("text"), words)
            counts += np.bincount((grams >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
            nodes, sizes = node_ids(grams, offsets), np.diff(offsets)
            rows, own = places(nodes, sizes, scheme)
            order = np.argsort(rows, kind="stable")
            held = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[order], np.arange(len(nodes) + 1)).astype(np.int32)), pa.array(own[order]))
            none = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(nodes), held, *none], names)
        numbers, parts = chunks(counts)
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(parts), pa.list_(pa.int64())), numbers, parts], names)

    docs.mapInArrow(measure, "id bigint, size bigint, node bigint, places array<bigint>, chunk int, counts binary").write.parquet(f"{work}/sets")
    measured = spark.read.parquet(f"{work}/sets")
    sets = measured.filter("chunk is null").select("id", "size", "node", "places")

    counts = add_chunks(measured.filter("chunk is not null").select("chunk", "counts"), SLOTS)
    telling = rarity(counts)

    def share(batches):
        seen: set[int] = set()
        for batch in by_bytes(batches, "text"):
            grams, offsets = ngram_sets(batch.column("text"), words)
            nodes = node_ids(grams, offsets)
            keys, owners = part_keys(grams, offsets, telling, scheme)
            rows, own = places(nodes, np.diff(offsets), scheme)
            new = np.array([n not in seen and not seen.add(n) for n in nodes.tolist()], bool)
            kept = new[rows[owners]] if len(owners) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.array(own[owners[kept]])], ["key", "node"])

    def tie(batches):
        """Tie each place of a key to the key's first."""
        last_key, last_first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, nodes = (batch.column(c).to_numpy() for c in ("key", "node"))
            new = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            firsts = np.where(first >= 0, nodes[first], nodes[0] if last_first is None else last_first)
            last_key, last_first = keys[-1], firsts[-1]
            apart = firsts != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(firsts[apart])], ["a", "b"])

    ties = (docs.select("text").mapInArrow(share, "key bigint, node bigint").repartition("key").sortWithinPartitions("key", "node")
            .mapInArrow(tie, "a bigint, b bigint").distinct())
    near = connected_components(ties)

    nodes = sets.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("places").alias("places"))
    members = (nodes.filter("id is not null").select("id", "size", F.explode("places").alias("place"))
               .join(near.withColumnRenamed("node", "place"), "place"))
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_NGRAMS, F.count("*") / BLOCK_MEMBERS)).cast("int").alias("n"))
    own = F.struct("root", "n", F.pmod("place", "n").cast("int").alias("own"))
    dealt = members.join(blocks, "root").groupBy("id").agg(F.collect_list(own).alias("blocks"))  # two at most

    def spread(batches):
        for batch in by_bytes(batches, "text"):
            grams, offsets = ngram_sets(batch.column("text"), words)
            held = [grams[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("blocks"), pa.array(node_ids(grams, offsets)), pa.array(held, pa.binary())],
                                             ["blocks", "node", "grams"])

    def multiply(batches):
        for run in runs(batches, ["root", "i", "j"]):
            table = pa.Table.from_batches(run)
            found = dict(zip(table["node"].to_pylist(), table["grams"].to_pylist(), strict=True))
            order = sorted(found)
            roots = linked_roots([np.frombuffer(found[n], np.uint64) for n in order], percent)
            linked = [(n, order[r]) for n, r in zip(order, roots, strict=True) if n != order[r]]
            if linked:
                a, b = zip(*linked, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # A sub-block meets each other one; its own members meet there too.
    other = F.explode(F.when(F.col("n") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("n") - 1), F.col("own"))))
    links = (docs.join(dealt, "id").select("blocks", "text")
             .mapInArrow(spread, "blocks array<struct<root:bigint,n:int,own:int>>, node bigint, grams binary")
             .select("node", "grams", F.inline("blocks")).select("root", "own", "node", "grams", other.alias("other"))
             .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "grams")
             .repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(multiply, "a bigint, b bigint"))
    components = connected_components(links)

    least = nodes.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = least.groupBy("root").agg(F.min("id").alias("component_id"))
    by_node = least.join(smallest, "root").select("node", "component_id")
    return sets.drop("places").join(by_node, "node").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return the rows of ``df`` without those that have a near duplicate of smaller id.

    Other columns stay, and so do rows without an id.
    """
    found = near_duplicates(df, words, percent, key, text)
    path = f"{fresh_dir(df.sparkSession, 'dropped')}/ids"
    found.filter(F.col(key) != F.col("component_id")).select(key).distinct().write.parquet(path)
    # Stored ids have a known size, so the texts only move where these are too many to broadcast.
    return df.join(df.sparkSession.read.parquet(path), key, "left_anti").select(*df.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles are at least 90% the same."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
