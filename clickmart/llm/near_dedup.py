"""Near-duplicate documents by bottom-k sketches.

1. One hash function maps every word shingle to 64 bits.  A document keeps its
   ``SKETCH`` smallest hashes; documents with equal sets become one node.
2. The ``KEYS`` smallest of them go into inverted lists.  Two sets with a
   Jaccard similarity of 0.85 share none of these with a probability of about
   0.15 ** KEYS, below one in a hundred million.
3. Within each list, two sketches are compared up to where the first of them
   ends.  These are the smallest hashes of the sets' union, at least ``SKETCH`` if
   it has as many, and the share that both sets have estimates the similarity.
   Pairs far below the threshold go; the rest form clusters.
4. Within each cluster the full sets are compared, which decides every link.

Steps 3 and 4 return a spanning forest of the links they find instead of all
pairs, which leaves the same components.  Long lists and clusters are compared
block against block, so a task's memory does not grow with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.grouping import map_groups, pair_blocks
from clickmart.llm.storage import stored
from clickmart.operators.graph import connected_components

SKETCH = 64
KEYS = 10
#: Percent by which an estimate may fall below the threshold: five standard errors at 64 hashes and 80 percent, more above.
MARGIN = 25
LIST_BLOCK = 1024
CLUSTER_BLOCK = 512
#: Bytes of text whose words are held as Python objects at a time.
PIECE = 1 << 22


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, with A-Z in lower case."""
    found, start = [], 0
    while start < len(text):
        stop = start + PIECE
        while stop < len(text) and not text[stop : stop + 1].isspace():
            stop += 1
        words = text[start:stop].lower().split()
        found.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        start = stop
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` words in a row; of all words if there are fewer; none without words."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(width, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        hashes = (hashes ^ words[k : k + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return np.unique(hashes)


def _within(sets: list[np.ndarray], cut: int) -> np.ndarray:
    """How many hashes of each set (row) lie in the range that each other one (column) covers."""
    ends = np.array([s[-1] if len(s) == cut else np.iinfo(s.dtype).max for s in sets], sets[0].dtype)
    return np.stack([np.searchsorted(s, ends, "right") for s in sets])


def spanning_links(sets: list[np.ndarray], percent: int, cut: int | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with ``100 * intersection >= percent * union``.

    Sets of ``cut`` hashes hold only the smallest of a larger set.  A pair counts
    up to where the first of its two sets ends.
    """
    sizes = np.array([len(s) for s in sets])
    within = _within(sets, cut) if cut else sizes[:, None]
    both = within + within.T
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(1, 0)] if 100 * shared >= percent * (both[0, 1] - shared) else []
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Hashes that one set alone has cannot add to an intersection.
    common = np.bincount(column, minlength=len(values)) > 1
    width, keep = int(common.sum()), common[column]
    column, owner = (np.cumsum(common) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)))
    step = 4096
    for first in range(0, width, step):
        a, b = np.searchsorted(column, (first, first + step))
        has = np.zeros((len(sets), min(step, width - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    linked = 100 * shared >= percent * (both - shared)
    links, left = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root] = False
        frontier = [root]
        while frontier:
            reached = np.flatnonzero(linked[frontier].any(axis=0) & left)
            left[reached] = False
            frontier = reached.tolist()
            links += [(i, root) for i in frontier]
    return links


def _sketches(documents: DataFrame, width: int) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, ``text_hash``, ``node`` (digest of the set), ``keys``, ``sketch``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, sketches = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), width)
                sizes.append(len(hashes))
                nodes.append(hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None)
                keys.append(hashes[:KEYS].view(np.int64))
                # The upper halves keep the order.
                sketches.append((hashes[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    batch.column("text_hash"),
                    pa.array(nodes, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "text_hash", "node", "keys", "sketch"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(
        read, f"doc_id {id_type}, n_shingles long, text_hash long, node binary, keys array<long>, sketch binary"
    )


def _links(groups: DataFrame, keys: list[str], values: np.dtype, percent: int, cut: int | None = None) -> DataFrame:
    """``src``, ``dst``: a spanning forest of each group's links between its ``node`` rows by their ``hashes``."""

    def compare(table: pa.Table) -> list[tuple]:
        nodes = table.column("node").to_pylist()
        if len(nodes) < 2:
            return []
        sets = [np.frombuffer(s, values) for s in table.column("hashes").to_pylist()]
        return [(nodes[a], nodes[b]) for a, b in spanning_links(sets, percent, cut)]

    found = map_groups(groups, keys, compare, "src binary, dst binary", [pa.binary(), pa.binary()])
    return stored(found.where("src != dst").distinct(), "links")


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return stored(connected_components(ends, links), "components")


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a key and whose sketches look similar enough."""
    postings = nodes.select("node", F.explode("keys").alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = pair_blocks(postings.join(lists, "key"), F.col("size"), "node", LIST_BLOCK)
    sketches = nodes.select("node", F.col("sketch").alias("hashes"))
    groups = blocks.drop("size").join(sketches, "node")
    return _links(groups, ["key", "low", "high"], np.dtype(np.uint32), percent - MARGIN, SKETCH)


def _confirmed(documents: DataFrame, nodes: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within clusters that hold on the full sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                sets = [shingle_set(t.as_py(), width).tobytes() for t in some.column("text")]
                columns = [some.column(c) for c in ("cluster", "size", "node")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sets, pa.binary())], names=["cluster", "size", "node", "hashes"]
                )

    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = (
        clusters.join(sizes, "component")
        .join(nodes, "node")
        .select("node", "size", F.xxhash64("component").alias("cluster"), "first.*")
    )
    texts = documents.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text")
    )
    sets = (
        texts.join(members, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
        .select("cluster", "size", "node", "text")
        .mapInArrow(read, "cluster long, size long, node binary, hashes binary")
    )
    blocks = pair_blocks(sets, F.col("size"), "node", CLUSTER_BLOCK).drop("size")
    return _links(blocks, ["cluster", "low", "high"], np.dtype(np.uint64), percent)


def _placed(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component`` (NULL without words) per row."""
    rows = stored(_sketches(documents, width), "sketches")
    nodes = stored(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.first("keys").alias("keys"),
            F.first("sketch").alias("sketch"),
        ),
        "nodes",
    )
    clusters = _components(_candidates(nodes, percent))
    components = _components(_confirmed(documents, nodes, clusters, width, percent))
    return (
        rows.select("doc_id", "text_hash", "n_shingles", "node")
        .join(components, "node", "left")
        .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component"))
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Components of documents whose sets of ``width``-word shingles are alike.

    Two documents are linked if their intersection holds at least ``percent``
    percent of their union.  Returns a row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links)
    and ``kept`` (whether it is that document).  A text without words, or NULL, has
    no links.  Rows that repeat a ``doc_id`` are compared as documents of their own.
    """
    placed = _placed(documents, width, percent)
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (
        placed.join(smallest, "component", "left")
        .withColumn("component_id", component_id)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """One document of each component, with its columns, and every text without words.

    The one with the smallest ``doc_id`` stays (a NULL only where all are NULL).
    Rows equal in ``doc_id`` and ``text`` are one document and share its fate.
    """
    placed = _placed(documents, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    one_each = placed.where("component IS NOT NULL").groupBy("component").agg(first.alias("first"))
    alone = placed.where("component IS NULL").select("doc_id", "text_hash").distinct()
    stay = one_each.select("first.doc_id", "first.text_hash").union(alone)
    stay = stored(stay.toDF("_id", "_hash"), "stay")
    same = documents["doc_id"].eqNullSafe(stay["_id"]) & (F.xxhash64(documents["text"]) == stay["_hash"])
    return documents.join(stay, same, "left_semi")
