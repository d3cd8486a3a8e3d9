"""Rank all documents for each of many search items, exactly, without scoring most of them.

A document scores the sum over an item's terms of the term's weight times a factor that
grows with its occurrences and shrinks with the document's length. Documents are indexed in
segments that list, for each term searched for, the documents that hold it. A search adds up
the lists of the rarest terms first. Once what the others could still add is less than the
k-th best score so far, only documents already found can win, and they alone are looked up in
the long lists of frequent terms. What two terms could add together is less than the sum of
their best: each segment works out, for the pairs of neighbouring terms that items hold, the
documents that have both and the most those reach, so the search can stop sooner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.repeated_keys import NOWHERE
from sluice.llm.rows import shared_tool
from sluice.llm.words import blocks
from sluice.session import fresh_dir

ITEM_BYTES = 4 << 20  # of item texts searched for at once, which bounds what every worker holds
SEGMENT_POSTINGS = 4_000_000

_SPACE = 0x20
_LETTERS = np.full(256, _SPACE, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _first, _last in ("09", "az"):
    _LETTERS[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]


def terms_only(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and everything but letters, digits and non-ASCII blank."""
    texts = texts.cast(pa.large_string())
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    data = _LETTERS[np.frombuffer(data, np.uint8)] if data is not None else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)


class Items:
    """Search items and their terms. Terms are numbered by ``hashes``, ascending."""

    def __init__(self, found: pa.Table):
        encoded = found.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
        self.names = encoded.dictionary
        self.hashes, term = np.unique(found.column("term").to_numpy().view(np.uint64), return_inverse=True)
        item = encoded.indices.to_numpy()
        self.terms = [term[item == i] for i in range(len(self.names))]

    def weigh(self, documents: int, occurrences: int, holders: dict[int, int]) -> None:
        """Set term weights from the corpus, order every item's terms from rare to frequent, and
        pair them up from the frequent end."""
        self.documents, self.occurrences = documents, occurrences
        self.weights = np.array([
            math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(self.hashes))
        ], np.int64)
        self.terms = [terms[np.lexsort((terms, -self.weights[terms]))] for terms in self.terms]
        self.pairs = sorted({(int(a), int(b)) for terms in self.terms for a, b in zip(terms[-2::-2], terms[::-2])})


class Segment:
    """Some documents with the terms they hold: ``docs[starts[t]:starts[t + 1]]`` hold term ``t``."""

    def __init__(self, items: Items, ids: np.ndarray, sizes: np.ndarray, holders: np.ndarray, docs: np.ndarray, counts: np.ndarray):
        self.ids = ids
        length = 10 + 90 * sizes * items.documents // max(items.occurrences, 1)
        self.starts = np.concatenate([[0], np.cumsum(holders)])
        self.docs, tf = docs, counts.astype(np.int64)
        self.scores = np.repeat(items.weights, holders) * (1_000_000_000 * tf // (1000 * tf + 8 * length[docs]))
        filled = np.flatnonzero(holders)
        self.most = np.zeros(len(holders), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.scores, self.starts[filled])
        self.joint = self._joint(items.pairs)

    def holders(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.docs[own], self.scores[own]

    def _joint(self, pairs: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The most any document gets from both terms of a pair, be it from one or from both."""
        joint, held, scores = {}, None, np.zeros(len(self.ids), np.int64)
        for a, b in pairs:
            if a != held:
                if held is not None:
                    scores[self.holders(held)[0]] = 0
                docs, own = self.holders(a)
                scores[docs], held = own, a
            docs, own = self.holders(b)
            joint[a, b] = max(int((own + scores[docs]).max(initial=0)), int(self.most[a]))
        return joint

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents; equal scores go by id."""
        bounds = self._bounds(terms)
        total = np.zeros(len(self.ids), np.int64)
        found, least = None, 0
        for term, rest in zip(terms.tolist(), bounds[1:], strict=True):
            docs, scores = self.holders(term)
            if found is None:
                total[docs] += scores
                if rest < bounds[0] - rest and len(total) > k:
                    least = int(np.partition(total, len(total) - k)[len(total) - k])
                    if rest < least:
                        found = np.flatnonzero(total + rest >= least)
            else:
                place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                if len(docs):
                    total[found] += np.where(docs[place] == found, scores[place], 0)
                if len(found) > k:
                    least = max(least, int(np.partition(total[found], len(found) - k)[len(found) - k]))
                    found = found[total[found] + rest >= least]
        found = np.flatnonzero(total) if found is None else found[total[found] > 0]
        best = np.lexsort((self.ids[found], -total[found]))[:k]
        return found[best], total[found[best]]

    def _bounds(self, terms: np.ndarray) -> list[int]:
        """The most that the terms from each one on can add to a document, 0 after the last."""
        bounds = [0]
        for i in range(len(terms) - 1, -1, -1):
            paired = (len(terms) - i) % 2 == 0
            joint = self.joint.get((int(terms[i]), int(terms[i + 1]))) if paired else None
            bounds.append(bounds[-1] + int(self.most[terms[i]]) if joint is None else bounds[-2] + joint)
        return bounds[::-1]


def _index(docs: DataFrame, items, folder: str) -> DataFrame:
    """Write the documents' segments. ``held`` says how many documents of a segment hold each term."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = items().hashes
        parts: list[tuple[np.ndarray, ...]] = []
        documents = occurrences = first = 0

        def flush() -> pa.RecordBatch:
            ids, sizes, term, doc, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.argsort(term, kind="stable")
            row = {
                "documents": documents, "occurrences": occurrences, "held": np.bincount(term, minlength=len(hashes)),
                "ids": ids.tobytes(), "sizes": sizes.tobytes(), "docs": doc[order].astype(np.int32).tobytes(), "counts": counts[order].astype(np.int32).tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("documents", pa.int64()), ("occurrences", pa.int64()), ("held", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("ids", "sizes", "docs", "counts")],
            ]))

        for batch in batches:
            all_ids = batch.column(0).fill_null(NOWHERE).to_numpy()
            for row, block in blocks(terms_only(batch.column(1)), fold_case=False):
                sizes = np.diff(block.bounds)
                documents, occurrences = documents + int((sizes > 0).sum()), occurrences + int(sizes.sum())
                place = np.minimum(np.searchsorted(hashes, block.hashes), len(hashes) - 1)
                hit = hashes[place] == block.hashes
                owner = np.repeat(np.arange(len(block)), sizes)[hit]
                code, counts = np.unique(owner * len(hashes) + place[hit], return_counts=True)
                holding, doc = np.unique(code // len(hashes), return_inverse=True)
                parts.append((all_ids[row : row + len(block)][holding], sizes[holding], code % len(hashes), first + doc, counts))
                first += len(holding)
                if sum(len(p[2]) for p in parts) > SEGMENT_POSTINGS:
                    yield flush()
                    parts.clear()
                    documents = occurrences = first = 0
        if parts:
            yield flush()

    schema = "documents long, occurrences long, held array<long>, ids binary, sizes binary, docs binary, counts binary"
    docs.mapInArrow(index, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: item id, ``rank`` from 1, document id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, ASCII letters in lower case.
    Only scores above 0 count; equal ones go by ascending id. Null texts have no terms. Rows of
    ``items`` that share an id (null included) are one item, whose terms count once each. Rows
    of ``docs`` count each, also where they repeat; one without an id ranks after its equals.
    Items are searched for in blocks of bounded size; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    item_type = wanted.schema["item"].dataType.simpleString()
    n_blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    results = [_search_block(rows, wanted.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == b), item_type, k) for b in range(n_blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    doc_id = F.when(F.col("id") != NOWHERE, F.col("id"))
    return best.select(F.col("item").alias(item_col), "rank", doc_id.alias(id_col), "score")


def _search_block(docs: DataFrame, wanted: DataFrame, item_type: str, k: int) -> DataFrame:
    """The best documents of every segment for each item."""
    spark = docs.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(terms_only(batch.column(1)), fold_case=False):
                owner = row + np.repeat(np.arange(len(block)), np.diff(block.bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(block.hashes.view(np.int64))], ["item", "term"])

    schema = f"item {item_type}, id long, score long"
    terms = Items(wanted.mapInArrow(split, f"item {item_type}, term long").distinct().toArrow())
    if not len(terms.hashes):
        return spark.createDataFrame([], schema)
    segments = _index(docs, shared_tool(spark, terms), fresh_dir(spark, "search-index"))
    held = segments.select(F.posexplode("held").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).filter("n > 0")
    documents, occurrences = segments.agg(F.sum("documents"), F.sum("occurrences")).first()
    terms.weigh(documents or 0, occurrences or 0, {row.term: row.n for row in held.collect()})  # one row per term of the items
    weighed = shared_tool(spark, terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = weighed()
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, docs_, counts = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in (("ids", np.int64), ("sizes", np.int64), ("docs", np.int32), ("counts", np.int32)))
                segment = Segment(own, ids, sizes, batch.column("held")[row].values.to_numpy(), docs_, counts)
                hits = [segment.search(item_terms, k) for item_terms in own.terms]
                item = pa.array(np.repeat(np.arange(len(hits)), [len(d) for d, _ in hits]))
                found, scores = (np.concatenate(c) for c in zip(*hits, strict=True))
                yield pa.RecordBatch.from_arrays([own.names.take(item), pa.array(ids[found]), pa.array(scores)], ["item", "id", "score"])

    return segments.select("held", "ids", "sizes", "docs", "counts").mapInArrow(search, schema)
