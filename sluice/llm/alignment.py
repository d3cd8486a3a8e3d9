"""Align the tokens that two vocabularies cut the same texts into.

Where a token of each ends at the same byte, both encodings are cut. These shared cuts are
found by divide and conquer: in the middle of an interval, the nearest end of a token of
the first encoding that is also one of the second (found by bisection) splits it in two,
and both halves are treated alike. An interval without such an end is a group: tokens that
only correspond as a whole. All texts of a block are divided at once, level by level.

Tokens whose bytes overlap are linked. How many documents hold a linked pair of token ids is
counted over the whole corpus and kept as sorted arrays, which says for every token of the
first vocabulary which tokens of the second it corresponds to most often.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sluice.llm.arrays import SortedTable, bucket_bits, bucket_of, group_sums, packed, unpacked, write_arrays
from sluice.llm.byte_bpe import RankedEncoder
from sluice.llm.rows import map_texts, shared_tool, sliced
from sluice.session import fresh_dir

FLUSH_PAIRS = 2_000_000
LONG_STRETCH = 100  # characters; longer ones seldom occur again
# From a space behind a word to the next such space, or to the end if only spaces follow.
_STRETCHES = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*(?: +\Z)?").findall


def shared_cuts(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` are also in ``b``.

    ``last`` holds the position in ``a`` of every text's last end, which both share.
    """
    cut = np.zeros(len(a), bool)
    cut[last] = True
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    while len(low):
        some = low < high
        low, high = low[some], high[some]
        middle = (low + high) // 2
        found = np.full(len(low), -1)
        waiting, step = np.arange(len(low)), 0
        while len(waiting):
            for place in (middle[waiting] + step, middle[waiting] - step):
                inside = (place >= low[waiting]) & (place < high[waiting]) & (found[waiting] < 0)
                ends = a[place[inside]]
                hit = b[np.searchsorted(b, ends)] == ends
                found[waiting[inside][hit]] = place[inside][hit]
            step += 1
            waiting = waiting[(found[waiting] < 0) & ((middle + step < high) | (middle - step >= low))[waiting]]
        split = found >= 0
        cut[found[split]] = True
        low, high = np.concatenate([low[split], found[split] + 1]), np.concatenate([found[split], high[split]])
    return cut


class Aligner:
    """Aligns the tokens of a byte-level rank file (``a``) and of a piece model (``b``).

    Texts are encoded with one space before them. Neither vocabulary ever joins a word to the
    space after it, so stretches of text that begin at such a space are aligned on their own, and
    what they give is remembered.
    """

    def __init__(self, ranks: bytes, model: bytes, limit: int = 200_000):
        self.encoder, self.model, self.limit, self._pieces = RankedEncoder(ranks), model, limit, None
        sizes = len(ranks.splitlines()), SentencePieceProcessor(model_proto=model).get_piece_size()
        self.id_type = np.min_scalar_type(max(sizes))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name[0] != "_"} | {"_pieces": None}

    def _prepare(self) -> None:
        self._pieces = pieces = SentencePieceProcessor(model_proto=self.model)
        names = list(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece of this model reaches over a space")
        self._b_tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.encoder.encode("")
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.encoder.tokens, self._b_tokens))
        self._written = np.array([b"%d%c" % (n, mark) for n in range(max(len(self._a_sizes), len(names))) for mark in b",|;"], object)
        self._known: dict[str, tuple | None] = {}
        self._older: dict[str, tuple | None] = {}

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Per text: its tokens by ``a`` and by ``b``, its groups, their digest, and all links.

        Groups are written as ``a1,a2|b1;a3|b2,b3``. Links are pairs of token ids, as ``id_type``.
        """
        if self._pieces is None:
            self._prepare()
        cut = [_STRETCHES(" " + text) if text else [] for text in texts]
        if len(self._known) > self.limit:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        missing = [s for s in {s for stretches in cut for s in stretches} if s not in known]
        known.update((s, older[s]) for s in missing if s in older)
        missing = [s for s in missing if s not in known]
        known.update(zip(missing, self._align_stretches(missing), strict=True))
        for stretches in cut:
            parts = list(map(known.__getitem__, stretches))
            if parts and None not in parts:
                sizes, written, links = zip(*parts, strict=True)
                n_a, n_b = divmod(sum(sizes), 1 << 32)
                groups = b"".join(written)
                yield n_a, n_b, groups.count(b";"), hashlib.sha256(groups[:-1]).hexdigest(), b"".join(links)
            else:
                yield 0, 0, 0, "", b""
        for stretch in missing:
            if len(stretch) > LONG_STRETCH:
                del known[stretch]

    def _align_stretches(self, stretches: list[str]) -> Iterator[tuple[int, bytes, bytes] | None]:
        """Sizes (``a`` in the upper half), written groups and links; None if ``b`` does not spell the text."""
        by_b = self._pieces.encode([s[1:] for s in stretches], num_threads=1)  # adds the space itself
        data = [s.encode("utf-8", "replace") for s in stretches]
        spell = self._b_tokens.__getitem__
        if b"".join(map(spell, chain.from_iterable(by_b))) != b"".join(data):
            data = [own if b"".join(map(spell, ids)) == own else b"" for own, ids in zip(data, by_b, strict=True)]
            by_b = [ids if own else [] for own, ids in zip(data, by_b, strict=True)]
        # Put together, stretches are cut like texts, unless white space at the end of one meets the next.
        parts, together = [], []
        for stretch, own in zip(stretches, data, strict=True):
            if own:
                together.append(stretch)
                if stretch[-1].isspace():
                    parts.append(self.encoder.encode("".join(together)))
                    together = []
        a_ids = np.concatenate([*parts, self.encoder.encode("".join(together))]).astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(by_b), np.int64)
        a, b = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        sizes = np.array([len(own) for own in data], np.int64)
        a_bounds, b_bounds = (np.searchsorted(side, np.concatenate([[0], np.cumsum(sizes)]), side="right") for side in (a, b))
        a_cut = np.flatnonzero(shared_cuts(a, b, a_bounds[1:][sizes > 0] - 1))
        written = self._write(a_ids, b_ids, a_cut, np.searchsorted(b, a[a_cut])).tolist()

        ends = np.sort(np.concatenate([a, b]), kind="stable")  # merges two sorted runs
        ends = ends[np.diff(ends, prepend=0) > 0]  # between two neighbours lies the overlap of exactly one pair
        pairs = np.stack([a_ids[np.searchsorted(a, ends)], b_ids[np.searchsorted(b, ends)]], axis=1).astype(self.id_type).tobytes()
        linked = np.searchsorted(ends, np.concatenate([[0], a])[a_bounds], side="right") * 2 * self.id_type.itemsize
        numbers, bounds, linked = (np.diff(a_bounds) << 32 | np.diff(b_bounds)).tolist(), (a_bounds + b_bounds).tolist(), linked.tolist()
        for i, own in enumerate(data):
            yield (numbers[i], b"".join(written[bounds[i] : bounds[i + 1]]), pairs[linked[i] : linked[i + 1]]) if own else None

    def _write(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> np.ndarray:
        """All ids with the mark behind each, group by group."""
        a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_marks[a_cut], b_marks[b_cut] = 1, 2
        a_group, b_group = np.cumsum(a_marks > 0) - (a_marks > 0), np.cumsum(b_marks > 0) - (b_marks > 0)
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.concatenate([[0], b_cut + 1])[a_group]] = 3 * a_ids + a_marks
        order[np.arange(len(b_ids)) + a_cut[b_group] + 1] = 3 * b_ids + b_marks
        return self._written[order]


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number per pair of ids. The first id is spread over the upper half, so that its pairs
    stay together and ids of all sizes share the buckets evenly."""
    spread = a.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
    return spread << np.uint64(32) | b.astype(np.uint64)


def _links(batch: pa.RecordBatch, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all links of a batch, and where those of each row begin."""
    links = batch.column("links")
    ids = np.frombuffer(b"".join(links.to_pylist()), id_type).reshape(-1, 2)
    return pair_keys(ids[:, 0], ids[:, 1]), np.concatenate([[0], np.cumsum(batch.column("n_links").to_numpy())])


def count_pairs(rows: DataFrame, id_type: np.dtype, folder: str, bits: int) -> SortedTable:
    """In how many rows each pair of ids is linked, and whether no pair of its first id is in more."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in chain.from_iterable(sliced(batch, 1) for batch in batches):
            found, bounds = _links(batch, id_type)
            distinct = [np.unique(found[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct]), return_counts=True)
            keys, counts = group_sums(np.concatenate([keys, found]), np.concatenate([counts, times]))
            if len(keys) > FLUSH_PAIRS:
                yield packed(bucket_of(keys, bits), bits, {"keys": keys, "counts": counts})
                keys, counts = keys[:0], counts[:0]
        yield packed(bucket_of(keys, bits), bits, {"keys": keys, "counts": counts})

    def merge(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        keys, counts = group_sums(unpacked(rows, "keys", np.uint64), unpacked(rows, "counts", np.int64))
        first = keys >> np.uint64(32)
        starts = np.flatnonzero(np.diff(first, prepend=first[0] ^ np.uint64(1)))
        most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))
        path = write_arrays(folder, f"pairs-{bucket}", {"key": keys, "count": counts, "best": (counts == most).astype(np.int8)})
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "path": [path]})

    sent = rows.select("n_links", "links").mapInArrow(send, "bucket int, keys binary, counts binary")
    files = sent.groupBy("bucket").applyInArrow(merge, "bucket int, path string").collect()  # one row per bucket
    return SortedTable(bits, {f.bucket: f.path for f in files}, ("count", "best"))


def align_tokens(docs: DataFrame, rank_file: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: how the tokens of two vocabularies correspond in its text.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` smallest groups that cover the same bytes, listed
    in ``groups_sha256``; ``n_links`` pairs of tokens overlap. ``count_sum`` adds up, over the
    links, how many rows of the table hold that pair of ids linked, and ``n_best`` counts the
    links no other partner of whose first id is in more rows. A text that is null, empty or not
    spelled exactly by either vocabulary has no tokens: zeros and an empty digest. Repeated rows
    count each, null ids pass through; other columns are not read.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "token-alignment")
    aligner = Aligner(Path(rank_file).read_bytes(), Path(piece_model).read_bytes())
    id_type, tool = aligner.id_type, shared_tool(spark, aligner)
    kept_id = docs.schema[id_col].dataType.simpleString()

    def align(part: pa.RecordBatch) -> pa.RecordBatch:
        n_a, n_b, n_groups, digests, links = zip(*tool().align(part.column(1).to_pylist()), strict=True)
        n_links = [len(own) // (2 * id_type.itemsize) for own in links]
        numbers = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)]
        return pa.RecordBatch.from_arrays([part.column(0), *numbers, pa.array(digests), pa.array(links, pa.binary())], names)

    numbers = "n_a long, n_b long, n_groups long, n_links long"
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
    schema = f"id {kept_id}, {numbers}, groups_sha256 string, links binary"
    map_texts(docs, id_col, text_col, schema, align).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    bits = bucket_bits(int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    table = shared_tool(spark, count_pairs(aligned, id_type, f"{folder}/pairs", bits))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(sliced(batch, 6) for batch in batches):
            keys, bounds = _links(batch, id_type)
            _, count, best = table().find(keys)
            sums = [np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]) for values in (best, count)]
            columns = [*batch.columns[:5], *map(pa.array, sums), batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *names[1:5], "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(total, f"`{id_col}` {kept_id}, {numbers}, n_best long, count_sum long, groups_sha256 string")
