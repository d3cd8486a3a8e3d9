"""An interpolated modified Kneser-Ney bigram model of a corpus, and document scores.

Word pairs are counted within each task and merged per range of contexts, so the
corpus' counts live in many sorted arrays, none of which any machine must hold.
They are written to shared storage and memory-mapped by the workers that score:
the operating system keeps in memory what is looked up often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import bucket_of, group_sums, map_arrays, packed, unpacked, write_arrays
from sluice.llm.rows import shared_tool
from sluice.llm.words import Block, blocks, mix
from sluice.session import fresh_dir

BEGIN, END = np.uint64(0x6A09E667F3BCC908), np.uint64(0xBB67AE8584CAA73B)
FLUSH_TOKENS = 2_000_000
VOCABULARY = ("count", "contexts", "followed", "once", "twice", "more")


def pairs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, word and text number of every token; each text ends with one end token."""
    words = np.insert(block.hashes, block.bounds[1:], END)
    first = block.bounds[:-1] + np.arange(len(block))
    context = np.concatenate([[BEGIN], words[:-1]]).astype(np.uint64)
    context[first] = BEGIN
    return context, words, np.repeat(np.arange(len(block)), np.diff(block.bounds) + 1)


def pair_keys(context: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + words)


def _distinct_pairs(context: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((words, context))
    context, words, counts = context[order], words[order], counts[order]
    new = np.ones(len(context), bool)
    new[1:] = (context[1:] != context[:-1]) | (words[1:] != words[:-1])
    starts = np.flatnonzero(new)
    return context[starts], words[starts], np.add.reduceat(counts, starts) if len(starts) else counts[:0]


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many pairs occur 1 to 4 times."""
    if not all(n):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    values = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.concatenate([[0.0], np.clip(values, 0.05, [0.95, 1.9, 2.9])])


class BigramModel:
    """Probabilities from the memory-mapped arrays."""

    def __init__(self, bits: int, pair_files: dict[int, tuple[str, str]], word_files: dict[int, str], totals: dict):
        self.bits, self.pair_files, self.word_files = bits, pair_files, word_files
        self.tokens, self.distinct, self.kinds = totals["tokens"], totals["distinct"], totals["pairs"]
        self.discount, self.word_discount = discounts(totals["pair_counts"]), discounts(totals["word_counts"])
        self.spared = totals["spared"]  # words by number of contexts: 1, 2, more
        self._open: dict[str, dict[str, np.ndarray]] = {}

    def _file(self, path: str) -> dict[str, np.ndarray]:
        if path not in self._open:
            self._open[path] = map_arrays(path)
        return self._open[path]

    def _search(self, keys: np.ndarray, buckets: np.ndarray, files: dict[int, str], names: tuple[str, ...]) -> np.ndarray:
        """Values stored for keys that are in order within each ascending bucket; 0 if unknown."""
        out = np.zeros((len(names), len(keys)), np.int64)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if (path := files.get(int(buckets[a]))) is None:
                continue
            stored = self._file(path)
            if not len(stored["key"]):
                continue
            place = np.minimum(np.searchsorted(stored["key"], keys[a:b]), len(stored["key"]) - 1)
            hit = stored["key"][place] == keys[a:b]
            for row, name in enumerate(names):
                out[row, a:b] = np.where(hit, stored[name][place], 0) if name in stored else hit
        return out

    def score(self, block: Block) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-half unigram score and model score (log10)."""
        context, words, owner = pairs(block)
        vocabulary, where = np.unique(np.concatenate([words, context]), return_inverse=True)
        found = self._search(vocabulary, bucket_of(vocabulary, self.bits), self.word_files, VOCABULARY)
        of_word, of_context = found[:, where[: len(words)]], found[:, where[len(words) :]]
        count, contexts = of_word[0], of_word[1]
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

        buckets, keys = bucket_of(context, self.bits), pair_keys(context, words)
        order = np.lexsort((keys, buckets))
        seen = np.zeros(len(keys), np.int64)
        for part, name in enumerate(("single", "count")):
            files = {b: paths[part] for b, paths in self.pair_files.items()}
            seen[order] += self._search(keys[order], buckets[order], files, (name,))[0]

        spread = max(self.kinds, 1)
        uniform = (self.spared @ self.word_discount[1:] / spread if self.kinds else 1.0) / (self.distinct + 1)
        lower = np.maximum(contexts - self.word_discount[np.minimum(contexts, 3)], 0) / spread + uniform
        followed = np.maximum(of_context[2], 1)
        left = np.where(of_context[2] > 0, self.discount[1:] @ of_context[3:6] / followed, 1.0)
        chance = np.maximum(seen - self.discount[np.minimum(seen, 3)], 0) / followed + left * lower
        n = len(block)
        return (
            np.bincount(owner, minlength=n), np.bincount(owner, count > 0, minlength=n).astype(np.int64),
            np.bincount(owner, base, minlength=n), np.bincount(owner, np.log10(chance), minlength=n),
        )


def train(texts: DataFrame) -> BigramModel:
    """Count a table of one text column. Null texts count as empty; case of A-Z is folded."""
    spark = texts.sparkSession
    folder = fresh_dir(spark, "bigram-model")
    bits = max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) - 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            context, words = (np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
            context, words, counts = _distinct_pairs(context, words, np.ones(len(words), np.uint32))
            heads, sizes = np.unique(context, return_counts=True)
            rows = packed(bucket_of(context, bits), bits, {"words": words, "counts": counts.astype(np.uint32)})
            own = packed(bucket_of(heads, bits), bits, {"heads": heads, "sizes": sizes.astype(np.uint32)})
            return pa.RecordBatch.from_arrays([*rows.columns, *own.columns[1:]], ["bucket", "words", "counts", "heads", "sizes"])

        for batch in batches:
            for _, block in blocks(batch.column(0), fold_case=True):
                held.append(pairs(block)[:2])
                if sum(len(w) for _, w in held) >= FLUSH_TOKENS:
                    yield flush()
        if held:
            yield flush()

    def merge(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        context = np.repeat(unpacked(rows, "heads", np.uint64), unpacked(rows, "sizes", np.uint32))
        context, words, counts = _distinct_pairs(context, unpacked(rows, "words", np.uint64), unpacked(rows, "counts", np.uint32).astype(np.int64))
        keys = pair_keys(context, words)
        order = np.argsort(keys)
        single = counts[order] == 1
        keys = keys[order]
        # Most pairs occur once; these need no count beside their key.
        once = write_arrays(folder, f"pairs-once-{bucket}", {"key": keys[single]})
        more = write_arrays(folder, f"pairs-{bucket}", {"key": keys[~single], "count": counts[order][~single]})
        heads, *about = group_sums(context, counts, *((counts == k).astype(np.int64) for k in (1, 2)), (counts > 2).astype(np.int64))
        followers, total, contexts = group_sums(words, counts, np.ones(len(words), np.int64))
        none = np.zeros(len(heads), np.int64)
        keys, *sums = group_sums(
            np.concatenate([heads, followers]), np.concatenate([none, total]), np.concatenate([none, contexts]),
            *(np.concatenate([a, np.zeros(len(followers), np.int64)]) for a in about),
        )
        part = packed(bucket_of(keys, bits), bits, {"keys": keys, **dict(zip(VOCABULARY, sums, strict=True))})
        part = pa.Table.from_batches([part])
        files = [f"{bucket} {once} {more}"] + [None] * (part.num_rows - 1)
        tally = [_counts_of_counts(counts).tolist()] + [None] * (part.num_rows - 1)
        return part.append_column("files", pa.array(files, pa.string())).append_column("tally", pa.array(tally, pa.list_(pa.int64())))

    def merge_words(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        keys, *sums = group_sums(unpacked(rows, "keys", np.uint64), *(unpacked(rows, n, np.int64) for n in VOCABULARY))
        path = write_arrays(folder, f"words-{bucket}", {"key": keys, **dict(zip(VOCABULARY, sums, strict=True))})
        count, contexts = sums[0], sums[1]
        spared = [int((contexts == 1).sum()), int((contexts == 2).sum()), int((contexts > 2).sum())]
        return pa.table({
            "bucket": pa.array([bucket], pa.int32()), "path": [path], "tokens": [int(count.sum())], "distinct": [int((count > 0).sum())],
            "pairs": [int(contexts.sum())], "tally": [_counts_of_counts(contexts[contexts > 0]).tolist()], "spared": [spared],
        })

    raw = ", ".join(f"{c} binary" for c in ("words", "counts", "heads", "sizes"))
    counted = texts.mapInArrow(count, f"bucket int, {raw}")
    partial = ", ".join(f"{c} binary" for c in ("keys", *VOCABULARY))
    merged = counted.groupBy("bucket").applyInArrow(merge, f"bucket int, {partial}, files string, tally array<long>")
    merged.write.parquet(f"{folder}/word-parts")
    merged = spark.read.parquet(f"{folder}/word-parts")
    # One row per bucket from here on: the number of files, not of words or pairs.
    listed = merged.filter(F.col("files").isNotNull()).select("files", "tally").collect()
    words = merged.drop("files", "tally").groupBy("bucket").applyInArrow(
        merge_words, "bucket int, path string, tokens long, distinct long, pairs long, tally array<long>, spared array<long>"
    ).collect()
    pair_files = {int(b): (once, more) for b, once, more in (row.files.split(" ") for row in listed)}
    totals = {
        "tokens": sum(r.tokens for r in words), "distinct": sum(r.distinct for r in words), "pairs": sum(r.pairs for r in words),
        "pair_counts": np.sum([r.tally for r in listed] or [[0] * 4], axis=0),
        "word_counts": np.sum([r.tally for r in words] or [[0] * 4], axis=0),
        "spared": np.sum([r.spared for r in words] or [[0] * 3], axis=0),
    }
    return BigramModel(bits, pair_files, {r.bucket: r.path for r in words}, totals)


def score_texts(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score`` (log10 probability of the text) and ``perplexity``.

    A null text counts as empty: its end token alone. Repeated rows and null ids
    pass through; other columns are not read.
    """
    get: Callable[[], BigramModel] = shared_tool(docs.sparkSession, model)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1), fold_case=True):
                n_tokens, n_known, base, total = get().score(block)
                perplexity = 10.0 ** np.minimum(-total / n_tokens, 300)
                trained = np.full(len(block), get().tokens, np.int64)
                columns = [pa.array(c) for c in (n_tokens.astype(np.int64), n_known, trained, base, total, perplexity)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(block)), *columns], names)

    schema = f"`{id_col}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(score, schema)
