"""Score documents for toxicity by their most incriminating passages.

Words get log-odds of occurring in toxic rather than clean labelled
documents, shrunk by a Dirichlet prior in proportion to how common each is.
Reading a text, telling words add their log-odds and every other word costs a little;
one linear scan cuts out all maximal passages whose sum stands out. What sums
chance alone would reach in a text of that length follows an extreme-value
law, fitted to clean texts, so passages of long and short texts are put on one scale
before they are added up and turned into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.rows import shared_tool
from sluice.llm.words import Block, blocks, mix, word_hashes
from sluice.session import fresh_dir

MAX_LABELLED = 20_000
# How far from chance a word must be to count as telling: labelled texts kept aside while learning choose among these.
DEVIATIONS = (2.5, 3.0, 3.5, 4.0, 5.0)
MIN_GAIN = 1.0
MIN_SURROUNDINGS = 2.5

_ASCII_MARKS = np.zeros(256, bool)
_ASCII_MARKS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_LATIN_MARKS = np.zeros(256, bool)
_LATIN_MARKS[list("¡«·»¿".encode("latin-1"))] = True


def _mark(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Whether a punctuation mark of ``size`` UTF-8 bytes begins at each position."""
    if size == 1:
        return _ASCII_MARKS[data[at]]
    second = data[np.minimum(at + 1, len(data) - 1)]
    return (data[at] == 0xC2) & _LATIN_MARKS[second] if size == 2 else (data[at] == 0xE2) & (second == 0x80)


def bare_words(block: Block) -> np.ndarray:
    """Fingerprint of every word without the punctuation around it; marks alone stay as they are."""
    starts, ends = block.starts.copy(), block.ends.copy()
    for edge, front in ((starts, True), (ends, False)):
        todo = np.arange(len(starts))
        while len(todo):
            cut = np.zeros(len(todo), np.int64)
            for size in (1, 2, 3):
                at = starts[todo] if front else np.maximum(ends[todo] - size, 0)
                cut[(ends[todo] - starts[todo] >= size) & _mark(block.data, at, size)] = size
            edge[todo] += cut if front else -cut
            todo = todo[(cut > 0) & (starts[todo] < ends[todo])]
    changed = np.flatnonzero((starts < ends) & ((starts > block.starts) | (ends < block.ends)))
    words = block.hashes.copy()
    words[changed] = word_hashes(block.data, starts[changed], ends[changed], fold_case=True)
    return words


def surroundings(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fingerprint of the two neighbours of every word within its text."""
    before, after = np.roll(words, 1), np.roll(words, -1)
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = 0
    after[bounds[1:][filled] - 1] = 0
    return mix(before) + after


def passages(at: np.ndarray, gains: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages ``(first word, last word, sum)`` in one pass.

    ``at`` and ``gains`` give the telling words; each other word costs ``cost``.
    A candidate is merged leftwards as long as that raises its sum. Each remembers the
    running sum before it and the nearest candidate with a lower one, so a search skips what an
    earlier one has passed; where there is none lower, all candidates so far are final. Every
    candidate is thus met a bounded number of times.
    """
    final: list[tuple[int, int, float, float, int]] = []
    found: list[tuple[int, int, float, float, int]] = []  # first, last, running sum before and after, nearest lower
    running, last = 0.0, -1
    for place, gain in zip(at.tolist(), gains.tolist(), strict=True):
        running -= cost * (place - last - 1)
        left, first = running, place
        running += gain
        last = place
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0:
                final += found
                found.clear()
                break
            if found[j][3] >= running:
                break
            first, _, left, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, place, left, running, j))
    return [(a, b, after - before) for a, b, before, after, _ in final + found]


class ToxicityModel:
    """Word log-odds (``codes``, ascending, and ``scores``), the law of chance passages, and the final calibration.

    In clean text, passages begin at ``density`` a word, and their sums beyond the least gain
    fall off exponentially at ``rate``; the largest of a text then follows an extreme-value law.
    """

    def __init__(self, codes: np.ndarray, scores: np.ndarray, cost: float = 0.02):
        self.codes, self.scores, self.cost = codes, scores, cost
        self.rate, self.density = 1.0, 1.0
        self.slope, self.intercept = 1.0, 0.0

    def gains(self, block: Block) -> np.ndarray:
        if not len(self.codes):
            return np.zeros(len(block.starts))
        own = bare_words(block)
        place = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        return np.where(self.codes[place] == own, self.scores[place], 0.0)

    def passages(self, block: Block) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text: its number of words, and all its maximal scoring passages."""
        gains = self.gains(block)
        hits = np.flatnonzero(gains)
        cuts = np.searchsorted(hits, block.bounds)
        for i in range(len(block)):
            own = hits[cuts[i] : cuts[i + 1]]
            yield int(block.bounds[i + 1] - block.bounds[i]), passages(own - block.bounds[i], gains[own], self.cost)

    def excess(self, total: float, n_words: int) -> float:
        """Minus the log of how many passages of at least this sum chance puts into a clean text of that length."""
        return self.rate * (total - MIN_GAIN) - math.log(max(n_words, 1) * self.density)

    def combined(self, sums: list[float], n_words: int) -> float:
        """How far the best passages of a text together exceed chance."""
        total, best = 0.0, 0.0
        for r, passage in enumerate(sorted(sums, reverse=True), start=1):
            over = self.excess(passage, n_words)
            if over <= 0:
                break
            total += over
            best = max(best, total + math.lgamma(r + 1))
        return best

    def evidence(self, block: Block) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """Per text: how far its best passages together exceed chance, and those that do so alone."""
        for n_words, found in self.passages(block):
            significant = sorted(p for p in found if self.excess(p[2], n_words) > 0)
            yield self.combined([p[2] for p in significant], n_words), significant

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30)))

    def fit_chance(self, n_words: int, sums: np.ndarray) -> None:
        """Fit the law of chance passages to those of clean texts with ``n_words`` in all; one more passage of each kind is assumed."""
        self.density = (len(sums) + 1) / (n_words + 1)
        self.rate = (len(sums) + 1) / (float(np.sum(np.maximum(sums - MIN_GAIN, 0))) + 1)

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> float:
        """Fit the two numbers that turn evidence into a probability (ridge logistic regression); returns the log loss."""
        x = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
        beta, ridge = np.zeros(2), np.diag([1.0, 0.1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            curve = x.T @ (x * (p * (1 - p))[:, None]) + ridge
            beta += np.linalg.solve(curve, x.T @ (toxic - p) - ridge @ beta)
        self.slope, self.intercept = beta.tolist()
        return float(-np.sum(np.log(np.where(toxic > 0, self.probability(evidence), 1 - self.probability(evidence)))))


def fold(id_column: Column, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.encode(F.coalesce(id_column.cast("string"), F.lit("")), "utf-8")), F.lit(folds))


def telling_words(code: np.ndarray, toxic: np.ndarray, docs: np.ndarray, n_toxic: int, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that stand out in toxic documents, ascending, their log-odds less one standard error, and their deviations from chance.

    Given are how many documents, and how many toxic ones, hold each word. A likelihood
    ratio tells words from chance: unlike the error of the log-odds, it is also right for rare ones.
    """
    n_clean, clean, rate = n_docs - n_toxic, docs - toxic, n_toxic / max(n_docs, 1)
    prior = 4.0 * docs / max(n_docs, 1) + 0.5
    y, x = toxic + prior, clean + prior
    gain = np.log(y / (n_toxic + 1)) - np.log(x / (n_clean + 1)) - np.sqrt(1 / y + 1 / x)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(toxic > 0, toxic * np.log(toxic / (docs * rate)), 0) + np.where(clean > 0, clean * np.log(clean / (docs * (1 - rate))), 0)
    deviations = np.sqrt(2 * np.maximum(ratio, 0))
    kept = np.flatnonzero((deviations > min(DEVIATIONS)) & (gain > MIN_GAIN))
    kept = kept[np.argsort(code[kept])]
    return code[kept], gain[kept], deviations[kept]


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents, picked by a hash of their ids.

    ``labels`` holds the id and ``toxic`` (1 or 0); rows with null in either, and
    ids that repeat, count once or not at all. Copies and near copies of a single text must
    not make all its words telling: equal texts count once, and a telling word must
    occur in different surroundings. A quarter of the texts tests and calibrates what was
    learned from the others: how far from chance telling words must be, what passages
    chance makes, and how likely the rest is toxic. The words are then learned anew from all.
    """
    picked = (
        labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    # At most max_labelled narrow rows: small enough to send to every task.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(picked), "id")
    sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    path = fresh_dir(docs.sparkSession, "labelled-texts")
    sample.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), np.int64)
            learned = ~np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool)
            for row, block in blocks(batch.column(0), fold_case=True):
                owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
                seen = np.unique(np.stack([bare_words(block), owner.astype(np.uint64)]), axis=1)
                codes, which = np.unique(seen[0], return_inverse=True)
                own = row + seen[1].astype(np.int64)
                tallies = [np.bincount(which, w, len(codes)) for w in (toxic[own] * learned[own], learned[own], toxic[own], np.ones(len(own)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), *(pa.array(t.astype(np.int64)) for t in tallies)],
                    ["code", "learned_toxic", "learned", "toxic", "docs"],
                )

    tallies = ["learned_toxic", "learned", "toxic", "docs"]
    learned = (~F.col("held")).cast("int")
    totals = sample.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in (learned * F.col("toxic"), learned, F.col("toxic"), F.lit(1))]).first()
    counts = sample.select("text", "toxic", "held").mapInArrow(count, "code long, " + ", ".join(f"{t} long" for t in tallies))
    counts = counts.groupBy("code").agg(*[F.sum(t).alias(t) for t in tallies])

    def likely(toxic: str, docs: str, n_toxic: int, n_docs: int) -> Column:
        """Held by some toxic documents and clearly rarer elsewhere: only such words can be telling, and they are few."""
        return (F.col(toxic) >= 3) & (F.col(toxic) * F.lit(n_docs - n_toxic) > 2 * (F.col(docs) - F.col(toxic)) * F.lit(n_toxic))

    rows = counts.filter(likely("learned_toxic", "learned", *totals[:2]) | likely("toxic", "docs", *totals[2:])).toPandas()
    code = rows["code"].to_numpy(np.int64).view(np.uint64)

    def learn(toxic: str, docs: str, n_toxic: int, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        enough = rows[toxic].to_numpy() >= 3
        return telling_words(code[enough], rows[toxic].to_numpy(float)[enough], rows[docs].to_numpy(float)[enough], n_toxic, n_docs)

    first, final = learn("learned_toxic", "learned", *totals[:2]), learn("toxic", "docs", *totals[2:])
    candidates = np.union1d(first[0], final[0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch.column(0), fold_case=True):
                words = bare_words(block)
                at = np.flatnonzero(np.isin(words, candidates))
                around = surroundings(words, block.bounds)[at]
                yield pa.RecordBatch.from_arrays([pa.array(words[at].view(np.int64)), pa.array(around.view(np.int64))], ["code", "around"])

    # The effective number of surroundings (inverse Simpson index) stays near one for copies with a few edits, however many.
    placed = sample.filter("toxic = 1").select("text").mapInArrow(place, "code long, around long")
    varied = placed.groupBy("code", "around").agg(F.count("*").cast("double").alias("n")).groupBy("code").agg(
        (F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))).alias("varied")
    ).filter(F.col("varied") >= MIN_SURROUNDINGS).toPandas()["code"].to_numpy(np.int64).view(np.uint64)

    def at_least(words: tuple[np.ndarray, np.ndarray, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
        codes, gains, deviations = words
        own = (deviations > least) & np.isin(codes, varied)
        return codes[own], gains[own]

    models = [ToxicityModel(*at_least(first, least)) for least in DEVIATIONS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for row, block in blocks(batch.column(0), fold_case=True):
                for m, model in enumerate(models):
                    found = [(n_words, [p[2] for p in own]) for n_words, own in model.passages(block)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([m] * len(found), pa.int32()), pa.array(toxic[row : row + len(found)], pa.int32()),
                         pa.array([n for n, _ in found], pa.int64()), pa.array([sums for _, sums in found], pa.list_(pa.float64()))],
                        ["model", "toxic", "n_words", "sums"],
                    )

    schema = "model int, toxic int, n_words long, sums array<double>"
    held = sample.filter("held").select("text", "toxic").mapInArrow(measure, schema).toPandas()
    losses = []
    for m, model in enumerate(models):
        own = held[held["model"] == m]
        clean = own[own["toxic"] == 0]
        model.fit_chance(int(clean["n_words"].sum()), np.concatenate([np.zeros(0), *clean["sums"]]))
        evidence = np.array([model.combined(list(sums), n) for sums, n in zip(own["sums"], own["n_words"], strict=True)], float)
        losses.append(model.calibrate(evidence, own["toxic"].to_numpy(float)))
    best = int(np.argmin(losses))
    model = models[best]
    model.codes, model.scores = at_least(final, DEVIATIONS[best])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """One row per input row: its id, ``score`` (0 to 1), ``predicted`` and the toxic ``passages``.

    Passages are word ranges with their sums. A null or empty text has none and
    gets the score of a text without evidence. Repeated rows and null ids pass
    through; other columns are not read.
    """
    shared = shared_tool(docs.sparkSession, model)
    id_type = docs.schema[id_col].dataType.simpleString()
    passage = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("sum", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for _, block in blocks(batch.column(1), fold_case=True) for e in shared().evidence(block)]
            scores = shared().probability(np.array([e for e, _ in found], float))
            spans = [[{"first_word": a, "last_word": b, "sum": s} for a, b, s in own] for _, own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(spans, passage)],
                [id_col, "score", "predicted", "passages"],
            )

    schema = f"`{id_col}` {id_type}, score double, predicted int, passages array<struct<first_word:long,last_word:long,sum:double>>"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    shared = shared_tool(docs.sparkSession, model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for _, block in blocks(batch.column(place), fold_case=True) for e, _ in shared().evidence(block)]
            yield batch.filter(pa.array(shared().probability(np.array(found, float)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
