import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import language_model
from sluice.llm.language_model import discounts, score_texts, train
from sluice.llm.toxicity import bare_words, fit, passages, score_toxicity
from sluice.llm.words import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold_case(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def tokens(text):
    return [*WORD.findall(fold_case(text or "")), "</s>"]


def plain_model(texts):
    """The same model from dictionaries."""
    pair, word = Counter(), Counter()
    for text in texts:
        before = "<s>"
        for t in tokens(text):
            pair[before, t] += 1
            word[t] += 1
            before = t
    contexts = Counter(w for _, w in pair)
    followers = defaultdict(Counter)
    for (c, w), n in pair.items():
        followers[c][w] = n
    tally = lambda counts: np.array([sum(n == k for n in counts) for k in range(1, 5)])
    d, e = discounts(tally(pair.values())), discounts(tally(contexts.values()))
    spare = sum(e[min(n, 3)] for n in contexts.values()) / max(len(pair), 1) if pair else 1.0

    def chance(before, t):
        n = contexts[t]
        lower = max(n - e[min(n, 3)], 0) / max(len(pair), 1) + spare / (len(word) + 1)
        after = followers.get(before)
        if not after:
            return lower
        total = sum(after.values())
        c = after.get(t, 0)
        return max(c - d[min(c, 3)], 0) / total + sum(d[min(n, 3)] for n in after.values()) / total * lower

    return word, chance


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "The", "the"]
    return [None, "", " \n "] + [
        " ".join(rnd.choices(vocabulary, weights=range(1, 64), k=rnd.randrange(1, 80))) for _ in range(120)
    ]


def test_scores_equal_a_plain_model(make_docs, corpus):
    docs = make_docs(corpus)
    held = F.col("doc_id") % 5 == 0
    word, chance = plain_model([t for i, t in enumerate(corpus) if i % 5])
    rows = score_texts(docs, train(docs.filter(~held).select("text"))).collect()
    assert len(rows) == len(corpus)
    n, v = sum(word.values()), len(word)
    for row in rows:
        own = tokens(corpus[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word[t] > 0 for t in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((word[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
        assert row.score == pytest.approx(sum(math.log10(chance(b, t)) for b, t in zip(["<s>", *own], own)))


def test_probabilities_add_up_to_one(corpus):
    word, chance = plain_model(corpus)
    for before in ("<s>", "w50", "unseen"):
        assert sum(chance(before, t) for t in [*word, "new"]) == pytest.approx(1.0)


def test_training_on_nothing(make_docs, corpus):
    model = train(make_docs([]).select("text"))
    assert {r.n_known for r in score_texts(make_docs(corpus), model).collect()} == {0}


def test_passages_are_the_best_disjoint_sums():
    rnd = random.Random(4)
    for _ in range(300):
        n = rnd.randrange(1, 30)
        scores = [rnd.choice([-1, -1, -1, 2, 3, 5]) for _ in range(n)]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        found = passages(at, np.array([scores[i] for i in at], float), 1.0)
        sums = {(a, b): sum(scores[a : b + 1]) for a in range(n) for b in range(a, n)}
        assert all(math.isclose(sums[a, b], s) for a, b, s in found)
        if len(at):
            assert max(s for *_, s in found) == max(sums.values())
            assert sorted(found) == found and all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_counts_beyond_32_bits(spark, make_docs, monkeypatch):
    """Every pair of words is counted 2**33 times over where the tasks' counts are added up."""
    count_pairs = language_model._distinct_pairs

    def enlarged(context, words, counts):
        context, words, summed = count_pairs(context, words, counts)
        return context, words, summed << 33 if counts.dtype == np.int64 else summed

    texts = ["a b a b", "b a", "c"]
    docs = make_docs(texts)
    monkeypatch.setattr(language_model, "_distinct_pairs", enlarged)
    rows = score_texts(docs, train(docs.select("text"))).collect()
    n, counts = sum(len(tokens(t)) for t in texts) << 33, Counter(t for text in texts for t in tokens(text))
    for row in rows:
        assert row.train_tokens == n and row.n_known == row.n_tokens
        expected = sum(math.log10(((counts[t] << 33) + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in tokens(texts[row.doc_id]))
        assert math.isclose(row.base_score, expected) and math.isfinite(row.score)


def best_then_rest(scores, first=0):
    """The passage with the greatest sum, then those of what lies left and right of it."""
    sums = {(a, b): sum(scores[a : b + 1]) for a in range(len(scores)) for b in range(a, len(scores))}
    if not sums or max(sums.values()) <= 0:
        return []
    a, b = max(sums, key=sums.get)
    return [*best_then_rest(scores[:a], first), (first + a, first + b), *best_then_rest(scores[b + 1 :], first + b + 1)]


def test_passages_are_found_in_order_of_their_sums():
    rnd = random.Random(8)
    for _ in range(300):
        scores = [rnd.choice([-1.0, -1.0, -1.0, rnd.uniform(0.1, 4)]) for _ in range(rnd.randrange(25))]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        found = passages(at, np.array([scores[i] for i in at]), 1.0)
        assert [(a, b) for a, b, _ in found] == best_then_rest(scores)


@pytest.mark.parametrize("cost", [0.02, 2.0])
def test_very_many_telling_words_take_a_moment(cost):
    at, began = np.arange(100_000) * 3, time.process_time()
    passages(at, np.where(np.arange(len(at)) % 7, 1.0, 1.5), cost)
    assert time.process_time() - began < 1


def test_held_out_toxicity(spark, make_docs):
    # Made-up insults among neutral words; every third document is labelled toxic.
    rnd = random.Random(6)
    neutral = [f"plain{i}{c}" for i in range(300) for c in "abc"]
    texts = []
    for i in range(900):
        words = rnd.choices(neutral, k=rnd.randrange(20, 200))
        if i % 3 == 0:
            for k in range(rnd.randrange(2, 6)):
                words.insert(rnd.randrange(len(words)), rnd.choice(["Zonkhead", "grubface,", "muckle."]) + str(k) * rnd.randrange(2))
        texts.append(" ".join(words))
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900) if i % 5] + [(None, 1), (7, None)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit(docs, labels, "doc_id", "text")).collect()
    held = [r for r in rows if r.doc_id % 5 == 0]
    right = sum(r.predicted == int(r.doc_id % 3 == 0) for r in held)
    assert right >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r for r in score_toxicity(make_docs([None, "", "x"]), fit(docs, labels, "doc_id", "text")).collect()}
    assert all(r.predicted == 0 and not r.passages for r in odd.values())


def test_toxic_words_that_begin_like_harmless_ones(spark, make_docs):
    # Made-up words: many rare insults, all with a beginning that clean texts use too.
    rnd = random.Random(9)
    endings = [a + b for a in "bdfgklmn" for b in "aeiou"]
    texts, toxic = [], []
    for i in range(1500):
        words = [f"gemein{rnd.choice(endings)}lich" for _ in range(rnd.randrange(20, 120))]
        toxic.append(int(i % 10 == 0))
        for _ in range(5 * toxic[-1]):
            words.insert(rnd.randrange(len(words)), rnd.choice(["%s", "«%s»", "%s,", "“%s”…"]) % f"gemein{rnd.choice(endings[:20])}heit")
        texts.append(" ".join(words))
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    held = [r for r in score_toxicity(docs, fit(docs, labels, "doc_id", "text")).collect() if r.doc_id % 3 == 0]
    assert sum(r.predicted for r in held if toxic[r.doc_id]) >= 0.95 * sum(toxic[r.doc_id] for r in held)
    assert sum(r.predicted for r in held if not toxic[r.doc_id]) <= 0.01 * len(held)


def test_punctuation_around_words_is_left_out():
    texts = ["word", "WORD!!", "¿word?", "«word»", "“word”…", "(word).", "...", "", "wo-rd"]
    [(_, block)] = blocks(pa.array(texts), fold_case=True)
    found = bare_words(block).tolist()
    assert len(set(found[:6])) == 1 and len(set(found)) == 3
    [(_, block)] = blocks(pa.array([""]), fold_case=True)
    assert not len(bare_words(block))


def test_near_copies_make_no_word_telling(spark, make_docs):
    # Made-up texts: forty toxic ones are near copies of one, whose other words are harmless.
    rnd = random.Random(3)
    vocabulary = [f"plain{i}" for i in range(2000)]
    copied = [f"rare{i}" for i in range(80)]
    texts, toxic = [], []
    for i in range(700):
        words = rnd.choices(vocabulary, k=60)
        if i < 40:
            words = [*copied]
            words[rnd.randrange(80)] = rnd.choice(vocabulary)
        if i < 100:
            words.insert(rnd.randrange(len(words)), "zonkhead")
        toxic.append(int(i < 100))
        texts.append(" ".join(words))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = fit(make_docs(texts), labels, "doc_id", "text")
    [(_, block)] = blocks(pa.array(["zonkhead", *copied]), fold_case=True)
    gains = model.gains(block)
    assert gains[0] > 0 and not gains[1:].any()
