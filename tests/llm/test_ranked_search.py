import math
import random
import re
from collections import Counter

import pytest

from sluice.llm import ranked_search
from sluice.llm.ranked_search import search_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def score_all(docs, items, k):
    """Every document scored for every item, one by one."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holders = Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    out = set()
    for item, text in items:
        scores = {
            i: sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sizes[i] * n // total))) for t in set(terms(text)) if c[t])
            for i, c in counts.items()
        }
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def made_up_texts(rnd, n):
    words = [f"{a}{b}" for a in ("the", "Of", "ré", "x9", "数") for b in ("", "a", "Bee", "c-d", "é")]
    weights = [1 / (i + 1) ** 1.3 for i in range(len(words))]
    return [" ".join(rnd.choices(words, weights, k=rnd.choice([1, 5, 30, 200]))) for _ in range(n)]


@pytest.mark.parametrize("postings", [4_000_000, 150])
def test_equals_scoring_everything(spark, make_docs, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", postings)
    rnd = random.Random(postings)
    texts = [None, "", "-- !", "The the THE", "the the the", *made_up_texts(rnd, 250)]
    texts += texts[40:60]  # repeated texts tie
    items = [(0, None), (1, "..."), (2, "the"), (3, "nowhere found"), *enumerate(made_up_texts(rnd, 25), 4)]
    rows = search_documents(make_docs(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in rows} == score_all(list(enumerate(texts)), items, 10)
    assert len(rows) == len(set(rows))


def test_searching_in_blocks_of_items_changes_nothing(spark, make_docs, monkeypatch):
    rnd = random.Random(5)
    docs, items = make_docs(made_up_texts(rnd, 60)), spark.createDataFrame(list(enumerate(made_up_texts(rnd, 12))), "item_id long, text string")
    whole = {tuple(r) for r in search_documents(docs, items, k=3).collect()}
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 1500)
    assert {tuple(r) for r in search_documents(docs, items, k=3).collect()} == whole


def test_a_frequent_pair_never_found_together_is_bounded_by_the_better_one(spark):
    items = ranked_search.Items(spark.createDataFrame([(0, 1), (0, 2)], "item long, term long").toArrow())
    items.weigh(6, 60, {0: 3, 1: 3})
    apart = [[0, 1, 2, 3, 4, 5], [1] * 6]
    segment = ranked_search.Segment(items, *[ranked_search.np.array(c) for c in (range(6), [10] * 6, [3, 3], *apart)])
    assert segment._bounds(items.terms[0])[0] == segment.most.max() < segment.most.sum()


def test_empty_tables_repeated_items_and_missing_ids(spark, make_docs):
    items = spark.createDataFrame([("a", "one"), ("a", "one two"), (None, "two")], "item_id string, text string")
    assert search_documents(make_docs([]), items).count() == 0
    assert search_documents(make_docs(["one"]), items.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "one two", 1), (7, "one two", 2), (8, "three", 3)], "doc_id long, text string, score int")
    rows = {(r.item_id, r.rank, r.doc_id) for r in search_documents(docs, items).collect()}
    assert rows == {("a", 1, 7), ("a", 2, None), (None, 1, 7), (None, 2, None)}
