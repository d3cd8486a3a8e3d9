import random
import re

import pytest

from sluice.llm import jaccard_join
from sluice.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_components(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 80 * (len(a) + len(sets[j]) - common) and sets[j]:
                x, y = root(i), root(j)
                label[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(texts))], [len(s) for s in sets]


def near_copies(seed):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    passage = rnd.choices(vocabulary, k=60)
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c d e", "a b"]
    for _ in range(25):
        base = rnd.choices(vocabulary, k=rnd.choice([6, 12, 40, 150]))
        for _ in range(rnd.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rnd.randrange(1 + len(base) // 25)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
        if rnd.random() < 0.5:
            texts.append(" ".join(passage + rnd.choices(vocabulary, k=rnd.randrange(2, 60))))
    chain = rnd.choices(vocabulary, k=120)
    for i in range(0, 60, 6):  # each is near the next, the ends are far apart
        texts.append(" ".join(chain[i : i + 60]))
    return texts


@pytest.mark.parametrize("part_shingles", [1_000_000, 300])
def test_components_equal_all_pairs(make_docs, monkeypatch, part_shingles):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part_shingles)
    texts = near_copies(part_shingles)
    expected, sizes = plain_components(texts)
    rows = jaccard_join.similar_documents(make_docs(texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in rows} == {i: (expected[i], sizes[i]) for i in range(len(texts))}


@pytest.mark.parametrize("share", [40, 85])
def test_a_passage_shared_by_many_documents(make_docs, monkeypatch, share):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 2000)
    rnd = random.Random(share)
    passage = [f"p{i}" for i in range(share)]
    texts = [" ".join(passage + [f"w{rnd.randrange(10**6)}" for _ in range(100 - share)]) for _ in range(150)]
    texts += [t.rsplit(" ", 2)[0] for t in texts[:10]]
    held = []
    split = jaccard_join.split_regions

    def watched(large, percent):
        found = split(large, percent)
        held.append((large.groupBy("region").count().agg({"count": "max"}).first()[0], found.groupBy("within").count().agg({"count": "max"}).first()[0]))
        return found

    monkeypatch.setattr(jaccard_join, "split_regions", watched)
    rows = jaccard_join.similar_documents(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(plain_components(texts)[0]))
    assert held and (share > 80 or held[0][0] > 50 and held[0][1] <= 2)


def test_data_grows_in_proportion_where_nearly_near_copies_abound(spark, make_docs, monkeypatch, tmp_path):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 2000)
    base, compared = [f"p{i}" for i in range(90)], []
    for n in (100, 400):
        rnd = random.Random(n)
        texts = []
        for _ in range(n):  # three words changed in the middle of the base, so most pairs share 70 % of their shingles
            words = list(base)
            for at in (20, 45, 70):
                words[at + rnd.randrange(-8, 9)] = f"w{rnd.randrange(10**6)}"
            texts.append(" ".join(words))
        folder = str(tmp_path / str(n))
        monkeypatch.setattr(jaccard_join, "fresh_dir", lambda spark, name, folder=folder: folder)
        rows = jaccard_join.similar_documents(make_docs(texts)).collect()
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(plain_components(texts)[0]))
        compared.append(sum(spark.read.parquet(str(p)).count() for p in (tmp_path / str(n)).glob("links-*")))
    assert compared[1] < 5 * compared[0]  # documents sent to all tasks together, for four times as many


def test_empty_table(make_docs):
    assert jaccard_join.similar_documents(make_docs([])).count() == 0


def test_long_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 250), (3, 3)]
    rows = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert len(rows) == len(found)
    assert all(found[i] == 100 for i in range(100, 141)) and all(found[i] == 3 for i in [7, 3, *range(200, 260)])
