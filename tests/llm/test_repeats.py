import hashlib
import random
import re

from sluice.llm.repeats import remove_repeats


def plain_removal(texts):
    """Every window against all earlier ones."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_against_all_windows(make_docs):
    rnd = random.Random(9)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "The", "the"]
    passages = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(15, 45))) for _ in range(12)]
    texts = [None, "", "a " * 19, "a " * 20, "a " * 21, "a " * 60, "b " * 300]
    for _ in range(200):
        parts = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(30))) for _ in range(4)]
        for _ in range(rnd.randrange(3)):
            parts.insert(rnd.randrange(4), rnd.choice(passages))
        texts.append(rnd.choice(["\n", " "]).join(parts))
    texts += texts[20:40]
    expected = plain_removal(texts)
    rows = remove_repeats(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, removed, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.kept_text) == (n, removed, kept), row.doc_id
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
