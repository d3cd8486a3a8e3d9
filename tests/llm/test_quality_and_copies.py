import hashlib
import random
import re
from collections import Counter

from sluice.llm.exact_dedup import equal_texts
from sluice.llm.quality import clean_lines

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def test_equal_texts_against_grouping_in_memory(make_docs):
    rnd = random.Random(2)
    texts = [None, "", " \n", "a b", "ab", "a  b", "é b", "x y"] + [
        " " * rnd.randrange(3) + rnd.choice(["ab", "long text here", "é b", "é b"]) for _ in range(300)
    ]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    rows = equal_texts(make_docs(texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        content = SPACE.sub("", texts[row.doc_id] or "")
        assert row.keep_id == min(groups[content])[1]
        assert row.group_size == len(groups[content])
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def repeated(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 3)})


def test_counts_against_a_plain_version(make_docs):
    rnd = random.Random(3)
    texts = [None, "", "\n \n", "a b c a b c a b c", "one", "x " * 200, "#&| a%b\n#&| a%b\n\n"]
    for spread in (3, 12, 400):
        texts += [" ".join(f"w{rnd.randrange(spread)}" + rnd.choice(["", ".", "\n", "\t|"]) for _ in range(rnd.randrange(250))) for _ in range(40)]
    for row in clean_lines(make_docs(texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated(words)
        assert row.base_failed == (len(words) < 50 or 100 * repeated(words) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_lines_are_removed_and_gutted_documents_rejected(make_docs):
    # Made-up page text: sentences around menus, notices and symbol runs.
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(9)) + ", then." for i in range(12))
    page = "Home | About us | Contact\n" + prose + "\nAll rights reserved."
    symbols = "\n".join(f"word{i}&&& word{i + 1}%%% other{i}$$$ thing{i}***" for i in range(30))
    rows = {r.doc_id: r for r in clean_lines(make_docs([page, prose, symbols])).collect()}
    assert rows[0].kept and rows[0].clean_text == prose and rows[0].n_failed_lines == 2
    assert rows[1].kept and rows[1].n_failed_lines == 0
    assert not rows[2].kept and not rows[2].base_failed
