import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sluice.llm.alignment import align_tokens, shared_cuts
from sluice.llm.bpe import byte_letters

CHARACTERS = "aeist nrTh'  \n\t..,,--0129éüßñ中文字😀İ\x85\xa0　▁<>"


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return [str(tokenizers_dir / name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(tokenizers_dir):
    """Tokens of both libraries compared one by one: ids, groups and links of a text."""
    first = Tokenizer.from_file(str(tokenizers_dir / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=str(tokenizers_dir / "piece_bpe_32k.model"))
    value = {c: b for b, c in enumerate(byte_letters())}

    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    def align(text):
        if not text:
            return 0, 0, [], []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(value[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return 0, 0, [], []
        a_spans, b_spans, groups, begin = spans(a_bytes), spans(b_bytes), [], 0
        for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            sides = [",".join(str(i) for i, (s, _) in zip(ids, own) if begin <= s < cut) for ids, own in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(sides))
            begin = cut
        links = [(i, j) for i, (s, t) in zip(a, a_spans) for j, (u, v) in zip(b, b_spans) if s < v and u < t]
        return len(a), len(b), groups, links

    return align


def test_equals_comparing_all_tokens(make_docs, files, plain):
    rnd = random.Random(11)
    texts = [None, "", " ", "  a", "<s> <|endoftext|> </s> <unk> <0x41> x", "a\n\n  b\t", "a▁b", "é́ ﬁ ½", " " * 50, "same words", "same words"]
    texts += ["".join(rnd.choices(CHARACTERS, k=rnd.randrange(60))) for _ in range(300)]
    texts += [" ".join(rnd.choices(["tokens", "Alignment", "encyclopaedia", "über", "of"], k=80)) for _ in range(30)]
    expected = [plain(t) for t in texts]
    holders = Counter(pair for *_, links in expected for pair in set(links))
    most = Counter()
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    rows = align_tokens(make_docs(texts), *files).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links))
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(holders[p] for p in links)
        assert row.n_best == sum(holders[p] == most[p[0]] for p in links)


def test_intervals_without_a_shared_cut():
    a, b = np.array([2, 4, 6, 8, 10, 12, 20]), np.array([1, 3, 5, 7, 9, 12, 20])
    assert shared_cuts(a, b, np.array([5, 6])).tolist() == [False] * 5 + [True, True]
    assert shared_cuts(a[:0], b[:0], np.array([], int)).tolist() == []


def test_missing_ids_and_an_empty_table(spark, make_docs, files):
    docs = spark.createDataFrame([(None, "a b", 1), (None, None, 2)], "doc_id long, text string, n_links int")
    assert sorted(r.n_links for r in align_tokens(docs, *files).collect()) == [0, 2]
    assert align_tokens(make_docs([]), *files).count() == 0
