import base64
import hashlib
import random

import pytest
import tiktoken

from sluice.llm.byte_bpe import EditableText, PrefixEncoder, encode_bytewise

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS = "aeist nrTh'  \n\t..,,--0129éüßñ中文字😀İ\x85\xa0　\x1c"


@pytest.fixture(scope="module")
def rank_file(tokenizers_dir):
    return tokenizers_dir / "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.read_bytes().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_text(rnd, library, size):
    return "".join(
        rnd.choice(CHARACTERS) if rnd.random() < 0.6 else library.decode([rnd.randrange(50_000)]).replace("�", "?") for _ in range(size)
    )


def test_equals_the_library_and_decodes_to_the_text(make_docs, rank_file, library):
    rnd = random.Random(12)
    texts = [None, "", " ", "a" * 3000, " " * 400 + "x", "<|endoftext|>", *(made_up_text(rnd, library, rnd.randrange(60)) for _ in range(1500))]
    rows = encode_bytewise(make_docs(texts), str(rank_file)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_edits_equal_encoding_anew(rank_file, library):
    encoder, rnd = PrefixEncoder(rank_file.read_bytes()), random.Random(4)
    for _ in range(600):
        text = EditableText(encoder, made_up_text(rnd, library, rnd.randrange(20)))
        for _ in range(4):
            start = rnd.randrange(len(text.text) + 1)
            stop = rnd.randrange(start, min(len(text.text), start + 5) + 1)
            new = made_up_text(rnd, library, rnd.randrange(4))
            expected = text.text[:start] + new + text.text[stop:]
            text.replace(start, stop, new)
            assert text.text == expected and text.ids() == library.encode_ordinary(expected)


def test_an_edit_or_appended_text_costs_what_changed(rank_file):
    text = EditableText(PrefixEncoder(rank_file.read_bytes()), "some words of a long text " * 2000)
    assert text.replace(20_000, 20_001, "x") < 40
    word = EditableText(text.encoder, "ab" * 5000)  # one piece
    word.append("abc")
    assert word.replace(10_003, 10_003, "d") < 10


def test_missing_ids_repeated_rows_and_an_empty_table(spark, make_docs, rank_file):
    docs = spark.createDataFrame([(None, "a b", 1), (3, "a b", 2), (3, "a b", 2)], "doc_id long, text string, n_tokens int")
    rows = encode_bytewise(docs, str(rank_file), keep_ids=False).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["3", "3", "None"] and len({r.ids_sha256 for r in rows}) == 1
    assert encode_bytewise(make_docs([]), str(rank_file)).count() == 0
