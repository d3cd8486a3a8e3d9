import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer

from sluice.llm.token_counts import count_tokens
from sluice.llm.tokens import encode_documents

# Made up to cover odd spacing, scripts, contractions and special tokens inside texts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's  a test,  isn't it?\n\n  yes \t",
    "Straße ÉCOLE İstanbul ΣΊΣΥΦΟΣ naïve ½ ２",
    "a b   c　\nd \u0085",
    "日本語のテキスト 123456 http://x.y/z?a=1&b=2",
    "before <|endoftext|> after <|startoftext|>x<|endoftext|>",
    "été <| not special |>",
    "x" * 5000,
    "word " * 3000,
    "😀😀 \x1c\x1d ok\x00",
]


def random_texts(n):
    rnd = random.Random(5)
    parts = ["the", "Theory", "'s", "'T", " ", "  ", "\n", "\r\n", "12", "3.4", "é", "ß", "ł", "…", "-", "_", "(", " ", "ing", "Zz"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + random_texts(300)


def test_ids_and_decoded_text_equal_the_library(make_docs, tokenizers_dir, texts):
    path = str(tokenizers_dir / "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in encode_documents(make_docs(texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_counts_equal_the_library(make_docs, tokenizers_dir, texts):
    path = str(tokenizers_dir / "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = count_tokens(make_docs(texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512), repr(text[:80])


def test_empty_table(make_docs, tokenizers_dir):
    assert encode_documents(make_docs([]), str(tokenizers_dir / "word_bpe_49k.json")).count() == 0
    assert count_tokens(make_docs([]), str(tokenizers_dir / "byte_bpe_50k.json")).count() == 0
