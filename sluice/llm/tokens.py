"""Encode documents with a word-level BPE vocabulary, and decode them again.

Texts are normalized and cut into pieces as the vocabulary's file prescribes:
NFC, lower case, white space dropped. Each distinct piece is encoded once per
worker (see :mod:`sluice.llm.bpe`) and kept in a cache of bounded size. Strings of
special tokens inside a text become those tokens.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sluice.llm.bpe import OffsetDecoder, PieceEncoder, Vocabulary, beyond_latin, word_pattern
from sluice.llm.rows import map_texts, shared_tool


class PieceCache(dict):
    """Ids of pieces as little-endian bytes; the half not used lately is dropped when full."""

    def __init__(self, encoder: PieceEncoder, limit: int = 400_000):
        super().__init__()
        self.encoder, self.limit, self.older = encoder, limit, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.encoder.encode(piece), "<u4").tobytes()
        self[piece] = ids
        return ids


class TextEncoder:
    """Whole texts to ids and back. Built from the file's content, so that only the
    driver reads the file; a worker builds its tables once, when first used."""

    def __init__(self, definition: str):
        self.definition = definition
        self._ready = False

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "_ready": False}

    def _prepare(self) -> None:
        vocabulary = Vocabulary(self.definition)
        self._normalize = Tokenizer.from_str(self.definition).normalizer.normalize_str
        self._cache = PieceCache(PieceEncoder(vocabulary))
        self._special = {text: np.array([n], "<u4").tobytes() for text, n in vocabulary.special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split if self._special else None
        self._latin = re.compile(word_pattern(latin=True)).findall
        self._general = regex.compile(word_pattern(latin=False)).findall
        self._decoder = OffsetDecoder(vocabulary, separator=" ")
        self._ready = True

    def _ordinary(self, text: str) -> bytes:
        pieces = self._general(self._normalize(text)) if beyond_latin(text) else self._latin(text.lower())
        return b"".join(map(self._cache.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers."""
        if not self._ready:
            self._prepare()
        if self._cut and "<|" in text:
            parts = [self._special.get(part) or self._ordinary(part) for part in self._cut(text)]
            return np.frombuffer(b"".join(parts), "<u4")
        return np.frombuffer(self._ordinary(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids: the tokens' own spelling, joined by spaces."""
        if not self._ready:
            self._prepare()
        return self._decoder.decode(ids)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """One row per input row: its id, ``n_tokens``, digests of the ids and of the decoded text.

    ``keep_ids`` adds the ids themselves (``token_ids``). A null text counts as
    empty: no tokens, the digests of empty strings. Repeated rows and null ids
    pass through as they are; other columns are not read.
    """
    encoder = shared_tool(docs.sparkSession, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8")))
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        tool = encoder()
        sizes, id_digests, text_digests, all_ids = [], [], [], []
        for text in part.column(1).to_pylist():
            ids = tool.encode(text or "")
            sizes.append(len(ids))
            id_digests.append(hashlib.sha256(ids).hexdigest())
            text_digests.append(hashlib.sha256(tool.decode(ids)).hexdigest())
            if keep_ids:
                all_ids.append(ids)
        columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
        names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
        if keep_ids:
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(all_ids).astype(np.int32)))
            names.append("token_ids")
        return pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, id_col, text_col, schema + (", token_ids array<int>" if keep_ids else ""), encode)
