"""Encode documents with a byte-level BPE vocabulary given as ranks, and decode them again.

The encoding of a text's first ``i`` bytes ends with one particular token, whatever
follows. Knowing that token for every shorter prefix, the one for ``i`` is found by
trying the vocabulary's tokens that end there: the right one starts where a prefix ends
whose own last token stays apart from it. So a piece of text is encoded by filling one
table from left to right and read off it from right to left. As nothing stored ever
depends on later bytes, text can be appended by filling in more of the table, and an edit
recomputes it only from the edit on, up to the next place where both versions are cut alike.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left, bisect_right
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sluice.llm.bpe import beyond_latin, spaced_pattern
from sluice.llm.rows import map_texts, shared_tool
from sluice.llm.tokens import PieceCache


class PrefixEncoder:
    """Encodes pieces of text by the last token of each of their prefixes.

    ``ranks`` is the content of a rank file: a base64 token and its rank per line. Two
    neighbours whose joined bytes are a token merge, the least rank first.
    """

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.tokens))
        self._halves: dict[int, tuple[int, int]] = {}
        self._apart: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in sorted(self.ids.items(), key=lambda item: item[1]):
            halves = self._last_merge(token, rank)
            if halves is None:
                continue  # never made by merging; only a piece that is this token yields it
            self._halves[rank] = halves
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens that are joined last to make this one; ``(-1, -1)`` for a single byte."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ids.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            least = min(joined)
            if least >= rank:
                return None
            at = joined.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 else (-1, -1)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours apart.

        Merges inside the two are undone, latest first. If what then touches at the
        border would have merged earlier than that, the border could not have lasted.
        """
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) > 2_000_000:
                self._apart.clear()
            known = self._apart[key] = self._compare(left, right)
        return known

    def _compare(self, left: int, right: int) -> bool:
        never = len(self.tokens)
        undone = never
        while True:
            if self.ids.get(self.tokens[left] + self.tokens[right], never) < undone:
                return False
            inner, outer = self._halves[left][1], self._halves[right][0]
            if inner < 0 and outer < 0:
                return True
            if inner >= 0 and (outer < 0 or left > right):
                undone, left = left, inner
            else:  # of equal merges the one further left came first
                undone, right = right + 1, outer

    def last_tokens(self, piece: str, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of a piece (one character per byte), by its length.

        ``known`` is the beginning of the table, if it has been worked out before.
        """
        last = (known or [-1])[: len(piece) + 1]
        done = len(last)
        last += [-1] * (len(piece) + 1 - done)
        offset = max(0, done - self.longest)
        apart, compare = self._apart, self.stay_apart
        for end, (length, token) in self._automaton.iter(piece[offset:] if offset else piece):
            end += offset + 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                fits = apart.get(before << 32 | token)
                if fits is None:
                    fits = compare(before, token)
                if not fits:
                    continue
            last[end] = token
        return last

    def read_off(self, last: list[int]) -> list[int]:
        """The tokens of a piece, from the table of its prefixes."""
        out, at = [], len(last) - 1
        while at > 0:
            token = last[at]
            out.append(token)
            at -= len(self.tokens[token])
        out.reverse()
        return out

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece of a text."""
        data = piece.encode("utf-8", "replace")
        whole = self.ids.get(data)
        return [whole] if whole is not None else self.read_off(self.last_tokens(data.decode("latin-1")))


_GENERAL = regex.compile(spaced_pattern(latin=False))


class EditableText:
    """A text with its token ids, kept up to date when the text grows or changes."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self._ends: list[int] = []
        self._tables: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Put ``new`` in place of ``text[start:stop]``; returns how many prefixes were worked out anew.

        Where a piece ends depends on up to two characters after it, so pieces that end
        before that keep their tables. So do all pieces from the first border after the
        edit that both versions have.
        """
        old, moved = self.text, start + len(new) - stop
        self.text = old[:start] + new + old[stop:]
        first = bisect_right(self._ends, start - 2)
        begin = self._ends[first - 1] if first else 0
        ends, tables, worked, resume = [], [], 0, len(self._ends)
        for match in _GENERAL.finditer(self.text, begin):
            data = match.group().encode("utf-8", "replace")
            at = first + len(tables)
            known = [-1]
            if at < len(self._ends) and match.start() == (self._ends[at - 1] if at else 0):
                before = old[match.start() : self._ends[at]].encode("utf-8", "replace")
                same = next((i for i, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
                known = self._tables[at][: same + 1]
            tables.append(self.encoder.last_tokens(data.decode("latin-1"), known))
            ends.append(match.end())
            worked += len(data) + 1 - len(known)
            border = bisect_left(self._ends, match.end() - moved, first)
            if match.end() >= start + len(new) and border < len(self._ends) and self._ends[border] == match.end() - moved:
                resume = border + 1
                break
        self._tables[first:resume] = tables
        self._ends[first:] = ends + [end + moved for end in self._ends[resume:]]
        return worked

    def ids(self) -> list[int]:
        out: list[int] = []
        for table, begin, end in zip(self._tables, [0, *self._ends], self._ends):
            whole = self.encoder.ids.get(self.text[begin:end].encode("utf-8", "replace"))
            out += [whole] if whole is not None else self.encoder.read_off(table)
        return out


class RankedEncoder:
    """Whole texts to ids and back. Built from a rank file's content; a worker builds its
    tables once, when first used, and keeps the ids of pieces it has met."""

    def __init__(self, ranks: bytes):
        self.ranks, self._ready = ranks, False

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_ready": False}

    def _prepare(self) -> None:
        encoder = PrefixEncoder(self.ranks)
        self.tokens = encoder.tokens
        self._cache = PieceCache(encoder)
        self._latin = re.compile(spaced_pattern(latin=True)).findall
        self._ready = True

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers; it has no special tokens."""
        if not self._ready:
            self._prepare()
        pieces = _GENERAL.findall(text) if beyond_latin(text) else self._latin(text)
        return np.frombuffer(b"".join(map(self._cache.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        if not self._ready:
            self._prepare()
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_bytewise(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """One row per input row: its id, ``n_tokens``, digests of the ids and of the decoded bytes.

    ``keep_ids`` adds the ids themselves (``token_ids``). A null text counts as empty: no
    tokens, the digests of empty strings. Repeated rows and null ids pass through as they
    are; other columns are not read.
    """
    encoder = shared_tool(docs.sparkSession, RankedEncoder(Path(rank_file).read_bytes()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        tool = encoder()
        all_ids = [tool.encode(text or "") for text in part.column(1).to_pylist()]
        columns = {
            id_col: part.column(0),
            "n_tokens": pa.array([len(ids) for ids in all_ids], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in all_ids], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(tool.decode(ids)).hexdigest() for ids in all_ids], pa.string()),
        }
        if keep_ids:
            columns["token_ids"] = pa.array([ids.astype(np.int32) for ids in all_ids], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, id_col, text_col, schema + (", token_ids array<int>" if keep_ids else ""), encode)
