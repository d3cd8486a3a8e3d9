"""Byte-pair encoding without replaying merges, and decoding by table lookup.

Encoding a piece of text walks it once. An Aho-Corasick automaton lists the
vocabulary tokens that occur in the piece; from each position the longest one
is tried first and kept only if it is compatible with the token before it, that
is, if the merge rules would never have joined text across their border. A
position from which nothing fits is marked dead and the walk steps back. Every
position is left at most once, so the work is linear in the piece's length, and
the result is exactly what applying all merges in order would give.
"""

from __future__ import annotations

import json

import ahocorasick
import numpy as np
import regex

END_OF_WORD = "</w>"
_END = "\ue000"  # stands for the end-of-word mark while matching, one character wide


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens and merge rules of a ``tokenizers`` BPE file, given as its JSON text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.letters = {b: c for b, c in enumerate(byte_letters())}

    def size(self) -> int:
        return 1 + max([*self.ids.values(), *self.special.values()])


class PieceEncoder:
    """Encodes single pieces (what the split pattern yields) to token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._letters = vocabulary.letters
        self._suffix = _END if vocabulary.suffix else ""
        self._ranks: dict[tuple[int, int], int] = {}
        size = vocabulary.size()
        self._made = [-1] * size
        self._parts = [(-1, -1)] * size
        for rank, (left, right) in enumerate(vocabulary.merges):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self._ranks[pair] = self._made[whole] = rank
            self._parts[whole] = pair
        self._compatible: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, number in ids.items():
            text = token.removesuffix(END_OF_WORD) + _END if vocabulary.suffix and token.endswith(END_OF_WORD) else token
            self._automaton.add_word(text, (len(text), number))
        self._automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging would leave these two neighbours apart.

        The later merges inside the two tokens are undone one by one. If the
        pieces then touching at the border have a merge rule that comes before
        the merge just undone, that rule would have joined them first.
        """
        key = (left, right)
        known = self._compatible.get(key)
        if known is None:
            if len(self._compatible) > 1_000_000:
                self._compatible.clear()
            known = self._compatible[key] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        made, parts, ranks = self._made, self._parts, self._ranks
        before = len(ranks) + 1
        while True:
            rank = ranks.get((left, right))
            if rank is not None and rank < before:
                return False
            if made[left] < 0 and made[right] < 0:
                return True
            if made[left] > made[right]:
                before = made[left]
                left = parts[left][1]
            else:  # on a tie the merge further left was applied first
                before = made[right] + 1
                right = parts[right][0]

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece, as ordinary text."""
        letters = self._letters
        text = (piece if piece.isascii() and piece.isalnum() else "".join([letters[b] for b in piece.encode("utf-8", "replace")])) + self._suffix
        size = len(text)
        options: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, (length, token) in self._automaton.iter(text):
            options[end - length + 1].append((token, end + 1))
        out: list[int] = []
        trail: list[tuple[int, int]] = []
        dead: set[int] = set()
        at, choice = 0, len(options[0]) - 1
        while at < size:
            fits = options[at]
            while choice >= 0:
                token, end = fits[choice]
                if end not in dead and (not out or self.compatible(out[-1], token)):
                    break
                choice -= 1
            if choice >= 0:
                out.append(token)
                trail.append((at, choice))
                at = end
                choice = len(options[at]) - 1 if at < size else -1
            else:
                dead.add(at)
                out.pop()
                at, choice = trail.pop()
                choice -= 1
        return out


# Letters and digits of Latin text up to U+017F; the general pattern covers all others.
_LATIN_LETTERS = r"a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f"
_LATIN_DIGITS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACES = "\\x09-\\x0d\\x20\\x85\\xa0"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
# U+0130 is left to the general path: its lower case has two characters.
beyond_latin = regex.compile(r"[^\x00-\u012f\u0131-\u017f]").search


def word_pattern(latin: bool) -> str:
    """Pieces of the lower-case word vocabulary: words, single digits, symbol runs."""
    if latin:
        return f"{_CONTRACTIONS}|[{_LATIN_LETTERS}]+|[{_LATIN_DIGITS}]|[^{_SPACES}{_LATIN_LETTERS}{_LATIN_DIGITS}]+"
    return rf"{_CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+"


def spaced_pattern(latin: bool) -> str:
    """Pieces of the byte-level vocabulary: a word keeps the space before it."""
    if latin:
        return (
            f"{_CONTRACTIONS}| ?[{_LATIN_LETTERS}]+| ?[{_LATIN_DIGITS}]+"
            f"| ?[^{_SPACES}{_LATIN_LETTERS}{_LATIN_DIGITS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
        )
    return (
        rf"{_CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\p{{White_Space}}\p{{L}}\p{{N}}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
    )


class OffsetDecoder:
    """Decodes ids by copying byte ranges: one blob of all token texts and their offsets."""

    def __init__(self, vocabulary: Vocabulary, separator: str):
        texts = [b""] * vocabulary.size()
        for token, number in [*vocabulary.ids.items(), *vocabulary.special.items()]:
            texts[number] = (token + separator).encode()
        self.separator = len(separator.encode())
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.blob = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of the ids, tokens joined by the separator."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        shift = np.cumsum(sizes) - sizes
        places = np.arange(int(sizes.sum())) + np.repeat(starts - shift, sizes)
        return self.blob[places].tobytes()[: len(places) - self.separator]
