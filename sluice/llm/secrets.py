"""Find credentials in source code, configuration and prose.

Three plain patterns find the usual forms. Beyond them the text is read as source code or
configuration: whatever gives a name a literal counts, be it an assignment, a declaration,
a YAML or JSON entry, an XML element or attribute, or the arguments of a call. Literals are read with
their quotes, prefixes and escapes, and joined where they are written in pieces. A name given
another name takes over its literal, so a constant is judged by every name it ends up in. A
literal is reported when one of its names sounds sensitive and it looks random.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.rows import map_texts

KINDS = ("assign", "access", "hex", "literal")
ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
_BRACKETS = r"""[\[<][^\[\]<>\n="']*+(?:[\[<][^\[\]<>\n="']*+[\]>][^\[\]<>\n="']*+)*+[\]>]"""
_TYPE = rf"""(?:&(?:'\w++\x20)?+(?:mut\x20)?+)?+[A-Za-z_][\w.]*+(?:{_BRACKETS})*+[?!]?+"""
# A type between a name and its assignment sign. Without quotes or blanks around the sign, it may be a value that holds one.
_DECLARED = (
    rf"""(?:[?!]?+[\x20\t]*+:[\x20\t]*+{_TYPE}(?:[\x20\t]*+\|[\x20\t]*+{_TYPE})*+"""
    r"""(?:[\x20\t]*+(?==[\x20\t]*+[rbuf]{0,2}+["'`])|[\x20\t]++(?==[\x20\t]))|[\x20\t]++string(?=[\x20\t]*+=))?"""
)
# What comes before a literal and names it. Literals are not part of the match: they may hold assignments of their own.
ASSIGNMENT = re.compile(
    rf"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)(?:\\*+["'\]]){{0,2}}+{_DECLARED}[\x20\t]*+(?::=|=>|[:=](?![:=/]))[\x20\t]*+"""
)
ELEMENT = re.compile(r"<([A-Za-z_][\w:.-]*+)(?:\s[^<>]*+)?>\s*+(?:<!\[CDATA\[\s*+)?(?=[^\s<>\]]++\s*+(?:\]\]>\s*+)?</)")
CONTENT = re.compile(r"[^\s<>\]]++")
ATTRIBUTE = re.compile(
    r"""(?<![\w.-])(?:name|key)\s*+=\s*+["']([\w.$:-]++)["'](?:\s++value\s*+=\s*+(?=["'])|\s*+>\s*+(?=[^\s<>]++\s*+</))"""
)
CALL = re.compile(r"""(?<![\w.$])(?:[\w$]++\.)*+([A-Za-z_$][\w$]*+)\(\s*+(?:["'`]([A-Za-z_$][\w.$:-]*+)["'`]\s*+,\s*+)?(?=[rbuf]{0,2}+["'`])""")
READING_CALLS = ("get", "find", "read", "load", "fetch", "lookup", "has", "is", "check")

# A literal: in quotes of one or three marks with escapes, in quotes that are escaped themselves, or bare.
QUOTED = re.compile(
    r'''(?i:[rbuf]{0,2}+)(?:"""((?:[^"\\]|\\.|"(?!""))++)"""|\'{3}((?:[^'\\]|\\.|'(?!\'\'))++)\'{3}|"((?:[^"\\\n]|\\.)++)"|'''
    r"""'((?:[^'\\\n]|\\.)++)'|`((?:[^`\\]|\\.)++)`|\\++["']([^"'\\\n]++)\\++["'])""",
    re.DOTALL,
)
BARE = re.compile(r"[A-Za-z0-9$][\w$+/=.~-]*+")
JOINT = re.compile(r"""[\x20\t]*+(?:[+.&\\]|\.\.)?[\x20\t]*+(?:\n[\x20\t]*+)?(?:[+.&][\x20\t]*+)?(?=[rbuf]{0,2}+["'`])""")
BRACKET = re.compile(r"""\(\s*+(?=[rbuf]{0,2}+["'`])""")
NEXT_LINE = re.compile(r"(?:[|>][+-]?[\x20\t]*+)?\r?\n[\x20\t]++")
LINE_END = re.compile(r"[\x20\t]*+(?:#[^\n]*+)?(?:\r?\n|\Z)")
# How strongly a part of a name points to a secret value.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "bearer": 0.8, "apikey": 1.0, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "key": 0.5,
    "signature": 0.5, "salt": 0.5, "dsn": 0.5,
}
SENSITIVE = re.compile("|".join(NAME_WEIGHTS), re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """0 to 1: how sensitive the values of this name are."""
    return min(1.0, sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in set(NAME_PART.findall(name))))


def literal_score(literal: str) -> float:
    """0 to 1: how random a literal looks, from its length, character kinds and entropy."""
    size = len(literal)
    if size < 8 or " " in literal or not any(c.isdigit() for c in literal) or not any(c.isalpha() for c in literal):
        return 0.0
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(literal).values())
    return min(1.0, entropy / 3.5) * min(1.0, size / 12)


class Literals:
    """Reads the literals of one text."""

    def __init__(self, text: str):
        self.text, self.joined_to = text, 0

    def quoted(self, at: int) -> tuple[int, int, str] | None:
        """Start, end and value of the quoted literal at a position, with all that is joined to it."""
        found = QUOTED.match(self.text, at)
        if not found:
            return None
        start, end = found.span(found.lastindex)
        pieces, close = [found[found.lastindex]], found.end()
        if at >= self.joined_to:  # pieces inside a joined literal were read with it
            while (joint := JOINT.match(self.text, close)) and (found := QUOTED.match(self.text, joint.end())):
                pieces.append(found[found.lastindex])
                end, close = found.end(found.lastindex), found.end()
                self.joined_to = close
        return start, end, "".join(pieces)

    def value(self, at: int) -> tuple[int, int, str] | None:
        """The literal or name at a position or, where its line ends there, on the next one."""
        broken = NEXT_LINE.match(self.text, at)
        at = broken.end() if broken else at
        bracket = BRACKET.match(self.text, at)
        at = bracket.end() if bracket else at
        found = self.quoted(at)
        if found:
            return found
        bare = BARE.match(self.text, at)
        if not bare or (broken and not LINE_END.match(self.text, bare.end())):
            return None
        return bare.start(), bare.end(), bare[0]


def named_values(text: str) -> list[tuple[int, str, tuple[int, int, str]]]:
    """Where a name is given a value, the name, and the value's start, end and content, in order."""
    literals = Literals(text)
    pairs = [(m.start(), m[1], literals.value(m.end())) for m in ASSIGNMENT.finditer(text)]
    if "</" in text or "/>" in text:
        pairs += [(m.start(), m[1], (m.end(), end, text[m.end() : end])) for m in ELEMENT.finditer(text)
                  for end in [CONTENT.match(text, m.end()).end()]]
        pairs += [(m.start(), m[1], literals.value(m.end())) for m in ATTRIBUTE.finditer(text)]
    if "(" in text:
        literals = Literals(text)
        for m in CALL.finditer(text):
            if m[2] or not m[1].lower().startswith(READING_CALLS):
                pairs.append((m.start(), m[2] or m[1], literals.quoted(m.end())))
    return sorted(p for p in pairs if p[2])


def named_literals(text: str, threshold: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    if not SENSITIVE.search(text):
        return []
    values: dict[str, tuple[int, int, str]] = {}
    scores: dict[tuple[int, int, str], float] = {}
    for _, name, value in named_values(text):
        if text[value[0] - 1 : value[0]] not in ('"', "'", "`"):  # a bare word is another name if that was given a value before
            value = values.get(value[2], value)
        values[name] = value
        scores[value] = max(scores.get(value, 0.0), name_score(name))
    return sorted({(v[0], v[1]) for v, score in scores.items() if score and score * literal_score(v[2]) >= threshold})


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the plain patterns, in order."""
    spans = []
    folded = text.lower()
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(spans)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, counts per plain pattern, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start.
    A null text has none. Whole texts are read, whatever their length; repeated
    rows and null ids pass through, other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        counts: list[list[int]] = [[], [], []]
        digests, all_spans = [], []
        for text in part.column(1).to_pylist():
            text = text or ""
            base = base_spans(text)
            for kind in range(3):
                counts[kind].append(sum(s[1] == kind for s in base))
            digests.append(hashlib.sha256(listed(base).encode()).hexdigest())
            more = [(a, 3, b) for a, b in named_literals(text)]
            all_spans.append(listed(sorted(base + more)))
        columns = [part.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(all_spans, pa.string())]
        return pa.RecordBatch.from_arrays(columns, [id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = f"`{id_col}` {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, id_col, text_col, schema, scan)
