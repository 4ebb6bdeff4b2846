"""Secrets in texts: all rules in one pass of a combined automaton.

The rules' patterns are compiled into one minimal deterministic automaton
that reads every byte of a text once. Where it accepts, the stretch of text
since it was last idle is looked at again by the accepting rules' own
automata, which give the exact spans: leftmost, longest, not overlapping
within a kind, and long enough. The header of a private key takes the key
below it into its span.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.automaton import Automaton, build
from seismolake.llm.tables import unused_name
from seismolake.llm.tokens import slices

TEXT_BYTES = 2 << 20


@dataclass(frozen=True)
class Rule:
    """``match`` finds spans and ``keep`` says which of them count.

    ``sign`` is what the combined automaton looks for. It may accept early
    but must stay alive to the end of any match; by default it is ``match``.
    """

    kind: str
    match: str
    keep: str
    sign: str = ""
    rest: str = ""


_KEYWORDS = ("password", "passwd", "secret", "token")
_ANY_CASE = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in _KEYWORDS) + "|[aA][pP][iI]_?[kK][eE][yY]"
_ASSIGN = f"""({_ANY_CASE})["']?\\x20*[:=]\\x20*["']?[A-Za-z0-9+/_.=-]"""

# A key's lines may be indented, quoted or joined by spaces or written-out line breaks, and begin with fields.
_GAP = r"""(?:\s|\\[nrt]|["'\\>#*|,;+])"""
_FIELD = r"(?:Proc-Type|DEK-Info): (?:(?!\\[nr]|-----)[^\r\n])*+"
_BASE64 = "[A-Za-z0-9+/=]"
_KEY_TO_END = rf"(?:{_FIELD}|{_BASE64}++|{_GAP})*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
#: Without an end: full lines, and the shorter last one if it is alone on its line.
_KEY_CUT_OFF = rf"(?:{_GAP}*+(?:{_FIELD}|{_BASE64}{{32,}}+))*+(?:{_GAP}++{_BASE64}++(?=[^\S\n]*(?:[\"'\n]|\\[nr]|\Z)))?"

#: Public formats of credentials, in the order in which kinds are listed.
RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24,}", sign="[0-9a-f]{9,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
        sign="eyJ[A-Za-z0-9_.-]+",
    ),
    Rule("private_key", *["-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"] * 2, rest=f"{_KEY_TO_END}|{_KEY_CUT_OFF}"),
)
BASE_KINDS = ("assign", "access", "hex")


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, dict[int, int], list[tuple[Automaton, Automaton, Automaton]]]:
    """The combined automaton, its accepting states, and for each rule the automata of its beginning, its match and its condition."""
    each = [(build([r.match], anywhere=True, backward=True), build([r.match], anywhere=False), build([r.keep], anywhere=False)) for r in rules]
    scan = build([r.sign or r.match for r in rules], anywhere=True)
    return scan, {i * scan.width: a for i, a in enumerate(scan.accepts) if a}, each


def _longest(auto: Automaton, data: bytes, start: int, stop: int) -> int:
    """End of the longest match that begins at start; -1 if there is none."""
    state, end = 0, -1
    for at in range(start, stop):
        state = auto.next[state + auto.columns[data[at]]]
        if state == auto.dead:
            break
        if auto.accepts[state // auto.width]:
            end = at + 1
    return end


def _beginnings(back: Automaton, data: bytes, start: int, stop: int) -> list[int]:
    """Where matches begin between start and stop, descending, found by reading backwards once."""
    state, found = 0, []
    for at in range(stop - 1, start - 1, -1):
        state = back.next[state + back.columns[data[at]]]
        if back.accepts[state // back.width]:
            found.append(at)
    return found


def _spans(back: Automaton, auto: Automaton, keep: Automaton, data: bytes, start: int, stop: int) -> Iterator[tuple[int, int]]:
    for begin in reversed(_beginnings(back, data, start, stop)):
        if begin >= start:
            start = _longest(auto, data, begin, stop)
            if _longest(keep, data, begin, start) == start:
                yield begin, start


def find(data: bytes, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of all secrets in a UTF-8 text, in bytes, ascending."""
    scan, signs, each = compiled(rules)
    follow = scan.next
    stretches: list[tuple[int, int, int]] = []
    state = begin = hits = 0
    for at, column in enumerate(data.translate(scan.columns)):
        state = follow[state + column]
        if not state:
            if hits:
                stretches.append((hits, begin, at))
                hits = 0
            begin = at + 1
        elif state in signs:
            hits |= signs[state]
    if hits:
        stretches.append((hits, begin, len(data)))
    return sorted(
        (a, k, re.compile(rules[k].rest.encode()).match(data, b).end() if rules[k].rest else b)
        for hits, begin, end in stretches
        for k, machines in enumerate(each)
        if hits >> k & 1
        for a, b in _spans(*machines, data, begin, end)
    )


def _found_rows(rules: tuple[Rule, ...], name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            texts, spans = [], []
            for text in part.column("text"):
                data = (text.as_py() or "").encode()
                found = find(data, rules)
                places, seen, count = {}, 0, 0  # bytes to characters, ascending
                for byte in sorted({x for a, _, b in found for x in (a, b)}):
                    count += len(data[seen:byte].decode())
                    places[byte], seen = count, byte
                spans.append([{"kind": rules[k].kind, "start": places[a], "end": places[b]} for a, k, b in found])
                texts.append(_redacted(data, found, rules) if found else text.as_py())
            rows = {column: part.column(column) for column in part.schema.names}
            rows["text"] = pa.array(texts, pa.string())
            rows[name] = pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_pydict(rows)

    return run


def _redacted(data: bytes, found: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    """The text with a mark in place of each secret; overlapping ones share the first one's mark."""
    out, done = [], 0
    for start, k, end in found:
        if start >= done:
            out += [data[done:start], f"[{rules[k].kind}]".encode()]
        done = max(done, end)
    return b"".join([*out, data[done:]]).decode()


def _with_spans(documents: DataFrame, rules: tuple[Rule, ...], name: str) -> DataFrame:
    schema = documents.withColumn(name, F.expr("cast(null as array<struct<kind string, start bigint, end bigint>>)")).schema
    return documents.mapInArrow(_found_rows(rules, name), schema)


def scan(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows with ``spans`` (kind, start, end) added and the secrets in ``text`` replaced by ``[kind]``.

    Spans are in characters of the given text, the end exclusive, ordered by
    start and then kind. A text without secrets, empty or null stays as it is
    and has no spans. A column that is already called spans is replaced.
    """
    return _with_spans(documents.drop("spans"), rules, "spans")


def redact(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents without their secrets, all other columns unchanged; ``n_chars`` follows the new text."""
    rows = _with_spans(documents, rules, unused_name(documents, "spans"))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)
