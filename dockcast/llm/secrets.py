"""Secrets in whole texts: passwords and keys given to a name, access keys, long hex strings and
tokens that carry their own checksum.

An Aho-Corasick automaton finds every keyword in one pass; regular expressions are tried only at
those places, anchored there, and tokens with an embedded checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockcast.llm.common import read

_NAMED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Tokens of 30 letters and digits whose last six are the CRC32 of those, in base 62.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
MASK = "[secret]"


def base62(value: int, width: int) -> str:
    digits = ""
    for _ in range(width):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


_PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (_NAMED, lambda m: len(m[2]) >= 8),
    "access": (_ACCESS, lambda m: len(m[0]) >= 16),
    "checked": (_CHECKED, lambda m: base62(zlib.crc32(m[1].encode()), 6) == m[2]),
}


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then kind. Within a kind, matches are the
    leftmost ones that do not overlap; one that fails its test still takes up its place."""
    found = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    past = dict.fromkeys(KINDS, 0)
    lowered = text.encode().lower().decode()  # A-Z only, so places stay the same
    hits = sorted((end - length + 1, kind) for end, (kind, length) in automaton.iter(lowered))
    for start, kind in hits:
        pattern, holds = _PATTERNS[kind]
        if start >= past[kind] and (m := pattern.match(text, start)):
            past[kind] = m.end()
            if holds(m):
                found.append((start, m.end(), kind))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the number of secrets of each base kind, ``spans``
    (all secrets as kind:start:end in code points, comma-joined) and the digest of the base ones.

    A null text counts as empty and holds none; repeated rows are scanned each.
    """
    names = ("n_assign", "n_access", "n_hex")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            counts, digests, spans = [[] for _ in names], [], []
            for value in batch.column(1):
                found = find_secrets(value.as_py() or "", automaton)
                for out, kind in zip(counts, BASE_KINDS, strict=True):
                    out.append(sum(x[2] == kind for x in found))
                said = [(kind, f"{kind}:{start}:{end}") for start, end, kind in found]
                digests.append(hashlib.sha256(",".join(x for kind, x in said if kind in BASE_KINDS).encode()).hexdigest())
                spans.append(",".join(x for _, x in said))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *names, "base_sha256", "spans"],
            )

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every secret replaced by a mask and the text lengths counted again.

    All rows and columns stay; texts without secrets, nulls included, stay as they are.
    """

    def masked(text: str | None, automaton: ahocorasick.Automaton) -> str | None:
        parts, past = [], 0
        for start, end, _ in find_secrets(text or "", automaton):
            if end > past:
                parts += [text[past:start], MASK] if start >= past else []
                past = end
        return "".join([*parts, text[past:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            at, size = batch.schema.get_field_index(text_col), batch.schema.get_field_index(length_col)
            before = batch.column(at)
            texts = [masked(x.as_py(), automaton) for x in before]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.types[at])
            if size >= 0:
                changed = [y.as_py() if a.as_py() == b else len(b) for y, a, b in zip(batch.column(size), before, texts, strict=True)]
                columns[size] = pa.array(changed, batch.schema.types[size])
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan(read(spark, tables_dir, "documents"))
