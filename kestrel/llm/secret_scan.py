"""Find secrets in text: keyed values, access keys, long hex strings and strings of high entropy.

Three patterns find secrets whose form is known.  Strings of no known form
are found by their randomness: over every candidate string a window slides
character by character, its Shannon entropy kept up to date from incremental
character counts, once for each character class.  Strings on an allow-list
(identifiers, plain words, plain numbers) are not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_LEAST = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Window length in characters, and for each character class the entropy in
# bits per character from which a window counts as random.
WINDOW = 20
CLASSES = (("hex", re.compile(r"[0-9a-fA-F]{20,}"), 3.3), ("base64", re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.9))
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

# Strings that look random but are no secrets: UUIDs, plain numbers, and names
# whose parts between hyphens, slashes or underscores are words, also run together
# in mixed case and with a short number at the end.  Other letters of mixed case
# are left to their entropy; of random keys without a digit, a few in a hundred are
# built like a name and missed.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?:[+/_=-]|(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+|(?:[A-Z]?[a-z](?=[A-Z][a-z]{3})|[A-Z]{0,5}+[a-z]{2,}+)++)[0-9]{0,3}(?![A-Za-z0-9]))*",
    r"[0-9+/_=-]*",
)


@lru_cache
def _terms(window: int) -> list[float]:
    """c * log2(c) for every count that a window can hold."""
    return [0.0] + [c * log2(c) for c in range(1, window + 1)]


def random_spans(text: str, window: int, least_bits: float) -> list[tuple[int, int]]:
    """Maximal spans covered by windows with at least ``least_bits`` of entropy per character."""
    if len(text) < window:
        return []
    term, top = _terms(window), log2(window)
    most = (top - least_bits) * window + 1e-9
    counts: dict[str, int] = {}
    held, spans = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        held += term[n + 1] - term[n]
        if i >= window:
            out = text[i - window]
            n = counts[out]
            counts[out] = n - 1
            held += term[n - 1] - term[n]
        if i >= window - 1 and held <= most:
            start = i - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_spans(text: str, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in code points, by start and then by kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LEAST]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    random: set[tuple[int, int]] = set()
    for candidate in CANDIDATE.finditer(text):
        if allowed is not None and allowed.fullmatch(candidate[0]):
            continue
        for _, run, least_bits in CLASSES:
            for m in run.finditer(candidate[0]):
                if allowed is not None and allowed.fullmatch(m[0]):
                    continue
                base = candidate.start() + m.start()
                random |= {(base + a, base + b) for a, b in random_spans(m[0], WINDOW, least_bits)}
    found += [("entropy", a, b) for a, b in random]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: Iterable[tuple[str, int, int]], mark: str) -> str:
    """The text with every stretch covered by spans replaced by ``mark``."""
    out, done = [], 0
    for a, b in _merged(spans):
        out += [text[done:a], mark]
        done = b
    return "".join([*out, text[done:]])


def _merged(spans: Iterable[tuple[str, int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for _, a, b in spans:
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def scan(docs: DataFrame, text: str = "text", allow: Iterable[str] = ALLOWED, mark: str = "[SECRET]",
         spans_name: str = "secret_spans", redacted_name: str = "redacted_text") -> DataFrame:
    """Add the secrets of every row (kind, start, end) and its text with each of them replaced by ``mark``.

    Works row by row in the scan's own tasks, with no shuffle.  A null or
    empty text has no spans and stays as it is; columns already called like
    the added ones are replaced.  ``allow`` holds
    patterns of whole strings that are never reported for their entropy.
    """
    pattern = "|".join(f"(?:{a})" for a in allow)
    kept = [f for f in docs.schema.fields if f.name not in (spans_name, redacted_name)]
    at = [f.name for f in kept].index(text)
    schema = T.StructType([*kept, T.StructField(spans_name, T.ArrayType(SPAN)), T.StructField(redacted_name, T.StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(pattern) if pattern else None
        for batch in batches:
            texts = batch.column(at).to_pylist()
            spans = [find_spans(t, allowed) if t else [] for t in texts]
            clean = [redact(t, s, mark) if s else t for t, s in zip(texts, spans)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, kind), pa.array(clean, pa.string())],
                names=[*batch.schema.names, spans_name, redacted_name],
            )

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(work, schema)


def spans_text(spans: str, kinds: Iterable[str]) -> F.Column:
    """Spans of the given kinds as comma-joined ``kind:start:end``."""
    held = F.filter(F.col(spans), lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(held, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
