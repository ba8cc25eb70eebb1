"""Find and remove secrets: known shapes, and random strings that a vocabulary can't compress."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.llm.tokens import encoder, vocabulary_path

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
REPLACEMENT = "[secret removed]"

MIN_LENGTH = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
PART = re.compile(r"[A-Za-z0-9]+")
#: Ordinary words and names have 4 characters a token or more, random strings about 1.5.
MAX_CHARS_PER_TOKEN = 2.2
#: Long foreign words have 2 or more, random letters less.
MAX_LETTERS_PER_TOKEN = 1.95
#: Shorter parts of a name (x86, v2, src) are too short to tell words from random letters.
MIN_PART = 5
#: Randomness above which a neighbour of a random part may belong to the same secret.
UNCLEAR = -1.0
#: Lengths in hexadecimal digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
HEX_NUMBER = re.compile(r"[0-9a-fA-F]+")
UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])")

Span = tuple[int, int, str]


def randomness(part: str, vocabulary: tiktoken.Encoding) -> float:
    """Above 0 for letters and digits that take many tokens for their length, below for words; 0 if nothing can be told."""
    if len(part) < MIN_PART or part.isdigit():
        return 0.0
    most = MAX_LETTERS_PER_TOKEN if part.isalpha() else MAX_CHARS_PER_TOKEN
    return most * len(vocabulary.encode_ordinary(part)) - len(part)


def random_stretches(text: str, start: int, end: int, vocabulary: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Stretches of whole parts of ``text[start:end]`` that take many tokens for their length.

    Parts are what ``/ _ - + =`` separate. Random parts are joined across ordinary ones as
    long as both sides outweigh what lies between. A stretch takes in its neighbours that may
    be random, and others only if it is too short for a secret and still fails as a whole.
    """
    parts = [(m.start(), m.end(), randomness(m[0], vocabulary)) for m in PART.finditer(text, start, end)]
    joined: list[list] = []  # first part, last part, randomness
    between = 0.0
    for i, (_, _, score) in enumerate(parts):
        if score <= 0:
            between += score
            continue
        if joined and joined[-1][2] + between > 0 and score + between > 0:
            joined[-1][1:] = [i, joined[-1][2] + between + score]
        else:
            joined.append([i, i, score])
        between = 0.0
    found, free = [], 0
    for n, (first, last, score) in enumerate(joined):
        limit = joined[n + 1][0] if n + 1 < len(joined) else len(parts)
        while sides := [(parts[i][2], i) for i in (first - 1, last + 1) if free <= i < limit]:
            more, i = max(sides)
            short = parts[last][1] - parts[first][0] < MIN_LENGTH
            if score + more <= 0 or not short and more <= UNCLEAR:
                break
            first, last, score = min(first, i), max(last, i), score + more
        a, b = parts[first][0], parts[last][1]
        if b - a >= MIN_LENGTH:
            found.append((a, b))
            free = last + 1
    return found


def covered(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that spans cover, in order and apart from each other."""
    found: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def find_spans(text: str | None, vocabulary: tiktoken.Encoding) -> list[Span]:
    """(start, end, kind) of every secret, by start and then in the order of KINDS.

    Offsets count characters, the end is exclusive. Spans of different known shapes may
    overlap; a random string counts only where no known shape lies. Digests, UUIDs, plain
    numbers and names made of words are no secrets. A null text has none.
    """
    text = text or ""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    known = covered(spans)
    first = 0
    for m in CANDIDATE.finditer(text):
        harmless = [u.span() for u in UUID.finditer(text, m.start(), m.end())]
        harmless += [p.span() for p in PART.finditer(text, m.start(), m.end()) if len(p[0]) in DIGEST_LENGTHS and HEX_NUMBER.fullmatch(p[0])]
        # Candidates and known stretches both come in order, so each is passed once.
        while first < len(known) and known[first][1] <= m.start():
            first += 1
        last = first
        while last < len(known) and known[last][0] < m.end():
            last += 1
        at = m.start()
        for start, end in sorted([*harmless, *known[first:last], (m.end(), m.end())]):
            if start - at >= MIN_LENGTH:
                spans += [(a, b, "random") for a, b in random_stretches(text, at, start, vocabulary)]
            at = max(at, end)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redacted(text: str | None, vocabulary: tiktoken.Encoding) -> str | None:
    """The text with every stretch of overlapping spans replaced; null stays null."""
    parts, done = [], 0
    for start, end, _ in find_spans(text, vocabulary):
        if start >= done:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return text if not parts else "".join([*parts, text[done:]])


def _on_texts(function: Callable, kind: str, text: Column, path: str | None) -> Column:
    path = path or vocabulary_path()

    @F.pandas_udf(kind)
    def apply(texts: pd.Series) -> pd.Series:
        vocabulary = encoder(path)
        return pd.Series([function(t, vocabulary) for t in texts], dtype=object)

    return apply(text)


def secret_spans(text: Column, path: str | None = None) -> Column:
    """Array of structs ``kind``, ``start``, ``end``: the secrets of a text."""

    def written_out(value: str | None, vocabulary: tiktoken.Encoding) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in find_spans(value, vocabulary))

    listed = F.filter(F.split(_on_texts(written_out, "string", text, path), ","), lambda s: s != "")
    return F.transform(
        listed,
        lambda s: F.struct(
            F.split_part(s, F.lit(":"), F.lit(1)).alias("kind"),
            F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"),
            F.split_part(s, F.lit(":"), F.lit(3)).cast("long").alias("end"),
        ),
    )


def scan(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``secrets`` (see ``secret_spans``) for every row; other columns are ignored."""
    return docs.select("doc_id", secret_spans(F.col("text"), path).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each known shape, their digest and all spans, for every row of ``docs``.

    ``base_sha256`` is the SHA-256 of the comma-joined ``kind:start:end`` of the known
    shapes, ``spans`` the same list with the random strings.
    """

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return scan(docs).select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def redact(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with secrets replaced in ``text``, and ``n_chars`` (if there) brought up to date."""
    changed = docs.withColumn("text", _on_texts(redacted, "string", F.col("text"), path))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
