"""Find credentials in documents by known shapes and by windows of high entropy."""

from __future__ import annotations

import re
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus

KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_mixed", "entropy_single", "entropy_letters")

#: Unbroken strings that could be keys, and the length of the window moved over them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
RUN = re.compile("[A-Za-z0-9]{24,}")
#: Names like SomeLongClassName: no lower-case letter stands alone, and at most a third are capitals.
#: About one random key in a hundred looks like that.
NAME = re.compile("[a-z]*([A-Z]+[a-z]{2,})+[A-Z]*")
WINDOW = 24
#: Bits per character from which a window counts as random, by character class: 99 of 100 windows
#: of random keys reach them.  Keys of one letter case are measured by base32, their smallest alphabet.
RANDOM_FROM = {"entropy_hex": 3.04, "entropy_single": 3.53, "entropy_letters": 3.8, "entropy_mixed": 3.85}
#: Strings that look random but are public: UUIDs, placeholders, counting or repeated digits.
ALLOWED = (r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
           r"(?i).*(example|placeholder|changeme|x{6}|0{8}|12345678|abcdefgh).*")


def character_class(candidate: str) -> str | None:
    """Class whose threshold applies, or None for plain words and plain numbers."""
    if not re.search("[A-Za-z]", candidate):
        return None
    if candidate.isalpha():
        name = NAME.fullmatch(candidate) and 3 * sum(map(str.isupper, candidate)) <= len(candidate)
        return None if name or candidate[1:].islower() or candidate.isupper() else "entropy_letters"
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", candidate):
        return "entropy_hex"
    if re.fullmatch("[0-9a-z]+|[0-9A-Z]+", candidate):
        return "entropy_single"
    return "entropy_mixed" if re.search("[0-9]", candidate) else None


def random_stretches(text: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal stretches covered by windows with a Shannon entropy of at least ``limit``.

    The window moves one character at a time; only the counts of the character
    that leaves and the one that enters change.
    """
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for end, ch in enumerate(text, 1):
        n = counts.get(ch, 0)
        counts[ch] = n + 1
        total += weight[n + 1] - weight[n]
        start = end - window
        if start > 0:
            gone = text[start - 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += weight[n - 1] - weight[n]
        if start >= 0 and log2(window) - total / window >= limit:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def random_parts(text: str) -> list[tuple[int, int, int]]:
    """Random stretches of an unbroken string as (start, kind index, end), none overlapping.

    Runs of letters and digits are also judged by themselves, since a prefix such
    as ``key-`` would put a key of a small alphabet into the class of a larger one.
    """
    runs = {(m.start(), m.end()) for m in RUN.finditer(text)} | {(0, len(text))}
    found: list[tuple[int, int, int]] = []
    for a, b in runs:
        kind = character_class(text[a:b])
        if kind:
            found += [(a + start, KINDS.index(kind), a + end) for start, end in random_stretches(text[a:b], RANDOM_FROM[kind])]
    merged: list[tuple[int, int, int]] = []
    for start, kind, end in sorted(found):
        if merged and start < merged[-1][2]:
            merged[-1] = (*merged[-1][:2], max(end, merged[-1][2]))
        else:
            merged.append((start, kind, end))
    return merged


def find_secrets(text: str | None, allowed: re.Pattern) -> tuple[list, list]:
    """(known shapes, high-entropy stretches outside them), each as (start, kind index, end)."""
    known: list[tuple[int, int, int]] = []
    extra: list[tuple[int, int, int]] = []
    if not text:
        return known, extra
    lower = text.lower()
    if any(word in lower for word in KEY_WORDS):
        known += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known.sort()
    near, ahead = [], 0  # known shapes that reach into the string at hand, and the first one behind it
    for m in CANDIDATE.finditer(text):
        at = m.start()
        near = [span for span in near if span[1] > at]
        while ahead < len(known) and known[ahead][0] < m.end():
            if known[ahead][2] > at:
                near.append((known[ahead][0], known[ahead][2]))
            ahead += 1
        if allowed.fullmatch(m[0]):
            continue
        for start, end in near + [(m.end(), m.end())]:
            if start - at >= WINDOW:
                extra += [(at + a, kind, at + b) for a, kind, b in random_parts(text[at:start])]
            at = max(at, end)
    return known, extra


def scan_secrets(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add a struct column ``secrets`` with counts and positions of credentials in ``text``.

    Fields: one count per kind, ``base`` and ``spans``.  Both texts list
    ``kind:start:end`` in code points, end exclusive, ordered by start and kind:
    ``base`` the known shapes (assigned values, access keys, long hex strings),
    ``spans`` also stretches of high entropy outside them.  ``allowed`` names
    patterns of harmless strings and silences only the entropy search.  Null and
    empty texts have no secrets.  An existing column ``secrets`` is replaced.
    """
    harmless = re.compile("|".join(f"(?:{p})" for p in _local_flags(allowed)) or r"(?!)")

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_entropy long, base string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known, extra = find_secrets(text, harmless)
            kinds = [k for _, k, _ in known]
            rows.append((*(kinds.count(k) for k in range(3)), len(extra), _listed(known), _listed(sorted(known + extra))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_entropy", "base", "spans"])

    return documents.withColumn("secrets", scan.asNondeterministic()(F.col("text")))


def _local_flags(patterns: tuple[str, ...]) -> list[str]:
    """Leading (?i) turned into a group of its own, so that patterns can be joined."""
    return [f"(?i:{p[4:]})" if p.startswith("(?i)") else p for p in patterns]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts, positions and a digest of the credentials in its whole text."""
    found = scan_secrets(corpus.read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex",
                        F.sha2("secrets.base", 256).alias("base_sha256"), "secrets.spans", "secrets.n_entropy")
