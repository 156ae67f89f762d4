"""Plain-Python statements of the text and scoring rules, used as a
brute-force reference for the Spark expressions."""

from __future__ import annotations

import math
import re

import regex

_WS = r"[^\S\x1c-\x1f]"  # Unicode white space (Python's, minus the ASCII separators)
_NON_WS = r"[\S\x1c-\x1f]"


def clean(text: str | None) -> str | None:
    if text is None:
        return None
    t = re.sub(r"http" + _NON_WS + "+", "", text)
    t = re.sub(r"bit.ly/" + _NON_WS + "+", "", t, flags=re.S)
    t = t.strip("[link]")
    t = re.sub(r"RT" + _WS + r"@[A-Za-z][A-Za-z0-9_-]+", "", t)
    t = re.sub(r"@[A-Za-z][A-Za-z0-9_-]+", "", t)
    t = re.sub(r"[!\"$%&'()*+,\-./:;<=>?\[\]^_`{|}~•@â]+", " ", t)
    t = re.sub(r"#[A-Za-z][A-Za-z0-9_-]+", "", t)
    return t


def tokens(text: str) -> list[str]:
    return [t for t in re.split(_WS + "+", text) if t]


def valence(text: str, lex: dict[str, tuple[str, float]]) -> float:
    toks = tokens(text)
    low = [t.lower() for t in toks]
    has_lower = any(regex.search(r"\p{Ll}", t) for t in toks)
    contrast = low.index("but") if "but" in low else None
    total = 0.0
    for i, t in enumerate(toks):
        e = lex.get(low[i])
        if not e or e[0] != "word":
            continue
        v = e[1]
        if has_lower and not regex.search(r"\p{Ll}", t) and regex.search(r"\p{Lu}", t):
            v += 0.733 if v > 0 else -0.733
        for k, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k < 0:
                break
            p = lex.get(low[i - k])
            if p and p[0] == "booster":
                v += p[1] * decay if v >= 0 else -p[1] * decay
            if p and p[0] == "negator":
                v *= p[1]
        if contrast is not None:
            if i < contrast:
                v *= 0.5
            elif i > contrast:
                v *= 1.5
        total += v
    return round(total / math.sqrt(total * total + 15.0), 4)


def polarity(text: str, lex: dict[str, tuple[str, float]]) -> float:
    toks = tokens(text.lower())
    vals = []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if not e or e[0] != "word":
            continue
        v = e[1]
        prev = lex.get(toks[i - 1]) if i >= 1 else None
        prev2 = lex.get(toks[i - 2]) if i >= 2 else None
        neg = None
        if prev and prev[0] == "booster":
            v = max(-1.0, min(1.0, v * prev[1]))
            if prev2 and prev2[0] == "negator":
                neg = prev2[1]
        elif prev and prev[0] == "negator":
            neg = prev[1]
        if neg is not None:
            v *= neg
        vals.append(v)
    return sum(vals) / len(vals) if vals else 0.0


def words(text: str | None) -> set[str]:
    if not text:
        return set()
    return {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text)}


def label_strict(score: float) -> str:
    return "Positive" if score > 0.05 else "Negative" if score < -0.05 else "Neutral"


def label_sign(score: float) -> str:
    return "Positive" if score > 0 else "Negative" if score < 0 else "Neutral"
