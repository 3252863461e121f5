"""Plain-Python restatements of the text rules, used as brute-force references in tests."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

THEME_DEFAULT = "General Feedback"


def normalize(text: str | None) -> str:
    if text is None:
        return ""
    x = text.lower()
    x = re.sub(r"(?:http|www\.)\S*", "", x)
    x = re.sub(r"[^a-z0-9'\s]", " ", x)
    x = re.sub(r"\s+", " ", x)
    return x.strip(" ")


def compound(text: str | None, valences: dict, boosters: dict, negations: set) -> float:
    if text is None or text.strip() == "":
        return 0.0
    toks = [p.strip(string.punctuation) for p in text.split()]
    lows = [t.lower() for t in toks]
    has_lower = any(c.islower() for c in text)
    but = lows.index("but") if "but" in lows else -1
    total = 0.0
    for i, tok in enumerate(toks):
        v = valences.get(lows[i])
        if v is None:
            continue
        sign = (v > 0) - (v < 0)
        if tok.isupper() and has_lower:
            v += 0.733 * sign
        for dist, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - dist >= 0 and lows[i - dist] in boosters:
                v += sign * boosters[lows[i - dist]] * damp
        if any(i - d >= 0 and lows[i - d] in negations for d in (1, 2, 3)):
            v *= -0.74
        if but >= 0:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        total += v
    if total != 0:
        total += (1 if total > 0 else -1) * 0.292 * min(text.count("!"), 4)
    return round(total / math.sqrt(total * total + 15), 4)


def theme(text: str | None, taxonomy: list[tuple[str, int, str]]) -> str:
    norm = normalize(text)
    themes: dict[str, tuple[int, set]] = {}
    for t, p, k in taxonomy:
        prio, words = themes.get(t, (p, set()))
        words.add(k)
        themes[t] = (min(prio, p), words)
    best, best_key = THEME_DEFAULT, None
    for t, (p, words) in sorted(themes.items(), key=lambda kv: (kv[1][0], kv[0])):
        hits = sum(1 for w in words if w in norm)
        if hits > 0 and (best_key is None or hits > best_key):
            best, best_key = t, hits
    return best


def tfidf(docs: list[tuple[int, str | None]], stop: set, min_df=2, max_df=0.85, max_features=500):
    """``{doc_id: {term: weight}}`` for one corpus."""
    normed = [(i, normalize(t)) for i, t in docs if t is not None]
    normed = [(i, n) for i, n in normed if n != ""]
    n_docs = len(normed)
    if n_docs < 2:
        return {}
    terms_of = {}
    for i, n in normed:
        toks = [t for t in re.findall(r"[a-z0-9]{2,}", n) if t not in stop]
        terms_of[i] = toks + [a + " " + b for a, b in zip(toks, toks[1:])]
    df = Counter(t for terms in terms_of.values() for t in set(terms))
    total = Counter(t for terms in terms_of.values() for t in terms)
    eligible = [t for t in df if min_df <= df[t] <= max_df * n_docs]
    kept = set(sorted(eligible, key=lambda t: (-total[t], t))[:max_features])
    idf = {t: math.log((1 + n_docs) / (1 + df[t])) + 1 for t in kept}
    out = {}
    for i, terms in terms_of.items():
        w = {t: c * idf[t] for t, c in Counter(terms).items() if t in kept}
        norm = math.sqrt(sum(x * x for x in w.values()))
        if norm > 0:
            out[i] = {t: x / norm for t, x in w.items()}
    return out


def top_terms(weights: dict, k: int) -> list[tuple[int, str, float]]:
    scores = Counter()
    for w in weights.values():
        for t, x in w.items():
            scores[t] += x
    ranked = sorted(((round(s, 9), t) for t, s in scores.items()), key=lambda st: (-st[0], st[1]))[:k]
    return [(r, t, s) for r, (s, t) in enumerate(ranked, start=1)]
