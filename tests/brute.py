"""A plain-Python version of the scoring steps, used as a brute-force check."""

import re

import pyarrow.parquet as pq

from scoutlake.schema import SCORE_WEIGHTS

RATING_NAMES = [name for name, _ in SCORE_WEIGHTS]


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def load(path):
    return pq.read_table(path).to_pylist()


def kept(rows):
    out = []
    for r in rows:
        name = decode(r["player"])
        if name is None or "�" in name:
            continue
        out.append({**r, "player": name, "club": decode(r["club"])})
    return out


def money(text, decimal_aware=False):
    if text is None:
        return None
    if decimal_aware:
        body = text.replace("$", "")
        m = re.search(r"[.,]([0-9]{2})$", body)
        if m:
            whole = re.sub(r"[.,]", "", body[:-3])
            return float(f"{whole}.{m.group(1)}")
        return float(re.sub(r"[.,]", "", body))
    return float(re.sub(r"[$,.]", "", text))


def entries(rows, weights=SCORE_WEIGHTS, decimal_aware=False):
    keep = kept(rows)
    bounds = {}
    for c, _ in weights:
        vals = [r[c] for r in keep if r[c] is not None]
        bounds[c] = (min(vals), max(vals))
    out = set()
    for r in keep:
        score = None
        terms = []
        for c, w in weights:
            if r[c] is None:
                terms = None
                break
            lo, hi = bounds[c]
            terms.append(float(w) * ((r[c] - lo) / (hi - lo)))
        if terms is not None:
            score = terms[0]
            for t in terms[1:]:
                score = score + t
        value = money(r["value"], decimal_aware)
        ratio = None if value is None or score is None else value / score
        out.add((r["player"], r["country"], r["club"], value, score, ratio))
    return [dict(zip(("player", "country", "club", "value", "composite_score", "value_to_performance_ratio"), e))
            for e in out]


def key_nulls_last(v):
    return (v is None, v if v is not None else "")
