"""Plain-Python statements of the list jobs, used as brute-force references on small tables."""

from __future__ import annotations

import math
from collections import Counter

from tests.helpers import duck


def load(base_dir):
    con = duck(base_dir)
    lists = con.execute("SELECT list_id, session_line, model, items FROM rank_lists").fetchall()
    lines = {r[0]: (r[1], r[2]) for r in con.execute("SELECT line_no, user_history, item_bought FROM session_logs").fetchall()}
    meta = {r[0]: r[1] for r in con.execute("SELECT item_id, domain_id FROM item_meta").fetchall()}
    return lists, lines, meta


def mode(values):
    c = Counter(v for v in values if v is not None)
    if not c:
        return "", 0
    best = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
    return best


def metrics(items, target, domains, target_domain):
    rel = [1 if x == target else 0 for x in items]
    hits = [i + 1 for i, r in enumerate(rel) if r]
    ap = sum((h + 1) / p for h, p in enumerate(hits)) / len(hits) if hits else 0.0

    def mrr(k):
        top = [p for p in hits if p <= k]
        return sum(1 / p for p in top) / len(top) if top else 0.0

    def ndcg(k):
        dcg = sum(r / math.log2(i + 2) for i, r in enumerate(rel[:k]))
        ideal = sum(r / math.log2(i + 2) for i, r in enumerate(sorted(rel, reverse=True)[:k]))
        return dcg / ideal if ideal else 0.0

    grades = [12 if x == target else (1 if target_domain is not None and d == target_domain else 0) for x, d in zip(items, domains)]
    if grades:
        dcg = sum(g / math.log(i + 2) for i, g in enumerate(grades))
        ideal = sum((12 if i == 0 else 1) / math.log(i + 2) for i in range(len(grades)))
        ndcg_ml = dcg / ideal
    else:
        ndcg_ml = 0.0
    return dict(relevance=rel, grades=grades, ap=ap, p_at_1=float(rel[0]) if rel else 0.0, mrr_at_5=mrr(5), mrr_at_10=mrr(10),
                ndcg_at_5=ndcg(5), ndcg_at_10=ndcg(10), ndcg_at_20=ndcg(20), ndcg_ml=ndcg_ml)


def per_list_metrics(base_dir):
    lists, lines, meta = load(base_dir)
    out = {}
    for list_id, line, model, items in lists:
        if line not in lines or lines[line][1] is None:
            continue
        target = lines[line][1]
        items = items or []
        domains = [meta.get(x) for x in items]
        out[list_id] = dict(model=model, session_line=line, **metrics(items, target, domains, meta.get(target)))
    return out


def rerank(items, domains, limit):
    m, c = mode(domains)
    share = c / len(items) if items else 0.0
    if share >= limit:
        idx = [i for i in range(len(items)) if domains[i] == m and domains[i] is not None]
        rest = [i for i in range(len(items)) if i not in set(idx)]
        order = idx + rest
        return [items[i] for i in order], [domains[i] for i in order], True
    return list(items), list(domains), False


def ballots(lists):
    per_line = {}
    for _, line, model, items in lists:
        if items is None:
            continue
        seen, b = set(), []
        for x in items:
            if x is None or x == 0 or x in seen:
                continue
            seen.add(x)
            b.append(x)
        per_line.setdefault(line, []).append(b)
    return per_line


def fuse(lists, cut=100):
    out = {}
    for line, bs in ballots(lists).items():
        cands = sorted({x for b in bs for x in b})
        borda = {c: 0 for c in cands}
        dowdall = {c: 0.0 for c in cands}
        avg = {c: 0.0 for c in cands}
        for b in bs:
            pos = {x: i + 1 for i, x in enumerate(b)}
            for c in cands:
                if c in pos:
                    borda[c] += len(b) - pos[c]
                    dowdall[c] += 1 / pos[c]
                    avg[c] += pos[c]
                else:
                    avg[c] += len(b) + 1
        out[(line, "borda")] = sorted(cands, key=lambda c: (-borda[c], c))[:cut]
        out[(line, "dowdall")] = sorted(cands, key=lambda c: (-round(dowdall[c], 9), c))[:cut]
        out[(line, "average_rank")] = sorted(cands, key=lambda c: (avg[c] / len(bs), c))[:cut]
    return out


def runoff(lists, cut=100):
    out = {}
    for line, bs in ballots(lists).items():
        remaining = {x for b in bs for x in b}
        elim = []
        while len(remaining) > 1:
            votes = {c: 0 for c in remaining}
            for b in bs:
                top = next((x for x in b if x in remaining), None)
                if top is not None:
                    votes[top] += 1
            loser = min(remaining, key=lambda c: (votes[c], -c))
            remaining.remove(loser)
            elim.append(loser)
        out[line] = (list(remaining) + elim[::-1])[:cut]
    return out
