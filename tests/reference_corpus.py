"""Plain-Python statements of the corpus rules, used to check the Spark jobs row by row."""

import re
from collections import Counter, defaultdict


def dictionary(entries, lowercase=False):
    best = {}
    for line_no, value in entries:
        if value is None:
            continue
        fields = value.split(",")
        form = fields[0].lower() if lowercase else fields[0]
        if form == "":
            continue
        lemmas = [f.lower() if lowercase else f for f in fields[1:] if f != ""]
        if form not in best or line_no > best[form][0]:
            best[form] = (line_no, lemmas)
    return {k: v[1] for k, v in best.items()}


def fold(s):
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZjv", "abcdefghiiklmnopqrstuuwxyziu"))


def runs_line(value):
    if value is None or not value.startswith("<") or ">" not in value:
        return None
    last = value.rindex(">")
    loc, body = value[1:last], value[last + 1:].strip()
    if body == "":
        return None
    return loc, re.findall(r"[a-z0-9]+", fold(body))


def lemma_pairs(lines, d):
    out = defaultdict(list)
    for value in lines:
        r = runs_line(value)
        if r is None:
            continue
        loc, toks = r
        for i, a in enumerate(toks):
            for j, b in enumerate(toks):
                if a == b:
                    continue
                for l1 in d.get(a, [a]):
                    for l2 in d.get(b, [b]):
                        if l1 != l2:
                            out[(l1, l2)].append(loc)
    return {k: sorted(v) for k, v in out.items()}


def lemma_triples(lines, d):
    out = defaultdict(list)
    for value in lines:
        r = runs_line(value)
        if r is None:
            continue
        loc, toks = r
        n = len(toks)
        for i in range(n):
            for j in range(i + 1, n):
                if toks[j] == toks[i]:
                    continue
                for k in range(j + 1, n):
                    a, b, c = toks[i], toks[j], toks[k]
                    if c == a or c == b:
                        continue
                    for l1 in d.get(a, [a]):
                        for l2 in d.get(b, [b]):
                            if l1 == l2:
                                continue
                            for l3 in d.get(c, [c]):
                                if l3 != l1 and l3 != l2:
                                    out[(l1, l2, l3)].append(loc)
    return {k: sorted(v) for k, v in out.items()}


def first_tag(value):
    if value is None:
        return None
    m = re.match(r"(?s)^[^<]*<([^>]*)>(.*)$", value)
    return (m.group(1), m.group(2)) if m else None


def concordance(lines, d_lower):
    out = defaultdict(list)
    for value in lines:
        t = first_tag(value)
        if t is None:
            continue
        loc, body = t
        for form in body.lower().split():
            if not re.fullmatch(r"[a-z]+", form):
                continue
            key = form.replace("j", "i").replace("v", "u")
            for lemma in d_lower.get(key, [key]):
                out[(lemma, form)].append(loc)
    return {k: sorted(v) for k, v in out.items()}


def pair_concordance(lines, d):
    out = defaultdict(list)
    for value in lines:
        t = first_tag(value)
        if t is None:
            continue
        loc, body = t
        toks = [w for w in body.lower().split() if re.fullmatch(r"[a-z0-9]+", w)]
        for i, a in enumerate(toks):
            for j, b in enumerate(toks):
                if i == j:
                    continue
                ka, kb = a.replace("j", "i").replace("v", "u"), b.replace("j", "i").replace("v", "u")
                for l1 in d.get(ka, [ka]):
                    for l2 in d.get(kb, [kb]):
                        out[(l1, l2, a, b)].append(loc)
    return {k: sorted(v) for k, v in out.items()}


def pair_counts(texts):
    out = Counter()
    for text in texts:
        if text is None:
            continue
        toks = [w for w in re.split(r"[ \t\n\x0b\f\r]+", text) if re.fullmatch(r"[a-zA-Z0-9]+", w)]
        for i, a in enumerate(toks):
            for j, b in enumerate(toks):
                if i != j:
                    out[(a, b)] += 1
    return dict(out)
