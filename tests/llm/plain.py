"""What the text operators return, worked out the slow way on plain rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower(text):
    return (text or "").translate(UPPER_TO_LOWER)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall(lower(text))


def repeated_lines(docs, min_docs=3, min_length=20):
    """``doc_id: (n_lines, n_dropped, kept text)``."""
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(SPACE))
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def benchmark_overlap(docs, items, window=10):
    """``doc_id: (n_words, n_hit, item ids)``."""
    wanted = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            wanted[tuple(own[i : i + size])].add(item)
    sizes = {len(w) for w in wanted}
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i : i + n])) in wanted:
                    hit |= set(range(i, i + n))
                    found |= wanted[w]
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def fingerprint(text, shingle=3):
    own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not own:
        return 0
    parts = [" ".join(own[i : i + shingle]) for i in range(max(1, len(own) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """``doc_id: component_id`` for ``{doc_id: fingerprint}``."""
    distinct = np.array(sorted(set(prints.values())), np.uint64)
    root = list(range(len(distinct)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(distinct):
        for j in np.flatnonzero(np.bitwise_count(distinct ^ x) <= distance):
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    group = {int(x): find(i) for i, x in enumerate(distinct)}
    smallest = {}
    for doc in sorted(prints):
        smallest.setdefault(group[prints[doc]], doc)
    return {doc: smallest[group[x]] for doc, x in prints.items()}


def exact_groups(docs):
    """``doc_id: (keep_id, group_size, digest)``."""
    groups = defaultdict(list)
    digest = lambda text: sha(re.sub(r"[\x20\x09-\x0D]", "", text or ""))
    for doc, text in docs:
        groups[digest(text)].append((-len(text or ""), doc))
    return {doc: (min(groups[digest(text)])[1], len(groups[digest(text)]), digest(text)) for doc, text in docs}


def phrase_places(text, phrases):
    """Start of every place of every phrase, with its label."""
    own = words(text)
    return [(i, label) for phrase, label in phrases for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]


def secrets(text):
    """``(start, kind number, end)`` of the assignments, access keys and hexadecimal runs."""
    rules = (
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        (r"AKIA[A-Z0-9]+", 0, 18),
        (r"[0-9a-f]+", 0, 16),
    )
    return sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(rules) for m in re.finditer(p, text or "", re.ASCII) if len(m[g]) >= n)


def token_rows(docs, encode, end_id):
    """``doc_id: (start, n_tokens, crc32)`` in ascending order of ids."""
    out, start = {}, 0
    for doc, text in sorted(docs):
        ids = np.array([*encode(text or ""), end_id], "<u4")
        out[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    return out


def judge(url, rules):
    """``(host, path, rule, verdict)``; verdict None when no rule fits."""
    host = path = ""
    if "://" in (url or ""):
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = lower(host)
    fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[1:] if fit else (None, None)))


NEXT = {("-", "s"): "s", ("-", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def turn_faults(turns):
    """``(role, text, fault)`` of turns ``(number, role, text)``, in order."""
    rows, seen = [], set()
    digest = lambda text: hashlib.sha256(text.encode()).digest()
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], digest(t[2]))):
        left = text.rstrip(SPACE)
        rows.append((role, text, "blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else ""))
        seen.add((role, text))
    return rows


def repairs(rows, state="-", inserted=0):
    """All repairs of turns ``(role, text, fault)`` with at most two inserted
    turns in a row, as ``(cost, audit, repaired turns)``."""
    if not rows and state in "-a":
        yield 0, "", ()
    if rows:
        (role, text, fault), rest = rows[0], rows[1:]
        ways = [("D", 2, state, ())]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            ways += [("K", more, NEXT.get((state, role[:1])), ((role, text),))]
            ways += [("R", 1 + more, NEXT.get((state, new[0])), ((new, text),)) for new in ("user", "assistant")]
        for letter, cost, after, turn in ways:
            if after:
                yield from ((cost + c, letter + a, turn + t) for c, a, t in repairs(rest, after))
    if inserted < 2:
        for new in ("user", "assistant"):
            if after := NEXT.get((state, new[0])):
                yield from ((5 + c, "I" + a, ((new, ""), *t)) for c, a, t in repairs(rows, after, inserted + 1))


def collocations(docs, least, top):
    """``(lang, rank, phrase, a, l, r, n, score)`` for ``(lang, text)``."""
    counts = defaultdict(lambda: defaultdict(int))
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                for i in range(len(own) - size + 1):
                    counts[lang or "und"][tuple(own[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        often = {k: v for k, v in f.items() if len(k) > 1 and v >= least}
        inside = {k[i:j] for k, v in often.items() for i in range(len(k)) for j in range(i + 2, len(k) + 1) if j - i < len(k) and v >= f[k[i:j]]}
        rows = []
        for k in often.keys() - inside:
            score, cut = min((1000 * f[k] * n // (f[k[:i]] * f[k[i:]]), i) for i in range(1, len(k)))
            rows.append((-score, -f[k], " ".join(k).encode(), f[k[:cut]], f[k[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def measures(text):
    """Words, their code points, signs of markup, repeated lines, words in repeated runs of three."""
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    repeated = {p for i, run in enumerate(runs) if runs.count(run) > 1 for p in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
