"""Plain Python versions of the text operators, to compare small results with."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def covered(rows, length):
    """For each (id, items): the items and whether each lies in a run that also starts under a smaller id."""
    owner = {}
    for key, items in sorted(rows, key=lambda r: r[0]):
        for p in range(len(items) - length + 1):
            owner.setdefault(tuple(items[p:p + length]), key)
    out = []
    for key, items in rows:
        gone = [False] * len(items)
        for p in range(len(items) - length + 1):
            if owner[tuple(items[p:p + length])] < key:
                gone[p:p + length] = [True] * length
        out.append((key, items, gone))
    return out


def groups(rows, size=5, percent=80):
    """(id, number of shingles, smallest linked id) for each (id, text)."""
    sets = {}
    for key, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[key] = {tuple(words[p:p + size]) for p in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return [(key, len(sets[key]), root(key)) for key in sets]


def contamination(rows, items, length=10):
    """(id, words, words inside a passage of an item, those items) for each (id, text)."""
    windows = {}
    for item, text in items:
        words = TERM.findall((text or "").translate(LOWER))
        for p in range(max(1, len(words) - length + 1)) if words else ():
            windows.setdefault(tuple(words[p:p + length]), set()).add(str(item))
    out = []
    for key, text in rows:
        words, hit, found = TERM.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for p in range(len(words) - n + 1):
                if own := windows.get(tuple(words[p:p + n])):
                    found |= own
                    hit.update(range(p, p + n))
        out.append((key, len(words), len(hit), sorted(found)))
    return out


def rule_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[p:p + 5]) for p in range(len(words) - 4)]
    often, again = Counter(runs), set()
    for p, run in enumerate(runs):
        if often[run] > 1:
            again.update(range(p, p + 5))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)
