"""Plain Python versions of the text operators, one document at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NORMAL = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def repeated_passages(rows: list[tuple[int, str | None]], span: int = 50) -> dict[int, tuple[int, int, str]]:
    words = {i: WORD.findall(text or "") for i, text in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - span + 1):
            first.setdefault(tuple(words[i][at : at + span]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - span + 1):
            if first[tuple(own[at : at + span])] < i:
                gone.update(range(at, at + span))
        out[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(text: str | None, items: list[tuple[str, str | None]], length: int = 10) -> tuple:
    words, hit, found = NORMAL.findall(lower_ascii(text)), set(), set()
    places: dict[str, list[int]] = {}
    for at, word in enumerate(words):
        places.setdefault(word, []).append(at)
    for item, body in items:
        own = NORMAL.findall(lower_ascii(body))
        size = min(length, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in places.get(own[k], ()):
                if words[at : at + size] == own[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def known_secrets(text: str | None) -> tuple:
    text = text or ""
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    kinds = Counter(k for _, k, _ in spans)
    names = ("assign", "access", "hex")
    return kinds[0], kinds[1], kinds[2], sha(",".join(f"{names[k]}:{s}:{e}" for s, k, e in sorted(spans)))


def quality(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def shingles(text: str | None) -> frozenset:
    words = NORMAL.findall(lower_ascii(text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
