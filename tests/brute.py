"""Plain-Python statements of the text jobs, used as test references.

They follow the written rules with the standard library's HTML parser and
simple loops, independently of the Spark expressions under test.
"""

from __future__ import annotations

import hashlib
from html.parser import HTMLParser

SMALL = {"and", "or", "the", "a", "an", "at", "on", "in"}
CLOSERS_START = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "div", "table", "ul", "ol", "li"}
CLOSERS_END = {"div", "body", "html"}
BLOCK = {"p", "br", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "table", "tr",
         "td", "th", "title", "head", "body", "html"}


class _Paragraphs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paras, self.cur, self.hidden = [], None, 0
        self.section, self.sections, self.headings, self.in_h2 = 0, [], [], None

    def _close(self):
        if self.cur is not None:
            self.paras.append("".join(self.cur))
            self.sections.append(self.section)
            self.cur = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
            return
        if tag in CLOSERS_START:
            self._close()
        if tag == "h2":
            self.section += 1
            self.in_h2 = []
        if tag == "p":
            self.cur = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
            return
        if tag == "p" or tag in CLOSERS_END:
            self._close()
        if tag == "h2" and self.in_h2 is not None:
            self.headings.append("".join(self.in_h2).strip())
            self.in_h2 = None

    def handle_data(self, data):
        if self.hidden:
            return
        if self.cur is not None:
            self.cur.append(data)
        if self.in_h2 is not None:
            self.in_h2.append(data)

    def close(self):
        super().close()
        self._close()


def paragraphs(html: str | None, skip: int = 1) -> list[tuple[int, str]]:
    if html is None:
        return []
    p = _Paragraphs()
    p.feed(html)
    p.close()
    return [(i, t) for i, t in enumerate(p.paras) if i >= skip]


def sections(html: str | None, skip: int = 1):
    """(para_no, section_no, heading) of the kept paragraphs."""
    if html is None:
        return []
    p = _Paragraphs()
    p.feed(html)
    p.close()
    out = []
    for i, (text, sec) in enumerate(zip(p.paras, p.sections)):
        if i >= skip:
            out.append((i, sec, p.headings[sec - 1] if sec > 0 else None, text))
    return out


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out, self.hidden = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
        elif tag in BLOCK:
            self.out.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCK:
            self.out.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
        elif tag in BLOCK:
            self.out.append(" ")

    def handle_data(self, data):
        if not self.hidden:
            self.out.append(data)


def words(text: str, lower: bool = False) -> list[str]:
    source = text.lower() if lower else text
    pieces = ("".join(ch for ch in piece if ch.isalpha()) for piece in source.split(" "))
    return [p for p in pieces if p]


def page_words(html: str | None) -> list[str]:
    if html is None:
        return []
    t = _Text()
    t.feed(html)
    t.close()
    return words("".join(t.out))


def hamming_parts(a: str, b: str):
    s, long_ = (a, b) if len(a) <= len(b) else (b, a)
    d = len(long_) - len(s)
    return d, [sum(s[j] != long_[i + j] for j in range(len(s))) for i in range(d + 1)]


def distance(a, b, kind: str):
    if a is None or b is None or a == "" or b == "":
        return None
    d, hs = hamming_parts(a, b)
    if kind == "equal":
        return hs[0] if d == 0 else None
    if d == 0:
        return float(hs[0]) if kind == "sliding" else hs[0]
    if kind == "sliding":
        return sum(hs) / (d + 1)
    if kind == "legacy":
        acc = 0
        for h in hs[:d]:
            acc = (acc + h) // 2
        return acc
    if kind == "best":
        return d + min(hs)
    raise ValueError(kind)


def stride_centre(members: list[tuple[str, int]]) -> str:
    s = "".join(w * f for w, f in sorted(members, key=lambda x: x[0].encode("utf-8")))
    n = sum(f for _, f in members)
    return s[::n]


def sample(words_: list[str], k: int, seed: int) -> list[str]:
    key = lambda w: (hashlib.md5(f"{seed}:{w}".encode("utf-8")).hexdigest(), w.encode("utf-8"))
    return sorted(set(words_), key=key)[:k]


def kmeans(vocab: dict[str, int], k: int, epsilon: float, max_rounds: int, seed: int, kind: str = "sliding"):
    centres = sample(list(vocab), k, seed)
    rounds = 0
    while True:
        rounds += 1
        assign = {}
        for w in vocab:
            dists = [distance(w, c, kind) for c in centres]
            best = min(range(len(centres)), key=lambda i: (dists[i], i))
            assign[w] = best
        new = list(centres)
        for cid in range(len(centres)):
            members = [(w, vocab[w]) for w, c in assign.items() if c == cid]
            if members:
                new[cid] = stride_centre(members)
        shift = sum(distance(o, n, kind) for o, n in zip(centres, new)) / len(centres)
        if shift <= epsilon or rounds >= max_rounds:
            return {w: (c, centres[c]) for w, c in assign.items()}, new, rounds
        centres = new
