"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the plain forms.  A linear-chain conditional random field
adds forms that no pattern covers ("sam (at) example.com", national phone
numbers, cards written next to each other): it reads the shapes of words and
their neighbours, learned from a small table of labelled sentences.  Only
words near a digit or an at sign are read; all others are surely none.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import crf
from tidemark.llm.text import LOWER, Texts, chunks, texts_of

KINDS = ("email", "ip", "card", "phone")
EXAMPLES = Path(__file__).with_name("personal_data_examples.txt")
#: Each example is learned in so many variants with other digits.
VARIANTS = 12
#: Words read on each side of one with a digit or an at sign.
NEIGHBOURS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits: had the run's start failed, so would its rest.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_AT = re.compile(r"@|[\[(]at[\])]", re.IGNORECASE)
_MARKED = re.compile(r"\[(email|ip|card|phone):((?:[^\[\]]|\[at\])+)\]")

SPAN_SCHEMA = "doc_id long, base array<struct<kind:int,start:int,end:int>>, added array<struct<kind:int,start:int,end:int>>"
Span = tuple[int, int, int]


def passes_checksum(digits: str) -> bool:
    """The Luhn checksum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(line: str) -> Iterator[tuple[int, int]]:
    done = 0
    for at in (m.start() for m in re.finditer("@", line)):
        head = line[done:at]
        local = len(head) - len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(line, at + 1)
        if local and domain:
            yield at - local, domain.end()
        done = domain.end() if local and domain else at + 1


def base_spans(line: str) -> list[Span]:
    """(kind, start, end) of plain forms in one line, which no form ever leaves."""
    found = [(0, *span) for span in _emails(line)]
    found += [(1, *m.span()) for m in _IP.finditer(line) if max(len(p.lstrip("0")) for p in m[0].split(".")) < 4
              and all(int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(line):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and passes_checksum(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(line) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def shape(word: str) -> str:
    """Letters as ``a`` or ``A``, digits as 9, each run once with its rough length."""
    kinds = ["9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:40]]
    out = []
    for kind in kinds:
        if out and out[-1][0] == kind:
            out[-1][1] += 1
        else:
            out.append([kind, 1])
    return "".join(k + (str(min(n, 5)) if k == "9" else "") for k, n in out)[:24]


class Tagger(NamedTuple):
    model: crf.Crf
    shapes: dict[str, int]
    cues: dict[str, int]

    def features(self, words: list[str]) -> np.ndarray:
        """Codes of each word's shape, digits, length and cue, and of its neighbours'."""
        own = [
            (self.shapes.get(shape(w), 0), min(len(digits_of(w[:40])), 20), min(len(w), 20),
             self.cues.get(w.strip(".,:;()").lower(), 0))
            for w in words
        ]
        edge = (0, 21, 21, 0)
        rows = [edge, *own, edge]
        return np.array([[*b, a[0], a[1], a[3], c[0], c[1], c[3]] for a, b, c in zip(rows, rows[1:], rows[2:], strict=False)])

    @staticmethod
    def sizes(shapes: int, cues: int) -> list[int]:
        return [shapes, 22, 22, cues, shapes, 22, cues, shapes, 22, cues]


def _labelled(line: str) -> tuple[list[str], list[int]]:
    """Words of a marked sentence and their labels: 0 or the kind's number plus one."""
    words, labels, at = [], [], 0
    for part in [*_MARKED.finditer(line), None]:
        plain = line[at : part.start() if part else len(line)]
        own = [(w, 0) for w in _WORD.findall(plain)]
        if own and not plain[:1].isspace() and words:  # punctuation right after a mark
            words[-1] += own.pop(0)[0]
        if part:
            own += [(w, KINDS.index(part[1]) + 1) for w in _WORD.findall(part[2])]
            at = part.end()
        words += [w for w, _ in own]
        labels += [k for _, k in own]
    return words, labels


def fit_tagger(examples: list[str], variants: int = VARIANTS) -> Tagger:
    """Learn from marked sentences, each repeated with other digits of the same form."""
    draw, sentences = random.Random(7), []
    for line in examples:
        words, labels = _labelled(line)
        for _ in range(variants):
            sentences.append(([re.sub("[0-9]", lambda _: str(draw.randrange(10)), w) for w in words], labels))
    every = [w for words, _ in sentences for w in words]
    shapes = {s: i for i, s in enumerate(sorted({shape(w) for w in every}), 1)}
    cues = {c: i for i, c in enumerate(sorted({w.strip(".,:;()").lower() for w in every if not digits_of(w)}), 1)}
    blank = Tagger(None, shapes, cues)
    features = np.concatenate([blank.features(words) for words, _ in sentences])
    first = np.concatenate([[0], np.cumsum([len(words) for words, _ in sentences])])
    truth = np.concatenate([labels for _, labels in sentences])
    sizes = Tagger.sizes(len(shapes) + 1, len(cues) + 1)
    return blank._replace(model=crf.fit(features, truth, first, sizes, len(KINDS) + 1, decay=1e-3))


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    lines = EXAMPLES.read_text(encoding="utf-8").splitlines()
    return fit_tagger([line for line in lines if line and not line.startswith("#")])


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged text can be what its tag says."""
    digits = digits_of(text)
    if KINDS[kind] == "email":
        return bool(_AT.search(text)) and "." in text
    if KINDS[kind] == "ip":
        return bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}(:[0-9]+)?", text)) and len(base_spans(text)) > 0
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and passes_checksum(digits) and not re.search("[A-Za-z]", text)
    return 9 <= len(digits) <= 15 and bool(re.fullmatch(r"[+(]?[0-9][ ()./0-9-]*[0-9]", text)) and len(re.findall("[0-9]+", text)) > 1


def candidate_words(line: str) -> list[list[re.Match]]:
    """Runs of words near a digit or an at sign."""
    words = list(_WORD.finditer(line))
    near = [i for i, w in enumerate(words) if re.search("[0-9]", w[0]) or _AT.search(w[0])]
    runs, end = [], -1
    for i in near:
        low, high = max(0, i - NEIGHBOURS), min(len(words), i + NEIGHBOURS + 1)
        if low <= end and runs:
            runs[-1] += words[end:high]
        else:
            runs.append(words[low:high])
        end = high
    return runs


def added_spans(lines: list[tuple[str, list[Span]]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each line besides the spans given with it."""
    out, runs = [[] for _ in lines], [(i, run) for i, (line, _) in enumerate(lines) for run in candidate_words(line)]
    if not runs:
        return out
    features = np.concatenate([tagger.features([w[0] for w in run]) for _, run in runs])
    first = np.concatenate([[0], np.cumsum([len(run) for _, run in runs])])
    labels = crf.viterbi(tagger.model, features, first)
    for (i, run), begin in zip(runs, first, strict=False):
        line, base = lines[i]
        own, at = labels[begin : begin + len(run)].tolist(), 0
        while at < len(run):
            end = at + 1
            while end < len(run) and own[end] == own[at]:
                end += 1
            if own[at]:
                whole = [(run[at].start(), run[end - 1].end())]
                for low, high in [*whole, *(w.span() for w in run[at:end])] if end - at > 1 else whole:
                    low += len(line[low:high]) - len(line[low:high].lstrip(" .,:;\"'<>[{|="))
                    high -= len(line[low:high]) - len(line[low:high].rstrip(" .,:;\"'<>]}|=!?"))
                    taken = any(s < high and low < e for _, s, e in [*base, *out[i]])
                    if not taken and plausible(own[at] - 1, line[low:high]):
                        out[i].append((own[at] - 1, low, high))
            at = end
    return out


def _marked_lines(texts: Texts) -> Iterator[tuple[int, int, str]]:
    """(text, code points before the line, line) of lines with a digit or an at sign."""
    data, offsets = texts
    marks = np.flatnonzero(((data >= 48) & (data <= 57)) | (data == 64))
    lower = LOWER[data]
    marks = np.union1d(marks, np.flatnonzero((lower[:-1] == 97) & (lower[1:] == 116) & np.isin(np.roll(data, 1)[:-1], (40, 91))))
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, marks, side="right") - 1
    line = np.searchsorted(breaks, marks)
    _, first = np.unique(line + owner, return_index=True)  # both only rise
    wide = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(first) else np.zeros(1, np.int64)
    for text, number in zip(owner[first].tolist(), line[first].tolist(), strict=True):
        low = max(int(offsets[text]), int(breaks[number - 1]) + 1 if number else 0)
        high = min(int(offsets[text + 1]), int(breaks[number]) if number < len(breaks) else len(data))
        yield text, int(wide[low] - wide[offsets[text]]), data[low:high].tobytes().decode("utf-8", "replace")


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``doc_id`` with its ``base`` and ``added`` spans, ordered by kind and start.

    A span is a kind (its place in ``KINDS``) and a range of code points, end
    exclusive.  Added spans never overlap base ones.  NULL and empty texts
    have none; very long texts are read whole, line by line.
    """
    tagger = tagger or default_tagger()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in chunks(batches, "text"):
            lines = list(_marked_lines(texts_of(batch.column("text"))))
            plain = [(line, base_spans(line)) for _, _, line in lines]
            base, added = ([[] for _ in range(batch.num_rows)] for _ in range(2))
            for (text, before, _), (_, own), more in zip(lines, plain, added_spans(plain, tagger), strict=True):
                base[text] += [(k, s + before, e + before) for k, s, e in own]
                added[text] += [(k, s + before, e + before) for k, s, e in more]
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(own)] for own in side], span)
                for side in (base, added)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, SPAN_SCHEMA)


def written(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
