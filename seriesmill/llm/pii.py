"""Personal data in texts: fixed forms, and freer ones found by a conditional random field.

Fixed forms are e-mail addresses, IP addresses, payment cards and international
phone numbers. Other ways to write phone numbers and e-mail addresses
("(555) 010-7788", "jane at example dot org") are found by a linear-chain
conditional random field over word shapes, trained here from a small labelled
table. It reads the stretches around every word with a digit or at-sign and
around "dot"; a shape it has no example of gets no label elsewhere. A stretch is
decoded whole, however long a list it holds; Viterbi decoding runs over many
stretches of like length at once.

Spans are structs of kind, start and end in code points, end exclusive. Null
texts have none.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never needs to start inside a run, so a long run is read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Made-up examples; brackets mark personal data as [kind text].
EXAMPLES = """
call me at [phone (555) 010-7788] after noon
call [phone 555-010-2233] for help
phone [phone 555 010 4455] today
tel [phone (212) 555-0123] or come by
my number is [phone 415-555-0199] thanks
ring [phone (020) 7946 0123] in the morning
reach us on [phone 020 7946 0991] any day
fax [phone 415.555.0142] and wait
mobile [phone (303) 555-0110]
text [phone 303-555-0176] now
write to [email jane at example dot org] soon
mail [email john.doe at example dot com] for details
contact [email sam at mail dot example dot net] please
her address is [email ann (at) example (dot) org] there
ask [email bob [at] example [dot] com] about it
send it to [email info at example dot com] today
old friend [email kim at example dot org] lives there
and the [email pat.lee at mail dot example dot com] was it
the sea [email lou at example dot net] of it
we met at 10 on the 5 of may 2021
the price was 126.5 and then 1300 in 2019
about 44 of them in 1998 were at the fair
version 2.0 of the text came in 2004
see page 12 and page 315 for more
the dot is at the end of the line
a total of 12,500 units at 3.99 each
from 1914 to 1918 in the north
order 4417744280351547 was sent at noon
room 101 at the end
it rose 10 % to 1,250.75 in may
the code 9c8b45435718dcc7 is not a number
on 2021-05-14 at 10:30 it began
chapter 3 section 12-4 is short
put a dot on the map at home
born in 1975 in a town of 5000
"""
LABELS = ("outside", "phone", "in phone", "email", "in email")
ANCHOR = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*|\b[Dd][Oo][Tt]\b")
WORD = re.compile(r"\S+")
AROUND = 6  # words read on both sides of an anchor
AHEAD = re.compile(r"\S*(?:\s+\S+){0,%d}" % AROUND)
DECODED_WORDS = 256_000  # decoded at once, with padding; a longer stretch is decoded alone
CUES = frozenset("call phone tel number ring reach fax mobile text write mail contact address ask send to on at dot".split())


@dataclass(frozen=True)
class Tagger:
    """Weights of a conditional random field: of each feature and label, and of label pairs."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def shape(word: str) -> str:
    """Digits with their number, letters as one sign, other characters as they are."""
    bare = word.strip(".,;:!?\"'")
    if (lower := bare.strip("()[]").lower()) in CUES:
        return f"={lower}" if bare == bare.strip("()[]") else f"=({lower})"
    runs = re.sub(r"[^\W\d_]+", "a", bare)
    return re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), runs)[:24]


def _features(words: list[str]) -> list[tuple[str, ...]]:
    shapes = ["<", *map(shape, words), ">"]
    return [
        (f"0{shapes[i]}", f"-{shapes[i - 1]}", f"+{shapes[i + 1]}", f"-+{shapes[i - 1]} {shapes[i]}", f"++{shapes[i]} {shapes[i + 1]}", "bias")
        for i in range(1, len(shapes) - 1)
    ]


def _labelled(line: str) -> tuple[list[str], list[int]]:
    words, labels = [], []
    for part in re.split(r"(\[(?:phone|email) (?:[^\[\]]|\[[^\]]*\])*\])", line):
        kind = part[1:6] if part[:7] in ("[phone ", "[email ") else ""
        found = WORD.findall(part[7:-1] if kind else part)
        words += found
        labels += [LABELS.index(kind) + (i > 0) if kind else 0 for i in range(len(found))]
    return words, labels


def _scores(tagger: Tagger, sentences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Label scores of every word, padded to one length, and the lengths."""
    lengths = np.array([len(s) for s in sentences])
    scores = np.zeros((len(sentences), lengths.max(initial=1), len(LABELS)))
    for i, words in enumerate(sentences):
        for j, names in enumerate(_features(words)):
            known = [k for n in names if (k := tagger.features.get(n)) is not None]
            scores[i, j] = tagger.weights[known].sum(axis=0)
    return scores, lengths


def train(examples: str = EXAMPLES, rounds: int = 200, step: float = 0.5, decay: float = 0.002) -> Tagger:
    """Fit the weights by gradient ascent on the likelihood of labelled lines."""
    lines = [_labelled(x) for x in examples.strip().splitlines()]
    names = {n: 0 for words, _ in lines for f in _features(words) for n in f}
    features = {n: i for i, n in enumerate(sorted(names))}
    weights, moves = np.zeros((len(features), len(LABELS))), np.zeros((len(LABELS),) * 2)
    for _ in range(rounds):
        up, up_moves = -decay * len(lines) * weights, -decay * len(lines) * moves
        for words, labels in lines:
            at = np.array([[features[n] for n in f] for f in _features(words)])
            scores = weights[at].sum(axis=1)
            forward, backward = [scores[0]], [np.zeros(len(LABELS))]
            for s in scores[1:]:
                forward.append(np.logaddexp.reduce(forward[-1][:, None] + moves, axis=0) + s)
            for s in scores[:0:-1]:
                backward.append(np.logaddexp.reduce(moves + s + backward[-1], axis=1))
            backward = backward[::-1]
            total = np.logaddexp.reduce(forward[-1])
            likely = -np.exp(np.array(forward) + np.array(backward) - total)
            likely[np.arange(len(labels)), labels] += 1
            for column in at.T:
                np.add.at(up, column, likely)
            for i in range(1, len(labels)):
                up_moves[labels[i - 1], labels[i]] += 1
                up_moves -= np.exp(forward[i - 1][:, None] + moves + scores[i] + backward[i] - total)
        weights, moves = weights + step / len(lines) * up, moves + step / len(lines) * up_moves
    return Tagger(features, weights, moves)


def decode(tagger: Tagger, sentences: list[list[str]]) -> list[np.ndarray]:
    """The likeliest labels of each sentence's words, by Viterbi over all sentences at once."""
    scores, lengths = _scores(tagger, sentences)
    best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
    for t in range(1, scores.shape[1]):
        paths = best[:, :, None] + tagger.moves
        back[:, t] = paths.argmax(axis=1)
        going = (t < lengths)[:, None]
        best = np.where(going, paths.max(axis=1) + scores[:, t], best)
    labels = np.zeros(scores.shape[:2], int)
    last, rows = best.argmax(axis=1), np.arange(len(sentences))
    for t in range(scores.shape[1] - 1, -1, -1):
        labels[:, t] = last
        if t:
            last = np.where(t < lengths, back[rows, t, last], last)
    return [labels[i, :n] for i, n in enumerate(lengths)]


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, leftmost first: each at-sign is found, then what stands around it."""
    free, at = 0, text.find("@")
    while at >= 0:
        mailbox, domain = MAILBOX.match(text[free:at][::-1]), DOMAIN.match(text, at + 1)
        if mailbox and domain:
            yield at - mailbox.end(), domain.end()
        free = domain.end() if mailbox and domain else at + 1
        at = text.find("@", free)


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as listed) and end of every fixed form, in order."""
    found = []
    if "@" in text:
        found += [(start, 0, end) for start, end in addresses(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split(".") if len(p.lstrip("0")) <= 3) and all(len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _words_before(text: str, at: int) -> int:
    """Where the words before a place begin, as many as are read around an anchor."""
    reach = 64
    while True:
        low = max(0, at - reach)
        starts = [m.start() for m in WORD.finditer(text, low, at)]
        if len(starts) > AROUND:  # the first may be cut
            return starts[-AROUND]
        if not low:
            return 0
        reach *= 4


def _stretches(text: str) -> list[list[tuple[int, int]]]:
    """Words (start and end) around every anchor."""
    ranges: list[list[int]] = []
    for m in ANCHOR.finditer(text):
        low, high = _words_before(text, m.start()), AHEAD.match(text, m.end()).end()
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return [[(m.start(), m.end()) for m in WORD.finditer(text, low, high)] for low, high in ranges]


def _batches(places: list[tuple[int, list]]) -> Iterator[list[tuple[int, list]]]:
    """Stretches of like length together, so that padding stays small."""
    some: list[tuple[int, list]] = []
    for place in sorted(places, key=lambda p: len(p[1])):
        if some and (len(some) + 1) * len(place[1]) > DECODED_WORDS:
            yield some
            some = []
        some.append(place)
    if some:
        yield some


def _free_forms(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, str, int]]]:
    """Start, kind and end of what the random field labels."""
    places = [(i, words) for i, text in enumerate(texts) for words in _stretches(text)]
    found: list[list[tuple[int, str, int]]] = [[] for _ in texts]
    for some in _batches(places):
        labels = decode(tagger, [[texts[i][a:b] for a, b in words] for i, words in some])
        for (i, words), given in zip(some, labels, strict=True):
            open_kind = 0
            for (a, b), label in zip(words, given.tolist(), strict=True):
                word = texts[i][a:b]
                b -= len(word) - len(word.rstrip(".,;:!?\"'"))
                if label and label == open_kind + 1 and label % 2 == 0:
                    found[i][-1] = (found[i][-1][0], found[i][-1][1], b)
                elif label:
                    open_kind = label if label % 2 else label - 1
                    found[i].append((a, LABELS[open_kind], b))
                else:
                    open_kind = 0
    return [sorted(spans) for spans in found]


def _complete(kind: str, text: str) -> bool:
    """A free form must hold a whole phone number or address."""
    digits = len(NOT_DIGIT.sub("", text))
    return 7 <= digits <= 15 if kind == "phone" else " " in text and "dot" in text.lower()


def personal_data(tagger: Tagger) -> Column:
    """A function of a text column: structs of ``known`` (fixed forms) and ``free`` spans."""
    span = "array<struct<start:int,kind_no:int,end:int,kind:string>>"

    @F.pandas_udf(f"known {span}, free {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [dict(zip(("start", "kind_no", "end", "kind"), s, strict=True)) for s in spans]
        for batch in batches:
            texts = [t or "" for t in batch]
            known = [fixed_forms(t) for t in texts]
            rows = []
            for text, fixed, free in zip(texts, known, _free_forms(tagger, texts), strict=True):
                new = [
                    (a, 4 + (kind == "email"), b, f"free_{kind}")
                    for a, kind, b in free
                    if _complete(kind, text[a:b]) and not any(s < b and a < e for s, _, e in fixed)
                ]
                rows.append((named((s, k, e, KINDS[k]) for s, k, e in fixed), named(new)))
            yield pd.DataFrame(rows, columns=["known", "free"])

    return find
