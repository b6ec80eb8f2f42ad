"""Personal data in whole texts: fixed patterns, and a semi-Markov random field for the rest.

The patterns find addresses and numbers in their usual forms. The field scores whole candidate
spans by their shape and surroundings, and a dynamic program over spans of bounded length picks
the best boundaries and kinds together. It finds forms that the patterns miss, such as a phone
number without its country code.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import texts_of

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: A match can start within a run of digits only if it can start at the run's first digit.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
Span = tuple[str, int, int]

#: Longest span of the field in atoms, and the atoms of context around digits and @ signs.
LONGEST, CONTEXT = 16, 3
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s+|[\W_]")
SEED = re.compile(r"[0-9@]+")
#: What :func:`other_forms` writes; outside the patterns it may be personal data or not.
UNSURE = re.compile(r"(?<![0-9])(?:\([0-9]{3}\)\s?[0-9]{3}-[0-9]{4}|[0-9]{3}([-.])[0-9]{3}\1[0-9]{4}|[0-9]{4}(?:\.[0-9]{4}){3})(?![0-9])")
#: Spans of a kind, and stretches without any, that one document gives to the training.
EACH = 4
#: Longest stretch in characters that the training takes; it holds all candidate spans of its sample.
TRAINED = 500


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by kind and then start; each kind does not overlap itself."""
    out: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append(("email", start, found.end()))
        done = found.end() if found else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def windows(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ signs outside ``taken`` spans; near ones are joined."""
    taken, k, held = sorted((a, b) for _, a, b in taken), 0, None
    for seed in SEED.finditer(text):
        while k < len(taken) and taken[k][1] <= seed.start():
            k += 1
        if k < len(taken) and taken[k][0] < seed.end():
            continue
        start, end = max(seed.start() - 24, 0), min(seed.end() + 24, len(text))
        if held and start <= held[1]:
            held = (held[0], end)
        else:
            if held:
                yield held
            held = (start, end)
    if held:
        yield held


def span_features(atoms: list[str], i: int, j: int) -> list[str] | None:
    """What the field sees of atoms i to j (exclusive) as one span; None if it cannot be one."""
    first, last = atoms[i], atoms[j - 1]
    if not (first[0].isalnum() or first in "+(") or not last[0].isalnum():
        return None
    part = atoms[i:j]
    runs = [len(a) for a in part if a[0].isdecimal()]
    text = "".join(part)
    if not runs and "@" not in text:
        return None
    before, after = atoms[i - 1] if i else " ", atoms[j] if j < len(atoms) else " "
    n = sum(runs)
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 20)}d", text))
    return ["any", f"form={form[:40]}", f"digits={min(n, 20)}", f"runs={min(len(runs), 6)}", f"signs={text.count('@')}",
            f"letters={any(a[0].isalpha() for a in part)}", f"dots={min(text.count('.'), 4)}",
            f"before={'word' if before[-1].isalnum() else 'space' if before.isspace() else before}",
            f"after={'word' if after[0].isalnum() else 'space' if after.isspace() else after}",
            f"check={13 <= n <= 19 and n == len(_digits(text)) and luhn(_digits(text))}",
            f"octets={len(runs) == 4 and all(r < 4 and int(a) < 256 for a, r in zip([a for a in part if a[0].isdecimal()], runs))}"]


def lattice(atoms: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
    """For each end from 0, the starts and features of all candidate spans; made one end at a time."""
    for j in range(len(atoms) + 1):
        yield [(i, f) for i in range(max(0, j - LONGEST), j) if (f := span_features(atoms, i, j))]


class SpanField:
    """Weights by kind and feature; atoms outside spans score 0."""

    def __init__(self, weights: dict[str, list[float]]):
        self.weights = weights

    def scores(self, features: list[str]) -> list[float]:
        rows = [self.weights[f] for f in features if f in self.weights]
        return [sum(r[k] for r in rows) for k in range(len(KINDS))] if rows else [-20.0] * len(KINDS)

    def best(self, atoms: list[str], margin: float) -> list[tuple[int, int, str]]:
        """The best segmentation; a span must beat its atoms standing alone by ``margin``."""
        best: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
        for j, ends in enumerate(islice(lattice(atoms), 1, None), 1):
            options = [(best[j - 1][0], j - 1, None)]
            for i, features in ends:
                score, kind = max(zip(self.scores(features), KINDS))
                options.append((best[i][0] + score - margin, i, kind))
            best.append(max(options, key=lambda o: o[0]))
        out, j = [], len(atoms)
        while j:
            _, i, kind = best[j]
            if kind:
                out.append((i, j, kind))
            j = i
        return out[::-1]

    def spans(self, text: str, taken: list[Span], margin: float = 3.0) -> list[Span]:
        """Further spans that overlap none of ``taken``."""
        out = []
        for start, end in windows(text, taken):
            atoms = ATOM.findall(text[start:end])
            at = [start]
            for a in atoms:
                at.append(at[-1] + len(a))
            out += [(kind, at[i], at[j]) for i, j, kind in self.best(atoms, margin)
                    if (i or not start) and (j < len(atoms) or end == len(text))]
        # Both in order of their starts, so one pass compares them.
        free, k, reach, held = [], 0, 0, sorted((a, b) for _, a, b in taken)
        for span in out:
            while k < len(held) and held[k][0] < span[2]:
                reach, k = max(reach, held[k][1]), k + 1
            if reach <= span[1]:
                free.append(span)
        return free


def fit_field(examples: list[tuple[list[str], set[tuple[int, int, str]]]], rounds: int = 6, rate: float = 0.3) -> SpanField:
    """Weights by gradient ascent on the likelihood of the labelled segmentations.

    Each example is a list of atoms and its true spans (start, end, kind) in atoms.
    """
    weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))
    field = SpanField(weights)
    cells = [(list(lattice(atoms)), gold) for atoms, gold in examples]
    for turn in range(rounds):
        pace = rate / (1 + turn)
        for ends, gold in cells:
            n = len(ends) - 1
            scored = [[(i, f, field.scores(f) if any(x in weights for x in f) else [0.0] * len(KINDS))
                       for i, f in row] for row in ends]
            ahead = [0.0] + [-math.inf] * n
            for j in range(1, n + 1):
                ahead[j] = _logsum([ahead[j - 1]] + [ahead[i] + s for i, _, each in scored[j] for s in each])
            back = [-math.inf] * n + [0.0]
            from_ = defaultdict(list)
            for j in range(1, n + 1):
                for i, _, each in scored[j]:
                    from_[i] += [(j, s) for s in each]
            for i in range(n - 1, -1, -1):
                back[i] = _logsum([back[i + 1]] + [back[j] + s for j, s in from_[i]])
            for j in range(1, n + 1):
                for i, features, each in scored[j]:
                    for k, s in enumerate(each):
                        step = ((i, j, KINDS[k]) in gold) - math.exp(min(0.0, ahead[i] + s + back[j] - ahead[n]))
                        if abs(step) > 1e-3:
                            for f in features:
                                weights[f][k] += pace * step
    return SpanField(dict(weights))


def _logsum(x: list[float]) -> float:
    top = max(x)
    return top + math.log(sum(math.exp(v - top) for v in x)) if top > -math.inf else top


def other_forms(kind: str, text: str) -> list[str]:
    """The same value as people also write it."""
    if kind == "phone" and len(d := _digits(text)) == 11:
        a, b, c = d[1:4], d[4:7], d[7:]
        return [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}"]
    if kind == "card" and len(d := _digits(text)) == 16:
        return [".".join(d[i:i + 4] for i in range(0, 16, 4))]
    return []


def spread(items: list, most: int = EACH) -> list:
    """At most ``most`` of the items, evenly spaced."""
    return items if len(items) <= most else [items[i * len(items) // most] for i in range(most)]


def examples_of(text: str) -> list[tuple[str, int, int, str]]:
    """Stretches of a text with at most one pattern span each: (stretch, start, end, kind or "").

    Stretches of more than ``TRAINED`` characters are left out, and those in which a number has one
    of the :func:`other_forms`, since nobody knows whether it is personal data. A text gives
    ``EACH`` spans of a kind at most, and as many stretches without one.
    """
    spans = pattern_spans(text)
    out = [(text[a:b], 0, 0, "") for a, b in spread(
        [(a, b) for a, b in windows(text, spans) if b - a <= TRAINED and not UNSURE.search(text, a, b)])]
    alone, reach = defaultdict(list), -24
    ordered = sorted(spans, key=lambda s: s[1:])
    for (kind, a, b), after in zip(ordered, [*ordered[1:], None]):
        if reach <= a - 24 and (after is None or b + 24 <= after[1]) and not SEED.search(text[max(a - 24, 0):a] + text[b:b + 24]):
            alone[kind].append((a, b))
        reach = max(reach, b)
    for kind, places in alone.items():
        for a, b in spread(places):
            left, right = text[max(a - 24, 0):a], text[b:b + 24]
            out += [(left + form + right, len(left), len(left) + len(form), kind)
                    for form in (text[a:b], *other_forms(kind, text[a:b]))]
    return out


def train(docs: DataFrame, most: int = 2000) -> SpanField:
    """Fit the field on stretches around pattern spans, also rewritten in :func:`other_forms`.

    It uses at most ``most`` stretches, half of them with a span and half without, from documents
    chosen by a hash of their id; their whole texts are read. A corpus without any gives a field that finds nothing.
    """
    n = docs.count()
    share = min(1.0, 10 * most / max(n, 1))

    def stretches(batches):
        for b in batches:
            rows = [(hash_, *e) for hash_, t in zip(b["order"].to_pylist(), b["text"].to_pylist()) for e in examples_of(t)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["order", "stretch", "start", "end", "kind"])

    chosen = texts_of(docs).select(F.xxhash64("doc_id").alias("order"), "text").where(
        (F.pmod("order", F.lit(1_000_000)) < int(share * 1_000_000)) & F.col("text").rlike("[0-9@]"))
    cut = chosen.mapInArrow(stretches, "order long, stretch string, start int, end int, kind string")
    found = sorted(r for some in ("kind <> ''", "kind = ''") for r in
                   cut.where(some).orderBy("order", "stretch", "start").limit(most // 2).collect())
    examples = []
    for r in found:
        atoms, at = ATOM.findall(r["stretch"]), [0]
        for a in atoms:
            at.append(at[-1] + len(a))
        gold = {(at.index(r["start"]), at.index(r["end"]), r["kind"])} if r["kind"] and {r["start"], r["end"]} <= set(at) else set()
        if r["kind"] and not gold:
            continue
        examples.append((atoms, gold))
    return fit_field(examples)


def personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """The personal data in each text, as positions in code points, ends exclusive.

    Returns ``doc_id``, the numbers of pattern spans ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``base_sha256`` (of the pattern spans, written ``kind:start:end`` and joined by
    commas) and ``spans`` (all spans, written likewise). Spans of ``field`` come on top and
    overlap none of the others. A NULL text is empty and has none.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def find(batches):
        for b in batches:
            rows = []
            for text in b["text"].to_pylist():
                base = pattern_spans(text)
                every = base + (field.spans(text, base) if field else [])
                kinds = [s[0] for s in base]
                rows.append((*map(kinds.count, KINDS), sha256(written(base).encode()).hexdigest(), written(every)))
            columns = list(zip(*rows)) or [()] * 6
            types = (*[pa.int64()] * 4, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].cast(pa.int64()), *[pa.array(c, t) for c, t in zip(columns, types)]], names)

    return texts_of(docs).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
