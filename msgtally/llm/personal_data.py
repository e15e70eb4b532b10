"""Personal data in texts: fixed patterns and a semi-Markov random field.

Patterns find e-mail and IP addresses, card and phone numbers in their usual
forms. A semi-Markov conditional random field finds them in other forms too.
It scores whole candidate spans: their shape, length, digits, checksums and
the words around them. Dynamic programming over spans of bounded length then
picks the segmentation with the highest total, and with it boundaries and
kinds together. Its labels come from the patterns' own finds, some of them
rewritten in forms that the patterns don't know.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgtally.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Tokens that one entity can have.
MAX_TOKENS = 30
#: Regions of text the field learns from, at most.
MAX_TRAINING_REGIONS = 600
#: How much likelier than no entity a span must be (natural logarithm) to be added to the patterns' finds.
MARGIN = 2.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, end, place in KINDS


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards, so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by start and then in the order of ``KINDS``."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    if re.search("[0-9]", text):
        spans += [(m.start(), m.end(), 1) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.group().split("."))]
        spans += [(m.start(), m.end(), 2) for m in _CARD.finditer(text)
                  if 14 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
        spans += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\n]|\n")
_SPELT_OUT = r"\b(?:at|AT)\b(?=[^\n]{1,40}\b(?:dot|DOT)\b)"
_TRIGGER = re.compile("[0-9]+|@|" + _SPELT_OUT)
_AT, _DOT = (re.compile(rf" ?[\[(]?\b(?:{word}|{word.upper()})\b[\])]? ?") for word in ("at", "dot"))
_ADDRESS = re.compile(r"[A-Za-z0-9]+([._%+-][A-Za-z0-9]+)*@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Letters around a digit or @ that a region takes in.
_AROUND = 60


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and addresses, the only places where entities can be."""
    start = end = -1
    for m in _TRIGGER.finditer(text):
        if start >= 0 and m.start() - _AROUND <= end:
            end = min(len(text), m.end() + _AROUND)
            continue
        if start >= 0:
            yield start, end
        start, end = max(0, m.start() - _AROUND), min(len(text), m.end() + _AROUND)
    if start >= 0:
        yield start, end


def _shape(token: str) -> str:
    if token[0].isdigit():
        return str(min(len(token), 5)) if len(token) < 12 else "L"
    return "a" if token[0].isalpha() else token


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
    """Token boundaries of a region, and (first token, token after, features) of each span that could be an entity."""
    tokens = [m.group() for m in _TOKEN.finditer(text, start, end)]
    edges = [start]
    for t in tokens:
        edges.append(edges[-1] + len(t))
    digits = [len(t) if "0" <= t[0] <= "9" else 0 for t in tokens]
    spans = []
    for i, first in enumerate(tokens):
        if not (digits[i] or first in "+(" or first.isascii() and first.isalpha()):
            continue
        number, shapes, mark = 0, [], 0
        for j in range(i, min(len(tokens), i + MAX_TOKENS)):
            token = tokens[j]
            if token == "\n":
                break
            number += digits[j]
            shapes.append(_shape(token))
            mark += token == "@" or token in ("at", "AT", "dot", "DOT")
            if not (digits[j] or token.isalpha()) or not (number >= 4 or mark) or first.isalpha() and not mark:
                continue
            spans.append((i, j + 1, _features(text, edges[i], edges[j + 1], shapes, number, mark, tokens, i, j)))
    return edges, spans


def _features(text, start, end, shapes, number, mark, tokens, i, j) -> list[str]:
    before = tokens[i - 1] if i else ""
    after = tokens[j + 1] if j + 1 < len(tokens) else ""
    beyond = tokens[j + 2] if j + 2 < len(tokens) else ""
    glued = "l" if before and not before.isspace() and before not in "(<\"':=," else ""
    if after and not after.isspace() and (after not in ".,;:)>\"'!?" or beyond[:1].isalnum()):
        glued += "r"
    if mark:
        # What counts is whether the span reads as an address once at and dot are undone, and whether that goes on behind it.
        plain = _DOT.sub(".", _AT.sub("@", text[start:end]))
        sentence = all(s == "a" or s == " " for s in shapes) and "AT" not in tokens[i:j + 1]
        return ["address", f"glued={glued}",
                f"reads={bool(_ADDRESS.fullmatch(plain))},{bool(_DOT.match(text, end))},{sentence}"]
    signs = "".join(s for s in shapes if not s.isalnum())
    words = sum(s == "a" for s in shapes)
    found = ["bias", f"glued={glued}", f"digits={min(number, 20)}", f"signs={''.join(sorted(set(signs)))}",
             f"words={min(words, 6)}", f"spaces={min(signs.count(' '), 6)}", "shape=" + "".join(shapes)]
    if 13 <= number <= 19 and not words:
        found.append(f"luhn={passes_luhn(_digits(text[start:end]))}")
    if signs == "..." and not words:
        found.append(f"bytes={all(int(x) <= 255 for x in text[start:end].split('.') if x.isdigit())}")
    return found


class SpanField:
    """Weights of a semi-Markov conditional random field; text outside entities scores 0."""

    def __init__(self, weights: dict[tuple[int, str], float] | None = None):
        self.weights = weights or {}

    def _scored(self, spans) -> list[tuple[int, int, int, float, list[str]]]:
        get = self.weights.get
        return [(i, j, kind, sum([get((kind, f), 0.0) for f in features]), features)
                for i, j, features in spans for kind in range(len(KINDS))]

    def best(self, text: str, start: int, end: int) -> list[Span]:
        """The segmentation with the highest score, as spans of the text."""
        edges, spans = candidates(text, start, end)
        into = defaultdict(list)
        for i, j, kind, score, _ in self._scored(spans):
            if score > MARGIN:
                into[j].append((i, kind, score))
        if not into:
            return []
        total, back = [0.0], [None]
        for j in range(1, len(edges)):
            top, how = total[j - 1], None
            for i, kind, score in into[j]:
                if total[i] + score > top:
                    top, how = total[i] + score, (i, kind)
            total.append(top)
            back.append(how)
        out, j = [], len(edges) - 1
        while j:
            if back[j]:
                out.append((edges[back[j][0]], edges[j], back[j][1]))
                j = back[j][0]
            else:
                j -= 1
        return out[::-1]

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 6, rate: float = 0.3) -> SpanField:
        """Stochastic gradient ascent on the likelihood of the labelled segmentations."""
        data, order, squares = [], random.Random(3), defaultdict(lambda: 1e-6)
        for text, gold in examples:
            edges, spans = candidates(text, 0, len(text))
            data.append((len(edges), spans, {(edges.index(a), edges.index(b), k) for a, b, k in gold if a in edges and b in edges}))
        for _ in range(rounds):
            order.shuffle(data)
            for n, spans, gold in data:
                scored = self._scored(spans)
                slope = defaultdict(float)
                for (i, j, kind, _, features), likely in zip(scored, _marginals(n, scored)):
                    push = ((i, j, kind) in gold) - likely
                    if abs(push) > 1e-4:
                        for f in features:
                            slope[kind, f] += push
                for f, g in slope.items():
                    g -= 1e-3 * self.weights.get(f, 0.0)
                    squares[f] += g * g
                    self.weights[f] = self.weights.get(f, 0.0) + rate * g / math.sqrt(squares[f])
        return self


def _add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _marginals(n: int, scored) -> list[float]:
    """Chance of each span being in the segmentation, by the forward and backward sums."""
    into, out = defaultdict(list), defaultdict(list)
    for i, j, _, score, _ in scored:
        into[j].append((i, score))
        out[i].append((j, score))
    forward, backward = [0.0] * n, [0.0] * n
    for j in range(1, n):
        forward[j] = forward[j - 1]
        for i, score in into[j]:
            forward[j] = _add(forward[j], forward[i] + score)
    for i in range(n - 2, -1, -1):
        backward[i] = backward[i + 1]
        for j, score in out[i]:
            backward[i] = _add(backward[i], backward[j] + score)
    return [math.exp(min(0.0, forward[i] + score + backward[j] - forward[-1])) for i, j, _, score, _ in scored]


def _rewritten(value: str, kind: int, pick: random.Random) -> str:
    """The same kind of value in a form that the patterns miss."""
    if kind == 0:
        at, dot = pick.choice([(" at ", " dot "), (" [at] ", " [dot] "), (" (at) ", " (dot) "), (" AT ", " DOT ")])
        name, _, domain = value.partition("@")
        return name + at + domain.replace(".", dot)
    if kind == 2:
        digits = _digits(value)
        return pick.choice([".", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        local = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", value)
        return local if len(_digits(local)) >= 9 else "00" + value[1:]
    return value


def training_examples(found: list[tuple[str, list[Span]]]) -> list[tuple[str, list[Span]]]:
    """Each region as the patterns label it, and again with its entities rewritten, or with words that only look like one."""
    pick, out = random.Random(5), []
    for text, spans in found:
        apart = [s for k, s in enumerate(spans) if all(s[0] >= t[1] for t in spans[:k])]
        out.append((text, apart))
        parts, labels, at = [], [], 0
        for start, end, kind in apart:
            parts.append(text[at:start])
            begin = sum(map(len, parts))
            parts.append(_rewritten(text[start:end], kind, pick))
            labels.append((begin, begin + len(parts[-1]), kind))
            at = end
        if labels:
            out.append(("".join([*parts, text[at:]]), labels))
        elif len(words := text.split(" ")) > 5:
            # "at" and "dot" are ordinary words too.
            out.append((" ".join([*words[:3], "at", words[3], "dot", *words[4:]]), []))
    return out


def train(docs: DataFrame, text_col: str = "text", max_regions: int = MAX_TRAINING_REGIONS) -> SpanField:
    """Learn from at most ``max_regions`` regions of the texts, half of them without an entity."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task hands on a few regions of each kind; every text has the same chance by its hash order.
        wanted = {k: max_regions // 2 if k < 0 else max_regions // 8 for k in range(-1, len(KINDS))}
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py()
                for a, b in regions(text):
                    part = text[a:b]
                    spans = pattern_spans(part)
                    kind = spans[0][2] if spans else -1
                    if wanted[kind] and b - a < 400:
                        wanted[kind] -= 1
                        rows.append((part, kind))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int32())], names=["region", "kind"])

    from pyspark.sql import Window

    each = Window.partitionBy("kind").orderBy(F.xxhash64("region"), "region")
    most = F.when(F.col("kind") < 0, max_regions // 2).otherwise(max_regions // 8)
    rows = (docs.select(docs[text_col].cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
            .mapInArrow(run, "region string, kind int").distinct()
            .withColumn("place", F.row_number().over(each))
            # The fixed bound lets every task cut its own rows before the shuffle.
            .where((F.col("place") <= max_regions // 2) & (F.col("place") <= most)).collect())
    found = [(r.region, pattern_spans(r.region)) for r in sorted(rows, key=lambda r: r.region)]
    return SpanField().fit(training_examples(found))


def find_all(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with what the field adds beside them."""
    base = pattern_spans(text)
    added = [s for a, b in regions(text) for s in field.best(text, a, b)
             if all(s[1] <= t[0] or s[0] >= t[1] for t in base)]
    return base, sorted(base + added, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: what its text reveals.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns'
    finds and ``base_sha256`` is their digest (``kind:start:end``, joined by
    commas, in code points, end exclusive). ``spans`` lists those and what
    the field adds, ``n_added`` how many it adds. Null and empty texts reveal
    nothing.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)
        for batch in batches:
            rows = []
            for value, seen in zip(batch.column(1), batch.column(2).to_pylist()):
                if not seen:
                    rows.append(nothing)
                    continue
                base, spans = find_all(value.as_py(), sent.value)
                kinds = [s[2] for s in base]
                rows.append((*(kinds.count(k) for k in range(len(KINDS))),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(spans), len(spans) - len(base)))
            columns = list(zip(*rows)) if rows else [()] * 7
            types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    # Texts with no digit, no @ and no spelt-out address have nothing to find and stay in the JVM.
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    seen = text.rlike("[0-9@]|" + _SPELT_OUT)
    return (docs.select(docs[id_col].cast("long").alias("id"), F.when(seen, text).alias("text"), seen.alias("seen"))
            .mapInArrow(run, "id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                             "spans string, n_added long").withColumnRenamed("id", id_col))
