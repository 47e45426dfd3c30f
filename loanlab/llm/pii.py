"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail and IP addresses, payment cards and international phone
numbers; what they find is always reported. High-recall generators propose further
spans, which may overlap: disguised e-mail addresses, national phone numbers, cards with
unusual separators, longer dotted numbers. Gradient-boosted trees judge them by format
and context.

Nothing is labelled by hand. Strict spans are rewritten in place into forms that only the
loose patterns find, as examples, and into things that look alike but are no personal
data, as counter-examples: prose and prices after a bracketed "at", times and dotted
numbers above 255, numbers without a card's check digit, years and sums of money. Redaction thresholds are set per kind so that, among held-out
candidates, nearly all above them are examples.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce
from heapq import heappush, heappushpop
from string import ascii_letters
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import new_folder, stored, with_text_results

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 20_000
PRECISION = 0.98
CONTEXT = 12
#: Strict spans of a kind and text that are rewritten into examples, and the longest one.
REWRITTEN = 4
REWRITTEN_CHARS = 200

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where numbers of any format can be; the number patterns only look there.
_NUMBERS = re.compile(r"[0-9](?:[0-9 ().:/_-]*[0-9])?")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CLOCK = re.compile(r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?![0-9])")

_DISGUISED_AT = re.compile(r"[\[(] ?at ?[\])]", re.I)

#: How disguised addresses write the at sign and the dots.
DISGUISES = ((" [at] ", " [dot] "), ("(at)", "."), (" (at) ", "."), ("[at]", "[dot]"), (" [at] ", "."), (" (at) ", " (dot) "), (" [ at ] ", " . "), (" (at) ", ". "))

#: Loose patterns by kind. None of them can run across a line. A dot and a space go on with
#: an address only in the same case: a new sentence is not part of it.
GENERATORS = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}+(?: ?(?:[\[(] ?dot ?[\])] ?|\.(?: (?-i:(?=[a-z])|(?<=[A-Z]\. )(?=[A-Z]{2})))?)[A-Za-z0-9-]{1,63}+)+", re.I),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}+(?:[.:][0-9]{1,5}+){3,4}+(?![0-9])"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[ ./_-]{0,3}[0-9]{3,6}){2,4}+(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9])\(?[0-9]{2,4}+\)?[ ./-]{1,2}[0-9]{3,4}+[ ./-]?[0-9]{3,4}+(?![0-9])"),
}

FEATURES = (
    "length", "digits", "groups", "longest_group", "shortest_group", "separators", "distinct_separators",
    "luhn", "all_bytes", "clock", "years", "letter_before", "letter_after", "space_before", "space_after", "digits_near", "quotes_near", "marks_near",
    "last_letters", "stops",
)
#: So many of them, the first ones, describe numbers only.
NAMED = FEATURES.index("letter_before")

SPAN = "struct<start: int, kind: int, stop: int>"
FOUND = f"base array<{SPAN}>, __candidates array<struct<start: int, kind: int, stop: int, features: array<float>>>, __examples array<struct<kind: int, personal: boolean, draw: long, features: array<float>>>"


def luhn(digits: str) -> bool:
    """Whether a digit string ends with the right Luhn check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the characters before it: one pass, however long the words are."""
    done = 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        start = found.start()
        while start > done and _is_local(text[start - 1]):
            start -= 1
        if start < found.start():
            yield start, found.end()
            done = found.end()


def _is_local(c: str) -> bool:
    return c.isascii() and (c.isalnum() or c in "._%+-")


def _within(pattern: re.Pattern, text: str, places: list[tuple[int, int]]) -> Iterator[re.Match]:
    for start, stop in places:
        yield from pattern.finditer(text, start, stop)


def strict_spans(text: str, numbers: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of all strict matches in order of start, then kind. Matches that fail a check are dropped."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _within(_IP, text, numbers):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups()):
            spans.append((m.start(), 1, m.end()))
    for m in _within(_CARD, text, numbers):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def holds_card(groups: list[str]) -> bool:
    """Whether some consecutive groups of digits make up a number with a card's length and check digit."""
    runs = ("".join(groups[a:b]) for a in range(len(groups)) for b in range(a + 1, len(groups) + 1)) if len(groups) <= 8 else ()
    return any(14 <= len(digits) <= 19 and luhn(digits) for digits in runs)


def format_and_context(text: str, start: int, stop: int) -> list[float]:
    """The ``FEATURES`` of a span."""
    span, before, after = text[start:stop], text[max(0, start - CONTEXT) : start], text[stop : stop + CONTEXT]
    groups = re.findall("[0-9]+", span)
    digits, marks = "".join(groups), re.sub("[0-9A-Za-z]", "", span)
    near = before + after
    return [float(x) for x in (
        len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0), len(marks), len(set(marks)),
        holds_card(groups), all(len(g) < 4 and int(g) <= 255 for g in groups[:4]),
        _CLOCK.match(span) is not None, sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups),
        before[-1:].isalpha(), after[:1].isalpha(), before[-1:].isspace(), after[:1].isspace(),
        sum(c.isdigit() for c in near), sum(c in "\"'`<>=" for c in near), sum(c in "$%#*&|/_" for c in near),
        len(span) - len(span.rstrip(ascii_letters)), span.count(". "),
    )]


def address_and_context(text: str, start: int, stop: int) -> list[float]:
    """The ``FEATURES`` of a disguised address. Its names may have any length, digits and dots: those count as 0."""
    found = format_and_context(text, start, stop)
    return [0.0] * NAMED + found[NAMED:]


def find_spans(text: str | None) -> tuple[list[dict], list[dict]]:
    """Strict spans of one text, and the candidates that touch none of them."""
    if not text:
        return [], []
    numbers = [m.span() for m in _NUMBERS.finditer(text)]
    base = strict_spans(text, numbers)
    made = []
    opened = [(a - (text[a - 1 : a] == "("), b) for a, b in numbers]
    taken, reached = [], []  # strict spans in order of start, with the furthest stop up to each
    for a, _, b in base:
        taken.append(a)
        reached.append(max(b, reached[-1] if reached else 0))
    for kind, name in enumerate(KINDS):
        places = opened if name != "email" else [(0, len(text))] if _DISGUISED_AT.search(text) else []
        for m in _within(GENERATORS[name], text, places):
            before = bisect_left(taken, m.end())
            if not before or reached[before - 1] <= m.start():
                made.append({"start": m.start(), "kind": kind, "stop": m.end(), "features": FEATURES_OF[kind](text, *m.span())})
    return [{"start": a, "kind": k, "stop": b} for a, k, b in base], made


def rewritten_email(address: str, words: list[str]) -> Iterator[tuple[str, bool]]:
    """Disguised forms of an address, and texts that only look like one, made of the ``words`` before it."""
    local, domain = address.split("@")
    one, two, three = (["come", "noon", "there"] + words)[-3:]
    for at, dot in DISGUISES:
        yield local + at + domain.replace(".", dot), True
        yield f"{one}{at}{two}. {three}", False
        yield f"{one}{at}{len(local)}.{len(domain):02}", False


def rewritten_ip(address: str, words: list[str]) -> Iterator[tuple[str, bool]]:
    """The address with colons for dots, also with a port; the same with a part above 255, and times of day."""
    parts = [int(p) for p in address.split(".")]
    for form in ("{}:{}:{}:{}", "{}.{}.{}:{}", "{}:{}:{}:{}:8080"):
        yield form.format(*parts), True
        yield form.format(*parts[:3], parts[3] + 256), False
        yield form.format(parts[0] + 256, *parts[1:]), False
    for form in ("{:02}:{:02}:{:02}:{:03}", "{:02}:{:02}:{:02}.{:02}"):
        yield form.format(parts[0] % 24, parts[1] % 60, parts[2] % 60, parts[3]), False


def rewritten_card(number: str, words: list[str]) -> Iterator[tuple[str, bool]]:
    """The card number with other separators or right after another number; the same with a wrong check digit."""
    digits = re.sub("[^0-9]", "", number)
    for right, shown in ((True, digits), (False, digits[:-1] + str((int(digits[-1]) + 1 + len(words) % 9) % 10))):
        groups = re.findall("[0-9]{4}(?=[0-9]{3})|[0-9]+", shown)
        for mark in ("/", ".", "_", "  ", " - "):
            yield mark.join(groups), right
        yield shown, right
        yield f"{digits[5:9]} {shown}", right


def rewritten_phone(number: str, words: list[str]) -> Iterator[tuple[str, bool]]:
    """The number without its country code, also before another number; years and sums of money."""
    groups = re.findall("[0-9]+", number)
    digits = "".join(groups)
    area, *rest = groups[1:] if len(groups) > 2 else (digits[-10:-7], digits[-7:-4], digits[-4:])
    area = area if digits[0] == "1" else f"0{area}"
    for mark in "-. /":
        yield mark.join((area, *rest)), True
        yield f"({area}) {mark.join(rest)}", True
        yield f"{1900 + int(digits[-2:])}{mark}{1950 + int(digits[-2:])}{mark}2024", False
    yield f"+1 ({area}) {'-'.join(rest)} {digits[-4:] * 4}", True
    for mark in ". ":
        for form in ("${}", "{} %", "{}$"):
            yield form.format(mark.join((digits[-8:-6], digits[-6:-3], digits[-3:]))), False


FEATURES_OF = (address_and_context, *[format_and_context] * 3)
REWRITERS = (rewritten_email, rewritten_ip, rewritten_card, rewritten_phone)


class Draws:
    """Says of a number whether it is new and among the ``most`` smallest so far.

    What it lets through in all tasks together holds the smallest numbers of all, and
    grows only with the logarithm of how many it is asked about.
    """

    def __init__(self, most: int):
        self.most, self.least, self.known = most, [], set()

    def __call__(self, draw: int) -> bool:
        if draw in self.known or (len(self.least) == self.most and draw > -self.least[0]):
            return False
        self.known.add(draw)
        if len(self.least) < self.most:
            heappush(self.least, -draw)
        else:
            self.known.remove(-heappushpop(self.least, -draw))
        return True


def rewritten_examples(text: str | None, base: list[dict], drawn: list[Callable[[int], bool]]) -> list[dict]:
    """Candidates whose truth is known, because they are strict spans of ``text`` rewritten in their context.

    Only spans that ``drawn``, one function a kind, accepts by the hash of their surroundings are rewritten.
    """
    made = []
    for kind, rewriter in enumerate(REWRITERS):
        for span in [s for s in base if s["kind"] == kind and s["stop"] - s["start"] <= REWRITTEN_CHARS][:REWRITTEN]:
            start, stop = span["start"], span["stop"]
            before, after = text[max(0, start - CONTEXT) : start], text[stop : stop + CONTEXT]
            draw = crc32((before + text[start:stop] + after).encode())
            if not drawn[kind](draw):
                continue
            words = re.findall("[a-z]+", text[max(0, start - 5 * CONTEXT) : start])
            for piece, personal in rewriter(text[start:stop], words):
                near = before + piece + after
                if m := GENERATORS[KINDS[kind]].search(near, len(before)):
                    if m.start() < len(before) + len(piece):
                        features = FEATURES_OF[kind](near, *m.span())
                        made.append({"kind": kind, "personal": personal, "draw": draw, "features": features})
    return made


def _begin() -> Callable[[pa.Array], list]:
    span = [("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]
    base = pa.list_(pa.struct(span))
    candidates = pa.list_(pa.struct([*span, ("features", pa.list_(pa.float32()))]))
    examples = pa.list_(pa.struct([("kind", pa.int32()), ("personal", pa.bool_()), ("draw", pa.int64()), ("features", pa.list_(pa.float32()))]))

    drawn = [Draws(SAMPLE // len(KINDS)) for _ in KINDS]

    def compute(texts: pa.Array) -> list:
        texts = texts.to_pylist()
        found = [find_spans(t) for t in texts]
        known = [rewritten_examples(t, b, drawn) for t, (b, _) in zip(texts, found)]
        return [pa.array([f[0] for f in found], base), pa.array([f[1] for f in found], candidates), pa.array(known, examples)]

    return compute


def chosen_spans(found: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> DataFrame:
    """``(__row, __added)``: the candidates that the trees select in each row of ``found(__row, __candidates, __examples)``.

    The trees learn from at most ``sample`` examples, an equal share for each kind and the
    same ones each time. Kinds without examples or without counter-examples select nothing.
    """
    spans = found.select("__row", F.explode("__candidates").alias("c")).select("__row", "c.*")
    known = found.select(F.explode("__examples").alias("e")).select("e.kind", F.col("e.personal").cast("double").alias("label"), "e.features", F.col("e.draw")).distinct()
    shares = [known.where(F.col("kind") == k).orderBy("draw", "label", "features").limit(sample // len(KINDS)) for k in range(len(KINDS))]
    drawn = reduce(DataFrame.union, shares)
    drawn = stored(drawn, new_folder(found.sparkSession, "pii-sample"))
    with_kind = F.concat(F.transform(F.array(*[F.lit(k) for k in range(len(KINDS))]), lambda k: (F.col("kind") == k).cast("float")), F.col("features"))
    vector = array_to_vector(with_kind)
    nothing = found.where("false").select("__row", F.expr(f"cast(null as array<{SPAN}>)").alias("__added"))
    if len(drawn.groupBy("label").count().take(2)) < 2:
        return nothing

    rows = drawn.withColumn("vector", vector)
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=3, seed=1).fit(rows.where("draw % 4 != 0"))
    chance = vector_to_array("probability")[1]
    held = trees.transform(rows.where("draw % 4 = 0")).select("kind", "label", chance.alias("chance")).toPandas()
    limits = {k: threshold(part["chance"].to_numpy(), part["label"].to_numpy(), precision) for k, part in held.groupby("kind")}
    if not any(np.isfinite(x) for x in limits.values()):
        return nothing
    limit = F.create_map(*[F.lit(x) for k, v in limits.items() for x in (int(k), float(v))])

    selected = trees.transform(spans.withColumn("vector", vector)).where(chance >= limit[F.col("kind")])
    return selected.groupBy("__row").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("__added"))


def threshold(chances: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest chance above which at least ``precision`` of the candidates are examples; infinite if there is none."""
    order = np.argsort(-chances, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    last = np.append(np.diff(chances[order]) != 0, True)  # equal chances stand or fall together
    good = np.flatnonzero((right >= precision) & last)
    return float(chances[order][good[-1]]) if len(good) else float("inf")


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``base`` and ``spans``: arrays of ``(start, kind, stop)`` in code points, by start, then kind.

    ``kind`` counts ``KINDS`` from 0. ``base`` has the strict matches, ``spans`` also
    those the trees add; the added ones never overlap a strict one. Null and empty
    texts have none. ``keep`` names the columns to return beside these.
    """
    folder = new_folder(docs.sparkSession, "pii")
    found = with_text_results(docs.drop("__row", "spans"), text, FOUND, _begin, keep)
    found = stored(found.withColumn("__row", F.monotonically_increasing_id()), f"{folder}/found")
    added = stored(chosen_spans(found.select("__row", "__candidates", "__examples").where("size(__candidates) + size(__examples) > 0")), f"{folder}/added")
    both = F.array_sort(F.concat("base", F.coalesce("__added", F.array())))
    return found.join(added, "__row", "left").withColumn("spans", both).drop("__row", "__candidates", "__examples", "__added")


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, kind, stop in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, stop)
    return "".join(out) + text[at:]
