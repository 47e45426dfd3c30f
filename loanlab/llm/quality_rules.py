"""Quality rules: fixed limits on repetition, and a decision list learned from labels.

The list is grown by sequential covering, as in RIPPER (Cohen, 1995). Each rule is a
conjunction of thresholds on text measures, grown on one part of the labelled texts and
pruned on another, and is kept only if it is precise there. Texts that a rule covers are
set aside before the next is grown. The result reads like a hand-written filter and runs
as an ordered Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import NOT_SPACE, SpanHasher, labelled_sample, mixed, per_text, runs, utf8_bytes, window_hashes, with_text_results

LABELLED_TEXTS = 10_000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
CHARACTER = np.ones(256, bool)  # all but the continuation bytes of UTF-8
CHARACTER[0x80:0xC0] = False
NOT_LINE_FEED = np.ones(256, bool)
NOT_LINE_FEED[0x0A] = False
UPPER, LOWER = np.zeros(256, bool), np.zeros(256, bool)
UPPER[0x41:0x5B], LOWER[0x61:0x7B] = True, True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_stutters")

#: What rules may measure, as Spark SQL over the counts.
MEASURES = {
    "words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
}


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur more than once, and of all but their first place."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    later[order[1:][same]] = True
    return often, later


def text_counts(texts: pa.Array) -> list[pa.Array]:
    """The ``COUNTS`` of each text."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = runs(data, offsets, NOT_SPACE)
    hasher = SpanHasher(data)
    words = hasher(starts, ends)
    marks = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))  # keep texts apart

    windows, at = window_hashes(words, first, WINDOW)
    often, _ = repeated(windows ^ marks[np.searchsorted(first, at, "right") - 1]) if len(at) else (np.zeros(0, bool), None)
    cover = np.zeros(len(words) + 1, np.int64)
    cover[: len(words)] += np.bincount(at[often], minlength=len(words))[: len(words)]
    cover -= np.bincount(at[often] + WINDOW, minlength=len(words) + 1)[: len(words) + 1]

    line_starts, line_ends, first_line = runs(data, offsets, NOT_LINE_FEED)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(len(texts)), np.diff(first_line))[worded]
    lines = hasher(line_starts[worded], line_ends[worded]) ^ marks[line_text]
    _, later = repeated(lines)

    stutter = np.zeros(len(words), bool)
    stutter[1:] = words[1:] == words[:-1]
    stutter[first[:-1][first[:-1] < len(words)]] = False
    if len(words):
        letters = np.bitwise_or.reduceat(UPPER[data].astype(np.uint8) | (LOWER[data].astype(np.uint8) << 1), starts)
    else:
        letters = np.zeros(0, np.uint8)
    counts = (
        np.diff(first),
        per_text(CHARACTER[data] & NOT_SPACE[data], offsets),
        per_text(SYMBOLS[data], offsets),
        np.bincount(line_text[later], minlength=len(texts)),
        per_text(np.cumsum(cover[:-1]) > 0, first),
        per_text(letters == 1, first),
        per_text(stutter, first),
    )
    return [pa.array(c.astype(np.int64)) for c in counts]


def with_text_counts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts that rules measure; a null text has none of anything.

    Words are runs without ASCII white space. ``word_chars`` is their code points,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside five-word windows that occur more than once.
    """
    return with_text_results(docs, text, ", ".join(f"{c} long" for c in COUNTS), lambda: text_counts, keep)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.limit!r}D"

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] > self.limit) == self.above


Rule = tuple[Condition, ...]


def covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.all([c.covers(table) for c in rule], axis=0)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition with the most information gain until only bad texts are covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < most_conditions and (inside & ~bad).any():
        before, best, gained = np.log2(bad[inside].mean()), None, 1e-9
        for name, values in table.items():
            for limit in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65)[:-1], method="lower")):
                for above in (True, False):
                    now = inside & ((values > limit) == above)
                    hits = (now & bad).sum()
                    gain = hits * (np.log2(hits / now.sum()) - before) if hits else 0
                    if gain > gained:
                        best, gained = Condition(name, above, float(limit)), gain
        if best is None:
            break
        values = table[best.measure][inside]
        # Half way to the next text, so that neither side is cut off right at its edge.
        wide = Condition(best.measure, best.above, float((best.limit + values[values > best.limit].min()) / 2))
        inside &= best.covers(table)
        rule = (*[c for c in rule if (c.measure, c.above) != (best.measure, best.above)], wide)
    return rule


def learn_decision_list(
    table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.99, least_texts: int = 8, most_rules: int = 12, most_conditions: int = 4
) -> list[Rule]:
    """Rules for bad texts in the order they were found; none if the labels allow none."""
    fold = np.random.default_rng(3).random(len(bad)) < 0.67
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules:
        grow, prune = left & fold, left & ~fold
        if bad[grow].sum() < least_texts:
            break
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], most_conditions)
        held = {k: v[prune] for k, v in table.items()}

        def worth(part: Rule) -> float:
            inside = covered(part, held)
            return (2 * bad[prune][inside].sum() - inside.sum()) / max(1, inside.sum())

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        inside = covered(rule, table) & left if rule else np.zeros(len(bad), bool)
        precise = min(bad[inside & part].mean() if (inside & part).any() else 0 for part in (fold, ~fold))
        if inside.sum() < least_texts or precise < least_precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most: int = LABELLED_TEXTS
) -> list[Rule]:
    """A decision list for texts labelled 0, from at most ``most`` labelled texts."""
    sample = with_text_counts(labelled_sample(docs, labels, label, most, key), text, ["target"])
    rows = sample.selectExpr("target", *[f"{sql} as {name}" for name, sql in MEASURES.items()]).toPandas()
    return learn_decision_list({m: rows[m].to_numpy(float) for m in MEASURES}, rows["target"].to_numpy() == 0)


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a text; null if none does."""
    found = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        found = found.when(F.expr(" and ".join(f"({c})" for c in rule)), F.lit(number))
    return found


def fails_limits() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def judged(docs: DataFrame, rules: list[Rule], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``rule`` (the decision list's, if any) and ``kept``."""
    counted = with_text_counts(docs.drop("base_failed", "rule", "kept"), text, keep)
    verdicts = counted.withColumns({"base_failed": fails_limits(), "rule": rejecting_rule(rules)})
    return verdicts.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def good_documents(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The documents that pass all rules, columns unchanged."""
    results = {*COUNTS, "base_failed", "rule", "kept"}
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in results}
    good = judged(docs.withColumnsRenamed(own), rules, text).where("kept").drop(*results)
    return good.withColumnsRenamed({v: k for k, v in own.items()}).select(docs.columns)
