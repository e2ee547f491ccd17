"""Quality rules: a decision list learned from labelled document statistics.

The statistics are Spark expressions.  Sequential covering learns one rule at a
time, as a conjunction of thresholds that singles out low-quality documents: it
is grown on one part of the labelled documents, pruned on the other, and kept if
it is precise there.  The ordered rules become one conditional expression, so
filtering a corpus needs nothing but Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.labels import labelled_sample

SPACE = r"[\x20\x09-\x0D]+"
RATIOS = ("n_words", "word_length", "symbol_rate", "dup_line_rate", "repeat_rate", "upper_rate", "mark_rate")


@dataclass(frozen=True)
class Rule:
    """Reject a document for which every (statistic, is_above, threshold) holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def matches(self) -> Column:
        return reduce(and_, [F.col(c) > t if above else F.col(c) <= t for c, above, t in self.conditions])


def with_statistics(docs: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """``docs`` with the counts of each text and the ratios that rules test.

    ``n_words`` (white-space separated), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside ``window``-word passages that occur at least
    twice in the text).  NULL has no words.  Columns of these names are replaced.
    """
    raw = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    words = F.filter(F.split(raw, SPACE), lambda w: w != "")
    lines = F.filter(F.split(raw, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(raw, F.lit(pattern)).cast("long")
    made = _bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w, window).alias("n_repeat_words")))
    dup = _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    out = docs.withColumns({"__s": made, "n_dup_lines": dup, "n_symbols": count(r"[#*$%&|<>]"),
                            "__upper": count(r"\p{Lu}"), "__marks": count(r"[.,;:!?]"), "__lines": count("\n") + 1})
    out = out.withColumns({c: F.col(f"__s.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
    words_or_1, chars_or_1 = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return out.withColumns({
        "word_length": F.col("word_chars") / words_or_1, "symbol_rate": F.col("n_symbols") / words_or_1,
        "dup_line_rate": F.col("n_dup_lines") / F.col("__lines"), "repeat_rate": F.col("n_repeat_words") / words_or_1,
        "upper_rate": F.col("__upper") / chars_or_1, "mark_rate": F.col("__marks") / words_or_1,
    }).drop("__s", "__upper", "__marks", "__lines")


def base_failed() -> Column:
    """The fixed rule: fewer than 10 words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def keep_expression(rules: list[Rule]) -> Column:
    """False where the fixed rule or a learned one rejects the document."""
    out = F.when(base_failed(), F.lit(False))
    for rule in rules:
        out = out.when(rule.matches(), F.lit(False))
    return out.otherwise(F.lit(True))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int) -> Column:
    def of(hashes: Column) -> Column:
        def marked(pairs: Column) -> Column:
            equals = lambda p, i: F.get(pairs, i)["h"].eqNullSafe(p["h"])
            twice = F.filter(pairs, lambda p, i: equals(p, i - 1) | equals(p, i + 1))
            places = F.array_sort(F.transform(twice, lambda p: p["i"]))
            # A repeated passage adds its words up to where the next one starts.
            return _bind(places, lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))),
                F.lit(0).cast("long"), lambda a, b: a + b))
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bind(pairs, marked)).otherwise(F.lit(0))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) > window, _bind(hashes, of)).otherwise(F.lit(0)).cast("long")


def learn_rules(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = 10_000,
                precision: float = 0.95, max_rules: int = 12) -> list[Rule]:
    """Learn the list from up to ``rows`` documents of each quality.  The corpus is
    filtered by Spark; the driver only sees the sample's statistics.  A rule must
    reach ``precision`` on the pruning part, so that clean documents stay."""
    sample, weight = labelled_sample(docs, labels, "quality", rows, learn)
    table = with_statistics(sample).select(F.xxhash64("doc_id"), "label", base_failed(), *RATIOS).collect()
    table = [r[1:] for r in sorted(table) if not r[2]]
    bad = np.array([r[0] == 0 for r in table], bool)
    x = np.array([r[2:] for r in table], float).reshape(-1, len(RATIOS))
    share = np.array([weight[r[0]] for r in table])
    part = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (bad & left & ~part).sum() >= 5:
        rule = _prune(_grow(x[left & ~part], bad[left & ~part], share[left & ~part]), x[left & part],
                      bad[left & part], share[left & part])
        hit = _covers(rule, x) & left
        test = hit & part
        if not rule or not test.any() or (share * bad)[test].sum() < precision * share[test].sum():
            break
        rules.append(Rule(tuple((RATIOS[f], above, t) for f, above, t in rule)))
        left &= ~hit
    return rules


def _covers(rule: list, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for f, above, t in rule:
        out &= (x[:, f] > t) == above
    return out


def _grow(x: np.ndarray, bad: np.ndarray, share: np.ndarray) -> list:
    """Add the threshold with the largest information gain until only bad ones are left."""
    rule, inside = [], np.ones(len(x), bool)
    while len(rule) < 4 and (inside & ~bad).any():
        p0, n0 = share[inside & bad].sum(), share[inside & ~bad].sum()
        best, gain = None, 1e-9
        for f in range(x.shape[1]):
            known = np.unique(x[inside, f])
            low = np.unique(np.quantile(x[inside, f], np.linspace(0.01, 0.99, 50), method="lower"))
            above_low = known[np.minimum(np.searchsorted(known, low, "right"), len(known) - 1)]
            for t in (low + above_low) / 2:
                for above in (True, False):
                    hit = inside & ((x[:, f] > t) == above)
                    p, n = share[hit & bad].sum(), share[hit & ~bad].sum()
                    if p and (value := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = (f, above, float(t)), value
        if best is None:
            break
        rule.append(best)
        inside &= _covers([best], x)
    return rule


def _prune(rule: list, x: np.ndarray, bad: np.ndarray, share: np.ndarray) -> list:
    """The shortest beginning of the rule that does best on unseen documents."""
    def worth(k: int) -> float:
        hit = _covers(rule[:k], x)
        p, n = share[hit & bad].sum(), share[hit & ~bad].sum()
        return (p - n) / (p + n) if p + n else -1.0
    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule
