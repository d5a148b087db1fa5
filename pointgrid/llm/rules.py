"""Quality rules: text statistics and a learned decision list over them, all in built-in Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a decision list is learned from, picked by a hash of the key.
TRAINING_ROWS = 12_000
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Up to this many different repeated windows are looked for one by one, which is faster than the sort for more.
FEW_WINDOWS = 24
#: What conditions of the rules may test.
MEASURES = ("word_length", "symbol_share", "capital_share", "repeated_line_share", "repeated_word_share", "distinct_word_share")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of every whole text (long) and the MEASURES made from them; a null text counts as empty.

    n_words: runs without ASCII white space; word_chars: their characters; n_symbols: characters of SYMBOLS;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words inside three-word windows that
    occur at least twice in the text. Columns of the same names in the input are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *MEASURES)
    kept = [c for c in documents.columns if c.lower() not in new]
    columns = [f"`{c}`" for c in kept]
    plain = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(F.col("__text"), F.lit(WHITE_SPACE))
    rows = documents.select(*columns, plain.alias("__text"))
    lines = F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    rows = rows.select(
        *columns,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+")).alias("__words"),
        lines.alias("__lines"),
        _without(F.col("__text"), WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length("__text") - _without(F.col("__text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("__text") - _without(F.col("__text"), CAPITALS)).alias("__capitals"),
    )
    words, count = F.col("__words"), F.size("__words")
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.when(count >= 3, F.transform(F.sequence(F.lit(0), count - 3), window)).otherwise(F.array().cast("array<long>"))
    counts = [count.cast("long").alias("n_words"), "word_chars", "n_symbols", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines")]
    rows = rows.select(*columns, *counts, "__capitals", F.size("__lines").alias("__n_lines"), F.size(F.array_distinct(words)).alias("__distinct"), windows.alias("__windows"))
    # Equal windows lie side by side once sorted.
    rows = rows.withColumn("__sorted", F.sort_array("__windows"))
    again = F.filter("__sorted", lambda h, i: h == F.get("__sorted", i - 1))
    rows = rows.withColumn("__again", F.array_distinct(again)).drop("__sorted")
    few = F.filter(F.sequence(F.lit(0), F.size("__windows") - 1), lambda i: F.array_contains("__again", F.get("__windows", i)))
    rows = rows.withColumn("__pairs", F.when(F.size("__again") > FEW_WINDOWS, F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda p, i: (p.h == F.get("__pairs", i + 1).h) | (p.h == F.get("__pairs", i - 1).h)
    many = F.sort_array(F.transform(F.filter("__pairs", beside), lambda p: p.i))
    none = F.array().cast("array<int>")
    rows = rows.withColumn("__places", F.when(F.size("__again") == 0, none).when(F.col("__pairs").isNull(), few).otherwise(many)).drop("__pairs", "__again", "__windows")
    # Windows that overlap share words: each adds three words, or as many as lie before the next one.
    adds = F.transform("__places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("__places", i + 1), p + 3) - p))
    rows = rows.withColumn("n_repeat_words", F.aggregate(adds, F.lit(0).cast("long"), lambda a, b: a + b))
    at_least_1 = lambda c: F.greatest(F.col(c), F.lit(1))
    measures = {
        "word_length": F.col("word_chars") / at_least_1("n_words"),
        "symbol_share": F.col("n_symbols") / at_least_1("word_chars"),
        "capital_share": F.col("__capitals") / at_least_1("word_chars"),
        "repeated_line_share": F.col("n_dup_lines") / at_least_1("__n_lines"),
        "repeated_word_share": F.col("n_repeat_words") / at_least_1("n_words"),
        "distinct_word_share": F.col("__distinct") / at_least_1("n_words"),
    }
    return rows.select(*columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(c.alias(n) for n, c in measures.items()))


@dataclass(frozen=True)
class Condition:
    """measure >= bound, or measure <= bound."""

    measure: str
    above: bool
    bound: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] >= self.bound if self.above else values[self.measure] <= self.bound

    def column(self) -> Column:
        return F.col(self.measure) >= self.bound if self.above else F.col(self.measure) <= self.bound

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<='} {self.bound:.4g}"


def _covered(rule: list[Condition], values: dict[str, np.ndarray], count: int) -> np.ndarray:
    out = np.ones(count, bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_conditions: int = 3) -> list[list[Condition]]:
    """Sequential covering: rules that pick out bad rows, each learned on what the earlier ones leave.

    A rule grows by the threshold with the greatest information gain on two thirds of the rows, and is pruned from its end
    as long as that doesn't make it worse on the other third. Learning stops at the first rule that isn't precise.
    """
    rules: list[list[Condition]] = []
    left = np.arange(len(bad))
    while bad[left].sum() >= max(2, 0.002 * len(bad)):
        part = {m: v[left] for m, v in values.items()}
        truth, fold = bad[left], np.arange(len(left)) % 3 > 0
        rule, inside = [], fold.copy()
        while len(rule) < most_conditions and truth[inside].mean() < 1:
            best, before = (0.0, None), np.log2(max(truth[inside].mean(), 1e-9))
            for measure, column in part.items():
                for bound in np.unique(np.quantile(column[inside & truth], np.linspace(0, 1, 21))):
                    for above in (True, False):
                        held = inside & Condition(measure, above, bound).holds(part)
                        hits = truth[held].sum()
                        gain = hits * (np.log2(hits / held.sum()) - before) if hits else 0
                        if gain > best[0]:
                            best = gain, Condition(measure, above, float(bound))
            if best[1] is None:
                break
            rule.append(best[1])
            inside &= best[1].holds(part)
        worth = lambda r: (lambda c: (2 * truth[c & ~fold].sum() - (c & ~fold).sum()) / max((c & ~fold).sum(), 1))(_covered(r, part, len(left)))
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covered(rule, part, len(left))
        if not rule or not covered.any() or truth[covered].mean() < least_precision:
            break
        rules.append(rule)
        left = left[~covered]
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, quality: str = "quality", key: str = "doc_id", text: str = "text") -> list[list[Condition]]:
    """Learns a decision list from the statistics of at most TRAINING_ROWS labelled documents (`quality`: 0 is bad)."""
    known = labels.select(key, quality).dropna().dropDuplicates([key])
    sample = known.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(TRAINING_ROWS)
    texts = documents.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key)
    rows = text_statistics(texts).select(*MEASURES, F.col(quality) <= 0).collect()
    table = np.array(rows, float).reshape(len(rows), len(MEASURES) + 1)
    return learn_rules(dict(zip(MEASURES, table.T)), table[:, -1] > 0)


def rule_verdict(rules: list[list[Condition]]) -> Column:
    """The first rule that holds, as text, in one conditional expression; null if none does."""
    out = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        name = F.lit(" and ".join(map(str, rule)))
        out = F.when(test, name) if out is None else out.when(test, name)
    return F.lit(None).cast("string") if out is None else out


def apply_rules(documents: DataFrame, rules: list[list[Condition]], text: str = "text") -> DataFrame:
    """Adds the statistics, base_failed (under 50 words, or over half of them repeated), rejected_by and kept."""
    documents = documents.select(*[f"`{c}`" for c in documents.columns if c.lower() not in ("base_failed", "rejected_by", "kept")])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = text_statistics(documents, text).withColumns({"base_failed": failed, "rejected_by": rule_verdict(rules)})
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
