"""Text quality rules learned from labels, as one readable Spark expression.

Sequential covering: a rule starts without conditions and grows, one threshold at a time,
by what separates bad from good labelled documents best. Conditions that don't help on
documents kept aside are pruned again. What a rule covers leaves, and the next rule is
learned from the rest. The rules, in order, become a chain of `when` conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.storage import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words of a repeat
FEATURES = ("symbol_share", "upper_share", "shout_share", "repeat_share", "distinct_share", "duplicate_line_share", "word_length")
THRESHOLDS = 32  # tried for each feature, at even shares of the labelled documents
MAX_RULES, MAX_CONDITIONS = 12, 4
LEAST_PRECISION, LEAST_COVERED = 0.9, 5  # of a rule on the documents kept aside, and on those it grew on


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) as doc_id, counts of words, symbols and repeats, and FEATURES.

    Null and blank texts have zero counts and features of 0. Repeated rows stay.
    """
    blank = F.lit(" \t\n\x0b\x0c\r")
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", F.btrim(text, blank).alias("text"), text.alias("whole"))  # lines are compared with their blanks
    df = df.select("doc_id", "text", F.when(F.col("text") == "", F.array().cast("array<string>"))
                   .otherwise(F.split("text", SPACE)).alias("words"), F.filter(F.split("whole", "\n"), lambda x: F.btrim(x, blank) != "").alias("lines"))
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    count = lambda pattern: (F.size(F.split("text", pattern, -1)) - 1).cast("long")
    windows = F.when(F.size("words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(WINDOW)])))
    df = df.select("doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                   count(SYMBOLS).alias("n_symbols"), count("[A-Z]").alias("upper"), count("!").alias("shouts"), F.size("lines").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.size(F.array_distinct("words")).alias("n_distinct"), windows.alias("w"))
    # The positions of windows that occur again: neighbours among the sorted ones.
    some = F.size(F.array_distinct("w")) < F.size("w")
    df = df.withColumn("w", F.when(some, F.sort_array(F.transform("w", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    again = F.filter(F.transform("w", lambda s, k: F.when(
        (s["x"] == F.get("w", k - 1)["x"]) | (s["x"] == F.get("w", k + 1)["x"]), s["i"])), lambda i: i.isNotNull())
    df = df.withColumn("w", F.when(F.col("w").isNotNull(), F.sort_array(again)))
    covered = F.aggregate(F.transform("w", lambda i, k: F.least(F.coalesce(F.get("w", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0), lambda a, b: a + b)
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    chars, words = F.col("word_chars"), F.col("n_words")
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     share(F.col("n_symbols"), chars).alias("symbol_share"), share(F.col("upper"), chars).alias("upper_share"),
                     share(F.col("shouts"), chars).alias("shout_share"), share(F.col("n_repeat_words"), words).alias("repeat_share"),
                     share(F.col("n_distinct"), words).alias("distinct_share"),
                     share(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_share"), share(chars, words).alias("word_length"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # the feature is over the threshold, else at most it
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    found = F.lit(True)
    for c in rule:
        found = found & c.column()
    return found


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for bad documents, in order, from `labelled`: doc_id, FEATURES and `good` (boolean).

    Two thirds of the documents, by a hash of doc_id, grow a rule; the rest prunes it. Rows
    with a null label are left out; without good or bad ones there are no rules.
    """
    rest = labelled.where("good is not null").withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    points = [i / THRESHOLDS for i in range(THRESHOLDS + 1)]
    cuts = rest.agg(*[F.percentile_approx(f, points, 10_000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
    cuts = {f: [(a + b) / 2 for a, b in zip(x, x[1:])] for f, x in cuts.items()}  # half-way, as far from either side
    step = lambda f: F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda c: F.col(f) > c)) if cuts[f] else F.lit(0)
    rest = written(rest.select("grow", "good", *FEATURES, *[step(f).alias(f"at_{f}") for f in FEATURES]), "labelled")
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _prune(rest, _grow(rest.where("grow"), cuts))
        if not rule:
            break
        rules.append(rule)
        rest = rest.where(~_holds(rule))
    return rules


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Conditions by the largest gain of information on bad documents, until no good one is covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        steps = rows.where(_holds(rule)).groupingSets([[F.col(f"at_{f}")] for f in FEATURES], *[F.col(f"at_{f}") for f in FEATURES])
        counts = steps.agg(F.sum((~F.col("good")).cast("long")).alias("bad"), F.count("*").alias("n"), F.grouping_id().alias("set")).collect()
        every = (1 << len(FEATURES)) - 1
        best, gain = None, 0.0
        for k, f in enumerate(FEATURES):
            own = [(r[f"at_{f}"], r["bad"], r["n"]) for r in counts if r["set"] == every - (1 << (len(FEATURES) - 1 - k))]
            bad, n = sum(x[1] for x in own), sum(x[2] for x in own)
            if not bad or bad == n:
                return rule if bad else ()
            for i, cut in enumerate(cuts[f]):
                over = [x for x in own if x[0] > i]
                p, m = sum(x[1] for x in over), sum(x[2] for x in over)
                for above, p, m in ((True, p, m), (False, bad - p, n - m)):
                    if p >= LEAST_COVERED and (won := p * (math.log2(p / m) - math.log2(bad / n))) > gain:
                        best, gain = Condition(f, above, cut), won
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The start of `rule` that tells bad from good best on the rows kept aside; none if it isn't precise enough."""
    if not rule:
        return ()
    kept = rows.where("not grow")
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    found = kept.agg(*[F.count_if(_holds(r) & (F.col("good") == good)).alias(f"{good}_{k}") for k, r in enumerate(starts) for good in (False, True)]).first()
    scored = [((found[f"False_{k}"] - found[f"True_{k}"]) / max(1, found[f"False_{k}"] + found[f"True_{k}"]), -k) for k in range(len(starts))]
    value, k = max(scored)
    return starts[-k] if (value + 1) / 2 >= LEAST_PRECISION else ()


def verdict(rules: list[Rule]) -> Column:
    """False where a rule holds, asked in order, else true."""
    found = F
    for rule in rules:
        found = found.when(_holds(rule), False)
    return found.otherwise(True) if rules else F.lit(True)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text_statistics of `docs` plus base_failed and kept.

    A document fails the base rules with under 10 words, or if over a fifth of its words
    stand in repeated five-word windows. Others are kept unless a learned rule holds.
    `labels` has doc_id and quality (1 good, 0 bad). Each row gets a row of its own.
    """
    found = written(text_statistics(docs), "statistics")
    told = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rules = learn_rules(found.where(~failed).join(told, "doc_id"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
