"""Quality measures of documents, and rule lists learned from labels.

The measures are plain column expressions. The rules are a decision list that
is learned by sequential covering: a rule starts without conditions and grows by
the threshold on one measure that gains most (information gained on low-quality
documents times their number), until it is pure or long enough; it is then
pruned on labelled documents that it was not grown on, and kept if it is precise
enough there. The documents it covers are set aside and the next rule is grown.
All counts come from Spark aggregations over the labelled measures; the list
itself is a chain of conditions that Spark evaluates for every document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
WINDOW = 5
MEASURES = (
    "n_words",
    "mean_word_chars",
    "symbols_per_word",
    "marks_per_word",
    "distinct_word_share",
    "duplicate_line_share",
    "repeated_word_share",
)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    A plain column reference may be replaced by its definition, which inside a
    function over an array would be evaluated again for every element.
    """
    return F.transform(F.array(value), use)[0]


def words_in_repeated_windows(words: Column) -> Column:
    """Number of ``words`` that lie in windows of five words which occur twice or more."""

    def in_windows(numbered: Column) -> Column:
        found = F.filter(
            numbered,
            lambda x, i: (x["window"] == F.get(numbered, i + 1)["window"])
            | ((i > 0) & (x["window"] == F.get(numbered, F.greatest(i - 1, F.lit(0)))["window"])),
        )
        covered = F.flatten(F.transform(found, lambda x: F.sequence(x["at"], x["at"] + WINDOW - 1)))
        return F.size(F.array_distinct(covered))

    def in_text(windows: Column) -> Column:
        numbered = F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))
        repeats = F.size(windows) > F.size(F.array_distinct(windows))
        return F.when(repeats, named(F.sort_array(numbered), in_windows)).otherwise(0)

    def windows(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - WINDOW)
        hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(own, i + n) for n in range(WINDOW))))
        return F.when(F.size(own) > WINDOW, named(hashed, in_text)).otherwise(0)

    return named(words, windows).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts and the shares made from them.

    Words are runs without ASCII white space. Columns with the names of the
    measures are replaced. A null or empty text has no words and 0 everywhere.

    * ``n_words``, ``word_chars``: words and their code points
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in windows of five that occur twice or more
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = docs.drop(*MEASURES, "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    columns = kept.columns

    def chars(unwanted: str) -> Column:
        return F.length(F.regexp_replace(text, unwanted, "")).cast("long")

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    table = (
        kept.withColumn("_words", F.array_remove(F.split(text, f"[{SPACE}]+", -1), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", chars(f"[{SPACE}]+"))
        .withColumn("n_symbols", chars(r"[^#*$%&|<>]+"))
        .withColumn("_marks", chars(r"[\p{L}\p{N}\s]+"))
        .withColumn("_distinct", F.size(F.array_distinct("_words")))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", words_in_repeated_windows(F.col("_words")))
    )
    words = F.greatest("n_words", F.lit(1))
    return table.select(
        *columns,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_marks") / words).alias("marks_per_word"),
        (F.col("_distinct") / words).alias("distinct_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
    )


def fails_base_rules() -> Column:
    """Too short to judge (under ten words), or more than a fifth of the words repeated in windows."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


@dataclass(frozen=True)
class Condition:
    """``measure`` at or above (or below) a threshold."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.above else value < self.threshold


def covered_by(rule: tuple[Condition, ...]) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def learn_rejections(
    labelled: DataFrame, cuts: int = 24, max_rules: int = 12, max_conditions: int = 3, precision: float = 0.9
) -> list[tuple[Condition, ...]]:
    """An ordered list of rules that pick low-quality documents.

    ``labelled`` has the measures and ``quality`` (1 good, 0 low; other values
    are left out). Two thirds of the rows grow rules, the rest prunes and tests
    them. ``cuts`` thresholds are tried for each measure. Without labels of both
    kinds the list is empty.
    """
    rows = labelled.where("quality in (0, 1)").select(
        "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"), *MEASURES
    )
    rows = stored(rows, "labelled-measures")
    low = rows.where("quality = 0")
    steps = [i / cuts for i in range(1, cuts)]
    # Thresholds split the low-quality documents and all documents evenly.
    quantiles = [F.percentile_approx(m, steps, 1000).alias(m) for m in MEASURES]
    found = [table.agg(*quantiles).first() for table in (low, rows)]
    thresholds = {m: sorted({float(x) for row in found for x in row[m] or ()}) for m in MEASURES}
    if not all(thresholds.values()):
        return []

    def counts(left: Column, grows: bool) -> dict[tuple[str, bool, float], tuple[int, int]]:
        """Low and good documents that each further condition would cover."""
        bins = [
            F.struct(
                F.lit(m).alias("measure"),
                F.expr(f"cast({' + '.join(f'int({m} >= {t!r}D)' for t in thresholds[m])} as int)").alias("passed"),
            )
            for m in MEASURES
        ]
        table = (
            rows.where(left & (F.col("grows") == grows))
            .select("quality", F.explode(F.array(*bins)).alias("bin"))
            .groupBy("bin.measure", "bin.passed")
            .agg(F.sum(1 - F.col("quality")).alias("low"), F.sum("quality").alias("good"))
            .collect()
        )
        out = {}
        for m in MEASURES:
            own = [(r["passed"], r["low"], r["good"]) for r in table if r["measure"] == m]
            for i, threshold in enumerate(thresholds[m]):
                for above in (True, False):
                    side = [(a, b) for passed, a, b in own if (passed > i) == above]
                    out[m, above, threshold] = (sum(a for a, _ in side), sum(b for _, b in side))
        return out

    def tested(rule: tuple[Condition, ...], left: Column) -> tuple[int, int]:
        row = (
            rows.where(left & covered_by(rule) & ~F.col("grows"))
            .agg(F.sum(1 - F.col("quality")).alias("low"), F.sum("quality").alias("good"))
            .first()
        )
        return row["low"] or 0, row["good"] or 0

    def purity(low: int, good: int) -> float:
        return (low + 0.5) / (low + good + 1)

    rules: list[tuple[Condition, ...]] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        rule: tuple[Condition, ...] = ()
        before = None
        while len(rule) < max_conditions:
            options = counts(left & covered_by(rule), True)
            if before is None:
                m = MEASURES[0], True, thresholds[MEASURES[0]][0]
                before = tuple(map(sum, zip(options[m], options[(m[0], False, m[2])], strict=True)))
            gain, best = max(
                (a * (math.log2(purity(a, b)) - math.log2(purity(*before))), key) for key, (a, b) in options.items()
            )
            if gain <= 1e-9:
                break
            rule = (*rule, Condition(*best))
            before = options[best]
            if before[1] == 0:
                break
        if not rule:
            break
        # Drop last conditions while that does not make the rule worse on unseen documents.
        shorter = [(rule[:n], *tested(rule[:n], left)) for n in range(1, len(rule) + 1)]
        rule, a, b = max(shorter, key=lambda x: (round(purity(x[1], x[2]), 3), -len(x[0])))
        if a == 0 or a < precision * (a + b):
            break
        rules.append(rule)
        left = left & ~covered_by(rule)
    return rules


def verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """Whether a document is kept: false at the first rule that covers it, else true."""
    chain = None
    for rule in rules:
        chain = F.when(covered_by(rule), False) if chain is None else chain.when(covered_by(rule), False)
    return F.lit(True) if chain is None else chain.otherwise(True)


def judged_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``.

    Rules are learned from at most ``max_labelled`` labelled documents, chosen
    by a hash of their id. Documents that fail the base rules are not kept;
    others follow the learned list. Without labels only the base rules count.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    own = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rules = learn_rejections(with_measures(own).where(~fails_base_rules()))
    measured = with_measures(docs.drop("base_failed", "kept"))
    return measured.withColumn("base_failed", fails_base_rules()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)
    )
