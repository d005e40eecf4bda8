"""Score documents for toxicity with a lexicon learned from labels.

Terms and word beginnings that are far more frequent in documents labelled toxic
form the lexicon. Every word of a text is matched against it with small spelling
errors allowed: a Levenshtein automaton of the word walks the lexicon's trie,
and branches that the automaton cannot follow are left at once. A match counts
by its context: inside quotation marks it is kept apart from plain abuse, and
other matches within a few words strengthen it. A logistic model weighs these
sums; it is fitted on labelled documents like the lexicon.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

TOKENS = re.compile(r"[^\W\d_]+|[\"“”„«»\n]")
STEMS = (4, 5, 6)
CONTEXT = 6
CACHED_WORDS = 300_000


class Lexicon:
    """Weighted terms (``idea``) and word beginnings (``ide*``), searched with spelling errors allowed."""

    def __init__(self, weights: dict[str, float]):
        self.stems = {term[:-1]: weight for term, weight in weights.items() if term.endswith("*")}
        self.terms = {term: weight for term, weight in weights.items() if not term.endswith("*")}
        self.trie: dict = {}
        for term, weight in self.terms.items():
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = weight
        # With one error allowed, one half of a term stays as it is.
        long = [t for t in self.terms if self.errors(t)]
        self.heads = {t[: len(t) // 2] for t in long}
        self.tails = {t[len(t) // 2 :] for t in long}
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_sizes = sorted({len(t) for t in self.tails})
        self.match = lru_cache(CACHED_WORDS)(self._match)

    @staticmethod
    def errors(word: str) -> int:
        """Spelling errors allowed in a word: none in short ones, where they make other words."""
        return int(len(word) >= 5)

    def _match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the best entry for ``word`` and whether it is misspelt, or None."""
        found = [(self.terms[word], False)] if word in self.terms else []
        found += [(self.stems[word[:n]], False) for n in STEMS if word[:n] in self.stems]
        if not found and len(word) >= 4:
            near = any(word[:n] in self.heads for n in self.head_sizes) or any(
                word[-n:] in self.tails for n in self.tail_sizes
            )
            found = [(weight, True) for weight in self.misspelt(word)] if near else []
        return max(found, default=None)

    def misspelt(self, word: str) -> Iterator[float]:
        """Weights of the terms one insertion, deletion or substitution away from ``word``.

        Bit i of an automaton state says that i letters of the word are used up;
        there is one state without errors and one with one error.
        """
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        end = 1 << len(word)
        branches = [(self.trie, 1, 2, 0)]
        while branches:
            node, exact, wrong, depth = branches.pop()
            if depth >= 5 and "" in node and (exact | wrong) & end:
                yield node[""]
            for letter, below in node.items():
                if letter:
                    same = places.get(letter, 0)
                    next_exact = (exact & same) << 1
                    # An error: the word lacks this letter, has another one, or has one too many.
                    next_wrong = (wrong & same) << 1 | exact | exact << 1 | next_exact << 1
                    next_wrong &= end * 2 - 1
                    if next_exact | next_wrong:
                        branches.append((below, next_exact, next_wrong, depth + 1))

    def features(self, text: str) -> list[float]:
        """Sums over matches: plain, misspelt, quoted, strengthened by context, and the share of words."""
        plain = misspelt = quoted = joint = 0.0
        words = matched = 0
        last = -CONTEXT - 1
        inside = False
        match = self.match
        for token in TOKENS.findall(text.lower()):
            if len(token) == 1 and not token.isalpha():
                inside = token != "\n" and not inside
                continue
            words += 1
            hit = match(token)
            if hit is None:
                continue
            weight, wrong = hit
            matched += 1
            if inside:
                quoted += weight
            elif wrong:
                misspelt += weight
            else:
                plain += weight
            if words - last <= CONTEXT and not inside:
                joint += weight
            last = words
        sums = [math.log1p(x) for x in (plain, misspelt, quoted, joint)]
        return [*sums, math.log1p(100 * matched / max(1, words))]


def is_held_out(key: Column) -> Column:
    """One document in five, by a checksum of its id as text; nothing is learned from these."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def learn_lexicon(labelled: DataFrame, max_terms: int) -> dict[str, float]:
    """The strongest terms and word beginnings of ``labelled`` (text, toxic), with their weights.

    A term counts if chance would hardly bring it together with the label so
    often, given how many terms are tried.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,40}"), F.lit(0)))

    def beginnings(size: int) -> Column:
        longer = F.filter(words, lambda word: F.length(word) > size)
        return F.transform(longer, lambda word: F.concat(F.substring(word, 1, size), F.lit("*")))

    forms = F.array_distinct(F.concat(words, *map(beginnings, STEMS)))
    terms = labelled.select("toxic", F.explode(forms).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).where("bad >= 3")
    totals = labelled.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    if not totals["bad"] or totals["bad"] == totals["all"]:
        return {}
    base = totals["bad"] / totals["all"]
    share = F.least(F.col("bad") / F.col("all"), F.lit(1 - 1e-9))
    surprise = F.col("all") * (share * F.log(share / base) + (1 - share) * F.log((1 - share) / (1 - base)))
    weight = F.log((F.col("bad") + 0.5) / (F.col("all") - F.col("bad") + 0.5) * (1 - base) / base)
    chosen = (
        counts.select("term", weight.alias("weight"), surprise.alias("surprise"))
        .where((F.col("weight") > 2) & (F.col("surprise") > 16))
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
    )
    return {r["term"]: r["weight"] for r in chosen.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with the lexicon's ``features`` in place of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    place = docs.columns.index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(shared.value)
        for batch in batches:
            rows = [own.features(text.as_py() or "") for text in batch.column(place)]
            columns = [pa.array(rows, pa.list_(pa.float64())) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["features" if c == "text" else c for c in docs.columns]
    types = ["array<double>" if c == "text" else kind for c, kind in docs.dtypes]
    return docs.mapInArrow(measure, ", ".join(f"`{n}` {t}" for n, t in zip(names, types, strict=True)))


def toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_terms: int = 3_000) -> DataFrame:
    """Toxicity of each document: (doc_id, held_out, score).

    ``labels`` has ``toxic`` (0 or 1) for some documents. The lexicon and the
    model are learned from at most ``max_labelled`` of them, chosen by a hash of
    the id, and never from held-out ones. Only the text enters a score, from 0 to
    1. Null and empty texts score like texts without any match. Without labels
    of both kinds every document scores the share of toxic labels, or 0.
    """
    rows = docs.select("doc_id", "text")
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    known = known.where(~is_held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = stored(rows.join(F.broadcast(known), "doc_id"), "labelled-documents")
    lexicon = learn_lexicon(labelled, max_terms)
    scored = with_features(rows, lexicon)
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    score = F.lit(float(share))
    if 0 < share < 1:
        training = stored(with_features(labelled, lexicon), "toxicity-features")
        training = training.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50).fit(training)
        total = F.lit(float(model.intercept))
        for i, coefficient in enumerate(model.coefficients):
            total = total + F.col("features")[i] * float(coefficient)
        score = 1 / (1 + F.exp(-total))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
