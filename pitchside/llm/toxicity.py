"""Toxic passages by maximum-scoring segments.

Every word has a score: the log-odds of meeting it in toxic rather than in
clean documents, under a Dirichlet prior taken from all of them, kept where
the evidence is clear. Words are compared whole, in lower case and without
punctuation around them. How often a word occurs counts, since insults rarely
come alone, but whether the evidence is clear is judged by documents. A word that the labelled documents don't settle takes
the score of its longest stem that has one, and a stem has one only if it
tells toxic from clean documents without the help of its most telling word: so
"pathetic" says nothing about "paths", but many insults with one stem tell of
the next. Any other word counts against toxicity as much as such words are rarer in
toxic documents. One scan over a text finds all its maximal segments of positive sum, and
extreme-value statistics say how many segments as high a clean text of that
length would have by chance. Segments that chance doesn't explain are
reported; the highest one decides the text's score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.labelled import logistic, logistic_fit, training_sample
from pitchside.llm.text import saved

# Labelled documents learned from, at most, and words and stems kept, at most.
TRAINING_ROWS = 20_000
MOST_TERMS = 20_000
# Letters of a word's stems, the longest first, and what marks them: no bare word ends in it.
STEM_LETTERS = (8, 7, 6, 5, 4)
STEM_MARK = "*"
# Labelled texts whose terms are added up before they are sent on.
TEXTS_TOGETHER = 50
# Different words whose score is remembered while texts are read.
REMEMBERED = 500_000
# The prior: occurrences shared out as in all documents, and as many more for every
# term alike, so that a term met once or twice stays near 0. Then the least evidence,
# in standard deviations.
PRIOR = 1000.0
PRIOR_EACH = 0.5
LEAST_DEVIATIONS = 2.5
# What a word without a score adds at most, so that segments end somewhere.
OTHER_WORD = -0.001
# Segments of which chance would give a clean text fewer than this are significant.
BY_CHANCE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and marked stems, and of any other word, the decay rate of chance segments, and the curve that turns surprise into a score.

    A word with score 0 is known to be harmless, whatever its stems say.
    """

    terms: dict[str, float]
    other: float
    decay: float
    weights: tuple[float, ...]


def segments(scores: list[tuple[int, float]], length: int, other: float) -> list[tuple[int, int, float]]:
    """All maximal segments of positive sum: (first word, word after the last, sum), from left to right.

    ``scores`` lists the positions and scores of words above 0; each of the
    other words of the ``length`` adds ``other``. Takes time in proportion to
    the number of words listed.
    """
    # First word, word after the last, sum before it, sum up to its end, and the
    # nearest earlier segment with a smaller sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, place = 0.0, 0
    for at, score in scores:
        total += (at - place) * other
        first, low, high = at, total, total + score
        total, place = high, at + 1
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, _, low, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((first, place, low, high, j))
    return [(first, after, high - low) for first, after, low, high, _ in found]


def bare(word: str) -> str:
    """``word`` without the punctuation and symbols around it."""
    if word.isalnum():
        return word
    inner = [i for i, letter in enumerate(word) if unicodedata.category(letter)[0] not in "PSC"]
    return word[inner[0] : inner[-1] + 1] if inner else ""


def stems(word: str) -> list[str]:
    """The marked stems of a bare word, the longest first."""
    return [word[:n] + STEM_MARK for n in STEM_LETTERS if len(word) >= n]


class _Scores(dict[str, float]):
    """Scores of words as they stand in lower-case text, looked up once each; 0 for none."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        term = bare(word)
        self[word] = score = next((self.terms[t] for t in [term, *stems(term)] if t in self.terms), 0.0)
        return score


def _terms(text: str) -> list[dict[str, str | int | None]]:
    """Every bare word and stem of a text with its occurrences, a stem with its word if the text has only one such word."""
    words = Counter(map(bare, text.lower().split()))
    del words[""]
    of_stem = defaultdict(list)
    for word in words:
        for stem in stems(word):
            of_stem[stem].append(word)
    found = [{"term": word, "only": None, "times": times} for word, times in words.items()]
    for stem, same in of_stem.items():
        found.append({"term": stem, "only": same[0] if len(same) == 1 else None, "times": sum(words[w] for w in same)})
    return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean texts with each term, and its occurrences in both, added up over a few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_TOGETHER):
            sums: dict[tuple[str, str | None], list[int]] = defaultdict(lambda: [0] * 4)
            labels, texts = (column.to_pylist() for column in batch.slice(start, TEXTS_TOGETHER).columns)
            for label, text in zip(labels, texts, strict=True):
                side = 0 if label else 1
                for found in _terms(text):
                    both = sums[found["term"], found["only"]]
                    both[side] += 1
                    both[side + 2] += found["times"]
            terms, only = zip(*sums, strict=True) if sums else ((), ())
            numbers = [pa.array(column, pa.int64()) for column in (zip(*sums.values(), strict=True) if sums else [()] * 4)]
            names = ["term", "only", "toxic", "clean", "toxic_times", "clean_times"]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(only, pa.string()), *numbers], names)


def _surprise(text: str | None, scores: _Scores, other: float, decay: float) -> tuple[float, list[tuple[int, int, float]]]:
    """How little chance explains the best segment, as -ln of the number expected, and all significant segments."""
    words = (text or "").lower().split()
    found = segments([(i, score) for i, w in enumerate(words) if (score := scores[w])], len(words), other)
    expected = lambda high: math.log(len(words) + 1) - decay * high
    return (
        -expected(max((s for *_, s in found), default=0.0)),
        [segment for segment in found if expected(segment[2]) < math.log(BY_CHANCE)],
    )


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The rate at which chance segments get rarer with their sum.

    It is the positive root of sum(share * exp(rate * score)) = 1 over the words of clean text.
    """
    low, high = 0.0, 1.0
    rise = lambda rate: float((shares * np.expm1(np.minimum(rate * scores, 700))).sum())
    while rise(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if rise(middle) < 0 else (low, middle)
    return high


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from (doc_id, text) and (doc_id, toxic), 1 for toxic; at most ``rows`` labelled documents.

    Three quarters of them, by hash, give the scores and the rest fit the
    curve. A word or stem counts once a document.
    """
    sample = training_sample(docs, labels, "toxic", rows)
    quarter = F.pmod(F.xxhash64(F.lit("quarter"), "doc_id"), F.lit(4))

    learned = sample.where(quarter > 0)
    sums = ["toxic", "clean", "toxic_times", "clean_times"]
    # What a stem's most telling word says alone is not counted for the stem.
    alone = lambda column: F.coalesce(F.max_by(column, F.when(F.col("only").isNotNull(), F.struct("toxic", "only"))), F.lit(0))
    counts = saved(
        learned.select("label", "text").mapInArrow(_count_terms, f"term string, only string, {', '.join(f'{s} long' for s in sums)}")
        .groupBy("term", "only")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .groupBy("term")
        .agg(*[(F.sum(name) - alone(name)).alias(name) for name in sums])
        .where("toxic + clean > 0")
    )
    is_word = ~F.col("term").endswith(STEM_MARK)
    different = counts.count()

    def log_odds(toxic: str, clean: str) -> tuple[Column, Column]:
        """A term's log-odds under the prior, and the same in standard deviations."""
        words = counts.where(is_word).agg(F.sum(toxic), F.sum(clean)).first()
        toxic_total, clean_total = (float(n or 0) for n in words)
        prior = PRIOR_EACH + PRIOR * (F.col(toxic) + F.col(clean)) / max(1.0, toxic_total + clean_total)
        t, c, whole = F.col(toxic) + prior, F.col(clean) + prior, PRIOR + PRIOR_EACH * different
        odds = F.log(t / (toxic_total + whole)) - F.log(c / (clean_total + whole))
        return odds, odds / F.sqrt(1 / t + 1 / c)

    by_document, by_word = log_odds("toxic", "clean"), log_odds("toxic_times", "clean_times")
    judged = counts.select("term", by_word[0].alias("odds"), by_document[0].alias("document_odds"), by_document[1].alias("deviations"))
    scored = (
        judged.where((F.col("deviations") > LEAST_DEVIATIONS) & (F.col("odds") > 0))
        .orderBy(F.col("deviations").desc(), "term")
        .limit(MOST_TERMS)
        .toPandas()
    )
    terms = dict(zip(scored["term"], scored["odds"].astype(float), strict=True))

    @F.pandas_udf("boolean")
    def has_scored_stem(words: pd.Series) -> pd.Series:
        return words.map(lambda w: any(stem in terms for stem in stems(w))).astype(bool)

    harmless = (
        judged.where(is_word & (F.col("document_odds") <= 0)).where(has_scored_stem("term"))
        .orderBy("deviations", "term").limit(MOST_TERMS).select("term").toPandas()
    )
    terms |= dict.fromkeys(harmless["term"], 0.0)

    @F.pandas_udf("array<struct<score:double,times:long>>")
    def scores_of(texts: pd.Series) -> pd.Series:
        scores = _Scores(terms)
        met = lambda text: Counter(map(scores.__getitem__, text.lower().split()))
        return texts.map(lambda text: [{"score": score, "times": times} for score, times in met(text).items()])

    # How often each score occurs in toxic and in clean texts; 0 stands for all other words.
    met = learned.select("label", F.inline(scores_of("text"))).groupBy("score").agg(
        F.sum(F.col("label") * F.col("times")).alias("toxic"), F.sum((1 - F.col("label")) * F.col("times")).alias("clean")
    ).toPandas()
    plain = met["score"] == 0
    toxic_other, clean_other = ((met[side][plain].sum() + 1) / (met[side].sum() + 1) for side in ("toxic", "clean"))
    other = min(OTHER_WORD, math.log(toxic_other / clean_other))
    decay = _decay(np.where(plain, other, met["score"]).astype(float), (met["clean"] / max(1, met["clean"].sum())).to_numpy(float))

    @F.pandas_udf("double")
    def surprise(texts: pd.Series) -> pd.Series:
        scores = _Scores(terms)
        return texts.map(lambda t: _surprise(t, scores, other, decay)[0]).astype(float)

    known = sample.where(quarter == 0).select("label", surprise("text").alias("surprise")).toPandas()
    weights = logistic_fit(known[["surprise"]].to_numpy(float), known["label"].to_numpy(float))
    return ToxicityModel(terms, other, decay, tuple(weights.tolist()))


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score``, the probability from 0 to 1 that a text is toxic, and its significant ``passages``.

    A passage has its first word, the word after its last, counted from 0, and
    its sum of log-odds. Null counts as empty; an empty text has no passage.
    """
    weights = np.array(model.weights)

    @F.pandas_udf("score double, passages array<struct<first:int,after:int,sum:double>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model.terms)
        for texts in batches:
            found = [_surprise(t, scores, model.other, model.decay) for t in texts]
            yield pd.DataFrame(
                {
                    "score": logistic(np.array([s for s, _ in found], float).reshape(-1, 1), weights),
                    "passages": [[{"first": a, "after": b, "sum": s} for a, b, s in p] for _, p in found],
                }
            )

    return find(text)
