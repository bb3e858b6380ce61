"""Text quality by compression.

Two zstandard dictionaries are filled with text labelled good and text
labelled bad. A text is compressed with each: one that reads like good text
gets smaller with the good dictionary. The difference of the two sizes,
divided by the larger, is turned into a probability by a logistic curve fitted
on labelled documents that filled neither dictionary. The curve also sees how
far the text shrinks at all, which a difference can't show for text that
repeats itself.

Texts are compressed in pieces: a long text would otherwise be its own
dictionary, and the difference would vanish.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.labelled import logistic, logistic_fit, training_sample

# Labelled documents learned from, at most.
TRAINING_ROWS = 12_000
PIECE_BYTES = 512
DICTIONARY_BYTES = 256 << 10
LEVEL = 6


@dataclass(frozen=True)
class QualityModel:
    """A dictionary of good and of bad text, and the curve that turns sizes into a score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(sample or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _measured(texts: pd.Series, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: size difference over the larger size, compressed share of the text, 1 / sqrt(bytes)."""
    rows = []
    for text in texts:
        pieces = _pieces(text or "")
        size = sum(map(len, pieces))
        with_good = sum(len(good.compress(p)) for p in pieces)
        with_bad = sum(len(bad.compress(p)) for p in pieces)
        rows.append(((with_bad - with_good) / max(with_bad, with_good), with_good / size, size**-0.5) if size else (0.0, 1.0, 1.0))
    return np.array(rows, float).reshape(-1, 3)


def _sizes(good: bytes, bad: bytes, weights: tuple[float, ...] | None):
    """A function over batches of texts: their measures, or their scores where ``weights`` are given."""

    def over(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressor(good), _compressor(bad)
        for texts in batches:
            rows = _measured(texts, *compressors)
            yield pd.Series(logistic(rows, np.array(weights)) if weights else list(rows))

    return over


def _dictionary(sample: DataFrame, label: int) -> bytes:
    """Pieces drawn by hash from the texts with ``label``, as many as fit; one line of pieces reaches the driver."""

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(_pieces)

    pieces = sample.where(F.col("label") == label).select(F.explode(cut("text")).alias("piece"))
    rows = pieces.orderBy(F.xxhash64("piece"), "piece").limit(DICTIONARY_BYTES // PIECE_BYTES).collect()
    return b"".join(bytes(r["piece"]) for r in rows)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns from (doc_id, text) and (doc_id, quality), 1 for good; at most ``rows`` labelled documents.

    Half of them, by hash, fill the dictionaries and the other half fit the curve.
    """
    sample = training_sample(docs, labels, "quality", rows)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    good, bad = (_dictionary(sample.where(half == 0), label) for label in (1, 0))
    measure = F.pandas_udf(_sizes(good, bad, None), "array<double>")
    known = sample.where(half == 1).select("label", measure("text").alias("measures")).toPandas()
    measures = np.array(known["measures"].tolist(), float).reshape(-1, 3)
    weights = logistic_fit(measures, known["label"].to_numpy(float))
    return QualityModel(good, bad, tuple(weights.tolist()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a text is good. Null counts as empty; an empty text gets the curve's value there."""
    return F.pandas_udf(_sizes(model.good, model.bad, model.weights), "double")(text)
