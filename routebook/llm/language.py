"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.llm.arrays import RaggedArray, slice_batches
from routebook.llm.frames import compute_arrow_columns, text_column
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, familiar double"
_SLICE_SIZE = 2**18
_SPACE = ord(" ")


@dataclass(frozen=True)
class NGrams:
    """Feature hasher that maps character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Letters are lower-cased, and each run of characters other than letters and marks is collapsed to one space.
    """

    longest: int = 3
    bits: int = 18

    @property
    def buckets(self) -> int:
        """The number of buckets. Also the sentinel index for n-grams that extend past the end of a text."""
        return 2**self.bits

    def of(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield sparse matrices with one row of bucket indices per text, together covering each n-gram once."""
        chars = _normalize_to_code_points(texts)
        for start in range(0, len(chars.values), _SLICE_SIZE):
            size = min(_SLICE_SIZE, len(chars.values) - start)
            codes = np.pad(
                chars.values[start : start + size + self.longest], (0, self.longest)
            )
            ends = chars.offsets[1:] - start
            hashes = np.zeros(size, np.uint32)
            past_end = np.zeros(0, int)
            for shift in range(self.longest):
                hashes = (
                    (hashes ^ (hashes >> 15)) + codes[shift : shift + size]
                ) * np.uint32(0x9E3779B1)
                buckets = (hashes >> (32 - self.bits)).astype(np.intp)
                buckets[past_end[(past_end >= 0) & (past_end < size)]] = self.buckets
                past_end = np.append(past_end, ends - shift - 1)
                yield RaggedArray(buckets, np.clip(chars.offsets - start, 0, size))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of per-bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NGrams


def train_language_model(
    docs: DataFrame,
    *,
    ngrams: NGrams = NGrams(),
    smoothing: float = 0.1,
    max_languages: int = 200,
) -> LanguageModel:
    """Train a model on n-gram counts from the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Languages whose texts contain no letters are dropped, and empty input yields
    a model with no languages. Counts are pre-aggregated per task, and at most one value per language and
    bucket is collected to the driver. More than ``max_languages`` labels raises ``ValueError``, which bounds
    the model size: 1 MB per language with the default features.
    """
    labelled = docs.select(text_column(), F.col("lang").cast("string")).where(
        F.col("lang").isNotNull()
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    count_fn = partial(_count_ngrams, languages=list(doc_counts), ngrams=ngrams)
    cell_counts = (
        labelled.mapInArrow(count_fn, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), ngrams.buckets + 1), np.float32)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()

    has_ngrams = counts.any(axis=1)
    counts = counts[has_ngrams]
    class_counts = np.array(list(doc_counts.values()))[has_ngrams]
    # Buckets unseen in training keep a weight of 0, so they do not favour any language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    counts[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    languages = [name for name, is_learned in zip(doc_counts, has_ngrams) if is_learned]
    return LanguageModel(
        languages, np.log(class_counts / class_counts.sum()), counts, ngrams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of each full ``text``, and its probability ``score``.

    The score is normalised over the trained languages only, so it can be high for text in an unknown language.
    Use ``familiar`` to detect this: it is the fraction of the text's n-grams that are more likely under the
    predicted language than under a uniform distribution.

    Reads only the text column and requires no shuffle. Ties are broken by language name. Null texts and texts
    without letters get ``und`` with both metrics set to 0, as do all texts if the model has no languages.
    All rows, including duplicates, and all other columns are preserved. Empty input yields empty output.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    score_fn = partial(
        _score_batch,
        languages=model.languages,
        priors=model.log_priors,
        weights=weights,
        ngrams=model.ngrams,
    )
    return docs.withColumns(
        compute_arrow_columns(
            score_fn, [text_column()], _PREDICTION_SCHEMA, _SLICE_SIZE
        )
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    min_familiar: float = 0.3,
) -> DataFrame:
    """Return the input rows whose language is identified with at least ``min_score`` and ``min_familiar``.

    Unigrams make up a third of the default n-grams, so ``min_familiar`` rejects text in an unseen script
    but does not reject text for unusual vocabulary alone.
    """
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("score") >= min_score) & (F.col("familiar") >= min_familiar)
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    ).select("row.*")


def _normalize_to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text's lower-cased words, separated and padded by single spaces."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, separator)
    codes = np.frombuffer(
        str(RaggedArray.of_bytes(padded).values, "utf-8").encode("utf-32-le"), np.uint32
    )
    char_map = np.full(int(codes.max(initial=127)) + 1, _SPACE, np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in "LM":
            char_map[code] = ord(chr(code).lower()[0])
    chars = RaggedArray.of_lengths(
        char_map.take(codes), pc.utf8_length(padded).to_numpy()
    )
    keep = chars.values != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[chars.offsets[:-1]] = True
    return chars.where(keep)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array(
        [any(map(str.isalpha, text)) for text in texts.to_numpy(zero_copy_only=False)],
        bool,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], ngrams: NGrams
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), ngrams.buckets + 1), np.int64)
    for batch in slice_batches(batches, "text", _SLICE_SIZE):
        batch = batch.filter(_has_letter(batch["text"]))
        row_offsets = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.intp)
            * counts.shape[1]
        )
        for buckets in ngrams.of(batch["text"]):
            np.add.at(
                counts.reshape(-1),
                buckets.values + np.repeat(row_offsets, buckets.lengths),
                1,
            )
    counts[:, ngrams.buckets] = 0
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})


def _score_batch(
    batch: pa.RecordBatch,
    languages: list[str],
    priors: np.ndarray,
    weights: Broadcast,
    ngrams: NGrams,
) -> list[pa.Array]:
    if not languages:
        return [pa.repeat(value, len(batch)) for value in (UNDETERMINED, 0.0, 0.0)]
    log_likelihood, familiar_counts = np.zeros((2, len(batch), len(languages)))
    ngram_counts = np.zeros(len(batch))
    log_uniform = np.float32(-np.log(ngrams.buckets))
    for buckets in ngrams.of(batch["text"]):
        rows = np.flatnonzero(buckets.lengths)
        starts = buckets.offsets[rows]
        ngram_counts[rows] += np.add.reduceat(
            buckets.values < ngrams.buckets, starts, dtype=np.int32
        )
        for lang_idx, lang_weights in enumerate(weights.value):
            terms = lang_weights.take(buckets.values, mode="wrap")
            log_likelihood[rows, lang_idx] += np.add.reduceat(
                terms, starts, dtype=np.float64
            )
            familiar_counts[rows, lang_idx] += np.add.reduceat(
                (log_uniform < terms) & (terms < 0), starts, dtype=np.int32
            )

    # Each n-gram length covers the whole text, so average over lengths to avoid an overconfident posterior.
    log_joint = log_likelihood / ngrams.longest + priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = _has_letter(batch["text"])
    best = log_joint.argmax(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, best, len(languages))
    )
    return [
        labels,
        pa.array(posterior * has_letter),
        pa.array(
            familiar_counts[np.arange(len(batch)), best] / ngram_counts * has_letter
        ),
    ]
