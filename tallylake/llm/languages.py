"""Span-level language identification.

A word's script determines its candidate languages, and each candidate scores it by its character
n-grams. Viterbi decoding then finds the label sequence with the highest total score, with a penalty
for each language switch. As a result, a foreign sentence gets its own span but a loanword does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.blocks import (
    lengths_to_offsets,
    places,
    split_words,
    iter_text_blocks,
    texts_to_utf8,
    hash_windows,
    find_word_starts,
)
from tallylake.llm.columns import OperatorInput, valid_text
from tallylake.llm.sampling import hash_sample
from tallylake.llm.scripts import SCRIPTS, get_script_indices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 16
SMOOTHING = 0.1
# A language is a candidate for a script if more than this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_LOG_PROB = -1e4
# Extracting word features uses roughly 40 times the block size in memory.
_BLOCK_BYTES = 2 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


class _WordFeatures:
    """Letter count, dominant script and hashed character n-grams for each distinct word."""

    def __init__(self, words: pa.Array):
        lowered = pc.utf8_lower(words)
        padded = "".join(f" {word} " for word in lowered.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self._word = places(pc.utf8_length(lowered).to_numpy() + 2)[0]
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        script = get_script_indices(code_points)
        # Vowel signs are not letters, but still count as word characters in their script.
        self._spells = is_letter | (script > 0)
        self._points = np.where(self._spells, code_points, 0x20).astype(np.uint64)
        self.letters = np.bincount(self._word[is_letter], minlength=len(words))
        self.script = np.zeros(len(words), np.int64)
        max_counts = np.zeros(len(words), np.int64)
        for script_id in np.flatnonzero(np.bincount(script[is_letter])):
            counts = np.bincount(
                self._word[is_letter & (script == script_id)], minlength=len(words)
            )
            self.script[counts > max_counts], max_counts = script_id, np.maximum(
                counts, max_counts
            )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hash buckets of all n-grams, one n-gram length at a time."""
        hashes = self._points * np.uint64(0xD6E8FEB86659FD93)
        has_word_char = self._spells
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            end = max(len(hashes) - size + 1, 0)
            starts = np.flatnonzero(
                has_word_char[:end] & (self._word[:end] == self._word[size - 1 :])
            )
            yield self._word[starts], (hashes[starts] >> (64 - NGRAM_HASH_BITS)).astype(
                np.int64
            )
            hashes = hash_windows(hashes, size + 1, size)
            has_word_char = has_word_char | np.roll(has_word_char, -1)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and supported scripts for each language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    writes_script: np.ndarray

    def word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Return a (language, word) score matrix, normalized so each word's best score is 0.

        Words with no letters or in an unsupported script score 0 for every language.
        """
        scores = np.zeros((len(self.languages), len(features.letters)))
        for word_ids, buckets in features.grams():
            for lang_scores, gram_scores in zip(scores, self.gram_scores, strict=True):
                lang_scores += np.bincount(
                    word_ids, gram_scores[buckets], len(lang_scores)
                )
        is_candidate = self.writes_script[:, features.script]
        max_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        # Average over n-gram lengths, since each letter appears in n-grams of every length.
        scores = np.where(
            is_candidate, (scores - max_scores) / MAX_NGRAM_LENGTH, _EXCLUDED_LOG_PROB
        )
        return np.where(
            self.can_read(features), np.maximum(scores, _EXCLUDED_LOG_PROB), 0
        )

    def can_read(self, features: _WordFeatures) -> np.ndarray:
        """Return a mask of the words that contain letters and use a supported script."""
        return (features.letters > 0) & self.writes_script.any(axis=0)[features.script]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram bucket counts followed by script counts for each block and language."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        for lang in block["lang"].unique():
            words, _ = split_words(block["text"].filter(pc.equal(block["lang"], lang)))
            features = _WordFeatures(words.dictionary)
            word_freqs = np.bincount(words.indices.to_numpy()) * (features.letters > 0)
            ngram_counts = sum(
                np.bincount(buckets, word_freqs[word_ids], 1 << NGRAM_HASH_BITS)
                for word_ids, buckets in features.grams()
            )
            counts = np.append(
                ngram_counts, np.bincount(features.script, word_freqs, len(SCRIPTS))
            )
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids].astype(int),
                }
            )


def fit_language_model(docs: DataFrame, docs_per_language: int = 1000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from up to ``docs_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id``. Rows with a null ``lang`` or no letters are
    ignored. If there is no training data, the model has no languages.
    """
    input_df = OperatorInput(docs, "doc_id", "text", "lang").rows
    labelled = input_df.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    sample_key = F.coalesce("doc_id", F.xxhash64("text"))
    counts = (
        hash_sample(labelled, docs_per_language, sample_key, per=F.col("lang"))
        .filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", valid_text())
        .mapInArrow(_count_features, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, lang_idx = np.unique(counts["lang"].to_numpy(), return_inverse=True)
    count_matrix = np.zeros((len(languages), (1 << NGRAM_HASH_BITS) + len(SCRIPTS)))
    count_matrix[lang_idx, counts["feature"].to_numpy()] = counts["n"].to_numpy()
    ngram_counts, script_counts = np.hsplit(count_matrix, [1 << NGRAM_HASH_BITS])
    ngram_counts += SMOOTHING
    return LanguageModel(
        tuple(languages),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the most likely language sequence for ``word_ids``, column indices into ``scores``.

    ``word_counts`` gives the length of each text. Texts are sorted longest first and decoded as a
    batch, one position at a time. Ties prefer the current language, then the lowest language index.
    """
    order = np.argsort(-word_counts, kind="stable")
    starts = lengths_to_offsets(word_counts)[order]
    batch_sizes = np.searchsorted(
        -word_counts[order], -np.arange(word_counts.max(initial=0))
    )
    step, text_idx = places(batch_sizes)
    position = starts[text_idx] + step
    word_ids = word_ids[position]
    step_offsets = lengths_to_offsets(batch_sizes)

    path_scores = np.zeros((len(scores), len(word_counts)))
    switched = np.empty((len(scores), len(word_ids)), bool)
    backpointers = np.empty(len(word_ids), np.intp)
    for start, end in pairwise(step_offsets):
        current = path_scores[:, : end - start]
        switch_score = current.max(axis=0) - penalty
        switched[:, start:end], backpointers[start:end] = (
            current < switch_score,
            current.argmax(axis=0),
        )
        np.maximum(current, switch_score, out=current)
        current += scores.take(word_ids[start:end], axis=1)

    path = np.empty(len(word_ids), np.int32)
    state = path_scores.argmax(axis=0)
    for end, start in pairwise(step_offsets[::-1]):
        current = state[: end - start]
        path[position[start:end]] = current
        np.copyto(
            current,
            backpointers[start:end],
            where=switched[current, np.arange(start, end)],
        )
    return path


def _build_language_spans(
    texts: pa.Array, row_idx: np.ndarray, path: np.ndarray, lang_codes: pa.Array
) -> pa.Array:
    """Merge consecutive same-language words into contiguous spans with code point offsets."""
    data, byte_offsets = texts_to_utf8(texts)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    is_text_start = np.diff(row_idx, prepend=-1) != 0
    first_word = np.flatnonzero(is_text_start | (np.diff(path, prepend=-1) != 0))
    start = np.where(
        is_text_start[first_word],
        byte_offsets[row_idx[first_word]],
        find_word_starts(data, byte_offsets)[first_word],
    )
    end = np.minimum(
        np.append(start, len(data))[1:], byte_offsets[row_idx[first_word] + 1]
    )
    text_start, start, end = (
        (pos - np.searchsorted(continuation_offsets, pos)).astype(np.int32)
        for pos in (byte_offsets[row_idx[first_word]], start, end)
    )
    spans = {
        "start": start - text_start,
        "end": end - text_start,
        "lang": lang_codes.take(path[first_word]),
    }
    list_offsets = lengths_to_offsets(
        np.bincount(row_idx[first_word], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(spans).to_struct_array()
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    encoded, word_counts = split_words(texts)
    word_ids = encoded.indices.to_numpy()
    row_idx = places(word_counts)[0]
    features = _WordFeatures(encoded.dictionary)
    scores = model.word_scores(features)
    path = viterbi_decode(scores, word_ids, word_counts, penalty)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(texts))

    n_letters = sum_by_text(features.letters[word_ids])
    n_supported_letters = (features.letters * model.can_read(features))[word_ids]
    letters_by_lang = np.bincount(
        row_idx * len(scores) + path, n_supported_letters, len(texts) * len(scores)
    )
    letters_by_lang = letters_by_lang.reshape(len(texts), -1)
    dominant_lang = letters_by_lang.argmax(axis=1)
    is_dominant = path == dominant_lang[row_idx]
    log_likelihoods = np.array(
        [sum_by_text(lang_scores[word_ids] * is_dominant) for lang_scores in scores]
    )
    confidence = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    return pa.record_batch(
        {
            "lang_pred": lang_codes.take(
                np.where(n_letters > 0, dominant_lang, len(scores))
            ),
            "score": confidence
            * letters_by_lang.max(axis=1)
            / np.maximum(n_letters, 1),
            "lang_spans": _build_language_spans(
                texts,
                row_idx,
                np.where(n_letters[row_idx] > 0, path, len(scores)),
                lang_codes,
            ),
        }
    ).to_struct_array()


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, predicted from ``text`` only.

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken
    alphabetically. ``score`` is its fraction of the letters times its probability on those spans.
    ``switch_penalty`` is the log-likelihood gain required to switch languages.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. A text in an unknown script gets the first language with score 0.
    """
    source = OperatorInput(docs, "text")
    if model.languages:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
        block_bytes = _BLOCK_BYTES // max(len(model.languages) // 16, 1)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            record_batches = (pa.record_batch({"text": texts}) for texts in batches)
            for block in iter_text_blocks(record_batches, block_bytes):
                yield _predict_languages(
                    block["text"],
                    LanguageModel(**broadcast_model.value),
                    switch_penalty,
                )

        predictions = predict(valid_text())
    else:
        predictions = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    labelled = source.rows.withColumn("labels", predictions)
    return source.restore(
        labelled,
        **{
            name: F.col("labels")[name] for name in ("lang_pred", "score", "lang_spans")
        },
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are dropped. If
    the model has no languages, all other texts are kept.
    """
    source = OperatorInput(docs, "text")
    if not model.languages:
        return source.restore(source.rows.filter(F.col("text").rlike(r"\p{L}")))
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    labelled = identify_languages(source.rows, model)
    return source.restore(labelled.filter(is_allowed & (F.col("score") >= min_score)))
