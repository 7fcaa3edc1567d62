"""Document-level and span-level language identification.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding then
labels all words in a text jointly, with a penalty for each language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, when, xxhash64

from callstrata.llm.batches import (
    SLICE_BYTES,
    iter_texts,
    list_array,
    run_starts,
    slices_by_size,
)
from callstrata.llm.scripts import NGRAM_ORDERS, NUM_SCRIPT_IDS, Alphabet, Words
from callstrata.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
BUCKET_BITS = 17
# Scores are quantised to this many integer steps per nat, so that ties and sums are exact.
STEPS_PER_NAT = 64
# Maximum penalty, in nats, that one word can contribute to a language that uses its script.
MAX_WORD_EVIDENCE = 6
# Minimum fraction of a language's letters that a script must cover to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.02
# Smoothing weight for mixing the pooled n-gram frequencies of all languages into each language's own.
POOLED_SHARE = 0.02

_PREDICTION_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start int, stop int, lang string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket scores and script usage flags, with one column for each of the ``languages``."""

    languages: Sequence[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    alphabet: Alphabet


def train_language_model(
    docs: DataFrame, per_language: int = 2_000, max_languages: int = 250
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of about ``per_language`` documents per language, sampled by hash.

    Rows with a null text or language are ignored. Raises ``ValueError`` for more than ``max_languages`` languages,
    because the model grows with each language and every task holds it in memory.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset="lang")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = sorted(doc_counts)
    alphabet = Alphabet()
    n_docs = coalesce(
        *[
            when(col("lang") == language, doc_counts[language])
            for language in languages
        ],
        lit(1),
    )
    counts = _count_features(
        labelled.filter(pmod(xxhash64("doc_id"), n_docs) < per_language),
        languages,
        alphabet,
    )

    has_features = counts.any(axis=0)
    letter_counts = counts[:NUM_SCRIPT_IDS, has_features]
    ngram_counts = counts[NUM_SCRIPT_IDS:, has_features]
    freqs = ngram_counts / ngram_counts.sum(axis=0)
    pooled = freqs.sum(axis=1, keepdims=True) / max(has_features.sum(), 1)
    log_ratios = np.log(
        np.divide(freqs, pooled, out=np.ones_like(freqs), where=pooled > 0)
        + POOLED_SHARE
    )
    return LanguageModel(
        languages=[
            language
            for language, seen in zip(languages, has_features, strict=True)
            if seen
        ],
        gram_scores=np.ascontiguousarray(
            np.rint(log_ratios * STEPS_PER_NAT / NGRAM_ORDERS), np.int16
        ),
        uses_script=letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
        alphabet=alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` (``start``, ``stop``, ``lang``) for each input row.

    ``switch_penalty`` is in nats. Spans are zero-based code point offsets from the start of their first word to the end
    of their last. ``lang_pred`` is the language with the most letters, with ties broken alphabetically. ``score`` is
    its fraction of all letters times its probability on those spans; words in a script that no language uses lower it.

    The result is ``und``, 0 and no spans if the text is null or has no letters, or if the model has no languages.
    Rows are classified independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _prediction_column(model, switch_penalty).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (by default any) and scores at least ``min_score``."""
    prediction = _prediction_column(model, switch_penalty)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _count_features(
    sample: DataFrame, languages: Sequence[str], alphabet: Alphabet
) -> np.ndarray:
    """Return a feature-by-language count matrix: letters per script, followed by n-grams per bucket."""
    n_features = NUM_SCRIPT_IDS + 2**BUCKET_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(n_features)
                for chunk in slices_by_size(texts):
                    counts += _extract_features(
                        alphabet.split(list(iter_texts(texts[chunk])))
                    )
                feature_ids = np.flatnonzero(counts)
                language_ids = np.full(len(feature_ids), languages.index(language))
                yield pa.record_batch(
                    {
                        "feature": feature_ids,
                        "language": language_ids,
                        "total": counts[feature_ids],
                    }
                )

    partial = sample.select("lang", "text").mapInArrow(
        count_partition, "feature long, language long, total double"
    )
    totals = partial.groupBy("feature", "language").agg(F.sum("total")).toArrow()
    feature, language, total = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((n_features, len(languages)))
    counts[feature, language] = total
    return counts


def _extract_features(words: Words) -> np.ndarray:
    word_counts = np.bincount(words.spelling, minlength=len(words.spelling_starts))
    weights = np.append(
        np.repeat(
            word_counts,
            np.diff(words.spelling_starts, append=len(words.characters) - 1),
        ),
        0,
    )
    ngram_counts = sum(
        np.bincount(buckets, weights, 2**BUCKET_BITS)
        for buckets in words.gram_buckets(BUCKET_BITS)
    )
    ngram_counts[0] = 0
    return np.append(
        np.bincount(words.script, words.letters, NUM_SCRIPT_IDS), ngram_counts
    )


def _prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    penalty = round(switch_penalty * STEPS_PER_NAT)
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = (
            list(iter_texts(texts[chunk]))
            for chunk in slices_by_size(texts, slice_bytes)
        )
        return pa.concat_arrays(
            [_predict_batch(chunk, model, penalty) for chunk in chunks]
        )

    return predict_language("text")


def _predict_batch(
    texts: Sequence[str], model: LanguageModel, penalty: int
) -> pa.StructArray:
    words = model.alphabet.split(texts)
    names = pa.array([*model.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    first_idx = labels = np.zeros(0, np.int64)
    if model.languages and words.letters.any():
        scores = _word_scores(words, model, penalty)
        labels = viterbi_decode(scores, run_starts(words.text), penalty)
        first_idx = run_starts(words.text * len(model.languages) + labels)
        predictions, confidence = _dominant_languages(
            words, scores, first_idx, labels[first_idx], model, len(texts)
        )
    has_language = predictions[words.text[first_idx]] < len(model.languages)
    first_idx, last_idx = (
        first_idx[has_language],
        (first_idx + np.diff(first_idx, append=len(labels)) - 1)[has_language],
    )
    bounds = words.start[first_idx].astype(np.int32), words.stop[last_idx].astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, names.take(labels[first_idx])], ["start", "stop", "lang"]
    )
    spans = list_array(spans, np.bincount(words.text[first_idx], minlength=len(texts)))
    return pa.StructArray.from_arrays(
        [names.take(predictions), confidence, spans], ["lang_pred", "score", "spans"]
    )


def _word_scores(words: Words, model: LanguageModel, penalty: int) -> np.ndarray:
    """Return a word-by-language score matrix. A script mismatch costs more than two language switches."""
    char_scores = sum(
        model.gram_scores.take(buckets, axis=0)
        for buckets in words.gram_buckets(BUCKET_BITS)
    )
    totals = np.add.reduceat(char_scores, words.spelling_starts, dtype=np.int64)
    scripts = np.zeros(len(totals), np.uint8)
    scripts[words.spelling] = words.script
    candidates = (model.uses_script | ~model.uses_script.any(axis=1, keepdims=True))[
        scripts
    ]
    best_scores = np.where(candidates, totals, totals.min()).max(axis=1, keepdims=True)
    score_floor = -MAX_WORD_EVIDENCE * STEPS_PER_NAT
    scores = np.where(
        candidates,
        np.maximum(totals - best_scores, score_floor),
        score_floor - 2 * penalty,
    )
    return scores.astype(np.int32).take(words.spelling, axis=0)


def _dominant_languages(
    words: Words,
    scores: np.ndarray,
    span_starts: np.ndarray,
    labels: np.ndarray,
    model: LanguageModel,
    n_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dominant language and confidence, given each span's first word index and label."""
    text_ids = words.text[span_starts]
    shape = (n_texts, len(model.languages))
    letter_counts = np.zeros(shape)
    logits = np.zeros(shape)
    supported_letters = words.letters * model.uses_script.any(axis=1)[words.script]
    np.add.at(
        letter_counts,
        (text_ids, labels),
        np.add.reduceat(supported_letters, span_starts),
    )
    predictions = letter_counts.argmax(axis=1)
    is_dominant = labels == predictions[text_ids]
    np.add.at(
        logits,
        text_ids[is_dominant],
        np.add.reduceat(scores, span_starts, dtype=np.int64)[is_dominant]
        / STEPS_PER_NAT,
    )
    probability = np.exp(
        logits[np.arange(n_texts), predictions] - np.logaddexp.reduce(logits, axis=1)
    )
    total_letters = np.bincount(words.text, words.letters, n_texts)
    confidence = probability * letter_counts.max(axis=1) / np.maximum(total_letters, 1)
    return np.where(total_letters > 0, predictions, len(model.languages)), np.minimum(
        confidence, 1
    )
