"""Score toxicity with a weighted lexicon, and learn such a lexicon from labelled documents.

A text's log-odds are the lexicon's bias plus the weights of all its matches, discounted by the text's length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    exists,
    length,
    lit,
    log,
    split,
    transform,
    xxhash64,
)

from callstrata.llm.batches import iter_texts, slices_by_size
from callstrata.llm.corpus import deduplicate_by_key
from callstrata.llm.lexicon import (
    ENGLISH_INSULTS,
    Lexicon,
    Matcher,
    folded_words,
    length_discount,
)
from callstrata.operators.ranking import top_per_group
from callstrata.sources.scratch import (
    materialise,
    materialise_with_metrics,
    short_lived_steps,
)

STEM_LENGTHS = range(4, 9)
MIN_LIFT = 4
MIN_BENIGN_USES = 3
RIDGE = 0.01
TRIAL_WEIGHTS = (2.0, 4.0, 8.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_matches`` and the distinct matched ``terms`` for each input row.

    Texts are not truncated. A null or empty text has no matches and so gets the lowest score. Rows are scored
    independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    @arrow_udf("struct<score double, n_matches long, terms array<string>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        matcher = Matcher(terms, lexicon.exceptions)
        log_odds = []
        counts = []
        matched = []
        for words in map(folded_words, iter_texts(texts)):
            term_ids = matcher.find(words)
            log_odds.append(
                lexicon.bias
                + length_discount(len(words))
                * sum(weights[term_id] for term_id in term_ids)
            )
            counts.append(len(term_ids))
            matched.append(sorted({terms[term_id] for term_id in term_ids}))
        columns = [
            _sigmoid(np.array(log_odds)),
            pa.array(counts, pa.int64()),
            pa.array(matched, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "n_matches", "terms"])

    return docs.select("doc_id", score_texts("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


@short_lived_steps()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_INSULTS,
    max_documents: int = 20_000,
    max_candidates: int = 2_000,
    max_new_terms: int = 300,
    max_new_exceptions: int = 300,
    min_gain: float = 8.0,
) -> Lexicon:
    """Reweight and extend the ``seed`` lexicon to predict ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``max_documents`` labelled documents, sampled by hash. The ``max_candidates`` words and stems
    most associated with toxic texts go through forward selection, which adds one term at a time while the
    log-likelihood improves by at least ``min_gain``. Words that start with a selected stem but are not associated with
    toxicity become exceptions, most frequent first, and selection and fitting are repeated without them.

    Null labels and texts are ignored, and a document with both labels counts as toxic. If either class has no
    examples, ``seed`` is returned. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    sample, class_counts = materialise_with_metrics(
        _training_sample(docs, labels, max_documents),
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    if not (class_counts["toxic"] and class_counts["clean"]):
        return seed
    term_stats = materialise(_term_usage(sample, **class_counts))
    seed_terms = set(map(_fold_term, seed.weights))
    candidates = [
        term
        for term in _select_candidate_terms(term_stats, max_candidates)
        if term not in seed_terms
    ]
    lexicon = _fit_lexicon(sample, seed, candidates, max_new_terms, min_gain)
    if false_positives := _find_false_positive_words(
        term_stats, lexicon, max_new_exceptions
    ):
        seed_with_exceptions = replace(
            seed, exceptions=(*seed.exceptions, *false_positives)
        )
        return _fit_lexicon(
            sample, seed_with_exceptions, candidates, max_new_terms, min_gain
        )
    return lexicon


def _fold_term(term: str) -> str:
    return " ".join(folded_words(term)) + "*" * term.endswith("*")


def _fit_lexicon(
    sample: DataFrame,
    seed: Lexicon,
    candidates: Sequence[str],
    limit: int,
    min_gain: float,
) -> Lexicon:
    """Refit the weights of ``seed`` and add at most ``limit`` terms from ``candidates``."""
    terms = [*seed.weights, *candidates]
    model = _GreedyLogisticRegression(
        _match_table(sample, terms, seed.exceptions), len(terms), seed
    )
    for _ in range(limit):
        if not model.add_best_term(min_gain):
            break
    bias, *weights = model.coefficients.tolist()
    term_weights = {
        terms[term_id]: weight
        for term_id, weight in zip(model.chosen, weights, strict=True)
        if weight > 0
    }
    return Lexicon(term_weights, seed.exceptions, bias)


def _training_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which could make every word of a repeated text look toxic."""
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
    docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    texts = docs.dropna().join(broadcast(sampled_labels), "doc_id")
    minhash = array_min(
        transform("words", lambda _, index: xxhash64(F.slice("words", index + 1, 4)))
    )
    keyed = (
        texts.withColumn("words", split("text", " "))
        .withColumn("least_phrase", minhash)
        .drop("words")
    )
    return top_per_group(keyed, ["least_phrase", "toxic"], ["doc_id", "text"]).select(
        "doc_id", "toxic", "text"
    )


def _term_usage(sample: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Count documents (``docs``), toxic documents (``hits``) and ``expected`` hits per word or stem (``term``).

    ``leans`` is true if a term's rate in toxic documents is at least ``MIN_LIFT`` times its rate in clean ones.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch["text"]):
                counts = {False: Counter(), True: Counter()}
                for label, text in zip(
                    batch["toxic"][rows].to_pylist(),
                    iter_texts(batch["text"][rows]),
                    strict=True,
                ):
                    words = set(folded_words(text))
                    counts[label].update(words)
                    counts[label].update(
                        {
                            f"{word[:n]}*"
                            for n in STEM_LENGTHS
                            for word in words
                            if len(word) >= n
                        }
                    )
                for label, freq in counts.items():
                    if freq:
                        yield pa.record_batch(
                            {
                                "term": [*freq],
                                "toxic": [label] * len(freq),
                                "docs": [*freq.values()],
                            }
                        )

    counts = sample.mapInArrow(
        count_documents, "term string, toxic boolean, docs long"
    ).groupBy("term")
    totals = counts.agg(
        F.sum(col("docs") * col("toxic").cast("int")).alias("hits"),
        F.sum("docs").alias("docs"),
    )
    expected = (col("docs") - col("hits")) * (toxic / clean)
    return totals.withColumns(
        {"expected": expected, "leans": col("hits") >= MIN_LIFT * expected}
    )


def _select_candidate_terms(stats: DataFrame, limit: int) -> list[str]:
    """Return the words and stems most significantly overrepresented in toxic documents."""
    high_lift = stats.filter(col("leans") & (col("hits") > 1))
    score = col("hits") * log(col("hits") / (col("expected") + 1))
    return [
        row.term
        for row in high_lift.orderBy(score.desc(), length("term"), "term")
        .limit(limit)
        .collect()
    ]


def _find_false_positive_words(
    stats: DataFrame, lexicon: Lexicon, limit: int
) -> list[str]:
    """Return the most frequent benign words that match a lexicon stem."""
    stems = [
        _fold_term(term).removesuffix("*")
        for term in lexicon.weights
        if term.endswith("*")
    ]
    word = col("term")
    benign = stats.filter(
        ~col("leans")
        & (col("docs") - col("hits") >= MIN_BENIGN_USES)
        & ~word.endswith("*")
    )
    matched = benign.filter(
        exists(lit(stems).cast("array<string>"), lambda stem: word.startswith(stem))
    )
    return [
        row.term for row in matched.orderBy(desc("docs"), "term").limit(limit).collect()
    ]


def _match_table(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect each sampled text's ``toxic`` label, matched term indices (``terms``) and discounted ``counts``."""

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms, exceptions)
        for batch in batches:
            term_ids, counts = [], []
            for words in map(folded_words, iter_texts(batch["text"])):
                term_counts = Counter(matcher.find(words))
                term_ids.append(list(term_counts))
                counts.append(
                    [
                        count * length_discount(len(words))
                        for count in term_counts.values()
                    ]
                )
            arrays = pa.array(term_ids, pa.list_(pa.int32())), pa.array(
                counts, pa.list_(pa.float64())
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["toxic"], *arrays],
                ["doc_id", "toxic", "terms", "counts"],
            )

    matched = sample.mapInArrow(
        match_terms,
        "doc_id long, toxic boolean, terms array<int>, counts array<double>",
    )
    return matched.toArrow().sort_by("doc_id")


class _GreedyLogisticRegression:
    """Logistic regression with greedy forward selection, which avoids adding redundant terms."""

    def __init__(self, matches: pa.Table, n_terms: int, seed: Lexicon):
        term_ids = matches["terms"].combine_chunks()
        self._rows = term_ids.value_parent_indices().to_numpy()
        self._terms = term_ids.flatten().to_numpy()
        self._counts = matches["counts"].combine_chunks().flatten().to_numpy()
        self._signs = np.where(matches["toxic"].to_numpy(), 1.0, -1.0)
        self._n_terms = n_terms
        self.chosen = list(range(len(seed.weights)))
        self._features = np.column_stack(
            [np.ones(matches.num_rows), *map(self._column, self.chosen)]
        )
        self._prior = np.array([seed.bias, *seed.weights.values()])
        self.coefficients = self._prior.copy()
        self._refit()

    def add_best_term(self, min_gain: float) -> bool:
        """Add the best term if its log-likelihood gain is at least ``min_gain``. Return whether a term was added."""
        margins = self._margins(self.coefficients)[self._rows]
        signs = self._signs[self._rows]
        gains = np.zeros(self._n_terms)
        for weight in TRIAL_WEIGHTS:
            loss_reduction = np.logaddexp(0, -margins) - np.logaddexp(
                0, -margins - signs * weight * self._counts
            )
            gains = np.maximum(
                gains, np.bincount(self._terms, loss_reduction, self._n_terms)
            )
        gains[self.chosen] = 0
        if gains.max(initial=0) < min_gain:
            return False
        self.chosen.append(int(gains.argmax()))
        self._features = np.column_stack(
            [self._features, self._column(self.chosen[-1])]
        )
        self._prior, self.coefficients = np.append(self._prior, 0), np.append(
            self.coefficients, 0
        )
        self._refit()
        return True

    def _column(self, term_id: int) -> np.ndarray:
        mask = self._terms == term_id
        return np.bincount(self._rows[mask], self._counts[mask], len(self._signs))

    def _margins(self, coefficients: np.ndarray) -> np.ndarray:
        return self._signs * (self._features @ coefficients)

    def _loss(self, coefficients: np.ndarray) -> float:
        nll = np.logaddexp(0, -self._margins(coefficients)).sum()
        return nll + RIDGE / 2 * np.square(coefficients - self._prior).sum()

    def _refit(self, max_steps: int = 30) -> None:
        """Refit with damped Newton steps, constraining the weights (but not the bias) to be non-negative."""
        lower_bounds = np.append(-np.inf, np.zeros(len(self.chosen)))
        for _ in range(max_steps):
            errors = _sigmoid(-self._margins(self.coefficients))
            neg_gradient = self._features.T @ (self._signs * errors) - RIDGE * (
                self.coefficients - self._prior
            )
            free = (self.coefficients > lower_bounds) | (neg_gradient > 0)
            scaled = self._features[:, free] * np.sqrt(errors * (1 - errors))[:, None]
            step = np.zeros(len(neg_gradient))
            step[free] = np.linalg.solve(
                scaled.T @ scaled + RIDGE * np.eye(free.sum()), neg_gradient[free]
            )
            trials = (
                np.maximum(self.coefficients + step / 2**halvings, lower_bounds)
                for halvings in range(12)
            )
            loss_threshold = self._loss(self.coefficients) - 1e-3
            accepted = next(
                (trial for trial in trials if self._loss(trial) < loss_threshold), None
            )
            if accepted is None:
                return
            self.coefficients = accepted


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
