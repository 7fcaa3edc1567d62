"""Licence notice detection using a paragraph classifier, with predictions verified against reference licence text.

The classifier is a logistic regression on binary unigram and bigram features. It is trained on a bounded sample;
inference uses only Spark SQL joins and aggregations.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    exp,
    explode,
    get,
    lit,
    lower,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from callstrata.llm.corpus import literal_table, deduplicate_by_key
from callstrata.llm.licence_texts import LICENCES, UNKNOWN, generate_training_paragraphs
from callstrata.llm.softmax import SparseRows, calibrate, fit_softmax

# N-grams made up entirely of these words carry no signal and are excluded from the features.
STOP_WORDS = frozenset(
    "a an and are as at be by c for from in is it of on or that the this to v was with".split()
)
HELD_OUT_EVERY = 4

# Split on a blank line or a line break after the end of a sentence, so hard-wrapped notices stay in one paragraph.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated ``biases`` and n-gram ``weights`` for the ``families``, and their ``templates`` as n-gram sets."""

    families: Sequence[str]
    biases: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]


def train_licence_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    max_examples: int = 20_000,
    max_grams: int = 50_000,
) -> LicenceModel:
    """Train on built-in paragraphs and up to ``max_examples`` hash-sampled ``examples`` (``text``, ``family``).

    The ``unknown`` family covers ordinary text and unlisted licences. A quarter of the paragraphs is held out to
    calibrate that class and the probabilities. Training uses at most the ``max_grams`` most frequent n-grams.
    """
    labelled = literal_table(
        spark, generate_training_paragraphs(), "text string, family string"
    )
    if examples is not None:
        user_examples = examples.select("text", "family").dropna()
        labelled = labelled.union(
            user_examples.orderBy(xxhash64("text"), "family").limit(max_examples)
        )
    sample = _collect_ngram_sets(labelled)
    reference_texts = [
        (text, licence.family)
        for licence in LICENCES
        for text in licence.names + licence.passages
    ]
    templates = _collect_ngram_sets(
        literal_table(spark, reference_texts, "text string, family string")
    )

    families = sorted({family for _, family in sample})
    top_ngrams = Counter(ngram for ngrams, _ in sample for ngram in ngrams).most_common(
        max_grams
    )
    vocab = {ngram: i for i, (ngram, _) in enumerate(top_ngrams)}

    def build_split(held_out: bool) -> tuple[SparseRows, np.ndarray]:
        split = [
            example
            for i, example in enumerate(sample)
            if (i % HELD_OUT_EVERY == 0) == held_out
        ]
        features = SparseRows(
            [
                [vocab[ngram] for ngram in ngrams if ngram in vocab]
                for ngrams, _ in split
            ],
            len(vocab),
        )
        return features, np.array([families.index(family) for _, family in split])

    weights, biases = fit_softmax(*build_split(held_out=False), len(families))
    features, labels = build_split(held_out=True)
    temperature, offsets = calibrate(
        features.times(weights) + biases, labels, families.index(UNKNOWN)
    )
    learned_weights = {
        ngram: (weights[i] / temperature).tolist()
        for ngram, i in vocab.items()
        if weights[i].any()
    }
    zero_weights = {
        ngram: [0.0] * len(families) for ngrams, _ in templates for ngram in ngrams
    }
    return LicenceModel(
        families=families,
        biases=(biases / temperature + offsets).tolist(),
        weights=zero_weights | learned_weights,
        templates={
            name: [ngrams for ngrams, family in templates if family == name]
            for name in families
        },
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.7,
) -> DataFrame:
    """Return the paragraphs whose predicted licence family is not ``unknown``. Document ids must be unique.

    The columns are ``doc_id``, ``paragraph`` (zero-based), ``family``, ``probability``, ``overlap`` (the highest
    fraction of n-grams matched among that family's templates) and ``confirmed`` (whether both thresholds are met).
    """
    spark = docs.sparkSession
    classes = range(len(model.families))
    weights = literal_table(
        spark, model.weights.items(), "gram string, weights array<double>"
    )
    templates = literal_table(
        spark, model.templates.items(), "family string, templates array<array<string>>"
    )
    paragraphs = docs.select(
        "doc_id",
        posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )

    features = (
        _explode_ngrams(paragraphs)
        .join(broadcast(weights.select("gram")), "gram", "left_semi")
        .distinct()
    )
    scored = (
        features.join(broadcast(weights), "gram")
        .groupBy("doc_id", "paragraph")
        .agg(
            collect_list("gram").alias("grams"),
            array(*[F.sum(col("weights")[i]) + model.biases[i] for i in classes]).alias(
                "logits"
            ),
        )
    )
    max_logit = array_max("logits")
    family = element_at(
        lit(list(model.families)), array_position("logits", max_logit).cast("int")
    )
    probability = 1 / aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    candidates = scored.withColumns(
        {"family": family, "probability": probability}
    ).filter(col("family") != UNKNOWN)

    overlaps = transform(
        "templates",
        lambda ngrams: size(array_intersect(ngrams, "grams")) / size(ngrams),
    )
    max_overlap = coalesce(array_max(overlaps), lit(0.0))
    with_overlap = candidates.join(broadcast(templates), "family").withColumn(
        "overlap", max_overlap
    )
    confirmed = (col("probability") >= min_probability) & (
        col("overlap") >= min_overlap
    )
    return with_overlap.select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "overlap",
        confirmed.alias("confirmed"),
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, **thresholds: float
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``probability``, all detected ``families`` and ``n_notices`` for each document.

    Only paragraphs confirmed by ``classify_paragraphs`` count. ``licence`` is the family of the most probable one, with
    ties going to the earliest. If there are none, as for null or empty text, it is ``unknown`` and the probability is
    null. Null and duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    notices = (
        classify_paragraphs(docs, model, **thresholds)
        .filter("confirmed")
        .groupBy("doc_id")
    )
    doc_licences = notices.agg(
        max_by("family", struct(F.round("probability", 9), -col("paragraph"))).alias(
            "licence"
        ),
        F.max("probability").alias("probability"),
        sort_array(collect_set("family")).alias("families"),
        count("*").alias("n_notices"),
    )
    scanned = (
        docs.select("doc_id")
        .join(doc_licences, "doc_id", "left")
        .fillna({"licence": UNKNOWN, "n_notices": 0})
    )
    return scanned.withColumn("families", coalesce("families", array()))


def _tokenise(text: Column) -> Column:
    normalised = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``gram`` column, with one row per word unigram and bigram."""
    passthrough_cols = [name for name in df.columns if name != "text"]
    tokenised = df.withColumn("words", _tokenise(col("text")))
    words = tokenised.select("*", posexplode_outer("words").alias("place", "word"))
    bigram = concat("word", lit(" "), get("words", col("place") + 1))
    return words.select(*passthrough_cols, explode(array("word", bigram)).alias("gram"))


def _collect_ngram_sets(labelled: DataFrame) -> list[tuple[list[str], str]]:
    """Collect (n-grams, family) for each distinct text in deterministic hash order, dropping stop-word-only n-grams.

    The input must be small enough to collect to the driver.
    """
    grouped = _explode_ngrams(labelled.withColumn("example", xxhash64("text"))).groupBy(
        "example", "family"
    )
    rows = sorted(grouped.agg(sort_array(collect_set("gram"))).collect())
    return [
        (
            [ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())],
            family,
        )
        for _, family, ngrams in rows
    ]
