"""Score toxicity using the log-likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.llm.arrays import lengths_to_offsets, mix64
from adcadence.llm.batches import map_texts, make_text_udf
from adcadence.llm.kneser_ney import ClassModels, extract_bigrams, build_models
from adcadence.llm.tables import shuffles_freed
from adcadence.llm.words import letters_and_digits, shingle_sets, split_words
from adcadence.operators.frames import union_by_name
from adcadence.sources.scratch import materialized

THRESHOLD = 0.3
# Margins are in nats per word. Magnitudes above this scale are compressed logarithmically.
MARGIN_SCALE = 0.01
_SLOPE_PENALTY = 0.5


@dataclass
class ToxicityModel:
    """Per-class language models and a logistic calibration curve from margin to probability."""

    models: ClassModels
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        return make_text_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return np.nan_to_num(
            _logistic(_build_margin_features(self.models.margins(texts)) @ self.curve)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 300_000,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Up to ``max_examples`` documents per class are sampled by id hash, and near-duplicates in the
    sample count once. The models keep the ``max_entries`` most frequent words and as many bigrams;
    the remaining counts go to the backoff.

    Null labels, ids and texts are ignored. Rows sharing an id become one example with the maximum
    text and label. If either class has no examples, all texts containing words get the same score.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    doc_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = union_by_name(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    deduplicated = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(
            "toxic", make_text_udf(_compute_minhash, "long")("text").alias("sketch")
        )
        .agg(F.min("text").alias("text"))
    )
    with shuffles_freed(docs.sparkSession), materialized(
        deduplicated.drop("sketch")
    ) as examples:
        models = build_models(*_count_ngrams(examples, max_entries))
        margin = make_text_udf(models.margins, "double")("text")
        scored = examples.select(margin.alias("margin"), "toxic").toArrow()
    scored = scored.filter(pc.is_finite(scored["margin"])).sort_by("margin")
    coefficients = _fit_logistic_curve(
        *(column.to_numpy() for column in scored.columns)
    )
    # Correct the intercept (log odds) for each class's downsampling rate.
    for label, count in doc_labels.groupBy("toxic").count().collect():
        coefficients[0] += (1 if label else -1) * np.log(max(1, count / max_examples))
    return ToxicityModel(models, coefficients)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, preserving all columns.

    Scores depend only on the text, so duplicate rows get identical results. Null and empty texts
    are kept.
    """
    return docs.filter(model.score("text") < threshold)


def _compute_minhash(texts: pa.Array) -> np.ndarray:
    """Return one MinHash value per text, which near-duplicates are likely to share."""
    shingles, sizes = shingle_sets(
        split_words(pc.utf8_lower(texts), letters_and_digits), 4
    )
    return np.where(
        sizes > 0,
        np.pad(shingles, (0, 1)).view(np.int64)[lengths_to_offsets(sizes)[:-1]],
        0,
    )


def _extract_distinct_bigrams(examples: pa.RecordBatch) -> tuple:
    """Return each document's distinct bigrams, so repetition within a text can't inflate counts."""
    words, previous_ids, word_ids = extract_bigrams(examples["text"])
    doc_indices = words.owners()
    keys = (
        mix64(mix64(doc_indices).view(np.int64) ^ previous_ids).view(np.int64)
        ^ word_ids
    )
    unique_idx = np.unique(keys, return_index=True)[1]
    return (
        previous_ids[unique_idx],
        word_ids[unique_idx],
        examples["toxic"].to_numpy()[doc_indices[unique_idx]],
    )


def _count_ngrams(examples: DataFrame, max_entries: int) -> tuple[pa.Table, pa.Table]:
    """Count unigrams and bigrams by class and collect the most frequent to the driver."""
    bigram_counts = (
        map_texts(
            examples, _extract_distinct_bigrams, "previous long, word long, toxic int"
        )
        .groupBy("previous", "word")
        .agg(
            F.sum(1 - F.col("toxic")).alias("negative"),
            F.sum("toxic").alias("positive"),
        )
    )
    total = F.col("negative") + F.col("positive")
    with materialized(bigram_counts) as bigrams:
        continuation_counts = bigrams.drop("previous").withColumn(
            "predecessors", F.lit(1)
        )
        context_counts = bigrams.select(
            F.col("previous").alias("word"), total.alias("followed")
        )
        word_counts = union_by_name([continuation_counts, context_counts])
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in word_counts.columns
            if name != "word"
        )
        unigrams = word_counts.groupBy("word").agg(*sums).orderBy(total.desc(), "word")
        frequent_bigrams = bigrams.filter(total > 1).orderBy(
            total.desc(), "previous", "word"
        )
        return (
            unigrams.limit(max_entries).toArrow(),
            frequent_bigrams.limit(max_entries).toArrow(),
        )


def _build_margin_features(margins: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(margins)), np.arcsinh(margins / MARGIN_SCALE)], axis=1)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_curve(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method.

    A mostly non-toxic pseudo-observation at margin 0 keeps the fit finite when a class is missing.
    """
    features = _build_margin_features(np.append(margins, 0.0))
    targets = np.append(labels, 0.1)
    penalty = np.diag([1e-6, _SLOPE_PENALTY])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - penalty @ coefficients
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients
