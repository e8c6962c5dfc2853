"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them at zero.
Shards of the sample are trained on in parallel, and their optimizer states are averaged after each pass. A fifth of
the sample is held out to calibrate the predicted probabilities with temperature scaling.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm.char_ngrams import NgramVocabulary, fit_vocabulary
from tillhouse.llm.tasks import map_partitions, map_rows, make_scalar_udf
from tillhouse.sources.scratch import cached, materialize

UNDETERMINED = "und"
# Together with `max_features`, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 256

_SAMPLE_HASH_RANGE = 1 << 52
_CALIBRATION_FOLDS = 5
# Excerpt lengths in words. Full texts are easy to classify, so training and calibration also use short excerpts.
_EXCERPT_WORDS = (2, 8)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. N-gram statistics are computed over all labelled texts.

    The weights are trained on at most `sample_size` distinct texts, split equally across languages and sampled by
    text hash. `shards` is a hyperparameter, so the result does not depend on the cluster.
    """

    sample_size: int = 8_000
    max_features: int = 100_000
    passes: int = 3
    shards: int = 4
    learning_rate: float = 2.0
    rate_smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.001


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    vocabulary: NgramVocabulary
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        indices, values = self.vocabulary.vector(text)
        return np.einsum("f,fl->l", values, self.weights[indices])

    def predict(self, text: str | None) -> tuple[str, float]:
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on `text` and `lang`, skipping rows where either is null. If no rows remain, the model has no languages."""
    labelled = labelled.select("lang", "text").dropna()
    lang_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    vocabulary = fit_vocabulary(labelled, training.max_features)
    model = LanguageModel(
        tuple(sorted(dict(lang_counts))),
        vocabulary,
        np.zeros((len(vocabulary.codes), len(lang_counts))),
    )
    if not lang_counts:
        return model
    sample = materialize(
        _stratified_sample(labelled, dict(lang_counts), training.sample_size),
        "language-sample",
    )
    is_holdout = col("rank") % _CALIBRATION_FOLDS == 0
    model = replace(
        model, weights=_fit_weights(model, sample.filter(~is_holdout), training)
    )
    return replace(
        model, temperature=_fit_temperature(model, sample.filter(is_holdout))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score` to every row of `docs`, based only on the full `text`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows get the same prediction, and other columns pass through.
    """
    predicted = docs.select(
        struct("*").alias("row"), _predict_language(model).alias("guess")
    )
    row = (
        col("row")
        .withField("lang_pred", col("guess.lang"))
        .withField("score", col("guess.score"))
    )
    return predicted.select(row.alias("row")).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a probability of at least `min_score`."""
    predicted = docs.select(
        struct("*").alias("row"), _predict_language(model).alias("guess")
    )
    return predicted.filter(
        (col("guess.lang") != UNDETERMINED) & (col("guess.score") >= min_score)
    ).select("row.*")


def _predict_language(model: LanguageModel) -> Column:
    return make_scalar_udf(model.predict, "lang string, score double")("text")


def _stratified_sample(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return (rank, lang, text) for the lowest-hash texts of each language. A pre-filter keeps the shuffle small."""
    quota = max(1, sample_size // len(lang_counts))
    fractions = create_map(
        *(
            lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, (1.25 * quota + 20) / count)
        )
    )
    hashed = labelled.withColumn(
        "draw", pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    candidates = hashed.filter(col("draw") < fractions[col("lang")]).distinct()
    return candidates.select(rank.alias("rank"), "lang", "text").filter(
        col("rank") <= quota
    )


def _generate_examples(rank: int, text: str) -> Iterator[str]:
    yield text
    words, rng = text.split(), random.Random(rank)
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = rng.randrange(len(words) - length + 1)
            yield " ".join(words[start : start + length])


def _fit_weights(
    model: LanguageModel, sample: DataFrame, training: TrainingConfig
) -> np.ndarray:
    """Fit the weights with FTRL. The state holds each weight's adjusted gradient sum and sum of squared gradients."""
    state = np.zeros((2, *model.weights.shape), np.float32)
    with cached(
        sample.repartitionById(training.shards, "rank").sortWithinPartitions(
            "rank", "lang"
        )
    ) as shards:
        for _ in range(training.passes):
            train_fn = partial(_train_shard, model, training, state)
            shard_sizes, states = zip(
                *map_partitions(shards, train_fn, "n_texts int, state binary").collect()
            )
            states = [
                np.frombuffer(state_bytes, np.float32).reshape(state.shape)
                for state_bytes in states
            ]
            state = np.average(states, axis=0, weights=np.float32(shard_sizes))
    return _compute_ftrl_weights(state, training)


def _train_shard(
    model: LanguageModel,
    training: TrainingConfig,
    state: np.ndarray,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    state, n_texts = state.copy(), 0
    for rank, lang, text in rows:
        n_texts += 1
        for indices, values in map(
            model.vocabulary.vector, _generate_examples(rank, text)
        ):
            grad_sums, sq_grad_sums = active_state = state[:, indices]
            weights = _compute_ftrl_weights(active_state, training)
            errors = _softmax(np.einsum("f,fl->l", values, weights))
            errors[model.languages.index(lang)] -= 1
            gradient = np.outer(values, errors)
            new_sq_grad_sums = sq_grad_sums + gradient**2
            proximal = (
                np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)
            ) / training.learning_rate
            state[:, indices] = (
                grad_sums + gradient - proximal * weights,
                new_sq_grad_sums,
            )
    yield n_texts, state.tobytes()


def _compute_ftrl_weights(state: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Compute the closed-form weights that minimise the cumulative loss plus the elastic-net penalty."""
    grad_sums, sq_grad_sums = state
    soft_thresholded = np.sign(grad_sums) * np.maximum(
        np.abs(grad_sums) - training.l1, 0
    )
    return -soft_thresholded / (
        (training.rate_smoothing + np.sqrt(sq_grad_sums)) / training.learning_rate
        + training.l2
    )


def _fit_temperature(model: LanguageModel, sample: DataFrame) -> float:
    """Find the temperature that minimises log loss. Label smoothing stops perfect accuracy from driving it to zero."""

    def score_examples(rank: int, lang: str, text: str) -> Iterator[tuple]:
        return (
            (model.languages.index(lang), model.logits(example))
            for example in _generate_examples(rank, text)
        )

    if not (
        scored := sorted(
            map_rows(
                sample, score_examples, "label int, logits array<double>"
            ).collect()
        )
    ):
        return 1.0
    labels, logits = map(np.array, zip(*scored))
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(len(model.languages))[labels] + smoothing / len(
        model.languages
    )
    return float(
        min(
            np.geomspace(0.05, 20, 121),
            key=lambda t: -(targets * _log_softmax(logits / t)).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))
