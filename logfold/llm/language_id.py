"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text
classification" (EACL 2017). It is trained with stochastic gradient descent on a bounded sample and
has a fixed size, so inference over the corpus takes a single pass with no shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from logfold.llm.arrays import GOLDEN_GAMMA, flatten_bytes, group_sums
from logfold.llm.frames import make_chunked_udf, broadcast_model, with_struct_fields

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000

_BUCKET_BITS = 18
_DIMENSIONS = 16
_SUBWORDS_PER_EXAMPLE = 256
_BATCH_EXAMPLES = 16
_EPOCHS = 3
_MIN_TRAINING_STEPS = 400
_EMBEDDING_LEARNING_RATE = 8.0
_OUTPUT_LEARNING_RATE = 0.002

# Every Nth example is held out from training for calibration.
_CALIBRATION_STRIDE = 4
_MAX_THRESHOLD = 0.75

# ASCII letters and all non-ASCII bytes count as word characters; other bytes map to a space.
_SPACE = ord(" ")
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)

_PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """Classifier weights and the calibration parameters that convert logits to probabilities.

    sharpness: the logit scale (inverse temperature) for long texts.
    half_evidence: the subword count at which half of that scale is applied.
    threshold: the probability below which a prediction is rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Compute per-language probabilities from each text's mean embedding and subword count."""
        scales = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_evidence, 1)
        )
        return _softmax(mean_embeddings @ self.output * scales[:, None])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        buckets, offsets = _hash_subwords(texts)
        counts = np.diff(offsets)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_subwords = counts > 0
            embedding_sums = np.stack(
                [group_sums(e.take(buckets), offsets) for e in self.embeddings.T], 1
            )
            probs = self.probabilities(
                embedding_sums[has_subwords] / counts[has_subwords, None],
                counts[has_subwords],
            )
            labels[has_subwords], scores[has_subwords] = probs.argmax(1), probs.max(1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        fields = [
            predicted_languages,
            scores,
            (counts == 0) | (scores < self.threshold),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    false_rejection_rate: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_examples` rows, balanced across languages.

    Rows with no language or no letters are skipped, and duplicate texts count once. Each example is
    a fixed number of subwords sampled across its text, so the sample's size in bytes is bounded too.

    A quarter of the examples are held out to calibrate the probabilities and choose a threshold
    that rejects at most `false_rejection_rate` of the correct holdout predictions.
    """
    examples = _sample_examples(labelled, max_examples, seed)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    if not len(examples):
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    buckets = pc.list_flatten(examples["buckets"]).to_numpy().reshape(len(examples), -1)
    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = index_in_language % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    weights = _train_sgd(
        buckets[~is_holdout], labels[~is_holdout], np.random.default_rng(seed)
    )
    model = LanguageModel(languages.tolist(), *weights)
    if not is_holdout.any():
        return model
    mean_embeddings = np.array(
        [model.embeddings[example].mean(0) for example in buckets[is_holdout]]
    )
    subword_counts = examples["subwords"].to_numpy()[is_holdout]
    return _calibrate(
        model, mean_embeddings, subword_counts, labels[is_holdout], false_rejection_rate
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score` and a `rejected` flag, using only the full `text`.

    Texts that are null or contain no letters are labelled `und`, scored 0 and rejected. Other texts
    get the most probable language, with ties broken by name, and are rejected if the score is below
    the threshold. A model trained on no examples predicts `und` for every text and rejects none for
    low confidence. Rows are scored independently.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predict_udf = make_chunked_udf(
        lambda texts: model_broadcast.value.predict(texts), _PREDICTION_TYPE
    )
    return with_struct_fields(docs, predict_udf(when(_has_letter(), col("text"))))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subword hash buckets and each text's offsets into it.

    Subwords are the byte 2-, 3- and 4-grams of a lowercased word padded with a space on each side.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), "   ", ""
    )
    data, offsets = flatten_bytes(padded.fill_null("    "))
    data = _WORD_BYTES.take(data)
    letter_positions = np.flatnonzero(data != _SPACE)
    fourgrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[
        letter_positions - 1
    ]
    trigrams = fourgrams & 0xFFFFFF
    ngrams = np.stack(
        [
            fourgrams & 0xFFFF,
            trigrams,
            np.where(trigrams >> 16 == _SPACE, trigrams, fourgrams),
        ],
        1,
    )
    buckets = (ngrams.ravel() * GOLDEN_GAMMA) >> (64 - _BUCKET_BITS)
    return buckets.view(np.int64), ngrams.shape[1] * np.searchsorted(
        letter_positions, offsets
    )


def _sample_examples(labelled: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Return a sample stratified and sorted by language, selected deterministically by text hash."""
    rows = labelled.select(col("lang").cast("string"), "text").filter(isnotnull("lang"))
    language_counts = rows.groupBy("lang").count().limit(max_examples + 1).toArrow()
    if len(language_counts) > max_examples:
        raise ValueError(f"{max_examples} examples are fewer than one per language")
    quota = max_examples / max(len(language_counts), 1)
    hash_fraction = pmod(xxhash64(lit(seed), "text"), lit(1 << 52)) / (1 << 52)
    features_udf = make_chunked_udf(
        _featurize_examples, "struct<buckets: array<int>, subwords: bigint>"
    )
    return (
        rows.join(
            broadcast(labelled.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .withColumn("turn", hash_fraction * col("count"))
        .filter((col("turn") < quota) & _has_letter())
        .select("lang", "turn", inline(array(features_udf("text"))))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_examples)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )


def _featurize_examples(texts: pa.Array) -> pa.StructArray:
    buckets, offsets = _hash_subwords(texts)
    counts = np.diff(offsets)
    # A golden-ratio sequence samples evenly and avoids aliasing with periodic patterns in the text.
    relative_positions = (
        np.arange(_SUBWORDS_PER_EXAMPLE, dtype=np.uint64) * GOLDEN_GAMMA / 2.0**64
    )
    sampled_buckets = buckets[
        offsets[:-1, None] + (counts[:, None] * relative_positions).astype(np.int64)
    ]
    bucket_lists = pa.array(
        list(sampled_buckets.astype(np.int32)), pa.list_(pa.int32())
    )
    return pa.StructArray.from_arrays([bucket_lists, counts], ["buckets", "subwords"])


def _train_sgd(
    buckets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero, so unseen subwords do not favour any language.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    output = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, labels.max() + 1)).astype(
        np.float32
    )
    num_steps = max(_MIN_TRAINING_STEPS, _EPOCHS * len(labels) // _BATCH_EXAMPLES)
    for step in range(num_steps):
        batch = rng.integers(len(labels), size=_BATCH_EXAMPLES)
        active_buckets, inverse_indices = np.unique(buckets[batch], return_inverse=True)
        frequencies = np.stack(
            [np.bincount(row, minlength=len(active_buckets)) for row in inverse_indices]
        )
        frequencies = frequencies.astype(np.float32) / buckets.shape[1]
        mean_embeddings = frequencies @ embeddings[active_buckets]
        errors = _softmax(mean_embeddings @ output)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= 1 - step / num_steps
        embeddings[active_buckets] -= (
            _EMBEDDING_LEARNING_RATE * frequencies.T @ (errors @ output.T)
        )
        output -= _OUTPUT_LEARNING_RATE * mean_embeddings.T @ errors
    # The output layer's rank is at most the number of languages, so project onto its column space.
    basis, output = np.linalg.qr(output)
    return np.asfortranarray(embeddings @ basis), output


def _calibrate(
    model: LanguageModel,
    mean_embeddings: np.ndarray,
    subword_counts: np.ndarray,
    labels: np.ndarray,
    false_rejection_rate: float,
) -> LanguageModel:
    """Grid-search the logit scaling to minimize holdout loss, then choose the rejection threshold."""
    # Platt's label smoothing prevents overconfidence when every holdout prediction is correct.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def compute_loss(candidate: LanguageModel) -> float:
        return -(
            targets
            * np.log(candidate.probabilities(mean_embeddings, subword_counts) + 1e-300)
        ).sum()

    param_grid = product(np.geomspace(0.25, 16, 19).tolist(), (0, 8, 32, 128))
    model = min(
        (replace(model, sharpness=s, half_evidence=h) for s, h in param_grid),
        key=compute_loss,
    )
    probs = model.probabilities(mean_embeddings, subword_counts)
    correct_scores = np.append(probs.max(1)[probs.argmax(1) == labels], 1)
    threshold = float(np.quantile(correct_scores, false_rejection_rate, method="lower"))
    return replace(model, threshold=min(threshold, _MAX_THRESHOLD))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)
