"""Document quality classifier built on random-indexing word vectors.

Each word has a fixed, sparse random index vector. Its embedding is the sum of its neighbours' index
vectors across the corpus, so words used in similar contexts get similar embeddings. A document's
embeddings are pooled into features, and a two-layer network with temperature scaling maps them to a
probability. Words are hashed into a fixed number of buckets, which bounds the embedding table
regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, isnotnull, lit, pmod, xxhash64

from tallyard.functions.arrays import from_matrix, to_matrix
from tallyard.llm.batches import apply_text_udf, slice_batches, text_or_empty
from tallyard.llm.learning import optimize_adam
from tallyard.llm.words import TokenizedTexts, build_byte_classes

# The embedding table holds N_HASH_BUCKETS x EMBEDDING_DIM float32 values (8 MiB).
N_HASH_BUCKETS = 2**15
EMBEDDING_DIM = 64
INDEX_VECTOR_NONZEROS = 4
HIDDEN_UNITS = 32

# Punctuation runs are separate tokens and case is preserved, since both are strong quality signals.
_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20]")
_N_FEATURES = 2 * EMBEDDING_DIM + 3
# Each pooled vector is weighted like this many scalar features, rather than one per dimension.
_VECTOR_WEIGHT = 4
_FEATURE_SCALE = np.where(
    np.arange(_N_FEATURES) < 2 * EMBEDDING_DIM,
    (EMBEDDING_DIM / _VECTOR_WEIGHT) ** 0.5,
    1,
)
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn a unit vector per hash bucket from all words in `text`. Buckets with no neighbours stay zero.

    Each task pre-aggregates its own rows. The sums are integers, so they are independent of partitioning.
    """
    texts = docs.select(text_or_empty("text").alias("text"))
    sums = texts.mapInArrow(
        partial(_sum_context_vectors, seed=seed), "slot long, sums array<long>"
    ).groupBy("slot")
    sums = sums.agg(
        array(*[F.sum(col("sums")[i]) for i in range(EMBEDDING_DIM)]).alias("sums")
    ).toArrow()
    vectors = np.zeros((N_HASH_BUCKETS, EMBEDDING_DIM))
    vectors[sums["slot"].to_numpy()] = to_matrix(sums["sums"]).reshape(
        -1, EMBEDDING_DIM
    )
    # A few frequent words dominate every context. Project out that shared direction to separate the vectors.
    mean_direction = _l2_normalize(vectors.sum(axis=0, keepdims=True))
    return _l2_normalize(vectors - vectors @ mean_direction.T * mean_direction).astype(
        np.float32
    )


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    # Use separate index vectors for left and right neighbours to capture word order.
    rng = np.random.default_rng(seed)
    nonzero_dims = rng.integers(
        EMBEDDING_DIM, size=(2, INDEX_VECTOR_NONZEROS, N_HASH_BUCKETS)
    )
    signs = rng.choice([-1, 1], size=nonzero_dims.shape)
    sums = np.zeros((N_HASH_BUCKETS, EMBEDDING_DIM), np.int64)
    for batch in slice_batches(batches):
        words = TokenizedTexts.split(batch["text"], _TOKEN_BYTE_CLASSES)
        buckets = _hash_to_buckets(words)
        starts = np.flatnonzero(words.remaining() > 1)
        bigrams, counts = np.unique(
            buckets[starts] * N_HASH_BUCKETS + buckets[starts + 1], return_counts=True
        )
        left, right = np.divmod(bigrams, N_HASH_BUCKETS)
        for side, (word, neighbor) in enumerate([(left, right), (right, left)]):
            for dim, sign in zip(nonzero_dims[side], signs[side]):
                np.add.at(
                    sums.ravel(),
                    word * EMBEDDING_DIM + dim[neighbor],
                    sign[neighbor] * counts,
                )
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_buckets, "sums": from_matrix(sums[nonzero_buckets])}
    )


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return features for each text: the mean and standard deviation of its word vectors, plus three scalars.

    The scalars are the log token count, the log ratio of tokens to distinct buckets, and the norm of the mean.
    """
    words = TokenizedTexts.split(texts, _TOKEN_BYTE_CLASSES)
    keys, counts = np.unique(
        words.owners() * N_HASH_BUCKETS + _hash_to_buckets(words), return_counts=True
    )
    rows, buckets = np.divmod(keys, N_HASH_BUCKETS)
    term_freqs = (counts / words.counts[rows]).astype(np.float32)
    bounds = rows.searchsorted(np.arange(len(texts) + 1))
    means, mean_squares = np.zeros((2, len(texts), EMBEDDING_DIM), np.float32)
    for row, (start, stop) in enumerate(pairwise(bounds.tolist())):
        embedded = vectors.take(buckets[start:stop], axis=0)
        means[row], mean_squares[row] = term_freqs[start:stop] @ embedded, term_freqs[
            start:stop
        ] @ (embedded * embedded)
    log_count, log_distinct = np.log1p(
        [words.counts, np.diff(bounds)], dtype=np.float32
    )
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return np.column_stack(
        [
            means,
            stds,
            log_count,
            log_count - log_distinct,
            np.linalg.norm(means, axis=1),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scaling parameters, both layers' weights and biases, and a calibration temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        steps: int = 2000,
        seed: int = 0,
    ) -> Self:
        """Learn word vectors from all `docs` and train the network on at most `max_examples` labelled ones.

        `labels` has `doc_id` and `quality` columns. Rows whose quality is not 0 or 1 are ignored, and an id
        with conflicting labels is treated as 0. Identical texts with the same label are deduplicated. One
        fifth of the examples is held out to calibrate the temperature. With no examples, every text scores 0.5.
        """
        vectors = learn_word_vectors(docs, seed)
        examples = _sample_examples(docs, labels, vectors, max_examples, seed)
        rng = np.random.default_rng(seed)
        hidden_weights = rng.normal(0, _N_FEATURES**-0.5, (_N_FEATURES, HIDDEN_UNITS))
        weights = (
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(examples):
            return cls(vectors, np.zeros(_N_FEATURES), np.ones(_N_FEATURES), weights)

        features = to_matrix(examples["pool"])
        targets = examples["quality"].to_numpy()
        model = cls(
            vectors,
            features.mean(axis=0),
            (features.std(axis=0) + 1e-3) * _FEATURE_SCALE,
            weights,
        )
        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_DIVISOR == 0
        train_idx = np.flatnonzero(~is_holdout)

        def compute_gradients() -> tuple:
            batch_idx = rng.choice(train_idx, _BATCH_SIZE)
            inputs, hidden, logits = model._forward(features[batch_idx])
            grad_logits = (_sigmoid(logits) - targets[batch_idx]) / len(batch_idx)
            grad_hidden = np.outer(grad_logits, weights[2]) * (hidden > 0)
            return (
                inputs.T @ grad_hidden + _WEIGHT_DECAY * weights[0],
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits + _WEIGHT_DECAY * weights[2],
                grad_logits.sum(keepdims=True),
            )

        optimize_adam(weights, compute_gradients, steps, rate=0.01)
        logits = model._forward(features[is_holdout])[2]
        return replace(model, temperature=fit_temperature(logits, targets[is_holdout]))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self._forward(pool(texts, self.vectors))[2] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality_score` column with the probability of label 1, based only on each row's full `text`.

    Null text is scored as empty text, whose features are all zero. Rows are scored independently,
    regardless of id or length. An existing `quality_score` column is overwritten; all other columns
    are preserved.
    """
    # Broadcast only the embedding table: executors cannot unpickle a broadcast whose class is not installed.
    vectors_bc = docs.sparkSession.sparkContext.broadcast(model.vectors)
    classifier = replace(model, vectors=None)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            replace(classifier, vectors=vectors_bc.value).probabilities(texts)
        )

    return docs.withColumn(
        "quality_score", apply_text_udf(score_texts, "double", "text")
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling, to avoid overconfidence on a perfectly classified set.
    """
    if not len(targets):
        return 1.0
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1).argmin()
        ]
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int, seed: int
) -> pa.Table:
    """Collect the label (`quality`) and features (`pool`) of up to `limit` distinct texts, ordered by text hash."""
    valid_labels = labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    rand_key = pmod(xxhash64("doc_id", lit(seed)), lit(2**40)) / 2**40
    # Downsample before the top-N, so that a large number of tasks do not each emit `limit` rows.
    sampled = (
        valid_labels.filter(rand_key * valid_labels.count() < 2 * limit)
        .orderBy(rand_key, "doc_id")
        .limit(limit)
    )

    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    features = apply_text_udf(
        lambda texts: from_matrix(pool(texts, vectors_bc.value)), "array<float>", "text"
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = examples.select(
        xxhash64("text").alias("version"), "quality", features.alias("pool")
    ).distinct()
    return examples.orderBy("version", "quality").limit(limit).toArrow()


def _hash_to_buckets(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() % N_HASH_BUCKETS).astype(np.int64)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
