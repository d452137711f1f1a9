"""Quality scoring with multiple-instance learning: a document is a bag of passages, and only the bag has a label.

The network follows Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). It encodes
each passage, pools the encodings with gated attention and classifies the weighted mean. The model can therefore learn
from the labels whether a few bad passages should determine a long document's score or be ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    segment_ids,
    iter_chunks,
    concat_ranges,
    sigmoid,
)
from loanlens.llm.passages import N_FEATURES, PASSAGE_BYTES, extract_passage_features
from loanlens.llm.training import sample_labelled_examples

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.005
_L2_PENALTY = 0.001
# Floor the standard deviation so features that were nearly constant in training are not amplified at inference.
_MIN_STD = 0.05


class Network(NamedTuple):
    """The weights of each layer. A layer's bias, if any, is stored as its last row."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained network with the mean and standard deviation (``spread``) used to standardise its inputs."""

    network: Network
    mean: np.ndarray
    spread: np.ndarray

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score``, the probability that the text is high quality, and per-passage ``attention``.

        Null and empty texts are both scored as a single empty passage.
        """

        @F.arrow_udf("score double, attention array<float>")
        def quality(texts: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(texts)
            chunks = []
            for start, end in iter_chunks(offsets):
                features, bag_sizes = extract_passage_features(
                    data, offsets[start : end + 1]
                )
                activations = _forward(
                    self.network, (features - self.mean) / self.spread, bag_sizes
                )
                attention = pa.ListArray.from_arrays(
                    sizes_to_offsets(bag_sizes),
                    activations.attention.astype(np.float32),
                )
                chunks.append(
                    pa.StructArray.from_arrays(
                        [activations.scores, attention], ["score", "attention"]
                    )
                )
            return pa.concat_arrays(chunks)

        return quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 10_000,
    max_passages: int = 100_000,
    steps: int = 1_000,
    seed: int = 0,
) -> QualityModel:
    """Train the network on documents labelled 0 or 1; see :func:`sample_labelled_examples` for invalid label handling.

    Feature extraction runs in Spark, and the small network is trained locally. With no training examples, the model
    scores every text 0.5.

    :param max_examples: maximum number of labelled documents to train on.
    :param max_passages: maximum total number of passages in those documents. Documents are never truncated.
    """
    features, bag_sizes, targets = _collect_training_bags(
        sample_labelled_examples(docs, labels, label_col, max_examples), max_passages
    )
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    if not len(targets):
        return QualityModel(network, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), _MIN_STD)
    _fit(network, (features - mean) / std, bag_sizes, targets, steps, rng)
    return QualityModel(network, mean, std)


def _collect_training_bags(
    examples: DataFrame, max_passages: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, passage counts and labels for examples in ``draw`` order, up to ``max_passages`` in total."""
    candidates_df = examples.withColumn(
        "passages", F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    )
    # Drop oversized documents so that a single one cannot use up the passage budget.
    candidates_df = candidates_df.filter(F.col("passages") <= max_passages / 10)
    sizes = candidates_df.select("draw", "passages").toArrow().sort_by("draw")
    over_budget_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) > max_passages
    ]
    selected_df = (
        candidates_df.filter(F.col("draw") < int(over_budget_draws[0]))
        if len(over_budget_draws)
        else candidates_df
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, bag_sizes = extract_passage_features(
                *flatten_bytes(batch["text"])
            )
            bags = pa.ListArray.from_arrays(
                sizes_to_offsets(bag_sizes) * N_FEATURES, features.ravel()
            )
            yield batch.select(["draw", "label", "passages"]).append_column(
                "measures", bags
            )

    schema = "draw long, label double, passages long, measures array<float>"
    table = selected_df.mapInArrow(extract_features, schema).toArrow().sort_by("draw")
    flat_features = table["measures"].combine_chunks().flatten().to_numpy()
    return (
        flat_features.reshape(-1, N_FEATURES),
        table["passages"].to_numpy(),
        table["label"].to_numpy(),
    )


def _init_network(rng: np.random.Generator) -> Network:
    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(n_inputs), (n_inputs + 1, n_outputs))

    return Network(
        encoder=init_layer(N_FEATURES, _ENCODING_SIZE),
        content=init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        attention=np.zeros(_ATTENTION_SIZE),
        classifier=np.zeros(_ENCODING_SIZE + 1),
    )


def _fit(
    network: Network,
    inputs: np.ndarray,
    bag_sizes: np.ndarray,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy with Adam, updating the weights in place and decaying the learning rate to zero."""
    offsets = sizes_to_offsets(bag_sizes)
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in network]
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(bag_sizes), size=_BATCH_SIZE)
        gradients = _compute_gradients(
            network,
            inputs[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])],
            bag_sizes[bag_ids],
            targets[bag_ids],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments, strict=True
        ):
            gradient += _L2_PENALTY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(
    network: Network, inputs: np.ndarray, bag_sizes: np.ndarray
) -> _Activations:
    """Run the forward pass. ``inputs`` has one row per passage, and ``bag_sizes`` holds each bag's passage count."""

    def affine(values: np.ndarray, layer: np.ndarray) -> np.ndarray:
        return values @ layer[:-1] + layer[-1]

    starts = sizes_to_offsets(bag_sizes)[:-1]
    bag_ids = segment_ids(bag_sizes)
    encoded = np.tanh(affine(inputs, network.encoder))
    content = np.tanh(affine(encoded, network.content))
    gate = sigmoid(affine(encoded, network.gate))
    attention_logits = (content * gate) @ network.attention
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return _Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(affine(pooled, network.classifier)),
    )


def _compute_gradients(
    network: Network, inputs: np.ndarray, bag_sizes: np.ndarray, targets: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy. ``grad_score``, ``grad_content`` and ``grad_gate`` are pre-activation."""

    def compute_layer_grad(values: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
        return np.concatenate(
            (values.T @ grad_output, grad_output.sum(axis=0, keepdims=True))
        )

    encoded, content, gate, attention, pooled, scores = _forward(
        network, inputs, bag_sizes
    )
    bag_ids = segment_ids(bag_sizes)
    grad_score = (scores - targets) / len(targets)
    grad_pooled = np.outer(grad_score, network.classifier[:-1])[bag_ids]
    grad_attention_logits = attention * (grad_pooled * (encoded - pooled[bag_ids])).sum(
        axis=1
    )
    grad_gated = np.outer(grad_attention_logits, network.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        attention[:, None] * grad_pooled
        + grad_content @ network.content[:-1].T
        + grad_gate @ network.gate[:-1].T
    )
    return Network(
        encoder=compute_layer_grad(inputs, grad_encoded * (1 - encoded**2)),
        content=compute_layer_grad(encoded, grad_content),
        gate=compute_layer_grad(encoded, grad_gate),
        attention=(content * gate).T @ grad_attention_logits,
        classifier=compute_layer_grad(pooled, grad_score),
    )
