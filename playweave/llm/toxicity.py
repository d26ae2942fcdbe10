"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

import math
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, make_valid_utf8

from playweave.functions.numbers import seeded_uniform
from playweave.llm.columns import coalesce_to_empty, per_text
from playweave.llm.kernels.ftrl import (
    NUM_FEATURES,
    Ftrl,
    compute_feature_association,
    extract_hashed_features,
    sigmoid,
)
from playweave.llm.kernels.text import steps
from playweave.sources import files
from playweave.sources.scratch import materialize, scratch_scope
from playweave.sources.storable import Persistable

COUNT_BLOCKS = 256
CHARS_PER_COUNTING_TASK = 2**24
SATURATION_MARGIN = 30.0
TERM_DTYPE = np.dtype([("coordinate", "<i4"), ("strength", "<f2")])


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for sampling, feature selection and FTRL training.

    Training samples whole labelled texts by hash, up to an expected ``sample_chars`` characters.
    A feature is selected if its G statistic against the label is at least ``min_evidence``; the
    default corresponds to p = 0.01. The L1 penalty and the hash space size bound the model size.
    """

    sample_chars: int = 100_000_000
    min_evidence: float = 6.6
    epochs: int = 8
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel(Persistable):
    """Sparse logistic regression model storing sorted feature ids and their non-zero weights."""

    features: list[int]
    weights: list[float]
    bias: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Train on ``text`` and a binary label, ignoring rows whose label is null or not 0 or 1.

        Examples are deduplicated. With no toxic examples every score is about 0, and with only
        toxic examples every score is about 1.
        """
        examples = labelled_df.filter(col(label_col).isin(0, 1)).select(
            make_valid_utf8(coalesce_to_empty()).alias("text"),
            col(label_col).cast("int").alias("label"),
        )
        total_chars = examples.agg(F.sum(length("text") + 1)).first()[0] or 1
        with_random = examples.withColumn(
            "draw", seeded_uniform(settings.seed, "text", "label")
        )
        with scratch_scope():
            is_sampled = col("draw") < settings.sample_chars / total_chars
            sample = materialize(with_random.filter(is_sampled).distinct())
            base_rate = sample.agg(avg("label")).first()[0] or 0.0
            if base_rate in (0.0, 1.0):
                return cls(
                    [], [], SATURATION_MARGIN if base_rate else -SATURATION_MARGIN
                )
            num_partitions = math.ceil(
                min(total_chars, settings.sample_chars) / CHARS_PER_COUNTING_TASK
            )
            features, scales = _select_features(
                sample.coalesce(num_partitions), base_rate, settings
            )
            *weights, bias = _fit_logistic_regression(
                sample, features, scales, settings
            )
        nonzero = np.flatnonzero(weights)
        return cls(
            features[nonzero].tolist(), np.take(weights, nonzero).tolist(), float(bias)
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/weights.json", asdict(self))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**files.read_json(spark, f"{folder}/weights.json"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (0 or 1).

        A score of exactly 0.5 predicts 1. Null or empty text is scored by the bias alone, and
        duplicate rows get identical scores. Empty input returns an empty result. Existing columns
        with these names are overwritten, so rename a language ``score`` first to preserve it.
        """
        params = np.array(self.features, np.int64), np.array(self.weights), self.bias
        broadcast_params = docs.sparkSession.sparkContext.broadcast(params)

        def make_scorer():
            features, weights, bias = broadcast_params.value
            feature_mask = np.zeros(NUM_FEATURES, bool)
            feature_mask[features] = True

            def score_batch(texts: list[str]) -> np.ndarray:
                row_ids, feature_ids, values = extract_hashed_features(
                    texts, feature_mask
                )
                terms = values * weights[np.searchsorted(features, feature_ids)]
                return sigmoid(bias + np.bincount(row_ids, terms, len(texts)))

            return score_batch

        scored = docs.withColumn("score", per_text(make_scorer, "double", once=True))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _select_features(
    sample: DataFrame, base_rate: float, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of discriminative features in ascending order, and their scale factors.

    A few words can determine the label of a long text. Scaling each feature by its log odds ratio
    (Wang and Manning, 2012) lets the model learn those words before it overfits to common ones.
    """
    min_evidence = settings.min_evidence

    def count_features(batches):
        counts = np.zeros(2 * NUM_FEATURES, np.int32)
        for batch in batches:
            for chunk in steps(batch["text"]):
                row_ids, features, _ = extract_hashed_features(
                    batch["text"][chunk].to_pylist()
                )
                np.add.at(
                    counts,
                    2 * features + batch["label"][chunk].to_numpy()[row_ids],
                    np.int32(1),
                )
        for block_id, block_counts in enumerate(np.split(counts, COUNT_BLOCKS)):
            yield pa.record_batch(
                {"block": [block_id], "counts": [block_counts.tobytes()]}
            )

    def select_significant(partial_counts: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(packed.as_buffer(), np.int32)
            for packed in partial_counts["counts"]
        )
        counts = counts.reshape(-1, 2)
        candidates = np.flatnonzero(counts[:, 0] + counts[:, 1] > 1)
        g_statistics, scales = compute_feature_association(
            *counts[candidates].T, base_rate
        )
        features = candidates + partial_counts["block"][0].as_py() * len(counts)
        feature_stats = pa.table(
            {"feature": features, "value": scales, "evidence": g_statistics}
        )
        return feature_stats.filter(g_statistics >= min_evidence)

    blocks = sample.mapInArrow(count_features, "block bigint, counts binary").groupBy(
        "block"
    )
    significant = blocks.applyInArrow(
        select_significant, "feature bigint, value double, evidence double"
    )
    selected = significant.toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), selected["value"].to_numpy()


def _fit_logistic_regression(
    sample: DataFrame,
    features: np.ndarray,
    scales: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Train with FTRL and return the feature weights followed by the bias.

    Executors extract the selected features from the sampled texts; training runs on the driver.
    """

    def make_featurizer():
        feature_mask = np.zeros(NUM_FEATURES, bool)
        feature_mask[features] = True

        def featurize_batch(texts: list[str]) -> list[bytes]:
            row_ids, feature_ids, values = extract_hashed_features(texts, feature_mask)
            terms = np.empty(len(row_ids), TERM_DTYPE)
            terms["coordinate"], terms["strength"] = (
                np.searchsorted(features, feature_ids),
                values,
            )
            offsets = np.searchsorted(row_ids, np.arange(1, len(texts)))
            return [
                row_terms.tobytes() + bias_term
                for row_terms in np.split(terms, offsets)
            ]

        return featurize_batch

    bias_term = np.array([(len(features), 1.0)], TERM_DTYPE).tobytes()
    featurized = sample.select(
        "draw", "label", per_text(make_featurizer, "binary").alias("terms")
    )
    table = featurized.toArrow().sort_by("draw")
    labels = table["label"].to_numpy()
    examples = [
        np.frombuffer(packed.as_buffer(), TERM_DTYPE) for packed in table["terms"]
    ]
    scales = np.append(scales, 1.0)
    optimizer = Ftrl(
        len(scales), settings.alpha, settings.beta, settings.l1, settings.l2
    )
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            indices = examples[row]["coordinate"].astype(np.intp)
            optimizer.learn(
                indices, scales[indices] * examples[row]["strength"], labels[row]
            )
    return optimizer.weights() * scales
