"""An interpretable quality classifier: an additive model over text quality signals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from lapsewise.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from lapsewise.llm.batches import to_list_array, flatten_list_array
from lapsewise.llm.frames import apply_text_udf
from lapsewise.llm.signals import RATIO_COLUMNS, compute_signals
from lapsewise.sources.scratch import materialize

FEATURES = ("log_words", "mean_word_chars", "log_words_per_line", *RATIO_COLUMNS)
MAX_TRAINING_ROWS = 100_000
THRESHOLD = 0.7


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: Boosting = Boosting(),
) -> AdditiveModel:
    """Train a model to predict ``quality`` (1 = good) on at most ``max_rows`` labelled documents.

    The documents with the lowest id hashes are sampled, so the sample is independent of
    partitioning. Null ids and labels are ignored, multiple labels for a document are averaged, and
    duplicate rows count once. With only one class, the model predicts the smoothed base rate for
    every text; with no labels, it predicts 0.5.
    """
    targets = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    targets = targets.agg(avg((col("quality") == 1).cast("int")).alias("outcome"))
    matched_targets = targets.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = _sample_by_hash(materialize(matched_targets), max_rows)

    def extract_features(texts: pa.StringArray) -> pa.Array:
        return to_list_array(
            text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = apply_text_udf(extract_features, "array<double>").alias("features")
    examples = labelled.select("doc_id", features, "outcome").distinct()
    examples = examples.withColumn("order", xxhash64("doc_id", "features"))
    train_table = (
        materialize(examples.orderBy("order").limit(max_rows))
        .toArrow()
        .sort_by("order")
    )
    feature_matrix = flatten_list_array(train_table["features"].combine_chunks())[
        0
    ].reshape(-1, len(FEATURES))
    return fit_additive_model(
        feature_matrix, train_table["outcome"].to_numpy(), settings
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Reads only ``text``, without truncation. Null text is scored as an empty string, whose signals
    are all 0. Duplicate rows get identical scores, and empty input produces empty output. Other
    columns pass through, except that existing ``score`` and ``predicted`` columns are overwritten.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.probabilities(text_features(texts))), "double"
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    signals = compute_signals(texts)
    n_words = signals["n_words"]
    signals["log_words"] = np.log1p(n_words)
    signals["mean_word_chars"] = signals["word_chars"] / np.maximum(n_words, 1)
    signals["log_words_per_line"] = np.log1p(
        n_words / np.maximum(signals["n_lines"], 1)
    )
    return np.column_stack([signals[name] for name in FEATURES])


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``doc_id`` hashes.

    A loose hash threshold prefilters the input, so only about ``2 * size`` rows are sorted.
    """
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = df.where(normalized_hash * df.count() <= 2 * size + 100)
    return materialize(candidates.orderBy(xxhash64("doc_id")).limit(size))
