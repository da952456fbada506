"""A fastText-style toxicity classifier: mean-pooled subword embeddings followed by a linear softmax.

The embeddings and the softmax layer are trained jointly (Joulin et al., 2017; Bojanowski et al.,
2017). An out-of-vocabulary word still gets the embeddings of the character n-grams it shares with
known words, so misspelt insults are recognised.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import measure_texts
from starmart.llm.documents import texts, text_or_empty
from starmart.llm.ngrams import TEXT_BYTES_PER_BATCH, NgramBags, NgramConfig
from starmart.llm.training import minimise_with_adam, build_training_set
from starmart.llm.words import Words

FEATURES = NgramConfig(character_sizes=(4, 5, 6, 7), plain=True)

_REGULARISATION = 0.1
# Prior class probabilities: (non-toxic, toxic).
_PRIOR = (0.9, 0.1)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `vectors[i]` is the embedding of `buckets[i]`; uninformative buckets embed to zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        # Both steps are linear, so projecting before averaging gives the same logits with less work.
        bags = NgramBags(words, FEATURES)
        logits = np.column_stack(
            [
                bags.mean(self.buckets, column)
                for column in (self.vectors @ self.output).T
            ]
        )
        return _softmax(logits + self.bias)[:, 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12000,
    embedding_dim: int = 16,
) -> ToxicityModel:
    """Train on at most `max_examples` documents, given `labels` as (doc_id, 1 if toxic else 0).

    Features come from the text only. Without valid labels, every text scores 0.1.
    """
    training_set = build_training_set(docs, labels, FEATURES, max_examples)
    targets = np.eye(2, dtype=np.float32)[training_set.labels]
    rng = np.random.default_rng(0)
    vectors = np.zeros((len(training_set.buckets), embedding_dim), np.float32)
    weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(np.float32)
    bias = np.log(_PRIOR).astype(np.float32)

    def compute_gradients(batch_idx: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = training_set.inputs.take(batch_idx)
        logits = np.column_stack([inputs @ column for column in (vectors @ weights).T])
        errors = (_softmax(logits + bias) - targets[batch_idx]) / len(batch_idx)
        bucket_grads = np.column_stack(
            [inputs.weighted_sum(column) for column in errors.T]
        )
        decay = _REGULARISATION / len(targets)
        return (
            bucket_grads @ weights.T + decay * vectors,
            vectors.T @ bucket_grads + decay * weights,
            errors.sum(0),
        )

    minimise_with_adam(
        [vectors, weights, bias], compute_gradients, len(targets), steps=1000, rate=0.03
    )
    return ToxicityModel(
        training_set.buckets, vectors * training_set.scales[:, None], weights, bias
    )


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    return measure_texts(
        spark,
        text_or_empty(),
        lambda batch: model.score(Words(batch)),
        TEXT_BYTES_PER_BATCH,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return (doc_id, score from 0 to 1, predicted 1 or 0) for every row, without a shuffle.

    Null and empty texts are scored as an empty bag of n-grams. Null and duplicate ids are preserved.
    """
    scores = texts(docs).select(
        "doc_id", _toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_non_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows for which `score_toxicity` predicts 0, with all columns unchanged.

    Rows are scored as they are read, so no text is shuffled. Null texts are treated as empty.
    """
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)
