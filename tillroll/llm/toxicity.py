"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled examples.

Texts are compared by the exact cosine similarity of their TF-IDF vectors (`terms`), and neighbours are retrieved from a
block-max inverted index (`block_max`). The index holds a bounded sample of the labelled rows and is serialized with the
tasks, so scoring takes one pass without a shuffle. The neighbours are returned as evidence for each score.
"""

import functools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import sizes_to_offsets, per_text, sigmoid
from tillroll.llm.block_max import BlockMaxIndex, SparseRows
from tillroll.llm.rows import (
    sample_labelled_examples,
    materialize_with_cleanup,
    with_struct_fields,
)
from tillroll.llm.terms import (
    collect_term_counts,
    inverse_document_frequencies,
    select_discriminative_terms,
    term_counts,
    tf_idf,
)
from tillroll.scratch import scratch_scope

THRESHOLD = 0.3

# Cosine distance at which a vote has half the weight of an exact match.
_HALF_VOTE_DISTANCE = 0.1
_SCORE_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"

_Neighbours = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples with their `doc_ids` and `labels`, and the `slope` and `intercept` that calibrate votes."""

    vocabulary: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def nearest(self, vectors: SparseRows, k: int) -> list[_Neighbours]:
        """Return each vector's `k` nearest examples and cosine similarities. Duplicate vectors share one search."""

        @functools.cache
        def search(terms: tuple[int, ...], weights: tuple[float, ...]) -> _Neighbours:
            return self.index.nearest(np.array(terms, int), np.array(weights), k)

        return [
            search(*(tuple(part.tolist()) for part in vectors.row(i)))
            for i in range(len(vectors))
        ]

    def toxic_share(self, example_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the inverse-distance-weighted share of toxic votes, or 0 if there are no neighbours."""
        weights = 1 / (1 - cosines + _HALF_VOTE_DISTANCE)
        return (
            weights @ self.labels[example_indices] / weights.sum()
            if len(weights)
            else 0.0
        )

    def judge(self, texts: pa.Array) -> list:
        """Return the score, matched discriminative terms and evidence for each text."""
        counts, _ = term_counts(texts, self.vocabulary)
        matches = self.nearest(tf_idf(counts, self.idf), self.neighbours)
        vote_shares = np.array(
            [self.toxic_share(*neighbours) for neighbours in matches]
        )

        is_discriminative = counts.terms > 0
        terms = pa.array(self.vocabulary).take(counts.terms[is_discriminative])
        indices, cosines = map(np.concatenate, zip(*matches, strict=True))
        evidence = pa.record_batch(
            {
                "doc_id": self.doc_ids[indices],
                "toxic": self.labels[indices],
                "cosine": cosines,
            }
        )
        return [
            sigmoid(self.slope * vote_shares + self.intercept),
            pa.ListArray.from_arrays(
                sizes_to_offsets(is_discriminative)[counts.offsets], terms
            ),
            pa.ListArray.from_arrays(
                sizes_to_offsets([len(rows) for rows, _ in matches]),
                evidence.to_struct_array(),
            ),
        ]


@scratch_scope()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    neighbours: int = 9,
) -> ToxicityModel:
    """Train a model on at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

    Null ids and labels are ignored. Duplicate ids or texts count once, as toxic if any of their labels is toxic. Scores
    are calibrated on leave-one-out votes over the examples. If no example is toxic, all scores are 0.
    """
    examples = materialize_with_cleanup(
        sample_labelled_examples(documents, labels, "toxic", max_examples)
    )
    vocabulary = select_discriminative_terms(examples)
    table, counts = collect_term_counts(examples, vocabulary)
    idf = inverse_document_frequencies(counts, len(vocabulary))

    # Sort examples with the same terms together to tighten the index's per-block upper bounds.
    order = np.array(
        sorted(range(len(counts)), key=lambda i: counts.row(i)[0].tolist()), int
    )
    vectors = tf_idf(counts.take(order), idf)
    doc_ids, is_toxic = (table[name].to_numpy()[order] for name in ("doc_id", "label"))
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex.of(vectors, len(vocabulary)),
        doc_ids,
        is_toxic,
        neighbours,
    )
    return _fit_platt_scaling(model, vectors) if is_toxic.any() else model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the `score` of each row's full `text`, its discriminative `terms`, and its nearest examples as `evidence`.

    The score is the probability that the text is toxic. Ties between neighbours are broken by index order. A text that
    is null or has no words has no evidence, and is scored as if all votes were non-toxic. Rows with null or duplicate
    ids are scored normally, and empty input gives empty output. Existing columns with these three names are replaced.
    """
    return with_struct_fields(documents, per_text(model.judge, _SCORE_SCHEMA))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below the threshold, with their columns unchanged."""
    return documents.where(per_text(model.judge, _SCORE_SCHEMA)["score"] < threshold)


def _fit_platt_scaling(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    """Fit Platt scaling by Newton's method: a logistic regression of smoothed labels on leave-one-out vote shares."""
    vote_shares = []
    for query_index, (indices, cosines) in enumerate(
        model.nearest(vectors, model.neighbours + 1)
    ):
        other_positions = np.flatnonzero(indices != query_index)[: model.neighbours]
        vote_shares.append(
            model.toxic_share(indices[other_positions], cosines[other_positions])
        )
    features = np.column_stack([vote_shares, np.ones(len(vote_shares))])
    num_toxic = model.labels.sum()
    targets = np.where(
        model.labels,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(vote_shares) - num_toxic + 2),
    )

    weights, l2_penalty = np.zeros(2), 1e-3
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + l2_penalty * weights
        )
    return replace(model, slope=weights[0], intercept=weights[1])
