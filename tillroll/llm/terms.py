"""Discriminative term selection and TF-IDF vectorization.

A term is a lowercase word or a stem: the first three to seven characters of a longer word, followed by `*`. Stems match
word forms that are missing from the examples. Over the full vocabulary, cosine similarity would reflect language and
topic, so only terms associated with the label become features. One extra feature is `ANY_WORD`, the empty stem that
matches every word. With it, a vector's direction reflects the share of discriminative terms in the text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    sizes_to_offsets,
    per_text,
    pieces,
    positions_in_runs,
    sanitize_text,
)
from tillroll.llm.block_max import SparseRows
from tillroll.llm.rows import expand_struct

ANY_WORD = "*"

_STEM_LENGTHS = (0, 3, 4, 5, 6, 7)
_MAX_WORD_LENGTH = 40

# Cap on each term's count per example during term selection.
_MAX_TERM_COUNT = 5
# Critical value of the G statistic at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83


def term_counts(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return the term counts of each full text and the vocabulary, which defaults to all observed terms."""
    tokens = pc.utf8_split_whitespace(texts)
    # Dictionary-encode so the expensive steps run once per distinct whitespace-delimited token.
    encoded = tokens.flatten().dictionary_encode()
    source_ids, terms = _extract_terms(encoded.dictionary)
    vocab_terms = (
        pc.unique(terms) if vocabulary is None else pa.array(vocabulary, terms.type)
    )
    term_ids = pc.index_in(terms, vocab_terms).fill_null(-1).to_numpy()
    source_ids = source_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]

    terms_per_token = np.bincount(source_ids, minlength=len(encoded.dictionary))
    token_ids = encoded.indices.to_numpy()
    sizes = terms_per_token[token_ids]
    entries = np.repeat(
        sizes_to_offsets(terms_per_token)[token_ids], sizes
    ) + positions_in_runs(sizes)
    row_indices = np.repeat(pc.list_parent_indices(tokens).to_numpy(), sizes)
    pairs, counts = np.unique(
        row_indices << 32 | term_ids[np.argsort(source_ids)][entries],
        return_counts=True,
    )
    return (
        SparseRows(
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
            pairs & 0xFFFFFFFF,
            counts,
        ),
        vocab_terms,
    )


def inverse_document_frequencies(counts: SparseRows, num_terms: int) -> np.ndarray:
    return 1 + np.log(
        (1 + len(counts)) / (1 + np.bincount(counts.terms, minlength=num_terms))
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with log-scaled term frequencies."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    row_indices = counts.owners()
    return SparseRows(
        counts.offsets,
        counts.terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )


def collect_term_counts(
    examples: DataFrame, vocabulary: Sequence[str]
) -> tuple[pa.Table, SparseRows]:
    """Collect the `doc_id`, `label` and term counts of a bounded set of examples, ordered by the hash of `doc_id`."""

    def count_terms(texts: pa.Array) -> list[pa.Array]:
        counts, _ = term_counts(texts, vocabulary)
        return [
            pa.ListArray.from_arrays(counts.offsets, values)
            for values in (counts.terms, counts.weights)
        ]

    count_columns = expand_struct(
        per_text(count_terms, "terms array<int>, counts array<int>")
    )
    table = (
        examples.select(
            "doc_id", "label", F.xxhash64("doc_id").alias("draw"), count_columns
        )
        .toArrow()
        .sort_by("draw")
    )
    terms, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    return table, SparseRows(
        sizes_to_offsets(pc.list_value_length(table["terms"]).to_numpy()), terms, counts
    )


def select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return `ANY_WORD` and the terms that are significantly more frequent in positive examples than in negative ones.

    Selection is greedy, and each selected term halves the weight of the examples that contain it. This covers rare
    kinds of positive text and avoids incidental words from heavily duplicated ones. The significance test is the only
    stopping criterion. Each term consumes some weight, so there are always fewer selected terms than examples.
    """
    num_pos, num_neg = examples.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not (num_pos and num_neg):
        return [ANY_WORD]
    candidates = _find_candidate_terms(examples, num_pos, num_neg)
    if not len(candidates):
        return [ANY_WORD]
    terms = candidates["term"].to_pylist()
    neg_counts = candidates["negatives"].to_numpy()
    _, counts = collect_term_counts(examples.where("label"), terms)

    selected_ids = []
    weights = np.ones(len(counts))
    row_indices = counts.owners()
    capped_counts = np.minimum(counts.weights, _MAX_TERM_COUNT)
    while len(selected_ids) < len(terms):
        pos_counts = np.bincount(
            counts.terms, weights[row_indices] * capped_counts, len(terms)
        )
        g_scores = _g_statistic(pos_counts, neg_counts, num_pos, num_neg)
        g_scores[selected_ids] = 0
        if g_scores.max() < _SIGNIFICANCE_THRESHOLD:
            break
        selected_ids.append(g_scores.argmax())
        weights[row_indices[counts.terms == selected_ids[-1]]] /= 2
    return [ANY_WORD, *(terms[term_id] for term_id in selected_ids)]


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract words and stems from tokens, returning parallel arrays of source token indices and terms."""
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    words = word_lists.flatten()
    source_ids = pc.list_parent_indices(word_lists).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    is_valid_word = (lengths > 0) & (lengths <= _MAX_WORD_LENGTH)
    parts = [(source_ids[is_valid_word], words.filter(is_valid_word))]
    for stem_length in _STEM_LENGTHS:
        has_stem = lengths > stem_length
        stems = pc.utf8_slice_codeunits(words.filter(has_stem), 0, stem_length)
        parts.append(
            (source_ids[has_stem], pc.binary_join_element_wise(stems, "*", ""))
        )
    return np.concatenate([source_ids for source_ids, _ in parts]), pa.concat_arrays(
        [terms for _, terms in parts]
    )


def _find_candidate_terms(examples: DataFrame, num_pos: int, num_neg: int) -> pa.Table:
    """Return the terms that occur in multiple positive examples and are significant at full weight.

    Longer terms sort first so they win ties. Weights only decrease, so no other term can become significant later.
    """

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        ):
            counts, terms = term_counts(chunk["text"])
            is_positive = chunk["label"].to_numpy(zero_copy_only=False)[counts.owners()]
            capped = np.minimum(counts.weights, _MAX_TERM_COUNT)
            sums = (
                np.bincount(counts.terms, weights)
                for weights in (
                    is_positive,
                    capped * is_positive,
                    capped * ~is_positive,
                )
            )
            yield pa.record_batch(
                [terms, *(column.astype(np.int64) for column in sums)],
                ["term", *sum_columns],
            )

    def filter_significant(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            g_scores = _g_statistic(
                batch["positives"].to_numpy(),
                batch["negatives"].to_numpy(),
                num_pos,
                num_neg,
            )
            yield batch.filter(g_scores >= _SIGNIFICANCE_THRESHOLD)

    texts = examples.select("label", sanitize_text("text").alias("text"))
    sum_columns = ("holders", "positives", "negatives")
    counts = texts.mapInArrow(
        count_terms_by_label,
        "term string, holders bigint, positives bigint, negatives bigint",
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    shared_terms = counts.where((F.col("holders") > 1) & (F.col("term") != ANY_WORD))
    candidates = (
        shared_terms.mapInArrow(filter_significant, shared_terms.schema)
        .withColumn("length", F.length("term"))
        .toArrow()
    )
    return candidates.sort_by([("length", "descending"), ("term", "ascending")])


def _g_statistic(
    pos_counts: np.ndarray, neg_counts: np.ndarray, num_pos: int, num_neg: int
) -> np.ndarray:
    """Return each term's G statistic against equal rates in both classes, or 0 if its rate is higher in negatives."""
    observed = np.array([pos_counts, neg_counts]) + 1e-9
    expected = (
        observed.sum(axis=0) * np.array([[num_pos], [num_neg]]) / (num_pos + num_neg)
    )
    return (
        2
        * (observed * np.log(observed / expected)).sum(axis=0)
        * (observed[0] > expected[0])
    )
