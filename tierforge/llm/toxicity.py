"""Toxicity classification using multiple-instance learning: labels are per document, scores are per sentence.

A sentence's probability is a logistic function of the summed weights of its words and stems. A document is toxic
if any sentence is, so its score is their noisy-OR, ``1 - (1 - leak) * prod(1 - p)``. Fitting that score to the
labels trains the sentence model, which can then identify the toxic sentences.

Probabilities are shifted so that a sentence without cue words scores exactly zero. Length alone therefore never
makes a document toxic, and a single toxic sentence is not diluted in a long document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.llm.batches import iter_chunks
from tierforge.llm.words import Words
from tierforge.sources.scratch import stage

TOXICITY_THRESHOLD = 0.5

STEM_LENGTH = 5
SENTENCE_BIAS = -2.0
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 2.0
L1_PENALTY, L2_PENALTY = 0.02, 1.0
STEPS, STEP_SIZE = 400, 0.1

_SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]
)
_ASSESSMENT_TYPE = pa.struct(
    [("score", pa.float64()), ("offending", pa.list_(_SENTENCE_TYPE))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model parameters: sorted hashes of the cue words and stems, their weights, and the leak probability.

    ``leak`` is the probability that a text with no cues is toxic.
    """

    cues: tuple[int, ...]
    weights: tuple[float, ...]
    leak: float

    def to_json(self) -> str:
        return json.dumps([self.cues, self.weights, self.leak])

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        cues, weights, leak = json.loads(text)
        return cls(tuple(cues), tuple(weights), leak)

    def assess(self, text: Column) -> Column:
        """Return a struct with the document-level ``score`` and the ``offending`` sentence spans."""

        @F.arrow_udf(
            "score double, offending array<struct<start long, length long, score double>>"
        )
        def toxicity(texts: pa.Array) -> pa.Array:
            cues = np.array(self.cues, np.int64)
            weights = np.array(self.weights)
            results = (
                row
                for chunk in iter_chunks(texts)
                for row in _score_texts(Words(chunk), cues, weights, self.leak)
            )
            return pa.array(results, _ASSESSMENT_TYPE)

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    max_cues: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_per_class`` documents per class, sampled by hash.

    Class weights restore the original class proportions. Spark selects the ``max_cues`` words most strongly
    associated with the label, and only their occurrences are collected for the optimiser. Null labels and ids are
    ignored, documents with conflicting labels count as toxic, and texts are deduplicated. If there are no toxic
    examples, the model scores every text as zero.
    """
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    doc_labels = labels.select(
        column(doc_id).alias("id"), column(label).cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = stage(
        doc_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    if True not in class_counts:
        return ToxicityModel((), (), 0.0)

    negatives, positives = (
        doc_labels.filter(F.col("toxic") == value)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_per_class)
        for value in (False, True)
    )
    sample = stage(
        texts.join(F.broadcast(negatives.union(positives)), "id")
        .select("text", "toxic")
        .distinct()
    )
    cues, llr_scores = _select_cue_words(sample, max_cues)
    bags = sample.select(
        F.xxhash64("text", "toxic").alias("order"),
        "toxic",
        _cue_occurrences(cues).alias("bag"),
    )
    class_weights = np.array(
        [max(1, class_counts.get(value, 0) / max_per_class) for value in (False, True)]
    )
    weights, leak = _fit_noisy_or(
        bags.toArrow().sort_by("order"), class_weights, llr_scores
    )
    return ToxicityModel(
        tuple(cues[weights > 0].tolist()), tuple(weights[weights > 0].tolist()), leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1), ``predicted`` (0 or 1) and ``offending`` columns.

    ``offending`` holds the start (0-based, in code points), length and score of each sentence that reaches the
    threshold on its own. If a toxic text has none, it holds the highest-scoring sentence instead. Null and empty
    texts score the model's leak probability.
    """
    result = model.assess(column(text))
    predicted = (result["score"] >= TOXICITY_THRESHOLD).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "offending": result["offending"],
        }
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return the rows that score below the toxicity threshold, with their columns unchanged."""
    return docs.filter(model.assess(column(text))["score"] < TOXICITY_THRESHOLD)


def _select_cue_words(
    sample: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of words overrepresented in toxic documents and their log-likelihood ratios (LLR)."""

    @F.arrow_udf("array<long>")
    def distinct_features(texts: pa.Array) -> pa.Array:
        chunks = map(Words, iter_chunks(texts))
        distinct = (
            np.unique(hashes)
            for words in chunks
            for hashes in _group_by_text(words, *_extract_features(words))
        )
        return pa.array(distinct, pa.list_(pa.int64()))

    aggs = F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
    total_pos, total_neg = map(F.lit, sample.agg(*aggs).first())
    pos, neg = F.col("bad"), F.col("good")

    def log_likelihood(num_pos: Column, num_neg: Column) -> Column:
        return sum(
            F.zeroifnull(count * F.log(F.try_divide(count, num_pos + num_neg)))
            for count in (num_pos, num_neg)
        )

    split_log_lik = log_likelihood(pos, neg) + log_likelihood(
        total_pos - pos, total_neg - neg
    )
    counts = (
        sample.select("toxic", F.explode_outer(distinct_features("text")).alias("word"))
        .groupBy("word")
        .agg(*aggs)
    )
    candidates = counts.filter(
        (pos >= MIN_TOXIC_DOCUMENTS) & (pos * total_neg >= MIN_LIFT * neg * total_pos)
    ).dropna()
    scored = candidates.select(
        "word", (split_log_lik - log_likelihood(total_pos, total_neg)).alias("evidence")
    )
    top_cues = (
        scored.orderBy(F.desc("evidence"), "word")
        .limit(max_cues)
        .toArrow()
        .sort_by("word")
    )
    return top_cues["word"].to_numpy(), top_cues["evidence"].to_numpy()


def _cue_occurrences(cues: np.ndarray) -> Column:
    """Return a flattened array of (sentence index, cue index) pairs for each row's ``text``."""

    @F.arrow_udf("array<int>")
    def occurrences(texts: pa.Array) -> pa.Array:
        bags = []
        for chunk in iter_chunks(texts):
            words = Words(chunk)
            positions, cue_idx = _find_cues(words, cues)
            pairs = np.stack(
                [
                    np.searchsorted(words.sentence_firsts(), positions, side="right"),
                    cue_idx,
                ],
                axis=1,
            )
            bags += [bag.ravel() for bag in _group_by_text(words, positions, pairs)]
        return pa.array(bags, pa.list_(pa.int32()))

    return occurrences("text")


def _fit_noisy_or(
    bags: pa.Table, class_weights: np.ndarray, llr_scores: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximise the regularised likelihood of the labels using projected Adam, keeping weights non-negative.

    The L1 and L2 penalties are stronger for words whose LLR could be due to chance, given the number of words
    tested. This prunes spurious features, while a well-supported word gets enough weight to count even without
    the words it usually co-occurs with.
    """
    is_toxic = bags["toxic"].to_numpy()
    bag_lists = bags["bag"].combine_chunks()
    sentence_idx, cue_idx = bag_lists.flatten().to_numpy().reshape(-1, 2).T
    doc_idx = np.repeat(
        np.arange(len(is_toxic)), bag_lists.value_lengths().to_numpy() // 2
    )
    sentence_keys, sentence_idx = np.unique(
        doc_idx << 32 | sentence_idx, return_inverse=True
    )
    doc_idx = sentence_keys >> 32
    sample_weights = class_weights[is_toxic.astype(int)] / class_weights.min()
    llr_threshold = np.log1p(len(llr_scores))
    lasso = L1_PENALTY + np.exp(-np.logaddexp(0, llr_scores - llr_threshold))
    ridge = L2_PENALTY * (llr_threshold / np.maximum(llr_scores, llr_threshold))

    # The last parameter is the log of the leak hazard.
    parameters = np.append(np.ones(len(llr_scores)), -4.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights = parameters[:-1]
        leak_hazard = np.exp(parameters[-1])
        summed_weights = np.bincount(sentence_idx, weights[cue_idx])
        hazards = leak_hazard + np.bincount(
            doc_idx, _hazard(summed_weights), len(is_toxic)
        )
        doc_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        sentence_grad = doc_grad[doc_idx] / (
            1 + np.exp(-summed_weights - SENTENCE_BIAS)
        )
        weight_grad = (
            np.bincount(cue_idx, sentence_grad[sentence_idx], len(weights))
            + lasso
            + ridge * weights
        )
        gradient = np.append(weight_grad, leak_hazard * doc_grad.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= STEP_SIZE * min(1, 2 - 2 * step / STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(-np.expm1(-np.exp(parameters[-1])))


def _hazard(summed_weights: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard, ``-log(1 - p)``, which turns noisy-OR into a sum."""
    return np.logaddexp(0, summed_weights + SENTENCE_BIAS) - np.logaddexp(
        0, SENTENCE_BIAS
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all words and stems. Stems cover word forms not seen in training."""
    stem_positions, stems = words.stems(STEM_LENGTH)
    return np.append(np.arange(len(words.hashes)), stem_positions), np.append(
        words.hashes, stems
    ).view(np.int64)


def _group_by_text(
    words: Words, positions: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(positions, kind="stable")
    return np.split(
        values[order], np.searchsorted(positions[order], words.firsts[1:-1])
    )


def _find_cues(words: Words, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions of the features that match a cue, and their indices in ``cues``."""
    positions, hashes = _extract_features(words)
    cue_idx = np.searchsorted(cues, hashes)
    is_cue = (cue_idx < len(cues)) & (np.append(cues, 0)[cue_idx] == hashes)
    return positions[is_cue], cue_idx[is_cue]


def _score_texts(
    words: Words, cues: np.ndarray, weights: np.ndarray, leak: float
) -> Iterator[tuple[float, list]]:
    positions, cue_idx = _find_cues(words, cues)
    bounds = np.append(words.sentence_firsts(), len(words.hashes))
    sentence_ids, sentence_idx = np.unique(
        np.searchsorted(bounds, positions, side="right") - 1, return_inverse=True
    )
    sentence_probs = -np.expm1(-_hazard(np.bincount(sentence_idx, weights[cue_idx])))
    doc_offsets = np.searchsorted(bounds[sentence_ids], words.firsts).tolist()
    for start, end in zip(doc_offsets, doc_offsets[1:]):
        probs = sentence_probs[start:end]
        score = 1 - (1 - leak) * float(np.prod(1 - probs))
        offending = []
        if score >= TOXICITY_THRESHOLD and len(probs):
            is_flagged = probs >= min(TOXICITY_THRESHOLD, probs.max())
            for sentence_id, prob in zip(
                sentence_ids[start:end][is_flagged], probs[is_flagged]
            ):
                offending.append(
                    (
                        *words.span(bounds[sentence_id], bounds[sentence_id + 1] - 1),
                        prob,
                    )
                )
        yield score, offending
