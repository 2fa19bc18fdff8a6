"""Score documents for toxicity and locate the toxic sentences, training on document-level labels only.

This is multiple-instance learning: a document is a bag of sentences, and is toxic if any of them is. Each sentence gets
a probability from its *cues* (word and word-prefix features), and a noisy-or combines the probabilities:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

Cue weights are non-negative and a sentence without cues has probability 0. A long clean document therefore scores no
higher than a short one, and clean text cannot dilute toxic text. The leak term accounts for labels that no sentence
explains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    HashIndex,
    flatten_list_array,
    sizes_to_row_indices,
    mark_run_starts,
    to_list_array,
    to_struct_list_array,
)
from lendscope.llm.noisy_or import MIN_LEAK, Bags, fit_noisy_or, compute_hazards
from lendscope.llm.runtime import (
    Columns,
    StepMaterializer,
    annotate_documents,
    prepare_documents,
    map_chunks,
)
from lendscope.llm.words import ALPHANUMERIC, Words

SENTENCE_ENDS = b".!?\n"
# Word prefixes of these byte lengths are also cues, so that the model generalizes to inflected forms.
STEM_BYTES = (4, 5, 6, 7, 8)
# A cue must occur in at least MIN_SUPPORT toxic documents and be MIN_LIFT times as frequent in toxic as in clean ones.
MIN_SUPPORT, MIN_LIFT = 2, 2.0

_IS_SENTENCE_END = bytes(byte in SENTENCE_ENDS for byte in range(256))
_SCORES_SCHEMA = "score double, predicted int, sentences array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: cue hashes, cue weights and the leak term as a hazard, i.e. -log(1 - probability)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(
        self, documents: DataFrame, threshold: float = 0.5, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Score the full text of each document in a single pass, without a shuffle.

        A null or empty text gets the leak probability. See the package docstring for other edge cases.

        Returns ``doc_id``, the ``carry`` columns, ``score``, ``predicted`` (1 if ``score >= threshold``) and the
        flagged ``sentences`` as half-open code point ranges with their scores. A sentence is flagged if it reaches the
        threshold. If a document reaches it but no single sentence does, its highest-scoring sentence is flagged.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        documents = prepare_documents(documents, carry)
        return annotate_documents(
            documents,
            lambda texts: broadcast_model.value.score_texts(texts, threshold),
            _SCORES_SCHEMA,
            carry,
        )

    def score_texts(self, texts: pa.Array, threshold: float) -> Columns:
        sentences = _Sentences(texts)
        sentence_indices, cue_indices = sentences.cues(self._index)
        candidates, inverse = np.unique(sentence_indices, return_inverse=True)
        row_indices = sentences.texts[candidates]
        hazards = compute_hazards(
            np.bincount(inverse, self.weights[cue_indices], len(candidates))
        )
        doc_scores = -np.expm1(
            -self.leak - np.bincount(row_indices, hazards, len(texts))
        )
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, row_indices, sentence_scores)
        is_flagged = (doc_scores[row_indices] >= threshold) & (
            sentence_scores >= np.minimum(max_scores[row_indices], threshold)
        )
        start, end = sentences.spans(candidates[is_flagged])
        flagged_spans = to_struct_list_array(
            row_indices[is_flagged],
            len(texts),
            start=start,
            end=end,
            score=sentence_scores[is_flagged],
        )
        return doc_scores, (doc_scores >= threshold).astype(np.int32), flagged_spans

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.cues)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_cues: int = 20_000,
    max_entries: int = 3_000_000,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``toxic``). Document text is the only model input.

    Training uses a sample selected by id hash: at most ``max_rows`` labelled documents, further capped at
    ``max_entries`` cue occurrences in total. Spark counts their features and selects the ``max_cues`` most predictive.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate texts count once, as toxic
    if any copy is labelled toxic. With no toxic examples, the model scores every document close to 0.
    """
    spark = documents.sparkSession
    with StepMaterializer(spark) as materializer:
        labelled_df = prepare_documents(documents).join(
            F.broadcast(materializer.keep(_sample_labels(labels, max_rows))), "doc_id"
        )
        examples = labelled_df.groupBy(F.expr("coalesce(text, '') AS text")).agg(
            F.max("toxic").alias("toxic")
        )
        examples = materializer.keep(examples.withColumn("doc_id", F.xxhash64("text")))
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        if not n_toxic:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), MIN_LEAK)
        cues = _select_cues(examples, n_toxic, n_clean, max_cues)
        weights, leak = fit_noisy_or(
            _build_bags(examples, cues, max_entries, materializer), len(cues)
        )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


class _Sentences:
    """The sentences in a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        words = self._words = Words(texts, ALPHANUMERIC)
        terminator_positions = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_SENTENCE_END), bool)
        )
        # Sentence boundaries as word indices. Each consecutive pair is one sentence's half-open range.
        self._borders = np.union1d(
            np.searchsorted(words.starts, terminator_positions), words.offsets
        )
        self.texts = words.text_of(self._borders[:-1])

    def cues(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches in sorted order."""
        pairs = []
        for word_indices, hashes in _features(self._words):
            match_indices, cue_indices = index.matches(hashes)
            pairs.append(
                (
                    np.searchsorted(self._borders, word_indices[match_indices], "right")
                    - 1
                )
                << 32
                | cue_indices
            )
        pairs = np.unique(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's code point range, from the start of its first word to the end of its last."""
        words = self._words
        text_indices = self.texts[sentence_indices]
        starts = words.starts[self._borders[sentence_indices]]
        ends = words.ends[self._borders[sentence_indices + 1] - 1]
        return words.characters(starts, text_indices), words.characters(
            ends, text_indices
        )


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, feature hashes) for whole words and for each stem length."""
    return [(np.arange(len(words)), words.hashes), *map(words.stem_hashes, STEM_BYTES)]


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the labels with the lowest id hashes. Prefilter to about ``2 * max_rows`` to keep the top-k small."""
    labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS double) AS toxic"
    )
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").selectExpr(
        "doc_id", "toxic = 1 AS toxic"
    )
    sample_key = F.expr("shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53)")
    return (
        labels.filter(sample_key * labels.count() <= 2 * max_rows)
        .orderBy(sample_key, F.desc("toxic"))
        .limit(max_rows)
    )


def _select_cues(
    examples: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> np.ndarray:
    lift = f"(toxic / {n_toxic}) / ((clean + 0.5) / {n_clean + 1})"
    top_cues_df = (
        map_chunks(examples, _count_features, "cue long, toxic int, clean int")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic >= {MIN_SUPPORT} AND {lift} >= {MIN_LIFT}")
        .orderBy(F.expr(f"toxic * ln({lift})").desc(), "cue")
        .limit(max_cues)
    )
    return top_cues_df.toArrow()["cue"].to_numpy().view(np.uint64)


def _count_features(chunk: pa.RecordBatch) -> Columns:
    """Count the toxic and clean documents in the chunk that contain each feature."""
    words = Words(chunk["text"], ALPHANUMERIC)
    word_indices, hashes = map(np.concatenate, zip(*_features(words)))
    row_indices = sizes_to_row_indices(words.counts)[word_indices]
    _, first_indices = np.unique(
        hashes + row_indices.astype(np.uint64), return_index=True
    )
    features, inverse, counts = np.unique(
        hashes[first_indices], return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(
        inverse[
            chunk["toxic"].to_numpy(zero_copy_only=False)[row_indices[first_indices]]
        ],
        minlength=len(features),
    )
    return features, toxic_counts, counts - toxic_counts


def _build_bags(
    examples: DataFrame,
    cues: np.ndarray,
    max_entries: int,
    materializer: StepMaterializer,
) -> Bags:
    """Extract each example's per-sentence cues on the executors and collect them as training bags."""
    broadcast_index = examples.sparkSession.sparkContext.broadcast(HashIndex(cues))

    def extract_cues(texts: pa.Array) -> Columns:
        sentences = _Sentences(texts)
        sentence_indices, cue_indices = sentences.cues(broadcast_index.value)
        sizes = np.bincount(sentences.texts[sentence_indices], minlength=len(texts))
        return (
            sizes,
            to_list_array(sizes, mark_run_starts(sentence_indices)),
            to_list_array(sizes, cue_indices),
        )

    cues_df = materializer.keep(
        annotate_documents(
            examples,
            extract_cues,
            "size long, opens array<boolean>, cues array<int>",
            ["toxic"],
        )
    )
    sizes = cues_df.select("doc_id", "size").toArrow().sort_by("doc_id")
    cutoff = np.searchsorted(np.cumsum(sizes["size"]), max_entries, "right")
    if cutoff < len(sizes):
        cues_df = cues_df.filter(F.col("doc_id") < sizes["doc_id"][cutoff].as_py())
    bags = cues_df.toArrow().sort_by("doc_id")
    sizes, is_sentence_start = flatten_list_array(bags["opens"])
    return Bags(
        bags["toxic"].to_numpy(),
        sizes_to_row_indices(sizes)[is_sentence_start],
        np.cumsum(is_sentence_start) - 1,
        flatten_list_array(bags["cues"])[1],
    )
