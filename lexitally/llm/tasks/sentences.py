"""Sentence splitting, hashed word features, and a noisy-OR toxicity model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.tasks.arrays import (
    GOLDEN_MULTIPLIER,
    split_bytes,
    uint64_prefix_keys,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_text_chunks,
)
from lexitally.tasks.rows import get_run_offsets

_BYTES_AT_ONCE = 2**20
# Word prefixes are features in addition to whole words, so all forms of a stem share a weight.
_STEM_BYTES = range(3, 13)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
# UTF-8 sequence length by lead byte, for Latin-1 symbols and general punctuation and symbols.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}

_BIAS = -4.0
_LEAK = 0.01
_TOLERANCE = 1e-5


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences, and offsets giving each text's first sentence followed by the total.

    A sentence includes its trailing line feed, or the space after its ``.``, ``!`` or ``?``.
    """
    data, offsets = flatten_to_bytes(texts)
    is_boundary = np.r_[False, data == ord("\n")]
    is_boundary[2:] |= _IS_SENTENCE_END[data[:-1]] & (data[1:] == ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature hash) arrays for every word and stem, ignoring case."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, n_bytes in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = False
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )

    # Each iteration extends the rolling hash by one byte for every word that is long enough.
    results, hashes = [], np.zeros(len(starts), np.uint64)
    for n_bytes in range(1, _STEM_BYTES.stop):
        hashes = (hashes + data[starts + n_bytes - 1]) * GOLDEN_MULTIPLIER
        if n_bytes in _STEM_BYTES:
            results.append((text_idx, hashes))
        is_longer = ends - starts > n_bytes
        results.append((text_idx[~is_longer], ~hashes[~is_longer]))
        text_idx, starts, ends, hashes = (
            column[is_longer] for column in (text_idx, starts, ends, hashes)
        )
    results.append((text_idx, hashes ^ uint64_prefix_keys(data)[ends - 8]))
    text_idx, features = map(np.concatenate, zip(*results, strict=True))
    return text_idx, features.view(np.int64)


def match_cues(sentences: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, cue index) pairs for ``cues`` found in the sentences."""
    sentence_idx, features = extract_features(sentences)
    cue_idx = pc.index_in(features, pa.array(cues, pa.int64())).fill_null(-1).to_numpy()
    pairs = np.unique(sentence_idx[cue_idx >= 0] << 32 | cue_idx[cue_idx >= 0])
    return pairs >> 32, pairs & (2**32 - 1)


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial (feature, n_sentences, n_toxic, n_toxic_documents) counts for (toxic, text) rows.

    ``n_toxic`` counts sentences in toxic documents. Sentences are deduplicated within each document.
    """
    for batch in _split_batches(batches):
        sentences, doc_idx = _deduplicate_sentences(batch["text"])
        sentence_idx, features = extract_features(sentences)
        order = np.argsort(features, kind="stable")
        order = order[_run_start_mask(features[order], sentence_idx[order])]
        features = features[order]
        doc_idx = doc_idx[sentence_idx[order]]
        is_toxic = batch["toxic"].to_numpy(False)[doc_idx]
        offsets = get_run_offsets(features)
        masks = {
            "n_toxic": is_toxic,
            "n_toxic_documents": is_toxic & _run_start_mask(features, doc_idx),
        }
        counts = {
            name: np.diff(lengths_to_offsets(mask)[offsets])
            for name, mask in masks.items()
        }
        columns = {
            "feature": features[offsets[:-1]],
            "n_sentences": np.diff(offsets),
            **counts,
        }
        yield pa.record_batch(columns)


def _deduplicate_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct sentences of each text, and the index of the text each came from."""
    sentences, sentence_offsets = split_sentences(texts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(sentence_offsets))
    _, distinct_idx = np.unique(
        text_idx << 32 | sentences.dictionary_encode().indices.to_numpy(), True
    )
    return sentences.take(distinct_idx), text_idx[distinct_idx]


def _run_start_mask(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(a), bool)
    is_start[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return is_start


def list_cues(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a (doc_id, toxic, sentence, cue) row for each cue match in (doc_id, toxic, text) rows."""
    for batch in _split_batches(batches):
        sentences, sentence_offsets = split_sentences(batch["text"])
        sentence_idx, cue_idx = match_cues(sentences, cues)
        doc_idx = np.searchsorted(sentence_offsets, sentence_idx, "right") - 1
        documents = batch.select(["doc_id", "toxic"]).take(doc_idx)
        columns = [
            *documents.columns,
            sentence_idx - sentence_offsets[doc_idx],
            cue_idx,
        ]
        yield pa.record_batch(columns, ["doc_id", "toxic", "sentence", "cue"])


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        b[chunk]
        for b in batches
        for chunk in iter_text_chunks(b["text"], _BYTES_AT_ONCE)
    )


@dataclass(frozen=True)
class NoisyOrModel:
    """A noisy-OR classifier in which a text is toxic if any of its sentences is.

    A sentence's probability is a logistic function of its summed cue weights. Sentences without
    cues have zero probability, so length alone cannot make a text toxic. A small leak term accounts
    for toxicity that the cues do not explain.
    """

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, cues: np.ndarray, priors: np.ndarray, occurrences: pa.Table, penalty: float
    ) -> NoisyOrModel:
        """Maximize the likelihood of the document labels, regularizing weights toward ``priors``.

        One cue is enough to explain a label, so without regularization a document's other cues
        would get no weight. ``penalty`` is the precision of the Gaussian prior that counters this.

        ``occurrences`` holds the sorted output of :func:`list_cues`. Optimization uses Adagrad and
        stops when the loss converges. Cues with zero weight are dropped.
        """
        doc_ids, is_toxic, positions, cue_idx = (
            column.to_numpy() for column in occurrences.columns
        )
        sentence_offsets = np.union1d(
            get_run_offsets(doc_ids), get_run_offsets(positions)
        )
        sentence_idx = np.repeat(
            np.arange(len(sentence_offsets) - 1), np.diff(sentence_offsets)
        )
        _, first_sentence_idx, doc_idx = np.unique(
            doc_ids[sentence_offsets[:-1]], True, True
        )
        is_toxic = is_toxic[sentence_offsets[first_sentence_idx]]

        weights = np.ones(len(cues))
        squared_grad_sum = np.full(len(cues), 1e-9)
        loss = np.inf
        while True:
            logits = _BIAS + np.bincount(sentence_idx, weights[cue_idx])
            hazards = np.logaddexp(0, logits)
            doc_hazards = _LEAK + np.bincount(doc_idx, hazards)
            log_loss = np.where(is_toxic, -np.log(-np.expm1(-doc_hazards)), doc_hazards)
            prev_loss = loss
            loss = log_loss.sum() + penalty / 2 * np.square(weights - priors).sum()
            if abs(prev_loss - loss) <= _TOLERANCE * loss:
                return cls(cues[weights > 0], weights[weights > 0])
            hazard_grads = np.where(
                is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
            )[doc_idx]
            logit_grads = hazard_grads * -np.expm1(-hazards)
            gradient = np.bincount(cue_idx, logit_grads[sentence_idx], len(cues))
            gradient = gradient + penalty * (weights - priors)
            squared_grad_sum += gradient**2
            weights = np.maximum(weights - gradient / np.sqrt(squared_grad_sum), 0)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return (score, sentences) for each text, listing toxic sentences as (position, score, text)."""
        chunks = iter_text_chunks(texts, _BYTES_AT_ONCE)
        return pa.concat_arrays([self._judge(texts[chunk]) for chunk in chunks])

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        sentences, sentence_offsets = split_sentences(texts)
        sentence_idx, cue_idx = match_cues(sentences, self.cues)
        sentence_idx, inverse = np.unique(sentence_idx, return_inverse=True)
        hazards = np.logaddexp(0, _BIAS + np.bincount(inverse, self.weights[cue_idx]))
        text_idx = np.searchsorted(sentence_offsets, sentence_idx, "right") - 1
        scores = -np.expm1(-_LEAK - np.bincount(text_idx, hazards, len(texts)))

        probs = -np.expm1(-hazards)
        sentence_idx, text_idx, probs = (
            column[probs >= 0.5] for column in (sentence_idx, text_idx, probs)
        )
        toxic_sentences = pa.StructArray.from_arrays(
            [
                sentence_idx - sentence_offsets[text_idx],
                probs,
                sentences.take(sentence_idx).cast(pa.string()),
            ],
            ["position", "score", "text"],
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        sentences_by_text = pa.ListArray.from_arrays(offsets, toxic_sentences)
        return pa.StructArray.from_arrays(
            [scores, sentences_by_text], ["score", "sentences"]
        )
