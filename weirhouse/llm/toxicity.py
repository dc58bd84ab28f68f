"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their distinct words, so a toxic word still matches
when letters are inserted into it. Preprocessing strips punctuation within words and collapses spaced-out letters.
A Nystroem approximation over landmark words maps the kernel to a short feature vector, on which a linear SVM is fitted.
The fitted model is additive over words, so each distinct word is scored once per chunk. A text's score starts from its
highest sentence margin, and the next two sentences add to it unless they are confidently clean.

Labels may apply to single sentences or longer texts, so training uses multiple-instance learning (Andrews et al.,
2002). All sentences of a clean text are labelled clean. In a toxic text, the sentence that the current model scores
highest is labelled toxic, and the model is refitted. Each toxic sentence is also augmented by inserting a character
into its highest-scoring word, provided that no clean word is similar to that word.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from weirhouse.llm.arrays import (
    chunk_batches,
    dictionary_encode_words,
    sum_lists,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_by_size,
)
from weirhouse.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from weirhouse.llm.training import (
    SampleLimits,
    Sigmoid,
    fit_linear_svm,
    collect_labelled_sample,
    score_column,
)

_SENTENCE_WORDS = 24
_MAX_WORD_LENGTH = 128
_CHUNK_BYTES = 4 << 20
_TRAINING_ROUNDS = 2
_POOLED_SENTENCES = 3
_MIN_LANDMARKS = 24
_LOOKALIKE_COSINE = 0.6
_HIGH_CONFIDENCE_SCORE = 0.25
_SPACED_LETTERS_PREFILTER = r"(^|\s)(\pL ){3}\pL"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_]\b")


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences, each a set of indices into ``vocabulary``. Every text has at least one sentence."""

    vocabulary: pa.Array
    words: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at newlines and after words ending in ``.``, ``!`` or ``?``. Long sentences are split further."""
        terminated = pc.binary_join_element_wise(
            pc.replace_substring(_collapse_spaced_letters(texts), "\n", " . "), ".", " "
        )
        raw_vocab, token_ids, offsets = dictionary_encode_words(terminated)
        if pc.max(pc.utf8_length(raw_vocab)).as_py() > _MAX_WORD_LENGTH:
            long_word_pattern = rf"[^\x20\x09-\x0D]{{{_MAX_WORD_LENGTH}}}"
            raw_vocab, token_ids, offsets = dictionary_encode_words(
                pc.replace_substring_regex(terminated, long_word_pattern, r"\0 ")
            )
        ends_sentence = np.any(
            [
                pc.ends_with(raw_vocab, mark).to_numpy(zero_copy_only=False)
                for mark in ".!?"
            ],
            axis=0,
        )
        normalized = pc.utf8_lower(pc.ascii_trim(raw_vocab, ".,!?"))
        is_non_alnum = pc.invert(pc.utf8_is_alnum(normalized))
        normalized = pc.replace_with_mask(
            normalized,
            is_non_alnum,
            pc.replace_substring_regex(
                normalized.filter(is_non_alnum), r"[^\pL\pM\pN]+", ""
            ),
        )
        encoded = normalized.dictionary_encode()
        boundaries = np.append(0, np.flatnonzero(ends_sentence[token_ids]) + 1)
        num_segments = -(-np.diff(boundaries) // _SENTENCE_WORDS)
        starts = np.append(
            np.repeat(boundaries[:-1], num_segments)
            + _SENTENCE_WORDS * concat_ranges(0, num_segments),
            len(token_ids),
        )
        sentence_ids, word_ids = _distinct_pairs(
            get_parent_indices(starts), encoded.indices.to_numpy()[token_ids]
        )
        return cls(
            encoded.dictionary,
            word_ids.astype(np.int32),
            find_run_offsets(sentence_ids),
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def joined(cls, chunks: list["Sentences"]) -> "Sentences":
        """Concatenate ``chunks`` in order and merge their vocabularies."""
        encoded = pa.concat_arrays(
            [chunk.vocabulary for chunk in chunks]
        ).dictionary_encode()
        id_maps = np.split(
            encoded.indices.to_numpy(),
            np.cumsum([len(chunk.vocabulary) for chunk in chunks]),
        )
        word_ids = np.concatenate(
            [id_map[chunk.words] for id_map, chunk in zip(id_maps, chunks)]
        )
        sentence_offsets = counts_to_offsets(
            np.concatenate([np.diff(chunk.sentence_offsets) for chunk in chunks])
        )
        text_offsets = counts_to_offsets(
            np.concatenate([np.diff(chunk.text_offsets) for chunk in chunks])
        )
        return cls(encoded.dictionary, word_ids, sentence_offsets, text_offsets)

    def scores(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the sum of the word scores for each sentence."""
        return sum_lists(word_scores[self.words], self.sentence_offsets, np.float64)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring sentence, taking the first on ties."""
        max_scores = np.maximum.reduceat(scores, self.text_offsets[:-1])
        max_indices = np.flatnonzero(
            scores == np.repeat(max_scores, np.diff(self.text_offsets))
        )
        return max_indices[np.searchsorted(max_indices, self.text_offsets[:-1])]

    def evidence(self, word_scores: np.ndarray, bias: float) -> np.ndarray:
        """Pool sentence margins into one score in [-1, 1] per text.

        The score is the tanh of the highest margin plus the hinge loss of labelling the next-highest sentences clean.
        Only a few sentences are pooled, so that length alone never makes a text toxic.
        """
        margins = self.scores(word_scores) + bias
        top_sentences = self.worst(margins)
        pooled = margins[top_sentences]
        for _ in range(_POOLED_SENTENCES - 1):
            margins[top_sentences] = -np.inf
            top_sentences = self.worst(margins)
            pooled += np.maximum(margins[top_sentences] + 1, 0)
        return np.tanh(pooled)

    def similarities(
        self, sentence_ids: np.ndarray, landmarks: LandmarkIndex
    ) -> np.ndarray:
        """Return the kernel matrix between the given sentences and the landmarks."""
        sizes = np.diff(self.sentence_offsets)[sentence_ids]
        blocks = []
        for start, stop in split_by_size(sizes, 1 << 11):
            word_ids = self.words[
                concat_ranges(
                    self.sentence_offsets[sentence_ids[start:stop]], sizes[start:stop]
                )
            ]
            word_similarities = landmarks.similarities(self.vocabulary.take(word_ids))
            blocks.append(
                np.add.reduceat(
                    word_similarities, counts_to_offsets(sizes[start:stop])[:-1]
                ).astype(np.float32)
            )
        return np.vstack(blocks)

    def worst_words(
        self, sentence_ids: np.ndarray, word_scores: np.ndarray
    ) -> np.ndarray:
        """Return the id of the highest-scoring word in each of the given sentences."""
        sentence_words = (
            self.words[self.sentence_offsets[i] : self.sentence_offsets[i + 1]]
            for i in sentence_ids
        )
        return np.array(
            [word_ids[word_scores[word_ids].argmax()] for word_ids in sentence_words]
        )

    def holders(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return postings for the given texts: distinct (word id, position in ``text_ids``) pairs, sorted by word."""
        word_offsets = self.sentence_offsets[self.text_offsets]
        sizes = np.diff(word_offsets)[text_ids]
        return _distinct_pairs(
            self.words[concat_ranges(word_offsets[text_ids], sizes)],
            get_parent_indices(counts_to_offsets(sizes)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: landmark words, their SVM coefficients, the bias and a calibration sigmoid."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float
    sigmoid: Sigmoid

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        kernel: SubsequenceKernel = SubsequenceKernel(),
        max_landmarks: int = 192,
        cost: float = 10.0,
    ) -> "ToxicityModel":
        """Fit the model on a sample, capped by ``limits``, of the documents whose ``doc_id`` has a ``label``.

        Half of the landmarks are the words most indicative of toxic texts, and the rest are the most similar words in
        clean texts. Fewer than ``max_landmarks`` are used when there are few toxic texts. ``cost`` is the SVM's error
        penalty (C). If the labels contain only one class, every text gets the smoothed class prior. If there are no
        labels, no text is classified as toxic.
        """
        sample, is_toxic = collect_labelled_sample(docs, labels, limits)
        if is_toxic.all() or not is_toxic.any():
            sigmoid = (
                Sigmoid.fit(np.zeros(len(is_toxic)), is_toxic)
                if len(is_toxic)
                else Sigmoid(0.0, -1.0)
            )
            return cls(LandmarkIndex(sample[:0], kernel), np.empty(0), 0.0, sigmoid)
        chunks = chunk_batches([pa.record_batch({"text": sample})])
        sentences = Sentences.joined([Sentences.of(chunk["text"]) for chunk in chunks])
        pa.default_memory_pool().release_unused()
        num_landmarks = min(max_landmarks, max(is_toxic.sum(), _MIN_LANDMARKS))
        landmarks, word_scores, unambiguous_words = _choose_landmarks(
            sentences, is_toxic, kernel, num_landmarks
        )
        hard_negatives = np.empty(0, np.int64)
        for _ in range(_TRAINING_ROUNDS):
            top_sentences = sentences.worst(sentences.scores(word_scores))
            hard_negatives = np.union1d(hard_negatives, top_sentences[~is_toxic])
            toxic_words = sentences.worst_words(top_sentences[is_toxic], word_scores)
            toxic_features = sentences.similarities(top_sentences[is_toxic], landmarks)
            can_augment = np.isin(toxic_words, unambiguous_words)
            augmented_features = toxic_features[can_augment] + _obfuscation_deltas(
                sentences.vocabulary.take(toxic_words[can_augment]), landmarks
            )
            clean_features = sentences.similarities(hard_negatives, landmarks)
            coefficients, bias = _fit_svm(
                clean_features,
                np.vstack([toxic_features, augmented_features]),
                landmarks,
                cost,
            )
            word_scores = landmarks.combined(sentences.vocabulary, coefficients)
        return cls(
            landmarks,
            coefficients,
            bias,
            Sigmoid.fit(sentences.evidence(word_scores, bias), is_toxic),
        )

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic.

        Texts are never truncated, and null texts are treated as empty. No other column is read, so null or duplicate
        ids and duplicate rows are allowed.
        """
        return score_column(self.probabilities, _CHUNK_BYTES)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a chunk."""
        sentences = Sentences.of(texts)
        word_scores = self.landmarks.combined(sentences.vocabulary, self.coefficients)
        return self.sigmoid(sentences.evidence(word_scores, self.bias))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _fit_svm(
    clean_features: np.ndarray,
    toxic_features: np.ndarray,
    landmarks: LandmarkIndex,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sentence-to-landmark similarities and return the landmark coefficients and the bias."""
    whitening = landmarks.whitening()
    features = np.vstack([clean_features, toxic_features]) @ whitening
    examples = [
        (slice(None), row)
        for row in np.column_stack([features, np.ones(len(features))])
    ]
    weights = fit_linear_svm(
        examples,
        np.arange(len(examples)) >= len(clean_features),
        features.shape[1] + 1,
        cost,
    )
    return whitening @ weights[:-1], float(weights[-1])


def _obfuscation_deltas(words: pa.Array, landmarks: LandmarkIndex) -> np.ndarray:
    """Return the change in each word's landmark similarities after inserting an underscore at a random position."""
    positions = np.random.default_rng(0).integers(
        1, np.maximum(pc.utf8_length(words).to_numpy(), 2)
    )
    obfuscated = [
        f"{word[:pos]}_{word[pos:]}" for word, pos in zip(words.to_pylist(), positions)
    ]
    return landmarks.similarities(
        pa.array(obfuscated, pa.string())
    ) - landmarks.similarities(words)


def _collapse_spaced_letters(texts: pa.Array) -> pa.Array:
    """Join runs of four or more single letters into a word."""
    texts = texts.cast(pa.string())
    has_spaced_letters = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
    collapsed = [
        _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(has_spaced_letters).to_pylist()
    ]
    return pc.replace_with_mask(
        texts, has_spaced_letters, pa.array(collapsed, pa.string())
    )


def _choose_landmarks(
    sentences: Sentences,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    num_landmarks: int,
) -> tuple[LandmarkIndex, np.ndarray, np.ndarray]:
    """Return the landmarks, initial word scores, and the high-confidence toxic words with no similar clean word."""
    vocabulary = sentences.vocabulary
    clean_text_ids = np.flatnonzero(~is_toxic)
    clean_doc_freq = np.zeros(len(vocabulary))
    for batch in np.array_split(clean_text_ids, len(clean_text_ids) // 256 + 1):
        clean_doc_freq += np.bincount(
            sentences.holders(batch)[0], minlength=len(vocabulary)
        )
    toxic_words, purities = _select_toxic_words(
        *sentences.holders(np.flatnonzero(is_toxic)), clean_doc_freq, num_landmarks // 2
    )
    word_scores = np.zeros(len(vocabulary))
    max_clean_similarity = np.zeros(len(toxic_words))
    for batch, similarities in LandmarkIndex(
        vocabulary.take(toxic_words), kernel
    ).in_parts(vocabulary):
        word_scores[batch] = similarities @ purities
        max_clean_similarity = np.maximum(
            max_clean_similarity,
            similarities[clean_doc_freq[batch] > 0].max(axis=0, initial=0),
        )
    similar_clean_words = np.argsort(
        -word_scores * np.log1p(clean_doc_freq), kind="stable"
    )[: num_landmarks - num_landmarks // 2]
    unambiguous_words = toxic_words[
        (purities > _HIGH_CONFIDENCE_SCORE)
        & (max_clean_similarity < _LOOKALIKE_COSINE**kernel.degree)
    ]
    return (
        LandmarkIndex(
            vocabulary.take(np.union1d(toxic_words, similar_clean_words)), kernel
        ),
        word_scores,
        unambiguous_words,
    )


def _select_toxic_words(
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    clean_doc_freq: np.ndarray,
    max_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select words common in toxic texts and rare in clean ones, and return them with their purity scores.

    A text's weight is halved for each selected word it contains, so that duplicates of one toxic text cannot dominate
    the selection. Words that occur in only one text are heavily penalized.
    """
    offsets = find_run_offsets(word_ids)
    candidates = word_ids[offsets[:-1]]
    toxic_doc_freq = np.diff(offsets)
    purity = (
        (toxic_doc_freq - 0.9) / (toxic_doc_freq + clean_doc_freq[candidates] + 1)
    ) ** 3
    text_weights = np.ones(text_ids.max() + 1)
    selected = []
    selected_purities = []
    for _ in range(min(max_words, len(candidates))):
        gains = sum_lists(text_weights[text_ids], offsets, np.float64) * purity
        gains[selected] = -1
        selected.append(gains.argmax())
        selected_purities.append(purity[selected[-1]])
        text_weights[text_ids[offsets[selected[-1]] : offsets[selected[-1] + 1]]] /= 2
    return candidates[selected], np.array(selected_purities)
