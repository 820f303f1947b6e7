"""Language identification for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, and each word of a
document is drawn from one language. Expectation-maximisation (EM) estimates the mixture weights,
and languages are added greedily while each improves the likelihood by more than a penalty. See Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    broadcast,
    map_batches,
    kernel_column,
    slice_batches,
)
from tillhouse.llm.words import Words

UNDETERMINED = "und"
# Bounds the size of the collected and broadcast model, which takes about 0.5 MB per language.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# The n-gram at a letter consists of the characters at the first n of these relative offsets.
_NGRAM_OFFSETS = 0, -1, 1, -2
_UNSEEN_SHARE = 0.01
# Likelihood ratio floor, so that one word, such as a name or loanword, can't rule out a language.
_MIN_ODDS = 1e-4
_EM_STEPS = 8
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model for language identification.

    ``log_chances`` holds one row of log-probabilities for each of ``languages``, plus a uniform row
    for unknown languages.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def word_odds(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's likelihoods by language, relative to its maximum, and letter count."""
        ngrams, offsets = _hash_ngrams(words)
        letter_log_probs = sum(
            self.log_chances.take(buckets, axis=1) for buckets in ngrams
        )
        # The n-grams at a letter overlap, so average them to count as one observation.
        word_log_probs = segment_sums(letter_log_probs, offsets) / len(ngrams)
        return np.exp(
            np.maximum(word_log_probs - word_log_probs.max(axis=0), log(_MIN_ODDS))
        ), np.diff(offsets)


def fit_language_model(
    docs: DataFrame, documents_per_language: int = 20_000
) -> LanguageModel:
    """Fit a model by counting n-grams in the full ``text`` of rows with a ``lang`` label.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing ``doc_id``. Rows with a null text, or a null or ``und`` label, contribute no n-grams.
    """
    labelled_df = docs.filter(F.col("lang") != UNDETERMINED)
    doc_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in doc_counts for value in row)
    ).cast("map<string,long>")
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), count_by_lang[F.col("lang")])
        < documents_per_language
    )
    sample_df = labelled_df.filter(is_sampled).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    ngram_counts = (
        map_batches(sample_df, _count_ngrams, "lang string, bucket long, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = pc.unique(ngram_counts["lang"]).sort()
    probs = np.zeros((len(languages) + 1, _BUCKETS), np.float32)
    probs[pc.index_in(ngram_counts["lang"], languages), ngram_counts["bucket"]] = (
        ngram_counts["count"]
    )
    probs[-1] = 1
    probs *= (1 - _UNSEEN_SHARE) / probs.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(probs + _UNSEEN_SHARE / _BUCKETS)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add a ``language`` struct of ``lang_pred``, ``score`` and ``mixture``, using only ``text``.

    ``mixture`` lists the selected languages by their share of the letters, with ``und`` for those
    unknown to the model. Each additional language must improve the log-likelihood by ``penalty``
    times the log of the word count. ``lang_pred`` is the known language with the largest share,
    with ties broken by name, and ``score`` is its expected share when all languages are allowed.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Rows are classified independently, so duplicates are preserved and empty input
    gives empty output. An existing ``language`` column is overwritten.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    # Memory per slice scales with words times languages, so use smaller slices for larger models.
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 16)

    def identify(texts: pa.Array) -> tuple:
        return _identify_batch(texts, broadcast_model.value, penalty)

    language = kernel_column(
        identify, _RESULT_SCHEMA, F.make_valid_utf8("text"), slice_bytes=slice_bytes
    )
    return docs.withColumn("language", language)


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows with at least ``min_share`` of their letters in known languages.

    Texts without letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    classified_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    known_components = F.filter(
        "language.mixture", lambda component: component["lang"] != UNDETERMINED
    )
    known_share = F.aggregate(
        known_components, F.lit(0.0), lambda acc, component: acc + component["share"]
    )
    return classified_df.filter(known_share >= min_share).select("row.*")


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every letter for each n-gram size, and the word offsets."""
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    padded = pc.binary_join_element_wise(empty, pc.utf8_lower(words), empty, space)
    text = from_binary_array(padded)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)

    is_letter = np.bincount(code_points) > 0
    is_letter[is_letter] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(is_letter)
    ]
    code_points = (code_points * is_letter[code_points]).view(np.uint64)
    letter_positions = np.flatnonzero(code_points)

    hashes = np.ones(len(letter_positions), np.uint64)
    ngrams = []
    for offset in _NGRAM_OFFSETS:
        hashes = (hashes + code_points[letter_positions + offset]) * GOLDEN_RATIO_64
        ngrams.append((hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64))
    return ngrams, np.searchsorted(
        letter_positions, lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch_slice in slice_batches(batch.sort_by("lang") for batch in batches):
        for language in pc.unique(batch_slice["lang"]):
            vocab, word_ids = Words(
                batch_slice["text"].filter(pc.equal(batch_slice["lang"], language))
            ).distinct()
            ngrams, offsets = _hash_ngrams(vocab)
            weights = np.repeat(np.bincount(word_ids), np.diff(offsets))
            for buckets in ngrams:
                counts_by_lang[language.as_py()] += np.bincount(
                    buckets, weights, _BUCKETS
                )
    for language, counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = (
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        )
        yield pa.record_batch(list(columns), ["lang", "bucket", "count"])


@dataclass(frozen=True)
class _WordLikelihoods:
    """Relative word likelihoods and letter counts for a batch of documents.

    ``odds`` has shape (languages, words), and ``letters`` holds each word's letter count.
    """

    odds: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, doc_indices: np.ndarray) -> _WordLikelihoods:
        counts = self.counts[doc_indices]
        word_indices = concat_ranges(self.offsets[doc_indices], counts)
        return _WordLikelihoods(
            self.odds.take(word_indices, axis=1),
            self.letters[word_indices],
            lengths_to_offsets(counts),
        )

    def estimate(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's allowed languages; return letter shares and log-likelihoods.

        A uniform prior with the weight of one word prevents overconfidence on very short texts.
        """
        prior = (allowed / allowed.sum(axis=0)).astype(np.float32)
        proportions = prior
        for _ in range(_EM_STEPS):
            posterior = np.repeat(proportions, self.counts, axis=1) * self.odds
            likelihood = posterior.sum(axis=0)
            posterior /= likelihood
            proportions = segment_sums(posterior, self.offsets) + prior
            proportions /= proportions.sum(axis=0)
        letter_counts = segment_sums(posterior * self.letters, self.offsets).astype(
            float
        )
        return letter_counts / letter_counts.sum(axis=0).clip(1e-9), segment_sums(
            np.log(likelihood), self.offsets
        )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple:
    words = Words(texts)
    vocab, word_ids = words.distinct()
    odds, letter_counts = model.word_odds(vocab)
    alpha_indices = np.flatnonzero(letter_counts[word_ids])
    word_ids = word_ids[alpha_indices]
    offsets = np.searchsorted(alpha_indices, words.offsets)
    likelihoods = _WordLikelihoods(
        odds.take(word_ids, axis=1), letter_counts.astype(np.float32)[word_ids], offsets
    )

    full_shares, full_loglik = likelihoods.estimate(
        np.ones((len(odds), len(texts)), bool)
    )
    shares = _select_languages(
        likelihoods, full_shares, full_loglik, penalty * np.log1p(likelihoods.counts)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    unknown_idx = len(model.languages)
    rank_scores = np.where(shares > 0, 1 + shares, full_shares)
    rank_scores[unknown_idx] = np.where(likelihoods.counts, -np.inf, np.inf)
    best_idx = rank_scores.argmax(axis=0)
    scores = np.where(
        best_idx == unknown_idx, 0, full_shares[best_idx, np.arange(len(texts))]
    )
    return labels.take(best_idx), scores, _build_mixture_array(shares, labels)


def _select_languages(
    likelihoods: _WordLikelihoods,
    full_shares: np.ndarray,
    full_loglik: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Choose each document's languages by greedy forward selection and return their shares.

    Starts from the most likely single language and tries the others in descending order of their
    share in the full mixture. Stops once even the full mixture's gain would not exceed the penalty.
    """
    monolingual_loglik = segment_sums(np.log(likelihoods.odds), likelihoods.offsets)
    selected = np.arange(len(monolingual_loglik))[:, None] == monolingual_loglik.argmax(
        axis=0
    )
    shares = (selected & (likelihoods.counts > 0)).astype(float)
    best_loglik = monolingual_loglik.max(axis=0)
    for candidates in np.argsort(-full_shares, axis=0, kind="stable"):
        # The prior lowers the full mixture's log-likelihood by at most 1.
        doc_indices = np.flatnonzero(
            (full_loglik + 1 - best_loglik > penalties) & (likelihoods.counts > 1)
        )
        doc_indices = doc_indices[~selected[candidates[doc_indices], doc_indices]]
        if not len(doc_indices):
            continue
        trial = selected[:, doc_indices]
        trial[candidates[doc_indices], np.arange(len(doc_indices))] = True
        trial_shares, trial_loglik = likelihoods.of(doc_indices).estimate(trial)
        accepted = trial_loglik - best_loglik[doc_indices] > penalties[doc_indices]
        doc_indices = doc_indices[accepted]
        selected[:, doc_indices], shares[:, doc_indices] = (
            trial[:, accepted],
            trial_shares[:, accepted],
        )
        best_loglik[doc_indices] = trial_loglik[accepted]
    return shares


def _build_mixture_array(shares: np.ndarray, labels: pa.Array) -> pa.Array:
    lang_indices, doc_indices = np.nonzero(shares)
    order = np.lexsort((-shares[lang_indices, doc_indices], doc_indices))
    lang_indices = lang_indices[order]
    doc_indices = doc_indices[order]
    columns = labels.take(lang_indices), shares[lang_indices, doc_indices]
    components = pa.StructArray.from_arrays(columns, ["lang", "share"])
    return to_list_array(
        components, lengths_to_offsets(np.count_nonzero(shares, axis=0))
    )
