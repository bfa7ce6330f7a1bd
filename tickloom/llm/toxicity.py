"""Toxicity detection with multiple-instance learning: train on document labels and predict toxic sentences.

A sentence's toxicity probability is a logistic function of the summed weights of its cues (the selected features). It
is exactly 0 without cues, so length alone never raises a score. Cues are words and their character n-grams, so the
model generalizes to unseen word forms. Sentences are combined by noisy-OR with a small background probability, ``leak``::

    P(toxic) = 1 - (1 - leak) * product over sentences of (1 - P(sentence))
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import materialize, text_or_empty, select_utf8_texts
from tickloom.llm.ragged import (
    find_sorted,
    from_binary,
    row_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    to_list,
)
from tickloom.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_chunks,
    prepare_executors,
)
from tickloom.llm.words import (
    NOT_ALPHANUMERIC,
    code_points_before,
    hash_words,
    bytes_isin,
    split_words,
)
from tickloom.runtime import broadcast_if_small, temporary_snapshots
from tickloom.sources.files import read_json, write_json

SENTENCE_ENDS = b".!?\n"
NGRAM_BYTES = (4, 5, 6)
THRESHOLD = 0.5
# Non-ASCII punctuation to trim, which would otherwise remain attached to words.
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"
_EVEN_ODDS_WEIGHT, _PRIOR_LEAK_LOGIT = 4.0, -5.0
# Sentinel feature that holds the total word count in the feature counts.
_ANY_WORD = 0
_SENTENCE_SCHEMA = "start long, end long, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    The model trains on a pseudo-random sample of at most ``max_documents`` labelled documents. A feature is selected
    as a cue if it is at least ``min_lift`` times as frequent in toxic documents, with a log-likelihood ratio of at
    least ``min_evidence``. Weights are fitted in memory on at most ``max_occurrences`` (sentence, cue) pairs; beyond
    that, documents are downsampled. Any document with more than 1% of that budget is included only if there is
    capacity left after the others.
    """

    max_documents: int = 40_000
    max_occurrences: int = 2_000_000
    min_lift: float = 3.0
    min_evidence: float = 4.0
    penalty: float = 1.5
    steps: int = 200


class _Sentences(NamedTuple):
    """The sentences of a batch, with their byte spans and the distinct (sentence, cue) pairs."""

    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cued: np.ndarray
    cues: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier, defined by its sorted features, their positive weights and the leak probability."""

    features: list[int]
    weights: list[float]
    leak: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

        Null labels and null ids are ignored. Identical texts are deduplicated and count as toxic if any copy is. Without
        toxic examples the model has no cues and predicts every document as clean.
        """
        valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).select(
            F.col("doc_id").cast("long"), "toxic"
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("toxic")
        )
        texts = select_utf8_texts(docs, id_col, text_col)
        valid_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
        sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            config.max_documents
        )
        sample = texts.join(
            broadcast_if_small(sampled_labels, config.max_documents), "doc_id"
        )
        with temporary_snapshots():
            sample = materialize(
                sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
            )
            features, evidence = _select_features(sample, config)
            bags = _collect_bags(sample, features, config.max_occurrences)
        weights, leak = _fit_noisy_or(bags, evidence, config)
        return cls(features[weights > 0].tolist(), weights[weights > 0].tolist(), leak)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**read_json(spark, path))

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, score, predicted, n_sentences, offending`` for each document, without a shuffle.

        ``offending`` lists the sentences that are more likely toxic than not, as ``start`` and exclusive ``end`` in
        code points, and ``score``. A null or empty text has no sentences, so its score is the leak probability. Rows
        are scored independently, regardless of their document id.
        """
        schema = f"doc_id long, score double, n_sentences long, offending array<struct<{_SENTENCE_SCHEMA}>>"
        scored = map_chunks(
            select_utf8_texts(docs, id_col, text_col), self._locate, schema
        )
        predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select("doc_id", "score", predicted, "n_sentences", "offending")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns."""
        prepare_executors(docs.sparkSession)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks(
                [pa.record_batch({"text": texts})], "text", CHUNK_BYTES
            )
            return pa.array(
                np.concatenate(
                    [np.empty(0), *(self._judge(chunk["text"])[2] for chunk in chunks)]
                )
            )

        return docs.filter(
            toxicity(F.make_valid_utf8(text_or_empty(docs[text_col]))) < threshold
        )

    def _judge(self, texts: pa.Array) -> tuple[_Sentences, np.ndarray, np.ndarray]:
        """Return the sentences, the sentence scores and the document scores."""
        sentences = _extract_sentences(texts, np.array(self.features, np.int64))
        hazards = _hazard(
            np.bincount(
                sentences.cued,
                np.array(self.weights)[sentences.cues],
                len(sentences.starts),
            )
        )
        return (
            sentences,
            -np.expm1(-hazards),
            1 - (1 - self.leak) * np.exp(-row_sums(hazards, sentences.per_text)),
        )

    def _locate(self, chunk: pa.RecordBatch) -> Columns:
        sentences, sentence_scores, scores = self._judge(chunk["text"])
        is_toxic = sentence_scores >= THRESHOLD
        data, sizes = from_binary(chunk["text"])
        doc_offsets = np.repeat(row_offsets(sizes)[:-1], sentences.per_text)
        doc_start, start, end = code_points_before(
            data, np.stack([doc_offsets, sentences.starts, sentences.ends])[:, is_toxic]
        )
        fields = [start - doc_start, end - doc_start, sentence_scores[is_toxic]]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        offending = to_list(spans, row_sums(is_toxic, sentences.per_text))
        return {
            "doc_id": chunk["doc_id"],
            "score": scores,
            "n_sentences": sentences.per_text,
            "offending": offending,
        }


def _word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature) pairs. A feature is a negative word hash or a packed byte n-gram of ``<word>``."""
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.cast(pa.string())), _UNICODE_PUNCTUATION
    )
    data, sizes = from_binary(pc.binary_join_element_wise("<", normalized, ">", ""))
    byte_windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=(1,))
    indices = [np.arange(len(words))]
    features = [hash_words(normalized) | np.iinfo(np.int64).min]
    for width in NGRAM_BYTES:
        ngram_counts = np.maximum(sizes - width + 1, 0)
        indices.append(row_indices(ngram_counts))
        features.append(
            byte_windows[concat_ranges(row_offsets(sizes)[:-1], ngram_counts)]
            & (256**width - 1)
        )
    return np.concatenate(indices), np.concatenate(features)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left << 32 | right)
    packed = packed[find_runs(packed)[0]]
    return packed >> 32, packed & (2**32 - 1)


def _extract_sentences(texts: pa.Array, features: np.ndarray) -> _Sentences:
    words = split_words(texts, NOT_ALPHANUMERIC)
    text_idx = row_indices(words.per_text)
    terminator_offsets = np.flatnonzero(
        bytes_isin(from_binary(texts)[0], SENTENCE_ENDS)
    )
    first_words, n_words = find_runs(
        text_idx, np.searchsorted(terminator_offsets, words.starts)
    )

    word_idx, word_features = _word_features(words.distinct)
    cue_idx = find_sorted(features, word_features)
    word_idx, cue_idx = _distinct_pairs(word_idx[cue_idx >= 0], cue_idx[cue_idx >= 0])
    n_cues = np.bincount(word_idx, minlength=len(words.distinct))
    matched_words = np.flatnonzero(n_cues[words.codes])
    codes = words.codes[matched_words]
    sentence_idx = np.repeat(
        np.searchsorted(first_words, matched_words, "right") - 1, n_cues[codes]
    )
    pairs = _distinct_pairs(
        sentence_idx, cue_idx[concat_ranges(row_offsets(n_cues)[codes], n_cues[codes])]
    )
    sentences_per_text = np.bincount(text_idx[first_words], minlength=len(texts))
    return _Sentences(
        sentences_per_text,
        words.starts[first_words],
        words.ends[first_words + n_words - 1],
        *pairs,
    )


def _count_features(chunk: pa.RecordBatch) -> Columns:
    """Count feature occurrences over each document's distinct words, separately for toxic and clean documents."""
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    text_idx, codes = _distinct_pairs(row_indices(words.per_text), words.codes)
    word_idx, features = _word_features(words.distinct)
    encoded = pa.array(features).dictionary_encode()
    counts = {"feature": np.append(encoded.dictionary, _ANY_WORD)}
    for label, name in enumerate(("clean", "toxic")):
        doc_freq = np.bincount(
            codes[chunk["toxic"].to_numpy()[text_idx] == label],
            minlength=len(words.distinct),
        )
        counts[name] = np.append(
            np.bincount(encoded.indices, doc_freq[word_idx]), doc_freq.sum()
        )
    return counts


def _select_features(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features selected as cues and their evidence: the log-likelihood ratio against label independence."""
    counts = map_chunks(
        sample, _count_features, "feature long, clean double, toxic double"
    ).groupBy("feature")
    counts = materialize(
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(
            "toxic > 1"
        )
    )
    totals = counts.filter(F.col("feature") == _ANY_WORD).first()
    if not totals or not totals.clean:
        return np.empty(0, np.int64), np.empty(0)

    def log_likelihood_term(name: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * (
            totals[name] / (totals.clean + totals.toxic)
        )
        return F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / expected)
        ).otherwise(0)

    evidence = log_likelihood_term("clean") + log_likelihood_term("toxic")
    meets_min_lift = (
        F.col("toxic") / totals.toxic >= config.min_lift * F.col("clean") / totals.clean
    )
    cues = counts.filter(meets_min_lift & (evidence >= config.min_evidence))
    selected = (
        cues.select("feature", evidence.alias("evidence")).toArrow().sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _build_bags(features: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    sentences = _extract_sentences(chunk["text"], features)
    sentence_offsets = row_offsets(sentences.per_text)
    n_pairs = np.diff(np.searchsorted(sentences.cued, sentence_offsets))
    return {
        "lot": chunk["lot"],
        "toxic": chunk["toxic"],
        "sentences": to_list(
            sentences.cued - np.repeat(sentence_offsets[:-1], n_pairs), n_pairs
        ),
        "cues": to_list(sentences.cues, n_pairs),
    }


def _collect_bags(
    sample: DataFrame, features: np.ndarray, max_occurrences: int
) -> pa.Table:
    """Collect each sampled document's label and (sentence, cue) pairs, up to ``max_occurrences`` pairs in total."""
    schema = "lot long, toxic int, sentences array<int>, cues array<int>"
    bags = materialize(
        map_chunks(
            sample.withColumn("lot", F.xxhash64("text")),
            partial(_build_bags, features),
            schema,
        )
    )
    size = F.size("cues")
    bags = bags.withColumn(
        "excess", F.greatest(size - max_occurrences // 100, F.lit(0))
    )
    ranked = (
        bags.select("excess", "lot", size)
        .toArrow()
        .sort_by([("excess", "ascending"), ("lot", "ascending")])
    )
    over_budget = ranked.filter(
        np.cumsum(ranked[-1].to_numpy(), dtype=np.int64) > max_occurrences
    )
    if len(over_budget):
        excess_cutoff, hash_cutoff = (
            over_budget[name][0].as_py() for name in ("excess", "lot")
        )
        bags = bags.filter(
            (F.col("excess") < excess_cutoff)
            | (F.col("excess") == excess_cutoff) & (F.col("lot") < hash_cutoff)
        )
    return bags.toArrow().sort_by("lot")


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - P(sentence))`` for each sum of cue weights. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, weight_sums - _EVEN_ODDS_WEIGHT) - np.logaddexp(
        0, -_EVEN_ODDS_WEIGHT
    )


def _loss_gradient(
    bags: pa.Table, penalty: np.ndarray
) -> Callable[[float, np.ndarray], np.ndarray]:
    """Build the gradient of the regularized negative log-likelihood with respect to the leak logit and the weights.

    Each weight has an elastic-net ``penalty``, and the logit has a unit Gaussian prior.
    """
    is_toxic = bags["toxic"].to_numpy() == 1
    cue_idx, sentence_idx = (
        pc.list_flatten(bags[name]).to_numpy().astype(np.intp)
        for name in ("cues", "sentences")
    )
    bag_idx = row_indices(pc.list_value_length(bags["cues"]).to_numpy())
    run_starts, n_pairs = find_runs(bag_idx, sentence_idx)
    bag_idx, sentence_idx = bag_idx[run_starts], row_indices(n_pairs)

    def compute_gradient(leak_logit: float, weights: np.ndarray) -> np.ndarray:
        weight_sums = np.bincount(sentence_idx, weights[cue_idx], len(run_starts))
        hazards = np.logaddexp(0, leak_logit) + np.bincount(
            bag_idx, _hazard(weight_sums), len(bags)
        )
        grad_hazard = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        grad_sum = grad_hazard[bag_idx] * _sigmoid(weight_sums - _EVEN_ODDS_WEIGHT)
        grad_leak = (
            grad_hazard.sum() * _sigmoid(leak_logit) + leak_logit - _PRIOR_LEAK_LOGIT
        )
        return np.append(
            grad_leak,
            np.bincount(cue_idx, grad_sum[sentence_idx], len(weights))
            + penalty * (1 + weights),
        )

    return compute_gradient


def _fit_noisy_or(
    bags: pa.Table, evidence: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Maximize the likelihood of the document labels with Adam and return the cue weights and the leak probability.

    Weights are non-negative, and cues with weaker evidence are penalized more, so a word that merely co-occurs with
    toxic ones is explained away.
    """
    gradient_fn = _loss_gradient(
        bags, config.penalty * (config.min_evidence / evidence) ** 3
    )
    parameters = np.append(_PRIOR_LEAK_LOGIT, np.full(len(evidence), 0.5))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        grad = gradient_fn(parameters[0], parameters[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        learning_rate = 0.2 * (1 - (step - 1) / config.steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        np.maximum(parameters[1:], 0, out=parameters[1:])
    return parameters[1:], float(_sigmoid(parameters[0]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
