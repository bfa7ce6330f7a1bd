import math
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from tests.builders import spark_only_uri
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)
from tickloom.llm import vocabulary as vocabulary_module
from tickloom.llm.elias_fano import (
    EliasFano,
    PackedInts,
    TrieLevel,
    serialize_arrays,
    memory_map_file,
    deserialize_arrays,
    write_file_atomic,
)
from tickloom.llm.language_model import Smoothing, TrigramModel, _trie_sort_order
from tickloom.llm.queries import language_model_scores
from tickloom.llm.vocabulary import Vocabulary

END_TOKEN = ""


class ReferenceModel:
    """Dictionary-based reference model with the same smoothing but no tries, sharding or quantization."""

    def __init__(self, texts, smoothing=Smoothing()):
        self.smoothing, self.counts = smoothing, Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.ngrams(text)
                for start in range(len(ngram))
            )
        self.tokens = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[token,] for token in self.tokens)

    @staticmethod
    def ngrams(text):
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        return [tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens))]

    def probability(self, ngram, left_out=0):
        count = self.counts[ngram] - left_out
        if len(ngram) == 1:
            return (count + 0.1) / (
                self.total - left_out + 0.1 * (len(self.tokens) + 1)
            )
        expected_context_count = self.total * math.prod(
            self.counts[token,] / self.total for token in ngram[:-1]
        )
        weight = (
            self.smoothing.strength
            * (1 + expected_context_count) ** self.smoothing.growth
        )
        return (count + weight * self.probability(ngram[1:], left_out)) / (
            self.counts[ngram[:-1]] - left_out + weight
        )

    def left_out_score(self, text):
        return sum(
            math.log10(self.probability(ngram, left_out=1))
            for ngram in self.ngrams(text)
        )

    def scores(self, text):
        ngrams = self.ngrams(text)
        unigram_score, trigram_score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            unigram_score,
            trigram_score,
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 50) | st.integers(0, 2**40), min_size=1, max_size=300
    ).map(sorted)
)
def test_elias_fano_supports_random_access_and_successor_queries(values):
    sequence = EliasFano(iter(EliasFano.encode(np.array(values))))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [0, 2**50, *values, *(value + 1 for value in values)]
    indices, is_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_memory_mapped_trie_level_is_compact_and_finds_only_stored_nodes(tmp_path):
    nodes = np.flatnonzero(
        np.random.default_rng(0).random(200 * 1000)
        < np.repeat(np.arange(200) % 3 / 20, 1000)
    )
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    write_file_atomic(
        filesystem,
        "level",
        serialize_arrays(TrieLevel.encode(*np.divmod(nodes, 1000), 200)),
    )
    file_size = (tmp_path / "level").stat().st_size
    child_indices = TrieLevel(
        deserialize_arrays(memory_map_file(filesystem, "level"))
    ).children(*np.divmod(np.arange(200 * 1000), 1000))
    assert np.flatnonzero(child_indices >= 0).tolist() == nodes.tolist()
    assert child_indices[nodes].tolist() == list(range(len(nodes)))
    assert 8 * file_size / len(nodes) < 7


@pytest.mark.parametrize("step, reads_per_path", [(1, 2), (1000, 25)])
def test_trie_level_reads_are_bounded_for_dense_and_sparse_lookups(
    monkeypatch, step, reads_per_path
):
    nodes = np.flatnonzero(np.random.default_rng(0).random(5000 * 100) < 0.05)
    level = TrieLevel(iter(TrieLevel.encode(*np.divmod(nodes, 100), 5000)))
    read_counts = []
    original_getitem = PackedInts.__getitem__
    monkeypatch.setattr(
        PackedInts,
        "__getitem__",
        lambda self, index: read_counts.append(len(index))
        or original_getitem(self, index),
    )
    child_indices = level.children(*np.divmod(nodes[::step], 100))
    assert child_indices.tolist() == list(range(0, len(nodes), step))
    assert sum(read_counts) < reads_per_path * len(child_indices)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 29), st.integers(0, 25) | st.integers(0, 2**40)),
        max_size=60,
    )
)
def test_trie_level_handles_unsorted_lookups_in_small_and_large_batches(paths):
    nodes = [
        (parent, label)
        for parent in range(30)
        for label in range(20)
        if parent % 4 and (parent + label) % 3
    ]
    level = TrieLevel(iter(TrieLevel.encode(*np.array(nodes).T, 30)))
    expected = [nodes.index(path) if path in nodes else -1 for path in paths]
    for repeats in (1, 50):
        assert (
            level.children(
                *np.array(paths * repeats, np.int64).reshape(-1, 2).T
            ).tolist()
            == expected * repeats
        )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 200])
def test_packed_ints_round_trip_at_every_bit_width(size):
    for width in range(57):
        values = (
            np.random.default_rng(width).integers(0, 2**width, size) - 2**width // 2
        )
        assert (
            PackedInts(iter(PackedInts.encode(values)))[np.arange(size)].tolist()
            == values.tolist()
        )


@pytest.mark.parametrize("bits", [1, 8, 17, 18, 27, 33, 60])
def test_trie_sort_order_matches_lexsort_for_any_vocabulary_size(bits):
    rng = np.random.default_rng(bits)
    trigrams = rng.choice(
        [0, 1, 2**bits - 2, 2**bits - 1, *rng.integers(0, 2**bits, 8)], (3000, 3)
    )
    first, second, third = trigrams.T
    assert (
        _trie_sort_order(trigrams).tolist()
        == np.lexsort([first, third, second]).tolist()
    )


def test_smoothed_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel(["a b a b c", "b a", "", "c c c a b"])
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "b"),
        ("new", "a"),
        ("a", "new"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("mounted", [True, False])
def test_reloaded_sharded_model_scores_match_reference(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(vocabulary_module, "BROADCAST_TOKENS", 7)
    train_rows = edge_case_rows() + [
        (seed, generate_text(seed, 200, vocabulary=12)) for seed in range(20, 40)
    ]
    rows = train_rows + [
        (50, "unseen w001 w002 words"),
        (51, generate_text(51, 300, vocabulary=15)),
    ]
    smoothing = Smoothing(steps_per_decade=2**30)
    vocabulary = Vocabulary.count(documents(spark, train_rows))
    encoded_df = vocabulary.encode(documents(spark, rows))
    model_uri = (
        f"file:{tmp_path}/a model"
        if mounted
        else f"{spark_only_uri(spark, tmp_path)}/model"
    )
    TrigramModel.train(
        encoded_df.filter("doc_id IS NULL OR doc_id < 50"),
        vocabulary,
        model_uri,
        smoothing,
        5000,
    )

    model = TrigramModel.load(spark, model_uri)
    reference = ReferenceModel([text for _, text in train_rows], smoothing)
    assert (model.n_shards, model.in_files) == (13, mounted)
    actual = sorted(
        (row.doc_id or 0, *row[1:5]) for row in model.score(encoded_df).collect()
    )
    expected = sorted((doc_id or 0, *reference.scores(text)) for doc_id, text in rows)
    assert actual == [pytest.approx(row, rel=1e-7) for row in expected]


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_leave_one_out_scores_match_reference_for_any_hop_count(spark, fan_out):
    train_rows = edge_case_rows() + [
        (seed, generate_text(seed, 200, vocabulary=12)) for seed in range(20, 40)
    ]
    held_out_rows = [
        (50, "unseen " * 500),
        (51, generate_text(51, 300, vocabulary=15)),
        (52, None),
    ]
    smoothing = Smoothing(steps_per_decade=2**30)
    is_train = F.expr("doc_id IS NULL OR doc_id < 50")
    vocabulary = Vocabulary.count(documents(spark, train_rows))
    encoded_df = vocabulary.encode(documents(spark, train_rows + held_out_rows))
    model = TrigramModel.train(
        encoded_df.filter(is_train), vocabulary, None, smoothing, 5000, fan_out
    )

    reference = ReferenceModel([text for _, text in train_rows], smoothing)
    expected = [
        (doc_id or 0, reference.scores(text)[3], reference.left_out_score(text))
        for doc_id, text in train_rows
    ]
    expected += [
        (doc_id, reference.scores(text)[3], reference.scores(text)[3])
        for doc_id, text in held_out_rows
    ]
    scored_rows = model.score(encoded_df, is_train, fan_out).collect()
    actual = [(row.doc_id or 0, row.score, row.left_out_score) for row in scored_rows]
    assert sorted(actual) == [pytest.approx(row, rel=1e-7) for row in sorted(expected)]


def test_leave_one_out_perplexity_is_low_for_duplicates_and_similar_for_unique_and_held_out_texts(
    spark,
):
    texts = {seed: generate_text(seed, 300, vocabulary=400) for seed in range(60)}
    docs = documents(spark, [*texts.items(), (-1, texts[0])])
    is_train = F.col("doc_id") < 50
    vocabulary = Vocabulary.count(docs.filter(is_train))
    encoded_df = vocabulary.encode(docs)
    scored_df = (
        TrigramModel.train(encoded_df.filter(is_train), vocabulary)
        .score(encoded_df, is_train)
        .orderBy("doc_id")
    )
    duplicates, unique, held_out = np.split(
        np.array([row.left_out_perplexity for row in scored_df.collect()]), [2, 51]
    )
    assert 10 * duplicates.max() < unique.min()
    assert np.median(unique) == pytest.approx(np.median(held_out), rel=0.1)


def test_query_holds_out_ten_percent_and_beats_baseline_on_holdout(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out, row.train_tokens) for row in rows) == [
        (doc_id, doc_id in held_out_ids, reference.total) for doc_id in sorted(texts)
    ]
    held_out_rows = [row for row in rows if row.held_out]
    for row in held_out_rows:
        n_tokens, n_known, base_score, score = reference.scores(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            n_known,
            pytest.approx(base_score),
        )
        assert row.score == pytest.approx(
            score, abs=n_tokens / Smoothing().steps_per_decade
        )
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    vocabulary = Vocabulary.count(documents(spark, []))
    empty_df = vocabulary.encode(documents(spark, []))
    model = TrigramModel.train(empty_df, vocabulary)
    assert model.score(empty_df).count() == 0
    assert_rows(
        model.score(vocabulary.encode(documents(spark, [(1, "a b")]))),
        [(1, 3, 0, 0, 0, 1)],
    )
