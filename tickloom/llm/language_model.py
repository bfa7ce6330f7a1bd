"""An unpruned trigram language model stored in sharded Elias-Fano tries.

Each order is smoothed with the next lower one as a Dirichlet prior::

    P(w | h) = (c(h w) + a(h) * P(w | h')) / (c(h) + a(h)) = backoff(h) * (c(h w) / a(h) + P(w | h'))

N-grams are sharded by their last two tokens, so even the most frequent word is spread over all shards. Hot pairs are
counted in advance and salted across shards too. The only factor of a trigram's probability held in another shard, the
backoff weight of its context, is stored with the preceding token's bigram and applied there. Training therefore routes
the n-grams once, and scoring takes one lookup per token. The model is never collected or broadcast: one
``RecordRouter`` sends n-grams to the tasks that memory-map their shard, and another returns scores to the source rows.

If only Spark can access the model folder, the tries are stored as table rows instead of files and are shuffled with
the n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.elias_fano import (
    PackedInts,
    TrieLevel,
    serialize_arrays,
    memory_map_file,
    deserialize_arrays,
    write_file_atomic,
)
from tickloom.llm.ragged import (
    factorize,
    from_varints,
    hash_columns,
    row_offsets,
    row_indices,
    approximate_argsort,
    row_sums,
    find_runs,
    to_varints,
)
from tickloom.llm.routing import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    TaggedRecords,
    RecordRouter,
    partition_by_destination,
    take_columns,
    zigzag_decode,
    zigzag_encode,
)
from tickloom.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    map_group_batches,
)
from tickloom.llm.vocabulary import TokenFrequencies, Vocabulary
from tickloom.runtime import new_run_folder, union_all
from tickloom.sources.files import (
    get_arrow_filesystem,
    make_folder,
    read_json,
    write_json,
)

TOKENS_PER_SHARD = 750_000
# A block holds whole documents totalling about half a million tokens.
_BLOCK_BYTES = 1024**2
# Larger batches of lookup requests improve locality of access within a shard's trie.
_LOOKUP_CHUNK_BYTES = 4 * 1024**2
# Trie paths searched per batch, sized so that the working arrays fit in the CPU cache.
_SEARCH_PATHS = 32_768
_UNMERGED_RECORDS = 1_500_000
_MAX_BUILD_TASKS = 50_000
# Pairs of the top N tokens are counted in advance. Any other pair makes up at most 1 / N of the corpus.
_COMMON_TOKENS = 1024
# Scores for 2 ** _NEIGHBOUR_BITS adjacent rows are routed together, which keeps the encoded row IDs small.
_NEIGHBOUR_BITS = 8
_SHARD_SCHEMA = "shard long, n_ngrams long, n_bytes long, trie binary"
_FORMAT_VERSION = 3


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting counts to quantised log10 probabilities.

    Unigrams, including the unknown token, use additive smoothing with ``added_count``. A context's prior has a weight
    of ``strength * (1 + n) ** growth`` tokens, where n is its expected count if its words were independent. As in
    Heaps' law, this reserves probability mass for unseen successors of frequent contexts. Logarithms are rounded to
    multiples of ``1 / steps_per_decade``.
    """

    added_count: float = 0.1
    strength: float = 4.0
    growth: float = 0.8
    steps_per_decade: int = 32

    def unigram(
        self,
        frequencies: TokenFrequencies,
        counts: np.ndarray,
        left_out: np.ndarray | int = 0,
    ) -> np.ndarray:
        total = (
            frequencies.total
            - left_out
            + self.added_count * (frequencies.unknown_id + 1)
        )
        return (counts - left_out + self.added_count) / total

    def prior_weight(self, expected_count: np.ndarray) -> np.ndarray:
        return self.strength * (1.0 + expected_count) ** self.growth

    def quantise(self, probability: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probability) * self.steps_per_decade).astype(np.int64)


@dataclass(frozen=True)
class _ShardContext:
    """Broadcast state that tasks use to route n-grams and to build or search a shard.

    For a trigram ``(w1, w2, w3)``, the trie levels are ordered ``w2``, ``w3``, ``w1``.
    """

    store: fs.SubTreeFileSystem | None
    count: int
    frequencies: TokenFrequencies
    smoothing: Smoothing
    hot_pairs: list[list[int]]

    @cached_property
    def _hot_counts(self) -> np.ndarray:
        """Counts of the hot pairs salted across shards, indexed by ``_pair_index``. All other entries are 0."""
        previous, tokens, counts = np.array(self.hot_pairs, np.int64).reshape(-1, 3).T
        table = np.zeros((_COMMON_TOKENS + 1) ** 2, np.int64)
        table[_pair_index(previous, tokens)] = counts
        return table

    @cached_property
    def _is_hot(self) -> np.ndarray:
        return self._hot_counts > 0

    def trigrams(self, ids: np.ndarray) -> np.ndarray:
        """Return the trigram ending at each token of complete texts. Each text is left-padded with two end tokens."""
        previous = np.roll(ids, 1)
        end_id = self.frequencies.end_id
        return np.stack(
            [np.where(previous == end_id, end_id, np.roll(ids, 2)), previous, ids]
        ).T

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        previous2, previous, tokens = trigrams.T
        hashes = hash_columns(previous << 32 ^ tokens)
        hot_indices = np.flatnonzero(self._is_hot.take(_pair_index(previous, tokens)))
        hashes[hot_indices] = hash_columns(hashes[hot_indices], previous2[hot_indices])
        return (hashes >> 32) * self.count >> 32

    def build(self, trigrams: np.ndarray, counts: np.ndarray) -> tuple[int, bytes]:
        """Build a trie from trigram counts. Returns the number of n-grams and the serialized trie."""
        frequencies = self.frequencies
        smoothing = self.smoothing
        order = _trie_sort_order(trigrams)
        previous2, previous, tokens = take_columns(trigrams, order)
        trigrams, sizes = find_runs(previous, tokens, previous2)
        trigram_counts = _short_row_sums(counts.take(order), sizes)
        previous2 = previous2[trigrams].astype(np.int64)
        previous = previous[trigrams]
        tokens = tokens[trigrams]
        bigrams, sizes = find_runs(previous, tokens)
        bigram_indices = row_indices(sizes)
        bigram_counts = _short_row_sums(trigram_counts, sizes)
        previous = previous[bigrams].astype(np.int64)
        tokens = tokens[bigrams].astype(np.int64)
        starts, sizes = find_runs(previous)
        contexts = previous[starts]
        context_indices = row_indices(sizes)

        smoothed = self._smoothed_bigrams(
            previous, tokens, bigram_counts, left_out=np.array([[0], [1]])
        )
        (likelihood, backoff), leave_one_out = zip(*smoothed)
        context_probs = frequencies.of(previous) / max(frequencies.total, 1)
        weight = smoothing.prior_weight(
            frequencies.of(previous2) * context_probs[bigram_indices]
        )
        # The first token of a text has a one-token context, so only its bigram probability applies.
        weight[(previous == frequencies.end_id)[bigram_indices]] = np.inf
        left_out = (
            (trigram_counts - 1) / weight + leave_one_out[0][bigram_indices]
        ) * leave_one_out[1][bigram_indices]
        parts = [
            *TrieLevel.encode(np.zeros_like(contexts), contexts, 1),
            *TrieLevel.encode(context_indices, tokens, len(contexts)),
            *TrieLevel.encode(bigram_indices, previous2, len(bigrams)),
        ]
        for values in (
            likelihood,
            backoff,
            trigram_counts / weight + likelihood[bigram_indices],
            left_out,
        ):
            parts += PackedInts.encode(smoothing.quantise(values))
        return len(bigrams) + len(trigrams), serialize_arrays(parts)

    def search(self, trie: pa.Buffer, trigrams: np.ndarray) -> np.ndarray:
        """Look up each trigram's contribution to its text's quantised log probability.

        The first row of the result holds the regular scores and the second holds the leave-one-out scores.
        """
        parts = deserialize_arrays(trie)
        level1, level2, level3 = (TrieLevel(parts) for _ in range(3))
        bigram_scores, backoffs, trigram_scores, left_out_scores = (
            PackedInts(parts) for _ in range(4)
        )

        def search_batch(
            previous2: np.ndarray, previous: np.ndarray, tokens: np.ndarray
        ) -> tuple:
            pair_starts, pair_sizes = find_runs(previous, tokens)
            previous = previous[pair_starts]
            tokens = tokens[pair_starts]
            starts, sizes = find_runs(previous)
            bigram = level2.children(
                np.repeat(
                    level1.children(np.zeros_like(starts), previous[starts]), sizes
                ),
                tokens,
            )
            unseen = np.flatnonzero(bigram < 0)
            likelihood, backoff = (
                values[np.maximum(bigram, 0)] for values in (bigram_scores, backoffs)
            )
            smoothed = self._smoothed_bigrams(previous[unseen], tokens[unseen], 0)
            likelihood[unseen], backoff[unseen] = map(self.smoothing.quantise, smoothed)
            pair_indices = row_indices(pair_sizes)
            trigram = level3.children(bigram[pair_indices], previous2)
            node = np.maximum(trigram, 0)
            scores = (
                np.where(trigram < 0, likelihood[pair_indices], trigram_scores[node])
                + backoff[pair_indices]
            )
            return scores, np.where(trigram < 0, scores, left_out_scores[node])

        order = approximate_argsort(
            trigrams[:, 1] * (self.frequencies.unknown_id + 1) + trigrams[:, 2]
            & 2**63 - 1
        )
        scores = np.empty((2, len(order)), np.int64)
        boundaries = range(_SEARCH_PATHS, len(order), _SEARCH_PATHS)
        for indices, *paths in zip(
            *(
                np.split(column, boundaries)
                for column in (order, *take_columns(trigrams, order))
            )
        ):
            scores[0][indices], scores[1][indices] = search_batch(
                *np.array(paths, np.int64)
            )
        return scores

    def _smoothed_bigrams(
        self,
        previous: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray | int,
        left_out: np.ndarray | int = 0,
    ) -> tuple:
        """Return each bigram's smoothed ``P(token | previous)`` and its backoff weight as a trigram context."""
        frequencies = self.frequencies
        smoothing = self.smoothing
        counts = (
            np.maximum(counts, self._hot_counts[_pair_index(previous, tokens)])
            - left_out
        )
        context_counts = frequencies.of(previous)
        token_counts = frequencies.of(tokens)
        weight = smoothing.prior_weight(context_counts)
        unigram = smoothing.unigram(frequencies, token_counts, left_out)
        likelihood = (counts + weight * unigram) / (context_counts - left_out + weight)
        weight = smoothing.prior_weight(
            context_counts / max(frequencies.total, 1) * token_counts
        )
        return likelihood, np.where(
            tokens == frequencies.end_id, 1.0, weight / (counts + weight)
        )


@dataclass(frozen=True)
class TrigramModel:
    """A trained model stored in a folder accessible to all executors."""

    folder: str
    n_shards: int
    vocabulary: Vocabulary
    smoothing: Smoothing
    hot_pairs: list[list[int]]
    in_files: bool

    @classmethod
    def train(
        cls,
        encoded: DataFrame,
        vocabulary: Vocabulary,
        folder: str | None = None,
        smoothing: Smoothing = Smoothing(),
        tokens_per_shard: int = TOKENS_PER_SHARD,
        fan_out: int = FAN_OUT,
    ) -> "TrigramModel":
        """Train on every n-gram of the corpus that ``vocabulary`` was built from, encoded with that vocabulary.

        ``folder`` must be new. Scores do not depend on ``tokens_per_shard``, which controls task memory, or on the
        router's ``fan_out``. Duplicate rows are all counted. A model trained on no rows gives every text probability 1.
        """
        spark = encoded.sparkSession
        n_shards = max(math.ceil(vocabulary.frequencies.total / tokens_per_shard), 1)
        hot_pairs = _find_hot_pairs(encoded, tokens_per_shard // 16)
        folder = folder or new_run_folder(spark, "trigrams")
        vocabulary.tokens.write.parquet(f"{folder}/vocabulary")
        make_folder(spark, f"{folder}/tries")
        model = cls(
            folder,
            n_shards,
            vocabulary,
            smoothing,
            hot_pairs,
            get_arrow_filesystem(spark, folder) is not None,
        )
        shard_ctx = model._broadcast(spark)
        router = RecordRouter(partial(_shard_of, shard_ctx), n_shards, 3, fan_out)
        counts = map_chunks(
            encoded.select("ids"),
            partial(_emit_trigram_counts, shard_ctx, router),
            MESSAGE_SCHEMA,
            "ids",
            _BLOCK_BYTES,
        )
        messages = router.relay(counts).union(
            spark.range(n_shards).select("id", *[F.lit(b"")] * 3)
        )
        # Assign shards to tasks round-robin, since hash partitioning so few keys would cause heavy skew.
        messages = messages.withColumn("destination", F.col("destination").cast("int"))
        messages = messages.repartitionById(
            min(n_shards, _MAX_BUILD_TASKS), "destination"
        )
        shards = map_group_batches(
            messages,
            ["destination"],
            partial(_build_shard, shard_ctx, router),
            _SHARD_SCHEMA,
        )
        shards.write.parquet(f"{folder}/shards")
        totals = (F.sum(name).alias(name) for name in ("n_ngrams", "n_bytes"))
        metadata = model._shard_rows(spark).agg(*totals).first().asDict() | {
            "smoothing": asdict(smoothing)
        }
        metadata |= {
            "n_shards": n_shards,
            "in_files": model.in_files,
            "hot_pairs": hot_pairs,
            "format": _FORMAT_VERSION,
        }
        write_json(spark, f"{model.folder}/model.json", metadata)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        metadata = read_json(spark, f"{folder}/model.json")
        if metadata.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"The model in {folder} was saved in another format. Train it again."
            )
        vocabulary = Vocabulary.of(spark.read.parquet(f"{folder}/vocabulary"))
        smoothing = Smoothing(**metadata["smoothing"])
        return cls(
            folder,
            metadata["n_shards"],
            vocabulary,
            smoothing,
            metadata["hot_pairs"],
            metadata["in_files"],
        )

    def score(
        self, encoded: DataFrame, learnt: Column | None = None, fan_out: int = FAN_OUT
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for texts encoded with the vocabulary.

        ``score`` is the log10 probability of the whole text including its end token, and ``base_score`` is the same
        under the unigram model. A null or empty text consists of just the end token. Long texts are not truncated, and
        their lookups are distributed across shards. Each input row produces one result, regardless of its ID.

        Scores are biased upwards for training texts. If ``learnt``, a predicate on ``doc_id`` that selects them, is
        given, the result also includes ``left_out_score`` and ``left_out_perplexity``. These use leave-one-out scoring:
        each token of a training text is scored with that occurrence removed from all counts, while other texts keep
        their regular scores. Training and unseen texts can then share a threshold, and only content repeated in the
        corpus, across texts or within one, scores unusually high.
        """
        shard_ctx = self._broadcast(encoded.sparkSession)
        schema = "row long, doc_id long, n_tokens long, n_known long, base_score double"
        scored = map_chunks(encoded, partial(_unigram_scores, shard_ctx), schema, "ids")
        scored = scored.join(self._look_up(encoded, shard_ctx, fan_out), "row")
        steps = {"": F.col("steps")}
        if learnt is not None:
            steps["left_out_"] = F.when(learnt, F.col("left_out_steps")).otherwise(
                F.col("steps")
            )
        for prefix, total in steps.items():
            score = total / self.smoothing.steps_per_decade
            perplexity = F.pow(10.0, -score / F.col("n_tokens"))
            scored = scored.withColumns(
                {f"{prefix}score": score, f"{prefix}perplexity": perplexity}
            )
        return scored.drop("row", "steps", "left_out_steps")

    def _look_up(
        self, encoded: DataFrame, shard_ctx: Broadcast, fan_out: int
    ) -> DataFrame:
        """Sum the quantised trigram scores of each ``row`` into ``steps`` and ``left_out_steps``."""
        n_blocks = (
            encoded.agg(F.sum(F.length("ids"))).first()[0] or 0
        ) // _BLOCK_BYTES + 1
        request_router = RecordRouter(
            partial(_shard_of, shard_ctx), self.n_shards, 3, fan_out
        )
        response_router = _route_to_rows(n_blocks, fan_out)
        texts = encoded.select("row", "ids")
        requests = request_router.relay(
            map_chunks(
                texts,
                partial(_emit_lookup_requests, shard_ctx, request_router),
                MESSAGE_SCHEMA,
                "ids",
                _BLOCK_BYTES,
            )
        )
        if self.in_files:
            # Any task can memory-map any shard, so requests to a hot shard may be split across tasks.
            requests = partition_by_destination(requests)
        else:
            tries = self._shard_rows(encoded.sparkSession).selectExpr(
                "shard AS destination", "trie", "X'' AS payload"
            )
            requests = union_all([requests, tries]).repartition("destination")
            requests = requests.sortWithinPartitions(
                "destination", F.col("trie").isNull()
            )
        responses = partition_by_destination(
            response_router.relay(
                map_batches(
                    requests,
                    partial(
                        _serve_lookup_requests,
                        shard_ctx,
                        request_router,
                        response_router,
                    ),
                    MESSAGE_SCHEMA,
                )
            )
        )
        sums = map_chunks(
            responses,
            partial(_sum_lookup_scores, response_router),
            "row long, steps long, left_out_steps long",
            "payload",
        )
        return sums.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in sums.columns[1:])
        )

    def _shard_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        store = get_arrow_filesystem(spark, self.folder) if self.in_files else None
        if self.in_files and not store:
            raise OSError(
                f"The tries in {self.folder} are files, but PyArrow cannot open that folder."
            )
        shard_ctx = _ShardContext(
            store,
            self.n_shards,
            self.vocabulary.frequencies,
            self.smoothing,
            self.hot_pairs,
        )
        return spark.sparkContext.broadcast(shard_ctx)


def _trie_file(shard: int) -> str:
    return f"tries/{shard:08d}.trie"


def _pair_index(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each pair's flat index in the common-token matrix. All other tokens share the last row and column."""
    return np.minimum(previous, _COMMON_TOKENS) * (_COMMON_TOKENS + 1) + np.minimum(
        tokens, _COMMON_TOKENS
    )


def _trie_sort_order(trigrams: np.ndarray) -> np.ndarray:
    """Argsort trigrams into trie order with an LSD radix sort, using the widest digit that fits alongside an index."""
    previous2, previous, tokens = np.ascontiguousarray(trigrams.T)
    token_bits = int(trigrams.max(initial=1)).bit_length()
    digit_bits = 63 - len(trigrams).bit_length()
    for bit_offset in range(0, 3 * token_bits, digit_bits):
        digit = np.zeros(len(trigrams), np.int64)
        for shift, column in zip(
            range(-bit_offset, 3 * token_bits, token_bits),
            (previous2, tokens, previous),
        ):
            if -token_bits < shift < digit_bits:
                digit |= column << shift if shift > 0 else column >> -shift
        digit &= (1 << digit_bits) - 1
        order = (
            order.take(approximate_argsort(digit.take(order)))
            if bit_offset
            else approximate_argsort(digit)
        )
    return order


def _short_row_sums(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute integer ``row_sums``, optimized for rows that are mostly very short."""
    return np.diff(row_offsets(counts).take(row_offsets(sizes)))


def _find_hot_pairs(encoded: DataFrame, min_count: int) -> list[list[int]]:
    """Return ``[previous, token, count]`` for each pair of common tokens occurring more than ``min_count`` times."""
    dim = _COMMON_TOKENS + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pair_counts = np.zeros(dim * dim, np.int64)
        for block in iter_chunks(batches, "ids", _BLOCK_BYTES):
            ids, _ = from_varints(block["ids"])
            np.add.at(pair_counts, _pair_index(np.roll(ids, 1), ids), 1)
        matrix = pair_counts.reshape(dim, dim)[:-1, :-1]
        nonzero = np.flatnonzero(matrix.any(axis=1))
        yield {
            "previous": nonzero,
            "counts": to_varints(
                matrix[nonzero].ravel(), np.full(len(nonzero), _COMMON_TOKENS)
            ),
        }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Columns:
        counts = np.zeros(_COMMON_TOKENS, np.int64)
        for chunk in iter_chunks(batches, "counts", _BLOCK_BYTES):
            counts += (
                from_varints(chunk["counts"])[0].reshape(len(chunk), -1).sum(axis=0)
            )
        hot = np.flatnonzero(counts > min_count)
        return {
            "previous": np.full(len(hot), chunk["previous"][0].as_py()),
            "token": hot,
            "count": counts[hot],
        }

    partial_counts = map_batches(
        encoded.select("ids"), count_pairs, "previous long, counts binary"
    )
    hot_pairs = map_group_batches(
        partial_counts,
        ["previous"],
        merge_counts,
        "previous long, token long, count long",
    )
    return sorted(map(list, hot_pairs.collect()))


def _shard_of(shard_ctx: Broadcast, trigrams: TaggedRecords) -> np.ndarray:
    return shard_ctx.value.shard_of(trigrams.values)


def _route_to_rows(n_destinations: int, fan_out: int) -> RecordRouter:
    """Create the response router for score pairs tagged with their source row ID."""
    return RecordRouter(
        lambda scores: hash_columns(scores.tags >> _NEIGHBOUR_BITS) % n_destinations,
        n_destinations,
        2,
        fan_out,
    )


def _merged(records: TaggedRecords) -> TaggedRecords:
    """Merge duplicate trigrams by summing their count tags. The sort is approximate, so a few duplicates may remain."""
    previous2, previous, tokens = records.values.T
    order = approximate_argsort(hash_columns(previous2 << 42 ^ previous << 21 ^ tokens))
    columns = take_columns(records.values, order)
    starts, sizes = find_runs(*columns)
    trigrams = np.stack([column.take(starts) for column in columns], dtype=np.int64).T
    return TaggedRecords(_short_row_sums(records.tags[order], sizes), trigrams)


def _emit_trigram_counts(
    shard_ctx: Broadcast, router: RecordRouter, block: pa.RecordBatch
) -> Columns:
    """Emit the block's pre-aggregated trigrams, tagged with their counts."""
    trigrams = shard_ctx.value.trigrams(from_varints(block["ids"])[0])
    return router.post(
        _merged(TaggedRecords(np.ones(len(trigrams), np.int64), trigrams))
    )


def _build_shard(
    shard_ctx: Broadcast, router: RecordRouter, batches: Iterator[pa.RecordBatch]
) -> Columns:
    """Build one shard's trie from its trigram counts.

    Duplicates are merged whenever the buffer doubles, so memory scales with the number of distinct trigrams.
    """
    buffer, merge_threshold = [], _UNMERGED_RECORDS
    for chunk in iter_chunks(batches, "payload", _BLOCK_BYTES):
        buffer.append(router.read(chunk))
        if sum(len(records.tags) for records in buffer) > merge_threshold:
            buffer = [_merged(TaggedRecords(*map(np.concatenate, zip(*buffer))))]
            merge_threshold = max(merge_threshold, 2 * len(buffer[0].tags))
    counts, trigrams = map(np.concatenate, zip(*buffer))
    buffer.clear()
    shard = chunk["destination"][0].as_py()
    store = shard_ctx.value.store
    n_ngrams, trie = shard_ctx.value.build(trigrams, counts)
    if store:
        write_file_atomic(store, _trie_file(shard), trie)
    return {
        "shard": [shard],
        "n_ngrams": [n_ngrams],
        "n_bytes": [len(trie)],
        "trie": [None if store else trie],
    }


def _emit_lookup_requests(
    shard_ctx: Broadcast, router: RecordRouter, block: pa.RecordBatch
) -> Columns:
    """Emit a lookup request for each trigram in the block, tagged with its source row ID."""
    ids, sizes = from_varints(block["ids"])
    return router.post(
        TaggedRecords(
            np.repeat(block["row"].to_numpy(), sizes), shard_ctx.value.trigrams(ids)
        )
    )


def _serve_lookup_requests(
    shard_ctx: Broadcast,
    out: RecordRouter,
    back: RecordRouter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "payload", _LOOKUP_CHUNK_BYTES):
        for start, size in zip(*find_runs(chunk["destination"].to_numpy())):
            requests = chunk.slice(start, size)
            if store := shard_ctx.value.store:
                trie = memory_map_file(
                    store, _trie_file(requests["destination"][0].as_py())
                )
            elif requests["trie"][0].is_valid:
                trie, requests = pa.py_buffer(
                    requests["trie"][0].as_py()
                ), requests.slice(1)
            row_ids, trigrams = out.read(requests)
            starts, sizes = find_runs(row_ids)
            sums = np.column_stack(
                [
                    row_sums(scores, sizes)
                    for scores in shard_ctx.value.search(trie, trigrams)
                ]
            )
            yield back.post(TaggedRecords(row_ids[starts], zigzag_encode(sums)))


def _sum_lookup_scores(back: RecordRouter, responses: pa.RecordBatch) -> Columns:
    tags, encoded_scores = back.read(responses)
    row_ids, index = factorize(tags)
    steps, left_out_steps = (
        np.bincount(index, sums) for sums in zigzag_decode(encoded_scores).T
    )
    return {"row": row_ids, "steps": steps, "left_out_steps": left_out_steps}


def _unigram_scores(shard_ctx: Broadcast, chunk: pa.RecordBatch) -> Columns:
    frequencies = shard_ctx.value.frequencies
    smoothing = shard_ctx.value.smoothing
    ids, sizes = from_varints(chunk["ids"])
    counts = frequencies.of(ids)
    return {
        "row": chunk["row"],
        "doc_id": chunk["doc_id"],
        "n_tokens": sizes,
        "n_known": row_sums(counts > 0, sizes),
        "base_score": row_sums(np.log10(smoothing.unigram(frequencies, counts)), sizes),
    }
