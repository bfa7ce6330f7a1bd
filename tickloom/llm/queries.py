"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes its entire table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.alignment import align_tokens
from tickloom.llm.chat import TURNS_PER_PART, ChatTemplate, format_chats, masked_texts
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.digests import digest_parts
from tickloom.llm.divergence import audit_sources
from tickloom.llm.frames import text_or_empty
from tickloom.llm.language_model import TrigramModel
from tickloom.llm.link_counts import score_links
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.packing import pack_pieces
from tickloom.llm.quality import evaluate_quality
from tickloom.llm.sharding import assign_shards, text_size
from tickloom.llm.superminhash import SimilarityConfig
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.tokenizing import tokenize_and_split
from tickloom.llm.toxicity import ToxicityModel
from tickloom.llm.urls import ALLOW, BLOCK, classify_urls, rule_table
from tickloom.llm.vocabulary import Vocabulary

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
LANGUAGE_MODEL_FOLDS, TOXICITY_FOLDS = 10, 5
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(percent=85)
N_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag documents in the held-out fold, one of ``n_folds`` hash-based folds. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that matches its URL."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus, and with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_training = ~held_out(LANGUAGE_MODEL_FOLDS)
    vocabulary = Vocabulary.count(docs.filter(is_training))
    encoded = vocabulary.encode(docs)
    scored = TrigramModel.train(encoded.filter(is_training), vocabulary).score(
        encoded, learnt=is_training
    )
    train_tokens = (
        F.lit(vocabulary.frequencies.total).cast("long").alias("train_tokens")
    )
    count_cols = "n_tokens", "n_known", train_tokens
    score_cols = (
        "base_score",
        "score",
        "perplexity",
        "left_out_score",
        "left_out_perplexity",
    )
    return scored.select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS), *count_cols, *score_cols
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept if they pass the base rules and their source's failure rate is within the limit."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *stat_cols, "base_failed", "kept", "any_failed", "host_failure_rate"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out 20%."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS))
    return ToxicityModel.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    offending = F.to_json("offending").alias("offending")
    return scored.select(
        "doc_id", held_out(TOXICITY_FOLDS), "score", "predicted", offending
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a sequence, each with a checksum."""
    pieces = tokenize_and_split(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and an offset within it."""
    return pack_pieces(
        token_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, flagging the first of each as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    ).drop("row_key")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards balanced by byte size, with identical texts in the same shard."""
    text = text_or_empty(F.col("text"))
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("sha256"),
    )
    sharded = assign_shards(
        manifest, F.col("sha256"), F.col("size"), F.col("doc_id"), n_shards=N_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and hash the matching item ids."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def chat_digests(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format conversations, then hash the turns and the loss-masked text parsed back from the result."""
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = format_chats(turns, template, turns_per_part).select(
        "conv_id",
        "part",
        template.parse(formatted).alias("turns"),
        F.concat_ws("", masked_texts(formatted, F.col("loss_spans"))).alias("masked"),
        (
            F.length(formatted)
            - F.when(F.col("part").isNull(), len(template.begin)).otherwise(0)
        ).alias("turn_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    part_stats = parsed.withColumns(
        {
            "listed": F.concat_ws("", serialized_turns),
            "n_turns": F.size("turns"),
            "loss_chars": F.length("masked"),
        }
    )
    return digest_parts(
        part_stats,
        "conv_id",
        ["listed", "masked"],
        ["n_turns", "loss_chars", "turn_chars"],
    ).select(
        "conv_id",
        "n_turns",
        F.col("listed").alias("turns_sha256"),
        "loss_chars",
        F.col("masked").alias("loss_sha256"),
        (F.col("turn_chars") + len(template.begin)).alias("formatted_chars"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those above the limit."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its most characteristic terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of every document, and score its links by their frequency across the corpus."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned = align_tokens(
        docs, *ALIGNED_TOKENIZERS, (*count_cols, "groups", "id_pairs")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")
