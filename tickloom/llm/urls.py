"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    ascii_lower,
    select_id_and_text,
    skew_join,
    row_key,
    materialize,
    text_or_empty,
    exclude_documents,
)
from tickloom.runtime import create_small_dataframe

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_RULE_BYTES = 64 * 1024**2
_BYTES_PER_RULE = 160
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    return create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Match each page's URL against the rules and return ``page_id, host, path, rule, verdict, url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. A rule (``verdict, host, path``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, then the longer host, then block over allow. Unmatched URLs get the
    ``default`` verdict.

    Each URL is expanded into the host suffixes and path prefixes whose lengths occur among the rules. These are joined
    to the rules on the first ``prefix_bytes`` of their SHA-256, then verified against the full digest. Long URLs are
    not truncated, and the number of expressions per URL is bounded by the rules' distinct lengths.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules without a host or with an
    unknown verdict are ignored, and a null rule path matches every path. Duplicate input rows are preserved.
    """
    parsed_urls = (
        select_id_and_text(pages, id_col, url_col)
        .toDF("page_id", "url")
        .withColumns(_host_and_path())
    )
    rules = materialize(_hashed_rules(rules, prefix_bytes))
    depths, lengths, estimated_bytes = rules.agg(
        F.collect_set("depth"),
        F.collect_set("path_length"),
        F.sum(F.octet_length("entry.rule") + _BYTES_PER_RULE),
    ).first()
    probes = parsed_urls.select(
        "page_id",
        "url",
        F.posexplode_outer(_url_expression_digests(depths, lengths)).alias(
            "nth", "digest"
        ),
    )
    probes = probes.withColumn("prefix", _hash_prefix(F.col("digest"), prefix_bytes))
    rules_by_prefix = rules.groupBy("prefix").agg(
        F.collect_set("entry").alias("entries")
    )
    if (estimated_bytes or 0) <= MAX_BROADCAST_RULE_BYTES:
        candidates = probes.join(F.broadcast(rules_by_prefix), "prefix", "left")
    else:
        candidates = skew_join(
            probes, materialize(rules_by_prefix), "prefix", row_key("page_id", "url")
        )
    verified_match = F.array_max(
        F.filter("entries", lambda entry: entry.digest == F.col("digest"))
    )
    best_matches = candidates.groupBy("page_id", "url").agg(
        F.max(verified_match).alias("best"),
        F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("copies"),
    )
    best_matches = best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).withColumns(_host_and_path())
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "best.rule", verdict, "url")


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, preserving all columns."""
    blocked = classify_urls(
        pages, rules, default, id_col=id_col, url_col=url_col
    ).filter(F.col("verdict") == BLOCK)
    return exclude_documents(
        pages,
        blocked.select(F.col("page_id").alias("doc_id"), row_key("page_id", "url")),
        id_col,
        url_col,
    )


def _host_and_path() -> dict[str, Column]:
    host, path = (F.regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def _host_depth(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    # A parsed host or path never contains "?", so it is a safe delimiter.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has 1 to 7 bytes.")
    return F.conv(F.hex(F.substring(digest, 1, prefix_bytes)), 16, 10).cast("long")


def _url_expression_digests(depths: Sequence[int], lengths: Sequence[int]) -> Column:
    """Return a digest for each combination of a URL's host suffixes at ``depths`` and path prefixes at ``lengths``."""
    host, path = F.col("host"), F.col("path")
    depths = F.filter(
        F.lit(sorted(depths)).cast("array<int>"),
        lambda depth: depth <= _host_depth(host),
    )
    lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                lengths, lambda length: _digest(suffix, F.left(path, length))
            ),
        )
    )


def _hashed_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each valid rule's host depth, path length, hash prefix and an entry struct that sorts by precedence."""
    host = ascii_lower(text_or_empty(F.col("host")))
    path = text_or_empty(F.col("path"))
    rule = F.concat(host, path)
    digest = _digest(host, path)
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
        digest.alias("digest"),
    )
    return rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        _host_depth(host).alias("depth"),
        F.length(path).alias("path_length"),
        _hash_prefix(digest, prefix_bytes).alias("prefix"),
        entry.alias("entry"),
    )
