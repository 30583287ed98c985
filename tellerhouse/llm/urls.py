"""Allow or block pages using URL rules and a blocklist of any size, with DataFrame functions only.

Each URL is expanded into the few candidate entries that could match it. A blocked Bloom filter built from the lists
discards nearly all candidates before the join, and an exact hash join removes the remaining false positives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from tellerhouse.llm.runtime import store
from tellerhouse.operators.joins import join_dimension
from tellerhouse.operators.skew import fits_broadcast
from tellerhouse.sources.scratch import delete_materialized

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches percent escapes other than those of RFC 3986 unreserved characters, which are safe to decode.
_PRESERVED_ESCAPE_PATTERN = r"(?i)%(?!2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
# Query parameters used only for referral tracking.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)="


def _split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path and query. All are empty if it is null or lacks ``://``."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), path, query


def _canonicalize_path(path: Column) -> Column:
    escaped = F.replace(
        F.regexp_replace(path, _PRESERVED_ESCAPE_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    decoded = F.regexp_replace(
        F.concat(F.lit("/"), F.url_decode(escaped)), "/{2,}", "/"
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(decoded, r"(/\.\.?)\z", "$1/"), F.lit("/[^/]*"), 0
    )
    return F.when(
        path.rlike(r"^\z|%|//|/\."), F.aggregate(segments, F.lit(""), resolve_segment)
    ).otherwise(path)


def canonicalize_url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Return the canonical host, path and query of a URL.

    Credentials, port and trailing dots are stripped from the host. The path gets a leading slash, and unnecessary
    escapes, repeated slashes and dot segments are resolved. Tracking parameters are dropped and the rest are sorted.
    """
    host, path, query = _split_url(url)
    parameters = F.filter(
        F.split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", "")
    return (
        F.rtrim(hostname, F.lit(".")),
        _canonicalize_path(path),
        F.array_join(F.sort_array(parameters), "&"),
    )


def _exact_match_entry(host: Column, path: Column, query: Column) -> Column:
    """Build the exact-match entry for a page. Paths never contain ``?``, so it cannot collide with a prefix entry."""
    return F.concat(host, path, F.lit("?"), query)


def create_url_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A short list written out in code, such as ``{"example.com/de/": "block"}``."""
    entries = F.create_map(
        *[F.lit(part) for entry in verdicts.items() for part in entry]
    ).cast("map<string,string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(entries).alias("url", "verdict")
    )


def _canonicalize_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return each canonical ``entry`` with its verdict, host label count and path prefix length."""
    combined = rules.select(
        "url", "verdict", F.lit(True).alias("is_rule"), F.lit(False).alias("page_only")
    )
    if blocklist is not None:
        page_only = (
            F.col("page_only").eqNullSafe(True)
            if "page_only" in blocklist.columns
            else F.lit(False)
        )
        combined = combined.union(
            blocklist.select("url", F.lit(BLOCK), F.lit(False), page_only)
        )
    url = F.when(F.col("url").rlike("^[^/?#]*://"), F.col("url")).otherwise(
        F.concat(F.lit("://"), "url")
    )
    host, path, query = canonicalize_url_parts(url)
    entries = combined.filter(
        (host != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).groupBy(
        F.when(F.col("page_only"), _exact_match_entry(host, path, query))
        .otherwise(F.concat(host, path))
        .alias("entry"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.when(~F.col("page_only"), F.length(path)).alias("prefix_length"),
        "is_rule",
    )
    return entries.agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _generate_candidate_entries(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand each ``url`` into every candidate ``entry`` that could match it.

    Prefix candidates are limited to the host label counts and path lengths found in ``entries``. ``as_written``
    marks candidates generated from the raw URL rather than its canonical form.
    """
    prefix_entries = entries.filter(F.col("prefix_length").isNotNull())
    distinct_sizes = prefix_entries.agg(
        F.collect_set("labels"), F.collect_set("prefix_length")
    ).first()
    label_counts, lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in distinct_sizes
    )

    def build_prefix_candidates(host: str, path: str) -> Column:
        domains = F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", F.col(host), F.lit("."), -n),
        )
        prefixes = F.transform(
            F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.left(path, n)
        )
        candidates = F.transform(
            domains,
            lambda domain: F.transform(
                prefixes, lambda prefix: F.concat(domain, prefix)
            ),
        )
        return F.array_distinct(F.flatten(candidates))

    parsed = urls.select(
        "url", *_split_url(F.col("url"))[:2], *canonicalize_url_parts(F.col("url"))
    )
    parsed = parsed.toDF(
        "url", "host", "path", "plain_host", "plain_path", "plain_query"
    )
    is_noncanonical = (F.col("host") != F.col("plain_host")) | (
        F.col("path") != F.col("plain_path")
    )
    variants = [
        (True, build_prefix_candidates("host", "path")),
        (
            False,
            F.when(
                is_noncanonical, build_prefix_candidates("plain_host", "plain_path")
            ),
        ),
        (
            False,
            F.array(
                _exact_match_entry(
                    F.col("plain_host"), F.col("plain_path"), F.col("plain_query")
                )
            ),
        ),
    ]
    groups = F.array(
        *[
            F.struct(F.lit(is_raw).alias("as_written"), keys.alias("found"))
            for is_raw, keys in variants
        ]
    )
    return parsed.select("url", F.inline(groups)).select(
        "url", "as_written", F.explode("found").alias("entry")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    default: str = ALLOW,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page's ``url`` against ``rules`` (``url``, ``verdict``) and an optional ``blocklist`` (``url``).

    An entry in either list, such as ``example.com/de/``, matches its host and all subdomains by path prefix. A
    blocklist entry marked ``page_only`` matches only that page. The longest rule matching the raw URL takes precedence
    and is returned as ``rule``. Otherwise, the longest entry in either list matching the canonical URL applies, with
    ``default`` as the fallback. Ties are broken in favour of the longer host, then of blocking.

    Returns one row per page, including duplicates and null ids: ``page_id``, ``url``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``listed_as``, the entry that determined the verdict. URLs are never truncated. A URL that is null,
    empty or missing ``://`` gets an empty host and path and the default verdict. Entries without a host or a valid
    verdict are ignored, as are extra columns.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    entries = store(_canonicalize_entries(rules, blocklist))
    bloom = BlockedBloomFilter.of(entries, "entry", max_blocks)
    candidates = bloom.possible_hits(
        _generate_candidate_entries(pages.select("url"), entries), "entry"
    )
    matches = join_dimension(
        candidates,
        entries if fits_broadcast(entries) else entries.hint("shuffle_hash"),
        "entry",
        "inner",
    )
    is_rule_match = (F.col("is_rule") & F.col("as_written")).alias("by_rule")
    best_match = F.max(
        F.struct(is_rule_match, F.length("entry"), "labels", "blocks", "entry")
    ).alias("hit")
    decisions = store(
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "hit.by_rule", "hit.entry", "hit.blocks")
    )
    delete_materialized(entries, bloom.blocks)

    host, path, _ = _split_url(F.col("url"))
    return join_dimension(pages, decisions, "url").select(
        "page_id",
        "url",
        host.alias("host"),
        path.alias("path"),
        F.when(F.col("by_rule"), F.col("entry")).alias("rule"),
        F.when(F.col("blocks"), BLOCK)
        .when(~F.col("blocks"), ALLOW)
        .otherwise(default)
        .alias("verdict"),
        F.col("entry").alias("listed_as"),
    )
