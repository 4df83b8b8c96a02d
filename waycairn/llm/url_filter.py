"""Filter URLs with allow and block rules, using only built-in Spark functions.

A rule is a row ``verdict, host, path, priority``. It matches its host and all subdomains when its path is
a prefix of the URL's path. In both fields, ``*`` matches any characters and everything else is literal.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by the one
of its literal tokens that occurs in the fewest URLs. URLs are joined to this inverted index on their
tokens, and only the resulting candidate rules have their regular expression evaluated.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
    zeroifnull,
)

from waycairn.functions.text import empty_if_null
from waycairn.operators.relational import (
    MAX_BROADCAST_BYTES,
    first_per_group,
    salted_join,
    stage_and_estimate_size,
)
from waycairn.sources.scratch import staged

ALLOW, BLOCK = "allow", "block"
# Rules without a literal token are indexed by this catch-all token, which is added to every URL.
_ANY_TOKEN = ""
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A URL rule defined in code rather than read from a table."""

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


# Host patterns for gambling, adult, drug-spam, link-farm and tracking sites. Site rules take precedence.
BLOCKED_HOST_RULES = tuple(
    Rule(BLOCK, host, priority=-1)
    for word in (
        "casino",
        "bets",
        "betting",
        "poker",
        "adult",
        "porn",
        "xxx",
        "pills",
        "viagra",
        "spam",
        "ads",
    )
    for host in (f"{word}.*", f"{word}-*", f"*-{word}.*", f"*-{word}-*")
)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert rules to the DataFrame that ``classify_urls`` expects."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string, priority int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id, url, host, path`` with the best matching ``rule``, its ``priority`` and the ``verdict``.

    Matching rules are ranked by highest priority, then longest pattern, then block before allow, then
    lexicographically. If no rule matches, the rule is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the
    path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Rows are
    deduplicated by id and URL, a null id is treated as a regular value, and other columns are ignored.
    Rules with a null verdict or host are ignored; a null path defaults to empty and a null priority to 0.
    An empty ``pages`` table returns no rows.
    """
    url = empty_if_null(col("url"))
    parsed_urls = pages.select(
        "page_id",
        "url",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    matches = find_candidate_rules(parsed_urls, rules, max_broadcast_bytes).filter(
        regexp_like(_host_and_path(), col("regex"))
    )
    # Add a fallback row with a null rule for every URL, so that unmatched URLs are kept.
    with_fallbacks = matches.drop("token", "regex").unionByName(
        parsed_urls, allowMissingColumns=True
    )
    precedence = [
        desc_nulls_last("priority"),
        length("rule").desc(),
        col("verdict") != BLOCK,
        "rule",
        "verdict",
    ]
    return first_per_group(with_fallbacks, ["page_id", "url"], precedence).select(
        *parsed_urls.columns,
        "rule",
        "priority",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def find_candidate_rules(
    parsed_urls: DataFrame,
    rules: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each ``page_id, host, path`` row to its candidate rules by token, without evaluating their regexes.

    The rule index is broadcast if it is small enough. Otherwise a shuffle join is used, with frequent
    tokens salted.
    """
    url_tokens = parsed_urls.withColumn(
        "token", explode(_extract_tokens(_host_and_path(), "[A-Za-z0-9]+"))
    )
    frequencies = staged(url_tokens.groupBy("token").agg(count("*").alias("size")))

    compiled = _compile_rules(rules)
    # Skip tokens next to a wildcard or at the end of a path prefix, since they may be only part of a URL token.
    pattern = concat("rule", when(col("has_path"), "*").otherwise(""))
    rule_tokens = compiled.withColumn(
        "token",
        explode(_extract_tokens(pattern, "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])")),
    )
    rarest_first = [col("token") == _ANY_TOKEN, asc_nulls_first("size"), "token"]
    indexed_rules = first_per_group(
        rule_tokens.join(frequencies, "token", "left"), compiled.columns, rarest_first
    )
    # Drop rules whose token occurs in no URL, since they cannot match.
    index, index_bytes = stage_and_estimate_size(
        indexed_rules.filter(col("size").isNotNull()).drop("size", "has_path")
    )

    if index_bytes <= max_broadcast_bytes:
        return url_tokens.join(broadcast(index), "token")
    return salted_join(
        url_tokens, index, ["token"], spread_by="page_id", sizes=frequencies
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to ``rule, verdict, priority, has_path`` and a ``regex`` over the concatenated host and path."""
    host = _ascii_lower(col("host"))
    path = empty_if_null(col("path"))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _pattern_to_regex(path, ".*"),
    )
    return rules.dropna(subset=["verdict", "host"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        zeroifnull("priority").alias("priority"),
        (path != "").alias("has_path"),
        regex.alias("regex"),
    )


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard)


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return array_append(
        array_distinct(regexp_extract_all(text, lit(token_pattern), 0)), _ANY_TOKEN
    )


def _host_and_path() -> Column:
    return concat("host", "path")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
