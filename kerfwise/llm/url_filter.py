"""URL filtering with allow and block rules, using an inverted index to avoid testing every rule against every URL.

Each rule is compiled to a regex and indexed by one token that every matching URL must contain, choosing the token that
occurs in the fewest input URLs. A URL's tokens are used to look up candidate rules, and only those are evaluated. An
index of up to ``MAX_INDEX_BYTES`` is embedded as a literal, so pages are not shuffled. A larger index uses a join.

A rule has an ``action`` (allow or block), a ``host`` and a ``path``. It matches URLs on that host or any subdomain
whose path starts with the rule's path. ``*`` matches any characters; a null or empty host or path matches everything.
The longest matching rule wins. Ties are broken by preferring block over allow, then by code point order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    length,
    lit,
    min_by,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from kerfwise.llm.expressions import ascii_lower, nested_literal, null_to_empty
from kerfwise.llm.tables import join_summary, store
from kerfwise.operators.layout import collect_bounded, join_with_auto_broadcast

ACTIONS = ("allow", "block")
# Measured as JSON; roughly 30,000 rules. Affects only the query plan, not the result.
MAX_INDEX_BYTES = 4 << 20

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_SEPARATOR_PATTERN = "[^A-Za-z0-9]+"
# Skip rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])([A-Za-z0-9]++)(?![*])"
# Catch-all token added to every URL and used to index rules that have no whole token.
_ANY_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the winning ``rule`` (or null) and ``verdict`` for each row's ``url``.

    Null URLs and URLs without ``://`` get an empty host and path. Duplicate rows and null ids are classified like any
    other row. Long URLs are never truncated. Extra columns are ignored, and empty input gives empty output.
    """
    return _apply_rules(pages.select("page_id", "url"), rules, default).select(
        "page.*", "rule", "verdict"
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows whose URL is allowed, preserving all columns."""
    return (
        _apply_rules(pages, rules, default).filter("verdict = 'allow'").select("row.*")
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``action``, ``regex`` and the ``token`` least frequent in ``pages``."""
    rule_tokens = store(
        _compile_rules(rules)
        .distinct()
        .withColumn("token", explode("tokens"))
        .drop("tokens")
    )
    page_tokens = pages.select(_parse_page_url()).select(
        explode(_url_tokens()).alias("token")
    )
    frequencies = (
        join_with_auto_broadcast(page_tokens, rule_tokens, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    by_rule = rule_tokens.join(frequencies, "token", "left").groupBy(
        "rule", "action", "regex"
    )
    return store(by_rule.agg(min_by("token", sort_key).alias("token")))


def _apply_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in ACTIONS:
        raise ValueError(f"the default must be one of {ACTIONS}, got {default!r}")
    rows = pages.select(struct("*").alias("row"), _parse_page_url())
    index = index_rules(rules, pages)
    num_rules, index_bytes = index.selectExpr(
        "count(*)", "nvl(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    matched = (
        _match_rules_by_lookup(rows, index, 2 * num_rules + 1)
        if index_bytes <= MAX_INDEX_BYTES
        else _match_rules_by_join(rows, index)
    )
    return matched.select(
        "row",
        "page",
        "winner.rule",
        coalesce("winner.action", lit(default)).alias("verdict"),
    )


def _match_rules_by_lookup(
    rows: DataFrame, index: DataFrame, num_buckets: int
) -> DataFrame:
    """Add each row's highest-precedence matching rule as ``winner``, using a hash table built from the index.

    The table is an array of buckets because lookups in a Spark map take linear time.
    """

    def hash_to_bucket(token: Column) -> Column:
        return pmod(F.hash(token), lit(num_buckets))

    buckets = [[] for _ in range(num_buckets)]
    for bucket_id, entry in collect_bounded(
        index.select(hash_to_bucket(col("token")), struct("*")), num_buckets
    ):
        buckets[bucket_id].append(entry.asDict())
    hash_table = nested_literal(buckets, f"array<array<{index.schema.simpleString()}>>")
    candidates = transform(
        _url_tokens(),
        lambda token: F.filter(
            hash_table[hash_to_bucket(token)], lambda entry: entry.token == token
        ),
    )
    matches = F.filter(
        flatten(candidates), lambda entry: regexp_like(_url_match_key(), entry.regex)
    )
    return rows.withColumn("winner", array_min(transform(matches, _precedence)))


def _match_rules_by_join(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add each row's highest-precedence matching rule as ``winner``, using a join that supports any index size.

    The key includes the page id to avoid skew from popular hosts or heavily duplicated URLs.
    """
    page_tokens = rows.select("page", explode(_url_tokens()).alias("token"))
    matches = join_with_auto_broadcast(page_tokens, index, ["token"]).filter(
        regexp_like(_url_match_key(), "regex")
    )
    best_matches = matches.groupBy("page").agg(
        F.min(_precedence(struct("rule", "action"))).alias("winner")
    )
    return join_summary(rows, best_matches, "page", "left")


def _precedence(entry: Column) -> Column:
    """Return a rule's sort key. The smallest key has the highest precedence."""
    rule = entry.rule.alias("rule")
    action = entry.action.alias("action")
    return struct(-length(entry.rule), entry.action != "block", rule, action)


def _parse_page_url() -> Column:
    host, path = (
        regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    return struct("page_id", ascii_lower(host).alias("host"), path.alias("path")).alias(
        "page"
    )


def _url_match_key() -> Column:
    """Build the ``.host?path`` string that rules are matched against.

    Every host label is preceded by a dot, and ``?`` is a safe delimiter because neither host nor path can contain it.
    """
    return concat(lit("."), "page.host", lit("?"), "page.path")


def _url_tokens() -> Column:
    return array_union(
        split(_url_match_key(), _SEPARATOR_PATTERN), array(lit(_ANY_TOKEN))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a regex and extract its candidate index tokens.

    Each wildcard becomes an atomic group that commits to the first match of the text after it, so no URL can cause
    catastrophic backtracking.
    """

    def wildcard_to_regex(pattern: Column, char_class: str) -> Column:
        escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(f")(?>{char_class}*?"))

    host = ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    host_regex = wildcard_to_regex(when(host == "", "*").otherwise(host), "[^?]")
    regex = concat(
        lit(r"(?s)\A(?>[^?]*?\."),
        host_regex,
        lit(r"\?"),
        wildcard_to_regex(path, "."),
        lit(")"),
    )
    tokens = regexp_extract_all(
        concat(host, lit("/"), path, lit("*")), lit(_WHOLE_TOKEN_PATTERN)
    )
    action_error = raise_error(
        concat(
            lit("a rule's action must be allow or block, got "), null_to_empty("action")
        )
    )
    return rules.select(
        concat(host, path).alias("rule"),
        when(col("action").isin(*ACTIONS), col("action"))
        .otherwise(action_error)
        .alias("action"),
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_ANY_TOKEN)))
        .alias("tokens"),
    )
