"""Filter pages with URL allow and block rules, using only Spark SQL functions.

The lookup table holds two kinds of canonical entries: prefixes (a host and a path prefix) and exact URLs. Each page is
looked up by its exact URL, and by its host and path truncated to each prefix shape (host label count and path length)
in the rules. A blocked Bloom filter discards nearly all of these lookups before the shuffle. The rest are hash-joined
to the lookup table, which removes the false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from recoup.llm.balanced import lookup, replicate_rows
from recoup.llm.bloom import BloomFilter
from recoup.llm.columns import sanitize_text
from recoup.runtime import materialize

# Query parameters that only track the traffic source.
TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Suffix for exact-URL entries. It cannot occur in a host, path or query, so they never collide with prefix entries.
EXACT_URL_MARKER = "#"

# Maximum host label count and path length of a rule, which bound the number of distinct prefix shapes.
MAX_RULE_LABELS = 127
MAX_RULE_PATH = 2048

ENTRY_OVERHEAD_BYTES = 48


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    bits_per_entry: float = 16,
) -> DataFrame:
    """Return each page's ``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow/block), ``canonical`` and ``listed``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when the page's
    path starts with the rule's path. The longest match wins; ties go to a block rule, then to the lexicographically
    last rule. ``blocked_urls`` is a single column of exact URLs: a page with the same ``canonical_url`` is marked
    ``listed`` and blocked regardless of its rule. All other pages are allowed, including those whose URL is null or
    lacks ``://``, which get an empty host and path.

    Every input page produces one output row, including duplicates and pages with null keys. Other columns are ignored,
    as are rules without a host or a valid verdict. Any of the inputs may be empty.
    """
    prefixes_df = _rule_prefixes(rules)
    entries_df = prefixes_df.select(concat("host", "path").alias("entry"), "blocks")
    if blocked_urls is not None:
        exact_urls_df = (
            blocked_urls.toDF("url")
            .select(canonical_url(sanitize_text("url")).alias("url"))
            .dropna()
        )
        entries_df = entries_df.union(
            exact_urls_df.select(concat("url", lit(EXACT_URL_MARKER)), lit(True))
        )
    entries_df = materialize(
        entries_df.groupBy("entry").agg(F.max("blocks").alias("blocks"))
    )
    entry_count, text_bytes = entries_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(entry)), 0)"
    ).first()

    page_urls_df = pages.select(col(key).alias("id"), sanitize_text(url).alias("url"))
    lookup_keys_df = _with_url_parts(page_urls_df).select(
        "id", "url", explode(_candidate_lookup_keys(prefixes_df)).alias("entry")
    )
    candidates_df = BloomFilter.of(
        entries_df.select("entry"), entry_count, bits_per_entry
    ).possible_hits(lookup_keys_df, "entry")
    table_bytes = text_bytes + entry_count * ENTRY_OVERHEAD_BYTES
    matches_df = lookup(
        candidates_df,
        entries_df.hint("shuffle_hash"),
        "entry",
        ["id", "url"],
        table_bytes,
    ).dropna(subset="blocks")

    is_exact_url = col("entry").endswith(EXACT_URL_MARKER)
    best_match_df = (
        matches_df.unionByName(page_urls_df, allowMissingColumns=True)
        .groupBy("id", "url")
        .agg(
            F.max(
                when(~is_exact_url, struct(length("entry"), "blocks", "entry"))
            ).alias("best"),
            (count_if(is_exact_url) > 0).alias("listed"),
            count_if(col("entry").isNull()).alias("copies"),
        )
    )
    verdict = when(col("listed") | col("best.blocks"), "block").otherwise("allow")
    return replicate_rows(_with_url_parts(best_match_df), "copies").select(
        *(col("id").alias(key), "host", "path"),
        *(
            col("best.entry").alias("rule"),
            verdict.alias("verdict"),
            "canonical",
            "listed",
        ),
    )


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, default port, fragment, tracking parameters, the host's trailing dot and the path's
    trailing slash. Lowercases the host and sorts the query parameters.
    """
    host = regexp_replace(_extract_host(url), r"(?s)^.*@|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(host, regexp_replace(_path(url), r"/\z", "")), query),
    )


def _extract_host(url: Column) -> Column:
    return _ascii_lower(regexp_extract(url, r"://([^/?#]*)", 1))


def _path(url: Column) -> Column:
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = col("url")
    return df.withColumns(
        {
            "host": _extract_host(url),
            "path": _path(url),
            "canonical": canonical_url(url),
        }
    )


def _rule_prefixes(rules: DataFrame) -> DataFrame:
    """Return the valid rules as ``host``, ``path`` and a ``blocks`` flag. A null path is treated as empty."""
    return (
        rules.filter(col("verdict").isin("allow", "block"))
        .select(
            _ascii_lower(sanitize_text("host")),
            sanitize_text("path"),
            col("verdict") == "block",
        )
        .toDF("host", "path", "blocks")
        .filter(col("host").rlike(r"^[^/?#]+\z") & col("path").rlike(r"^(/[^?#]*)?\z"))
    )


def _candidate_lookup_keys(prefixes_df: DataFrame) -> Column:
    """Build a page's lookup keys: its exact URL, plus its host suffix and path prefix for each prefix shape."""
    shapes_df = prefixes_df.selectExpr(
        "size(split(host, '[.]')) AS labels", "length(path) AS characters"
    ).distinct()
    if not shapes_df.filter(
        f"labels > {MAX_RULE_LABELS} OR characters > {MAX_RULE_PATH}"
    ).isEmpty():
        raise ValueError(
            f"a rule may have at most {MAX_RULE_LABELS} host labels and {MAX_RULE_PATH} path characters"
        )
    shapes_sql = ", ".join(
        f"array({label_count}, {path_length})"
        for label_count, path_length in sorted(shapes_df.collect())
    )
    truncate_sql = (
        "shape -> concat(substring_index(host, '.', -shape[0]), left(path, shape[1]))"
    )
    prefix_keys_sql = (
        f"transform(CAST(array({shapes_sql}) AS array<array<int>>), {truncate_sql})"
    )
    return expr(
        f"array_distinct(array_append({prefix_keys_sql}, concat(canonical, '{EXACT_URL_MARKER}')))"
    )
