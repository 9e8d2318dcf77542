"""URL blocklist and allowlist rules, with blocks propagated to a page's aliases.

Two URLs are aliases if one redirects to the other or declares it canonical, or if a chain of such
links connects them in any direction. A rule that matches a URL always takes precedence, so an
explicit allow overrides blocked aliases. A URL with no matching rule is blocked if any alias is.
Allows never propagate; otherwise any site could bypass the filter by pointing at a trusted one.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import bind_once
from linemill.graphs.components import connected_components
from linemill.operators.lookup import HotKeys, Measured, lookup_join, store
from linemill.storage.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Group 1 captures a link or meta tag. Comments and scripts are matched only to skip them.
_LINK_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']+)"""


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page, returning ``page_id, host, path, rule, verdict, blocked_alias, url``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest
    match wins; ties go to an allow, then to the longer host. Rules with no host, or with a verdict
    other than allow or block, are ignored. For a page with no matching rule, ``blocked_alias`` is
    the alias it inherited its block from.

    Links come from canonical and meta refresh tags, and from the ``url, target`` rows of a crawl's
    ``redirects``. Rules also apply to URLs that appear only as link targets, and cycles are safe.
    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    """
    crawled = materialize(
        pages.select(
            "page_id", "url", _extract_redirect_targets(F.col("html")).alias("targets")
        )
    )
    links = crawled.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = links.select(
        _parse_url(F.col("url")).alias("a"), _resolve_target_url().alias("b")
    )
    labels = connected_components(edges.filter("a.host <> '' AND b.host <> ''"))

    parsed_pages = crawled.select(
        "page_id", "url", _parse_url(F.col("url")).alias("node")
    )
    node_counts = materialize(parsed_pages.groupBy("node").count())
    nodes = node_counts.select("node").union(labels.rows.select("node")).distinct()
    rule_matches = store(_match_longest_rules(nodes, rules))

    hot_keys = HotKeys(node_counts)
    joined = lookup_join(parsed_pages, rule_matches, "node", "left", hot_keys)
    joined = lookup_join(
        joined, _find_blocked_aliases(labels, rule_matches), "node", "left", hot_keys
    )
    fallback_verdict = F.when(F.isnull("blocked_alias"), "allow").otherwise("block")
    return joined.select(
        "page_id",
        "node.host",
        "node.path",
        "rule",
        F.coalesce("verdict", fallback_verdict).alias("verdict"),
        F.when(F.isnull("rule"), F.col("blocked_alias")).alias("blocked_alias"),
        "url",
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into a ``host, path, query`` struct. Scheme and fragment do not identify a page."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return F.struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_redirect_targets(html: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        raw_url = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.nullif(F.replace(raw_url, F.lit("&amp;"), F.lit("&")), F.lit(""))

    tags = F.regexp_extract_all(html, F.lit(_LINK_META_TAG_PATTERN), 1)
    return F.array_compact(F.transform(tags, extract_target))


def _resolve_target_url() -> Column:
    """Resolve ``target``, which may be relative, against ``url``."""
    base = _parse_url(F.col("url"))
    target = F.col("target")
    origin = F.concat(F.lit("://"), base["host"])
    base_dir = F.concat(F.regexp_replace(base["path"], r"/[^/]*+\z", ""), F.lit("/"))
    absolute_url = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, base["path"], target))
        .when(target.rlike("^[^#]"), F.concat(origin, base_dir, target))
    )
    return bind_once(
        _parse_url(absolute_url),
        lambda url: url.withField("path", _remove_dot_segments(url["path"])),
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``./`` and ``../`` segments in a path."""
    return F.aggregate(
        F.regexp_extract_all(path, F.lit(r"/\.\.(?=/)"), 0),
        F.regexp_replace(path, r"/\.(?=/)", ""),
        lambda acc, _: F.regexp_replace(acc, r"(?:^|/(?!\.\./)[^/]*+)/\.\.(?=/)", ""),
    )


def _match_longest_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule as ``node, rule, verdict`` for each URL that has one.

    Each URL is expanded to its domain suffixes, then to one path prefix per rule length in that
    domain. Both lookups are equi-joins, so the cost does not grow with the number of rules per host.
    """
    valid_rules = rules.filter("host <> '' AND verdict IN ('allow', 'block')").select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    unique_rules = store(
        valid_rules.distinct(), labels=F.max(F.size(F.split("domain", r"\.")))
    )
    prefix_lengths = store(
        unique_rules.rows.select(
            "domain", F.length("prefix").alias("length")
        ).distinct()
    )
    depths = range(1, (unique_rules.totals["labels"] or 1) + 1)
    domains = F.array_distinct(
        F.array(*(F.substring_index("node.host", ".", -n) for n in depths))
    )

    node_domains = nodes.select("node", F.explode(domains).alias("domain"))
    prefix = F.left("node.path", "length")
    candidates = lookup_join(node_domains, prefix_lengths, "domain").select(
        "node", "domain", prefix.alias("prefix")
    )
    matches = lookup_join(candidates, unique_rules, ["domain", "prefix"])
    rule = F.concat("domain", "prefix")
    is_allow = F.col("verdict") == "allow"
    priority = F.struct(
        F.length(rule), is_allow, F.length("domain"), rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("node").agg(F.max(priority).alias("best"))
    return best_matches.select("node", "best.rule", "best.verdict")


def _find_blocked_aliases(labels: Measured, rule_matches: Measured) -> Measured:
    """Map each node to the smallest blocked URL in its component, if any, as ``blocked_alias``."""
    blocked_nodes = labels.rows.join(
        rule_matches.rows.filter("verdict = 'block'"), "node"
    )
    min_alias = F.min(F.concat("node.host", "node.path", "node.query")).alias(
        "blocked_alias"
    )
    blocked_components = store(blocked_nodes.groupBy("label").agg(min_alias))
    return store(lookup_join(labels.rows, blocked_components, "label").drop("label"))
