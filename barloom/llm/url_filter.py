"""Alias-aware URL filtering with block and allow rules, using only DataFrame operations.

Redirects and canonical links mark two URLs as aliases of the same page. Blocks propagate through the connected
components of the alias graph. An explicit allow takes precedence: the URL neither inherits nor propagates a block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from barloom.llm.graphs import connected_components
from barloom.llm.scans import with_group_aggregates
from barloom.llm.tables import digest
from barloom.operators.reshape import evaluate_once
from barloom.session import truncate_lineage, new_work_folder
from barloom.sources.folders import write_table

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match HTML comments so that tags inside them are skipped.
_LINK_OR_META_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|((?:link|meta)\s[^<>]*+))"
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
_ARTICLE_PATTERN = r"(?is)\A(?>.*?<article[\s>])(.*)</article\s*>"


def build_rule_table(
    spark: SparkSession, block: Sequence[str] = (), allow: Sequence[str] = ()
) -> DataFrame:
    """Build ``filter_urls`` rules from short lists of hosts with path prefixes, such as ``example.com/de/``."""
    rules = [[rule, BLOCK] for rule in block] + [[rule, ALLOW] for rule in allow]
    entries = spark.range(1, numPartitions=1).select(
        explode(lit(rules).cast("array<array<string>>")).alias("entry")
    )
    rule = col("entry")[0]
    verdict = col("entry")[1]
    host_and_path = substring_index(rule, "/", 1), regexp_extract(rule, "/.*", 0)
    return entries.select(*host_and_path, verdict).toDF("host", "path", "verdict")


def find_mirror_links(pages: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Infer canonical links from mirror pages (``src``) to their originals (``dst``), for use as ``redirects``.

    Pages are mirrors if the content from the first ``<article>`` to the last ``</article>`` is byte-identical and at
    least ``min_bytes`` long. The minimum excludes stubs such as "Not found" that unrelated sites share. The
    lexicographically smallest URL is treated as the original. Pages without a URL or an article are skipped.
    """
    articles = pages.select(
        "url",
        evaluate_once(regexp_extract("html", _ARTICLE_PATTERN, 1)).alias("article"),
    )
    articles = articles.filter(
        col("url").contains("://") & (octet_length("article") >= max(min_bytes, 1))
    )
    digests = truncate_lineage(
        articles.select(col("url").alias("src"), digest("article").alias("digest"))
    )
    return (
        with_group_aggregates(digests, "digest", "src", dst=(F.min, col("src")))
        .filter("src != dst")
        .select("src", "dst")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``, and may be of any size. A rule matches URLs on its host
    or any subdomain by path prefix. The longest match wins, and ties resolve to allow. An unmatched URL is allowed
    unless it has a blocked alias, in which case the smallest such alias is reported as ``blocked_alias``. Aliases come
    from canonical links and meta refreshes in ``html``, and from the ``src`` and ``dst`` URLs in ``redirects``. They
    need not appear in ``pages``. URL comparison ignores the scheme, the fragment and the case of the host.

    A ``url`` that is null or lacks ``://`` has an empty host and path, has no aliases and is allowed. Null or empty
    ``html`` yields no aliases, and long ``html`` is scanned in full. Duplicate rows and rows with a null ``page_id``
    are preserved. A null rule path matches every path; rules and redirects with other nulls are ignored, as are
    extra columns. Any input may be empty.
    """
    url = col("url")
    targets = _extract_redirect_targets(col("html"))
    aliases = transform(
        targets, lambda target: _normalize_url(_resolve_url(target, url))
    )
    parsed = truncate_lineage(
        pages.select(
            "page_id", _normalize_url(url).alias("address"), aliases.alias("aliases")
        )
    )
    edges = parsed.select(col("address").alias("src"), explode("aliases").alias("dst"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(_normalize_url(col("src")), _normalize_url(col("dst")))
        )
    # Both tables are partially read several times, so materialize them for column pruning and accurate size statistics.
    folder = new_work_folder(pages.sparkSession, "url-filter")
    edges = write_table(edges.filter("src != '' AND dst != ''"), f"{folder}/edges")
    addresses = parsed.select("address").union(
        edges.select(explode(array("src", "dst")))
    )
    rule_matches = write_table(
        _match_best_rules(addresses.filter("address != ''"), rules), f"{folder}/ruled"
    )
    page_verdicts = parsed.join(
        _add_blocked_aliases(rule_matches, edges), "address", "left"
    )
    return page_verdicts.select(
        "page_id",
        _extract_host(col("address")).alias("host"),
        _path(col("address")).alias("path"),
        "rule",
        coalesce("verdict", lit(ALLOW)).alias("verdict"),
        substr("blocked_alias", lit(len("://") + 1)).alias("blocked_alias"),
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``address`` that matches a rule."""
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & isnotnull("host"))
    rules = rules.select(
        _ascii_lower(col("host")), coalesce("path", lit("")), "verdict"
    )
    rules = rules.toDF("domain", "prefix", "verdict")
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    address = col("address")
    parsed = addresses.select(
        address, _extract_host(address).alias("host"), _path(address).alias("path")
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = parsed.withColumn("domain", explode(domains)).join(rules, "domain")
    matches = matches.filter(startswith("path", "prefix")).withColumn(
        "rule", concat("domain", "prefix")
    )
    best_match = F.max(
        struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    )
    return (
        matches.groupBy("address")
        .agg(best_match.alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _add_blocked_aliases(rule_matches: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend ``rule_matches`` with the unmatched addresses that inherit a block, each with its ``blocked_alias``."""
    allowed = rule_matches.filter(col("verdict") == ALLOW).select("address")
    for endpoint in ("src", "dst"):
        edges = edges.join(allowed.toDF(endpoint), endpoint, "left_anti")
    aliases = truncate_lineage(
        connected_components(edges)
        .toDF("address", "component")
        .join(rule_matches, "address", "left")
    )
    blocked_components = (
        aliases.filter(isnotnull("verdict"))
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    newly_blocked = aliases.filter(isnull("verdict")).join(
        truncate_lineage(blocked_components), "component"
    )
    inherited = newly_blocked.select(
        "address", "blocked_alias", lit(BLOCK).alias("verdict")
    )
    return rule_matches.unionByName(inherited, allowMissingColumns=True)


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_host(url: Column) -> Column:
    return _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))


def _path(url: Column) -> Column:
    return regexp_extract(url, _URL_PATTERN, 2)


def _normalize_url(url: Column) -> Column:
    """Drop the scheme name and fragment and lowercase the host. Return an empty string for values that are not URLs."""
    address = concat(
        lit("://"), _extract_host(url), _path(url), regexp_extract(url, _URL_PATTERN, 3)
    )
    return when(url.contains("://"), address).otherwise("")


def _extract_redirect_targets(html: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        raw_url = concat(
            regexp_extract(tag, _CANONICAL_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return replace(raw_url, lit("&amp;"), lit("&"))

    return array_remove(
        transform(
            regexp_extract_all(html, lit(_LINK_OR_META_PATTERN), 1), extract_target
        ),
        "",
    )


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve ``target`` against the ``base`` URL, collapsing dot segments in relative paths."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    site_root = concat(lit("://"), _extract_host(base))
    joined_path = concat(regexp_replace(_path(base), r"/[^/]*\z", ""), lit("/"), target)
    resolved_path = array_join(
        aggregate(
            split(joined_path, "/"), array().cast("array<string>"), apply_segment
        ),
        "/",
    )
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), concat(site_root, _path(base), target))
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(site_root, target))
        .otherwise(concat(site_root, resolved_path))
    )
