"""Allow or block pages by URL rules, and by the pages that they redirect to or name as canonical.

A rule names a host and the start of a path; it fits the host and all of its
subdomains, and the longest fitting rule decides.  A page without a rule takes the
decision of its equivalents: pages joined by redirects and canonical links, followed
transitively, stand for the same content, so a block of one of them blocks the others.
A page with an allow rule of its own stays allowed whatever its equivalents are.

All steps are DataFrame functions.  Addresses that no link joins never enter the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .common import lower_ascii, read_corpus_table, staged

# Host, start of the path, verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Markup that names another address for the same content: a canonical link or an immediate redirect.
CANONICAL_TAG = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*>"""
REDIRECT_TAG = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of ``url`` with A-Z in lower case: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for null and for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct (``rule``, ``verdict``), or null.  ``rules`` is a short list."""
    fits = None
    for site, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fit = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        value = F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(fit, value) if fits is None else fits.when(fit, value)
    return fits


def address(url: Column) -> Column:
    """``url`` as a node of the graph: without its fragment, and with scheme and host in lower case."""
    whole = F.regexp_replace(url, r"(?s)#.*$", "")
    head = F.regexp_extract(whole, r"(?s)^.*?://[^/?#]*", 0)
    return F.concat(lower_ascii(head), F.regexp_replace(whole, r"(?s)^.*?://[^/?#]*", ""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps carried out; ``..`` stops at the root."""
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.concat(F.array_join(steps, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def resolve(base: Column, target: Column) -> Column:
    """The address that ``target`` names on the page ``base``; null for schemes without a host, such as ``mailto:``."""
    path = url_path(base)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^.*/", 0))
    route = F.when(target.startswith("/"), target).when(target.startswith("?"), F.concat(path, target)).otherwise(F.concat(folder, target))
    local = F.concat(_without_dots(F.regexp_extract(route, r"(?s)^[^?#]*", 0)), F.regexp_extract(route, r"(?s)[?#].*$", 0))
    return (
        F.when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(~target.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.concat(F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), local))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``src`` and ``dst`` of every canonical link and redirect in ``pages`` (``url``, ``html``).

    Relative targets are resolved against the page's url, and ``&amp;`` stands for ``&``.
    An empty table gives no links.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1)
    redirect = F.regexp_extract(F.regexp_extract("html", REDIRECT_TAG, 0), REFRESH_URL, 1)
    found = pages.filter(F.col("url").contains("://") & F.col("html").isNotNull()).select(
        "url", F.explode(F.array(canonical, redirect)).alias("to")
    )
    target = resolve(F.col("url"), F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&"))
    links = found.filter(F.col("to") != "").select(address(F.col("url")).alias("src"), address(target).alias("dst"))
    return links.filter("dst is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``), given ``links`` between addresses (``src``, ``dst``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  A fitting rule decides.  Without one,
    a page is blocked if a blocked address, stored as a page or only linked to, is equivalent to it, and
    else allowed.  Null and malformed urls have no rule and no equivalents.  Repeated rows stay; an empty table gives no rows.
    """
    groups = staged(connected_components(links), "url-groups")
    rule = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    blocked = groups.filter(rule["verdict"] == "block").select("component").distinct()
    doomed = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("_address"), F.lit(True).alias("_blocked"))
    judged = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    open_pages = judged.filter("_rule is null").withColumn("_address", address(F.col("url")))
    open_pages = open_pages.join(doomed, "_address", "left")
    spread = F.when(F.col("_blocked"), "block").otherwise("allow")
    return judged.filter("_rule is not null").select("page_id", "host", "path", "_rule.rule", "_rule.verdict").unionByName(
        open_pages.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), spread.alias("verdict"))
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every stored page by the URL rules and by its redirects and canonical links."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return judge_urls(pages, staged(page_links(pages), "url-links"))
