"""URL filter that also judges a page's aliases.

Pages name other addresses of themselves: a canonical link, or a redirect in
a refresh tag.  Addresses joined by such links are one class.  An address
with a rule of its own keeps that rule's verdict; the others of its class are
allowed if a rule allows any of them, else blocked if a rule blocks any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.staging import staged

#: (rule, verdict) pairs; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """A struct (rule, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """An address without its fragment and outer white space, its host in lower case."""
    return F.concat(F.regexp_extract(url, r"(?s)^\s*(.*?://)", 1), url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*?)\s*(?:#.*)?$", 1))


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute, with or without quotes; empty if it has none."""
    pattern = f"(?is)[\\s\"'/]{name}\\s*=\\s*(?:\"([^\"]*)\"|'([^']*)'|([^\\s\"'>]+))"
    value = F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)])
    return F.replace(value, F.lit("&amp;"), F.lit("&"))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(s == ".", done).when(
        s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.array_append(done, s)))
    ended = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return F.when(path.contains("/."), F.concat(F.array_join(taken, "/"), ended)).otherwise(path)


def resolve(target: Column, url: Column) -> Column:
    """The address that ``target`` names on the page ``url``."""
    site = F.concat(F.regexp_extract(url, r"(?s)^\s*(.*?://)", 1), url_host(url))
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.substr(target, F.length(path) + 1)
    folder = F.concat(F.regexp_extract(url_path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^\s*(.*?:)//", 1), target))
            .when(path == "", F.concat(site, url_path(url), rest))
            .otherwise(F.concat(site, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest)))


def declared_aliases(pages: DataFrame) -> DataFrame:
    """``url`` and ``alias`` pairs from canonical links and refresh redirects in ``html``.

    Every such tag outside comments counts, with its attributes in any order.
    Relative targets are completed from the page's address.  Pages whose url
    has no host, and targets without one, are left out.
    """
    html = F.regexp_replace("html", r"(?s)<!--.*?-->", "")
    tags = pages.select("url", F.explode(F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))).alias("_tag"))
    tag = F.col("_tag")
    canonical = tag.rlike("(?i)^<link") & _attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    refresh = tag.rlike("(?i)^<meta") & (F.lower(F.trim(_attribute(tag, "http-equiv"))) == "refresh")
    moved = F.regexp_extract(_attribute(tag, "content"), r"(?is)\burl\s*=\s*[\"']?([^\"']*)", 1)
    links = tags.select("url", F.trim(F.when(canonical, _attribute(tag, "href")).when(refresh, moved)).alias("_to")).where("_to != ''")
    return (links.select(_address(F.col("url")).alias("url"), _address(resolve(F.col("_to"), F.col("url"))).alias("alias"))
            .where((url_host(F.col("url")) != "") & (url_host(F.col("alias")) != "")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` for every page.

    ``rule`` is null where no rule fits the page's own url; its verdict then
    comes from its aliases, or is ``default`` if they have no rule either.
    ``alias_of`` names the page's class (its smallest address), null for a
    page without aliases.  Pages with a null url, or one without a host, get
    ``default``.  Equal rows are judged alike.
    """
    classes = connected_components(declared_aliases(pages), "url", "alias")
    own = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    judged = classes.select("component", own.alias("_v")).groupBy("component").agg(
        F.when(F.max(F.col("_v") == "allow"), F.lit("allow")).when(F.max(F.col("_v") == "block"), F.lit("block")).alias("_class_verdict"))
    aliases = staged(classes.join(judged, "component"), "url-classes")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    asked = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("_own"), _address(F.col("url")).alias("node"))
    return asked.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", "_class_verdict", F.lit(default)).alias("verdict"), F.col("component").alias("alias_of"))
