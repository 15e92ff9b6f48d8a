"""Allow and block rules for page addresses, carried over to their aliases.

Two addresses are aliases when one redirects to the other or names it as its canonical
link. Connected components over these edges carry an explicit decision from one alias
to those that no rule fits; an allowed alias outweighs a blocked one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosakata.operators.components import connected_components
from kosakata.sources.store import materialize

#: What a refresh names after its delay, in quotes or not.
REFRESH = r"""(?is)\burl\s*=\s*(?:"([^"]*)|'([^']*)|([^"'].*))"""

#: Tags that may name another address, and what is skipped whole on the way to them.
TAGS = r"(?is)<!--.*?-->|<script\b.*?</script|<(?:link|meta)\s[^>]*>"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for spellings of an address: without scheme, ``www.``, fragment and closing slash."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    path = F.regexp_replace(rest, "/$", "")
    name = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.when(path == "", "/").otherwise(path))
    return F.when(F.contains(url, F.lit("://")), name)


def _first_group(text: Column, pattern: str) -> Column:
    """What the one of three groups holds that took part in the match."""
    return F.trim(F.concat(*(F.regexp_extract(text, pattern, i) for i in (1, 2, 3))))


def _attribute(tag: Column, name: str) -> Column:
    value = _first_group(tag, rf"""(?is)[\s"']{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
    return F.regexp_replace(value, "(?i)&amp;", "&")


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    taken = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, s: F.when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(s == ".", done).otherwise(F.concat(done, F.array(s))),
    )
    closing = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return F.concat(F.array_join(taken, "/"), closing)


def resolved(target: Column, base: Column) -> Column:
    """The address that a link to ``target`` on the page ``base`` leads to."""
    scheme, site = F.regexp_extract(base, r"(?s)^(.*?:)//", 1), F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(base, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    whole = (
        F.when(F.rlike(target, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), target)
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, target))
        .when(F.startswith(target, F.lit("?")), F.concat(page, target))
        .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_extract(base, r"(?s)^([^#]*)", 1), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )
    parts = [F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", i) for i in (1, 2, 3)]
    return F.when(F.contains(whole, F.lit("://")), F.concat(parts[0], _without_dots(parts[1]), parts[2])).otherwise(whole)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(from_url, to_url)``: canonical links and immediate redirects that the pages declare.

    The first canonical link and the first redirect of a page count; those in comments and
    scripts are none.
    """
    tags = F.filter(F.regexp_extract_all(html, F.lit(TAGS), 0), lambda t: F.rlike(t, F.lit("(?i)^<(link|meta)")))
    # A projection of its own, so the page is searched once.
    declared = pages.select(F.col(url).alias("from_url"), tags.alias("tags")).where(F.size("tags") > 0)

    def first(name: str, attribute: str, value: str) -> Column:
        return F.filter("tags", lambda t: F.rlike(t, F.lit(f"(?i)^<{name}")) & F.array_contains(
            F.split(F.lower(_attribute(t, attribute)), r"\s+"), value
        ))

    links = F.transform(F.slice(first("link", "rel", "canonical"), 1, 1), lambda t: _attribute(t, "href"))
    moves = F.transform(
        F.slice(first("meta", "http-equiv", "refresh"), 1, 1), lambda t: _first_group(_attribute(t, "content"), REFRESH)
    )
    found = declared.select("from_url", F.explode(F.concat(links, moves)).alias("target")).where(F.length("target") > 0)
    return found.select("from_url", resolved(F.col("target"), F.col("from_url")).alias("to_url"))


def fitting_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Append ``host``, ``path`` and the longest fitting rule as ``rule`` and ``action``, null without one.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all
    subdomains when the address's path starts with its own.
    """
    placed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    # Rules are looked up once for each host, under the names of all domains above it.
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(
        F.col("host").alias("domain"), F.col("path").alias("prefix"), "action", F.concat("host", "path").alias("rule")
    )
    by_host = (
        placed.select("host").distinct().select("host", F.explode(above).alias("domain")).join(named, "domain")
        .groupBy("host")
        .agg(F.collect_set(F.struct(F.length("rule").alias("size"), "rule", "prefix", "action")).alias("candidates"))
    )
    fits = F.filter("candidates", lambda r: F.startswith(F.col("path"), r["prefix"]))
    best = F.array_max(fits)
    return placed.join(by_host, "host", "left").select(
        *placed.columns, best["rule"].alias("rule"), best["action"].alias("action")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
               url: str = "url", html: str = "html") -> DataFrame:
    """``(id, host, path, rule, verdict, component)`` for every page.

    The verdict, ``allow`` or ``block``, is that of the longest fitting rule; without
    one, that of the address's aliases; without any, ``allow``. ``redirects`` adds
    known redirects as ``from_url`` and ``to_url`` to those the pages declare. An
    address that is null or has no ``://`` has an empty host and path and no aliases.
    """
    placed = fitting_rules(pages.select(id_col, url), rules, url).withColumn("address", address(F.col(url)))
    links = materialize(page_links(pages, url, html))
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    ends = links.select(F.explode(F.array("from_url", "to_url")).alias("url"))
    links = links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")).dropna()
    groups = connected_components(links.where("a <> b"), "a", "b").withColumnRenamed("node", "address")
    # Rules also speak for aliases that are not among the pages.
    outside = fitting_rules(ends, rules).select(address(F.col("url")).alias("address"), "action")
    decided = placed.select("address", "action").unionByName(outside).where("action is not null and address is not null")
    by_address = decided.groupBy("address").agg(F.min("action").alias("action"))
    # "allow" sorts before "block", so the smallest action gives it precedence.
    by_group = by_address.join(groups, "address").groupBy("component").agg(F.min("action").alias("shared"))
    carried = groups.join(by_group, "component", "left").join(by_address.withColumnRenamed("action", "own"), "address", "full")
    named = placed.join(carried, "address", "left")
    return named.select(
        id_col, "host", "path", "rule",
        F.coalesce("action", "shared", "own", F.lit("allow")).alias("verdict"),
        F.coalesce("component", "address").alias("component"),
    )
