"""URL filters whose block decisions also hold for redirected and canonical aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tags that can name another address of their page, and an attribute with its value.
TAG = r"""(?i)<(?:link|meta)\b(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>"""
ATTRIBUTE = r"""([^\s"'>/=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
#: (rule, decision): a host with all its subdomains, then the start of a path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """The lower-cased host; empty for a null url or one without ``://``."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, decision) of the longest rule that fits, allow before block on equal length; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, decision: string>")
    for rule, decision in sorted(rules, key=lambda r: (len(r[0]), r[1] == "allow")):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(decision).alias("decision"))).otherwise(found)
    return found


def _node(url: Column) -> Column:
    """What names a page among aliases: the url without scheme and fragment, its host lower-cased."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), url_path(url), query)


def _attribute(name: str) -> Column:
    """The value of an attribute of ``tag``, without quotes; null if it has none."""
    names = F.transform(F.regexp_extract_all("tag", F.lit(ATTRIBUTE), 1), F.lower)
    place = F.array_position(names, F.lit(name)).cast("int")
    value = F.try_element_at(F.regexp_extract_all("tag", F.lit(ATTRIBUTE), 2), F.when(place > 0, place))
    return F.regexp_replace(value, r"""^["']|["']$""", "")


def _decoded(url: Column) -> Column:
    """A url in html with the character references of its punctuation resolved."""
    for character in "/:=?#%+-_.,;~&":
        code = ord(character)
        url = F.regexp_replace(url, f"(?i)&#(?:0*{code}|x0*{code:x});" + "|&amp;" * (character == "&"), character)
    return url


def alias_links(pages: DataFrame) -> DataFrame:
    """(url, target) of each canonical link and meta refresh in the pages' html, targets made absolute."""
    held = pages.where("url is not null and html is not null").select("url", F.explode(F.regexp_extract_all("html", F.lit(TAG), 0)).alias("tag"))
    canonical = F.array_contains(F.split(F.lower(_attribute("rel")), r"\s+"), "canonical")
    refresh = F.lower(F.trim(_attribute("http-equiv"))) == "refresh"
    later = F.regexp_extract(_attribute("content"), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    link = F.col("tag").rlike("(?i)^<link")
    tag = held.where(F.when(link, canonical).otherwise(refresh))
    target = F.trim(_decoded(F.when(link, _attribute("href")).otherwise(later)))
    scheme, site = F.regexp_extract("url", r"^(.*?:)//", 1), F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    return (
        tag.select("url", scheme.alias("scheme"), site.alias("site"), folder.alias("folder"), target.alias("target"))
        .where("target <> ''")
        .select(
            "url",
            F.when(F.col("target").contains("://"), F.col("target"))
            .when(F.col("target").startswith("//"), F.concat("scheme", "target"))
            .when(F.col("target").startswith("/"), F.concat("site", "target"))
            .otherwise(F.concat("folder", F.when(F.col("folder").endswith("/"), "").otherwise("/"), "target"))
            .alias("target"),
        )
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, alias_blocked) of every page.

    A page's own rule decides first, so an explicit allow stands whatever its
    aliases are. A page without a rule is blocked if a url is blocked that it
    reaches over redirects (``redirects`` has columns url and target),
    canonical links and meta refreshes, in either direction and over any
    number of steps. All other pages are allowed.

    A null or malformed url has an empty host and path, fits no rule and has no
    aliases. Repeated rows are judged alike; an empty table gives no rows.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target").where("url is not null and target is not null"))
    nodes = links.where(F.col("url").contains("://") & F.col("target").contains("://")).select(
        _node(F.col("url")).alias("a"), _node(F.col("target")).alias("b")
    )
    classes = connected_components(nodes)
    named = F.concat(F.lit("://"), F.col("node"))
    decided = classes.withColumn("decision", matching_rule(url_host(named), url_path(named), rules)["decision"])
    blocked = decided.where("decision = 'block'").select("component").distinct()
    aliases = decided.where("decision is null").join(blocked, "component").select("node", F.lit(True).alias("alias_blocked"))
    judged = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.when(F.col("url").contains("://"), _node(F.col("url"))).alias("node"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.decision", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("alias_blocked", F.lit(False)).alias("alias_blocked"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict under the standing rules."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
