"""Allow and block rules for URLs, carried over to other addresses of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.tables import saved

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Parameters that only tell where a visitor came from.
_TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*&?"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """The address that servers commonly redirect ``url`` to: no scheme, ``www.``,
    fragment, tracking parameters, ``.html`` or closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    place = F.regexp_replace(path(url), r"(/|/index)?(\.html)?/*$", "")
    return F.concat(F.regexp_replace(host(url), r"^www\.", ""), place, F.regexp_replace(query, r"[?&]$", ""))


def _node(address: Column) -> Column:
    return F.xxhash64(canonical(address))


def _without_dots(url: Column) -> Column:
    """Follow ``.`` and ``..`` in the path."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    rest = F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1)
    parts = F.split(path(url), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step)
    return F.when(path(url).rlike(r"/\.\.?(/|$)"), F.concat(site, F.array_join(kept, "/"), rest)).otherwise(url)


def resolved(base: Column, target: Column) -> Column:
    """The full address of ``target``, which may be relative to the page at ``base``.
    Null if it is empty or no page's, such as a mail address."""
    site = F.regexp_extract(base, r"(?s)^([^/?#]*://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(base), r"(?s)^/(.*/)?", 1))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path(base), target))
        .when(target.startswith("#"), F.concat(F.regexp_replace(base, r"(?s)#.*$", ""), target))
        .otherwise(F.concat(site, folder, target))
    )
    return _without_dots(full)


def links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses that pages (``url``, ``html``) declare to be the same:
    canonical links and redirects in the page's head. Relative ones start from the
    page's base address if it names one, else from its own."""
    tags = {
        r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""": r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""",
        r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""": r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""",
    }
    targets = [F.regexp_extract(F.regexp_extract("html", tag, 0), value, 1) for tag, value in tags.items()]
    base = F.regexp_extract("html", r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    found = pages.select("url", base.alias("base"), F.explode(F.array(*targets)).alias("target")).where("target != ''")
    found = found.withColumn("base", F.coalesce(resolved(F.col("url"), F.col("base")), "url"))
    return found.select("url", resolved(F.col("base"), F.col("target")).alias("target")).where("target is not null")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge each of ``pages`` (``page_id``, ``url``, ``html``) by ``rules``, a
    short list of (verdict, host, path).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest fitting rule wins, and allow among equally long ones. A
    page that no rule fits takes the verdict of its other addresses: URLs are
    the same if they have the same canonical form, or if redirects and canonical
    links connect them. Any explicit allow among those comes before any block;
    without either the page is allowed. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the rule, or null) and ``verdict``. A null URL has
    an empty host and no other address.
    """
    known = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    chosen = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, site, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = F.concat(F.lit("."), "host").endswith(f".{site}") & F.col("path").startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(site + start).alias("rule"))).otherwise(chosen)
    known = saved(known.withColumn("own", chosen).withColumn("node", F.xxhash64("url")).withColumn("address", _node(F.col("url"))))

    declared = links(pages.where("url is not null")).select(F.xxhash64("url").alias("a"), _node(F.col("target")).alias("b"))
    same = components(known.where("url is not null").select(F.col("node").alias("a"), F.col("address").alias("b")).union(declared))
    known = known.join(same, "node", "left")
    # 'allow' comes before 'block' in the alphabet too.
    shared = known.where("component is not null").groupBy("component").agg(F.min("own.verdict").alias("shared")).where("shared is not null")
    verdict = F.coalesce("own.verdict", "shared", F.lit("allow"))
    return known.join(shared, "component", "left").select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
