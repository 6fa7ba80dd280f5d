"""Judge URLs by lists of hosts and paths, with exact answers and no join at the pages.

A rule names a host, which stands for its subdomains too, and the beginning of a path. Each URL has one
key for every shape of rule (number of host labels, length of path) that it could match. The distinct keys
of all URLs are looked up once, and a cascade of Bloom filters carries the answers back to the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.filter_cascade import build_cascade
from gridcast.session import checkpointed

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; empty for a URL without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: int, length: int) -> Column:
    """The URL's key for rules of so many host labels and characters of path; null if it has fewer."""
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    enough = (dots >= labels - 1) & (F.length("path") >= length)
    return F.when(enough, F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(length))))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """All rows and columns of ``urls`` as ``row``, with ``host``, ``path``, ``rule`` and ``blocked``.

    ``rules`` has ``host``, ``path`` and ``block``. A rule fits URLs of its host and all subdomains whose
    path begins with the rule's. Of the rules that fit a URL the longest counts, host and path together;
    of equally long ones that with the longer host. ``rule`` is its host and path in one text. A URL that
    no rule fits has a null ``rule`` and isn't blocked; so have null URLs and those without ``://``. Rules
    with a null part are left out, and so are paths that no URL has (not empty, without ``/`` at first). A rule that is listed with both verdicts blocks.
    """
    host = F.translate("host", _UPPER, _LOWER)
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    rules = rules.dropna(subset=["host", "path", "block"]).where("path = '' or startswith(path, '/')")
    rules = rules.select(F.concat(host, "path").alias("key"), "block", labels.alias("labels"), F.length("path").alias("length"))
    shapes = [tuple(shape) for shape in rules.select("labels", "length").distinct().collect()]
    rows = urls.select(F.struct(*urls.columns).alias("row"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    if not shapes:
        return rows.select("row", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(False).alias("blocked"))
    keys = rows.select(F.explode(F.array(*[_key(*shape) for shape in shapes])).alias("key")).dropna().distinct()
    keys = keys.join(rules.groupBy("key").agg(F.bool_or("block").alias("block")), "key", "left")
    keys = checkpointed(keys.select("key", "block", F.col("block").isNotNull().alias("member")))
    listed = build_cascade(keys.select("key", "member"))
    blocked = build_cascade(keys.where("member").select("key", F.col("block").alias("member")))
    fitting = []
    for shape in shapes:
        key = _key(*shape)
        fitting.append(F.when(listed.contains(key), F.struct(F.length(key).alias("length"), (-F.lit(shape[1])).alias("host"), key.alias("key"))))
    longest = F.greatest(*fitting) if len(fitting) > 1 else fitting[0]
    found = rows.select("row", "host", "path", longest["key"].alias("rule"))
    return found.select("row", "host", "path", "rule", blocked.contains(F.col("rule")).alias("blocked"))
