"""Judge urls by allow and block rules with one sorted sweep.

A rule (host, path) fits its host, all subdomains, and every path that starts with its own.
Hosts are reversed label by label ("a.example.org" -> "org.example.a."), so a rule's host
covers one interval of the sorted keys. Urls and rules are cut into ranges of that order;
a rule is handed to each range its interval touches. Inside a range, rows come sorted, and
the sweep keeps a stack of the rules' hosts that are open at the current key: each next one
lies within the one below. Only the urls' distinct places are swept, hot urls once. Their keys
end with the path, so the pages of a hot host spread over many ranges.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.sources.tables import read_table

BOUND_SAMPLE = 20_000


def url_host(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end, with A-Z in lower case;
    empty where the url is null or has no "://"."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot. Hosts within a domain sort
    between the domain's key and the key with a last character above the dot."""
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def _ranges(urls: DataFrame, ranges: int) -> list[str]:
    """Up to ``ranges`` - 1 keys that cut the urls into similar shares. They come from a sample
    of bounded size and only balance the work; every url is judged."""
    total = urls.count()
    rate = min(1.0, BOUND_SAMPLE / max(total, 1))
    keys = sorted(r[0] for r in urls.select("key").sample(rate, 7).limit(2 * BOUND_SAMPLE).collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url", ranges: int | None = None) -> DataFrame:
    """``urls`` with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, where a path begins with
    "/". The longest fitting rule wins, host and path taken together; of equally long ones
    that with the longer host, then "block" before "allow". Without a fitting rule, ``rule``
    is null and the verdict is ``default``; so for null urls. Rules with nulls are ignored.
    Columns of ``urls`` named like the results are replaced. An empty rule table is fine.
    """
    spark = urls.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    places = named.select("host", "path").distinct().withColumn("key", F.concat(host_key(F.col("host")), F.lit("\0"), F.col("path")))
    bounds = _ranges(places, ranges)

    def spread(frames):
        """Rules with each range that their interval touches; urls with their one range."""
        for frame in frames:
            first = [bisect.bisect_right(bounds, k) for k in frame["key"]]
            last = [
                bisect.bisect_right(bounds, k + "\U0010ffff") if kind == 0 else f
                for k, kind, f in zip(frame["key"], frame["kind"], first)
            ]
            frame["range"] = [list(range(f, t + 1)) for f, t in zip(first, last)]
            yield frame.explode("range").astype({"range": "int32"})

    def sweep(frames):
        stack: list[tuple[str, list]] = []  # (host key, its rules) of the open intervals
        at = None
        for frame in frames:
            won = []
            for place, kind, key, host, path, verdict in zip(*(frame[c] for c in ("range", "kind", "key", "host", "path", "verdict"))):
                if place != at:
                    stack, at = [], place
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((len(host) + len(path), len(host), verdict == "block", host, path, verdict))
                    won.append(None)
                else:
                    won.append(max((r for _, rs in stack for r in rs if path.startswith(r[4])), default=None))
            frame["rule"] = [w and w[3] + w[4] for w in won]
            frame["verdict"] = [w[5] if w else default for w in won]
            yield frame.loc[frame["kind"] == 1, ["host", "path", "rule", "verdict"]]

    events = places.select(F.lit(1).alias("kind"), "key", "host", "path", F.lit("").alias("verdict")).union(
        rules.dropna(subset=["host", "path", "verdict"]).select(F.lit(0), host_key(F.lower("host")), F.lower("host"), "path", "verdict")
    )
    schema = "kind int, key string, host string, path string, verdict string"
    judged = (
        events.mapInPandas(spread, f"{schema}, range int")
        .repartition("range").sortWithinPartitions("range", "key", "kind")
        .mapInPandas(sweep, "host string, path string, rule string, verdict string")
    )
    return named.join(judged, ["host", "path"])


# The site rules of the crawl: host, path, verdict.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every crawled page's url; no rule means allow."""
    rules = spark.createDataFrame(pd.DataFrame(CRAWL_RULES, columns=["host", "path", "verdict"]))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
