"""Allow or block URLs by host and path rules, with Bloom filter cascades in place of a join.

A rule's key is its host followed by its path. Each URL names the few keys that would fit it, and
those of all URLs are the universe over which the cascade is exact. The pages are scanned twice
and never shuffled, so a hot host costs nothing. Everything here runs as built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.bloom_cascade import BloomCascade
from marketloom.session import checkpoint

ALLOW, BLOCK = "allow", "block"
# This many rules take under 10 MB of bits, even against a trillion URLs.
RULES_PER_CASCADE = 2_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's. The longest rule wins, then
    that with the longer host, and block wins over allow. Without a rule, ``default`` holds.
    A list of more than ``rules_per_cascade`` rules is applied in several passes.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z in lower
    case; the path from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has
    no ``://``. A rule with a null path fits every path; one without a host or a known verdict, or
    whose path does not start with ``/``, fits nothing. Every row of ``pages`` stays, whatever its
    length and also if repeated. Columns named like the four new ones are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default!r}")
    rules = checkpoint(_aggregate_rules_by_key(rules))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    judged = pages.select(
        F.struct("*").alias("page"),
        _lowercase_host(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.lit(None)
        .cast("struct<length: int, host_length: int, key: string>")
        .alias("best"),
        F.lit(default == BLOCK).alias("blocked"),
    )
    page_count = pages.count()
    passes = -(-rules.count() // rules_per_cascade)
    for part in range(passes):
        share = rules.filter(F.pmod(F.xxhash64("key"), F.lit(passes)) == part)
        judged = _apply_rules(checkpoint(judged) if part else judged, page_count, share)

    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.key"),
        "verdict": F.when(F.col("blocked"), BLOCK).otherwise(ALLOW),
    }
    kept = {
        name: F.col("page")[name] for name in pages.columns if name.lower() not in added
    }
    return judged.select(
        *(column.alias(name) for name, column in (kept | added).items())
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _aggregate_rules_by_key(rules: DataFrame) -> DataFrame:
    """One row per key, with whether it is ``blocked`` and the shape of its host and path."""
    host = _lowercase_host(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    usable = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+\\z")
        & path.rlike("^(/|\\z)")
    )
    shaped = rules.filter(usable).groupBy(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return shaped.agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocked"))


def _apply_rules(judged: DataFrame, page_count: int, rules: DataFrame) -> DataFrame:
    """Let some rules decide wherever one of them is longer than the best so far."""
    # There are at most as many shapes as the deepest host's labels times the longest path.
    shapes = rules.select("labels", "path_length").distinct().collect()
    if not shapes:
        return judged
    candidates = F.array(*(_build_candidate_rule(*shape) for shape in sorted(shapes)))
    universe = judged.select(F.explode(candidates["key"]).alias("key"))
    keys = rules.select("key")
    listed = BloomCascade.build(keys, universe, page_count * len(shapes))
    blocking = BloomCascade.build(
        rules.filter("blocked").select("key"), keys, keys.count()
    )

    fitting = F.filter(candidates, lambda candidate: listed.contains(candidate["key"]))
    found = F.col("found")
    wins = found.isNotNull() & (F.greatest("best", found) == found)
    decided = {
        "best": F.greatest("best", found),
        "blocked": F.when(wins, blocking.contains(found["key"])).otherwise(
            F.col("blocked")
        ),
    }
    return (
        judged.withColumn("found", F.array_max(fitting))
        .withColumns(decided)
        .drop("found")
    )


def _build_candidate_rule(labels: int, path_length: int) -> Column:
    """The one rule of a shape that would fit the URL, behind what ranks it among the others."""
    host = F.substring_index("host", ".", -labels)
    key = F.concat(host, F.substring("path", 1, path_length))
    return F.struct(
        F.length(key).alias("length"),
        F.length(host).alias("host_length"),
        key.alias("key"),
    )
