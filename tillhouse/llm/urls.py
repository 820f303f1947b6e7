"""Allow or block pages by URL host and path, using only DataFrame operations.

A rule is an expression such as ``example.com/en/``. Each URL is expanded into the host suffixes
and path prefixes that could equal a rule. These are equi-joined to the rules on a short prefix of
their SHA-256 digests, and each match is then verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.llm.expressions import ascii_lower
from tillhouse.operators.joins import lookup
from tillhouse.sources.literals import build_literal_structs
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("verdict", "host", "path")]
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the winning ``rule`` and its ``verdict``.

    A ``(verdict, host, path)`` rule matches its host and all subdomains when the URL path starts
    with the rule path. The longest rule wins; ties go to block rules, then to the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default_verdict``.

    Host matching is ASCII case-insensitive, and path matching is case-sensitive. A URL that is null
    or lacks ``://`` has an empty host and path. A null rule path is treated as empty, and rules
    with no host or an unknown verdict are ignored. Every page row is returned exactly once,
    including duplicates, and either input may be empty. Existing columns with the same names as
    the four added columns are replaced.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    rules = materialize(_hash_rules(rules, prefix_bytes))
    expressions = _build_lookup_expressions(
        pages.select("host", "path").distinct(), rules, prefix_bytes
    )

    # Use startswith because Spark would make a plain digest equality part of the join key.
    digest_matches = F.startswith("digest", "rule_digest")
    winning_rules = (
        expressions.join(rules, "prefix")
        .filter(digest_matches)
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return lookup(pages, winning_rules, ["host", "path"]).select(
        pages["*"],
        "rule",
        F.coalesce("verdict", F.lit(default_verdict)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    is_well_formed = host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    return (
        rules.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _digest(rule).alias("rule_digest"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            precedence.alias("precedence"),
        )
        .distinct()
        .withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes))
    )


def _build_lookup_expressions(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Truncate each URL to every rule shape (host label count, path length) and hash the result.

    The number of shapes is bounded by the length of the longest rule, not by the number of rules.
    This in turn bounds the number of expressions per URL, regardless of its length.
    """
    rule_shapes = rules.select("labels", "path_length").distinct()
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    expression = F.concat(host_suffix, F.left("path", "path_length"))
    return (
        urls.select(
            "*",
            F.inline(build_literal_structs(rule_shapes.collect(), rule_shapes.schema)),
        )
        .filter(F.col("path_length") <= F.length("path"))
        .select("host", "path", _digest(expression).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))
