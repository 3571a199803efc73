"""Match URLs against host and path rule lists of any size, using only equi-joins.

Each URL is expanded into candidate expressions that a rule could match: a host suffix followed by a path prefix.
Candidates are joined to rules on a SHA-256 hash prefix, the full digest confirms the match, and the longest
matching rule takes precedence. Each distinct address (host and path) is evaluated once. Both joins handle skew
from hot keys, such as the expression `com/` or an address shared by many rows.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.llm.columns import ascii_lower, temp_column_name
from wattwake.operators.lookups import lookup_join, salted_join
from wattwake.sources.storage import stage

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and the next `?` or `#`; empty if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (action, host, path) tuples."""
    entries = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(entries.cast("array<struct<action:string,host:string,path:string>>"))
    )


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    *,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each row, overwriting existing columns with those names.

    `rules` has an `action` (`allow` or `block`), a `host` and a `path`. A rule matches its host and all subdomains
    if the URL's path starts with the rule's path. The longest rule takes precedence, with ties broken by the longer
    host and then by `block`. `rule` holds the selected rule's host and path, and `verdict` holds its action.

    If no rule matches the raw URL, `rule` is null and the verdict comes from the canonical URL, so that a port,
    credentials, a trailing dot, repeated slashes or a missing path cannot bypass a rule. If that does not match
    either, the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. A rule with a null path matches every path; one
    with a null or empty host, or an unknown action, is ignored. URLs may be of any length, duplicate rows are
    preserved, and empty input yields empty output.
    """
    rule_index = stage(_build_rule_index(rules, prefix_bytes))
    address_col = temp_column_name()
    match_col = temp_column_name()
    url = F.col(url_col)
    with_address = df.withColumn(
        address_col, F.struct(url_host(url).alias("host"), url_path(url).alias("path"))
    )
    candidates = _candidate_digests(
        with_address.select(F.col(address_col).alias("address")).distinct(), rule_index
    )

    matched_rule = F.get(
        F.filter("rules", lambda rule: rule["digest"] == F.col("digest")), 0
    )
    precedence = F.struct(
        "as_written",
        F.length("rule.name"),
        "rule.host_chars",
        "rule.action",
        "rule.name",
    )
    best_matches = (
        lookup_join(
            candidates.withColumn("prefix", F.substring("digest", 1, prefix_bytes)),
            rule_index,
            ["prefix"],
            "inner",
        )
        .withColumn("rule", matched_rule)
        .where(F.col("rule").isNotNull())
        .groupBy(F.col("address").alias(address_col))
        .agg(F.max(precedence).alias(match_col))
    )
    output_columns = {
        "host": F.col(address_col)["host"],
        "path": F.col(address_col)["path"],
        "rule": F.when(F.col(match_col)["as_written"], F.col(match_col)["name"]),
        "verdict": F.coalesce(F.col(match_col)["action"], F.lit(default)),
    }
    return (
        salted_join(with_address, best_matches, [address_col])
        .withColumns(output_columns)
        .drop(address_col, match_col)
    )


def _digest(host: Column, path: Column) -> Column:
    # A host cannot contain a question mark, so it is a safe delimiter between host and path.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate `rules` and group them by hash `prefix`. Conflicting actions resolve to `block`, which sorts last."""
    host, path = F.col("host"), F.col("path")
    shape = F.struct(
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("chars"),
        path.endswith("/").alias("at_slash"),
    )
    metadata_columns = {
        "name": F.concat(host, path),
        "host_chars": F.length(host),
        "shape": shape,
    }
    return (
        rules.where(F.col("action").isin(ALLOW, BLOCK) & (host != ""))
        .groupBy(
            ascii_lower(host).alias("host"), F.coalesce(path, F.lit("")).alias("path")
        )
        .agg(F.max("action").alias("action"))
        .withColumns({"digest": _digest(host, path), **metadata_columns})
        .groupBy(F.substring("digest", 1, prefix_bytes).alias("prefix"))
        .agg(
            F.collect_list(F.struct("digest", "action", *metadata_columns)).alias(
                "rules"
            )
        )
    )


def _canonicalize(address: Column) -> Column:
    host = F.regexp_replace(
        F.substring_index(address["host"], "@", -1), r":[0-9]*+\z", ""
    )
    path = F.regexp_replace(F.concat(F.lit("/"), address["path"]), r"/(?:\.?/)++", "/")
    return F.struct(F.rtrim(host, F.lit(".")).alias("host"), path.alias("path"))


def _candidate_digests(addresses: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Compute the `digest` of every host suffix and path prefix combination that matches some rule's shape.

    A shape is a host label count and a path length. The number of shapes depends on rule length rather than rule
    count, and it bounds the candidates per URL regardless of host or path depth.
    """
    shapes_json = json.dumps(
        [
            shape.asDict()
            for shape in rule_index.select(F.inline("rules.shape")).distinct().collect()
        ]
    )
    rule_shapes = F.from_json(
        F.lit(shapes_json), "array<struct<labels:int,chars:int,at_slash:boolean>>"
    )
    path = F.col("form.path")

    def matches_shape(shape: Column) -> Column:
        within_bounds = (shape["labels"] <= F.col("labels")) & (
            shape["chars"] <= F.col("path_chars")
        )
        return within_bounds & (
            F.left(path, shape["chars"]).endswith("/") == shape["at_slash"]
        )

    forms = F.array_distinct(F.array("address", _canonicalize(F.col("address"))))
    digest = _digest(
        F.expr("substring_index(form.host, '.', -shape.labels)"),
        F.left(path, F.col("shape.chars")),
    )
    return (
        addresses.select("address", F.posexplode(forms).alias("position", "form"))
        .withColumns(
            {
                "labels": _count_host_labels(F.col("form.host")),
                "path_chars": F.length(path),
            }
        )
        .withColumn("shape", F.explode(F.filter(rule_shapes, matches_shape)))
        .select(
            "address",
            (F.col("position") == 0).alias("as_written"),
            digest.alias("digest"),
        )
    )
