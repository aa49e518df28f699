"""URL allowlist and blocklist matching by host and path prefix, without shuffling the pages.

A rule's key is its host concatenated with its path. Each URL generates a few candidate keys. The
candidates of all URLs form the universe of a Bloom filter cascade, which tests exactly whether a
key has a rule. A second cascade, over the rule keys, tests whether that rule blocks.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.sql_text import column
from flatbed.llm.bloom_cascade import build_cascade, contains
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.operators.skew import lookup_join
from flatbed.session import collect_metadata

ALLOW, BLOCK = "allow", "block"

#: Enough for about a hundred million rules.
MAX_CASCADE_BYTES = 256 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    id_column: str = "page_id",
    url: str = "url",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, and its ``verdict`` or ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path (empty, null, or beginning with a slash). Ties
    in rule length go to the longer host. If a rule has both verdicts, block takes precedence. Rules
    with a missing host or an unknown verdict are ignored.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Falls back
    to an equivalent join if a cascade would exceed ``max_cascade_bytes``.
    """
    keyed_rules_df = storage.stage(_keyed_rules(rules), "url-rules")
    rule_shapes = collect_metadata(
        keyed_rules_df.select("labels", "path_length").distinct(), "shapes of rules"
    )
    candidates = _candidate_keys(sorted(rule_shapes, reverse=True))
    parsed_df = with_host_and_path(pages, url)

    universe_df = parsed_df.select(F.explode(candidates).alias("key"))
    rule_keys_df = keyed_rules_df.select("key")
    block_keys_df = keyed_rules_df.filter("blocks").select("key")
    rule_cascade = build_cascade(rule_keys_df, universe_df, max_cascade_bytes)
    block_cascade = (
        None
        if rule_cascade is None
        else build_cascade(block_keys_df, rule_keys_df, max_cascade_bytes)
    )
    if block_cascade is None:
        result_df = _match_by_join(
            parsed_df, candidates, keyed_rules_df, column(id_column)
        )
    else:
        kernel = partial(
            _match_by_cascade,
            pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade)),
        )
        result_df = with_results(
            parsed_df, candidates, kernel, "rule string, verdict string"
        )
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from after the URL's first ``://``."""
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return pages.withColumns({"host": _lower_ascii(host), "path": path})


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _keyed_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = F.col("verdict")
    normalized_path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    return (
        rules.filter((host != "") & verdict.isin(ALLOW, BLOCK))
        .groupBy(
            F.concat(host, normalized_path).alias("key"),
            F.size(F.split(host, "[.]")).alias("labels"),
            F.length(normalized_path).alias("path_length"),
        )
        .agg(F.bool_or(verdict == BLOCK).alias("blocks"))
    )


def _candidate_keys(rule_shapes: list[Row]) -> Column:
    """Build a URL's candidate keys, one per applicable (host label count, path length) pair."""
    shapes_sql = ", ".join(
        f"array({num_labels}, {path_length})" for num_labels, path_length in rule_shapes
    )
    return F.expr(
        f"""transform(
            filter(
                CAST(array({shapes_sql}) AS ARRAY<ARRAY<INT>>),
                shape -> shape[0] <= size(split(host, r'\\.')) AND shape[1] <= length(path)),
            shape -> concat(substring_index(host, '.', -shape[0]), left(path, shape[1])))"""
    )


def _match_by_cascade(
    cascades: Broadcast, candidates: pa.ListArray
) -> list[np.ndarray]:
    rule_cascade, block_cascade = cascades.value
    keys = candidates.flatten()
    matches = np.flatnonzero(contains(rule_cascade, keys))
    longest_first = matches[
        np.argsort(-pc.utf8_length(keys).to_numpy()[matches], kind="stable")
    ]
    parent_indices = pc.list_parent_indices(candidates).to_numpy()
    url_indices, first_indices = np.unique(
        parent_indices[longest_first], return_index=True
    )
    best_keys = keys.take(longest_first[first_indices])

    rules, verdicts = np.full((2, len(candidates)), None)
    rules[url_indices] = best_keys.to_numpy(zero_copy_only=False)
    verdicts[url_indices] = np.where(contains(block_cascade, best_keys), BLOCK, ALLOW)
    return [rules, verdicts]


def _match_by_join(
    parsed_df: DataFrame, candidates: Column, keyed_rules_df: DataFrame, page_id: Column
) -> DataFrame:
    url_keys_df = (
        parsed_df.select("host", "path")
        .distinct()
        .select("*", F.posexplode(candidates))
    )
    url_keys_df = storage.stage(url_keys_df.withColumnRenamed("col", "key"), "url-keys")
    rule_sql = f"struct(key AS rule, IF(blocks, '{BLOCK}', '{ALLOW}') AS verdict)"
    best_matches_df = (
        lookup_join(
            url_keys_df,
            keyed_rules_df.select("key", "blocks"),
            ["key"],
            F.struct("host", "path"),
        )
        .filter("blocks IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.expr(f"max_by({rule_sql}, struct(length(key), -pos)) AS winner"))
    )
    best_matches_df = storage.stage(
        best_matches_df.select("host", "path", "winner.*"), "url-verdicts"
    )
    return lookup_join(
        parsed_df.drop("rule", "verdict"), best_matches_df, ["host", "path"], page_id
    )
