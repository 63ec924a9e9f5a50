"""URL allowlists and blocklists, matched using a broadcast trie.

The trie branches on host labels from right to left, then on path segments. A single traversal
finds every rule that matches a URL, so lookup cost is independent of the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract, translate

from moundworks.batches import settle_worker
from moundworks.cluster import ship_package

ALLOW, BLOCK = "allow", "block"

# Every Python worker holds the whole trie in memory, so larger rule sets are rejected.
MAX_TRIE_ENTRIES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PATH_EDGE = "/"
_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    # (rule, verdict) for each rule ending at this node, keyed by the text after its last slash.
    endings: dict[str, tuple[str, str]] = field(default_factory=dict)
    longest_ending: int = -1


class UrlRules:
    """Rules consisting of a host and an optional path prefix, such as `example.org/archive/` or `org`.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The longest
    host takes precedence, followed by the longest path. A rule on both lists is treated as a block rule.
    """

    def __init__(self, allow: Iterable[str] = (), block: Iterable[str] = ()):
        self._root = _TrieNode()
        self._entries = 0
        for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
            for rule in rules:
                self._add(rule, verdict)

    def _add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"The rule {rule!r} names no host.")
        *segments, last_segment = (slash + path).split("/")
        node = self._root
        for edge in (
            *reversed(host.translate(_LOWER_ASCII).split(".")),
            _PATH_EDGE,
            *segments,
        ):
            self._entries += edge not in node.children
            node = node.children.setdefault(edge, _TrieNode())
        self._entries += last_segment not in node.endings
        node.endings[last_segment] = (rule, verdict)
        node.longest_ending = max(node.longest_ending, len(last_segment))
        if self._entries > MAX_TRIE_ENTRIES:
            raise ValueError(
                f"The rules need more than {MAX_TRIE_ENTRIES} trie entries, too many to broadcast."
            )

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the most specific matching rule and its verdict, or None if no rule matches."""
        node, best_match = self._root, None
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                break
            best_match = (
                _longest_path_match(node.children.get(_PATH_EDGE), path) or best_match
            )
        return best_match


def _longest_path_match(node: _TrieNode | None, path: str) -> tuple[str, str] | None:
    best_match = None
    for segment in path.split("/"):
        if node is None:
            break
        for length in range(min(len(segment), node.longest_ending) + 1):
            best_match = node.endings.get(segment[:length], best_match)
        node = node.children.get(segment)
    return best_match


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` for each row's `url`, replacing existing columns with those names.

    The host is the ASCII-lowercased text between the first `://` and the next `/`, `?` or `#`. The
    path follows it, up to `?` or `#`. Both are empty for a null URL or one without `://`. If no
    rule matches, `rule` is null and the verdict is `default`. Rows are evaluated independently, without
    a shuffle, so duplicate rows are preserved and empty input gives empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}.")
    ship_package(pages.sparkSession)
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(rules)

    @arrow_udf("rule string, verdict string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        settle_worker()
        matches = map(
            broadcast_rules.value.longest_match, hosts.to_pylist(), paths.to_pylist()
        )
        return pa.array([match or (None, default) for match in matches], _MATCH_TYPE)

    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    match = longest_match("host", "path")
    return parsed.withColumns({"rule": match["rule"], "verdict": match["verdict"]})
