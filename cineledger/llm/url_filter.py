"""URL allowlists and blocklists, matched against a broadcast trie of reversed host labels and path segments.

A lookup takes one step per host label and path segment, regardless of the number of rules, and requires no
shuffle.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# The trie is broadcast to every executor, so the total length of the rules is checked first.
MAX_RULE_CHARACTERS = 2**24

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Sentinel trie keys that cannot collide with a label or segment. They link host to paths and directory to rules.
_PATHS, _RULES = "/", "?"


def apply_url_rules(
    pages: DataFrame,
    allow: Iterable[str],
    block: Iterable[str],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule``, if any, and the ``verdict``.

    A rule such as ``example.com/en/`` matches that host and its subdomains by path prefix; a rule without a slash
    matches every path. The longest match takes precedence, with ties broken by the longer host, and a rule on both
    lists blocks. Unmatched URLs get ``default``.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. Host and
    path are empty if the URL is null or has no ``://``. Rows are evaluated independently, regardless of length, so
    duplicates and nulls in other columns are preserved. Existing columns with the four output names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(allow, block))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = (
            find_longest_match(trie.value, host, path)
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        )
        decisions = [decision or (None, default) for decision in matches]
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    evaluated = parsed.withColumn("rule", match_rules("host", "path"))
    return evaluated.withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")}
    )


def build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    """Build a trie of nested dictionaries, keyed by reversed host labels and then by path directories."""
    entries = [
        (rule, verdict)
        for rules, verdict in ((allow, ALLOW), (block, BLOCK))
        for rule in rules
    ]
    if sum(len(rule) for rule, _ in entries) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"The rules are too long to broadcast: over {MAX_RULE_CHARACTERS} characters."
        )
    root: dict = {}
    for rule, verdict in entries:
        host, slash, rest = rule.partition("/")
        if not host or "?" in rule or "#" in rule:
            raise ValueError(
                f"A rule needs a host and can have no query or fragment: {rule!r}"
            )
        host = host.translate(_LOWER_CASE)
        path = slash + rest
        *directories, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *directories, _RULES):
            node = node.setdefault(key, {})
        node.setdefault(len(prefix), {})[prefix] = (host + path, verdict)
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the longest matching rule and its verdict, or None if no rule matches."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        for entry in _iter_matching_paths(node.get(_PATHS), path):
            if best is None or len(entry[0]) >= len(best[0]):
                best = entry
    return best


def _iter_matching_paths(node: dict | None, path: str) -> Iterator[tuple[str, str]]:
    """Yield rules whose directories match the path exactly and whose last segment is a prefix of the path's next."""
    for segment in path.split("/"):
        if node is None:
            return
        for length, rules in node.get(_RULES, {}).items():
            if segment[:length] in rules:
                yield rules[segment[:length]]
        node = node.get(segment)
