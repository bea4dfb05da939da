"""Match many regular expressions against many names without a cross join.

Most patterns start with a literal prefix, which every matching name must contain. The prefix (the
`clue` column) is equi-joined to the names' substrings, and the full pattern is evaluated only on
the resulting candidates. Only patterns without a literal prefix are evaluated on every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal
from answermill.operators.skew import salted_join
from answermill.sources.scratch import checkpoint, observe_metrics

# Longer prefixes are truncated, which limits a name to this many substrings per character.
MAX_PREFIX_LENGTH = 64

# Captures the leading literal characters, except the last if a quantifier may make it optional.
_LITERAL_PREFIX_PATTERN = r"\A\^?([^\\^$.|?*+()\[\]{}]*)(?![?*{\\])"


def filter_valid_patterns(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate rows and drop those whose pattern is null, empty or fails to compile."""
    is_valid_regex = (
        f"try_reflect('java.util.regex.Pattern', 'matches', {column}, '') IS NOT NULL"
    )
    return df.where(f"{column} != ''").distinct().where(is_valid_regex)


def match_patterns(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct (name, pattern) pairs where the pattern matches anywhere in the name."""
    return find_candidate_matches(names, patterns).where("regexp_like(name, pattern)")


def find_candidate_matches(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the (name, pattern) pairs where the name contains the pattern's literal prefix."""
    prefix = F.substring(
        F.regexp_extract("pattern", _LITERAL_PREFIX_PATTERN, 1), 1, MAX_PREFIX_LENGTH
    )
    join_key = F.when(F.col("pattern").contains("|"), "").otherwise(prefix)
    prefixes = filter_valid_patterns(patterns.select("pattern"), "pattern").withColumn(
        "clue", join_key
    )
    prefixes, metrics = observe_metrics(
        prefixes, lengths=F.collect_set(F.length("clue"))
    )
    prefixes = checkpoint(prefixes)
    lengths = nested_literal(list(metrics.get["lengths"]), "array<int>")
    substrings_sql = "transform(sequence(1, length(name) - n + 1), start -> substring(name, start, n))"
    substrings = (
        names.select("name")
        .distinct()
        .select("name", F.explode(lengths).alias("n"))
        .where("n <= length(name)")
        .selectExpr("name", f"explode(array_distinct({substrings_sql})) AS clue")
    )
    return salted_join([substrings, prefixes], ["clue"], n_repeating=2).drop("clue")
