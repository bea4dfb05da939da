"""Distinguish random strings from ordinary identifiers using two character-level Markov chains."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import let_sql, string_array_literal

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Interpolation weight of the character-class model in each transition probability. This smoothing
# keeps words from languages missing from the training samples from being scored as random.
CLASS_WEIGHT = 0.25

# Log-likelihood penalty for starting or ending a random substring in the middle of a word.
CUT_COST = 5.0

# Words that are common in source code but may be missing from a prose corpus.
CODE_WORDS = """
    abstract account add application array base buffer build cache callback check class client
    column config connection context controller count create current data default delete document
    element error event exception factory field file find format from function get group handler
    helper image index input instance item job key length line list load manager map max message
    method model module name next node number object option output parser path process property
    provider public query queue read request response result row server service session set size
    source state stream string system table task test text thread time type update user util value
    version view window with worker write""".split()

# SQL expressions that format the three `words` and the number `n` as an identifier, or encode the
# `noise` bytes as a random string.
_IDENTIFIER_STYLES = (
    "concat(words[0], words[1], words[2])",
    "concat(words[0], initcap(words[1]), initcap(words[2]))",
    "concat(initcap(words[0]), initcap(words[1]), initcap(words[2]))",
    "concat(words[0], upper(words[1]), initcap(words[2]), n % 100)",
    "array_join(words, '_')",
    "upper(array_join(words, '_'))",
    "upper(concat(words[0], words[1]))",
    "concat_ws('-', words, date_add(DATE '2000-01-01', int(n % 10000)))",
    "concat_ws('/', words, n % 100000)",
    "string(n)",
    f"repeat(substr('{ALPHABET}', int(n div 100 % {len(ALPHABET)}) + 1, 1), 8)",
)
_RANDOM_STYLES = (
    "hex(noise)",
    "lower(hex(noise))",
    "base64(noise)",
    "translate(base64(noise), '+/', '-_')",
    "translate(base64(noise), '+/', '')",
    f"translate(base64(noise), '+/{string.ascii_lowercase}', '')",
    f"translate(base64(noise), '+/{string.ascii_uppercase}', '')",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratio of P(second | first), random over ordinary, for each bigram of `ALPHABET`."""

    log_ratios: tuple[float, ...]

    def log_ratio_sql(self, value: str, min_length: int) -> str:
        """Build SQL for the maximum substring log-likelihood ratio of a string over `ALPHABET`.

        Scoring substrings keeps ordinary words in a prefix or path from masking an adjacent key. A
        substring has at least `min_length` characters and is penalized by `CUT_COST` for each end
        that is not at a separator or a string boundary. The result is never negative.
        """
        ratio_table = f"from_json('{list(self.log_ratios)}', 'array<double>')"
        codes = (
            f"transform(split({value}, ''), letter -> instr('{ALPHABET}', letter) - 1)"
        )
        step_ratio = (
            f"if(i = 0, 0D, {ratio_table}[codes[i - 1] * {len(ALPHABET)} + code])"
        )
        penalty = f"if(get(codes, {{}}) < {ALPHABET.index(CHARACTER_CLASSES[-1])}, {CUT_COST}D, 0D)"
        # Track two prefix sums in one pass: up to the end index and up to the latest valid start.
        latest_start = f"last - {min_length - 1}"
        end_sum = "sums.to_last + steps[last]"
        start_sum = f"sums.to_first + zeroifnull(get(steps, {latest_start}))"
        start_penalty = penalty.format(f"{latest_start} - 1")
        min_start_sum = f"least(sums.start, if({latest_start} < 0, NULL, {start_sum} + {start_penalty}))"
        max_ratio = f"""aggregate(
            sequence(0, size(codes) - 1),
            struct(0D AS to_last, 0D AS to_first, double('inf') AS start, 0D AS best),
            (sums, last) -> struct({end_sum} AS to_last, {start_sum} AS to_first, {min_start_sum} AS start,
                greatest(sums.best, {end_sum} - {min_start_sum} - {penalty.format("last + 1")}) AS best),
            sums -> sums.best)"""
        step_ratios = f"transform(codes, (code, i) -> {step_ratio})"
        return let_sql("codes", codes, let_sql("steps", step_ratios, max_ratio))


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to (sample, is_random) rows.

    Rows with nulls and characters outside `ALPHABET` are ignored. Only the bigram counts, whose
    number is bounded by the alphabet size, are collected to the driver.
    """
    bigrams_sql = (
        f"explode(regexp_extract_all(sample, '(?=([{ALPHABET}]{{2}}))', 1)) AS pair"
    )
    counts = {True: Counter(), False: Counter(), None: Counter()}
    counts_df = (
        samples.selectExpr("is_random", bigrams_sql)
        .groupBy("is_random", "pair")
        .count()
    )
    for row in counts_df.collect():
        counts[row.is_random][row.pair] = row["count"]
    prob_pairs = zip(
        _compute_transition_probabilities(counts[True]),
        _compute_transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 3)
            for p_random, p_ordinary in prob_pairs
        )
    )


def generate_labelled_samples(
    documents: DataFrame, n_samples: int = 10_000
) -> DataFrame:
    """Generate synthetic (sample, is_random) training rows for an unlabelled corpus.

    Ordinary samples are identifiers in common naming styles: up to `n_samples` built from words in
    the corpus, plus `n_samples` built from `CODE_WORDS`. Random samples are `n_samples` hashes in
    common key encodings.
    """
    ids_df = documents.sparkSession.range(n_samples, numPartitions=1)
    samples_per_doc = 10
    stride = max(samples_per_doc * documents.count() // n_samples, 1)
    word_pattern = r"(?<![\w+/-])[A-Za-z][a-z]{1,19}(?![\w+/-])"
    corpus_words_df = (
        documents.select("text", F.xxhash64("doc_id", "text").alias("seed"))
        .where(F.col("seed") % stride == 0)
        .selectExpr(
            "seed",
            f"explode(array(regexp_extract_all(text, r'{word_pattern}', 0))) AS pool",
        )
        .where("size(pool) > 0")
        .selectExpr(
            f"inline(transform(sequence(1, {samples_per_doc}), id -> {_sample_words_sql('seed, id')}))"
        )
        .orderBy("n")
        .limit(n_samples)
    )
    code_words_df = ids_df.withColumn("pool", string_array_literal(CODE_WORDS))
    code_words_df = code_words_df.selectExpr(
        f"inline(array({_sample_words_sql('id')}))"
    )
    noise_df = ids_df.selectExpr("id AS n", "unhex(sha2(string(id), 256)) AS noise")
    ordinary_df = corpus_words_df.union(code_words_df).selectExpr(
        _apply_style_sql(_IDENTIFIER_STYLES), "false AS is_random"
    )
    return ordinary_df.union(
        noise_df.selectExpr(_apply_style_sql(_RANDOM_STYLES), "true")
    )


def _sample_words_sql(seed: str) -> str:
    words = (
        f"lower(pool[int(pmod(xxhash64({seed}, {k}), size(pool)))])" for k in range(3)
    )
    number = f"shiftrightunsigned(xxhash64({seed}), 16)"
    return f"struct(array({', '.join(words)}) AS words, {number} AS n)"


def _apply_style_sql(styles: tuple[str, ...]) -> str:
    return f"elt(int(n % {len(styles)}) + 1, {', '.join(styles)}) AS sample"


def _compute_transition_probabilities(counts: Counter) -> list[float]:
    """Return P(second | first) for every bigram, interpolated with the character-class model."""
    char_to_class = {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    class_counts = Counter()
    for (first, second), count in counts.items():
        class_counts[char_to_class[first], char_to_class[second]] += count
    probabilities = []
    for first in ALPHABET:
        n_transitions = sum(counts[first + second] for second in ALPHABET)
        next_class_counts = {
            c: class_counts[char_to_class[first], c] + 1 for c in CHARACTER_CLASSES
        }
        for second in ALPHABET:
            p_class = (
                next_class_counts[char_to_class[second]]
                / sum(next_class_counts.values())
                / len(char_to_class[second])
            )
            p_char = (counts[first + second] + p_class) / (n_transitions + 1)
            probabilities.append(CLASS_WEIGHT * p_class + (1 - CLASS_WEIGHT) * p_char)
    return probabilities
