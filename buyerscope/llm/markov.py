"""Likelihood ratio of two character-level Markov chains: random strings vs. ordinary identifiers.

Counting and scoring use built-in Spark functions. The model is a single matrix with one row and one
column per character, embedded in the scoring expression.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    inline,
    lit,
    position,
    split,
    struct,
    transform,
)

from buyerscope.functions.constants import decode

# The characters of hex, base32, base64 and URL-safe base64 strings, by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# State 0 is both the start state and any character outside ALPHABET; the rest map to ALPHABET.
_STATES = len(ALPHABET) + 1
_CLASS_OF = [
    0,
    *(class_id for class_id, chars in enumerate(CHARACTER_CLASSES, 1) for _ in chars),
]
# Interpolation weight of the class-level estimate in each transition probability.
_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings vs. ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token being random vs. an identifier."""
        table = decode(str(list(self.log_ratios)), "array<double>")

        def add_transition(acc: Column, state: Column) -> Column:
            log_ratio = get(table, acc["state"] * _STATES + state)
            return struct(
                state.alias("state"), (acc["total"] + log_ratio).alias("total")
            )

        initial = struct(lit(0).alias("state"), lit(0.0).alias("total"))
        return aggregate(
            _encode_states(token), initial, add_transition, lambda acc: acc["total"]
        )


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit both chains on the ``token`` and ``is_random`` columns, ignoring rows with nulls.

    If either label has no examples, all log ratios are 0, so no token is scored as random.
    """
    states = samples.dropna().select(
        "is_random", _encode_states(col("token")).alias("states")
    )
    bigrams = transform(
        "states",
        lambda state, i: struct(
            coalesce(get("states", i - 1), lit(0)).alias("before"), state.alias("after")
        ),
    )
    counts = {True: Counter(), False: Counter()}
    transitions = states.select("is_random", inline(bigrams)).groupBy(
        "is_random", "before", "after"
    )
    for is_random, prev_state, next_state, count in transitions.count().collect():
        counts[is_random][prev_state, next_state] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * _STATES**2)
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(round(math.log(p_rand / p_ident), 3) for p_rand, p_ident in probs)
    )


def _encode_states(token: Column) -> Column:
    return transform(split(token, ""), lambda char: position(char, lit(ALPHABET)))


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return row-major transition probabilities, interpolated with character-class estimates.

    With this smoothing, an unseen pair of lowercase letters can still score as more ordinary than
    a transition to a digit.
    """
    class_sizes = Counter(_CLASS_OF)
    class_counts = {class_id: Counter(class_sizes.keys()) for class_id in class_sizes}
    for (prev_state, next_state), count in counts.items():
        class_counts[_CLASS_OF[prev_state]][_CLASS_OF[next_state]] += count
    probs = []
    for prev_state in range(_STATES):
        row_total = sum(counts[prev_state, next_state] for next_state in range(_STATES))
        class_row = class_counts[_CLASS_OF[prev_state]]
        for next_state, class_id in enumerate(_CLASS_OF):
            class_prob = class_row[class_id] / class_row.total() / class_sizes[class_id]
            char_prob = (counts[prev_state, next_state] + class_prob) / (row_total + 1)
            probs.append(_CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * char_prob)
    return probs
