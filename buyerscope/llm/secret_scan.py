"""Detect and mask credentials in text, using built-in Spark functions and no shuffle.

Three regex rules find secrets with a known format. Every other long token is scored by the Markov
chains in ``markov``, and reported as ``random`` if its log-likelihood ratio reaches the threshold.
Positions are zero-based code point offsets with exclusive ends.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    initcap,
    length,
    lit,
    log2,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from buyerscope.llm.corpus import (
    bind,
    bounded_sample,
    repartition_if_small,
    select_texts,
    sanitized_text,
)
from buyerscope.llm.markov import RandomnessModel

MIN_TOKEN_LENGTH = 16
MIN_LOG_RATIO = 12.0

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_SPANS_SCHEMA = (
    "array<struct<start int, precedence int, end int, kind string, match_start int>>"
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for one kind of secret. ``group`` captures the secret and must end the pattern.

    Matches are leftmost and do not overlap. Secrets shorter than ``min_length`` are filtered out
    after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def secret(self, match: Column) -> Column:
        return regexp_extract(match, self.pattern, self.group) if self.group else match


# Credential assignments, cloud access key ids and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_token_length: int = MIN_TOKEN_LENGTH,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Scan for secrets and return ``doc_id``, ``spans`` and ``masked_text`` for every row.

    Each span has a ``kind``, a ``start`` and an ``end``. Spans are sorted by start, with ties broken
    in ``RULES`` order. A span covers a rule's full match, so an assignment's span begins at the name
    even though only the value is masked. Overlapping secrets from different rules share one mask.
    A ``random`` span is dropped if it is nested in another secret. Null text is treated as empty.
    Rows are scanned independently, so duplicate rows and null ids pass through.
    """
    text = col("text")
    rule_spans = [
        _find_rule_spans(text, rule, precedence)
        for precedence, rule in enumerate(RULES)
    ]
    model_spans = _find_rule_spans(
        text,
        Rule("random", f"{_TOKEN_CHARACTER}{{{min_token_length:d},}}"),
        len(RULES),
        lambda token: model.log_likelihood_ratio(token) >= min_log_ratio,
    )
    detected = bind(
        sort_array(concat(*rule_spans, model_spans)), _drop_nested_model_spans
    )
    scanned = select_texts(documents).withColumn("secrets", detected)
    secrets = col("secrets")
    spans = _full_match_spans(secrets)
    masked = _mask_spans(text, secrets, mask)
    return scanned.select("doc_id", spans.alias("spans"), masked.alias("masked_text"))


def build_labelled_tokens(
    documents: DataFrame, max_documents: int = 1000, seed: int = 0
) -> DataFrame:
    """Build weakly labelled (``token``, ``is_random``) training rows for ``fit_randomness``.

    In a sample of up to ``max_documents`` documents, rule matches are labelled random and other
    tokens non-random. Prose contains few keys or identifiers, so both classes are augmented from a
    subset of tokens: digests in common encodings are added as positives, and token pairs in common
    naming styles as negatives.
    """
    sampled_ids = bounded_sample(documents.select("doc_id"), max_documents, seed)
    sample = repartition_if_small(documents).join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    sample = sample.select(sanitized_text().alias("text"))
    secrets = [
        regexp_extract_all("text", lit(rule.pattern), rule.group) for rule in RULES
    ]
    prose = regexp_replace(
        "text", "|".join(f"(?:{rule.pattern})" for rule in RULES), " "
    )
    tokens = regexp_extract_all(prose, lit(f"{_TOKEN_CHARACTER}{{4,}}"), 0)
    extracted = sample.select(
        concat(*secrets).alias("keys"), array_distinct(tokens).alias("words")
    )
    subset = F.filter("words", lambda _, i: i % 16 == 0)
    positives = concat("keys", flatten(transform(subset, _encoded_digests)))
    negatives = concat(
        "words", flatten(zip_with(subset, reverse(subset), _synthetic_identifiers))
    )
    by_label = extracted.select(
        posexplode(F.array(negatives, positives)).alias("label", "tokens")
    )
    return by_label.select(
        explode("tokens").alias("token"), expr("label = 1 AS is_random")
    )


def _encoded_digests(token: Column) -> Column:
    base64 = substring(F.base64(unhex(sha1(token))), 1, 24)
    return F.array(md5(token), base64, translate(base64, "+/", "-_"), upper(base64))


def _synthetic_identifiers(first: Column, second: Column) -> Column:
    snake_case = concat_ws("_", first, second)
    path = concat_ws("/", second, concat_ws("-", first, second))
    return F.array(concat(first, initcap(second)), snake_case, upper(snake_case), path)


def _find_rule_spans(
    text: Column,
    rule: Rule,
    precedence: int,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return a rule's secret spans. End offsets are cumulative sums of gap and match lengths."""

    def is_secret(match: Column) -> Column:
        return (
            predicate(match)
            if predicate
            else length(rule.secret(match)) >= rule.min_length
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(rule.secret(match))
        match_start = end - length(match)
        fields = start, lit(precedence), end, lit(rule.kind), match_start
        return when(is_secret(match), struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(zip_with(matches, _prefix_scan(lengths, add), build_span))
        return when(exists(matches, is_secret), spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array()
        )

    return bind(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _drop_nested_model_spans(spans: Column) -> Column:
    def drop_nested(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != "random")
            | (span["end"] > _get_or_zero(max_ends, i - 1)),
        )

    return bind(_prefix_scan(spans["end"], greatest), drop_nested)


def _full_match_spans(secrets: Column) -> Column:
    def expand_to_match(secret: Column) -> Column:
        return secret.withField("start", secret["match_start"])

    spans = sort_array(transform(secrets, expand_to_match))
    fields = ("kind", "start", "end")
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_masked_text(max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = _get_or_zero(max_ends, i - 1)
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(mask)),
            )

        return concat_ws(
            "",
            transform(spans, render_span),
            slice_text(array_max(max_ends), size(chars)),
        )

    masked = bind(
        _prefix_scan(spans["end"], greatest),
        lambda max_ends: bind(
            split(text, ""), lambda chars: build_masked_text(max_ends, chars)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima with a Hillis-Steele scan, which scales to many matches."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(acc, lambda x, i: combine(x, _get_or_zero(acc, i - offset)))

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return bind(values, scan)


def _get_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index), lit(0))
