"""Rule-based quality filtering for documents and their source hosts.

A host is rejected entirely if most of its documents fail the rules. Failure rates are noisy for
hosts with few documents, so each rate is first shrunk towards a beta prior fitted to all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.llm.expressions import (
    WORD,
    let,
    null_to_empty,
    text_key,
    word_ngrams,
    extract_words,
)
from listweave.llm.frames import (
    broadcast_if_small,
    join_lookup_table,
    get_unused_column_name,
    with_struct_fields,
)
from listweave.workspace import materialize

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Attributes:
        min_words: Base rule; minimum word count.
        max_repeat_percent: Base rule; maximum percentage of words in repeated n-grams.
        max_symbols_per_word: Maximum symbol-to-word ratio.
        max_dup_line_share: Maximum fraction of lines that duplicate an earlier line.
        tolerated: Number of symbols or duplicate lines allowed regardless of document length.
        min_relative_pass_rate: A host is rejected if its smoothed pass rate is below this
            fraction of the mean host pass rate.
        prior_weights: Minimum and maximum weight of the prior, as document pseudo-counts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    tolerated: int = 3
    min_relative_pass_rate: float = 0.5
    prior_weights: tuple[float, float] = (5.0, 1000.0)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        size = F.lit(_WINDOW_WORDS)
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), size)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    n_repeated = let(
        let(F.sort_array(entries), find_repeated_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_repeated
    ).otherwise(0)


def with_text_metrics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metrics used by the quality rules; all are 0 for null or empty text.

    The columns are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by any 8-gram that occurs more than once).
    """
    content = null_to_empty(text_col)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(content, F.lit(_SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                word_ngrams(words, _WINDOW_WORDS), _count_repeated_words
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))
    metrics = let(
        extract_words(content),
        lambda words: let(nonblank_lines, lambda x: build_metrics(words, x)),
    )
    return with_struct_fields(documents, metrics)


def _with_failure_flags(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds_ratio(count_col: str, max_ratio: float, total_col: str) -> Column:
        return F.col(count_col) > F.greatest(
            max_ratio * F.col(total_col), F.lit(rules.tolerated)
        )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    failed = (
        base_failed
        | exceeds_ratio("n_symbols", rules.max_symbols_per_word, "n_words")
        | exceeds_ratio("n_dup_lines", rules.max_dup_line_share, "n_lines")
    )
    return metrics.withColumns({"base_failed": base_failed, "failed": failed})


def fit_beta_prior(
    hosts: DataFrame, weights: tuple[float, float]
) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and weight (alpha + beta).

    Uses the method of moments after subtracting the sampling variance due to small hosts. Lower
    remaining variance means the hosts are more similar, which gives the prior more weight.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inv_size = hosts.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = weights
    if mean in (None, 0, 1) or mean_inv_size == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def evaluate_hosts(
    metrics: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``host_rate`` and ``host_rejected`` per host."""
    counts = materialize(
        _with_failure_flags(metrics.where(F.col(host_col).isNotNull()), rules)
        .groupBy(F.col(host_col).alias("host"))
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures")),
        "hosts",
    )
    mean, weight = fit_beta_prior(counts, rules.prior_weights)
    smoothed_rate = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    rejected = 1 - smoothed_rate < rules.min_relative_pass_rate * (1 - mean)
    return counts.withColumns(
        {"host_rate": F.round(smoothed_rate, 9), "host_rejected": rejected}
    )


def apply_quality_rules(
    metrics: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``failed``, ``host_rate``, ``host_rejected`` and ``kept``.

    A document is kept unless it fails a rule or its host is rejected; a value exactly at a
    threshold passes. Duplicate rows are counted separately. If the host is null, both host
    columns are null and only the document-level rules apply.

    Args:
        metrics: The output of ``with_text_metrics``. It is read twice, so materialize it first
            if the text is no longer needed.
    """
    host_stats = evaluate_hosts(metrics, host_col, rules).select(
        "host", "host_rate", "host_rejected"
    )
    flagged = join_lookup_table(
        _with_failure_flags(metrics, rules), F.col(host_col), host_stats
    )
    return flagged.withColumn(
        "kept", F.expr("NOT failed AND host_rejected IS NOT TRUE")
    )


def filter_by_quality_rules(
    documents: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with only their original columns.

    Metrics are computed once and the text is never materialized. Rejected documents are removed
    by an anti join on a hash of the text and host.
    """
    digest = text_key(F.to_json(F.struct(text_key(text_col), host_col)))
    keyed = documents.select(digest, text_col, host_col).toDF("key", "text", "host")
    metrics = materialize(with_text_metrics(keyed).drop("text"), "measures")
    rejected = (
        apply_quality_rules(metrics, "host", rules).where("NOT kept").select("key")
    )
    join_key = get_unused_column_name(documents, "key")
    rejected = broadcast_if_small(
        materialize(rejected.distinct().toDF(join_key), "rejected")
    )
    return (
        documents.withColumn(join_key, digest)
        .join(rejected, join_key, "anti")
        .drop(join_key)
    )
