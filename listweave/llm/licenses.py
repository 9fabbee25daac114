"""Detect license names and notices using diagonal voting.

Each word n-gram of a text is joined on its hash to its occurrences in the templates. A match votes
for a *diagonal*: text position minus template position. A verbatim copy puts all its votes on one
diagonal; each inserted or deleted word shifts later matches to an adjacent one. Nearby diagonals
are therefore merged into a span, which is then validated by its template coverage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listweave.llm.expressions import (
    lower_ascii,
    null_to_empty,
    text_key,
    extract_words,
)
from listweave.llm.frames import create_literal_table, join_lookup_table
from listweave.llm.license_templates import TEMPLATES, Template
from listweave.workspace import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATE_COLUMNS = ["label", "template", "min_score", "template_words", "gram_words"]
_MAX_BROADCAST_NGRAMS = 500_000


def tokenize_license_text(text: Column | str) -> Column:
    """Split text into tokens: runs of digits, lowercased ASCII letters and non-ASCII characters."""
    return extract_words(lower_ascii(null_to_empty(text)), _WORD)


def _explode_ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and ``size``, with the n-gram in ``gram``."""
    other_cols = [name for name in df.columns if name != "words"]
    shifted = [
        F.slice("words", n + 1, F.size("words")).alias(f"w{n}")
        for n in range(max(sizes))
    ]
    lookahead_df = df.select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("position", "ahead")
    )
    exploded_df = lookahead_df.withColumn("size", F.explode(F.lit(list(sizes))))
    tokens = [
        F.when(F.col("size") > n, F.col(f"ahead.w{n}")) for n in range(max(sizes))
    ]
    return exploded_df.select(
        *other_cols, "position", "size", F.concat_ws(" ", *tokens).alias("gram")
    )


def _index_templates(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the template n-gram index and n-gram sizes. A short template is one shorter n-gram."""
    ddl = "label string, template string, text string, min_score double"
    tokenized_df = (
        create_literal_table(spark, templates, ddl)
        .withColumn("words", tokenize_license_text("text"))
        .withColumn("template_words", F.size("words"))
        .withColumn("gram_words", F.least("template_words", F.lit(ngram_size)))
    )
    index_df = materialize(
        _explode_ngrams(tokenized_df.drop("text"), range(1, ngram_size + 1))
        .where("size = gram_words AND position + size <= template_words")
        .selectExpr(
            *_TEMPLATE_COLUMNS,
            "position AS place",
            "gram AS expected",
            "xxhash64(size, gram) AS hash",
        ),
        "template-grams",
    )
    count, sizes = index_df.agg(F.count("*"), F.collect_set("gram_words")).first()
    return (
        F.broadcast(index_df) if count <= _MAX_BROADCAST_NGRAMS else index_df
    ), sorted(sizes or [ngram_size])


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans. Diagonals of exact-match templates are never merged."""
    group_cols = ["text_key", *_TEMPLATE_COLUMNS]
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    allowed_drift = F.least(
        F.lit(max_drift), (1 - F.col("min_score")) * F.col("template_words")
    )
    is_run_start = F.col("diagonal") - F.lag("diagonal").over(window) > allowed_drift
    return (
        diagonals.withColumn("begins", is_run_start)
        .withColumn("run", F.count_if("begins").over(window))
        .groupBy(*group_cols, "run")
        .agg(
            F.expr("min(diagonal + array_min(places)) AS start"),
            F.expr("max(diagonal + array_max(places) + gram_words) AS end"),
            F.expr("array_distinct(flatten(collect_list(places))) AS places"),
        )
    )


def _filter_spans_by_score(spans: DataFrame) -> DataFrame:
    """Keep spans whose matched words cover at least ``min_score`` of both template and span."""
    matched_positions = "array_distinct(flatten(transform(places, p -> sequence(p, p + gram_words - 1))))"
    score = F.expr(f"size({matched_positions}) / greatest(template_words, end - start)")
    return spans.withColumn("score", score).where("score >= min_score")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_col: str = "text",
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Add a ``licenses`` array of all text spans that match a template, ordered by position.

    Each span has ``start`` and exclusive ``end`` (0-based offsets into ``tokenize_license_text``),
    the template's ``label``, its name in ``template``, and a ``score`` up to 1. Spans of different
    templates may overlap. The array is empty for unmatched or null text, or with no templates.

    Args:
        ngram_size: Number of words per n-gram.
        max_drift: Maximum number of words that may be inserted or deleted at one position.
    """
    index_df, sizes = _index_templates(documents.sparkSession, templates, ngram_size)
    tokenized_df = documents.select(
        text_key(text_col).alias("text_key"),
        tokenize_license_text(text_col).alias("words"),
    )
    diagonals = (
        _explode_ngrams(tokenized_df, sizes)
        .withColumn("hash", F.xxhash64("size", "gram"))
        .join(index_df, "hash")
        .where("gram = expected")
        .groupBy("text_key", *_TEMPLATE_COLUMNS, F.expr("position - place AS diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    span = F.struct("start", "end", "label", "template", "score")
    matches_df = (
        _filter_spans_by_score(_merge_diagonals(diagonals, max_drift))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(span)).alias("licenses"))
    )
    joined_df = join_lookup_table(
        documents, text_key(text_col), materialize(matches_df, "license-spans")
    )
    return joined_df.withColumn("licenses", F.coalesce("licenses", F.array()))
