"""Find name mentions in free text when neither the names nor the texts fit on one machine.

A name's *prefix* (the ``opening`` column) is its first two words, or its only word. Each position
in a distinct text is joined to the word counts of the names whose prefix starts there. Only phrases
of those lengths are extracted and joined to the names. Word counts are aggregated per prefix, so a
position joins to a single row for it, however many names share that prefix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.text import words
from listweave.operators.skew import join_summary, tiled_join
from listweave.workspace import materialize

_PREFIX_WORDS = 2


def _phrase_sql(start: str, length: str) -> str:
    """Build SQL for a span of ``words``. In a lambda, ``slice`` would copy the whole text each time."""
    return f"array_join(transform(sequence({start}, {start} + {length} - 1), n -> words[n]), ' ')"


def _candidate_spans(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Collect, per ``text_hash``, the ``spans`` that match a name's prefix and word count."""
    lengths_by_prefix = names.groupBy("opening").agg(
        F.collect_set("word_count").alias("lengths")
    )
    prefixes_sql = f"""flatten(transform(words, (word, at) -> transform(
        sequence(1, least({_PREFIX_WORDS}, size(words) - at)),
        width -> struct(at AS start, xxhash64({_phrase_sql("at", "width")}) AS opening)
    )))"""
    distinct_texts = texts.select("text_hash", "words").distinct()
    positions = distinct_texts.selectExpr("text_hash", f"inline({prefixes_sql})")
    return (
        join_summary(positions, lengths_by_prefix, "opening")
        .withColumn("length", F.explode("lengths"))
        .groupBy("text_hash")
        .agg(F.expr("collect_list(struct(start, length)) AS spans"))
    )


def find_mentions(
    texts: DataFrame, text_key: Sequence[str], names: DataFrame, name_key: Sequence[str]
) -> DataFrame:
    """Match each ``text`` to every ``name`` whose words appear in it consecutively.

    Words are runs of letters and digits and are compared exactly. Nulls and names without words
    never match. Hashes only generate candidate spans, so a collision cannot change the result.

    Returns:
        The distinct rows of ``text_key``, ``name_key``, ``name`` and its ``word_count``.
    """
    tokenized_texts = texts.select(*text_key, words("text").alias("words")).where(
        "size(words) > 0"
    )
    tokenized_names = (
        names.select(*name_key, "name").distinct().withColumn("words", words("name"))
    )
    name_phrases = tokenized_names.where("size(words) > 0").selectExpr(
        *name_key,
        "name",
        "size(words) AS word_count",
        "array_join(words, ' ') AS phrase",
        f"xxhash64(array_join(slice(words, 1, {_PREFIX_WORDS}), ' ')) AS opening",
    )
    texts, names = run_in_parallel(
        texts.sparkSession,
        lambda: materialize(
            tokenized_texts.withColumn("text_hash", F.xxhash64("words")), "texts"
        ),
        lambda: materialize(name_phrases, "phrases"),
    )
    valid_spans_sql = "filter(spans, span -> span.start + span.length <= size(words))"
    phrases_sql = f"transform({valid_spans_sql}, span -> {_phrase_sql('span.start', 'span.length')})"
    phrases = (
        join_summary(texts, _candidate_spans(texts, names), "text_hash")
        .selectExpr(*text_key, f"explode({phrases_sql}) AS phrase")
        .distinct()
    )
    mentions = tiled_join(materialize(phrases, "phrases"), names, ["phrase"])
    return mentions.select(*text_key, *name_key, "name", "word_count")
