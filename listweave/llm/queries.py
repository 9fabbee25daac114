"""Report queries that run each operator on a full corpus table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.llm.byte_pairs import read_bpe_vocabulary
from listweave.llm.expressions import as_hex
from listweave.llm.frames import create_literal_table
from listweave.llm.license_templates import BASE_PHRASES
from listweave.llm.licenses import tokenize_license_text, scan_licenses
from listweave.llm.main_text import extract_main_text, train_block_labeller
from listweave.llm.near_duplicates import (
    group_near_duplicates,
    with_shingle_fingerprint,
)
from listweave.llm.packing import tokenize_and_chunk, pack_chunks
from listweave.llm.personal_data import find_personal_data, train_span_model
from listweave.llm.piece_model import read_piece_model
from listweave.llm.quality_ranking import (
    QualityModel,
    train_quality_model,
    score_quality,
)
from listweave.llm.quality_rules import apply_quality_rules, with_text_metrics
from listweave.llm.sentence_pieces import decode_pieces, encode_pieces
from listweave.llm.span_labelers import BASE_KINDS
from listweave.llm.tables import read_corpus_table, resolve_tokenizer_path
from listweave.llm.url_filter import (
    apply_url_rules,
    build_site_rules,
    build_blocked_host_rules,
)
from listweave.workspace import materialize

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _read_documents(
    spark: SparkSession, tables_dir: str, *extra_cols: str
) -> DataFrame:
    documents = read_corpus_table(spark, tables_dir, "documents")
    return repartition_scan(documents.select("doc_id", "text", *extra_cols))


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")


def sentence_piece_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    model = read_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return decode_pieces(
        encode_pieces(_read_documents(spark, tables_dir), model), model
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    extracted = extract_main_text(repartition_scan(pages), train_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of its base spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"

    documents = _read_documents(spark, tables_dir)
    return find_personal_data(documents, train_span_model(documents)).selectExpr(
        "doc_id",
        *map(count_spans_sql, BASE_KINDS),
        f"sha2({format_spans_sql('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching site rule or pattern."""
    site_rules = build_site_rules(
        create_literal_table(
            spark, SITE_RULES, "action string, host string, path string"
        )
    )
    pages = read_corpus_table(spark, tables_dir, "pages")
    evaluated = apply_url_rules(
        pages, site_rules.unionByName(build_blocked_host_rules(spark))
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "pattern")


def corpus_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Train the corpus quality model, excluding holdout labels."""
    labels = read_corpus_table(spark, tables_dir, "labels").where(~_is_held_out())
    return train_quality_model(_read_documents(spark, tables_dir), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    scored = score_quality(
        _read_documents(spark, tables_dir), corpus_quality_model(spark, tables_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents for training sequences, adding an ``ids_crc32`` checksum."""
    vocabulary = read_bpe_vocabulary(
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    )
    chunks = tokenize_and_chunk(documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset assigned to each document chunk."""
    chunks = training_pieces(_read_documents(spark, tables_dir), tokenizer_dir)
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with base phrase positions."""

    def format_labels_sql(spans: str) -> str:
        return f"array_join(array_sort(array_distinct({spans}.label)), ',')"

    n_words = F.size(tokenize_license_text("text")).cast("bigint")
    scanned = scan_licenses(
        _read_documents(spark, tables_dir).withColumn("n_words", n_words)
    )
    base_names = [phrase.name for phrase in BASE_PHRASES]
    base_matches = F.filter("licenses", lambda span: span["template"].isin(base_names))
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        f"{format_labels_sql('base')} AS base_labels",
        f"{format_labels_sql('licenses')} AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    hashed = with_shingle_fingerprint(
        _read_documents(spark, tables_dir), shingle_words=SHINGLE_WORDS
    )
    groups = group_near_duplicates(hashed.drop("text"), MAX_DIFFERING_BITS)
    return groups.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    metrics = with_text_metrics(_read_documents(spark, tables_dir, "source")).drop(
        "text"
    )
    return apply_quality_rules(materialize(metrics, "measures")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_rate", "host_rejected"),
    )
