"""Profiling and validation queries for the lists and their source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.functions.text import clean, words
from listweave.operators.file_schemas import observed_paths
from listweave.operators.frames import filter_by_type, fill_missing_keys
from listweave.operators.records import (
    birth_ranges,
    explode_names,
    cleaned_record_names,
    usable_records,
)
from listweave.schemas import (
    INDIVIDUAL,
    LIST_NAMES,
    MATCHED_TYPES,
    PARTY_KEY,
    RECORD_FIELDS,
)
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize

# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_SKETCH_BITS = 16


def infer_file_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the JSON paths and types present in each list's raw input lines."""
    return observed_paths(repartition_scan(read_table(spark, tables_dir, "list_lines")))


def record_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each list's records by raw type value and flag the types that occur in both."""
    counts = [
        F.expr(f"count_if(list_name = '{name}') AS {name}_records")
        for name in LIST_NAMES
    ]
    by_type = read_lists(spark, tables_dir).groupBy("type").agg(*counts)
    return by_type.selectExpr("*", "uk_records > 0 AND ofac_records > 0 AS in_both")


def profile_by_length(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Return the count, minimum and maximum of a string column's values, grouped by length."""
    return df.groupBy(*keys, F.length(column).alias(f"{column}_length")).agg(
        F.count("*").alias("value_count"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def dob_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each list's reported birth date formats by string length."""
    individuals = filter_by_type(read_lists(spark, tables_dir), INDIVIDUAL)
    dates = individuals.selectExpr(
        "list_name", "explode_outer(reported_dates_of_birth) AS dob"
    )
    return profile_by_length(dates.withColumn("dob", clean("dob")), "dob", "list_name")


def _is_informative(field: str) -> str:
    """Build a SQL predicate that checks a field for any text other than spaces and commas."""
    data_type = RECORD_FIELDS[field]
    if data_type != "string":
        field = f"array_join({field}{'.value' if 'struct' in data_type else ''}, '')"
    return f"{field} RLIKE '[^ ,]'"


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the null, blank and populated values of each field, per list and record type."""
    count_structs = ", ".join(
        f"struct('{field}' AS field_name, count_if({field} IS NULL) AS null_count,"
        f" count_if({_is_informative(field)}) AS filled_count)"
        for field in RECORD_FIELDS
        if field != "type"
    )
    return (
        filter_by_type(read_lists(spark, tables_dir), *MATCHED_TYPES)
        .groupBy("list_name", "type")
        .agg(F.expr("count(*) AS total"), F.expr(f"array({count_structs}) AS fields"))
        .selectExpr("list_name", "type", "total", "inline(fields)")
        .selectExpr(
            "list_name",
            "type",
            "field_name",
            "null_count",
            "total - null_count - filled_count AS blank_count",
            "filled_count",
        )
    )


def _count_row_errors(lists: DataFrame) -> DataFrame:
    """Count id errors and duplicate rows, shuffling content hashes instead of full rows."""
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*RECORD_FIELDS)), 256)).alias(
        "content"
    )
    return (
        lists.groupBy("list_name", "id", content_hash, "written_id")
        .count()
        .groupBy("list_name", "id")
        .agg(
            F.expr("sum(count) AS written"),
            F.expr("count(*) AS different"),
            F.expr("min(content) <> max(content) AS conflicts"),
        )
        .groupBy("list_name")
        .agg(
            F.expr("sum(if(id IS NULL, written, 0)) AS unusable_id"),
            F.expr("sum(written - different) AS repeated_row"),
            F.expr("count_if(conflicts AND id IS NOT NULL) AS conflicting_id"),
        )
    )


def _count_name_errors(records: DataFrame) -> DataFrame:
    return (
        records.withColumn("names", F.array_join(cleaned_record_names(), ""))
        .groupBy("list_name")
        .agg(
            F.expr("count_if(aliases IS NULL) AS null_aliases"),
            F.expr("count_if(names = '') AS no_name"),
            F.expr(
                "count_if(contains(names, '\N{REPLACEMENT CHARACTER}')) AS damaged_name"
            ),
        )
    )


def _count_date_errors(records: DataFrame) -> DataFrame:
    """Count records with an invalid birth date, parsing each distinct date array once."""
    date_arrays = records.groupBy(
        "list_name", "type", "reported_dates_of_birth"
    ).count()
    return (
        birth_ranges(date_arrays, keep=date_arrays.columns)
        .groupBy(date_arrays.columns)
        .agg(F.expr("bool_or((min_dob <= max_dob) IS NOT TRUE) AS is_bad"))
        .groupBy("list_name")
        .agg(F.expr("sum(if(is_bad, count, 0)) AS bad_birth_date"))
    )


def validate_lists(lists: DataFrame) -> DataFrame:
    """Return validation error counts, with one row per list and error type."""
    records = usable_records(lists)
    error_counts = (
        _count_row_errors(lists)
        .join(_count_name_errors(records), "list_name", "left")
        .join(_count_date_errors(records), "list_name", "left")
    )
    filled_counts = fill_missing_keys(error_counts, list_name=LIST_NAMES)
    return filled_counts.unpivot("list_name", None, "fault", "fault_count")


def list_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the data quality errors in both lists that would silently drop or distort matches."""
    return validate_lists(read_lists(spark, tables_dir))


def approx_name_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each list's distinct name count and their overlap, shuffling only HLL sketches."""
    names = explode_names(
        usable_records(read_lists(spark, tables_dir)), "list_name", "type"
    )
    # Hash the names first because the sketch would skip empty strings.
    name_hash = F.xxhash64("name")
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col("list_name") == name, name_hash), _SKETCH_BITS
        ).alias(name)
        for name in LIST_NAMES
    ]
    estimates = (
        names.groupBy("type")
        .agg(*sketches)
        .selectExpr(
            "type",
            "hll_sketch_estimate(uk) AS uk_names",
            "hll_sketch_estimate(ofac) AS ofac_names",
            "hll_sketch_estimate(hll_union(uk, ofac)) AS all_names",
        )
    )
    overlap_expr = "greatest(uk_names + ofac_names - all_names, 0) AS shared_names"
    return fill_missing_keys(estimates, type=MATCHED_TYPES).selectExpr(
        "*", overlap_expr
    )


def frequent_name_words(
    spark: SparkSession, tables_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find stop words per record type: name tokens too frequent to be good evidence of a match."""
    names = explode_names(
        usable_records(read_lists(spark, tables_dir)), *PARTY_KEY
    ).distinct()
    # Append an empty sentinel token to every name to compute the totals in the same pass.
    tokens = F.array_append(F.array_distinct(words("name")), "")
    counts = materialize(
        names.select("type", F.explode(tokens).alias("word"))
        .groupBy("type", "word")
        .agg(F.count("*").alias("name_count")),
        "word-counts",
    )
    totals = counts.where("word = ''").selectExpr("type", "name_count AS total")
    is_frequent = f"word <> '' AND name_count >= {min_share} * total"
    return counts.join(totals, "type").where(is_frequent).drop("total")
