"""An exact cosine similarity join on the IDF-weighted words of names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.functions.text import words
from listweave.operators.frames import as_join_side
from listweave.operators.skew import join_summary, tiled_join
from listweave.schemas import OFAC, UK
from listweave.workspace import materialize

_ROUNDING_TOLERANCE = 1e-9


def _total_mass_sql(terms: str) -> str:
    return f"aggregate({terms}, 0D, (total, term) -> total + term.mass)"


def word_cosine_pairs(names: DataFrame, min_similarity: float) -> DataFrame:
    """Pair the UK and OFAC names whose IDF vectors have at least the given cosine similarity.

    A word that occurs in n of the N distinct names has weight ln(1 + N / n). With each name's
    words sorted rarest first, the cosine is at most the product of the two suffix norms starting
    at the first shared word. This allows prefix filtering: names are joined only on their leading
    words, so legal forms and other frequent words generate no candidates.

    Args:
        names: Rows of ``list_name`` and ``name``.
        min_similarity: The similarity threshold, which must be greater than 0.
    """
    distinct_names = materialize(
        names.groupBy("name").agg(
            F.sort_array(F.collect_set("list_name")).alias("lists")
        ),
        "names",
    )
    tokens = distinct_names.withColumn(
        "word", F.explode(F.array_distinct(words("name")))
    )
    term_sql = (
        f"struct(count, word, pow(ln(1 + {distinct_names.count()} / count), 2) AS mass)"
    )
    min_share = min_similarity**2 - _ROUNDING_TOLERANCE
    prefix_tokens = materialize(
        join_summary(tokens, tokens.groupBy("word").count(), "word")
        .groupBy("name", "lists")
        .agg(F.expr(f"sort_array(collect_list({term_sql})) AS terms"))
        .selectExpr(
            "*",
            f"{_total_mass_sql('terms')} AS mass",
            "posexplode(terms.word) AS (skipped, word)",
        )
        .selectExpr(
            "*",
            f"{_total_mass_sql('slice(terms, skipped + 1, size(terms))')} / mass AS share",
        )
        .where(f"share >= {min_share}")
        .selectExpr(
            "explode(lists) AS list_name", "name", "terms", "mass", "word", "share"
        ),
        "leading-words",
    )
    cosine_sql = f"{_total_mass_sql('array_intersect(uk_terms, ofac_terms)')} / sqrt(uk_mass * ofac_mass)"
    return (
        tiled_join(
            as_join_side(prefix_tokens, UK, "word"),
            as_join_side(prefix_tokens, OFAC, "word"),
            ["word"],
        )
        .where(f"uk_share * ofac_share >= {min_share}")
        .where("word = get(array_intersect(uk_terms.word, ofac_terms.word), 0)")
        .selectExpr("uk_name", "ofac_name", f"least({cosine_sql}, 1D) AS similarity")
        .where(F.col("similarity") >= min_similarity)
    )
