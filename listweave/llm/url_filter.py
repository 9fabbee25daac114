"""Filter URLs against allowlists and blocklists of any size.

Each rule is indexed by one token that every matching URL must contain, choosing the token that is
least frequent among the URLs. An equi-join on tokens then finds a few candidate rules per URL, and
only their regexes are evaluated. A rule without such a token is evaluated against every URL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.llm.expressions import lower_ascii, null_to_empty, extract_words
from listweave.llm.frames import create_literal_table, join_lookup_table
from listweave.workspace import materialize

# Hostname keywords that indicate gambling, adult, pharmacy, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "bets betting casino casinos jackpot poker roulette "
    "adult escort escorts porn porno xxx "
    "cialis pills viagra "
    "keygen linkfarm spam warez "
    "ads adserver adtrack popunder"
).split()

_TOKEN = "[a-z0-9]+"
_WILDCARD_TOKEN = ""
_RULE_COLUMNS = ["name", "action", "scope", "regex"]
_VALID_ACTION = "action IN ('allow', 'block')"


def _escape_regex(text: Column, special_chars: str = r"\p{Punct}") -> Column:
    return F.regexp_replace(text, special_chars, r"\\$0")


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from rows of ``action`` (allow or block), ``host`` and ``path``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A null
    path matches every path. Rows without a host or a valid action are ignored.
    """
    host = lower_ascii(F.col("host"))
    path = null_to_empty("path")
    subdomains = F.lit(r"\A(?:[^/]*\.)?")
    host_end = F.lit("(?![^/])")
    host_and_path = lower_ascii(F.concat_ws("/", host, path))
    return sites.where(f"host <> '' AND {_VALID_ACTION}").select(
        F.concat(host, path).alias("name"),
        "action",
        F.lit("site").alias("scope"),
        F.concat(subdomains, _escape_regex(host), host_end, _escape_regex(path)).alias(
            "regex"
        ),
        extract_words(host_and_path, f"{_TOKEN}(?=[^a-z0-9])").alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build pattern rules from rows of ``action``, ``scope`` (host, path or url) and ``pattern``.

    Patterns match case-insensitively anywhere in their scope; ``url`` is everything after ``://``.
    ``*`` matches any text, and ``^`` matches a character other than an ASCII letter or digit, or
    the start or end of the string. Rows with a null or invalid field are ignored.
    """
    pattern = lower_ascii(F.col("pattern"))
    regex = F.replace(
        _escape_regex(pattern, r"[\p{Punct}&&[^*^]]"), F.lit("*"), F.lit(".*")
    )
    regex = F.replace(regex, F.lit("^"), F.lit(r"(?:[^a-z0-9]|\A|\z)"))
    is_valid = f"pattern <> '' AND scope IN ('host', 'path', 'url') AND {_VALID_ACTION}"
    return patterns.where(is_valid).select(
        F.col("pattern").alias("name"),
        "action",
        "scope",
        F.concat(F.lit("(?is)"), regex).alias("regex"),
        extract_words(pattern, f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])").alias(
            "tokens"
        ),
    )


def build_blocked_host_rules(spark: SparkSession) -> DataFrame:
    """Build pattern rules that block hosts containing any word in ``BLOCKED_HOST_WORDS``."""
    rows = [("block", "host", f"^{word}^") for word in BLOCKED_HOST_WORDS]
    return build_pattern_rules(
        create_literal_table(spark, rows, "action string, scope string, pattern string")
    )


def _strip_scheme(url: Column | str) -> Column:
    return F.regexp_extract(null_to_empty(url), "(?s)://(.*)", 1)


def _extract_host(address: Column) -> Column:
    return lower_ascii(F.regexp_extract(address, r"\A[^/?#]*", 0))


def _path(address: Column) -> Column:
    return F.regexp_extract(address, r"\A[^/?#]*([^?#]*)", 1)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in ``url_tokens``."""
    rule_tokens = rules.select(*_RULE_COLUMNS, F.explode_outer("tokens").alias("token"))
    rule_tokens = materialize(
        rule_tokens.fillna(_WILDCARD_TOKEN, "token"), "rule-tokens"
    )
    token_counts = url_tokens.select("token").join(rule_tokens, "token", "semi")
    token_counts = materialize(token_counts.groupBy("token").count(), "token-usage")
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rarest_token = F.min_by("token", sort_key).alias("token")
    return materialize(
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(_RULE_COLUMNS)
        .agg(rarest_token),
        "rules",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched site ``rule`` or ``pattern``, and ``verdict``.

    The longest matching site rule takes precedence, followed by the longest matching pattern; ties
    resolve to block. If nothing matches, the verdict is allow. A null URL or one without ``://``
    has an empty host and path.

    Args:
        rules: Output of ``build_site_rules`` or ``build_pattern_rules``, or their union.
    """
    address = F.col("address")
    addresses = materialize(
        pages.select(_strip_scheme(url_column).alias("address")).distinct(), "addresses"
    )
    tokens = F.array_union(
        extract_words(lower_ascii(address), _TOKEN), F.array(F.lit(_WILDCARD_TOKEN))
    )
    url_tokens = addresses.select(address, F.explode(tokens).alias("token"))

    scope = F.col("scope")
    match_target = (
        F.when(scope == "site", F.concat(_extract_host(address), _path(address)))
        .when(scope == "host", _extract_host(address))
        .when(scope == "path", _path(address))
        .otherwise(address)
    )
    decisions = (
        url_tokens.join(index_rules(rules, url_tokens), "token")
        .where(F.regexp_like(match_target, "regex"))
        .groupBy("address")
        .agg(
            F.expr(
                "max(struct(scope = 'site' AS by_site, length(name), action, name)) AS best"
            )
        )
        .selectExpr(
            "address",
            "if(best.by_site, best.name, NULL) AS rule",
            "if(best.by_site, NULL, best.name) AS pattern",
            "best.action AS verdict",
        )
    )
    url_parts = {
        "host": _extract_host(_strip_scheme(url_column)),
        "path": _path(_strip_scheme(url_column)),
    }
    joined = join_lookup_table(
        pages.withColumns(url_parts),
        _strip_scheme(url_column),
        materialize(decisions, "decisions"),
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
