"""Find active companies whose names closely match a failed company's, an indicator of phoenix activity.

This is an exact set-similarity join on name trigrams, using multi-token prefix filtering
(Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012). With trigrams sorted rarest first, if a
name can have at most ``m`` unmatched trigrams, the first ``k`` it shares with any match are in its first ``m + k``.
The join key is therefore a combination of ``k`` rare trigrams, so common words like TRADING generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import evaluate_once, sql_literal, is_in
from firmwatch.operators.skew import salted_join
from firmwatch.policy import FAILED_REGISTER_STATUSES
from firmwatch.session import checkpoint

# Legal-form words removed during name normalization.
LEGAL_FORMS = ("LIMITED", "LTD", "PLC", "LLP")

MIN_SIMILARITY = 0.8

# Trigrams per signature: three up to the first size limit, two up to the second, otherwise one. Deeper signatures
# are more selective, but the number of combinations grows as the name length raised to that depth.
_TRIPLES_UP_TO, _PAIRS_UP_TO = 40, 200
_MAX_SIGNATURE_DEPTH = 3


def find_similar_company_names(
    companies: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all failed/active company pairs whose names have a trigram Jaccard similarity at or above the threshold.

    Name keys are deduplicated before matching, so companies that share a name are compared only once.
    """
    threshold = Fraction(str(min_similarity))
    is_failed = is_in("company_status", FAILED_REGISTER_STATUSES)
    name_keys = checkpoint(
        companies.filter(f"is_active OR {is_failed}")
        .selectExpr(
            "company_number",
            "is_active",
            f"{evaluate_once(name_key_expr('company_name'))} AS name",
        )
        .filter("length(name) >= 3")
    )
    matches = _match_names(
        checkpoint(
            _tokenize_by_frequency(name_keys.select("name", "is_active").distinct())
        ),
        threshold,
    )
    for side, condition in (("failed", "NOT is_active"), ("active", "is_active")):
        company_numbers = name_keys.filter(condition).selectExpr(
            f"name AS {side}_name", f"company_number AS {side}_number"
        )
        matches = salted_join(
            company_numbers, matches, f"{side}_name", spread_by=f"{side}_number"
        )
    return matches.select("failed_number", "active_number", "similarity")


def find_phoenix_companies(
    similar_pairs: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return the ``similar_pairs`` that also share at least one officer, which suggests a phoenix company."""
    appointments = checkpoint(appointments.distinct())
    failed_officers = appointments.selectExpr(
        "company_number AS failed_number", "officer_id"
    )
    active_officers = appointments.selectExpr(
        "company_number AS active_number", "officer_id"
    )
    return (
        salted_join(
            failed_officers, similar_pairs, "failed_number", spread_by="officer_id"
        )
        .join(active_officers, ["active_number", "officer_id"])
        .groupBy("failed_number", "active_number", "similarity")
        .agg(
            F.expr("count(*) AS shared_officers"),
            F.expr("min(officer_id) AS first_officer_id"),
        )
    )


def name_key_expr(name_col: str) -> str:
    """Build SQL that normalizes a name to upper-case, single-spaced ASCII alphanumeric words, without the legal form."""
    normalized_expr = (
        f"upper(regexp_replace(concat(' ', {name_col}, ' '), '[^A-Za-z0-9]+', ' '))"
    )
    legal_form_pattern = f" (?:{'|'.join(LEGAL_FORMS)})(?= )"
    return f"trim(regexp_replace({normalized_expr}, {sql_literal(legal_form_pattern)}, ''))"


def _trigrams_expr(name_col: str) -> str:
    return f"array_distinct(regexp_extract_all({name_col}, '(?=(...))', 1))"


def _tokenize_by_frequency(names: DataFrame) -> DataFrame:
    """Encode each name's distinct trigrams as integer ``tokens``, sorted by frequency among failed company names.

    Trigrams absent from all failed names get negative tokens. Only 37^3 trigrams exist, which bounds the broadcast.
    """
    trigrams = names.selectExpr(
        "*", "explode(sequence(1, length(name) - 2)) AS start"
    ).selectExpr("name", "is_active", "substring(name, start, 3) AS trigram")
    token_lookup = (
        trigrams.filter("NOT is_active")
        .groupBy("trigram")
        .agg(
            F.expr(
                "shiftleft(count(*), 24) + bigint(conv(hex(trigram), 16, 10)) AS token"
            )
        )
    )
    return (
        trigrams.join(F.broadcast(token_lookup), "trigram", "left")
        .groupBy("name", "is_active")
        .agg(
            F.expr(
                "sort_array(collect_set(coalesce(token, ~shiftrightunsigned(xxhash64(trigram), 1)))) AS tokens"
            )
        )
    )


def _match_names(names: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    name_features = names.selectExpr(
        "*",
        "size(tokens) AS size",
        f"int(({numerator} * size(tokens) + {denominator - 1}) div {denominator}) AS kept",
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, hash(token))) AS bits",
    )
    # The failed name's size determines the signature depth; active names get signatures for every size they could match.
    depths_expr = f"sequence({_signature_depth_expr('kept')}, {_signature_depth_expr(f'({denominator} * size div {numerator})')})"
    failed_names = name_features.filter("NOT is_active").withColumn(
        "depth", F.expr(_signature_depth_expr("size"))
    )
    active_names = name_features.filter("is_active").withColumn(
        "depth", F.expr(f"explode({depths_expr})")
    )

    # Each trigram flips one of 64 bits, so the Hamming distance is a lower bound on the number of differing trigrams.
    bitmap_filter = f"{denominator + numerator} * bit_count(failed_bits ^ active_bits) <= {denominator - numerator} * (failed_size + active_size)"
    overlap_expr = f"size(array_intersect({_trigrams_expr('failed_name')}, {_trigrams_expr('active_name')}))"
    return (
        # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it might otherwise broadcast.
        _build_signatures(failed_names, "failed")
        .hint("merge")
        .join(_build_signatures(active_names, "active"), "signature")
        .filter(bitmap_filter)
        .selectExpr("failed_name", "active_name", "failed_size + active_size AS sizes")
        .distinct()
        .withColumn("shared", F.expr(evaluate_once(overlap_expr)))
        .filter(f"{denominator} * shared >= {numerator} * (sizes - shared)")
        .selectExpr(
            "failed_name", "active_name", "shared / (sizes - shared) AS similarity"
        )
    )


def _signature_depth_expr(size_expr: str) -> str:
    return f"CASE WHEN {size_expr} <= {_TRIPLES_UP_TO} THEN 3 WHEN {size_expr} <= {_PAIRS_UP_TO} THEN 2 ELSE 1 END"


def _build_signatures(names: DataFrame, side: str) -> DataFrame:
    """Hash every combination of ``depth`` trigrams drawn from a name's rarest trigrams.

    Out-of-range indices in very short names leave the hash unchanged, so all names are padded consistently.
    """
    signatures = names.selectExpr("*", "-1 AS place", "xxhash64(depth) AS signature")
    for level in range(_MAX_SIGNATURE_DEPTH):
        indices_expr = f"if(depth > {level}, sequence(place + 1, size - kept + {level}), array(size))"
        signatures = (
            signatures.withColumn("place", F.expr(f"explode({indices_expr})"))
            .filter("coalesce(get(tokens, place), 0) >= 0")
            .withColumn("signature", F.expr("xxhash64(signature, get(tokens, place))"))
        )
    return signatures.selectExpr(
        "signature",
        *(f"{column} AS {side}_{column}" for column in ("name", "size", "bits")),
    )
