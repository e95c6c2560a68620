"""Detect licence notices using MinHash LSH over sliding windows, in pure Spark SQL.

Templates are bucketed by size into scales. At a scale of ``s`` shingles, windows have length ``2 s`` and stride ``s``,
so any occurrence of a template falls entirely within some window. A window containing a fraction ``c`` of a template
longer than ``s / 2`` shingles has a Jaccard similarity with it of at least ``c / (5 - c)``, and the band count is
chosen so that even this worst-case pair collides with high probability. LSH generates the candidate templates, which
are then verified by exact containment.

Two optimisations keep this cheap. Windows keep only shingles that occur in some template, since no others contribute
to containment; this leaves most windows empty. Windows are also deduplicated, so each distinct window is hashed and
verified once, however many texts contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.frames import checkpoint_and_cleanup, row_key, sanitize_text
from firmwatch.llm.minhash import min_band_count
from firmwatch.operators.skew import broadcast_if_small

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    shingle_size: int = 3,
    band_rows: int = 2,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licenses`` and ``categories`` detected in it, and their ``matches``.

    ``templates`` has ``license``, ``category`` and ``text`` columns; case, punctuation and line breaks are ignored. A
    template matches when a single window contains at least ``min_containment`` of its shingles, and the LSH false
    negative rate for such a window is at most ``miss_probability``. Each match has a ``license``, ``category`` and
    ``containment``, and the word offsets ``start`` (inclusive) and ``end`` (exclusive). When matches overlap, as two
    versions of a licence do, only those with the highest containment are kept, including ties. Each licence is listed
    once, with its best match.

    Rows with a null or duplicate id are scanned normally. Templates with a null licence or fewer than
    ``shingle_size`` words are ignored, and duplicate templates count once.
    """
    templates = checkpoint_and_cleanup(_shingle_templates(templates, shingle_size))
    # Worst case: the window barely meets the containment threshold and is otherwise full of unrelated shingles.
    similarity_sql = f"{min_containment} * size(wanted) / (2 * scale + (1 - {min_containment}) * size(wanted))"
    min_similarity = templates.selectExpr(
        f"coalesce(CAST(min({similarity_sql}) AS DOUBLE), 1D)"
    ).first()[0]
    num_bands = min_band_count(min_similarity, band_rows, miss_probability)

    windows = checkpoint_and_cleanup(
        _build_candidate_windows(documents, templates, shingle_size, min_containment)
    )
    verified = _find_verified_matches(
        windows.select("scale", "held").distinct(),
        templates,
        num_bands,
        band_rows,
        min_containment,
    )
    positions_sql = "transform(filter(shingles, shingle -> array_contains(wanted, shingle.words)), shingle -> shingle.at)"
    matches = windows.join(
        broadcast_if_small(checkpoint_and_cleanup(verified)), ["scale", "held"]
    ).selectExpr(
        "row_key",
        "template",
        f"""struct(
            containment, license, category, array_min({positions_sql}) AS start, array_max({positions_sql}) + {shingle_size} AS end
        ) AS match""",
    )
    results = documents.select(row_key()).join(
        checkpoint_and_cleanup(_select_best_matches(matches)), "row_key", "left"
    )
    return results.withColumn(
        "matches", F.expr("coalesce(matches, array())")
    ).selectExpr(
        "row_key.doc_id",
        "matches.license AS licenses",
        "sort_array(array_compact(array_distinct(matches.category))) AS categories",
        "matches",
    )


def _with_shingles(df: DataFrame, shingle_size: int, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and ``shingles``, an ordered array with one struct per ``shingle_size``-word n-gram."""
    words_df = df.select(
        *keep_cols,
        F.array_remove(F.split(F.lower(sanitize_text()), _NON_WORD_PATTERN), "").alias(
            "words"
        ),
    )
    num_shingles = F.greatest(F.size("words") - (shingle_size - 1), F.lit(0))
    shifted_words = (
        F.slice("words", i + 1, num_shingles).alias(f"word_{i}")
        for i in range(shingle_size)
    )
    return words_df.select(*keep_cols, F.arrays_zip(*shifted_words).alias("shingles"))


def _shingle_fields_sql(struct_name: str, shingle_size: int) -> str:
    return ", ".join(f"{struct_name}.word_{i}" for i in range(shingle_size))


def _shingle_templates(templates: DataFrame, shingle_size: int) -> DataFrame:
    """Return each template's id (``template``), distinct shingles (``wanted``) and power-of-two ``scale``."""
    return (
        _with_shingles(
            templates.filter("license IS NOT NULL"), shingle_size, "license", "category"
        )
        .filter("size(shingles) > 0")
        .selectExpr(
            "license",
            "category",
            "shiftleft(1, CAST(ceil(log2(size(shingles))) AS INT)) AS scale",
            f"array_distinct(transform(shingles, shingle -> concat_ws(' ', {_shingle_fields_sql('shingle', shingle_size)}))) AS wanted",
        )
        .distinct()
        .withColumn("template", F.xxhash64("license", "category", "scale", "wanted"))
    )


def _build_candidate_windows(
    documents: DataFrame,
    templates: DataFrame,
    shingle_size: int,
    min_containment: float,
) -> DataFrame:
    """Return the windows that contain enough template shingles to possibly match a template of their scale.

    ``shingles`` includes word positions; ``held`` is the sorted, distinct shingles without positions.
    """
    vocabulary = (
        templates.selectExpr(
            "scale", "size(wanted) AS size", "explode(wanted) AS words"
        )
        .groupBy("words", "scale")
        .agg(F.expr("min(size) AS smallest_template"))
        .withColumn("hash", F.xxhash64(F.split("words", " ")))
    )
    word_fields_sql = _shingle_fields_sql("shingle", shingle_size)
    matched_shingles = (
        _with_shingles(documents.select(row_key(), "text"), shingle_size, "row_key")
        .selectExpr("row_key", "posexplode_outer(shingles) AS (at, shingle)")
        .withColumn("hash", F.expr(f"xxhash64({word_fields_sql})"))
        .join(broadcast_if_small(checkpoint_and_cleanup(vocabulary)), "hash")
    )
    return (
        matched_shingles.withColumn(
            "window",
            F.expr("explode(sequence(greatest(at div scale - 1, 0), at div scale))"),
        )
        .groupBy("row_key", "scale", "window")
        .agg(
            F.expr("collect_set(struct(at, words)) AS shingles"),
            F.expr("min(smallest_template) AS smallest"),
        )
        .withColumn("held", F.expr("sort_array(array_distinct(shingles.words))"))
        .filter(f"size(held) >= {min_containment} * smallest")
        .select("row_key", "scale", "shingles", "held")
    )


def _find_verified_matches(
    windows: DataFrame,
    templates: DataFrame,
    num_bands: int,
    band_rows: int,
    min_containment: float,
) -> DataFrame:
    """Join distinct windows to templates on LSH band keys and keep the pairs that meet ``min_containment``."""

    def band_keys_sql(shingles_col: str) -> str:
        minhash_exprs = (
            f"array_min(transform({shingles_col}, words -> xxhash64(band, {row}, words)))"
            for row in range(band_rows)
        )
        return f"explode(transform(sequence(1, {num_bands}), band -> xxhash64(scale, band, {', '.join(minhash_exprs)}))) AS key"

    windows = windows.withColumn("content", F.md5(F.to_json(F.struct("scale", "held"))))
    lsh_index = checkpoint_and_cleanup(
        templates.selectExpr("template", band_keys_sql("wanted"))
    )
    candidates = windows.selectExpr("content", band_keys_sql("held")).join(
        broadcast_if_small(lsh_index), "key"
    )
    return (
        candidates.select("content", "template")
        .distinct()
        .join(windows, "content")
        .join(broadcast_if_small(templates.drop("scale")), "template")
        .withColumn("shared", F.size(F.array_intersect("held", "wanted")))
        .filter(f"shared >= {min_containment} * size(wanted)")
        .withColumn("containment", F.expr("shared / size(wanted)"))
        .drop("content", "shared")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return each row's best match per licence, excluding matches overlapped by one with higher containment.

    At most one match per template is collected for each row.
    """
    overlaps_better_sql = """exists(matches, other ->
        other.containment > match.containment AND other.start < match.end AND match.start < other.end)"""
    best_match_sql = "max_by(match, struct(match.containment, -match.start, match.end))"
    return (
        matches.groupBy("row_key", "template")
        .agg(F.expr(f"{best_match_sql} AS match"))
        .groupBy("row_key")
        .agg(F.collect_list("match").alias("matches"))
        .selectExpr(
            "row_key",
            f"explode(filter(matches, match -> NOT {overlaps_better_sql})) AS match",
        )
        .groupBy("row_key", "match.license")
        .agg(F.expr(f"{best_match_sql} AS match"))
        .selectExpr(
            "row_key",
            "struct(license, match.category, match.containment, match.start, match.end) AS match",
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
