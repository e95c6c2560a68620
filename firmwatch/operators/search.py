"""Full-text search over stored accounts documents, ranked with BM25."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import evaluate_once, sql_literal
from firmwatch.functions.text import extract_words
from firmwatch.operators.merge import union_all
from firmwatch.operators.ranking import rank_top_n
from firmwatch.session import checkpoint

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
B = 0.75

# Scores are rounded to this precision for ranking, so floating-point summation order cannot break ties.
_RANKING_DECIMALS = 9


def search_accounts(
    documents: DataFrame, queries: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` highest-scoring documents for each query.

    No index is built. A single pass reduces each document to its length and query term frequencies,
    and each task keeps only its local top rows before the final ranking.
    """
    terms_by_query = {
        query: sorted({word.lower() for word in re.findall("[A-Za-z]+", query)})
        for query in queries
    }
    if not terms_by_query or not all(terms_by_query.values()):
        raise ValueError("every question needs at least one word")
    terms = sorted(set().union(*terms_by_query.values()))

    term_counts = checkpoint(_count_terms(documents, terms))
    counts_with_stats = term_counts.withColumn(
        "corpus", _compute_corpus_statistics(term_counts, terms).scalar()
    )

    def rank_documents(query: str) -> DataFrame:
        scores = counts_with_stats.selectExpr(
            "company_number", f"{_bm25_score_expr(terms_by_query[query])} AS score"
        ).filter("score > 0")
        top_matches = rank_top_n(
            scores,
            [F.round("score", _RANKING_DECIMALS).desc(), "company_number"],
            top_n,
        )
        return top_matches.selectExpr(
            f"{sql_literal(query)} AS question",
            "company_number",
            "int(position) AS position",
            "score",
        )

    return union_all(map(rank_documents, terms_by_query))


def _count_terms(documents: DataFrame, terms: list[str]) -> DataFrame:
    tf_exprs = (
        f"size(words) - size(array_remove(words, '{term}')) AS tf_{term}"
        for term in terms
    )
    return (
        documents.selectExpr(
            "company_number", f"{evaluate_once(extract_words('doc_text'))} AS words"
        )
        .filter("size(words) > 0")
        .selectExpr("company_number", "size(words) AS length", *tf_exprs)
    )


def _compute_corpus_statistics(term_counts: DataFrame, terms: list[str]) -> DataFrame:
    idf_exprs = (
        f"ln(1 + (count_if(tf_{term} = 0) + 0.5D) / (count_if(tf_{term} > 0) + 0.5D)) AS idf_{term}"
        for term in terms
    )
    return term_counts.selectExpr(
        f"struct(avg(length) AS mean_length, {', '.join(idf_exprs)})"
    )


def _bm25_score_expr(terms: list[str]) -> str:
    length_norm = f"{sql_literal(BM25_K1)} * ({sql_literal(1 - B)} + {sql_literal(B)} * length / corpus.mean_length)"
    return " + ".join(
        f"corpus.idf_{term} * tf_{term} * {sql_literal(BM25_K1 + 1)} / (tf_{term} + {length_norm})"
        for term in terms
    )
