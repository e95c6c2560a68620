"""Jobs that rebuild the silver and gold tables. Each table is overwritten atomically."""

from pyspark.sql import DataFrame

from firmwatch.operators import flatten, quality, register
from firmwatch.plans.book import TableCatalog
from firmwatch.sources.catalog import DIMENSION_KEYS


class KeyViolationError(ValueError):
    """Raised when a dimension table has a null or duplicate key."""


def build_silver(book: TableCatalog) -> None:
    """Rebuild the four cleaned tables and count what cleaning dropped or could not parse.

    The counts are observed while the tables are written, which avoids a second pass over the JSON.
    """
    enrichment = book["company_enrichment"]
    audited = {
        "companies": register.with_overdue_flags(
            register.clean_companies(book["companies_raw"], audit=True), book.as_of
        ),
        "company_live": flatten.flatten_profiles(enrichment, audit=True),
        "officers": flatten.flatten_officers(enrichment, audit=True),
        "filings": flatten.flatten_filings(enrichment, audit=True),
    }
    observed = {
        name: quality.observe_cleaning_losses(df) for name, df in audited.items()
    }
    book.replace({name: df for name, (df, _) in observed.items()})
    metrics = {name: observation.get for name, (_, observation) in observed.items()}
    book.replace(
        {"cleaning_losses": quality.cleaning_losses(book["companies_raw"], metrics)}
    )


def build_network_risk(book: TableCatalog) -> None:
    """Rebuild the officer-company links, each officer's risk class and each company's inherited risk level."""
    for name in ("appointment_links", "director_network_risk", "company_network_flag"):
        book.rebuild(name)


def build_risk_fact(book: TableCatalog) -> None:
    """Rebuild every company's flags, score and tier. Works even if accounts extraction has not run yet."""
    book.rebuild("fact_risk_flag")


def build_star_schema(book: TableCatalog) -> None:
    """Rebuild the three dimensions and the filing fact table. A key violation leaves all four unchanged."""
    book.rebuild(*DIMENSION_KEYS, "fact_filing", check=_validate_key)


def _validate_key(name: str, rows: DataFrame) -> None:
    if name not in DIMENSION_KEYS:
        return
    key = DIMENSION_KEYS[name]
    violation = quality.key_violations(rows.select(key), key).first()
    if violation:
        raise KeyViolationError(
            f"{name}.{key} has {violation.row_count} rows for {violation.key_value!r}"
        )
