"""Table catalog that resolves each table of a screening run by name, whether stored, landed or derived."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators import (
    calibration,
    documents,
    extraction,
    flatten,
    merge,
    network,
    officers,
    register,
    scoring,
    star,
)
from firmwatch.session import checkpoint_all, run_concurrently
from firmwatch.sources.catalog import LOOKUP_KEYS, OPTIONAL_TABLES, empty_table
from firmwatch.sources.landing import LandingZone
from firmwatch.sources.warehouse import TableValidator, Warehouse

_LOG = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Input tables of the risk rules, in the argument order of scoring.build_risk_signals.
SIGNAL_TABLES = (
    "companies",
    "company_live",
    "officer_turnover",
    "company_network_flag",
    "extracted_flags",
)

# Tables produced by parsing each input once. All scoring and reporting is derived from them.
PARSED_TABLES = (
    "companies",
    "scoring_profiles",
    "human_posts",
    "director_network_risk",
    "extracted_flags",
)

# Tables that only project or filter a parent table, so they are as cheap to read as the parent once it is stored.
_PARENT_TABLES = {
    "human_posts": "officers",
    "scoring_profiles": "company_live",
    "link_statuses": "appointment_links",
}

# Upstream inputs of each table that jobs rebuild. A stored copy is valid only while these are unchanged.
_AS_OF = "as_of"
_TABLE_LINEAGE = {
    "companies": ("companies_raw", _AS_OF),
    "dim_sic": ("companies_raw",),
    "dim_company": ("companies_raw", "company_enrichment"),
    **dict.fromkeys(
        ["company_live", "officers", "filings", "fact_filing"], ("company_enrichment",)
    ),
    **dict.fromkeys(
        ["appointment_links", "director_network_risk"], ("officer_appointments",)
    ),
    **dict.fromkeys(
        ["company_network_flag", "dim_officer"],
        ("company_enrichment", "officer_appointments"),
    ),
    "pdf_digests": ("accounts_pdfs",),
    "fact_risk_flag": (
        "companies_raw",
        "company_enrichment",
        "officer_appointments",
        "extracted_flags",
        _AS_OF,
    ),
}


def compute_fingerprint(*values: object) -> str:
    """Return a short hash of the values, to record with a table derived from them."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


class TableCatalog:
    """Resolves ``book[name]`` from the warehouse, falling back to ``TABLE_DEFINITIONS`` or the landing zone.

    The same job therefore reads the output of earlier jobs in a full refresh, and runs as a single plan from
    the raw inputs when nothing has been stored. A derived table whose inputs have changed since it was built
    is recomputed, so results do not depend on the order in which jobs run.
    """

    def __init__(self, spark: SparkSession, landing: str, warehouse: str, as_of: date):
        self.spark = spark
        self.as_of = as_of
        self.landing = LandingZone(spark, landing)
        self.warehouse = Warehouse(spark, warehouse)
        self._frames: dict[str, DataFrame] = {}
        self._pinned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        frames = self._frames
        if name not in frames:
            frames[name] = self._resolve(name)
        return frames[name]

    def is_stored(self, name: str) -> bool:
        """Return whether the warehouse has an up-to-date copy of the table."""
        if not self.warehouse.has(name):
            return False
        if name not in _TABLE_LINEAGE:
            return True
        if stored_fingerprint := self.warehouse.origin(name):
            return stored_fingerprint == self._origin(name)
        # A table written directly to the warehouse has no fingerprint, so it is valid only while none of its inputs exist.
        return not any(
            self.warehouse.has(source) or self._only_landed(source)
            for source in _TABLE_LINEAGE[name]
        )

    def is_computed(self, name: str) -> bool:
        """Return whether the table is materialized (stored or pinned), so that reading it costs only a scan."""
        parent = _PARENT_TABLES.get(name, name)
        return name in self._pinned or parent in self._pinned or self.is_stored(parent)

    def pin(self, *names: str) -> None:
        """Checkpoint any of the tables that are not yet materialized, so that multiple actions can reuse them."""
        pinned = self._pinned
        unmaterialized = [name for name in names if not self.is_computed(name)]
        if unmaterialized:
            pinned.update(
                zip(
                    unmaterialized,
                    checkpoint_all(*(self[name] for name in unmaterialized)),
                    strict=True,
                )
            )
            # Discard cached plans, whose lineage still goes back to the inputs rather than the checkpoints.
            self._frames = dict(self._pinned)

    def rebuild(self, *names: str, check: TableValidator | None = None) -> None:
        """Recompute tables from their definitions and overwrite them. They must not depend on each other."""
        self.replace({name: TABLE_DEFINITIONS[name](self) for name in names}, check)

    def replace(
        self,
        tables: Tables,
        check: TableValidator | None = None,
        origin: str | None = None,
    ) -> None:
        """Overwrite tables atomically. Derived tables record their input fingerprint; others ``origin``, if given."""
        origins = {
            name: self._origin(name) if name in _TABLE_LINEAGE else origin
            for name in tables
        }
        self.warehouse.write_tables(
            tables,
            check,
            {name: fingerprint for name, fingerprint in origins.items() if fingerprint},
        )
        self._forget()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows with new keys. The first write to a landed table copies it into the warehouse."""
        if self._only_landed(name):
            self.warehouse.write_table(name, self[name].unionByName(df))
        else:
            self.warehouse.append_rows(name, df)
        self._forget()

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert rows by key. The first write to a landed table copies it into the warehouse."""
        if self._only_landed(name):
            self.warehouse.write_table(name, self[name])
        self.warehouse.upsert_rows(name, df)
        self._forget()

    def write(
        self,
        append: Tables | None = None,
        upsert: Tables | None = None,
        replace: Tables | None = None,
    ) -> None:
        """Write to several distinct tables concurrently."""
        writes = [partial(self.append, *table) for table in (append or {}).items()]
        writes += [partial(self.upsert, *table) for table in (upsert or {}).items()]
        run_concurrently(self.spark, [*writes, partial(self.replace, replace or {})])

    def store_pdfs(
        self,
        write_fn: Callable[[str, DataFrame], None],
        pdfs: DataFrame,
        companies: DataFrame,
    ) -> None:
        """Append or upsert PDFs for a subset of ``companies``, and update ``pdf_digests`` without reading other PDFs."""
        existing_digests = (
            self["pdf_digests"] if self.is_stored("pdf_digests") else None
        )
        write_fn("accounts_pdfs", pdfs)
        if existing_digests is None:
            self.rebuild("pdf_digests")
        else:
            updated_digests = documents.pdf_digests(self["accounts_pdfs"], companies)
            self.replace(
                {
                    "pdf_digests": merge.upsert(
                        existing_digests, updated_digests, ["company_number"]
                    )
                }
            )

    def freeze(self, tables: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Snapshot the tables together unless they all exist already, so that a restarted job sees the same data."""
        if not all(map(self.warehouse.has, tables)):
            self.replace(
                {
                    name: compute().orderBy(LOOKUP_KEYS[name])
                    for name, compute in tables.items()
                }
            )

    def _resolve(self, name: str) -> DataFrame:
        if self.is_stored(name):
            return self.warehouse.read_table(name)
        if name in TABLE_DEFINITIONS:
            if self.warehouse.has(name):
                _LOG.info(
                    "the stored %s is out of date, so it is derived again until a job rebuilds it",
                    name,
                )
            return TABLE_DEFINITIONS[name](self)
        if name in OPTIONAL_TABLES and not self.landing.has(name):
            return empty_table(self.spark, name)
        return self.landing.read(name)

    def _origin(self, name: str) -> str:
        return compute_fingerprint(*map(self._state, _TABLE_LINEAGE[name]))

    def _state(self, name: str) -> object:
        """Return a version marker that changes whenever the input changes."""
        if name == _AS_OF:
            return self.as_of
        if name == "extracted_flags" and not self.warehouse.has(name):
            return self._state("model_calls"), self._state("accounts_pdfs")
        return self.warehouse.latest_version(name) or self.landing.state(name)

    def _only_landed(self, name: str) -> bool:
        return self.landing.has(name) and not self.warehouse.has(name)

    def _forget(self) -> None:
        self._frames, self._pinned = {}, {}


def load_risk_signals(book: TableCatalog, **stand_ins: DataFrame) -> DataFrame:
    """Return the inputs of the risk rules. ``stand_ins`` can override any of the ``SIGNAL_TABLES``."""
    if "company_network_flag" not in stand_ins:
        # Officer turnover and the network rule both read the appointments, so compute them once.
        book.pin("human_posts")
    tables = (
        stand_ins[name] if name in stand_ins else book[name] for name in SIGNAL_TABLES
    )
    return scoring.build_risk_signals(*tables, book.as_of)


def score_companies(
    book: TableCatalog,
    kept: Collection[str] = scoring.BASE_COLUMNS,
    **stand_ins: DataFrame,
) -> DataFrame:
    """Return each company's ``kept`` signal columns, flags and score. ``stand_ins`` can override ``SIGNAL_TABLES``."""
    if "company_live" not in stand_ins:
        stand_ins["company_live"] = book["scoring_profiles"]
    return scoring.risk_score(
        scoring.compute_risk_flags(load_risk_signals(book, **stand_ins), kept=kept)
    )


def load_flattened_table(
    book: TableCatalog, name: str, columns: Collection[str]
) -> DataFrame:
    """Select columns from a flattened table. If it is not materialized, only the required JSON fields are parsed."""
    flatten_fn, source = _FLATTENED_TABLES[name]
    return (
        book[name] if book.is_computed(name) else flatten_fn(book[source], columns)
    ).select(*columns)


_FLATTENED_TABLES = {
    "company_live": (flatten.flatten_profiles, "company_enrichment"),
    "officers": (flatten.flatten_officers, "company_enrichment"),
    "appointment_links": (flatten.flatten_appointments, "officer_appointments"),
}

TABLE_DEFINITIONS: dict[str, Callable[[TableCatalog], DataFrame]] = {
    "companies": lambda book: register.with_overdue_flags(
        register.clean_companies(book["companies_raw"]), book.as_of
    ),
    "company_live": lambda book: flatten.flatten_profiles(book["company_enrichment"]),
    "scoring_profiles": lambda book: load_flattened_table(
        book, "company_live", scoring.PROFILE_SIGNALS
    ),
    "officers": lambda book: flatten.flatten_officers(book["company_enrichment"]),
    "filings": lambda book: flatten.flatten_filings(book["company_enrichment"]),
    "human_posts": lambda book: officers.get_human_appointments(
        load_flattened_table(book, "officers", officers.APPOINTMENT_COLUMNS)
    ),
    "officer_turnover": lambda book: officers.compute_officer_turnover(
        book["human_posts"], book.as_of
    ),
    "latest_accounts": lambda book: documents.latest_accounts(
        book["company_enrichment"]
    ),
    "appointment_links": lambda book: flatten.flatten_appointments(
        book["officer_appointments"]
    ),
    "link_statuses": lambda book: load_flattened_table(
        book, "appointment_links", network.LINK_COLUMNS
    ),
    "director_network_risk": lambda book: network.director_network_risk(
        book["link_statuses"]
    ),
    "officer_portfolios": lambda book: network.aggregate_officer_portfolios(
        book["link_statuses"]
    ),
    "calibration_profile": lambda book: calibration.calibration_profile(
        book["human_posts"], book["officer_portfolios"]
    ),
    "company_network_flag": lambda book: network.company_network_flag(
        book["human_posts"], book["director_network_risk"]
    ),
    "pdf_digests": lambda book: documents.pdf_digests(book["accounts_pdfs"]),
    "extracted_flags": lambda book: extraction.extracted_flags(
        extraction.parse_extraction_replies(book["model_calls"]), book["pdf_digests"]
    ),
    "fact_risk_flag": score_companies,
    "dim_company": lambda book: star.dim_company(
        book["companies"], book["scoring_profiles"]
    ),
    "dim_officer": lambda book: star.dim_officer(
        load_flattened_table(book, "officers", star.PERSON_COLUMNS),
        book["director_network_risk"],
    ),
    "dim_sic": lambda book: star.dim_sic(book["companies"]),
    "fact_filing": lambda book: star.fact_filing(book["filings"]),
}
