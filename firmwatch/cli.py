"""Command-line interface: ``python -m firmwatch <command> --landing <folder> --warehouse <folder>``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from firmwatch.operators.register_files import COMMON_NULL_TOKENS, TRIAL_ROW_LIMIT
from firmwatch.operators.reports import build_watchlist
from firmwatch.operators.search import search_accounts
from firmwatch.plans import (
    assess,
    build,
    ingest,
    pending,
    publish,
    purge,
    reading,
    refresh,
    rotation,
)
from firmwatch.plans.book import TableCatalog
from firmwatch.session import build_session
from firmwatch.sources.exports import ExportStore
from firmwatch.streaming import enrichment, tracking, usage
from firmwatch.streaming.runner import TriggerConfig

DEFAULT_SHOW_LIMIT = 20

STREAMS = {
    "enrichment": enrichment.maintain_enrichment,
    "scores": enrichment.maintain_scores,
    "history-progress": tracking.track_history_progress,
    "status-changes": tracking.track_status_changes,
    "api-rate": usage.monitor_api_rate,
    "inference-spend": usage.monitor_inference_spend,
}


def run_refresh(
    book: TableCatalog, exports: ExportStore, salt: str, download: str | None = None
) -> None:
    """Run every job, from the register download to the exports, and show the top of the watchlist."""
    watchlist_df = refresh.refresh_warehouse(book, exports, salt, download)
    watchlist_df.orderBy("position").show(DEFAULT_SHOW_LIMIT, truncate=False)
    refresh.summarize_run(book).show(100, truncate=False)


def run_recalibration(book: TableCatalog) -> None:
    """Compare versions of the network rule and show outlier officers (read-only)."""
    for report_df in assess.recalibrate_network(book):
        report_df.show(truncate=False)


def run_evaluation(book: TableCatalog) -> bool:
    """Evaluate extracted flags against manual labels; fail if the pooled metrics miss a quality threshold."""
    passed = assess.evaluate_extraction(book)
    show_table(book, "extraction_metrics")
    return passed


def run_reconciliation(book: TableCatalog, exports: ExportStore) -> bool:
    """Reconcile control counts between the exported files and the warehouse; fail on any mismatch."""
    counts = publish.reconcile(book, exports).collect()
    for row in counts:
        print(
            f"{row.measure}: {row.source_count} in the warehouse, {row.export_count} exported"
        )
    return all(row.matches for row in counts)


def run_stream(
    book: TableCatalog,
    stream: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job until it has caught up or, with --every, until it is stopped."""
    STREAMS[stream](book, TriggerConfig(every, files_per_batch)).awaitTermination()


def run_operator(
    book: TableCatalog,
    operator: Callable[..., DataFrame],
    tables: list[str],
    output: str | None = None,
) -> None:
    """Apply an operator to the named tables, and show the result or write it to a new Parquet directory."""
    as_of_kwargs = (
        {"as_of": book.as_of}
        if "as_of" in inspect.signature(operator).parameters
        else {}
    )
    result_df = operator(*(book[name] for name in tables), **as_of_kwargs)
    if output is None:
        result_df.show(DEFAULT_SHOW_LIMIT)
    else:
        result_df.write.parquet(output)


def show_register_profile(
    book: TableCatalog,
    download: str | None = None,
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> None:
    """Show column profiles for the new download and the stored register, including null token matches."""
    ingest.profile_register(book, download, null_tokens).orderBy(
        "column_name", "snapshot"
    ).show(100, truncate=40)


def show_watchlist(book: TableCatalog, limit: int = DEFAULT_SHOW_LIMIT) -> None:
    """Show the highest-risk companies."""
    build_watchlist(publish.build_company_report(book), limit).orderBy("position").show(
        limit, truncate=False
    )


def show_matches(
    book: TableCatalog, question: str, limit: int = DEFAULT_SHOW_LIMIT
) -> None:
    """Show the stored accounts that best match a search query."""
    search_accounts(book["accounts_documents"], [question], limit).orderBy(
        "position"
    ).show(limit, truncate=False)


def show_table(book: TableCatalog, table: str, limit: int = DEFAULT_SHOW_LIMIT) -> None:
    """Preview rows from a table or report."""
    book[table].show(limit, truncate=60)


def show_superseded(book: TableCatalog, exports: ExportStore | None = None) -> None:
    """List the directories of superseded table versions and releases."""
    for path in book.warehouse.superseded() + (exports.superseded() if exports else []):
        print(path)


# Each command's options come from its function's parameters. A return value of False signals a failed check.
COMMANDS: dict[str, Callable[..., object]] = {
    "refresh": run_refresh,
    "load-register": ingest.load_register,
    "profile-register": show_register_profile,
    "draw-sample": ingest.draw_sample,
    "rotate-sample": rotation.rotate_sample,
    "work-lists": pending.write_work_lists,
    "enrich-companies": ingest.enrich_companies,
    "merge-enrichment": ingest.merge_enrichment,
    "store-histories": ingest.store_histories,
    "store-text": ingest.store_accounts_text,
    "store-pdfs": ingest.store_accounts_pdfs,
    "import-pdfs": ingest.import_accounts_pdfs,
    "ask-model": reading.ask_model,
    "extract-flags": reading.extract_flags,
    "reread-accounts": reading.reread_accounts,
    "build-silver": build.build_silver,
    "build-network": build.build_network_risk,
    "build-fact": build.build_risk_fact,
    "build-star": build.build_star_schema,
    "export": publish.export_reports,
    "dashboard": publish.refresh_dashboard,
    "reconcile": run_reconciliation,
    "recalibrate": run_recalibration,
    "evaluate": run_evaluation,
    "train-warnings": assess.train_warning_classifier,
    "train-kinds": assess.train_kind_classifier,
    "classify": assess.classify_accounts,
    "train-insolvency": assess.train_insolvency_model,
    "purge": purge.purge_stale_rows,
    "stream": run_stream,
    "apply": run_operator,
    "watchlist": show_watchlist,
    "search": show_matches,
    "show": show_table,
    "superseded": show_superseded,
}


def _read_salt_file(path: str) -> str:
    """Read the salt from a file, since command-line arguments leak into process lists and cluster logs."""
    return Path(path).read_text(encoding="utf-8").strip()


# Maps each parameter name to its command-line flag and argparse settings.
_OPTIONS: dict[str, tuple[str, dict]] = {
    "download": (
        "--download",
        {"help": "folder with the register's CSV files (default: the landed lines)"},
    ),
    "rows_per_file": (
        "--trial",
        {
            "action": "store_const",
            "const": TRIAL_ROW_LIMIT,
            "help": f"load only {TRIAL_ROW_LIMIT} rows per file",
        },
    ),
    "null_tokens": (
        "--null-tokens",
        {"nargs": "*", "help": "values that stand for a missing one, such as NA"},
    ),
    "seed": ("--seed", {"help": "text that fixes the draw"}),
    "size": ("--size", {"type": int, "help": "companies to draw"}),
    "limit": ("--limit", {"type": int, "help": "take at most this many"}),
    "company": ("--company", {"help": "take only this company number"}),
    "folder": ("--folder", {"help": "folder of files named <company number>.pdf"}),
    "model": (
        "--model",
        {
            "type": pkgutil.resolve_name,
            "help": "a DocumentModel, as package.module:NAME",
        },
    ),
    "commits": (
        "--commits",
        {"type": int, "help": "store the answers in this many slices"},
    ),
    "tasks": ("--tasks", {"type": int, "help": "make at most this many calls at once"}),
    "retry_failed": (
        "--retry-failed",
        {"action": "store_true", "help": "ask again where the model failed"},
    ),
    "refresh": (
        "--refresh",
        {"action": "store_true", "help": "read every PDF again, as for a new prompt"},
    ),
    "model_name": (
        "--model-name",
        {"help": "use this model's stored answers instead of the call log"},
    ),
    "exports": ("--exports", {"help": "folder of the CSV releases"}),
    "salt": (
        "--salt-file",
        {
            "type": _read_salt_file,
            "metavar": "FILE",
            "help": "file holding the secret alias salt",
        },
    ),
    "stream": ("--name", {"choices": STREAMS}),
    "every": ("--every", {"help": "keep polling at this interval, such as '1 minute'"}),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "take at most this many files at a time"},
    ),
    "operator": (
        "--operator",
        {"type": pkgutil.resolve_name, "help": "a function, as package.module:name"},
    ),
    "tables": (
        "--tables",
        {"nargs": "+", "help": "the operator's input tables, in order"},
    ),
    "output": ("--output", {"help": "new folder for the result"}),
    "question": ("--question", {"help": "the words to look for"}),
    "table": ("--table", {"help": "the table's name"}),
}


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--landing", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    common_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd (default: today)",
    )

    parser = argparse.ArgumentParser(
        prog="firmwatch", description="Explainable company-risk screening on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag, arg_kwargs = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **arg_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmwatch").setLevel(logging.INFO)
    spark = build_session()
    job = COMMANDS[options.pop("command")]
    catalog = TableCatalog(
        spark, options.pop("landing"), options.pop("warehouse"), options.pop("as_of")
    )
    if "exports" in options:
        options["exports"] = ExportStore(spark, options["exports"])
    result = job(catalog, **options)
    if isinstance(result, str):
        print(result)
    elif isinstance(result, DataFrame):
        result.show(DEFAULT_SHOW_LIMIT)
    return 1 if result is False else 0
