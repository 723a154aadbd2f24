"""Command-line interface: ``python -m bookchit <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from bookchit.catalog import get_jobs
from bookchit.operators.issuance import IssuanceError, require_enough_shops
from bookchit.plans import intake, issuance, payments, predictions, reporting, vouchers
from bookchit.programme import COUNCIL, MASTER, Period, parse_calendar_date
from bookchit.session import build_session
from bookchit.sources import readers, writers
from bookchit.workspace import scratch_scope


def _parse_date(text: str) -> date:
    try:
        return parse_calendar_date(text) if "/" in text else date.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "period": {
        "nargs": 2,
        "type": _parse_date,
        "metavar": ("START", "END"),
        "help": "M/D/YY or YYYY-MM-DD; END is excluded",
    },
    "day": {"type": _parse_date, "help": "the day on which a prediction is made"},
    "template": {"metavar": "PATH", "help": "policy template file"},
    "leaving": {
        "nargs": "+",
        "metavar": "ADDRESS",
        "help": "the shops that leave the programme",
    },
    "master": {"metavar": "ADDRESS", "help": "the account that funds the vouchers"},
    "council": {"metavar": "ADDRESS", "help": "the council's own account"},
}


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the voucher list, accounting summary and per-shop extracts for a period."""
    inputs = reporting.ReportInputs(args.ledger, args.shops, args.registry, args.roster)
    options = args.council, args.time_zone, not args.forms_only, args.set_aside
    reporting.run_redemption_reports(
        spark, inputs, Period(*args.period), args.output, *options
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reversals and new postings that correct a delivered report for late-arriving pages and roster uploads."""
    inputs = reporting.ReportInputs(args.ledger, args.shops, args.registry, args.roster)
    period = Period(*args.period)
    reporting.run_report_corrections(
        spark, inputs, args.pages, args.uploads, period, args.output, args.council
    )


def _issue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign accounts and write the registries, the policies and the transfer plan."""
    inputs = issuance.IssuanceInputs(args.roster, args.tariffs, args.pool, args.shops)
    require_enough_shops(readers.scan_shops(spark, args.shops))
    issuance.run_issuance(
        spark,
        inputs,
        args.output,
        args.master,
        readers.read_policy_template(spark, args.template),
    )


def _replace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reissue vouchers that reference a departing shop, and write their policies, funding and the new registry."""
    inputs = issuance.ReplacementInputs(
        args.vouchers, args.shops, args.ledger, args.registry, args.pool
    )
    template = readers.read_policy_template(spark, args.template)
    issuance.run_voucher_replacement(
        spark, inputs, args.leaving, args.output, args.master, template
    )


def _recall(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the transfers that return unspent voucher funds to the master account."""
    issuance.run_funds_recall(
        spark,
        args.ledger,
        args.vouchers,
        args.shops,
        args.output,
        args.master,
        args.council,
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify a directory of scanned voucher text against the issued vouchers, and write the mismatched lines."""
    vouchers.run_scan_verification(spark, args.folder, args.vouchers, args.output)


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate till entries and write the approved payments and rejected entries."""
    payments.run_purchase_screening(
        spark, args.entries, args.vouchers, args.ledger, args.output
    )


def _load_policies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory of policy files into one table."""
    issuance.run_policy_file_load(spark, args.folder, args.output)


def _load_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a directory tree of saved ledger pages into a stored ledger, and report each file's status."""
    intake.run_page_intake(spark, args.folder, args.output)


def _load_scans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory tree of till logs into one table of codes, and report each file's status."""
    intake.run_till_intake(spark, args.folder, args.output)


def _load_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild payments from a delivered voucher list and summary, and report mismatches and duplicate billing."""
    intake.run_report_import(
        spark, args.list, args.summary, args.output, args.time_zone
    )


def _recover_terms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the owner, shops and cap from policy texts, and list the policies that do not match the template."""
    intake.run_terms_recovery(
        spark,
        args.texts,
        args.output,
        readers.read_policy_template(spark, args.template),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score vouchers with a saved fraud model."""
    scores = predictions.run_fraud_scoring(
        spark, args.data, args.model, args.master, args.council
    )
    writers.write_table(scores, args.output, "fraud_scores")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job on a data directory and write its result to result.parquet, alongside its other output files."""
    options = _get_job_options(args)
    if "period" in options:
        options["period"] = Period(*args.period)
    if "template" in options:
        options["template"] = readers.read_policy_template(spark, args.template)
    if _job_accepts_option(args.job, "output"):
        options["output"] = args.output
    writers.write_table(
        get_jobs()[args.job](spark, args.data, **options), args.output, "result"
    )


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in _OPTIONS
        if getattr(args, name) is not None
    }


def _job_accepts_option(job_name: str, option: str) -> bool:
    return option in inspect.signature(get_jobs()[job_name]).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bookchit", description="Spark jobs for a school-book voucher programme."
    )
    parser.add_argument(
        "--spark-master",
        metavar="URL",
        help="such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the jobs that 'run' knows.")

    def add_command(
        name: str, action: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for path_option in (*path_options, "output"):
            sub.add_argument(f"--{path_option}", required=True, metavar="PATH")
        return sub

    report = add_command("report", _report, "ledger", "shops", "registry", "roster")
    report.add_argument("--period", required=True, **_OPTIONS["period"])
    report.add_argument("--council", default=COUNCIL, **_OPTIONS["council"])
    report.add_argument(
        "--time-zone", default="UTC", help="zone in which times are written"
    )
    report.add_argument(
        "--forms-only", action="store_true", help="write no shop extracts"
    )
    report.add_argument(
        "--set-aside",
        action="store_true",
        help="list damaged ledger pages instead of stopping",
    )
    correct = add_command(
        "correct", _correct, "ledger", "shops", "registry", "roster", "pages", "uploads"
    )
    correct.add_argument("--period", required=True, **_OPTIONS["period"])
    correct.add_argument("--council", default=COUNCIL, **_OPTIONS["council"])
    issue = add_command(
        "issue", _issue, "roster", "tariffs", "pool", "shops", "template"
    )
    issue.add_argument("--master", default=MASTER, **_OPTIONS["master"])
    replace = add_command(
        "replace",
        _replace,
        "vouchers",
        "shops",
        "ledger",
        "registry",
        "pool",
        "template",
    )
    replace.add_argument("--leaving", required=True, **_OPTIONS["leaving"])
    replace.add_argument("--master", default=MASTER, **_OPTIONS["master"])
    add_command("verify", _verify, "folder", "vouchers")
    add_command("screen", _screen, "entries", "vouchers", "ledger")
    add_command("load-policies", _load_policies, "folder")
    add_command("load-pages", _load_pages, "folder")
    add_command("load-scans", _load_scans, "folder")
    load_reports = add_command("load-reports", _load_reports, "list", "summary")
    load_reports.add_argument(
        "--time-zone", default="UTC", help="zone in which the times were written"
    )
    add_command("recover-terms", _recover_terms, "texts", "template")
    for sub in add_command(
        "recall", _recall, "ledger", "vouchers", "shops"
    ), add_command("score", _score, "data", "model"):
        sub.add_argument("--master", default=MASTER, **_OPTIONS["master"])
        sub.add_argument("--council", default=COUNCIL, **_OPTIONS["council"])
    run = add_command("run", _run, "data")
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    for name, option in _OPTIONS.items():
        run.add_argument(f"--{name}", **option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and delete its intermediate tables when it ends."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        for option in _get_job_options(args):
            if not _job_accepts_option(args.job, option):
                parser.error(f"{args.job} takes no --{option}")
    spark = SparkSession.getActiveSession() or build_session(args.spark_master)
    try:
        with scratch_scope():
            args.action(spark, args)
    except IssuanceError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
