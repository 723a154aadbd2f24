"""Issuance jobs for accounts, policies and master account transfers. Payments are planned, never signed or submitted."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from bookchit.filesystem import is_under_directory
from bookchit.functions.labels import DEFAULT_POLICY_TEMPLATE, receivers_fit_template
from bookchit.operators import funding, issuance, policy, replacement, students
from bookchit.programme import COUNCIL, MASTER, SHOPS_PER_POLICY
from bookchit.schemas import TABLE_SCHEMAS
from bookchit.sources import readers, writers
from bookchit.sources.store import BatchLog
from bookchit.sources.tables import (
    PURCHASE_TABLES,
    read_table,
    load_table,
    table_path,
    load_tables,
)
from bookchit.workspace import (
    checkpoint,
    keeps_only_result,
    new_folder_path,
    scratch_scope,
)


@dataclass(frozen=True)
class IssuanceInputs:
    """Input paths for an issuance run. See :mod:`bookchit.sources.readers` for the formats."""

    roster: str
    tariffs: str
    pool: str
    shops: str

    @classmethod
    def in_folder(cls, data_dir: str) -> IssuanceInputs:
        """Resolve the input table paths under ``data_dir``."""
        return cls(
            *(
                table_path(data_dir, name)
                for name in ("roster", "tariffs", "address_pool", "shops")
            )
        )


def run_issuance(
    spark: SparkSession,
    inputs: IssuanceInputs,
    output: str,
    master: str = MASTER,
    template: str = DEFAULT_POLICY_TEMPLATE,
) -> DataFrame:
    """Write both registries, the policy texts and the transfer plan to ``output``; return each student's terms.

    Address assignment depends only on input row order, so rerunning after a failure produces the same assignment
    and overwrites any partial output. If the address pool is too small, the run fails before writing any results.
    Entitled students whose policy cannot be rendered because there are too few shops are written to ``unfit_students``.
    """
    shops = readers.scan_shops(spark, inputs.shops)
    accounts = issuance.issue_new_accounts(
        readers.scan_roster(spark, inputs.roster),
        readers.scan_tariffs(spark, inputs.tariffs),
        readers.scan_address_pool(spark, inputs.pool),
    )
    terms = checkpoint(
        issuance.build_policies(accounts, issuance.get_first_shop_addresses(shops))
    )
    writers.write_student_registry(terms.orderBy("student_no"), output, "id_minore")
    writers.write_shop_registry(shops, output)
    entitled = terms.filter("entitlement IS NOT NULL")
    writers.write_table(
        issuance.render_policy_texts(entitled, template), output, "policies"
    )
    unrenderable = entitled.filter(~receivers_fit_template(col("receivers"))).select(
        "id_minore", "addr"
    )
    writers.write_table(unrenderable, output, "unfit_students")
    writers.write_table(
        funding.build_transfer_plan(terms, shops, master), output, "transfers"
    )
    return terms.select(
        "id_minore",
        "student_no",
        "classe",
        "addr",
        "entitlement",
        *_receiver_columns(),
        "max_fee",
        "funding_amount",
    )


def _receiver_columns() -> list[Column]:
    return [
        get("receivers", index).alias(f"receiver{index + 1}")
        for index in range(SHOPS_PER_POLICY)
    ]


def voucher_issuance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    master: str = MASTER,
    template: str = DEFAULT_POLICY_TEMPLATE,
) -> DataFrame:
    """Run the issuance pipeline and return each student's address, entitlement, policy and funding."""
    output = output or new_folder_path(spark, "issuance")
    return run_issuance(
        spark, IssuanceInputs.in_folder(data_dir), output, master, template
    )


@scratch_scope()
def issuance_transfer_plan(
    spark: SparkSession, data_dir: str, output: str | None = None, master: str = MASTER
) -> DataFrame:
    """Write the transfer plan for a new issuance: a reserve for each shop and funding for each entitled student."""
    output = output or new_folder_path(spark, "transfer-plan")
    accounts = issuance.issue_new_accounts(
        *load_tables(spark, data_dir, "roster", "tariffs", "address_pool")
    )
    plan = funding.build_transfer_plan(
        accounts, load_table(spark, data_dir, "shops"), master
    )
    return writers.write_table(plan, output, "transfers")


def open_registry_log(spark: SparkSession, folder: str) -> BatchLog:
    """Open the account registry log that :func:`late_enrolment_issuance` maintains in ``folder``."""
    return BatchLog(spark, f"{folder}/registry", TABLE_SCHEMAS["student_accounts"])


def late_enrolment_issuance(
    spark: SparkSession, data_dir: str, output: str | None = None, master: str = MASTER
) -> DataFrame:
    """Issue accounts to enrolled students without one and merge them into the stored registry.

    The first run copies the registry from ``data_dir`` to ``output``. That copy becomes the source of truth and is
    append-only, with later rows superseding earlier ones. Each run writes its funding transfers first, then appends
    its registry rows atomically. Retrying an interrupted run therefore gives the same result, and rerunning a
    completed one issues nothing.
    """
    output = output or new_folder_path(spark, "late-enrolment")
    roster, initial_registry, pool, tariffs = load_tables(
        spark, data_dir, "roster", "student_accounts", "address_pool", "tariffs"
    )
    registry_log = open_registry_log(spark, output)
    batch_id = len(registry_log.batches())
    registry = registry_log.read() if batch_id else initial_registry
    registered = registry.select(
        col("stud_id").alias("id_minore"), lit("updated").alias("outcome")
    ).distinct()
    issued = issuance.issue_late_accounts(roster, registry, pool, tariffs).join(
        registered, "id_minore", "left"
    )
    issued = checkpoint(issued.fillna({"outcome": "inserted"}))
    if not batch_id or not issued.isEmpty():
        writers.write_table(
            funding.plan_student_funding(issued, master),
            output,
            f"transfers_of_run_{batch_id}",
        )
        max_line_no = registry.agg(F.max("line_no")).first()[0] or 0
        new_rows = issued.select(
            col("student_no") + max_line_no, "id_minore", "addr"
        ).toDF(*registry_log.columns)
        registry_log.append(
            new_rows if batch_id else initial_registry.unionByName(new_rows), batch_id
        )
    return issued.select(
        "id_minore", "addr", "classe", "entitlement", "funding_amount", "outcome"
    )


@dataclass(frozen=True)
class ReplacementInputs:
    """Input paths for a voucher replacement run. See :mod:`bookchit.sources.readers` for the formats."""

    vouchers: str
    shops: str
    ledger: str
    registry: str
    pool: str

    @classmethod
    def in_folder(cls, data_dir: str) -> ReplacementInputs:
        """Resolve the input table paths under ``data_dir``."""
        table_names = (
            "issued_vouchers",
            "shops",
            "ledger_txns",
            "student_accounts",
            "address_pool",
        )
        return cls(*(table_path(data_dir, name) for name in table_names))


@keeps_only_result
def run_voucher_replacement(
    spark: SparkSession,
    inputs: ReplacementInputs,
    leaving: Collection[str],
    output: str,
    master: str = MASTER,
    template: str = DEFAULT_POLICY_TEMPLATE,
) -> DataFrame:
    """Reissue vouchers that reference a ``leaving`` or unlisted shop, carrying over their unspent value.

    Writes the new ``policies``, their funding ``transfers``, the ``replaced_addresses`` to recall funds from,
    and finally the new ``student_registry``. If the address pool is too small, the run fails before these writes.
    Address assignment is deterministic, so a retry reproduces it. Rerunning on the new registry finds nothing to
    replace and leaves that registry's folder unchanged.
    """
    issued = read_table(spark, "issued_vouchers", inputs.vouchers)
    shops = readers.scan_shops(spark, inputs.shops)
    txns = readers.scan_transactions(spark, inputs.ledger)
    pool = readers.scan_address_pool(spark, inputs.pool)
    registry = readers.scan_student_accounts(spark, inputs.registry)
    to_replace = replacement.find_vouchers_to_replace(
        issued, shops, txns, registry, leaving
    )
    assigned = checkpoint(
        replacement.assign_new_addresses(to_replace, pool, registry, issued)
    )
    replaced = assigned.select(
        "old_addr",
        "new_addr",
        "students",
        "cap",
        *_receiver_columns(),
        "funding_amount",
    )
    if is_under_directory(spark, inputs.registry, f"{output}/student_registry.csv"):
        if replaced.isEmpty():
            return replaced
        raise issuance.IssuanceError(
            f"{output} holds the registry that this run reads; choose another output folder"
        )
    accounts = assigned.selectExpr(
        "new_addr AS addr",
        "receivers",
        "cap AS max_amount",
        "cap AS entitlement",
        "bigint(NULL) AS id_minore",
    )
    policy_texts = writers.write_table(
        issuance.render_policy_texts(accounts, template), output, "policies"
    )
    writers.write_table(
        policy_texts.filter("policy_text IS NULL").select("addr"),
        output,
        "unfit_vouchers",
    )
    writers.write_table(
        funding.plan_student_funding(accounts, master), output, "transfers"
    )
    writers.write_table(replaced, output, "replaced_addresses")
    writers.write_student_registry(
        replacement.update_registry_addresses(registry, assigned).orderBy("line_no"),
        output,
    )
    return replaced


def voucher_replacement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    leaving: Collection[str] | None = None,
    master: str = MASTER,
    template: str = DEFAULT_POLICY_TEMPLATE,
) -> DataFrame:
    """Reissue vouchers that reference a ``leaving`` shop (default: the first listed shop) at new addresses."""
    if leaving is None:
        leaving = [
            shop
            for shop in issuance.get_first_shop_addresses(
                load_table(spark, data_dir, "shops"), 1
            )
            if shop is not None
        ]
    output = output or new_folder_path(spark, "replacement")
    return run_voucher_replacement(
        spark, ReplacementInputs.in_folder(data_dir), leaving, output, master, template
    )


def entitlement_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student count (the number of accounts needed) and voucher cost by school and grade."""
    return students.compute_budget_by_class(
        *load_tables(spark, data_dir, "roster", "tariffs")
    )


def funding_requirement(
    spark: SparkSession, data_dir: str, master: str = MASTER
) -> DataFrame:
    """Check whether the master account balance and the address pool are sufficient for a planned issuance."""
    return funding.estimate_issuance_cost(
        *load_tables(
            spark, data_dir, "roster", "tariffs", "shops", "address_pool", "ledger_txns"
        ),
        master,
    )


@scratch_scope()
def funding_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, master: str = MASTER
) -> DataFrame:
    """Write an interrupted funding run's outstanding transfers, showing which the master account can cover."""
    output = output or new_folder_path(spark, "funding-resume")
    remaining = funding.plan_remaining_transfers(
        *load_tables(spark, data_dir, "issued_vouchers", "shops", "ledger_txns"), master
    )
    return writers.write_table(
        remaining.orderBy("transfer_no"), output, "remaining_transfers"
    )


def funding_reconciliation(
    spark: SparkSession, data_dir: str, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Reconcile planned and actual funding per voucher account after an issuance, and flag unexpected recipients."""
    return funding.reconcile_funding(
        *load_tables(spark, data_dir, "issued_vouchers", "shops", "ledger_txns"),
        master,
        council,
    )


def run_funds_recall(
    spark: SparkSession,
    ledger: str,
    vouchers: str,
    shops: str,
    output: str,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Read the tables at the given paths and write the transfers that recall unspent voucher funds to ``output``."""
    txns = readers.scan_transactions(spark, ledger)
    issued = read_table(spark, "issued_vouchers", vouchers)
    recalls = funding.plan_recalls(
        txns, issued, readers.scan_shops(spark, shops), master, council
    )
    return writers.write_table(recalls, output, "recall_transfers")


def unspent_funds_recall(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Write the end-of-season transfers that return unspent voucher funds to the master account."""
    paths = (
        table_path(data_dir, name)
        for name in ("ledger_txns", "issued_vouchers", "shops")
    )
    return run_funds_recall(
        spark, *paths, output or new_folder_path(spark, "recall"), master, council
    )


def probe_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify an issuance by simulating a small test payment from each student's account to the first shop."""
    txns, shops, vouchers, registry = load_tables(
        spark, data_dir, *PURCHASE_TABLES, "student_accounts"
    )
    probes = policy.plan_probe_payments(
        registry, issuance.get_first_shop_addresses(shops, 1)[0]
    )
    return policy.simulate_payments(probes, vouchers, txns)


def policy_text_render(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = DEFAULT_POLICY_TEMPLATE,
) -> DataFrame:
    """Render and write each issued voucher's policy text, and list the vouchers whose policy cannot be rendered."""
    output = output or new_folder_path(spark, "policy-texts")
    rendered = issuance.render_policy_texts(
        load_table(spark, data_dir, "issued_vouchers"), template
    )
    policy_texts = writers.write_table(rendered, output, "policies")
    writers.write_table(
        policy_texts.filter("policy_text IS NULL").select("addr"),
        output,
        "unfit_vouchers",
    )
    return policy_texts


def run_policy_file_load(
    spark: SparkSession, policy_folder: str, output: str
) -> DataFrame:
    """Load a folder of per-student policy files into a single table in ``output``."""
    return writers.write_table(
        readers.scan_policy_texts(spark, policy_folder, output), output, "policies"
    )
