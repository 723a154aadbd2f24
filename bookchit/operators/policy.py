"""The spending policy that the ledger enforces on voucher payments, expressed as DataFrame validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    substring_index,
    try_subtract,
    when,
)

from bookchit.functions.cases import first_matching_case, holds
from bookchit.functions.labels import substring_after
from bookchit.operators import ledger
from bookchit.operators.balances import (
    payment_cost,
    with_sender_balance,
    with_sender_balance_before,
)
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.students import (
    current_accounts,
    add_entitlements,
    join_student_accounts,
)
from bookchit.programme import PROBE_AMOUNT, PROBE_NOTE, TRANSFER_FEE
from bookchit.workspace import keeps_only_result, materialize

POLICY_COLUMNS = ("addr", "receivers", "max_amount", "max_fee")
REQUEST_COLUMNS = (
    "voucher_addr",
    "tx_type",
    "sender",
    "receiver",
    "amount",
    "fee",
    "close_to",
    "rekey_to",
    "note",
)
RULE_NAMES = ("type", "sender", "receiver", "amount", "close", "rekey", "fee")

# Rejection category -> (substring that identifies it in the ledger's error message, advice for the cashier).
REJECTION_CATEGORIES = {
    "policy": ("invalid :", "Please double check the amount & receiver"),
    "overspend": ("tried to spend", "Please double check the account balance"),
}


def spending_rules() -> dict[str, Column]:
    """Return the seven rule predicates, in order, for a payment joined to its policy. Null operands yield null."""
    return {
        "type": col("tx_type") == "pay",
        "sender": col("sender") == col("owner"),
        "receiver": array_position("receivers", col("receiver")) > 0,
        "amount": col("amount") <= col("max_amount"),
        "close": col("close_to").isNull(),
        "rekey": col("rekey_to").isNull(),
        "fee": col("fee") <= col("max_fee"),
    }


def attach_policy(requests: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Join the policy on ``voucher_addr``, which may differ from the sender. ``owner`` is null if none matches."""
    policies = vouchers.select(*POLICY_COLUMNS).withColumnRenamed(
        "addr", "voucher_addr"
    )
    joined = lookup(requests, policies.withColumn("_issued", lit(True)), "voucher_addr")
    return joined.withColumn("owner", when(col("_issued"), col("voucher_addr"))).drop(
        "_issued"
    )


def check_policy(requests: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Validate requests against their policy, adding ``ok_<rule>`` per rule, ``approved`` and ``first_failure``.

    The cap applies per payment, so each request is evaluated independently.
    """
    rule_results = {name: holds(rule) for name, rule in spending_rules().items()}
    first_failure = first_matching_case(
        {
            "no_policy": col("owner").isNull(),
            **{name: ~ok for name, ok in rule_results.items()},
        }
    )
    return attach_policy(requests, vouchers).select(
        *requests.columns,
        *(ok.alias(f"ok_{name}") for name, ok in rule_results.items()),
        first_failure.isNull().alias("approved"),
        first_failure.alias("first_failure"),
    )


def as_requests(payments: DataFrame) -> DataFrame:
    """Convert payments to requests that use the sender's own voucher, with null ``close_to`` and ``rekey_to``."""
    null_string = lit(None).cast("string")
    return payments.withColumns(
        {
            "voucher_addr": col("sender"),
            "tx_type": lit("pay"),
            "close_to": null_string,
            "rekey_to": null_string,
        }
    )


def plan_probe_payments(registry: DataFrame, shop: str | None) -> DataFrame:
    """Build a small probe payment from each student's account to ``shop`` to verify that a new voucher works."""
    return filter_not_null(current_accounts(registry), "addr").select(
        col("id_minore").alias("stud_id"),
        col("addr").alias("sender"),
        lit(shop).cast("string").alias("receiver"),
        lit(PROBE_AMOUNT).cast("bigint").alias("amount"),
        lit(TRANSFER_FEE).cast("bigint").alias("fee"),
        lit(PROBE_NOTE).alias("note"),
    )


def simulate_payments(
    payments: DataFrame, vouchers: DataFrame, txns: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to each payment independently, checking its policy and then the sender's current balance."""
    balance_verdict = when(payment_cost() <= col("balance"), "approved").otherwise(
        "overspend"
    )
    checked = with_sender_balance(check_policy(as_requests(payments), vouchers), txns)
    return checked.select(
        *payments.columns, coalesce("first_failure", balance_verdict).alias("verdict")
    )


def _rejection_category() -> Column:
    message = col("error_message")
    return first_matching_case(
        {
            name: message.contains(marker)
            for name, (marker, _) in REJECTION_CATEGORIES.items()
        },
        "other",
    )


def classify_rejections(requests: DataFrame) -> DataFrame:
    """Return distinct rejected requests with ``category``, ``detail`` and ``advice`` derived from the error message."""
    message = col("error_message")
    detail = coalesce(
        *(
            substring_after(message, marker)
            for marker, _ in REJECTION_CATEGORIES.values()
        )
    )
    advice = coalesce(
        *(
            when(message.contains(marker), text)
            for marker, text in REJECTION_CATEGORIES.values()
        )
    )
    rejected = filter_not_null(requests, "error_message")
    classified = rejected.withColumns(
        {"category": _rejection_category(), "detail": detail, "advice": advice}
    )
    return classified.select("request_id", "category", "detail", "advice").distinct()


@keeps_only_result
def audit_overspend_refusals(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the sender's balance at submission for each overspend rejection, and whether it was insufficient."""
    rejected = requests.filter(_rejection_category() == "overspend")
    rejected = rejected.select(
        "request_id", "sender", "submitted_at", payment_cost().alias("cost")
    ).distinct()
    shortfall = try_subtract("cost", "balance")
    return with_sender_balance_before(
        materialize(rejected, "refused-requests"), txns, "submitted_at"
    ).select(
        "request_id",
        "sender",
        "balance",
        "last_id",
        shortfall.alias("shortfall"),
        (shortfall > 0).alias("borne_out"),
    )


def find_unauthorised_transactions(txns: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Find confirmed voucher transactions that violate the policy and so were signed with the account's own key.

    The ledger export has no close or rekey fields, and a null amount or receiver is not a violation.
    """
    rules = spending_rules()
    violated_rules = concat_ws(
        ",",
        *(when(~rules[name], name) for name in ("type", "receiver", "amount", "fee")),
    )
    txns_with_policy = attach_policy(
        ledger.flatten_payment(txns).withColumn("voucher_addr", col("sender")), vouchers
    )
    violations = (
        filter_not_null(txns_with_policy, "owner")
        .withColumn("broken_rules", violated_rules)
        .filter("broken_rules != ''")
    )
    first_failure = substring_index("broken_rules", ",", 1).alias("first_failure")
    return ledger.each_once(
        violations, "sender", "round_time", first_failure, "broken_rules"
    )


def find_cap_mismatches(
    roster: DataFrame, tariffs: DataFrame, registry: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Find students whose current voucher cap differs from their grade's entitlement, using a null-safe comparison."""
    caps = vouchers.select("addr", col("max_amount").alias("cap"))
    students = lookup(
        add_entitlements(join_student_accounts(roster, registry), tariffs), caps, "addr"
    )
    cap = col("cap")
    entitlement = col("entitlement")
    finding = first_matching_case(
        {
            "no_voucher": cap.isNull(),
            "no_entitlement": entitlement.isNull(),
            "cap_too_high": cap > entitlement,
        },
        "cap_too_low",
    )
    mismatches = students.filter(~cap.eqNullSafe(entitlement)).select(
        "id_minore", "classe", "addr", entitlement, cap
    )
    return mismatches.withColumns({"difference": cap - entitlement, "finding": finding})
