"""Till entry processing: decode the voucher, validate the input, build the payment, and approve or reject it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from bookchit.functions.cases import first_matching_case, holds
from bookchit.functions.labels import EXPLORER_URL, format_class_note, build_history_url
from bookchit.functions.numbers import to_micro
from bookchit.operators.balances import payment_cost, with_sender_balance_before
from bookchit.operators.policy import REQUEST_COLUMNS, as_requests, check_policy
from bookchit.operators.rows import union_by_name, with_pushdown_barrier
from bookchit.operators.vouchers import decode_vouchers
from bookchit.workspace import keeps_only_result, materialize

# Rejections that need no balance lookup. The till builds the payment itself, so the other policy rules always pass.
REJECTION_VERDICTS = (
    "bad_voucher",
    "invalid_amount",
    "invalid_class",
    "no_policy",
    "receiver",
    "amount",
    "fee",
)


def validate_till_entries(entries: DataFrame) -> DataFrame:
    """Add the parsed ``amount`` in micro-units and a ``verdict``: invalid_amount, invalid_class or valid."""
    error_cases = {
        "invalid_amount": ~holds(col("amount") > 0),
        "invalid_class": ~holds(col("class_name") != ""),
    }
    with_amount = with_pushdown_barrier(entries, "amount", to_micro(col("amount_text")))
    return with_amount.withColumn("verdict", first_matching_case(error_cases, "valid"))


def parse_till_entries(entries: DataFrame) -> DataFrame:
    """Parse each entry into its requested payment, with any validation error in ``fault``.

    This step is stateless, so it also works on streams. It drops the large payload and does not deduplicate entries.
    """
    fault = when(~col("well_formed"), "bad_voucher").when(
        col("verdict") != "valid", col("verdict")
    )
    return validate_till_entries(decode_vouchers(entries)).select(
        "request_id",
        "entered_at",
        col("addr").alias("sender"),
        col("shop").alias("receiver"),
        "amount",
        "fee",
        format_class_note(col("class_name")).alias("note"),
        fault.alias("fault"),
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the payments for entries that pass validation, including duplicates."""
    return parse_till_entries(entries).filter("fault IS NULL").drop("fault")


def plan_purchases(entries: DataFrame, explorer_url: str = EXPLORER_URL) -> DataFrame:
    """Build deduplicated payment requests for valid entries, with account history URLs. Policies are not checked."""
    history_url = build_history_url(col("sender"), explorer_url).alias("history_link")
    payments = filter_valid_entries(entries).drop("entered_at").distinct()
    return as_requests(payments).select("request_id", *REQUEST_COLUMNS, history_url)


def apply_spending_policy(payments: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Add a ``verdict`` to :func:`parse_till_entries` output: the validation error, first failed rule, or approved."""
    verdict = coalesce("fault", "first_failure", lit("approved")).alias("verdict")
    return check_policy(as_requests(payments), vouchers).select(
        *payments.drop("fault").columns, verdict
    )


@keeps_only_result
def screen_entries(
    entries: DataFrame, vouchers: DataFrame, txns: DataFrame
) -> DataFrame:
    """Deduplicate entries and add the final ``verdict``, plus the prior ``balance`` where the policy check passes."""
    checked = materialize(
        apply_spending_policy(parse_till_entries(entries), vouchers).distinct(),
        "judged-entries",
    )
    allowed = with_sender_balance_before(
        checked.filter("verdict = 'approved'"), txns, "entered_at"
    ).drop("last_id")
    verdict = first_matching_case(
        {"approved": payment_cost() <= col("balance")}, "overspend"
    )
    return union_by_name(
        allowed.withColumn("verdict", verdict), checked.filter("verdict != 'approved'")
    )


def select_approved_payments(screened: DataFrame) -> DataFrame:
    """Return the payment requests to submit for the entries approved by :func:`screen_entries`."""
    return as_requests(screened.filter("verdict = 'approved'")).select(
        "request_id", *REQUEST_COLUMNS
    )


def compute_rejection_rates(entries: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Compute each shop's entry counts by verdict, rejection rate and most frequent rejection reason."""

    def count_column(verdict: str) -> Column:
        return col(f"n_{verdict}")

    checked = apply_spending_policy(parse_till_entries(entries), vouchers)
    counts = (
        checked.select("request_id", col("receiver").alias("shop"), "verdict")
        .distinct()
        .groupBy("shop")
        .agg(
            count("*").alias("entries"),
            *(
                count_if(col("verdict") == name).alias(f"n_{name}")
                for name in ("approved", *REJECTION_VERDICTS)
            ),
        )
    )
    max_count = greatest(lit(1), *map(count_column, REJECTION_VERDICTS))
    return counts.withColumns(
        {
            "refusal_rate": (col("entries") - count_column("approved"))
            / col("entries"),
            "top_reason": first_matching_case(
                {
                    name: count_column(name) == max_count
                    for name in sorted(REJECTION_VERDICTS)
                }
            ),
        }
    )
