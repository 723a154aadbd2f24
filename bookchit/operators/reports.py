"""Council reports of payments by shop and student."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from bookchit.functions.cases import first_matching_case
from bookchit.functions.numbers import zero_if_null, sum_or_zero, sum_where
from bookchit.functions.times import (
    format_ctime,
    parse_calendar_date,
    utc_day,
    is_in_period,
)
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.operators.ordered import with_row_number, reduce_duplicate_skew
from bookchit.operators.rows import make_struct, union_by_name
from bookchit.operators.students import (
    ENROLMENT_COLUMNS,
    resolve_account_owners,
    current_accounts,
)
from bookchit.programme import COUNCIL, Period
from bookchit.schemas import (
    ACCOUNTING_SUMMARY_COLUMNS,
    EXTRACT_COLUMNS,
    VOUCHER_LIST_COLUMNS,
)
from bookchit.workspace import checkpoint_and_measure, keeps_only_result, materialize

# Enrolment status of an address, from weakest to strongest student match. Null for addresses not in the registry.
_STALE, _NOT_ENROLLED, _ENROLLED = 1, 2, 3


def shop_payment_rows(
    txns: DataFrame, shops: DataFrame, council: str = COUNCIL
) -> DataFrame:
    """Return one row per payment and participating ``shop``, excluding council-sent payments. Keeps duplicates."""
    return ledger.expand_by_shop(
        ledger.exclude_council(ledger.filter_payments(txns), council), shops
    )


def shop_payments(
    txns: DataFrame,
    shops: DataFrame,
    period: Period,
    council: str = COUNCIL,
    by_shop: bool = False,
) -> DataFrame:
    """Return each shop's deduplicated payments for a period. A payment between two shops appears under both.

    With ``by_shop``, the result is sorted by shop and checkpointed so extracts can be written without a shuffle.
    """
    payments = shop_payment_rows(ledger.filter_by_period(txns, period), shops, council)
    deduplicate = _deduplicate_by_shop if by_shop else ledger.each_once
    return deduplicate(payments, "shop", "sender", "amount", "receiver", "round_time")


@keeps_only_result
def _deduplicate_by_shop(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate and sort payments by shop, sender and id in a single shuffle.

    Range partitioning co-locates duplicates, keeps small shops together and splits large ones across partitions.
    Each sender's payments end up adjacent, so they compress well in the downstream join to students.
    """
    sort_keys = ["shop", "sender", "id"]
    # Checkpoint so that sampling the range boundaries does not scan the ledger a second time.
    rows, stats = checkpoint_and_measure(rows.select("id", *columns), rows=count("*"))
    return ledger.each_once(
        reduce_duplicate_skew(rows, stats["rows"]).repartitionByRange(*sort_keys),
        *columns,
        sort_by=sort_keys,
    )


def format_shop_extracts(payments: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Select the shop extract columns, formatting the payment time as a human-readable date."""
    return payments.withColumn(
        "date", format_ctime(col("round_time"), time_zone)
    ).select("shop", *EXTRACT_COLUMNS)


def roster_by_account(registry: DataFrame, roster: DataFrame) -> DataFrame:
    """Join each roster record to the student's current address, aliased as ``sender``."""
    roster_records = roster.select(
        col("line_no").alias("roster_line"), "id_minore", *ENROLMENT_COLUMNS
    )
    return lookup(
        roster_records,
        current_accounts(registry).withColumnRenamed("addr", "sender"),
        "id_minore",
        "inner",
    )


def attach_students(payments: DataFrame, roster_accounts: DataFrame) -> DataFrame:
    """Build redemptions by inner-joining payments to the output of :func:`roster_by_account` on ``sender``.

    Payments from unknown senders are dropped; duplicate roster records and shared addresses cause join fan-out.
    """
    return lookup(payments, roster_accounts, "sender", "inner")


def fill_transaction_fields(
    redemptions: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Map each payment's id, formatted time, amount and receiver to the column names on the council's forms."""
    return redemptions.withColumn(
        "data_transazione", format_ctime(col("round_time"), time_zone)
    ).withColumnsRenamed(
        {
            "id": "numero_transazione",
            "amount": "importo_transazione",
            "receiver": "codice_libraio",
        }
    )


def voucher_list(redemptions: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the roster with its three transaction fields populated, one row per redemption."""
    return fill_transaction_fields(redemptions, time_zone).select(*VOUCHER_LIST_COLUMNS)


def with_accounting_row_number(redemptions: DataFrame) -> DataFrame:
    """Add a ``row_no`` ordered by receiving shop, school, grade and transaction."""
    sort_keys = [
        "receiver",
        "codice_scuola",
        "classe",
        "id",
        "anno_scolastico",
        "roster_line",
    ]
    return with_row_number(redemptions, sort_keys, "row_no")


def accounting_summary(redemptions: DataFrame) -> DataFrame:
    """Select the accounting columns from the output of :func:`with_accounting_row_number`, without aggregating."""
    return fill_transaction_fields(redemptions).select(
        "row_no", *ACCOUNTING_SUMMARY_COLUMNS
    )


def _received_in_period(
    txns: DataFrame, shops: DataFrame, period: Period, council: str
) -> DataFrame:
    payments = ledger.exclude_council(
        ledger.filter_payments(ledger.filter_by_period(txns, period)), council
    )
    return ledger.filter_to_shops(payments.withColumnRenamed("receiver", "shop"), shops)


def amounts_owed(
    txns: DataFrame,
    shops: DataFrame,
    registry: DataFrame,
    roster: DataFrame,
    period: Period,
    council: str = COUNCIL,
) -> DataFrame:
    """Roll up student payments by shop, school and grade (``depth`` 3), with subtotals and a grand total (0)."""
    receipts = _received_in_period(txns, shops, period, council).filter(
        "amount IS NOT NULL"
    )
    per_payer = (
        ledger.each_once(receipts, "shop", col("sender").alias("addr"), "amount")
        .groupBy("shop", "addr")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    # There is one row per student and shop, so row counts equal student counts except in the grand total, which
    # counts only each student's first shop. This avoids a distinct count at all four rollup levels.
    is_first_shop = row_number().over(Window.partitionBy("addr").orderBy("shop")) == 1
    per_student = per_payer.join(
        resolve_account_owners(roster, registry), "addr"
    ).withColumn("first_shop", is_first_shop)
    rollup_keys = ["shop", "codice_scuola", "classe"]
    totals = per_student.rollup(*rollup_keys).agg(
        (len(rollup_keys) - bit_count(grouping_id())).alias("depth"),
        F.sum("payments").alias("payments"),
        count("*").alias("student_shops"),
        count_if("first_shop").alias("first_shops"),
        F.sum("amount").alias("amount"),
    )
    student_count = when(col("depth") == 0, col("first_shops")).otherwise(
        col("student_shops")
    )
    return totals.filter("payments > 0").select(
        "depth", *rollup_keys, "payments", student_count.alias("students"), "amount"
    )


def _sender_enrolment_status(registry: DataFrame, roster: DataFrame) -> DataFrame:
    enrolled = roster.select("id_minore", lit(_ENROLLED).alias("standing")).distinct()
    current = (
        current_accounts(registry)
        .join(enrolled, "id_minore", "left")
        .fillna({"standing": _NOT_ENROLLED})
    )
    statuses = union_by_name(
        current.drop("id_minore"),
        registry.select("addr", lit(_STALE).alias("standing")),
    )
    return statuses.groupBy(col("addr").alias("sender")).agg(
        F.max("standing").alias("standing")
    )


def find_unreported_payments(
    txns: DataFrame,
    shops: DataFrame,
    registry: DataFrame,
    roster: DataFrame,
    vouchers: DataFrame,
    period: Period,
    council: str = COUNCIL,
) -> DataFrame:
    """Find payments to shops excluded from the reports because no enrolled student matches, with the ``reason``."""
    receipts = lookup(
        _received_in_period(txns, shops, period, council),
        _sender_enrolment_status(registry, roster),
        "sender",
    )
    status = col("standing")
    reason = first_matching_case(
        {
            "not_on_roster": status == _NOT_ENROLLED,
            "stale_registry_line": status == _STALE,
        },
        "unknown_sender",
    )
    unmatched = receipts.filter(~status.eqNullSafe(_ENROLLED))
    unmatched = ledger.each_once(
        unmatched, "shop", "sender", "round_time", "amount", reason.alias("reason")
    )
    voucher_flags = vouchers.select(
        col("addr").alias("sender"), lit(True).alias("has_voucher")
    )
    return lookup(unmatched, voucher_flags, "sender").fillna({"has_voucher": False})


def control_totals(
    txns: DataFrame,
    shops: DataFrame,
    registry: DataFrame,
    roster: DataFrame,
    period: Period,
    council: str = COUNCIL,
) -> DataFrame:
    """Return row counts and amounts per ``outcome``: the reporting step that drops a ledger row, or ``reported``."""
    flagged_txns = ledger.flag_shop(
        ledger.flatten_payment(txns), shops, "sender", "from_shop"
    )
    flagged_txns = ledger.flag_shop(flagged_txns, shops, "receiver", "to_shop")
    exclusion_cases = {
        "outside_period": ~is_in_period(col("round_time"), period),
        "not_payment": col("tx_type") != "pay",
        "no_shop": ~col("from_shop") & ~col("to_shop"),
        "council": col("sender") == council,
    }
    status = zero_if_null("standing")
    enrolment_cases = {
        "unknown_sender": status <= _STALE,
        "not_on_roster": status == _NOT_ENROLLED,
        "reported": status == _ENROLLED,
    }
    per_sender = (
        flagged_txns.withColumn("filtered", first_matching_case(exclusion_cases))
        .groupBy(
            "id",
            "filtered",
            when(col("filtered").isNull(), col("sender")).alias("sender"),
            "amount",
        )
        .agg((count("*") - 1).alias("repeats"))
        .groupBy("filtered", "sender")
        .agg(
            count("*").alias("n_rows"),
            F.sum("amount").alias("amount"),
            F.sum("repeats").alias("repeats"),
            F.sum(col("repeats") * col("amount")).alias("repeated_amount"),
        )
    )
    classified = lookup(
        per_sender, _sender_enrolment_status(registry, roster), "sender"
    )
    classified = classified.withColumn(
        "outcome", coalesce("filtered", first_matching_case(enrolment_cases))
    )
    totals = [
        make_struct(
            outcome=lit("repeat"),
            n_rows=sum_or_zero("repeats"),
            amount=sum_or_zero("repeated_amount"),
        )
    ]
    for outcome in (*exclusion_cases, *enrolment_cases):
        has_outcome = col("outcome") == outcome
        totals.append(
            make_struct(
                outcome=lit(outcome),
                n_rows=sum_where(has_outcome, "n_rows"),
                amount=sum_where(has_outcome, "amount"),
            )
        )
    return classified.agg(array(*totals).alias("totals")).select(inline("totals"))


def daily_shop_totals(
    txns: DataFrame, shops: DataFrame, council: str = COUNCIL
) -> DataFrame:
    """Aggregate each shop's extract by UTC ``day`` into ``payments``, ``amount``, ``received`` and ``sent``."""
    payments = ledger.each_once(
        shop_payment_rows(txns, shops, council),
        "shop",
        "amount",
        utc_day(col("round_time")).alias("day"),
        (col("receiver") == col("shop")).alias("receives"),
        (col("sender") == col("shop")).alias("sends"),
    )
    return payments.groupBy("shop", "day").agg(
        count("*").alias("payments"),
        sum_or_zero("amount").alias("amount"),
        sum_where(col("receives"), "amount").alias("received"),
        sum_where(col("sends"), "amount").alias("sent"),
    )


def totals_for_requests(
    requests: DataFrame, txns: DataFrame, council: str = COUNCIL
) -> DataFrame:
    """Compute shop extract totals for each request (``page_id``, ``shop``, ``from_text``, ``to_text``).

    Requests are joined to a pre-aggregated array of daily totals per shop, avoiding a join to individual payments.
    """
    requested_shops = materialize(
        requests.select(col("shop").alias("addr")).distinct(), "requested-shops"
    )
    daily_totals = (
        daily_shop_totals(txns, requested_shops, council)
        .groupBy("shop")
        .agg(collect_list(struct("day", "payments", "amount")).alias("days"))
    )
    parsed_requests = requests.select(
        "page_id",
        "shop",
        parse_calendar_date(col("from_text")).alias("start_date"),
        parse_calendar_date(col("to_text")).alias("end_date"),
    )
    start = col("start_date")
    end = col("end_date")
    days_in_range = F.filter(
        "days", lambda entry: (entry["day"] >= start) & (entry["day"] < end)
    )
    joined = lookup(
        parsed_requests, materialize(daily_totals, "shop-calendars"), "shop"
    ).withColumn("days", days_in_range)
    totals = {
        name: when(
            start.isNotNull() & end.isNotNull(),
            zero_if_null(
                aggregate(f"days.{name}", lit(0).cast("bigint"), lambda acc, x: acc + x)
            ),
        )
        for name in ("payments", "amount")
    }
    return joined.withColumns(totals).drop("days")
