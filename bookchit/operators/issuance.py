"""Issue vouchers by assigning each student an address, an entitlement and a spending policy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, when

from bookchit.functions.cases import first_matching_case
from bookchit.functions.labels import (
    DEFAULT_POLICY_TEMPLATE,
    POLICY_FILE,
    file_name,
    parse_policy_terms,
    policy_text,
)
from bookchit.operators.joins import filter_not_null
from bookchit.operators.ordered import with_row_number
from bookchit.operators.rows import with_pushdown_barrier
from bookchit.operators.students import (
    count_students,
    current_students,
    add_entitlements,
    add_student_ordinal,
    join_student_accounts,
)
from bookchit.programme import MAX_FEE, RESERVE, SHOPS_PER_POLICY


class IssuanceError(ValueError):
    """Raised when vouchers cannot be issued from the given inputs."""


class InsufficientAddressesError(IssuanceError):
    """Raised when there are more students than available addresses."""


def assign_accounts(students: DataFrame, pool: DataFrame) -> DataFrame:
    """Assign the n-th pool address, ordered by ``ordinal``, to the n-th student, ordered by ``first_line``.

    Adds ``student_no`` and ``addr``. Pool addresses are deduplicated. If there are too few, raises
    :class:`InsufficientAddressesError` before anything is written, including intermediate tables.
    """
    unique_addresses = (
        filter_not_null(pool, "addr")
        .groupBy("addr")
        .agg(F.min("ordinal").alias("ordinal"))
    )
    student_count = count_students(students)
    address_count = unique_addresses.count()
    if student_count > address_count:
        raise InsufficientAddressesError(
            f"{student_count} students need an address, but the pool has only {address_count} free"
        )
    numbered_addresses = with_row_number(
        unique_addresses, ["ordinal"], "student_no"
    ).drop("ordinal")
    return add_student_ordinal(students).join(numbered_addresses, "student_no")


def _issue_accounts(
    students: DataFrame, pool: DataFrame, tariffs: DataFrame
) -> DataFrame:
    assignments = assign_accounts(
        students.select("id_minore", "classe", "first_line"), pool
    )
    accounts = add_entitlements(assignments, tariffs).select(
        "id_minore", "student_no", "classe", "addr", "entitlement"
    )
    return accounts.withColumn("funding_amount", col("entitlement") + RESERVE)


def issue_new_accounts(
    roster: DataFrame, tariffs: DataFrame, pool: DataFrame
) -> DataFrame:
    """Return each student's number, address, entitlement and funding amount.

    Students without an entitlement still get an address.
    """
    return _issue_accounts(current_students(roster), pool, tariffs)


def issue_late_accounts(
    roster: DataFrame, registry: DataFrame, pool: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Like :func:`issue_new_accounts`, but for students without an account, using addresses not in the registry."""
    unassigned_students = join_student_accounts(roster, registry).filter("addr IS NULL")
    return _issue_accounts(
        unassigned_students,
        pool.join(registry.select("addr").distinct(), "addr", "left_anti"),
        tariffs,
    )


def get_first_shop_addresses(
    shops: DataFrame, count: int = SHOPS_PER_POLICY
) -> list[str | None]:
    """Return the first ``count`` addresses in the shop registry, padded with ``None`` if there are fewer."""
    addresses = [shop["addr"] for shop in shops.orderBy("line_no", "addr").take(count)]
    return addresses + [None] * (count - len(addresses))


def require_enough_shops(shops: DataFrame) -> None:
    """Raise :class:`IssuanceError` if the registry has fewer shops than a policy requires."""
    if missing_count := get_first_shop_addresses(shops).count(None):
        raise IssuanceError(
            f"a policy names {SHOPS_PER_POLICY} shops, but the list has {SHOPS_PER_POLICY - missing_count}"
        )


def build_policies(
    accounts: DataFrame, receivers: Sequence[str | None], max_fee: int = MAX_FEE
) -> DataFrame:
    """Add the spending policy columns, with the same ``receivers`` for all and the entitlement as ``max_amount``.

    Accounts without an entitlement have no policy, so all three columns are null.
    """
    is_entitled = col("entitlement").isNotNull()
    return accounts.withColumns(
        {
            "receivers": when(is_entitled, lit(list(receivers)).cast("array<string>")),
            "max_amount": col("entitlement"),
            "max_fee": when(is_entitled, lit(max_fee).cast("bigint")),
        }
    )


def render_policy_texts(
    policies: DataFrame, template: str = DEFAULT_POLICY_TEMPLATE
) -> DataFrame:
    """Return ``addr``, ``file_name`` and ``policy_text``. The text is null if a policy does not fit the template."""
    addr = col("addr")
    text = policy_text(template, addr, col("receivers"), col("max_amount"))
    return policies.select(
        addr, file_name(addr, POLICY_FILE).alias("file_name"), text.alias("policy_text")
    )


def recover_terms(
    texts: DataFrame, template: str = DEFAULT_POLICY_TEMPLATE
) -> DataFrame:
    """Add the terms parsed from each ``policy_text`` and a validation ``status``: off_template, wrong_owner or fits."""
    parsed = with_pushdown_barrier(
        texts, "terms", parse_policy_terms(template, col("policy_text"))
    )
    error_conditions = {
        "off_template": isnull("terms"),
        "wrong_owner": ~equal_null("terms.owner", "addr"),
    }
    return parsed.select(
        *texts.columns,
        first_matching_case(error_conditions, "fits").alias("status"),
        "terms.*",
    )
