"""Jobs that compute account balances and statements from confirmed payments."""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import attribution, balances, statements
from bookchit.programme import COUNCIL, MASTER
from bookchit.sources.tables import load_table, load_tables


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance in micro-units and units."""
    return balances.compute_balances(load_table(spark, data_dir, "ledger_txns"))


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender's and receiver's running balances after each payment."""
    return balances.balances_after_each_payment(
        load_table(spark, data_dir, "ledger_txns")
    )


def minimum_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a voucher or shop account was below the ledger's minimum balance.

    These indicate a missing deposit or a gap in the export.
    """
    txns, vouchers, shops = load_tables(
        spark, data_dir, "ledger_txns", "issued_vouchers", "shops"
    )
    return balances.find_low_balance_periods(
        txns, vouchers.select("addr").union(shops.select("addr"))
    )


def shop_monthly_statement(
    spark: SparkSession, data_dir: str, master: str = MASTER
) -> DataFrame:
    """Build a monthly statement for each shop: voucher income, other income, cash-outs, fees and balances."""
    return statements.monthly_shop_statements(
        *load_tables(spark, data_dir, "ledger_txns", "shops", "issued_vouchers"), master
    )


def daily_outstanding_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total end-of-day balance of voucher accounts and the number that still hold funds."""
    return statements.outstanding_funds(
        *load_tables(spark, data_dir, "ledger_txns", "issued_vouchers")
    )


def cash_out_ageing(
    spark: SparkSession, data_dir: str, master: str = MASTER
) -> DataFrame:
    """Match each shop's cash-outs to its income in FIFO order and compute the age of the redeemed funds."""
    return statements.match_cash_outs(
        *load_tables(spark, data_dir, "ledger_txns", "shops"), master
    )


def voucher_money_attribution(
    spark: SparkSession, data_dir: str, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Compute the share of each account's balance attributable to council funding after commingling and transfers."""
    return attribution.attribute_council_money(
        *load_tables(spark, data_dir, "ledger_txns", "issued_vouchers"), master, council
    )
