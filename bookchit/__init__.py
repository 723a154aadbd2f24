"""Spark jobs for a school-book voucher programme that is paid over a public ledger."""

__version__ = "0.2.0"
