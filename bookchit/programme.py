"""Constants of the voucher programme. All amounts are in micro-units (millionths of a currency unit)."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

# Default addresses of the account that funds the vouchers and of the council's own account.
MASTER = "MASTER"
COUNCIL = "COUNCIL"

MICRO_PER_UNIT = 1_000_000
# Minimum account balance required by the ledger.
MINIMUM_BALANCE = 100_000
# Paid to every new account on top of its voucher: the ledger's minimum balance plus an allowance for fees.
RESERVE = 110_000
TRANSFER_FEE = 1_000
MAX_FEE = 10_000
# The test payment made with each new voucher. Only larger payments count as purchases.
PROBE_AMOUNT = 1_000
SHOPS_PER_POLICY = 2

# Ledger transaction notes for each payment type.
FUNDING_NOTE = "Initial funding transfer"
RESERVE_NOTE = "Depositing minimum balance requirement"
PROBE_NOTE = "Test lsig transaction"
CLASS_NOTE_PREFIX = "Class Name: "

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
EPOCH = date(1970, 1, 1)

# Format of dates entered by staff: month/day/year, with the year as an offset from 2000.
CALENDAR_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
CALENDAR_BASE_YEAR = 2000


def to_midnight_epoch(day: date) -> int:
    """Return the epoch seconds at the start of a UTC day."""
    return (day - EPOCH).days * DAY


def parse_calendar_date(text: str) -> date:
    """Parse an M/D/YY date. Raises ``ValueError`` for any other format and for dates that do not exist."""
    match = re.fullmatch(CALENDAR_DATE_PATTERN, text)
    if match is None:
        raise ValueError(f"{text!r} is not a date in the form M/D/YY")
    month, day, year = map(int, match.groups())
    try:
        return date(CALENDAR_BASE_YEAR + year, month, day)
    except ValueError as error:
        raise ValueError(f"the date {text!r} does not exist") from error


@dataclass(frozen=True)
class Period:
    """A UTC date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def from_calendar(cls, start: str, end: str) -> Period:
        """Build a period from two M/D/YY dates."""
        return cls(parse_calendar_date(start), parse_calendar_date(end))


# Default reporting period.
AUTUMN_TERM = Period(date(2024, 9, 1), date(2024, 11, 1))
