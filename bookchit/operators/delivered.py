"""Parse the council's two forms back into payments to audit previously delivered reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    some,
    when,
)

from bookchit.functions.cases import first_matching_case, holds
from bookchit.functions.numbers import zero_if_null, sums
from bookchit.functions.times import parse_ctime
from bookchit.operators.rows import make_struct, union_by_name, with_pushdown_barrier

_NUMERIC_COLUMN_TYPES = {
    "id_minore": "bigint",
    "classe": "int",
    "codice_scuola": "bigint",
    "importo_transazione": "bigint",
}
# Payment columns present in both forms.
_BOOKING_COLUMNS = ("anno_scolastico", "codice_scuola", "classe", "importo_transazione")


def parse_form(
    records: DataFrame, columns: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Parse a form's CSV records into typed ``columns``, setting ``problem`` on invalid records.

    Header lines are dropped wherever they appear, so concatenated files are supported. Dates are parsed as local
    time in ``time_zone`` and converted to UTC. Only invalid records keep their ``raw`` text.
    """
    records = records.filter(
        ~holds(lower(array_join("fields", ",")) == ",".join(columns))
    )
    raw_fields = {name: col("fields")[index] for index, name in enumerate(columns)}
    typed = make_struct(
        **{
            name: _parse_column(name, text, time_zone)
            for name, text in raw_fields.items()
        }
    )
    error_cases = {
        f"not {len(columns)} fields of CSV": isnull("fields"),
        "no numero_transazione": raw_fields["numero_transazione"].isNull(),
        **{
            f"bad {name}": (text != "") & isnull(f"typed.{name}")
            for name, text in raw_fields.items()
        },
    }
    validated = with_pushdown_barrier(records, "typed", typed).withColumn(
        "problem", first_matching_case(error_cases)
    )
    raw = when(isnotnull("problem"), col("raw"))
    return validated.select("path", "line_no", "problem", raw.alias("raw"), "typed.*")


def _parse_column(name: str, text: Column, time_zone: str) -> Column:
    if name == "data_transazione":
        return parse_ctime(text, time_zone)
    if name in _NUMERIC_COLUMN_TYPES:
        # Spreadsheets and data frames write integers as 12.0 when the column has missing values.
        return regexp_extract(text, r"\A *([+-]?[0-9]+)(?:\.0*)? *\z", 1).try_cast(
            _NUMERIC_COLUMN_TYPES[name]
        )
    return text


def reconcile_forms(voucher_list: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per transaction in either form, with its row counts, ``overbilled`` amount and ``status``.

    The status is ``list_only`` or ``summary_only``; ``differs`` if the forms have different row counts for any
    combination of year, school, grade and amount; ``repeated`` if there are several rows; or ``ok``. Conflicts
    resolve to the earliest date, the first shop in sort order and the highest amount billed. Each summary row after
    the first bills the amount again.
    """
    combined = union_by_name(
        voucher_list.withColumn("listed", lit(True)),
        summary.withColumn("listed", lit(False)),
    )
    bookings = combined.groupBy("numero_transazione", *_BOOKING_COLUMNS).agg(
        count_if("listed").alias("list_rows"),
        count_if(~col("listed")).alias("summary_rows"),
        F.min("data_transazione").alias("paid_at"),
        F.min(nullif("codice_libraio", lit(""))).alias("shop"),
    )
    students = voucher_list.select("numero_transazione", "id_minore").distinct()
    billed = F.max(when(col("summary_rows") > 0, col("importo_transazione")))
    payments = (
        union_by_name(bookings, students)
        .groupBy("numero_transazione")
        .agg(
            *sums("list_rows", "summary_rows"),
            count("id_minore").alias("students"),
            F.min("paid_at").alias("paid_at"),
            F.min("shop").alias("shop"),
            coalesce(billed, F.max("importo_transazione")).alias("amount"),
            some(col("list_rows") != col("summary_rows")).alias("differs"),
        )
    )
    status_cases = {
        "list_only": col("summary_rows") == 0,
        "summary_only": col("list_rows") == 0,
        "differs": col("differs"),
        "repeated": col("list_rows") > 1,
    }
    overbilled = zero_if_null("amount") * greatest(col("summary_rows") - 1, lit(0))
    status = first_matching_case(status_cases, "ok")
    return payments.withColumns({"overbilled": overbilled, "status": status}).drop(
        "differs"
    )
