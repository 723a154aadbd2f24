"""Explicit schemas for the input tables and files. Readers never use schema inference."""

TABLE_SCHEMAS = {
    "tariffs": "line_no bigint, anno_scolastico string, classe int, importo string, senza_religione string",
    "shops": "addr string, line_no bigint",
    "roster": """
        line_no bigint, anno_scolastico string, id_minore bigint, classe int, codice_scuola bigint,
        numero_transazione string, data_transazione string, importo_transazione bigint""",
    "roster_files": "file_id bigint, received_at timestamp_ntz, body string",
    "student_accounts": "line_no bigint, stud_id bigint, addr string",
    "address_pool": "ordinal bigint, addr string",
    "issued_vouchers": """
        addr string, receivers array<string>, max_amount bigint, max_fee bigint,
        program binary, sig binary, sigkey binary, fraud_label int""",
    "ledger_txns": """
        id string, sender string, tx_type string, round_time bigint, seq bigint, fee bigint,
        payment_transaction struct<amount bigint, receiver string>, note string""",
    "ledger_pages": """
        page_id bigint, shop string, from_text string, to_text string, fetched_at timestamp_ntz, body string""",
    "voucher_scans": "scan_id bigint, seq bigint, shop string, seen_at timestamp_ntz, payload string",
    "till_entries": """
        request_id bigint, entered_at timestamp_ntz, shop string, payload string,
        amount_text string, class_name string""",
    "payment_requests": """
        request_id bigint, submitted_at timestamp_ntz, voucher_addr string, tx_type string, sender string,
        receiver string, amount bigint, fee bigint, close_to string, rekey_to string, note string,
        error_message string""",
}

# CSV columns are read by position. Numbers are read as strings so that malformed values can be reported.
TARIFF_CSV_SCHEMA = (
    "anno_scolastico string, classe string, importo string, senza_religione string"
)
ROSTER_CSV_SCHEMA = """
    anno_scolastico string, id_minore string, classe string, codice_scuola string,
    numero_transazione string, data_transazione string, importo_transazione bigint"""
# Registry files may have private keys in trailing columns. The schemas omit them, so they are never loaded.
STUDENT_REGISTRY_CSV_SCHEMA = "stud_id string, addr string"
ADDRESS_CSV_SCHEMA = "addr string"

# One element of "transactions" in a response page from the ledger's search service.
PAGE_ELEMENT_SCHEMA = """
    id string, sender string, `tx-type` string, `round-time` bigint, seq bigint, fee bigint, note string,
    `payment-transaction` struct<amount bigint, receiver string>"""

# Columns of the three report files, in output order. The council's two forms use uppercase headers.
EXTRACT_COLUMNS = ("sender", "id", "amount", "receiver", "date")
VOUCHER_LIST_COLUMNS = (
    "anno_scolastico",
    "id_minore",
    "classe",
    "codice_scuola",
    "numero_transazione",
    "data_transazione",
    "importo_transazione",
)
ACCOUNTING_SUMMARY_COLUMNS = (
    "anno_scolastico",
    "codice_libraio",
    "codice_scuola",
    "classe",
    "importo_transazione",
    "numero_transazione",
)

# A transaction with its payment struct flattened, as used in the stored tables.
FLAT_TRANSACTION_SCHEMA = """
    id string, sender string, tx_type string, round_time bigint, seq bigint, fee bigint,
    amount bigint, receiver string"""
# A student's enrolment and the upload that last updated it.
UPLOADED_ENROLMENT_SCHEMA = """
    id_minore bigint, anno_scolastico string, classe int, codice_scuola bigint,
    received_at timestamp_ntz, file_id bigint, record_no int"""
