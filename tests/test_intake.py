"""Test recursive folder ingestion with arbitrary file names. All input files, including corrupt ones, are synthetic."""

import csv
import gzip
import io
import json
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from bookchit import cli, filesystem
from bookchit.functions.labels import DEFAULT_POLICY_TEMPLATE
from bookchit.plans import intake
from bookchit.plans.balances import account_balances
from bookchit.plans.reporting import ReportInputs, run_redemption_reports
from bookchit.programme import AUTUMN_TERM, to_midnight_epoch
from bookchit.sources import folders, readers
from bookchit.sources.csv_records import parse_csv_records
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    make_payment,
    payload,
    voucher,
    write_tables,
)

LAYOUTS = {
    "flat": ("A-1.json", "A-2.json", "B-1.json"),
    "nested": ("shopA/1.json", "old/deep/shopA/_1.json", "shopB/1.json"),
    "partitioned": ("shop=A/1.json", "shop=A/.2.json", "shop=B/1.json"),
}
OWNER = "A" * 58
FIRST = "B2" * 29
SECOND = "7" * 58


def write_files(folder, files):
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def page(*purchases, more=()):
    common = {
        "sender": "V",
        "tx-type": "pay",
        "round-time": to_midnight_epoch(AUTUMN_TERM.start),
        "seq": 0,
        "fee": 0,
    }
    payments = [
        {"id": i, "payment-transaction": {"amount": amount, "receiver": shop}}
        for i, shop, amount in purchases
    ]
    return json.dumps(
        {"transactions": [*(common | payment for payment in payments), *more]}
    )


def result(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_report_is_independent_of_directory_layout(
    spark, tmp_path_factory, side_by_side, layout
):
    def check(layout):
        folder = tmp_path_factory.mktemp(layout)
        bodies = (
            page(("1", "A", 10)),
            page(("1", "A", 10), ("2", "A", 20)),
            page(("3", "B", 30)),
        )
        ledger = write_files(
            folder / "pages.json",
            dict(zip(LAYOUTS[layout], bodies, strict=True)) | {"_SUCCESS": ""},
        )
        rows = {
            "shops": [("A", 1), ("B", 2)],
            "student_accounts": [(1, 7, "V")],
            "roster": [(1, "2425", 7, 1, 100)],
        }
        base_inputs = ReportInputs.in_folder(write_tables(folder / "data", **rows))
        inputs = ReportInputs(
            ledger, base_inputs.shops, base_inputs.registry, base_inputs.roster
        )
        report_df = run_redemption_reports(
            spark, inputs, AUTUMN_TERM, f"{folder}/out", extracts=False
        ).voucher_list
        assert_rows_equal(
            report_df.select("numero_transazione", "importo_transazione"),
            [("1", 10), ("2", 20), ("3", 30)],
        )

    side_by_side(check)


def test_list_files_returns_all_files_with_relative_paths(spark, tmp_path):
    names = [
        "_top",
        ".hidden",
        "a b/1%20+#?.txt",
        "a b/ü/[x]/line\nbreak",
        "c=1/same",
        "c=2/same",
        "c=2/12:30",
    ]
    folder = write_files(
        tmp_path / "odd [name] 100%", {name: name for name in names} | {"empty": ""}
    )
    Path(folder, "no files", "at all").mkdir(parents=True)
    files = folders.list_files(spark, folder)
    assert_rows_equal(
        files.select("path", "n_bytes"),
        [("empty", 0), *((name, len(name.encode())) for name in names)],
    )
    assert_rows_equal(
        folders.read_whole_files(files),
        [("empty", b""), *((name, name.encode()) for name in names)],
    )
    matches = folders.list_files(spark, f"{filesystem.escape_glob(folder)}/c=[1]*")
    assert_rows_equal(matches.select("path"), [("c=1/same",)])
    assert_rows_equal(
        folders.list_files(spark, f"{folder}/_top").select("path"), [("_top",)]
    )


@pytest.mark.parametrize(
    ("path", "store", "location"),
    [
        ("s3a://bucket/a b/100%.gz", "s3://bucket/", "bucket/a b/100%.gz"),
        ("gs://bucket/x", "gs://bucket/", "bucket/x"),
        ("file:/data/a?b#c", "file:///", "/data/a?b#c"),
        ("/data/12:30", "file:///", "/data/12:30"),
    ],
)
def test_hadoop_paths_map_to_arrow_uri_schemes(monkeypatch, path, store, location):
    stores = {store: (LocalFileSystem(), store.partition("://")[2])}
    monkeypatch.setattr(filesystem, "_arrow_store", stores.__getitem__)
    assert filesystem.resolve_arrow_path(path)[1] == location


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_lines_split_only_on_line_feeds_for_any_block_size(
    spark, tmp_path, block_bytes
):
    content = b"one\r\n\na\rb\r\r\n" + b"long" * 9 + b"\n\nlast\r"
    folder = write_files(
        tmp_path, {"plain": content, "packed.gz": gzip.compress(content), "empty": b""}
    )
    actual = folders.read_text_files(folders.list_files(spark, folder), block_bytes)
    lines = list(enumerate(["one", "", "a\rb\r", "long" * 9, "", "last\r"], 1))
    assert_rows_equal(
        actual.lines.drop("crlf"),
        [(path, *line) for path in ("plain", "packed.gz") for line in lines],
    )
    assert_rows_equal(
        actual.files, [("plain", 6, None), ("packed.gz", 6, None), ("empty", 0, None)]
    )


def test_csv_folders_are_read_recursively(spark, tmp_path):
    folder = write_files(
        tmp_path / "shops.csv", {"a.csv": "Addr\nA\n", "north/b.csv": "Addr\nB\n"}
    )
    assert_rows_equal(readers.scan_shops(spark, folder), [("A", 1), ("B", 2)])


def test_ledger_folder_is_read_recursively_regardless_of_name(spark, tmp_path):
    json_dir = write_files(tmp_path / "saved", {"shopA/1.json": page(("1", "A", 10))})
    assert_rows_equal(readers.scan_transactions(spark, json_dir).select("id"), [("1",)])
    for name, subfolders in {
        "nested": ("", "shopB"),
        "mixed": ("", "shop=B"),
        "split": ("shop=A", "shop=B"),
    }.items():
        for subfolder in subfolders:
            (folder := tmp_path / name / subfolder).mkdir(parents=True)
            pq.write_table(
                make_arrow_table(
                    "ledger_txns", [make_payment(subfolder, "V", "A", 5, 0)]
                ),
                folder / "part.parquet",
            )
        txns = readers.scan_transactions(spark, f"{tmp_path}/{name}")
        assert_rows_equal(txns.select("id"), [(subfolder,) for subfolder in subfolders])


def test_partition_column_is_discovered_from_directory_names(spark, tmp_path):
    make_df(spark, "ledger_txns", [make_payment("1", "V", "A", 5, 0)]).write.parquet(
        f"{tmp_path}/ledger", partitionBy="tx_type"
    )
    assert_rows_equal(
        readers.scan_transactions(spark, f"{tmp_path}/ledger").select("id", "tx_type"),
        [("1", "pay")],
    )


def test_page_intake_deduplicates_transactions_and_reports_every_file(spark, tmp_path):
    files = {
        "shopA/1.json": page(
            ("1", "A", 10), ("2", "A", 20), ("2", "A", 99), more=[{"id": "no sender"}]
        ),
        "old/_1.json": page(("1", "A", 11)),
        "shopB/1.json": page(),
        "cut.json": page(("3", "A", 30))[:-1],
        "broken.json.gz": gzip.compress(page(("4", "A", 40)).encode())[:-12],
        "empty": "",
    }
    folder = write_files(tmp_path / "pages", files)
    output = f"{tmp_path}/out"
    file_stats = [
        (True, 4, 1, 1, 20),
        (True, 1, 0, 1, 11),
        (True, 0, 0, 0, 0),
        *[(False, 0, 0, 0, 0)] * 3,
    ]
    expected = [
        (name, len(body), *stats)
        for (name, body), stats in zip(files.items(), file_stats, strict=True)
    ]
    assert_rows_equal(intake.run_page_intake(spark, folder, output), expected)
    assert_rows_equal(
        result(spark, output, "unreadable_pages").select("path"),
        [(name,) for name in list(files)[3:]],
    )
    assert_rows_equal(
        result(spark, output, "rejected_elements").select("path", "element_no"),
        [("shopA/1.json", 4)],
    )

    cli.main(["load-pages", f"--folder={folder}", f"--output={output}"])
    assert_rows_equal(result(spark, output, "files"), expected)
    next_batch_dir = write_files(
        tmp_path / "later", {"9.json": page(("2", "A", 20), ("5", "A", 50))}
    )
    assert_rows_equal(
        intake.run_page_intake(spark, next_batch_dir, output).select("path", "stored"),
        [("9.json", 1)],
    )
    ledger_df = readers.scan_transactions(spark, f"{output}/ledger_txns.parquet")
    assert_rows_equal(
        ledger_df.select("id", "path"),
        [("1", "old/_1.json"), ("2", "shopA/1.json"), ("5", "9.json")],
    )
    assert account_balances(spark, output).filter("addr = 'A'").first().balance == 81


def test_rejects_output_inside_input_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="take the results for input"):
        intake.run_page_intake(spark, str(tmp_path), f"{tmp_path}/out")


def test_till_intake_loads_logs_and_reports_skipped_files(spark, tmp_path):
    code = payload(voucher("V"))
    files = {
        "till1/open/_current": f"{code}\r\n\n{code.replace(',', chr(13))}\n{code}\n\xff\n{code}".encode(
            "latin-1"
        ),
        "till2/2024-09.txt.gz": gzip.compress(f"{code}\n".encode()),
        "till2/cut.gz": gzip.compress(f"{code}\n".encode())[:-9],
        "till3/empty": "",
        "logo.png": b"\x89PNG\r\n\x1a\n" + Random(1).randbytes(5000),
    }
    folder = write_files(tmp_path / "logs", files)
    output = f"{tmp_path}/out"
    cli.main(
        [
            "load-scans",
            f"--folder={write_files(tmp_path / 'earlier', {'x': 'y'})}",
            f"--output={output}",
        ]
    )
    skipped_stats = True, None, None, None, None
    file_stats = [
        (False, 6, 5, 2, 5),
        (False, 1, 1, 0, None),
        skipped_stats,
        (False, 0, 0, 0, None),
        skipped_stats,
    ]
    expected = [(name, *stats) for name, stats in zip(files, file_stats, strict=True)]
    assert_rows_equal(intake.run_till_intake(spark, folder, output), expected)
    skip_reasons = [("till2/cut.gz", "damaged compression"), ("logo.png", "not text")]
    assert_rows_equal(result(spark, output, "skipped_files"), skip_reasons)
    valid_rows = [
        *(("till1/open/_current", line_no, code) for line_no in (1, 4, 6)),
        ("till2/2024-09.txt.gz", 1, code),
    ]
    assert_rows_equal(
        result(spark, output, "codes")
        .filter("well_formed")
        .select("path", "line_no", "code"),
        valid_rows,
    )


def test_parse_csv_records_round_trips_stdlib_csv_output(cluster_like, tmp_path):
    rng, buffer = Random(3), io.StringIO()
    rows = [
        ["".join(rng.choices('ab ,"\n\r', k=rng.randint(1, 5))) for _ in range(3)]
        for _ in range(200)
    ]
    csv.writer(buffer).writerows(rows)
    files = folders.list_files(
        cluster_like, write_files(tmp_path, {"a.csv": f"\ufeff{buffer.getvalue()}"})
    )
    records = parse_csv_records(folders.read_text_files(files, 500).lines, 3).orderBy(
        "line_no"
    )
    assert [record.fields for record in records.collect()] == rows


def test_load_reports_reconciles_list_and_summary_into_payments(spark, tmp_path):
    header = "ANNO_SCOLASTICO,ID_MINORE,CLASSE,CODICE_SCUOLA,NUMERO_TRANSAZIONE,DATA_TRANSAZIONE,IMPORTO_TRANSAZIONE"
    errors_by_line = {
        '2425,1,1,10,"stray,Mon Sep  2 08:05:00 2024,5': "not 7 fields of CSV",
        "2425,1,1A,10,X,Mon Sep  2 08:05:00 2024,5": "bad classe",
        "2425,1,1,10,X,Sun Mar 31 02:30:00 2024,5": "bad data_transazione",
        "2425,1,1,10,X,Fri Feb 30 08:05:00 2024,5": "bad data_transazione",
        "2425,1,1,10,,,": "no numero_transazione",
        '2425,1,1,10"': "not 7 fields of CSV",
    }
    list_lines = [
        "2425,1,1,10,ok,Mon Sep  2 08:05:00 2024,5.0",
        *errors_by_line,
        header,
        *(
            f"2425,{student},1,10,twice,Sun Oct 27 02:30:00 2024,7"
            for student in (1, 2)
        ),
        ",1,,10,gaps,,",
        "2425,1,1,10,regraded,Fri Nov  1 00:30:00 2024,9",
        "2425,1,1,10,unbilled,,4",
    ]
    summary_csv = (
        "2425,S,10,1,7,twice\n" * 2
        + "2425,S,10,1,5,ok\n,,10,,,gaps\n2425,S,10,0,9,regraded\n2425,T,1,1,3,OK"
    )
    folder = write_files(
        tmp_path / "in",
        {"list.csv": "\r\n".join([header, *list_lines]), "summary/a/b": summary_csv},
    )
    write_files(folder, {"summary/cut.gz": gzip.compress(summary_csv.encode())[:20]})
    report_args = [f"--list={folder}/list.csv", f"--summary={folder}/summary"]
    cli.main(
        [
            "load-reports",
            *report_args,
            "--time-zone=Europe/Rome",
            f"--output={tmp_path}",
        ]
    )
    assert_rows_equal(
        result(spark, tmp_path, "payments"),
        [
            ("ok", 1, 1, 1, datetime(2024, 9, 2, 6, 5), "S", 5, 0, "ok"),
            ("twice", 2, 2, 2, datetime(2024, 10, 27, 0, 30), "S", 7, 7, "repeated"),
            ("gaps", 1, 1, 1, None, None, None, 0, "ok"),
            ("regraded", 1, 1, 1, datetime(2024, 10, 31, 23, 30), "S", 9, 0, "differs"),
            ("unbilled", 1, 0, 1, None, None, 4, 0, "list_only"),
            ("OK", 0, 1, 0, None, "T", 3, 0, "summary_only"),
        ],
    )
    quarantined_df = result(spark, tmp_path, "unreadable_lines").select(
        "raw", "problem"
    )
    assert_rows_equal(
        quarantined_df, [*errors_by_line.items(), (None, "damaged compression")]
    )


def fill_template(template, owner=OWNER, cap="120"):
    replacements = {
        "!!ADDRESS!!": owner,
        "!!!RECEIVER1!!!": FIRST,
        "!!!RECEIVER2!!!": SECOND,
        "!!!AMOUNT!!!": cap,
    }
    for placeholder, value in replacements.items():
        template = template.replace(placeholder, value)
    return template


def test_recovers_terms_from_folder_with_custom_template(spark, tmp_path):
    template = "#pragma (v2) $1 \\E.*[é] &&\r\n!!!AMOUNT!!!!!ADDRESS!! !!!RECEIVER2!!!\t!!!RECEIVER1!!! !!ADDRESS!!1"
    name = f"stud{OWNER}.teal"
    valid_text = fill_template(template)
    invalid_texts = {
        "longer": valid_text + "\n",
        "lower case": fill_template(template, OWNER.lower()),
        "two owners": valid_text.replace(OWNER, FIRST, 1),
        "huge cap": fill_template(template, cap="1" * 19),
        "empty": "",
    }
    files = {f"{kind}/{name}": text for kind, text in invalid_texts.items()}
    files |= {
        name: valid_text,
        f"unix/{name}": valid_text.replace("\r", ""),
        f"stud{FIRST}.teal": valid_text,
        "info": "no policy",
    }
    write_files(tmp_path, {"template": template})
    options = [
        f"--texts={write_files(tmp_path / 'texts', files)}",
        f"--template={tmp_path}/template",
    ]
    cli.main(["recover-terms", *options, f"--output={tmp_path}"])
    assert_rows_equal(
        result(spark, tmp_path, "recovered_policies"), [(OWNER, [FIRST, SECOND], 120)]
    )
    rejected = [
        (f"stud{FIRST}.teal", "wrong_owner"),
        *((f"{kind}/{name}", "off_template") for kind in invalid_texts),
    ]
    assert_rows_equal(
        result(spark, tmp_path, "rejected_policies").select("path", "status"), rejected
    )


def test_misnamed_policy_file_is_reported_as_skipped(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {f"a/stud{OWNER}.teal": "", f"a/stud{FIRST}.teal.bak": "", "_SUCCESS": ""},
    )
    assert intake.run_terms_recovery(spark, folder, str(tmp_path / "out")).count() == 1
    skipped_df = spark.read.parquet(str(tmp_path / "out/skipped_files.parquet"))
    assert_rows_equal(
        skipped_df, [(f"a/stud{FIRST}.teal.bak", "not named as a policy")]
    )


def test_bare_carriage_return_does_not_split_exported_payload(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.txt": "one\rcode\r\ntwo\n", "later/b.txt": "three"}
    )
    assert_rows_equal(
        readers.scan_voucher_payloads(spark, folder),
        [("one\rcode",), ("two",), ("three",)],
    )


def test_recovers_terms_from_table(spark, tmp_path):
    texts = [
        (f"stud{OWNER}.teal", fill_template(DEFAULT_POLICY_TEMPLATE, cap="007")),
        (f"stud{FIRST}.teal", None),
    ]
    make_df(spark, "file_name string, policy_text string", texts).write.parquet(
        table := f"{tmp_path}/texts.parquet"
    )
    expected = [
        (OWNER, "fits", OWNER, FIRST, SECOND, 7),
        (FIRST, "off_template", None, None, None, None),
    ]
    assert_rows_equal(intake.run_terms_recovery(spark, table, str(tmp_path)), expected)
    with pytest.raises(ValueError, match="lacks !!!RECEIVER2!!!"):
        intake.run_terms_recovery(
            spark, table, str(tmp_path), "!!ADDRESS!! !!!RECEIVER1!!! !!!AMOUNT!!!"
        )
