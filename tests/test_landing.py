"""Landing-file handling on small files built here.

Every file below is made up for the test: Cyrillic text with and without a
byte-order mark, a Latin-1 file, CRLF line ends, impossible dates, over-wide
values, empty keys and names that match no table.
"""

import datetime as dt

import pytest

from ledgerflow.operators import validate as VAL
from ledgerflow.sources import landing as LND

ARRIVED = dt.datetime(2018, 4, 2, 7, 0, 0)
NAME_153 = "Б" * 153
NAME_154 = "Б" * 154


def _file(name, lines, enc="utf-8", bom=False, crlf=False):
    rows = []
    for i, text in enumerate(lines, start=1):
        raw = text.encode(enc)
        if bom and i == 1:
            raw = b"\xef\xbb\xbf" + raw
        if crlf:
            raw += b"\r"
        rows.append((name, ARRIVED, i, bytearray(raw)))
    return rows


@pytest.fixture(scope="module")
def landing(spark):
    rows = []
    rows += _file("MD_ACCOUNT_D_0001_20180402.csv", [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE",
        "2018-04-01;2050-12-31;11;12345810000000000001;А;2101;643",
        "01.04.2018;31.12.2050;12;12345036000000000002;П;2109;036",
        "2018-02-31;2050-12-31;13;12345810000000000003;А;2101;643",
        "2018-04-01;2050-12-31;;12345810000000000004;А;2101;643",
        "2018-04-01;2050-12-31;15;123458100000000000051;А;2101;643",
    ], bom=True)
    rows += _file("ft_balance_f_0001_20180401.csv", [
        "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "31.03.2018;11;2101;10.50", "31.03.2018;12;2109;n/a",
    ], crlf=True)
    rows += _file("md_ledger_account_s_lat.csv", [
        "chapter;ledger_account;ledger_account_name;characteristic;start_date", "A;99003;Bücher à côté;A;2018-04-01",
    ], enc="latin-1")
    rows += _file("md_ledger_account_s.csv", [
        "CHAPTER;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;CHARACTERISTIC;START_DATE",
        f"А;12345;{NAME_153};А;2018-04-01", f"А;12346;{NAME_154};А;2018-04-01",
    ])
    rows += _file("readme.txt", ["not a table"])
    rows += _file("ft_posting_f_20180331.csv.bak", ["OPER_DATE"])
    rows += _file("ft_postings_2018.csv", ["OPER_DATE;AMOUNT", "2018-03-01;5.00"])
    rows += _file("md_currency_d_20180403.csv", ["CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR"])
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no int, raw binary")


def test_routing(landing):
    got = {r.file_name: r.target_table for r in LND.file_info(landing).collect()}
    assert got["MD_ACCOUNT_D_0001_20180402.csv"] == "md_account_d"
    assert got["md_ledger_account_s_lat.csv"] == "md_ledger_account_s"
    assert got["md_currency_d_20180403.csv"] == "md_currency_d"
    for skipped in ("readme.txt", "ft_posting_f_20180331.csv.bak", "ft_postings_2018.csv"):
        assert got[skipped] is None


def test_encoding_bom_crlf(landing):
    info = {r.file_name: r for r in LND.file_info(landing).collect()}
    assert info["md_ledger_account_s_lat.csv"].encoding == "ISO-8859-1"
    assert info["MD_ACCOUNT_D_0001_20180402.csv"].encoding == "UTF-8"
    assert info["MD_ACCOUNT_D_0001_20180402.csv"].has_bom
    assert info["ft_balance_f_0001_20180401.csv"].crlf


def test_parse_keeps_text(landing):
    rows = LND.parse_extract_lines(landing).collect()
    acc = {(r.line_no, r.column_name): r.value for r in rows if r.file_name.startswith("MD_ACCOUNT")}
    assert acc[(2, "char_type")] == "А"
    assert acc[(3, "currency_code")] == "036"
    assert acc[(5, "account_rk")] is None
    bal = {(r.line_no, r.column_name): r.value for r in rows if r.file_name.startswith("ft_balance")}
    assert bal[(2, "balance_out")] == "10.50"
    lat = [r.value for r in rows if r.file_name == "md_ledger_account_s_lat.csv" and r.column_name == "ledger_account_name"]
    assert lat == ["Bücher à côté"]


def test_rejects(landing):
    fails = {(r.file_name[:6], r.line_no, r.column_name, r.reason) for r in VAL.all_failures(landing).collect()}
    assert ("MD_ACC", 4, "data_actual_date", "type") in fails
    assert ("MD_ACC", 5, "account_rk", "null") in fails
    assert ("MD_ACC", 6, "account_number", "width") in fails
    assert ("ft_bal", 3, "balance_out", "type") in fails
    assert ("md_led", 3, "ledger_account_name", "width") in fails
    assert ("md_led", 2, "ledger_account_name", "width") not in fails
    assert not any(f[1] in (2, 3) and f[0] == "MD_ACC" for f in fails)


def test_inferred_types(landing):
    t = {(r.file_name[:6], r.column_name): r.inferred_type for r in VAL.infer_column_types(landing).collect()}
    assert t[("MD_ACC", "account_number")] == "string"
    assert t[("MD_ACC", "currency_code")] == "string"
    assert t[("MD_ACC", "account_rk")] == "bigint"
    assert t[("MD_ACC", "data_actual_date")] == "date"
    assert t[("md_cur", "currency_rk")] == "string"


def test_date_columns(landing):
    d = {(r.file_name[:6], r.column_name): r for r in VAL.detect_date_columns(landing).collect()}
    r = d[("MD_ACC", "data_actual_date")]
    assert (r.formats, r.n_values, r.n_invalid) == ("both", 5, 1)


def test_conform_columns(landing):
    c = [r for r in VAL.conform_columns(landing).collect() if r.file_name == "md_ledger_account_s.csv"]
    assert len(c) == 28
    assert sum(1 for r in c if r.position is None) == 23
    assert {r.column_name: r.position for r in c}["start_date"] == 5
