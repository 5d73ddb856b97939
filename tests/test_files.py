"""Reading extract files from a folder; the files are made up for the test."""

import os

from ledgerflow.sources import landing as LND
from ledgerflow.sources.files import landing_from_files


def test_files_become_numbered_raw_lines(spark, scratch):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with open(os.path.join(d, "ft_balance_f_0001_20180401.csv"), "wb") as f:
        f.write(b"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\r\n31.03.2018;11;2101;10.50\r\n31.03.2018;12;2101;1.00")
    with open(os.path.join(d, "md_ledger_account_s.csv"), "wb") as f:
        f.write(b"\xef\xbb\xbf" + "CHAPTER;LEDGER_ACCOUNT\n".encode() + "А;12345\n".encode() + "Б;12346\n".encode())
    with open(os.path.join(d, "lat.csv"), "wb") as f:
        f.write("A;B\nBücher;1\n".encode("latin-1"))
    lines = landing_from_files(spark, d)
    got = {(r.file_name, r.line_no): bytes(r.raw) for r in lines.collect()}
    assert got[("ft_balance_f_0001_20180401.csv", 3)] == b"31.03.2018;12;2101;1.00"
    assert got[("ft_balance_f_0001_20180401.csv", 1)].endswith(b"\r")
    assert got[("md_ledger_account_s.csv", 3)] == "Б;12346".encode()
    assert ("md_ledger_account_s.csv", 4) not in got
    info = {r.file_name: r for r in LND.file_info(lines).collect()}
    assert info["ft_balance_f_0001_20180401.csv"].crlf
    # Hadoop's line reader drops a leading UTF-8 byte-order mark itself, so the header arrives clean.
    assert got[("md_ledger_account_s.csv", 1)] == b"CHAPTER;LEDGER_ACCOUNT"
    assert info["lat.csv"].encoding == "ISO-8859-1"
