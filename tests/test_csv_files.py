"""Listing a landing folder and reading CSV files whose headers differ. Records are made up."""

import datetime as dt
import os
import time

import pytest

from retailstar.sources import landing
from retailstar.sources.csv_files import import_csv_feed
from retailstar.sources.landing import list_landed_files


def land(root, path, text, modified=1_700_000_000):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "wb") as out:
        out.write(text.encode())
    os.utime(f"{root}/{path}", (modified, modified))


def test_every_file_is_listed_as_named(spark, scratch):
    files = {"orders/2024/a b.csv": "é", "orders/_hidden": "", "returns/50% [x] {1}+2?.csv": "abc", ".dot/deep/er/ü.csv": "12",
             "loose.csv": "1"}
    for path, text in files.items():
        land(scratch, path, text)
    got = {r.file_path: (r.source, r.size_bytes, r.modified_at) for r in list_landed_files(spark, scratch).collect()}
    at = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got == {p: (p.split("/")[0] if "/" in p else "", len(t.encode()), at) for p, t in files.items()}
    assert [r.file_path for r in list_landed_files(spark, scratch, "*.csv").where("source = 'orders'").collect()] == ["orders/2024/a b.csv"]


def test_listing_many_files_starts_no_process_for_each(spark, scratch):
    for i in range(1500):
        land(scratch, f"orders/{i % 7}/{i}.csv", "1")
    began = time.monotonic()
    assert list_landed_files(spark, scratch).count() == 1500
    assert time.monotonic() - began < 10


def test_an_import_walks_only_its_sources_folder(spark, scratch, monkeypatch):
    land(scratch, "customers/2024/a.csv", "customer_id,email\n1,a@b.co\n")
    land(scratch, "orders/2024/b.csv", "order_id\n1\n")
    land(scratch, "customers.csv", "customer_id,email\n2,c@d.co\n")
    listed = []
    monkeypatch.setattr(landing, "list_landed_files", lambda *a, **k: listed.append(list_landed_files(*a, **k)) or listed[-1])
    assert [r.customer_id for r in import_csv_feed(spark, "customers", scratch, "customers").collect()] == [1]
    assert [r.file_path for r in listed[0].collect()] == ["customers/2024/a.csv"]


def test_values_follow_their_own_files_header(spark, scratch):
    land(scratch, "customers/a +1%.csv", 'customer_id,email,city,registration_date\r\n1,a@b.co,"Li""ma, ""\nnorth",2024-01-02\r\n2, N/A ,NA\r\n')
    land(scratch, "customers/[b].csv", '﻿"note","email","customer_id","zip_code"\n"x","c@d.co","3","00123"\n"y","","4"\n"y","","4"\n')
    land(scratch, "customers/only-a-header.csv", "email,customer_id\n")
    rows = import_csv_feed(spark, "customers", scratch, "customers", ("customer_id", "email")).collect()
    got = sorted((r.customer_id, r.email, r.city, r.zip_code, r.registration_date, r.source_file) for r in rows if r.customer_id != 4)
    assert got == [(1, "a@b.co", 'Li"ma, "\nnorth', None, dt.date(2024, 1, 2), "customers/a +1%.csv"),
                   (2, " N/A ", None, None, None, "customers/a +1%.csv"),
                   (3, "c@d.co", None, "00123", None, "customers/[b].csv")]
    assert [(r.email, r.zip_code) for r in rows if r.customer_id == 4] == [(None, None)] * 2


@pytest.mark.parametrize("text", ["customer_id,mail\n1,a@b.co\n", ""])
def test_a_file_without_a_required_column_is_named(spark, scratch, text):
    land(scratch, "customers/good.csv", "customer_id,email\n1,a@b.co\n")
    land(scratch, "customers/bad.csv", text)
    with pytest.raises(ValueError, match="customers/bad.csv"):
        import_csv_feed(spark, "customers", scratch, "customers", ("customer_id", "email"))


@pytest.mark.parametrize("record", ["x1,a@b.co,2024-01-01", "1.5,a@b.co,2024-01-01", "1,a@b.co,soon"])
def test_text_in_place_of_a_number_or_date_stops_the_read(spark, scratch, record):
    land(scratch, "customers/a.csv", f"customer_id,email,registration_date\n{record}\n")
    with pytest.raises(Exception, match="unreadable"):
        import_csv_feed(spark, "customers", scratch, "customers").collect()
