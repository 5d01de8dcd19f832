import os

import pytest

from ledgerlake.plans import serve
from ledgerlake.schema import LEDGER_COLUMNS
from ledgerlake.sources import files

HEADER = ",".join(LEDGER_COLUMNS) + "\n"


def fields(**values):
    out = [""] * 36
    for name, value in values.items():
        out[LEDGER_COLUMNS.index(name)] = value
    return out


def write(root, key, data: bytes):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_read_lines_and_list_files_round_trip(spark, tmp_path):
    root = str(tmp_path)
    write(root, "raw/p/x y.csv", b"h\r\nline one\n\nlast")
    got = [(r.object_key, r.line_no, bytes(r.line)) for r in files.read_lines(spark, f"{root}/raw").orderBy("line_no").collect()]
    assert got == [("raw/p/x y.csv", 1, b"h\r\n"), ("raw/p/x y.csv", 2, b"line one\n"), ("raw/p/x y.csv", 3, b"\n"),
                   ("raw/p/x y.csv", 4, b"last")]
    listed = files.list_files(spark, f"{root}/raw").collect()
    assert [(r.object_key, r.size_bytes) for r in listed] == [("raw/p/x y.csv", 17)]


def test_land_files_copies_and_overwrites(spark, tmp_path):
    source = tmp_path / "portal"
    source.mkdir()
    (source / "f.csv").write_bytes(b"v1")
    resources = spark.createDataFrame(
        [("r1", "pkg", "F.csv", f"file://{source}/f.csv")], "resource_id string, package_name string, name string, url string"
    )
    landing = str(tmp_path / "landing")
    landed = files.land_files(resources, landing, storage_urls=True).collect()
    assert landed[0].object_key == "raw/pkg/F.csv" and landed[0].bytes == 2
    (source / "f.csv").write_bytes(b"version two")
    files.land_files(resources, landing, storage_urls=True).collect()
    assert (tmp_path / "landing/raw/pkg/F.csv").read_bytes() == b"version two"
    assert sorted(os.listdir(tmp_path / "landing/raw/pkg")) == ["F.csv"]


def test_copies_stay_in_their_folder_and_leave_no_parts(spark, tmp_path):
    rows = "resource_id string, package_name string, name string, url string"
    for name, url in (("../../esc.csv", __file__), ("gone.csv", str(tmp_path / "none"))):
        resources = spark.createDataFrame([("r", "pkg", name, f"file://{url}")], rows)
        with pytest.raises(Exception):
            files.land_files(resources, str(tmp_path / "land"), storage_urls=True).collect()
    assert not [p for p in tmp_path.rglob("*") if p.is_file()]


def test_stored_csv_results_come_back_exactly(spark, tmp_path):
    values = [" 101", "101", "", None, "a ", 'say "x", y']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    stored = serve.store_result(spark, df, str(tmp_path / "out"), "csv")
    assert {r.i: r.v for r in stored.collect()} == dict(enumerate(values))


def test_listed_urls_must_be_web_addresses(spark, tmp_path):
    resources = spark.createDataFrame(
        [("r", "pkg", "a.csv", f"file://{__file__}")], "resource_id string, package_name string, name string, url string"
    )
    row = files.try_landing(resources, str(tmp_path)).first()
    assert "not a web address" in row.error and row.sha256 is None and row.bytes is None
    assert not list(tmp_path.rglob("*.csv"))
