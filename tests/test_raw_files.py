"""CSV folders of mixed header layouts, read by header name."""

from __future__ import annotations

import gzip
import io
import os
import random
import tracemalloc
import zipfile

import pyarrow as pa

from careledger.sources import archives
from careledger.sources.archives import REGISTRY_HEADERS
from careledger.sources.raw_files import MISSING_TOKENS, read_csv_records, read_csv_strings, rows_from_records


def _write(folder, name, text, bom=False):
    with open(os.path.join(folder, name), "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


def test_mixed_layouts_bind_by_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # made-up registry extracts: two header orders, a BOM, a quoted line break, a blank cell
    _write(folder, "a_11.csv", "事業所番号,事業所の名称,定員\n0100000001,\"みなと\n第二\",２０\n0100000002,さくら,\n",
           bom=True)
    _write(folder, "b_12.csv", "定員,事業所番号,法人番号\n5,0100000003,1000000000001\n")
    _write(folder, "notes.txt", "not a table\n")
    recs = read_csv_records(spark, folder)
    rows = rows_from_records(recs, REGISTRY_HEADERS).orderBy("source_file", "row_no").collect()
    got = [(r.source_file, r.row_no, r.facility_id, r.facility_name, r.capacity, r.corporation_id) for r in rows]
    assert got == [
        ("a_11.csv", 1, "0100000001", "みなと\n第二", "２０", None),
        ("a_11.csv", 2, "0100000002", "さくら", "", None),
        ("b_12.csv", 1, "0100000003", None, "5", "1000000000001"),
    ]


def test_missing_tokens(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv2")
    os.makedirs(folder)
    _write(folder, "corp.csv", "corporation_id,name,type\n1,NA,\n2,x,null\n")
    rows = read_csv_strings(spark, folder, ["corporation_id", "name", "type"],
                            missing=MISSING_TOKENS).orderBy("row_no").collect()
    assert [(r.corporation_id, r.name, r.type) for r in rows] == [("1", None, None), ("2", "x", None)]
    kept = read_csv_strings(spark, folder, ["corporation_id", "name", "type"]).orderBy("row_no").collect()
    assert [(r.name, r.type) for r in kept] == [("NA", ""), ("x", "null")]


def test_wide_files_blank_and_repeated_headers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv3")
    os.makedirs(folder)
    _write(folder, "wide.csv", ",".join(f"h{i}" for i in range(70)) + "\n" + ",".join(map(str, range(70))) + "\n")
    _write(folder, "odd.csv", "a,,a,b,\n1,2,3,4,\n1,2,3,4,,6\n")
    got = {(r.source_file, r.row_no): r for r in read_csv_records(spark, folder).collect()}
    assert got["wide.csv", 1].record == {f"h{i}": str(i) for i in range(70)}
    assert got["odd.csv", 1].record == {"a": "1", "b": "4"}
    assert [got["wide.csv", 1].overlong, got["odd.csv", 1].overlong, got["odd.csv", 2].overlong] == [False, False, True]


def test_folder_names_with_spaces_and_addresses(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in put", "é")
    os.makedirs(folder)
    _write(folder, "b c.csv", "a\n1\n\n2\n")
    for path in (os.path.dirname(folder), f"file:{os.path.dirname(folder)}/", f"file://{os.path.dirname(folder)}"):
        rows = read_csv_records(spark, path).collect()
        assert sorted((r.source_file, r.row_no, r.record["a"]) for r in rows) == [("é/b c.csv", 1, "1"), ("é/b c.csv", 2, "2")]


def test_archive_is_not_copied():
    """Parting an archive takes memory for its CSV members only, whatever else it holds."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", "x\n1\n")
        # made-up contents that do not compress
        archive.writestr("b.bin", random.Random(1).randbytes(8_000_000))
    batch = pa.RecordBatch.from_pydict({"path": ["/z/r.zip"], "content": [packed.getvalue()]})
    del packed
    tracemalloc.start()
    members = [row for part in archives._members(iter([batch])) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(m["member"], gzip.decompress(m["packed"])) for m in members] == [("a.csv", b"x\n1\n")]
    assert peak < 4_000_000
