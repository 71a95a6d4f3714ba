"""Scans and sinks on files laid out here: shapefiles, zipped archives, CSV."""

from __future__ import annotations

import csv
import io
import os
import struct
import tempfile
import zipfile

from geopanel.sources.archives import read_annual_archives
from geopanel.sources.csv import read_headed_csv, write_headed_csv
from geopanel.sources.shapefile import read_shapefiles


def _shp_header(words: int, shape_type: int = 5) -> bytes:
    # File code 9994, five unused ints, length in 16-bit words (big endian);
    # version 1000 and shape type (little endian); bounding box; z and m ranges.
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words)
            + struct.pack("<2i", 1000, shape_type)
            + struct.pack("<4d", 0.0, 0.0, 2.0, 2.0) + struct.pack("<4d", 0, 0, 0, 0))


def _polygon(rings) -> bytes:
    pts = [p for r in rings for p in r]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i", 5) + struct.pack("<4d", 0.0, 0.0, 2.0, 2.0)
    body += struct.pack("<2i", len(rings), len(pts)) + struct.pack(f"<{len(starts)}i", *starts)
    body += b"".join(struct.pack("<2d", x, y) for x, y in pts)
    return body


def _dbf(rows) -> bytes:
    fields = [("GEO_ID", b"C", 6), ("STATE", b"C", 2), ("COUNTY", b"C", 3), ("NAME", b"C", 8),
              ("LSAD", b"C", 6), ("CENSUSAREA", b"N", 12)]
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, _, w in fields)
    out = struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(rows), header_len, record_len)
    for name, kind, width in fields:
        out += struct.pack("<11sc4xBB14x", name.encode(), kind, width, 0)
    out += b"\r"
    for deleted, values in rows:
        rec = b"*" if deleted else b" "
        for (_, kind, width), v in zip(fields, values):
            rec += v.encode().rjust(width) if kind == b"N" else v.encode().ljust(width)
        out += rec
    return out + b"\x1a"


def test_shapefile_laid_out_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="shp-")
    ring_a = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)]
    ring_b = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (1.0, 1.0)]
    records = [_polygon([ring_a, ring_b]), struct.pack("<i", 0), _polygon([ring_b])]
    shp, shx, offset = b"", b"", 50
    for i, body in enumerate(records, start=1):
        shp += struct.pack(">2i", i, len(body) // 2) + body
        # Index entry: offset and content length of the record, in 16-bit words.
        shx += struct.pack(">2i", offset, len(body) // 2)
        offset += 4 + len(body) // 2
    with open(os.path.join(folder, "part.shp"), "wb") as f:
        f.write(_shp_header(50 + len(shp) // 2) + shp)
    with open(os.path.join(folder, "part.shx"), "wb") as f:
        f.write(_shp_header(50 + len(shx) // 2) + shx)
    with open(os.path.join(folder, "part.dbf"), "wb") as f:
        f.write(_dbf([(False, ["g1", "01", "001", "One", "County", "12.5"]),
                      (False, ["g2", "01", "002", "Two", "city", "0.25"]),
                      (True, ["g3", "01", "003", "Gone", "County", "1"])]))
    for per_partition in (100, 1):
        df = read_shapefiles(spark, folder, records_per_partition=per_partition)
        rows = {r["geo_id"]: r for r in df.collect()}
        assert set(rows) == {"g1", "g2"}
        assert rows["g1"]["census_area"] == 12.5 and rows["g2"]["lsad"] == "city"
        assert rows["g2"]["geometry"] is None
        got = [[(p["x"], p["y"]) for p in ring] for ring in rows["g1"]["geometry"]]
        assert got == [ring_a, ring_b]


def _member(rows, header) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, quoting=csv.QUOTE_NOTNULL)
    w.writerow(header)
    for r in rows:
        w.writerow([r.get(h) for h in header])
    return buf.getvalue()


def test_archives_by_manifest_and_header_names(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    cols = ["a", "b", "c"]
    rows = [{"a": "007", "b": "", "c": None}, {"a": "12.0", "b": "x y", "c": "z"}]
    with zipfile.ZipFile(os.path.join(folder, "old_1989.zip"), "w") as zf:
        zf.writestr("1989.csv", _member(rows[:1], cols))
        zf.writestr("decoy.csv", "a,b,c\nno,no,no\n")
    with zipfile.ZipFile(os.path.join(folder, "new_1990.zip"), "w") as zf:
        zf.writestr("by/1990.csv", _member(rows[1:], ["c", "a", "b", "extra"]))
    with zipfile.ZipFile(os.path.join(folder, "new_1991.zip"), "w") as zf:
        zf.writestr("by/1991.csv", "a,b,c\nnot,wanted,year\n")
    manifest = [(1989, "old_1989.zip", "1989.csv"), (1990, "new_1990.zip", "by/1990.csv")]
    got = sorted(tuple(r) for r in read_annual_archives(spark, folder, manifest, cols).collect())
    assert got == [("007", "", None), ("12.0", "x y", "z")]


def test_csv_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/t"
    df = spark.createDataFrame([("01001", " a b ", None), ("00002", "12.0", "NA-not")],
                               "fips string, v string, w string")
    df.write.option("header", True).option("nullValue", "NA") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    back = read_headed_csv(spark, folder, null_token="NA")
    assert back.columns == ["fips", "v", "w"]
    assert sorted(tuple(r) for r in back.collect()) == [("00002", "12.0", "NA-not"),
                                                        ("01001", " a b ", None)]
    write_headed_csv(df.select("fips"), folder)
    assert sorted(r[0] for r in read_headed_csv(spark, folder).collect()) == ["00002", "01001"]
