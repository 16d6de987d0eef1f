"""Archives read back what was written; main text is what the article holds. All pages are made up."""

import hashlib
import io
import time
import zipfile

import pyarrow as pa
import pytest

from storelens.llm import web_archive

LONG = "<p>" + "long page " * 20 + "</p>"


@pytest.mark.parametrize("zip64", [False, True])
def test_members_are_where_the_directory_says(zip64):
    members = [("a.txt", b"first"), ("dir/b", b""), ("c", b"third" * 100)]
    packed = b"".join(web_archive.pack(members, zip64))
    with zipfile.ZipFile(io.BytesIO(packed)) as other:
        assert other.testzip() is None and {n: other.read(n) for n in other.namelist()} == dict(members)
    found = web_archive.locate(pa.BufferReader(packed))
    assert {name: packed[at : at + size] for name, (at, size) in found.items()} == dict(members)
    with pytest.raises(web_archive.ArchiveError):
        web_archive.locate(pa.BufferReader(b"no archive"))


@pytest.mark.parametrize("archive_bytes", [1, 1 << 20])
def test_pages_round_trip(spark, archive_bytes):
    html = {5: LONG, 3: LONG, 4: "short", 6: "short", 7: None, 8: "", 9: "é" * 60, -1: LONG + "x"}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://h/ü {i}\n", h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    found = {r["page_id"]: r for r in web_archive.read_archives(web_archive.write_archives(pages, archive_bytes=archive_bytes, zip64=archive_bytes == 1)).collect()}
    assert set(found) == set(html)
    for i, text in html.items():
        payload, r = (text or "").encode(), found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if i == 5 else ("response", None))
        assert r["payload"] == (None if i == 5 else payload)
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0))).count() == 0


def _page(number, body):
    return (
        f"<html><head><title>T{number}</title><style>p{{}}</style></head><body class='has-sidebar'><header>Shop</header>"
        f"<nav><li>menu {number}</nav><div class=cookie-notice>We use {number}</div>{body}<footer>&copy; {number}</footer></body></html>"
    )


def _words(number, count=60):
    return " ".join(f"w{number * 1000 + i}" for i in range(count))


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "http://h/a", LONG), (1, "http://h/b", LONG), (None, None, None)], "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(pages)).collect()
    size = len(LONG.encode())
    assert sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found), key=repr) == [
        (1, size, "response", None), (None, 0, "response", None), (None, size, "response", None)
    ]
