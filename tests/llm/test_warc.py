"""Archives hold every page, equal payloads once."""

import base64
import gzip
import hashlib

from regimelens.llm import warc


def test_round_trip(spark):
    # Made-up pages with copies, nulls, line breaks that look like record ends, and one of many chunks.
    html = {1: "<p>a</p>", 2: None, 3: "", 4: "<p>a</p>", 5: "x\r\n\r\ny" * 900, 6: "é" * 5000, 7: "<p>a</p>"}
    pages = spark.createDataFrame([(i, f"http://e.example/{i}" if i % 2 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    archives = warc.write_archives(pages, chunk_bytes=1000)
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    stored = {h or "": i for i, h in sorted(html.items())}
    for i, h in html.items():
        payload = (h or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].record_type == ("response" if stored[h or ""] == i else "revisit")
        assert rows[i].refers_to == (None if stored[h or ""] == i else stored[h or ""])
    for row in archives.collect():
        with gzip.open(row.path.removeprefix("file://")) as f:
            assert f.read(8) == b"WARC/1.1"


def test_short_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, None, "same"), (2, None, "same")], "page_id long, url string, html string")
    kinds = [r.record_type for r in warc.read_archives(warc.write_archives(pages, revisit_bytes=5)).collect()]
    assert kinds == ["response", "response"]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
