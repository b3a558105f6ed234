"""Archives written, read back and compared with the pages."""

from __future__ import annotations

import base64
import hashlib
import os

from decanter.llm.archives import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def made_pages():
    html = [None, "", "<p>é</p>", "<p>é</p>", "<p>é</p>", "x\r\n\r\ny", "long " * 5000] + [f"<i>{i % 90}</i>" * 40 for i in range(120)]
    return [(i * 3, None if i == 5 else f"http://e.com/{i}", h, "clash") for i, h in enumerate(html)]


def test_round_trip(spark, scratch_dir):
    pages = made_pages()
    frame = spark.createDataFrame(pages, SCHEMA)
    manifest = write_archives(frame, f"file://{scratch_dir}/a", shard_bytes=20_000, roll_bytes=2_000)
    again = write_archives(frame.repartition(3), f"file://{scratch_dir}/b", shard_bytes=20_000, roll_bytes=2_000)
    files = sorted(map(tuple, manifest.collect()))
    assert len(files) > 5 and files == sorted(map(tuple, again.collect()))
    assert sorted(f[0] for f in files) == sorted(n for n in os.listdir(f"{scratch_dir}/a") if n.endswith(".gz"))
    assert not os.path.exists(f"{scratch_dir}/a/_temporary")
    keeper = {}
    for page, _, html, _ in pages:
        keeper[html or ""] = page
    got = {r.page_id: r for r in read_archives(spark, f"file://{scratch_dir}/a").collect()}
    assert len(got) == len(pages)
    for page, _, html, _ in pages:
        payload, response = (html or "").encode(), keeper[html or ""] == page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(got[page])[2:6] == (len(payload), digest, "response" if response else "revisit", None if response else keeper[html or ""])
        assert got[page].payload == (payload if response else None)


def test_odd_tables(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/empty")
    assert read_archives(spark, f"{scratch_dir}/empty").count() == 0
    rows = [(None, None, "a", None), (None, None, "a", None), (4, "u v", "b", None), (4, "u v", "b", None)]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/odd")
    got = sorted((r.page_id or 0, r.record_type) for r in read_archives(spark, f"{scratch_dir}/odd").collect())
    assert got == [(0, "response"), (0, "revisit"), (4, "response"), (4, "revisit")]
