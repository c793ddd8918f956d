"""Archives, syncmer fingerprints and licence notices."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from lakelayers.llm import archives, licenses, syncmers

HTML = b"<p>\r\n\r\nWARC/1.1 \xc3\xa9</p>" * 8


def arc(version, fields, records):
    block = f"{version} 0 test\n{fields}\n".encode()
    made = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(block), block)
    for url, more, payload in records:
        body = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n" + payload
        made += f"{url} 1.2.3.4 20010203040506 text/html {more}{len(body)}\n".encode() + body + b"\n"
    return made


def test_both_arc_versions_become_warc_and_read_back(spark, tmp):
    import os

    os.mkdir(f"{tmp}/arc")
    first = [("http://a/x y", "", HTML), ("http://a/2", "", b"small"), ("http://a/3", "", b"small"), ("http://a/4", "", b"")]
    with open(f"{tmp}/arc/1.arc", "wb") as file:
        file.write(arc(1, "URL IP-address Archive-date Content-type Archive-length", first))
    second = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    with open(f"{tmp}/arc/2.arc.gz", "wb") as file:
        file.write(gzip.compress(arc(2, second, [("http://b/", "200 - - 0 2.arc ", HTML)])))
    records = archives.read_archives(spark, f"{tmp}/arc")
    archives.write_warc(archives.to_warc(records, [F.col("header")["URL"]]), f"{tmp}/warc")
    back = archives.read_archives(spark, f"{tmp}/warc", archives.warc_records)
    whole = {r.header["WARC-Target-URI"]: (r.header["WARC-Type"], bytes(r.payload), r.header["WARC-Date"]) for r in back.collect()}
    date = "2001-02-03T04:05:06Z"
    assert whole == {
        "http://a/x y": ("response", HTML, date), "http://a/2": ("response", b"small", date), "http://a/3": ("response", b"small", date),
        "http://a/4": ("response", b"", date), "http://b/": ("revisit", b"", date),
    }
    found = archives.resolved(back).where("type = 'revisit'").first()
    assert (found.payload_bytes, found.payload_digest) == (len(HTML), hashlib.sha256(HTML).hexdigest())


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="before its declared length"):
        list(archives.arc_records(arc(1, "URL IP-address Archive-date Content-type Archive-length", [("u", "", HTML)])[:-9], "x"))


def test_fingerprints_agree_with_their_definition(spark):
    words = [f"w{i * i % 997}" for i in range(400)]
    edited = [*words[:200], "other", *words[201:]]
    passage = [f"v{i}" for i in range(300)] + words[50:250] + [f"u{i}" for i in range(300)]
    chinese = "".join(chr(0x4E00 + i * i % 3001) for i in range(200))
    other = "".join(chr(0x6E00 + i * i % 2003) for i in range(200))
    texts = [" ".join(words), " ".join(edited), " ".join(passage), chinese, chinese[:100] + other[:100], other, "a b", " a\nb ", None, " \n", "a " * 50]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, anchors string").repartition(3)
    made = table.select("id", syncmers.word_hashes(F.col("text")).alias("h"), syncmers.fingerprint(F.col("text")).alias("f"))
    rows = made.select("*", syncmers.as_string(F.col("f")).alias("s")).orderBy("id").collect()
    for row in rows:
        runs = [row.h[i : i + 16] for i in range(max(len(row.h) - 15, min(len(row.h), 1)))]
        places = [i for i, r in enumerate(runs) if len(r) < 16 or min(r) in (r[0], r[-1])]
        assert [sum(row.f.gaps[: n + 1]) for n in range(len(row.f.gaps))] == places
        assert len(row.f.anchors) == len(places) and len(row.s) == 10 * len(places)
    sets = [set(r.f.anchors) for r in rows]
    pairs = made.select("id", "f").alias("a").crossJoin(made.select(F.col("id").alias("to"), F.col("f").alias("g")))
    like = {(r.id, r.to): r.like for r in pairs.select("id", "to", syncmers.likeness(F.col("f"), F.col("g")).alias("like")).collect()}
    for (i, j), value in like.items():
        assert value == pytest.approx(len(sets[i] & sets[j]) / len(sets[i] | sets[j]) if sets[i] | sets[j] else 1)
    assert 0.8 < like[0, 1] < 1 and like[0, 2] > 0.1  # one changed word, and a shared passage
    assert like[3, 4] > 0.2 > like[3, 5] == 0  # half of a text without spaces
    assert rows[6].s == rows[7].s != "" and rows[8].s == rows[9].s == ""


def test_notices_agree_with_all_comparisons(spark):
    lines = [n for _, n in licenses.NOTICES] + ["Licensed under the Apache License Version 2.0!", "the MIT License", "word " * 90, "", "rights", "All rights reserved"]
    docs = spark.createDataFrame([(i, f"text\r\n{t}\nmore", "x") for i, t in enumerate(lines)] + [(99, None, "x")], "id int, text string, dice string")

    def pairs(text):
        words = "".join(c.lower() if c.isalnum() else " " for c in text).split()
        return {*zip(words, words[1:])}

    dice = lambda a, b: 2 * len(a & b) / (len(a) + len(b)) if a and b else 0
    expected = {}
    for i, line in enumerate(lines):
        value, name = min((-dice(pairs(line), pairs(n)), k) for k, n in licenses.NOTICES)
        if value <= -0.8:
            expected[i] = (2, name, pytest.approx(-value))
    assert {r.id: (r.line_no, r.license, r.dice) for r in licenses.find_notices(docs, "id", "text").collect()} == expected


def test_notices_run_across_lines_and_whole_licences_are_known(spark):
    known = dict(licenses.NOTICES)
    bsd = "Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."
    header = licenses.GNU_HEADER.format(kind="General", version="3").replace("\n", "\n# ")
    texts = [
        known["MIT"].replace("<year> <copyright holders>", "2001 Somebody"),
        f"# A tool.\n#\n# {header}\nimport os",
        f"// Words before.\n// {bsd}\nmore",
        "first\nA long paragraph about a tool. Released under the MIT License. It goes on for a while.\nAll rights\nreserved.",
        known["GPL-3.0-only"],
        "nothing of the kind, and all rights are reserved for others",
        known["GPL-2.0-only"] + "\n\n" + known["GPL-3.0-only"],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = sorted((r.id, r.line_no, r.license) for r in licenses.find_notices(docs, "id", "text").collect())
    assert [(i, name) for i, _, name in found] == [
        (0, "MIT"), (1, "GPL-3.0-or-later"), (2, "BSD-3-Clause"), (3, "MIT"), (3, "all-rights-reserved"), (4, "GPL-3.0-only"),
        (6, "GPL-2.0-only"), (6, "GPL-3.0-only"),
    ]
    assert [line for i, line, _ in found if i in (1, 2, 3)] == [3, 2, 2, 3]


def test_notices_behind_many_spaces_and_repeated_ones_are_found(spark):
    docs = spark.createDataFrame([(1, " " * 50 + "All rights reserved."), (2, "Released under the MIT License. " * 12)], "id int, text string")
    found = sorted((r.id, r.license) for r in licenses.find_notices(docs, "id", "text").collect())
    assert found == [(1, "all-rights-reserved")] + [(2, "MIT")] * 12
