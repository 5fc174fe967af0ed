"""WARC archives give back what was written, urls are judged by rule and template, licences by their text."""

from __future__ import annotations

import base64
import gzip
import hashlib
import textwrap
from pathlib import Path

import pytest

from panelq.llm import licenses, url_filter, warc

PAGES = "page_id long, url string, html string, digest string"


def test_archive_round_trip(spark, scratch):
    # Made-up pages: equal ones, an empty one, odd urls and a page of over 16 MB.
    htmls = ["<p>é</p>", "", None, "<p>é</p>", "x" * 17_000_000, "a\r\n\r\nWARC/1.1\r\n\0\0", "<p>é</p>"]
    rows = [(i, [None, "http://x/é y\r\nb: c"][i % 2], h, "d") for i, h in enumerate(htmls)]
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, PAGES), path)
    read = {int(r.record_id): r for r in warc.read_archives(spark, path, payloads=True).collect()}
    assert sorted(read) == list(range(len(htmls)))
    heads = {0: "6", 3: "6", 1: "2"}
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        r = read[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", heads[i]) if i in heads else ("response", None))
        assert r.payload is None if i in heads else bytes(r.payload) == data
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_small_payloads_are_stored_each(spark, scratch):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/a", least_bytes=3)
    read = warc.read_archives(spark, f"{scratch}/a").orderBy("record_id").collect()
    assert [r.record_type for r in read] == ["response", "response", "revisit", "response"]


def test_archives_end_before_they_grow_too_large(spark, scratch):
    # Made-up pages that hardly compress, one of them larger than an archive may be, and two without an id.
    noise = lambda i, n: "".join(hashlib.sha256(f"{i} {j}".encode()).hexdigest() for j in range(n))
    rows = [(i, "u", noise(i, 400 if i == 7 else 20), "") for i in range(200)] + [(None, "u", "lost", ""), (None, "u", noise(3, 20), "")]
    path = f"{scratch}/bounded"
    warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), path, archive_bytes=10_000)
    sizes = [p.stat().st_size for p in Path(path).rglob("part-*")]
    assert len(sizes) > 10 and sum(s > 10_000 for s in sizes) == 1
    read = warc.read_archives(spark, path).collect()
    assert sorted(r.record_id for r in read if r.record_id) == sorted(str(i) for i in range(200))
    assert sorted((r.record_type, r.refers_to or "") for r in read if not r.record_id) == [("response", ""), ("revisit", "3")]


def test_broken_archives_are_refused():
    record = warc.warc_record("1", "u", b"abc", 3, "WRONG", None)
    head, block = next(warc.records_of(gzip.compress(record)))
    with pytest.raises(ValueError, match="digest"):
        warc.read_record(head, block)
    with pytest.raises(ValueError, match="length"):
        next(warc.records_of(gzip.compress(record[:-6] + b"\r\n\r\n")))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.records_of(gzip.compress(record)[:-20]))


RULES = {"com/": "allow", "a.com/x/": "block", "www.a.com/x/": "allow", "b.net/bad": "block"}


def test_hosts_paths_and_rules(spark):
    urls = {
        "HTTP://WWW.A.com/x/1?q=://z": ("www.a.com", "/x/1", "www.a.com/x/", "allow"),
        "http://m.a.com/x/1#f": ("m.a.com", "/x/1", "a.com/x/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://ba.com/x/1": ("ba.com", "/x/1", "com/", "allow"),
        "http://a.com?x://b/c": ("a.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://É.com/p\nq": ("É.com", "/p\nq", "com/", "allow"),
    }
    table = spark.createDataFrame([(i, u, None, "t") for i, u in enumerate(urls)], "page_id long, url string, html string, template string")
    rows = url_filter.judge_urls(table, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(urls.values())
    assert url_filter.judge_urls(table.limit(0), RULES).count() == 0


def test_templates_learn_from_rules(spark):
    # Rules know only some spam sections; a section that leads to variable pages is judged with its template.
    urls = [f"http://b.net/u{i}/{'spam' if i % 2 else 'news'}" for i in range(200)]
    rules = {f"b.net/u{i}/spam": "block" for i in range(1, 60, 2)}
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.template for r in rows} == {"/*/spam", "/*/news"}
    assert all((r.verdict == "block") == r.path.endswith("spam") for r in rows)


def test_long_paths_are_read_to_their_end(spark):
    way = "/".join(f"d{i}" for i in range(20))
    urls = [f"http://b.net/u{i}/{way}/{'spam' if i % 2 else 'news'}" for i in range(200)]
    rules = {f"b.net/u{i}/{way}/spam": "block" for i in range(1, 60, 2)}
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == 200 and all((r.verdict == "block") == r.path.endswith("spam") for r in rows)


def test_sections_are_merged_by_their_labels(spark):
    # The rules block nearly all labelled pages of two sections and hardly any of the third.
    blocked = {"casino": 19, "pills": 20, "news": 1}
    urls = [f"http://b.net/{section}/p{i}" for section in blocked for i in range(60)]
    rules = {f"b.net/{s}/p{i}": "block" if i - 10 < n else "allow" for s, n in blocked.items() for i in range(10, 30)}
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    sections = {r.path.split("/")[1]: r.template.split("/")[1] for r in rows.collect()}
    assert sections == {"casino": "casino|pills", "pills": "casino|pills", "news": "news"}


@pytest.mark.parametrize("pages", [1, 10])
def test_small_sections_without_rules_stay_allowed(spark, pages):
    sections = ["es", "fr", *(f"s{i}" for i in range(30))]
    urls = [f"http://b.net/{section}/{section}{page}" for section in sections for page in range(pages)]
    urls += [f"http://b.net/s1/deep/{section}/x{page}" for section in sections for page in range(pages)]
    rules = {"net/es/": "block", "net/fr/": "block", "b.net/s1/deep/es/": "block"}
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls) and all((r.verdict == "block") == (r.rule is not None) for r in rows)


def test_licenses_by_canonical_text(documents):
    mit = next(text for name, text in licenses.known_licenses() if name == "MIT")
    texts = [
        "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,").replace("SUBLICENSE", "sub­licence".replace("\u00ad", "")),
        mit + " And more.", "Some text.\nreleased under the MIT licence\nmore", None, "", "All rights reserved.",
    ]
    rows = licenses.scan_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [r.license_id for r in rows] == ["MIT", None, None, None, None, None]
    assert rows[2].notices == ["MIT"] and [r.text_digest is None for r in rows] == [False, False, False, True, True, True]
    assert licenses.scan_licenses(documents([])).count() == 0


def test_long_licenses_whatever_their_lines(documents):
    known = {}
    for name, text in licenses.known_licenses():
        known.setdefault(name, text)
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"]
    texts = []
    for name in names:
        # The advice after the terms shows sample copyright lines, which new line breaks would tear apart.
        terms = known[name].partition(licenses.END_OF_TERMS)[0]
        terms = "\n".join(line for line in terms.split("\n") if not licenses.COPYRIGHT_LINE.match(line))
        for width in (50, 90):
            lines = textwrap.wrap(terms.upper() if width == 50 else terms, width, break_long_words=False, break_on_hyphens=False)
            texts.append("Copyright 2021 Someone Else\n\n" + "\n\n  ".join(lines))
    texts.append(known["GPL-3.0-only"].replace("free", "paid"))
    rows = licenses.scan_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [r.license_id for r in rows] == [name for name in names for _ in range(2)] + [None]
