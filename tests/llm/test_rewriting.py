"""Periodic runs, fill-in-middle and URL rules against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sluice.llm import fill_in_middle, periodic_runs, url_filter


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at + period - start >= max(24, 3 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def repetitive_texts() -> list[str | None]:
    draw = random.Random(5)
    texts: list[str | None] = [None, "", "  \n", "a " * 500, "a b " * 40 + "c " * 40]
    for _ in range(150):
        words: list[str] = []
        while len(words) < draw.choice([30, 200, 900]):
            phrase = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.choice([1, 2, 5, 9, 20, 60, 130]))]
            if draw.random() < 0.4:
                phrase = phrase[:3] * draw.randint(1, 12) + phrase
            words += phrase * draw.choice([1, 2, 3, 4, 7])
            words = words[: len(words) - draw.randint(0, 2)]
        texts.append(" ".join(words))
    one, other = "a", "ab"
    while len(other) < 3000:
        one, other = other, other + one
    return [*texts, " ".join(other), "\u00a0 x\x1cy \r\n" * 30]


def test_runs_match_every_period(spark):
    texts = repetitive_texts()
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    rows = {row.doc_id: row for row in periodic_runs.periodic_runs(docs).collect()}
    report = {row.doc_id: row for row in periodic_runs.run_report(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words)
        assert [tuple(run) for run in rows[k].runs] == expected
        gone = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert rows[k].text == " ".join(word for at, word in enumerate(words) if at not in gone)
        best = max(expected, key=lambda run: (run[1] / run[2], -run[0]), default=(None,) * 3)
        assert (report[k].n_runs, report[k].start, report[k].length, report[k].period) == (len(expected), *best)


@pytest.fixture(scope="module")
def cut_texts():
    odd = [None, "", "\n", "\n\n\n", "one line", "a\n<M>\nb", "é\r\n😀\n\u2028x\n$1 \\ {2}\n", "x" * 300_000 + "\n" + "y", "line\n" * 200_000]
    return odd + ["".join(f"{k} {line}\n" for line in range(k)) + "end" for k in range(1, 40)]


def test_documents_are_cut_at_line_breaks_and_rebuilt(spark, cut_texts):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(cut_texts)], "doc_id long, text string, form string")
    prefix, middle, suffix = fill_in_middle.three_parts()
    rows = fill_in_middle.rearranged(docs).select("*", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"), fill_in_middle.original().alias("before")).collect()
    assert len(rows) == len(cut_texts)
    for row in rows:
        text = cut_texts[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert row.n == len(lines) and row.before == text
        if row.form == "plain":
            assert row.text == text and (not text or "<M>" in text)
            continue
        assert row.text == {"psm": f"<P>{row.prefix}<S>{row.suffix}<M>{row.middle}", "spm": f"<S>{row.suffix}<P>{row.prefix}<M>{row.middle}"}[row.form]
        assert not row.suffix or all(not part or part.endswith("\n") for part in (row.prefix, row.middle))
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearranged(docs, rate=0).where("form <> 'plain'").count() == 0
    assert fill_in_middle.rearranged(docs.where("false")).count() == 0


def plain_verdict(url: str | None, rules: list) -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, None, "allow"))[1:])


@pytest.mark.parametrize("broadcast", [True, False])
def test_verdicts_match_every_rule(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULES", 10)
    listed = [*url_filter.SITE_RULES, ("org", "", "block"), ("b.org", "/x/y/", "allow"), *((f"s{k}.io", f"/{k % 7}/", "block") for k in range(0, 5000, 2))]
    urls = [None, "", "no scheme/x", "://", "http://", "HTTP://WWW.Example.COM/en/1?x://y", "http://example.com", "http://example.com?/en/", "http://a.example.com/en/", "http://myexample.com/en/x"]
    urls += ["http://user@b.org:80/x/y/z", "http://a.b.org/x/y/", "http://a.b.org/x/y", "http://x.net/es/\n/a", "http://x.net//es/", "ftp://É.net/fr/#/es/", "a://b.com/" + "x/" * 5000, "http://" + "a." * 5000 + "net/es/"]
    urls += [f"https://w.s{k}.io/{k % 7}/p" for k in range(600)] + ["http://q.example.com/en/9"] * 50
    pages = spark.createDataFrame([(k // 2, url, "r") for k, url in enumerate(urls)], "page_id long, url string, rule string").repartition(3)
    rows = url_filter.judged(pages, spark.createDataFrame(listed + [("net", "/es/", "allow")], "host string, path string, verdict string"))
    expected = [(k // 2, *plain_verdict(url, listed)) for k, url in enumerate(urls)]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected, key=str)
    assert url_filter.judged(pages.where("false"), spark.createDataFrame([], "host string, path string, verdict string")).count() == 0


def test_bloom_filter_passes_all_listed_and_few_others(spark):
    rules = spark.range(20_000).selectExpr("concat('a', id, '.com/') AS url")
    blocks = 20_000 // url_filter.RULES_PER_BLOCK + 1
    words = {row.block: row for row in url_filter.bloom_filter(rules, blocks).collect()}
    asked = spark.range(40_000).selectExpr("id", "concat('a', id, '.com/') AS url")
    hashed = asked.select("id", url_filter.F.pmod(url_filter.F.xxhash64("url"), url_filter.F.lit(blocks)).alias("block"), *[bit.alias(f"b{k}") for k, bit in enumerate(url_filter.bits("url"))]).collect()
    passed = [row.id for row in hashed if row.block in words and all(words[row.block][f"w{k}"] & row[f"b{k}"] for k in range(url_filter.WORDS))]
    assert len([x for x in passed if x < 20_000]) == 20_000
    assert len(passed) < 20_400


def test_standing_rules_on_landed_pages(spark, sf001):
    rows = url_filter.url_verdicts(spark, sf001).collect()
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(((page.page_id, *plain_verdict(page.url, url_filter.SITE_RULES)) for page in pages), key=str)
