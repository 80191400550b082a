"""Mixing, archives, token counts, benchmark matching, urls and licences."""

import hashlib
import os
import random
import textwrap
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_rows import ODD, SCHEMA, documents, prose
from remitmatch.llm import decontamination, license_texts, licenses, mixing, token_counts, url_filter, warc
from remitmatch.llm.jobs import URL_RULES
from remitmatch.session import scratch_dir


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(documents(900) + ODD, SCHEMA).withColumn("mix", F.lit(1)).withColumn("size", F.lit(2))
    rows = mixing.mix_sources(docs, mixing.word_count("text")).collect()
    assert len(rows) == 905
    taken, target = defaultdict(int), {}
    for r in rows:
        m = r["mix"]
        assert m["size"] == len((r["text"] or "").split()) and 0 <= m["copies"] <= 3
        taken[r["source"]] += m["copies"] * m["size"]
        target[r["source"]] = m["target"]
    assert all(abs(taken[s] - target[s]) < 60 for s in ("src0", "src1", "src2"))
    again = mixing.mix_sources(docs.repartition(7), mixing.word_count("text")).collect()
    assert sorted((r["doc_id"], r["mix"]["copies"]) for r in rows) == sorted((r["doc_id"], r["mix"]["copies"]) for r in again)


def test_grades_change_the_odds(spark):
    docs = spark.createDataFrame(documents(900), SCHEMA).withColumn("grade", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(3))
    mix = mixing.mix_sources(docs, F.lit(10), total_share=0.4, grade=F.col("grade"))
    share = {r["grade"]: r["copies"] for r in mix.groupBy("grade").agg(F.avg("mix.copies").alias("copies")).collect()}
    assert 0.15 < share[1] < 0.25 and 0.5 < share[3] < 0.7


def test_documents_without_ids_draw_their_own_lots(spark):
    docs = spark.createDataFrame(documents(900), SCHEMA).withColumn("doc_id", F.lit(None).cast("long"))
    mix = mixing.mix_sources(docs, mixing.word_count("text"), grade=F.col("n_chars") % 3 + 1).groupBy("source").agg(
        F.sum(F.col("mix.copies") * F.col("mix.size")).alias("taken"), F.first("mix.target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) < 100 for r in mix.collect())


def test_excess_is_shared_by_weight():
    assert mixing.share_out(100, [1, 2, 3], [90, 90, 20]) == [80 / 3, 160 / 3, 20]
    assert mixing.share_out(100, [], []) == [] and mixing.share_out(10, [1, 1], [3, 3]) == [3, 3]


def test_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), F.lit(1)).count() == 0


def test_archives_survive_record_starts_inside_pages(spark):
    """The pages hold text that looks like the start of a record, whole records included (made up for the test)."""
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rnd = random.Random(3)
    pages = [(i, f"http://a.example/{i}", "é" * rnd.randint(0, 300) + fake * (i % 4) + "x" * rnd.randint(0, 90)) for i in range(300)]
    pages += [(301, None, None), (302, "http://b.example/\r\nX: 1", ""), (303, "u", "WARC/1.1\r\n"), (304, "u", "same" * 50), (305, "u", "same" * 50), (306, "u", "tiny"), (307, "u", "tiny")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("id", F.lit(1)).repartition(3)
    path = scratch_dir(spark, "archives")
    warc.write_archives(df, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(pages)
    first = {}
    for i, _, html in pages:
        body = (html or "").encode()
        original = first.setdefault(body, i) if len(body) >= 100 else i
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert r["intact"]


def test_archives_read_with_other_partitions_than_at_first(spark):
    """Executors may come and go between reading the archives and using the records. The record inside the pages is made up."""
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(i, "u", f"{i} " * 50 + fake + "tail") for i in range(200)] + [(5, "u", "again")]
    path = scratch_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), path)
    records = warc.read_archives(spark, path)
    before = spark.conf.get("spark.sql.files.minPartitionNum")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "40")
        got = records.collect()
    finally:
        spark.conf.set("spark.sql.files.minPartitionNum", before) if before else spark.conf.unset("spark.sql.files.minPartitionNum")
    digests = sorted(hashlib.sha256(html.encode()).hexdigest() for _, _, html in pages)
    assert sorted(r["payload_digest"] for r in got) == digests and all(r["intact"] for r in got)
    heads = [r["value"] for r in spark.read.text(path).where("value like 'WARC-Record-ID%' or value like 'WARC-Date%'").collect()]
    assert len(set(h for h in heads if "ID" in h)) == 201 and sum(h.startswith("WARC-Date: 2") for h in heads) == 201


def test_pages_crawled_twice_under_one_id_keep_both_payloads(spark):
    old, new = "<p>old</p>" * 20, "<p>new</p>" * 20
    pages = spark.createDataFrame([(1, "http://a/", old), (2, "http://b/", old), (2, "http://b/", new)], "page_id long, url string, html string")
    path = scratch_dir(spark, "test-archives")
    warc.write_archives(pages, path)
    got = sorted((r["page_id"], r["record_type"], r["payload_digest"], r["refers_to"] or 0) for r in warc.read_archives(spark, path).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == [(1, "response", digest(old), 0), (2, "response", digest(new), 0), (2, "revisit", digest(old), 1)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(1)
    signs = [" ", " ", "\n", "\t", "a", "the", "'s", "1", "!", ".", "é", "\xa0", "中", "😀", "\u0558", "<|endoftext|>", "\r\n", "x" * 200]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + ODD
    got = {r["doc_id"]: r for r in token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA).withColumn("n_tokens", F.lit("x")), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 1024), repr(text)


def edit_distance_within(item, text):
    """Smallest edits between an item and any part of a text, by the textbook recurrence."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rnd = random.Random(8)
    for _ in range(200):
        item, text = ("".join(rnd.choice("abc") for _ in range(rnd.randint(1, n))) for n in (90, 120))
        assert decontamination.closest_passage(item, text)[0] == edit_distance_within(item, text)


def test_benchmark_items_with_edits_are_found(spark):
    items = [(i, prose("en", 30, 100 + i)) for i in range(12)] + [(50, None), (51, "")]
    rows, expected = documents(40) + ODD, set()
    rnd = random.Random(5)
    for i, item in items[:12]:
        plain = decontamination.plain(item)
        budget = int(len(plain) * 0.05)
        for edits in (0, budget, 4 * budget):
            text = list(item.upper() if edits == 0 else plain)
            for at in rnd.sample(range(len(text)), edits):
                text[at] = "#" if edits == 0 else "q"
            doc = 1000 + 100 * i + edits
            rows.append((doc, "Before it. " + "".join(text) + " after", "en", "s", 1))
            if edit_distance_within(plain, decontamination.plain(rows[-1][1])) <= budget:
                expected.add((doc, i))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("item_id", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, bench, items_at_once=5).collect()}
    assert got == expected and len(expected) >= 24
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_items_are_not_found_inside_words(spark):
    docs = spark.createDataFrame([(1, "We concatenate."), (2, "A cat!"), (3, "cat"), (3, "cat")], "doc_id long, text string")
    got = decontamination.contaminated(docs, spark.createDataFrame([(1, "Cat")], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in got.collect()) == [2, 3, 3]


def test_urls(spark):
    urls = [None, "no scheme", "http://ES.Example.ORG/es/1", "http://example.org/en/12", "http://a.org/x", "http://a.org", "http://b.com/de/?q=1",
            "https://m.casino-win.example.net/en/5", "https://library.example.net/en/5", "x://notexample.org/es/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("features", F.lit(1))
    got = {r["page_id"]: r for r in url_filter.judge_urls(df, url_filter.train_url_model(url_filter.labelled_urls(spark)), URL_RULES).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(10)] == [
        (None, "allow"), (None, "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, "allow"),
        ("com/de/", "block"), (None, "block"), (None, "allow"), ("org/", "allow")]
    assert (got[2]["host"], got[6]["path"], got[0]["host"], got[1]["path"]) == ("es.example.org", "/de/", "", "")


def verdicts(urls, model):
    return {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(urls, model).collect()}


def test_hosts_outside_the_training_table_are_judged_by_their_parts(spark):
    unwanted = ["casino-win", "free-bets", "cheap-pills", "ads-track", "spam-farm", "bet365", "roulette-royal"]
    wanted = ["theren", "thering", "harbour-history", "village-school"]
    table = url_filter.labelled_urls(spark)
    assert not [r["site"] for r in table.collect() if any(name in r["site"] for name in unwanted + wanted)]
    df = spark.createDataFrame([(name, f"https://m.{name}.example.net/en/5") for name in unwanted + wanted], "page_id string, url string")
    assert verdicts(df, url_filter.train_url_model(table)) == {**dict.fromkeys(unwanted, "block"), **dict.fromkeys(wanted, "allow")}


def test_url_model_on_held_out_hosts(spark):
    rows = url_filter.labelled_urls(spark).collect()
    right = {0.0: [], 1.0: []}
    for fold in range(3):
        model = url_filter.train_url_model(spark.createDataFrame([r for i, r in enumerate(rows) if i % 3 != fold]).coalesce(1))
        held_out = {r["site"]: r["label"] for i, r in enumerate(rows) if i % 3 == fold}
        urls = spark.createDataFrame([(site, "https://" + site) for site in held_out], "page_id string, url string")
        for site, verdict in verdicts(urls, model).items():
            right[held_out[site]].append((verdict == "block") == (held_out[site] == 1.0))
    assert sum(map(len, right.values())) == len(rows)
    assert sum(right[0.0]) >= 0.9 * len(right[0.0])
    assert sum(right[1.0]) >= 0.6 * len(right[1.0])


def test_empty_repeated_and_very_long_urls(spark):
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    long = "https://a.com/" + "garden/" * 30000
    rows = [(1, long), (1, long), (None, "https://jackpot-casino-slots.net/"), (None, "https://jackpot-casino-slots.net/"), (2, "https://?q")]
    df = spark.createDataFrame(rows, "page_id long, url string")
    assert url_filter.judge_urls(df.where("page_id = 9"), model, URL_RULES).collect() == []
    got = [(r["page_id"], r["host"], len(r["path"]), r["verdict"]) for r in url_filter.judge_urls(df, model).collect()]
    assert Counter(got) == Counter({(1, "a.com", len(long) - 13, "allow"): 2, (None, "jackpot-casino-slots.net", 1, "block"): 2, (2, "", 0, "allow"): 1})


def test_licenses(spark):
    mit = license_texts.TEXTS["MIT"]
    texts = ["Copyright (c) 2020 Someone\n" + mit.upper(), "A line.\n* Released under the MIT Licence!\nlicensed under CC BY-NC 4.0", "released under the MIT License, or not", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit(1))
    got = {(r["doc_id"], r["license"], r["whole_text"]) for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).collect()}
    assert got == {(0, "MIT", True), (1, "MIT", False), (1, "CC-BY-NC-4.0", False)}


def rewrapped(text, width):
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in text.strip().split("\n\n"))


def test_licenses_match_at_every_width(spark):
    # The holders are made up for the test.
    heads = ["", "Copyright (c) 2020 Some One\n", "Copyright 2020 Some One\nAll rights reserved.\n\n", "Copyright The Some Authors\n\n", "(c) 2019 A\n© 2020 B\n\n"]
    cases = [(name, head + rewrapped(license_texts.TEXTS[name], width)) for name in ("MIT", "ISC", "0BSD") for width in (*range(60, 82), 120, 9999) for head in heads]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {(r["doc_id"], r["license"], r["whole_text"], r["places"]) for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).collect()}
    assert got == {(i, name, True, 1) for i, (name, _) in enumerate(cases)}
    cut = license_texts.TEXTS["MIT"].replace("COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, ", "")
    assert licenses.scan_licenses(spark.createDataFrame([(1, cut)], "doc_id long, text string"), licenses.known_licenses(spark)).count() == 0


def test_complete_licenses_with_and_without_titles(spark):
    # The holder is made up for the test.
    mit = "{}\n\nCopyright (c) 2020 Some One\n\n" + rewrapped(license_texts.TEXTS["MIT"], 78)
    cases = [("MIT", mit.format(title)) for title in ("The MIT License (MIT)", "MIT License", "")]
    for name in license_texts.LONG_TEXTS:
        text = license_texts.long_text(name)
        # What follows these words has lines of its own, which a new width would join.
        cases += [(name, text), (name, rewrapped(text.partition("How to Apply These Terms")[0], 100))]
    gpl = license_texts.long_text("GPL-3.0")
    cases += [("GPL-3.0", gpl[gpl.index("Preamble"):gpl.index("How to Apply")])]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).where("whole_text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(cases)}
