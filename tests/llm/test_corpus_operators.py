"""Corpus operators against brute-force versions on small rows, odd rows included.

All texts, addresses, numbers and labels are made up for the tests.
"""

import gzip
import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination, licenses, line_templates, near_duplicates, packing, personal_data, toxicity, url_filter
from quarry.llm.components import connected_components
from quarry.llm.order_minhash import order_minhash
from quarry.llm.warc import derived_records, head_and_body, headers_of, read_page

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
LONG = " ".join(rng.choices(VOCABULARY, k=30_000))


def prose(n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def edited(text, n):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n):
        words[i] = "new" + str(rng.random())
    return " ".join(words)


def table(spark, texts):
    """Documents with a null-filled extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, length int")


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    links = spark.createDataFrame([*chain, (11, 10), (5, 5), (7, 3), (3, 9), (None, 1)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 10 for i in range(10, 41)}, 3: 3, 7: 3, 9: 3}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    base, other = prose(120), prose(90)
    passage = prose(40)
    texts = [base, base, base.upper(), *(edited(base, rng.randint(1, 6)) for _ in range(25)), other, edited(other, 2),
             *(f"{passage} {prose(20)}" for _ in range(12)), None, "", " \n", "one two", "One  two", LONG, edited(LONG, 40)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(sets[i]), group[i], i == group[i]) for i in range(len(texts))]
    assert near_duplicates.near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [decontamination.BROADCAST_WINDOWS, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    items = [prose(14), prose(10), "Kurz ÉTÉ item", "", None, prose(25)]
    texts = [f"{prose(20)} {items[0].upper()}, {prose(5)}", f"{items[1]}-{items[1]}", "x kurz, ÉtÉ item", "x kurz, ÉTÉ: item", None, "",
             "...", " ".join(items[5].split()[3:14]), " ".join(items[5].split()[3:12]), LONG + " " + items[1]]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: word.findall((text or "").translate(fold))
    want = []
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in enumerate(items):
            part = words(item)
            for window in {tuple(part[k:k + 10]) for k in range(max(1, len(part) - 9))} if part else ():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit |= set(range(at + 1, at + len(window) + 1))
                        names.add(str(name))
        want.append((i, len(own), sorted(hit), sorted(names)))
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = decontamination.contaminated_words(table(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want
    assert not decontamination.contaminated_words(table(spark, texts), benchmark.limit(0)).where(F.size("hits") > 0).count()


def test_repeated_lines_stay_in_the_first_document(spark):
    line, other = prose(12), prose(60)
    texts = [f"{prose(9)}\n{line} 17\n{line} 17", f"start of this one text\n {line} 17", f"{other}\nsome own words of text", edited(other, 0),
             f"{other}\nkept line of five words", "ok", "ok", None, "", " ".join(other.split()[::-1])]
    got = {r.doc_id: r.text for r in line_templates.drop_repeated_lines(table(spark, texts)).collect()}
    want = dict(enumerate(texts))
    want[1], want[4] = "start of this one text", "kept line of five words"
    del want[3], want[6]
    assert got == want
    assert line_templates.drop_repeated_lines(table(spark, texts)).columns == ["doc_id", "text", "length"]


def test_sentences_about_different_things_stay(spark):
    texts = ["The patient was given heparin before surgery", "The patient was given aspirin before surgery",
             "The patient was given 5 mg of heparin before surgery", "The patient was given 50 mg of heparin before surgery",
             # One document's list is no template, however many entries it has.
             *["\n".join(f"The shop on the corner sells {fruit} every day" for fruit in VOCABULARY[i : i + 30]) for i in (0, 30)]]
    assert {r.doc_id: r.text for r in line_templates.drop_repeated_lines(table(spark, texts)).collect()} == dict(enumerate(texts))


def recurring_lines(texts):
    """The rule for recurring lines, line by line: ``{doc_id: [line numbers]}``."""
    copies, paths, places = {}, {}, []
    for doc_id, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            tokens = ["0" if re.search("[0-9]", token) else token for token in line.split()]
            if not tokens:
                continue
            words, numbers = sum(token != "0" for token in tokens), tokens.count("0")
            width = (len(tokens) - 3) // 4
            found = []
            if not numbers or words >= max(5, 2 * numbers):
                if width >= 1:
                    for i in range(4):
                        start = 3 + i * width
                        found.append((len(tokens), i, *tokens[:start], *([] if i == 3 else tokens[start + width :])))
                elif numbers:
                    found = [tuple(tokens)]
            copies.setdefault(line.strip(" "), []).append(doc_id)
            for path in found:
                paths.setdefault(path, {}).setdefault(line.strip(" "), []).append(doc_id)
            places.append((doc_id, number, line.strip(" "), found))
    firsts = {path: {min(holders) for holders in wordings.values()} for path, wordings in paths.items()}
    recurring = {}
    for doc_id, number, line, found in places:
        if doc_id > min(copies[line]) or any(len(firsts[path]) >= 10 and doc_id > min(firsts[path]) for path in found):
            recurring.setdefault(doc_id, []).append(number)
    return recurring


def test_recurring_lines_match_the_rule(spark):
    """Templates just above and below the number of wordings, copies, tables and prose."""
    notice, short, rare = "Posted by {} in the general forum of this site on {}", "Reply number {} to this old post", "Sent from {} by the night mail of our town"
    texts = []
    for i in range(40):
        lines = [prose(rng.randrange(1, 15)), notice.format(VOCABULARY[i % 13], f"{i}-01"), short.format(i % 11), f"{i} 4 {i} 7 12 9 {i % 3}",
                 rare.format(VOCABULARY[i % 9]), "", " a shared line "[i % 2 :]]
        texts.append("\n".join(rng.sample(lines, rng.randrange(1, 7))))
    got = {r.doc_id: r.repeated for r in line_templates.repeated_lines(table(spark, texts)).collect()}
    assert got == recurring_lines(texts)


def test_short_tabbed_and_unspaced_lines_recur_too(spark):
    shared = ["All rights reserved.", "Home\tNews\tSports\tWeather\tContact\tAbout\tLogin", "版权所有请勿转载", "Page 3"]
    texts = ["\n".join([*shared, "first"]), "\n \n".join([*shared, "second"]), "Page 4"]
    got = {r.doc_id: r.text.split() for r in line_templates.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0].split(), 1: ["second"], 2: ["Page", "4"]}


def test_rows_of_different_numbers_are_kept(spark):
    texts = ["12 40 7 3 19\n5 | 6 | 7 | 8", "8 1 95 22 60\n6 | 6 | 7 | 9", "Berlin 8 1 95 22 60 4 4", "Berlin 8 1 95 22 61 4 4", "8 1 95 22 60\nown"]
    got = {r.doc_id: r.text for r in line_templates.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {**dict(enumerate(texts)), 4: "own"}


def test_packing_places_every_token(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello, WORLD!! don't 42 <|endoftext|> ÀÉ ...", "a\u00a0b\tc", *(prose(rng.randint(1, 300)) for _ in range(60)), LONG]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    got = packing.pack_documents(table(spark, texts), packing.default_tokenizer(), 256).collect()
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for text in texts]
    lengths = dict(enumerate(map(len, ids)))
    found, places = dict.fromkeys(lengths, 0), {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == found[r.doc_id] == 256 * r.piece
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        found[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == lengths
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= 1.02 * sum(lengths.values()) / 256 + 1


def test_words_before_a_mark_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    texts = ["AL\u0130. al\u0130, END.", "\u09b9\u09af\u09bc, \u09b9\u09df, \u0939\u0958!", "\u00c9t\u00e9? e\u0301. Word: ."]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    whole = [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes() for text in texts]
    assert packing.WordIds(packing.default_tokenizer()).encode(texts) == whole


def test_best_fit_takes_the_tightest_bin():
    tree = packing.OpenBins(100)
    rooms = [5, 17, 17, 64, 100]
    for number, room in enumerate(rooms):
        tree.put(room, number)
    for length in (6, 17, 18, 65, 5, 1):
        fitting = [room for room in rooms if room >= length]
        found = tree.take(length)
        assert (found and found[0]) == (min(fitting) if fitting else None)
        if found:
            rooms.remove(found[0])


def test_personal_data_matches_regular_expressions(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    texts = ["é a@b.cd%x@e.fg 1.2.3.4.5 😀 +1 (555) 010-99-88", "4111 1111-1111 1111, 4111111111111112 @x.y a@b 300.1.1.1 001.02.3.0",
             "7" * 60_000 + " " + "a" * 60_000 + " q@r.st", None, "", "1.2.3", "+12", *("".join(rng.choices("a1 .@+-(0", k=60)) for _ in range(80))]

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    want = [[(kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            for text in texts]
    got = personal_data.personal_spans(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] for r in got] == want


def test_terms_beside_a_value_are_marked_and_replaced(spark):
    texts = [f"{prose(8)} Zorvan <z@home.example> {prose(8)}" for _ in range(5)] + [prose(30) for _ in range(60)]
    docs = table(spark, texts)
    found = docs.join(personal_data.personal_spans(docs), "doc_id")
    clean = [r[0] for r in found.orderBy("doc_id").select(personal_data.sanitize(F.col("text"), F.col("spans"))).collect()]
    assert all("[term] <[email]>" in text and "Zorvan" not in text for text in clean[:5])
    assert clean[5:] == texts[5:]


def test_revealing_terms_match_brute_force(spark):
    letters = lambda n: "".join(rng.choices("ABCDEFGHabcdefgh\u0130\u03a3\u03c2", k=n))
    texts = [" ".join([*(letters(2) for _ in range(12)), *(f"{i}{i}@x{i}.de" for i in rng.sample(range(9), k=rng.choice([0, 0, 0, 1, 2])))]) for _ in range(90)]
    texts += [*texts[:20], None, "", *[texts[3]] * 9]
    fold = lambda word: word.replace("\u0130", "i").lower().replace("\u03c2", "\u03c3")
    words = [{fold(w) for w in re.findall(r"[^\W\d_]+", text or "")} for text in texts]
    values = [set(re.findall(r"\d+@x\d\.de", text or "")) for text in texts]
    firsts = [i for i, text in enumerate(texts) if texts.index(text) == i]

    def reveals(term, value):
        with_term, with_value = {i for i in firsts if term in words[i]}, {i for i in firsts if value in values[i]}
        share = len(with_value) / len(firsts)
        return share < 0.5 and (len(with_term & with_value) + share) / (len(with_term) + 1) >= 0.5

    want = [[(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\W\d_]+", text or "") if any(reveals(fold(m[0]), v) for v in values[i])]
            for i, text in enumerate(texts)]
    got = personal_data.personal_spans(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.start, s.end, s.value) for s in r.spans if s.kind == "term"] for r in got] == want
    assert 0 < sum(map(bool, want)) < len(texts) // 2


def test_toxicity_separates_held_out_documents(spark):
    insults = ["grobnik", "smarvel", "tuddle"]
    toxic = [rng.random() < 0.3 for _ in range(600)]
    texts = [f"{prose(20)} you {rng.choice(insults)} {rng.choice(insults)} {prose(20)}" if bad else prose(42) for bad in toxic]
    texts += [None, "", "!!!", LONG]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(600, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(table(spark, texts), labels).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(held_out) > 80 and sum(r.predicted == toxic[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert toxicity.score_toxicity(table(spark, texts), labels.limit(0)).where("score = 0").count() == len(texts)


def test_order_minhash_follows_edits_and_order():
    same = lambda a, b: sum(a[i:i + 4] == b[i:i + 4] for i in range(0, 128, 4)) / 32
    text, far = prose(200), prose(200)
    half = len(text) // 2
    assert order_minhash(None) == order_minhash("") and len(order_minhash("")) == len(order_minhash(LONG)) == 128
    assert same(order_minhash(text), order_minhash(edited(text, 3))) > 0.5 > 0.1 > same(order_minhash(text), order_minhash(far))
    assert same(order_minhash(text), order_minhash(text[half:] + text[:half])) < 0.8
    assert order_minhash("ab") != order_minhash("ba")


def test_url_rules_and_model(spark):
    rules = {"org/": "allow", "bad.org/x": "block", "com/de/": "block"}
    urls = ["http://A.bad.ORG/x1?q", "https://bad.org/y", "http://notbad.org", "http://s.com/de/1#f", None, "", "no scheme", "x://y://z/p",
            *(f"http://casino-win{i % 3}.net/a/{i}" for i in range(20)), *(f"http://garden{i}.net/a/{i}" for i in range(60)), "http://wincasino.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got[:8] == [("a.bad.org", "/x1", "bad.org/x", "block"), ("bad.org", "/y", "org/", "allow"), ("notbad.org", "", None, "allow"),
                       ("s.com", "/de/1", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                       ("y:", "//z/p", None, "allow")]
    assert {r[3] for r in got[8:28]} == {"block"} and {r[3] for r in got[28:88]} == {"allow"} and got[88][3] == "block"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_model_decides_by_words_beside_the_listed_ones(spark):
    urls = [*(f"http://casino-jackpot{i}.net/spin/{i}" for i in range(12)), *(f"http://jackpot{i}.com/garden" for i in range(2)),
            *(f"http://garden-tools{i}.net/spade/{i}" for i in range(30)), "http://spinjackpot.net/", "http://gardenspade.net/", "http://" + "q" * 3000]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    got = url_filter.judge_urls(pages, {}).orderBy("page_id").collect()
    assert len(got) == len(urls) + 1
    verdicts = {urls[row.page_id]: (row.words, row.verdict) for row in got}
    assert verdicts["http://spinjackpot.net/"] == (["spin", "jackpot", "net"], "block")
    assert verdicts["http://gardenspade.net/"] == (["garden", "spade", "net"], "allow")

    # The same model over plain counters.
    marked = [bool(url_filter.UNWANTED & set(row.words)) for row in got]
    bad, good = (Counter(word for row, m in zip(got, marked) for word in row.words if m == side) for side in (True, False))
    size = len(bad | good) + 1
    odds = lambda word: math.log((bad[word] + 1) / (bad.total() + size)) - math.log((good[word] + 1) / (good.total() + size))
    prior = math.log((sum(marked) + 1) / (len(marked) - sum(marked) + 1))
    assert [row.verdict == "block" for row in got] == [prior + sum(map(odds, row.words)) > 0 for row in got]


def test_license_notices_are_found_inside_longer_texts(spark):
    notice = licenses.NOTICES["GPL-3.0-only"]
    texts = [notice, f"{prose(301)} {notice.upper()}. {prose(50)} {notice}", prose(200), None, "", "this work is licensed", LONG + " " + notice]
    got = licenses.find_licenses(table(spark, texts), licenses.NOTICES).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license, r.first_word) for r in got] == [(i, "GPL-3.0-only", at) for i, at in ((0, 0), (1, 301), (1, 363), (6, 30_000))]


def test_common_license_texts_and_headers_are_told_apart():
    known = licenses.common_templates()
    scan = licenses.Templates(known).scan
    for name, templates in known.items():
        for text in templates:
            assert {match[0] for match in scan(f"{prose(77)} {text} {prose(500)}")} == {name}
    header = licenses.GNU_HEADER.format("Lesser General", "3")
    texts = [f"This program {header}.", "Except where noted, this work is under a Creative Commons Attribution-ShareAlike 4.0 International License."]
    assert [[match[0] for match in scan(text)] for text in texts] == [["LGPL-3.0-or-later"], ["CC-BY-SA-4.0"]]


def test_adjoining_notices_are_matches_of_their_own(spark):
    texts = ["All rights reserved. All rights reserved.", f"{prose(3)} all rights reserved {prose(1)} all rights reserved, all rights reserved"]
    got = licenses.find_licenses(table(spark, texts), licenses.NOTICES).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.first_word, r.n_words) for r in got] == [(0, 0, 3), (0, 3, 3), (1, 3, 3), (1, 7, 3), (1, 10, 3)]


def test_archive_records_link_back_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title></head><body><p>One <b>two</b></p><script>no()</script><a href='/x'>three</a></body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://h/\r\nWARC-Payload-Digest: sha1:Q\r\n"
              b"Content-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    rows = spark.createDataFrame([(1, record), (2, None), (3, b""), (4, record.replace(b"response", b"request"))], "page_id long, record binary")
    got = {r.type: r for r in derived_records(rows).collect()}
    assert set(got) == {"metadata", "conversion"}
    for r in got.values():
        head, body = head_and_body(bytes(r.record))
        fields = dict(headers_of(head)[1])
        assert fields["WARC-Refers-To"] == r.refers_to == "<urn:a>" and fields["WARC-Payload-Digest"] == "sha1:Q"
        assert int(fields["Content-Length"]) == len(body) - 4
        if r.type == "conversion":
            assert body == b"One two\nthree\r\n\r\n"
        else:
            assert b"title: A & B\r\n" in body and b"outlink: /x\r\n" in body and b"http-status: HTTP/1.1 200 OK" in body


def archived(fields, body):
    http = b"HTTP/1.1 200 OK\r\n" + fields + b"\r\n\r\n" + body
    return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"


def test_archived_bodies_are_decoded_and_only_text_is_converted(spark):
    page, html = b"<p>Hello <i>you</i>", b"Content-Type: text/html"
    packed = gzip.compress(page)
    chunks = lambda data: b"".join(b"%x;x=1\r\n%s\r\n" % (len(data[i:i + 7]), data[i:i + 7]) for i in range(0, len(data), 7)) + b"0\r\n\r\n"
    cases = [(html + b"\r\nTransfer-Encoding: chunked", chunks(page), "Hello you"), (html + b"\r\nContent-Encoding: gzip", packed, "Hello you"),
             (html + b"\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks(packed), "Hello you"),
             (html + b"\r\nContent-Encoding: deflate", zlib.compress(page), "Hello you"), (html + b"\r\nContent-Encoding: deflate", zlib.compress(page)[2:-4], "Hello you"),
             # Stored decoded, under the header fields as they were sent.
             (html + b"\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked", page, "Hello you"),
             (html + b"\r\nContent-Encoding: br", b"\x0b\x02\x80", None), (b"Content-Type: image/png", b"\x89PNG\r\n", None),
             (b"Server: x", page, "Hello you"), (b"Server: x", b"a\0b", None), (b"Content-Type: text/plain", b"1 <b> 2\n", "1 <b> 2\n")]
    rows = spark.createDataFrame([(i, archived(fields, body)) for i, (fields, body, _) in enumerate(cases)], "page_id long, record binary")
    got = derived_records(rows).collect()
    text = {r.page_id: head_and_body(bytes(r.record))[1][:-4].decode() for r in got if r.type == "conversion"}
    assert [text.get(i) for i in range(len(cases))] == [want for *_, want in cases]
    assert sum(r.type == "metadata" for r in got) == len(cases)


@pytest.mark.parametrize("tag", ["<script>", "<!--", "<a ", "<title>", '<a href=">', "<"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.perf_counter()
    read_page(tag * 100_000)
    assert time.perf_counter() - start < 10


def test_hidden_parts_of_pages_give_no_text_or_links():
    page = "<head><title>A<b</title><link></head>1 < 2<!-- <a href=/c> --><script>'<a href=/s>'</script> <a class=x href='/l'>3</a><br>4<style>"
    assert read_page(page) == ("A<b", ["/l"], "1 < 2 3\n4")


@pytest.mark.parametrize("length", [0, 1, 3])
def test_short_texts_have_fingerprints(length):
    assert hashlib.sha256(order_minhash("x" * length).encode()).hexdigest()
