"""Operators on texts and pages, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from io import BytesIO

import numpy as np
import pytest
from tokenizers import Tokenizer

from chillcast.llm import fingerprints, html_text, mixing, packing, toxicity, url_rules, warc
from chillcast.session import work_path

DOCS = "doc_id long, text string, source string, row string, size int"


def documents(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, f"s{(i or 0) % 3}", "x", 1) for i, t in texts], DOCS)


def prose(seed, n, words=400):
    """Made-up prose of the most common English words and numbered ones."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", f"w{rng.randrange(words)}",
                                f"v{rng.randrange(words)}"]) for _ in range(n))


def test_packing_loses_no_token(spark):
    texts = [(1, None), (2, ""), (3, prose(1, 3000)), (4, "Ünï <|endoftext|> 漢字\n\n x"),
             (4, "again"), (None, "no id")] + [(10 + k, prose(k, 50 + 9 * k)) for k in range(60)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark, texts).repartition(3), file).collect()
    own = Tokenizer.from_file(file)
    got, places = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.length == len(r.ids) > 0
        got.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts:
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(got[i, len(ids)])
        assert sum((list(x) for _, x in pieces), []) == ids
        assert [s for s, _ in pieces] == list(np.cumsum([0] + [len(x) for _, x in pieces])[:-1])
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert 1024 * len(places) - sum(r.length for r in rows) < 3 * 1024
    assert packing.pack_documents(documents(spark, []), file).count() == 0


def test_assign_balances_cost():
    placed = packing.assign(np.array([900, 800, 150, 120, 70]), 1024, 1.0, 1.0)
    assert len({k for _, _, _, k, _ in placed}) == 2
    assert dict((i, k) for i, _, _, k, _ in placed)[2] == dict(
        (i, k) for i, _, _, k, _ in placed)[1]


def test_fingerprints_of_neighbours(spark):
    texts = [(i * 7, prose(i, 60)) for i in range(150)] + [(None, "first of all"), (3, None), (5, ""),
                                                          (6, "same words"), (8, "same words")]
    got = {r.doc_id: r for r in fingerprints.compare_with_next(documents(spark, texts)).collect()}
    order = sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0))
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        sets = [set(fingerprints.chains(t).tolist()) for t in (text, edited, after)]
        assert r.near_edited == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        assert r.near_next == pytest.approx(len(sets[0] & sets[2]) / len(sets[0] | sets[2]))
    assert got[6].fingerprint == got[8].fingerprint != got[7].fingerprint


def test_fingerprints_cover_texts_without_common_words():
    # made-up lists of words and of Chinese characters with the same beginning
    for sep, word in ((", ", "item{}".format), ("", lambda k: chr(0x4e00 + k))):
        start = [word(k) for k in range(40)]
        one, other = (fingerprints.chains(sep.join(start + [word(k) for k in range(at, at + 40)]))
                      for at in (100, 200))
        assert 0.1 < fingerprints.likeness(one, other) < 0.6


def test_near_fingerprints_match_brute_force(spark):
    base = [prose(k, 300) for k in range(5)]
    texts = [(10 * k + j, t + f" the extra{j} end{j}") for k, t in enumerate(base) for j in range(4)]
    marked = fingerprints.fingerprints(documents(spark, texts + [(99, None)]))
    got = {r.id: (r.links, r.root) for r in fingerprints.near_documents(marked).collect()}
    sets = {i: fingerprints.chains(t) for i, t in texts}
    links = {i: [j for j in sets if j != i and fingerprints.likeness(sets[i], sets[j]) >= 0.8]
             for i in sets}
    assert got == {i: (len(x), min([i, *x])) for i, x in links.items() if x}


def test_urls_match_plain_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
    urls = ["http://Example.ORG/es/1?x", "http://a.example.org/en/12", "https://b.org", None, "",
            "no scheme.org/", "http://notexample.org/es/", "http://x.com/fr/1", "http://x.com/de/#a",
            "http://xcom/de/", "ftp://com/de/9", "http://casino.example.net/", "http://x.com/DE/",
            "http://a.b/?u=http://x.com/de/", "http://example.org/en/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    judged = url_rules.judge_urls(pages, [url_rules.path_rule(*r) for r in rules]
                                  + url_rules.UNWANTED_HOSTS)
    for r in pages.select("url", judged.alias("j")).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(n), n, v) for v, n in rules if ("." + host).endswith("." + n.split("/")[0])
                and path.startswith(n[n.index("/"):])]
        assert (r.j.host, r.j.path) == (host, path)
        if fits:
            assert (r.j.rule, r.j.verdict) == max(fits)[1:]
        else:
            assert r.j.verdict == ("block" if "casino" in host else "allow")


def test_archives_return_every_page(spark):
    copy = "<p>" + "copy " * 50
    pages = [(1, "http://a/1", copy), (2, "http://a/\r\n2", copy), (3, None, None), (4, "u", "é漢"),
             (5, "u", "é漢"), (6, "u", "\r\n\r\n" * 60), (7, "u", "x" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archives(warc.with_revisits(frame), work_path(spark, "warc"))
    got = {r.record_id: r for r in warc.read_archives(manifest).collect()}
    assert len(got) == len(pages)
    for i, url, html in pages:
        r, data = got[f"urn:page:{i}"], (html or "").encode()
        assert r.payload_bytes == len(data)
        assert r.payload_digest == hashlib.sha256(data).hexdigest()
        assert r.record_type == ("revisit" if i == 2 else "response")
        assert r.refers_to == ("urn:page:1" if i == 2 else None)
        assert i == 2 or bytes(r.payload) == data
    empty = spark.createDataFrame([], frame.schema)
    assert warc.write_archives(warc.with_revisits(empty), work_path(spark, "warc")).count() == 0


def test_damaged_records_are_refused():
    record = warc.record_bytes("urn:page:1", "response", "u", b"payload", "0" * 64, None, "d")
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record)
    with pytest.raises(ValueError, match="long"):
        warc.parse_record(record[:-6])
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = packed.compress(record) + packed.flush()
    assert list(warc.members(BytesIO(data * 3))) == [record] * 3
    with pytest.raises(EOFError):
        list(warc.members(BytesIO(data[:-9])))


def test_article_text():
    page = ("<html><head><title>T</title><body><header>Site</header><div class='sidebar'>s</div>"
            "<div class='content'><h1>Head</h1><p>A&nbsp;b &amp; <b>c</b><br>d</p><form>f</form>"
            "<div id='comments'><p>bad</p></div></div><script>var t='</p>';</script>"
            "<div class=cookie-notice>ok</div><!-- <p>no</p> --><footer>f</footer>")
    assert html_text.main_texts([page]) == ["Head\nA b & c d"]
    assert html_text.main_texts(["", "plain < 3", "<nav>x<main>kept<p>too"]) == [
        "", "plain < 3", "kept\ntoo"]


def test_names_leave_out_only_what_they_name():
    page = ("<body><article><section id='related-work'><h2 id=social-policy>Policy</h2>"
            "<p id='share-prices'>Prices rose</p></section><div class='related-posts'>More</div>"
            "<p class='has-comments'>End</p></article>")
    assert html_text.main_texts([page]) == ["Policy\nPrices rose\nEnd"]
    assert html_text.main_texts([
        "<body><div class='content has-sidebar'><p>All the text</p></div>",
        "<body><p>Short</p><div class='widget'><p>Nearly all of the text</p><div class='share-bar'>"
        "Share</div></div><div class='sidebar'>Side</div>"]) == [
        "All the text", "Short\nNearly all of the text"]


def test_template_of_a_host_is_left_out(spark):
    html = "<body><div>Welcome to the site</div><p>Own {0} text</p><p>More {0}</p><b>Imprint</b>"
    pages = [(i, "http://h/", html.format(i * i)) for i in range(6)] + [(9, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    assert got == {i: f"Own {i * i} text\nMore {i * i}" for i in range(6)} | {9: ""}


def test_toxicity_of_held_out_documents(spark):
    # invented insults: the stem "grumbo" with endings that the labels don't show
    rng = random.Random(3)
    texts, labels = [(900, None), (901, "")], [(900, 0), (901, None)]
    for i in range(400):
        toxic = i % 8 == 0
        insult = f" grumbo{rng.choice('abcdefgh') if i < 200 else 'xyz'[i % 3]}k" * toxic
        texts.append((i, prose(i, 40) + insult + ". The end"))
        if i < 200:
            labels.append((i, int(toxic)))
    docs = documents(spark, texts)
    grammar = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.score(docs, grammar).collect()}
    assert len(score) == len(texts)
    assert all((score[i] >= 0.7) == (i % 8 == 0) for i in range(400))
    assert score[900] == score[901] < 0.1
    assert toxicity.below(docs, grammar, 0.7).columns == docs.columns
    nothing = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert nothing.score("you will see") == 0 < 0.7 < nothing.score("I will kill you")


def test_clauses_are_weighed_by_what_is_around_the_insult():
    grammar = toxicity.Grammar({"idiot$": 1.0}, toxicity.PRIOR, 0.0)
    assert [k for k, _ in grammar.matches(
        "You idiot! That is not an idiot. She said he was an idiot. An idiot came.")] == [
        "addressed", "negated", "reported", "plain"]
    assert grammar.score("Not an idiot") < 0.7 < grammar.score("You idiot")


@pytest.mark.parametrize("html, text", [
    ("<div class='widget'>" * 1200 + "All there is", "All there is"),
    ("<p>Before</p>" + "<a " * 350_000, "Before"),
    ("<p>Before</p>" + "<!" * 300_000, "Before"),
    ("<div>" * 50_000 + "</span>" * 50_000 + "Deep", "Deep")],
    ids=["nested wrappers", "unclosed tags", "unclosed declarations", "unmatched ends"])
def test_malformed_pages_take_time_in_proportion_to_their_size(html, text):
    """Pages made up for the test, each of which a parser that steps back would take hours for."""
    start = time.monotonic()
    found = "".join(t for kind, t, _, aside in html_text.parse(html) if kind == "text" and not aside)
    assert found.startswith(text)
    assert time.monotonic() - start < 20


def test_mix_is_the_same_for_any_number_of_partitions(spark):
    docs = spark.createDataFrame([(i, "word " * (1 + i % 5), f"s{i % 3}") for i in range(300)],
                                 "doc_id long, text string, source string")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for n in ("5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({r.doc_id: r.copies for r in mixing.mix(docs).select(
                "row.doc_id", "copies").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert found[0] == found[1] and len(found[0]) == 300
