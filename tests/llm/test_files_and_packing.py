"""Operators that write or place data: exact round trips over small made-up rows."""

import base64
import hashlib
import os
import time
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from ordermill.llm import training_order
from ordermill.llm.archives import read_archives, with_page_ids, write_archives
from ordermill.llm.extraction import main_text
from ordermill.llm.packing import complete_bins, pack
from ordermill.llm.tokens import token_ids, vocabulary_path
from ordermill.llm.training_order import materialise, permute, read_records, verified

TEXTS = [(1, "short"), (2, None), (3, ""), (3, ""), (None, "no id"), (4, "long text <|endoftext|> " * 900), (5, "Größe, 漢字 🙂\t\n")]


def tokens(text):
    return token_ids(text, vocabulary_path(), 2)


def test_ids_equal_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _, text in TEXTS:
        assert tokens(text).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert tokens("a<|endoftext|>b").tolist()[1] == library.token_to_id("<|endoftext|>")


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_ids_of_very_long_white_space_equal_the_tokenizers_library(gap):
    library, text = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), f"a{gap * 2_000_000}b"
    assert tokens(text).tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame([(i, text, 0) for i, text in TEXTS * 30], "doc_id long, text string, length int")
    rows = pack(docs).collect()
    texts = dict(TEXTS)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and row.offset + row.length <= 1024
        ends[row.sequence_id] = row.offset + row.length
        ids = tokens(texts[row.doc_id])[row.start : row.start + row.length]
        assert len(ids) == row.length and zlib.crc32(ids.tobytes()) == row.ids_crc32
    total = 30 * sum(len(tokens(text)) for _, text in TEXTS)
    # No two pieces of more than half a sequence can share one.
    assert sum(ends.values()) == total and len(ends) == max(-(-total // 1024), sum(row.length > 512 for row in rows))
    assert pack(docs.limit(0)).count() == 0


def test_search_beats_taking_the_longest_that_fits():
    counts = np.zeros(11, np.int64)
    counts[[6, 5, 4, 3, 2]] = [1, 1, 1, 1, 1]  # 6 + 4 and 5 + 3 + 2
    assert sum(times for times, _ in complete_bins(counts)) == 2


def test_search_fills_sequences_with_several_short_documents():
    counts = np.zeros(1025, np.int64)
    counts[[565, 412, 204, 153]] = [1000, 1000, 3000, 3000]  # 565 + 3 * 153 and 412 + 3 * 204
    steps = complete_bins(counts)
    assert sum(times for times, _ in steps) == 2000
    for times, filling in steps:
        np.subtract.at(counts, list(filling), times)
    assert not counts.any()


def test_search_finds_the_fewest_sequences_of_small_sets():
    def fewest(lengths, bins=()):
        if not lengths:
            return len(bins)
        found = [fewest(lengths[1:], (*bins, lengths[0]))]
        found += [fewest(lengths[1:], (*bins[:i], b + lengths[0], *bins[i + 1 :])) for i, b in enumerate(bins) if b + lengths[0] <= 20]
        return min(found)

    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(2, 14, 7).tolist()
        assert sum(times for times, _ in complete_bins(np.bincount(lengths, minlength=21))) == fewest(lengths)


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_permutation_is_one_to_one(count):
    slots = permute(np.arange(count), count, key=7)
    assert sorted(slots) == list(range(count))
    assert count < 100 or (slots != permute(np.arange(count), count, key=8)).any()


@pytest.mark.parametrize("chunk", [2, 2048])
def test_every_slot_is_found_by_arithmetic(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(training_order, "CHUNK", chunk)
    docs = spark.createDataFrame([(i, text, 0) for i, text in TEXTS], "doc_id long, text string, slot int").coalesce(2)
    sizes = {"record": 16, "shard_records": 50}
    index = verified(materialise(docs, str(tmp_path), **sizes), str(tmp_path), **sizes).collect()
    assert all(r.intact for r in index)
    count = max(r.slot for r in index) + 1
    files = sorted(tmp_path.glob("*.u16"))
    assert [f.stat().st_size for f in files] == [32 * min(50, count - at) for at in range(0, count, 50)] and len(files) > 2

    order = read_records(str(tmp_path), 0, count, **sizes)
    assert len(order) == count and (read_records(str(tmp_path), 45, 10, **sizes) == order[45:55]).all()  # resumed, across two shards
    filled = np.zeros(order.shape, int)
    found = {}
    for r in index:
        filled[r.slot, r.first : r.first + r.length] += 1
        found.setdefault(r.doc_id, {}).setdefault(r.start, []).append(order[r.slot, r.first : r.first + r.length].tolist())
    assert filled.max() == 1 and (order[filled == 0] == 2).all() and (filled == 0).sum() < 2 * 16
    for doc_id, text in TEXTS:
        pieces = found[doc_id]
        assert sum((pieces[start][0] for start in sorted(pieces)), []) == tokens(text).tolist()
        assert {len(p) for p in pieces.values()} == {[i for i, _ in TEXTS].count(doc_id)}
    long = [r.slot for r in sorted(index, key=lambda r: r.start) if r.doc_id == 4]
    assert (np.abs(np.diff(long)) > 1).mean() > 0.9  # a long document is spread over the whole order


def test_training_order_of_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert verified(materialise(docs, str(tmp_path)), str(tmp_path)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "a page that two addresses share " * 9
    pages = [(3, "http://x/3", page), (1, "http://x/1", page), (2, None, None), (4, "http://x/\r\n4", "short"), (5, "http://x/5", "short"),
             *((i, f"http://x/{i}", f"<html>{i} {'text ' * i}") for i in range(10, 60))]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path)).count()
    read = with_page_ids(read_archives(spark.read.format("binaryFile").load(f"{tmp_path}/*.zst"))).collect()
    got = {r.page_id: r for r in read}
    assert len(read) == len(pages) and not any(r.error for r in read)
    for i, _, html in pages:
        payload, row = (html or "").encode(), got[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", 1, None) if i == 3 else ("response", None, payload))


def test_archives_of_other_writers_are_read(spark):
    def record(kind, content_type, block, digest=""):
        head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n{digest}"
                f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n")
        return zstandard.compress(head.encode() + block + b"\r\n\r\n")

    def sha1(data):
        return f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}\r\n"

    http, chunked = "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\npage\r\n0\r\n\r\n"
    content = record("warcinfo", "application/warc-fields", b"software: x\r\n") + record("response", http, chunked, sha1(b"page"))
    rows = read_archives(spark.createDataFrame(
        [("a", content), ("b", record("response", http, chunked, sha1(b"other")))], "path string, content binary")).collect()
    assert [(r.record_id, r.record_type, r.payload) for r in rows if r.path == "a"] == [
        ("<urn:uuid:warcinfo>", "warcinfo", b"software: x\r\n"), ("<urn:uuid:response>", "response", b"page")]
    assert [bool(r.error) for r in rows if r.path == "b"] == [True]


def test_damaged_archives_are_reported(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), str(tmp_path)).count()
    content = next(tmp_path.glob("*.zst")).read_bytes()
    rows = read_archives(spark.createDataFrame([("cut", content[:-4]), ("junk", b"junk")], "path string, content binary")).collect()
    assert {r.path for r in rows if r.error} == {"cut", "junk"}


def test_main_text_leaves_out_what_surrounds_an_article():
    body = "This is the story of a town by the sea and of the people who live in it, as it was told to us."
    html = f"""<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and it is for you to say no.</div>
    <article><h1>A &amp; B</h1><p>{body}<br>{body}</p><script>x</script></article>
    <div id="comments"><p>{body}</p></div><footer>© 2024</footer></body></html>"""
    assert main_text(html) == f"A & B {body} {body}"
    assert main_text(None) == main_text("") == main_text("<nav><a>Home</a></nav>") == ""


STORY = "This is the story of a town by the sea and of the people who live in it, as it was told to us."


def test_main_text_judges_blocks_inside_and_outside_an_article():
    links = "".join(f"<li><a href=/{i}>Another page of this site</a></li>" for i in range(9))
    # Made-up advert.
    advert = "Brand new sofas! Huge discounts! Free delivery! Order today! " * 4
    teaser = "<article><h2><a href=/x>Read about boats</a></h2></article>"
    assert main_text(f"<div><p>{STORY}</p><p>{STORY}</p></div>{teaser}") == f"{STORY} {STORY}"
    assert main_text(f"<main><h1><a href=/>Title</a></h1><p>{STORY}</p><ul>{links}</ul><div>{advert}</div><p>{STORY}</p></main>") == (
        f"Title {STORY} {STORY}")
    assert main_text(f"<article><p>{'海辺の町の話です。' * 20}</p></article>") == "海辺の町の話です。" * 20


@pytest.mark.parametrize("html", [
    "<body><form action=/><div><p>{0}</p><p>{0}</p></div></form></body>",
    "<body><div class='page no-sidebar'><p>{0}</p><p>{0}</p></div></body>",
    "<body><div class=sidebar-layout><p>{0}</p><p>{0}</p></div><div class=comments><p>{0}</p><p>{0}</p></div></body>",
    "<body><div id=search><article><p>{0}</p><p>{0}</p></article></div><p>Go</p></body>",
    "<head><title>T</title><body><p>{0}</p><p>{0}</p></body>",
    "<head><title>T</title><p>{0}<p>{0}",
    "<p>{0}</p><p class=ad>Buy a boat<p>{0}</p>",
    "<ul><li>{0}<li class=ad>Buy a boat<li>{0}</ul>",
])
def test_main_text_survives_wrappers_and_omitted_tags(html):
    assert main_text(html.format(STORY)) == f"{STORY} {STORY}"


def test_main_text_keeps_lists_of_an_article():
    words = ", ".join(f"harbour{i} boat{i}" for i in range(40))
    assert main_text(f"<article><p>{STORY}</p><p>{words}</p><p>{'boat ' * 90}</p></article>") == f"{STORY} {words} {('boat ' * 90).strip()}"


@pytest.mark.parametrize("html, text", [("<b>" * 20_000 + "</i>" * 20_000 + STORY, STORY), (f"<p>{STORY}</p>" + "<a " * 20_000, STORY),
                                        (f"<p>{STORY}</p> and 1 < 2", f"{STORY} and 1 < 2")])
def test_main_text_of_broken_pages_takes_little_time(html, text):
    begin = time.process_time()
    assert main_text(html) == text and time.process_time() - begin < 2
