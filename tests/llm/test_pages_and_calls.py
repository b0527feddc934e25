"""Page texts, archive records and tool calls."""

from __future__ import annotations

import gzip
import json

import pyarrow as pa

from tagreach.llm.page_blocks import read_page
from tagreach.llm.site_template import extract_main_text, main_text
from tagreach.llm.tool_calls import (_check, canonical, link_tool_calls, schema_violations,
                                      violations)
from tagreach.llm.warc import derive, derived_records, digest, header_lines, write_record


def test_main_text_leaves_out_what_surrounds_the_article():
    html = ("<html><head><title>t</title><script>x='<p>no</p>'</script></head><body><nav>menu</nav>"
            "<div class='cookie-notice'>accept</div><article><header><h1>A &amp; B</h1></header>"
            "<p>one <b>two\n<br>three<p>four&nbsp;five<form>name</form>"
            "<section id=comments><p>first!</p></section></article><aside>more</aside>"
            "<footer>(c)</footer>")
    assert main_text(read_page(html)) == "A & B\none two three\nfour five"
    assert main_text(read_page(None)) == "" and main_text(read_page("<p>a<p>b")) == "a\nb"


def test_wrappers_and_adverts():
    """Made-up pages: the main text stays whatever the elements around it are called."""
    text = "<article><p>The long story of the day.</p><p>It ends well.</p></article>"
    story = "The long story of the day.\nIt ends well."
    for opening, closing in [('<div class="site has-sidebar">', "</div>"), ("<form>", "</form>"),
                             ('<div id="ad-free"><div class="menu-open">', "</div></div>")]:
        page = f"<body>{opening}<nav>Home</nav>{text}<div class=sidebar>More</div>{closing}</body>"
        assert main_text(read_page(page)) == story
        plain = page.replace("article>", "section>")
        assert main_text(read_page(plain)) == story
    page = text.replace("<p>It", '<p class="advert">Buy now</p><ul><li class=share>Share</ul><p>It')
    assert main_text(read_page(page)) == story
    aside = f"<aside><article>A teaser</article></aside>{text}"
    assert main_text(read_page(aside)) == story


def test_subtrees_that_recur_on_a_host_are_deleted(spark):
    pages = [(i, f"http://a.example/{i}", f"<div><p>text {i} of this page alone</p></div>"
              "<div class=x><p>on all</p></div>") for i in range(8)]
    pages += [(9, "http://b.example/", "<div class=x><p>on all</p></div><p>here</p>"),
              (10, None, None), (10, None, None)]
    rows = extract_main_text(spark, spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(rows) == 11 and texts[10] == ""
    assert texts[3] == "text 3 of this page alone" and texts[9] == "on all\nhere"


def test_parts_of_a_copied_article_are_no_template(spark):
    article = "".join(f"<div><p>part {i} of the article</p></div>" for i in range(3))
    pages = [(i, f"http://a.example/{i}", f"<nav>{i}</nav><article>{article}</article>")
             for i in range(8)]
    rows = extract_main_text(spark, spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in rows} == {"\n".join(f"part {i} of the article" for i in range(3))}


def test_a_box_on_few_pages_of_a_large_host_is_deleted(spark):
    pages = [(i, f"http://a.example/{i}", f"<div><p>text {i} of this page alone</p></div>"
              + "<div class=x><p>in one section</p></div>" * (i < 6)) for i in range(100)]
    rows = extract_main_text(spark, spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        i: f"text {i} of this page alone" for i in range(100)}


def test_derived_records_refer_to_their_response(spark):
    body = "<p>Grüße</p><p>x</p>".encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    record = write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>",
                           "WARC-Target-URI": "http://a.example/", "WARC-Date": "2026-01-01T00:00:00Z",
                           "WARC-Payload-Digest": "sha1:KEPT"}, block)
    meta, plain = derive(record)
    head, _, content = plain["record"].partition(b"\r\n\r\n")
    fields = header_lines(head)[1]
    assert content == "Grüße\nx".encode() + b"\r\n\r\n"
    assert fields["warc-refers-to"] == "<urn:uuid:1>"
    assert fields["warc-block-digest"] == digest("Grüße\nx".encode())
    assert b"source-payload-digest: sha1:KEPT" in meta["record"]
    assert derive(record) == [meta, plain]
    rows = derived_records(spark.createDataFrame(
        [(1, bytearray(record)), (2, None), (3, bytearray(record[:-20]))],
        "source_id long, record binary")).collect()
    assert sorted((r.source_id, r.problem is None) for r in rows) == [
        (1, True), (1, True), (2, False), (3, False)]


def test_calls_are_linked_ordered_and_checked(spark):
    """Calls and results made up for the test."""
    use = lambda call: json.dumps({"x": {"$result": call}})
    calls = [(1, 4, "c", "f", use("b")), (1, 3, "b", "f", use("a")), (1, 5, "a", "f", '{"x": 1.0}'),
             (1, 6, "d", "f", '{"x": "no"}'), (2, 1, "p", "f", use("q")), (2, 2, "q", "f", use("p")),
             (3, 1, None, "g", "nope")]
    results = [(1, 6, "a", 'say "é"'), (1, 9, "a", "late"), (1, 9, "z", "lost"), (1, 7, "b", "2")]
    schema = '{"type":"object","properties":{"x":{"type":"integer"}}}'
    rows = link_tool_calls(
        spark, spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, "
                                            "arguments string"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, output string"),
        spark.createDataFrame([("f", schema)], "name string, schema string")).collect()
    found = {r.call_id: r for r in rows}
    assert [found[c].level for c in "abc"] == [0, 1, 2]
    assert {c: found[c].status for c in found} == {
        "a": "linked", "b": "linked", "c": "no result", "d": "invalid", "p": "circular",
        "q": "circular", "z": "no call", None: "invalid"}
    assert found["a"].message == \
        '{"arguments":{"x":1},"id":"a","name":"f","result":"say \\"é\\""}'


def test_canonical_json_and_schema_rules():
    assert canonical({"b": [1.0, 2.5], "a": "é"}) == '{"a":"é","b":[1,2.5]}'
    rule = {"type": "object", "required": ["n"], "additionalProperties": False, "properties": {
        "n": {"type": "integer", "minimum": 1}, "s": {"type": "array", "items": {"enum": ["a"]}}}}
    assert violations({"n": 2, "s": ["a"]}, rule) == []
    assert len(violations({"n": True, "s": ["b"], "t": 0}, rule)) == 3


def _made_up_response(body: bytes, *headers: str) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + body
    return write_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:made-up>"}, block)


def test_encoded_bodies_and_odd_charsets():
    page, kind = "<p>Zürich is mild</p>".encode(), "Content-Type: text/html"
    packed = gzip.compress(page)
    chunked = b"5\r\n" + packed[:5] + b"\r\n%x;x=1\r\n" % len(packed[5:]) + packed[5:] + b"\r\n0\r\n\r\n"
    for record in (_made_up_response(packed, kind, "Content-Encoding: gzip"),
                   _made_up_response(chunked, kind, "Content-Encoding: gzip", "Transfer-Encoding: chunked"),
                   _made_up_response(page, kind, "Content-Encoding: gzip", "Transfer-Encoding: chunked"),
                   *(_made_up_response(page, f"{kind}; charset={c}")
                     for c in ("idna", "undefined", "hex", "none", "utf-8"))):
        assert "Zürich is mild".encode() in derive(record)[1]["record"]
    for broken in (b"\x1f\x8bbroken", b""):
        assert derive(_made_up_response(broken, kind, "Content-Encoding: gzip"))[0]["warc_type"] == "metadata"


def test_odd_schemas_are_reported():
    assert schema_violations({"a": 1}, "true") == []
    assert schema_violations({"a": 1}, "false") == ["$: not allowed"]
    assert schema_violations({"a": 1}, "{") == ["schema is not JSON"]
    for schema in ('{"type": "made-up"}', '[1]', '{"properties": 3}', '{"required": 1}'):
        assert schema_violations({"a": 1}, schema) == ["schema is not valid"]


def test_half_a_surrogate_pair_is_reported():
    batch = pa.RecordBatch.from_pylist([{
        "conv_id": 1, "turn": 1, "call_id": "c", "name": "n", "arguments": '{"a": "\\ud800"}',
        "schema": "{}"}])
    assert next(_check(iter([batch]))).column("errors").to_pylist() == [["arguments are not Unicode"]]
