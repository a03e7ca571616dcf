import base64
import hashlib

import pytest
from starloom.llm.main_text import extracted_text, main_text
from starloom.llm.web_archive import archive_address, archived_pages, read_archives, write_archives
from starloom.session import fresh_folder

ARTICLE = "<article><h1>Head &amp; tail</h1><p>One <b>two</b>three<br>four.<p>Be.</article>"
PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize(("page", "text"), [
    (f"<body><nav><a href=x>menu</a></nav>{ARTICLE}<footer>&copy; me</footer></body>",
     "Head & tail One twothree four. Be."),
    ("<article><p>Kept.</p><form>search</form><div class='reader comments'>I agree!</div></article>", "Kept."),
    ("<div class=ad>Buy</div><div><p>A long first paragraph.</p><p>And a second one.</p></div>"
     "<div><a href=1>link</a><a href=2>link</a></div>", "A long first paragraph. And a second one."),
    ("<script>if (a < b) '</p>'</script><!-- no --><main>x &lt; y\n\n z</main>", "x < y z"),
    ("<article><p class=notice>Old.<p>One.</p><p>Two.</p></article>", "One. Two."),
    ("<article><ul><li class=ad>Buy<li>One</li><li>Two</li></ul><div><p class=ad>Buy</div>Three</article>",
     "One Two Three"),
    ("<article><p>Cut off here <a hre", "Cut off here"), ("", ""), (None, ""), ("just text", "just text"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_deeply_nested_and_long_pages():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert main_text("<article>" + "<p>word</p>" * 20000 + "</article>") == " ".join(["word"] * 20000)


def test_extracted_text_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, "u", ARTICLE), (1, "u", ARTICLE), (2, None, None)], PAGES)
    rows = sorted(extracted_text(pages).collect())
    assert [(r.page_id, r.n_chars) for r in rows] == [(1, 34), (1, 34), (2, 0)]


def test_archives_return_what_was_written(spark):
    html = {1: "<p>é</p>", 5: "same", 3: "same", 4: None, 9: "", 7: "x\r\n\r\ny" * 50000}
    pages = spark.createDataFrame([(i, f"http://a/{i} b\n", h) for i, h in html.items()], PAGES)
    first = {5: 3, 9: 4}
    for r in archived_pages(pages, fresh_folder(spark, "archives")).collect():
        payload = (html[r.page_id] or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (
            ("revisit", first[r.page_id]) if r.page_id in first else ("response", None))
    folder = fresh_folder(spark, "archives")
    index = write_archives(pages, folder, revisit_bytes=1)
    some = read_archives(index.where("record_id in ('7', '9')"), folder).collect()
    assert {r.record_id: bytes(r.payload) for r in some} == {"7": html[7].encode(), "9": b""}
    assert archived_pages(pages.where("false"), fresh_folder(spark, "archives")).count() == 0


def test_reading_tasks_follow_the_size_of_the_records(spark):
    pages = spark.range(200).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 512), 20) html")
    folder = fresh_folder(spark, "archives")
    index = write_archives(pages, folder)
    size = index.selectExpr("sum(length)").first()[0]
    records = read_archives(index, folder, task_bytes=size // 5)
    assert 5 <= records.rdd.getNumPartitions() <= 6
    assert records.count() == 200
    assert read_archives(index, folder).rdd.getNumPartitions() == 1


def test_archive_addresses():
    assert archive_address("s3a://store/a b") == "s3://store/a b"
    assert archive_address("file:/a/b") == "file:///a/b" == archive_address("/a/b")
    assert archive_address("/a/b", "hdfs://name:8020") == "hdfs://name:8020/a/b"
    assert archive_address("file:///a/b") == "file:///a/b"
