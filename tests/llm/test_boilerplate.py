"""Site lines: shares per host, small sites, odd rows, page text."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartflow.llm.boilerplate import drop_site_lines, html_lines, url_host


def test_frequent_lines_of_a_host_go(spark):
    rows = [(i, "big", f"Home\n\nstory {i}\nHome" + ("\nshare  this" if i < 30 else ""), "x") for i in range(100)]
    rows += [(200 + i, "small", "Home\nonly here", "x") for i in range(2)]
    rows += [(300 + i, None, "menu\nbody %d" % i, "x") for i in range(5)] + [(400, "big", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string, lines string")
    out = {r.page["page_id"]: r for r in drop_site_lines(pages, max_share=0.25).collect()}
    assert len(out) == len(rows)
    assert out[3].text == "\nstory 3" and (out[3].n_lines, out[3].n_dropped) == (5, 3)
    assert out[200].text == "Home\nonly here" and out[301].text == "body 1" and out[400].text == ""
    kept = {r.page["page_id"]: r.text for r in drop_site_lines(pages, max_share=0.35).collect()}
    assert kept[3] == "\nstory 3\nshare  this"
    assert drop_site_lines(pages.limit(0)).count() == 0


def test_page_text_and_host(spark):
    # Made-up page for this test.
    html = ("<html><head><style>p{x}</style><script>var a='<p>';</script></head><body><ul><li>One</li>"
            "<li>Two\nlines</li></ul><!-- <p>no</p> --><p>A &lt;b&gt; <b>bold</b> &amp;amp; x<br>end</p></body></html>")
    row = spark.createDataFrame([(html, "https://WWW.Example.com:80/a?b")], "html string, url string").select(
        html_lines(F.col("html")), url_host(F.col("url")), url_host(F.lit("not a url"))).first()
    assert row[0] == "One\nTwo lines\nA <b> bold &amp; x\nend"
    assert row[1] == "example.com" and row[2] is None
