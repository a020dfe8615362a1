"""Post extraction from saved listing pages on hand-written markup."""

from __future__ import annotations

import os

import pytest

from murmur.plans import posts
from murmur.sources.pages import page_posts, parse_html

# Made-up page markup for the test: one full post, one with only an id,
# one without an id, entities, a truncated last post.
PAGE = """<html><body>
<shreddit-post id="t3_a"><template shadowrootmode="open">
 <span data-post-click-location="vote"><faceplate-number pretty number="12">12</faceplate-number></span>
 <a data-post-click-location="comments-button"><faceplate-number>1.2k</faceplate-number> comments</a>
 <shreddit-post-flair><template><span class="flair-content"> Vent &amp; rant </span></template></shreddit-post-flair>
</template><a slot="title"> Hello &lt;world&gt; </a>
<a slot="text-body"><div class="md"><p> first </p><p>second &quot;x&quot;</p></div></a></shreddit-post>
<shreddit-post id="t3_b"></shreddit-post>
<shreddit-post><a slot="title">no id</a></shreddit-post>
<shreddit-post id=""><a slot="title">empty id</a></shreddit-post>
<shreddit-post id="t3_c"><a slot="title">cut off <a slot="text-body"><div class="md"><p>half
"""


def test_fields_and_sentinels():
    rows = page_posts(PAGE)
    assert [r[:2] for r in rows] == [(0, "t3_a"), (1, "t3_b"), (2, "t3_c")]
    assert rows[0][2:] == ("Hello <world>", "first\nsecond \"x\"", "12", "1.2k", "Vent & rant")
    assert rows[1][2:] == ("Not found", "Not found", "Not found", "Not found", "No flair")
    assert rows[2][3] == "half"


def show(node):
    """A tree as nested markup."""
    return node if isinstance(node, str) else f"<{node.tag}>{''.join(map(show, node.children))}</{node.tag}>"


@pytest.mark.parametrize("markup, tree", [
    ("<a>one<a>two", "<a>one</a><a>two</a>"),
    ("<ul><li>one<li>two<ul><li>three</ul><li>four</ul>", "<ul><li>one</li><li>two<ul><li>three</li></ul></li><li>four</li></ul>"),
    ("<p>one<div>two</div>", "<p>one</p><div>two</div>"),
    ("<p><b>one<p>two</b> three", "<p><b>one</b></p><p><b>two</b> three</p>"),
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<p>1<b>2<i>3</b>4</i>5</p>", "<p>1<b>2<i>3</i></b><i>4</i>5</p>"),
    ("<a>1<div>2<div>3</a>4", "<a>1</a><div><a>2</a><div><a>3</a>4</div></div>"),
    ("<b><template><i>x</template>y</b>z", "<b><template><i>x</i></template>y</b>z"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "<table><tr><td>1</td><td>2</td></tr><tr><td>3</td></tr></table>"),
    ("</b>x</p><br>y", "x<br></br>y"),
])
def test_unclosed_markup_follows_the_rules_of_html(markup, tree):
    assert show(parse_html(markup)) == f"<#root>{tree}</#root>"


def test_an_unclosed_title_does_not_swallow_the_body():
    page = '<shreddit-post id="x"><a slot="title"><b>Title<a slot="text-body"><div class="md"><p>Body<p>more</div></a></shreddit-post>'
    assert page_posts(page)[0][2:4] == ("Title", "Body\nmore")


def test_empty_md_gives_empty_content():
    rows = page_posts('<shreddit-post id="x"><a slot="text-body"><div class="md"></div></a></shreddit-post>')
    assert rows[0][3] == ""


def test_job_over_pages(spark, sf0001):
    import re

    import duckdb

    df = posts.extract_page_posts(spark, sf0001)
    got = df.collect()
    assert df.columns == ["page_id", "seq", "post_id", "title", "content", "score", "comments", "flair"]
    html = duckdb.sql(
        f"SELECT page_id, html FROM read_parquet('{os.path.join(sf0001, 'stored_pages.parquet')}')"
    ).fetchall()
    ids = sum(len([m for m in re.findall(r'<shreddit-post[^>]*\bid="([^"]*)"', h) if m]) for _, h in html)
    assert len(got) == ids
    assert len({(r.page_id, r.seq) for r in got}) == len(got)


def test_csv_export_round_trip(spark, sf0001, odd):
    from collections import Counter

    for root in (sf0001, odd):
        back = posts.export_posts_csv(spark, root)
        assert back.columns == ["Post ID", "Title", "Content", "Votes", "Comments"]
        source = posts.extract_page_posts(spark, root).select("post_id", "title", "content", "score", "comments")
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, source.collect()))


def test_csv_export_quotes_every_value(spark, tmp_path):
    from murmur.sources.files import export_posts_csv, read_posts_csv

    # Made-up posts with quotes, commas, new lines and empty text.
    rows = [("t3_x", 'say "hi", ok', "line one\nline two", "12", "3"), ("t3_y", "", "", "Vote", "Not found")]
    df = spark.createDataFrame(rows, "id string, title string, selftext string, score string, num_comments string")
    path = str(tmp_path / "export")
    export_posts_csv(df.coalesce(1), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == '"Post ID","Title","Content","Votes","Comments"'
    assert '"t3_x","say ""hi"", ok","line one\nline two","12","3"' in text
    assert sorted(map(tuple, read_posts_csv(spark, path).collect())) == sorted(rows)
