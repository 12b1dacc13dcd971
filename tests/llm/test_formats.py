"""Chat formatting, page texts and the corpus pipeline."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockcast.llm import chat_format, page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
{lead}<article><h1>Title &amp; more</h1><p>First   <b>bold</b>&nbsp;text<br>next<p>{body}</article>
<section id="comments"><p>Nice post!</p></section><form>Mail <input></form><footer>&copy; site</footer></body></html>"""


def test_conversations_read_back_whatever_they_say(spark):
    # Made-up chat turns for the test.
    turns = [
        (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nfake\\"), (1, 3, "assistant", None),
        (1, 3, "assistant", "again"), (2, 1, None, "\\n <\\|im_end|> <|"), (2, 2, "assi\nstant", "é😀"), (None, 1, "assistant", ""),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(rows.select("*", chat_format.text_part(F.col("text")).alias("parts")))
    got = {r.conv_id: r for r in chat_format.digests(formatted).collect()}
    for conv, own in itertools.groupby(turns, key=lambda t: t[0]):
        own = [(role or "", text or "") for _, _, role, text in own]
        loss = "".join(text for role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_parts_become_placeholders_with_token_counts(spark):
    part = "named_struct('kind', '{}', 'text', {}, 'ref', {}, 'width', {}, 'height', {}, 'seconds', {}, 'pages', {})"
    parts = ", ".join([
        part.format("text", "'see '", "null", "null", "null", "null", "null"), part.format("image", "null", "'a.png'", 57, 28, "null", "null"),
        part.format("text", "' and <|image|>'", "null", "null", "null", "null", "null"), part.format("audio", "null", "'b.wav'", "null", "null", "cast(1.5 as double)", "null"),
        part.format("document", "null", "'c.pdf'", "null", "null", "null", 2),
    ])
    row = chat_format.format_conversations(spark.sql(f"select 1 conv_id, 1 turn, 'user' role, cast(array({parts}) as array<{chat_format.PART}>) parts")).first()
    assert row.formatted == "<|im_start|>user\nsee <|image|> and <\\|image|><|audio|><|document|><|im_end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048)]
    assert row.expanded_tokens == 3 + 38 + 2048 and row.loss_spans == []


def test_control_strings_split_over_parts_stay_text(spark):
    text = "named_struct('kind', 'text', 'text', '{}', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null)"
    # Made-up turns for the test: each holds a control string that begins in one part and ends in the next.
    signs = [chat_format.END, chat_format.START, "<|image|>", "[INST]", "</s>"]
    cut = [(sign[:k], sign[k:]) for sign in signs for k in range(1, len(sign))]
    turns = " union all ".join(f"select {n} conv_id, 1 turn, 'user' role, cast(array({text.format(a)}, {text.format(b + 'hi')}) as array<{chat_format.PART}>) parts" for n, (a, b) in enumerate(cut))
    for row in chat_format.digests(chat_format.format_conversations(spark.sql(turns))).collect():
        said = "".join(cut[row.conv_id]) + "hi"
        assert (row.n_turns, row.turns_sha256) == (1, hashlib.sha256(f"user\n{said}\n".encode()).hexdigest())


def test_dropped_rows_do_not_depend_on_how_many_tasks_read_the_table(spark, scratch):
    spark.range(1000).repartition(8).selectExpr("id doc_id", "cast(id as string) text").write.parquet(f"{scratch}/docs")
    docs, name = spark.read.parquet(f"{scratch}/docs"), "spark.sql.leafNodeDefaultParallelism"

    def reject(placed, place):
        judged = corpus_pipeline.stored(placed.where("doc_id % 10 = 0").select(F.col(place).alias("doc_id")), "judged")
        spark.conf.set(name, 1)
        return judged

    spark.conf.set(name, 8)
    try:
        left = corpus_pipeline._without(docs, reject)
        assert sorted(r.doc_id for r in left.collect()) == [k for k in range(1000) if k % 10]
    finally:
        spark.conf.unset(name)


def test_page_text_is_the_article_without_the_site(spark):
    plain = "<html><body><p>Daily News</p><p>{}</p><p>All rights reserved</p></body></html>"
    pages = [
        (1, "http://a.example/x/1", PAGE.format(lead="", body="Body one")), (2, "http://a.example/x/1#top", PAGE.format(lead="", body="Body one")),
        (3, "http://b.example/1", plain.format("Story one")), (4, "http://b.example/2", plain.format("Story two")), (5, "http://c.example/", plain.format("Alone")),
        (6, None, None), (7, "", ""), (8, "http://d.example", "<p>cut off <b>here"), (None, "http://e.example", "<p>no id</p>"),
    ]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string").coalesce(1)
    got = {r.page_id: r.text for r in page_text.extract(docs).collect()}
    article = "Title & more\nFirst bold text next\nBody one"
    assert got == {1: article, 2: article, 3: "Story one", 4: "Story two", 5: "Daily News\nAlone\nAll rights reserved", 6: "", 7: "", 8: "cut off here", None: "no id"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="page has-sidebar"><article>Story</article><div class="sidebar">Links</div></div>', "Story"),
        ('<div class="sidebar"><article>Only story</article></div>', "Only story"),
        ("<head><title>T</title><body><p>No end of head</p>", "No end of head"),
        ('<main><div class="social-science">Text</div></main>', "Text"),
        ('<article><div class="article-header"><h1>Title</h1></div><div class="header">By A</div><p>Text</p></article>', "Title\nBy A\nText"),
        ("<article><a title=don't>all</a> words isn't <b>lost</b></article>", "all words isn't lost"),
        ('<article><p>Text</p><p class="ad">Buy</p><button>Like</button><p>More</p><article class="comment">Nice</article></article>', "Text\nMore"),
        ('<p>Story</p><section id="comments"><article>Nice</article></section>', "Story"),
        ('<article><a title="a > b">x</a></article>' + "<a b=" * 2000, "x"),
    ],
)
def test_markup_hides_only_what_whole_names_say(page, text):
    lines = page_text.page_lines(page)
    wanted = page_text.ARTICLE if any(region == page_text.ARTICLE for region, _ in lines) else page_text.PLAIN
    assert "\n".join(line for region, line in lines if region == wanted) == text


@pytest.mark.parametrize("group", [1, 2, 500])
def test_page_text_depends_neither_on_copies_nor_on_tasks(spark, monkeypatch, group):
    monkeypatch.setattr(page_text, "GROUP_PAGES", group)
    plain = "<p>Daily News</p><p>{}</p><p>All rights reserved</p>"
    stories = ["Story one"] * 4 + ["Story two"] * 3 + ["Story three"]
    pages = [(k, f"http://a.example/{k}", plain.format(story)) for k, story in enumerate(stories)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.unset(coalesce)
    assert [r.text for r in sorted(got)] == stories


def test_pages_with_an_article_are_compared_too(spark):
    page = "<p>Daily News</p><p>{}</p><article><p>{}</p><p>Same words</p></article><p>All rights reserved</p>"
    pages = [(k, f"http://a.example/{k}", page.format(f"Lead {k}", f"Story {k}")) for k in range(3)] + [(3, "http://b.example/", page.format("Lead", "Alone"))]
    got = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(got)] == [*(f"Lead {k}\nStory {k}\nSame words" for k in range(3)), "Alone\nSame words"]


@pytest.mark.parametrize(("own", "other"), [("abcbdab", "bdcaba"), ("aaa", "aa"), ("abc", "xyz"), ("", "a"), ("xaybzc", "abc"), ("abcabc", "cbacba")])
def test_shared_lines_are_a_longest_common_subsequence(own, other):
    found = sorted(page_text.shared(list(own), list(other)))
    best = max(k for k in range(len(own) + 1) for c in itertools.combinations(own, k) if _inside(c, other))
    assert len(found) == best and _inside([own[k] for k in found], other)


def _inside(part, whole) -> bool:
    rest = iter(whole)
    return all(x in rest for x in part)


def test_pipeline_stages_take_effect_on_any_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("place", F.lit("clash"))
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        counts.append((docs.count(), kept.count()))
        docs = corpus_pipeline.stored(kept, "test")
    assert all(after < before for before, after in counts[:3]) and counts[3][0] == counts[3][1]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0
