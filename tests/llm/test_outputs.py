"""Token files, packed sequences, chat text and page text: exact round trips."""

import os
import random
import tempfile
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailplan.llm.chat import digests, escape, format_turns, read_turn, text_parts, unescape
from mailplan.llm.html_text import extract_text, host_templates, page_text, page_tokens, token_classes, token_key, tokens
from mailplan.llm.packing import pack_documents, route, shared_terms
from mailplan.llm.token_files import read_token_files, write_token_files
from mailplan.llm.tokens import Encoder, tokenizer_file

ODD = ["", " ", "  a  b", "a\n\nb \n c\t d\n", "x y  z ", "\0 a b", "don't  stop\r\n now", "<|endoftext|> é x", "\x1c a\x1d b  "]
DOCS = [(5, None), (3, "some plain text\nwith lines"), (9, "long text " * 3000), (4, ""), (None, "no id"), (3, "same id")]
SUBJECTS = ["red apple tree", "fast blue car", "old stone house", "deep cold water", "long winter night", "small green bird",
            "good black coffee", "new school book"]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(name, text):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_word_cache_gives_the_tokenizer_s_ids(name):
    coder = Encoder(tokenizer_file(name))
    for _ in range(2):  # the second time from the cache
        for text, ids in zip(ODD, coder.encode(ODD)):
            assert np.frombuffer(ids, coder.dtype).tolist() == plain_ids(name, text), repr(text)


def test_distinct_words_are_encoded_together():
    words = [f"{a}{b}é{i}," for i, (a, b) in enumerate((a, b) for a in "abcdefghij" for b in ["x'll", "日本", "-1", "\u00a0y", "\tz"])]
    texts = [" ".join(words[i:] + words[:i]) + "\n".join(words) for i in range(3)]
    coder, calls = Encoder(tokenizer_file(FILES[0])), []

    class Counted:
        """Counts how many texts the tokenizer gets."""

        def encode(self, units, **options):
            calls.extend(units)
            return inner.encode(units, **options)

        def encode_batch_fast(self, rows, **options):
            calls.extend(rows)
            return inner.encode_batch_fast(rows, **options)

    inner, coder.tokenizer = coder.tokenizer, Counted()
    assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == [plain_ids(FILES[0], t) for t in texts]
    assert len(calls) < len(words) / 2


@pytest.mark.parametrize("name", FILES)
def test_a_word_is_encoded_once_whatever_mark_follows_it(name):
    words = ["".join(w) for w in product("bcdf", "aé", "lmnr", "io")]
    texts = ["x " + " ".join(w + mark for w in words) for mark in ",.;:!?)"]
    coder, got = Encoder(tokenizer_file(name)), []

    class Recorded:
        """Keeps the texts that the tokenizer gets."""

        def encode(self, units, **options):
            got.extend(units)
            return inner.encode(units, **options)

        def encode_batch_fast(self, rows, **options):
            got.extend(rows)
            return inner.encode_batch_fast(rows, **options)

    inner, coder.tokenizer = coder.tokenizer, Recorded()
    assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == [plain_ids(name, t) for t in texts]
    assert all("".join(got).count(w) == 1 for w in words)


@pytest.mark.parametrize("name", FILES)
def test_texts_of_any_characters_get_the_tokenizer_s_ids(name, monkeypatch):
    """Texts made up at random from characters that tokenizers treat in ways of their own."""
    monkeypatch.setattr("mailplan.llm.tokens.CACHED_UNITS", 300)
    monkeypatch.setattr("mailplan.llm.tokens.SLICE_BYTES", 2000)
    draw = random.Random(5)
    signs = [*"  \n\t\r,.;:!?)('-_aabcSsTtJ19éßΣσİıДд", "\0", "\x1c", "\x85", "\u00a0", "\u2003", "\u2028", "\u3000", "\u4000", "\u030c", "\u0307",
             "\u0338", "\u0958", "\u212a", "“", "”", "’s", "日本", "क्", "😀", " the", " and,", "'ll", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(1500)]
    coder, plain = Encoder(tokenizer_file(name)), Tokenizer.from_str(tokenizer_file(name))
    plain.encode_special_tokens = True
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, coder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert len(coder.units) <= 300


@pytest.mark.parametrize("name", FILES)
def test_shortest_texts_get_the_tokenizer_s_ids(name):
    for texts in ([], [""], ["", ""], [" "], [","], ["", "a", ""]):
        coder = Encoder(tokenizer_file(name))
        assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == [plain_ids(name, t) for t in texts]


def test_route_takes_the_rarest_shared_terms():
    df = np.array([9, 3, 5, 5, 1, 7, 8, 6, 5])
    assert route(np.array([0, 8, 4, 3, 3, 5, 2, 6, 7, 1]), *shared_terms(df, 5)) == [2, 3, 8, 7, 5, 6]
    assert route(np.array([4, 1, 1]), *shared_terms(df, 5)) == []


def test_token_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="token-files-") + "/corpus"
    write_token_files(docs, path, tokenizer_file(FILES[1]))
    got = sorted(((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()))
    order = sorted(DOCS, key=lambda d: (-1 if d[0] is None else d[0], d[1] or ""))
    assert [(i, x) for _, i, x in got] == [(i, [*plain_ids(FILES[1], t), 1]) for i, t in order]
    assert [s for s, _, _ in got] == np.cumsum([0] + [len(x) for _, _, x in got])[:-1].tolist()


def test_token_files_without_documents(spark):
    path = tempfile.mkdtemp(prefix="token-files-") + "/corpus"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file(FILES[1]))
    assert read_token_files(spark, path).count() == 0


def test_packing_places_every_token_once(spark):
    rows = [(i, f"text {i} " * (i % 37)) for i in range(60)] + [(100, None), (101, ""), (102, "long text " * 3000)]
    docs = spark.createDataFrame([(*r, 1, b"x") for r in rows], "doc_id long, text string, start int, ids binary")
    pieces = pack_documents(docs, tokenizer_file(FILES[0]), window=64, docs_per_shard=20).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc, text in rows:
        parts = sorted(by_doc[doc], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*plain_ids(FILES[0], text), 1] and {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
    short = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        short += sum(p.length for p in parts) < 64
    assert short <= 3  # one for each shard
    assert pack_documents(docs.limit(0), tokenizer_file(FILES[0])).count() == 0


def test_windows_are_filled_with_related_documents(spark):
    rows = [(i, ("red apple tree " if i % 2 else "fast blue car ") * 9) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = pack_documents(docs, tokenizer_file(FILES[0]), window=112, docs_per_shard=1000).collect()
    kinds = {}
    for p in pieces:
        kinds.setdefault(p.sequence_id, set()).add(p.doc_id % 2)
    assert sum(len(k) == 1 for k in kinds.values()) >= len(kinds) - 2


def test_related_documents_meet_across_many_shards(spark):
    rows = [(i, f"{SUBJECTS[i % 8]} " * 9) for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = pack_documents(docs, tokenizer_file(FILES[0]), window=112, docs_per_shard=40).collect()
    kinds = {}
    for p in pieces:
        kinds.setdefault(p.sequence_id, set()).add(p.doc_id % 8)
    assert sum(len(k) == 1 for k in kinds.values()) >= 0.8 * len(kinds)


# Made up: texts that hold the template's own control strings.
CONTROL = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|x|>", "<|", "\\n", ""]


@pytest.mark.parametrize("text", CONTROL)
def test_control_strings_are_escaped_reversibly(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_turns_are_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "us\\er\nx", t) for i, t in enumerate(CONTROL)] + [(None, None, None, None), (2, 0, "user", "q")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = format_turns(turns.withColumn("parts", text_parts("text")))
    for r in done.where("conv_id = 1").collect():
        assert read_turn(r.formatted) == (rows[r.turn][2], CONTROL[r.turn])
        assert unescape(r.formatted[r.loss_start:r.loss_end]) == (CONTROL[r.turn] if r.turn % 2 else "")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in digests(done).collect()}
    assert got == {1: (6, sum(map(len, CONTROL[1::2]))), 2: (1, 0), None: (1, 0)}
    assert digests(done.limit(0)).count() == 0


def test_attachments_become_ordered_placeholders(spark):
    part = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3),
             ("other", None, "d", None, None, None, None), (None, "<|end", None, None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                               f"conv_id long, turn long, role string, parts array<{part}>")
    first, second = format_turns(df).orderBy("turn").collect()
    assert "see <|image_0|><|audio_1|><|document_2|><|file_3|><\\|end" in first.formatted
    assert [(a.ref, a.tokens) for a in first.attachments] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 3072), ("d", 1)]
    assert first.expanded_tokens == 3127 and second.attachments == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap"><p>Same on every page</p><h1>Title %d &amp; more</h1><p>First  <b>bold</b>
text %d<br>line<p>Second &eacute; %d</p><table><tr><td>a%d<td>b%d</table></div>
<section id="comments"><p>A reader</p></section><form><p>Name</p></form><footer>&copy; x</footer></body></html>"""


def test_page_text_without_template_and_side_matter(spark):
    rows = [(i, "http://a.example/1", PAGE % ((i,) * 5)) for i in range(12)]
    rows += [(20, "http://b.example/", "<p>lone <i>page</i>"), (21, None, None), (22, None, ""), (23, "", "plain &lt;b&gt; text < 3"),
             (24, "http://b.example/", "<nav>menu</nav><article><header><h1>Head</h1></header><p>Body</article><p>outside")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[3] == "Title 3 & more\n\nFirst bold text 3 line\n\nSecond é 3\n\na3\n\nb3"
    assert [got[i] for i in (20, 21, 22, 23, 24)] == ["lone page", "", "", "plain <b> text < 3", "Head\n\nBody"]
    assert len(got) == len(rows) and extract_text(pages.limit(0)).count() == 0


def test_templates_outlast_odd_pages_and_have_optional_parts(spark):
    page = "<body><div><p>Top of the site</p></div>%s<div><h1>Title %d</h1><p>Long enough text number %d</p></div><div><p>Made by us</p></div>"
    rows = [(i, "http://a.example/", page % ("<section><p>Offer of the week</p></section>" if i % 2 else "", i, i)) for i in range(30)]
    rows += [(30, "http://a.example/", ""), (31, "http://a.example/", "<p>Not found</p>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nLong enough text number {i}" for i in range(30)} | {30: "", 31: "Not found"}


def test_texts_without_a_fixed_place_are_no_template(spark):
    page = "<body><h1>Title %d</h1>%s<h2>Part %d</h2>%s<p>And a text of its own, number %d</p>"
    rows = [(i, "http://a.example/", page % (i, *(("<p>Moves</p>", i, "") if i % 2 else ("", i, "<p>Moves</p>")), i)) for i in range(20)]
    texts = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all("Moves" in r.text for r in texts)


def test_copies_of_a_page_keep_their_text(spark):
    page = "<nav>Menu %d</nav><h1>One article</h1><p>Its first part</p><p>Its second part</p>"
    rows = [(i, f"http://a.example/?from={i}", page % (i % 3)) for i in range(15)]
    rows += [(i, f"http://b.example/{i}", page % i + ("<p>Another text that is quite long</p>" if i == 20 else "")) for i in range(20, 35)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "One article\n\nIts first part\n\nIts second part"
    assert got == {i: article for i in got} | {20: article + "\n\nAnother text that is quite long"} and len(got) == 30


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><p>The text of the page</p></div><div class="sidebar">Links</div>', "The text of the page"),
    ('<div class="overflow-hidden"><p>Short</p></div><p>The text of the page</p>', "Short\n\nThe text of the page"),
    ('<div class="hidden">Unseen</div><p hidden>Too</p><p>The text of the page</p>', "The text of the page"),
    ('<form id="search"><article>Text</article></form><div class="comments">A longer answer</div>', "Text\n\nA longer answer"),
    ('<div class="ad">A longer advert</div><article><h1>Head</h1><p>Text</p></article>', "Head\n\nText"),
    ("<article>Card</article><article>Card</article><div>The text of the page</div>", "Card\n\nCard\n\nThe text of the page"),
])
def test_names_and_cards_do_not_hide_the_article(page, text):
    assert page_text(page, frozenset(), {}) == text


def test_every_page_of_a_folder_has_a_text(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    assert extract_text(pages).where("text <> ''").count() == pages.count()


def test_lines_that_all_articles_share_stay(spark):
    page = "<html><body><div>Menu of the site</div><article><h2>Conclusion</h2><p>Text number {0} ends here.</p></article></body></html>"
    pages = spark.createDataFrame([(i, "https://a.example/x", page.format(i)) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {f"Conclusion\n\nText number {i} ends here." for i in range(20)}


# Made-up pages whose texts all differ, so that only their tags form a template.
TEASED = "<body><div><p>Teaser {0} {1}</p></div><article><h1>Title {0}</h1><p>The text of page {0}, {2} long.</p></article><div><p>Credits {0}</p></div>"


def test_slots_between_tags_tell_what_one_page_cannot(spark):
    """On the last page the teaser is longer than the marked article."""
    rows = [(i, "https://a.example/x", TEASED.format(i, "", "quite " * 9)) for i in range(20)]
    rows += [(20, "https://a.example/y", TEASED.format(20, "and more " * 30, "not"))]
    rows += [(21, "https://a.example/y", rows[-1][2]), (21, "https://a.example/y", rows[-1][2])]  # repeated rows
    rows += [(22, "https://alone.example/y", rows[-1][2])]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    got = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and got[3] == f"Title 3\n\nThe text of page 3, {'quite ' * 9} long.".replace("  ", " ")
    assert got[20] == got[21] == "Title 20\n\nThe text of page 20, not long."
    assert got[22].startswith("Teaser")  # no template, so the page alone decides


def test_token_classes_equal_those_of_plain_counting(spark):
    pages = [TEASED.format(i, "", "") + "<ul><li>a<li>b</ul>" * (i % 3) + "<hr><p>Same</p>" * (i % 2) for i in range(24)]
    found = page_tokens(spark.createDataFrame([("h", p) for p in pages], "host string, html string"))
    vectors = {}
    for t in {t for p in pages for t in tokens(p)}:
        vectors.setdefault(tuple(list(tokens(p)).count(t) for p in pages), set()).add(token_key(*t))
    want = {frozenset(v) for k, v in vectors.items() if (n := sum(map(bool, k))) >= 10 and (len(v) > 1 or 2 * n > len(pages))}
    classes = token_classes(found, 10).first().classes
    assert {frozenset(c.tokens) for c in classes} == want and len(want) > 2
    assert len(host_templates(found, 10).first().template) > 5


def test_very_long_page(spark):
    page = "<body><nav>Menu</nav><div>" + "".join(f"<p>Part {i}</p>" for i in range(60_000)) + "</div>"
    text = extract_text(spark.createDataFrame([(1, "https://a.example", page)], "page_id long, url string, html string")).first().text
    assert text == "\n\n".join(f"Part {i}" for i in range(60_000))
