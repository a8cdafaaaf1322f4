"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, pages and chats here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerobook.llm import (benchmark_leaks, chat, main_text, near_copies, nearest, pieces, queries, repeated_text,
                          text_quality, token_shards, url_rules)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "\n\n", "word", "ÉÀ ▁ \U0001F600 </s> <0x41>", "a  b\t c", "x" * 3000, "same text again", "same text again"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "the", "or", "ing", "é", "ti", "st"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def documents(spark, texts):
    """Texts with ids from 0 on, beside columns whose names operators might use themselves."""
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, count int, row_id int, prefix int")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    base = [prose(i, 20 + 9 * i) for i in range(40)]
    shared = prose(99, 60)
    texts = base + base[20:24] + [b[:len(b) // 2] + " " + shared + " " + b[len(b) // 2:] for b in base[5:12]]
    for b in base[25:32]:
        words = b.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + ["ab " * 300, "ab " * 80 + "end", base[30] + base[30]] + ODD_TEXTS


def repeated_by_brute_force(texts, size):
    seen = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for p in range(len(d) - size + 1):
            seen.setdefault(d[p:p + size], []).append((i, p))
    gone = [bytearray(len(d)) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                gone[i][p:p + size] = b"\1" * size
    return [bytes(c for c, g in zip(d, mask) if not g) for d, mask in zip(data, gone)]


@pytest.mark.parametrize("size", [159, 200, 333])
def test_repeated_passages_equal_brute_force(spark, corpus, size):
    got = {r.doc_id: r for r in repeated_text.remove_repeated_passages(documents(spark, corpus), threshold=size).collect()}
    want = repeated_by_brute_force(corpus, size)
    assert [bytes(got[i].kept) for i in range(len(corpus))] == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) and r.n_removed == sum(s.end - s.begin for s in r.spans)
               for r in got.values())


def test_near_copies_equal_brute_force(spark, corpus):
    got = {r.doc_id: r for r in near_copies.group_near_copies(documents(spark, corpus)).collect()}
    prints = []
    for text in corpus:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(corpus)))
    for _ in corpus:
        root = [min(root[j] for j in range(len(corpus)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(corpus))]
    assert [got[i].fingerprint for i in range(len(corpus))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(corpus))] == root


def test_tree_links_follow_chains():
    rng = np.random.default_rng(1)
    points = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))  # few bits, so many are close
    root = near_copies.tree_links(points, 1)
    want = np.arange(len(points))
    close = np.bitwise_count(points[:, None] ^ points) <= 1
    for _ in points:
        want = np.array([want[c].min() for c in close])
    assert {tuple(np.flatnonzero(root == r)) for r in root} == {tuple(np.flatnonzero(want == r)) for r in want}


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href=x>Menu</a></nav>
      <div class="sidebar"><p>Beside, beside, beside, a long note that is not the article, but has commas, many of them.</p></div>
      <div id=main><h1>Head &amp; more</h1><p>First,&nbsp;one  <b>bold</b> word,
      with commas, and enough length to be a paragraph.<p>Second &lt;p&gt; here<br>and there.
      <script>var t="</p>";</script><div class="ad">Buy</div><form><p>Write to us</p></form><ul><li>Item</li></ul></div>
      <section class="comments"><p>Nice, very nice, great article, thanks, I liked it, really, so much.</p></section><footer>End</footer>"""
    assert main_text.main_text(page) == ("Head & more\n\nFirst, one bold word, with commas, and enough length to be a paragraph."
                                         "\n\nSecond <p> here and there.\n\nItem")
    assert [main_text.main_text(x) for x in (None, "", "<", "<p>", "<!-- x")] == ["", "", "<", "", ""]
    assert main_text.main_text("<p>" * 5000 + "deep" + "<div>" * 5000 + "er").startswith("deep")


@pytest.mark.parametrize("wrapper", [
    'div class="content has-sidebar"', 'div class="layout-sidebar"', 'div id="search-page"', 'form id="aspnet"', 'div class="social"',
    'div class="elementor-widget elementor-widget-text-editor"'])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_wrapper_names_do_not_hide_the_article(wrapper, holder):
    parts = ["Title", "One, two, three and so on, as a paragraph goes. " * 4, "Short end."]
    page = (f"<body><nav>Menu</nav><{wrapper}><{holder}><h1 id='social-title'>{parts[0]}</h1><p>{parts[1]}</p>"
            f"<p><img class='banner' src=x>{parts[2]}</p></{holder}><div class='sidebar'><p>Beside, not long</p></div>"
            f"</{wrapper.split()[0]}><footer>End</footer>")
    assert main_text.main_text(page) == "\n\n".join(x.strip() for x in parts)


@pytest.mark.parametrize("holder", ["article", "main", "div class='post-content'", "div"])
def test_main_text_keeps_all_parts_of_an_article(holder):
    prose = "One, two, three and so on, as a paragraph goes. " * 6
    rows = "".join(f"<tr>{'<td>1,5</td>' * 4}</tr>" for _ in range(20))
    layouts = [
        f"<h1>Title</h1><div><p>{prose}</p><p>{prose}</p></div><p>Short end.</p>",
        f"<header><h1>Title</h1></header><section>{f'<p>{prose}</p>' * 9}</section><section><p>{prose[:100]}</p></section>",
        f"<h1>Title</h1><p>{prose}</p><p>{prose}</p><p>{prose}</p><table><tbody>{rows}</tbody></table>"]
    for layout in layouts:
        if holder == "div":  # a header outside any article is the page's
            layout = layout.replace("header>", "div>")
        page = f"<body><ul><li><a href=x>Start</a><li><a href=y>News</a></ul><{holder}>{layout}</{holder.split()[0]}><footer>End</footer>"
        want = [" ".join(x.split()) for x in re.sub("<[^>]*>", "\n", layout).split("\n") if x.strip()]
        assert main_text.main_text(page).split("\n\n") == want


@pytest.mark.parametrize("inside, text", [
    ("<svg-icon name='x'></svg-icon>One, two.", "One, two."),
    ("<p data-x=it's>One, <i title='>'>two</i>.</p>", "One, two."),
    ("<p>A <a class='nav-link' href='#'>linked</a> word, a <span class=\"market-share\">share</span>.</p>", "A linked word, a share."),
    ("<pre>x = 1 <span class='hljs-comment'># one</span></pre>", "x = 1 # one"),
])
def test_main_text_keeps_whole_sentences(inside, text):
    tail = "A long enough paragraph, with commas, that closes the article, as they do."
    page = f"<title-bar>Site</title-bar><article><h1>Head</h1>{inside}<p>{tail}</p></article>"
    assert f"Head\n\n{text}\n\n{tail}" in main_text.main_text(page)


def test_main_text_leaves_out_an_article_that_is_a_link():
    tail = "A long enough paragraph, with commas, that is the article, as they are."
    page = f"<div><article><p>{tail}</p></article><article><a href='/b'>Another story</a></article></div>"
    assert main_text.main_text(page) == tail


def test_page_texts_handle_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>Text</p>"), (1, None, None)], "page_id long, url string, html string")
    assert sorted(map(str, main_text.extract_main_text(pages).collect())) == sorted(map(str, [
        *[spark.createDataFrame([(1, None, "", 0)], "page_id long, url string, text string, n_chars long").first()] * 2,
        spark.createDataFrame([(None, "u", "Text", 4)], "page_id long, url string, text string, n_chars long").first()]))


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [\\INST]", "<<SYS>>x<</SYS>>", None, "", "line\nbreak", "<|end|>"]
    rows = [(c, i, "assistant" if i % 2 else "user", t) for c in (1, 2) for i, t in enumerate(texts)] + [(None, 0, None, "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    rendered = chat.render(chat.fold_events(chat.messages_as_events(messages)))
    assert not [r for r in rendered.collect() if r.piece[3:-4].count("</s>") or "[INST]" in r.piece]
    got = {r.conv_id: r for r in chat.conversation_digests(rendered).collect()}
    turns = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:7])
    learned = "".join(r[3] or "" for r in rows[:7] if r[2] == "assistant")
    for conv in (1, 2):
        assert (got[conv].n_turns, got[conv].loss_chars) == (7, len(learned))
        assert got[conv].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[None].n_turns == 1


def test_chat_events_fold(spark):
    events = [(1, 1, 0, "message", "user", "Hi"), (1, 2, 1, "message", "assistant", "He"), (1, 3, 1, "delta", None, "llo"),
              (1, 4, 2, "message", "user", "More"), (1, 5, 1, "regenerate", None, None), (1, 6, 1, "message", "assistant", "Good"),
              (1, 7, 1, "delta", None, " day"), (1, 8, 0, "edit", None, "Hey"), (1, 9, 5, "unknown", None, "x")]
    df = spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    assert sorted(map(tuple, chat.fold_events(df).collect())) == [(1, 0, "user", "Hey"), (1, 1, "assistant", "Good day")]


def test_url_rules_equal_brute_force(spark):
    rules = [*queries.HOST_RULES, ("a.example.net", "/", "block"), ("a.example.net", "/en/x", "allow"), ("com", "/q", "block")]
    hosts = ["net", "Example.NET", "a.example.net", "b.a.example.net", "xa.example.net", "example.com", "w.example.com", "n-et", "x.org",
             "com", "example-com", "", "de", "net,foo", "a,b.example.net", "x,example.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/x?y", "/de/#a", "/fr/x", "/q?//", "?a/b")] + [None, "x", "net/", "a://b://net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:5])], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls) + 5
    for i, url in enumerate(urls + urls[:5]):
        rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert got[i] == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), url


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 2300)]
    rows += [(3000, None), (3050, [0.0] * 8), (3100, [float("nan")] * 8), (3150, [1.0, None] + [0.0] * 6), (3200, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = np.array([v for _, v in rows[:2300]], np.float32).astype(float)
    plain = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2300, 50):
        score = np.round(plain @ plain[q], 12)
        score[q] = -2
        want = np.lexsort((np.arange(2300), -score))[:5].tolist()
        hits += len(set(want) & {i for i, _ in got[q]})
        assert len(got[q]) == 5 and all(abs(score[i] - s) < 1e-9 for i, s in got[q])
    assert set(got) == set(range(0, 2300, 50)) and hits / (5 * 46) >= 0.9
    assert [i for i, _ in got[0]] == [1500, 1501, 1502, 1503, 1504]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nearest.nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2


def test_pieces_round_trip(spark, corpus):
    docs = documents(spark, corpus)
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    got = {r.doc_id: r for r in pieces.encode_pieces(docs, model).collect()}
    assert len(got) == len(corpus) and all(r.restored and len(r.ids) == r.n_pieces for r in got.values())
    assert got[len(corpus) - len(ODD_TEXTS)].ids == []


def test_pieces_are_the_most_probable(spark):
    model = pieces.PieceModel.of(f"{TOKENIZERS}/piece_bpe_32k.model")
    ids = {t: i for i, t in enumerate(model.text) if t and not (i in model.bytes_to_id)}
    for text in [" internationalization", " thé▁x", " zzzqqq", "  two", " \U0001F600a"]:
        best = {0: 0.0}
        data = text.encode()
        for at in range(len(data)):
            if at in best:
                size = len(data[at:].decode(errors="ignore")[0].encode()) if data[at] & 0xC0 != 0x80 else 0
                ends = {e: model.scores[ids[data[at:e]]] for e in range(at + 1, len(data) + 1) if data[at:e] in ids}
                ends.setdefault(at + size, model.unknown)
                for e, s in ends.items():
                    best[e] = max(best.get(e, -1e9), best[at] + s)
        found = np.frombuffer(model.segment([data])[0], np.int32).tolist()
        alone = b"".join(model.text[i] for i in found if i in model.bytes_to_id).decode()
        score = sum(model.scores[i] for i in found if i not in model.bytes_to_id) + model.unknown * len(alone)
        assert score == pytest.approx(best[len(data)])


def test_token_shards_read_back(spark, corpus):
    from tokenizers import Tokenizer

    corpus = corpus + ["Don't it's' x<|endoftext|>. A<|STARTOFTEXT|> İx ΑΣ á. Ab12, x_y\u0085z q...'s ..'ll (A) 'S i̇ a<|endoftext|> a'.. é'! É. e\u0301, a…. 12) ½; --- O'Neill's!",
                       "SERGİ. \u0915\u095c, \ufb2a!"]
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    manifest = token_shards.write_token_shards(documents(spark, corpus), path, end_id=1)
    got = {r.doc_id: r for r in token_shards.read_token_shards(manifest).collect()}
    plain, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(corpus):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert bytes(got[i].ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)
    shard = token_shards.Shard(manifest.where("n_tokens > 0").first().path)
    assert (shard.find(range(10_000, 10_500))[0] == -1).all()


def test_quality_on_held_out_documents(spark, sf01):
    scored = queries.document_quality(spark, sf01).join(queries.table(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    wins = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert wins > 0.9
    odd = text_quality.score_quality(documents(spark, ODD_TEXTS), text_quality.fit_quality(
        queries.table(spark, sf01, "documents"), queries.table(spark, sf01, "labels"))).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)


def test_benchmark_leaks_and_edits(spark):
    items = [prose(500 + i, 30) for i in range(5)]
    edited = items[1][:50] + "xy" + items[1][51:]
    texts = [prose(1, 50) + " " + items[0].upper() + " " + prose(2, 50), "a " + edited + " b", prose(4, 400), items[2][:len(items[2]) // 2],
             items[3].replace(" ", "\n  ") + items[4], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (0, items[0])], "item_id long, text string")
    found = benchmark_leaks.find_benchmark_leaks(documents(spark, texts), benchmark)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (1, 1, 2), (4, 3, 0), (4, 4, 0)]


def edit_distance_inside(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (p != c)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 30))
        assert benchmark_leaks.best_match(pattern, text, 99)[0] == edit_distance_inside(pattern, text)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert repeated_text.remove_repeated_passages(none).count() == 0
    assert near_copies.group_near_copies(none).count() == 0
    assert pieces.encode_pieces(none, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0
    assert token_shards.read_token_shards(token_shards.write_token_shards(none, f"{TOKENIZERS}/word_bpe_49k.json", 1)).count() == 0
    assert benchmark_leaks.find_benchmark_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert text_quality.fit_quality(none, none.withColumn("quality", F.lit(1))) is None
    assert zlib.crc32(b"0") % 5 == spark.range(1).select(F.crc32(F.col("id").cast("string").cast("binary"))).first()[0] % 5
