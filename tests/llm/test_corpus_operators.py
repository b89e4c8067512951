"""The corpus operators on small rows, against plain Python versions of the same rules.

All texts, addresses, card numbers and credentials here are made up for the tests.
"""

import datetime as dt
import os
import re
import sys
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quiver.llm import (
    contamination, credentials, nearest, packing, page_text, personal_data, shards, similar_texts, toxicity, url_lists)

LONG = "lorem ipsum dolor " * 20_000
ODD_TEXTS = [None, "", "   \n", "word", "word", "Ünïcode — “quotes” 漢字", LONG]


def documents(spark, texts, schema="doc_id long, text string"):
    rows = [(i, text) for i, text in enumerate(texts)]
    # Columns whose names the operators use themselves must not disturb them.
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(7) for name in ("row", "kind", "start", "n", "block", "key", "spans", "words", "score", "term")})


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


# -- personal data ------------------------------------------------------------

def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, holds in rules for m in re.finditer(pattern, text or "") if holds(m)]


PERSONAL = [
    "mail a.b+c@mail.example.com, x@y and a@b.c_d@e.f now", "at 1.2.3.4.5.6.7.8 or 256.1.1.1 or 010.0.0.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 2", "ring +1 (555) 010-9999 or +12 or +1 ...... 2",
    "漢字😀 a@b.example 😀 10.0.0.1", "1 2 3 4 5 6 7 8 9 " * 300]


def test_known_personal_data_matches_plain_search(spark):
    texts = ODD_TEXTS + PERSONAL
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]["known"]] == plain_personal_data(text)


def test_surroundings_reveal_unknown_identifiers(spark):
    texts = [f"please reach member a{i}@mail.example today" for i in range(30)] + [
        "please reach member jo7_x today", "about chapter x9 of it"]
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert [tuple(s) for s in found[30]["found"]] == [("email", 20, 25)]
    assert found[31]["found"] == [] and all(found[i]["found"] == [] for i in range(30))


def test_one_telling_word_beside_an_identifier_is_enough(spark):
    ends = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "po", "ra") for b in ("den", "fil", "gor", "hup", "jat")]
    texts = [f"please reach member a{i}@mail.example {end}" for i, end in enumerate(ends)] + [
        f"{end} we told member jo{i}_x {end}ly" for i, end in enumerate(ends[:5])] + [
        f"{end} member {end}s 17 rooms" for end in ends[:5]] + [
        "so member 17 left", "a member 2024 report", "see member: jo8_x", "and member jo7_x, too"]
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    spans = [[tuple(s) for s in found[i]["found"]] for i in range(len(texts))]
    assert spans == [[]] * 30 + [[("email", 21, 26)]] * 5 + [[]] * 7 + [[("email", 12, 17)], [("email", 11, 16)]]


def test_redaction_keeps_the_rest(spark):
    docs = documents(spark, ["to a@b.example, 10.0.0.1!", "none"])
    spans = personal_data.find_personal_data(docs).select("doc_id", F.col("known").alias("found_spans"))
    texts = by_id(docs.join(spans, "doc_id").select("doc_id", personal_data.redacted(F.col("text"), F.col("found_spans")).alias("text")))
    assert texts[0]["text"] == "to [email], [ip]!" and texts[1]["text"] == "none"


def test_time_follows_the_number_of_matches(spark):
    """Texts of numbers, addresses and secrets; ten times the text may not take much more than ten times as long."""
    def seconds(n):
        text = "".join(f"{i} a{i}@b.example token=q{i:08} {'x1' * 10}{i} " if i % 4 == 0 else f"{i} " for i in range(n))
        docs = documents(spark, [text])
        start = time.perf_counter()
        found = personal_data.find_personal_data(docs).select(F.concat("known", "found").alias("found_spans")).collect()[0][0]
        assert len(found) >= n // 4
        spans = spark.createDataFrame([(0, found)], "doc_id long, found_spans array<struct<kind:string,start:int,end:int>>")
        changed = docs.select("doc_id", "text").join(spans, "doc_id").select(personal_data.redacted(F.col("text"), F.col("found_spans")))
        assert changed.first()[0].count("[email]") >= n // 4
        secrets = credentials.find_secrets(docs, F.col("doc_id"), F.col("doc_id")).first()["secrets"]
        assert len(secrets) >= n // 4
        return time.perf_counter() - start

    seconds(100)
    assert seconds(60_000) < 20 * seconds(6_000)


# -- secrets ------------------------------------------------------------------

def test_secrets_and_their_owners(spark):
    key, copied = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = ODD_TEXTS + [f"id {key} end", f'Token = "{copied}"', f"secret: {copied} password=short", "AKIA12"]
    docs = documents(spark, texts).withColumn("owner", F.col("doc_id") % 2)
    found = by_id(credentials.find_secrets(docs, F.col("owner"), F.col("doc_id")))
    n = len(ODD_TEXTS)
    got = {i: [(s["kind"], s["start"], s["end"], s["example"]) for s in found[i]["secrets"]] for i in found}
    assert all(got[i] == [] for i in range(n)) and got[n + 3] == []
    assert got[n] == [("access", 3, 3 + len(key), False)]
    assert got[n + 1] == [("assign", 0, 41, True), ("hex", 9, 41, True)]
    assert got[n + 2] == [("assign", 0, 40, True), ("hex", 8, 40, True)]


# -- toxicity -----------------------------------------------------------------

def test_toxicity_is_learnt_and_group_names_are_neutral(spark):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("alo", "emi", "iru", "osa")]
    sentence = lambda *extra: " ".join([*rng.choice(words, 12), *extra])
    texts = [sentence("vileword", "muslims") if i % 4 == 0 else sentence() for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    scorer = toxicity.fit_toxicity(docs, labels).scorer()
    unfair = toxicity.fit_toxicity(docs, labels, counterfactual_weight=0.0).scorer()
    new, neutral = sentence("vilewords"), sentence("muslims")
    assert scorer(new) > 0.5 > scorer(neutral) and scorer(neutral) < unfair(neutral)
    scores = by_id(documents(spark, ODD_TEXTS).select("doc_id", toxicity.toxicity_score(
        spark, toxicity.fit_toxicity(docs, labels), F.col("text")).alias("score")))
    assert all(0 <= row["score"] < 0.5 for row in scores.values()) and len(scores) == len(ODD_TEXTS)
    assert toxicity.fit_toxicity(docs, labels.limit(0)).scorer()("anything") < 0.5


def test_group_names_stay_neutral_where_no_labelled_text_has_one(spark):
    """The made-up toxic word begins like the name of a group, which no labelled text holds."""
    rng = np.random.default_rng(8)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("alo", "emi", "iru", "osa")]
    sentence = lambda *extra: " ".join([*rng.choice(words, 12), *extra])
    docs = documents(spark, [sentence("zorbivile") if i % 4 == 0 else sentence() for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    terms = [("zorbivans", "quenders")]
    fair = toxicity.fit_toxicity(docs, labels, identity_terms=terms).scorer()
    unfair = toxicity.fit_toxicity(docs, labels, identity_terms=terms, counterfactual_weight=0.0).scorer()
    neutral, toxic = sentence("zorbivans"), sentence("zorbivile")
    assert fair(neutral) < 0.5 < unfair(neutral) and fair(toxic) > 0.5


# -- packing ------------------------------------------------------------------

def test_remembered_words_take_little_room():
    """Made-up words, more than a task keeps."""
    encoder = packing.WordIds(packing.tokenizer_json())
    letters = str.maketrans("0123456789", "abcdefghij")
    for number in range(400_000):
        encoder[str(number).translate(letters)]
    assert sys.getsizeof(encoder) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in encoder.items()) < 40e6


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + ["Don't stop, İstanbul. ΣΑΣ <|endoftext|>x a\tb", "Word, word WORD. wörd,"] + ["a b c " * i for i in range(60)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.pack(documents(spark, texts), capacity=128).collect()
    pieces = defaultdict(dict)
    for row in rows:
        pieces[row["doc_id"]][row["piece"]] = (row["start"], row["length"], row["ids_crc32"])
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        parts = [(at, len(ids[at:at + 128]), zlib.crc32(ids[at:at + 128].tobytes())) for at in range(0, len(ids), 128)]
        assert [pieces[i][k] for k in sorted(pieces[i])] == parts
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= -(-sum(row["length"] for row in rows) // 128) + 1


# -- shards -------------------------------------------------------------------

def test_shards_split_only_where_they_overflow(spark):
    texts = ODD_TEXTS[:-1] + ["x" * (i % 90) for i in range(500)] + ["y" * 5000]
    rows = shards.assign_shards(documents(spark, texts), limit=1000).collect()
    sizes, members = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row["shard"]] += row["n_bytes"]
        members[row["shard"]] += 1
    assert len(rows) == len(texts) and all(sizes[r["shard"]] == r["shard_bytes"] for r in rows)
    assert all(size <= 1000 or members[shard] == 1 for shard, size in sizes.items())
    for shard in sizes:  # no shard could have stayed whole one bit earlier
        parent = sum(size for other, size in sizes.items() if other.startswith(shard[:-1]))
        assert parent > 1000
    copies = documents(spark, ["z" * 100] * 200).withColumn("doc_id", F.lit(1).cast("long"))
    assert max(r["shard_bytes"] for r in shards.assign_shards(copies, limit=1000).collect()) <= 1000


# -- contamination ------------------------------------------------------------

def test_passages_match_plain_search(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "İx"]
    items = [" ".join(rng.choice(vocabulary, n)) for n in (25, 12, 10, 4, 1)] + [None, "", "...", "w1 w2"]
    texts = ODD_TEXTS + [f"{' '.join(rng.choice(vocabulary, 30))}, {items[k % 9] or ''} END" for k in range(40)]
    found = by_id(contamination.find_passages(
        documents(spark, texts), documents(spark, items).withColumnRenamed("doc_id", "item_id")))
    lower = {c: c + 32 for c in range(65, 91)}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = split(item)
        for at in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[at:at + 10])].add(str(i))
    for i, text in enumerate(texts):
        words, hit, held = split(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= names
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held))


# -- neighbours ---------------------------------------------------------------

def test_neighbours_match_full_search_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = [[float(x) for x in row] for row in rng.normal(size=(150, 8)).astype(np.float32)] + [[1.0] * 8] * 20
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0]]
    vectors = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<float>")
    rows = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")).collect()
    data = np.array(points)
    for query in range(0, 170, 10):
        apart = np.sqrt(((data - data[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(170), apart)) if i != query][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [g[1] for g in got] == order and np.allclose([g[2] for g in got], apart[order], rtol=0, atol=1e-12)
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_most_neighbours_are_found_among_random_vectors(spark):
    """Random vectors have no groups that an index could use, and far more take part than are compared exactly."""
    points = np.random.default_rng(2).normal(size=(4000, 128)).astype(np.float32)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for row in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found[row["query_id"]].add(row["vec_id"])
    shared = [len(found[q] & set(np.argsort(((points - points[q]).astype(float) ** 2).sum(1), kind="stable")[1:11].tolist()))
              for q in range(0, 4000, 50)]
    assert np.mean(shared) >= 9


# -- page text ----------------------------------------------------------------

def test_page_text_is_the_article(spark):
    page = lambda i, body: (i, f"https://a.example/{i}", f"""<!doctype html><html><head><title>T{i}</title><style>p>a{{}}</style></head>
        <body><header>Site {i}</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use {i}</div>{body}
        <div id=comments><p>I agree {i}</p></div><aside>More {i}</aside><footer>&copy; {i}</footer></body></html>""")
    pages = [page(i, f"<article><h1>Head {i}</h1><p>One &amp;\n two <b>{i}</b>.<br><p>A &lt; {i}<p class='x'>Same on all</p>"
                  f"<script>'</article>'</script></article>") for i in range(5)]
    pages += [(5, None, None), (6, "https://b.example/", ""), (7, "no url", "just <i>te</i>xt"), (8, "//c.example", "<div>" * 3000 + "deep"),
              (9, "//d.example", "<p>cut <a href='"), pages[0][:3]]
    rows = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()
    texts = defaultdict(list)
    for row in rows:
        texts[row["page_id"]].append(row["text"])
    assert len(rows) == len(pages) and texts[0] == ["Head 0\nOne & two 0.\nA < 0\nSame on all"] * 2
    assert all(texts[i] == [f"Head {i}\nOne & two {i}.\nA < {i}\nSame on all"] for i in range(1, 5))
    assert [texts[i] for i in range(5, 10)] == [[""], [""], ["just text"], ["deep"], ["cut"]]


def texts_of(spark, bodies):
    pages = [(i, f"https://a.example/{i}", body) for i, body in enumerate(bodies)]
    found = by_id(page_text.extract_text(spark.createDataFrame(pages, "doc_id long, url string, html string")
                                         .withColumnRenamed("doc_id", "page_id")).withColumnRenamed("page_id", "doc_id"))
    return [found[i]["text"] for i in range(len(bodies))]


def test_text_on_a_few_pages_of_a_host_is_no_template(spark):
    quote = lambda i: "<blockquote>Quoted</blockquote>" if i < 4 else ""
    whole = [f"<article><p>Text {i}</p>{quote(i)}</article>" for i in range(20)]
    assert texts_of(spark, whole) == [f"Text {i}" + "\nQuoted" * (i < 4) for i in range(20)]
    bare = [f"<h5>Our site</h5><p>Text {i}</p>{quote(i)}" for i in range(20)]
    assert texts_of(spark, bare) == [f"Text {i}" + "\nQuoted" * (i < 4) for i in range(20)]


def test_article_text_is_kept_whatever_its_ids_and_classes(spark):
    kept = ['<h2 id="related-work">A</h2><p>x</p>', '<p id="social-impact">B</p>', '<section id="comments-on-method"><p>C</p></section>',
            '<p class="share-price wide">D</p>', '<section id="share"><p>E</p></section>', "<header><h1>F</h1></header>"]
    left_out = ['<div class="share-buttons">g</div>', '<ol class="comments"><li>h</ol>', "<div class='x ad'>i</div>",
                '<div role="navigation">j</div>', "<form>k</form>", '<div class="related-posts">l</div>']
    (text,) = texts_of(spark, ["<article>" + "".join(kept + left_out) + "</article>"])
    assert text == "A\nx\nB\nC\nD\nE\nF"
    assert texts_of(spark, ['<h2 id="share">A</h2><p id="notice-periods">B</p><div id="comments">c</div>']) == ["A\nB"]


def test_wrappers_find_the_article_without_any_names(spark, monkeypatch):
    """No tag or class name tells the article from the site's own text; only what pages have in common does."""
    rng = np.random.default_rng(9)
    words = lambda n: " ".join(f"w{i}" for i in rng.integers(10_000, size=n))
    articles = [[words(6), *[words(30) for _ in range(rng.integers(1, 5))]] for _ in range(25)]
    page = lambda parts: ("<div>Our site</div><div><div>Home</div><div>About us</div></div><div>"
                          + f"<h1>{parts[0]}</h1>" + "".join(f"<p>{part}</p>" for part in parts[1:]) + "</div><div>All rights reserved</div>")
    pages = list(map(page, articles))
    assert texts_of(spark, pages) == ["\n".join(parts) for parts in articles]
    monkeypatch.setattr(page_text, "MIN_PAGES", 1000)  # no text counts as template
    assert all("All rights reserved" in text for text in texts_of(spark, pages))


def test_many_siblings_are_aligned_from_both_ends():
    row = lambda k: "".join(f"<h{i % 2 + 2}>t{i}</h{i % 2 + 2}>" for i in range(k))
    a, b = (page_text.page_tree(f"{row(3000)}<p>{x}</p>{row(3000)}")[0] for x in "ab")
    b.kids.insert(3000, page_text.Node("ul"))
    start = time.perf_counter()
    score, pairs = page_text._aligned(a.kids, b.kids)
    assert score == 6001 and len(pairs) == 6002 and time.perf_counter() - start < 2


def test_wrappers_follow_the_layout_and_not_the_number_of_pages():
    rng = np.random.default_rng(2)
    parts = ("<p>{}</p>", "<h2 id='about-{}'>{}</h2>", "<ul><li>{}</ul>", "<table><tr><td>{}</table>")
    body = lambda i: "".join(parts[k].format(*[f"w{i}x{k}"] * 2) for k in rng.integers(4, size=8))
    pages = [f"<div id='post-{i}' class='post-{i} post tag-{i % 7}'><h5>Our site</h5>{body(i)}</div>" for i in range(2000)]
    learn = lambda some: page_text.whole_wrapper(page_text.page_tree(page)[0] for page in some)
    small, large = learn(pages[:100]), learn(pages)
    assert large.pages == 2000 and len(page_text.to_bytes(large)) < 2 * len(page_text.to_bytes(small))
    assert all("Our site" not in page_text.main_text(page, large) for page in pages[:50])
    assert all(page_text.main_text(page, large).count("w") == 8 for page in pages)


def test_text_after_deep_nesting_is_kept():
    deep = "<div>" * 70 + "deep<nav>Menu</nav>" + "</div>" * 70
    text = lambda page: page_text.main_text(page, page_text.page_tree(page)[0])
    assert text(f"<div><article>{deep}<p>after</p></article></div><p>outside</p>") == "deep\nafter"
    assert text(f"<div>{deep}<p>after</p></div>") == "deep\nafter"
    assert text("<div>" * 70 + "<p>around</p><article><p>inside</p></article>") == "inside"


# -- URL lists ----------------------------------------------------------------

def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([
        ("ads", "Bad.example", "add", day(2)), ("ads", "bad.example", "remove", day(5)), ("ads", "bad.example", "add", day(8)),
        ("ads", "bad.example", "add", day(8)), ("spam", "x.bad.example", "add", day(4)), ("spam", None, "add", day(1)),
        ("spam", "bad.example", "other", day(1)), (None, "bad.example", "add", day(1))],
        "list_name string, domain string, action string, changed_at timestamp")
    captures = spark.createDataFrame([
        (1, "http://bad.example/a", day(1)), (2, "http://u@BAD.example.:80/", day(2)), (3, "https://x.bad.example?q", day(4)),
        (4, "//x.bad.example", day(5)), (5, "http://bad.example", day(9)), (6, "http://notbad.example", day(9)),
        (7, None, day(9)), (8, "http://bad.example", None), (1, "http://bad.example/a", day(1))],
        "page_id long, url string, fetched_at timestamp").withColumn("lists", F.lit(0))
    rows = url_lists.filter_captures(captures, entries).collect()
    assert sorted((r["page_id"], r["lists"]) for r in rows) == [
        (1, []), (1, []), (2, ["ads"]), (3, ["ads", "spam"]), (4, ["spam"]), (5, ["ads"]), (6, []), (7, []), (8, [])]
    assert url_lists.filter_captures(captures, entries.limit(0)).where("blocked").count() == 0


# -- similar texts ------------------------------------------------------------

@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_match_full_comparison(spark, size, percent):
    rng = np.random.default_rng(size)
    word = lambda: f"w{rng.integers(5000)}"
    bases = [[word() for _ in range(n)] for n in (60, 90, 40)]
    texts = list(ODD_TEXTS)
    for k in range(120):  # near copies with up to seven changed words
        words = list(bases[k % 3])
        for at in rng.integers(len(words), size=k % 8):
            words[at] = word()
        texts.append(" ".join(words))
    got = by_id(similar_texts.group_similar(documents(spark, texts), size, percent))

    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        before = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), g) for s, g in zip(sets, group)]


def test_sketches_never_overstate_how_far_sets_differ():
    rng = np.random.default_rng(5)
    for left, right, shared in ((0, 3, 0), (1, 0, 900), (40, 60, 1000), (700, 20, 330), (500, 500, 0)):
        grams = rng.integers(0, 2**63, left + right + shared, dtype=np.uint64)
        a, b = grams[:left + shared], grams[left:]
        bound = similar_texts.least_difference(similar_texts.parity_sketch(a), similar_texts.parity_sketch(b))
        assert bound == similar_texts.least_difference(similar_texts.parity_sketch(b), similar_texts.parity_sketch(a))
        assert (left + right) / 4 <= bound <= left + right


# -- empty tables -------------------------------------------------------------

def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).limit(0)
    model = toxicity.ToxicityModel({}, -1.0)
    for result in (
        personal_data.find_personal_data(none), credentials.find_secrets(none, F.col("kind"), F.col("key")),
        none.select(toxicity.toxicity_score(spark, model, F.col("text"))), packing.pack(none), shards.assign_shards(none),
        contamination.find_passages(none, none.withColumnRenamed("doc_id", "item_id")), similar_texts.group_similar(none),
        page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
