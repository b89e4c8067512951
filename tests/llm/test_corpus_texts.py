"""Collocations, training forms and shared lines against plain Python versions of the same rules.

All texts here are made up for the tests.
"""

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quiver.llm import collocations, fill_in_middle, repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \n\t", "\n", "word", "word", "Ünïcode — “quotes” 漢字 😀", "lorem ipsum dolor " * 20_000]
BIG = 2**60 + 1


def table(spark, rows, schema):
    # Columns whose names the operators use themselves must not disturb them.
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(7) for name in ("n", "at", "high", "dropped", "hash", "phrase", "form", "draw", "words", "total")})


# -- collocations -------------------------------------------------------------

def plain_collocations(rows, most, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        inside = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and n >= f[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), (a, l, r, total[lang], score)))
        found += [(lang, i + 1, phrase.decode(), *rest) for i, (_, _, phrase, rest) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def chatter():
    rng = np.random.default_rng(4)
    words = ["The", "the", "of", "Über", "über", "new", "york", "漢字", "a", "b-c", "\x00"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", "\n", " . "]
    text = lambda: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.integers(1, 60)))
    return [(lang, text()) for lang in ("en", "fr", None, "und") for _ in range(60)] + [("en", text) for text in ODD_TEXTS]


@pytest.mark.parametrize("filter_bits", [1 << 20, 64])
def test_collocations_match_plain_counting(spark, chatter, filter_bits):
    """With 64 bits nearly every phrase shares its bit with a frequent one."""
    found = collocations.find_collocations(table(spark, chatter, "lang string, text string"), 5, 12, 40, filter_bits=filter_bits)
    assert sorted(map(tuple, found.collect())) == plain_collocations(chatter, 5, 12, 40)


def test_phrases_with_equal_fingerprints_are_told_apart(spark, chatter, monkeypatch):
    equal = lambda block, first, size: np.full(len(first), size % 2, np.uint64)
    monkeypatch.setattr(collocations.Block, "fingerprints", equal)
    found = collocations.find_collocations(table(spark, chatter, "lang string, text string"), 3, 12, 40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(chatter, 3, 12, 40)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    total, pair = 9 * 10**14 + 7, 4 * 10**14 + 1
    counts = spark.createDataFrame([("en", "", total), ("en", "a b", pair), ("en", "a", pair + 2), ("en", "b", pair + 6)],
                                   "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    (row,) = collocations.find_collocations(table(spark, [("en", "")], "lang string, text string")).collect()
    assert row["score"] == 1000 * pair * total // ((pair + 2) * (pair + 6))


def test_blocks_lose_no_word(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    texts = [b"", b"a b. " * 30, b"long piece " * 20, b"." * 200, b"end"]
    cut = list(collocations.blocks(texts))
    assert b".".join(cut).replace(b".", b" ").split() == b" ".join(texts).replace(b".", b" ").split()
    assert len(cut) > 5 and all(len(block) <= 50 + len(texts[2]) for block in cut)


# -- training forms -----------------------------------------------------------

def test_forms_are_restored_exactly(spark):
    rng = np.random.default_rng(8)
    text = lambda: "".join(rng.choice(list("ab Z<>PSM\n9é漢😀"), rng.integers(1, 40)))
    texts = ODD_TEXTS + ["a<S>b"] + [text() for _ in range(400)]
    rows = [(BIG + i, text) for i, text in enumerate(texts)] + [(None, "no id"), (None, "no id"), (BIG, None)]
    made = fill_in_middle.fill_in_middle(table(spark, rows, "doc_id long, text string"))
    got = made.withColumn("back", fill_in_middle.restored(F.col("text"), F.col("form"))).collect()
    assert sorted((str(r["doc_id"]), r["back"]) for r in got) == sorted((str(i), text or "") for i, text in rows)
    for row in got:
        units = re.findall("[A-Za-z]+|[^A-Za-z]", row["back"])
        assert row["n"] == len(units)
        if row["form"] == "plain":
            assert row["text"] == row["back"] and row["prefix_chars"] is None
            continue
        a, b = row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]
        prefix, middle, suffix = row["back"][:a], row["back"][a:b], row["back"][b:]
        ends = np.cumsum([0, *map(len, units)])
        assert a in ends and b in ends
        assert row["text"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    forms = Counter(row["form"] for row in got)
    assert forms["psm"] > forms["spm"] > 0 and forms["plain"] > 5


# -- shared lines -------------------------------------------------------------

def plain_lines(rows, min_chars=20, min_documents=3):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    rank = lambda doc_id: -1 if doc_id is None else doc_id
    held = defaultdict(list)
    for doc_id, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            held[line].append(rank(doc_id))
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(held[key(line)]) < min_documents
                or rank(doc_id) == max(held[key(line)])]
        found.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


@pytest.mark.parametrize("broadcast", [repeated_lines.BROADCAST_LINES, 2])
def test_shared_lines_match_plain_search(spark, monkeypatch, broadcast):
    """With two lines to broadcast, rarer ones take the shuffle join."""
    monkeypatch.setattr(repeated_lines, "BROADCAST_LINES", broadcast)
    rng = np.random.default_rng(6)
    lines = [f"  This is shared line {i:03}" for i in range(30)] + ["short", "", "ÄÖÜ this is a line of ünïcode", "äöü this is a line of ünïcode\r"]
    weights = np.arange(len(lines), 0, -1.0) ** 2
    text = lambda: "\n".join(line.upper() if rng.random() < .2 and line.isascii() else line
                             for line in rng.choice(lines, rng.integers(1, 9), p=weights / weights.sum()))
    texts = ODD_TEXTS + [text() for _ in range(80)]
    rows = [(BIG + i, text) for i, text in enumerate(texts)] + [(None, text()), (None, text()), (BIG + 20, text()), (BIG + 30, texts[30])]
    got = repeated_lines.drop_repeated_lines(table(spark, rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in got) == plain_lines(rows)


def test_time_follows_the_number_of_lines(spark):
    def seconds(n):
        text = "\n".join(f"this line is in every document {i // 2}" if i % 2 else f"only here {i}" for i in range(n))
        docs = table(spark, [(i, text) for i in range(3)], "doc_id long, text string")
        start = time.perf_counter()
        assert repeated_lines.drop_repeated_lines(docs).agg(F.sum("n_dropped")).first()[0] == n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(200_000) < 20 * max(seconds(20_000), 1)


# -- empty tables -------------------------------------------------------------

def test_empty_tables_give_empty_results(spark):
    none = table(spark, [(1, "en", "x")], "doc_id long, lang string, text string").limit(0)
    for result in (collocations.find_collocations(none), fill_in_middle.fill_in_middle(none), repeated_lines.drop_repeated_lines(none)):
        assert result.count() == 0


def test_large_ids_beside_a_null_stay_exact(spark):
    from quiver.llm import packing, similar_texts

    text = " ".join(f"word{i}" for i in range(40))
    docs = table(spark, [(BIG, text), (BIG + 2, text + " more"), (BIG + 4, "another text"), (None, "no id")], "doc_id long, text string").coalesce(1)
    groups = {row["doc_id"]: row["component_id"] for row in similar_texts.group_similar(docs).collect()}
    assert groups == {BIG: BIG, BIG + 2: BIG, BIG + 4: BIG + 4, None: None}
    assert sorted(row["doc_id"] or 0 for row in packing.pack(docs).collect()) == [0, BIG, BIG + 2, BIG + 4]


def test_neighbours_are_exact_if_all_are_reranked(spark):
    from quiver.llm import nearest

    rng = np.random.default_rng(12)
    points = rng.standard_normal((3000, 96))
    vectors = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 300 = 0")
    found = {}
    for row in nearest.nearest_neighbours(vectors, asked.union(asked), 10, reranked=1.0).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"]))
    for query in range(0, 3000, 300):
        apart = np.sqrt(((points - points[query]) ** 2).sum(1))
        assert [i for _, i in sorted(found[query])] == [i for i in np.argsort(apart) if i != query][:10]
