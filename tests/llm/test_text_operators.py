"""Text operators against brute force, exact round trips and held-out labels, on small rows built here."""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pointjoin.llm import bpe, exact_dedup, html_text, line_dedup, mixing, nearest, quality, sharding, similarity_join, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for their own columns.
CLASHING = ["id", "body", "doc", "rows", "runs", "sizes", "repeats", "draw", "steps", "place", "member", "token", "size", "_bits", "statistics", "removed_lines", "removed_bytes", "copy_no"]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts):
    """Documents 0, 1, ... with the given texts."""
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with nulls everywhere, repeats, empty and very long texts, and clashing columns."""
    rng = random.Random(5)
    long_text = "\n".join(sentence(rng, 12) for _ in range(20_000))
    rows = [
        (1, "same words here for all of us", "en", "s0", 1), (1, "same words here for all of us", "en", "s0", 1),
        (2, "SAME words here for all of us", None, None, None), (3, None, "en", "s1", 0), (4, "", None, "s1", 0), (5, " \n\t ", "en", None, 3),
        (None, "a row without an id", "en", "s0", 5), (None, None, None, None, None), (6, long_text, "de", "s2", len(long_text)),
        (7, long_text + " end", "de", "s2", 0), (8, "É́ ß � 😀 \x00 x", "fr", "s2", 9),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({c: F.lit("other") for c in CLASHING})


OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "lines": lambda docs: line_dedup.remove_repeated_lines(docs, removed_col="removed_lines"),
    "groups": similarity_join.similar_groups,
    "passages": substring_dedup.remove_repeated_passages,
    "tokens": lambda docs: bpe.encode_texts(docs, bpe.read_vocabulary(docs.sparkSession)),
    "shards": lambda docs: sharding.assign_shards(docs, 3),
    "statistics": lambda docs: docs.select(quality.statistics(F.col("text")).alias("stats")),
    "mixing": lambda docs: mixing.mix_sources(docs, growth=3.0, copy_col="copy_no"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    result = OPERATORS[name](odd).collect()
    assert result if name == "mixing" else len(result) == odd.count()
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["One text", "one TEXT", "É", "é", "", None, "x" * 100 + "1", "x" * 100 + "2", "one text"]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts), hash_all=True).collect()}
    assert [got[k].keep_id for k in range(9)] == [8, 8, 2, 3, 5, 5, 6, 7, 8]
    assert [got[k].group_size for k in range(9)] == [3, 3, 1, 1, 2, 2, 1, 1, 3]
    assert [k for k in got if got[k].kept] == [k for k in got if got[k].keep_id == k]
    assert got[0].text_sha256 == hashlib.sha256(b"one text").hexdigest()


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home<li>News</ul></nav><div class='cookie-banner'>We use cookies.</div>"
        "<article><h1>Fish &amp; chips</h1><p>First  long\nparagraph, with <b>bold</b> words, and commas.<p>Second one, also long enough, ends here.</article>"
        "<div id=comments><p>Nice article, thanks, really, it was great.</div><script>if (a<b) x('</p>')</script><footer>&copy; us</footer></body></html>"
    )
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<p>open",)], "html string")
    texts = [r[0] for r in pages.select(html_text.extract_text(F.col("html"))).collect()]
    assert texts[0] == "Fish & chips\n\nFirst long paragraph, with bold words, and commas.\n\nSecond one, also long enough, ends here."
    assert texts[1:] == ["", "", "open"]


PARAGRAPHS = ["Some long words, of an article, which go on for a while. " * 8 + f"End of part {k}." for k in range(4)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'><main>{BODY}</main></div><p>Outside.</p>",
    f"<div class='site has-sidebar'>{BODY}</div><div class='sidebar'><p>Buy this.</p></div>",
    f"<article class='post category-social tag-search'>{BODY}</article><div id='comments'><article><p>Nice, thanks.</p></article></div>",
    f"<form id='page'><div>{BODY}</div></form>",
])
def test_wrappers_named_after_surroundings_keep_their_article(page):
    assert html_text.main_text(page) == "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize("page", [
    "<article><h1>{}</h1><div class='entry'>{}</div><p>{}</p></article>",
    "<main><section id='a'><h2>{}</h2>{}</section><section id='b'><p>{}</p></section></main>",
    "<ul><li>Home<li>News</ul><div class='post'><h1>{}</h1><div class='entry'>{}</div><p>{}</p></div>",
    "<ul><li>Home<li>News</ul><div><section id='a'><h2>{}</h2>{}</section><section id='b'><p>{}</p></section></div>",
])
def test_titles_and_short_sections_stay_outside_the_longest_element(page):
    assert html_text.main_text(page.format("Title", BODY, "Short.")) == "\n\n".join(["Title", *PARAGRAPHS, "Short."])


COMMENTS = "".join(f"<div><b>Reader {k}</b><p>{'I do not agree with this, and let me say why, at length. ' * 12}</p></div>" for k in range(5))


@pytest.mark.parametrize("page", [
    f"<article>{BODY}</article>{COMMENTS}",
    f"<article>{BODY}</article><div class='kommentare'>{COMMENTS}</div>",
    f"<article>{BODY}</article><ol class=commentlist>{COMMENTS}</ol>",
    f"<main><article>{BODY}</article><section class='discussion'>{COMMENTS}</section></main>",
    f"<article>{BODY}<ul><li><a href=1>More on fish</a><li><a href=2>More on chips</a><li><a href=3>All news</a></ul></article>",
])
def test_comments_and_link_lists_go_whatever_their_name(page):
    assert html_text.main_text(page) == "\n\n".join(PARAGRAPHS)


def test_adverts_between_articles_go():
    page = f"<article><p>{PARAGRAPHS[0]}</p></article><div>Advertisement: buy shoes now</div><article><p>{PARAGRAPHS[1]}</p></article>"
    assert html_text.main_text(page) == "\n\n".join(PARAGRAPHS[:2])
    assert html_text.main_text(f"<main>{page}</main>") == "\n\n".join(PARAGRAPHS[:2])


def test_markup_inside_sentences_leaves_them_whole():
    page = "<article><p class=\"a\"\">An extra<wbr>ordinary <math><mi>x</mi><mo>+</mo><mn>1</mn></math> is <i title='a > b'>here</i>.</p><p id=\"open>And more.</p></article>"
    assert html_text.main_text(page) == "An extraordinary x+1 is here.\n\nAnd more."


def test_ratios_decide_where_the_page_marks_no_article():
    menu = "".join(f"<li><a href={k}>Topic {k}</a>" for k in range(20))
    page = f"<div><ul>{menu}</ul></div><div>{BODY}</div><address>Call us now</address>"
    assert html_text.main_text(page) == "\n\n".join(PARAGRAPHS)


def test_words_of_a_sentence_stay_whatever_their_class():
    page = "<article><p>See <span class='search-term'>this</span> word.</p><p><a class='share'>Share</a></p></article>"
    assert html_text.main_text(page) == "See this word."


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16))
    vectors[7] = vectors[300] = vectors[0]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    useless = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    df = spark.createDataFrame(rows + useless, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, df.where(F.col("vec_id") % 100 == 0), missed=0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]), abs=1e-12)
    for query in (0, 100, 200, 300):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert found[query] == np.lexsort((np.arange(400), distance))[:10].tolist()
    assert set(found) == {0, 100, 200, 300}
    assert nearest.nearest_neighbours(df.limit(0), df.limit(0)).collect() == []


@pytest.mark.parametrize("size", [24, 64, 256])
def test_permutation_index_finds_nine_of_ten_in_a_small_share_of_rows(spark, size):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, size)) * 3
    vectors = centres[rng.integers(0, 60, 8_000)] + rng.normal(size=(8_000, size))
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, df.where(F.col("vec_id") % 400 == 0)).groupBy("query_id").agg(F.collect_list("vec_id").alias("ids")).collect()
    hits = 0
    for r in got:
        distance = ((vectors - vectors[r.query_id]) ** 2).sum(1)
        distance[r.query_id] = np.inf
        hits += len(set(np.argsort(distance)[:10].tolist()) & set(r.ids))
    assert hits >= 0.9 * 200
    index = nearest.fit_index(vectors, 8_000, 10, 0.02)
    posted = nearest.pivot_order(vectors, index.pivots, nearest.POSTED)
    read = [np.isin(posted, files).any(1).mean() for files in nearest.pivot_order(vectors[::400], index.pivots, index.files)]
    assert np.mean(read) < 0.1


def test_closeness_is_the_footrule_distance_upside_down():
    rng = np.random.default_rng(4)
    orders = np.array([rng.permutation(12)[:5] for _ in range(40)])
    places = np.full((40, 12), 5)
    np.put_along_axis(places, orders, np.arange(5), 1)
    footrule = np.abs(places - places[0]).sum(1)
    assert (nearest.closeness(orders[0], orders, 12) == 15 - footrule / 2).all()


def test_many_copies_of_a_vector_are_found_by_smallest_id(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 8))
    copies = np.sort(rng.permutation(3_000)[:1_200])
    vectors[copies] = vectors[copies[0]]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = copies[[0, 5, 700]].tolist()
    got = nearest.nearest_neighbours(df, df.where(F.col("vec_id").isin(asked))).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q in asked for i in [i for i in copies.tolist() if i != q][:10]]


def test_lone_vectors_and_tiny_tables_get_all_the_neighbours_there_are(spark):
    rows = [(k, [1000.0 * k, 1.0]) for k in range(6)] + [(50 + k, [0.001 * k, 1.0]) for k in range(1, 30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df, df).groupBy("query_id").count().collect()
    assert len(found) == 35 and {r["count"] for r in found} == {10}
    few = nearest.nearest_neighbours(df.where("vec_id < 4"), df).groupBy("query_id").count().collect()
    assert sorted(map(tuple, few)) == [(k, 3) for k in range(4)]


def test_repeated_lines_go_from_later_documents_only(spark):
    rng = random.Random(3)
    shared = [sentence(rng, 8) for _ in range(4)]
    own = [sentence(rng, 8) for _ in range(6)]
    texts = [
        "\n".join([own[0], *shared, own[1]]),
        "\n".join([own[2], *[line.upper() for line in shared], own[3]]),
        "\n".join([own[4], "yes ok", own[5]]), "yes ok",  # too short to count
        "\n".join([own[0][::-1], own[1][::-1]] * 2),  # repeats itself
    ]
    got = [r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], f"{own[2]}\n{own[3]}", texts[2], texts[3], f"{own[0][::-1]}\n{own[1][::-1]}"]


def lines_without_repeats(texts):
    """Each text without the lines of any ten-word run that stands earlier, by trying every run."""
    earlier, kept = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        gone = set()
        for a, b in itertools.combinations(range(len(lines) + 1), 2):
            run = tuple(" ".join(line.split()) for line in lines[a:b])
            if sum(len(line.split()) for line in run) >= 10:
                source, end = earlier.setdefault(run, (doc, b))
                if source < doc or end <= a:
                    gone.update(range(a, b))
        kept.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return kept


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(11)
    lines = ["", "", *[sentence(rng, n) for n in (1, 2, 3, 3, 4, 5, 6, 9, 10, 12)]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(60)]
    got = line_dedup.remove_repeated_lines(table(spark, texts), removed_col="removed").orderBy("doc_id").collect()
    assert [r.text for r in got] == lines_without_repeats(texts)


def test_short_line_first_seen_elsewhere_goes_with_its_run(spark):
    rng = random.Random(12)
    short, long = sentence(rng, 5), sentence(rng, 9)
    texts = [f"{sentence(rng, 9)}\n{short}", f"{long}\n{short}", f"{sentence(rng, 9)}\n{long}\n{short}"]
    got = [r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*texts[:2], texts[2].split("\n")[0]]


def test_deleted_passages_stand_earlier_in_one_piece(spark):
    """Every text against all earlier bytes: what goes is there in one piece, and long repeats go but for their rims."""
    rng = random.Random(8)
    source = [sentence(rng, 300) for _ in range(4)]
    short = "".join(text[k * 100 : k * 100 + 75] for k in range(8) for text in source)  # no piece reaches the limit
    texts = [*source, short]
    for _ in range(30):
        parts = [sentence(rng, rng.randint(1, 30))]
        for _ in range(rng.randint(1, 4)):
            text, at = rng.choice(texts), rng.randint(0, 800)
            parts += [text[at : at + rng.choice([60, 79, 90, 200, 500])], sentence(rng, rng.randint(1, 30))]
        texts.append(" ".join(parts))
    got = substring_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.removed_bytes for r in got[:5]] == [0] * 5
    for k, text in enumerate(texts):
        earlier, size = "\0".join(texts[:k]), substring_dedup.PASSAGE_BYTES
        covered = set()
        for at in range(len(text) - size + 1):
            if text[at : at + size] in earlier:
                covered.update(range(at, at + size))
        runs = np.split(np.array(sorted(covered)), np.flatnonzero(np.diff(sorted(covered)) > 1) + 1) if covered else []
        assert sum(max(0, len(run) - 250) for run in runs) <= got[k].removed_bytes <= len(covered)
        left = iter(got[k].text)
        assert all(c in left for at, c in enumerate(text) if at not in covered)  # nothing else is missing


def test_repeated_passages_go_even_when_shifted(spark):
    rng = random.Random(4)
    passage = sentence(rng, 80)
    texts = [f"{sentence(rng, 30 + k)} {passage} {sentence(rng, 30)}" for k in range(4)] + [sentence(rng, 200)]
    got = substring_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert got[0].text == texts[0] and got[4].text == texts[4] and got[4].removed_bytes == 0
    for r, text in zip(got[1:4], texts[1:4], strict=True):
        assert 0.8 * len(passage) <= r.removed_bytes <= len(passage) + 2
        assert len(r.text) + r.removed_bytes == len(text)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "WIDEN", 2)  # several passes even for short lists
    rng = random.Random(6)
    texts = []
    for _ in range(12):
        words = sentence(rng, 60).split()
        for _ in range(8):  # chains: each text differs a little from the one before
            words[rng.randrange(60)] = sentence(rng, 1)
            texts.append(" ".join(words))
    common = sentence(rng, 40)
    texts += [f"{common} {sentence(rng, 30)}" for _ in range(20)] + ["a b", "A b", "a b c", "", None, " "]
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = similarity_join.similar_groups(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    kept = similarity_join.keep_one_per_group(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(7)
    texts = ["", None, "Hello, WORLD's  42nd\tday", "ΣΑΣ Σ", "İstanbul ǅ ẞ", "日本語 テキスト 한국어", "😀👩‍👩‍👧 é", "<|endoftext|>x<|startoftext|>", "a" * 5000, "\x1c\x1d  x y"]
    texts += ["".join(rng.choices("abcdeéñ '.,!?019\n", k=200)) for _ in range(40)]
    vocabulary = bpe.read_vocabulary(spark)
    encoded = bpe.encode_texts(table(spark, texts), vocabulary)
    for r in bpe.decode_tokens(encoded, vocabulary).orderBy("doc_id").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_cuts_have_the_smallest_largest_shard():
    rng = random.Random(8)
    for _ in range(60):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(4, 9))]
        shards = rng.randint(1, 4)
        best = min(
            max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes))))
            for cuts in itertools.combinations(range(1, len(sizes)), shards - 1)
        )
        assert sharding.smallest_capacity(sizes, shards) == best
        cuts = sharding.contiguous_cuts(sizes, shards)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes)))) == best


def test_shards_keep_equal_texts_together_and_number_their_rows(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 20) for _ in range(300)] + ["a copy"] * 60 + [None, ""]
    placed = sharding.assign_shards(table(spark, texts), 5).collect()
    by_shard = {}
    for r in placed:
        assert r["size"] == len(texts[r.doc_id] or "") + sharding.ROW_OVERHEAD
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(5))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    assert len({r.shard for r in placed if texts[r.doc_id] == "a copy"}) == 1
    sums = [sum(r["size"] for r in rows) for rows in by_shard.values()]
    assert max(sums) < 1.3 * min(sums)


def test_the_driver_gets_one_sum_of_all_partitions(spark, monkeypatch):
    rows = spark.range(0, 100, 1, 8).selectExpr("0 AS fold", "1D AS label", "array(cast(id AS double), 1D) AS statistics")
    collect, collected = type(rows).collect, []
    monkeypatch.setattr(type(rows), "collect", lambda df: collected.append(collect(df)) or collected[-1])
    assert quality._add_up(rows, lambda fold, label, x: x.sum(0), (2,)).tolist() == [4950, 100]
    assert [len(c) for c in collected] == [1]


def test_quality_scores_separate_held_out_texts(spark):
    rng = random.Random(10)
    good = [". ".join(sentence(rng, rng.randint(5, 12)).capitalize() for _ in range(12)) for _ in range(150)]
    junk = [" ".join(rng.choices(["$$$", "buy!!!", "CLICK", "###", "www"], k=rng.randint(20, 90))) for _ in range(150)]
    docs = table(spark, [t for pair in zip(good, junk, strict=True) for t in pair])
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    described = docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics"))
    model = quality.fit_quality(quality.training_rows(described, labels))
    scored = described.where(quality.held_out(F.col("doc_id"))).select("doc_id", quality.quality_score(F.col("statistics"), model).alias("score")).collect()
    assert len(scored) > 60 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored) >= 0.95 * len(scored)
    assert {r.doc_id % 2 for r in quality.keep_good_texts(docs, labels).collect()} == {0}


def test_without_labels_every_text_scores_one_half(spark):
    docs = table(spark, ["some text", None])
    labels = spark.createDataFrame([(0, None)], "doc_id long, quality int")
    described = docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics"))
    model = quality.fit_quality(quality.training_rows(described, labels))
    assert all(r[0] == pytest.approx(0.5, abs=0.01) for r in described.select(quality.quality_score(F.col("statistics"), model)).collect())


def test_mixing_meets_the_target_weights(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 6 == 0, "small").when(F.col("id") % 6 == 1, None).otherwise("large").alias("source"), F.lit(9).cast("long").alias("n_chars"),
    )
    weights = spark.createDataFrame([("small", 2.0), (None, 1.0), ("large", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, growth=1.5, copy_col="copy")
    rows = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert rows["small"] == pytest.approx(9_000, rel=0.05)
    assert rows["large"] == pytest.approx(4_500, rel=0.07) and rows[None] == pytest.approx(4_500, rel=0.07)
    again = mixing.mix_sources(docs.repartition(7), weights, growth=1.5, copy_col="copy")
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    copies = mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    seen = {r["count"]: r[1] for r in copies}
    rate = 4.5
    for k in (2, 4, 6):
        assert seen[k] == pytest.approx(2_000 * np.exp(-rate) * rate**k / float(np.prod(np.arange(1, k + 1))), rel=0.25)


def test_copy_numbers_invert_the_poisson_distribution_at_any_rate(spark):
    rates = [(None, 0.3), ("b", 7.5), ("c", 40.0), ("d", 1_000_000.0), ("none", 0.0)]
    table = {r.source: r for r in mixing.poisson_steps(spark.createDataFrame(rates, "source string, rate double")).collect()}
    assert set(table) == {None, "b", "c", "d"}
    for source, rate in rates[:-1]:
        row = table[source]
        k = np.arange(row.least, row.least + len(row.steps))
        logs = np.array([n * math.log(rate) - rate - math.lgamma(n + 1) for n in k.tolist()])
        assert np.abs(np.cumsum(np.exp(logs)) - row.steps).max() < 1e-8
        assert row.steps[-1] == pytest.approx(1, abs=1e-8) and len(row.steps) < 24 * math.sqrt(rate) + 23


def test_mixing_is_the_same_with_a_table_too_large_to_broadcast(spark, monkeypatch):
    docs = table(spark, [f"text {k}" for k in range(300)])
    broadcast = mixing.mix_sources(docs, growth=2.0).collect()
    monkeypatch.setattr(mixing, "BROADCAST_STEPS", 0)
    assert sorted(mixing.mix_sources(docs, growth=2.0).collect()) == sorted(broadcast)


def test_line_stage_drops_only_texts_that_it_emptied(spark, small):
    text = sentence(random.Random(13), 12)
    docs = table(spark, [text, None, "", text, "short"])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, small).collect()) == [0, 1, 2, 4]


def test_pipeline_ends_in_tokens_and_keeps_the_columns_between(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns
    tokens = corpus_pipeline.run(spark, small)
    assert tokens.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert 0.4 * docs.count() < tokens.count() < 1.3 * docs.count()
    assert tokens.where("n_tokens = 0").isEmpty()
