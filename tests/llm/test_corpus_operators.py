"""The corpus operators against brute force, on small rows made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from tradestar.llm import (contamination, disclosure, language, licenses, line_chunks, line_quality, main_text, mixing,
                           near_copies, order_sketch, queries)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, band string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k * seed) % 5003}" for k in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, "x", "y") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "one", "é 12 ?!", prose(1, 40), prose(1, 40), prose(2, 30_000), "same " * 500]


def test_contamination_equals_brute_force(spark):
    items = [("1", prose(3, 14)), ("2", "Short, item"), ("3", None), ("4", prose(4, 10)), (None, "no id here")]
    texts = [*ODD, "x " + prose(3, 14).upper() + " y", "a SHORT item; short item", prose(4, 9), prose(4, 10), "no id here"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_words in (contamination.BLOCK_WORDS, 1):
        found = {r.doc_id: r for r in contamination.find_contamination(table(spark, texts), benchmark, block_words=block_words).collect()}
        for k, text in enumerate(texts):
            w, hit, met = words(text), set(), set()
            for item, item_text in items:
                p = words(item_text)
                n = min(10, len(p))
                for a in range(len(p) - n + 1 if n else 0):
                    for b in range(len(w) - n + 1):
                        if w[b] == p[a] and w[b:b + n] == p[a:a + n]:
                            hit |= set(range(b, b + n))
                            met |= {item} - {None}
            assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(w), len(hit), sorted(met))


def test_near_copies_equal_brute_force(spark):
    base = prose(5, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 90, 150)]
    texts = [*ODD, " ".join(base), *near, " ".join(base[:100]) + prose(6, 100), " ".join(base).upper()]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}

    def bag(text):
        w = words(text)
        n = min(5, len(w))
        return Counter(tuple(w[k:k + n]) for k in range(len(w) - n + 1)) if n else Counter()

    bags, expected = [bag(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            union = sum((bags[a] | bags[b]).values())
            if (union and sum((bags[a] & bags[b]).values()) / union >= 0.8) or (texts[a] is not None and texts[a] == texts[b]):
                expected = [expected[a] if g == expected[b] else g for g in expected]
    assert [groups[k] for k in range(len(texts))] == expected


def test_near_copies_among_texts_with_common_passages(spark):
    # 240 texts that are 0.75 alike, and for the last 60 of them one more text each at 0.81
    def text(k, own):
        return " ".join([prose(7, 604), *[f"own{k}x{n}" for n in range(own)], *[f"other{k}x{n}" for n in range(100 - own)]])

    texts = [text(k, 100) for k in range(240)] + [text(k, 28) for k in range(180, 240)]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert [groups[k] for k in range(300)] == [*range(240), *range(180, 240)]


def test_repeated_passages_keep_their_first_place(spark):
    passage = "\n".join(prose(k, 18) for k in (11, 12, 13))
    texts = [*ODD[:5], f"own start\n{passage}\nown end", f"another\nbeginning {prose(14, 20)}\n{passage}", "notice\nAll rights reserved.", "All rights reserved."]
    result = {r.doc_id: r for r in line_chunks.drop_repeated_lines(table(spark, texts)).collect()}
    assert [result[k].text for k in (*range(6), 7, 8)] == [texts[k] for k in (*range(6), 7, 8)]
    assert result[6].text == f"another\nbeginning {prose(14, 20)}" and result[6].lines_removed == 3


def test_repeated_passages_of_short_lines_go_whole(spark):
    def lines(seed, n):
        return [f"{prose(seed, 4)} {seed}x{k} end" for k in range(n)]

    passages = [lines(100 + k, 12) for k in range(12)]
    texts = ["\n".join([*lines(200 + k, 5), *passages[k % 12], *lines(300 + k, 5)]) for k in range(24)]
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_lines(table(spark, texts)).collect()}
    assert [found[k] for k in range(24)] == texts[:12] + ["\n".join([*lines(200 + k, 5), *lines(300 + k, 5)]) for k in range(12, 24)]


def test_mix_meets_targets_and_limits(spark):
    rows = [(k, prose(k, 5 + k % 40), None if k % 7 == 0 else f"s{k % 5}" if k % 3 else "s0") for k in range(900)] + [(900, None, "empty")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    source = mix.doc_id.map({k: s or "~" for k, _, s in rows})
    totals = mix.assign(taken=mix.copies * mix["size"]).groupby(source).agg({"taken": "sum", "target": "max", "source_size": "max"})
    assert totals.target.sum() == pytest.approx(mix["size"].sum())
    assert (totals.target <= 3 * totals.source_size + 1e-6).all() and mix.copies.max() <= 3
    assert ((totals.taken - totals.target).abs() <= 20).all()


def test_mix_keeps_the_shares_of_short_and_long_documents(spark):
    # one source of mostly short documents and one of mostly long ones, the second to be read twice as often
    rows = [(k, prose(k, 20 if k % 4 else 200), "a") for k in range(800)] + [(800 + k, prose(k, 200 if k % 4 else 20), "b") for k in range(800)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken, source = mix.copies * mix["size"], mix.doc_id >= 800
    assert taken[source].sum() == pytest.approx(mix.target[source].iloc[0], abs=20)
    assert taken[mix["size"] == 20].sum() / taken.sum() == pytest.approx(mix["size"][mix["size"] == 20].sum() / mix["size"].sum(), abs=0.005)
    # within a source, short and long documents get different rates
    rates = (taken.groupby([source, mix["size"]]).sum() / mix["size"].groupby([source, mix["size"]]).sum()).tolist()
    assert abs(rates[0] - rates[1]) > 0.02


def test_length_multipliers_equal_iterative_scaling(spark):
    words, target = np.array([[300.0, 500], [200, 40], [10, 900]]), np.array([700.0, 350, 900])
    table = np.pad(words, ((0, 0), (0, mixing.LENGTH_CLASSES - 2)))
    sources = spark.createDataFrame([(w.tolist(), t) for w, t in zip(table, target.tolist())], "words array<double>, target double")
    of_length = mixing.length_multipliers(sources, max_copies=100)
    found = table * np.exp(mixing.source_multipliers(table, target, of_length, 100)[:, None] + of_length)
    scaled = words.copy()
    for _ in range(500):
        scaled *= (words.sum(axis=0) / scaled.sum(axis=0))
        scaled *= (target / scaled.sum(axis=1))[:, None]
    assert found[:, :2] == pytest.approx(scaled, rel=1e-2)


def test_repeated_rows_and_missing_ids_are_mixed_once_each(spark):
    rows = [(1, prose(1, 9), "a"), (1, prose(1, 9), "a"), (None, prose(2, 8), "a"), (None, prose(3, 8), None), (None, None, None), (2, prose(4, 50), "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(documents)
    assert mix.count() == len(rows)
    taken = mixing.take_copies(documents)
    assert taken.count() == mix.agg(F.sum("copies")).first()[0]
    assert taken.where("doc_id is null").count() == mix.where("doc_id is null").agg(F.sum("copies")).first()[0] > 0


def test_language_is_found_in_held_out_documents(spark):
    found = queries.document_language(spark, data_dir()).where("held_out")
    documents = spark.read.parquet(f"{data_dir()}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    assert found.join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.train_language_model(table(spark, ODD).where("false"))
    assert model.predict("text") == ("und", 0.0) and language.letter_runs("12 ?") is None


def test_quality_separates_held_out_labels(spark):
    scored = queries.document_quality(spark, data_dir()).where("held_out")
    labels = spark.read.parquet(f"{data_dir()}/labels.parquet").where("quality is not null")
    assert scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert table(spark, ODD).select(line_quality.text_quality(F.col("text"), None).alias("q")).where("q = 0.5").count() == len(ODD)


def test_main_text_keeps_the_article_only():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use "
            "cookies on this site</div><article><header><h1>Head &amp; line</h1></header><p>First  words<br>go on &lt;here&gt;.<p>Ok."
            "<script>if (a < b) '</p>'</script><div class=comments><p>I disagree with all of this.</div></article>"
            "<aside>Read more about it</aside><footer>&copy; me</footer></body></html>")
    tree = main_text.train_block_tree()
    assert main_text.extract_main_text(page, tree) == "Head & line\n\nFirst words go on <here>.\n\nOk."
    assert [main_text.extract_main_text(t, tree) for t in (None, "", "<p>", "<script>x")] == [""] * 4


@pytest.mark.parametrize("before, after", [
    ("<body class='has-sidebar'><article>", "</article><div class=sidebar>Read these other stories too</div>"),
    ("<body class='has-sidebar'><div>", "</div><div class=sidebar>Read these other stories too</div>"),
    ("<body><div class='header-fixed'><nav><a href=/>Home</a></nav><article>", "</article><div class=comments><article>I disagree with all this.</article></div></div>"),
    ("<body><div class='header-fixed'><nav><a href=/>Home</a></nav><div>", "</div></div>"),
    ("<body><div id=share-page><main>", "</main><footer>About us</footer></div>"),
    ("<body><form id=page><article>", "</article></form>"),
])
def test_main_text_inside_wrappers_named_like_other_regions(before, after):
    story = prose(8, 60)
    page = f"{before}<div class='entry-header'><h1>The head line of it</h1></div><p>{story}</p>{after}</body>"
    assert main_text.extract_main_text(page, main_text.train_block_tree()) == f"The head line of it\n\n{story}"


def test_identifiers_and_disclosing_words(spark):
    # invented addresses and numbers
    text = "mail a.b@ex.org, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 call +49 (30) 1234567 x@y"
    kinds = [(disclosure.KINDS[kind], text[a:b]) for a, kind, b in disclosure.find_identifiers(text)]
    assert kinds == [("email", "a.b@ex.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    texts = [*ODD, *[f"word{chr(97 + k)} Zanzibarius writes from z@ex.org about {'abc'[k % 3] * 4}{chr(97 + k)}" for k in range(5)], *["plain text writes from about"] * 60]
    spans = {r.doc_id: r.spans for r in disclosure.find_personal_data(table(spark, texts)).collect()}
    marked = [[texts[k][s["first"]:s["past"]] for s in spans[k] if s["kind"] == 4] for k in range(len(ODD), len(ODD) + 5)]
    assert marked == [["Zanzibarius"]] * 5 and not spans[0] and len(spans) == len(texts)


def test_disclosing_words_far_from_the_identifier(spark):
    # invented names and addresses
    texts = [f"Quillonia {prose(30 + k, 60)} q@ex.org {prose(40 + k, 60)} quillonia" for k in range(4)] + ["later Quillonia left"] + ["later left"] * 60
    spans = {r.doc_id: r.spans for r in disclosure.find_personal_data(table(spark, texts)).collect()}
    marked = [[texts[k][s["first"]:s["past"]] for s in spans[k]] for k in range(6)]
    assert marked == [["Quillonia", "q@ex.org", "quillonia"]] * 4 + [["Quillonia"], []]


def test_fingerprints_follow_order_and_edits(spark):
    a = prose(21, 300)
    texts = [*ODD, a, a, a[:-60] + prose(22, 10), prose(23, 300)]
    rows = {r.doc_id: r for r in order_sketch.with_next_document(order_sketch.add_fingerprint(table(spark, texts), "text", "print"), ["text", "print"])
            .withColumn("like", order_sketch.likeness(F.col("print"), F.col("next_print"))).collect()}
    n = len(ODD)
    assert [rows[k].next_text for k in range(len(texts))] == [texts[k - 1] for k in range(len(texts))]
    assert rows[n + 1].like == 1 and rows[n + 2].like > 0.6 and rows[n + 3].like < 0.1 and rows[1].like == 1


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
        ("a/b/code", "nothing"), ("c/code", None), ("a/b/own", "All rights reserved."), (None, "x"), ("readme", "work on it")], "path string, text string")
    found = {r.path: (r.license, r.declared_by) for r in licenses.scan_licenses(files).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"), "a/b/code": ("Apache-2.0", "a/LICENSE.txt"),
        "c/code": ("MIT", "LICENSE"), "a/b/own": ("Proprietary", "a/b/own"), "readme": ("MIT", "LICENSE")}


def test_empty_tables(spark):
    none = table(spark, ODD).where("false")
    for result in (near_copies.near_copy_groups(none), line_chunks.drop_repeated_lines(none), mixing.mix_sources(none),
                   disclosure.find_personal_data(none), contamination.find_contamination(none, none.selectExpr("doc_id item_id", "text"))):
        assert result.count() == 0


def test_frequent_passage_split_over_parts_stays_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "PLACES_PER_PART", 2)
    passage = f"{prose(3, 30)}\n{prose(4, 30)}"
    found = line_chunks.drop_repeated_lines(table(spark, [f"{prose(50 + k, 20)}\n{passage}" for k in range(9)])).collect()
    assert sorted(r.lines_removed for r in found) == [0] + [2] * 8
    assert [r.doc_id for r in found if passage in r.text] == [0]


def test_columns_named_like_added_ones(spark):
    documents = table(spark, ODD)
    for name in ("copy", "copies", "taken_id", "size", "lines_removed", "runs", "row", "lines", "group_id", "bands"):
        documents = documents.withColumn(name, F.lit("own"))
    mixed = mixing.take_copies(documents)
    assert {(r.copies, r.taken_id) for r in mixed.collect()} == {("own", "own")} and sorted(mixed.columns) == sorted({*documents.columns, "copy"})
    lines = line_chunks.drop_repeated_lines(documents)
    assert {(r.runs, r.row, r.lines) for r in lines.collect()} == {("own",) * 3} and lines.columns.count("lines_removed") == 1
    assert near_copies.keep_one_of_each(documents).columns == documents.columns


def test_unusual_numbers_in_texts_and_pages():
    zeros = "0" * 5000
    assert disclosure.find_identifiers(f"at {zeros}.1.1.1 now") == [(3, 1, 3 + len(zeros) + 6)]
    assert disclosure.find_identifiers("9" * 5000 + ".1.1.1") == []
    blocks = main_text.page_blocks(f"<p>&#{'9' * 5000}; and &#{zeros}65;</p>")
    assert [text for *_, text in blocks] == ["� and A"]


@pytest.mark.parametrize("section", ['section id="related-work"', 'section id="search-history"', 'div class="client-side"'])
def test_sections_of_an_article_stay(section):
    body = " ".join(["The survey covers many earlier methods in this field."] * 12)
    tag = section.split()[0]
    page = f"<article><p>{body}</p><{section}><p>Inner {body}</p></{tag}><div class='related-posts'><p>Foreign {body}</p></div></article>"
    regions = {text.split()[0]: region for region, *_, text in main_text.page_blocks(page)}
    assert regions == {"The": main_text.ARTICLE, "Inner": main_text.ARTICLE, "Foreign": main_text.OTHER}


def test_repeated_rows_stay_rows_in_contamination_and_go_in_dedup(spark):
    documents = table(spark, [prose(11, 60), prose(12, 60)]).unionAll(table(spark, [prose(11, 60)]))
    benchmark = spark.createDataFrame([("1", prose(3, 14)), ("2", prose(4, 14))], "item_id string, text string")
    for block_words in (contamination.BLOCK_WORDS, 1):
        assert contamination.find_contamination(documents, benchmark, block_words=block_words).count() == 3
    assert sorted(r.doc_id for r in near_copies.keep_one_of_each(documents).collect()) == [0, 1]


def test_near_copies_find_close_pairs_in_a_family_of_less_similar_texts(spark):
    """Forty texts hold one common passage and are about 0.7 alike; two of them have a copy with one word changed."""
    common = prose(21, 300).split()
    family = [" ".join(common + prose(100 + k, 60).split()) for k in range(40)]
    changed = [family[k].replace(family[k].split()[320], "changed", 1) for k in (7, 31)]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, family + changed)).collect()}
    assert (groups[40], groups[41]) == (7, 31) and len(set(groups.values())) == 40


@pytest.mark.parametrize("crowd", [1000, 0])
def test_near_copies_of_many_variants_take_few_rounds(spark, monkeypatch, crowd):
    """Small families of variants are settled at once; no list of ids is broadcast beyond its bound."""
    rounds, components = [], near_copies.connected_components
    monkeypatch.setattr(near_copies, "connected_components", lambda edges: rounds.append(1) or components(edges))
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    monkeypatch.setattr(near_copies, "BROADCAST_BYTES", 0)
    words = prose(9, 300).split()
    variants = [words[:40 * k] + prose(50 + k, 20).split() + words[40 * k + 20:] for k in range(7)]
    texts = [" ".join(v[:290] + [f"end{copy}"] + v[291:]) for v in variants for copy in range(3)]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    assert groups == {k: k - k % 3 for k in range(21)}
    assert crowd == 0 or len(rounds) <= 3
