"""Corpus operators against slow plain versions, exact round trips and held-out accuracy.

All texts are made up for the tests from short word lists.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
from importlib.resources import files

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from givelens.llm import bpe, embeddings, html_text, language, license_texts, licenses, mixing, quality, repeats, simhash, token_counts
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and river house to in green that was found with morning stone for bridge".split(),
    "de": "der die und haus fluss zu das grün mit wurde gefunden morgen stein für brücke nicht".split(),
    "fr": "de la maison rivière le et les vert avec trouvé matin pierre pour pont dans une".split(),
}
ODD_TEXTS = [None, "", " \n\t ", "a", "İstanbul Σίσυφος ΟΔΟΣ é  x y", "🙂🙂 don't 12345 #$%", "<|endoftext|> a<|startoftext|>b", "x" * 30_000]


def made_texts(seed: int = 3) -> list[tuple[int, str | None, str | None]]:
    """``doc_id, text, lang``: prose, exact and near copies, shared passages and odd texts."""
    draw = random.Random(seed)
    prose = lambda lang, n: " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))
    passage, line = prose("en", 70), prose("en", 12).replace("\n", " ")
    texts = [(prose(lang, draw.choice([8, 30, 200])), lang) for lang in sorted(WORDS) for _ in range(20)]
    texts += [(f"{prose('en', 20)} {passage}\n{prose('en', 20)}", "en") for _ in range(4)]
    texts += [(texts[5][0], "de"), (texts[5][0].upper(), "de"), (texts[25][0] + " end", "en"), ("\n".join([line] * 4), "en")]
    texts += [(t, None) for t in ODD_TEXTS]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    return [(i, *t) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def rows():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", None) for i, t, lang in rows], SCHEMA).cache()


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(docs, rows):
    path = vocabulary_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.no_truncation()
    known.no_padding()
    found = {r.doc_id: r for r in bpe.decode_bpe(bpe.encode_bpe(docs, path), path).collect()}
    for i, text, _ in rows:
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].n_tokens) == (ids, len(ids))
        assert found[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_quality_measures_equal_plain_counts(docs, rows):
    found = {r.doc_id: r for r in quality.apply_quality_rules(docs).collect()}
    for i, text, _ in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain.quality(text)
        assert not (r.base_failed and r.kept)


def test_stop_words_count_with_punctuation_and_in_longer_texts_only(spark):
    """Made-up words with and without stop words."""
    texts = {"few": "stone " * 12, "many": "stone " * 30, "marked": "river stone " * 14 + "«The» house, und; (pas)."}
    docs = spark.createDataFrame([(*item, "en") for item in texts.items()], "name string, text string, lang string")
    found = {r.name: r for r in quality.apply_quality_rules(docs).collect()}
    assert {k: r.n_stop_words for k, r in found.items()} == {"few": 0, "many": 0, "marked": 3}
    assert {k for k, r in found.items() if "stop_word_ratio" in r.failed_rules} == {"many"}


def test_simhash_groups_equal_all_pairs(docs, rows):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert found == plain.simhash([r[:2] for r in rows])


def test_large_simhash_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)
    draw = random.Random(5)
    codes = {draw.getrandbits(6) | draw.getrandbits(5) << 30 | draw.getrandbits(4) << 55 for _ in range(200)}
    links = simhash.close_links(spark.createDataFrame([(c,) for c in codes], "code long"), 3).collect()
    expected = [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3]
    assert plain.groups(list(codes), [tuple(x) for x in links]) == plain.groups(list(codes), expected)


def test_one_near_copy_stays(docs):
    kept = simhash.drop_near_copies(docs.union(docs))
    groups = simhash.simhash_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in groups.select("component_id").distinct().collect())


def test_unrelated_texts_stay_without_an_id_of_their_own(spark):
    texts = [" ".join(random.Random(i).choices(WORDS[lang], k=60)) for i, lang in enumerate(["en", "de", "fr", "en", "de"])]
    ids = [None, None, None, 7, 7]
    copies = [(None, texts[0]), (None, texts[3]), (9, texts[4].replace(" ", "\n")), (7, texts[3])]
    kept = simhash.drop_near_copies(spark.createDataFrame([*zip(ids, texts), *copies], "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(zip(ids, texts), key=str)


def test_repeated_passages_equal_plain_removal(docs, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()}
    expected = plain.repeats([r[:2] for r in rows])
    assert found == expected
    assert sum(n > 0 for _, n, _ in expected.values()) == 3  # all but the first of four


@pytest.mark.parametrize("seed", range(3))
def test_repeats_with_few_words_and_short_windows(spark, seed):
    """Few different words make prefixes that go on in many ways."""
    draw = random.Random(seed)
    rows = [(i, " ".join(draw.choices("ab", k=draw.randrange(40)))) for i in range(40)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=8, prefix=3)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == plain.repeats(rows, 8)


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embeddings, "INTERVAL_ROWS", 4)
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(15)]
    rows = [(i, f"l{i % 2}", [x + draw.gauss(0, 0.12) for x in draw.choice(centres)]) for i in range(240)]
    rows += [(300 + i, "l0", rows[0][2]) for i in range(5)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    rows += [(400 + i, "l0", v) for i, v in enumerate(odd)] + [(500, None, rows[0][2]), (501, "l0", rows[0][2][:5])]
    found = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert found == plain.vectors(rows)


def test_language_of_unseen_texts(docs):
    pieces = language.vocabulary(vocabulary_file("piece_bpe_32k.model"))
    model = language.train(docs.where("doc_id % 2 = 0"), pieces, "text", "lang")
    found = language.predict_language(docs, model).where("doc_id % 2 = 1").collect()
    known = [r for r in found if r.lang]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == "und" for r in found if not (r.text or "").strip())


def test_segmentations_add_up():
    """"ab" is a+b or ab, after the mark of a word."""
    model = language.PieceModel(["▁", "a", "ab", "b"], ["x"])
    model.set_table(model.table * 0 + 0.25)
    assert model.word_score("ab")[0] == pytest.approx(plain.np.log(0.25**3 + 0.25**2))


def test_main_text_without_boilerplate(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Caf&eacute;  opens</h1><p>The old   mill by the river is open again after two years of work.
      <div class="ad">Buy two, pay one.</div><p>Yes.<p>Visitors &lt;3 the new garden and its long row of apple trees.</article>
      <div id="comments"><p>First! I was there before everyone else and it was very nice.</p></div><footer>&copy; Mill</footer></body>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect()}
    text = (
        "Café opens\n\nThe old mill by the river is open again after two years of work.\n\nYes.\n\n"
        "Visitors <3 the new garden and its long row of apple trees."
    )
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_token_counts_add_up(docs, rows):
    sections = token_counts.title_and_body(F.col("text"))
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, vocabulary_file("byte_bpe_50k.tiktoken"), sections).collect()}
    known = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    known.encode_special_tokens = True
    for i, text, _ in rows:
        code = known.encode(text or "", add_special_tokens=False)
        line_end = (text or "").find("\n")
        body = sum(a > line_end for a, _ in code.offsets) if line_end >= 0 else 0
        assert found[i].n_tokens == len(code.ids)
        assert found[i].section_tokens.get("body", 0) == body


def test_licence_digests_ignore_layout(spark):
    title, text = licenses.LICENSE_TEXTS["MIT"]
    rows = [
        (1, f"{title}\n\nCopyright (c) 2020 Somebody\n\n{text.upper()}"), (2, text.replace(",", " ,").replace("\n", "  ")),
        (3, text + " And more."), (4, None), (5, ""), (6, "A tale.\nReleased under the MIT License.\nThe end."),
    ]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").withColumn("license_id", F.lit("old"))
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == 7
    assert {r.doc_id: r.license_id for r in found} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None, 6: None}
    assert {r.doc_id: r.notice_ids for r in found}[6] == ["MIT"]


def test_full_licence_texts_and_usual_titles_are_known(spark):
    apache = (files("givelens.llm") / "license_files" / "Apache-2.0.txt").read_text()
    rows = [(k, t) for k, t in license_texts.long_texts()]
    rows += [("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n{licenses.LICENSE_TEXTS['MIT'][1]}")]
    rows += [("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody"))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "expected string, text string")).collect()
    assert [r.license_id for r in found] == [r.expected for r in found]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {r.license_id for r in found}


def test_licence_digests_ignore_where_lines_break(spark):
    known = [(k, t) for k, (_, t) in licenses.LICENSE_TEXTS.items()] + license_texts.long_texts()
    rows = []
    for license_id, text in known:
        paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
        for width in (*range(60, 101, 1 if len(text) < 3000 else 8), 1_000_000):
            wrapped = "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs)
            rows.append((license_id, width, f"Copyright (c) 2020 Somebody\nAll rights reserved.\n\n{wrapped}"))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "expected string, width long, text string"))
    assert [(r.expected, r.width) for r in found.where("not license_id <=> expected").collect()] == []


def test_licences_are_known_in_the_forms_of_real_files(spark):
    mit, bsd, two = (licenses.LICENSE_TEXTS[k][1] for k in ("MIT", "BSD-3-Clause", "BSD-2-Clause"))
    starred = re.sub(r"(?m)^\d\.", "*", bsd)
    named = bsd.replace("the copyright holder nor", "Roe Foods, Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ROE FOODS, INC.")
    rows = [
        ("MIT", f"MIT License\n\nCopyright Jane Roe 2020\n\n{mit}"),
        ("MIT", f"Copyright (c) 2019, 2020 by Jane Roe,\n  the Roe Foods authors\n\n{mit}"),
        ("MIT", f"Copyright (c) 2020 Jane Roe\n{' '.join(mit.split())}\n\n"),
        ("BSD-3-Clause", f"Copyright 2020 Roe Foods\n\n{named}"), ("BSD-3-Clause", starred), ("BSD-3-Clause", starred.replace("*", "-")),
        ("BSD-2-Clause", two.replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "JANE ROE")),
        (None, bsd.replace("must retain", "may drop")), (None, named.replace("endorse or promote", "endorse")),
        (None, f"Copyright (c) 2020 Jane Roe\n\nNot for use in kitchens.\n\n{mit}"), (None, mit.replace("free of charge, ", "")),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "expected string, text string"))
    assert [r.text for r in found.where("not license_id <=> expected").collect()] == []


def test_mix_reaches_target_shares(spark):
    rows = [(i, "word " * (1 + i % 7), "ab"[i % 5 == 0], ["en", "de", None][i % 3], None) for i in range(600)]
    docs = spark.createDataFrame([(i, t, lang, s, n) for i, t, s, lang, n in rows], SCHEMA)
    shares = lambda column, values: spark.createDataFrame(list(values.items()), f"{column} string, share double")
    wanted = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.2, "de": 0.5, "": 0.3}, "topic": {"general": 1.0}}
    mixed = mixing.mix_documents(docs, targets={k: shares(k, v) for k, v in wanted.items()}).collect()
    total = sum(r.n_words * r.sampling_rate for r in mixed)
    for column in ("source", "lang"):
        for value, share in wanted[column].items():
            got = sum(r.n_words * r.sampling_rate for r in mixed if (r[column] or "") == value) / total
            assert got == pytest.approx(share, abs=1e-4)
    assert total == pytest.approx(sum(r.n_words for r in mixed))
    drawn, expected = sum(r.n_copies for r in mixed), sum(r.sampling_rate for r in mixed)
    assert abs(drawn - expected) < 4 * expected**0.5
    assert all(abs(r.n_copies - r.sampling_rate) < 1 and r.sampled == (r.n_copies > 0) for r in mixed)


def test_a_rare_group_does_not_shrink_the_mix(spark):
    rows = [(i, "word " * 50, "en", "a", None) for i in range(2000)] + [(2000, "word " * 5, None, "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = [r.doc_id for r in mixing.draw_mix(docs).collect()]
    assert len(set(drawn)) > 0.97 * len(rows)
    assert drawn.count(2000) > 1
    half = mixing.mix_documents(docs, size=0.5).agg(F.sum(F.col("n_copies") * F.col("n_words"))).first()[0]
    assert half == pytest.approx(50_000, rel=0.1)


OPERATORS = {
    "licenses": licenses.scan_licenses,
    "mixing": mixing.mix_documents,
    "bpe": lambda d: bpe.encode_bpe(d, bpe.default_tokenizer()),
    "quality": quality.apply_quality_rules,
    "simhash": simhash.simhash_groups,
    "near copies": simhash.drop_near_copies,
    "html": lambda d: html_text.extract_main_text(d, "text"),
    "token counts": lambda d: token_counts.count_tokens(
        d, vocabulary_file("byte_bpe_50k.tiktoken"), token_counts.title_and_body(F.col("text"))),
    "repeats": repeats.remove_repeats,
    "language": lambda d: language.predict_language(d, language.train(d, ["▁", "a"], "text", "lang")),
    "vectors": lambda d: embeddings.link_vectors(
        d.withColumns({"vec_id": F.col("doc_id"), "label": F.col("lang"), "embedding": F.array(F.length("text").cast("double"))})),
}
#: Columns that operators add or work with, here given by the caller.
CLASHES = "ids n_tokens n_words kept component_id fingerprint topic sampled first doc row node code component window prefix size".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, name):
    odd = [(None, None, None, None, None), (None, "a b", None, None, 1), (1, "a b", "en", "s", 1), (1, "a b", "en", "s", 1), (2, None, "en", None, None)]
    given = spark.createDataFrame(odd, SCHEMA).withColumns({c: F.lit("given") for c in CLASHES})
    assert OPERATORS[name](given.limit(0)).collect() == []
    found = OPERATORS[name](given).collect()
    assert len(found) == len(odd) if name != "near copies" else 1 <= len(found) <= len(odd)
