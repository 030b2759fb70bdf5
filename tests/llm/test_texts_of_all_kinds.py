"""Corpus operators on many languages, on very long texts, on every letter, and on tables with columns of their own."""

from __future__ import annotations

import os
import sys
import time

import numpy as np
import pytest
import tokenizers

from givelens.llm.bpe import Bpe, default_tokenizer
from givelens.llm.language import PieceModel
from givelens.llm.mixing import draw_mix
from givelens.llm.quality import apply_quality_rules, good_documents
from givelens.llm.repeats import without_repeats
from givelens.llm.token_counts import RankFile

#: Ordinary sentences, written for this test, in languages without a list of stop words.
PROSE = {
    "it": "Ieri mattina siamo andati al mercato vicino alla stazione per comprare frutta, pane e formaggio. Poi abbiamo "
          "preso un caffè con gli amici e parlato a lungo delle vacanze che vorremmo fare insieme in montagna.",
    "pl": "Wczoraj rano poszliśmy na targ obok dworca, żeby kupić owoce, chleb i ser. Potem wypiliśmy kawę z przyjaciółmi "
          "i długo rozmawialiśmy o wakacjach, które chcielibyśmy razem spędzić w górach nad jeziorem.",
    "ru": "Вчера утром мы пошли на рынок возле вокзала, чтобы купить фрукты, хлеб и сыр. Потом мы выпили кофе с друзьями "
          "и долго говорили об отпуске, который хотели бы вместе провести в горах у большого озера.",
    "tr": "Dün sabah meyve, ekmek ve peynir almak için istasyonun yanındaki pazara gittik. Sonra arkadaşlarla kahve içtik "
          "ve dağlarda göl kenarında birlikte geçirmek istediğimiz tatil hakkında uzun uzun konuştuk, çok güzeldi.",
    "nl": "Gisteren gingen wij 's ochtends naar de markt naast het station om fruit, brood en kaas te kopen. Daarna dronken "
          "wij koffie met vrienden en spraken lang over de vakantie die wij samen willen doorbrengen.",
    "fi": "Eilen aamulla menimme aseman viereiselle torille ostamaan hedelmiä, leipää ja juustoa. Sitten joimme kahvia "
          "ystävien kanssa ja puhuimme pitkään lomasta, jonka haluaisimme viettää yhdessä vuorilla järven rannalla. "
          "Ilta oli kaunis ja kotimatka tuntui lyhyeltä.",
}


def test_prose_of_other_languages_is_kept_and_junk_is_not(spark):
    rows = [(lang, text) for lang, text in PROSE.items()] + [(None, text) for text in PROSE.values()]
    junk = [(lang, "$$$ ### *** &&& " * 12) for lang in PROSE] + [(lang, "click here now buy this " * 9) for lang in PROSE]
    junk.append(("en-GB", PROSE["fi"]))  # no stop words where there should be some
    kept = {(r.lang, r.text) for r in good_documents(spark.createDataFrame(rows + junk, "lang string, text string")).collect()}
    assert kept == set(rows)
    assert apply_quality_rules(spark.createDataFrame([(PROSE["pl"],)], "text string")).first().kept


def test_stages_leave_other_columns_alone(spark):
    rows = [(i, PROSE["it"] + f" {i} " * 3, "it", "web", -1, "own", True, -2.0) for i in range(3)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, N_Words int, topic string, kept boolean, sampling_rate double"
    )
    for stage in (good_documents, without_repeats, draw_mix):
        found = stage(docs)
        assert found.columns == docs.columns
        own = {tuple(r)[4:] for r in found.collect()}
        assert own == {(-1, "own", True, -2.0)}, stage


def test_every_character_is_encoded_like_the_library():
    path = default_tokenizer()
    library, own = tokenizers.Tokenizer.from_file(path), Bpe(open(path, encoding="utf-8").read())
    library.no_truncation()
    points = [c for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and (c < 0x20000 or c % 997 == 0)]
    texts = [chr(c) for c in points] + [f"a{chr(c)}b" for c in points]
    expected = library.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, e in zip(texts, expected) if own.encode(t).tolist() != e.ids]
    assert not wrong, (len(wrong), [hex(ord(t[len(t) // 2])) for t in wrong[:20]])


@pytest.fixture(scope="module")
def ranks() -> RankFile:
    return RankFile(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("filler", [" ", "\n", " \n\t", "　 "])
def test_long_white_space_is_counted_exactly(ranks, filler):
    for text in (filler * 20_000, f"a {filler * 20_000}b", f"{filler * 15_000}x{filler * 9000} y{filler * 15_000}"):
        assert ranks.encode(text) == ranks.split.encode_ordinary(text)


@pytest.mark.parametrize("filler", [" ", "\n", "a", "中"])
def test_texts_of_two_million_characters(ranks, filler):
    assert len(ranks.encode(filler * 2_000_000)) > 0


def test_time_for_a_long_word_is_in_proportion():
    model = PieceModel(["a", "b", "ab", "▁a", "▁"], ["x", "y"])
    took = []
    for length in (50_000, 200_000):
        start = time.process_time()
        assert (model.word_score("ab" * (length // 2)) < 0).all()
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0] + 0.5


def test_words_scored_together_score_as_alone():
    random = np.random.default_rng(5)
    pieces = ["▁", "▁a", "a", "b", "ab", "abab", "bba", "cab"]
    table = random.random((len(pieces) + 1, 2))
    model, alone = (PieceModel(pieces, ["x", "y"], table.copy()) for _ in range(2))
    words = ["".join(random.choice(list("abcz"), size)) for size in random.integers(1, 40, 300)] + ["z" * 20, "z" * 500]
    texts = [" ".join(words), "12 !", "a ab", words[-1]]
    for _ in range(2):  # the second time from memory
        found = model.text_scores(texts)
        assert found[1] is None
        assert np.allclose(found[0], np.sum([alone.word_score(w) for w in words], axis=0), rtol=1e-12)
        assert np.allclose(found[2], alone.word_score("a") + alone.word_score("ab"), rtol=1e-12)
        assert np.allclose(found[3], alone.word_score(words[-1]), rtol=1e-12)
