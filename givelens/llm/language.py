"""Language of texts by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of a fixed public
vocabulary. The probability of a word is the sum over all ways to put it
together from pieces, found by one forward pass; that of a text is the product
over its words, since no piece goes across a word border.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.columns import spread
from givelens.llm.memory import LONGEST_REMEMBERED, MEMORY_ENTRIES
from givelens.sources.tables import read_table

#: Training documents of each language, drawn evenly by a hash of their texts.
TRAINING_DOCS = 400
ROUNDS = 3
#: Count that every piece has in every language before any is seen.
PRIOR = 0.1
#: Probability of a letter that no piece of the vocabulary has.
UNKNOWN = 1e-9
#: Letters of a word that are worked on together.
WORD_BLOCK = 4096
#: Longest word that is scored side by side with others, how many are, and letters of texts that are looked at together.
SHORT_WORD, WORDS_TOGETHER, TEXT_BLOCK = 20, 4096, 1_000_000
#: Marks the beginning of a word in the vocabulary.
START = "▁"

LETTERS = regex.compile(r"\p{L}+").findall


def text_words(text: str) -> list[str]:
    return LETTERS(text.lower())


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a tokenizer file, sorted; ``START`` marks the beginning of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if regex.fullmatch(START + r"?\p{L}+|" + START, p))


class PieceModel:
    """Probabilities ``table[piece, language]`` of the pieces."""

    def __init__(self, pieces: list[str], languages: list[str], table: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        self.index = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        shape = (len(pieces) + 1, len(languages))  # the last row is for unknown letters
        # Ids of the pieces; -1 for what pieces only begin with.
        self.begun = {p[:n]: -1 for p in pieces for n in range(1, len(p))} | self.index
        self.set_table(np.full(shape, 1.0 / max(1, len(pieces))) if table is None else table)

    def set_table(self, table: np.ndarray) -> None:
        table[-1] = UNKNOWN
        self.table, self.rows = table, [tuple(r) for r in table.tolist()]
        self.forget()

    def forget(self) -> None:
        """Rows of ``scores`` that belong to known words."""
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)))

    def arcs(self, marked: str, first: int = 1, stop: int | None = None) -> list[list[tuple[int, int]]]:
        """For each place in a marked word, the pieces that end there and where they begin.

        Only places from ``first`` to before ``stop`` are looked at. Beginnings
        are counted from the longest piece before ``first``.
        """
        index, longest, ends = self.index, self.longest, []
        base = max(0, first - longest)
        for end in range(first, min(len(marked) + 1, stop or len(marked) + 1)):
            found = [(b - base, i) for b in range(max(0, end - longest), end) if (i := index.get(marked[b:end])) is not None]
            if not found or found[-1][0] != end - 1 - base:
                found.append((end - 1 - base, len(self.pieces)))
            ends.append(found)
        return ends

    def word_score(self, word: str) -> np.ndarray:
        """Log probability of a word in each language, summed over its segmentations.

        Long words, as in texts without blanks, are worked through in blocks.
        """
        rows, marked = self.rows, START + word
        sums, scales = [[1.0] for _ in self.languages], [0.0] * len(self.languages)
        for first in range(1, len(marked) + 1, WORD_BLOCK):
            arcs = self.arcs(marked, first, first + WORD_BLOCK)
            for k, forward in enumerate(sums):
                for found in arcs:
                    total = 0.0
                    for begin, piece in found:
                        total += forward[begin] * rows[piece][k]
                    if total < 1e-200:  # a very long word: go on from a sum near one
                        forward[-self.longest:] = [x * 1e200 for x in forward[-self.longest:]]
                        total *= 1e200
                        scales[k] -= 200 * np.log(10)
                    forward.append(total)
                del forward[:-self.longest]
        return np.array([np.log(forward[-1] or 1e-300) + scale for forward, scale in zip(sums, scales)])

    def short_word_scores(self, words: Sequence[str]) -> np.ndarray:
        """``word_score`` of words of up to ``SHORT_WORD`` letters, a row each; every step is taken for all of them."""
        places, unknown, begun = SHORT_WORD + 2, len(self.pieces), self.begun.get
        arcs = [[[] for _ in range(places)] for _ in range(places)]  # by end and beginning: word and piece as one number
        for word, first in zip(words, range(0, len(words) * (unknown + 1), unknown + 1)):
            marked = START + word
            size = len(marked)
            for begin in range(size):
                end = begin + 1
                piece = begun(marked[begin])
                if piece is None or piece < 0:
                    arcs[end][begin].append(first + unknown)
                while piece is not None:
                    if piece >= 0:
                        arcs[end][begin].append(first + piece)
                    end += 1
                    if end > size:
                        break
                    piece = begun(marked[begin:end])
        sums = np.zeros((places, len(words), len(self.languages)))
        sums[0] = 1.0
        for end, begins in enumerate(arcs):
            for begin, found in enumerate(begins):
                if found:
                    word, piece = np.divmod(np.array(found), unknown + 1)
                    sums[end, word] += sums[begin, word] * self.table[piece]
        total = sums[[len(w) + 1 for w in words], np.arange(len(words))]
        scores = np.log(np.maximum(total, 1e-300))
        for i in np.flatnonzero((total < 1e-200).any(axis=1)):
            scores[i] = self.word_score(words[i])
        return scores

    def text_scores(self, texts: Sequence[str]) -> list[np.ndarray | None]:
        """Log probability of each text in each language; None without letters."""
        texts = [text_words(t) for t in texts]
        if len(self.scores) >= MEMORY_ENTRIES:
            self.forget()
        new = sorted(set().union(*texts).difference(self.known), key=len)
        short = bisect_right(new, SHORT_WORD, key=len)
        found = [self.short_word_scores(new[i : min(i + WORDS_TOGETHER, short)]) for i in range(0, short, WORDS_TOGETHER)]
        found += [self.word_score(w)[None] for w in new[short:]]
        self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate([self.scores, *found])
        scores = [self.scores[[self.known[w] for w in words]].sum(axis=0) if words else None for words in texts]
        for word in new[bisect_right(new, LONGEST_REMEMBERED, key=len) :]:
            del self.known[word]
        return scores

    def learn(self, counts: dict[str, np.ndarray]) -> None:
        """One round of expectation maximization over words and their counts in each language."""
        expected = [[PRIOR] * len(self.rows) for _ in self.languages]
        columns = self.table.T.tolist()
        for word, seen in counts.items():
            arcs = self.arcs(START + word)
            for total, known, n in zip(expected, columns, seen):
                if not n:
                    continue
                forward = [1.0]
                for found in arcs:
                    forward.append(sum([forward[b] * known[i] for b, i in found]))
                if forward[-1] <= 0.0:
                    continue  # too long for a word
                backward = [0.0] * len(arcs) + [n / forward[-1]]
                for end in range(len(arcs), 0, -1):
                    after = backward[end]
                    for b, i in arcs[end - 1]:
                        used = known[i] * after
                        total[i] += forward[b] * used
                        backward[b] += used
        table = np.array(expected).T
        self.set_table(table / table[:-1].sum(0))


def train(labelled: DataFrame, pieces: list[str], text: str, language: str, docs: int = TRAINING_DOCS) -> PieceModel:
    """Learn piece probabilities from about ``docs`` documents of each language.

    The number of documents bounds what comes to the driver: the words of the
    sample with their counts.
    """
    sizes = {r[0]: r[1] for r in labelled.where(F.col(language).isNotNull()).groupBy(language).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel(pieces, [])
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs / sizes[k]))])
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < F.element_at(share, F.col(language))).select(F.col(language), F.col(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], int] = {}
            for lang, value in zip(*(c.to_pylist() for c in batch.columns)):
                for word in text_words(value or ""):
                    found[lang, word] = found.get((lang, word), 0) + 1
            columns = [[k[0] for k in found], [k[1] for k in found], list(found.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "word", "n"]
            )

    summed = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n"))
    counts: dict[str, np.ndarray] = {}
    for lang, word, n in summed.collect():
        counts.setdefault(word, np.zeros(len(languages)))[languages.index(lang)] = n
    model = PieceModel(pieces, languages)
    for _ in range(ROUNDS):
        model.learn(counts)
    return model


def text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts (null: empty) in order, some at a time; a very long one may stand alone."""
    some, size = [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= TEXT_BLOCK:
            yield some
            some, size = [], 0
    if some:
        yield some


def predict_language(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of the language among those learned.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Only the text counts, so repeated
    rows get the same answer; columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.pieces, model.languages, model.table))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = loaded_model(shared)
        names, scores = [], []
        for some in text_blocks(texts):
            for found in known.text_scores(some) if known.languages else [None] * len(some):
                if found is None:
                    names.append("und")
                    scores.append(0.0)
                    continue
                best = int(np.argmax(found))
                names.append(known.languages[best])
                scores.append(float(1 / np.exp(found - found[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return spread(docs, predict(F.col(text)), ["lang_pred", "score"])


LOADED: dict = {}


def loaded_model(shared: Broadcast) -> PieceModel:
    """The model of a broadcast, kept by each worker together with the words it has scored."""
    if LOADED.get("source") is not shared.value:
        LOADED.update(source=shared.value, model=PieceModel(*shared.value))
    return LOADED["model"]


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents that no training may see."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def language_job(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    model = train(docs.where("not held_out"), vocabulary(path), "text", "lang")
    return predict_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
