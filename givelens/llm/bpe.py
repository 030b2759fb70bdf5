"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The encoder finds the longest vocabulary token at each position with an
Aho-Corasick automaton. A token is taken if it can stand behind the one before
it, that is if merging the two side by side would leave the same pair; else the
next shorter token is tried, and if none fits, the last token is taken back.
Positions that led nowhere are remembered, so the time is linear in the text and
the tokens are those that merging pair by pair in rank order gives. The decoder
cuts token texts out of one joined text by a table of offsets.

Supports tokenizer files of byte-level BPE with ``</w>`` at word ends, NFC and
lower-case normalizing and a split pattern.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.memory import MEMORY_ENTRIES, Remembered
from givelens.session import ship_package
from givelens.sources.tables import read_table

WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters for themselves, the others as letters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def has_late_characters(text: str) -> bool:
    """Whether a text has characters that Python's own tables don't have yet.

    Libraries of other Unicode versions differ only in these, on what is a
    letter and what its lower case.
    """
    return any(unicodedata.category(c) == "Cn" for c in set(text))


class Bpe:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split).findall
        self.library = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        # Inside the encoder a word is a string of one letter per byte, the
        # last letter moved up by LAST: it stands for the byte and the word end.
        letters = byte_letters()
        self.last = 0x200
        inner = {c: chr(b) for b, c in enumerate(letters)}
        final = {c: chr(b + self.last) for b, c in enumerate(letters)}

        def own(token: str) -> str:
            if token.endswith(WORD_END) and len(token) > len(WORD_END):
                token = token[: -len(WORD_END)]
                return "".join(inner[c] for c in token[:-1]) + final[token[-1]]
            return "".join(inner[c] for c in token)

        # Tokens are numbered by rank: single letters first, then the merges in order.
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        names = [c + end for end in ("", WORD_END) for c in letters]
        first = len(names)
        names += [a + b for a, b in merges]
        rank = {own(name): i for i, name in reversed(list(enumerate(names)))}
        self.ids = np.array([vocab[name] for name in names], dtype=np.int32)
        self.halves = [(i, i) for i in range(first)]
        self.merged: dict[tuple[int, int], int] = {}
        for i, (a, b) in enumerate(merges, first):
            pair = (rank[own(a)], rank[own(b)])
            self.halves.append(pair)
            self.merged.setdefault(pair, i)
        self.length = [len(own(name)) for name in names]
        self.automaton = ahocorasick.Automaton()
        for token, i in rank.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.shorter = [-1] * len(names)  # the longest token that a token begins with
        for token, i in rank.items():
            self.shorter[i] = next((rank[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in rank), -1)

        self.fits: dict[tuple[int, int], bool] = {}
        self.known_pieces = Remembered(self.encode_piece)
        self.known_words = Remembered(self.encode_word)

        texts = [""] * (max(max(vocab.values()), *special.values(), 0) + 1)
        for token, i in chain(vocab.items(), special.items()):
            texts[i] = token
        joined = [f"{t} ".encode() for t in texts]
        self.joined = np.frombuffer(b"".join(joined), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in joined])])

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the texts of two neighbours gives just these tokens.

        The merges are undone from the latest to the earliest; a merge across
        the border that ranks before the one just undone would have come first.
        """
        key = (left, right)
        known = self.fits.get(key)
        if known is not None:
            return known
        merged, halves, fits = self.merged, self.halves, True
        before = len(halves)
        while True:
            if merged.get((left, right), before) < before:
                fits = False
                break
            undo_left = left > right and halves[left][0] != left or halves[right][0] == right
            if undo_left:
                if halves[left][0] == left:
                    break
                before, left = left, halves[left][1]
            else:
                # of equal merges the left one comes first, so one at the border with this rank wins
                before, right = right + 1, halves[right][0]
        if len(self.fits) >= MEMORY_ENTRIES:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece of the split text, as the bytes of 32-bit integers."""
        letters = piece.encode("utf-8", "replace").decode("latin-1")
        letters = letters[:-1] + chr(ord(letters[-1]) + self.last)
        length, n = self.length, len(letters)
        longest = [-1] * n
        for end, token in self.automaton.iter(letters):
            longest[end + 1 - length[token]] = token
        taken: list[int] = []
        dead = bytearray(n + 1)
        at, token = 0, longest[0]
        while at < n:
            end = at + length[token]
            if not dead[end] and (not taken or self.compatible(taken[-1], token)):
                taken.append(token)
                at = end
                token = longest[at] if at < n else -1
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                dead[at] = 1
                token = taken.pop()
                at -= length[token]
        return self.ids[taken].tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens, as the bytes of 32-bit integers."""
        if not text.isascii():
            if has_late_characters(text):
                text = self.library.normalizer.normalize_str(text)
                spans = [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(text)]
                return b"".join([self.known_pieces[text[a:b]] for a, b in spans])
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
        words = text.lower().replace("\n", " ").split(" ")  # no piece goes across white space
        return b"".join(map(self.known_words.__getitem__, words))

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self.known_pieces.__getitem__, self.pieces(word)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it count as such."""
        if self.special_split is None or "<|" not in text and not any(s in text for s in self.special):
            return np.frombuffer(self.encode_plain(text), dtype=np.int32)
        parts = self.special_split.split(text)
        ids = [np.int32(self.special[p]).tobytes() if p in self.special else self.encode_plain(p) for p in parts]
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The texts of the tokens, with a blank between them."""
        if not len(ids):
            return ""
        start, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(start - np.cumsum(size) + size, size)
        return self.joined[shift + np.arange(len(shift))][:-1].tobytes().decode()


@lru_cache(maxsize=2)
def tokenizer(name: str) -> Bpe:
    """The tokenizer of a file that the session ships to every executor."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Bpe(file.read())


def ship_file(spark: SparkSession, path: str) -> str:
    """Make a file of this machine readable on every executor; returns its name there.

    What tasks read from it they keep in this package's modules, so these come along.
    """
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_bpe(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (array of int) of each whole text.

    A null text counts as empty and has no tokens. Rows are encoded one by one,
    so ties and repeated rows don't matter; columns of ``docs`` with these names
    are replaced.
    """
    name = ship_file(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [tokenizer(name).encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))

    held = docs.withColumn("ids", encode(F.col(text)))
    return held.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_bpe(encoded: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids of each row stand for; null ids give an empty text."""
    name = ship_file(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([tokenizer(name).decode(x.values.to_numpy() if x.is_valid else ()) for x in lists], pa.string())

    return encoded.withColumn("decoded", decode(F.col(ids)))


def bpe_digests(encoded: DataFrame) -> DataFrame:
    """Replace ids and decoded text by their SHA-256 digests."""
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.withColumns({"ids_sha256": F.sha2(written, 256), "decoded_sha256": F.sha2(F.col("decoded"), 256)})


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = default_tokenizer()
    done = bpe_digests(decode_bpe(encode_bpe(docs, path), path))
    return done.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
