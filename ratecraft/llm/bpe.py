"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word is encoded by backtracking instead of by repeated merging. An Aho-Corasick automaton
finds the longest vocabulary token at every position; the encoder takes it if the pair
formed with the previous token is *compatible* (merging the two together from single
symbols would leave exactly this boundary), else the next shorter token, else it steps
back. Positions that turned out to be dead ends are never entered again, so the work is
linear in the word. The outcome equals that of applying the merges in order.

Words repeat, so each worker keeps the packed ids of recent words. Decoding copies token
bytes out of one buffer by an offset table.

Edge cases: a NULL or empty text has no tokens and decodes to the empty text; special
tokens written out in a text become their single ids; text length is unbounded.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words remembered per worker before the memory is emptied.
REMEMBERED_WORDS = 400_000
# Tokens decoded at a time, which bounds the index arrays for very long texts.
DECODE_BLOCK = 1 << 20
# Control characters that str.split() takes for white space and Unicode does not.
INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")
NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """The token tables of one vocabulary file with word-end markers."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()

        # A newline marks the word end inside the automaton: no vocabulary symbol is one.
        size = max(*ids.values(), *self.special.values(), 0) + 1
        self.length, self.shorter = [0] * size, [-1] * size
        self.automaton = ahocorasick.Automaton()
        spelled = {self._marked(token): i for token, i in ids.items()}
        for token, i in spelled.items():
            self.length[i] = len(token)
            self.shorter[i] = next((spelled[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in spelled), -1)
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        self.compatible: dict[tuple[int, int], bool] = {}

        names = [""] * size
        for token, i in (*ids.items(), *self.special.items()):
            names[i] = token
        pieces = [f"{name} ".encode() for name in names]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def _marked(self, token: str) -> str:
        return token[: -len(self.end)] + "\n" if token.endswith(self.end) else token

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that lie at one edge (0 left, 1 right) while ``token`` is being built, last
        first, each with the rank of the merge that absorbs it."""
        edge, absorbed = [], NEVER
        while True:
            edge.append((token, absorbed))
            if token not in self.parts:
                return edge
            absorbed = self.parts[token][2]
            token = self.parts[token][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging both tokens' symbols in order keeps the boundary between them.

        It is lost if two tokens that meet there can merge before either is absorbed by its
        own side. Among equal ranks the leftmost merge goes first.
        """
        known = self.compatible.get((left, right))
        if known is None:
            lefts, rights = self._edge(left, 1), self._edge(right, 0)
            i, j, known = len(lefts) - 1, len(rights) - 1, True
            while known and i >= 0 and j >= 0:
                (a, a_gone), (b, b_gone) = lefts[i], rights[j]
                rank = self.rank.get((a, b), NEVER)
                known = rank == NEVER or rank >= a_gone or rank > b_gone
                if a_gone <= b_gone:
                    i -= 1
                else:
                    j -= 1
            if len(self.compatible) > REMEMBERED_WORDS:
                self.compatible.clear()
            self.compatible[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's byte symbols."""
        marked = word + "\n"
        longest = [-1] * len(marked)
        for end, token in self.automaton.iter(marked):
            start = end + 1 - self.length[token]
            if longest[start] < 0 or self.length[token] > self.length[longest[start]]:
                longest[start] = token
        # The marker belongs to the last symbol, so no token may begin or stop right at it.
        open_at = [True] * (len(marked) + 1)
        open_at[len(word)] = False
        taken: list[int] = []
        at, token = 0, longest[0]
        while at < len(marked):
            while token >= 0 and not (open_at[at + self.length[token]] and (not taken or self.fits(taken[-1], token))):
                token = self.shorter[token]
            if token >= 0:
                taken.append(token)
                at += self.length[token]
                token = longest[at] if at < len(marked) else -1
            else:
                open_at[at] = False
                token = taken.pop()
                at -= self.length[token]
        return taken

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a piece of text without white space."""
        ids: list[int] = []
        for part in self.specials.split(chunk) if self.specials else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # A final sigma is no separate case here: letters are lower-cased one by one.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(plain):
                ids += self.encode_word("".join(map(self.symbols.__getitem__, word.encode())))
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the tokens of ``ids``, separated by single spaces."""
        out = []
        for start in range(0, len(ids), DECODE_BLOCK):
            part = ids[start:start + DECODE_BLOCK]
            sizes = self.sizes[part]
            shift = self.offsets[part] - (np.cumsum(sizes) - sizes)
            out.append(self.buffer[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes())
        return b"".join(out)[:-1]


class Encoder(dict):
    """Packed ids by chunk, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> bytes:
        packed = self.vocabulary.encode_chunk(chunk)
        if len(chunk) < 64:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids (little-endian unsigned 32-bit) of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        chunks = regex.findall(r"\S+", text) if INFORMATION_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))


def default_vocabulary() -> str:
    """Path of the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _workers(spark: SparkSession, path: str):
    """A function that gives each worker its encoder, built once from the broadcast file.

    The file is read on the driver; a vocabulary is a few megabytes at most.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    built: list[Encoder] = []

    def encoder() -> Encoder:
        if not built:
            built.append(Encoder(Vocabulary(definition.value)))
        return built[0]

    return encoder


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs``."""
    encoder = _workers(docs.sparkSession, vocabulary or default_vocabulary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            packed = [own.encode(text.as_py() or "") for text in batch.column(1)]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` decoded from ``ids``; NULL ids decode to the empty text."""
    encoder = _workers(encoded.sparkSession, vocabulary or default_vocabulary())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder().vocabulary
        for batch in batches:
            texts = [own.decode(np.asarray(ids.values if ids.is_valid else [], np.int64)).decode() for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, text string")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of the packed ids and of the decoded text, per row.

    One pass encodes, decodes and digests, so neither ids nor decoded texts are moved.
    """
    encoder = _workers(docs.sparkSession, vocabulary or default_vocabulary())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                packed = own.encode(text.as_py() or "")
                counts.append(len(packed) // 4)
                ids_digests.append(hashlib.sha256(packed).hexdigest())
                decoded = own.vocabulary.decode(np.frombuffer(packed, "<u4").astype(np.int64))
                text_digests.append(hashlib.sha256(decoded).hexdigest())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, schema)
