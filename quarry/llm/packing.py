"""Packing tokenised documents into sequences of bounded length, best fit decreasing."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import byte_alphabet, written
from quarry.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = np.uint32(0).tobytes()
# Pieces packed together by one task; more pieces make more groups, each short of the optimum
# by a few sequences at most.
GROUP_PIECES = 25_000
# Distinct words whose ids a task remembers before it starts afresh (about 60 MB), and their
# longest length: longer words seldom return.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 12
MARKS = frozenset(".,;:!?")
# Texts that are split into words at once.
TEXTS = 200


class LetterWords:
    """Ids of many words of lower-case Latin letters at once, for a BPE whose tokens mark a word's end.

    The words are encoded as one text in which a zero byte follows each word.  It takes the place
    of the end mark, so a token with a zero byte is its word's last.
    """

    LAST = "\u024f"  # of the Latin letters that are one character in every normal form

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as source:
            content = json.load(source)
        special, byte = {token["content"] for token in content["added_tokens"]}, byte_alphabet()
        suffix = content["model"]["end_of_word_suffix"]
        ranks = {bytes(map(byte.__getitem__, token.removesuffix(suffix))) + b"\0" * token.endswith(suffix): number
                 for token, number in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("letters", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.is_last = np.zeros(max(ranks.values()) + 1, bool)
        self.is_last[[number for token, number in ranks.items() if token[-1:] == b"\0"]] = True

    def encode(self, words: list[str]) -> Iterator[bytes]:
        ids = self.encoding.encode_to_numpy("".join(word + "\0" for word in words)).astype("<u4")
        stops, packed = (np.flatnonzero(self.is_last[ids]) + 1) * 4, ids.tobytes()
        start = 0
        for stop in stops.tolist():
            yield packed[start:stop]
            start = stop


class WordIds:
    """Token ids of space-separated words as little-endian bytes, tokenised on first sight.

    A tokenizer that drops white space and splits on it encodes a text as the sequence of its
    words' ids, so each distinct word needs encoding only once.
    """

    def __init__(self, tokenizer_file: str):
        self.known: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = LetterWords(tokenizer_file)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text and the separator."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = set().union(*split).difference(self.known)
        # Letters and the mark behind them are tokens of their own, and case is folded.  A letter that
        # normalising turns into a letter and a combining mark would leave that mark to the punctuation.
        parts = {word: (stem.lower() if stem.isascii() else stem, word[-1:]) for word in fresh
                 if word[-1:] in MARKS and (stem := word[:-1]).isalpha()
                 and (stem.isascii() or normalize("NFC", stem).lower().isalpha())}
        parts |= {word: (word.lower(), "") for word in fresh if word.isascii() and word.isalpha()}
        new = {part for word in fresh for part in parts.get(word, (word,))}.difference(self.known)
        letters = [word for word in new if word.isalpha() and word.islower() and max(word) <= LetterWords.LAST]
        self.known.update(zip(letters, self.letters.encode(letters), strict=True))
        others = list(new.difference(letters))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, mark) in parts.items():
            self.known[word] = self.known[stem] + self.known[mark]
        encoded = [b"".join(map(self.known.__getitem__, words)) + SEPARATOR for words in split]
        for word in {*fresh, *new}:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]
        return encoded


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One tokenizer per Python worker, which later tasks of the worker go on using."""
    return WordIds(tokenizer_file)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's tokens and a closing id 0 into pieces of at most ``capacity`` tokens.

    Only documents that are longer are cut.  A null or empty text is its closing token alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            out = []
            encoded = (ids for i in range(0, len(batch), TEXTS) for ids in words.encode(batch.text[i : i + TEXTS]))
            for doc_id, ids in zip(batch.doc_id, encoded, strict=True):
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    out.append((doc_id, piece, start // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        words.known.clear()  # the worker may go on to tasks of other kinds

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """A segment tree over remaining capacities 1 to ``capacity``; leaves stack the open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, number: int) -> None:
        if room:
            self.bins[room].append(number)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open bin with the least room that still holds ``length``, as (room, bin)."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: the next larger capacities lie beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length, longest first into the tightest open bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, number = found
        bins[i], offsets[i] = number, capacity - room
        tree.put(room - length, number)
    return bins, offsets


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of ``documents`` into sequences of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizer_file`` is a tokenizer whose ids do
    not depend on white space, readable at the same path on every executor.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and ``offset``, gapless
    from 0.  Null and empty texts are one separator token.  Repeated rows are packed once each;
    an empty table gives no rows.

    Pieces are dealt by hash into groups of about 25,000, and each group is packed by one task;
    only lengths move, never texts.
    """
    pieces = written(token_pieces(documents, tokenizer_file, capacity), "pieces")
    groups = 1 + pieces.count() // GROUP_PIECES

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        bins, group["offset"] = best_fit_decreasing(group.length.to_numpy(), capacity)
        return group.drop(columns="group").assign(sequence_id=key[0] + groups * bins)

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("group")
            .applyInPandas(pack, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                 "sequence_id long, offset long"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens from the ``documents`` table."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())
