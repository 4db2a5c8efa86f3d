"""Alignment of two tokenizers' tokens over the same texts, and the corpus-wide counts of linked tokens."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import byte_alphabet, written
from quarry.tables import read_table

# How byte-level BPE cuts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 20
# Characters that are aligned at once, and links whose distinct pairs are counted together.
BLOCK_CHARS, CHUNK_LINKS = 1_000_000, 4_000_000


class ByteTokens:
    """Byte-level BPE read from a ``tokenizers`` file; special tokens count as plain text."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as source:
            content = json.load(source)
        special = {token["content"] for token in content.get("added_tokens", [])}
        byte = byte_alphabet()
        ranks = {bytes(map(byte.__getitem__, token)): number
                 for token, number in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes[number] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + text) for text in texts]


class PieceTokens:
    """A ``sentencepiece`` model that puts a space before the text."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=file)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.bytes = [bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def inner_links(a: array, b: array) -> tuple[array, array]:
    """The links of two token sequences but for the last link of each group, as two arrays of indexes.

    ``a`` and ``b`` hold the places where tokens end; both sequences end at the same place.  A
    group ends where a token of each ends.  From a common place on, slices of doubling length are
    compared at the current shift between the indexes, and halving ones find where they part, so
    stretches of one-to-one tokens are jumped.  An irregular group is walked token by token,
    which sets the shift for what follows.
    """
    left, right = array("q"), array("q")
    i, j, total = 0, 0, len(a)
    while i < total:
        if a[i] == b[j]:
            i, j, step, growing = i + 1, j + 1, 2, True
            while step and i < total:
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
                else:
                    growing = False
                step = step * 2 if growing else step // 2
            continue
        while a[i] != b[j]:
            left.append(i)
            right.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
    return left, right


class Alignment(NamedTuple):
    """Per text: token, group and link counts and the groups' digest; the links of all texts in order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups_sha256: list[str]
    pairs: np.ndarray


class Aligner:
    """Aligns the tokens of two tokenizers over blocks of texts."""

    def __init__(self, byte_file: str, piece_file: str):
        self.sides = ByteTokens(byte_file), PieceTokens(piece_file)
        self.sizes = [np.array([len(token) for token in side.bytes]) for side in self.sides]
        # Each id as text with the mark that follows it inside a group (even rows) and at a group's end.
        self.names = [np.array([f"{i}{mark}" for i in range(len(side.bytes)) for mark in marks], object)
                      for side, marks in zip(self.sides, (",|", ",;"), strict=True)]

    def _tokens(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Both sides' ids of each text; none where the bytes of either aren't a space and the text."""
        found = []
        for text, *both in zip(texts, *(side.encode(texts) for side in self.sides), strict=True):
            whole = b" " + text.encode()
            same = text and all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == whole
                                for side, ids in zip(self.sides, both, strict=True))
            found.append(both if same else [ids[:0] for ids in both])
        return found

    def __call__(self, texts: Iterable[str | None]) -> Alignment:
        tokens = self._tokens([text or "" for text in texts])
        counts = [np.array([len(ids) for ids in side]) for side in zip(*tokens, strict=True)]
        a, b = (np.concatenate(side).astype(np.int64) for side in zip(*tokens, strict=True))
        # Texts follow each other in one long sequence, so each text's end is an end of both sides.
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        left, right = (np.frombuffer(side, np.int64) for side in inner_links(array("q", a_ends.tobytes()), array("q", b_ends.tobytes())))
        a_last, b_last = np.ones(len(a), bool), np.ones(len(b), bool)
        a_first = a_ends[left] < b_ends[right]
        a_last[left[a_first]] = False
        b_last[right[~a_first]] = False
        last_a, last_b = np.flatnonzero(a_last), np.flatnonzero(b_last)
        order = np.argsort(np.concatenate([left, last_a]), kind="stable")
        link_a, link_b = np.concatenate([left, last_a])[order], np.concatenate([right, last_b])[order]
        text_of = np.repeat(np.arange(len(tokens)), counts[0])
        per_text = lambda places: np.bincount(text_of[places], minlength=len(tokens))
        return Alignment(*counts, per_text(last_a), per_text(link_a), self._digests(a, b, a_last, b_last, last_a, last_b, counts),
                         a[link_a] * PAIR + b[link_b])

    def _digests(self, a, b, a_last, b_last, last_a, last_b, counts) -> list[str]:
        """SHA-256 of ``a1,a2|b1;a3|b2,b3`` per text: ids of both sides by group; empty without tokens."""
        words = np.empty(len(a) + len(b), object)
        # Ahead of a token stand its own side's tokens and the other side's of the groups before (a) or up to its own (b).
        words[np.arange(len(a)) + np.r_[0, last_b + 1][np.cumsum(a_last) - a_last]] = self.names[0][2 * a + a_last]
        words[np.arange(len(b)) + np.r_[last_a + 1, 0][np.cumsum(b_last) - b_last]] = self.names[1][2 * b + b_last]
        stops = np.cumsum(counts[0] + counts[1])
        return [sha256("".join(words[start:stop])[:-1].encode()).hexdigest() if stop > start else ""
                for start, stop in zip(np.r_[0, stops[:-1]], stops, strict=True)]


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _chunk_rows(number: int, parts: list[tuple[pd.Series, Alignment]]) -> pd.DataFrame:
    """One row per document; the first also lists the chunk's distinct pairs, most frequent first."""
    pairs, place, times = np.unique(np.concatenate([found.pairs for _, found in parts]), return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    rows = pd.concat([pd.DataFrame({"doc_id": ids.to_numpy()} | {name: getattr(found, name) for name in Alignment._fields[:-1]})
                      for ids, found in parts], ignore_index=True)
    links, packer = rank[place], zstandard.ZstdCompressor(level=1)
    stops = rows.n_links.cumsum()
    rows["links"] = [packer.compress(links[start:stop].tobytes()) for start, stop in zip(stops - rows.n_links, stops, strict=True)]
    rows["chunk"] = number
    rows["pairs"] = [pairs[order], *[None] * (len(rows) - 1)]
    rows["times"] = [times[order], *[None] * (len(rows) - 1)]
    return rows


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How two tokenizers' tokens of each text match, and how usual the matches are in the corpus.

    ``documents`` has ``doc_id`` and ``text``.  ``byte_file`` is a byte-level BPE for
    ``tokenizers``, ``piece_file`` a ``sentencepiece`` model; both must be readable at the same
    path on every executor.  A group is the shortest stretch that ends at a token end of both
    sides; tokens whose bytes overlap are linked.  Returns one row per document: ``doc_id``,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the first-side token
    most often linked with their second-side token in the whole corpus, ties included),
    ``count_sum`` (the corpus-wide counts of the links' pairs, added up) and ``groups_sha256``.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by byte, have no
    tokens: zeros and an empty digest.  Repeated rows count once each; an empty table gives no rows.

    Tasks count the distinct pairs of about four million links at a time.  Only these counts meet
    by pair; each chunk then gets the totals of its own pairs back, so no pair is hot and no task
    holds the whole table of pairs.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, parts, links, chunks = Aligner(byte_file, piece_file), [], 0, 0
        for batch in batches:
            number = int(batch.part.iloc[0]) << 32 if len(batch) else 0
            for _, block in batch.groupby(batch.text.str.len().fillna(0).cumsum() // BLOCK_CHARS):
                parts.append((block.doc_id, aligner(block.text)))
                links += len(parts[-1][1].pairs)
                if links >= CHUNK_LINKS:
                    yield _chunk_rows(number + chunks, parts)
                    parts, links, chunks = [], 0, chunks + 1
        if parts:
            yield _chunk_rows(number + chunks, parts)

    aligned = written(documents.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInPandas(
        align, f"{DOCUMENT}, links binary, chunk long, pairs array<long>, times array<long>"), "aligned_tokens")
    counted = aligned.where("pairs is not null").select(F.col("chunk").alias("asked_by"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair")).select(
        "asked_by", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    totals = written(counted.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair") % PAIR), "pair_totals")
    # One row per id of the second vocabulary.
    best = totals.groupBy("b").agg(F.max("total").alias("best"))
    rated = totals.join(F.broadcast(best), "b").select("pair", "total", (F.col("total") == F.col("best")).alias("is_best"))

    def add_up(documents: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
        rated = rated.sort_values("place")
        total, is_best = rated.total.to_numpy(np.int64), rated.is_best.to_numpy(bool)
        unpacker = zstandard.ZstdDecompressor()
        links = [np.frombuffer(unpacker.decompress(packed), np.uint32) for packed in documents.links]
        return documents.drop(columns=["links", "chunk"]).assign(n_best=[int(is_best[found].sum()) for found in links],
                                                                count_sum=[int(total[found].sum()) for found in links])

    fields = [field.split()[0] for field in DOCUMENT.split(", ")]
    return (aligned.select(*fields, "links", "chunk").groupBy("chunk")
            .cogroup(counted.join(rated, "pair").select("asked_by", "place", "total", "is_best").groupBy("asked_by"))
            .applyInPandas(add_up, f"{DOCUMENT}, n_best long, count_sum long"))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """A byte-level and a piece tokenizer aligned over the ``documents`` table; their files lie in
    the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
