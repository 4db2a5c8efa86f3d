"""Token alignment against a comparison of every token with every other."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import token_alignment
from quarry.llm.token_alignment import align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: other scripts, marks, runs of white space, special tokens as text, long words.
TEXTS = ["The quick brown fox, isn't it?", "", None, "Ünïcödé größer 日本語 \U0001F600\U0001F600", "a  b\n\n\tc ", "<|endoftext|> <s>",
         "holds ▁ itself", "supercalifragilistic" * 40, "The quick brown fox, isn't it?", " ", "x", "1234567 + 89 = 0x1F",
         "thhantou erti " * 200, "\x00\x1c\x85　é"]


def ends(pieces: list[bytes]) -> list[tuple[int, int]]:
    place, found = 0, []
    for piece in pieces:
        found.append((place, place + len(piece)))
        place += len(piece)
    return found


def by_comparison(texts: dict[int, str | None]) -> dict[int, tuple]:
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    counts, rows = Counter(), {}
    for doc_id, text in texts.items():
        whole = (" " + (text or "")).encode()
        encoded = a_model.encode(" " + text, add_special_tokens=False) if text else None
        a, b = (encoded.ids, b_model.encode(text)) if text else ([], [])
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        table = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
        a_bytes = [bytes(table[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[1:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows[doc_id] = None
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_ends) for y, (t, f) in zip(b, b_ends) if s < f and t < e]
        cuts = sorted({e for _, e in a_ends} & {e for _, e in b_ends})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(x) for x, (s, e) in zip(ids, places) if start <= s and e <= cut)
                                   for ids, places in ((a, a_ends), (b, b_ends))))
            start = cut
        rows[doc_id] = (len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest())
        counts.update(links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {doc_id: (*row[:3], len(row[3]), sum(counts[link] == best[link[1]] for link in row[3]), sum(map(counts.__getitem__, row[3])), row[4])
            if row else (0,) * 6 + ("",) for doc_id, row in rows.items()}


@pytest.mark.parametrize("chunk", [token_alignment.CHUNK_LINKS, 50])
def test_matches_comparison_of_all_tokens(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 200)
    texts = dict(enumerate(TEXTS))
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, chunk int").repartition(3)
    found = align_tokenizers(table, *FILES).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found} == by_comparison(texts)


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
