"""Encoding matches the tokenizer libraries, decoding gives the text back, and packing places every token once."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from panelq.llm import byte_bpe, packing
from panelq.llm.queries import tokenizer_file

ODD = [
    None, "", " ", "a", "it's we'll  do\n\n x", "a" * 3000, "ab" * 900, "日本語 テキスト٣٤ ǅ", "\x1c \x85\u00a0x", "<|endoftext|> é",
    "\U0001F600 ok", "x" + " " * 500,
]


def test_encoding_matches_tiktoken_and_decodes(documents, words):
    rng = random.Random(4)
    every = [chr(c) for c in (*range(0x3000), *range(0xE000, 0x12000), *range(0x1D000, 0x32400))]
    texts = ODD + ["".join(rng.choices(every, k=30)) for _ in range(300)] + [words(200)]
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(texts), path), path)
    for row in docs.collect():
        assert row.ids == theirs.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_texts(documents(texts).limit(0), path).count() == 0


def test_pieces_are_whole_and_do_not_overlap(documents, words):
    texts = ODD + [words(n) for n in (5, 40, 40, 90, 300, 1500)]
    path = tokenizer_file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    pieces = packing.pack(packing.token_pieces(documents(texts), path, capacity=256), capacity=256)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)])[:-1].tolist()
        assert all(r.length == 256 for r in mine[1:])
    taken = {}
    for r in rows:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for spans in taken.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 256 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    total = sum(r.length for r in rows)
    assert len(taken) <= -(-total // 256) + 1
    assert packing.pack(packing.token_pieces(documents([]), path)).count() == 0


def test_bins_reach_known_optima():
    size = lambda counts, room: sum(times for times, _ in packing.complete_bins(counts, room))
    assert size({700: 10**9, 650: 10**9}, 2048) == 750_000_000
    assert size({6: 2, 5: 2, 4: 2, 3: 2, 2: 2}, 10) == 4
    assert size({10: 1_000_003}, 2048) == 4902
    assert packing.complete_bins({}, 2048) == []
    # Each sequence is full only if the second length is taken once, though it fits twice.
    assert size({848: 1200, 480: 1200, 360: 2400}, 2048) == 1200
    # The first packing takes seven sequences and more steps than the search for a better one may take.
    assert sum(times for times, _ in packing.complete_bins({2: 2, 5: 4, 3: 4, 8: 4}, 12, steps=4)) == 6
    # The first packing is complete even if the search may take no further step.
    plan = packing.complete_bins(dict.fromkeys(range(1, 2049), 3), 2048, steps=1)
    assert sum(times * sum(length * often for length, often in filling) for times, filling in plan) == 3 * 2048 * 2049 // 2
    assert os.environ["TOKENIZER_DIR"]
