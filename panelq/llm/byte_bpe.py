"""Byte-level BPE encoding by replaying the merges over a whole vocabulary of words.

A text is split into words by the tokenizer's pattern. Instead of merging word by word, the distinct words
of a block of documents are laid out in one array, and an inverted index leads from each pair of
neighbouring tokens to the places where it stands. The merges are then applied in rank order, each at all
its places at once, and only the pairs beside a merged place are looked up anew. Words never depend on each
other, so blocks need no exchange: Spark deals out the documents and each task replays its own blocks.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(1) << 40

# The letters and numbers up to U+024F. For texts of these characters (and none of the four separators from U+001C,
# which count as space to `re` alone), `re` splits as the pattern does, in half the time.
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
beyond_latin = re.compile("[^\x00-\x1b\x20-\u024f]").search


class Ranks:
    """The tokens of a rank file and every pair of tokens that joins to another token."""

    def __init__(self, lines: bytes):
        rank = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines.splitlines())}
        self.tokens = [b""] * (max(rank.values()) + 1)
        for token, number in rank.items():
            self.tokens[number] = token
        self.byte = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (rank[token[:cut]] << 32 | rank[token[cut:]], number)
            for token, number in rank.items()
            for cut in range(1, len(token))
            if token[:cut] in rank and token[cut:] in rank
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pair, self.joined = np.append(table[:, 0], NO_PAIR << 20), np.append(table[:, 1], NO_PAIR)
        # Merges after which a pair of lower rank can appear: they are applied one place at a time.
        sides = np.concatenate((table[:, 0] >> 32, table[:, 0] & 0xFFFFFFFF))
        self.early = set(sides[np.tile(table[:, 1], 2) < sides].tolist())

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, NO_PAIR if it makes none."""
        key = left << 32 | right
        at = np.searchsorted(self.pair, key)
        return np.where(self.pair[at] == key, self.joined[at], NO_PAIR)


def replay(ranks: Ranks, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after the other, and the number of tokens of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    token = ranks.byte[np.frombuffer(b"".join(words), np.uint8)]
    n = len(token)
    if not n:
        return token, sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    pair = np.full(n + 1, NO_PAIR)  # what each place makes with its right neighbour; the last entry is a stop
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pair[inside] = ranks.join(token[inside], token[inside + 1])
    ends = np.append(np.cumsum(sizes), n)

    index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
    waiting: list[int] = []

    def enter(places: np.ndarray) -> None:
        made = pair[places]
        places, made = places[made != NO_PAIR], made[made != NO_PAIR]
        order = np.argsort(made, kind="stable")
        made, places = made[order], places[order]
        cuts = np.flatnonzero(made[1:] != made[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(made)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                number = int(made[a])
                if number not in index:
                    heapq.heappush(waiting, number)
                index[number].append(places[a:b])

    alive = np.ones(n, bool)
    enter(inside)
    while waiting:
        number = heapq.heappop(waiting)
        found = index.pop(number)
        places = np.sort(np.concatenate(found))
        places = places[(pair[places] == number) & alive[places] & np.append(True, places[1:] != places[:-1])]
        if not len(places):
            continue
        if number in ranks.early:
            first = np.append(True, owner[places[1:]] != owner[places[:-1]])
            if not first.all():
                heapq.heappush(waiting, number)
                index[number].append(places[~first])
            places = places[first]
        elif len(places) > 1 and (touching := after[places[:-1]] == places[1:]).any():
            # In a chain of overlapping places, every second one merges.
            start = np.append(True, ~touching)
            chain = np.maximum.accumulate(np.where(start, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - chain) % 2 == 0]
        gone = after[places]
        token[places] = number
        alive[gone] = False
        pair[gone] = NO_PAIR
        right = after[gone]
        after[places] = right
        inner = right < ends[owner[places]]
        pair[places] = NO_PAIR
        before[right[inner]] = places[inner]
        pair[places[inner]] = ranks.join(token[places[inner]], token[right[inner]])
        left = before[places]
        has_left = (left >= 0) & (owner[left] == owner[places])
        left = left[has_left]
        pair[left] = ranks.join(token[left], token[after[left]])
        enter(np.concatenate((places[inner], left)))
    return token[alive], np.bincount(owner[alive], minlength=len(words))


@lru_cache(maxsize=2)
def word_splitter(pattern: str = SPLIT_PATTERN):
    """A function that splits a text as tiktoken does with `pattern`.

    The two regular-expression engines know different Unicode versions, so characters that they class
    differently are put into the pattern by name; it is slower and only used for texts that hold any.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    classes = {}
    for name in (r"\p{L}", r"\p{N}"):
        theirs = tiktoken.Encoding("one", pat_str=f"{name}+", mergeable_ranks=single, special_tokens={})
        theirs = set(bytes(theirs.encode_ordinary(every)).decode())
        ours = set("".join(regex.findall(name, every)))
        classes[name] = (theirs - ours, ours - theirs)
    odd = "".join(sorted(set().union(*(group for pair in classes.values() for group in pair))))
    plain = regex.compile(pattern)
    latin = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^\\s{LATIN_LETTERS}{LATIN_NUMBERS}]")
    latin = re.compile(latin.replace(r"\p{L}", f"[{LATIN_LETTERS}]").replace(r"\p{N}", f"[{LATIN_NUMBERS}]"))

    def spans(characters: set[str]) -> str:
        points, parts = sorted(map(ord, characters)), []
        for p in points:
            if parts and parts[-1][1] == p - 1:
                parts[-1][1] = p
            else:
                parts.append([p, p])
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in parts)

    exact = pattern
    letters, numbers = (
        f"[[{name}{spans(more)}]--[{spans(less)}]]" if less else f"[{name}{spans(more)}]"
        for name, (more, less) in classes.items()
    )
    exact = exact.replace(r"[^\s\p{L}\p{N}]", f"[^\\s{letters}{numbers}]")
    exact = exact.replace(r"\p{L}+", f"{letters}+").replace(r"\p{N}+", f"{numbers}+") if letters else exact
    careful = regex.compile(exact, regex.V1)
    has_odd = regex.compile(f"[{spans(set(odd))}]").search if odd else lambda text: False

    def split(text: str) -> list[str]:
        return (latin if not beyond_latin(text) else careful if has_odd(text) else plain).findall(text)

    return split


class Vocabulary:
    """Words met so far with their token ids, so that later blocks only replay merges over new words."""

    def __init__(self, ranks: Ranks, most: int = 400_000):
        self.ranks, self.most = ranks, most
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.tokens, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts of a block, one after the other, and the number of tokens of each text."""
        if len(self.number) > self.most:
            self.forget()
        split, known = word_splitter(), len(self.number)
        found = map(split, (text or "" for text in texts))
        places = [np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)) for words in found]
        tokens, sizes = replay(self.ranks, list(map(str.encode, islice(self.number, known, None))))
        self.tokens = np.concatenate((self.tokens, tokens.astype(np.int32)))
        self.sizes = np.concatenate((self.sizes, sizes))
        starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate([np.zeros(0, np.int64), *places])
        stops = np.append(0, np.cumsum(self.sizes[words]))[np.cumsum([len(p) for p in places], dtype=np.int64)]
        return self.tokens[stretches(starts[words], self.sizes[words])], np.diff(stops, prepend=0)


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of stretches that begin at `starts`, one stretch after the other."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)


def rank_file(df: DataFrame, path: str) -> bytes:
    """The bytes of a rank file: a vocabulary of fixed size, the same for any corpus."""
    return df.sparkSession.read.format("binaryFile").load(path).first()["content"] if "://" in path else \
        open(os.fspath(path), "rb").read()


@lru_cache(maxsize=1)
def read_vocabulary(lines: bytes) -> Vocabulary:
    """The vocabulary of a worker process; it outlives single tasks."""
    return Vocabulary(Ranks(lines))


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", block: int = 5000) -> DataFrame:
    """Add `ids` (array of token ids) of every whole text; a null text is encoded as an empty one.

    At most `block` documents share one replay. All columns and rows stay, but an existing `ids` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file(docs, ranks_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary, parts = read_vocabulary(shared.value), [pa.array([], pa.list_(pa.int32()))]
        for at in range(0, len(texts), block):
            found, sizes = vocabulary.encode(texts.slice(at, block).to_pylist())
            parts.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), found))
        return pa.concat_arrays(parts)

    return docs.withColumn("ids", encode(F.col(text_column)))


def decode_ids(docs: DataFrame, ranks_path: str, ids_column: str = "ids", block: int = 500) -> DataFrame:
    """Add `decoded` (binary): the bytes that a column of token ids stands for; null ids give empty bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file(docs, ranks_path))

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = read_vocabulary(shared.value).ranks.tokens
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        decoded = []
        for at in range(0, len(lists), block):
            part = lists.slice(at, block)
            ids = part.flatten().to_numpy(zero_copy_only=False)
            text = data[stretches(starts[ids], sizes[ids])].tobytes()
            ends = np.append(0, np.cumsum(sizes[ids]))
            stops = ends[np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))].tolist()
            decoded += [text[a:b] for a, b in zip([0, *stops], stops)]
        return pa.array(decoded, pa.binary())

    return docs.withColumn("decoded", decode(F.col(ids_column)))
