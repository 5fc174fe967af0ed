"""BPE encoding that encodes what documents share only once.

A rolling hash over the bytes cuts every text into chunks at places that depend on nearby text alone, so a passage
that stands in many documents is cut alike in all of them. Chunks that occur more than once in the corpus are
collected, encoded once each and handed back to their documents. A chunk may begin and end inside a word, so its
ids are only taken from its first to its last blank; what lies around a join is encoded anew up to the next
blank on either side, where both encodings agree, or across whole chunks that have none.

This needs a tokenizer that drops white space and never looks across it, which is checked when it is loaded.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelq.llm.byte_bpe import rank_file, stretches
from panelq.llm.storage import fresh, own_columns, stored

CHUNK = 512  # bytes that a chunk has on average
LEAST = 64  # bytes that a chunk has at least, but for the last of a text
WINDOW = 32  # bytes that decide whether a chunk ends
GEAR = np.frombuffer(b"".join(blake2b(bytes([b]), digest_size=4).digest() for b in range(256)), np.uint32).copy()
GEAR[0] = 0  # zeros between texts leave no trace in the hash

first_blank = re.compile(rb"[\t-\r ]").search
words_apart = re.compile(r"[^\t-\r ]+").findall
has_separator = re.compile("[\x1c-\x1f]").search  # blanks to `str.split`, but not to tokenizers


def chunk_ends(texts: list[bytes], block: int = 200) -> list[list[int]]:
    """The places where the chunks of each text end; a text without bytes has none."""
    if len(texts) > block:
        return [ends for at in range(0, len(texts), block) for ends in chunk_ends(texts[at:at + block])]
    gap = bytes(WINDOW)
    data = np.frombuffer(gap.join([*texts, b""]), np.uint8)
    rolling = GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        rolling[shift:] += rolling[:-shift] << np.uint32(shift)
    marks = np.flatnonzero(rolling[:-1] < (1 << 32) // CHUNK) + 1
    marks = marks[(data[marks] & 0xC0) != 0x80]  # whole characters
    starts = np.cumsum([0] + [len(t) + WINDOW for t in texts])
    cuts = np.searchsorted(marks, starts)
    found = []
    for text, start, a, b in zip(texts, starts.tolist(), cuts, cuts[1:]):
        ends, last = [], 0
        for place in (marks[a:b] - start).tolist():
            if place - last >= LEAST and place < len(text):
                ends.append(place)
                last = place
        found.append([*ends, len(text)] if text else [])
    return found


def digests(chunks: list[bytes]) -> np.ndarray:
    """128 bits for each chunk, as two whole numbers."""
    return np.frombuffer(b"".join(blake2b(c, digest_size=16).digest() for c in chunks), np.int64).reshape(-1, 2)


def chunks_of(texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """The number of chunks of each text and all chunks."""
    ends = chunk_ends(texts)
    chunks = [text[a:b] for text, stops in zip(texts, ends, strict=True) for a, b in zip([0, *stops], stops)]
    return list(map(len, ends)), chunks


def between_blanks(chunk: bytes) -> tuple[int, int] | None:
    """Places of the first and the last blank, if there are two."""
    first = first_blank(chunk)
    last = max(map(chunk.rfind, (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")))
    return (first.start(), last) if first and first.start() < last else None


class Encoder:
    """A tokenizer with the words that it has met, so that texts with the same words cost little."""

    def __init__(self, definition: str, most: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        blanks = any(re.search(r"\s", t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        if blanks or ids(" it's\n one,  two ") != ids("it's") + ids("one,") + ids("two"):
            raise ValueError("the tokenizer keeps white space, so texts cannot be encoded in chunks")
        self.names = pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())], pa.string())
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.tokens, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, one after the other, and the number of tokens of each text."""
        if len(self.number) > self.most:
            self.forget()
        known, lookup = len(self.number), self.number.__getitem__
        split = (words_apart(t) if has_separator(t) else t.split() for t in texts)
        places = [np.fromiter(map(lookup, words), np.int64, len(words)) for words in split]
        new, tokens = islice(self.number, known, None), [self.tokens]
        sizes = [self.sizes]
        while words := list(islice(new, 5_000)):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            tokens.append(np.fromiter((i for own in ids for i in own), np.int32, int(sizes[-1].sum())))
        self.tokens, self.sizes = np.concatenate(tokens), np.concatenate(sizes)
        starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate([np.zeros(0, np.int64), *places])
        stops = np.append(0, np.cumsum(self.sizes[words]))[np.cumsum([len(p) for p in places], dtype=np.int64)]
        return self.tokens[stretches(starts[words], self.sizes[words])], np.diff(stops, prepend=0)


@lru_cache(maxsize=1)
def read_encoder(definition: bytes) -> Encoder:
    """The encoder of a worker process; it outlives single tasks."""
    return Encoder(definition.decode())


def as_lists(ids: np.ndarray, sizes: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(ids), mask=None if missing is None else pa.array(missing))


def in_blocks(function: Callable[..., pa.Array], *columns: pa.Array, block: int = 1000) -> pa.Array:
    """A function of a batch applied to `block` rows at a time, so that little is held in other forms at once."""
    starts = range(0, max(len(columns[0]), 1), block)
    return pa.concat_arrays([function(*(c.slice(at, block) for c in columns)) for at in starts])


def joined_ids(encoder: Encoder, texts: list[bytes], known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts and the number of each text's ids.

    `known` lists, for each text, numbers of chunks with the ids between their blanks.
    """
    owned = np.cumsum([0, *pc.fill_null(pc.list_value_length(known), 0).to_pylist()]).tolist()
    numbers, lists = known.flatten().flatten()
    numbers, ends = numbers.to_pylist(), np.cumsum([0, *pc.list_value_length(lists).to_pylist()]).tolist()
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    parts: list[np.ndarray | int] = []  # ids, or the number of a stretch that is encoded here
    around, owners = [], []
    for owner, (text, stops) in enumerate(zip(texts, chunk_ends(texts), strict=True)):
        done = 0
        for number, at in sorted(zip(numbers[owned[owner]:owned[owner + 1]], range(owned[owner], owned[owner + 1]))):
            start = stops[number - 1] if number else 0
            first, last = between_blanks(text[start:stops[number]])
            parts += [len(around), ids[ends[at]:ends[at + 1]]]
            around.append(text[done:start + first].decode())
            owners += [owner, owner]
            done = start + last
        parts.append(len(around))
        around.append(text[done:].decode())
        owners.append(owner)
    found, sizes = encoder.encode(around)
    stops = np.cumsum(sizes)
    parts = [found[stops[p] - sizes[p]:stops[p]] if isinstance(p, int) else p for p in parts]
    per_text = np.bincount(owners, list(map(len, parts)), minlength=len(texts)).astype(np.int64)
    return np.concatenate([np.zeros(0, np.int32), *parts]), per_text


def shared_filter(shared: DataFrame, bits: int) -> np.ndarray:
    """A table of `bits` bits that is set for every shared digest, and by chance for some others."""
    place = F.col("a").bitwiseAND(F.lit(bits - 1))
    words = shared.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(a & 63 as int))")).alias("set")
    ).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    return table


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", filter_bits: int = 1 << 27,
) -> DataFrame:
    """Add `ids` (array of token ids, without those that the tokenizer would add) of every whole text.

    A null or blank text has no ids. Rows that repeat, repeated ids and very long texts are encoded like any other. All
    rows and columns stay, but an existing `ids` column is replaced; an empty table stays empty.

    Which chunks are shared is told to the tasks by a table of at most `filter_bits` bits, whatever the size of the
    corpus. It never misses a shared chunk; if it takes others for shared, they are encoded in the same way.
    Documents without a shared chunk are encoded where they lie, and only the others are shuffled.
    """
    definition = docs.sparkSession.sparkContext.broadcast(rank_file(docs, tokenizer_path))
    docs = docs.select(*own_columns(docs, without=("ids",)))
    as_bytes = lambda texts: [t or b"" for t in texts.cast(pa.binary()).to_pylist()]

    def every_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = digests(chunks_of(as_bytes(batch.column(0)))[1])
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    counted = docs.select(text_column).mapInArrow(every_digest, "a long, b long").groupBy("a", "b").count()
    marks = docs.sparkSession.sparkContext.broadcast(shared_filter(counted.filter("count > 1"), filter_bits))

    def is_shared(found: np.ndarray) -> np.ndarray:
        place = found[:, 0] & (filter_bits - 1)
        return (marks.value[place >> 6] >> (place & 63) & 1).astype(bool)

    def with_shared(texts: pa.Array) -> np.ndarray:
        sizes, chunks = chunks_of(as_bytes(texts))
        hits = np.append(0, np.cumsum(is_shared(digests(chunks))))
        return np.diff(hits[np.cumsum([0, *sizes])]) > 0

    @F.arrow_udf("boolean")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array(with_shared(texts))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = read_encoder(definition.value)
        return in_blocks(lambda part: as_lists(*encoder.encode([t or "" for t in part.to_pylist()])), texts)

    @F.arrow_udf("array<int>")
    def encode_alone(texts: pa.Array) -> pa.Array:
        """The ids of texts without a shared chunk, null for others."""

        def ids(part: pa.Array) -> pa.Array:
            shared = with_shared(part)
            found, sizes = read_encoder(definition.value).encode(["" if s else t or "" for s, t in zip(shared, part.to_pylist())])
            return as_lists(found, sizes, shared)

        return in_blocks(ids, texts)

    # Two hashes of id and text name a row; rows equal in both have the same ids.
    one, two, known = (fresh(docs, name) for name in ("row_a", "row_b", "known"))
    text = F.col(text_column)
    sharing = docs.filter(shares(text)).withColumns({one: F.xxhash64(id_column, text), two: F.xxhash64(text, id_column)})

    def shared_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Row, number and digest of every shared chunk that has two blanks, with its text between them."""
        for batch in batches:
            sizes, chunks = chunks_of(as_bytes(batch.column(2)))
            found, inner = digests(chunks), list(map(between_blanks, chunks))
            row = np.repeat(np.arange(len(sizes)), sizes)
            number = stretches(np.zeros(len(sizes), np.int64), np.array(sizes, np.int64))
            kept = np.flatnonzero(is_shared(found) & np.array([i is not None for i in inner], bool))
            texts = [chunks[i][slice(*inner[i])].decode() for i in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[kept])), batch.column(1).take(pa.array(row[kept])),
                 pa.array(number[kept].astype(np.int32)), pa.array(found[kept, 0]), pa.array(found[kept, 1]), pa.array(texts, pa.string())],
                names=["row_a", "row_b", "number", "a", "b", "text"],
            )

    places = sharing.select(one, two, text).mapInArrow(
        shared_chunks, "row_a long, row_b long, number int, a long, b long, text string"
    )
    once = places.groupBy("a", "b").agg(F.any_value("text").alias("text")).select("a", "b", encode("text").alias("ids"))
    once = stored(once, "shared-chunks")
    by_row = places.select("row_a", "row_b", "number", "a", "b").distinct().join(once, ["a", "b"]).groupBy("row_a", "row_b").agg(
        F.collect_list(F.struct("number", "ids")).alias(known)
    ).toDF(one, two, known)

    @F.arrow_udf("array<int>")
    def join_chunks(texts: pa.Array, known: pa.Array) -> pa.Array:
        encoder = read_encoder(definition.value)
        return in_blocks(lambda part, ids: as_lists(*joined_ids(encoder, as_bytes(part), ids)), texts, known)

    shuffled = sharing.join(by_row, [one, two], "left").withColumn("ids", join_chunks(text, known))
    # Said to be nondeterministic so that the filter does not encode the texts once more.
    alone = docs.withColumn("ids", encode_alone.asNondeterministic()(text)).filter("ids is not null")
    return alone.unionByName(shuffled.select(*own_columns(alone)))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """Add `decoded`, the text that the tokenizer makes of a column of ids, special tokens included; null ids give ''."""
    definition = docs.sparkSession.sparkContext.broadcast(rank_file(docs, tokenizer_path))

    def decode_block(lists: pa.Array) -> pa.Array:
        encoder = read_encoder(definition.value)
        if encoder.tokenizer.decoder is None:  # tokens with blanks between them
            tokens = encoder.names.take(lists.flatten())
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()]).astype(np.int32)
            return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")
        return pa.array([encoder.tokenizer.decode(i or [], skip_special_tokens=False) for i in lists.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return in_blocks(decode_block, lists)

    return docs.withColumn("decoded", decode(F.col(ids_column)))


def ids_digest(ids_column: str) -> Column:
    """SHA-256 of a column of ids as little-endian 32-bit numbers, in lower-case hexadecimal digits."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        values, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes(), np.cumsum(
            [0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()]
        ).tolist()
        return pa.array([sha256(values[4 * a:4 * b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())

    return digest(F.col(ids_column))
