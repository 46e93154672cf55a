"""Byte-level byte-pair encoding of texts, and decoding back to bytes.

The vocabulary is a file of ranks: base64 of a token's bytes and its number on
each line. The tokenizers library encodes; it works on characters, so a table
maps each of the 256 bytes to a printable character. A text is cut before single
spaces between two words, where no token can cross, and every distinct piece of a
batch is encoded once. Decoding joins the bytes of the tokens, so that a character
split over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import functools
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: Bytes of text that one task encodes at a time; a longer text is a batch of its own.
BATCH_BYTES = 2 << 20
#: Pieces that the library encodes at a time.
PIECES = 20_000
#: Pieces of text whose tokens a worker remembers; it then forgets them all and starts again.
MEMORY = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if it is one, else the next free one."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that ``token`` is built from when encoded; None if it never is."""
    parts, joined = [token[i : i + 1] for i in range(len(token))], None
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            return None
        joined = parts[i], parts[i + 1]
        parts[i : i + 2] = [b"".join(joined)]
    return joined


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by number, and the encoder as the text that the library restores it from."""

    tokens: tuple[bytes | None, ...] = field(repr=False)
    encoder: str = field(repr=False)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file. It is read once, here, and travels with the job."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    characters = byte_characters()
    spelt = {token: "".join(characters[b] for b in token) for token in ranks}
    parts = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    encoder = Tokenizer(
        models.BPE(
            vocab={spelt[token]: rank for token, rank in ranks.items()},
            merges=[(spelt[a], spelt[b]) for a, b in filter(None, parts)],
            ignore_merges=True,
        )
    )
    encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(tuple(tokens), encoder.to_str())


def _inside_words() -> np.ndarray:
    """Which bytes surely belong to no white space, in any position of a character."""
    plain = np.ones(256, bool)
    plain[:0x21] = plain[0x7F] = False
    # Last bytes of U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000,
    # and their first bytes.
    plain[[0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]] = False
    plain[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    return plain


_PLAIN = _inside_words()


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array and where each value starts, with the end of the last."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Encoder:
    """Encodes batches of texts and remembers the tokens of the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.library = Tokenizer.from_str(vocabulary.encoder)
        self.lengths = np.array([len(token or b"") for token in vocabulary.tokens], np.int64)
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ends, self.tokens = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def learn(self, new: list[bytes]) -> None:
        """Encode new pieces. Those that begin with a word's space are encoded in one text, as no token crosses it."""
        apart = [piece for piece in new if not (len(piece) > 1 and piece[0] == 0x20 and _PLAIN[piece[1]] and _PLAIN[piece[-1]])]
        alone = set(apart)
        joined = [piece for piece in new if piece not in alone]
        texts = [piece.decode("utf-8", "replace") for piece in (*apart, b"".join(joined))]
        found = [np.array(e.ids, np.int32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        # In the joined text, a piece's last token ends where the piece does.
        ends = np.searchsorted(np.cumsum(self.lengths[found[-1]]), np.cumsum([len(piece) for piece in joined])) + 1
        before = sum(map(len, found[:-1]))
        ends = np.concatenate((np.cumsum([len(ids) for ids in found[:-1]]), before + ends)).astype(np.int64)
        self.places.update(zip((*apart, *joined), range(len(self.places), len(self.places) + len(new))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + ends))
        self.tokens = np.concatenate((self.tokens, *found))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token numbers of each of the binary ``texts``."""
        data, offsets = _bytes_of(texts)
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
        begins = np.zeros(len(data) + 1, bool)
        begins[1 : len(data) - 1] = (data[1:-1] == 0x20) & _PLAIN[data[:-2]] & _PLAIN[data[2:]]
        begins[offsets] = True
        bounds = np.flatnonzero(begins).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.places) > MEMORY:
            self.forget()
        new = [piece for piece in distinct if piece not in self.places]
        for at in range(0, len(new), PIECES):
            self.learn(new[at : at + PIECES])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        first, sizes = self.ends[place], np.diff(self.ends)[place]
        ends = np.cumsum(sizes)
        tokens = self.tokens[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
        at = np.concatenate(([0], ends))[np.searchsorted(bounds, offsets)]
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens))


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """Built once per Python worker."""
    return Encoder(vocabulary)


def _batches(rows: pa.Array, offsets: np.ndarray, most: int) -> list[pa.Array]:
    """``rows`` in runs of about ``most`` parts, which ``offsets`` count."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // most, prepend=-1))
    return [rows.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(rows)])]


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    encoder, texts = _encoder(vocabulary), texts.cast(pa.binary())
    found = [encoder.encode(batch) for batch in _batches(texts, _bytes_of(texts)[1], BATCH_BYTES)]
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token numbers of ``text``; none for an empty or null text.

    No text is special: a marker such as an end-of-text sign is encoded as written.
    """

    @F.arrow_udf("array<int>")
    def numbers(texts: pa.Array) -> pa.Array:
        return _encoded(texts, vocabulary)

    return numbers(F.coalesce(text, F.lit("")).cast("binary"))


def _no_null(ids: Column) -> Column:
    return F.coalesce(ids, F.array().cast("array<int>"))


def _token_bytes(ids: pa.Array, tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The bytes of every token in ``ids``, where each row's tokens start, and which rows are known throughout."""
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    flat = ids.flatten()
    numbers = flat.fill_null(-1).to_numpy()
    there = (numbers >= 0) & (numbers < len(tokens))
    found = tokens.take(pa.array(np.where(there, numbers, 0), mask=~there)) if len(tokens) else pa.nulls(len(flat), pa.binary())
    unknown = np.concatenate(([0], np.cumsum(found.is_null().to_numpy(zero_copy_only=False))))
    return found.fill_null(b""), offsets, np.diff(unknown[offsets]) == 0


def _decoded(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens, out = pa.array(vocabulary.tokens, pa.binary()), [pa.array([], pa.binary())]
    for batch in _batches(ids, ids.offsets.to_numpy(), BATCH_BYTES // 4):
        found, offsets, known = _token_bytes(batch, tokens)
        data, starts = _bytes_of(found)
        at = starts[offsets].astype(np.int32)
        rows = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(at), pa.py_buffer(data)])
        out.append(pc.if_else(pa.array(known), rows, None))
    return pa.concat_arrays(out)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that ``ids`` stand for.

    Null for null ``ids`` and where a number is null or not in the vocabulary.
    """

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        return _decoded(ids, vocabulary)

    return F.when(ids.isNotNull(), joined(_no_null(ids)))


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """``ids`` as ``encode`` gives them and ``decoded`` as ``decode`` then does, in one Python worker."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _decoded(ids, vocabulary)], ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")).cast("binary"))


def token_starts(ids: Column, vocabulary: Vocabulary) -> Column:
    """The character of the text, from 0, at which each token begins.

    Tokens that begin within a character split over several tokens get that character.
    """

    @F.arrow_udf("array<int>")
    def characters(ids: pa.Array) -> pa.Array:
        found, offsets, known = _token_bytes(ids, pa.array(vocabulary.tokens, pa.binary()))
        data, starts = _bytes_of(found)
        begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        before = np.repeat(begun[starts[offsets[:-1]]], np.diff(offsets))
        at = begun[np.minimum(starts[:-1] + 1, len(data))] - 1 - before
        rows = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(at, pa.int32()))
        return pc.if_else(pa.array(known), rows, None)

    return F.when(ids.isNotNull(), characters(_no_null(ids)))
