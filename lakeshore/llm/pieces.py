"""SentencePiece encoding and decoding with the tokenizers library.

The model file is parsed here and rebuilt as a tokenizers model: normaliser, metaspace marker,
scores or merges, and byte fallback.  Texts fall apart into units that no piece crosses, mostly
words, so each task encodes a unit once and puts texts together from the results.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, normalizers

from lakeshore.llm.arrays import text_slices

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Encoded units that a task keeps; beyond it starts anew.
KEPT_UNITS = 100_000
GROUP_UNITS = 200
# Texts that are encoded and given back at once.
GROUP_TEXTS = 250
GROUP_BYTES = 1 << 20


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; fixed-size values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file holds of use here."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    kind: int = UNIGRAM
    unknown: int = 0
    byte_fallback: bool = False
    character_map: bytes = b""
    prefix: bool = True
    squeeze: bool = True


def parse_model(data: bytes) -> PieceModel:
    """Read a serialised model: field 1 is a piece, 2 the trainer's and 3 the normaliser's settings."""
    model = PieceModel()
    for number, value in message_fields(data):
        if number == 1:
            piece = dict(message_fields(value))
            model.pieces.append(piece[1].decode())
            model.scores.append(struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0])
            model.kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            trainer = dict(message_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(message_fields(value))
            model.character_map = rules.get(2, b"")
            model.prefix, model.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    model.unknown = model.kinds.index(UNKNOWN)
    return model


def build_tokenizer(model: PieceModel, whole: bool = True) -> Tokenizer:
    """A tokenizers model with the same results.  Without ``whole`` it takes units of a text that
    is already normalised, and marks no start."""
    if model.kind == UNIGRAM:
        core = models.Unigram(list(zip(model.pieces, model.scores)), model.unknown, model.byte_fallback)
    elif model.kind == BPE:
        ids = {piece: number for number, piece in enumerate(model.pieces)}
        usable = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds) if k in (NORMAL, USER_DEFINED)}
        merges = sorted((-score, ids[piece[:k]], ids[piece[k:]]) for piece, score in usable.items()
                        for k in range(1, len(piece)) if piece[:k] in usable and piece[k:] in usable)
        core = models.BPE(ids, [(model.pieces[a], model.pieces[b]) for _, a, b in merges],
                          unk_token=model.pieces[model.unknown], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map and whole else []
    if whole and model.squeeze:
        steps += [normalizers.Strip(), normalizers.Replace("  ", " ")]
    steps += [normalizers.Prepend(MARK)] if whole and model.prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    strip = [decoders.Strip(" ", 1, 0)] if whole and model.prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class TextEncoder:
    """Encodes and decodes whole texts, for any model."""

    def __init__(self, model: PieceModel):
        self.tokenizer = build_tokenizer(model)

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The ids of runs of rows, and whether decoding them gives the text back."""
        for at in range(0, len(texts), 256):
            part = pc.fill_null(texts.slice(at, 256), "").to_pylist()
            ids = [found.ids for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            yield pa.array(ids, pa.list_(pa.int32())), np.array([x == y for x, y in zip(part, back)])


class UnitEncoder:
    """As TextEncoder, by units that no piece crosses: a text is cut between two characters where
    no piece has the one after the other.  For models that change no characters; ``fits`` tells.
    """

    def __init__(self, model: PieceModel):
        self.tokenizer = build_tokenizer(model, whole=False)
        self.tokenizer.normalizer = None  # units come with their markers
        self.prefix = " " if model.prefix else ""
        self.line = model.pieces.index("<0x0A>")
        self.bytes = pa.array([bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARK, " ").encode()
                               for piece, kind in zip(model.pieces, model.kinds)], pa.binary())
        inner = "\0".join(p for p, k in zip(model.pieces, model.kinds) if k in (NORMAL, USER_DEFINED))
        inner = np.frombuffer(inner.replace(MARK, " ").encode(), np.uint8)
        self.cut = np.ones((256, 256), bool)
        self.cut[inner[:-1], inner[1:]] = False
        self.cut[:, 128:192] = False  # never within a character
        self.cut = self.cut.reshape(-1)
        self._restart()

    @staticmethod
    def fits(model: PieceModel) -> bool:
        return model.byte_fallback and not (model.character_map or model.squeeze or any("\n" in p for p in model.pieces))

    def _restart(self) -> None:
        self.places = {"\n": 0}
        self.ids, self.same = pa.array([[self.line]], pa.list_(pa.int32())), np.ones(1, bool)

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        filled = pc.fill_null(texts, "")
        plain = pc.invert(pc.match_substring(filled, MARK)).to_numpy(zero_copy_only=False)  # the marker reads back as a space
        marked = pc.replace_substring(filled, MARK, " ")
        marked = pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise(self.prefix, marked, ""))
        for row, data, offsets in text_slices(marked, GROUP_BYTES):
            starts = np.zeros(len(data) + 1, bool)
            starts[1:-1] = self.cut[(data[:-1].astype(np.uint16) << 8) | data[1:]]
            starts[offsets] = True
            starts = np.flatnonzero(starts)
            buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
            units = pa.Array.from_buffers(pa.string(), len(starts) - 1, buffers).dictionary_encode()
            place = self._known(units.dictionary.to_pylist())[units.indices.to_numpy()]
            tokens = self.ids.take(pa.array(place))
            first = np.searchsorted(starts, offsets)
            odd = np.append(0, np.cumsum(~self.same[place]))[first]
            yield (pa.ListArray.from_arrays(pa.array(tokens.offsets.to_numpy()[first]), tokens.values),
                   (np.diff(odd) == 0) & plain[row:row + len(offsets) - 1])

    def _known(self, units: list[str]) -> np.ndarray:
        """The places of ``units`` among the encoded ones; encodes new ones."""
        if len(self.places) > KEPT_UNITS:
            self._restart()
        new = [unit for unit in units if unit not in self.places]
        if new:
            # Many units go into one text, with line feeds between them.
            groups = ["\n".join(new[at:at + GROUP_UNITS]) + "\n" for at in range(0, len(new), GROUP_UNITS)]
            marked = [group.replace(" ", MARK) for group in groups]
            ids = np.concatenate([x.ids for x in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]).astype(np.int32)
            ends = np.flatnonzero(ids == self.line)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends - np.arange(len(ends))).astype(np.int32)), pa.array(np.delete(ids, ends)))
            back = self.bytes.take(pa.array(ids)).buffers()[2].to_pybytes().split(b"\n")
            self.same = np.append(self.same, [unit.encode() == found for unit, found in zip(new, back)])
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = pa.concat_arrays([self.ids, lists])
        return np.array([self.places[unit] for unit in units], np.int64)


def encode_pieces(data: bytes) -> Callable[[Column | str], Column]:
    """A column function for the model file ``data``: text to tokens (ids) and round_trip.

    ``round_trip`` tells whether the decoded ids are the text.  A null text counts as empty and
    has no tokens.
    """
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = parse_model(data)
        encoder = (UnitEncoder if UnitEncoder.fits(model) else TextEncoder)(model)
        for text in texts:
            for at in range(0, len(text), GROUP_TEXTS):
                for tokens, same in encoder.encode(text.slice(at, GROUP_TEXTS)):
                    yield pa.StructArray.from_arrays([tokens, pa.array(same)], ["tokens", "round_trip"])
        # The process goes on with other tasks, and Arrow would keep what this one has freed.
        del encoder
        pa.default_memory_pool().release_unused()
    return F.arrow_udf(encode, "struct<tokens array<int>, round_trip boolean>")


def decode_pieces(data: bytes) -> Callable[[Column | str], Column]:
    """A column function for the model file ``data``: ids back to text.  Null gives null."""
    def decode(tokens: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = build_tokenizer(parse_model(data))
        for ids in tokens:
            texts = tokenizer.decode_batch([x or [] for x in ids.to_pylist()], skip_special_tokens=False)
            yield pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)
    return F.arrow_udf(decode, "string")
