"""Encode text to SentencePiece token ids and decode ids back to text.

If no piece spans two adjacent characters, all Viterbi paths converge between them. Each task splits
its texts into segments at those boundaries and runs the search once per distinct segment. No
shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from forecourt.functions.arrays import retain_freed_memory
from forecourt.llm.runs import flatten_bytes, split_bytes, lengths_to_offsets
from forecourt.llm.texts import chunk_slices, code_points, sanitize_text
from forecourt.llm.viterbi import MergeViterbi, Viterbi
from forecourt.sources.storage import read_bytes

# SentencePiece's marker for a space inside a piece.
_SPACE_MARK = "▁"
_PAIR_SLOTS = 1 << 20
_CHUNK_BYTES = 2 << 20
_MAX_CACHED_SEGMENTS = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. ``surfaces`` holds the bytes of each id."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    merges_by_rank: bool
    leading_space: bool
    squeezes_spaces: bool
    normalizer: bytes | None


def load_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a unigram or byte-pair ``.model`` file from any file system that Spark can read."""
    proto = ModelProto.FromString(read_bytes(spark, path))
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
        or any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in proto.pieces
        )
    ):
        raise ValueError(f"{path} is not a unigram or byte-pair model of plain pieces")

    pieces = {}
    surfaces = [b""] * len(proto.pieces)
    byte_ids = {}
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            text = entry.piece.replace(_SPACE_MARK, " ")
            pieces[text], surfaces[token_id] = (token_id, entry.score), text.encode()
        elif entry.type == piece_types.BYTE:
            value = int(entry.piece.strip("<>"), 16)
            byte_ids[value], surfaces[token_id] = token_id, bytes([value])
    surfaces[trainer_spec.unk_id] = trainer_spec.unk_surface.encode()
    # Use the library only for character mapping. This module handles spaces for all models alike.
    character_map = NormalizerSpec(
        precompiled_charsmap=normalizer_spec.precompiled_charsmap,
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    normalizer = ModelProto(normalizer_spec=character_map).SerializeToString()
    return PieceModel(
        pieces,
        surfaces,
        [byte_ids[value] for value in sorted(byte_ids)],
        trainer_spec.unk_id,
        merges_by_rank=trainer_spec.model_type == TrainerSpec.BPE,
        leading_space=normalizer_spec.add_dummy_prefix,
        squeezes_spaces=normalizer_spec.remove_extra_whitespaces,
        normalizer=normalizer if normalizer_spec.precompiled_charsmap else None,
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each ``text`` in full and add ``ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text. Null or empty text has no ids.
    U+2581, which SentencePiece treats as a space, is encoded as bytes so that a model with byte
    fallback and no normalisation is lossless. Existing columns with these three names are
    overwritten; all other columns are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        retain_freed_memory()
        local_model = PieceModel(**broadcast_model.value)
        encoder = _Encoder(local_model)
        decoder = _Decoder(local_model)
        for texts in batches:
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                ids = encoder.encode(texts[chunk])
                round_trip = pc.equal(decoder.decode(ids), texts[chunk])
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    result = encode(sanitize_text(col("text")))
    return docs.withColumns(
        {
            "ids": result["ids"],
            "n_tokens": size(result["ids"]),
            "round_trip": result["round_trip"],
        }
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids are skipped, null or out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    decoder = _Decoder(model)

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return decode_batch(coalesce(ids, array()))


class _Encoder:
    """Per-task Viterbi encoder with a bounded cache of encoded segments."""

    def __init__(self, model: PieceModel):
        search = MergeViterbi if model.merges_by_rank else Viterbi
        self._model = model
        self._search = search(model.pieces, model.byte_ids, model.unknown_id)
        proto = model.normalizer
        self._normalizer = SentencePieceNormalizer(model_proto=proto) if proto else None
        pairs = {pair for text in model.pieces for pair in pairwise(map(ord, text))}
        self._spanned = np.zeros(_PAIR_SLOTS, bool)
        self._spanned[
            _pair_slots(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)
        ] = True
        self._stretches = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = self._cut(self._normalize(texts.cast(pa.string())))
        dict_encoded = segments.dictionary_encode()
        id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()[text_offsets]
        if not self._model.byte_ids:
            ids, offsets = _collapse_unknown_runs(ids, offsets, self._model.unknown_id)
        return pa.ListArray.from_arrays(offsets, ids)

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), "  +", " ")
        if self._model.leading_space:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return texts

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments and return them with each text's segment offset.

        A hash collision only causes a split to be skipped.
        """
        (content, _), (codepoints, offsets) = flatten_bytes(texts), code_points(texts)
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[_pair_slots(codepoints[:-1], codepoints[1:])]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        character_starts = np.flatnonzero(np.append(content & 0xC0 != 0x80, True))
        segments = split_bytes(content, character_starts[boundaries]).view(pa.string())
        return segments, np.searchsorted(boundaries, offsets)

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        positions = (
            pc.index_in(self._stretches, unique_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = unique_segments.filter(cache_indices < 0)
        new_ids = [
            list(self._search.encode(seg))
            for seg in misses.to_numpy(zero_copy_only=False)
        ]
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        # Common segments appear early, so a full cache needs no eviction.
        if len(ids) <= _MAX_CACHED_SEGMENTS and ids.nbytes <= 64 * _MAX_CACHED_SEGMENTS:
            self._stretches, self._ids = (
                pa.concat_arrays([self._stretches, misses]),
                ids,
            )
        return ids.take(cache_indices)


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces)
        self._unknown_id = model.unknown_id
        self._sizes = pc.binary_length(self._surfaces).to_numpy()
        # The leading space added during encoding is stripped from each text's first piece.
        self._leading = np.zeros(len(model.surfaces), bool)
        prefixed_ids = [
            token_id for text, (token_id, _) in model.pieces.items() if text[0] == " "
        ]
        self._leading[prefixed_ids] = model.leading_space

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._sizes)), ids, self._unknown_id)
        bounds = lengths_to_offsets(self._sizes[ids])
        offsets = bounds[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        nonempty = np.diff(offsets) > 0
        starts = offsets[:-1].copy()
        starts[nonempty] += self._leading[
            ids[np.searchsorted(bounds, starts[nonempty], "right") - 1]
        ]
        content, _ = flatten_bytes(self._surfaces.take(ids))
        texts = (
            str(content[a:b], "utf-8", "replace") for a, b in zip(starts, offsets[1:])
        )
        return pa.array(texts, pa.string())


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(1021) + right) & np.uint32(_PAIR_SLOTS - 1)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unk_id: int
) -> tuple[np.ndarray, ...]:
    """Collapse consecutive unknown ids within each text into a single id."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unk_id) | (ids[:-1] != unk_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets].astype(np.int32)
