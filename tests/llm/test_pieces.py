"""Test encoding against the SentencePiece library. The small models used here are synthetic."""

import os
import random
from itertools import cycle, islice, product
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from forecourt.llm import jobs
from forecourt.llm.pieces import decode, encode_documents, load_model
from forecourt.llm.viterbi import MergeViterbi, Viterbi
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import documents
from tests.support import physical_plan, read_rows

PIECE_TYPES = ModelProto.SentencePiece
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces \n\ttab\r\n",
    "<s>literal</s> <0x41> <unk>",
    "梦😀ﬁＡ é\0",
    "a" * 5001,
    " " * 999 + "x",
    "internationalization" * 40,
]


@pytest.fixture(scope="module")
def model_file():
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))


def make_synthetic_model(
    model_dir, model_type, seed, byte_fallback=True, squeezes=False, rule=None
):
    """Write a model using a random half of all short strings; scores sum exactly and can tie."""
    rng, model = random.Random(seed), ModelProto()
    if rule:
        model.ParseFromString(
            SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        )
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.escape_whitespaces
    ) = True
    model.pieces.add(piece="<unk>", type=PIECE_TYPES.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=PIECE_TYPES.BYTE)
    for length in range(1, 6):
        for letters in product("ab▁", repeat=length):
            if length == 1 or rng.random() < 0.5:
                model.pieces.add(
                    piece="".join(letters), score=-rng.randrange(1, 40) / 4
                )
    (model_dir / "made_up.model").write_bytes(model.SerializeToString())
    return str(model_dir / "made_up.model")


def random_texts(seed, alphabet):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(100)]


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, small_dir, model_file
):
    processor = SentencePieceProcessor(model_file=model_file)
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    encoded_df = jobs.piece_ids(spark, small_dir)
    assert "Exchange" not in physical_plan(encoded_df)
    assert physical_plan(encoded_df).count("ArrowEvalPython") == 1
    rows = encoded_df.collect()
    assert {row.doc_id: row.ids for row in rows} == {
        i: processor.encode(t) for i, t in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_texts_round_trip(spark, model_file):
    model = load_model(spark, model_file)
    texts = [*EDGE_CASE_TEXTS, "▁ marks▁", None]
    encoded_df = encode_documents(documents(spark, texts), model)
    rows = sorted(encoded_df.withColumn("decoded", decode(col("ids"), model)).collect())
    expected = SentencePieceProcessor(model_file=model_file).encode(EDGE_CASE_TEXTS)
    assert [row.ids for row in rows[:-2]] == expected and rows[-1].ids == []
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip for row in rows)


def test_decode_handles_special_null_and_invalid_ids(spark, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    hello_ids = processor.encode("hello")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [
        [1, *hello_ids, 2],
        [],
        None,
        [invalid_byte_id],
        [0],
        [None],
        [10**6],
        [-1],
    ]
    ids_df = create_small_df(spark, enumerate(id_lists), "number int, ids array<int>")
    rows = ids_df.select(
        "number", decode(col("ids"), load_model(spark, model_file))
    ).collect()
    assert [text for _, text in sorted(rows)] == [
        "hello",
        "",
        "",
        "\ufffd",
        *[" ⁇ "] * 4,
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(10))
def test_viterbi_segmentation_matches_sentencepiece(spark, tmp_path, kind, seed):
    model_path = make_synthetic_model(tmp_path, kind, seed)
    model = load_model(spark, model_path)
    processor = SentencePieceProcessor(model_file=model_path)
    encoder = (MergeViterbi if model.merges_by_rank else Viterbi)(
        model.pieces, model.byte_ids, 0
    )
    for text in filter(
        None, [*random_texts(seed, "aaaabbbb  é"), "a" * 301, "ab" * 150]
    ):
        assert list(encoder.encode(f" {text}")) == processor.encode(text)


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_encodes_with_normalisation_and_no_byte_fallback(spark, tmp_path, kind):
    model_path = make_synthetic_model(
        tmp_path, kind, 0, byte_fallback=False, squeezes=True, rule="nmt_nfkc"
    )
    texts = [*random_texts(1, "aabb  \tａéz"), "ab ba"]
    rows = sorted(
        encode_documents(
            documents(spark, texts), load_model(spark, model_path)
        ).collect()
    )
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_file=model_path
    ).encode(texts)
    assert rows[-1].round_trip and not rows[0].round_trip


@pytest.mark.parametrize("search", [Viterbi, MergeViterbi])
def test_emits_ids_incrementally_from_unbounded_stream(spark, model_file, search):
    model = load_model(spark, model_file)
    consumed = []
    stream = (consumed.append(letter) or letter for letter in cycle("thequickbrownfox"))
    ids = list(islice(search(model.pieces, model.byte_ids, 0).encode(stream), 3000))
    decoded = b"".join(model.surfaces[piece_id] for piece_id in ids).decode()
    assert "".join(consumed).startswith(decoded) and len(consumed) - len(decoded) <= 48


def test_rejects_unsupported_model_types(spark, tmp_path):
    with pytest.raises(ValueError, match="not a unigram or byte-pair"):
        load_model(spark, make_synthetic_model(tmp_path, TrainerSpec.WORD, 0))
