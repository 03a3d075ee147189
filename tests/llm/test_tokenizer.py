import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tableferry.llm import jobs
from tableferry.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from tableferry.llm.piece_transducer import PieceTransducer
from tableferry.llm.tokenizer import DEFAULT_MODEL, Tokenizer
from tableferry.operators.frames import local_table
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    read_stored_rows,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces   ",
    " " * 70 + "deep",
    "line\r\n\tbreaks;\r\n\r\r",
    "<s> </s> <unk> <0x41>",
    "naïve 東京 🦜 \U0010ffff \0 a\u0301",
    "12345.678",
    "a" * 100_001,
    "internationalization" * 500,
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def make_synthetic_model(
    model_type, seed, *, prefix=1, squeeze=0, fallback=1, rules=None
):
    """Build a small serialized model from random pieces. Its BPE scores have ties and follow no training merge order."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(seed)
    texts = {*"ab▁é"} | {
        "".join(rng.choices("ab▁é", k=rng.randint(2, 5))) for _ in range(120)
    }
    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        encode_piece("<s>", 0, CONTROL),
        encode_piece("</s>", 0, CONTROL),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * fallback)
    ]
    score_levels = 8 if model_type == BPE else 2**12
    pieces += [
        encode_piece(text, -rng.randrange(1, score_levels) / 256, NORMAL)
        for text in sorted(texts)
    ]
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, fallback])
    # Protobuf merges a message field that appears twice, so the settings below combine with the built-in rules.
    builtin_rules_proto = (
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        if rules
        else b""
    )
    normalizer_spec = bytes([0x18, prefix, 0x20, squeeze, 0x28, 1])
    return (
        builtin_rules_proto
        + b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def assert_matches_sentencepiece(model_proto, texts):
    reference = SentencePieceProcessor(model_proto=model_proto)
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_edge_cases_and_random_piece_sequences_match_sentencepiece(model):
    rng = random.Random(1)
    pieces = PieceModel.parse(model).pieces
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([400, 3000, 32000])], k=6))
        for _ in range(20_000)
    ]
    assert_matches_sentencepiece(model, [*EDGE_CASE_TEXTS, "a▁b▁", *random_texts])


@pytest.mark.parametrize("model_type", [BPE, UNIGRAM])
@pytest.mark.parametrize(
    ("seed", "prefix", "squeeze"), [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, 0, 1)]
)
def test_synthetic_models_match_sentencepiece(model_type, seed, prefix, squeeze):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabb  éé😀", k=rng.randrange(30))) for _ in range(3000)
    ]
    assert_matches_sentencepiece(
        make_synthetic_model(model_type, seed, prefix=prefix, squeeze=squeeze), texts
    )


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    ("model_type", "prefix", "squeeze"), [(BPE, 1, 0), (BPE, 0, 1), (UNIGRAM, 1, 1)]
)
def test_models_with_normalization_rules_match_sentencepiece(
    rules, model_type, prefix, squeeze
):
    rng = random.Random(5)
    # Non-ASCII spaces, combining accents, and decomposed Hangul and half-width kana syllables.
    code_points = [
        0xA0,
        0x200B,
        0x301,
        0x302,
        0x323,
        0x1100,
        0x1161,
        0x11A8,
        0xFF76,
        0xFF9E,
    ]
    alphabet = [*"aAbBeE  \t\0\x01¨▁ａﬁ㍿😀", *map(chr, code_points)]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    characters = [
        chr(code_point) for code_point in (*range(0x3400), *range(0xF900, 0x10000))
    ]
    model_proto = make_synthetic_model(
        model_type, 5, prefix=prefix, squeeze=squeeze, rules=rules
    )
    assert_matches_sentencepiece(
        model_proto, [*texts, *characters, "e\N{COMBINING ACUTE ACCENT}" * 200]
    )
    assert_matches_sentencepiece(model_proto, [""])


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(make_synthetic_model(BPE, 1, fallback=0))


def test_job_token_ids_match_sentencepiece(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    expected = {
        doc_id: reference.encode(text)
        for doc_id, text in read_stored_rows("documents", "doc_id", "text")
    }
    rows = jobs.tokenize(spark, data_dir()).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_columns_round_trip(spark):
    tokenizer = Tokenizer(spark)
    docs_df = create_df_with_clashing_columns(
        spark, [(None, None), (1, "same"), (1, "same"), *enumerate(EDGE_CASE_TEXTS)]
    )
    rows = docs_df.select("text", tokenizer.decode(tokenizer.encode("text"))).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        decoded == (text or "") for text, decoded in rows
    )
    assert [
        row.round_trips
        for row in jobs.tokenize_documents(
            create_df_with_clashing_columns(spark, [(1, "a▁b")])
        ).collect()
    ] == [False]
    assert jobs.tokenize_documents(create_df_with_clashing_columns(spark, [])).isEmpty()


def test_decodes_special_and_invalid_token_sequences(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    edge_case_ids = [
        [1, 272, 2],
        [0, 272],
        [3 + 0xE2, 3 + 0x82, 272],
        [3 + 0x20, 272],
        [1],
    ]
    ids_df = local_table(
        spark,
        [(ids,) for ids in [*edge_case_ids, [None, 10**6], None]],
        "ids array<int>",
    )
    decoded = [
        text for (text,) in ids_df.select(Tokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == [*reference.decode(edge_case_ids), reference.decode([0, 0]), ""]
