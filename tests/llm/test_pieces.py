import os

import pytest
import sentencepiece

from threadpulse.llm.pieces import CharacterMap, PieceCodec, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "Hello  world,\n\n this is\ta test.", "\n", " \n ", "\u2581a \u2581", "caf\u00e9 \u4e2d\u6587 \U0001f600\U0001f600",
    "<s> </s> <unk> <0x41>", "\x00\x01 nul", "x" * 3000, "word " * 20_000, "e\u0301 \ufb01 \u00a0 \u3000 \u2122 \uff21\uff22", "1234 567.89", "\r\n\r\n  if x:\n        y",
]


@pytest.fixture(scope="module")
def library():
    if not os.path.exists(MODEL):
        pytest.skip("TOKENIZER_DIR names no folder with the model")
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_text_equal_the_library(spark, sf001, library):
    sample = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(TEXTS + sample)), "doc_id long, text string").selectExpr("*", "doc_id ids")
    got = {r["doc_id"]: r for r in encode_pieces(docs).collect()}
    for i, text in enumerate(TEXTS + sample):
        expected = library.encode(text or "")
        assert got[i]["ids"] == expected, (text or "")[:50]
        assert got[i]["decoded"] == library.decode(expected)
    assert encode_pieces(docs.limit(0)).count() == 0


def test_spans_cover_the_text(library):
    own = PieceCodec(MODEL)
    for text in filter(None, TEXTS):
        data = text.encode()
        ids, starts, ends = own.encode(text)
        assert starts[0] == 0 and ends[-1] == len(data)
        assert (starts[1:] == ends[:-1]).all()
        for piece, lo, hi in zip(ids.tolist(), starts, ends):
            if not library.is_byte(piece):
                assert data[lo:hi].decode().replace(" ", "\u2581") in (library.id_to_piece(piece), library.id_to_piece(piece)[1:])


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_equals_the_library(library, rule):
    """Normalisation through a compiled map, on the same vocabulary."""
    from sentencepiece import sentencepiece_model_pb2

    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    other = sentencepiece_model_pb2.ModelProto()
    other.ParseFromString(normaliser.serialized_model_proto())
    own = PieceCodec(MODEL)
    spec = other.normalizer_spec
    own.map = CharacterMap(spec.precompiled_charsmap)
    own.prefix, own.escape, own.trim = spec.add_dummy_prefix, spec.escape_whitespaces, spec.remove_extra_whitespaces
    for text in filter(None, TEXTS):
        new, origin = own.normalise(text)
        assert new == normaliser.normalize(text)
        assert len(origin) == len(new.encode()) + 1 and origin[-1] <= len(text.encode())
        assert (origin[1:] >= origin[:-1]).all()
