"""SentencePiece ids against the library itself, and round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from regimelens.llm import queries, sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def made_up_texts():
    """Random mixtures of words, marks, odd white space, rare characters and pieces spelled out."""
    rng = random.Random(5)
    parts = [" ", "  ", "▁", "\n", "\t", "a", "the", "Haus", "été", "中文", "\U0001f642", "\0", "　", "<s>", "</s>", "<0x41>",
             "123", "...", "x" * 90, " " * 40, "⁇", "é", "�"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]


def test_ids_and_texts_equal_the_library(library, texts):
    table = sentence_pieces.PieceTable(MODEL)
    for text in [*texts.values(), *made_up_texts(), "word" * 5_000, "a b " * 20_000]:
        ids = library.encode(text or "", add_eos=True)
        assert table.encode(text).tolist() == ids
        assert table.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(6)
    table = sentence_pieces.PieceTable(MODEL)
    for _ in range(3000):
        # Many low ids: unknown, start, end and single bytes.
        ids = [rng.choice((rng.randrange(3), rng.randrange(300), rng.randrange(32_000))) for _ in range(rng.randrange(8))]
        assert table.decode(ids) == library.decode(ids), ids


def test_encoded_table(spark, library, documents, no_documents, texts):
    encoded = sentence_pieces.encode_pieces(documents.union(documents), MODEL)
    assert encoded.columns == ["doc_id", "ids"]
    rows = encoded.select("*", sentence_pieces.piece_decoder(MODEL)("ids").alias("text")).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.text == (texts[row.doc_id] or "")
    assert sentence_pieces.encode_pieces(no_documents, MODEL).count() == 0


def test_pieces_over_white_space_are_refused(monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda self, i: "of▁the")
    with pytest.raises(ValueError):
        sentence_pieces.PieceTable(MODEL)


def test_digests_of_a_folder(spark, library, sf001):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.piece_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
