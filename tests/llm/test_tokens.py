"""Token operators against the tokenizers library, over odd texts."""

import hashlib
import os
import zlib
from array import array
from collections import Counter

import pytest
from tokenizers import Tokenizer

from regimelens.llm import bpe, packing, token_counts, token_files
from regimelens.llm.encoding import TokenEncoder


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


def test_very_long_runs_equal_the_library():
    tokenizer, encoder = Tokenizer.from_file(path("byte_bpe_50k.json")), TokenEncoder(path("byte_bpe_50k.json"))
    for text in (" " * 1_500_000 + "a", "\n" * 300_000, "ab" * 200_000, "a<|endoftext|> b"):
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bpe_equals_the_library(documents, texts):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    for row in bpe.encode_and_decode(documents, path("word_bpe_49k.json")).collect():
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(expected, skip_special_tokens=False)
        assert row.n_tokens == len(expected)
        assert row.ids_sha256 == hashlib.sha256(array("I", expected).tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_tokens_belong_to_the_line_of_their_last_character(documents, texts):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = token_counts.section_token_counts(documents, path("byte_bpe_50k.json")).collect()
    for i, text in texts.items():
        text = text or ""
        lines = [text[:e + 1].count("\n") - (text[e] == "\n")
                 for e in (end - 1 for _, end in tokenizer.encode(text, add_special_tokens=False).offsets)]
        found = {r.section: r.n_tokens for r in rows if r.doc_id == i}
        assert {k: n for k, n in found.items() if n} == Counter(lines)
        assert sum(r.n_chars for r in rows if r.doc_id == i) == len(text)


def test_packed_pieces_hold_every_id_once(documents, ids):
    rows = packing.pack_documents(documents, path("byte_bpe_50k.json"), end_id=1, capacity=64).collect()
    for i, expected in ids.items():
        at, whole = 0, [*expected, 1]
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, crc(whole[at:at + r.length]), len(whole))
            at += r.length
        assert at == len(whole)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_patterns_place_each_length_once():
    histogram = {1: 7, 3: 11, 5: 2, 9: 4, 10: 3}
    patterns = packing.packing_patterns(histogram, 10)
    placed = Counter()
    for count, pattern in patterns:
        assert sum(pattern) <= 10
        for length in pattern:
            placed[length] += count
    assert placed == histogram


def test_token_files_round_trip(documents, ids):
    files = token_files.write_token_files(documents, path("byte_bpe_50k.json"), end_id=0)
    rows = {r.doc_id: r for r in token_files.read_back(files).collect()}
    at = 0
    for i in sorted(ids):
        whole = [*ids[i], 0]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (at, len(whole), crc(whole))
        at += len(whole)
    found = {}
    for file in files.collect():
        found |= {doc: part.tolist() for doc, _, part in token_files.read_token_file(file.path, {4, 7})}
    assert found == {4: [*ids[4], 0], 7: [*ids[7], 0]}


def test_documents_over_several_frames(tmp_path):
    import numpy as np

    file = str(tmp_path / "a.tokens")
    writer = token_files.TokenFileWriter(file, width=2, frame_bytes=10)
    writer.add(5, np.arange(23))
    writer.add(6, np.arange(0))
    writer.add(9, np.arange(4))
    writer.close()
    assert [(d, s, i.tolist()) for d, s, i in token_files.read_token_file(file)] == [
        (5, 0, list(range(23))), (6, 23, []), (9, 23, [0, 1, 2, 3])]


def test_empty_tables(no_documents):
    assert bpe.encode_and_decode(no_documents, path("word_bpe_49k.json")).count() == 0
    assert token_counts.section_token_counts(no_documents, path("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(no_documents, path("byte_bpe_50k.json"), end_id=1).count() == 0
    assert token_files.read_back(token_files.write_token_files(no_documents, path("byte_bpe_50k.json"), 0)).count() == 0


def test_recent_values_stay_right_past_their_limit():
    from regimelens.llm.encoding import Recent

    computed = []
    recent = Recent(lambda keys: [computed.append(k) or k.upper() for k in keys], 3)
    for keys in (["a", "b"], ["c", "d", "c"], ["a", "c"], ["e", "a"], ["b"]):
        assert recent(keys) == [k.upper() for k in keys]
    # "a" was held since its last use each time; "b" was not used for so long that it was let go.
    assert sorted(computed) == ["a", "b", "b", "c", "d", "e"]
