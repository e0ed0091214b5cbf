"""Token counts, pieces, packing and training order against the tokenizer libraries."""

import os
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from sitelens.llm import harmonic_packing, token_counts, training_order, unigram_pieces
from sitelens.llm.byte_bpe import encoder, tokenizer_folder
from sitelens.llm.pieces import column_segments, segments
from tests.llm.conftest import ODD_TEXTS

MODEL = token_counts.model_file()
SHORT = [t for t in ODD_TEXTS if t is not None and len(t) < 500]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_token_counts_equal_the_library(spark, odd_docs, library):
    rows = token_counts.with_token_counts(odd_docs, MODEL).collect()
    assert [r["n_tokens"] for r in rows] == [len(library.encode(r["text"] or "")) for r in rows]


def test_every_prefix_equals_the_library(library):
    for text, counts in zip(SHORT, token_counts.prefix_tokens(SHORT, MODEL)):
        assert counts.tolist() == [len(library.encode(text[: i + 1])) for i in range(len(text))]


def test_longest_prefix_within_a_budget(spark, odd_docs, library):
    docs = token_counts.with_prefix_tokens(odd_docs.where("length(text) < 500"), MODEL)
    for r in docs.select("text", token_counts.longest_prefix(docs["prefix_tokens"], 3).alias("n")).collect():
        fitting = [n for n in range(len(r["text"]) + 1) if len(library.encode(r["text"][:n])) <= 3]
        assert r["n"] == max(fitting)


def unigram_library(pieces, library):
    """The library's own unigram model over the same pieces and scores."""

    def field(number, kind, value):
        head = bytes([number << 3 | kind]) if number < 16 else bytes([(number << 3 | kind) & 127 | 128, number >> 4])
        return head + (bytes([len(value)]) + value if kind == 2 and len(value) < 128 else value)

    scores = dict(zip(pieces.ids.tolist(), pieces.scores.tolist()))
    model = b""
    for i in range(library.get_piece_size()):
        kind = 2 if library.is_unknown(i) else 3 if library.is_control(i) else 6 if library.is_byte(i) else 1
        name = field(1, 2, library.id_to_piece(i).encode())
        model += field(1, 2, name + field(2, 5, struct.pack("<f", scores.get(i, 0.0))) + field(3, 0, bytes([kind])))
    model += field(2, 2, field(3, 0, b"\x01") + field(35, 0, b"\x01"))
    model += field(3, 2, field(1, 2, b"identity") + field(3, 0, b"\x01") + field(4, 0, b"\x00") + field(5, 0, b"\x01"))
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_unigram_pieces_equal_the_library(library):
    pieces = unigram_pieces.ranked_pieces(MODEL)
    expected = unigram_library(pieces, library).encode(SHORT)
    assert [x.tolist() for x in pieces.encode(SHORT)] == expected


def test_unigram_round_trip(odd_docs):
    both = unigram_pieces.decoded(unigram_pieces.encoded(odd_docs, MODEL), MODEL)
    for r in both.collect():
        assert r["decoded_text"] == (r["text"] or "")


def test_packing_holds_every_id_once_without_padding(odd_docs, no_docs):
    whole = encoder(tokenizer_folder()).whole
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in harmonic_packing.packed(odd_docs).collect():
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for r in odd_docs.collect():
        ids = np.frombuffer(b"".join(p["ids"] for p in sorted(by_doc[r["doc_id"]], key=lambda p: p["start"])), np.uint32)
        assert ids.tolist() == whole.encode(r["text"] or "", add_special_tokens=False).ids + [1]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048 and at & (at - 1) == 0
    assert harmonic_packing.packed(no_docs).count() == 0


def test_packing_cuts_documents_only_to_fill_gaps():
    rng = np.random.default_rng(5)
    lengths = [1, 64, 65, 63, 640, *rng.integers(1, 90, 3000).tolist(), *rng.integers(1, 1000, 50).tolist()]
    documents = [harmonic_packing.Piece(i, 0, n, n, np.arange(n, dtype=np.uint32).tobytes()) for i, n in enumerate(lengths)]
    sequences = list(harmonic_packing.filled(documents, 64))
    short = [sum(p.length for p in s) for s in sequences if sum(p.length for p in s) < 64]
    assert len(short) <= 6 and len(set(short)) == len(short)
    assert sum(p.length for s in sequences for p in s) == sum(lengths)
    found = defaultdict(list)
    for p in (p for s in sequences for p in s):
        assert np.frombuffer(p.ids, np.uint32).tolist() == list(range(p.start, p.start + p.length))
        found[p.doc_id].append(p)
    assert all(sorted(p.start for p in f)[0] == 0 and sum(p.length for p in f) == lengths[i] for i, f in found.items())
    # apart from whole sequences, each sequence takes about one cut
    pieces = sum(len(s) for s in sequences)
    assert pieces <= len(lengths) + len(sequences) + 64


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_the_order_is_a_permutation(size):
    slots = training_order.permuted(np.arange(size), size, seed=3)
    assert sorted(slots.tolist()) == list(range(size))


def test_shards_are_read_from_any_slot(spark, odd_docs, scratch):
    path = os.path.join(scratch, "shards")
    index = training_order.materialised(odd_docs, path, length=64, per_shard=50, seed=7).orderBy("slot").collect()
    assert [r["slot"] for r in index] == list(range(len(index)))
    found = {r["slot"]: r["ids"] for r in training_order.read_slots(spark, path, 30, 120, 64, 50).collect()}
    assert found == {k: index[k]["ids"] for k in range(30, 120)}


def test_pieces_are_encoded_once_in_little_memory(monkeypatch):
    pieces = unigram_pieces.ranked_pieces(MODEL)
    # made-up texts: distinct words throughout, so none is remembered
    texts = pa.array([" ".join(f"w{i * 400 + j}x" for j in range(400)) for i in range(1500)])
    sizes, best = [], pieces.best
    monkeypatch.setattr(pieces, "best", lambda new: sizes.append(sum(map(len, new))) or best(new))
    ids = pieces.encode_column(texts)
    assert max(sizes) < 1_100_000 < sum(sizes)
    found = len(sizes)
    # the same batch again, as for a column made of the ids
    assert pieces.encode_column(pa.array(texts.to_pylist())).equals(ids) and len(sizes) == found
    assert pieces.decode_column(ids).equals(texts)


def test_segments_of_a_column_equal_those_of_each_text():
    texts = [*ODD_TEXTS, "a  b", "   ", "\n", " \n ", "a▁b ▁ c", "a\n\n  b   \n", "é\x00 x     y", "x" + " " * 33 + "y"]
    found = column_segments(pa.array(texts, pa.string())).to_pylist()
    assert [[s.decode().replace(" ", "▁") for s in row if s] for row in found] == [segments(t or "") for t in texts]


def test_ids_that_spell_no_utf8_are_decoded():
    pieces = unigram_pieces.ranked_pieces(MODEL)
    # made-up ids: a space, then half a character
    ids = [pieces.encode(["x"])[0][0].item(), int(pieces.byte_ids[0xC3])]
    assert pieces.decode_column(pa.array([ids, ids[:1], []], pa.list_(pa.int32()))).to_pylist() == ["x�", "x", ""]
