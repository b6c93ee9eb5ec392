"""Token tables, packing and vectors against plain computations. All inputs are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from patronlens.llm import embeddings, packing, token_files
from patronlens.llm.tokenizing import Encoder

PARTS = [" ", "  ", "\n", "\t", "\r\n", "a", "bc", "don't", " 's", "é", "ß", " ", "　", "\x85", "\x1c", "…", "😀", "12", "!!",
         "<|endoftext|>", "日本", " the", "​"]


def encoded(path, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_encode_like_whole_texts(tokenizer):
    draw = random.Random(1)
    texts = [None, ""] + ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(5000)]
    with open(tokenizer, encoding="utf-8") as file:
        own = Encoder(file.read())
    got = [ids[a:b].tolist() for _, _, ids, at in own.encode(pa.array(texts)) for a, b in zip(at, at[1:])]
    assert own.by_piece and got == encoded(tokenizer, texts)


@pytest.mark.parametrize("bits", [8, 11, 16, 17, 25])
@pytest.mark.parametrize("count", [0, 1, 7, 8, 1003])
def test_bit_packing_round_trip(bits, count):
    ids = np.random.default_rng(count).integers(0, 1 << bits, count).astype(np.uint32)
    data = token_files.packed(ids, bits)
    assert len(data) <= (count + 7) // 8 * bits + 4
    assert np.array_equal(token_files.unpacked(data, bits, 0, count), ids)
    assert np.array_equal(token_files.unpacked(data, bits, count // 3, count // 2), ids[count // 3: count // 2])


def test_token_table_holds_all_texts_in_order(spark, documents, tokenizer, tmp_path):
    texts = ["b c", None, "", "Zwei Wörter. " * 900, "last"]
    docs = documents(*[(9 - i, t) for i, t in enumerate(texts)])
    token_files.write_tokens(docs, tokenizer, str(tmp_path / "t"), end_id=0)
    rows = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    want = [ids + [0] for ids in encoded(tokenizer, texts)][::-1]
    assert [r.doc_id for r in rows] == [5, 6, 7, 8, 9]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0] + [len(w) for w in want[:-1]]).tolist()


def test_packing_places_every_id_once(spark, documents, tokenizer):
    draw = random.Random(2)
    texts = [None, ""] + ["word and " * draw.randrange(1, 400) for _ in range(150)]
    rows = packing.packed_documents(documents(*texts), tokenizer, end_id=1, length=256).collect()
    ids = [e + [1] for e in encoded(tokenizer, texts)]
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start: r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(map(len, ids)) > 0.9 * 256 * len(sequences)


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 32))
    x = [(centres[i % 30] + 0.15 * draw.standard_normal(32)).tolist() for i in range(600)]
    rows = [(i, v, i % 3) for i, v in enumerate(x)] + [(600 + i, x[0], 0) for i in range(5)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [(700 + i, v, 0) for i, v in enumerate(odd)] + [(800, x[0], None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    sound = [r for r in rows if r[0] < 700]
    unit = np.array([v for _, v, _ in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([k for *_, k in sound])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    found = sum(got[i][0] for i, *_ in sound)
    assert 0.99 * near.sum() <= found <= near.sum() > 1000
    assert all(got[r[0]] == (0, r[0], True) for r in rows if r[0] >= 700)
    assert {got[600 + i][1] for i in range(5)} == {0}


def test_encoder_forgets_rare_pieces_only(tokenizer):
    """Made-up words: one comes again and again, 700,000 others once each."""
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    texts = pa.array([" ".join(["again", *(f"{n:x}" for n in range(i, i + 7_000)), "again"]) for i in range(1 << 20, (1 << 20) + 700_000, 7_000)])
    most = 0
    for first, end, ids, offsets in encoder.encode(texts):
        most = max(most, len(encoder.known))
        plain = encoder.tokenizer.encode(texts[first].as_py(), add_special_tokens=False).ids
        assert ids[: offsets[1]].tolist() == plain
    assert most <= 500_000
    known = len(encoder.known)
    encoder.forget_rare()
    assert 0 < len(encoder.known) < known
    assert [ids.tolist() for _, _, ids, _ in encoder.encode(pa.array(["so again"]))] == [encoder.tokenizer.encode("so again").ids]
