"""Token ids, packed windows, counts and files, held against the tokenizer library."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deliverylens.llm import ans, token_files
from deliverylens.llm.packing import WindowPacker, pack_documents
from deliverylens.llm.token_counts import count_tokens
from deliverylens.llm.tokens import PieceEncoder, tokenizer_file
from tests.llm.odd_rows import ROWS, no_documents, odd_documents

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def encoders(request):
    path = tokenizer_file(request.param)
    return PieceEncoder(path, max_pieces=50), Tokenizer.from_file(path)


def test_ids_are_those_of_the_library(encoders):
    coder, library = encoders

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("aAéßs't  \n\t\r.,!1½²ª—’<|>\x85\xa0\x1cİς日́") | st.characters(exclude_categories=["Cs"])))
    def same(text):
        expected = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert list(coder.encode([text, None])) == [expected, b""]

    same()


def test_packed_windows_hold_every_id_once_and_need_no_padding(spark):
    pieces = pack_documents(odd_documents(spark), tokenizer_file(BYTES), end_id=1, window=64).collect()
    expected = Counter()
    for doc, text in ROWS:
        ids = [*library_ids(BYTES, text), 1]
        expected.update((doc, place, number, len(ids)) for place, number in enumerate(ids))
    found, windows = Counter(), {}
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.length == len(ids) > 0
        found.update((piece.doc_id, piece.start + place, number, piece.doc_tokens) for place, number in enumerate(ids))
        windows.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert found == expected
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_a_piece_goes_where_squared_counts_grow_least():
    packer = WindowPacker(size=10)
    for doc, length in enumerate([6, 6, 6]):
        packer.add(doc, b"\0\0\0\0" * length)
    for length in range(1, 11):
        before, costs = packer.counts.copy(), {}
        for level in [0, *np.flatnonzero(before)]:
            if level + length <= 10:
                after = before.copy()
                if level:
                    after[level] -= 1
                if level + length < 10:
                    after[level + length] += 1
                costs[int(level)] = int((after**2).sum())
        if length < 10:
            assert costs[packer._best_level(length)] == min(costs.values())


def test_few_windows_stay_open():
    packer, rng = WindowPacker(size=100, max_open=8), np.random.default_rng(1)
    total = filled = 0
    for doc in range(500):
        length = int(rng.integers(51, 99))
        total += length
        filled += sum(len(piece[3]) // 4 for window in packer.add(doc, b"\0\0\0\0" * length) for piece in window)
        assert packer.n_open <= 8
    assert filled + sum(len(piece[3]) // 4 for window in packer.finish() for piece in window) == total


def test_counts_are_those_of_the_library(spark):
    found = count_tokens(odd_documents(spark), tokenizer_file(BYTES), table_size=5).collect()
    expected = Counter((doc, len((text or "").encode()), len(library_ids(BYTES, text))) for doc, text in ROWS)
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("count", [0, 1, 5, 4096, 4097, 30_000])
def test_coder_round_trip(count):
    symbols = np.random.default_rng(count).zipf(1.3, count).clip(0, 49_000).astype(np.uint32)
    stream = token_files.write_stream(symbols, block_ids=10_000)
    blocks = list(token_files.read_stream(stream))
    assert np.concatenate([np.zeros(0, np.uint32), *blocks]).tolist() == symbols.tolist()
    if count == 30_000:
        shares = np.bincount(symbols)[np.unique(symbols)] / count
        assert 8 * len(stream) < 1.5 * count * -(shares * np.log2(shares)).sum()


def test_frequencies_fill_the_scale():
    counts = np.array([0, 1, 10**12, 3, 0, 7])
    freq = ans.frequencies(counts)
    assert int(freq.sum()) == 1 << ans.SCALE_BITS
    assert ((freq > 0) == (counts > 0)).all()


def test_a_damaged_block_is_noticed():
    stream = bytearray(token_files.write_stream(np.arange(5000, dtype=np.uint32)))
    stream[-3] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_stream(bytes(stream)))


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(odd_documents(spark), path, tokenizer_file(WORDS), end_id=2, segment_ids=100)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in found] == sorted((doc for doc, _ in ROWS), key=lambda doc: -1 if doc is None else doc)
    end = 0
    for row in found:
        assert row.start == end
        end += row.n_tokens
    expected = Counter()
    for doc, text in ROWS:
        ids = np.array([*library_ids(WORDS, text), 2], "<u4")
        expected[doc, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((row.doc_id, row.n_tokens, zlib.crc32(row.ids)) for row in found) == expected


def test_no_documents(spark, tmp_path):
    docs, path = no_documents(spark), str(tmp_path / "files")
    assert pack_documents(docs, tokenizer_file(BYTES), end_id=1).count() == 0
    assert count_tokens(docs, tokenizer_file(BYTES)).count() == 0
    token_files.write_token_files(docs, path, tokenizer_file(WORDS), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
