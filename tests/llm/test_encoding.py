"""Encoders against their libraries, record files by round trip, packing against its limits."""

from __future__ import annotations

import io
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm import byte_pairs, packing, token_records
from martkit.llm.encoding import ID, json_encoder
from martkit.llm.jobs import tokenizer_file

JSON, RANKS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
LIBRARY = Tokenizer.from_file(JSON)
TEXTS = st.lists(st.sampled_from(list(" \n\t\x1c aab'1,.é🙂") + ["the", " and", "<|endoftext|>"]), max_size=40).map("".join)
# Texts made up for the tests: missing, empty, white space only, repeated, long.
ODD = [(1, None), (2, ""), (3, "  \n "), (4, "a b  c"), (4, "a b  c"), (None, "no id"), (5, "word " * 9000)]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_wordwise_ids_equal_the_library(text):
    got = np.frombuffer(json_encoder(JSON).encode([text])[0], ID).tolist()
    assert got == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_prefix_encoding_equals_the_library_and_decodes(text):
    pairs, encoder = byte_pairs.rank_file(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    ids = np.frombuffer(encoder.encode([text])[0], ID).tolist()
    assert ids == library.encode_ordinary(text)
    assert pairs.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=60), st.binary(max_size=10), st.integers(0, 60), st.integers(0, 8))
def test_appends_and_edits_equal_a_new_encoding(text, new, start, length):
    pairs, _ = byte_pairs.rank_file(RANKS)
    grown = byte_pairs.Encoding(pairs, text[:start])
    grown.append(text[start:])
    assert grown.ids() == byte_pairs.Encoding(pairs, text).ids()
    start = min(start, len(text))
    grown.replace(start, min(start + length, len(text)), new)
    assert grown.ids() == byte_pairs.Encoding(pairs, text[:start] + new + text[start + length:]).ids()


def test_records_come_back_in_order_and_by_offset(spark, scratch):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, file string")
    token_records.write_token_records(docs, f"{scratch}/records", JSON, end_id=2)
    token_records.write_index(spark, f"{scratch}/records", f"{scratch}/index")
    rows = token_records.sequence_starts(spark.read.parquet(f"{scratch}/index")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5]
    texts = {i: t for i, t in ODD}
    start = 0
    for r in rows:
        ids = np.array([*LIBRARY.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], ID)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        with open(r.file.removeprefix("file:"), "rb") as file:
            doc_id, found = token_records.read_record(file, r.offset)
        assert doc_id == r.doc_id and (found == ids).all()
        start += len(ids)


def test_damaged_records_are_refused():
    data = bytearray(token_records.frame(7, np.array([1, 70_000], ID)))
    assert token_records.read_record(io.BytesIO(data), 0)[1].tolist() == [1, 70_000]
    data[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_record(io.BytesIO(data), 0)


@settings(max_examples=200, deadline=None)
@given(st.integers(3, 40), st.lists(st.integers(1, 40), max_size=60))
def test_plan_fills_sequences_as_best_fit_decreasing_does(capacity, lengths):
    lengths = [min(x, capacity) for x in lengths]
    places = sorted(packing.plan(Counter(lengths), capacity))
    filled: dict[int, list] = {}
    for length, count in Counter(lengths).items():
        own = [p for p in places if p.length == length]
        for n in range(count):
            p = [p for p in own if p.first <= n][-1]
            filled.setdefault(p.sequence + (n - p.first) // p.each, []).append((p.offset + (n - p.first) % p.each * length, length))
    for parts in filled.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= length), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((capacity if fit is None else fit) - length)
    assert len(filled) <= len(gaps) + 1


def test_packed_pieces_make_up_their_documents(spark, scratch):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    packing.pieces(docs, JSON, 0, 64).write.parquet(f"{scratch}/pieces")
    packed = packing.pack(spark.read.parquet(f"{scratch}/pieces"), 64)
    rows = packed.where("doc_id = 5").orderBy("piece").collect()
    ids = np.frombuffer(b"".join(r.ids for r in rows), ID).tolist()
    assert ids == [*LIBRARY.encode("word " * 9000, add_special_tokens=False).ids, 0]
    assert {r.length for r in rows[1:]} == {64} and [r.start for r in rows][1] == rows[0].length
    whole = packing.sequences(packed).collect()
    assert all(len(r.ids) == 4 * sum(r.lengths) <= 256 for r in whole)
    assert packing.pack(spark.read.parquet(f"{scratch}/pieces").where("false"), 64).count() == 0


def test_empty_table_gives_no_records(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pieces(empty, JSON, 0, 64).count() == 0


def test_files_are_in_order_of_their_numbers(spark):
    index = spark.createDataFrame([("/x/part-100000-a.txt", 5, 0), ("/x/part-99999-a.txt", 3, 0), ("/x/part-99999-a.txt", 4, 3)],
                                  "file string, n_tokens long, start_in_file long")
    assert sorted((r.n_tokens, r.start) for r in token_records.sequence_starts(index).collect()) == [(3, 0), (4, 3), (5, 7)]
