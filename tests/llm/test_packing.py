import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm import packing
from starload.llm.queries import packed_documents, word_vocabulary


def best_fit_decreasing(lengths, capacity):
    """Number of sequences that a plain best fit of the longest first needs."""
    rooms, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        used += at >= len(rooms) and room == capacity
        insort(rooms, room - length)
    return used


def check_sequences(rows, capacity):
    """Every sequence is filled from offset 0 without gaps or overlaps."""
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=300))
def test_plan_places_every_length_within_capacity(lengths):
    counts = Counter(lengths)
    plan = packing.best_plan(counts, 64, groups=6)
    filled = defaultdict(dict)
    for length, first_number, first, each, offset in plan.runs:
        later = min([n for size, n, *_ in plan.runs if size == length and n > first_number], default=counts[length])
        for number in range(first_number, later):
            place = first + (number - first_number) // each
            for token in range(length):
                at = offset + (number - first_number) % each * length + token
                assert at < 64 and at not in filled[place]
                filled[place][at] = True
    assert sum(map(len, filled.values())) == sum(lengths)
    assert len(filled) == plan.sequences <= best_fit_decreasing(lengths, 64) + 1


def test_combinations_beat_best_fit_where_sizes_match():
    # 25 of 40 and 50 of 20 fit 25 sequences of 80 exactly; the linear program finds it.
    columns = list(packing.combinations(np.array([40, 20]), np.array([25.0, 50.0]), 80))
    assert sum(n for _, n in columns) in (24, 25)


def test_whole_corpus_near_the_least_possible_number(spark):
    rows = packed_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    used = check_sequences(rows, 2048)
    assert used <= 1.005 * -(-sum(r.length for r in rows) // 2048) + 1
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).collect()
    library = Tokenizer.from_file(word_vocabulary())
    library.no_padding(), library.no_truncation()
    expected = set()
    for doc in docs:
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            part = np.array(ids[start:start + 2048], dtype="<u4")
            expected.add((doc.doc_id, start // 2048, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)


def test_odd_texts_and_repeated_rows(spark):
    texts = [None, "", "  ", "one\x1ctwo", "a b c", "Fünf Ärgeŕ", "x " * 30, "same", "same"]
    docs = spark.createDataFrame([(None if i == 3 else i % 8, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    cut = packing.token_pieces(docs, word_vocabulary(), capacity=8)
    rows = packing.pack(cut, capacity=8).collect()
    assert check_sequences(rows, 8) <= 9
    library = Tokenizer.from_file(word_vocabulary())
    wanted = sorted(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    whole = Counter()
    for r in cut.collect():
        whole[r.doc_id] += r.length
    assert sum(whole.values()) == sum(wanted) and {r.doc_id for r in rows} == {None, *range(8)} - {3}


def test_items_without_a_valid_length_and_empty_table(spark):
    items = spark.createDataFrame([(1, 5, 9), (2, None, 9), (3, 0, 9), (4, 11, 9), (5, 5, 9)], "id long, length long, offset int")
    rows = {r.id: r for r in packing.pack(items, capacity=10).collect()}
    assert rows[1].sequence_id == rows[5].sequence_id and {rows[1].offset, rows[5].offset} == {0, 5}
    assert all(rows[i].sequence_id is None and rows[i].offset is None for i in (2, 3, 4))
    assert packing.pack(items.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 1000])
def test_sequences_grow_with_the_corpus(copies):
    lengths = np.random.default_rng(3).integers(1, 2049, 3000)
    plan = packing.best_plan({int(n): c * copies for n, c in Counter(lengths.tolist()).items()}, 2048)
    assert plan.sequences <= 1.02 * best_fit_decreasing(lengths.tolist(), 2048) * copies
