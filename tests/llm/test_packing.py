from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm.best_fit import best_fit_decreasing
from tastemill.llm.packing import assemble_sequences, pack_documents, assign_sequences
from tastemill.llm.tables import TOKENIZER_FILE
from tastemill.llm.tokens import Encoder, tokenizer_file
from tests.llm.texts import enumerate_texts, make_edge_case_rows, make_prose
from tests.support import sort_rows


def reference_best_fit_loads(lengths, capacity):
    """Return the sorted sequence loads from a naive best-fit decreasing that scans all sequences for each piece."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def check_contiguous_loads(placements):
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_best_fit_decreasing_matches_reference(case):
    capacity, lengths = case
    runs = best_fit_decreasing(Counter(lengths), capacity)
    pieces = [(run, i) for run in runs for i in range(run.n_pieces)]
    assert [(run.first_rank + i, run.length) for run, i in pieces] == list(
        enumerate(sorted(lengths, reverse=True))
    )
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run, i in pieces
    ]
    assert check_contiguous_loads(placements) == reference_best_fit_loads(
        lengths, capacity
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    texts = [
        *enumerate_texts("s' \n.é", 5),
        "a  <|endoftext|> b",
        "x  y   z　 漢 字, 12 345",
        make_prose(1, 500),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids, offsets = Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(documents):
    capacity = 64
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    boundary_rows = [(200 + n, " a" * n) for n in (62, 63, 64, 127)]
    rows = [
        *((i, make_prose(i, i % 50)) for i in range(150)),
        *boundary_rows,
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(
        documents(rows), tokenizer_file(TOKENIZER_FILE), capacity
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(len(ids), 0, -capacity)[::-1]
        expected += [
            (doc_id, n, max(s - capacity, 0), ids[max(s - capacity, 0) : s])
            for n, s in enumerate(stops)
        ]
    actual = [
        (*p[:3], sequences[p.sequence_id][p.offset :][: p.length].tolist())
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    loads = check_contiguous_loads((p.sequence_id, p.offset, p.length) for p in pieces)
    assert loads == reference_best_fit_loads([p.length for p in pieces], capacity)


def test_empty_input_returns_no_pieces(documents):
    assert pack_documents(documents([]), tokenizer_file(TOKENIZER_FILE)).count() == 0


def test_rejects_piece_exceeding_capacity(frame):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_sequences(frame([(3,), (9,)], "length bigint"), 8)
