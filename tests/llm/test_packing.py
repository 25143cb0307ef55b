"""Packing: every token once, within capacity, in few padded places."""

import os
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwise.llm import packing
from meterwise.llm.packing import CAPACITIES, best_fit, pack


def plain_best_fit(lengths, capacities, cost):
    """Capacities by a search through all open sequences for each length."""
    open_rooms, used, left = [], [], sum(lengths)
    for n in sorted(lengths, reverse=True):
        fitting = [(room, -i) for i, room in enumerate(open_rooms) if room >= max(n, 1)] if n else [(room, -i) for i, room in enumerate(open_rooms) if room > 0]
        if fitting:
            i = -min(fitting)[1]
        else:
            open_rooms.append(min((c for c in capacities if c >= n), key=lambda c: (cost(c) / max(1, min(c, left)), c)))
            used.append(0)
            i = len(used) - 1
        open_rooms[i] -= n
        used[i] += n
        left -= n
    return sorted(min(c for c in capacities if c >= n) for n in used)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_equals_plain_best_fit(lengths):
    cost = lambda c: 3 + c + c * c / 50
    place, start, sizes = best_fit(lengths, (8, 16, 40), cost)
    assert sum(sizes) == sum(plain_best_fit(lengths, (8, 16, 40), cost))
    held = defaultdict(list)
    for i, p in enumerate(place):
        held[p].append((start[i], start[i] + lengths[i]))
    for p, spans in held.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= sizes[p] and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def check(rows, lengths):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.doc_start, r.n_tokens))
        sequences[r.sequence_id].append((r.sequence_start, r.n_tokens, r.capacity))
    assert {d: sum(n for _, n in p) for d, p in pieces.items()} == lengths
    for held in sequences.values():
        assert len({c for _, _, c in held}) == 1 and held[0][2] in CAPACITIES
        at = 0
        for start, n, capacity in sorted(held):
            assert start == at
            at += n
        assert at <= capacity and not any(at <= c < capacity for c in CAPACITIES)
    return sum(lengths.values()) / sum(h[0][2] for h in sequences.values())


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    lengths = docs.selectExpr("doc_id", "regexp_count(text, '\\\\S+') as n_tokens")
    assert check(pack(lengths).collect(), {r.doc_id: r.n_tokens for r in lengths.collect()}) > 0.9


@pytest.mark.parametrize("group", [packing.GROUP_ROWS, 2])
def test_odd_rows(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_ROWS", group)
    rows = [(1, None), (2, 0), (3, 8192), (4, 8193), (5, 100_000), (6, 1)]
    check(pack(spark.createDataFrame(rows, "doc_id long, n_tokens long")).collect(), {d: n or 0 for d, n in rows})
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).collect() == []
    twice = pack(spark.createDataFrame([(None, 5), (None, 5)], "doc_id long, n_tokens long")).collect()
    assert [r.n_tokens for r in twice] == [5, 5]
