"""Operators on embedding vectors and on conversations against plain definitions, on small made-up rows."""

import collections
import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from breachlens.llm import conversation_trie, hard_negatives, vector_duplicates

NAN, INF = math.nan, math.inf
SCHEMA = "vec_id long, embedding array<double>, label int, id string, links string"


def vectors(seed, count, width=6, copies=0):
    """Random vectors in a few tight groups, some of them exact copies."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, width))
    rows = centres[draw.integers(0, 8, count)] + draw.normal(scale=0.25, size=(count, width))
    rows[:copies] = rows[0] * draw.integers(1, 4, (copies, 1))
    return rows.tolist()


def frame(spark, rows, labels=itertools.repeat(1)):
    return spark.createDataFrame([(key, row, label, "x", "y") for (key, row), label in zip(rows, labels)], SCHEMA)


ODD = [(900, None), (901, []), (902, [0.0] * 6), (903, [NAN] + [1.0] * 5), (904, [INF] + [1.0] * 5),
       (905, [None] + [1.0] * 5), (None, [1.0] * 6), (906, [1e300] * 6), (907, [1e-300] * 6), (908, [1.0] * 3)]


def plain_groups(rows, cosine):
    """Links and smallest reachable id of each vector, by comparing all of them."""
    usable = {}
    for key, row in rows:
        if row and all(x is not None and math.isfinite(x) for x in row) and any(row):
            long = np.array(row + [0.0] * (6 - len(row))) / max(map(abs, row))
            usable[key] = long / np.linalg.norm(long)
    near = {a: [b for b in usable if b != a and usable[a] @ usable[b] >= cosine] for a in usable}
    group = {key: key for key, _ in rows}
    for _ in rows:
        group |= {a: min([group[a], *(group[b] for b in near[a])]) for a in near}
    return {key: (len(near.get(key, [])), group[key], group[key] == key) for key, _ in rows}


@pytest.mark.parametrize("leaf", [4, 512])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(vector_duplicates, "LEAF", leaf)
    rows = [*enumerate(vectors(1, 300, copies=60)), *ODD]
    found = vector_duplicates.group_vectors(frame(spark, rows + rows[:3])).collect()
    wanted = plain_groups([row for row in rows if row[0] is not None], 0.9)
    assert len(found) == len(wanted)
    assert {row["vec_id"]: tuple(row)[1:] for row in found} == wanted


def test_near_stretches_are_found_and_far_ones_skipped():
    units = vector_duplicates.unit_rows(np.array(vectors(2, 200)))
    order = np.lexsort(units.T[::-1])
    stretches = vector_duplicates.Stretches(units[order], units[order][:, :2], 0.9)
    compared = []
    stretches.compare = lambda one, other: compared.append((one, other)) or type(stretches).compare(stretches, one, other)
    vector_duplicates.LEAF, leaf = 8, vector_duplicates.LEAF
    try:
        stretches.join((0, 200), (0, 200))
    finally:
        vector_duplicates.LEAF = leaf
    cosines = units[order] @ units[order].T
    np.fill_diagonal(cosines, 0)
    assert stretches.links.tolist() == (cosines >= 0.9).sum(axis=1).tolist()
    assert 0 < len(compared) < 32 * 33 // 2


def plain_negatives(rows, scale=256):
    usable = {}
    for key, row, label in rows:
        if key is not None and label is not None and row is not None and all(
                x is not None and math.isfinite(x) for x in row):
            usable[key] = [math.floor(scale * x) for x in row] + [0] * (6 - len(row)), label
    out = set()
    for anchor in (key for key in usable if key % 10 == 0):
        vector, group = usable[anchor]
        scored = sorted((-max(1 - 2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(vector, other)))), key, label)
                        for key, (other, label) in usable.items())
        for top, positive in [(-s, key) for s, key, label in scored if label == group and key != anchor][:5]:
            under = [(-s, key) for s, key, label in scored if label != group and 80 * top <= -100 * s <= 100 * top]
            out |= {(anchor, positive, rank, key, top, score) for rank, (score, key) in enumerate(under[:5], 1)}
    return out


@pytest.mark.parametrize("huge", [False, True])
def test_hard_negatives_equal_full_sort(spark, huge):
    draw = random.Random(3)
    rows = [*enumerate(vectors(4, 200, copies=40)), *(ODD if huge else ODD[:7])]
    labels = [draw.choice([0, 0, 0, 1, 2, None]) for _ in rows]
    found = hard_negatives.mine_hard_negatives(frame(spark, rows + rows[:2], labels + labels[:2]), "vec_id % 10 = 0")
    wanted = plain_negatives([(*row, label) for row, label in zip(rows, labels)])
    got = [tuple(row) for row in found.collect()]
    assert wanted and len(got) == len(wanted) and set(got) == wanted


def test_empty_tables(spark):
    nothing = frame(spark, [])
    assert hard_negatives.mine_hard_negatives(nothing, "true").isEmpty()
    assert vector_duplicates.group_vectors(nothing).isEmpty()
    assert vector_duplicates.group_vectors(frame(spark, [(5, [1.0, 2.0])])).first()[:] == (5, 0, 5, True)
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).isEmpty()


TURNS = "conv_id long, turn int, role string, text string, name string, words string"


def plain_trie(rows):
    conversations = collections.defaultdict(list)
    for key, turn, role, text in rows:
        if key is not None:
            conversations[key].append((turn is not None, turn or 0, role or "", text or ""))
    members = collections.defaultdict(list)
    for key, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((key, len(turns) == depth))
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    return {(min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own), children[path],
             leaves[path], saved[path], hashlib.sha256(
                 ",".join(str(key) for key, last in sorted(own) if last).encode()).hexdigest())
            for path, own in members.items()}


def test_trie_equals_plain_nesting(spark):
    # made-up turns: few different texts, so that many conversations begin alike, and one long conversation
    draw = random.Random(5)
    rows = [(key, turn, draw.choice(["user", None]), draw.choice(["a b", "c", "", None]))
            for key in range(60) for turn in range(draw.randrange(1, 12))]
    rows += [(77, turn, "user", "a b") for turn in range(150)] + [(78, turn, "user", "a b") for turn in range(140)]
    rows += [(80, None, "user", "late?"), (80, 1, "user", "then"), (80, 1, "user", "then"), (None, 1, "user", "lost")]
    found = conversation_trie.conversation_trie(spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS))
    got = [tuple(row) for row in found.collect()]
    wanted = plain_trie(rows)
    assert len(got) == len(wanted) and set(got) == wanted


def test_long_lists_of_ids_are_digested_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 7)
    ends = spark.range(-50, 400).selectExpr("cast('p' as binary) prefix", "id conv_id")
    assert conversation_trie.digest_ids(ends).first()["ends_sha256"] == hashlib.sha256(
        ",".join(map(str, range(-50, 400))).encode()).hexdigest()
