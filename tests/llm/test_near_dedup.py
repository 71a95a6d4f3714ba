"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from geopanel.llm import near_dedup
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3)))


def groups_by_pairs(docs: list[tuple]) -> dict[int, int]:
    sets = {d[0]: shingles(d[1]) for d in docs}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def near_copies(base: str, first_id: int, copies: int, edits: int) -> list[tuple]:
    out = []
    for k in range(copies):
        rnd = random.Random(first_id + k)
        words = base.split()
        for _ in range(rnd.randint(0, edits)):
            words[rnd.randrange(len(words))] = f"edit{rnd.random()}"
        out.append(document(first_id + k, " ".join(words)))
    return out


def check(spark, docs: list[tuple], **options) -> None:
    df = spark.createDataFrame(docs, DOCUMENT_COLUMNS)
    got = near_dedup.near_duplicates(df, **options).collect()
    expected = groups_by_pairs(docs)
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {d[0]: len(shingles(d[1])) for d in docs}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert len(got) == len(docs)


def test_groups_equal_those_of_all_pairs(spark):
    docs = odd_documents() + near_copies(prose(1, 120), 100, 40, 7) \
        + near_copies(prose(2, 60), 200, 25, 4) + [document(300 + k, prose(k, 30)) for k in range(30)]
    check(spark, docs)


def test_a_group_split_into_blocks_gives_the_same_groups(spark):
    check(spark, near_copies(prose(3, 100), 1, 30, 6), block_shingles=500)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DOCUMENT_COLUMNS)
    assert near_dedup.near_duplicates(empty).collect() == []
    clashing = spark.createDataFrame(
        [(1, "a b c d e", 5, "x"), (2, "a b c d e", 6, "y"), (None, "a b c d e", 7, "z")],
        "doc_id int, text string, component_id int, digest string")
    rows = near_dedup.near_duplicates(clashing).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(1, 1), (2, 1)]
    kept = near_dedup.without_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r["digest"] for r in kept.collect()) == ["x", "z"]


def test_signature_values_agree_as_often_as_the_sets_are_alike():
    common = np.random.default_rng(1).integers(0, 2**63, 600, dtype=np.uint64)
    a, b = common[:500], common[100:]
    p = near_dedup._permutations(4000)
    same = near_dedup.min_max_signature(a, p) == near_dedup.min_max_signature(b, p)
    assert abs(same[0].mean() - 400 / 600) < 0.03
    assert abs(same[1].mean() - 400 / 600) < 0.03
