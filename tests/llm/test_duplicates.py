"""Exact and near duplicates, held against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from deliverylens.llm import perfect_hash, simhash
from deliverylens.llm.components import connected_components
from deliverylens.llm.exact_dedup import drop_exact_copies, exact_groups, history_slots, look_up
from deliverylens.llm.simhash import drop_near_copies, near_groups, near_links
from tests.llm.odd_rows import ROWS, no_documents, odd_documents


def roots(nodes, links) -> dict:
    """The smallest node that each is connected with."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for one, other in links:
        one, other = sorted((find(one), find(other)))
        root[other] = one
    return {node: find(node) for node in root}


def test_each_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(3).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    find = perfect_hash.SlotFinder(perfect_hash.build(digests))
    assert sorted(find(digests).tolist()) == list(range(5000))


def test_exact_groups_of_odd_rows(spark):
    groups = {}
    for doc, text in ROWS:
        text = text or ""
        digest = hashlib.sha256(re.sub("[ \t-\r]", "", text).encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text), doc is None, doc))
    expected = sorted(
        (repr(doc), repr(min(group)[2]), len(group), digest) for digest, group in groups.items() for _, _, doc in group
    )
    found = exact_groups(odd_documents(spark)).collect()
    assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)

    kept = drop_exact_copies(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert kept.count() == len(groups)


def test_many_copies_of_one_text(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same text', concat('text ', id)) as text")
    found = exact_groups(docs)
    assert found.where("kept").count() == 2001
    assert found.where("keep_id = 0 and group_size = 1000").count() == 1000


def test_lookup_finds_the_digests_of_earlier_rows_only(spark):
    rows = spark.range(4000).selectExpr(
        "id as row", "cast(id as string) as doc_id", "id % 7 as n_points", "unhex(sha2(string(if(id % 3 = 0, -1, id % 1500)), 256)) as digest"
    )
    earlier = rows.where("row < 1000")
    known = {}
    for row in sorted(earlier.collect(), key=lambda row: (-row.n_points, row.doc_id)):
        known.setdefault(bytes(row.digest), row.row)
    slots = history_slots(earlier, 5).cache()
    assert slots.where("shard = -1").count() == 1
    found = look_up(rows, slots, 5).collect()
    assert len(found) == 4000 and {type(row.doc_id) for row in found} == {str}
    assert all(row.place == known.get(bytes(row.digest)) for row in found)
    assert {row.place is None for row in found} == {True, False}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_near_groups_of_odd_rows(spark):
    prints = [(doc, plain_fingerprint(text)) for doc, text in ROWS]
    links = [(one, other) for _, one in prints for _, other in prints if (one ^ other).bit_count() <= 3]
    root = roots({value for _, value in prints}, links)
    first = {}
    for doc, value in prints:
        if doc is not None:
            first[root[value]] = min(doc, first.get(root[value], doc))
    expected = sorted((repr(doc), f"{value:016x}", repr(first.get(root[value]))) for doc, value in prints)
    found = near_groups(odd_documents(spark)).collect()
    assert sorted((repr(r.doc_id), r.fingerprint, repr(r.component_id)) for r in found) == expected

    kept = drop_near_copies(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert kept.count() == len(set(root.values()))


@pytest.mark.parametrize("limit", [1024, 128])
def test_no_link_within_the_radius_is_lost(spark, limit):
    """Chains of fingerprints a few bits apart, and a crowd around one that outgrows the smaller buckets."""
    rng = np.random.default_rng(5)
    places = [1 << bit for bit in rng.choice(63, 24, replace=False).tolist()]
    prints = {12345 ^ one ^ other ^ third for one in places for other in places for third in places}
    for value in rng.integers(0, 2**63, 60).tolist():
        for _ in range(12):
            prints.add(value - (value >> 63 << 64))
            for bit in rng.choice(64, int(rng.integers(1, 6)), replace=False).tolist():
                value ^= 1 << bit
    pairs = [(one, other) for one in prints for other in prints if ((one ^ other) & (1 << 64) - 1).bit_count() <= 3]
    found = near_links(spark.createDataFrame([(value,) for value in prints], "print long"), limit=limit)
    expected = roots(prints, pairs)
    assert roots(prints, found.collect()) == expected
    joined = dict(map(tuple, connected_components(found).collect()))
    assert {value: joined.get(value, value) for value in prints} == expected


def test_masks_hide_any_three_bits():
    rng = np.random.default_rng(2)
    for depth in (1, 2):
        masks = simhash.cover_masks(depth)
        for _ in range(200):
            different = sum(1 << bit for bit in rng.choice(64, 3, replace=False).tolist())
            assert any(mask & different == 0 for mask in masks)


def test_long_chain_is_one_component(spark):
    edges = spark.range(200).selectExpr("id as low", "id + 1 as high")
    found = connected_components(edges).collect()
    assert len(found) == 200 and {row.root for row in found} == {0}


def test_no_documents(spark):
    docs = no_documents(spark)
    assert exact_groups(docs).count() == near_groups(docs).count() == 0
    assert drop_exact_copies(docs).count() == drop_near_copies(docs).count() == 0
