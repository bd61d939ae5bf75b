"""Tries held against rebuilt conversations put together in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from deliverylens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, low string"


def plain_trie(rows, source, head) -> list[tuple]:
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [turn[2:] for turn in sorted(own)] for conv, own in stored.items()}
    rebuilt = {c: tuple(stored.get(source(c), [])[: head(c)] + own[head(c) :]) for c, own in stored.items()}
    members = defaultdict(list)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    result = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        subtree = list(below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        leaves = sum(not children[n] for n in subtree)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, digest))
    return sorted(result)


def check(spark, rows, plain_source, plain_head, **expressions):
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, prefix_trie(turns, **expressions).collect())) == plain_trie(rows, plain_source, plain_head)


def test_trie_of_random_conversations(spark):
    # Made-up talk over few words, so that beginnings meet by chance, too.
    draw = random.Random(4)
    rows = []
    for conv in range(180):
        for turn in range(draw.choice([1, 2, 3, 3, 7])):
            rows.append((conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "é", "", None])))
    rows += [(205, 0, "user", "yes"), (205, 1, "user", "no"), (207, None, "user", "last"), (207, -1, "user", "later")]
    rows += [(1000, 0, "user", "yes")] * 3 + [(None, 0, "user", "nowhere"), (1001, None, None, None)]
    conv = F.col("conv_id")
    check(
        spark,
        rows,
        lambda c: c - c % 100,
        lambda c: zlib.crc32(str(c).encode()) % 6,
        source=conv - conv % 100,
        head=F.crc32(conv.cast("string")) % 6,
    )


def test_common_beginning_long_talk_and_no_rows(spark):
    rows = [(conv, 0, "user", "hello") for conv in range(300)] + [(conv, 1, "assistant", f"{conv // 2}") for conv in range(300)]
    rows += [(7, turn, "user", "on " * turn) for turn in range(2, 400)]
    check(spark, rows, lambda c: c, lambda c: 0, source=F.col("conv_id"), head=F.lit(0))
    check(spark, [], lambda c: c, lambda c: 0, source=F.col("conv_id"), head=F.lit(0))
