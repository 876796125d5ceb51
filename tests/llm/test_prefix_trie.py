"""The tree of common beginnings, against a brute-force version."""

import random
from hashlib import sha256

import pytest

from staffline.llm.prefix_trie import member_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, sequence string, shard long"


def brute_force(convs):
    """Nodes from {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        ends = sorted(c for c in ids if len(convs[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def result(nodes, members):
    digests = {bytes(r["sequence"]): r["ends_sha256"] for r in member_digests(members).collect()}
    none = sha256(b"").hexdigest()
    return sorted(((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"],
                    digests[bytes(r["sequence"])] if r["sequence"] else none) for r in nodes.collect()), key=repr)


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_equals_brute_force(spark, shard_turns):
    rng = random.Random(5)
    # Made-up turns.
    said = [("user", "hi"), ("user", "help me"), ("assistant", "hi"), ("assistant", "sure, ó"), ("", "")]
    convs = {i: rng.choices(said[:3], k=rng.randrange(5)) for i in range(60)}
    convs |= {i: [said[0], said[3], said[4]] for i in range(100, 140)} | {200: rng.choices(said, k=60), -3: [said[0]] * 9}
    rows = [(i, at if at else None, role or None, text or None, "taken", 1) for i, turns in convs.items() for at, (role, text) in enumerate(turns) if at or role]
    rows += [(i, None, None, None, None, None) for i in convs] + [(None, 1, "user", "nobody's", None, None)]
    rng.shuffle(rows)
    assert result(*prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns)) == brute_force(convs)


def test_no_conversations_give_no_nodes(spark):
    nodes, members = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and member_digests(members).count() == 0
