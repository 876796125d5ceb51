"""Operators over whole tables, against brute force on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from staffline.llm import benchmark_leaks, kd_shards, overlap_join, repeats, secret_scan
from llm.test_texts import prose

SCHEMA = "doc_id long, text string, source string, n_chars long, shard string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", len(t or ""), "taken") for i, t in texts], SCHEMA)


def corpus():
    """Exact and near copies, shared passages, short, empty, null and repeated texts."""
    base, passage = prose(120, 1), prose(70, 2)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (5, 40, 90)]
    half = " ".join(words[:60]) + " " + prose(60, 3)
    texts = [base, base, *near, half, f"{prose(40, 4)} {passage} {prose(40, 5)}", f"{prose(50, 6)} {passage}", "a b", "A  b", "", None,
             "tick " * 300]
    return [*enumerate(texts), (0, base), (None, near[0])]


def test_groups_equal_brute_force(spark):
    rows = [(i, t) for i, t in corpus() if i is not None]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    want = sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows)))
    for block_sets in (1, 10_000):
        got = overlap_join.overlap_groups(table(spark, rows), block_sets=block_sets).select("doc_id", "n_shingles", "component_id")
        assert sorted(map(tuple, got.collect())) == want
    assert overlap_join.overlap_groups(table(spark, [])).count() == 0


def test_quoted_passages_bring_no_texts_together(spark):
    passage = prose(12, 99)
    rows = [(n, f"{prose(30, 100 + n)} {passage}") for n in range(40)]
    sets = overlap_join.whole_sets(table(spark, rows), table(spark, rows).selectExpr(
        "doc_id AS key", "xxhash64(text) AS first_text", "doc_id AS first_id"), "doc_id", "text", 5)
    assert sets.count() == 40 and overlap_join.block_members(sets, 80, 10_000).count() == 0


def test_block_groups_equal_brute_force(monkeypatch):
    rng, looked_up = np.random.default_rng(5), []
    families = [rng.integers(0, 1 << 60, 100) for _ in range(3)]
    sets = []
    for n in range(240):
        shingles = families[0 if n % 4 else n % 3].copy()
        shingles[:n % 30] = rng.integers(0, 1 << 60, n % 30)
        sets.append(np.unique(rng.permutation(shingles)))
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared) and want[i] != want[j]:
                want = [want[j] if g == want[i] else g for g in want]
    linked = overlap_join.BlockSearch.linked
    monkeypatch.setattr(overlap_join.BlockSearch, "linked", lambda self, at: looked_up.append(at) or linked(self, at))
    for long_list in (2, 256):
        monkeypatch.setattr(overlap_join, "LONG_LIST", long_list)
        looked_up.clear()
        got = overlap_join.BlockSearch(sets, 80).groups().tolist()
        assert len(set(zip(got, want))) == len(set(got)) == len(set(want))
        assert len(looked_up) < len(sets) * 0.7


def test_long_texts_are_sampled_no_longer_than_others(spark):
    described = overlap_join.described_sets(table(spark, [(1, prose(3000, 1)), (2, prose(20, 2))]), "doc_id", "text", 5, 80)
    got = {r["id"]: r for r in described.collect()}
    assert got[1]["n_shingles"] > 1000 and len(got[1]["listed"]) == overlap_join.SAMPLE
    assert len(got[2]["listed"]) == got[2]["n_shingles"] == 16


def test_rows_that_no_join_needs_are_left_out(spark):
    rows = spark.range(5000).withColumn("other", F.lit(1))
    wanted = spark.range(0, 5000, 50).withColumnRenamed("id", "key")
    left = {r["id"] for r in overlap_join.narrowed(rows, "id", wanted, "key").collect()}
    assert set(range(0, 5000, 50)) <= left and len(left) < 120


def test_one_document_of_each_group_stays(spark):
    kept = overlap_join.one_of_each_group(table(spark, corpus()))
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {5, 6, 7, 8, 10, 11, 12} <= set(ids) and not {1, 9} & set(ids)
    assert kept.columns == ["doc_id", "text", "source", "n_chars", "shard"]


@pytest.mark.parametrize("bucket_entries", [1, 50_000])
def test_repeats_equal_brute_force(spark, bucket_entries):
    rows = [(i, t) for i, t in corpus() if i is not None]
    size = 400
    count, data = {}, [(i, (t or "").encode()) for i, t in rows]
    for _, d in data:
        for at in range(len(d) - size + 1):
            count[d[at:at + size]] = count.get(d[at:at + size], 0) + 1
    want = []
    for i, d in data:
        gone = bytearray(len(d))
        for at in range(len(d) - size + 1):
            if count[d[at:at + size]] > 1:
                gone[at:at + size] = b"\1" * size
        want.append((i, len(d), sum(gone), bytes(x for x, g in zip(d, gone) if not g)))
    got = repeats.without_repeats(table(spark, rows), bucket_entries=bucket_entries).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got) == sorted(want)


def test_shards_hold_every_row_once(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(200)) for i in range(3000)] + [(7, "x"), (7, "x"), (None, None)]
    got = kd_shards.kd_shards(table(spark, rows), 7, ["source", "n_chars"]).collect()
    sizes, slots = {}, {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(rows) and sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 7 + 3 * 216
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.kd_shards(table(spark, []), 4, ["source"]).count() == 0


def test_short_items_are_found_in_long_documents(spark):
    item, other = prose(20, 21), prose(18, 22)
    words = item.split()
    part = " ".join(words[:10])
    rows = [(1, f"{prose(400, 23)} {item.upper()} {prose(400, 24)}"), (2, f"{prose(30, 25)} {part}"), (3, " ".join(words[1:])),
            (4, None), (5, ""), (None, item)]
    items = spark.createDataFrame([(1, item), (2, other), (3, "a b"), (4, None)], "item_id long, text string")
    got = benchmark_leaks.leaked_items(table(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (3, 1), (None, 1)}
    assert benchmark_leaks.leaked_items(table(spark, []), items).count() == 0


def test_items_of_few_words_are_found_whole(spark):
    rows = [(1, f"{prose(30, 31)} Who wrote Hamlet? {prose(30, 32)}"), (2, "who wrote it, Hamlet"), (3, "昨日、東京の天気はとても良かったです。"), (4, "東京の空"), (5, "Paris")]
    items = spark.createDataFrame([(1, "who wrote hamlet"), (2, "東京の天気はとても良かった"), (3, "paris"), (4, "?")], "item_id long, text string")
    got = benchmark_leaks.leaked_items(table(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (3, 2), (5, 3)}


def test_forest_tells_secrets_from_identifiers(spark):
    rng = random.Random(11)
    hexes = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    # made-up credentials and harmless values of the same form
    rows, secret = [], set()
    for i in range(120):
        value = hexes()
        if i % 3 == 0:
            secret.add(value)
            rows.append((i, f'{prose(8, i)} api_key = "{value}" and more'))
        elif i % 3 == 1:
            rows.append((i, f"{prose(8, i)} commit: {value} fixes it"))
        else:
            rows.append((i, f"{prose(8, i)} order {rng.randrange(10**15, 10**16)} came"))
    texts = table(spark, [*rows, (500, None), (501, "")])
    found = secret_scan.scan_secrets(texts)
    values = {r["value"] for r in found.collect()}
    assert values == secret
    clean = secret_scan.redact(texts, found)
    assert clean.count() == len(rows) + 2 and clean.columns == texts.columns
    assert not any(s in (r["text"] or "") for r in clean.collect() for s in secret)
    assert secret_scan.scan_secrets(table(spark, [])).count() == 0


def test_names_of_credentials_count_in_any_case(spark):
    # Names and values are made up for the test.
    names = ["token", "SECRET", "Password", "passwd", "PWD", "api_key", "ApiKey", "access-key", "PRIVATE_KEY", "auth", "Bearer", "credential"]
    assert all(any(part in name.lower() for part in secret_scan.NAME_PARTS) for name in names)
    rows = [*((n, f"{prose(20, n)} {name}: Xq7{n}zz") for n, name in enumerate(names)), (50, prose(20, 50)), (51, "id a1b2c3d4e5f6a7b8c9"), (52, None)]
    found = secret_scan.candidates(table(spark, rows), "doc_id", "text", "source").collect()
    assert {(r["id"], r["value"]) for r in found} == {*((n, f"Xq7{n}zz") for n in range(len(names))), (51, "a1b2c3d4e5f6a7b8c9")}


def test_secrets_are_found_after_an_observation(spark):
    """A session that has observed a job can't be sent to tasks, so nothing that tasks get may hold it."""
    watched = Observation("rows")
    spark.range(3).observe(watched, F.count("*").alias("n")).collect()
    assert watched.get == {"n": 3}
    # Made up for this test.
    texts = table(spark, [(1, 'token = "q7Zr2Lk9Xv4Tn8Wc3Yb6"'), (2, "order 12345678901234567890")])
    assert [r["doc_id"] for r in secret_scan.scan_secrets(texts).collect()] == [1]


def test_secrets_are_found_in_every_form_of_assignment(spark):
    rng = random.Random(12)
    # made-up credentials: long, short and without a digit
    long, short, letters = "0123abcd4567ef89a1b2c3d4e5f60718", "k3v9x2qp", "QmXkTvZpLwRn"
    forms = ["API_KEY={}", "export DB_PASSWORD={}", "see https://example.com/some/long/path?api_key={}&page=2", "token:{}", "secret: '{}'",
             'password = "{}"', '{{"auth_token": "{}"}}']
    rows = [(i, f"{prose(8, i)}\n{form.format(value)}\n{prose(8, i)}") for i, (form, value) in
            enumerate((f, v) for f in forms for v in (long, short, letters))]
    rows += [(100 + i, f"{prose(8, i)} commit={rng.randrange(16**39, 16**40):x} max_tokens={rng.randrange(1000, 9999)} password=$PASSWORD") for i in range(30)]
    texts = table(spark, rows)
    found = secret_scan.scan_secrets(texts)
    assert sorted((r["doc_id"], r["value"]) for r in found.collect()) == [(i, (long, short, letters)[i % 3]) for i in range(3 * len(forms))]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(texts, found).collect()}
    assert all(("[SECRET]" in text) == (i < 100) for i, text in clean.items())
    assert not any(value in text for text in clean.values() for value in (long, short, letters))
