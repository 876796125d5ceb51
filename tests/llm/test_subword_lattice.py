"""Text probabilities, against brute force and on texts held out."""

import base64
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.test_texts import prose
from staffline.llm.subword_lattice import Pieces, lattice_scores

SCHEMA = "doc_id long, text string, lang string, score string, row long"


def vocabulary(*longer: bytes) -> bytes:
    return b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate([*(bytes([b]) for b in range(256)), *longer]))


def test_all_splits_count():
    pieces = Pieces(vocabulary(b"ab", b" a", b"bc", b" abc", b"\xc3\xa9", b"a b", b"AB"))
    assert b"a b" not in pieces.usable and b"AB" not in pieces.usable
    scores = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces.usable))))
    share = dict(zip(pieces.usable, np.exp(scores)))

    def splits(text):
        return sum(share[text[:k]] * splits(text[k:]) for k in range(1, len(text) + 1) if text[:k] in share) if text else 1.0

    words = [b"abc", b"a", b"\xc3\xa9ab", b"bcbcbcab", b"zz"]
    got = np.exp(pieces.log_probabilities(words, scores))
    assert np.allclose(got, [splits(b" " + w) for w in words])


def corpus():
    """Made-up prose in two styles with a shared word, odd rows and repeated ones."""
    rows = [(i, " ".join(f"{w}{'o' if i % 2 else 'en'}" if len(w) > 4 else w for w in prose(80, i % 40).split()), "es" if i % 2 else "de") for i in range(160)]
    rows += [(200, None, None), (201, "", "de"), (202, "Unheard-of \t wörds here", None), (203, "x" * 3000, "fr"), rows[0], rows[0]]
    return [(*r, "taken", 1) for r in rows]


@pytest.mark.parametrize("frequent_words", [3, 100_000])
def test_counts_and_base_equal_brute_force(spark, frequent_words):
    rows = corpus()
    tokens = [[*(r[1] or "").encode().lower().split(), None] for r in rows]
    train = Counter(t for r, found in zip(rows, tokens) if r[0] % 3 for t in found)
    total = sum(train.values())
    want = sorted((r[0], r[0] % 3 == 0, len(found), sum(t in train for t in found), total,
                   round(sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in found), 6)) for r, found in zip(rows, tokens))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        got = lattice_scores(spark.createDataFrame(rows, SCHEMA), file.read(), F.col("doc_id") % 3 != 0, frequent_words=frequent_words).collect()
    assert sorted((*r[:5], round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)
    prose_rows = [r for r in got if r["held_out"] and r["doc_id"] < 200]
    assert sum(r["score"] for r in prose_rows) > sum(r["base_score"] for r in prose_rows)


def test_nothing_to_learn_from(spark):
    lines = vocabulary(b"ab")
    assert lattice_scores(spark.createDataFrame([], SCHEMA), lines, F.lit(True)).count() == 0
    row, = lattice_scores(spark.createDataFrame([(1, "ab ab", "en", None, None)], SCHEMA), lines, F.lit(False)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and math.isfinite(row["score"])
