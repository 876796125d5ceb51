"""Word use of sources, against a brute-force version."""

import random
import re
from collections import Counter

from staffline.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def brute_force(rows, least, ranks):
    groups, documents = {}, {}
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        same = {s: c for (other, s), c in groups.items() if other == lang}

        def share(counts, term):
            return 1 + 1_000_000_000 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        found = [(-sum(abs(share(counts, t) - share(c, t)) for t in kept), s.encode(), s) for s, c in same.items() if s != source]
        out += [(lang, source, "pair", s, -v, at) for at, (v, _, s) in enumerate(sorted(found), 1)]
        every = sum(same.values(), Counter())
        found = sorted((share(every, t) - share(counts, t), t.encode(), t) for t in kept if counts[t])
        out += [(lang, source, "term", t, -v, at) for at, (v, _, t) in enumerate(found[:ranks], 1) if v < 0]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["a", "ab", "abc", "abcd", "abcde", "abcdefgh", "abcdefghi", "Abc", "été", "étés", "東京", "x" * 40, "x" * 41, "it's", "b2b"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s2", "S3", "", None]), "taken", 1)
            for i in range(150)]
    rows += [(900, None, "en", "silent", None, None), (901, "only here", "de", "s1", None, None), (902, "", "de", "s2", None, None), rows[0], rows[0]]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=12, ranks=4).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 12, 4)


def test_no_rows_give_no_result(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
