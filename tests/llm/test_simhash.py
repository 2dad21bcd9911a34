"""SimHash groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from gamelake.llm.components import smallest_reachable
from gamelake.llm.simhash import drop_near_duplicates, near_duplicates, trie_self_join
from tests.llm.rows import ODD_TEXTS, documents


def groups(values, near):
    """Smallest place in reach of each value, by looking at all pairs."""
    labels = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if near(a, b) and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if x == high else x for x in labels]
    return labels


def test_trie_join_as_all_pairs():
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(8)]
    values = sorted({c ^ sum(1 << b for b in draw.sample(range(64), k)) for c in centres for k in (0, 1, 2, 3, 4, 5) * 8})
    found = trie_self_join(np.array(values, dtype=np.uint64), 16, 3)
    assert found.tolist() == groups(values, lambda a, b: a >> 48 == b >> 48 and (a ^ b).bit_count() <= 3)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_documents(spark):
    draw = random.Random(6)
    words = [draw.choices("abcdefgh", k=150) for _ in range(6)]
    texts = [*ODD_TEXTS[:8]]
    for w in words * 6:
        changed = w[:]
        changed[draw.randrange(150)] = draw.choice("aBc")
        texts.append(" ".join(changed))
    rows = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    plain = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in rows] == plain
    assert [r.component_id for r in rows] == groups(plain, lambda a, b: (a ^ b).bit_count() <= 3)
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


def test_components_of_long_chains(spark):
    places = list(range(100, 160))
    random.Random(7).shuffle(places)
    links = [*zip(places, places[1:]), (5, 4), (4, 4), (None, 3)]
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(places, 100), 4: 4, 5: 4}
    assert len(found) == 62


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
