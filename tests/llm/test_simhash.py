import random
import re
from collections import defaultdict

import xxhash

from mendspark.llm import simhash
from tests.llm.conftest import SCHEMA, rows_of


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(fingerprints):
    """Smallest id reachable over links of at most two differing bits, comparing all pairs."""
    label = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i in fingerprints:
            for j in fingerprints:
                if label[i] < label[j] and (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
                    label[j], changed = label[i], True
    return label


def test_fingerprints_and_groups_match_comparing_all_pairs(spark):
    draw = random.Random(1)
    base = [" ".join(draw.choice("Alpha beta gamma Delta epsilon zeta eta theta".split()) for _ in range(120)) for _ in range(12)]
    texts = base + [t + " omega" for t in base[:6]] + ["one", "one two", "", None, " \x0b\x0c ", "A B c", base[0]]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    slow = {k: slow_fingerprint(t) for k, t in enumerate(texts, 1)}
    assert {k: r.fingerprint % (1 << 64) for k, r in got.items()} == slow
    assert {k: r.component_id for k, r in got.items()} == components(slow)


def test_links_connect_everything_within_two_bits(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(120):  # chains, so that groups are wider than two bits
        values.append(draw.choice(values) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    values += [0, 3, 1 << 63, (1 << 64) - 1]
    fingerprints = dict(enumerate(sorted(set(values))))
    entries = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, k) for k, v in fingerprints.items()], "fp long, doc_id long")
    links = defaultdict(set)
    for row in simhash.fingerprint_links(entries).collect():
        links[row.a].add(row.b)
        links[row.b].add(row.a)
    label, want = {}, components(fingerprints)
    for k in fingerprints:
        waiting = [k] if k not in label else []
        while waiting:
            at = waiting.pop()
            if at not in label:
                label[at] = k
                waiting += links[at]
    assert label == want


def test_odd_rows(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert group[1] == group[2] == 1 and group[3] == group[4] == group[6] == 3
    assert {r.component_id for r in rows if r.doc_id is None} == {1, 3}
    assert simhash.near_duplicates(no_documents).count() == 0
