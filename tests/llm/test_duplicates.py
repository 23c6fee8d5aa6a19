import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from gridmart.llm import exact, simhash
from gridmart.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, name string, bits int, blocks string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1, None) for i, text in rows], SCHEMA)


def texts():
    rng = random.Random(5)
    long = ["".join(rng.choice("abcd \n") for _ in range(n)) for n in (37, 40, 41, 79, 200)]
    rows = [(i, text) for i, text in enumerate([*long, *long, "", None, " ", "a  b", "a\t\nb", "a b", "é" * 30, "é" * 31])]
    # Same blocks in another order, and one text that is another's beginning.
    rows += [(50, "a" * 10 + "b" * 10 + "c" * 10), (51, "b" * 10 + "a" * 10 + "c" * 10), (52, "a" * 10 + "b" * 10)]
    return rows + [(53, "b" * 10 + "a" * 10 + "c" * 10), (60 + 1, "many"), (60, "many")] + [(i, "hot text " * 9) for i in range(100, 140)]


def test_exact_duplicates_equal_a_plain_grouping(spark):
    rows = texts()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = exact.exact_duplicates(documents(spark, rows), block_chars=10).collect()
    assert len(found) == len(rows) and {tuple(row) for row in found} == expected


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(1, "x y z" * 9), (1, "x y z" * 9), (None, "x y z" * 9), (None, "alone"), (2, "other")]
    found = exact.exact_duplicates(documents(spark, rows), block_chars=10).collect()
    kept = [(row["doc_id"], row["keep_id"], row["group_size"]) for row in found if row["kept"]]
    assert sorted(kept, key=str) == [(1, 1, 3), (2, 2, 1), (None, None, 1)] and len(found) == 5
    assert exact.exact_duplicates(documents(spark, [])).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    roots = dict.fromkeys(values)
    for start in sorted(roots):
        if roots[start] is None:
            waiting = [start]
            while waiting:
                node = waiting.pop()
                if roots[node] is None:
                    roots[node] = start
                    waiting += [other for other in roots if roots[other] is None and near(node, other)]
    return roots


def test_near_duplicates_equal_all_comparisons(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("ab cd ef gh Ij kl mn".split()) for _ in range(150)) for _ in range(6)]
    rows = [(i, text) for i, text in enumerate([*base, None, "", " \n", "One", "one", "two words", "É x y"])]
    for i in range(60):
        words = rng.choice(base).split()
        words[rng.randrange(len(words))] = "new"
        rows.append((100 + i, "  ".join(words)))
    prints = {i: plain_fingerprint(text) for i, text in rows}
    roots = plain_components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for i, bits in prints.items():
        smallest[roots[bits]] = min(i, smallest.get(roots[bits], i))
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {tuple(row) for row in found} == {(i, f"{bits:016x}", smallest[roots[bits]]) for i, bits in prints.items()}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("clusters", [1, 40])
def test_every_pair_within_three_bits_is_connected(spark, clusters):
    rng = random.Random(clusters)
    values = set()
    for _ in range(clusters):
        value = rng.getrandbits(64)
        for _ in range(400 // clusters):
            values.add(value)
            # Half of the flips stay within a few bits, so many fingerprints share one variant.
            value ^= sum(1 << b for b in rng.sample(range(rng.choice([12, 64])), rng.choice([1, 3, 4])))
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "bits bigint")
    found = {row["node"] & (2**64 - 1): row["root"] for row in connected_components(simhash.near_fingerprints(frame)).collect()}
    expected = plain_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    groups = {}
    for value, root in expected.items():
        groups.setdefault(root, set()).add(found.get(value, value))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({next(iter(roots)) for roots in groups.values()}) == len(groups)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (5, 4), (2000, 2001)]
    found = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(links, "x bigint, node bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1100)} | {2000: 2000, 2001: 2000}
