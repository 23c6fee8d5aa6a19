"""Company groups against a plain graph search. Names and ids are made up for the test."""

import random

import pytest

from gridmart.operators.groups import linked_groups
from gridmart.plans.analytics import operator_identity_groups

PAIR = "lead_party_name string, lead_party_id string"


def _search(links):
    """Each node's smallest linked node, by walking the links."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_groups_equal_a_graph_search(spark, shape):
    rng = random.Random(7)
    numbers = rng.sample(range(1000), 120)
    links = {
        "random": [(rng.choice(numbers), rng.choice(numbers)) for _ in range(90)],
        "chain": list(zip(numbers, numbers[1:])),
        "star": [(number, max(numbers)) for number in numbers],
    }[shape]
    found = linked_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert {row["node"]: row["label"] for row in found} == _search(links) and len(found) == len(_search(links))


def test_names_and_ids_of_one_company_meet(spark):
    units = [
        ("Volt Ltd", "V1"), ("VOLT LTD ", "V2"), ("Volt Holdings", "V2"), ("Volt Holdings", None), ("Vólt Ltd", "V3"),
        (None, "V3"), (" \t", "V1"), ("Alone", None), ("Alone", "  "), ("None", "N"), ("Volt Ltd", "V1"),
    ]
    published = [("volt holdings", "V9"), ("None", "V3"), ("Alone", "None"), ("", "V1")]
    found = operator_identity_groups(spark.createDataFrame(units, PAIR), spark.createDataFrame(published, PAIR))
    volt = ("VOLT LTD ", 4, 3)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("Volt Ltd", "V1", *volt), ("VOLT LTD ", "V2", *volt), ("Volt Holdings", "V2", *volt), ("Volt Holdings", None, *volt),
        ("volt holdings", "V9", *volt), ("Vólt Ltd", "V3", "Vólt Ltd", 1, 1), ("Alone", None, "Alone", 1, 0), ("None", "N", "None", 1, 1),
    ]))
    assert operator_identity_groups(spark.createDataFrame([], PAIR), spark.createDataFrame([], PAIR)).count() == 0
