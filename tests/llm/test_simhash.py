"""SimHash classes, against comparing all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.building import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.test_scale import get_executed_plan
from wiretally.llm.corpus import read_corpus_table, saved
from wiretally.llm.queries import simhash_classes
from wiretally.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from wiretally.operators.components import least_connected


def naive_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[at : at + 3]) for at in range(max(bool(words), len(words) - 2))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def naive_hamming_pairs(values, distance: int) -> set[tuple]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(values)), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def naive_connected_components(nodes, links) -> dict:
    members = {node: frozenset([node]) for node in nodes}
    for one, other in links:
        if other not in members[one]:
            members.update(
                dict.fromkeys(joined := members[one] | members[other], joined)
            )
    return members


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 16), (1, 16), (2, 1000), (2, 4), (3, 30)]
)
def test_links_are_true_and_connect_what_all_pairs_would(spark, distance, crowd):
    chance = random.Random(distance)
    values = {0, -1, -(2**63)}
    for size in (2, 3, 3, 5, 20, 150):
        centre = chance.getrandbits(64)
        for _ in range(size):
            values.add(
                (
                    centre
                    ^ sum(
                        1 << bit
                        for bit in chance.sample(range(64), chance.randint(0, 3))
                    )
                )
                - 2**63
            )
    table = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    found = link_fingerprints(table, distance, crowd).where("fingerprint != other")
    links = {tuple(sorted(link)) for link in found.collect()}
    assert links <= naive_hamming_pairs(values, distance)
    assert naive_connected_components(values, links) == naive_connected_components(
        values, naive_hamming_pairs(values, distance)
    )


def test_recorded_documents_and_near_copies_of_some(spark, recorded_tables, tmp_path):
    rows = (
        read_corpus_table(spark, recorded_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows += [
        (-1 - doc_id, f"{text} with four more words") for doc_id, text in rows[:100]
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    prints = {doc_id: naive_simhash(text) for doc_id, text in rows}
    classes = naive_connected_components(
        prints.values(), naive_hamming_pairs(prints.values(), 2)
    )
    least = {}
    expected = [
        (n, f"{bits:016x}", least.setdefault(classes[bits], n))
        for n, bits in sorted(prints.items())
    ]
    assert sorted(simhash_classes(spark, str(tmp_path)).collect()) == expected
    assert len(least) < len(set(prints.values()))


def test_odd_rows_get_a_class_and_one_row_of_each_class_stays(spark):
    long = generate_text(1, 100_000)
    rows = [
        (5, None),
        (4, " \n"),
        (None, "Two words"),
        (9, "two\tWORDS"),
        (9, "two\tWORDS"),
        (9, "É"),
        (None, "é"),
    ]
    rows += [(20, long), (21, long + " more")]
    table = with_conflicting_columns(documents(spark, rows))
    found = [
        (doc_id, bits % 2**64, least)
        for doc_id, bits, least in cluster_near_duplicates(table).collect()
    ]
    expected = zip(rows, [4, 4, 9, 9, 9, 9, None, 20, 20])
    assert to_sorted_tuples(found) == to_sorted_tuples(
        (n, naive_simhash(text), least) for (n, text), least in expected
    )
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert to_sorted_tuples(row[:2] for row in kept.collect()) == to_sorted_tuples(
        rows[n] for n in (1, 3, 5, 6, 7)
    )
    assert drop_near_duplicates(table.limit(0)).isEmpty()


def test_dropping_near_duplicates_broadcasts_no_signatures(spark, monkeypatch):
    plans = []

    def noting_its_plan(step):
        def noted(rows, *more):
            plans.append(get_executed_plan(rows))
            return step(rows, *more)

        return noted

    for step in (saved, least_connected):
        monkeypatch.setattr(
            f"wiretally.llm.simhash.{step.__name__}", noting_its_plan(step)
        )
    kept = drop_near_duplicates(
        documents(spark, [(n, generate_text(n % 10, 50)) for n in range(20)])
    )
    assert sorted(row.doc_id for row in kept.collect()) == list(range(10))
    assert any("wildcard" in plan for plan in plans) and any(
        "halfway" in plan for plan in plans
    )
    assert not any("Broadcast" in plan for plan in [*plans, get_executed_plan(kept)])


def test_classes_are_joined_to_their_documents_without_a_broadcast(spark):
    classes = cluster_near_duplicates(
        documents(spark, [(n, generate_text(n % 2, 50)) for n in range(4)])
    )
    assert sorted((row.doc_id, row.component_id) for row in classes.collect()) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert "Broadcast" not in get_executed_plan(classes)
