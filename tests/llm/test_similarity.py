"""Near-duplicates and test items against brute force over all pairs."""

from __future__ import annotations

from usagelens.llm import decontamination, near_duplicates
from usagelens.llm.words import shingles


def sets_of(texts):
    return {key: set(shingles(text).tolist()) for key, text in texts}


def expected_groups(texts):
    sets, links, group = sets_of(texts), {key: 0 for key, _ in texts}, {key: key for key, _ in texts}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {key: (group[key], links[key]) for key in sets}


def test_links_and_groups_equal_brute_force(make_docs, odd_texts):
    found = near_duplicates.link_near_duplicates(make_docs([*odd_texts, (None, "without a key")])).collect()
    assert {r.doc_id: (r.group, r.links) for r in found} == expected_groups(odd_texts)
    assert len(found) == len(odd_texts)


def test_a_large_bucket_is_compared_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    base = [f"w{k}" for k in range(80)]
    texts = [(k, " ".join([*base, f"end{k}"])) for k in range(60)]
    found = near_duplicates.link_near_duplicates(make_docs(texts)).collect()
    assert {(r.group, r.links) for r in found} == {(0, 59)}


def test_one_document_of_each_group_stays(make_docs, odd_texts):
    docs = make_docs([*odd_texts, (None, "without a key")])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    wanted = {key for key, (group, _) in expected_groups(odd_texts).items() if key == group}
    assert {r.doc_id for r in kept.collect()} == wanted | {None}
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_chains_of_links_form_one_group(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 101), (101, 102), (7, 7)]
    found = near_duplicates.connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.group for r in found} == {**{k: 0 for k in range(1, 41)}, 101: 100, 102: 100}


def test_prefixes_get_shorter_for_more_recall():
    lengths = [near_duplicates.prefix_length(0.8, recall) for recall in (0.5, 0.99, 0.999, 0.9999999)]
    assert lengths == sorted(lengths, reverse=True) and lengths[2] == 5


def test_items_are_found_inside_documents_of_any_length(spark, make_docs, odd_texts):
    items = [(1, " ".join(f"q{k}" for k in range(15))), (2, " ".join(f"r{k}" for k in range(70))), (3, None), (4, ""), (5, "one"), (6, "!")]
    long = odd_texts[-4][1]
    texts = [*odd_texts, (900, f"{long} {items[0][1]} {long}"), (901, f"x {items[1][1].upper()}!"), (902, items[1][1][:100]), (902, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_items(make_docs(texts), table).collect()
    words = {key: set(shingles(text).tolist()) for key, text in items}
    wanted = sorted(
        (key, item) for key, text in texts for item, own in words.items() if own and len(own & set(shingles(text).tolist())) >= 0.8 * len(own)
    )
    assert sorted((r.doc_id, r.item_id) for r in found) == wanted
    kept = decontamination.drop_contaminated(make_docs(texts), table)
    assert kept.count() == len(texts) - len([text for key, text in texts if any(k == key for k, _ in wanted) and text != items[1][1][:100]])
    assert decontamination.find_test_items(make_docs(texts), table.limit(0)).count() == 0
