"""Groups of near copies, compared with all pairs. The texts are made up for the test."""

import random

from cellspark.llm import jaccard_join


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def all_pairs_components(texts):
    sets = {name: shingles(text) for name, text in texts.items()}
    label = {name: name for name in texts}

    def root(name):
        while label[name] != name:
            name = label[name]
        return name

    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {name: root(name) for name in texts}


def edited(rng, words, edits, spots, fillers):
    """A copy with some words replaced; few spots and fillers make copies share their edits."""
    words = list(words)
    for at in rng.sample(spots, edits):
        words[at] = rng.choice(fillers)
    return words[:len(words) - rng.choice([0, 0, 0, 12, 30])]


def test_links_between_copies_that_are_far_from_the_hub(spark):
    found_apart = 0
    for seed in range(3):
        rng = random.Random(seed)
        template = [f"w{i}" for i in range(120)]
        spots = list(range(4, 120, 9))
        texts = {i: " ".join(edited(rng, template, rng.randint(0, 7), spots, ["x", "y"])) for i in range(150)}
        expected = all_pairs_components(texts)
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {r.doc_id: r.component_id for r in jaccard_join.components(docs).collect()}
        assert got == expected
        found_apart += len(set(expected.values()))
    assert found_apart > 3


def test_pairs_left_over_by_hubs_are_found(spark):
    """Two copies that share their edits link with each other, and with no other copy."""
    words = [f"w{i}" for i in range(100)]
    far = list(words)
    for at in range(5, 95, 15):
        far[at] = "edit"
    near_far = far[:-1] + ["end"]
    texts = {i: " ".join(words[:97] + [f"own{i}", "b", "c"]) for i in range(6)} | {10: " ".join(far), 11: " ".join(near_far)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.components(docs).collect()}
    assert got == {**{i: 0 for i in range(6)}, 10: 10, 11: 10}
