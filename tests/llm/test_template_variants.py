"""Near-copy classes among many variants of one template, by brute force."""

import random

from courtline.llm import near_copies


def test_variants_of_a_template_have_the_classes_of_all_pairs(spark):
    # Made-up words; each text changes up to eight of the template's.
    rng = random.Random(3)
    template = [f"w{i}" for i in range(150)]
    texts = []
    for n in range(60):
        words = list(template)
        for at in rng.sample(range(150), n % 9):
            words[at] = f"new{n}x{at}"
        texts.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 5 * len(a & b) >= 4 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.classes(docs).collect()} == dict(enumerate(label))


def test_texts_that_differ_in_repeats_alone_are_near_copies(spark):
    texts = []
    for i in range(8):
        once = " ".join(f"t{i}w{j}" for j in range(100))
        texts += [once, once + f" {' '.join(f't{i}r{j}' for j in range(10))}" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.classes(docs).collect()} == {i: i // 2 * 2 for i in range(16)}
