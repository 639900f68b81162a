"""Hard negatives, spelling variants and class models against plain versions on small made-up rows."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tastemap.llm import class_models, spelling

VECTORS = "id long, label int, vector array<long>, rank string"


def plain_negatives(rows, anchors, positives, negatives, low, high):
    found, rows = set(), {i: (label, v) for i, label, v, _ in rows if None not in (i, label, v) and None not in v}
    for a in anchors & set(rows):
        score = {i: sum(x * y for x, y in zip(v, rows[a][1])) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:positives]:
            fits = [i for i in order if rows[i][0] != rows[a][0] and low * score[p] <= 100 * score[i] <= high * score[p]]
            found |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:negatives])}
    return found


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_near_words_equal_all_pairs(spark, most):
    random = np.random.default_rng(2)
    words = {"".join(random.choice(list("abß"), random.integers(6, 10))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "über𝄞aus", "übe𝄞aus"}
    wanted = {(a, b) for a, b in combinations(sorted(words), 2) if edits(a, b) <= most}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), most).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_pivots_are_the_cheapest_that_do_not_overlap():
    assert spelling.pivots([(0, 5), (1, 1), (2, 2), (4, 9)], 2) == [0, 2]
    assert spelling.pivots([(0, 5), (1, 1), (2, 2), (3, 3)], 2) == [1, 3]
    assert spelling.pivots([(0, 1), (2, 1), (3, 0), (5, 4)], 3) == [0, 3, 5]


def test_variants_follow_forms_to_the_root(spark, documents):
    counts = {"keyboard": 200, "keyboart": 30, "kexboart": 5, "kexboarts": 1, "keyboarx": 30, "unrelated": 7, "short": 90, "tiedforma": 25, "tiedformb": 25, "tiedform": 5}
    texts = [None, "", "123 ...", *(f"{w.capitalize()}, {w.upper()}!" if i % 2 else f"{w} 1{w}" for w, n in counts.items() for i in range(n))]
    found = {r.word: r for r in spelling.spelling_forms(spelling.word_counts(documents(texts), min_count=4)).collect()}
    seen = Counter(re.sub("[^a-z]", "", w.lower()) for t in texts for w in re.findall("[A-Za-z]+", t or ""))
    assert {w: r.n for w, r in found.items()} == {w: n for w, n in seen.items() if len(w) >= 6 and n >= 4}
    assert (found["kexboart"].form, found["kexboart"].root, found["kexboart"].form_n) == ("keyboart", "keyboard", 60)
    assert (found["keyboard"].form, found["keyboard"].root, found["keyboard"].n_near) == (None, "keyboard", 2)
    assert (found["tiedform"].form, found["tiedform"].n_near) == ("tiedforma", 2)
    assert (found["unrelated"].n_near, found["unrelated"].root) == (0, "unrelated")
    assert spelling.spelling_forms(spelling.word_counts(documents([]))).count() == 0


def test_class_models_find_rude_texts_they_never_saw(spark, documents, prose):
    rude = ["blockhead", "dimwit", "numbskull", "nitwit"]  # mild stand-ins, put into made-up prose
    bad = lambda i: i % 4 == 0
    text = lambda i: " ".join(w for k, w in enumerate(prose(i, 120).split()) for w in ([w, rude[(i + k) % 4].upper()] if bad(i) and k % 30 == 5 else [w]))
    docs = documents([*map(text, range(400)), None, "", "!!!", text(0) * 50])
    labels = spark.createDataFrame([*((i, int(bad(i))) for i in range(300)), (1, None), (None, 1), (400, 1), (7, 5)], "doc_id long, toxic int")
    model = class_models.learn(docs, labels, "toxic")
    scored = {r.doc_id: r.score for r in class_models.with_scores(docs.withColumnRenamed("source", "score"), model).collect()}
    wrong = [i for i in range(300, 400) if (scored[i] >= 0.5) != bad(i)]
    assert len(wrong) <= 2 and scored[403] >= 0.5
    assert scored[400] == scored[401] == scored[402] < 0.5
    again = class_models.learn(docs.repartition(7), labels, "toxic")
    assert (again.slope, again.offset) == (model.slope, model.offset)


def test_class_models_without_labels(spark, documents):
    docs = documents(["some text", None])
    nothing = class_models.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"), "toxic")
    one_class = class_models.learn(docs, spark.createDataFrame([(0, 0)], "doc_id long, toxic int"), "toxic")
    for model in (nothing, one_class):
        assert all(0 <= r.score <= 1 for r in class_models.with_scores(docs, model).collect())


def test_class_models_learn_from_bounded_texts(documents, prose, spark):
    docs = documents([prose(i, 50) for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    size = max(len(prose(i, 50)) for i in range(40))
    small = class_models.learn(docs, labels, "toxic", sample_bytes=4 * size)
    assert len(small.words.keys) <= len(class_models.learn(docs, labels, "toxic").words.keys)
