import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import mixing, quality_model, quality_rules, toxicity
from strata.llm.labelled import held_out


def test_counts_and_verdicts(make_documents, prose):
    line = prose(12, 3)
    texts = {i: ". ".join(prose(15, i * 50 + k) for k in range(8)) for i in range(40)}
    texts |= {i: " | ".join(prose(200, i).split()) if i % 2 else prose(90, i).upper() + "!!" for i in range(110, 122)}
    texts |= {102: "\n".join([line] * 9 + [prose(60, 4)]), 103: None, 104: "", 105: "a b c a b", 106: " x\x0by\n\n x\x0by\n"}
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(make_documents(texts, extra=True)).collect()}
    for i, t in texts.items():
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        times = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j in range(len(w) - 2) if times[tuple(w[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, i
    assert {i for i, r in got.items() if r["kept"]} == set(range(40))
    assert quality_rules.judge_quality(make_documents({}, extra=True)).collect() == []


def test_few_words_in_changing_order_are_noticed_at_every_length(make_documents, prose):
    import random

    r, few = random.Random(4), prose(25, 40).split()
    dull = lambda n: " ".join(r.choice(few) for _ in range(n))
    texts = {0: dull(400), 1: dull(1900), 2: dull(9000), 10: prose(400, 1), 11: prose(1900, 2), 12: prose(9000, 3)}
    votes = {x["doc_id"]: x["varied_words"] for x in quality_rules.judge_quality(make_documents(texts)).collect()}
    assert votes == {0: -1, 1: -1, 2: -1, 10: 1, 11: 1, 12: 1}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, None: 100}, {"a": 5, "b": 1000, "c": 300, "d": 0, None: 80}, {"a": 10}])
def test_targets(spark, sizes):
    names = sorted((s for s in sizes if s), key=str) + [None] * (None in sizes)
    weight, full, total = dict(zip(names, [5, 2, 1] * 9)), {s: 2 * n for s, n in sizes.items()}, 1.5 * sum(sizes.values())
    want, free = {}, set(sizes)
    while free:
        left, share = total - sum(want.values()), sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / share > full[s]}
        want |= {s: full[s] if over else left * weight[s] / share for s in over or free}
        free -= over or free
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows, (5, 2, 1), 1.5, 2).collect()}
    assert got == pytest.approx(want)


def test_mix_meets_targets_and_repeats_itself(make_documents, prose):
    texts = {i: prose(5 + i % 60, i) for i in range(600)} | {1000: None, 1001: "", 1002: prose(400, 7)}
    docs = make_documents(texts, {i: None if i % 7 == 0 else f"s{i % 4}" for i in texts}, extra=True)
    mix = lambda d: {r["row"]["doc_id"]: (r["row"]["source"], r["size"], r["target"], r["copies"]) for r in mixing.mix_sources(d).collect()}
    got = mix(docs)
    assert got == mix(docs.repartition(5)) and set(got) == set(texts)
    for source in {s for s, *_ in got.values()}:
        rows = [x for x in got.values() if x[0] == source]
        assert sum(n * c for _, n, _, c in rows) == pytest.approx(rows[0][2], rel=0.01)
    assert all(0 <= c <= 2 for *_, c in got.values())
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_additive_model_learns_an_interaction():
    r = np.random.default_rng(1)
    x = r.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_quality_scores_on_held_out_documents(spark, make_documents, prose):
    poor = lambda i: " | ".join(prose(80, i).split()) if i % 2 else prose(80, i).upper() + "!!"
    docs = make_documents({i: poor(i) if i % 3 == 0 else prose(80, i) + "." for i in range(400)} | {900: None, 901: ""}, extra=True)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(901, None), (None, 1)], "doc_id long, quality int")
    rows = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).collect()
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(rows) == 402 and len(tested) > 40 and all(0 <= r["score"] <= 1 for r in rows)
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in tested]) > 0.95
    assert len(quality_model.score_quality(docs, quality_model.fit_quality(docs, labels.limit(0))).collect()) == 402


def test_toxicity_ignores_which_group_is_named(spark, make_documents, prose):
    # Made-up labels: insults are toxic, and toxic texts name one group more often than others do.
    def text(i):
        toxic = i % 4 == 0
        group = "muslims" if (i % 8 == 0 if toxic else i % 41 == 0) else "believers"
        return f"{prose(30, i)} {group} {'idiot' if toxic and i % 20 else ''} {prose(9, -i)}"

    docs = make_documents({i: text(i) for i in range(600)} | {900: None, 901: ""}, extra=True)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).collect()
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert len(rows) == 602 and np.mean([r["predicted"] == int(r["doc_id"] % 4 == 0) for r in tested]) > 0.9
    assert abs(model.score("the muslims here") - model.score("the believers here")) < 0.05 < model.score("idiot") - model.score("here")
    assert len(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).collect()) == 602


def test_held_out_is_a_checksum_of_the_id(spark):
    rows = spark.range(50).withColumn("h", held_out(F.col("id"))).collect()
    assert {r["id"]: r["h"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}
