"""Corpus operators against brute-force versions, on small rows that include odd ones.

All texts, addresses and conversations here are made up for the tests.
"""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (chat_format, decontamination, mixing, near_dedup, nearest, phrase_dedup, quality, sharding,
                          suffix_dedup, url_filter)

DOCS = "doc_id long, text string, source string, size long, shard string"


def _words(rng, n):
    return [rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz Ab CD é ß".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(_words(rng, rng.randrange(1, 120))) for _ in range(60)]
    passage = " ".join(_words(rng, 45))
    texts += [t + "\n" + passage + "\t" + t[:30] for t in texts[:12]]
    for text in texts[10:25]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += texts[:6] + [None, None, "", " \n", "one", "a" * 700, "so so " * 150, " ".join(_words(rng, 6000))]
    found = [(i, t, [None, "x", "y", "z"][i % 4], 1, "old") for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, "no id " * 50, "x", 1, "old")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("block", [400, 1])
def test_near_duplicates_match_all_pairs(docs, rows, empty, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)

    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in sets}
    for _ in range(3):
        for i in sets:
            for j in sets:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
               for r in got if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({None: 1} | {i: 1 for i, c in component.items() if i == c})
    assert near_dedup.near_duplicates(empty).count() == 0


def test_pages_of_one_template_are_compared_by_their_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    rng = random.Random(5)
    # made-up pages: a common frame around words of their own, some of them edited copies of others
    frame = _words(rng, 12)
    own = [_words(rng, 25) for _ in range(150)]
    own += [words[:-1] + ["edited"] for words in own[:60]]
    texts = [" ".join(frame + words) for words in own] + [f"page not found here {i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert got == {i: i - 150 if 150 <= i < 210 else i for i in range(len(texts))}


def test_repeated_bytes_match_brute_force(docs, rows, empty):
    bodies = [(r[1] or "").encode() for r in rows]
    counts = Counter(b[i:i + 60] for b in bodies for i in range(len(b) - 59))
    want = Counter()
    for r, body in zip(rows, bodies):
        gone = np.zeros(len(body) + 1, int)
        for i in range(len(body) - 59):
            if counts[body[i:i + 60]] > 1:
                gone[i:i + 60] = 1
        want[r[0], int(gone.sum()), int((np.diff(gone, prepend=0) > 0).sum()), bytes(b for b, g in zip(body, gone) if not g)] += 1
    got = suffix_dedup.remove_repeated_bytes(docs, 60).collect()
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in got)
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0


def test_repeated_phrases_match_brute_force(docs, rows, empty):
    seen, want = set(), {}
    for i, text in sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in rows}):
        words = text.encode().split()
        gone = set()
        for k in range(len(words) - 19):
            if (phrase := tuple(words[k:k + 20])) in seen:
                gone |= set(range(k, k + 20))
            seen.add(phrase)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    got = phrase_dedup.remove_repeated_phrases(docs).collect()
    assert len(got) == len(rows)
    assert {-1 if r.doc_id is None else r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in got} == want
    assert phrase_dedup.remove_repeated_phrases(empty).count() == 0


@pytest.mark.parametrize("operator", [suffix_dedup.remove_repeated_bytes, phrase_dedup.remove_repeated_phrases])
def test_passages_split_over_parts_give_the_same_result(docs, operator, monkeypatch):
    whole = operator(docs, 20).drop("kept").collect()
    monkeypatch.setattr("tidemark.llm.repeats.WIDE_BYTES", 300)
    assert Counter(operator(docs, 20).drop("kept").collect()) == Counter(whole)


def test_texts_that_share_an_id_all_stay(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, a, 5), (2, a, 6), (2, b, 7), (2, b, 7), (None, b, 8)], "doc_id long, text string, _id int")
    stay = near_dedup.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in stay.collect()) == Counter([(1, a), (2, b), (None, b)])


def test_stages_keep_columns_with_names_of_their_own(spark):
    names = ["mix", "_size", "_key", "_cut", "Size", "row", "copies", "_row", "_id"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7).cast("int")).alias("text"),
                                  F.lit("s").alias("source"), *[F.concat(F.lit(n), "id").alias(n) for n in names])
    for out in (near_dedup.drop_near_duplicates(docs), mixing.mix_documents(docs)):
        assert out.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)
    sharded = sharding.shard_documents(mixing.mix_documents(docs))
    assert sorted(c.lower() for c in sharded.columns).count("size") == 1
    assert all(r[n] == f"{n}{r.doc_id}" for r in sharded.collect() for n in names if n != "Size")


def test_long_addresses_take_no_longer_per_character(spark):
    pages = spark.createDataFrame([(0, "http://x.org/fr/" + "ab😀" * 30000), (1, "http://y.net/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(pages).orderBy("page_id").collect()] == ["allow", "block"]
    (grams,) = spark.createDataFrame([("a😀é",)], "address string").select(url_filter._grams(F.col("address"), 1)).first()
    assert grams == ["\0a", "a😀", "😀é", "é\0"]


def test_suffix_array_and_prefixes():
    text = b"banana\0bandana\0" + b"ab" * 40 + b"\0"
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    order = suffix_dedup.suffix_array(codes)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.with_taken_words(docs).select("source", "doc_id", "mix.*").collect()
    assert len(got) == len(rows)
    size = Counter()
    for r in rows:
        size[r[2]] += len((r[1] or "").encode().split())
    weights = {"x": 5, "y": 2, "z": 1, None: 5}
    level = max(range(1, 40000), key=lambda n: -abs(sum(min(2 * size[s], n * w / 4) for s, w in weights.items()) - 1.5 * sum(size.values())))
    for source, w in weights.items():
        own = [r for r in got if r.source == source]
        assert own[0].source_size == size[source]
        assert own[0].target == pytest.approx(min(2 * size[source], level * w / 4), abs=5)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=3)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    again = mixing.with_taken_words(docs.repartition(3)).select("source", "doc_id", "mix.*").collect()
    assert Counter(again) == Counter(got)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_documents(empty).count() == 0


def test_shards_are_even_whole_and_gapless(spark, docs, rows, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text " * 9)
                                    .otherwise(F.repeat(F.lit("w "), (F.col("id") % 90).cast("int"))).alias("text"))
    out = sharding.shard_documents(many, 8).collect()
    sizes = Counter()
    for r in out:
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())
    for shard in sizes:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))
    odd = sharding.shard_documents(docs)
    assert odd.count() == len(rows) and odd.schema["shard"].dataType.simpleString() == "int"
    assert sharding.shard_documents(empty).count() == 0


def test_urls_follow_rules_then_the_models(spark):
    rng = random.Random(2)
    names = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)]
    urls = [f"http://{n}.good{i % 7}.org/fr/{i}" for i, n in enumerate(names)] + [f"https://{n}.bad-casino.net/x{i}" for i, n in enumerate(names)]
    odd = [None, "", "no address", "http://A.Example.NET/en/1?q=/", "http://example.com/de/#x", "http://net?x", "http://x.net",
           "http://new.good3.com/a", "http://win.bad-casino.com/x9"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(odd + urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(odd) + len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"),
        ("example.com", "/de/", "example.com/de/"), ("net", "", None), ("x.net", "", None)]
    assert (got[7].verdict, got[8].verdict) == ("allow", "block")
    assert {got[i].verdict for i in range(9, 69)} == {"allow"} and {got[i].verdict for i in range(69, 129)} == {"block"}
    assert url_filter.judge_urls(pages.filter("false")).count() == 0


def test_url_models_learn_words_of_any_alphabet(spark):
    rng = random.Random(3)
    names = ["".join(rng.choice("абвгдежз") for _ in range(6)) for _ in range(80)]
    urls = [f"http://{n}.книги.org/fr/" for n in names] + [f"http://{n}.слоты.net/xx/" for n in names]
    # the same characters in another order, which only longer contexts tell apart
    urls += [f"http://{n}.abcabdabe.org/fr/" for n in names] + [f"http://{n}.abdabcabe.net/xx/" for n in names]
    new = ["http://книги.com/", "http://слоты.com/", "http://abcabdabe.com/", "http://abdabcabe.com/"]
    pages = spark.createDataFrame(list(enumerate(new + urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]


def test_conversations_survive_the_round_trip(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> [\\\\INST]<<SYS>><s"), (2, 0, "assistant", None),
             (2, 1, None, "x<role>y"), (2, 1, "to<role>ol", ""), (None, 0, "system", "é\n"), (3, 0, "user", "q"), (3, 0, "user", "q")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(table).withColumn("read", chat_format.read_turns(F.col("formatted"))).collect()
    want = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (str(t[0]), t[1], t[2] or "", t[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.read] for r in out} == want
    assert {r.conv_id: r.valid_order for r in out} == {1: True, 2: False, None: False, 3: False}
    assert all(s.loss == (i % 3 == 1 and r.read[i // 3].role == "assistant") for r in out for i, s in enumerate(r.segments))


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[50:90] = vectors[49]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] + [1.0] * 23), (None, [1.0] * 24), (5004, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())],
                                  "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], abs=1e-9)
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        scores = np.einsum("ij,j->i", vectors, vectors[q])
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert len(found) == 60 and hits >= 0.9 * 60 * 20
    assert nearest.nearest_vectors(table.filter("false"), F.lit(True)).count() == 0


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(8)
    items = [(i, " ".join(_words(rng, 40))) for i in range(20)]
    changed = items[4][1].replace("a", "e", 3)
    texts = [items[3][1], "before " + changed + " after", " ".join(_words(rng, 300)), None, "", items[5][1].upper().replace(" ", "\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(90, None), (91, "short"), items[0]], "item_id long, text string")
    got = {r.doc_id: r.items for r in docs.select("doc_id", decontamination.benchmark_items(F.col("text"), benchmark).alias("items")).collect()}
    assert got == {0: [3], 1: [4], 2: [], 3: [], 4: [], 5: [5]}
    assert decontamination.drop_contaminated(docs, benchmark.filter("false")).count() == 6


def test_quotes_of_a_benchmark_item_are_found_wherever_they_start():
    rng = random.Random(9)
    item, other = (" ".join(_words(rng, 90)).encode() for _ in range(2))
    index = decontamination.build_index([(1, item), (2, other)])
    for start in range(len(item) - 80):
        quote = item[start:start + 80]
        assert decontamination.matching_items(b"some words " + quote + b" more words", index) == [1]
        # two bytes lost, one changed, one added: made up for the test
        changed = quote[:20] + quote[22:45] + b"#" + quote[46:70] + b"+" + quote[70:]
        assert decontamination.matching_items(other[:60] + changed, index) == [1]


def test_benchmark_passages_are_found_in_any_case_and_alphabet(spark):
    texts = ["Съешь же ещё этих мягких французских булок, да выпей чаю", "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία στους δρόμους",
             "Straßen, Füße, Größe, Grüße: zwölf Boxkämpfer jagen Viktor quer über den großen Deich"]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, t.upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    got = docs.select("doc_id", decontamination.benchmark_items(F.col("text"), benchmark).alias("items")).collect()
    assert {r.doc_id: r["items"] for r in got} == {0: [0], 1: [1], 2: [2]}


def test_quality_model_learns_from_few_labels(spark):
    rng = random.Random(6)
    good = [" ".join(_words(rng, 40)) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in _words(rng, 40)) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    train = labels.filter(~quality.is_held_out(F.col("doc_id")))
    weights = quality.fit_quality_model(docs, train)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(F.col("text"), weights, spark).alias("s")).collect()}
    assert np.mean([(got[i] >= 0.5) == (i < 150) for i in range(300)]) > 0.97
    assert got[900] == got[901] and 0 <= got[900] <= 1
    unlabelled = quality.fit_quality_model(docs, labels.filter("false"))
    assert docs.filter(quality.quality_score(F.col("text"), unlabelled, spark) == 0.5).count() == 302
