"""Equal texts, differences between sources and shared openings against brute-force versions.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import exact_dedup, prefix_trie, source_audit

DOCS = "doc_id long, text string, lang string, source string, record long, Hash string, row int"
TURNS = "conv_id long, turn long, role string, text string, a long, `Path` string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = "the The THE stand stands standing überall ÜBER naïve x zz9zz it's longerthansixteenletters longerthansixteenletterz".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(150)]
    texts += [t.replace(" ", rng.choice(["  ", "\n", "\t \r"])) for t in texts[:60]] + ["same old text"] * 90
    texts += [None, "", None, " ", "\n\n", " the", "the ", "q" * 5000, "q" * 5001, "12 34", "\x7fthe\x00the"]
    found = [(900 - i, t, [None, "en", "", "de"][i % 4 if i % 7 else 1], [None, "", "a", "b", "é"][i % 5], i, "h", i) for i, t in enumerate(texts)]
    found.append((1, "12 34", "zz", "alone", 0, None, None))
    return found + [found[3], found[3], (None, "same old text", "en", "a", 1, "", 1), (None, "only here", "en", "a", 1, "", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(7).cache()


def test_equal_texts_match_brute_force(spark, docs, rows):
    def plain(text):
        return re.sub("[\x20\x09-\x0d]+", " ", text or "")

    groups = defaultdict(list)
    for r in rows:
        groups[plain(r[1])].append(r[0])
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((r[0], least[t := plain(r[1])], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for r in rows)
    for size in (exact_dedup.BUCKET_BYTES, 2000):     # the smaller size needs several levels of buckets
        got = exact_dedup.equal_texts(docs, bucket_bytes=size).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        kept = [r for r in got if r.kept]
        assert sorted(r.text_sha256 for r in kept) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in groups)
        assert all(r.doc_id == r.keep_id for r in kept)
    stay = exact_dedup.drop_equal_texts(docs)
    assert stay.columns == docs.columns
    stay = stay.collect()
    assert {tuple(r) for r in stay} <= set(rows) and Counter(plain(r.text) for r in stay) == Counter(groups.keys())
    assert all(r.doc_id == least[plain(r.text)] for r in stay)
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.equal_texts(empty).count() == exact_dedup.drop_equal_texts(empty).count() == 0


def test_source_divergence_matches_brute_force(spark, docs, rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang, source].update(words)
        documents[lang].update(set(words))

    def shares(counted, words):
        total = sum(counted[w] for w in words)
        return {w: 1 + 10 ** 9 * (counted[w] + 5) // (total + 5 * len(words)) for w in words}

    want = set()
    for lang in {g[0] for g in groups}:
        words = [w for w, n in documents[lang].items() if n >= 6]
        sources = [s for g, s in groups if g == lang]
        by_source = {s: shares(counts[lang, s], words) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()), words)
        for s in sources:
            pairs = [(sum(abs(by_source[s][w] - by_source[o][w]) for w in words), o) for o in sources if o != s]
            terms = [(by_source[s][w] - whole[w], w) for w in words if counts[lang, s][w] and by_source[s][w] > whole[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 3)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                want |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    got = [tuple(r) for r in source_audit.source_divergence(docs, min_docs=6, top=3).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert source_audit.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_word_slices_add_up(docs, monkeypatch):
    whole = {tuple(r) for r in source_audit.source_divergence(docs, min_docs=6).collect()}
    batches = docs.selectExpr("coalesce(lang, '') lang", "coalesce(source, '') source", "coalesce(text, '') text").toArrow().to_batches()
    counted = []
    for size in (source_audit.SLICE_BYTES, 300):
        monkeypatch.setattr(source_audit, "SLICE_BYTES", size)
        total = Counter()
        for batch in source_audit._count_words(iter(batches)):
            for r in batch.to_pylist():
                total[r["lang"], r["source"], r["word"], "docs"] += r["docs"]
                total[r["lang"], r["source"], r["word"], "n"] += r["n"]
        counted.append(total)
    assert counted[0] == counted[1] and whole


def _trie(conversations):
    members, children = defaultdict(list), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


def test_prefix_trie_matches_brute_force(spark):
    rng = random.Random(9)
    opening = [("system", "be kind"), ("user", "héllo"), ("assistant", "hi")]
    conversations = {c: tuple([*opening[:rng.randrange(4)], *((rng.choice(["user", ""]), rng.choice("xyz")) for _ in range(rng.randrange(4)))])
                     for c in range(-5, 200)}
    conversations |= {c: tuple(opening) for c in range(300, 420)} | {500: tuple(("user", str(i)) for i in range(600)), 501: (("user", ""), ("user", ""))}
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, "p") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1, "p")], TURNS).repartition(5)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = Counter(_trie(conversations))
    for size in (prefix_trie.RANGE_TURNS, 50):        # the smaller size deals the conversations into many ranges
        assert Counter(map(tuple, prefix_trie.prefix_trie(turns, named, range_turns=size).collect())) == want
    with_turns = {c: t for c, t in conversations.items() if t}
    assert Counter(map(tuple, prefix_trie.prefix_trie(turns).collect())) == Counter(_trie(with_turns))
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), named.limit(3)).count() == 1
