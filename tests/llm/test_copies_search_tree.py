"""Exact copies, ranked search and the conversation tree against plain Python and SQL, over several shards."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from playstyle.llm import copies, jobs, lexical, trie

from helpers import assert_same_rows, duck_rows, spark_rows


@pytest.fixture
def many_partitions(spark):
    """Keep small shuffles in many partitions, so that groups and shards are really split."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def odd_tables(sf001):
    return sf001.rsplit("/", 1)[0] + "/odd"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, sf001, scale):
    data_dir = sf001 if scale == "sf0.01" else odd_tables(sf001)
    columns, expected = duck_rows(copies.COPIES_SQL, data_dir, ["documents"])
    found = jobs.exact_copies(spark, data_dir)
    assert found.columns == columns
    assert_same_rows(spark_rows(found), expected)


def test_one_text_may_fill_most_of_the_table(spark, many_partitions):
    rows = [(i, "same" if i % 3 else f"text {i % 50}", i) for i in range(3000)] + [(7, None, 0), (8, "", 0), (None, "same", 0), (5, "a", 0), (5, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_size int").repartition(150)
    got = copies.mark_copies(docs).collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(i)
    assert Counter((r.doc_id, r.text_sha256) for r in got) == Counter((i, d) for d, ids in groups.items() for i in ids)
    for r in got:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(i for i in ids if i is not None), len(ids)) and (not r.kept or r.doc_id == r.keep_id)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert copies.mark_copies(docs.limit(0)).count() == 0


def test_copies_of_normalised_texts(spark):
    docs = spark.createDataFrame([(1, " A b"), (2, "a B ")], "doc_id long, text string")
    assert [r.keep_id for r in copies.mark_copies(docs, docs.text.ilike("%a b%").cast("string")).collect()] == [2, 2]


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in lexical.TERM.findall(text or "")]


def ranked(docs, items, top=10):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total, held = len(counts), sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n // total
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]), i))
        for place, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top]):
            yield item, place + 1, i, -score


def test_ranked_documents_match_plain_python(spark, sf0001):
    read = lambda name, key: [tuple(r) for r in jobs.table(spark, sf0001, name).select(key, "text").collect()]
    expected = list(ranked(read("documents", "doc_id"), read("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.ranked_documents(spark, sf0001).collect())) == sorted(expected)


def test_ranking_of_odd_rows_in_blocks(spark, monkeypatch):
    texts = ["The cat's hat", "cat cat hat", "CAT-hat", "É été, the", None, "", "-- !", "the " * 5000, "cat\x1chat caté", "hat hat"]
    docs = [(i, t) for i, t in enumerate(texts * 3)]
    items = [("a", "cat cat hat"), ("b", None), ("c", "É CAT"), ("d", "nothing"), ("e", "the été")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted(ranked(docs, items, 3))
    assert sorted(map(tuple, lexical.rank_documents(table, asked, 3).collect())) == expected
    monkeypatch.setattr(lexical, "BLOCK_CHARS", 10)
    assert sorted(map(tuple, lexical.rank_documents(table, asked, 3).collect())) == expected
    assert lexical.rank_documents(table.limit(0), asked).count() == lexical.rank_documents(table, asked.limit(0)).count() == 0


def tree(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[child] for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(b[6] for b in below)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        found[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), sum(b[5] for b in below) or 1, saved, digest)
    return Counter(found.values())


# Made-up turns: few different ones, so that conversations share long beginnings across shards.
@pytest.mark.parametrize("longest", [4, 80])
def test_conversation_tree_matches_plain_python(spark, many_partitions, longest):
    rnd = random.Random(longest)
    said = [("user", "hi"), ("assistant", "hello é"), ("", "")]
    talks = [[said[rnd.random() < 0.1] for _ in range(rnd.randrange(longest))] for _ in range(300)]
    rows = list(enumerate([*talks, *[talks[5]] * 400, [said[2]] * 3]))
    table = spark.createDataFrame([*rows, (5000, None), (None, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    got = Counter(map(tuple, trie.prefix_tree(table).collect()))
    assert got == tree([*rows, (5000, [])])


def test_turns_in_order_and_empty_tree(spark):
    turns = spark.createDataFrame([(1, 2, "b", None), (1, None, None, "x"), (1, 1, "a", "y")], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in trie.in_order(turns).first()["turns"]] == [("", "x"), ("a", "y"), ("b", "")]
    assert trie.prefix_tree(trie.in_order(turns.limit(0))).count() == 0
