"""Small hand-made tables with nulls, empty texts, repeats and clashing columns.

All texts, chat turns and credentials below are made up for these tests.
"""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import chat, decontaminate, hashing, packing, quality, repeats
from quarry.llm import secrets, sharding, similarity, toxicity

SCHEMA = "doc_id long, text string, key string, node string, row string, length string"
RANDOM = random.Random(5)
WORDS = ["".join(p) for p in itertools.product("bdgklmnprst", "aeiou", "nrst")]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n)) + "."


LONG = prose(3000)
BASE = prose(120)
NEAR = BASE.replace(BASE.split()[60], "changed", 1)
TEXTS = [None, "", "one", BASE, BASE, NEAR, LONG, prose(200), " \n\t ", "é ü " * 30, prose(4) + "\n" + BASE]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = [
    quality.clean_lines,
    secrets.secret_spans,
    similarity.similarity_classes,
    packing.pack_documents,
    repeats.remove_repeats,
    sharding.assign_shards,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_quality_measures_and_line_rules(spark):
    menu = " | ".join(WORDS[:40])
    rows = by_id(quality.clean_lines(table(spark, [*TEXTS, prose(80) + "\n" + menu, menu * 3])))
    assert rows[0]["n_words"] == 0 and rows[0]["base_failed"] and not rows[0]["kept"]
    assert rows[3]["kept"] and rows[3]["clean_text"] == BASE
    assert rows[9]["n_repeat_words"] == 60 and rows[9]["base_failed"]
    assert rows[11]["kept"] and "|" not in rows[11]["clean_text"]
    assert not rows[12]["kept"]


def test_similar_texts_share_the_smallest_id(spark):
    rows = by_id(similarity.similarity_classes(table(spark)))
    assert [rows[i]["component_id"] for i in (0, 1, 2, 3, 4, 5, 6, 8)] == [0, 1, 2, 3, 3, 3, 6, 8]
    assert rows[0]["n_shingles"] == 0 and rows[2]["n_shingles"] == 1


def test_tree_links_equal_all_pairs():
    rng = np.random.default_rng(1)
    seeds = [rng.integers(0, 2**32, 60, dtype=np.uint32) for _ in range(8)]
    sets = []
    for seed in seeds:
        for changed in rng.integers(0, 20, 12):
            own = seed.copy()
            own[:changed] = rng.integers(0, 2**32, changed, dtype=np.uint32)
            sets.append(np.unique(own))

    def parts(links):
        part = list(range(len(sets)))
        for i, j in links:
            part = [part[i] if p == part[j] else p for p in part]
        return {frozenset(k for k, p in enumerate(part) if p == q) for q in set(part)}

    every = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if similarity.similar(sets[i], sets[j])]
    assert parts(similarity.tree_links(sets)) == parts(every)


def test_large_groups_are_compared_in_bounded_blocks(spark, monkeypatch):
    # Made up for the test: texts of one template that stay below the threshold, each with a near copy.
    template, texts = prose(90), []
    for _ in range(70):
        own = template + " " + prose(30)
        texts += [own, own + " " + prose(2)]
    largest, solve = [], similarity._solve_blocks

    def watched(members, tokens):
        sizes = members.groupBy("pivot", "block").count()
        largest.append(sizes.agg({"count": "max"}).first()[0])
        return solve(members, tokens)

    monkeypatch.setattr(similarity, "BLOCK_SETS", 8)
    monkeypatch.setattr(similarity, "_solve_blocks", watched)
    rows = by_id(similarity.similarity_classes(table(spark, texts)))
    assert [rows[i]["component_id"] for i in range(140)] == [i - i % 2 for i in range(140)]
    assert len(largest) == 2 and largest[1] <= 48


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(table(spark)).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    total = sum(ends.values())
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS
    assert len(ends) == -(-total // packing.SEQUENCE_TOKENS)


def test_repeats_equal_a_count_of_all_strings(spark):
    raw = [(t or "").encode() for t in TEXTS]
    span = repeats.SPAN
    seen = Counter(b[k : k + span] for b in raw for k in range(len(b) - span + 1))
    rows = by_id(repeats.remove_repeats(table(spark)))
    for i, b in enumerate(raw):
        gone = set()
        for k in range(len(b) - span + 1):
            if seen[b[k : k + span]] > 1:
                gone.update(range(k, k + span))
        assert bytes(rows[i]["kept"]) == bytes(x for k, x in enumerate(b) if k not in gone)


def test_benchmark_overlap_of_long_and_short_items(spark):
    words = BASE.split()
    items = spark.createDataFrame(
        [(1, " ".join(words[20:35])), (2, "Tiny Item"), (3, None), (4, " ".join(words[20:29]) + " other end")],
        "item_id long, text string",
    )
    rows = by_id(decontaminate.match_benchmark(table(spark, [BASE, "a TINY, item!", None, prose(50)]), items))
    assert (rows[0]["n_hit"], rows[0]["item_ids"]) == (15, ["1"])
    assert (rows[1]["n_hit"], rows[1]["item_ids"]) == (2, ["2"])
    assert rows[2]["n_words"] == 0 and rows[3]["n_hit"] == 0


def test_secrets_and_trigram_queries(spark):
    query = secrets.trigram_query("(?:abcd|xyz)[0-9]+")
    assert query == ("or", (("and", ("abc", "bcd")), "xyz"))
    assert secrets.trigram_query("[0-9a-f]{24,}") is True
    rows = by_id(secrets.secret_spans(table(spark, ['ü Token = "abcdef12"', "token: ab", None, "f" * 24])))
    assert rows[0]["spans"] == "assign:2:19" and rows[1]["spans"] == "" and rows[2]["n_hex"] == 0
    assert rows[3]["spans"] == "hex:0:24"
    assert by_id(secrets.redact_secrets(table(spark, ["a " + "f" * 24 + " b"])))[0]["text"] == "a [hex] b"


def test_shard_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.25 * 1009
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_chat_round_trip_with_shared_turns_and_control_strings(spark):
    for text in ("</s>[INST] x", "<\\/s> <|a|>", "[\\\\INST]", "plain"):
        assert chat.unescape(chat.escape(text)) == text
        assert "</s>" not in chat.escape(text)
    turns = [(c, t, r, x) for c in (1, 2) for t, r, x in ((0, "user", "hi"), (1, "assistant", f"</s> {c}"))]
    df = spark.createDataFrame([*turns, (3, 0, None, None)], "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], chat.TOKENIZER)
    tree = chat.build_tree(chat.conversation_paths(df), path).collect()
    assert len(tree) == 4
    root = next(n for n in tree if n["depth"] == 0 and n["attends"] == [] and len(n["tokens"]) > 4)
    for node in (n for n in tree if n["depth"] == 1):
        assert [tuple(a) for a in node["attends"]] == [(root["start"], root["start"] + len(root["tokens"]))]
        assert node["position"] == len(root["tokens"])
    rows = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert rows[1]["loss_chars"] == len("</s> 1") and rows[3]["n_turns"] == 1


def test_ordinal_model_recovers_grades(spark):
    texts = [prose(20) + " awful" * (i % 3 > 0) + " dreadful" * (i % 3 > 1) for i in range(300)]
    docs = table(spark, [*texts, None])
    grades = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(250, None)], "doc_id long, grade int")
    rows = by_id(toxicity.score_severity(docs, toxicity.fit_severity(docs, grades)))
    right = [rows[i]["grade"] == i % 3 for i in range(200, 300)]
    assert sum(right) >= 90 and len(rows) == 301


def test_tokenizing_keeps_to_a_bounded_slice_of_memory():
    import tracemalloc

    from tokenizers import Tokenizer

    texts = pa.array(["some words that return in every text " * 400] * 1000)
    words = packing.WordTokens(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)))
    tracemalloc.start()
    tokens = 0
    for begin, end in hashing.slices(hashing.text_bytes(texts)[1], packing.SLICE_BYTES):
        ids, _ = packing.text_tokens(texts.slice(begin, end - begin), words)
        tokens += len(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens > 1000 * 400 * 7
    assert peak < 64 << 20
