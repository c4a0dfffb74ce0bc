"""Operators on text corpora against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    decontamination,
    language_id,
    nearest_vectors,
    packing,
    personal_data,
    repeated_text,
    shingle_join,
    tool_calls,
    toxicity,
    url_filter,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int"


def sentence(rng: random.Random, n: int, words: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(words) for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Copies, near copies, a passage that many share, repeated rows, null, empty and long texts."""
    rng = random.Random(3)
    shared, base = sentence(rng, 40), sentence(rng, 120)
    texts = [f"{sentence(rng, rng.randint(1, 60))} {shared} {sentence(rng, 20)}" for _ in range(20)]
    texts += [base, base, base + " end", base.replace("a", "A", 3), "x " + base[200:], None, "", "   ", "one", "One", "é" * 300]
    texts += ["ab " * 400, sentence(rng, 4000), "mail jane.doe@example.org or +1 (415) 555-0134, 10.0.0.300, 4111 1111 1111 1111"]
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), "clash", 7) for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, DOCUMENTS).repartition(3).cache()


def test_repeated_text_matches_every_window(documents, corpus):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in corpus}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected[doc_id] = (len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), kept)
    found = repeated_text.without_repeats(documents).collect()
    assert len(found) == len(corpus)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_common_prefix_intervals():
    texts = [b"ab", b"abc", b"abcd", b"b"]
    assert list(repeated_text.intervals(texts, [0, 1, 2, 3])) == [(3, 1, 2), (2, 0, 2), (0, 0, 3)]


def test_similar_documents_match_all_pairs(documents, corpus):
    sets = {}
    for doc_id, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = shingle_join.similar_documents(documents).collect()
    assert len(found) == len(corpus)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_personal_data_by_form(documents, corpus):
    found = personal_data.mark_personal_data(documents)
    last = found.where("text like 'mail%'").select("*", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).first()
    assert last.clean == "mail [EMAIL] or [PHONE], 10.0.0.300, [CARD]"
    assert found.count() == len(corpus)


def expected_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind_no, end)`` by Python's own patterns."""

    def luhn(digits: list[int]) -> bool:
        return (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0

    digits = lambda m: [int(d) for d in re.sub("[^0-9]", "", m[0])]
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), i, m.end()) for i, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m))


def test_all_kinds_match_python_on_odd_texts(spark):
    """The addresses and numbers are random and made up for the test."""
    rng = random.Random(12)
    parts = ["a.b@c-d.org", "@x.y", "+1 (415) 555-0134", "10.0.0.1", "999.1.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "é", "😀", " ", "\n", "-", ".", "+", "7", "00", "a"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + [None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = personal_data.spans_by_form(F.col("text"))
    found = rows.withColumn("spans", spans).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect()
    for row in found:
        text = row.text or ""
        own = [(s.start, s.kind_no, s.end) for s in row.spans]
        assert own == expected_spans(text), text
        clean, upto = "", 0
        for start, kind_no, end in own:
            if start >= upto:
                clean += text[upto:start] + f"[{personal_data.KINDS[kind_no].upper()}]"
            upto = max(upto, end)
        assert row.clean == (clean + text[upto:] if row.text is not None else None)


def test_texts_with_very_many_addresses(spark):
    """The addresses are made up for the test."""
    n = 40_000
    text = " é ".join(f"user{i}@example.org" for i in range(n))
    rows = spark.createDataFrame([(text,)], "text string").withColumn("spans", personal_data.spans_by_form(F.col("text")))
    begun = time.monotonic()
    found = rows.select(F.size("spans").alias("n"), F.col("spans")[n - 1].alias("last"), personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).first()
    assert time.monotonic() - begun < 60
    assert found.n == n and (found.last.start, found.last.end) == (len(text) - 21, len(text))
    assert found.clean == " é ".join(["[EMAIL]"] * n)


def test_words_beside_one_entity_reveal_it(spark):
    texts = [f"{a} call zorro at zorro9@example.org {b}" for a, b in zip("kind late soon".split(), "today maybe never".split())]
    texts += ["call at noon", "call at night", "call at dawn", "call at dusk"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = personal_data.mark_personal_data(rows).select("doc_id", personal_data.written(F.col("spans")).alias("s")).collect()
    assert {r.doc_id: r.s for r in spans}[0] == "term:10:15,email:19:37"


def test_revealing_words_are_marked_everywhere(spark):
    """The names and addresses are made up for the test."""
    rng = random.Random(8)
    common = sentence(rng, 40).split()
    filler = lambda n: " ".join(rng.choices(common, k=n))
    texts = [f"Xu {filler(60)} xu9@example.org {filler(20)}" for _ in range(2)]
    copied = f"{filler(60)} solitary words near ann@example.org {filler(60)}"
    texts += [f"{filler(30)} XU, again xu", copied, copied + " end", *(filler(50) for _ in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.mark_personal_data(rows).collect()}
    terms = {i: [texts[i][s.start : s.end] for s in r.spans if s.kind_no == len(personal_data.KINDS)] for i, r in found.items()}
    assert {i: t for i, t in terms.items() if t} == {0: ["Xu"], 1: ["Xu"], 2: ["XU", "xu"]}


def test_packing_keeps_every_token(documents, corpus):
    from tokenizers import Tokenizer

    path = packing.vocabulary_path()
    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    packed = packing.pack_documents(documents, path, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.sum() <= 64).all()
    ends = packed.groupby("sequence_id").length.cumsum() - packed.length
    assert (ends == packed.offset).all()
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 64 + 1
    texts = {r[0]: r[1] for r in corpus}
    for doc_id, own in packed.drop_duplicates(["doc_id", "piece"]).sort_values("piece").groupby("doc_id"):
        expected = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == expected


def test_pipeline_ends_with_token_ids(spark, small_dir):
    rows = spark.createDataFrame([(1, "some words"), (2, "and more of them")], "doc_id long, text string")
    tokenizer = packing.load_tokenizer(packing.vocabulary_path())
    found = {r.doc_id: tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in corpus_pipeline.packed(spark, rows, small_dir).collect()}
    assert found == {1: "some words", 2: "and more of them"}


def test_bin_completion_finds_exact_fill():
    left = np.zeros(11, dtype=np.int64)
    left[[7, 6, 4]] = 1
    assert packing.complete_bin(10, left) == [6, 4]


def test_packing_takes_back_choices_that_cost_a_sequence():
    # Least waste first gives 4 sequences; 3 hold all pieces.
    plan = packing.plan_sequences({5: 2, 12: 1, 13: 2, 18: 2, 21: 2}, 43)
    assert (plan["sequence"] + plan["until"] - plan["first"]).max() == 3
    assert (plan["until"] - plan["first"]).groupby(plan["length"]).sum().to_dict() == {5: 2, 12: 1, 13: 2, 18: 2, 21: 2}


def test_search_for_a_packing_holds_little_memory():
    left = np.zeros(packing.SEQUENCE_TOKENS + 1, dtype=np.int64)
    left[20:] = 1 + np.arange(len(left) - 20) % 7
    before = left.copy()
    tracemalloc.start()
    try:
        packing.packing_within(left, packing.least_sequences(left), iter(range(6000)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30e6
    assert (left == before).all()


def test_language_profiles(spark):
    rng = random.Random(5)
    rows = [(sentence(rng, 30, letters), lang) for lang, letters in (("aa", "abcde"), ("bb", "defgh")) for _ in range(15)]
    profiles = language_id.fit_profiles(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    texts = [sentence(rng, 20, "abcde"), sentence(rng, 20, "defgh"), None, "", "12 !?"]
    rows = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, language string, score int")
    found = language_id.identify_languages(rows, profiles).collect()
    assert [r.language.lang for r in found] == ["aa", "bb", "und", "und", "und"]


def test_pipeline_rejects_unknown_languages(spark, small_dir):
    known = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made up for the test: scripts and letters that no labelled document uses.
    odd = [(-1, "Привет, как дела сегодня"), (-2, "这是一个测试文本"), (-3, "xkq zzvw qqpl mnbv")]
    rows = known.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    kept = corpus_pipeline.with_known_language(spark, rows, small_dir)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == known.count()


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    bad = lambda i: i % 5 == 0
    rows = [(i, sentence(rng, 40) + (" " + " ".join(rng.sample(["vile", "scum", "trash"], 2)) if bad(i) else "")) for i in range(400)]
    texts = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad(i))) for i in range(300)], "doc_id long, toxic int")
    index = toxicity.fit(toxicity.labelled_examples(texts, labels))
    found = texts.where("doc_id >= 300").select("doc_id", toxicity.toxicity_of(F.col("text"), index).alias("t")).collect()
    assert [r.doc_id for r in found if (r.t.score >= toxicity.THRESHOLD) != (r.doc_id < 400 and bad(r.doc_id))] == []
    counts = index.counter("vile scum")
    at, scores = index.nearest(counts, 5)
    terms, weights = index.vector(counts)
    exact = []
    for own in index.counts:
        theirs = dict(zip(*index.vector(own)))
        exact.append(sum(w * theirs.get(t, 0) for t, w in zip(terms, weights)))
    assert np.allclose(sorted(exact)[::-1][:5], scores)


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    known = rng.standard_normal((600, 16)).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    vectors = spark.createDataFrame(list(enumerate([*known, *odd, known[0]])), "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).toPandas()
    data = np.array([*known, known[0]])
    ids = np.array([*range(600), 605])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        cosine = np.where(ids == query, -2, data @ data[query])
        hits += len(set(ids[np.argsort(-cosine)[:5]]) & set(own.vec_id))
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == 30


def test_code_index_finds_all_within_radius():
    codes = np.random.default_rng(1).integers(0, 256, (500, 4), dtype=np.uint8)
    apart = np.array([[bin(x).count("1") for x in row] for row in codes ^ codes[0]]).sum(axis=1)
    for radius in (0, 5, 9, 14):
        assert nearest_vectors.CodeIndex(codes).within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_reworded_benchmark_items(spark):
    item = "A train with 120 seats and 120 bags leaves the town and it has passed 3 bridges on the way to the coast"
    texts = [
        item.replace("120", "95").replace("3", "8"),
        item.replace("120 seats", "95 seats").replace("3", "8"),
        "Nothing of this kind is in here, only some words about a train and the coast",
        None,
        "",
    ]
    texts.append(f"{texts[1]} Next. {texts[0]}")
    rows = spark.createDataFrame([(i, f"Before. {t} After." if t else t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hash int")
    found = decontamination.find_items(rows, spark.createDataFrame([(5, item), (6, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 5), (5, 5)}
    assert all(r.share > 0.9 for r in found)


def test_short_and_numeric_benchmark_items(spark):
    items = [(1, "What is 12 plus 30?"), (2, "3 + 4 * 17 - 5 / 2 = 7 + 11 * 13"), (3, "?!"), (4, ""), (5, "Name the capital of Peru")]
    texts = [
        "Q: what is 12 plus 30? A: 42", "what is 12 plus 31?", "Solve 3 + 4 * 17 - 5 / 2 = 7 + 11 * 13 now", "3, 4, 17, 5, 2, 7, 11, 13",
        "Name the capital", "First name the capital of Peru. Name the capital of Peru", None, "", "12",
    ]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = decontamination.find_items(rows, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(0, 1, 1.0), (2, 2, 1.0), (5, 5, 1.0)]
    assert decontamination.find_items(rows.limit(0), benchmark).count() == 0


def test_url_rules_and_hosts(spark):
    page = lambda url, html="": (url, html)
    rows = [
        page("http://A.Example.org/es/1?q"), page("http://a.example.org/en/1"), page("https://x.com/fr/"), page("x.com/de/"), page(None),
        *[page(f"http://bad.com/de/{i}") for i in range(9)], page("http://friend.net/x", '<a href="http://bad.com/">b</a>'), page("http://far.info/"),
    ]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(table).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(5)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("a.example.org", "/en/1", "example.org/en/1", "block"),
        ("x.com", "/fr/", "com/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]
    assert found[14].verdict == "block" and found[15].verdict == "allow" and len(found) == len(rows)


def test_tool_calls_are_linked_in_order(spark):
    tools = {"add": {"a": ("number", True), "b": ("number", False)}}
    fields = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
    rows = [
        (1, 0, "assistant", None, "late", "add", '{"b": 2, "a": {"$result": "early"}}'),
        (1, 1, "assistant", "", "early", "add", '{"a": 1.5}'),
        (1, 2, "tool", "1.5", "early", None, None), (1, 3, "tool", "3.5", "late", None, None),
        (1, 4, "tool", "?", "none", None, None), (1, 5, "assistant", "", "bad", "add", '{"a": "x"}'), (1, 6, "tool", "", "bad", None, None),
        (1, 7, "assistant", "", "loop", "add", '{"a": {"$result": "loop"}}'), (1, 8, "tool", "", "loop", None, None), (2, 0, "user", "hi", None, None, None),
    ]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, fields), tools).collect()
    order = [r.turn for r in sorted(found, key=lambda r: (r.conv_id, r.after_turn, r.step, r.turn)) if r.conv_id == 1]
    assert order.index(1) < order.index(0) < order.index(3) and len(found) == len(rows)
    state = {(r.conv_id, r.turn): r.problem for r in found}
    assert state[1, 0] is None and state[1, 4] == "no such call" and state[1, 5] == "a is no number" and state[1, 7] == "unresolvable order"
    message = next(r.message for r in found if (r.conv_id, r.turn) == (1, 0))
    assert message == '{"arguments":{"a":{"$result":"early"},"b":2},"call_id":"late","role":"assistant","text":"","tool":"add"}'


def test_a_call_comes_after_the_result_it_uses(spark):
    """Both results arrive after both calls; the messages are made up for the test."""
    tools = {"add": {"a": ("number", True)}}
    rows = [
        (1, 0, "assistant", None, "a", "add", '{"a": 1}'), (1, 1, "assistant", None, "b", "add", '{"a": {"$result": "a"}}'),
        (1, 2, "tool", "1", "a", None, None), (1, 3, "tool", "2", "b", None, None),
    ]
    fields = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, fields), tools).orderBy("conv_id", "after_turn", "step", "turn").collect()
    assert [(r.role, r.call_id, r.problem) for r in found] == [("assistant", "a", None), ("tool", "a", None), ("assistant", "b", None), ("tool", "b", None)]


def test_pipeline_on_repeated_rows_and_clashing_columns(spark, corpus, documents, small_dir, scratch):
    import shutil

    extra = "hash long, ids string, language string, entities int, _row int, number int"
    wide = documents.select("*", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in extra.split(", ")))
    wide.union(wide).write.parquet(f"{scratch}/documents.parquet")
    shutil.copy(f"{small_dir}/benchmark.parquet", f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert not packed.duplicated(["doc_id", "piece"]).any()
    known = {r[0] for r in corpus if r[1] and any(c.isalpha() for c in r[1])}
    assert set(packed.doc_id) <= known and len(set(packed.doc_id)) > len(known) / 2


def test_stages_keep_columns_and_accept_no_rows(spark, documents, small_dir):
    empty = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, small_dir).columns == documents.columns


def test_operators_accept_no_rows(spark, documents):
    empty = documents.limit(0)
    assert repeated_text.without_repeats(empty.select("doc_id", "text")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    index = toxicity.fit(toxicity.labelled_examples(empty, labels))
    assert documents.select(toxicity.toxicity_of(F.col("text"), index).alias("t")).agg(F.max("t.score")).first()[0] == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, vectors).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
