"""The corpus operators against brute force, exact round trips and held-out
accuracy, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from gearwatch.llm import passages
from gearwatch.llm.components import connected_components
from gearwatch.llm.decontaminate import find_contamination
from gearwatch.llm.language import choose_by_votes, fit_language_model, identify_language, one_versus_one
from gearwatch.llm.main_text import default_model, main_text, sample_pages
from gearwatch.llm.packing import pack_documents, plan_bins
from gearwatch.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links
from gearwatch.llm.suffixes import common_prefixes, suffix_order
from gearwatch.llm.surrogates import replace_personal_data
from gearwatch.llm.training_order import permute, read_from, write_training_order
from gearwatch.llm.url_filter import judge_urls, page_links
from gearwatch.llm.vector_links import group_vectors

DOCS = "doc_id long, text string, sequence_id string, node string, component string, words string, text_hash string, _hash string, _size string, _row string"


def frame(spark, texts):
    """Rows numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, *"xxxxxxxx") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["alpha", "beta", "Gamma", "été", "zu", "12", "don't", "<|endoftext|>"]
    return [None, "", " \n\t ", "word", *(" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 700, 3000]))) for _ in range(40)),
            "same same", "same same"]


def expected_ids(tokenizer, text, end, plain=False):
    bpe = Tokenizer.from_file(tokenizer)
    bpe.encode_special_tokens = plain
    return [*bpe.encode(text or "", add_special_tokens=False).ids, end]


def test_packing_keeps_every_token_in_gapless_sequences(spark, tokenizer, texts):
    rows = pack_documents(frame(spark, texts), tokenizer).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = expected_ids(tokenizer, texts[doc_id], 2)
        assert list(pieces["start"]) == [0, *np.cumsum(pieces["length"])[:-1]] and pieces["length"].sum() == len(ids)
        assert (pieces["length"].iloc[1:] == 1024).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], dtype="<u4").tobytes())
    assert rows["doc_id"].nunique() == len(texts)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert list(pieces["offset"]) == [0, *np.cumsum(pieces["length"])[:-1]] and pieces["length"].sum() <= 1024
    assert pack_documents(frame(spark, texts).limit(0), tokenizer).isEmpty()


def test_bins_hold_every_piece_and_are_as_few_as_by_first_fit():
    for seed in range(100):
        rng = random.Random(seed)
        counts = {size: rng.randint(0, 9) for size in range(1, 61)}
        bins = plan_bins(counts, 60)
        assert all(sum(lengths) <= 60 for _, lengths in bins)
        assert sum((Counter({k: v * n for k, v in Counter(ls).items()}) for n, ls in bins), Counter()) == +Counter(counts)
        first_fit = []
        for size in sorted(Counter(counts).elements(), reverse=True):
            at = next((i for i, room in enumerate(first_fit) if room >= size), len(first_fit))
            first_fit[at:at + 1] = [(first_fit[at] if at < len(first_fit) else 60) - size]
        assert sum(n for n, _ in bins) <= len(first_fit) + 1


def test_training_order_is_a_permutation_and_reads_back(spark, tokenizer, texts, tmp_path):
    for size in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(size), size, 9)) == list(range(size))
    path = str(tmp_path / "shards")
    n = write_training_order(frame(spark, texts).coalesce(1), path, tokenizer, length=64, shard_rows=50)
    rows = read_from(spark, path, shard_rows=50).toPandas().sort_values("slot")
    assert list(rows["slot"]) == list(range(n)) and list(rows["shard"]) == [i // 50 for i in range(n)]
    assert {len(x) for x in rows["ids"]} == {128}
    assert read_from(spark, path, slot=n - 3, shard_rows=50).count() == 3
    stream = [i for t in texts for i in expected_ids(tokenizer, t, 50256, plain=True)]
    stream += [50256] * (-len(stream) % 64)
    in_order = rows["ids"].iloc[permute(np.arange(n), n, 17)]
    assert np.frombuffer(b"".join(in_order), dtype="<u2").tolist() == stream


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 5), (200, 201), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_fingerprints_and_groups_match_brute_force(spark, texts):
    rng = random.Random(8)
    base = " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(400))
    texts = [*texts, base, base + " more", base.upper(), "é " + base]
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    docs = frame(spark, texts)
    kept = keep_one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("leaf", [10_000, 30])
def test_crowded_groups_are_split_without_losing_links(spark, leaf):
    rng = np.random.default_rng(1)
    prints = np.repeat(rng.integers(0, 2**63, 8, dtype=np.uint64), 40)
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64))
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    group = np.arange(len(prints))
    for _ in prints:
        group = np.where(near, group, len(prints)).min(axis=1)
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node long, fingerprint long")
    got = {r.node: r.component for r in connected_components(near_links(nodes, 2, leaf)).collect()}
    assert [got.get(i, i) for i in range(len(prints))] == group.tolist()


def test_contamination_matches_brute_force(spark):
    rng = random.Random(5)
    words = "a b c d É 7 the".split()
    items = [" ".join(rng.choices(words, k=k)) for k in (3, 9, 10, 14, 30)] + [None, "...", "", "B-b, C"]
    docs = [None, "", "!", *(" ".join([*rng.choices(words, k=20), rng.choice(items) or "", *rng.choices(words, k=5)]) for _ in range(40))]

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in enumerate(docs):
        own, hit, found = cut(text), set(), set()
        for j, item in enumerate(items):
            wanted = cut(item)
            for k in range(max(1, len(wanted) - 9)) if wanted else ():
                window = wanted[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(j))
        expected[i] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, word string")
    rows = find_contamination(frame(spark, docs), table).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected
    assert not find_contamination(frame(spark, docs), table.limit(0)).where("contaminated").count()


def test_personal_data_is_replaced_consistently(spark):
    # The people, numbers and secrets below are made up for this test.
    texts = ["Dr. Anna Keller, +1 (988) 555-2485 or 988-555-2485.", "Frau Keller: A.Keller@mail.example.com, a.keller@mail.example.com",
             "from 42.144.35.254 with 4041894974608795 or 4041-8949-7460-8795", "password=e3b3ed3cc8548923d6", "г-жа Анна Петрова",
             "Nothing private: version 3.0, 12 of 1234567812345678 in 2024-01-02.", None, "", "42.144.35.254", "42.144.35.254"]
    docs = frame(spark, texts)
    rows = replace_personal_data(docs, "k")
    assert rows.columns == docs.columns
    got = {r.doc_id: r.text for r in rows.collect()}
    assert len(got) == len(texts) and [got[i] for i in (5, 6, 7)] == texts[5:8]
    for private in ("Keller", "555", "mail.example", "42.144", "404189", "e3b3ed", "Петрова"):
        assert not any(private in (t or "") for t in got.values()), private
    name = re.match(r"Dr\. \w+a (\w+), \+1 \((\d{3})\) (\d{3}-\d{4}) or \2-\3\.$", got[0])
    assert name and got[1].startswith(f"Frau {name[1]}: ")
    mails = got[1].lower().split(": ")[1].split(", ")
    assert mails[0] == mails[1]
    address, card = re.match(r"from (\S+) with (\d{16}) or ", got[2]).groups()
    assert got[8] == got[9] == address and got[2].replace("-", "").endswith(card)
    digits = [int(d) for d in card[::-1]]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert re.fullmatch(r"г-жа [а-я]+а [а-я]+", got[4].lower())
    assert {r.doc_id: r.text for r in replace_personal_data(docs, "other").collect()}[3] != got[3]


def test_a_name_is_replaced_wherever_its_text_has_it(spark):
    # The people and numbers below are made up for this test.
    texts = ["Ms. Chloe Martin called. Martin said that Chloe would write to Martina, Chloe's niece.", "Dr. Chloe Martin", "Chloe and Martin stay unknown here.",
             "+33 1 23 45 67 89 or +351 21 345 6789", "josé.garcia@example.org", "from 2001:4860:4860::8888 and fe80:0:0:0:1:2:3:4 at 12:30:45"]
    docs = frame(spark, texts)
    rows = replace_personal_data(docs, "k").collect()
    assert all(tuple(r)[2:] == tuple("xxxxxxxx") for r in rows)
    got = {r.doc_id: r.text for r in rows}
    first, last = re.match(r"Ms\. (\w+a) (\w+) called", got[0]).groups()
    assert got[0] == f"Ms. {first} {last} called. {last} said that {first} would write to Martina, {first}'s niece."
    assert got[1] == f"Dr. {first} {last}" and got[2] == texts[2]
    assert re.fullmatch(r"\+33 \d \d\d \d\d \d\d \d\d or \+351 \d\d \d{3} \d{4}", got[3]) and "23 45 67 89" not in got[3] and "345 6789" not in got[3]
    assert re.fullmatch(r"[a-z]+\.[a-z]+@\w+\.example", got[4]) and "garcia" not in got[4]
    assert re.fullmatch(r"from 2001:db8:[0-9a-f:]+ and 2001:db8:[0-9a-f:]+ at 12:30:45", got[5])


def test_texts_that_share_an_id_are_told_apart(spark):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(5, long), (5, "quite another text of its own"), (7, long), (None, long), (None, "a third text without an id"), (8, "twice"), (8, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


def test_shards_do_not_depend_on_the_number_of_cores(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 50)) for i in range(600)], "doc_id long, text string")
    docs.repartition(12, "doc_id").write.parquet(str(tmp_path / "docs"))
    written = []
    for i, cores in enumerate(("2", "9")):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        try:
            write_training_order(spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / f"out{i}"), tokenizer, length=64)
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        written.append(sorted((r.slot, bytes(r.ids)) for r in read_from(spark, str(tmp_path / f"out{i}")).collect()))
    assert written[0] == written[1] and len(written[0]) > 100


def test_repeated_bytes_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    parts = ["".join(rng.choices("ab é", k=rng.randint(1, 700))) for _ in range(12)]
    texts = [None, "", "x" * 1000, "xy" * 300, "é" * 99, "q" * 200,
             *("".join(rng.choice(parts)[:rng.randint(0, 700)] for _ in range(rng.randint(0, 4))) for _ in range(30))]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    expected = {}
    for i, d in enumerate(data):
        marks = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                marks[k:k + 200] = b"\1" * 200
        expected[i] = (len(d), sum(marks), len(re.findall(b"\1+", marks)), bytes(b for b, m in zip(d, marks) if not m))
    for batch, crowded in ((1 << 20, 1 << 20), (500, 1 << 20), (1 << 20, 0)):
        monkeypatch.setattr(passages, "BATCH_BYTES", batch)
        monkeypatch.setattr(passages, "CROWDED_BYTES", crowded)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeated_passages(frame(spark, texts)).collect()}
        assert got == expected


def test_a_passage_in_many_surroundings_is_not_searched_in_one_task(spark, monkeypatch):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = noise(260)
    surroundings = [(noise(rng.randint(150, 300)), noise(rng.randint(150, 300))) for _ in range(400)]
    texts = [a + passage + b for a, b in surroundings] + ["-" * n + noise(90) for n in range(250, 300)]
    limit, search = 20_000, passages._repeated_windows

    def bounded(texts, copied, length):
        assert sum(map(len, texts)) < 5 * limit, "one task got too much text"
        return search(texts, copied, length)

    monkeypatch.setattr(passages, "CROWDED_BYTES", limit, raising=False)
    monkeypatch.setattr(passages, "SHARD_BYTES", limit)
    # Sent by value, so that the tasks call the bounded search too.
    monkeypatch.setitem(passages.repeated_ranges.__globals__, "_repeated_windows", bounded)
    cloudpickle.register_pickle_by_value(passages)
    try:
        got = {r.doc_id: bytes(r.kept).decode() for r in passages.remove_repeated_passages(frame(spark, texts)).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(passages)
    seen = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    for i, t in enumerate(texts):
        gone = {k + j for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1 for j in range(200)}
        assert got[i] == "".join(c for k, c in enumerate(t) if k not in gone)


def test_suffix_order_and_shared_prefixes():
    rng = np.random.default_rng(0)
    for n in range(1, 60):
        data = np.tile(rng.integers(97, 97 + n % 4 + 1, n).astype(np.uint8), 1 + n % 3)
        text, order = data.tobytes(), suffix_order(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = common_prefixes(data, order)
        for i, j in zip(order[1:], order):
            assert before[i] == j and shared[i] == len(os.path.commonprefix([text[i:], text[j:]]))


def test_urls_follow_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://a.com/x", '<link rel="canonical" href="https://bad.net/p">'), (2, "https://B.bad.net/p?q", None), (3, "http://good.org/x", ""),
        (4, "http://good.org/y", '<meta http-equiv=refresh content="0; url=http://a.com/x">'), (5, None, None), (6, "no scheme", None),
        (7, "http://c.com", None), (8, "http://c.com", None)], "page_id int, url string, html string")
    rows = judge_urls(pages, [("bad.net", "/p", "block"), ("good.org", "/", "allow"), ("net", "/", "allow")], page_links(pages))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows.collect()}
    assert got == {1: ("a.com", "/x", None, "block"), 2: ("b.bad.net", "/p", "bad.net/p", "block"), 3: ("good.org", "/x", "good.org/", "allow"),
                   4: ("good.org", "/y", "good.org/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("c.com", "", None, "allow"), 8: ("c.com", "", None, "allow")}


def test_relative_links_lead_to_the_pages_they_mean(spark):
    page = "HTTP://a.com/d/e/x?q"
    targets = {"//bad.net/p": "HTTP://bad.net/p", "y.html": "HTTP://a.com/d/e/y.html", "../y": "HTTP://a.com/d/y", "/z?": "HTTP://a.com/z?",
               "?r=1&amp;s=2": "HTTP://a.com/d/e/x?r=1&s=2", "https://b.org/": "https://b.org/", "//[bad": "//[bad"}
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{t}">') for t in targets], "url string, html string")
    assert {r.alias for r in page_links(pages).collect()} == set(targets.values())
    verdicts = judge_urls(pages.limit(1), [("bad.net", "/p", "block")], page_links(pages)).collect()
    assert [r.verdict for r in verdicts] == ["block"]


def test_main_text_on_pages_not_learned_from():
    right = total = 0
    for blocks, labels in sample_pages(range(1000, 1100)):
        right += sum(a == b for a, b in zip(default_model().label(blocks), labels))
        total += len(labels)
    assert right / total > 0.95
    page = ("<head><title>T</title></head><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First  line\nof text that is long"
            " enough.<p>Second one, also a sentence.</article><script>var x = '<p>';</script><footer>&copy; Someone</footer>")
    assert main_text(page, default_model()) == "Title & more\n\nFirst line of text that is long enough.\n\nSecond one, also a sentence."
    open_head = page.replace("</head>", "").replace("<nav>", '<body><svg viewBox="0 0 1 1" /><nav>')
    assert main_text(open_head, default_model()) == main_text(page, default_model())
    assert main_text(page[:page.index("Second")], default_model()).endswith("that is long enough.")
    assert main_text(None, default_model()) == main_text("", default_model()) == ""


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where("not held"))
    judged = identify_language(docs.where("held and text is not null"), model).toPandas()
    assert (judged["lang"] == judged["lang_pred"]).mean() > 0.98 and judged["score"].between(0, 1).all()
    assert model.predict([None, "", "12 !?", "½ ²"])[0] == ["und"] * 4
    empty = fit_language_model(docs.limit(0))
    assert empty.predict(["some text"])[0] == ["und"]


def test_a_filter_on_the_language_predicts_no_text_twice(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    judged = identify_language(docs, fit_language_model(docs.limit(0))).where("lang_pred != 'und'")
    assert judged._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_a_language_between_two_others_is_told_apart():
    x = np.repeat([[-1.0], [0.0], [1.0]], 20, axis=0).astype(np.float32)
    labels = np.repeat(np.array(["es", "gl", "pt"], dtype=object), 20)
    names, scores = choose_by_votes(*one_versus_one(x, labels), x)
    assert (names == labels).all() and ((scores > 0.5) & (scores <= 1)).all()


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = (np.repeat(centres, 10, axis=0) + 0.1 * rng.standard_normal((300, 16))).astype(np.float32)
    x[5] = x[6]
    labels = [i % 2 for i in range(300)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, x[0].tolist(), None), (304, [None] * 16, 1)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))] + odd
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(300, dtype=bool)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for cell, least in ((20_000, 1.0), (60, 0.9)):
        got = group_vectors(table, cell=cell).toPandas().set_index("vec_id").sort_index()
        assert len(got) == 305 and (got["n_links"].to_numpy()[:300] <= near.sum(axis=1)).all()
        assert got["n_links"].sum() >= least * near.sum()
        assert (got["n_links"][300:] == 0).all() and got["kept"][300:].all()


def test_vector_links_hold_in_a_label_that_spans_many_tasks(spark):
    rng = np.random.default_rng(5)
    x, aside = rng.standard_normal((2, 8000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    both = np.concatenate([x, 0.931 * x + (1 - 0.931**2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, v.tolist(), "one") for i, v in enumerate(both)], "vec_id long, embedding array<double>, label string")
    got = group_vectors(table, cell=500).toPandas().set_index("vec_id").sort_index()
    assert got["n_links"].max() == 1
    assert got["n_links"].mean() > 0.95
    linked = got[got["n_links"] == 1]
    assert (linked["component_id"] == linked.index % 8000).all()
