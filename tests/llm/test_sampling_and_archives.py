"""Drawing documents by likeness, web archives and the filter audit, against brute
force and round trips on small rows made up for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from gearwatch.llm import term_matrix as matrices
from gearwatch.llm.archives import read_archives, write_archives
from gearwatch.llm.filter_audit import audit_filters
from gearwatch.llm.numbering import number_rows
from gearwatch.llm.resample import resample
from gearwatch.llm.warc_records import from_chunks, http_message, in_chunks, read_records, write_record

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, rank string, n_words string, digest string, row string, weight string"


def frame(spark, texts, langs=("en", "de", None)):
    """Rows numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], *"xxxxx") for i, t in enumerate(texts)], DOCS)


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_draw_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "...", "One", "one two", "É-é x_y 'tis", *(" ,"[i % 2].join(rng.choices("the Cat sat été on 12 mats".split(), k=rng.randint(15, 90))) for i in range(200))]
    texts += [texts[-1]] * 5 + ["word " * 50_000]
    target = ["the cat sat", "on mats, mats", None, "été"]
    own = [features(t) for t in texts]
    s, t = (Counter(b for _, bs in all_of for b in bs) for all_of in (own, [features(x) for x in target]))
    all_s, all_t = s.total(), t.total()
    expected = {}
    for i, (n, buckets) in enumerate(own):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i, (n, _) in enumerate(own) if n >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(order[:5 * len(order) // 100], 1):
        expected[i][3] = rank
    benchmark = spark.createDataFrame([(i, x) for i, x in enumerate(target)], "item_id long, text string")
    got = resample(frame(spark, texts), benchmark)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == expected
    assert resample(frame(spark, texts).limit(0), benchmark).isEmpty()
    assert resample(frame(spark, texts), benchmark.limit(0), percent=100, min_words=0).where("rank is null").isEmpty()


def test_equal_documents_get_ranks_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 4 + [(None, "a b c")] * 2 + [(2, None)], "doc_id long, text string")
    got = resample(docs, docs, percent=100, min_words=1).collect()
    assert sorted(r.rank or 0 for r in got) == [0, 1, 2, 3, 4, 5, 6]


def test_numbers_follow_the_rows_without_gaps(spark):
    rows = spark.range(1000).repartition(7).sortWithinPartitions("id")
    got = number_rows(rows, "number").collect()
    assert sorted(r.number for r in got) == list(range(1000))
    assert number_rows(rows.limit(0), "number").isEmpty()


def test_archived_pages_read_back(spark, tmp_path):
    rng = random.Random(2)
    long = "".join(rng.choices("<p>é\r\n 1", k=50_000))
    html = ["<p>a</p>", None, "", "WARC/1.1\r\n\r\n0\r\n\r\n", long, long, "<p>a</p>", "é" * 20_000, long + "x", "<p>a</p>"]
    rows = [(i, f"http://a.org/{i} \n<x>" if i else None, h) for i, h in enumerate(html)]
    rows += [(20, "twice", long * 2)] * 3 + [(None, "no id", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, str(tmp_path / "w"), segment_size=1000, records_per_file=50)
    got = read_archives(spark, str(tmp_path / "w")).collect()
    assert all(r.intact for r in got) and len(got) == len(rows)
    last = {h or "": i for i, h in enumerate(html)} | {long * 2: 20}
    seen = Counter()
    for r in got:
        page = r.record_id.split(":")[2]
        body = "y" if page == "" else (long * 2 if page == "20" else html[int(page)] or "")
        seen[page] += 1
        data = body.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if page == "" or last[body] == int(page):
            assert r.record_type == "response" and bytes(r.payload) == data and r.refers_to is None
        else:
            assert r.record_type == "revisit" and r.payload is None and int(r.refers_to.split(":")[2]) == last[body]
    assert seen == Counter({str(i): 1 for i in range(10)} | {"20": 3, "": 1})
    assert {r.target_uri for r in got} >= {None, "http://a.org/1%20%0A%3Cx%3E"}


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).isEmpty()


def test_damaged_and_foreign_archives(spark, tmp_path):
    message = http_message(b"0123456789" * 10, 7)
    segments = list(write_record("response", "urn:a", message, "2024-01-01T00:00:00Z", 50))
    records = [*segments[::-1], *(s.replace(b"urn:a", b"urn:b") for s in segments[:-1]),
               *(s.replace(b"urn:a", b"urn:c") for i, s in enumerate(segments) if i != 1),
               *write_record("response", "urn:d", http_message(b"9999456789" + b"0123456789" * 9, 7), "2024-01-01T00:00:00Z", 9999, WARC_Payload_Digest="sha1:OTHER"),
               *write_record("warcinfo", "urn:e", b"software: x", "2024-01-01T00:00:00Z", 9999)]
    # One file compressed record by record, as crawlers write them.
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(r + b"\r\n\r\n") for r in records))
    got = {r.record_id: (r.intact, r.payload and bytes(r.payload)) for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"urn:a": (True, b"0123456789" * 10), "urn:b": (False, None), "urn:c": (False, None), "urn:d": (False, (b"9999456789" + b"0123456789" * 9))}


def test_chunked_framing():
    for size in (0, 1, 7, 8, 100):
        assert from_chunks(in_chunks(b"x\r\n" * (size // 3), 7)) == b"x\r\n" * (size // 3)
    assert from_chunks(b"2;name=value\r\nab\r\n0\r\nTrailer: x\r\n\r\n") == b"ab"
    for broken in (b"", b"5\r\nab", b"2\r\nabc0\r\n\r\n", b"2\r\nab\r\n", b"-1\r\n\r\n"):
        assert from_chunks(broken) is None
    with pytest.raises(ValueError):
        list(read_records(b"not an archive"))


@pytest.mark.parametrize("shard_bytes", [matrices.SHARD_BYTES, 1000])
def test_term_matrix_holds_every_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(matrices, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(matrices, "RANGE_WORDS", 3)
    rng = random.Random(3)
    texts = [None, "", " \t", "a A a b", *(" ".join(rng.choices("x yy ZZ é 1".split(), k=rng.randint(1, 80))) for _ in range(60))]
    matrix = matrices.term_matrix(frame(spark, texts).select("doc_id", "text"))
    words = {r.first + i: w for r in matrix.vocabulary.collect() for i, w in enumerate(bytes(r.words).split())}
    assert sorted(words) == list(range(len(words))) and len(set(words.values())) == len(words)
    got = {}
    for shard in matrix.shards.collect():
        starts, times = (matrices.np.frombuffer(x, dtype=d) for x, d in ((shard.starts, matrices.LARGE), (shard.times, matrices.SMALL)))
        columns = matrices.word_numbers(shard.columns, shard.numbers)
        for row, a, b in zip(shard.rows, starts, starts[1:]):
            got[int(re.search(r"\d+", row)[0])] = {words[c]: n for c, n in zip(columns[a:b].tolist(), times[a:b].tolist())}
    assert got == {i: dict(Counter((t or "").encode().split())) for i, t in enumerate(texts)}


def test_filter_audit_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", *(" ".join(rng.choices(words, k=k)) for _ in range(25) for k in (20, 130)
                         for words in ([f"w{i}" for i in range(2000)], ["same", "Few"], [f"LOUD{i}" for i in range(900)], [f"m{i}$" for i in range(900)]))]
    texts += texts[10:40]
    langs = ["en", "de", None]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(texts), 2)}
    fails = []
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({f for f, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), text in [t or "" for t in texts[:i]])) if failed})
    expected = {}
    for part in {x or "" for x in langs}:
        docs = [i for i in range(len(texts)) if (langs[i % 3] or "") == part]
        removals = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i]]
                failing = [i for i in docs if letter in fails[i]]
                left = [i for i in left if letter not in fails[i]]
                removals[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {letter} for i in docs),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(removals[order[step - 1]])
    marks = [(i, int(q), int(t)) for i, (q, t) in labels.items()]
    table = spark.createDataFrame(marks + marks[:3] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = audit_filters(frame(spark, texts), table)
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == expected
    assert audit_filters(frame(spark, texts).limit(0), table).isEmpty()
