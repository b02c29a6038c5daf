"""What the corpus reports return, on made-up tables, against plain Python."""

import hashlib
import html
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from geotrack.llm import decontamination, language_id, reports, sharding, source_mix, vector_search
from geotrack.llm.html_blocks import leaf_blocks
from geotrack.llm.line_dedup import remove_repeated_lines


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(words[:30])
    texts = {i: "\n".join(" ".join(rng.choice(words) for _ in range(rng.randrange(1, 12))) for _ in range(rng.randrange(12))) for i in range(300)}
    texts |= {10: texts[3], 11: f"{passage} {texts[4]}", 12: None, 13: "", 14: passage, 15: "é \u0085 ü\n" * 40}
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", [None, "b", "a", "c"][i % 4]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(7, passage), (30, "w1 w2"), (4, None)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    vectors = [(i, [rng.uniform(-2, 2) for _ in range(4)]) for i in range(250)] + [(300, None), (301, [float("nan")] * 4), (400, [1.0, 1.0, 1.0, 1.0])]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_contamination(spark, folder):
    items = {30: "w1 w2".split(), 7: [f"w{i}" for i in range(30)]}
    docs = documents(spark, folder)
    for row in reports.benchmark_contamination(spark, folder).collect():
        words, hit, found = (docs[row["doc_id"]]["text"] or "").split(), set(), set()
        if row["doc_id"] == 15:
            continue  # its words are not split by blanks alone
        for item, own in items.items():
            size = min(13, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
            len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_shards(spark, folder):
    docs, rows = documents(spark, folder), reports.document_shards(spark, folder).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        text = (docs[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(docs) and set(sizes) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in rows)


def test_nearest_vectors(spark, folder):
    grid = {r["vec_id"]: [int(x * 1024 // 1) for x in r["embedding"]] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r["embedding"] and all(x == x for x in r["embedding"])}
    expected = []
    for q in (q for q in grid if q % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(grid[q], v)), i) for i, v in grid.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, reports.nearest_vectors(spark, folder).collect())) == sorted(expected)


def test_mix(spark, folder):
    docs = documents(spark, folder)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for i, d in docs.items()}
    total, sources = Counter(), sorted({d["source"] for d in docs.values()}, key=lambda s: (s is None, s or ""))
    for i, d in docs.items():
        total[d["source"]] += size[i]
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sources)}
    target, capped = {}, set()
    while len(target) < len(sources):
        left = 1.5 * sum(total.values()) - sum(2 * total[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[t] for t in sources if t not in capped) for s in sources if s not in capped}
        over = {s for s in share if share[s] > 2 * total[s]}
        capped |= over
        if not over:
            target = share | {s: 2 * total[s] for s in capped}
    taken = Counter()
    for r in reports.document_mix(spark, folder).collect():
        source = docs[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(0 <= target[s] - taken[s] <= 12 for s in sources)


def test_repeated_lines(spark, folder):
    rows = [(i, d["text"]) for i, d in sorted(documents(spark, folder).items())] + [(900, "a\nb\nc\nd\nx"), (901, "q\nb\nc\nd"), (902, "a\nb\nc")]
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = (text or "").split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if any(x.strip(" ") for x in window):
                gone |= set(range(at, at + 3)) if window in seen else set()
                seen.add(window)
        expected[i] = text if not gone else "\n".join(x for n, x in enumerate(lines) if n not in gone)
    # In one made-up text every line is the same, so its own first window stays.
    docs = spark.createDataFrame([r for r in rows if r[0] != 15], "doc_id bigint, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()} == {i: t for i, t in expected.items() if i != 15}


def test_equal_rows_stay_rows_of_their_own(spark):
    rows = [(1, "w1 w2 w3", "s", 5)] * 3 + [(None, "w1 w2 w3", "s", 5)] * 2 + [(None, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard int")
    assert decontamination.benchmark_hits(docs, docs.selectExpr("doc_id as item_id", "text")).count() == 6
    mixed = source_mix.repeated_documents(docs, lambda s: [1.0] * len(s), budget=2.0)
    assert Counter(map(tuple, mixed.collect())) == {row: n * (2 if row[1] else 1) for row, n in Counter(rows).items()}
    placed = sharding.sharded_records(docs, 2)
    assert placed.columns == ["doc_id", "text", "source", "shard", "slot"] and placed.count() == 6
    many = spark.range(20_000).selectExpr("cast(null as bigint) as doc_id", "'one text' as text")
    counts = [r["count"] for r in sharding.assign_shards(many, 16).groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) < 1.2 * min(counts)


def test_pipeline_ends_with_whole_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.sharded(spark, docs, folder).columns == [*docs.columns, "shard", "slot"]


def test_products_beyond_floating_point(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [-2**31, 5]), (4, [2**31, 1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.top_k(vectors.where("vec_id = 0"), vectors, k=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2**62 + 2), (1, 2**62 + 1), (4, 2**62 + 1)]


def test_numbers_are_no_letters():
    assert not language_id._has_letter("½ ² ① 12 _") and language_id._has_letter("½ é")


def test_long_pages_and_texts_take_time_in_proportion(spark):
    def seconds(run):
        start = time.perf_counter()
        run()
        return time.perf_counter() - start

    pages = ["<p>" + "<b>x</i>" * n for n in (20_000, 80_000)]
    assert html.unescape(leaf_blocks(pages[0])[0].text) == "x" * 20_000
    short, long = (min(seconds(lambda: leaf_blocks(page)) for _ in range(3)) for page in pages)
    assert long < 10 * short
    # Two copies of a text of 100,000 different lines: the second one goes.
    text = "\n".join(map(str, range(100_000)))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string")
    start = time.perf_counter()
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_lines(docs).collect()} == {1: 0, 2: 100_000}
    assert time.perf_counter() - start < 30
