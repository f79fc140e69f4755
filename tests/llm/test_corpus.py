"""Text corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import time
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stratus.llm import (archives, components, decontamination, language_id, language_model, mixing, packing,
                         quality, repeated_text, simhash, vector_search)
from stratus.session import stable_path

DOCUMENT = "doc_id long, text string, lang string, source string, size long"
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(draw: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents():
    """Null, empty and long texts, copies, near copies, shared passages and a repeated row."""
    draw = random.Random(1)
    passage, long_text = words_of(draw, 60), words_of(draw, 5000)
    texts = [None, "", " \t\n", "One", "one two", long_text, long_text, long_text + " end"]
    texts += [words_of(draw, 30) + " " + passage + "\n" + words_of(draw, draw.randint(0, 40)) for _ in range(12)]
    texts += [words_of(draw, 200) for _ in range(10)] + [passage, passage.upper()]
    rows = [(k, text, None if k % 7 == 0 else "xx", None if k % 5 == 0 else f"s{k % 3}", k)
            for k, text in enumerate(texts)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark, odd_documents):
    return spark.createDataFrame(odd_documents, DOCUMENT)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 130)] + [(5, 5), (7, 9), (7, 9)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 20 for k in range(21, 61)} | {k: 100 for k in range(101, 130)} | {9: 7}
    assert {node: root for node, root in found if node != root} == expected


def slow_fingerprint(text: str | None) -> int:
    words = BLANKS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, odd_documents, no_docs):
    found = {row.doc_id: row for row in simhash.near_duplicate_groups(docs).collect()}
    prints = {row[0]: slow_fingerprint(row[1]) for row in odd_documents}
    assert {k: row.fingerprint % (1 << 64) for k, row in found.items()} == prints
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: row.component_id for k, row in found.items()} == root
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(root.values()))


def test_rows_that_share_an_id_are_judged_on_their_own(spark):
    draw = random.Random(4)
    first, second, third = (words_of(draw, 80) for _ in range(3))
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (None, second), (None, words_of(draw, 80))]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], *rows[5:]], key=str)


@pytest.mark.parametrize("part", [4, 20_000])
def test_anchors_find_every_close_pair(spark, part):
    draw = random.Random(part)
    start = [draw.getrandbits(64) for _ in range(40)]
    prints = start + [p ^ sum(1 << b for b in draw.sample(range(64), 3)) for p in start for _ in range(3)]
    rows = [(p - (1 << 64) if p >> 63 else p, k) for k, p in enumerate(dict.fromkeys(prints))]
    links = simhash.close_links(spark.createDataFrame(rows, "fingerprint long, node long"), part=part)
    groups = {row.node: row.component for row in components.connected_components(links).collect()}
    assert all(groups[40 + 3 * k + j] == k for k in range(40) for j in range(3))


def test_mix_reaches_its_targets(spark, docs, odd_documents, no_docs):
    assert mixing.mix_documents(no_docs).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns
    draw = random.Random(2)
    rows = [(k, words_of(draw, draw.randint(1, 60)), "xx", ["a", "b", "c", None][min(3, int(draw.expovariate(1)))], 0)
            for k in range(2000)]
    table = mixing.with_copies(spark.createDataFrame(rows, DOCUMENT)).select("doc.source", "*").toPandas()
    table["taken"] = table["size"] * table["copies"]
    sums = table.groupby("source", dropna=False).agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums["source_size"]).all()
    assert np.isclose(sums["target"].sum(), sums["size"].sum())
    assert (sums["target"] <= 3 * sums["size"] + 1e-6).all() and table["copies"].max() <= 3
    assert (abs(sums["taken"] - sums["target"]) <= 60).all()


def test_targets_share_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 990), (None, 0)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 1970 * 2 / 3, "c": 1970 / 3, None: 0})


def test_archives_return_every_page(spark, tmp_path):
    # made-up pages with repeated, empty and null bodies, and addresses that need escaping
    bodies = ["<p>a</p>", "é" * 9, None, "", "<p>a</p>", "x\r\n\r\ny" * 5000, "<p>a</p>"]
    pages = [(k, f"http://e.org/{k} \n§" if k % 2 else None, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.write_archives(table, str(tmp_path / "warc"))
    found = {row.page_id: row for row in archives.read_records(index).collect()}
    for page, url, body in pages:
        payload, row = (body or "").encode(), found[page]
        latest = max(k for k, other in enumerate(bodies) if (other or "") == (body or ""))
        assert (row.url, row.payload_bytes) == (url, len(payload))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if page == latest else ("revisit", latest))
        assert row.payload == (payload if page == latest else None)
    assert archives.read_records(index.where("page_id = 5")).first().payload == bodies[5].encode()
    assert archives.read_records(archives.write_archives(table.limit(0), str(tmp_path / "none"))).count() == 0


def test_repeated_passages_equal_brute_force(docs, odd_documents, no_docs):
    first, expected = {}, {}
    for doc, text, *_ in odd_documents[:-1]:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), doc) < doc:
                gone[k:k + 50] = True
        expected[doc] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g))
    found = repeated_text.remove_repeated_passages(docs).collect()
    assert {row[0]: (row[1], row[2], bytes(row[3])) for row in found} == expected
    assert len(found) == len(odd_documents) and sum(v[1] for v in expected.values()) > 5000
    assert repeated_text.remove_repeated_passages(no_docs).count() == 0


def test_many_repeated_spans_stay_off_the_driver(docs, monkeypatch):
    expected = sorted(repeated_text.remove_repeated_passages(docs).collect())
    monkeypatch.setattr(repeated_text, "MOST_BROADCAST", 3)
    found = repeated_text.remove_repeated_passages(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastExchange" not in plan
    assert sorted(found.collect()) == expected


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in draw.integers(-3, 4, 5) / 8]) for k in range(300)]  # many ties
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 5), (303, [9.0]), (304, [])]
    table = vector_search.whole_steps(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    whole = {k: np.array([np.floor(1024 * x) for x in v] + [0] * (5 - len(v))) for k, v in vectors[:300] + vectors[303:]}
    found = vector_search.top_inner_products(table, table.where("vec_id % 10 = 3"), k=4, shard_rows=70, query_rows=8)
    expected = [(q, rank + 1, k, int(-score)) for q in whole if q % 10 == 3 for rank, (score, k) in
                enumerate(sorted((-(whole[q] @ whole[k]), k) for k in whole if k != q)[:4])]
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert vector_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_large_inner_products_are_exact(spark):
    draw = np.random.default_rng(8)
    whole = draw.integers(-100_000 * 1024, 100_000 * 1024, (200, 16))
    whole[100:] = whole[:100] + draw.integers(-1, 2, (100, 16))  # scores that differ in their last digits
    table = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(whole)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(table, table.where("vec_id < 20"), k=3, shard_rows=60)
    exact = whole.astype(object) @ whole.astype(object).T
    expected = [(q, rank + 1, k, -score) for q in range(20) for rank, (score, k) in
                enumerate(sorted((-exact[q, k], k) for k in range(200) if k != q)[:3])]
    assert sorted(map(tuple, found.collect())) == expected


def test_languages_are_told_apart(spark, docs, no_docs):
    draw = random.Random(4)
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "xyzéß"}
    rows = [(k, words_of(draw, draw.randint(3, 50), alphabets[lang]), lang, "s", 0)
            for k, lang in enumerate(list(alphabets) * 100)]
    rows += [(900, None, "aa", "s", 0), (901, "12 -- 7", "bb", "s", 0), (902, "ωψχ φυτ " * 50, None, "s", 0)]
    table = spark.createDataFrame(rows, DOCUMENT)
    found = {r.doc_id: r for r in language_id.identify_languages(table, table.where("doc_id % 3 != 0 OR doc_id < 90")).collect()}
    right = [found[k].lang_pred == lang for k, _, lang, *_ in rows[90:300]]
    assert sum(right) / len(right) > 0.97 and all(0 <= row.score <= 1 for row in found.values())
    assert [found[k].lang_pred for k in (900, 901)] == ["und", "und"]
    kept = {row.doc_id for row in language_id.keep_known_languages(table).collect()}
    assert set(range(300)) <= kept and not kept & {900, 901, 902}
    assert language_id.identify_languages(docs, no_docs).where("lang_pred != 'und'").count() == 0


def test_a_language_that_nobody_labelled_is_rejected(spark):
    # made-up languages: the letters of a word are in order in the labelled ones, and in any order in the other
    draw = random.Random(11)

    def text(letters: str, ordered: bool) -> str:
        return " ".join("".join(sorted(word) if ordered else word) for word in words_of(draw, 25, letters).split())

    rows = [(k, text("abcdefgh" if k % 2 else "stuvwxyz", True), f"l{k % 2}") for k in range(800)]
    rows += [(1000 + k, text("abcdefgh", False), None) for k in range(200)]
    kept = [row.doc_id for row in language_id.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()]
    assert sum(k < 800 for k in kept) >= 798 and sum(k >= 1000 for k in kept) <= 4


def test_few_labels_teach_and_numerals_are_no_letters(spark):
    rows = [(k, "ein kleiner satz", "de") for k in range(5)] + [(10, "½ ² 12 Ⅷ", None), (11, "ein Satz", None)]
    for label in range(5):  # whichever document is the only one with a label
        table = spark.createDataFrame([(k, text, lang if k == label else None) for k, text, lang in rows], "doc_id long, text string, lang string")
        found = {row.doc_id: row.lang_pred for row in language_id.identify_languages(table, table).collect()}
        assert found == {k: "und" if k == 10 else "de" for k, *_ in rows}


def test_every_placement_of_changed_words_is_found():
    for length, changes in ((13, 2), (15, 3), (20, 4)):
        words = [f"w{k}" for k in range(length)]
        index = decontamination.BenchmarkIndex.build([(1, " ".join(words))], 13)
        for places in itertools.combinations(range(length), changes):
            text = " ".join("changed" if k in places else word for k, word in enumerate(words))
            assert index.overlaps(text.encode(), 13, 0.8), (length, places)


def test_decontamination_bears_changed_words(spark, docs, no_docs):
    draw = random.Random(5)
    items = [(k, words_of(draw, 20)) for k in range(30)] + [(90, "too short"), (91, None), (92, "")]
    rows = []
    for k, text in items[:30]:
        words = text.upper().split()
        for place in draw.sample(range(20), 2):
            words[place] = "changed"
        rows.append((k, f"{words_of(draw, 15)} {', '.join(words)}. {words_of(draw, 9)}", "xx", "s", 0))
    rows += [(100 + k, words_of(draw, 300), "xx", "s", 0) for k in range(50)] + [(200, None, None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENT)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (7, 50_000):
        found = decontamination.find_contamination(table, benchmark, items_per_pass=size).collect()
        pairs = {(row.doc_id, row.item_id) for row in found}
        assert pairs == {(k, k) for k in range(30)}
    clean = decontamination.drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    assert {row.doc_id for row in clean.collect()} == {row[0] for row in rows} - {a for a, _ in pairs}
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    item = "Which of nine planets has the shortest known year"
    texts = [f"Quiz: {item.upper()}? Mercury.", item.replace("nine", "eight"), item.removesuffix(" year"), f"{item} {item}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", "of the"), ("c", item)], "item_id string, text string")
    found = decontamination.find_contamination(table, benchmark).collect()
    assert sorted(map(tuple, found)) == [(k, name, k == 0, 9, 9) for k in (0, 3) for name in "ac"]
    assert [row.doc_id for row in decontamination.drop_contaminated(table, benchmark).orderBy("doc_id").collect()] == [1, 2]


def test_repeated_words_are_compared_once_for_each_alignment():
    index = decontamination.BenchmarkIndex.build([(1, "ha " * 15), (2, "ha " * 14 + "ho")], 13)
    begun = time.monotonic()
    assert sorted(index.overlaps(b"ha " * 30_000, 13, 0.8)) == [(1, 29_985, 15, 15), (2, 29_985, 15, 14)]
    assert time.monotonic() - begun < 10


def test_language_model_beats_single_words(docs, odd_documents, spark, no_docs):
    scored = language_model.score_documents(docs, docs.doc_id % 2 == 0, carried_pairs=20).collect()
    assert len(scored) == len(odd_documents)
    seen = [w for k, text, *_ in odd_documents if k % 2 == 0 for w in [*(text or "").encode().lower().split(), b""]]
    for row in scored:
        words = [*(odd_documents[row.doc_id][1] or "").encode().lower().split(), b""]
        assert (row.n_tokens, row.train_tokens) == (len(words), len(seen))
        if len(words) < 100:
            counts = [seen.count(w) for w in words]
            assert row.n_known == sum(c > 0 for c in counts)
            assert row.base_score == pytest.approx(sum(np.log10((c + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))) for c in counts))
    assert language_model.score_documents(no_docs, no_docs.doc_id == 1).count() == 0
    # two made-up languages whose words never meet in a text: a context tells the next word's language
    draw = random.Random(6)
    vocabularies = [[words_of(draw, 1, letters) + str(k) for k in range(60)] for letters in ("abcd", "wxyz")]
    rows = [(k, " ".join(draw.choices(vocabularies[k % 2], [1 / (n + 1) for n in range(60)], k=80)), "", "", 0) for k in range(400)]
    table = spark.createDataFrame(rows, DOCUMENT)
    held = language_model.score_documents(table, table.doc_id < 300).where("doc_id >= 300").toPandas()
    assert (held["score"] > held["base_score"] + 10).all()


def test_every_word_is_a_context(spark):
    # made-up texts in which each of 1000 words, all about as frequent, tells the next one
    draw = random.Random(10)
    after = draw.sample(range(1000), 1000)
    rows = []
    for k in range(500):
        chain = [draw.randrange(1000)]
        while len(chain) < 100:
            chain.append(after[chain[-1]])
        rows.append((k, " ".join(f"w{word}" for word in chain)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    held = language_model.score_documents(table, table.doc_id < 400).where("doc_id >= 400").toPandas()
    assert (held["score"] / held["n_tokens"]).mean() > -0.3


def test_language_model_stores_few_bytes_for_each_pair(spark):
    # made-up texts whose pairs of words are nearly all different
    draw = random.Random(11)
    table = spark.createDataFrame([(k, " ".join(f"w{draw.randrange(3000)}" for _ in range(500))) for k in range(600)],
                                  "doc_id long, text string")

    def stored() -> int:
        return sum(path.stat().st_size for path in Path(stable_path(spark, "")).rglob("*.parquet"))

    before = stored()
    assert language_model.score_documents(table, table.doc_id % 5 != 1).count() == 600
    assert stored() - before < 10 * 600 * 500


def test_packed_numbers_come_back():
    draw = np.random.default_rng(12)
    for values in (np.zeros(0, np.int64), np.array([-5, 3, 3, 1 << 62]), draw.integers(-1 << 62, 1 << 62, 1000)):
        assert language_model.unpack(language_model.pack(values)).tolist() == values.tolist()
    values = draw.normal(size=1000)
    assert language_model.unpack(language_model.pack(values), float).tolist() == values.tolist()


def test_tokens_are_words_and_ends():
    texts = [b" A b\x0b\x0cC\r\n\t d\xc2\xa0E\x1cF ", b"", b"   ", b"A\xff\xfeB \xc3\x28 c", "\u00c9 x b a".encode()]
    hashes, found, sizes = language_model.tokens(pa.array(texts, pa.binary()))
    expected = [[*text.lower().split(), b""] for text in texts]
    assert sizes.tolist() == [len(words) for words in expected]
    words = [word for text in expected for word in text]
    assert len(set(words)) == len(set(zip(words, hashes[found].tolist()))) == len(set(hashes[found].tolist()))


def test_seatings_give_probabilities(spark):
    draw = np.random.default_rng(7)
    cells = draw.choice(5 * 40, 120, replace=False)
    seen = dict(zip(cells.tolist(), draw.integers(1, 50, 120).tolist()))
    # pairs that never occur have count 0, so that every word meets every context; word 40 is unknown
    rows = [(context << 32, word, seen.get(context * 40 + word, 0)) for context in range(5) for word in range(41)]
    known = {cell % 40 for cell in seen} | {40}
    found = language_model.pair_probabilities(spark.createDataFrame(rows, "context long, word long, n long")).toPandas()
    found = found[(found["pair"] & 0xFFFFFFFF).isin(known)]
    assert (found["chance"] > 0).all()
    assert np.allclose(found.groupby(found["pair"] // (1 << 32))["chance"].sum(), 1, atol=1e-4)
    counts, words = np.array([1, 2, 5]), np.array([70, 20, 10])
    seen, unseen = language_model.shared_probabilities(counts, words)
    assert (seen * words).sum() + unseen == pytest.approx(1)


def test_every_labelled_document_is_compared(spark):
    rows = [(k, k % 50 != 0, [float(k)] * len(quality.FEATURES)) for k in range(5000)]  # 100 bad ones
    table = spark.createDataFrame(rows, "doc_id long, good boolean, features array<double>")
    blocks = quality._in_blocks(table, 4900, 100).collect()
    assert all(block.better and block.worse for block in blocks) and max(len(block.better) for block in blocks) < 256
    assert {row[0] for block in blocks for row in block.better + block.worse} == set(range(5000))


def test_quality_ranks_held_out_documents(spark, docs, no_docs):
    draw = random.Random(8)
    rows = []
    for k in range(400):
        text = ". ".join(words_of(draw, draw.randint(3, 12)) for _ in range(8))
        rows.append((k, text if k % 4 else text.upper().replace(" ", "!! "), int(k % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality.train_quality(table.where("doc_id < 200"))
    scores = {row.doc_id: row.score for row in quality.score_quality(table, ranking).collect()}
    assert all((scores[k] >= quality.THRESHOLD) == bool(good) for k, _, good in rows[200:])
    assert quality.score_quality(docs, ranking).where("score BETWEEN 0 AND 1").count() == docs.count()
    untaught = quality.train_quality(table.limit(0))
    assert quality.score_quality(no_docs, untaught).count() == 0


def test_packing_restores_every_document(docs, odd_documents, no_docs):
    ranks = {bytes([k]): k for k in range(256)} | {b"ab": 256, b" a": 257}
    packed = packing.pack_documents(docs, ranks, row_length=64, pool_tokens=3000).cache()
    rows = packed.collect()
    for row in rows:
        positions = np.frombuffer(row.positions, "<i4")
        assert len(row.tokens) == 4 * 64 and row.segment_ends[-1] <= 64
        for start, end in zip(row.segment_ends, row.segment_ends[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
    names = {rank: token for token, rank in ranks.items()} | {258: b""}
    found: dict = {}
    for row in packing.unpack(packed).orderBy("doc_id", "doc_offset").collect():
        found[row.doc_id] = found.get(row.doc_id, b"") + b"".join(names[t] for t in row.tokens)
    for doc, text, *_ in odd_documents:
        if doc != 5:  # that row comes twice
            assert found[doc] == (text or "").encode()
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_very_long_runs_of_blanks_are_tokenised():
    ranks = {bytes([k]): k for k in range(256)}
    encoder = packing.tiktoken.Encoding("bytes", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("", " " * 2_000_000, "a" + "\n" * 1_234_567 + "b c" + " " * packing.MOST_BLANKS + "d"):
        assert bytes(packing.encode(text, encoder).astype(np.uint8)) == text.encode()


def test_best_fit_fills_rows():
    draw = np.random.default_rng(9)
    lengths = draw.integers(1, 101, 500)
    rows = packing.best_fit_decreasing(lengths, 100)
    assert sorted(k for row in rows for k in row) == list(range(500))
    filled = sorted(lengths[row].sum() for row in rows)
    assert filled[-1] <= 100 and filled[0] + filled[1] > 100
    # what best-fit decreasing guarantees over the least number of rows
    assert len(rows) <= 11 / 9 * max(lengths.sum() / 100, (lengths > 50).sum()) + 1
