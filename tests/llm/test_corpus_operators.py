"""Corpus operators against brute force, the tokenizers library, exact round
trips and held-out accuracy, on small tables with odd rows."""

import collections
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import exact_copies, languages, mixing, near_copies, packing, quality, ragged, text_scores, token_counts, token_files, url_rules
from tessera.llm.byte_model import ByteModel, frames, text_grams
from tessera.llm.components import _settled, connected_components
from tessera.llm.vocabulary import Encoder, read_vocabulary
from tessera.llm.wavelet import WaveletMatrix
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n int, band int, shares string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Invented prose, copies of it with small changes, and odd texts."""
    rng = random.Random(4)
    syllables = {"xx": ["ba", "lo", "mi", "ter", "an"], "yy": ["zü", "ka", "éf", "or", "sch"]}
    out = []
    for i in range(60):
        lang = "xx" if i % 2 else "yy"
        vocabulary = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(80)]
        out.append((" ".join(rng.choices(vocabulary, k=rng.randint(60, 300))) + ".", lang))
    first = out[0][0].split()
    for i in range(12):  # copies that are near the first text but not near each other
        changed = [*first]
        for at in rng.sample(range(len(first)), max(1, len(first) // 60)):
            changed[at] = f"w{i}x{at}"
        out.append((" ".join(changed), "yy"))
    odd = [None, "", " \n\t", "one", "one", "one two three four", "<|endoftext|> a<|endoftext|>", "a  b 　　 c", "aaaa" * 50, "é" * 3000, "1 2 3 !", "Tab\tand\r\nlines\n\n\nand", out[3][0], out[3][0].upper(), "long " * 5000]
    return out + [(t, None if i % 3 else "xx") for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, None if i % 11 == 0 else f"s{i % 2}", 1, "x", 2, 3, "y") for i, (t, lang) in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(docs, texts):
    tokenizer = library("byte_bpe_50k.json")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, read_vocabulary("byte_bpe_50k.json")).collect()}
    for i, text in texts.items():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 1024)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_before_a_stop_is_the_same_word(name):
    spec = read_vocabulary(name)
    encoder, library = Encoder(spec), Tokenizer.from_str(spec)
    *_, kinds = encoder.spans(ragged.texts(pa.array([" word word. word,"])))
    assert sorted(x.strip() for x in kinds) == [",", ".", "word"]
    # Invented texts with stops in odd places.
    texts = ["", "a.", ".", "a.b,c", "ghi.. x., y.", "é. è, 5. 5a,", "<|endoftext|>. abc.<|endoftext|>", "<|endoftext. a|>,", None, "x.\n\ny,\t z.  ", "don't.", "a\x1c. b.\x1f c,"]
    ids, first = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_blocks_give_back_unused_memory(monkeypatch):
    released = []
    pool = type("Pool", (), {"release_unused": lambda self: released.append(1)})()
    monkeypatch.setattr(ragged.pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "cd"]})
    assert [b.num_rows for b in ragged.blocks(batch, "text", 2)] == [2, 1] and released == [1]


def test_blocks_give_back_freed_heap(monkeypatch):
    trimmed = []
    monkeypatch.setattr(ragged, "_trim", trimmed.append)
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "cd"]})
    assert [b.num_rows for b in ragged.blocks(batch, "text", 2)] == [2, 1] and trimmed == [0]


@pytest.mark.parametrize("operator, work", [(quality, quality.measured), (near_copies, near_copies.shingles)])
def test_hashing_much_text_takes_little_memory(operator, work):
    words = np.random.default_rng(3).integers(0, 9999, (2000, 900)).astype(str)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(x) for x in words]})
    tracemalloc.start()
    for block in ragged.blocks(batch, "text", operator.BLOCK_BYTES):
        work(block.column(0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6


def test_wavelet_matrix_looks_up_counts_and_finds():
    values = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = WaveletMatrix.of(values, 6)
    assert (matrix.values() == values).all()
    assert all(matrix.access(i) == values[i] for i in range(0, 3000, 37))
    for v in (0, 17, 39, 50, 1000):
        assert matrix.find(v).tolist() == np.flatnonzero(values == v).tolist()
        assert matrix.count(v, 1234) == (values[:1234] == v).sum()


def test_token_files_round_trip_and_search(spark, docs, texts, scratch):
    tokenizer = library("word_bpe_49k.json")
    token_files.write_token_ids(docs, f"{scratch}/ids", read_vocabulary("word_bpe_49k.json"), shard_ids=5000)
    want, start, found = [], 0, []
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, ids))
        found += [(i, at) for at, x in enumerate(ids) if x == 2]
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.read_token_ids(spark, f"{scratch}/ids").collect()) == want
    assert sorted(tuple(r) for r in token_files.find_token(spark, f"{scratch}/ids", 2).collect()) == found
    crc = {r.doc_id: r.ids_crc32 for r in token_files.summarize_token_ids(spark, f"{scratch}/ids").collect()}
    assert crc == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, _, ids in want}


def test_packing_places_every_token_once(docs, texts):
    tokenizer = library("byte_bpe_50k.json")
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    size = {i: len(own) for i, own in ids.items()}
    packed = packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), capacity=512).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    for i, own in pieces.items():
        own.sort()
        assert [p[0] for p in own] == [*range(len(own))] and sum(p[2] for p in own) == size[i]
        assert all(p[2] == 512 for p in own[1:])
    lengths = [p[2] for own in pieces.values() for p in own]
    assert len(sequences) <= len(packing.place_best([*range(len(lengths))], lengths, [], 512))


def test_packing_needs_no_more_sequences_than_one_best_fit(spark):
    rng = random.Random(3)
    for most in (1023, 120):  # any length, and one that a third of all pieces have
        lengths = [1 if most < 1000 and i % 3 == 0 else rng.randint(1, most) for i in range(9000)]
        items = spark.createDataFrame([*enumerate(lengths)], "item long, length long").repartition(4)
        packed = packing.pack_items(items, block_items=1000).collect()
        filled = collections.Counter()
        for r in packed:
            filled[r.sequence_id] += lengths[r.item]
        assert sorted(r.item for r in packed) == [*range(9000)] and max(filled.values()) <= 1024
        assert len(filled) <= len(packing.place_best([*range(9000)], lengths, [], 1024))


def test_a_plan_from_counts_is_the_best_fit_of_all_items():
    rng = random.Random(6)
    for capacity in (10, 50, 1024) * 30:
        lengths = [rng.randint(1, rng.choice((capacity, 1 + capacity // 8))) for _ in range(rng.randint(0, 300))]
        plan = packing.best_fit_plan(collections.Counter(lengths), capacity)
        held = collections.Counter()
        for n, entry in plan:
            assert n > 0 and sum(size * times for size, times in entry) <= capacity
            held.update({size: n * times for size, times in entry})
        assert held == collections.Counter(lengths)
        assert sum(n for n, _ in plan) == len(packing.place_best([*range(len(lengths))], lengths, [], capacity))


def test_islands_find_a_perfect_packing_that_best_fit_misses():
    lengths = [7, 6, 5, 5, 4, 3] * 4
    islands = [packing.evolve(lengths, 15, [], random.Random(seed), population=8, generations=300) for seed in range(4)]
    assert all(sorted(i for b in bins for i in b) == [*range(24)] for bins in islands)
    assert min(map(len, islands)) == 8 < len(packing.place_best([*range(24)], lengths, [], 15))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_rules_and_copies_equal_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(url_rules.judged_pages(spark, path), path, url_rules.JUDGED_PAGES_SQL)
    assert_same(exact_copies.document_copies(spark, path), path, exact_copies.DOCUMENT_COPIES_SQL)


def test_rules_may_end_within_a_folder_name(spark):
    urls = spark.createDataFrame([(1, "http://a.b.com/x/yes"), (1, "http://b.com/x/no"), (None, None), (3, "//b.com/x/y")], "page_id long, url string")
    rules = url_rules.rule_table(spark, [("block", "b.com", "/x/y"), ("allow", "com", "/x/yes"), ("block", None, "/")])
    got = sorted((tuple(r) for r in url_rules.judge_urls(urls, rules, prefix=1).collect()), key=str)
    assert got == [(1, "a.b.com", "/x/yes", "b.com/x/y", "block"), (1, "b.com", "/x/no", None, "allow"), (3, "", "", None, "allow"), (None, "", "", None, "allow")]


def test_a_later_load_drops_what_an_earlier_one_kept(spark, scratch):
    schema = "doc_id long, text string, digest string"
    load = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (2, "a", "x"), (None, None, "x"), (3, "", "x")], schema)
    more = spark.createDataFrame([(9, "a", "x"), (8, "b", "x")], schema)
    kept = exact_copies.drop_copies(load, exact_copies.DigestIndex(spark, f"{scratch}/index", 4))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    again = exact_copies.DigestIndex(spark, f"{scratch}/index", 4)
    assert [r.doc_id for r in exact_copies.drop_copies(more, again).collect()] == [8]
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_copies.mark_copies(load.unionByName(more), again).collect()} == {
        (1, 2, False), (2, 2, True), (9, 2, False), (8, 8, True), (3, 3, True), (None, 3, False)
    }


def test_quality_counts_equal_brute_force(docs, texts):
    for r in quality.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r)[1:6] == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_agrees_with_labels(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    judged = quality.document_quality(spark, path).where("not base_failed").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    right = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert right.get((1, False), 0) == 0 and right.get((0, True), 0) <= 0.1 * right[(0, False)]


def made_up_shares(spark, rows):
    shares = [(i, "g", [float(x) for x in row], [1e-6] * 6) for i, row in enumerate(rows)]
    return spark.createDataFrame(shares, "id int, g string, shares array<double>, noise array<double>")


def test_centres_equal_the_least_determinant_of_all_subsets(spark):
    rng = np.random.default_rng(4)
    rows = np.concatenate((rng.normal(0.5, 0.05, (11, 6)), rng.normal(2, 0.3, (3, 6))))
    subsets = [[*own] for own in itertools.combinations(range(14), 11)]
    best = min(subsets, key=lambda own: np.linalg.det(np.cov(rows[own].T)))
    (found,) = quality.robust_centres(made_up_shares(spark, rows), ("g",)).collect()
    assert np.allclose(found.centre, rows[best].mean(0))
    assert np.allclose(np.reshape(found.covariance, (6, 6)), np.cov(rows[best].T, bias=True) / quality.CONSISTENCY)


def test_the_covariance_of_a_group_rejects_what_each_share_allows(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(0.5, 0.05, (400, 6))
    rows[:, 1] = rows[:, 0] + rng.normal(0, 0.004, 400)  # two shares that go together
    rows[0, :2] = 0.6, 0.4  # each is two deviations off, in opposite directions
    table = made_up_shares(spark, rows)
    centres = quality.robust_centres(table, ("g",))
    far = quality._with_centres(table, centres, ("g",)).select("id", quality._far().alias("far"), "covariance")
    distance = {r.id: r.far for r in far.collect()}
    alone = np.sqrt(np.diag(np.reshape(far.first().covariance, (6, 6))))
    assert distance[0] > 5.8 and (abs(rows[0] - 0.5) / alone < 4).all()
    assert sum(d > 5.8 for d in distance.values()) <= 3


def shingle_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_copies_equal_brute_force(docs, texts):
    want = shingle_groups(texts)
    assert len({c for _, c, _ in want.values()}) < len(want) - 8
    assert {r.doc_id: tuple(r)[1:] for r in near_copies.near_copy_groups(docs).collect()} == want


def test_a_link_with_an_unlucky_signature_is_found(spark):
    # 100 of 133 shingles agree, but only 60 percent of the signature.
    words = [f"w820x{k}" for k in range(137)]
    docs = spark.createDataFrame([(1, " ".join(words[:104])), (2, " ".join(words))], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(docs).collect()} == {1}


def test_every_pair_of_a_split_bucket_is_searched(spark):
    rng = np.random.default_rng(3)
    own = [rng.integers(0, 256, 128, np.uint8) for _ in range(3)]
    sample = [np.arange(i, i + 100, dtype=np.uint32).tobytes() for i in range(0, 80, 2)]
    rows = [(7, 40, i, i, bytes(own[i % 3]), sample[i]) for i in range(40)]
    buckets = spark.createDataFrame(rows, "band long, n long, id long, component long, bytes binary, sample binary")
    got = near_copies._cross_pairs(buckets, 0.9, 75, block=8)
    # Sets that are 2 (j - i) apart agree on 75 percent up to a distance of 14.
    assert {(min(r), max(r)) for r in got.collect()} == {(i, j) for j in range(40) for i in range(j) if j - i in (3, 6)}


def test_samples_rule_out_no_link():
    rng = np.random.default_rng(8)
    for size in (4, 60, 1500, 4000):
        own = rng.choice(1 << 32, size, replace=False)
        others = []
        for changed in np.linspace(0, 0.4, 30):
            new = int(size * changed)
            others.append(np.concatenate((own[new:], rng.choice(1 << 32, new))))
        share = np.array([len(np.intersect1d(own, x)) / len(np.union1d(own, x)) for x in others])
        cut = [np.sort(x.astype(np.uint32))[:1024] for x in (own, *others)]
        got = near_copies.may_link(cut[0], cut[1:], 75)
        assert got[share >= 0.75].all()
        assert not got[share < (0.75 if size < 1024 else 0.64)].any()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_component_search_writes_one_checkpoint(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = {*folder.glob("rdd-*")}
    path = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(path)
    assert len({*folder.glob("rdd-*")} - before) == 1
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(41)}


def test_component_search_ends_at_stars(spark):
    def settled(*edges):
        return _settled(spark.createDataFrame(edges, "u long, v long"))

    assert settled((2, 1), (3, 1), (9, 8))
    assert not settled((2, 1), (3, 2))  # a chain
    assert not settled((3, 1), (3, 2))  # a node that points to two


def test_byte_model_is_a_distribution():
    data = np.frombuffer(b"abab abba cab" + bytes(8), np.uint8)
    start, end = np.array([0, 5, 10]), np.array([4, 9, 13])
    gram, before, _ = frames(data, start, end, 2)
    model = ByteModel(before, gram, np.ones(len(gram), np.int64))
    for context in (0x20, 0x2061, 0x6162, 0x7171):
        total = 10 ** model._bytes(np.array([context << 8 | b for b in range(256)]), np.full(256, 1 if context < 256 else 2))
        assert 0.95 < total.sum() <= 1 + 1e-9


def test_split_contexts_score_like_a_whole_trie(spark):
    rows = [("the cat sat on the mat", 0), ("the mat sat", 0), ("zü  the\ncat", 1), (None, 1), ("the bat", None)]
    cut = text_grams(ragged.texts(pa.array([t for t, _ in rows])), 5)
    of = np.repeat([0, 0, 1, 1, -1], np.diff(cut[1]))
    each = np.unique(cut[0])
    grams = text_scores.count_keys(spark.createDataFrame(rows, "text string, class long"), lambda block: text_scores.gram_keys(block, 5))
    got = {r.hash: tuple(r)[2:] for r in text_scores.score_grams(grams, 2, 5).collect()}
    whole = [ByteModel(np.full((of == k).sum(), 5), cut[0][of == k], np.ones((of == k).sum(), np.int64)).score(each) for k in (0, 1)]
    assert len(got) == len(each)
    assert np.allclose([got[h] for h in text_scores.gram_hashes(each).tolist()], np.stack(whole, 1), atol=1e-5)


def test_scores_depend_on_the_order_of_words(spark):
    ordered = "one two three four five six seven eight nine ten"
    rows = [(i, ordered, "xx") for i in range(40)] + [(100 + i, " ".join(ordered.split()[::-1]), "xx") for i in range(40)]
    scores = {r.doc_id: r.score for r in text_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string").where("doc_id < 100 or crc32(cast(string(doc_id) as binary)) % 7 = 2")).where("held_out").collect()}
    known, turned = ([s for i, s in scores.items() if (i < 100) == k] for k in (True, False))
    assert known and turned and min(known) > max(turned) + 5


def test_scores_equal_brute_force_and_beat_single_words(docs, texts):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    count = collections.Counter(w for i, own in tokens.items() if not out[i] for w in own)
    total, kinds = sum(count.values()), len(count)
    rows = text_scores.score_texts(docs, common=20).collect()
    whole = {r.doc_id: r.score for r in text_scores.score_texts(docs).collect()}
    for r in rows:
        own = tokens[r.doc_id]
        assert tuple(r)[1:5] == (out[r.doc_id], len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own))
        assert r.score < 0 and r.score == pytest.approx(whole[r.doc_id], rel=1e-5)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def next_byte(counts, before, byte):
    """The log10 probability of a byte: the longest context that knows it decides."""
    out, ruled_out = 0.0, set()
    for n in range(len(before), -1, -1):
        found = counts.get(before[len(before) - n :], {})
        open_ = {b: x for b, x in found.items() if b not in ruled_out}
        if byte in open_:
            return out + math.log10(open_[byte] / (sum(open_.values()) + len(open_)))
        if open_:
            out += math.log10(len(open_) / (sum(open_.values()) + len(open_)))
        ruled_out |= set(found)
    return out - math.log10(max(257 - len(ruled_out), 1))


@pytest.mark.parametrize("passage", [7, 1 << 20])
def test_scores_of_twelve_languages_equal_brute_force(spark, passage):
    """Every language has its own model, and passages change nothing."""
    rng = random.Random(8)
    langs = [None, *(f"l{k}" for k in range(11))]
    rows = []
    for i in range(72):
        letters = rng.sample("abcdefgHIJKLMNOPé ü", 6) if i % 6 else " A\nb"
        rows.append((i, "".join(rng.choices([*letters, " "], k=rng.randint(0, 60))) if i != 30 else None, langs[i % 12]))
    cut = {i: b"\xff" * 5 + (t or "").translate(LOWER).encode() + b"\xff" for i, t, _ in rows}
    counts, texts = {k: {} for k in langs}, collections.Counter()
    for i, _, k in rows:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            texts[k] += 1
            for at, n in itertools.product(range(5, len(cut[i])), range(6)):
                counts[k].setdefault(cut[i][at - n : at], collections.Counter())[cut[i][at]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(2)
    got = {r.doc_id: r.score for r in text_scores.score_texts(docs, common=800, passage=passage).collect()}
    for i, own in cut.items():
        each = [math.log10(texts[k] / texts.total()) + sum(next_byte(counts[k], own[at - 5 : at], own[at]) for at in range(5, len(own))) for k in langs]
        assert got[i] == pytest.approx(max(each) + math.log10(sum(10 ** (x - max(each)) for x in each)), rel=1e-5)


def test_passages_have_the_keys_of_the_whole_text():
    for text in ("One two  three\nfour ", "x" * 40, "", "é " * 9):
        block = ragged.texts(pa.array([text]), lower=True)
        for keys in (text_scores.word_keys, lambda block, most: text_scores.gram_keys(block, 5, most)):
            [(whole, _)] = keys(block, 1 << 20)
            for most in (1, 3, 8):
                parts = list(keys(block, most))
                assert np.array_equal(np.concatenate([x for x, _ in parts]), whole)
                assert all(first.tolist() == [0, len(x)] for x, first in parts)


def test_languages_of_held_out_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    told = languages.document_languages(spark, path).join(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = told.where("held_out and lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count() > 0


def test_label_and_move_chances_equal_all_labellings():
    rng = np.random.default_rng(9)
    first, moves = np.array([0, 6, 7, 12]), rng.normal(0, 1.5, (3, 3))
    scores = rng.normal(0, 2, (12, 3))
    label, move = np.zeros((12, 3)), np.zeros((3, 3))
    for a, b in itertools.pairwise(first):
        weights = {own: math.exp(sum(scores[a + i, k] for i, k in enumerate(own)) + sum(moves[j, k] for j, k in itertools.pairwise(own))) for own in itertools.product(range(3), repeat=b - a)}
        total = sum(weights.values())
        for own, weight in weights.items():
            for i, k in enumerate(own):
                label[a + i, k] += weight / total
            for j, k in itertools.pairwise(own):
                move[j, k] += weight / total
    inner = np.array([i for i in range(11) if i + 1 not in first])
    for length in (1, 2, 4, 1024):  # also where chains are cut into passages
        found, passed = languages.forward_backward(scores, first, moves, length)
        assert np.allclose(found, label) and np.allclose(languages.expected_moves(passed, inner, moves), move)


def test_training_samples_are_those_of_the_lowest_draws(spark):
    rows = [(i, "xx" if i % 50 else "yy", f"word{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    draw = {r.doc_id: r.draw for r in docs.select("doc_id", F.expr("shiftrightunsigned(xxhash64(doc_id, octet_length(text)), 11)").alias("draw")).collect()}
    got = languages.training_spans(docs, 100, 1, 4, "text", "doc_id", "lang").collect()
    want = sorted((i for i, lang, _ in rows if lang == "xx"), key=draw.get)[:100]
    assert {r.span for r in got if r.lang == "xx"} == {f"word{i}" for i in want}
    assert {r.span for r in got if r.lang == "yy"} == {f"word{i}" for i in range(0, 3000, 50)}


def test_languages_of_odd_texts(docs):
    got = {r.doc_id: r for r in languages.identify_languages(docs).collect()}
    for i, text in {r.doc_id: r.text for r in docs.collect()}.items():
        assert (got[i].lang_pred == "und") == (text is None or not any(map(str.isalpha, text))) and 0 <= got[i].score <= 1


def test_mix_follows_weights_and_repeats(spark):
    rows = spark.range(6000).selectExpr("id doc_id", "'some text' text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) source", "id copy")
    weights = spark.createDataFrame([("a", 3.0), (None, 1.0)], "source string, weight double")
    mix = mixing.mix_sources(rows, weights)
    n = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert mix.columns == rows.columns and "b" not in n
    assert abs(n["a"] - 4500) < 300 and abs(n[None] - 1500) < 200
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(rows.repartition(5), weights).collect())


def test_each_document_is_repeated_as_its_draw_says(spark):
    rows = spark.range(900).selectExpr("id doc_id", "repeat('a', int(id % 40)) text", "if(id % 3 = 0, 'a', 'b') source")
    size = {s: sum(i % 40 + 1 for i in range(900) if (i % 3 == 0) == (s == "a")) for s in "ab"}
    copies = collections.Counter(r.doc_id for r in mixing.mix_sources(rows, epochs=2.0, copy="copy").collect())
    for r in rows.select("*", F.expr("xxhash64(17, doc_id, octet_length(text))").alias("hash")).collect():
        rate = 2 * sum(size.values()) * size[r.source] ** 0.5 / sum(n**0.5 for n in size.values()) / size[r.source]
        draw, k, term = (r.hash % 2**64 >> 11) / 2**53, 0, math.exp(-rate)
        below = term
        while below <= draw:
            k += 1
            term *= rate / k
            below += term
        assert copies[r.doc_id] == k


def test_columns_may_have_any_names(spark, docs):
    named = docs.selectExpr("*", "1 copy", "2 _dropped", "3 row", "4 steps", "5 place", "6 who", "7 kept", "8 _row", "9 component_id").where("doc_id < 70")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, named, "")
        assert got.columns == named.columns
        assert {tuple(r) for r in got.select("copy", "_dropped", "row", "steps", "place", "who", "kept", "_row", "component_id").collect()} == {tuple(range(1, 10))}
    numbered = mixing.mix_sources(named, copy="copy")
    assert sorted(numbered.columns) == sorted(named.columns) and numbered.agg(F.min("copy")).first()[0] == 0


def test_small_rule_tables_move_no_expressions(spark):
    urls = spark.createDataFrame([(1, "http://É.com/x"), (2, "http://é.com/x")], "page_id long, url string")
    judged = url_rules.judge_urls(urls, url_rules.rule_table(spark, [("block", "É.COM", "/")]))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow"}
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    none = judged.sparkSession.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(none, url_rules.rule_table(spark, url_rules.SITE_RULES)).count() == 0


def test_poisson_steps(spark):
    for mean in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(mean)).alias("s")).first().s
        assert abs(steps[-1] - 1) < 1e-9
        assert abs(sum(1 - s for s in steps) - mean) < 1e-6 * max(1, mean)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, docs, stage):
    for table in (docs.unionByName(docs.limit(3)), docs.limit(0)):
        got = stage(spark, table, "")
        assert got.columns == docs.columns
        assert got.count() <= 3 * table.count()


def test_all_operators_take_an_empty_table(spark, docs, scratch):
    none, vocabulary = docs.limit(0), read_vocabulary("byte_bpe_50k.json")
    token_files.write_token_ids(none, f"{scratch}/ids", vocabulary)
    results = [
        token_counts.count_tokens(none, vocabulary), quality.judge_quality(none), token_files.read_token_ids(spark, f"{scratch}/ids"),
        packing.pack_documents(none, vocabulary), near_copies.near_copy_groups(none), text_scores.score_texts(none), languages.identify_languages(none),
        exact_copies.mark_copies(none, exact_copies.DigestIndex(spark, f"{scratch}/index")),
    ]
    assert all(r.count() == 0 for r in results)
