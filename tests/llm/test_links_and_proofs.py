"""The n-gram join, the manifest and the token alignment against brute force on
small invented tables with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import manifest, ngram_join, token_alignment
from tessera.llm.vocabulary import byte_alphabet, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def linked_groups(texts, percent, size):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def alike():
    """Invented texts: a passage in nearly all, chains of copies, odd ones."""
    rng = random.Random(7)
    new = lambda n: [f"{rng.choice('abcdef')}{rng.randrange(10**6)}" for _ in range(n)]
    passage, origin, texts = new(40), new(120), []
    texts += [" ".join(new(30) + passage + new(30)) for _ in range(40)]
    texts += [" ".join(passage + new(rng.randint(1, 12))) for _ in range(40)]  # little of their own
    for _ in range(60):  # each close to the one before it
        at = rng.randrange(100)
        origin = origin[:at] + new(rng.randint(1, 5)) + origin[at + rng.randint(1, 5) :]
        texts.append(" ".join(origin))
    texts += [None, "", " \t\n", "one", "One", "one two three", "one two three", texts[0], texts[0].upper(), "a " * 3000]
    return dict(enumerate(texts))


@pytest.mark.parametrize("common", [2, 32])
def test_ngram_join_equals_brute_force(spark, alike, common):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in alike.items()], "doc_id long, text string, token string, n int")
    want = linked_groups(alike, 85, 4)
    assert len({g for _, g in want.values()}) < len(want) - 20
    assert {r.doc_id: tuple(r)[1:] for r in ngram_join.join_similar(docs, common=common).collect()} == want


def test_groups_are_compared_in_parts(spark):
    # Sets that are 2 apart agree on 88 percent, those 4 apart on 78.
    rows = [(5, 60, i, i % 2 + 10 * (i // 30), [*range(2 * i, 2 * i + 32)]) for i in range(60)]
    table = spark.createDataFrame(rows, "token long, n long, id long, component long, shingles array<long>")
    links = {tuple(sorted(r)) for r in ngram_join.compare_groups(table, 85, block=16).collect()}
    assert links and all(j - i == 1 for i, j in links)
    assert {frozenset((rows[i][3], rows[j][3])) for i, j in links} >= {frozenset((0, 1)), frozenset((10, 11))}


def test_matrix_products_count_shared_shingles():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 300, n)) for n in (0, 1, 40, 200, 90)]
    got = ngram_join._shared(np.concatenate(sets), np.array([*map(len, sets)]), together=64)
    assert all(got[i, j] == len(np.intersect1d(a, b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf its siblings before and after it on every level."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[a : a + 16], own[a : a + 16]) for a in range(0, len(nodes), 16)]
        for run, below in runs:
            for k, leaves in enumerate(below):
                for i in leaves:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        nodes, own = [digest(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return nodes[0], paths


def test_manifest_equals_brute_force_and_shows_changes(spark):
    sizes = {None: 3, "": 1, "a": 300, "é": 17, "z": 16, "B": 1} | {f"s{k}": 1 for k in range(15)}
    rows = [(i, source, None if i % 7 == 0 else f"Té{i}", i if i % 5 else None) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, slot long").repartition(5)
    columns = ["doc_id", "source", "text", "slot"]
    leaf = lambda r: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])
    groups = {s: sorted(r for r in rows if r[1] == s) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {s: tree([leaf(r) for r in own]) for s, own in groups.items()}
    root, above = tree([t[0] for t in trees.values()])
    want = {}
    for (source, own), upper in zip(groups.items(), above, strict=True):
        for r, path in zip(own, trees[source][1], strict=True):
            want[r[0]] = (r[3], leaf(r), trees[source][0], root, path + upper)
    found = manifest.build_manifest(table, columns, keep=["slot"])
    assert {r.doc_id: (r.slot, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found.collect()} == want
    folded = found.select(manifest.fold(F.col("leaf"), F.col("siblings")).alias("same"), manifest.fold(F.sha2("leaf", 256), F.col("siblings")).alias("other")).distinct().collect()
    assert {r.same for r in folded} == {root} and root not in {r.other for r in folded}


def test_a_single_row_is_its_own_root(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    (r,) = manifest.build_manifest(one, ["text"]).collect()
    assert r.leaf == r.subroot == r.root == digest("1:x") and r.siblings == []


def test_shared_cuts():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (sorted(rng.sample(range(1, 30), rng.randint(0, 12))) + [30] for _ in range(2))
        assert token_alignment.shared_cuts(a, b) == [(i + 1, b.index(x) + 1) for i, x in enumerate(a) if x in b]


def aligned_by_bytes(texts):
    """Each text's groups, and the linked ids byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    of_letter = {c: i for i, c in enumerate(byte_alphabet())}
    out = {}
    for i, text in texts.items():
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        own_a = [bytes(of_letter[c] for c in one.id_to_token(x)) for x in a]
        own_b = [bytes([int(two.id_to_piece(x)[3:5], 16)]) if two.is_byte(x) else two.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(own_b) != (" " + text).encode():
            out[i] = (0, 0, "", collections.Counter())
            continue
        token_a, token_b = ([k for k, x in enumerate(own) for _ in x] for own in (own_a, own_b))
        links = {*zip(token_a, token_b, strict=True)}
        groups, x, y = [], 0, 0
        for at in range(1, len(token_a) + 1):
            if at == len(token_a) or token_a[at] != token_a[at - 1] and token_b[at] != token_b[at - 1]:
                to_a, to_b = token_a[at - 1] + 1, token_b[at - 1] + 1
                groups.append(",".join(map(str, a[x:to_a])) + "|" + ",".join(map(str, b[y:to_b])))
                x, y = to_a, to_b
        out[i] = (len(a), len(b), ";".join(groups), collections.Counter((a[p], b[q]) for p, q in links))
    return out


def test_token_alignment_equals_brute_force(spark, scratch):
    rng = random.Random(5)
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\x85", "\x1c", "a", "the", "Straße", "é", "’", "<s>", "<|endoftext|>", "▁", "12", "!!", "中", "́", "😀", "\x00", "'s"]
    texts = dict(enumerate([None, "", " ", "a" * 5000, " " * 900, *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500))]))
    want = aligned_by_bytes(texts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, pairs int")
    aligned = token_alignment.align_tokens(docs, read_vocabulary("byte_bpe_50k.json"), token_alignment.read_pieces("piece_bpe_32k.model"))
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{scratch}/aligned")
    count = collections.Counter(p for *_, links in want.values() for p in links)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    for r in token_alignment.rate_links(spark.read.parquet(f"{scratch}/aligned")).collect():
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups)
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times, strict=True)} == links
        assert r.n_links == links.total() and r.count_sum == sum(n * count[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if count[p] == best[p[0]])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    pieces = token_alignment.read_pieces("piece_bpe_32k.model")
    results = [ngram_join.join_similar(none), manifest.build_manifest(none, ["text"]), token_alignment.align_tokens(none, read_vocabulary("byte_bpe_50k.json"), pieces)]
    assert all(r.count() == 0 for r in results)
