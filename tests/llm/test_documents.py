"""Operators over documents, on rows made up for the tests: nulls, empty and long texts, copies."""

import os
import random
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from chartpulse.llm import language_model, packing, quality, simhash, suffix_dedup, token_files
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ODD = [(None, "x y"), (None, None), (7, ""), (8, " \n"), (9, "é è  double  space\n\n end "), (9, "é è  double  space\n\n end "),
       (9, "same id, other text"), (10, "<|endoftext|> it's\x00 here\t tab"), (11, "word " * 5000)]


def texts(n=60, seed=1):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(80)]
    passages = [" ".join(pick.choices(words, k=40)) for _ in range(5)]
    return [(100 + i, " ".join(pick.choice([pick.choice(passages)[pick.randint(0, 60):], " ".join(pick.choices(words, k=15)), "the " * 30])
                               for _ in range(4))) for i in range(n)]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoded(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


def test_fingerprint_groups_match_brute_force(docs_of):
    def expected_print(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = ODD + texts() + [(1000 + i, t + " more") for i, t in texts()]
    out = simhash.near_duplicates(docs_of(rows).withColumn("fingerprint", F.lit(1))).collect()
    prints = {p: p for p in (expected_print(t) for _, t in rows)}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4 and prints[a] < prints[b]:
                    prints[b], changed = prints[a], True
    smallest = defaultdict(lambda: None)
    for i, t in rows:
        root = prints[expected_print(t)]
        if i is not None:
            smallest[root] = i if smallest[root] is None else min(i, smallest[root])
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in out), key=key) == sorted(
        ((i, expected_print(t), smallest[prints[expected_print(t)]]) for i, t in rows), key=key)
    assert simhash.near_duplicates(docs_of(rows).limit(0)).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark, docs_of):
    pick = random.Random(6)
    a, b, c, d = (" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    # An id with two texts, one of them a copy; repeated rows; copies without an id; a text that only rows without an id have.
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d), (1, d.upper())]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs_of(rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c), (1, d.upper())])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs_of(rows[:-1]), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c), (0, d)])


def test_large_buckets_are_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    prints = [(1 << i) | (1 << j) for i in range(10) for j in range(i)]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    from chartpulse.llm.components import connected_components
    found = connected_components(links).collect()
    assert {r.node for r in found} == set(prints) and len({r.root for r in found}) == 1


def test_packing_keeps_every_id_once(docs_of, encoded, tokenizer_path):
    rows = ODD + texts()
    out = packing.pack_documents(docs_of(rows), tokenizer_path, sequence=64).toPandas()
    assert out["length"].sum() == sum(len(encoded(t)) + 1 for _, t in rows)
    by_crc = {(i, len(encoded(t)) + 1): np.append(encoded(t), np.uint32(1)).astype("<u4") for i, t in rows if i is not None}
    for r in out[out.doc_id.notna() & (out.doc_id != 9)].itertuples():
        piece = by_crc[r.doc_id, r.doc_tokens][r.start:r.start + r.length]
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
    for _, s in out.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 64
    assert out["length"].sum() / (out.sequence_id.nunique() * 64) > 0.9
    assert packing.pack_documents(docs_of(rows).limit(0), tokenizer_path).count() == 0


def test_first_fit_decreasing_by_hand():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 5, 2, 8]), 10)
    assert bins.tolist() == [1, 1, 2, 2, 0, 0] and offsets.tolist() == [7, 0, 0, 5, 8, 0]


def test_token_files_round_trip(spark, docs_of, encoded, tokenizer_path, tmp_path):
    rows = ODD + texts()
    manifest = token_files.write_token_files(docs_of(rows), tokenizer_path, str(tmp_path / "t"))
    out = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in out]
    assert ids == sorted(ids) and len(out) == len(rows)
    assert [r.start for r in out] == [0, *np.cumsum([r.n_tokens for r in out])[:-1]]
    expected = sorted((-1 if i is None else i, zlib.crc32(np.append(encoded(t), np.uint32(0)).astype("<u4").tobytes())) for i, t in rows)
    assert sorted(zip(ids, (r.ids_crc32 for r in out))) == expected
    empty = token_files.write_token_files(docs_of(rows).limit(0), tokenizer_path, str(tmp_path / "e"))
    assert token_files.read_token_files(spark, empty).count() == 0


def spans_by_brute_force(rows):
    raw = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in raw:
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    expected = []
    for i, b in raw:
        gone = np.zeros(len(b) + 1, dtype=int)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = 1
        expected.append((i, b, np.flatnonzero(np.diff(np.concatenate(([0], gone)))).tolist()))
    return sorted(expected)


def found_spans(out):
    return sorted((-1 if r.doc_id is None else r.doc_id, (r.text or "").encode(), r.spans) for r in out.collect())


def test_repeated_passages_match_brute_force(docs_of):
    rows = ODD + texts() + [(3, texts()[0][1]), (12, "word " * 5000)]
    out = suffix_dedup.repeated_passages(docs_of(rows).withColumn("spans", F.lit(0)))
    assert found_spans(out) == spans_by_brute_force(rows)
    assert suffix_dedup.repeated_passages(docs_of(rows).limit(0)).count() == 0


def test_a_common_line_does_not_fill_a_bucket(docs_of, monkeypatch):
    compare = suffix_dedup.repeated_windows

    def bounded(records, *rest):
        assert len(records) < 400, len(records)
        return compare(records, *rest)

    monkeypatch.setattr(suffix_dedup, "BUCKET_RECORDS", 50)
    monkeypatch.setattr(suffix_dedup, "repeated_windows", bounded)
    pick = random.Random(5)
    line = "".join(pick.choices("abcdefgh ", k=60))
    around = lambda: "".join(pick.choices("abcdefgh ", k=70))
    rows = [(i, around() + line + around()) for i in range(800)]
    assert found_spans(suffix_dedup.repeated_passages(docs_of(rows))) == spans_by_brute_force(rows)


def test_common_anchors_match_brute_force(docs_of, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_RECORDS", 3)
    rows = ODD + texts() + [(3, texts()[0][1]), (12, "word " * 5000), (13, ("a line of more than fifty bytes that comes again and again\n") * 40)]
    assert found_spans(suffix_dedup.repeated_passages(docs_of(rows, 5))) == spans_by_brute_force(rows)


def test_anchors_fill_the_sieve_evenly():
    text = np.random.default_rng(3).integers(97, 123, 200_000, dtype=np.uint8)
    anchor = suffix_dedup.stretches(text, 50)[2]
    cells = np.bincount(suffix_dedup.leading_bits(anchor, 5).astype(np.int64), minlength=32)
    assert len(cells) == 32 and cells.min() > 0.7 * cells.mean() and cells.max() < 1.3 * cells.mean()


def test_packed_columns_round_trip():
    for kind, values in (("<i8", [-1 << 63, 7, 300]), ("<u4", [0, (1 << 32) - 1]), ("u1", [1, 255])):
        column = np.array(values, dtype=kind)
        assert suffix_dedup.unpacked(suffix_dedup.packed(column), kind).tolist() == values


def test_equal_stretches_settle_on_the_smallest_document():
    text = np.array([list(b"aa"), list(b"ab"), list(b"aa"), list(b"aa"), list(b"aa")], dtype=np.uint8)
    known = suffix_dedup.repeated_stretches(text, np.array([1, 1, 1, 2, 1]), np.array([5, 9, 3, 9, 3]))
    assert known.tolist() == [True, False, False, False, False]


def test_language_model_scores(docs_of):
    rows = ODD + texts(200)
    out = language_model.score_texts(docs_of(rows).withColumn("score", F.lit(0)), F.col("doc_id") % 5 == 0).toPandas()
    assert len(out) == len(rows) and np.isfinite(out.score).all() and (out.score < 0).all()
    assert (out.n_known <= out.n_tokens).all() and (out[out.n_tokens == 1].n_known == 1).all()
    held = out[out.held_out]
    assert held.score.sum() > held.base_score.sum() * 1.05
    assert language_model.score_texts(docs_of(rows).limit(0), F.lit(False)).count() == 0


def test_forward_recursion_is_exact():
    random_ = np.random.default_rng(2)
    model = language_model.HiddenStates(*(x / x.sum(axis=axis, keepdims=True) for x, axis in (
        (random_.random(3), 0), (random_.random((3, 3)), 1), (random_.random((4, 3)), 0))))
    total = 0.0
    for sequence in np.ndindex(4, 4, 4):
        by_path = sum(model.start[a] * model.emit[sequence[0], a] * model.move[a, b] * model.emit[sequence[1], b]
                      * model.move[b, c] * model.emit[sequence[2], c] for a, b, c in np.ndindex(3, 3, 3))
        got = 10 ** language_model.sequence_log10(model, np.array(sequence), np.array([3]))[0]
        assert got == pytest.approx(by_path)
        total += got
    assert total == pytest.approx(1)


def test_quality_network_is_fitted_on_whole_texts(spark, docs_of, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda examples: examples)
    long = " ".join(map(str, range(2000)))
    (rows, label), = quality.train_quality(docs_of([(1, long), (2, "no label")]), spark.createDataFrame([(1, 1)], "doc_id long, label int"))
    assert label == 1 and np.array_equal(rows, quality.chunks(long.encode()))


def test_quality_network_learns_and_scores_odd_rows(spark, docs_of):
    pick = random.Random(4)
    good = [(i, ". ".join(" ".join("".join(pick.choices("abcde", k=4)) for _ in range(8)).capitalize() for _ in range(6))) for i in range(80)]
    junk = [(1000 + i, " | ".join("".join(pick.choices("ABCDE#$", k=5)) for _ in range(50))) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + junk if i % 4] + [(5, None), (None, 1)], "doc_id long, label int")
    documents = docs_of(good + junk + ODD).withColumn("quality", F.lit("clash"))
    network = quality.train_quality(documents, labels)
    out = quality.score_quality(documents, network).toPandas()
    assert out.quality.between(0, 1).all() and len(out) == 120 + len(ODD)
    held = out[(out.doc_id % 4 == 0) & out.source.notna() & ((out.doc_id >= 1000) | (out.doc_id.between(12, 99)))]
    assert ((held.quality >= 0.5) == (held.doc_id < 1000)).mean() > 0.95
    untrained = quality.train_quality(documents, labels.limit(0))
    assert quality.score_quality(documents.limit(0), untrained).count() == 0
