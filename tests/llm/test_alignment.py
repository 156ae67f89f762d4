import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartpulse.llm import alignment, queries

# Made-up texts: white space in every position, control characters, special strings, and a character that reads back as a space.
TEXTS = ["the cat sat on the mat", "the  cat \n\n sat\ton\r\nthe mat ", "", None, " ", "\n", "  \n x\n\ny \n", "a▁b", "naïve café 東京 🎵🎵",
         "<|endoftext|> <s> </s>", "nul\x00nul the cat", "don't we'll 3.5 　x y \x85", "word" * 50 + " the", "the cat sat on the mat", "x\ny\n", "\nstart"]


def brute_force(texts):
    """Align whole texts token by token."""
    first = Tokenizer.from_file(queries.byte_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.piece_tokenizer())
    sizes, pieces = {i: t for t, i in first.get_vocab().items()}, alignment.piece_bytes(second)
    rows, having = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if text and b"".join(pieces[i] for i in b) != (" " + text).encode():
            a, b = [], []
        ends_a, ends_b = np.cumsum([len(sizes[i]) for i in a]).tolist(), np.cumsum([len(pieces[i]) for i in b]).tolist()
        links = [(x, y) for x, end_x, start_x in zip(a, ends_a, [0] + ends_a) for y, end_y, start_y in zip(b, ends_b, [0] + ends_b)
                 if max(start_x, start_y) < min(end_x, end_y)]
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for i, end in zip(ids, ends):
                groups[min(e for e in ends_a if e >= end and e in ends_b)][side].append(str(i))
        rows.append((len(a), len(b), len(groups), links, ";".join("|".join(map(",".join, groups[e])) for e in sorted(groups))))
        having.update(set(links))
    most = defaultdict(int)
    for (x, _), count in having.items():
        most[x] = max(most[x], count)
    return [(a, b, groups, len(links), sum(having[p] == most[p[0]] for p in links), sum(having[p] for p in links), written)
            for a, b, groups, links, written in rows]


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 30])
def test_alignment_equals_brute_force(spark, docs_of, pairs_at_once):
    docs = docs_of(list(enumerate(TEXTS))).withColumn("groups", F.lit("clash")).withColumn("bucket", F.lit(1))
    found = alignment.align_tokenizers(docs, queries.byte_tokenizer(), queries.piece_tokenizer(), pairs_at_once)
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == brute_force(TEXTS)


def test_alignment_of_empty_and_unnamed_rows(spark, docs_of):
    files = queries.byte_tokenizer(), queries.piece_tokenizer()
    assert alignment.align_tokenizers(docs_of([(1, "a")]).limit(0), *files).count() == 0
    assert [tuple(r) for r in alignment.align_tokenizers(docs_of([(None, None)]), *files).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]


def test_minimal_perfect_hash_numbers_each_pair_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 48, 5000))
    buckets = alignment._bucket(keys)
    rows = []
    for bucket in np.unique(buckets).tolist():
        sizes, bits, ordered = alignment.build_hash(keys[buckets == bucket])
        rows.append({"bucket": bucket, "sizes": sizes, "bits": np.packbits(bits).tobytes(), "keys": ordered.tobytes()})
    table = alignment.PairTable(rows)
    assert sorted(table.find(keys).tolist()) == list(range(len(keys)))
    assert (table.find(keys + (1 << 50)) == -1).all()


def test_query_result(spark, tmp_path, docs_of):
    docs_of(list(enumerate(TEXTS))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.tokenizer_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [(*r[:6], hashlib.sha256(r[6].encode()).hexdigest() if r[6] else "") for r in brute_force(TEXTS)]
    assert [tuple(r)[1:] for r in rows] == expected and os.path.isdir(tmp_path)
