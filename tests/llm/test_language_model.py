import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from chartpulse.llm import language_model, queries


def made_up_texts(n, length, seed=3):
    """Texts in two invented languages."""
    pick = random.Random(seed)
    languages = [["".join(pick.choices(letters, k=4)) for _ in range(150)] for letters in ("abcdef", "uvwxyz")]
    return [" ".join(pick.choices(languages[i % 2], k=length)) for i in range(n)]


def test_query_matches_brute_force_counts(spark, docs_of, tmp_path):
    rows = list(enumerate(made_up_texts(80, 60) + [None, "", "  ", "ABCD abcd\tabcd", "seen\x0bonce"])) + [(None, "abcd")]
    docs_of(rows).write.parquet(str(tmp_path / "documents.parquet"))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t in rows}
    held = {i: i is not None and crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, found in words.items() if not held[i] for w in found)
    total, kinds = sum(counts.values()), len(counts)
    out = {r.doc_id: r for r in queries.document_likelihood(spark, str(tmp_path)).collect()}
    assert set(out) == set(words)
    for i, row in out.items():
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[i], len(words[i]), sum(w in counts for w in words[i]), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words[i]), rel_tol=1e-9)
    tested = [r for r in out.values() if r.held_out and r.n_tokens > 50]
    assert tested and all(r.score > r.base_score for r in tested)


def test_long_texts_alone_train_distinct_states(spark, docs_of):
    docs = docs_of(list(enumerate(made_up_texts(12, 6000)))).select("text")
    hashes, _ = language_model.word_hashes([r.text.encode() for r in docs.collect()])
    classes = np.bincount(language_model._classes(hashes), minlength=language_model.CLASSES)
    model = language_model.train_states(docs, classes)
    apart = np.abs(model.emit[:, :, None] - model.emit[:, None]).sum(axis=0) / 2
    assert apart.max() > 0.5
