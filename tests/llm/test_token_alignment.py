"""Token alignment against sets of token ends and the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from geotrack.llm import token_alignment
from geotrack.llm.tokenizers import load

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made-up texts: several scripts, control strings of tokenizers, long runs.
TEXTS = ["The quick brown fox, isn't it?", "Größe und Maße\n\n  übel\t!", "漢字かな交じり文 🙂🙂 é", "</s><s> <|endoftext|> [INST]", " a  b   c ",
         "x" * 3000, "=" * 500 + " " * 700 + "1234567890" * 50, "The quick brown fox", "▁ is replaced", "\x00\r\n", None, "", "The quick brown fox"]


def groups_by_sets(a_ends, b_ends):
    """Numbers of the tokens of each group, from the set of common ends."""
    common, out = sorted(set(a_ends) & set(b_ends)), []
    for low, high in zip([0, *common], common):
        out.append(([i for i, e in enumerate(a_ends) if low < e <= high], [i for i, e in enumerate(b_ends) if low < e <= high]))
    return out


def test_alignment_of_random_ends():
    rng = random.Random(1)
    for _ in range(400):
        size = rng.randrange(1, 120)
        shared = {e for e in range(1, size) if rng.random() < rng.choice([0.1, 0.9])}
        a, b = (sorted({*shared, size, *(e for e in range(1, size) if rng.random() < p)}) for p in (0.05, 0.2))
        got = token_alignment.align(np.array(a), np.array(b))
        assert list(zip(got.a, got.b)) == [(len(x), len(y)) for x, y in groups_by_sets(a, b)]


@pytest.fixture(scope="module")
def expected():
    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    a_tokens, b_tokens = load(BYTE_LEVEL).tokens, load(PIECES).tokens
    rows, holders = [], Counter()
    for text in TEXTS:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(b_tokens[i] for i in b) != (b" " + text.encode() if text else b""):
            a, b = [], []
        groups = groups_by_sets(np.cumsum([len(a_tokens[i]) for i in a]).tolist(), np.cumsum([len(b_tokens[i]) for i in b]).tolist())
        named = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[i]) for i in y) for x, y in groups)
        links = Counter((a[i], b[j]) for x, y in groups for i in x for j in y)
        holders.update(links.keys())
        rows.append((len(a), len(b), len(groups), links, named))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    return [(n_a, n_b, n_groups, sum(links.values()), sum(t for (a, b), t in links.items() if holders[a, b] == highest[a]),
             sum(t * holders[p] for p, t in links.items()), hashlib.sha256(named.encode()).hexdigest() if named else "", named)
            for n_a, n_b, n_groups, links, named in rows]


def test_counts_match_plain_python(spark, expected):
    rows = [(i, text, 0, 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, block int, n int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, with_groups=True).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected
    assert expected[8][:4] == (0, 0, 0, 0) and expected[8][6] == ""  # a text that the second tokenizer changes


def test_repeated_and_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "One text."), (1, "One text."), (None, "One text."), (None, None)], "doc_id bigint, text string")
    got = token_alignment.align_tokens(docs)
    assert sorted(r["count_sum"] for r in got.collect()) == [0, 9, 9, 9]
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0
