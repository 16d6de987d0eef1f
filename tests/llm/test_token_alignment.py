"""Token alignment against a walk along both token sequences, with the public tokenizers' own libraries."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from storelens.llm import token_alignment as ta

TEXTS = [
    None, "", " ", "  two  spaces ", "tab\tand\r\nlines\n\n", "The cat sat.", "The cat sat.", "<|endoftext|> and </s> are plain text here",
    "Größe, café, naïve", "中文和日本語", "🙂🙂 emoji", "U+2581 ▁ reads back as a space", "a" * 30_000, " " * 30_000, "word " * 20_000, "\x00\x01", "don't we'll 123456789",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, block int")


def _walk(text, byte_level, pieces):
    """Groups and links of one text, token by token; None where the tokens do not spell it."""
    if not text:
        return None
    letters = ta.byte_letters()
    a, b = byte_level.encode(f" {text}", add_special_tokens=False), pieces.encode(text)
    left = [bytes(letters[c] for c in t) for t in a.tokens]
    right = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not b"".join(left) == b"".join(right) == f" {text}".encode():
        return None
    i = j = 0
    end_a, end_b, groups, links, own = len(left[0]), len(right[0]), [], [], ([a.ids[0]], [b[0]])
    while True:
        links.append((a.ids[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            groups.append(own)
            own = ([], [])
            if i + 1 == len(left):
                return len(left), len(right), groups, links
        if step_a:
            i += 1
            end_a += len(left[i])
            own[0].append(a.ids[i])
        if step_b:
            j += 1
            end_b += len(right[j])
            own[1].append(b[j])


def test_equals_walking_along_the_tokens(docs, files):
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    walked = [_walk(t, byte_level, pieces) for t in TEXTS]
    held = Counter(link for w in walked if w for link in set(w[3]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = {}
    for i, w in enumerate(walked):
        if w is None:
            want[i] = (0, 0, 0, 0, "", 0, 0)
            continue
        n_a, n_b, groups, links = w
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want[i] = (n_a, n_b, len(groups), len(links), text, sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))
    found = ta.count_links(ta.align_tokens(docs, *files))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
    assert want[0] == want[1] == want[11] == (0, 0, 0, 0, "", 0, 0)


def test_batches_do_not_change_the_result(docs, files):
    whole = sorted(map(tuple, ta.count_links(ta.align_tokens(docs, *files)).collect()))
    parts = sorted(map(tuple, ta.count_links(ta.align_tokens(docs.repartition(5), *files)).collect()))
    assert whole == parts


def test_no_texts(docs, files):
    assert ta.count_links(ta.align_tokens(docs.limit(0), *files)).count() == 0
    assert ta.count_links(ta.align_tokens(docs.where("text is null"), *files)).count() == 1
