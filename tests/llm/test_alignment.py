"""Tokens of two tokenizers, aligned and counted, against plain Python.  The texts are made up."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from plancast.llm import alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the the the THE  two spaces", "naïve 漢字😀 ß\n\tline", " ", None, "",
    "a" * 3000, "x9 <|endoftext|> <s> </s> o'clock isn't", "under▁score", "The quick brown fox, again and again.", "zero\x00byte",
]


def bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def expected(texts):
    folder, back = os.environ["TOKENIZER_DIR"], bytes_of_characters()
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, links = [], []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(back[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not (" " + text).encode() == b"".join(a_bytes) == b"".join(b_bytes):
            a, b, a_bytes, b_bytes = [], [], [], []
        spans = []
        for parts in (a_bytes, b_bytes):
            at, found = 0, []
            for part in parts:
                found.append((at, at := at + len(part)))
            spans.append(found)
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(x, y) if low < e <= cut) for x, y in ((a, spans[0]), (b, spans[1]))))
            low = cut
        near = lambda s: [(j, t) for j, t in enumerate(spans[1]) if t[0] < s[1] and s[0] < t[1]] if len(spans[1]) < 200 else []
        links.append([(a[k], b[j]) for k, s in enumerate(spans[0]) for j, _ in near(s)] if len(a) < 200 else None)
        rows.append([len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    count = Counter(pair for found in links for pair in found)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        (n_a, n_b, n_groups, len(found), digest, sum(count[p] == highest[p[1]] for p in found), sum(count[p] for p in found))
        for (n_a, n_b, n_groups, digest), found in zip(rows, links)
    ]


def test_report_matches_plain_python(spark):
    texts = [t for t in TEXTS if t is None or len(t) < 1000] + ["of the people, by the people"] * 2
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    found = alignment.alignment_report(spark.createDataFrame(rows, "doc_id long, text string, id string, block int").repartition(3))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in found.collect()}
    assert got == dict(enumerate(expected(texts)))


def test_groups_rebuild_both_encodings(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)]
    known = alignment.Tokenizers(os.environ["TOKENIZER_DIR"])
    for row in alignment.token_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        a, b = known.encode([TEXTS[row.doc_id] or ""])
        assert [i for g in row.groups for i in g.a] == a[0] and [i for g in row.groups for i in g.b] == b[0]
        for group in row.groups:
            assert sum(len(known.first_bytes[i]) for i in group.a) == sum(len(known.second_bytes[i]) for i in group.b)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(empty).count() == 0 and alignment.token_groups(empty).count() == 0
