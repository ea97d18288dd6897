"""Token records, token alignment and spelling variants: brute-force results, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from harbourline.llm import spelling_variants, token_alignment, token_records
from harbourline.llm.byte_pairs import share_ranks
from harbourline.session import work_path

SCHEMA = "doc_id long, text string, word string, n int, block int"
LETTERS = "  ab eé\n\t ß1'.<|endoftext|>▁中́ﬁ\x1c"


def tokenizer(name):
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.encode_special_tokens = True
    return found


def random_text(rng, size):
    return "".join(rng.choices(LETTERS, k=size))


@pytest.fixture(scope="module")
def documents(spark):
    """Null, empty, blank and very long texts, repeated rows, a null id, and columns named like results."""
    rng = random.Random(3)
    texts = [None, "", "  \n", "x" * 30_000, "the thing and the other " * 3_000, "a<|endoftext|>b", *(random_text(rng, rng.randint(1, 60)) for _ in range(300))]
    rows = [(i, text) for i, text in enumerate(texts)] + [(7, "again"), (7, "again"), (None, "no id")]
    rng.shuffle(rows)
    return spark.createDataFrame([(i, t, "w", 1, 2) for i, t in rows], SCHEMA)


def crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def test_checksums_equal_a_bit_by_bit_crc32c():
    assert crc32c(b"123456789") == 0xE3069283  # the published check value
    rng = np.random.default_rng(4)
    payloads = [rng.bytes(2 * n) for n in [0, 1, 2, 3, 63, 64, 65, 300, 0, 1]]
    sums = token_records.masked_checksums(np.frombuffer(b"".join(payloads), np.uint16), np.array([len(p) // 2 for p in payloads]))
    for payload, found in zip(payloads, sums.tolist(), strict=True):
        plain = crc32c(payload)
        assert found == (((plain >> 15) | (plain << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_records_give_back_every_id(spark, documents):
    folder = work_path(spark, "records-test", fresh=True)
    index = token_records.write_records(documents, share_ranks(spark, "word_bpe_49k.json"), folder)
    rows = sorted(token_records.read_records(index.orderBy("n_tokens"), folder).collect(), key=lambda r: r.start)
    plain = tokenizer("word_bpe_49k.json")
    given = sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for (doc_id, text), row in zip(given, rows, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids), text
        start += len(ids)


def piece_ids(**options):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return token_records.PieceIds(file.read(), **options)


def test_a_word_is_encoded_once_whatever_signs_and_digits_stand_beside_it():
    encoder = piece_ids()
    encoder.encode([b"Thing, thing. (thing) 12thing21;", b"thing! 2112"])
    assert set(encoder.known) == {b"thing", b",", b".", b"(", b")", b";", b"!", b"1", b"2", token_records.STOP}


@pytest.mark.parametrize("remembered", [400_000, 50])
def test_pieces_have_the_ids_that_they_have_in_their_text(remembered):
    rng = random.Random(8)
    letters = "  ab eé'''srevmlld!?12.,\t…“\u0338=<>²٣ΣσςйЙİı\u00a0\u0085\x00\x1c_ªµ한\u1100\u1161\u0301\u0345ǅʰ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3_000)]
    texts += [f"{chr(code)}a{chr(code)}!b" for code in range(1, 0x600)]
    encoder, plain = piece_ids(remembered=remembered), tokenizer("word_bpe_49k.json")
    for start in range(0, len(texts), 500):
        some = texts[start : start + 500]
        for text, ids in zip(some, encoder.encode([text.encode() for text in some]), strict=True):
            assert np.frombuffer(ids, encoder.code).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1], text


def test_damaged_records_are_refused():
    data, lengths = token_records.framed([b"abcd", b"", b"efghijkl"])
    assert token_records.unframed(data, lengths.tolist()) == [b"abcd", b"", b"efghijkl"]
    for place in (1, 9, 13, len(data) - 1):
        with pytest.raises(ValueError, match="damaged"):
            token_records.unframed(data[:place] + bytes([data[place] ^ 1]) + data[place + 1 :], lengths.tolist())


def test_no_documents_give_no_records(spark):
    folder = work_path(spark, "records-test", fresh=True)
    index = token_records.write_records(spark.createDataFrame([], SCHEMA), share_ranks(spark, "word_bpe_49k.json"), folder)
    assert token_records.read_records(index, folder).count() == 0


def brute_alignment(first, second, letters, text):
    """Counts, groups and links of one text, by comparing every token with every other."""
    whole = (" " + (text or "")).encode()
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    tokens = []
    for side in ([bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]):
        if b"".join(side) != whole:
            return 0, 0, 0, [], ""
        ends = np.cumsum([len(t) for t in side]).tolist()
        tokens.append(list(zip([0, *ends], ends)))
    links = [(x, y) for x, (s, e) in zip(a, tokens[0], strict=True) for y, (t, f) in zip(b, tokens[1], strict=True) if s < f and t < e]
    shared = sorted({e for _, e in tokens[0]} & {e for _, e in tokens[1]})
    groups = [[",".join(str(i) for i, (_, e) in zip(ids, side) if low < e <= high) for ids, side in zip((a, b), tokens)] for low, high in zip([0, *shared], shared)]
    return len(a), len(b), len(groups), links, hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()


def test_alignment_matches_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "PORTION", 50)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 500)
    short = documents.where("coalesce(length(text), 0) < 1000")
    index = token_alignment.build_index(short, share_ranks(spark, "byte_bpe_50k.tiktoken"), share_ranks(spark, "piece_bpe_32k.model"))
    index = token_alignment.written(spark, index, "alignment-test")
    first = tokenizer("byte_bpe_50k.json")
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    expected = [(r.doc_id, *brute_alignment(first, second, letters, r.text)) for r in short.collect()]
    held, linked = Counter(), Counter()
    for *_, links, _ in expected:
        held.update(set(links))
        linked.update(links)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    counts = {(r.a, r.b): (r.documents, r.links) for r in token_alignment.pair_counts(index).collect()}
    assert counts == {pair: (n, linked[pair]) for pair, n in held.items()}
    rows = [(i, a, b, g, len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), text) for i, a, b, g, links, text in expected]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = [tuple(r) for r in token_alignment.document_scores(index).select(names).collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)


def test_alignment_of_long_texts_and_of_none(spark, documents):
    shares = share_ranks(spark, "byte_bpe_50k.tiktoken"), share_ranks(spark, "piece_bpe_32k.model")
    index = token_alignment.written(spark, token_alignment.build_index(documents.where("length(text) > 1000"), *shares), "alignment-test")
    longest = max(token_alignment.document_scores(index).collect(), key=lambda r: r.n_groups)
    assert longest.n_links == longest.n_a + longest.n_b - longest.n_groups == longest.n_best == longest.count_sum == 15_001
    nothing = token_alignment.build_index(spark.createDataFrame([], SCHEMA), *shares)
    assert token_alignment.document_scores(nothing).count() == 0


def test_bitmaps_give_back_their_places():
    rng = np.random.default_rng(5)
    cells = np.unique(np.concatenate((rng.integers(0, 9 * 4096, 3_000), np.arange(4096), [9 * 4096 + 4095])))
    pairs, packed, held = token_alignment.bitmaps(cells // 4096, cells % 4096)
    back = np.concatenate([pairs[rows] * 4096 + places for rows, places in token_alignment.set_bits(packed)])
    assert (back == cells).all() and held.sum() == len(cells)
    assert not list(token_alignment.set_bits(pa.array([], pa.binary())))


def one_error(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def brute_variants(texts):
    counts = Counter()
    for text in texts:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        counts.update("".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in folded).split())
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, []
    for word, n in words.items():
        near = sorted((-m, w) for w, m in words.items() if one_error(word, w))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows.append((word, n, len(near)))
    for word, n, near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, near, words.get(forms[word])


@pytest.mark.parametrize("largest", [16_384, 60])
def test_variants_match_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling_variants, "LARGEST_BLOCK", largest)
    rng = random.Random(6)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 8))) for _ in range(150)] + ["x" * 4_000, "x" * 4_001]
    texts = [" ".join(rng.choices(words, range(1, 153), k=40)) for _ in range(60)] + [None, "", "12 ...", *["x" * 4_000] * 8]
    found = spelling_variants.spelling_variants(spark.createDataFrame([(i, t, "w", 1, 2) for i, t in enumerate(texts)], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_variants(texts), key=str)


def test_no_texts_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
