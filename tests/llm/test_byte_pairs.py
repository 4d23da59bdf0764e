"""Encoding equals that of the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from vacantia.llm.byte_pairs import PIECES, RANK_FILE, Encoder, _coded, encode_texts, read_ranks

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), RANK_FILE)


@pytest.fixture(scope="module")
def coders():
    ranks = read_ranks(PATH)
    return Encoder(ranks), tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts: runs, mixed scripts, control characters and unusual white space."""
    rnd = random.Random(5)
    alphabets = ["ab", "aeiou nrst", "\n\t \r\x0b\x1c\x1f\x85  　x", "один два", "漢字かな交じり文", "12 3½²٣",
                 "'stmvredl I", "!?.,-_=#*&", "é́ñßœ", "🙂👩‍👩‍👧a", "".join(map(chr, range(1, 0x3000, 7)))]
    yield from ("", " ", "a" * 3000, " " * 500, "<|endoftext|>", "Abc'll DON'T  x\n\n y")
    for _ in range(1500):
        yield "".join(rnd.choice(rnd.choice(alphabets)) for _ in range(rnd.randint(1, 60)))
        yield "".join(rnd.choice(rnd.choice(alphabets[:2])) for _ in range(rnd.randint(1, 200)))


def test_equals_library_and_round_trips(coders):
    own, library = coders
    for text in odd_texts():
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert own.decode(ids).decode() == text


def test_appends_and_edits_keep_earlier_prefixes(coders):
    own, _ = coders
    first = b"unbelievablestories"
    last = own.extend(first, [])
    for other in (first + b"andmore", first[:9] + b"X" + first[10:], first[:5]):
        keep = len(os.path.commonprefix([first, other]))
        assert own.extend(other, last, keep) == own.extend(other, [])


def test_rows(spark):
    rows = [(1, "Hello  world"), (1, "Hello  world"), (2, None), (None, ""), (3, "x" * 20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS ids", "1 AS n_tokens")
    out = encode_texts(df, PATH).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode(), r.n_tokens == len(r.ids)) for r in out) == sorted(
        (i or 0, t or "", True) for i, t in rows)
    assert encode_texts(df.where("false"), PATH).count() == 0


def test_tasks_hold_the_tokens_of_few_long_texts_at_once():
    class Ranks:
        value = {bytes([i]): i for i in range(256)}

    texts = pa.array(["long text " * 20_000] * 20)
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), texts], ["doc_id", "text"])
    made = list(_coded(Ranks, digests=False)(iter([batch])))
    assert [i for b in made for i in b.column("doc_id").to_pylist()] == list(range(20))
    assert max(b.num_rows for b in made) <= 5
