"""Tokenizing operators against the tokenizer libraries and exact round trips."""

import hashlib
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from tokenizers import Tokenizer, models

import corpus_pipeline
from cardsentry.llm import byte_bpe, packing, simple8b, token_files, unigram_counts
from cardsentry.llm.text_batches import slices
from cardsentry.llm.word_ids import ENCODED_BYTES, SpacedIds, WordMemo, tokenizer_file, word_tokenizer

# texts made up for the tests
TEXTS = ["", None, " ", "plain words here", "  two  spaces ", "\n lines\n\nof text \t", "it's I'll 'd", "nul \x00 b", " lead",
         "é é ́x", "x" * 900 + " y", "ab" * 700, "你好 世界。 👩‍👩‍👧", "1234 5 !! <|endoftext|> b", "a b  c", "plain words here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")  # ``ids`` clashes with a result column


def _library(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(name):
    ids, n = word_tokenizer(tokenizer_file(name)).encode(pa.array(TEXTS))
    assert [part.tolist() for part in np.split(ids, np.cumsum(n)[:-1])] == [_library(name, t) for t in TEXTS]


def test_memory_of_pieces_is_bounded():
    asked = []
    memo = WordMemo(lambda pieces: [asked.append(p) or p.encode() for p in pieces], limit=20_000)
    for i in range(300):
        pieces = ["often", f"word{i}", "世界" * 500 + str(i)]  # a long text without spaces is one piece
        assert memo.look_up(pieces) == [p.encode() for p in pieces]
        assert memo.bytes <= 20_000 and sum(map(len, memo._new)) + sum(map(len, memo._old)) < 3000
    assert asked.count("often") == 1


def test_ids_of_many_words_are_remembered_within_a_bound():
    asked = []
    words = SpacedIds(lambda pieces: pa.array([asked.append(p) or p.encode() for p in pieces], pa.large_binary()), limit=200_000)
    texts = [f"often {' '.join(f'word{i}' for i in range(k, k + 500))}" for k in range(0, 4000, 500)]
    for text in [*texts, *texts]:  # 4,000 words take less than the limit
        values, index, _ = words.look_up(pa.array([text]))
        assert b"".join(values.take(pa.array(index)).to_pylist()) == f" {text}".replace(" ", "").join([" ", ""]).encode()
        assert words.bytes <= 200_000
    assert len(asked) == 4001
    for i in range(40):
        words.look_up(pa.array([f"{'世界' * 5000}{i}"]))  # a long text without spaces is one piece
        assert words.bytes <= 200_000


def _held_mb():
    """Memory of this process that is not mapped from files."""
    with open("/proc/self/smaps_rollup") as f:
        return sum(int(line.split()[1]) for line in f if line.startswith("Pss_Anon")) >> 10


def test_memory_goes_back_after_a_batch():
    words = np.random.default_rng(4).integers(0, 1 << 18, (4000, 700))
    batch = pa.record_batch({"text": [" ".join(map(hex, row)) for row in words]})
    tokenizer = word_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    before = _held_mb()
    for part in slices(batch, ENCODED_BYTES):
        tokenizer.encode(part.column(0))
    assert _held_mb() - before < 50


def test_packing_covers_every_token_once(spark, docs):
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in np.frombuffer(p.ids, np.uint32)] == [*_library("byte_bpe_50k.json", text), 0]
        assert all(p.length <= 64 and p.length & (p.length - 1) == 0 and len(p.ids) == 4 * p.length for p in own)
    assert packing.pack(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_pipeline_stores_token_ids(spark, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in np.frombuffer(p.ids, np.uint32)] == [*_library("byte_bpe_50k.json", text), 0]
    assert all(p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    read = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, *range(len(TEXTS))]
    at = 0
    for r, text in zip(read, ["no id", *TEXTS]):
        assert r.start == at and np.frombuffer(r.ids, np.uint32).tolist() == [*_library("word_bpe_49k.json", text), 2]
        at += len(r.ids) // 4


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(0, 3000, rng.integers(0, 5))
        ids = np.concatenate([np.zeros(0, np.uint64), *(rng.integers(0, 1 << int(rng.choice([1, 7, 16, 40, 63])), n).astype(np.uint64) * 2 for n in lengths)])
        words, first, _ = simple8b.encode(ids, lengths)
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.minimum(n - 1024 * np.arange(-(-n // 1024)), 1024) for n in lengths)])
        assert (simple8b.decode(words, first, sizes) == ids).all()


def test_simple8b_takes_little_room_for_short_sequences():
    tracemalloc.start()
    simple8b.encode(np.arange(100_000, dtype=np.uint32), np.full(20_000, 5))
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_long_unbroken_pieces_equal_the_library():
    rng = np.random.default_rng(3)
    coder = byte_bpe.byte_bpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(coder.tokens)}, special_tokens={})
    for letters in ["acgt", "a", "ab", "theandig", "etaoinshrdlu", "的一是不了", "0123456789", "=-", "aAéЖ"]:
        for size in (1030, 3000, 20_000):
            text = "".join(rng.choice(list(letters), size))
            assert coder._merge_long(text.encode()) == library.encode_ordinary(text)
    text, started = "".join(rng.choice(list("acgt"), 1_000_000)), time.monotonic()
    assert coder.decode(coder.encode(text)) == text.encode() and time.monotonic() - started < 60


def test_byte_bpe_equals_the_library_and_decodes(spark, docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    ids = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in encoded.collect()}
    decoded = {r.doc_id: bytes(r.bytes) for r in byte_bpe.decode_documents(encoded, path).collect()}
    digest = {r.doc_id: r for r in byte_bpe.digest_documents(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        assert ids[i] == library.encode_ordinary(text or "")
        assert decoded[i] == (text or "").encode()
        assert digest[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids[i])).encode()).hexdigest()
        assert digest[i].decoded_sha256 == hashlib.sha256(decoded[i]).hexdigest()


def test_unigram_counts_equal_the_library(spark, docs):
    pieces = unigram_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    known = [("<unk>", -20.0), *pieces.items(), *((f"<0x{i:02X}>", -20.0) for i in range(256))]
    library = models.Unigram(known, 0, True)
    counts = {r.doc_id: r.n_tokens for r in unigram_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(TEXTS):
        assert counts[i] == (len(library.tokenize("▁" + text.replace(" ", "▁"))) if text else 0)
