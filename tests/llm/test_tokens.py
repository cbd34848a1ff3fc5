"""Token stores, packing, token counts: round trips and small exhaustive answers."""

from __future__ import annotations

import math
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from demandgap.llm import packing, token_counts, token_store
from demandgap.llm.vocabulary import RankEncoder, WordEncoder, load_tokenizer, vocabulary_path
from demandgap.session import table_path

ODD = ["A  b\n\nc's ÀÉ, x.. it's ß. don't <|endoftext|>   é İ ΣΑΣ. 12a, 'x. ,y ., Á. é, .", "\t \r\n x", "é  z.", "x\x00 y", ""]


def test_encoders_equal_the_tokenizers(prose):
    texts = [*prose, *ODD]
    words, plain = WordEncoder(vocabulary_path(token_store.VOCABULARY)), load_tokenizer(vocabulary_path(token_store.VOCABULARY))
    ids, lengths = words.encode(pa.array(texts))
    for text, part in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert part.tolist() == plain.encode(text, add_special_tokens=False).ids
    ranks, plain = RankEncoder(vocabulary_path(packing.RANKS), vocabulary_path(packing.TOKENIZER)), load_tokenizer(vocabulary_path(packing.TOKENIZER))
    for text in texts:
        assert ranks.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_long_white_space_is_encoded():
    ranks, plain = RankEncoder(vocabulary_path(packing.RANKS), vocabulary_path(packing.TOKENIZER)), load_tokenizer(vocabulary_path(packing.TOKENIZER))
    for text in ("a" + " " * 1_500_000 + "b", "a" + "\n \t" * 500_000):
        assert ranks.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 257, 3000])
def test_boundaries_round_trip(n):
    values = np.cumsum(np.random.default_rng(n).integers(0, 900, n))
    bounds = token_store.Boundaries(token_store.Boundaries.encode(values))
    assert len(bounds) == n
    assert [bounds[i] for i in range(n)] == values.tolist()


def test_token_store_round_trip(spark, docs, no_docs):
    plain = load_tokenizer(vocabulary_path(token_store.VOCABULARY))
    path = table_path(spark, f"test-{uuid.uuid4().hex}")
    token_store.write_tokens(docs, path, vocabulary_path(token_store.VOCABULARY))
    start = 0
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda row: row.start)
    for row, source in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start, row.n_tokens) == (source.doc_id, start, len(ids))
        assert ids == [*plain.encode(source.text or "", add_special_tokens=False).ids, token_store.END_ID]
        start += len(ids)
    token_store.write_tokens(no_docs, path + "-empty", vocabulary_path(token_store.VOCABULARY))
    assert token_store.read_tokens(spark, path + "-empty").count() == 0


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every assignment."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            at = rooms.index(room)
            place(i + 1, [*rooms[:at], room - lengths[i], *rooms[at + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_place_every_piece_once_and_stay_near_the_optimum():
    chance, spare = random.Random(3), 0
    for _ in range(150):
        lengths = sorted((chance.randint(1, 20) for _ in range(chance.randint(0, 9))), reverse=True)
        plan = packing.Plan({x: lengths.count(x) for x in lengths}, 20)
        sequences, seen = defaultdict(list), defaultdict(list)
        for length, first, n, sequence, offset in plan.moves:
            for i in range(n):
                sequences[sequence + i].append((offset, length))
                seen[length].append(first + i)
        assert {x: sorted(numbers) for x, numbers in seen.items()} == {x: list(range(lengths.count(x))) for x in lengths}
        for pieces in sequences.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
            assert ends[-1] <= 20
        assert len(sequences) == plan.n_sequences
        spare += plan.n_sequences - fewest(lengths, 20)
    assert spare <= 3


def test_packed_pieces_rebuild_the_documents(docs, no_docs):
    plain, capacity = load_tokenizer(vocabulary_path(packing.TOKENIZER)), 64
    files = vocabulary_path(packing.RANKS), vocabulary_path(packing.TOKENIZER)
    found = packing.pack_documents(docs.dropDuplicates(["doc_id"]), *files, capacity=capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for row in docs.dropDuplicates(["doc_id"]).collect():
        ids, at = [*plain.encode(row.text or "", add_special_tokens=False).ids, packing.END_ID], 0
        for number, piece in enumerate(sorted(pieces[row.doc_id], key=lambda p: p.piece)):
            assert (piece.piece, piece.start) == (number, at)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at : at + piece.length], "<u4").tobytes())
            assert number == 0 or piece.length == capacity
            at += piece.length
        assert at == len(ids)
    for places in sequences.values():
        assert sum(length for _, length in places) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:]))
    assert len(sequences) <= 1.02 * math.ceil(sum(row.length for row in found) / capacity)
    assert packing.pack_documents(no_docs, *files).count() == 0


def test_token_counts_equal_word_by_word_scoring(docs, no_docs, prose):
    path = vocabulary_path(token_counts.PIECES)
    model = token_counts.UnigramModel(path)

    def count(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            cuts = [(best[end - 1][0] + model.rarest * n_bytes, -(n_bytes - best[end - 1][1]))]
            for start in range(max(0, end - model.longest), end):
                if word[start:end] in model.scores:
                    cuts.append((best[start][0] + model.scores[word[start:end]], best[start][1] - 1))
            best.append(max(cuts))
        return -best[-1][1]

    texts = {text for text in prose if len(text) < 2000} | {"日本語 zażółć 😀x"}
    words = sorted({token_counts.WORD_START + word for text in texts for word in text.split(" ") if word})
    assert model.count(words).tolist() == [count(word) for word in words]
    long = [token_counts.WORD_START + "".join(words)[:n] for n in (token_counts.LONG_WORD - 1, token_counts.LONG_WORD, 3000)]
    assert model.count(long).tolist() == [count(word) for word in long]
    known = dict(zip(words, model.count(words).tolist()))
    found = {row.doc_id: row for row in token_counts.count_tokens(docs, path).collect()}
    assert (found[0].n_words, found[0].n_tokens) == (
        len(prose[0].split()),
        sum(known.get(token_counts.WORD_START + word) or count(token_counts.WORD_START + word) for word in prose[0].split()),
    )
    assert (found[5000].n_words, found[5000].n_tokens) == (0, 0)
    assert token_counts.count_tokens(no_docs, path).count() == 0
