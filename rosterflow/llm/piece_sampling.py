"""Sampled SentencePiece segmentations, and their lossless decoding.

A text's segmentations form a lattice: every vocabulary piece that matches at a
position is an edge.  Forward filtering sums the weights of all ways to reach
each position; backward sampling then walks from the end, taking each edge with
its share of that sum.  The random numbers are hashes of the row's key, so a row
always gets the same segmentation.

Pieces never reach across the start of a word, so the lattice falls apart into
words, and these into units wherever no piece spans a gap; text without spaces
therefore needs no long walks.  A task filters each distinct word once and samples
all units of all its occurrences together.  Spaces stay bytes of their own here, where the model file writes a
visible mark; a mark in the text itself goes to byte pieces like any character
that the vocabulary lacks.  Decoding therefore gives back the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import mix, span_hashes, text_slices

MARK = "▁"
SLICE_BYTES = 1 << 20
_EMPTY = np.uint64(2**64 - 1)


@dataclass
class Pieces:
    """A vocabulary as arrays: a trie in a hash table, and per id its bytes."""

    keys: np.ndarray
    child: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    byte_id: np.ndarray
    text: np.ndarray
    first: np.ndarray


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A model whose scores are merge ranks has no probabilities; its n-th piece
    then gets one in proportion to 1 / (n + 2), as word frequencies fall.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_id = np.full(256, -1, np.int32)
    texts, weight, nodes, ends = [b""] * size, np.zeros(size), {}, {}
    plain = []
    for i in range(size):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:-1], 16)
            byte_id[value], texts[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            plain.append(i)
    if (byte_id < 0).any():
        raise ValueError(f"{model_file} has no byte pieces, so not every text could be decoded")
    scores = np.array([model.get_score(i) for i in plain])
    ranked = (scores == np.round(scores)).all()
    weight[plain] = -np.log(np.arange(len(plain)) + 2.0) if ranked else scores
    weight[byte_id] = weight[plain].min() - 1
    states = 1
    for i in plain:
        piece = model.id_to_piece(i)
        if MARK in piece.lstrip(MARK):
            raise ValueError(f"piece {piece!r} reaches across a word start")
        texts[i] = piece.replace(MARK, " ").encode()
        state = 0
        for value in texts[i]:
            key = state << 8 | value
            if key not in nodes:
                nodes[key] = states
                states += 1
            state = nodes[key]
        ends[state] = i
    slots = 1 << (4 * len(nodes)).bit_length()
    keys, child = np.full(slots, _EMPTY), np.zeros(slots, np.int32)
    for key, state in nodes.items():
        slot = int(_slot(np.array([key], np.uint64), slots)[0])
        while keys[slot] != _EMPTY:
            slot = (slot + 1) % slots
        keys[slot], child[slot] = key, state
    piece = np.full(states, -1, np.int32)
    piece[list(ends)] = list(ends.values())
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return Pieces(keys, child, piece, weight, byte_id, np.frombuffer(b"".join(texts), np.uint8), first)


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64)


def _step(vocabulary: Pieces, state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Follow one byte from each trie state; 0 where there is no such piece."""
    keys = state.astype(np.uint64) << np.uint64(8) | value
    slot = _slot(keys, len(vocabulary.keys))
    found = vocabulary.keys[slot]
    out = np.where(found == keys, vocabulary.child[slot], 0)
    open_ = np.flatnonzero((found != keys) & (found != _EMPTY))
    while len(open_):
        slot[open_] = (slot[open_] + 1) % len(vocabulary.keys)
        found = vocabulary.keys[slot[open_]]
        hit = found == keys[open_]
        out[open_[hit]] = vocabulary.child[slot[open_[hit]]]
        open_ = open_[~hit & (found != _EMPTY)]
    return out


def _edges(vocabulary: Pieces, data: np.ndarray, unit_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every piece that matches in the words of ``data``: start, end and id."""
    starts, ends, ids = [], [], []
    at = np.arange(len(data))
    state = np.zeros(len(data), np.int32)
    length = 0
    whole = np.zeros(len(data), bool)
    lead = (data & 0xC0) != 0x80
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    while len(at):
        state = _step(vocabulary, state, data[at + length])
        length += 1
        at, state = at[state > 0], state[state > 0]
        piece = vocabulary.piece[state]
        hit = piece >= 0
        starts.append(at[hit])
        ends.append(at[hit] + length)
        ids.append(piece[hit])
        whole[at[hit]] |= width[at[hit]] == length
        more = at + length < unit_end[at]
        at, state = at[more], state[more]
    # Characters without a piece of their own can always be spelled in bytes.
    character = np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))
    spelled = np.flatnonzero(~whole[character])
    starts.append(spelled)
    ends.append(spelled + 1)
    ids.append(vocabulary.byte_id[data[spelled]])
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)


def _lattice(vocabulary: Pieces, data: np.ndarray, first: np.ndarray, sharpness: float):
    """Forward filtering over words at ``first`` in ``data``.

    Returns where each unit begins (and the last one ends); for edges grouped by
    their end: start, id and the running share of the edge among those with the
    same end; and where each end's group begins.
    """
    start, end, piece = _edges(vocabulary, data, np.repeat(first[1:], np.diff(first)))
    spanning = np.cumsum(np.bincount(start + 1, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))
    first = np.flatnonzero(spanning == 0)
    unit = np.repeat(np.arange(len(first) - 1), np.diff(first))
    depth = end - first[unit[start]]
    order = np.lexsort((end, depth))
    start, end, piece, depth = start[order], end[order], piece[order], depth[order]
    weight = sharpness * vocabulary.weight[piece]
    # Position p of a word's bytes is node p; its start has the sum of one way, 0 in logarithms.
    total = np.zeros(len(data) + 1)
    share = np.empty(len(start))
    new = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    level = np.searchsorted(depth, np.arange(1, depth[-1] + 2)) if len(depth) else np.zeros(1, int)
    for lo, hi in zip(level[:-1], level[1:]):
        if lo == hi:
            continue
        groups = new[np.searchsorted(new, lo) : np.searchsorted(new, hi)] - lo
        inside = depth[lo] > 0
        before = np.where(start[lo:hi] == first[unit[start[lo:hi]]], 0.0, total[start[lo:hi]]) if inside else 0.0
        way = before + weight[lo:hi]
        sizes = np.diff(np.append(groups, hi - lo))
        top = np.maximum.reduceat(way, groups)
        part = np.exp(way - np.repeat(top, sizes))
        whole = np.add.reduceat(part, groups)
        total[end[lo + groups]] = top + np.log(whole)
        share[lo:hi] = part / np.repeat(whole, sizes)
    running = np.cumsum(share)
    running -= np.repeat(np.append(0.0, running[new[1:] - 1]), np.diff(np.append(new, len(share)))) if len(new) else 0.0
    last = np.append(new[1:], len(share)) - 1
    running[last] = 2.0  # rounding never runs past the last edge
    group = np.zeros(len(data) + 1, np.int64)
    group[end[new]] = new
    return first, start, piece, running, group


def encode_texts(vocabulary: Pieces, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts, end to end, and where each text's begin."""
    # Every text starts with a space, as the model expects of a first word.
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[:-1][full], 0x20)
    sizes = np.diff(offsets) + (np.diff(offsets) > 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if not len(data):
        return np.zeros(0, np.int32), offsets
    space = data == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][full]] = True
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(data))
    _, sample, word = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
    length = (end - begin)[sample]
    first = np.concatenate([[0], np.cumsum(length)])
    distinct = data[np.repeat(begin[sample] - first[:-1], length) + np.arange(first[-1])]
    units, start, piece, running, group = _lattice(vocabulary, distinct, first, sharpness)

    # Each occurrence of a word becomes one of each of its units.
    unit_first = np.searchsorted(units, first)
    count = np.diff(unit_first)[word]
    unit = np.arange(count.sum()) + np.repeat(unit_first[word] - np.cumsum(count) + count, count)
    begin = np.repeat(begin - first[word], count) + units[unit]
    text = np.searchsorted(offsets, begin, "right") - 1
    seed = mix(keys[text].astype(np.uint64) ^ mix((begin - offsets[text]).astype(np.uint64)))
    at, home = units[unit + 1], units[unit]
    count = np.zeros(len(begin), np.int64)
    steps = []
    walking = np.arange(len(begin))
    while len(walking):
        chance = (mix(seed[walking] + np.uint64(len(steps) + 1)) >> np.uint64(11)) / 2.0**53
        edge = group[at]
        behind = np.flatnonzero(running[edge] <= chance)
        while len(behind):
            edge[behind] += 1
            behind = behind[running[edge[behind]] <= chance[behind]]
        steps.append((walking, piece[edge]))
        count[walking] += 1
        at = start[edge]
        more = at > home
        walking, at, home = walking[more], at[more], home[more]
    stop = np.cumsum(count)
    ids = np.empty(stop[-1], np.int32)
    for step, (who, which) in enumerate(steps):
        ids[stop[who] - 1 - step] = which
    return ids, np.append(0, stop)[np.searchsorted(begin, offsets)]


def decode_pieces(vocabulary: Pieces, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts that ``encode_texts`` segmented, and their offsets."""
    size = (vocabulary.first[1:] - vocabulary.first[:-1])[ids]
    begin = np.concatenate([[0], np.cumsum(size)])
    data = vocabulary.text[np.repeat(vocabulary.first[ids] - begin[:-1], size) + np.arange(begin[-1])]
    full = np.flatnonzero(np.diff(first))
    sizes = np.diff(begin[first]) - (np.diff(first) > 0)
    return np.delete(data, begin[first[:-1][full]]), np.concatenate([[0], np.cumsum(sizes)])


def _encoder(vocabulary, sharpness: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(**vocabulary.value)
        for batch in batches:
            keys = mix(batch.column(0).fill_null(0).to_numpy().view(np.uint64) + np.uint64(seed))
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, first = encode_texts(pieces, data, offsets, keys[lo:hi], sharpness)
                back, ends = decode_pieces(pieces, ids, first)
                if not (np.array_equal(back, data) and np.array_equal(ends, offsets)):
                    raise ValueError("decoding the pieces did not give back the text")
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), lists, pa.array(np.diff(first), pa.int32())], ["id", "pieces", "n_pieces"]
                )

    return run


def encode_documents(
    documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", sharpness: float = 1.0, seed: int = 1
) -> DataFrame:
    """Segment each text at random, in proportion to the weight of each segmentation.

    Returns ``id_col``, ``pieces`` (the ids of the model file) and ``n_pieces``.
    ``sharpness`` scales the logarithms of the piece probabilities: larger values
    favour the likeliest segmentation.  Null and empty texts have no pieces; a null id counts as 0.  The
    same id, text and seed give the same pieces.  Every segmentation is decoded
    again and compared with its text before it is returned.  The driver reads the
    model file; tasks get its vocabulary, whose size the file bounds.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vars(load_pieces(model_file)))
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    out = rows.mapInArrow(_encoder(vocabulary, sharpness, seed), "id long, pieces array<int>, n_pieces int")
    return out.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """The texts of ``encode_documents``: ``id_col`` and ``text``; null pieces count as none."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(vars(load_pieces(model_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Pieces(**vocabulary.value)
        for batch in batches:
            lists = [x or [] for x in batch.column(1).to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
            data, ends = decode_pieces(known, np.array([i for x in lists for i in x], np.int64), first)
            texts = [data[a:b].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select(F.col(id_col).cast("long").alias("id"), F.col(pieces_col).alias("pieces")).mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col)
