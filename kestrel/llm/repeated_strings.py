"""Remove byte strings that an earlier document already has, by prefix-free parsing.

A rolling hash over the text triggers phrase ends, so equal text falls into
equal phrases wherever it stands.  The distinct phrases are the dictionary,
and for each the parse gives the first document that holds it.  Whole repeated
phrases are settled by the parse alone.  Strings that lie across phrases which
differ are found in the dictionary: its suffixes are sorted, and neighbours
that agree in the sought length name the same string.  Only suffixes whose
rarest part (the least hash among their short substrings) occurs in more than
one document are sorted, and that part decides where, so the order is built in
many tasks and no occurrence is missed.  A part that occurs very often, as in a
line that many documents hold, would bring all its suffixes to one task: its
strings are compared by their hashes instead, which spread over all tasks, and
a block sends each of them once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import text_buffer, text_runs
from kestrel.llm.exchange import MESSAGE, batch_of, delivered, message, partitions, parts
from kestrel.llm.groups import stored
from kestrel.llm.words import BASE, mix, powers

LENGTH = 50
# Length of the substrings that are hashed for phrase ends and for a string's rarest part.
SEED = 24
# A phrase ends at one in so many places, a power of two.
PHRASE = 128
BLOCK_BYTES = 1 << 23
# Longer texts are parsed in pieces that overlap by one string, to bound memory.
PIECE_BYTES = 1 << 20
SORTED_AT_ONCE = 250_000
TEXT_LEVEL = 10
# A part is frequent if one block has it so many times, or half as many blocks have it.
FREQUENT = 64
LETTER = np.random.default_rng(9).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

TEXTS, PHRASES, PARTS, DONE, SUFFIXES, STRINGS = range(6)


def parse(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of the text its rarest part's hash; and the phrases' first strings and hashes."""
    n = len(text)
    if n < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, inverse = powers(2 * PIECE_BYTES)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(LETTER[text] * power[:n], out=sums[1:])
    seeds = (sums[SEED:] - sums[:-SEED]) * inverse[:n - SEED + 1]
    seeds = (seeds ^ (seeds >> np.uint64(32))) * np.uint64(BASE)
    seeds ^= seeds >> np.uint64(29)
    strings = n - LENGTH + 1
    least, width = seeds, 1
    while 2 * width <= LENGTH - SEED + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rarest = np.minimum(least[:strings], least[LENGTH - SEED + 1 - width:][:strings])
    first = np.concatenate([[0], np.flatnonzero(seeds[1:strings] & np.uint64(PHRASE - 1) == 0) + 1])
    last = np.append(first[1:], strings)
    content = (sums[last + LENGTH - 1] - sums[first]) * inverse[first]
    return rarest, first, mix(content + (last - first).astype(np.uint64) * np.uint64(BASE))


def string_hashes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the strings that start at the given bytes."""
    power, inverse = powers(2 * PIECE_BYTES)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[text] * power[:len(text)], dtype=np.uint64)])
    return mix((sums[at + LENGTH] - sums[at]) * inverse[at])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _pack(texts: np.ndarray) -> np.ndarray:
    # Texts are stored once and shuffled twice, which is worth a higher level.
    return np.frombuffer(zstandard.ZstdCompressor(level=TEXT_LEVEL).compress(texts.tobytes()), np.uint8)


def _pack_numbers(values: np.ndarray) -> np.ndarray:
    """Compressed integers: all their first bytes, then all their second ones, and so on."""
    held = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8)
    return np.frombuffer(zstandard.ZstdCompressor(level=3).compress(held.T.tobytes()), np.uint8)


def _numbers(packed: bytes) -> np.ndarray:
    held = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(held.reshape(8, -1).T).view(np.int64).ravel()


def texts_of(m: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's texts and their offsets."""
    ends = np.frombuffer(m["b"], np.int64)
    data = zstandard.ZstdDecompressor().decompress(m["a"], max_output_size=max(1, int(ends[-1])))
    return np.frombuffer(data, np.uint8), ends


def _pieces(m: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document id, first byte in the block, bytes) of every text with an id, long ones in pieces."""
    data, ends = texts_of(m)
    for key, a, b in zip(m["ids"], ends, ends[1:]):
        if key is not None:
            for first in range(a, max(a + 1, b - LENGTH + 1), PIECE_BYTES):
                yield key, int(first), data[first:min(b, first + PIECE_BYTES + LENGTH - 1)]


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, running number) as blocks: ids, compressed texts and their offsets."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for a, b in text_runs(offsets, BLOCK_BYTES):
            yield batch_of([message(batch.column(2)[a].as_py(), TEXTS, 0, _pack(data[offsets[a]:offsets[b]]), offsets[a:b + 1] - offsets[a],
                                    ids=batch.column(0).slice(a, b - a).to_pylist())])


def _phrases(m: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct phrases with their first and last documents, the rarest parts, twice if in two documents or more, and the frequent ones."""
    hashes, owners, rarest, runs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for key, _, text in _pieces(m):
        least, _, content = parse(text)
        hashes.append(content)
        owners.append(np.full(len(content), key, np.int64))
        if len(least):
            runs.append(least[np.concatenate([[True], least[1:] != least[:-1]])])
            held = np.sort(runs[-1])
            rarest.append(held[np.concatenate([[True], held[1:] != held[:-1]])])
    contents, holders = np.concatenate(hashes), np.concatenate(owners)
    hashes, least = _least_owners(contents, holders)
    owners = np.stack([least, ~_least_owners(contents, ~holders)[1]])
    parts_found = np.sort(np.concatenate(rarest))
    third = np.concatenate([[False, False], parts_found[2:] == parts_found[:-2]])[:len(parts_found)]
    runs = np.sort(np.concatenate(runs))
    frequent = np.unique(runs[FREQUENT - 1:][runs[FREQUENT - 1:] == runs[:max(0, len(runs) - FREQUENT + 1)]])
    return hashes, owners, parts_found[~third], frequent


def _ask(count: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in batch.to_pylist():
                hashes, owners, rarest, frequent = _phrases(m)
                order, bounds = parts(hashes, hashes % np.uint64(count), count)
                # 32 bits beside the partition tell parts apart; a clash only sorts a few suffixes more.
                sent, ends = parts(rarest, rarest % np.uint64(count), count)
                yield batch_of(
                    [message(t, PHRASES, m["target"], hashes[order[bounds[t]:bounds[t + 1]]], owners[:, order[bounds[t]:bounds[t + 1]]]) for t in range(count)]
                    + [message(t, PARTS, m["target"], (rarest[sent[ends[t]:ends[t + 1]]] >> np.uint64(32)).astype(np.uint32),
                               (frequent[frequent % np.uint64(count) == t] >> np.uint64(32)).astype(np.uint32)) for t in range(count)])
    return work


def _least_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, sorted, each with its least owner."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    return hashes[new], np.minimum.reduceat(owners[order], new) if len(new) else owners


def _first_documents(target: int, messages: list[dict]) -> Iterator[dict]:
    """To every block: the first document of each phrase that a later one in the block repeats, and which rarest parts more than one document has, and which are frequent."""
    asked = [(m["source"], np.frombuffer(m["a"], np.uint64), np.frombuffer(m["b"], np.int64).reshape(2, -1)) for m in messages if m["tag"] == PHRASES]
    known, first = _least_owners(np.concatenate([h for _, h, _ in asked]), np.concatenate([o[0] for _, _, o in asked]))
    for block, held, (_, last) in asked:
        found = first[np.searchsorted(known, held)]
        yield message(block, PHRASES, target, held[found < last], found[found < last])
    asked = [(m["source"], np.frombuffer(m["a"], np.uint32)) for m in messages if m["tag"] == PARTS]
    found = np.sort(np.concatenate([a for _, a in asked]))
    twice = np.unique(found[1:][found[1:] == found[:-1]])
    often = found[FREQUENT - 1:][found[FREQUENT - 1:] == found[:max(0, len(found) - FREQUENT + 1)]]
    frequent = np.unique(np.concatenate([often, *[np.frombuffer(m["b"], np.uint32) for m in messages if m["tag"] == PARTS]]))
    for block, held in asked:
        # Looked up, not intersected: a block's answer must not cost a walk through all parts of the corpus.
        held = np.unique(held)
        yield message(block, PARTS, target, held[_member(held, twice)], held[_member(held, frequent)])


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _suffixes(count: int):
    """Settle whole phrases, and send the suffixes left to the partition of their rarest part."""

    def work(block: int, messages: list[dict]) -> Iterator[dict]:
        answers = [m for m in messages if m["tag"] == PHRASES]
        hashes = np.concatenate([np.frombuffer(m["a"], np.uint64) for m in answers])
        first_owner = np.concatenate([np.frombuffer(m["b"], np.int64) for m in answers])
        order = np.argsort(hashes)
        # Phrases without an answer are nobody's repeats; the last entry stands for those beyond all others.
        hashes, first_owner = np.append(hashes[order], np.uint64(0)), np.append(first_owner[order], np.iinfo(np.int64).max)
        shared, frequent = (np.sort(np.concatenate([
            np.frombuffer(m[x], np.uint32).astype(np.uint64) * np.uint64(count) + np.uint64(m["source"]) for m in messages if m["tag"] == PARTS])) for x in "ab")
        places, strings, holders = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        done, starts, lengths, owners, homes, letters = [], [], [], [], [], []
        for key, at, text in _pieces(messages[0]):
            rarest, first, content = parse(text)
            if not len(rarest):
                continue
            last = np.append(first[1:], len(rarest))
            answer = np.searchsorted(hashes[:-1], content)
            repeated = (hashes[answer] == content) & (first_owner[answer] < key)
            done.append(np.stack([first[repeated], last[repeated]], axis=1) + at)
            change = np.union1d(np.flatnonzero(rarest[1:] != rarest[:-1]) + 1, first)
            stop = np.append(change[1:], len(rarest))
            run = rarest[change]
            home = run % np.uint64(count)
            left = ~repeated[np.searchsorted(first, change, side="right") - 1]
            part = (run >> np.uint64(32)) * np.uint64(count) + home
            left &= _member(part, shared)
            often = left & _member(part, frequent)
            if often.any():
                left &= ~often
                each = _spread(change[often], (stop - change)[often])
                places.append(each + at)
                strings.append(string_hashes(text, each))
                holders.append(np.full(len(each), key, np.int64))
            for found, x in ((starts, change[left] + at), (lengths, (stop - change)[left]), (homes, home[left]), (owners, np.full(left.sum(), key, np.int64))):
                found.append(x)
            letters += [text[a:b + LENGTH - 1].tobytes() for a, b in zip(change[left], stop[left])]
        starts, lengths, homes, owners = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (starts, lengths, homes, owners))
        places, holders = np.concatenate(places), np.concatenate(holders)
        # Each distinct string with its first holder in the block; an entry is its place among those sent.
        strings, which = np.unique(np.concatenate(strings), return_inverse=True)
        least = np.full(len(strings), np.iinfo(np.int64).max)
        np.minimum.at(least, which, holders)
        by_home, ends = parts(strings, strings % np.uint64(count), count)
        entry = np.argsort(by_home)[which]
        order, bounds = parts(homes, homes, count)
        yield message(block, DONE, 0, np.concatenate([np.zeros((0, 2), np.int64), *done]).astype(np.int64),
                      _pack_numbers(np.diff(starts[order], prepend=0)), _pack_numbers(lengths[order]), _pack_numbers(np.concatenate([np.diff(places, prepend=0), entry])))
        for target in np.flatnonzero(np.diff(bounds)):
            held = order[bounds[target]:bounds[target + 1]]
            yield message(target, SUFFIXES, block, owners[held], lengths[held].astype(np.int32), np.frombuffer(b"".join(letters[i] for i in held), np.uint8))
        for target in np.flatnonzero(np.diff(ends)):
            held = by_home[ends[target]:ends[target + 1]]
            yield message(target, STRINGS, block, strings[held], least[held])
    return work


def _first_holders(target: int, messages: list[dict]) -> Iterator[dict]:
    """Tell every block which of its strings an earlier document has, and the first document of each frequent one.

    What a block has settled by itself passes through on its way back to the block.
    """
    yield from (m for m in messages if m["tag"] == DONE)
    if held := [m for m in messages if m["tag"] == SUFFIXES]:
        yield from _sort_suffixes(target, held)
    if held := [m for m in messages if m["tag"] == STRINGS]:
        hashes, owners = (np.concatenate([np.frombuffer(m[x], kind) for m in held]) for x, kind in (("a", np.uint64), ("b", np.int64)))
        known, first = _least_owners(hashes, owners)
        for m in held:
            yield message(m["source"], STRINGS, target, first[np.searchsorted(known, np.frombuffer(m["a"], np.uint64))])


def _sort_suffixes(target: int, messages: list[dict]) -> Iterator[dict]:
    """Sort the dictionary's suffixes and tell every block which of its strings an earlier document has."""
    letters = np.concatenate([np.frombuffer(m["c"], np.uint8) for m in messages])
    runs = [np.frombuffer(m["b"], np.int32).astype(np.int64) for m in messages]
    lengths, sizes = np.concatenate(runs), [int(r.sum()) for r in runs]
    begin = np.cumsum(lengths + LENGTH - 1) - lengths - LENGTH + 1
    suffix = np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
    owner = np.repeat(np.concatenate([np.frombuffer(m["a"], np.int64) for m in messages]), lengths)
    # First by the leading eight bytes, then stretch by stretch by the rest, which bounds memory.
    lead = np.zeros(len(suffix), np.uint64)
    for i in range(8):
        lead = (lead << np.uint64(8)) | letters[suffix + i]
    order = np.argsort(lead)
    lead = lead[order]
    repeated = np.empty(len(order), bool)
    strings = np.lib.stride_tricks.sliding_window_view(letters, LENGTH)
    a = 0
    while a < len(order):
        b = int(np.searchsorted(lead, lead[min(a + SORTED_AT_ONCE, len(order)) - 1], side="right"))
        held = order[a:b]
        padded = np.zeros((len(held), -(-LENGTH // 8) * 8), np.uint8)
        padded[:, :LENGTH] = strings[suffix[held]]
        # Big-endian words compare like the bytes they hold.
        words = padded.view(">u8").astype(np.uint64)
        by_text = np.lexsort(words.T[::-1])
        words, held = words[by_text], held[by_text]
        new = np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1)])
        first = np.minimum.reduceat(owner[held], np.flatnonzero(new))
        repeated[held] = first[np.cumsum(new) - 1] < owner[held]
        a = b
    ends = np.cumsum(sizes)
    for m, a, b in zip(messages, ends - sizes, ends):
        yield message(m["source"], SUFFIXES, target, np.packbits(repeated[a:b]), np.array([b - a]))


RESULT = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(block: int, messages: list[dict]) -> Iterator[dict]:
    """Every document with its repeated strings taken out."""
    data, ends = texts_of(messages[0])
    state = next(m for m in messages if m["tag"] == DONE)
    edge = np.zeros(len(data) + LENGTH + 1, np.int32)
    done = np.frombuffer(state["a"], np.int64).reshape(-1, 2)
    # A run of strings covers its bytes up to the end of its last string.
    np.add.at(edge, done[:, 0], 1)
    np.add.at(edge, done[:, 1] + LENGTH - 1, -1)
    starts, lengths = np.cumsum(_numbers(state["b"])), _numbers(state["c"])
    bits = [np.unpackbits(np.frombuffer(m["a"], np.uint8), count=int(np.frombuffer(m["b"], np.int64)[0])) for m in messages if m["tag"] == SUFFIXES]
    if bits:
        hit = _spread(starts, lengths)[np.concatenate(bits).astype(bool)]
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + LENGTH, -1)
    if first := [np.frombuffer(m["a"], np.int64) for m in messages if m["tag"] == STRINGS]:
        steps, entry = _numbers(state["d"]).reshape(2, -1)
        places = np.cumsum(steps)
        owners = np.array([0 if i is None else i for i in messages[0]["ids"]], np.int64)[np.searchsorted(ends, places, side="right") - 1]
        hit = places[np.concatenate(first)[entry] < owners]
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + LENGTH, -1)
    removed = np.cumsum(edge[:len(data)]) > 0
    for key, a, b in zip(messages[0]["ids"], ends, ends[1:]):
        out = removed[a:b]
        spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
        yield {"id": key, "n_bytes": int(b - a), "n_removed": int(out.sum()), "n_spans": spans, "kept": data[a:b][~out].tobytes()}


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Take out every byte covered by a string of 50 bytes that starts in a document with a smaller id, too.

    Returns (id, n_bytes, n_removed, n_spans, kept): the text's bytes, how
    many went, in how many maximal runs, and the bytes that stay, or their
    SHA-256 with ``digest``.  Strings are judged on the input and never cross
    documents.  A null text is empty; a text shorter than a string stays
    whole, as do rows with a null id, which are no source either; rows that
    repeat an id do not remove each other's strings.
    """
    count = partitions(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), text, F.monotonically_increasing_id().alias("_at"))
    # Compressed texts in fixed blocks: later passes find the same strings in the same places.
    blocks = stored(rows.mapInArrow(text_blocks, MESSAGE), "texts")
    first = delivered(blocks.mapInArrow(_ask(count), MESSAGE), _first_documents)
    # Suffixes are the largest part of the work: they are shuffled once and written nowhere else.
    found = delivered(delivered(blocks.unionByName(first), _suffixes(count)), _first_holders)
    schema = pa.schema([("id", pa.int64()), *[(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")], ("kept", pa.binary())])

    def rows_of(found: Iterator[dict]) -> pa.RecordBatch:
        if digest:
            found = [r | {"kept": hashlib.sha256(r["kept"]).digest()} for r in found]
        return pa.RecordBatch.from_pylist(list(found), schema)

    return delivered(blocks.unionByName(found), _cut, RESULT, rows_of)
