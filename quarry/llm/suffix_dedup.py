"""Removal of long byte strings that already occur earlier, by a distributed merge sort of suffixes.

Documents are dealt into shards. Each shard sorts its own suffixes, and the sorted runs
are exchanged front-coded: of each suffix only what differs from its predecessor is sent.
Each receiver combines the runs with a loser tree that knows how many bytes every
contender shares with the last winner, so known prefixes are never compared again. The
shared lengths that come out of the merge tell which strings repeat.

Not every suffix has to be sorted. Every string of the wanted length contains an anchor:
the position whose next ``GRAM`` bytes have the smallest hash in the string. Equal strings
have equal anchors, so the suffixes at anchors, together with the bytes before them, find
all repeats. Anchors whose gram occurs once in the corpus cannot start a repeat and drop
out before sorting; shards exchange hashes of their distinct grams to learn that.

Copies within a shard collapse before they are sent, so a passage that a third of all
documents share costs one suffix for each shard, besides those at its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import batches as arrow
from quarry.llm import rolling
from quarry.session import ship_package

# Bytes of an anchor's gram; strings to find must be longer.
GRAM = 32
# Bytes that are hashed at once; longer texts are read in overlapping pieces.
PIECE = 1 << 20
# Ends the part of a sort key that follows the anchor. UTF-8 never contains this byte.
BORDER = b"\xff"


class Blocks(NamedTuple):
    """Runs of string starts that share an anchor, for the texts of one buffer."""

    row: np.ndarray  # index of the text
    shift: np.ndarray  # what to add to a place in the buffer for the place in the text
    first: np.ndarray  # first and last start of a string, and the anchor, in the buffer
    last: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray  # hash of the anchor's gram
    buffer: bytes


def _anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """For each window of grams, the place of the smallest hash; of equal ones the leftmost."""
    best = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= window:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < window:
        rest = window - width
        best = np.minimum(best[:-rest], best[rest:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def blocks(texts: list[bytes], length: int) -> Iterator[Blocks]:
    """All string starts of the texts, grouped by anchor, one buffer at a time."""
    pieces = [(row, start) for row, text in enumerate(texts) for start in range(0, len(text) - length + 1, PIECE)]
    parts = [texts[row][start : start + PIECE + length - 1] for row, start in pieces]
    for low, high in arrow.chunks(parts, PIECE):
        buffer = b"".join(parts[low:high])
        sizes = np.array([len(part) for part in parts[low:high]])
        begins = np.cumsum(sizes) - sizes
        prefix = rolling.prefixes(np.frombuffer(buffer, np.uint8))
        places = np.arange(len(buffer) - GRAM + 1)
        grams = rolling.slices(prefix, places, places + GRAM)
        anchors = _anchors(grams, length - GRAM + 1)
        piece = np.repeat(np.arange(len(sizes)), sizes)[: len(anchors)]
        starts = np.flatnonzero(np.arange(len(anchors)) + length <= (begins + sizes)[piece])
        anchor, piece = anchors[starts], piece[starts]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]))
        ends = np.concatenate([new[1:], [len(starts)]]) - 1
        own = piece[new]
        rows = np.array([row for row, _ in pieces[low:high]])
        shifts = np.array([start for _, start in pieces[low:high]]) - begins
        # Anchors have small hashes; mixed again they spread evenly over the slots.
        gram = rolling.mix(grams[anchor[new]])
        yield Blocks(rows[own], shifts[own], starts[new], starts[ends], anchor[new], gram, buffer)


def _sorted_texts(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a shard in a fixed order: by id, rows that share an id by text."""
    ids, texts = arrow.ids(table["doc_id"].combine_chunks()), arrow.texts(table["text"].combine_chunks())
    order = sorted(range(len(texts)), key=lambda i: (ids[i], texts[i]))
    return ids[order], [texts[i] for i in order]


def _cuts(grams: np.ndarray, slots: int) -> np.ndarray:
    """Where sorted hashes pass from one slot's range to the next."""
    edges = np.array([(slot << 64) // slots for slot in range(slots)], np.uint64)
    return np.append(np.searchsorted(grams, edges), len(grams))


def _survey(length: int, slots: int):
    """The distinct grams of a shard's anchors for each slot; a gram that recurs here is sent twice."""

    def run(table: pa.Table) -> pa.Table:
        _, texts = _sorted_texts(table)
        found = [part.gram for part in blocks(texts, length)]
        grams, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), np.empty(0, int))
        grams = np.repeat(grams, np.minimum(counts, 2))
        cuts = _cuts(grams, slots)
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "slot": pa.array(filled, pa.int32()),
                "shard": pa.array(np.full(len(filled), table["shard"][0].as_py()), pa.int32()),
                "grams": pa.array([grams[cuts[s] : cuts[s + 1]].tobytes() for s in filled], pa.binary()),
            }
        )

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Tell each shard which of its grams occur at least twice in the corpus."""
    shards = table["shard"].to_pylist()
    grams = [np.frombuffer(value, np.uint64) for value in table["grams"].to_pylist()]
    every = np.sort(np.concatenate(grams))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    answers = [np.intersect1d(own, twice).tobytes() for own in grams]
    return pa.table({"shard": pa.array(shards, pa.int32()), "grams": pa.array(answers, pa.binary())})


RUNS = "slot int, shard int, shared binary, sizes binary, tails binary, doc_ids binary, rows binary, starts binary, ends binary"


def front_code(keys: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Of sorted keys, the bytes each shares with its predecessor and the rest of it."""
    if not keys:
        return np.empty(0, np.uint8), []
    width = max(map(len, keys)) + 1
    # Padding that differs between neighbours, so that equal keys share no padding.
    padded = b"".join([key.ljust(width, b"\xfe" if i % 2 else b"\xfd") for i, key in enumerate(keys)])
    grid = np.frombuffer(padded, np.uint8).reshape(len(keys), width)
    shared = np.concatenate([[0], (grid[1:] != grid[:-1]).argmax(1)]).astype(np.uint16)
    return shared, [key[n:] for key, n in zip(keys, shared.tolist(), strict=True)]


def _sorted_runs(length: int, slots: int):
    """A shard's suffixes at repeated anchors as one sorted, front-coded run for each slot."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        columns: dict[str, list] = {name.split()[0]: [] for name in RUNS.split(", ")}
        if table.num_rows and answers.num_rows:
            ids, texts = _sorted_texts(table)
            wanted = np.sort(np.concatenate([np.frombuffer(value, np.uint64) for value in answers["grams"].to_pylist()]))
            keys: list[bytes] = []
            found = []
            for part in blocks(texts, length) if len(wanted) else ():
                place = np.minimum(np.searchsorted(wanted, part.gram), len(wanted) - 1)
                hit = np.flatnonzero(wanted[place] == part.gram)
                buffer = part.buffer
                for first, last, anchor in zip(part.first[hit].tolist(), part.last[hit].tolist(), part.anchor[hit].tolist(), strict=True):
                    keys.append(buffer[anchor : last + length] + BORDER + buffer[first:anchor])
                shift = part.shift[hit]
                found.append((part.gram[hit], part.row[hit], part.first[hit] + shift, part.last[hit] + shift))
            if keys:
                gram, row, first, last = (np.concatenate(parts) for parts in zip(*found, strict=True))
                slot = np.searchsorted(np.array([(s << 64) // slots for s in range(slots)], np.uint64), gram, "right") - 1
                for own in np.split(np.argsort(slot, kind="stable"), np.cumsum(np.bincount(slot, minlength=slots))[:-1]):
                    if not len(own):
                        continue
                    order = np.array(sorted(own.tolist(), key=keys.__getitem__))
                    shared, tails = front_code([keys[i] for i in order])
                    values = {"shared": shared, "sizes": np.array([len(t) for t in tails], np.uint16), "doc_ids": ids[row[order]], "rows": row[order].astype(np.int32), "starts": first[order], "ends": last[order]}
                    columns["slot"].append(int(slot[own[0]]))
                    columns["shard"].append(table["shard"][0].as_py())
                    columns["tails"].append(b"".join(tails))
                    for name, value in values.items():
                        columns[name].append(value.tobytes())
        kinds = {"slot": pa.int32(), "shard": pa.int32()}
        return pa.table({name: pa.array(values, kinds.get(name, pa.binary())) for name, values in columns.items()})

    return run


def read_run(shared: np.ndarray, sizes: np.ndarray, tails: bytes) -> Iterator[tuple[bytes, int]]:
    """The keys of a front-coded run, each with the bytes it shares with its predecessor."""
    key, place = b"", 0
    for same, size in zip(shared.tolist(), sizes.tolist(), strict=True):
        key = key[:same] + tails[place : place + size]
        place += size
        yield key, same


def _common(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two keys share, of which ``known`` are known."""
    if a == b:
        return len(a)
    while a[known : known + 16] == b[known : known + 16]:
        known += 16
    size = min(len(a), len(b))
    while known < size and a[known] == b[known]:
        known += 1
    return known


def merge(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: run number, key, and the bytes shared with the key before.

    Every contender keeps the number of bytes that it shares with the key that last beat
    it. Of two contenders the one that shares more with the last winner is smaller; only
    if they share equally much are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    keys: list[bytes] = [b""] * size
    shared = [-1] * size  # -1: the run has ended
    for i, run in enumerate(runs):
        keys[i], shared[i] = next(run, (b"", -1))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser learns what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = keys[a], keys[b]
        same = _common(x, y, shared[a])
        if x[same:] <= y[same:]:
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    losers = [0] * size
    winners = [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if size > 1 else 0
    while shared[top] >= 0:
        yield top, keys[top], shared[top]
        keys[top], shared[top] = next(runs[top], (b"", -1))
        node = (top + size) >> 1
        while node:
            top, losers[node] = play(top, losers[node])
            node >>= 1


def _later_strings(keys: list[bytes], shared: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """Which strings of distinct sorted blocks occur earlier: blocks x distance from start to anchor.

    Two blocks have a string at distance d in common if they share ``length - d`` bytes
    from the anchor on, which the merge has told, and d bytes before it.
    """
    window = length - GRAM + 1
    after = np.array([key.index(BORDER) for key in keys])
    before = np.array([len(key) for key in keys]) - after - 1
    left = b"".join([key[: -n - 1 : -1].ljust(window, BORDER) if n else BORDER * window for key, n in zip(keys, before.tolist(), strict=True)])
    grid = rolling.BYTE_VALUES[np.frombuffer(left, np.uint8).reshape(len(keys), window)]
    later = np.zeros((len(keys), window), bool)
    hashed = np.zeros(len(keys), np.uint64)
    for distance in range(window):
        if distance:
            hashed = hashed * np.uint64(rolling.BASE) + grid[:, distance - 1]
        has = np.flatnonzero((distance >= length - after) & (distance <= before))
        group = np.cumsum(shared < length - distance).astype(np.uint64)
        same = rolling.mix(hashed + group * np.uint64(0xC2B2AE3D27D4EB4F))[has]
        order = np.lexsort((rank[has], same))
        again = np.concatenate([[False], same[order][1:] == same[order][:-1]]) if len(has) else np.empty(0, bool)
        later[has[order[again]], distance] = True
    return later


def _repeats(length: int):
    """Merge the runs of one slot and report the starts of strings that occur earlier."""

    def run(table: pa.Table) -> pa.Table:
        names = {"shared": np.uint16, "sizes": np.uint16, "doc_ids": np.int64, "rows": np.int32, "starts": np.int64, "ends": np.int64}
        data = {name: [np.frombuffer(value, kind) for value in table[name].to_pylist()] for name, kind in names.items()}
        runs = [read_run(*parts) for parts in zip(data["shared"], data["sizes"], table["tails"].to_pylist(), strict=True)]
        origin, distinct, distinct_shared, klass = [], [], [], []
        previous = None
        for source, key, shared in merge(runs):
            if key != previous:
                distinct.append(key)
                distinct_shared.append(shared)
                previous = key
            origin.append(source)
            klass.append(len(distinct) - 1)
        origin, klass, shared = np.array(origin), np.array(klass), np.array(distinct_shared)
        # Each run comes out in its own order, so its columns line up with a stable sort by run.
        order = np.argsort(origin, kind="stable")
        doc_id, row, start, end = (np.empty(len(order), np.int64) for _ in range(4))
        for target, name in ((doc_id, "doc_ids"), (row, "rows"), (start, "starts"), (end, "ends")):
            target[order] = np.concatenate(data[name])
        rank = np.empty(len(order), np.int64)
        rank[np.lexsort((start, row, doc_id))] = np.arange(len(order))
        by_class = np.lexsort((rank, klass))
        heads = by_class[np.concatenate([[True], klass[by_class][1:] != klass[by_class][:-1]])]
        copy = np.ones(len(order), bool)
        copy[heads] = False
        # Distinct blocks whose neighbours have the same gram may still share some strings.
        near = shared >= GRAM
        open_ = np.flatnonzero(near | np.append(near[1:], False))
        chosen = heads[open_]
        later = _later_strings([distinct[i] for i in open_], np.where(near, shared, 0)[open_], rank[chosen], length) if len(open_) else np.zeros((0, 1), bool)
        edges = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        block, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        anchor = start[chosen] + np.array([len(key) - key.index(BORDER) - 1 for key in (distinct[i] for i in open_)], np.int64)
        shard = np.array(table["shard"].to_pylist())[origin]
        shards = np.concatenate([shard[copy], shard[chosen[block]]])
        rows = np.concatenate([row[copy], row[chosen[block]]])
        firsts = np.concatenate([start[copy], anchor[block] - high])
        lasts = np.concatenate([end[copy], anchor[block] - low])
        order = np.argsort(shards, kind="stable")
        owners, cuts = np.unique(shards[order], return_index=True)
        parts = np.split(order, cuts[1:]) if len(owners) else []
        return pa.table(
            {
                "shard": pa.array(owners, pa.int32()),
                "rows": pa.array([rows[p].astype(np.int32).tobytes() for p in parts], pa.binary()),
                "firsts": pa.array([firsts[p].tobytes() for p in parts], pa.binary()),
                "lasts": pa.array([lasts[p].tobytes() for p in parts], pa.binary()),
            }
        )

    return run


def _inside(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The largest span of whole UTF-8 characters within a span."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


CUT = "doc_id long, kept binary, n_bytes long, spans array<struct<start: long, end: long>>"


def _cut(length: int, whole_characters: bool):
    """Join the reported strings of each document to spans and leave them out."""

    def run(table: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, texts = _sorted_texts(table)
        rows, firsts, lasts = (
            np.concatenate([np.frombuffer(value, kind) for value in repeats[name].to_pylist()] or [np.empty(0, kind)])
            for name, kind in (("rows", np.int32), ("firsts", np.int64), ("lasts", np.int64))
        )
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        order = np.lexsort((firsts, rows))
        for row, first, last in zip(rows[order].tolist(), firsts[order].tolist(), lasts[order].tolist(), strict=True):
            own, end = spans[row], last + length
            if own and first <= own[-1][1]:
                own[-1] = (own[-1][0], max(own[-1][1], end))
            else:
                own.append((first, end))
        kept = []
        for i, text in enumerate(texts):
            if whole_characters:
                spans[i] = [span for span in (_inside(text, *s) for s in spans[i]) if span[0] < span[1]]
            places = [0, *[place for span in spans[i] for place in span], len(text)]
            kept.append(b"".join([text[a:b] for a, b in zip(places[::2], places[1::2], strict=True)]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        doc_ids = pa.array(ids, pa.int64(), mask=ids == np.iinfo(np.int64).min)
        return pa.table({"doc_id": doc_ids, "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array([len(t) for t in texts], pa.int64()), "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind)})

    return run


def cut_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in the same
    document; strings may overlap and never cross documents. Returns ``doc_id, kept,
    n_bytes, spans`` for every row: the remaining bytes, the length before, and the maximal
    removed spans. With ``whole_characters`` spans shrink to whole UTF-8 characters, so that
    ``kept`` is valid text.

    A null text counts as empty. A null id comes first. Rows that share an id count as
    separate documents, ordered by text. Other columns are ignored.
    """
    if length <= GRAM:
        raise ValueError(f"strings must be longer than {GRAM} bytes")
    spark = documents.sparkSession
    ship_package(spark)
    slots = arrow.partitions(spark)
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(3 * slots)).cast("int").alias("shard"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
    )
    grams = dealt.groupBy("shard").applyInArrow(_survey(length, slots), "slot int, shard int, grams binary")
    repeated = grams.groupBy("slot").applyInArrow(_repeated, "shard int, grams binary")
    runs = dealt.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(_sorted_runs(length, slots), RUNS)
    repeats = runs.groupBy("slot").applyInArrow(_repeats(length), "shard int, rows binary, firsts binary, lasts binary")
    return dealt.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(_cut(length, whole_characters), CUT)
